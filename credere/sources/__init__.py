from credere.sources.tables import (
    read_csv,
    read_many,
    read_query,
    read_snapshot,
    read_table,
    read_text_files,
    write_partitions,
    upsert_partitions,
    write_snapshot,
)

__all__ = ["read_csv", "read_many", "read_query", "read_snapshot", "read_table", "read_text_files",
           "write_partitions", "write_snapshot"]
