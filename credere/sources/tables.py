"""Readers and writers for the lending tables.

Every reader takes the folder or path as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from credere.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_csv(spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8",
             header: bool = True, date_format: str | None = None) -> DataFrame:
    """Delimited extract with an explicit schema (no inference), e.g. Latin-1 exports."""
    r = spark.read.schema(schema).option("header", header).option("encoding", encoding)
    if date_format:
        r = r.option("dateFormat", date_format)
    return r.csv(path)


def read_many(spark: SparkSession, folder: str, glob: str = "*.parquet", fmt: str = "parquet",
              schema: StructType | str | None = None) -> DataFrame:
    """Stack every matching extract in a folder, aligned by column name.

    Parquet schemas are merged, so an extract lacking a column contributes nulls.
    """
    r = spark.read.format(fmt).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if fmt == "parquet":
        r = r.option("mergeSchema", "true")
    if fmt == "csv":
        r = r.option("header", "true")
    if schema is not None:
        r = r.schema(schema)
    return r.load(folder)


def read_query(spark: SparkSession, url: str, query: str, partition_column: str,
               lower: int, upper: int, partitions: int, properties: dict) -> DataFrame:
    """A warehouse query result read in parallel slices of ``partition_column``.

    ``properties`` carries the driver class and credentials; the caller supplies them.
    The query is wrapped as a subquery so the database filters before sending rows.
    """
    return spark.read.jdbc(
        url=url,
        table=f"({query}) AS extract",
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a stage's table as Parquet (replaces it)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                     header: bool = True) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Reruns of the same months replace those months and leave others alone, so a
    rerun after a stop is idempotent.
    """
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        w = df.repartition(*partition_by).write.mode("overwrite").partitionBy(*partition_by).format(fmt)
        if fmt == "csv":
            w = w.option("header", header)
        w.save(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def upsert_partitions(new: DataFrame, path: str, partition: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge rows into a partitioned table.

    Only partitions with new rows are written again; ``merge`` gets their old and new rows together
    and returns one row per key. The merged rows are staged first, since Spark cannot overwrite what
    it is reading.
    """
    spark = new.sparkSession
    try:
        old = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = new
    else:
        rows = old.join(new.select(partition).distinct(), partition, "left_semi").unionByName(new, allowMissingColumns=True)
    staged = scratch_path(spark, "upsert")
    merge(rows).write.parquet(staged)
    write_partitions(spark.read.parquet(staged), path, [partition])


def read_text_files(spark: SparkSession, folder: str, glob: str = "*.xml") -> DataFrame:
    """One row per file: ``file_name`` and the whole text as ``xml``."""
    return (spark.read.option("wholetext", "true").option("pathGlobFilter", glob)
            .text(folder)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("xml")))
