"""Inputs shared by the jobs: the case table and cross-check SQL for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credere.operators.cases import first_approved
from credere.session import scratch_path
from credere.sources.tables import read_table

TARGETS = ["fpd30", "fspd30", "fstpd30", "fstqpd30"]

# DuckDB cross-check for the case table (first approved record per case).
CASES_CTE_SQL = """cases AS (
  SELECT * EXCLUDE (status, _rn),
         CASE WHEN bureau_score < 300 THEN 'NTC' WHEN bureau_score >= 300 THEN 'Others' END AS segment,
         CAST(date_trunc('month', decision_date) AS DATE) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY record_ts, record_id) AS _rn
        FROM applications WHERE status = 'APPROVED') t
  WHERE _rn = 1)"""

# DuckDB cross-check: latest publication per grid and month.
GRID_LATEST_CTE_SQL = """gh AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY grid_id, month ORDER BY published_at DESC) AS _rn
    FROM grid_history) t WHERE _rn = 1)"""

# DuckDB cross-check: unsigned 64-bit key from the first 16 hex digits of md5.
def md5_key_sql(expr: str) -> str:
    return f"CAST(('0x' || substr(md5({expr}), 1, 16)) AS UBIGINT)"


# Free-text application columns; most jobs never read them, so the case table leaves them
# out unless asked and the Parquet scan skips them.
TEXT_COLUMNS = ["phone", "street_number", "street", "locality", "district", "postcode", "declared_income",
                "verified_income"]


# Columns every case extract needs: the pick order, the approval filter, month and segment.
CASE_KEYS = ["case_id", "record_ts", "record_id", "status", "decision_date", "bureau_score"]


def cases(spark: SparkSession, data_dir: str, text: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The case table (first approved record per case); ``text`` keeps the free-text columns,
    and ``columns`` narrows the extract (and so the Parquet scan) to what a job reads."""
    apps = read_table(spark, data_dir, "applications")
    if columns is not None:
        apps = apps.select(*dict.fromkeys(CASE_KEYS + list(columns)))
    elif not text:
        apps = apps.drop(*TEXT_COLUMNS)
    return first_approved(apps)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def written(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """``df`` written as Parquet to ``path`` (a new folder under the checkpoint root, if none is given) and read back."""
    path = path or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
