"""Map-grid jobs: grid dimension, density cells, published score history and current tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators.cases import pick_per_key
from credere.plans.common import CASES_CTE_SQL, GRID_LATEST_CTE_SQL, cases, table
from credere.sources.tables import upsert_partitions, write_partitions, write_snapshot

# Scores given to a grid with no published value: the scorecard outputs of an unscored grid
# for existing and new-to-credit customers, and the default monthly income.
DEFAULT_SCORE_EXISTING = 0.05909955379812824
DEFAULT_SCORE_NEW = 0.08894919166065231
DEFAULT_INCOME = 18646.0


def latest_publication(grid_history: DataFrame) -> DataFrame:
    """One row per (grid, month): the latest published_at; ``versions`` = distinct publications."""
    g = (grid_history.groupBy("grid_id", "month")
         .agg(F.max(F.struct("published_at", "score_existing", "score_new", "income")).alias("_l"),
              F.count_distinct("published_at").cast("int").alias("versions")))
    return g.select("grid_id", "month", "_l.published_at", "_l.score_existing", "_l.score_new", "_l.income", "versions")


def centroids(cases_df: DataFrame) -> DataFrame:
    """Mean latitude and longitude of each grid's geocoded cases."""
    c = cases_df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("grid_id").isNotNull())
    return c.groupBy("grid_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("cases"))


def grid_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroids(cases(spark, data_dir))


GRID_CENTROIDS_SQL = f"""WITH {CASES_CTE_SQL}
SELECT grid_id, avg(lat) AS lat, avg(lon) AS lon, count(*) AS cases FROM cases
WHERE lat IS NOT NULL AND lon IS NOT NULL AND grid_id IS NOT NULL GROUP BY grid_id"""


def density_grid(spark: SparkSession, data_dir: str, scale: int = 10000, cell_units: int = 100) -> DataFrame:
    """Application and default counts per 0.01-degree cell, computed on integer coordinates."""
    c = cases(spark, data_dir).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("matured_120") == 1))
    cy = F.floor(F.round(F.col("lat") * scale).cast("long") / cell_units)
    cx = F.floor(F.round(F.col("lon") * scale).cast("long") / cell_units)
    g = c.groupBy(cy.alias("cell_y"), cx.alias("cell_x")).agg(
        F.count(F.lit(1)).alias("cases"), F.sum(F.col("fstqpd30").cast("long")).alias("bads"))
    k = scale / cell_units
    return g.select("cell_y", "cell_x", (F.col("cell_y") / k).alias("lat0"), (F.col("cell_x") / k).alias("lon0"),
                    "cases", "bads", (F.col("bads") / F.col("cases")).alias("bad_rate"))


DENSITY_GRID_SQL = f"""WITH {CASES_CTE_SQL},
c AS (SELECT floor(CAST(round(lat * 10000) AS BIGINT) / 100)::BIGINT AS cell_y,
             floor(CAST(round(lon * 10000) AS BIGINT) / 100)::BIGINT AS cell_x, fstqpd30
      FROM cases WHERE lat IS NOT NULL AND lon IS NOT NULL AND matured_120 = 1)
SELECT cell_y, cell_x, cell_y / 100 AS lat0, cell_x / 100 AS lon0, count(*) AS cases, sum(fstqpd30)::BIGINT AS bads,
       sum(fstqpd30) / count(*) AS bad_rate FROM c GROUP BY cell_y, cell_x"""


def grid_score_publish(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert published grid scores into the history, latest publication winning.

    With ``table_path`` the publications are merged into the history there, partitioned by month:
    grids that are not published again stay, and publishing the same rows again changes nothing.
    """
    h = table(spark, data_dir, "grid_history")
    if table_path:
        upsert_partitions(h.withColumn("score_month", F.col("month")), table_path, "score_month", lambda rows: rows.distinct())
        h = spark.read.parquet(table_path).drop("score_month")
    return latest_publication(h)


GRID_SCORE_PUBLISH_SQL = """SELECT grid_id, month, max(published_at) AS published_at,
  arg_max(score_existing, published_at) AS score_existing, arg_max(score_new, published_at) AS score_new,
  arg_max(income, published_at) AS income, count(DISTINCT published_at)::INTEGER AS versions
FROM grid_history GROUP BY grid_id, month"""


def current_scores(history: DataFrame, grids: DataFrame) -> DataFrame:
    """Every grid's values from the history's latest month (table-wide), else the defaults."""
    latest_month = history.select(F.max("month")).scalar()
    cur = history.filter(F.col("month") == latest_month).select(
        "grid_id", F.col("score_existing").alias("_se"), F.col("score_new").alias("_sn"), F.col("income").alias("_inc"))
    j = grids.join(cur, "grid_id", "left")
    return j.select("grid_id", F.coalesce("_se", F.lit(DEFAULT_SCORE_EXISTING)).alias("score_existing"),
                    F.coalesce("_sn", F.lit(DEFAULT_SCORE_NEW)).alias("score_new"),
                    F.coalesce("_inc", F.lit(DEFAULT_INCOME)).alias("income"),
                    (F.col("_se").isNull() | F.col("_sn").isNull() | F.col("_inc").isNull()).alias("defaulted"))


def current_grid_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current score tables for all known grids. With ``out_dir`` the three current tables
    (existing-customer score, new-to-credit score, income) are replaced in full."""
    h = latest_publication(table(spark, data_dir, "grid_history"))
    apps = table(spark, data_dir, "applications").filter(F.col("grid_id").isNotNull()).select("grid_id")
    grids = apps.unionByName(h.select("grid_id")).distinct()
    cur = current_scores(h, grids)
    if out_dir:
        for name in ("score_existing", "score_new", "income"):
            write_snapshot(cur.select("grid_id", name), os.path.join(out_dir, f"current_{name}"))
    return cur


CURRENT_GRID_SCORES_SQL = f"""WITH {GRID_LATEST_CTE_SQL},
g AS (SELECT grid_id FROM applications WHERE grid_id IS NOT NULL UNION SELECT grid_id FROM gh),
c AS (SELECT * FROM gh WHERE month = (SELECT max(month) FROM gh))
SELECT g.grid_id, coalesce(c.score_existing, {DEFAULT_SCORE_EXISTING}) AS score_existing,
       coalesce(c.score_new, {DEFAULT_SCORE_NEW}) AS score_new, coalesce(c.income, {DEFAULT_INCOME}) AS income,
       (c.score_existing IS NULL OR c.score_new IS NULL OR c.income IS NULL) AS defaulted
FROM g LEFT JOIN c USING (grid_id)"""


def application_grid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case with its grid's published scores for its decision month (null when none)."""
    c = cases(spark, data_dir).select("case_id", "grid_id", "month")
    h = latest_publication(table(spark, data_dir, "grid_history")).select(
        "grid_id", "month", "score_existing", "score_new", "income")
    return c.join(h, ["grid_id", "month"], "left").select("case_id", "grid_id", "month", "score_existing", "score_new", "income")


APPLICATION_GRID_SCORE_SQL = f"""WITH {CASES_CTE_SQL}, {GRID_LATEST_CTE_SQL}
SELECT c.case_id, c.grid_id, c.month, gh.score_existing, gh.score_new, gh.income
FROM cases c LEFT JOIN gh ON c.grid_id = gh.grid_id AND c.month = gh.month"""

# Half-year upload ranges: label, first month, last month.
EXPORT_RANGES = [("2018H2", "2018-07-01", "2018-12-01"), ("2019H1", "2019-01-01", "2019-06-01"),
                 ("2019H2", "2019-07-01", "2019-12-01")]


def score_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published scores labelled by half-year range; with ``out_dir`` written as CSV with a
    header, one folder per range, a rerun replacing only its ranges' files."""
    h = latest_publication(table(spark, data_dir, "grid_history"))
    label = None
    for name, lo, hi in EXPORT_RANGES:
        cond = F.col("month").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        label = F.when(cond, name) if label is None else label.when(cond, name)
    out = (h.withColumn("range_label", label).filter(F.col("range_label").isNotNull())
           .select("range_label", "grid_id", "month", "score_existing", "score_new", "income"))
    if out_dir:
        write_partitions(out, out_dir, ["range_label"], fmt="csv")
    return out


SCORE_EXPORT_SQL = f"""WITH {GRID_LATEST_CTE_SQL}
SELECT * FROM (SELECT CASE WHEN month BETWEEN DATE '2018-07-01' AND DATE '2018-12-01' THEN '2018H2'
  WHEN month BETWEEN DATE '2019-01-01' AND DATE '2019-06-01' THEN '2019H1'
  WHEN month BETWEEN DATE '2019-07-01' AND DATE '2019-12-01' THEN '2019H2' END AS range_label,
  grid_id, month, score_existing, score_new, income FROM gh) WHERE range_label IS NOT NULL"""


def history_at(cases_df: DataFrame, history: DataFrame, cols: list[str]) -> DataFrame:
    """Left join cases to the latest publication of their grid and decision month."""
    h = pick_per_key(history, ["grid_id", "month"], ["published_at"], latest=True).select("grid_id", "month", *cols)
    return cases_df.join(h, ["grid_id", "month"], "left")
