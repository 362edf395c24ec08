"""Weight of evidence of text predictors: categories with similar bad rates share a group."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.plans.common import cases, table
from credere.plans.debit import SLOTS
from credere.plans.selection import merge_small

MISSING, RARE = "(missing)", "(rare)"


def category(text: Column) -> Column:
    """A text as a category: case and outer blanks do not count, and nothing is left of a missing one."""
    plain = F.upper(F.trim(text))
    return F.when(F.coalesce(plain, F.lit("")) == "", F.lit(MISSING)).otherwise(plain)


def category_counts(rows: DataFrame, predictors: list[str], target: str, min_rows: int) -> DataFrame:
    """(predictor, category, rows, bads); categories with fewer than ``min_rows`` rows count as one."""
    long = rows.select(F.col(target).cast("long").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(p).alias("predictor"), category(F.col(p)).alias("category")) for p in predictors])).alias("c"))
    counts = long.groupBy("c.predictor", "c.category").agg(F.count(F.lit(1)).alias("rows"), F.sum("y").alias("bads"))
    name = F.when((F.col("rows") < min_rows) & (F.col("category") != MISSING), F.lit(RARE)).otherwise(F.col("category"))
    return counts.groupBy("predictor", name.alias("category")).agg(F.sum("rows").alias("rows"), F.sum("bads").alias("bads"))


def _grouped(min_share: float, most: int):
    def group(counts: pd.DataFrame) -> pd.DataFrame:
        known = counts[counts["category"] != MISSING].assign(rate=lambda d: d["bads"] / d["rows"])
        known = known.iloc[sorted(range(len(known)), key=lambda i: (known["rate"].iloc[i], known["category"].iloc[i].encode()))]
        bins = [[i, i, n, b] for i, (n, b) in enumerate(zip(known["rows"].tolist(), known["bads"].tolist()))]
        place = {c: i for i, c in enumerate(known["category"])}
        bins = merge_small(bins, min_share * sum(b[2] for b in bins), most)
        goods, bads = (counts["rows"] - counts["bads"]).sum(), counts["bads"].sum()
        missing = counts[counts["category"] == MISSING]
        groups = [(0, missing["rows"].sum(), missing["bads"].sum())] + [(i + 1, b[2], b[3]) for i, b in enumerate(bins)]
        woe = {g: math.log((n - b) / goods / (b / bads)) if b and n > b else None for g, n, b in groups}
        of = {c: next(i + 1 for i, b in enumerate(bins) if b[0] <= at <= b[1]) for c, at in place.items()}
        found = [of.get(c, 0) for c in counts["category"]]
        return pd.DataFrame({"predictor": counts["predictor"], "category": counts["category"], "group": found, "rows": counts["rows"],
                             "bads": counts["bads"], "woe": [woe[g] for g in found]}).astype({"woe": "float64"})

    return group


def fit_category_groups(rows: DataFrame, predictors: list[str], target: str, min_rows: int = 30, min_share: float = 0.05, most: int = 3) -> DataFrame:
    """Groups of each predictor's categories, from 1 with the lowest bad rate; missing text is group 0.

    Categories stand in order of bad rate. The smallest group merges into the neighbour with the closer bad rate until
    each holds ``min_share`` of the rows that are not missing and at most ``most`` groups are left. ``rows`` and ``bads``
    are the category's own, ``woe`` is its group's (null if the group has no bads or no goods).
    """
    counts = category_counts(rows, predictors, target, min_rows)
    return counts.groupBy("predictor").applyInPandas(
        _grouped(min_share, most), "predictor string, category string, group int, rows long, bads long, woe double")


def apply_category_groups(rows: DataFrame, groups: DataFrame, predictors: list[str]) -> DataFrame:
    """Adds ``woe_<predictor>``; texts that the fit did not know count as rare, and without rare ones as null."""
    for p in predictors:
        known = groups.filter(F.col("predictor") == p).select(F.col("category").alias("_c"), F.col("woe").alias("_w"), F.lit(True).alias("_known"))
        rare = known.filter(F.col("_c") == RARE).agg(F.max("_w").alias("_rare"))
        rows = (rows.withColumn("_c", category(F.col(p))).join(known, "_c", "left").join(F.broadcast(rare))
                .withColumn(f"woe_{p}", F.when(F.col("_known"), F.col("_w")).otherwise(F.col("_rare"))).drop("_c", "_w", "_known", "_rare"))
    return rows


def woe_category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the status codes and reason texts of earlier debit attempts, by later default of the case."""
    matured = cases(spark, data_dir, columns=["matured_120", "fstqpd60"]).filter("matured_120 = 1").select("case_id", "fstqpd60")
    predictors = [f"{kind}_{i}" for kind in ("code", "reason") for i in range(1, SLOTS + 1)]
    attempts = table(spark, data_dir, "debit_history").select("case_id", *predictors)
    return fit_category_groups(attempts.join(matured, "case_id"), predictors, "fstqpd60")
