"""Exact quantiles of whole tables and large groups.

Spark's exact percentile gathers all values of a group in one task. Here a sketch first narrows each
quantile to a slice of values that surely holds it; then only that slice is counted value by value, and
everything below it as one number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # the sketch's ranks are at most a share 1 / ACCURACY of the rows off


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], by: list[str] | None = None) -> DataFrame:
    """(by, column, n, quantiles): the quantiles at position p * (n - 1) of each group's n values, interpolated linearly.

    Nulls do not count; a group without values has no row.
    """
    keys = [*(by or []), "column"]
    long = df.select(*keys[:-1], F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
                     .alias("c")).select(*keys[:-1], "c.*").filter("value is not null")
    margin, infinite = 4 / ACCURACY, float("inf")
    ends = F.array(*[F.lit(min(max(p + side, 0.0), 1.0)) for p in probs for side in (-margin, margin)])
    sketch = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", ends, ACCURACY).alias("_e"))
    slices = F.array(*[F.struct(F.lit(-infinite).alias("low") if p <= margin else F.col("_e")[2 * i].alias("low"),
                                F.lit(infinite).alias("high") if p >= 1 - margin else F.col("_e")[2 * i + 1].alias("high")) for i, p in enumerate(probs)])
    # a margin must be several rows, so small groups are counted whole
    whole = F.array(F.struct(F.lit(-infinite).alias("low"), F.lit(infinite).alias("high")))
    found = long.join(sketch.select(*keys, "n", F.when(F.col("n") <= ACCURACY, whole).otherwise(slices).alias("_s")), keys)
    value = F.col("value")
    inside = F.exists("_s", lambda s: (value >= s["low"]) & (value <= s["high"]))
    below = F.array_max(F.transform(F.filter("_s", lambda s: s["high"] < value), lambda s: s["high"]))
    # what lies between two slices is one entry just above the lower slice
    counts = (found.select(*keys, "n", inside.alias("_in"), F.when(inside, value).otherwise(F.coalesce(below, F.lit(-infinite))).alias("_at"))
              .groupBy(*keys, "n", "_at", "_in").agg(F.count(F.lit(1)).alias("_k")))
    counts = counts.withColumn("_upto", F.sum("_k").over(Window.partitionBy(*keys).orderBy("_at", F.desc("_in")).rowsBetween(Window.unboundedPreceding, 0)))

    # the two neighbours of each quantile's position, as ranks from 0
    positions = [F.lit(p) * (F.col("n") - 1) for p in probs]
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), side(r).alias("r")) for i, r in enumerate(positions) for side in (F.floor, F.ceil)])
    hit = F.filter(wanted, lambda w: (w["r"] >= F.col("_upto") - F.col("_k")) & (w["r"] < F.col("_upto")))
    picked = counts.select(*keys, "n", "_at", F.explode(F.array_distinct(hit)).alias("w")).groupBy(*keys, "n").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("w.i", "w.r"), "_at"))).alias("_v"))

    def quantile(i: int, r: Column) -> Column:
        a, b = (F.col("_v")[F.struct(F.lit(i).alias("i"), side.alias("r"))] for side in (F.floor(r), F.ceil(r)))
        return F.when(a == b, a).otherwise((F.ceil(r) - r) * a + (r - F.floor(r)) * b)

    return picked.select(*keys, "n", F.array(*[quantile(i, r) for i, r in enumerate(positions)]).alias("quantiles"))


def exact_quantile(df: DataFrame, column: str, p: float) -> DataFrame:
    """One row with one quantile of a whole column; no row if it holds no value."""
    return exact_quantiles(df, [column], [p]).select(F.col("quantiles")[0].alias(column))
