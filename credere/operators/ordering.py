"""Running totals and row positions in a global order, without one partition per group.

A plain window ``partitionBy(group).orderBy(x)`` sends a whole group to one task. Here the
ordered column is first cut into ranges by approximate quantiles per group, running sums
are taken inside each (group, range) partition, and the totals of lower ranges are added
as offsets from a small per-range table. Results are exact; only the cut points are
approximate, which affects balance, not correctness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credere.session import written_once


def cumulative(df: DataFrame, by: list[str], order: str, values: list[str], *, descending: bool = False,
               tiebreak: list[str] | None = None, bucket_by: list[str] | None = None, buckets: int | None = None,
               prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><v>`` = running sum of each value over ``order`` within ``by`` (inclusive).

    Without ``tiebreak``, rows tied on ``order`` share one running sum that includes all of
    them (a range frame). ``bucket_by`` (a prefix of ``by``) names the groups whose
    quantiles cut the ranges; by default ``by`` itself. There are as many ranges as shuffle partitions (32 at
    least), so they grow with the cluster. The rows are written once to the checkpoint folder, since they are read
    for the cuts, the sums and the totals.
    """
    by = list(by)
    spark = df.sparkSession
    buckets = buckets or max(32, min(2000, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    work = written_once(df)
    if not by:
        work = work.withColumn("_grp", F.lit(0))
        by = ["_grp"]
    bb = list(bucket_by) if bucket_by is not None else by
    if not bb:
        work = work.withColumn("_bgrp", F.lit(0))
        bb = ["_bgrp"]
    okey = F.col(order).cast("double")
    work = work.withColumn("_o", -okey if descending else okey)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = work.groupBy(*bb).agg(F.percentile_approx("_o", probs, 10000).alias("_b"))
    work = (work.join(bounds, bb, "left")
            .withColumn("_k", F.coalesce(F.size(F.filter("_b", lambda b: b < F.col("_o"))), F.lit(0)))
            .drop("_b"))
    oc = F.col(order).desc() if descending else F.col(order).asc()
    if tiebreak:
        w = (Window.partitionBy(*by, "_k").orderBy(oc, *[F.col(t) for t in tiebreak])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        w = (Window.partitionBy(*by, "_k").orderBy(F.col("_o"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    for v in values:
        work = work.withColumn("_l_" + v, F.sum(v).over(w))
    totals = work.groupBy(*by, "_k").agg(*[F.sum(v).alias("_t_" + v) for v in values])
    wo = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_k", *[F.coalesce(F.sum("_t_" + v).over(wo), F.lit(0)).alias("_off_" + v)
                                         for v in values])
    out = work.join(offsets, by + ["_k"])
    for v in values:
        out = out.withColumn(prefix + v, F.col("_l_" + v) + F.col("_off_" + v))
    drop = ["_o", "_k"] + ["_l_" + v for v in values] + ["_off_" + v for v in values]
    out = out.drop(*drop)
    for helper in ("_grp", "_bgrp"):
        if helper in out.columns:
            out = out.drop(helper)
    return out


def positions(df: DataFrame, by: list[str], score: str, key: str, descending: bool = True,
              buckets: int | None = None) -> DataFrame:
    """Add ``_pos`` = 0-based position of each row within ``by`` ordered by (score, key asc).

    Rows with a null score must be removed first. Heavy ties on the score are split by
    key ranges, so a tied value holding many rows is not ranked in one task.
    """
    counts = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_n"))
    c = cumulative(counts, by, score, ["_n"], descending=descending, buckets=buckets)
    c = c.select(*by, score, (F.col("cum__n") - F.col("_n")).alias("_before"))
    rows = df.join(c, by + [score]).withColumn("_one", F.lit(1))
    ranked = cumulative(rows, by + [score], key, ["_one"], bucket_by=by, tiebreak=[key], buckets=buckets)
    return (ranked.withColumn("_pos", F.col("_before") + F.col("cum__one") - 1)
            .drop("_before", "_one", "cum__one"))


def ntile_from_position(pos: str, total: str, n: int):
    """Bucket 1..n of a 0-based position, sizes differing by at most one, larger first."""
    p, t = F.col(pos), F.col(total)
    q = F.floor(t / n)
    r = t - q * n
    big = r * (q + 1)
    return (F.when(p < big, F.floor(p / (q + 1)) + 1)
            .otherwise(r + F.floor(F.try_divide(p - big, q)) + 1)).cast("int")
