"""Rank-based model evaluation: Gini/AUC, ROC, precision-recall, lift, KS, quantile bins, PSI, IV.

Every operator takes ``by`` columns, so one pass serves every month or segment instead
of a rescan per group. Global orders use :mod:`credere.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credere.functions.columns import safe_div
from credere.operators.ordering import cumulative, ntile_from_position, positions
from credere.operators.quantiles import exact_quantiles
from credere.session import written_once


def score_counts(df: DataFrame, by: list[str], target: str, score: str) -> DataFrame:
    """Bads, goods and rows per distinct score (map-side combined)."""
    y = F.col(target).cast("long")
    return (df.filter(F.col(score).isNotNull() & F.col(target).isNotNull())
            .groupBy(*by, score)
            .agg(F.sum(y).alias("_bad"), F.sum(1 - y).alias("_good"), F.count(F.lit(1)).alias("_n")))


def auc_by(df: DataFrame, by: list[str], target: str, score: str) -> DataFrame:
    """rows, bads, auc and gini per group.

    AUC counts each (bad, good) pair with the bad scored higher as 1 and a tie as 1/2;
    gini = 2 * AUC - 1; both null when a class is absent.
    """
    return auc_of_counts(score_counts(df, by, target, score), by, score)


def auc_of_counts(counts: DataFrame, by: list[str], score: str) -> DataFrame:
    """As :func:`auc_by`, from the output of :func:`score_counts`."""
    c = cumulative(counts, by, score, ["_good"])
    c = c.withColumn("_credit", F.col("_bad") * (F.col("cum__good") - F.col("_good") + F.col("_good") / 2.0))
    agg = c.groupBy(*by).agg(F.sum("_n").alias("rows"), F.sum("_bad").alias("bads"),
                             F.sum("_good").alias("_goods"), F.sum("_credit").alias("_credit"))
    auc = F.when((F.col("bads") > 0) & (F.col("_goods") > 0),
                 F.col("_credit") / (F.col("bads") * F.col("_goods")))
    return (agg.withColumn("auc", auc).withColumn("gini", 2 * F.col("auc") - 1)
            .drop("_goods", "_credit"))


def curve_points(df: DataFrame, by: list[str], target: str, score: str) -> DataFrame:
    """Per distinct threshold t (score): tp, fp, n_above (rows with s >= t), bads/goods at t,
    and group totals; the basis of ROC and precision-recall curves."""
    counts = score_counts(df, by, target, score)
    c = cumulative(counts, by, score, ["_bad", "_good", "_n"], descending=True)
    if by:
        c = c.join(counts.groupBy(*by).agg(F.sum("_bad").alias("_B"), F.sum("_good").alias("_G")), by)
    else:
        c = c.withColumn("_B", counts.select(F.sum("_bad")).scalar()).withColumn(
            "_G", counts.select(F.sum("_good")).scalar())
    return c.select(*by, F.col(score).alias("threshold"), F.col("cum__bad").alias("tp"),
                    F.col("cum__good").alias("fp"), F.col("cum__n").alias("n_above"),
                    F.col("_bad").alias("bads_at"), F.col("_n").alias("n_at"), "_B", "_G")


def roc_curve(df: DataFrame, target: str, score: str, by: list[str] | None = None) -> DataFrame:
    by = by or []
    c = curve_points(df, by, target, score)
    return c.select(*by, "threshold", "tp", "fp",
                    safe_div(F.col("tp").cast("double"), F.col("_B")).alias("tpr"),
                    safe_div(F.col("fp").cast("double"), F.col("_G")).alias("fpr"))


def best_cutoffs(roc: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Youden threshold (max tpr - fpr) and balance threshold (min |tpr - (1 - fpr)|);
    ties go to the highest threshold."""
    by = by or []
    j = F.struct((F.col("tpr") - F.col("fpr")).alias("v"), F.col("threshold").alias("t"),
                 "tpr", "fpr")
    b = F.struct((-F.abs(F.col("tpr") - (1 - F.col("fpr")))).alias("v"), F.col("threshold").alias("t"),
                 "tpr", "fpr")
    agg = roc.groupBy(*by).agg(F.max(j).alias("_y"), F.max(b).alias("_b"))
    return agg.select(*by, F.col("_y.t").alias("youden_threshold"), F.col("_y.tpr").alias("youden_tpr"),
                      F.col("_y.fpr").alias("youden_fpr"), F.col("_b.t").alias("balance_threshold"),
                      F.col("_b.tpr").alias("balance_tpr"), F.col("_b.fpr").alias("balance_fpr"))


def precision_recall(df: DataFrame, target: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Curve per distinct threshold (descending), average precision (step sum) and the
    trapezoid area starting at (recall 0, precision of the highest threshold)."""
    by = by or []
    c = curve_points(df, by, target, score)
    prec = F.col("tp") / F.col("n_above")
    rec = safe_div(F.col("tp").cast("double"), F.col("_B"))
    prev_n = F.col("n_above") - F.col("n_at")
    prev_tp = F.col("tp") - F.col("bads_at")
    prev_prec = F.when(prev_n > 0, prev_tp / prev_n).otherwise(prec)
    prev_rec = safe_div(prev_tp.cast("double"), F.col("_B"))
    c = c.select(*by, "threshold", prec.alias("precision"), rec.alias("recall"),
                 ((rec - prev_rec) * prec).alias("_ap"),
                 ((rec - prev_rec) * (prec + prev_prec) / 2).alias("_tz"))
    if by:
        summ = c.groupBy(*by).agg(F.sum("_ap").alias("average_precision"), F.sum("_tz").alias("pr_auc"))
        return c.join(summ, by).drop("_ap", "_tz")
    return (c.withColumn("average_precision", c.select(F.sum("_ap")).scalar())
            .withColumn("pr_auc", c.select(F.sum("_tz")).scalar()).drop("_ap", "_tz"))


def score_buckets(df: DataFrame, target: str, score: str, key: str, n: int = 10,
                  by: list[str] | None = None) -> DataFrame:
    """Equal-size buckets over (score desc, key asc): bucket 1 is riskiest; sizes differ by
    at most one with the larger first. Returns the rows with ``bucket``."""
    by = by or []
    base = df.filter(F.col(score).isNotNull())
    p = positions(base, by, score, key, descending=True)
    if by:
        p = p.join(base.groupBy(*by).agg(F.count(F.lit(1)).alias("_total")), by)
    else:
        p = p.withColumn("_total", base.select(F.count(F.lit(1))).scalar())
    return p.withColumn("bucket", ntile_from_position("_pos", "_total", n)).drop("_pos", "_total")


def lift_table(df: DataFrame, target: str, score: str, key: str, n: int = 10,
               by: list[str] | None = None) -> DataFrame:
    by = by or []
    b = score_buckets(df, target, score, key, n, by)
    y = F.col(target).cast("long")
    g = b.groupBy(*by, "bucket").agg(F.min(score).alias("min_score"), F.max(score).alias("max_score"),
                                     F.count(F.lit(1)).alias("total"), F.sum(y).alias("bads"),
                                     F.sum(1 - y).alias("goods"))
    wt = Window.partitionBy(*by) if by else Window.partitionBy()
    wc = wt.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    B, G, N = F.sum("bads").over(wt), F.sum("goods").over(wt), F.sum("total").over(wt)
    g = (g.withColumn("bad_share", safe_div(F.col("bads").cast("double"), B))
         .withColumn("good_share", safe_div(F.col("goods").cast("double"), G))
         .withColumn("row_share", safe_div(F.col("total").cast("double"), N))
         .withColumn("cum_bad_share", safe_div(F.sum("bads").over(wc).cast("double"), B))
         .withColumn("cum_good_share", safe_div(F.sum("goods").over(wc).cast("double"), G))
         .withColumn("_cum_row_share", safe_div(F.sum("total").over(wc).cast("double"), N)))
    return (g.withColumn("lift", F.bround(safe_div(F.col("bad_share"), F.col("row_share")), 3))
            .withColumn("cum_lift", F.bround(safe_div(F.col("cum_bad_share"), F.col("_cum_row_share")), 3))
            .drop("_cum_row_share"))


def ks_table(df: DataFrame, target: str, score: str, key: str, n: int = 10,
             by: list[str] | None = None) -> DataFrame:
    by = by or []
    lt = lift_table(df, target, score, key, n, by)
    ks = 100 * F.bround(F.col("cum_bad_share") - F.col("cum_good_share"), 3)
    t = lt.select(*by, "bucket", "cum_bad_share", "cum_good_share", ks.alias("ks"))
    wt = Window.partitionBy(*by) if by else Window.partitionBy()
    first_max = F.min(F.when(F.col("ks") == F.max("ks").over(wt), F.col("bucket"))).over(wt)
    return t.withColumn("is_max", F.col("bucket") == first_max)


def quantile_edges(df: DataFrame, col: str, n: int = 10, by: list[str] | None = None,
                   exact: bool = True) -> DataFrame:
    """Edges at the 0, 1/n, ..., 1 quantiles (linear interpolation), duplicates dropped."""
    by = by or []
    probs = [i / n for i in range(n + 1)]
    if exact:
        return exact_quantiles(df, [col], probs, by).select(*by, F.array_distinct("quantiles").alias("edges"))
    q = F.percentile_approx(F.col(col), F.array(*map(F.lit, probs)), 10000)
    return df.filter(F.col(col).isNotNull()).groupBy(*by).agg(F.array_distinct(q).alias("edges"))


def assign_quantile_bins(df: DataFrame, col: str, edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """bin = 1 + number of inner edges strictly below the value (right-closed bins, lowest
    edge in bin 1); ``lower``/``upper`` are the bin's edges. Null values get a null bin."""
    by = by or []
    x = df.join(edges, by, "left") if by else df.withColumn("edges", edges.select("edges").scalar())
    inner = F.slice("edges", 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    b = F.when(F.col(col).isNotNull(),
               (1 + F.size(F.filter(inner, lambda e: e < F.col(col)))).cast("int"))
    x = x.withColumn("bin", b)
    return (x.withColumn("lower", F.when(F.col("bin").isNotNull(), F.element_at("edges", F.col("bin"))))
            .withColumn("upper", F.when(F.col("bin").isNotNull(),
                                        F.coalesce(F.try_element_at("edges", F.col("bin") + 1),
                                                   F.element_at("edges", F.col("bin")))))
            .drop("edges"))


def equal_width_bin(x, lo, hi, n: int = 10):
    """1 + floor(n (x - lo) / (hi - lo)) with x = hi in bin n; all in bin 1 when hi = lo."""
    raw = 1 + F.floor(n * (x - lo) / F.when(hi != lo, hi - lo))
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(n))).cast("int")


def psi_table(baseline: DataFrame, current: DataFrame, col: str, n: int = 10, floor: float = 0.001) -> DataFrame:
    """Population stability on equal-width bins of the baseline range.

    Baseline bins are left-closed with the last closed at the maximum. Current rows outside
    the range count in the current total but in no bin. Zero shares on either side become
    ``floor``; contribution = (c - b) ln(c / b).
    """
    spark = baseline.sparkSession
    b = baseline.filter(F.col(col).isNotNull())
    cur = current.filter(F.col(col).isNotNull())
    lo, hi = b.select(F.min(col)).scalar(), b.select(F.max(col)).scalar()
    nb = b.select(F.count(F.lit(1))).scalar()
    w = (hi - lo) / n
    bins = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    bins = bins.select("bin", (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
                       nb.alias("nb"))
    bb = (b.withColumn("bin", equal_width_bin(F.col(col), lo, hi, n))
          .groupBy("bin").agg(F.count(F.lit(1)).alias("baseline_count")))
    inside = (F.col(col) >= lo) & (F.col(col) <= hi)
    cc = cur.withColumn("bin", F.when(inside, equal_width_bin(F.col(col), lo, hi, n)))
    ccount = cc.filter(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("current_count"))
    t = (bins.join(bb, "bin", "left").join(ccount, "bin", "left")
         .withColumn("nc", cc.select(F.count(F.lit(1))).scalar())
         .withColumn("out_of_range", cc.select(F.count_if(F.col("bin").isNull())).scalar())
         .withColumn("baseline_count", F.coalesce("baseline_count", F.lit(0)))
         .withColumn("current_count", F.coalesce("current_count", F.lit(0))))
    bs = safe_div(F.col("baseline_count").cast("double"), F.col("nb"))
    cs = safe_div(F.col("current_count").cast("double"), F.col("nc"))
    t = (t.withColumn("baseline_share", F.when(bs == 0, floor).otherwise(bs))
         .withColumn("current_share", F.when(cs == 0, floor).otherwise(cs))
         .withColumn("contribution", (F.col("current_share") - F.col("baseline_share"))
                     * F.log(F.col("current_share") / F.col("baseline_share"))))
    total = Window.partitionBy()
    return t.withColumn("psi", F.sum("contribution").over(total)).select(
        "bin", "lower", "upper", "baseline_count", "current_count", "baseline_share", "current_share",
        "contribution", "psi", "out_of_range")


def woe_table(binned: DataFrame, target: str, by: list[str], bin_col: str = "bin") -> DataFrame:
    """Per bin: goods, bads, shares of the group's goods and bads and woe = ln(good/bad share),
    null when a share is 0."""
    y = F.col(target).cast("long")
    g = binned.groupBy(*by, bin_col).agg(F.sum(1 - y).alias("goods"), F.sum(y).alias("bads"))
    wt = Window.partitionBy(*by) if by else Window.partitionBy()
    g = (g.withColumn("good_share", safe_div(F.col("goods").cast("double"), F.sum("goods").over(wt)))
         .withColumn("bad_share", safe_div(F.col("bads").cast("double"), F.sum("bads").over(wt))))
    ok = (F.col("good_share") > 0) & (F.col("bad_share") > 0)
    return g.withColumn("woe", F.when(ok, F.log(F.col("good_share") / F.col("bad_share"))))


def rank_power(df: DataFrame, target: str, by: str, scale: str, n: int = 10) -> DataFrame:
    """rows, bads, IV over rank bins and Gini of the raw value, per ``feature`` and ``by``.

    ``df`` is long: feature, value, target, a population (``by``) and ``scale``, the population that sets
    its bins. There, the bin of a value is the share of values at most as large, in n-ths, rounded up.
    A bin without goods or bads adds nothing to the IV; IV and Gini are null when a class is absent.
    Rows are counted per distinct value before anything is ordered or joined.
    """
    counts = written_once(score_counts(df, ["feature", by, scale], target, "value"))
    own = counts.filter(F.col(by) == F.col(scale)).select("feature", scale, "value", "_n")
    size = own.groupBy("feature", scale).agg(F.sum("_n").alias("_size"))
    bins = (cumulative(own, ["feature", scale], "value", ["_n"]).join(size, ["feature", scale])
            .select("feature", scale, "value", F.expr(f"({n} * cum__n + _size - 1) div _size").alias("bin")))
    per_bin = (counts.join(bins, ["feature", scale, "value"]).groupBy("feature", by, "bin")
               .agg(F.sum("_good").alias("goods"), F.sum("_bad").alias("bads")))
    everything = Window.partitionBy("feature", by)
    good = safe_div(F.col("goods").cast("double"), F.sum("goods").over(everything))
    bad = safe_div(F.col("bads").cast("double"), F.sum("bads").over(everything))
    iv = (per_bin.select("feature", by, good.alias("g"), bad.alias("b")).groupBy("feature", by)
          .agg(F.sum(F.when((F.col("g") > 0) & (F.col("b") > 0), (F.col("g") - F.col("b")) * F.log(F.col("g") / F.col("b")))
                     .otherwise(0.0)).alias("iv")))
    power = auc_of_counts(counts, ["feature", by], "value").join(iv, ["feature", by])
    return power.select("feature", by, "rows", "bads", F.when(F.col("gini").isNotNull(), F.col("iv")).alias("iv"), "gini")


def log_loss_expr(target: str, score: str, eps: float = 1e-15):
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(target).cast("double")
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))
