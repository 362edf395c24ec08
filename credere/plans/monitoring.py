"""Score monitoring jobs: bad rates, Gini by month and target, curves, lift/KS, bins, PSI, IV.

All jobs start from the case table (first approved record per case). The incumbent score
``risk_score`` is higher for riskier cases; ``fstqpd30`` (30+ days past due within the
first four instalments) is the default target unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.functions.columns import safe_div
from credere.operators import metrics as M
from credere.operators.quantiles import exact_quantile
from credere.plans.common import CASES_CTE_SQL, GRID_LATEST_CTE_SQL, TARGETS, table
from credere.plans.common import cases as _all_cases
from credere.operators.cases import modelling_population as _population, pick_per_key
from credere.session import written_once
from credere.sources.tables import write_partitions

Y, S = "fstqpd30", "risk_score"

# The application columns the monitoring jobs read; the case extract scans only these.
MONITOR_COLUMNS = ["product", "risk_score", "matured_120", "fpd30", "fspd30", "fstpd30", "fstqpd30", "income", "debt",
                   "instalment", "grid_id"]


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_cases(spark, data_dir, columns=MONITOR_COLUMNS)


def _scored(spark, data_dir) -> DataFrame:
    """Matured cases with an incumbent score: the monitoring population."""
    return cases(spark, data_dir).filter((F.col("matured_120") == 1) & F.col(S).isNotNull())


def monthly_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, bads and bad rate of fstqpd30 per decision month and product."""
    c = cases(spark, data_dir)
    return (c.groupBy("month", "product")
            .agg(F.count(F.lit(1)).alias("cases"), F.sum(F.col(Y).cast("long")).alias("bads"),
                 F.count_if(F.col("matured_120") == 1).alias("matured"))
            .withColumn("bad_rate", F.col("bads") / F.col("cases"))
            .select("month", "product", "cases", "bads", "bad_rate", "matured"))


MONTHLY_BAD_RATE_SQL = f"""WITH {CASES_CTE_SQL}
SELECT month, product, count(*) AS cases, sum(fstqpd30)::BIGINT AS bads,
       sum(fstqpd30) / count(*) AS bad_rate, count(*) FILTER (WHERE matured_120 = 1) AS matured
FROM cases GROUP BY month, product"""


def gini_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Gini, rows and bad rate of the incumbent score per product."""
    g = M.auc_by(_scored(spark, data_dir), ["month", "product"], Y, S)
    return g.select("month", "product", "rows", "bads", (F.col("bads") / F.col("rows")).alias("bad_rate"), "gini")


def _auc_sql(rows_cte: str, by: list[str], y: str = "y", s: str = "s") -> str:
    """DuckDB cross-check for AUC with half credit for ties, per group."""
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    part = f"PARTITION BY {g}" if by else ""
    return f"""{rows_cte},
sc AS (SELECT {gsel}{s} AS s, sum({y}) AS b, sum(1 - {y}) AS gd, count(*) AS n FROM r GROUP BY {gsel}{s}),
cu AS (SELECT *, coalesce(sum(gd) OVER ({part} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc),
au AS (SELECT {gsel}sum(n)::BIGINT AS rows, sum(b)::BIGINT AS bads, sum(gd) AS goods,
              sum(b * (below + gd / 2.0)) AS credit FROM cu {('GROUP BY ' + g) if by else ''}),
fin AS (SELECT {gsel}rows, bads, CASE WHEN bads > 0 AND goods > 0 THEN credit / (bads * goods) END AS auc FROM au)"""


GINI_BY_MONTH_SQL = _auc_sql(
    f"WITH {CASES_CTE_SQL}, r AS (SELECT month, product, fstqpd30 AS y, risk_score AS s FROM cases "
    "WHERE matured_120 = 1 AND risk_score IS NOT NULL)", ["month", "product"]
) + "\nSELECT month, product, rows, bads, bads / rows AS bad_rate, 2 * auc - 1 AS gini FROM fin"


def gini_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini of the incumbent score for each repayment target, over all scored cases."""
    c = cases(spark, data_dir).filter(F.col(S).isNotNull())
    long = c.select("case_id", S, *TARGETS).unpivot(["case_id", S], TARGETS, "target", "y")
    return M.auc_by(long, ["target"], "y", S).select("target", "rows", "bads", "auc", "gini")


GINI_OVERALL_SQL = _auc_sql(
    f"WITH {CASES_CTE_SQL}, r AS (UNPIVOT (SELECT case_id, risk_score AS s, fpd30, fspd30, fstpd30, fstqpd30 "
    "FROM cases WHERE risk_score IS NOT NULL) ON fpd30, fspd30, fstpd30, fstqpd30 INTO NAME target VALUE y)",
    ["target"]) + "\nSELECT target, rows, bads, auc, 2 * auc - 1 AS gini FROM fin"

# Days a target needs to mature: 30 DPD within the first 1, 2, 3 or 4 instalments.
MATURITY_DAYS = {"fpd30": 60, "fspd30": 90, "fstpd30": 120, "fstqpd30": 150}


def monthly_gini_monitor(spark: SparkSession, data_dir: str, as_of: str = "2020-03-31",
                         table_path: str | None = None) -> DataFrame:
    """Month-on-month Gini per target, shown once the month's earliest decision has matured.

    When a month qualifies, all its rows count, matured or not. With ``table_path`` the
    rows are written to the monitoring table partitioned by as-of date, replacing a
    previous run for the same date.
    """
    c = cases(spark, data_dir).filter(F.col(S).isNotNull())
    mat = F.create_map(*[x for t, d in MATURITY_DAYS.items() for x in (F.lit(t), F.lit(d))])
    long = (c.select("month", "decision_date", S, *MATURITY_DAYS)
            .unpivot(["month", "decision_date", S], list(MATURITY_DAYS), "target", "y")
            .withColumn("_due", F.date_add("decision_date", mat[F.col("target")])))
    asof = F.lit(as_of).cast("date")
    g = M.auc_by(long, ["month", "target"], "y", S)
    extra = long.groupBy("month", "target").agg(F.count_if(F.col("_due") <= asof).alias("matured_rows"),
                                                F.min("_due").alias("_first_due"))
    out = (g.join(extra, ["month", "target"])
           .withColumn("gini", F.when(F.col("_first_due") <= asof, F.col("gini")))
           .select("month", "target", "rows", "matured_rows", "bads", "gini"))
    if table_path:
        write_partitions(out.withColumn("as_of", asof), table_path, ["as_of"])
    return out


MONTHLY_GINI_MONITOR_SQL = _auc_sql(
    f"WITH {CASES_CTE_SQL}, r0 AS (UNPIVOT (SELECT month, decision_date, risk_score AS s, fpd30, fspd30, fstpd30, "
    "fstqpd30 FROM cases WHERE risk_score IS NOT NULL) ON fpd30, fspd30, fstpd30, fstqpd30 INTO NAME target VALUE y), "
    "r AS (SELECT *, decision_date + CAST(CASE target WHEN 'fpd30' THEN 60 WHEN 'fspd30' THEN 90 "
    "WHEN 'fstpd30' THEN 120 ELSE 150 END AS INTEGER) AS due FROM r0)", ["month", "target"]
) + """, ex AS (SELECT month, target, count(*) FILTER (WHERE due <= DATE '2020-03-31') AS matured_rows,
                  min(due) AS first_due FROM r GROUP BY month, target)
SELECT f.month, f.target, rows, matured_rows, bads,
       CASE WHEN first_due <= DATE '2020-03-31' THEN 2 * auc - 1 END AS gini
FROM fin f JOIN ex USING (month, target)"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct threshold of the incumbent score."""
    return M.roc_curve(_scored(spark, data_dir), Y, S)


_SCORED_ROWS_SQL = (f"WITH {CASES_CTE_SQL}, r AS (SELECT case_id, fstqpd30 AS y, risk_score AS s FROM cases "
                    "WHERE matured_120 = 1 AND risk_score IS NOT NULL)")

ROC_CURVE_SQL = _SCORED_ROWS_SQL + """,
sc AS (SELECT s, sum(y) b, sum(1 - y) g FROM r GROUP BY s),
cu AS (SELECT s, sum(b) OVER (ORDER BY s DESC) tp, sum(g) OVER (ORDER BY s DESC) fp FROM sc)
SELECT s AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (SELECT sum(y) FROM r) AS tpr,
       fp / (SELECT sum(1 - y) FROM r) AS fpr FROM cu"""


def best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youden and balance cut-offs of the incumbent score."""
    return M.best_cutoffs(roc_curve(spark, data_dir))


BEST_CUTOFF_SQL = f"""WITH roc AS ({ROC_CURVE_SQL})
SELECT arg_max(threshold, [tpr - fpr, threshold]) AS youden_threshold,
       arg_max(tpr, [tpr - fpr, threshold]) AS youden_tpr, arg_max(fpr, [tpr - fpr, threshold]) AS youden_fpr,
       arg_max(threshold, [-abs(tpr - (1 - fpr)), threshold]) AS balance_threshold,
       arg_max(tpr, [-abs(tpr - (1 - fpr)), threshold]) AS balance_tpr,
       arg_max(fpr, [-abs(tpr - (1 - fpr)), threshold]) AS balance_fpr FROM roc"""


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve with average precision and trapezoid area."""
    return M.precision_recall(_scored(spark, data_dir), Y, S)


PRECISION_RECALL_SQL = _SCORED_ROWS_SQL + """,
sc AS (SELECT s, sum(y) b, count(*) n FROM r GROUP BY s),
cu AS (SELECT s, sum(b) OVER (ORDER BY s DESC) tp, sum(n) OVER (ORDER BY s DESC) na FROM sc),
pt AS (SELECT s, tp / na AS precision, tp / (SELECT sum(y) FROM r) AS recall FROM cu),
lg AS (SELECT *, coalesce(lag(recall) OVER (ORDER BY s DESC), 0) AS pr,
              coalesce(lag(precision) OVER (ORDER BY s DESC), precision) AS pp FROM pt)
SELECT s AS threshold, precision, recall,
       sum((recall - pr) * precision) OVER () AS average_precision,
       sum((recall - pr) * (precision + pp) / 2) OVER () AS pr_auc FROM lg"""


def confusion_counts(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Confusion counts when scores strictly above their q-quantile are predicted bad."""
    r = _scored(spark, data_dir)
    cut = exact_quantile(r, S, q).scalar()
    pred, y = F.col(S) > cut, F.col(Y) == 1
    counts = r.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                   F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))
    return counts.select(cut.alias("cut"), "tp", "fp", "tn", "fn")


CONFUSION_COUNTS_SQL = _SCORED_ROWS_SQL + """, c AS (SELECT quantile_cont(s, 0.95) AS cut FROM r)
SELECT cut, count(*) FILTER (WHERE s > cut AND y = 1) AS tp, count(*) FILTER (WHERE s > cut AND y = 0) AS fp,
       count(*) FILTER (WHERE s <= cut AND y = 0) AS tn, count(*) FILTER (WHERE s <= cut AND y = 1) AS fn
FROM r, c GROUP BY cut"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of the incumbent score per target."""
    r = _scored(spark, data_dir)
    long = r.select(S, *TARGETS).unpivot([S], TARGETS, "target", "y")
    return long.groupBy("target").agg(F.count(F.lit(1)).alias("rows"), F.avg(M.log_loss_expr("y", S)).alias("log_loss"))


LOG_LOSS_SQL = f"""WITH {CASES_CTE_SQL}, r AS (UNPIVOT (SELECT greatest(least(risk_score, 1 - 1e-15), 1e-15) AS p,
  fpd30, fspd30, fstpd30, fstqpd30 FROM cases WHERE matured_120 = 1 AND risk_score IS NOT NULL)
  ON fpd30, fspd30, fstpd30, fstqpd30 INTO NAME target VALUE y)
SELECT target, count(*) AS rows, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM r GROUP BY target"""


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bucket lift and gain table, riskiest bucket first."""
    return M.lift_table(_scored(spark, data_dir), Y, S, "case_id")


_BUCKETS_SQL = _SCORED_ROWS_SQL + """,
bk AS (SELECT *, ntile(10) OVER (ORDER BY s DESC, case_id) AS bucket FROM r),
lt AS (SELECT bucket, min(s) min_score, max(s) max_score, count(*) total, sum(y)::BIGINT bads, sum(1 - y)::BIGINT goods
       FROM bk GROUP BY bucket),
sh AS (SELECT *, bads / sum(bads) OVER () bad_share, goods / sum(goods) OVER () good_share,
              total / sum(total) OVER () row_share,
              sum(bads) OVER (ORDER BY bucket) / sum(bads) OVER () cum_bad_share,
              sum(goods) OVER (ORDER BY bucket) / sum(goods) OVER () cum_good_share,
              sum(total) OVER (ORDER BY bucket) / sum(total) OVER () cum_row_share FROM lt)"""

LIFT_TABLE_SQL = _BUCKETS_SQL + """
SELECT bucket, min_score, max_score, total, bads, goods, bad_share, good_share, row_share, cum_bad_share,
       cum_good_share, round_even(bad_share / row_share, 3) AS lift, round_even(cum_bad_share / cum_row_share, 3) AS cum_lift
FROM sh"""


def ks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS per bucket with the first bucket reaching the maximum marked."""
    return M.ks_table(_scored(spark, data_dir), Y, S, "case_id")


KS_TABLE_SQL = _BUCKETS_SQL + """,
k AS (SELECT bucket, cum_bad_share, cum_good_share, 100 * round_even(cum_bad_share - cum_good_share, 3) AS ks FROM sh)
SELECT *, bucket = min(CASE WHEN ks = (SELECT max(ks) FROM k) THEN bucket END) OVER () AS is_max FROM k"""


def decile_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and bad rate per score decile (ties together) and the riskiest decile's capture."""
    r = _scored(spark, data_dir)
    b = M.assign_quantile_bins(r, S, M.quantile_edges(r, S, 10))
    g = b.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"), F.avg(S).alias("mean_score"),
                             F.sum(F.col(Y).cast("long")).alias("bads"))
    top = g.agg(F.max_by("bads", "bin")).scalar()
    total = r.agg(F.sum(F.col(Y).cast("long"))).scalar()
    return (g.withColumn("bad_rate", F.col("bads") / F.col("rows"))
            .withColumn("capture", safe_div(top.cast("double"), total))
            .select("bin", "rows", "mean_score", "bads", "bad_rate", "capture"))


_EDGES_SQL = """list_distinct(quantile_cont({c}, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))"""


def _bin_sql(c: str, e: str = "e") -> str:
    return f"1 + len(list_filter({e}[2:len({e}) - 1], lambda x: x < {c}))"


DECILE_CAPTURE_SQL = _SCORED_ROWS_SQL + f""",
ed AS (SELECT list_sort({_EDGES_SQL.format(c='s')}) AS e FROM r),
b AS (SELECT r.*, {_bin_sql('s')} AS bin FROM r, ed),
g AS (SELECT bin, count(*) AS rows, avg(s) AS mean_score, sum(y)::BIGINT AS bads FROM b GROUP BY bin)
SELECT bin, rows, mean_score, bads, bads / rows AS bad_rate,
       (SELECT bads FROM g ORDER BY bin DESC LIMIT 1) / (SELECT sum(y) FROM r) AS capture FROM g"""


def score_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income decile of each case, equal incomes sharing a bin, with the bin's edges."""
    c = cases(spark, data_dir).filter(F.col("income").isNotNull())
    b = M.assign_quantile_bins(c, "income", M.quantile_edges(c, "income", 10))
    return b.select("case_id", "income", "bin", "lower", "upper")


SCORE_QUANTILE_BINS_SQL = f"""WITH {CASES_CTE_SQL}, r AS (SELECT case_id, income FROM cases WHERE income IS NOT NULL),
ed AS (SELECT list_sort({_EDGES_SQL.format(c='income')}) AS e FROM r),
b AS (SELECT r.*, {_bin_sql('income')} AS bin, e FROM r, ed)
SELECT case_id, income, bin, e[bin] AS lower, coalesce(e[bin + 1], e[bin]) AS upper FROM b"""

CORRELATION_COLUMNS = ["risk_score", "bureau_score", "income", "debt", "instalment"]


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every unordered pair, in one aggregate."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.covar_samp(xa, xb).alias(f"c{i}"),
                 F.stddev_samp(xa).alias(f"sa{i}"), F.stddev_samp(xb).alias(f"sb{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").alias("rows"),
                     F.when(F.col(f"n{i}") >= 2, safe_div(F.col(f"c{i}"), F.col(f"sa{i}") * F.col(f"sb{i}"))).alias("r"))
            for i, (a, b) in enumerate(pairs)]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among incumbent score, bureau score, income, debt and instalment."""
    return correlations(cases(spark, data_dir), CORRELATION_COLUMNS)


SCORE_CORRELATIONS_SQL = f"WITH {CASES_CTE_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS rows, "
    f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
    f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS r "
    f"FROM cases WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the incumbent score: 2019 decisions against the 2018 baseline."""
    c = cases(spark, data_dir).filter(F.col(S).isNotNull())
    yr = F.year("decision_date")
    return M.psi_table(c.filter(yr == 2018), c.filter(yr == 2019), S)


PSI_DRIFT_SQL = f"""WITH {CASES_CTE_SQL}, b AS (SELECT risk_score x FROM cases WHERE risk_score IS NOT NULL AND year(decision_date) = 2018),
c AS (SELECT risk_score x FROM cases WHERE risk_score IS NOT NULL AND year(decision_date) = 2019),
rg AS (SELECT min(x) lo, max(x) hi, count(*) nb FROM b),
bins AS (SELECT i AS bin, lo + (i - 1) * (hi - lo) / 10 AS lower, lo + i * (hi - lo) / 10 AS upper FROM rg, range(1, 11) t(i)),
bb AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(1 + floor(10 * (x - lo) / (hi - lo)), 10) END AS bin, count(*) n FROM b, rg GROUP BY 1),
cc AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(1 + floor(10 * (x - lo) / (hi - lo)), 10) END AS bin, count(*) n
       FROM c, rg WHERE x >= lo AND x <= hi GROUP BY 1),
t AS (SELECT bins.bin::INTEGER AS bin, lower, upper, coalesce(bb.n, 0) AS baseline_count, coalesce(cc.n, 0) AS current_count,
             coalesce(bb.n, 0) / (SELECT nb FROM rg) AS bs, coalesce(cc.n, 0) / (SELECT count(*) FROM c) AS cs
      FROM bins LEFT JOIN bb USING (bin) LEFT JOIN cc USING (bin)),
u AS (SELECT *, CASE WHEN bs = 0 THEN 0.001 ELSE bs END AS baseline_share, CASE WHEN cs = 0 THEN 0.001 ELSE cs END AS current_share FROM t)
SELECT bin, lower, upper, baseline_count, current_count, baseline_share, current_share,
       (current_share - baseline_share) * ln(current_share / baseline_share) AS contribution,
       sum((current_share - baseline_share) * ln(current_share / baseline_share)) OVER () AS psi,
       (SELECT count(*) FROM c, rg WHERE x < lo OR x > hi) AS out_of_range FROM u"""

POWER_FEATURES = ["risk_score", "bureau_score", "income", "debt", "instalment"]


def feature_power(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """IV on decile bins and raw / absolute / WOE Gini of candidate predictors, by product."""
    feats = features or POWER_FEATURES
    c = cases(spark, data_dir).filter(F.col("matured_120") == 1)
    long = (c.select("case_id", "product", F.col(Y).alias("y"), *[F.col(f).cast("double") for f in feats])
            .unpivot(["case_id", "product", "y"], feats, "feature", "value")
            .filter(F.col("value").isNotNull()))
    by, long = ["product", "feature"], written_once(long)
    binned = written_once(M.assign_quantile_bins(long, "value", M.quantile_edges(long, "value", 10, by), by))
    woe = M.woe_table(binned, "y", by)
    iv = woe.groupBy(*by).agg(
        F.sum(F.when(F.col("woe").isNotNull(), (F.col("good_share") - F.col("bad_share")) * F.col("woe"))).alias("iv"),
        F.count(F.lit(1)).cast("int").alias("bins"))
    raw = M.auc_by(long, by, "y", "value").select(*by, "rows", "gini")
    scored = binned.join(woe.select(*by, "bin", "woe"), by + ["bin"]).withColumn("neg_woe", -F.col("woe"))
    wg = M.auc_by(scored.filter(F.col("neg_woe").isNotNull()), by, "y", "neg_woe").select(*by, F.col("gini").alias("woe_gini"))
    return (raw.join(iv, by).join(wg, by, "left")
            .select("product", "feature", "rows", "bins", "iv", "gini", F.abs("gini").alias("abs_gini"), "woe_gini"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published grid income against reported income per decision month, with a constant baseline."""
    c = cases(spark, data_dir).filter(F.col("income").isNotNull())
    gh = pick_per_key(table(spark, data_dir, "grid_history"), ["grid_id", "month"], ["published_at"], latest=True)
    j = (c.select("case_id", "grid_id", "month", F.col("income").alias("actual"))
         .join(gh.select("grid_id", "month", F.col("income").alias("pred")), ["grid_id", "month"])
         .filter(F.col("pred").isNotNull()))
    e = F.col("actual") - F.col("pred")
    g = j.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.sum(e * e).alias("_sse"),
                               F.avg(F.abs(e)).alias("mae"), F.var_pop("actual").alias("_vp"))
    sst = F.col("_vp") * F.col("rows")
    return g.select("month", "rows", F.sqrt(F.col("_sse") / F.col("rows")).alias("rmse"), "mae",
                    F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"), F.sqrt(F.col("_vp")).alias("baseline_rmse"))


REGRESSION_METRICS_SQL = f"""WITH {CASES_CTE_SQL}, {GRID_LATEST_CTE_SQL},
j AS (SELECT c.month, c.income AS a, gh.income AS p FROM cases c JOIN gh ON c.grid_id = gh.grid_id AND c.month = gh.month
      WHERE c.income IS NOT NULL AND gh.income IS NOT NULL)
SELECT month, count(*) AS rows, sqrt(avg((a - p) ^ 2)) AS rmse, avg(abs(a - p)) AS mae,
       CASE WHEN var_pop(a) > 0 THEN 1 - sum((a - p) ^ 2) / (var_pop(a) * count(*)) END AS r2,
       sqrt(var_pop(a)) AS baseline_rmse FROM j GROUP BY month"""


def score_histogram(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten equal-width bins of the incumbent score with count and event rate; empty bins kept."""
    c = cases(spark, data_dir).filter(F.col(S).isNotNull())
    rng = c.agg(F.min(S).alias("lo"), F.max(S).alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    counts = (c.withColumn("bin", M.equal_width_bin(F.col(S), lo, hi, n))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count"), F.sum(F.col(Y).cast("long")).alias("bads")))
    bins = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    w = (hi - lo) / n
    return (bins.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
                    F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("bads", F.lit(0)).alias("bads"))
            .withColumn("event_rate", safe_div(F.col("bads").cast("double"), F.col("count"))))


SCORE_HISTOGRAM_SQL = f"""WITH {CASES_CTE_SQL}, r AS (SELECT risk_score x, fstqpd30 y FROM cases WHERE risk_score IS NOT NULL),
rg AS (SELECT min(x) lo, max(x) hi FROM r),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(1 + floor(10 * (x - lo) / (hi - lo)), 10) END AS bin, count(*) n, sum(y) bads
      FROM r, rg GROUP BY 1)
SELECT i::INTEGER AS bin, lo + (i - 1) * (hi - lo) / 10 AS lower, lo + i * (hi - lo) / 10 AS upper,
       coalesce(n, 0) AS count, coalesce(bads, 0)::BIGINT AS bads, bads / n AS event_rate
FROM range(1, 11) t(i) CROSS JOIN rg LEFT JOIN b ON b.bin = t.i"""


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly deciles of the incumbent score (rank error 1/accuracy), one sketch per month."""
    c = cases(spark, data_dir).filter(F.col(S).isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = c.groupBy("month").agg(F.percentile_approx(S, qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("rows"))
    return g.select("month", F.posexplode("_v").alias("_i", "value"), "rows").select(
        "month", ((F.col("_i") + 1) / 10.0).alias("q"), "value", "rows")


def modelling_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durables existing-customer cases decided 2018-01-01 to 2019-09-30, matured and scored."""
    p = _population(cases(spark, data_dir), start="2018-01-01", end="2019-10-01")
    return p.select("case_id", "month", S, F.col(Y).cast("int").alias(Y))


MODELLING_POPULATION_SQL = f"""WITH {CASES_CTE_SQL}
SELECT case_id, month, risk_score, fstqpd30::INTEGER AS fstqpd30 FROM cases
WHERE product = 'CD' AND bureau_score >= 300 AND matured_120 = 1 AND risk_score IS NOT NULL
  AND decision_date >= DATE '2018-01-01' AND decision_date < DATE '2019-10-01'"""


def application_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each case's decision date (weekday Monday = 0, ISO week)."""
    c = cases(spark, data_dir)
    d = F.col("decision_date")
    wd = F.weekday(d)
    return c.select("case_id", F.date_format(d, "yyyy-MM").alias("month_key"), F.year(d).alias("year"),
                    F.month(d).alias("month"), F.weekofyear(d).alias("iso_week"), F.dayofmonth(d).alias("day"),
                    wd.alias("weekday"), (wd >= 5).alias("weekend"),
                    F.when(F.dayofmonth(d) <= 10, 1).when(F.dayofmonth(d) <= 20, 2).otherwise(3).alias("month_third"))


APPLICATION_CALENDAR_SQL = f"""WITH {CASES_CTE_SQL}
SELECT case_id, strftime(decision_date, '%Y-%m') AS month_key, year(decision_date)::INTEGER AS year,
       month(decision_date)::INTEGER AS month, weekofyear(decision_date)::INTEGER AS iso_week,
       day(decision_date)::INTEGER AS day, (isodow(decision_date) - 1)::INTEGER AS weekday,
       isodow(decision_date) >= 6 AS weekend,
       CASE WHEN day(decision_date) <= 10 THEN 1 WHEN day(decision_date) <= 20 THEN 2 ELSE 3 END AS month_third
FROM cases"""


def income_trim(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Cases whose income lies strictly below the 99th percentile of income."""
    c = cases(spark, data_dir).filter(F.col("income").isNotNull())
    p99 = exact_quantile(c, "income", q).scalar()
    return c.filter(F.col("income") < p99).select("case_id", "income", p99.alias("p99"))


INCOME_TRIM_SQL = f"""WITH {CASES_CTE_SQL}, p AS (SELECT quantile_cont(income, 0.99) p99 FROM cases WHERE income IS NOT NULL)
SELECT case_id, income, p99 FROM cases, p WHERE income < p99"""
