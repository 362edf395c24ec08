import pytest

from credere.plans import monitoring as mon
from oracle import assert_same

CASES = [
    (mon.monthly_bad_rate, mon.MONTHLY_BAD_RATE_SQL, ["month", "product"]),
    (mon.gini_by_month, mon.GINI_BY_MONTH_SQL, ["month", "product"]),
    (mon.gini_overall, mon.GINI_OVERALL_SQL, ["target"]),
    (mon.monthly_gini_monitor, mon.MONTHLY_GINI_MONITOR_SQL, ["month", "target"]),
    (mon.roc_curve, mon.ROC_CURVE_SQL, ["threshold"]),
    (mon.best_cutoff, mon.BEST_CUTOFF_SQL, None),
    (mon.precision_recall, mon.PRECISION_RECALL_SQL, ["threshold"]),
    (mon.confusion_counts, mon.CONFUSION_COUNTS_SQL, None),
    (mon.log_loss, mon.LOG_LOSS_SQL, ["target"]),
    (mon.lift_table, mon.LIFT_TABLE_SQL, ["bucket"]),
    (mon.ks_table, mon.KS_TABLE_SQL, ["bucket"]),
    (mon.decile_capture, mon.DECILE_CAPTURE_SQL, ["bin"]),
    (mon.score_quantile_bins, mon.SCORE_QUANTILE_BINS_SQL, ["case_id"]),
    (mon.score_correlations, mon.SCORE_CORRELATIONS_SQL, ["col_a", "col_b"]),
    (mon.psi_drift, mon.PSI_DRIFT_SQL, ["bin"]),
    (mon.regression_metrics, mon.REGRESSION_METRICS_SQL, ["month"]),
    (mon.score_histogram, mon.SCORE_HISTOGRAM_SQL, ["bin"]),
    (mon.modelling_population, mon.MODELLING_POPULATION_SQL, ["case_id"]),
    (mon.application_calendar, mon.APPLICATION_CALENDAR_SQL, ["case_id"]),
    (mon.income_trim, mon.INCOME_TRIM_SQL, ["case_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, fn, sql, key):
    assert_same(fn(spark, sf_mid), sql, sf_mid, key)


def test_gini_known_answer(spark):
    from credere.operators.metrics import auc_by

    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    r = auc_by(df, [], "y", "s").collect()[0]
    assert r["auc"] == pytest.approx(0.875)
    assert r["gini"] == pytest.approx(0.75)


def test_gini_one_class_is_null(spark):
    from credere.operators.metrics import auc_by

    df = spark.createDataFrame([(0, 0.1), (0, 0.4)], "y int, s double")
    assert auc_by(df, [], "y", "s").collect()[0]["gini"] is None


def test_gini_survives_monotone_transform(spark):
    from pyspark.sql import functions as F
    from credere.operators.metrics import auc_by

    rows = [(i % 3 == 0 and 1 or 0, (i * 37 % 101) / 101.0) for i in range(300)]
    df = spark.createDataFrame(rows, "y int, s double")
    a = auc_by(df, [], "y", "s").collect()[0]["gini"]
    b = auc_by(df.withColumn("s", F.exp(F.col("s") * 3)), [], "y", "s").collect()[0]["gini"]
    assert a == pytest.approx(b)


def test_feature_power_shape(spark, sf_small):
    r = mon.feature_power(spark, sf_small).collect()
    assert r and all(x["iv"] is None or x["iv"] >= 0 for x in r)
    assert all(x["abs_gini"] is None or 0 <= x["abs_gini"] <= 1 for x in r)


def test_approx_quantiles_rank_error(spark, sf_mid):
    from pyspark.sql import functions as F

    c = mon.cases(spark, sf_mid).filter(F.col("risk_score").isNotNull())
    q = mon.approx_score_quantiles(spark, sf_mid)
    j = c.select("month", "risk_score").join(q, "month")
    chk = (j.groupBy("month", "q", "value", "rows").agg(F.count_if(F.col("risk_score") <= F.col("value")).alias("le"))
           .collect())
    for r in chk:
        n = r["rows"]
        assert (r["q"] - 0.01) * n <= r["le"] <= (r["q"] + 0.01) * n + 1
