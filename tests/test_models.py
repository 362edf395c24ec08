import pytest
from pyspark.sql import functions as F

from credere.operators import metrics as M
from credere.plans import modelling as md
from credere.plans.common import cases


def _gini(df, score):
    return M.auc_by(df, [], "y", score).collect()[0]["gini"]


def test_boosted_fit_bound_and_rows(spark, sf_mid):
    s = md.boosted_fit(spark, sf_mid)
    _, test = md._split(md._population(spark, sf_mid))
    assert s.count() == test.count()
    j = s.join(test, "case_id")
    assert j.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert _gini(j, "score") >= _gini(j, "risk_score") - 0.02


def test_saved_model_rescores_identically(spark, sf_small, tmp_path):
    a = md.boosted_fit(spark, sf_small, model_path=str(tmp_path / "m"))
    from credere.operators.models import BoostedBlend

    m = BoostedBlend.load(str(tmp_path / "m"), md.APP_FEATURES, "risk_score")
    _, test = md._split(md._population(spark, sf_small))
    b = m.transform(test).select("case_id", F.col("score").alias("again"))
    assert a.join(b, "case_id").filter(F.col("score") != F.col("again")).count() == 0


def test_logistic_fit_recovers_penalised_optimum(spark, sf_mid):
    import numpy as np

    coef = {r["term"]: r["coefficient"] for r in md.logistic_fit(spark, sf_mid).collect()}
    p = md._logit_population(spark, sf_mid).filter(F.col("bureau_score").isNotNull()).select(
        "logit_risk_score", (F.col("bureau_score") / 1000).alias("b"), "y").toPandas()
    X = np.column_stack([np.ones(len(p)), p["logit_risk_score"], p["b"]])
    y = p["y"].to_numpy(float)
    w = np.array([coef["intercept"], coef["logit_risk_score"], coef["bureau_score_k"]])
    q = 1 / (1 + np.exp(-X @ w))
    grad = X.T @ (q - y) + np.array([0, w[1], w[2]])
    assert np.abs(grad).max() < 1e-3


def test_calibration_matches_mean(spark, sf_mid):
    c = md.score_calibration(spark, sf_mid)
    pop = md._population(spark, sf_mid)
    got = c.agg(F.avg("calibrated")).collect()[0][0]
    want = pop.agg(F.avg("y")).collect()[0][0]
    assert got == pytest.approx(want, abs=1e-6)


def test_product_batch_scores_where_stated(spark, sf_small):
    s = md.product_batch_scoring(spark, sf_small)
    c = cases(spark, sf_small)
    assert s.count() == c.count()
    j = s.join(c.select("case_id", "risk_score"), "case_id")
    nulls = j.filter(F.col("score").isNull()).collect()
    assert all(r["product"] not in ("CD", "CL") or r["risk_score"] is None for r in nulls)


def test_learning_curve_and_importances(spark, sf_mid):
    lc = md.learning_curve(spark, sf_mid).collect()
    fit = sorted((r["round"], r["log_loss"]) for r in lc if r["split"] == "fit")
    assert fit[-1][1] < fit[0][1] and all(v > 0 for _, v in fit)
    imp = md.feature_importances(spark, sf_mid).collect()
    assert imp[0]["feature"] == "risk_score"
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9 and [r["rank"] for r in imp] == list(range(1, len(imp) + 1))


def test_debit_features_are_not_broadcast(spark, sf_small, capsys):
    """However small the table looks on disk, its wide features never pass through the driver."""
    from credere.plans.modelling import debit_population

    debit_population(spark, sf_small)[0].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
