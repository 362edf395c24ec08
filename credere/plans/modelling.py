"""Model jobs: boosted and logistic fits for the durables modelling population, learning
curves, importances, cross-validation, calibration, blending with the grid score, and the
batch, debit-mandate and gateway scoring models.

Training data are filtered and assembled in Spark and cached for the iterative fits;
models are saved with their feature lists (the pipeline's assembler) and reloaded to score.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.functions.columns import clean_number, hash_rank_key, logit, sigmoid
from credere.operators import metrics as M
from credere.operators import models as ML
from credere.operators.cases import modelling_population
from credere.plans.common import cases, table, written
from credere.plans.debit import slot_features
from credere.plans.gateway import interactions, bands
from credere.plans.grids import DEFAULT_SCORE_EXISTING, history_at
from credere.plans.samples import stratified_folds_of
from credere.session import scratch_path

APP_FEATURES = ["risk_score", "bureau_score", "income", "debt", "instalment", "lat", "lon"]
TEST_FROM = "2019-04-01"
Y = "fstqpd30"
MIN_LEAF = 0.05


def _population(spark, data_dir) -> DataFrame:
    p = modelling_population(cases(spark, data_dir))
    return p.select("case_id", "decision_date", "month", *APP_FEATURES, F.col(Y).cast("int").alias("y"))


def _split(df: DataFrame, test_from: str = TEST_FROM) -> tuple[DataFrame, DataFrame]:
    d = F.lit(test_from).cast("date")
    return df.filter(F.col("decision_date") < d), df.filter(F.col("decision_date") >= d)


def _with_validation(train: DataFrame) -> DataFrame:
    """Validation rows of the training months: hash of the case id divisible by 5."""
    return train.withColumn("_valid", (hash_rank_key("valid:", "case_id") % 5) == 0)


def _gini(df: DataFrame, score: str, by: list[str] | None = None) -> DataFrame:
    return M.auc_by(df, by or [], "y", score)


def save_and_reload(model: PipelineModel, path: str | None, spark: SparkSession, name: str) -> PipelineModel:
    """Persist a fitted pipeline (features included) and load it back for scoring."""
    path = path or scratch_path(spark, name)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _fit_blend(spark, train, feats, name, model_path, validation="_valid", weight=None, **kw) -> ML.BoostedBlend:
    """Fit boosted trees stacked on the incumbent score, save them with their feature list
    and reload them for scoring."""
    m = ML.BoostedBlend.fit(train, feats, "y", "risk_score", validation=validation, weight=weight, **kw)
    path = model_path or scratch_path(spark, name)
    m.save(path)
    return ML.BoostedBlend.load(path, feats, "risk_score")


def boosted_model(spark: SparkSession, train: DataFrame, model_path: str | None = None) -> ML.BoostedBlend:
    """The durables model of the fit, its learning curve and its importances: large leaves keep
    single outliers of a small table from making splits."""
    return _fit_blend(spark, _with_validation(train), APP_FEATURES, "boosted-fit", model_path, min_leaf=MIN_LEAF)


def boosted_fit(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Boosted trees for fstqpd30 on application attributes, stacked on the incumbent score;
    out-of-time test cases scored by the saved and reloaded model."""
    train, test = _split(_population(spark, data_dir))
    return boosted_model(spark, train, model_path).transform(test).select("case_id", "score")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy after each boosting round on the fit and validation rows."""
    train, _ = _split(_population(spark, data_dir))
    model, t = boosted_model(spark, train), _with_validation(train)
    rows = []
    for split, part in (("fit", t.filter(~F.col("_valid"))), ("validation", t.filter("_valid"))):
        for r, loss in enumerate(ML.round_losses(model.trees, part, APP_FEATURES, "y"), start=1):
            rows.append((r, split, float(loss)))
    return spark.createDataFrame(rows, "round int, split string, log_loss double")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors with positive importance, normalised to sum 1, most important first."""
    train, _ = _split(_population(spark, data_dir))
    found = ML.importances(boosted_model(spark, train).trees, APP_FEATURES)
    imp = sorted([(n, v) for n, v in found if v > 0], key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(imp)], "rank int, feature string, importance double")


def cross_validated_gini(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 20) -> DataFrame:
    """Gini of the boosted model on each of five stratified folds, and their mean (fold 0)."""
    pop = stratified_folds_of(_population(spark, data_dir), "y", k).cache()
    scored = None
    for f in range(1, k + 1):
        model = ML.BoostedBlend.fit(_with_validation(pop.filter(F.col("fold") != f)), APP_FEATURES, "y", "risk_score",
                                    validation="_valid", max_iter=max_iter)
        s = model.transform(pop.filter(F.col("fold") == f)).select("case_id", "fold", "y", "score")
        scored = s if scored is None else scored.unionByName(s)
    g = _gini(scored, "score", ["fold"]).select("fold", "rows", "bads", "gini")
    mean = g.agg(F.lit(0).alias("fold"), F.sum("rows").alias("rows"), F.sum("bads").alias("bads"),
                 F.avg("gini").alias("gini"))
    return g.unionByName(mean)


def _logit_population(spark, data_dir) -> DataFrame:
    return _population(spark, data_dir).withColumn("logit_risk_score", logit("risk_score"))


def logistic_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Ridge logistic regression (penalty (w1^2 + w2^2) / 2C on the summed loss, intercept
    free, no standardisation) of fstqpd30 on logit(risk) and bureau score / 1000."""
    p = _logit_population(spark, data_dir).filter(F.col("bureau_score").isNotNull()).withColumn(
        "bureau_score_k", F.col("bureau_score") / 1000.0)
    n = p.count()
    feats = ["logit_risk_score", "bureau_score_k"]
    model = ML.fit_logistic(p, feats, "y", reg=ML.ridge_reg_param(c, n))
    return spark.createDataFrame(ML.coefficients(model, feats), "term string, coefficient double")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-variable logistic recalibration of the incumbent score on its logit."""
    p = _logit_population(spark, data_dir)
    model = ML.fit_logistic(p, ["logit_risk_score"], "y")
    (_, a), (_, b) = ML.coefficients(model, ["logit_risk_score"])
    return p.select("case_id", sigmoid(F.lit(a) + b * F.col("logit_risk_score")).alias("calibrated"),
                    F.lit(a).alias("a"), F.lit(b).alias("b"))


def score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic blend of the incumbent and published grid scores on logits, fitted on the
    training months; test cases scored, with the test Gini gain over the incumbent."""
    c = cases(spark, data_dir)
    pop = modelling_population(c).select("case_id", "decision_date", "grid_id", "month", "risk_score",
                                         F.col(Y).cast("int").alias("y"))
    h = history_at(pop, table(spark, data_dir, "grid_history"), ["score_existing"])
    h = h.withColumn("g", F.coalesce("score_existing", F.lit(DEFAULT_SCORE_EXISTING)))
    h = h.withColumn("logit_risk", logit("risk_score")).withColumn("logit_grid", logit("g"))
    train, test = _split(h)
    feats = ["logit_risk", "logit_grid"]
    model = ML.fit_logistic(train, feats, "y")
    (_, b0), (_, w1), (_, w2) = ML.coefficients(model, feats)
    t = test.withColumn("blended", sigmoid(F.lit(b0) + w1 * F.col("logit_risk") + w2 * F.col("logit_grid")))
    gain = _gini(t, "blended").select("gini").scalar() - _gini(t, "risk_score").select("gini").scalar()
    return t.select("case_id", "blended", gain.alias("gini_gain"))


BATCH_FEATURES = ["risk_score", "bureau_score", "income", "debt", "instalment"]
BATCH_PRODUCTS = ["CD", "CL"]


def _batch_inputs(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Logistic inputs: logit of the score, scaled bureau score, log amounts; a missing
    value becomes 0 with a flag column."""
    out, names = df.withColumn("x_logit_risk", logit("risk_score")), ["x_logit_risk"]
    for c in BATCH_FEATURES[1:]:
        v = F.col(c).cast("double")
        t = (v / 1000.0) if c == "bureau_score" else F.log1p(F.greatest(v, F.lit(0.0)))
        out = out.withColumn(f"x_{c}", F.coalesce(t, F.lit(0.0))).withColumn(f"m_{c}", v.isNull().cast("double"))
        names += [f"x_{c}", f"m_{c}"]
    return out, names


def product_batch_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every case scored by its product's saved model (CD and CL); other products and cases
    without an incumbent score get null."""
    c = cases(spark, data_dir)
    base, feats = _batch_inputs(c.select("case_id", "product", "decision_date", "matured_120", *BATCH_FEATURES,
                                         F.col(Y).cast("int").alias("y")))
    model_dir = model_dir or scratch_path(spark, "product-models")
    for prod in BATCH_PRODUCTS:
        tr = base.filter((F.col("product") == prod) & (F.col("matured_120") == 1) & F.col("risk_score").isNotNull()
                         & (F.col("decision_date") < F.lit(TEST_FROM).cast("date")))
        ML.fit_logistic(tr, feats, "y").write().overwrite().save(os.path.join(model_dir, f"product={prod}"))
    scored = None
    for prod in BATCH_PRODUCTS:
        m = PipelineModel.load(os.path.join(model_dir, f"product={prod}"))
        s = ML.score(m, base.filter((F.col("product") == prod) & F.col("risk_score").isNotNull()))
        s = s.select("case_id", "product", "score")
        scored = s if scored is None else scored.unionByName(s)
    rest = base.filter(~F.col("product").isin(*BATCH_PRODUCTS) | F.col("risk_score").isNull() | F.col("product").isNull())
    return scored.unionByName(rest.select("case_id", "product", F.lit(None).cast("double").alias("score")))


def _class_weights(df: DataFrame) -> DataFrame:
    """Weight bads by goods / bads so both classes carry equal total weight."""
    ratio = df.select(F.coalesce(F.try_divide(F.sum(1 - F.col("y")), F.sum("y")), F.lit(1.0)).alias("r")).scalar()
    return df.withColumn("_w", F.when(F.col("y") == 1, ratio).otherwise(F.lit(1.0)))


def debit_population(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Durables cases with their debit-slot features, and the names of the predictors."""
    c = modelling_population(cases(spark, data_dir)).select("case_id", "decision_date", "risk_score",
                                                              F.col(Y).cast("int").alias("y"))
    sf = slot_features(table(spark, data_dir, "debit_history"))
    # the few codes and reasons pack so well in Parquet that Spark takes the wide features for small enough to broadcast
    return sf.hint("merge").join(c, "case_id"), [x for x in sf.columns if x != "case_id"] + ["risk_score"]


def debit_mandate_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        report_dir: str | None = None) -> DataFrame:
    """Class-weighted boosted trees on debit-slot features and the incumbent score for
    durables cases; train before 2019-04-01, test after. With ``report_dir`` the test lift
    and KS tables and the train-vs-test PSI of the score are written as Parquet."""
    pop, feats = debit_population(spark, data_dir)
    train, _ = _split(pop)
    loaded = _fit_blend(spark, _class_weights(_with_validation(train)), feats, "debit-model", model_path, weight="_w")
    scored = loaded.transform(pop).withColumn(
        "split", F.when(F.col("decision_date") < F.lit(TEST_FROM).cast("date"), "train").otherwise("test"))
    out = scored.select("case_id", "score", "split", "y")
    if report_dir:
        t = out.filter(F.col("split") == "test")
        M.lift_table(t, "y", "score", "case_id").write.mode("overwrite").parquet(os.path.join(report_dir, "lift"))
        M.ks_table(t, "y", "score", "case_id").write.mode("overwrite").parquet(os.path.join(report_dir, "ks"))
        M.psi_table(out.filter(F.col("split") == "train"), t, "score").write.mode("overwrite").parquet(
            os.path.join(report_dir, "psi"))
    return out.select("case_id", "score", "split")


GATEWAY_TEST_FROM = "2019-05-01"


def gateway_model_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Boosted trees on cleaned gateway features, bands, vendor-score interactions and the
    incumbent score for fstpd30; out-of-time cases scored by the reloaded model."""
    c = cases(spark, data_dir).filter((F.col("matured_120") == 1) & F.col("risk_score").isNotNull()).select(
        "case_id", "decision_date", "risk_score", F.col("fstpd30").cast("int").alias("y"))
    g = table(spark, data_dir, "gateway_features")
    nums = [n for n, t in g.dtypes if t in ("double", "int", "bigint") and n != "case_id"]
    clean = g.select("phone", "case_id", *[clean_number(n).alias(n) for n in nums])
    extra = interactions(g).join(bands(g).select("phone", "months_value", "amount_value", "count_value"), "phone")
    x = clean.join(extra, "phone").join(c, "case_id")
    feats = nums + [n for n in extra.columns if n != "phone"] + ["risk_score"]
    train, test = _split(x, GATEWAY_TEST_FROM)
    loaded = _fit_blend(spark, _with_validation(train), feats, "gateway-model", model_path)
    return loaded.transform(test).select("case_id", "score", F.lit("test").alias("split"))


def loyalty_blended_score(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          max_iter: int = 30) -> DataFrame:
    """Partner-data model for loyalty members: loyalty summary, earn/burn by window and last
    values per case, an out-of-time split of matured durables cases, boosted trees stacked on the incumbent score
    (fitted on training months, blended on held-out training rows), then the whole loyalty
    base scored with the saved model. split is 'train', 'test' or 'base' (not matured or
    other products)."""
    from credere.plans.loyalty import WINDOWS, case_events, earn_burn, last_values, summary

    ev = case_events(spark, data_dir)
    eb = earn_burn(ev).groupBy("case_id").pivot("window", WINDOWS).agg(
        *[F.first(c).alias(c) for c in ("earn_points", "burn_points", "earn_value", "burn_value", "points_ratio",
                                        "value_ratio")])
    feats_df = summary(ev).drop("first_date", "last_date").join(eb, "case_id", "left").join(last_values(ev), "case_id", "left")
    c = cases(spark, data_dir, columns=["product", "matured_120", "risk_score", Y]).select(
        "case_id", "product", "decision_date", "matured_120", "risk_score", Y)
    # every scan of the fit reads this table, so the events are worked through once
    x = written(feats_df.join(c, "case_id").filter(F.col("risk_score").isNotNull()), None, "loyalty-model-features")
    skip = {"case_id", "product", "decision_date", "matured_120", "fpd30", "fspd30", "fstpd30", "fstqpd30", "risk_score"}
    numeric = [n for n, t in x.dtypes if n not in skip and t in ("double", "bigint", "int", "float", "smallint", "tinyint")]
    feats = numeric + ["risk_score"]
    x = x.withColumn("y", F.col(Y).cast("int"))
    modelled = (F.col("product") == "CD") & (F.col("matured_120") == 1)
    train = x.filter(modelled & (F.col("decision_date") < F.lit(TEST_FROM).cast("date")))
    model = _fit_blend(spark, _with_validation(train), feats, "loyalty-model", model_path)
    d = F.lit(TEST_FROM).cast("date")
    split = F.when(modelled & (F.col("decision_date") < d), "train").when(modelled, "test").otherwise("base")
    return model.transform(x).select("case_id", "score", split.alias("split"))
