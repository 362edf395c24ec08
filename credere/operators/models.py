"""Model fitting and scoring on MLlib: boosted trees, logistic regression and decision trees.

Fits are distributed MLlib jobs over cached training data; only coefficients, per-round
losses and importances (bounded by features or rounds) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stand-ins for missing values in tree inputs: trees only need an order, so missing
# and -inf sort below every real value and +inf above.
TREE_LOW, TREE_HIGH = -9999999.0, 9999999.0


def tree_ready(df: DataFrame, cols: list[str]) -> DataFrame:
    """Doubles with null, NaN and -inf as TREE_LOW and +inf as TREE_HIGH."""
    out = {}
    for c in cols:
        x = F.col(c).cast("double")
        out[c] = (F.when(x.isNull() | F.isnan(x) | (x == float("-inf")), TREE_LOW)
                  .when(x == float("inf"), TREE_HIGH).otherwise(x))
    return df.withColumns(out)


def fit_boosted(train: DataFrame, features: list[str], label: str, *, max_iter: int = 60, depth: int = 2,
                step: float = 0.1, validation: str | None = None, seed: int = 7, weight: str | None = None,
                max_bins: int = 128, subsample: float = 1.0, min_leaf: float = 0.0) -> PipelineModel:
    """Boosted trees on ``features``; a leaf holds at least the share ``min_leaf`` of the rows. With ``validation`` (a boolean column) rounds stop
    once the validation loss stops improving (MLlib's validation-indicator early stop)."""
    asm = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="_features", labelCol=label, maxIter=max_iter, maxDepth=depth, stepSize=step,
                        seed=seed, maxBins=max_bins, subsamplingRate=subsample, cacheNodeIds=True,
                        minWeightFractionPerNode=min_leaf, predictionCol="_pred")
    gbt.setProbabilityCol("_prob").setRawPredictionCol("_raw")
    if validation:
        gbt.setValidationIndicatorCol(validation)
        gbt.set(gbt.validationTol, 1e-5)
    if weight:
        gbt.setWeightCol(weight)
    data = sized(tree_ready(train, features).withColumn(label, F.col(label).cast("double"))).cache()
    try:
        return Pipeline(stages=[asm, gbt]).fit(data)
    finally:
        data.unpersist()


def sized(df: DataFrame, rows_per_partition: int = 200000) -> DataFrame:
    """Repartition training rows to about ``rows_per_partition`` each (at least one, at most
    the cluster's parallelism), so small fits are not spread over idle tasks."""
    spark = df.sparkSession
    n = df.count()
    parts = max(1, min(spark.sparkContext.defaultParallelism, -(-n // rows_per_partition)))
    return df.repartition(parts)


def fit_logistic(train: DataFrame, features: list[str], label: str, *, reg: float = 0.0, l1: float = 0.0,
                 weight: str | None = None, standardize: bool = False, tol: float = 1e-10,
                 max_iter: int = 500) -> PipelineModel:
    """Logistic regression (by default without standardisation); ``reg`` is MLlib's regParam
    (per-row scale) and ``l1`` the elastic-net mix."""
    asm = VectorAssembler(inputCols=features, outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg, elasticNetParam=l1,
                            standardization=standardize, maxIter=max_iter, tol=tol, predictionCol="_pred",
                            probabilityCol="_prob", rawPredictionCol="_raw")
    if weight:
        lr.setWeightCol(weight)
    data = sized(train.withColumn(label, F.col(label).cast("double"))).cache()
    try:
        return Pipeline(stages=[asm, lr]).fit(data)
    finally:
        data.unpersist()


def ridge_reg_param(c: float, rows: int) -> float:
    """MLlib regParam equal to a penalty ||w||^2 / (2C) on the summed (not averaged) loss."""
    return 1.0 / (c * rows)


def score(model: PipelineModel, df: DataFrame, features: list[str] | None = None, tree: bool = False,
          out: str = "score") -> DataFrame:
    """Adds ``out`` = predicted probability of class 1."""
    x = tree_ready(df, features) if tree and features else df
    p = model.transform(x)
    return p.withColumn(out, vector_to_array("_prob")[1]).drop("_features", "_prob", "_raw", "_pred")


def coefficients(model: PipelineModel, names: list[str]) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(n, float(w)) for n, w in zip(names, lr.coefficients.toArray())]


def importances(model: PipelineModel, names: list[str]) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    return [(n, float(v) / total) for n, v in zip(names, imp)]


def round_losses(model: PipelineModel, df: DataFrame, features: list[str], label: str) -> list[float]:
    """Mean binary cross-entropy after each boosting round.

    MLlib reports 2 log(1 + exp(-2yF)), twice the cross-entropy of p = 1 / (1 + exp(-2F)).
    """
    data = model.stages[0].transform(tree_ready(df, features).withColumn(label, F.col(label).cast("double")))
    return [v / 2.0 for v in model.stages[-1].evaluateEachIteration(data)]


def fit_tree(train: DataFrame, features: list[str], label: str, depth: int = 4, min_rows: int = 1) -> PipelineModel:
    asm = VectorAssembler(inputCols=features, outputCol="_features")
    dt = DecisionTreeClassifier(featuresCol="_features", labelCol=label, maxDepth=depth, minInstancesPerNode=min_rows,
                                leafCol="leaf", predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw")
    return Pipeline(stages=[asm, dt]).fit(train.withColumn(label, F.col(label).cast("double")))


class BoostedBlend:
    """Boosted trees stacked on the incumbent score: the tree score and the incumbent are
    blended by a logistic fit on their logits over held-out training rows (never test rows)."""

    def __init__(self, trees: PipelineModel, blend: PipelineModel, features: list[str], incumbent: str):
        self.trees, self.blend, self.features, self.incumbent = trees, blend, features, incumbent

    @classmethod
    def fit(cls, train: DataFrame, features: list[str], label: str, incumbent: str, validation: str | None = None,
            weight: str | None = None, blend_c: float = 1.0, **kw) -> "BoostedBlend":
        trees = fit_boosted(train, features, label, validation=validation, weight=weight, **kw)
        # the validation rows only steer early stopping, so the trees have not fitted them:
        # the blend weights are learned there, out of the trees' sample
        rows = train.filter(F.col(validation)) if validation else train
        s = _blend_inputs(score(trees, rows, features, tree=True, out="_tree"), incumbent)
        # a fixed ridge penalty on the summed loss: with little evidence both weights shrink smoothly
        blend = fit_logistic(s, ["_l_inc", "_l_tree"], label, reg=ridge_reg_param(blend_c, max(1, s.count())))
        return cls(trees, blend, features, incumbent)

    def transform(self, df: DataFrame, out: str = "score") -> DataFrame:
        s = _blend_inputs(score(self.trees, df, self.features, tree=True, out="_tree"), self.incumbent)
        return score(self.blend, s, out=out).drop("_l_inc", "_l_tree", "_tree")

    def save(self, path: str) -> None:
        self.trees.write().overwrite().save(path + "/trees")
        self.blend.write().overwrite().save(path + "/blend")

    @classmethod
    def load(cls, path: str, features: list[str], incumbent: str) -> "BoostedBlend":
        return cls(PipelineModel.load(path + "/trees"), PipelineModel.load(path + "/blend"), features, incumbent)


def _blend_inputs(df: DataFrame, incumbent: str, eps: float = 1e-6) -> DataFrame:
    def lg(c):
        p = F.least(F.greatest(F.col(c).cast("double"), F.lit(eps)), F.lit(1 - eps))
        return F.log(p / (1 - p))

    return df.withColumn("_l_inc", lg(incumbent)).withColumn("_l_tree", lg("_tree"))
