"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic documents are the positives; everything else is unlabelled, because a missing or
zero label does not prove a text harmless. The classifiers minimise the class-prior-corrected risk

    prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])

whose second part, the risk on negatives, may not fall below zero: once it does, its gradient is
reversed, which keeps a flexible model from fitting the unlabelled positives as negatives.

A text is described by the set of its words and their first four to six letters, so inflected and
disguised forms of a known word are recognised too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.common import bounded_sample, id_remainder, saved
from credere.sources import read_table

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)


def features(text: str | None) -> set[str]:
    """Distinct lower-case words and word beginnings (marked by ``*``) of the whole text."""
    words = set(WORD.findall((text or "").lower()))
    found = set(words)
    for n in PREFIXES:
        found.update(w[:n] + "*" for w in words if len(w) > n)
    return found


@dataclass
class ToxicityModel:
    """Feature weights and an intercept; ``score`` is their logistic sum, 0 without a model."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        get = self.weights.get
        z = self.intercept + sum(get(f, 0.0) for f in features(text))
        return float(1.0 / (1.0 + np.exp(-np.clip(z, -50.0, 50.0))))


def fit_nnpu(rows: list[np.ndarray], positive: np.ndarray, n_features: int, prior: float,
             steps: int = 300, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Weights (the intercept last) of one classifier; ``rows`` hold each text's feature numbers."""
    lengths = np.array([len(r) for r in rows])
    columns = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    pos, unl = positive.astype(bool), ~positive.astype(bool)
    n_pos, n_unl = max(1, pos.sum()), max(1, unl.sum())
    w = np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1.0 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(owner, weights=w[columns], minlength=len(rows)) + w[-1]
        p = 1.0 / (1.0 + np.exp(-np.clip(z, -50.0, 50.0)))
        as_negative = np.logaddexp(0.0, z)
        negative_risk = as_negative[unl].sum() / n_unl - prior * as_negative[pos].sum() / n_pos
        g_negative = np.where(pos, -prior * p / n_pos, p / n_unl)
        if negative_risk >= 0.0:
            g = g_negative + np.where(pos, prior * (p - 1.0) / n_pos, 0.0)
        else:
            g = -g_negative
        grad = np.append(np.bincount(columns, weights=g[owner], minlength=n_features), g.sum())
        grad[:-1] += ridge * w[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad * grad
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_positive: int = 8000, max_unlabelled: int = 16000,
                 max_features: int = 20000, min_strength: float = 4.0, members: int = 4,
                 default_prior: float = 0.1) -> ToxicityModel:
    """Fit on at most about ``max_positive`` toxic and ``max_unlabelled`` other documents.

    The class prior is the toxic share of the labelled rows (``default_prior`` if only toxic rows are
    labelled). Features whose rates in the two samples differ by less than ``min_strength`` standard
    errors are left out, so long texts do not gather noise. ``members`` classifiers each learn from their own part of the sample, in their own
    task, and their weights are averaged; only feature counts and weights, at most ``max_features``
    of them, reach the driver. Null ids and labels are ignored, a document labelled twice is toxic if
    either label says so. Without a toxic example the model scores every text 0.
    """
    marks = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic")).dropna()
             .groupBy("id").agg(F.max("toxic").alias("toxic")))
    n_marked, n_toxic = marks.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return ToxicityModel({}, -50.0)
    prior = n_toxic / n_marked if n_toxic < n_marked else default_prior
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("body")).filter("id is not null")
    toxic = bounded_sample(marks.filter("toxic = 1"), "id", max_positive, n_toxic, "toxic").select("id")
    positives = texts.join(F.broadcast(toxic), "id").withColumn("positive", F.lit(1))
    unlabelled = bounded_sample(texts, "id", max_unlabelled, texts.count(), "unlabelled").withColumn(
        "positive", F.lit(0))

    @F.pandas_udf("array<string>")
    def described(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: list(features(body)))

    sample = saved(positives.unionByName(unlabelled).select(
        F.pmod(F.xxhash64(F.lit("member"), "id"), F.lit(members)).cast("int").alias("member"), "positive",
        described("body").alias("found")), "toxicity-sample")
    sizes = {r["positive"]: r["n"] for r in sample.groupBy("positive").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return ToxicityModel({}, -50.0)
    n_pos, n_unl = sizes[1], max(1, sizes.get(0, 0))
    in_pos, in_unl = F.col("in_pos") / n_pos, F.col("in_unl") / n_unl
    spread = F.sqrt((F.col("in_pos") + F.col("in_unl") + 1) / (n_pos + n_unl) * (1 / n_pos + 1 / n_unl))
    chosen = (sample.select("positive", F.explode("found").alias("feature"))
              .groupBy("feature").agg(F.sum("positive").alias("in_pos"),
                                      F.sum(1 - F.col("positive")).alias("in_unl"))
              .filter(F.col("in_pos") + F.col("in_unl") >= 3)
              .select("feature", F.abs((in_pos - in_unl) / spread).alias("strength"))
              .filter(F.col("strength") >= min_strength)
              .orderBy(F.desc("strength"), "feature").limit(max_features).collect())
    names = [r["feature"] for r in chosen]
    numbers = documents.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(names)})

    def train(part: pd.DataFrame) -> pd.DataFrame:
        number = numbers.value
        rows = [np.array(sorted(number[f] for f in found if f in number), np.int64) for found in part["found"]]
        w = fit_nnpu(rows, part["positive"].to_numpy(), len(number), prior)
        return pd.DataFrame({"n": [int(part["positive"].sum())], "w": [w.tolist()]})

    fitted = [r for r in sample.groupBy("member").applyInPandas(train, "n long, w array<double>").collect() if r["n"]]
    w = np.average([r["w"] for r in fitted], axis=0, weights=[r["n"] for r in fitted])
    return ToxicityModel({f: float(x) for f, x in zip(names, w) if abs(x) > 1e-4}, float(w[-1]))


def toxicity(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """Column expression: the score (0 to 1) of every whole text; null and empty texts get the intercept's."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for bodies in batches:
            yield pd.Series([fitted.score(body) for body in bodies], dtype="float64")

    return score(F.col(text))


def score_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, with a quarter of the labels held out for measuring the scores."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = fit_toxicity(documents.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    spark = documents.sparkSession
    return documents.filter(toxicity(spark, fit_toxicity(documents, labels)) < threshold)
