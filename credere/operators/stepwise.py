"""Stepwise choice of predictors for a logistic regression, judged by cross-validated Gini.

Every step compares many small models: each candidate set on each fold. They are fitted together, so
that a Newton iteration of all of them costs one scan of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.operators import metrics as M

EVERY_ROW = -1  # as the fold to leave out


class Model(NamedTuple):
    """A set of predictors, and the fold that its fit leaves out."""

    predictors: tuple[str, ...]
    fold: int


def fit_together(rows: DataFrame, models: list[Model], target: str, fold: str, ridge: float = 1e-6, iterations: int = 12) -> list[np.ndarray]:
    """Intercept and weights of each logistic regression; a slight ridge keeps separable classes finite.

    Each partition returns its gradients and curvatures, which Spark sums, so the driver gets a few numbers a model.
    """
    names = sorted({p for m in models for p in m.predictors})
    places = [np.array([0] + [names.index(p) + 1 for p in m.predictors]) for m in models]
    weights = [np.zeros(len(at)) for at in places]
    sizes = [len(at) * (len(at) + 1) + 1 for at in places]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows)] + [batch.column(n).to_numpy(zero_copy_only=False) for n in names])
            y, left_out = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_y", "_fold"))
            found = []
            for m, at, w in zip(models, places, weights):
                used = left_out != m.fold
                xs = x[used][:, at]
                p = 1 / (1 + np.exp(-np.clip(xs @ w, -30, 30)))
                found += [xs.T @ (y[used] - p), ((xs.T * (p * (1 - p))) @ xs).ravel(), [used.sum()]]
            total += np.concatenate(found)
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "v": total})

    read = rows.select(*[F.col(n).cast("double") for n in names], F.col(target).cast("double").alias("_y"), F.col(fold).cast("int").alias("_fold"))
    for _ in range(iterations):
        found = read.mapInArrow(sums, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
        total = np.zeros(sum(sizes))
        total[found["at"]] = found["v"]
        moved = 0.0
        for i, part in enumerate(np.split(total, np.cumsum(sizes)[:-1])):
            n = len(places[i])
            penalty = ridge * max(part[-1], 1) * np.eye(n)
            step = np.linalg.solve(part[n:-1].reshape(n, n) + penalty, part[:n] - penalty @ weights[i])
            weights[i] = weights[i] + step
            moved = max(moved, float(np.abs(step).max()))
        if moved < 1e-6:
            break
    return weights


def cross_validated_ginis(rows: DataFrame, sets: list[tuple[str, ...]], target: str, fold: str, folds: int) -> tuple[list[float], list[np.ndarray]]:
    """Mean Gini over the folds left out, and the weights on all rows, for each set of predictors."""
    fitted = fit_together(rows, [Model(s, k) for s in sets for k in (*range(folds), EVERY_ROW)], target, fold)

    def linear(s: tuple[str, ...], w: np.ndarray) -> Column:
        out = F.lit(float(w[0]))
        for name, weight in zip(s, w[1:]):
            out = out + F.col(name) * float(weight)
        return out

    scores = []
    for i, s in enumerate(sets):
        per_fold = F.array(*[linear(s, w) for w in fitted[i * (folds + 1):i * (folds + 1) + folds]])
        scores.append(F.struct(F.lit(i).alias("set"), F.element_at(per_fold, F.col(fold).cast("int") + 1).alias("score")))
    scored = rows.select(fold, target, F.explode(F.array(*scores)).alias("s")).select(fold, target, "s.*")
    ginis = M.auc_by(scored, ["set", fold], target, "score").groupBy("set").agg(F.avg("gini").alias("gini")).collect()
    found = {r["set"]: r["gini"] for r in ginis}
    return [found.get(i) or 0.0 for i in range(len(sets))], fitted[folds::folds + 1]


class Step(NamedTuple):
    step: int
    added: str | None
    removed: str | None
    gini: float
    predictors: list[str]


def select_stepwise(rows: DataFrame, predictors: list[str], target: str, fold: str, folds: int, related: dict[tuple[str, str], float],
                    min_gain: float = 0.002, max_corr: float = 0.7) -> list[Step]:
    """Add the predictor that gains most, then remove those that have become idle, until neither helps.

    A predictor enters with a gain of at least ``min_gain`` in cross-validated Gini, if its correlation with each chosen one
    is below ``max_corr`` and all weights have the sign of their predictor's own relation to the target; it leaves when
    the Gini without it is less than half of ``min_gain`` lower. ``related`` holds the correlations of all pairs, the
    target included. No set is taken twice, so the search ends.
    """
    def r(a: str, b: str) -> float:
        return related.get((a, b), related.get((b, a))) or 0.0

    chosen, gini, steps, taken = (), 0.0, [], {()}
    while True:
        allowed = [(*chosen, p) for p in predictors if p not in chosen and all(abs(r(p, c)) < max_corr for c in chosen)]
        allowed = [s for s in allowed if frozenset(s) not in taken]
        if not allowed:
            return steps
        ginis, weights = cross_validated_ginis(rows, allowed, target, fold, folds)
        fair = [(g, s) for g, s, w in zip(ginis, allowed, weights) if all(v * r(p, target) >= 0 for p, v in zip(s, w[1:]))]
        if not fair or max(fair)[0] - gini < min_gain:
            return steps
        gini, chosen = max(fair)
        taken.add(frozenset(chosen))
        steps.append(Step(len(steps) + 1, chosen[-1], None, gini, list(chosen)))
        while len(chosen) > 2:
            without = [tuple(p for p in chosen if p != c) for c in chosen[:-1]]
            left, s = max(zip(cross_validated_ginis(rows, without, target, fold, folds)[0], without))
            if gini - left >= min_gain / 2 or frozenset(s) in taken:
                break
            removed, = set(chosen) - set(s)
            gini, chosen = left, s
            taken.add(frozenset(chosen))
            steps.append(Step(len(steps) + 1, None, removed, gini, list(chosen)))
