import random

import pytest
from pyspark.sql import functions as F

from credere.operators import quantiles


@pytest.mark.parametrize("accuracy", [10_000, 40])
def test_quantiles_equal_sorted_values(spark, monkeypatch, accuracy):
    """Made-up values with heavy ties, a huge group and tiny ones; a coarse sketch must change nothing."""
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    rng = random.Random(6)
    rows = [("big", rng.choice([0.0, 0.0, rng.gauss(0, 5), float(rng.randrange(9))]), rng.random()) for _ in range(9000)]
    rows += [("one", 7.5, None), ("two", -1.0, 4.0), ("two", 2.0, None), ("none", None, None)]
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(6)
    probs = [0.0, 0.01, 0.25, 0.5, 0.95, 1.0]
    found = {(r.g, r.column): (r.n, r.quantiles) for r in quantiles.exact_quantiles(df, ["a", "b"], probs, ["g"]).collect()}
    want = df.groupBy("g").agg(*[F.percentile(c, F.array(*map(F.lit, probs))).alias(c) for c in "ab"], *[F.count(c).alias("n" + c) for c in "ab"]).collect()
    assert found == {(r.g, c): (r["n" + c], r[c]) for r in want for c in "ab" if r["n" + c]}


def test_one_quantile_of_a_column(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    assert [r.x for r in quantiles.exact_quantile(df, "x", 0.25).collect()] == [1.5]
    assert quantiles.exact_quantile(df.filter("x is null"), "x", 0.25).count() == 0
