import pytest


def test_feature_columns_are_filled_without_a_wide_pivot(spark, tmp_path, monkeypatch):
    """Made-up cases: every slot's values reach their columns, sparse columns go, and no step aggregates a row as wide as the table."""
    from pyspark.sql import types as T

    from credere.operators import wide

    monkeypatch.setattr(wide, "CELLS", 20)
    base = spark.createDataFrame([(i, f"P{i % 3}") for i in range(40)], "case_id long, product string")
    long = spark.createDataFrame([(i, 1, [i / 4, float(i)]) for i in range(0, 40, 2)] + [(i, 2, [None if i == 3 else -1.0 * i]) for i in range(40)]
                                 + [(7, 3, [1.0]), (99, 3, [1.0]), (98, 3, [1.0])], "case_id long, _slot int, _values array<double>")
    field = lambda n, t=T.DoubleType(): T.StructField(n, t)
    slots = {1: [field("share"), field("events", T.LongType())], 2: [field("last")], 3: [field("rare")], 4: [field("never")]}
    found = wide.widened(base, long, "case_id", slots, 0.95)
    assert found.dtypes == [("case_id", "bigint"), ("product", "string"), ("share", "double"), ("events", "bigint"), ("last", "double")]
    assert sorted(map(tuple, found.collect())) == [
        (i, f"P{i % 3}", None if i % 2 else i / 4, None if i % 2 else i, None if i == 3 else -1.0 * i) for i in range(40)]


def test_blended_score_works_through_the_events_once(spark, sf_mid):
    from credere.plans.modelling import loyalty_blended_score

    scored = loyalty_blended_score(spark, sf_mid, max_iter=2)
    assert not [f for f in scored.inputFiles() if "loyalty_activity" in f]
    assert scored.filter("score between 0 and 1").count() == scored.count() > 0
