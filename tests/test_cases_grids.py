import pytest
from credere.plans import samples as sa


def test_scorecard_known_answers(spark):
    from pyspark.sql import functions as F
    from credere.functions.columns import logit, sigmoid

    pairs = [(0.163698, 0.512941), (0.133694, 0.491616), (0.253384, 0.526039), (0.189856, 0.496491),
             (0.138207, 0.540940336), (0.298317, 0.482747204)]
    df = spark.range(1)
    z = F.lit(-2.7974444)
    for w, s in pairs:
        z = z + w * logit(F.lit(s))
    assert df.select(sigmoid(z)).collect()[0][0] == pytest.approx(0.0590995538, abs=1e-9)


def test_split_sizes_exact(spark, sf_mid):
    from pyspark.sql import functions as F

    s = sa.random_split(spark, sf_mid)
    g = s.groupBy("month").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    assert all(r["t"] == int(0.2 * r["n"]) for r in g)


def test_balance_exact_and_partition_free(spark, sf_mid):
    a = sorted(sa.balanced_training_sample(spark, sf_mid).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(sa.balanced_training_sample(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    ys = [r["y"] for r in a]
    assert ys.count(0) == ys.count(1)
