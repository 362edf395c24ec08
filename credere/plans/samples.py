"""Training samples and splits, reproducible from a hash of the case id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.functions.columns import hash_rank_key
from credere.operators.cases import modelling_population
from credere.operators.sampling import hash_rank, mark_smallest, smallest_by_hash
from credere.plans.common import CASES_CTE_SQL, cases, md5_key_sql


def balance_classes(df: DataFrame, target: str, salt: str, cap: int, key: str = "case_id") -> DataFrame:
    """Exactly b = min(cap, bads) rows of each class, smallest hash of the key first."""
    d = df.withColumn("_h", hash_rank_key(salt, key))
    b = d.select(F.least(F.lit(cap), F.sum(F.col(target).cast("long")))).scalar()
    return smallest_by_hash(d, [target], "_h", key, b)


def balanced_training_sample(spark: SparkSession, data_dir: str, cap: int = 300000) -> DataFrame:
    """Equal numbers of bads and goods among matured, geocoded 2018 cases."""
    c = cases(spark, data_dir).filter((F.col("matured_120") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
                                      & (F.year("decision_date") == 2018))
    c = c.select("case_id", F.col("fstqpd30").cast("int").alias("y"))
    s = balance_classes(c, "y", "s:", cap)
    return s.select("case_id", "y", F.col("_size").alias("class_rows"))


BALANCED_TRAINING_SAMPLE_SQL = f"""WITH {CASES_CTE_SQL},
c AS (SELECT case_id, fstqpd30::INTEGER AS y, {md5_key_sql("'s:' || case_id")} AS h FROM cases
      WHERE matured_120 = 1 AND lat IS NOT NULL AND lon IS NOT NULL AND year(decision_date) = 2018),
r AS (SELECT *, row_number() OVER (PARTITION BY y ORDER BY h, case_id) AS rn, count(*) OVER (PARTITION BY y) AS class_rows FROM c)
SELECT case_id, y, class_rows FROM r WHERE rn <= least(300000, (SELECT sum(y) FROM c))"""


def _population(spark, data_dir):
    return modelling_population(cases(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Per decision month, the floor(0.2 n) smallest hashes are test, the rest train."""
    p = _population(spark, data_dir).select("case_id", "month").withColumn("_h", hash_rank_key("split:", "case_id"))
    m = mark_smallest(p, ["month"], "_h", "case_id", F.floor(F.col("_size") * test_share).cast("long"))
    return m.select("case_id", "month", F.when(F.col("_selected"), "test").otherwise("train").alias("split"))


_POP_SQL = """pop AS (SELECT * FROM cases WHERE product = 'CD' AND bureau_score >= 300 AND matured_120 = 1
                AND risk_score IS NOT NULL)"""

RANDOM_SPLIT_SQL = f"""WITH {CASES_CTE_SQL}, {_POP_SQL},
r AS (SELECT case_id, month, row_number() OVER (PARTITION BY month ORDER BY {md5_key_sql("'split:' || case_id")}, case_id) AS rn,
             count(*) OVER (PARTITION BY month) AS n FROM pop)
SELECT case_id, month, CASE WHEN rn <= floor(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r"""

# Out-of-time split ranges: name, first day, day after the last.
TIME_SPLITS = [("train", "2018-01-01", "2019-01-01"), ("validation", "2019-01-01", "2019-07-01"),
               ("test", "2019-07-01", "2020-01-01")]


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cases(spark, data_dir)
    d = F.col("decision_date")
    s = None
    for name, lo, hi in TIME_SPLITS:
        cond = (d >= F.lit(lo).cast("date")) & (d < F.lit(hi).cast("date"))
        s = F.when(cond, name) if s is None else s.when(cond, name)
    return c.select("case_id", "decision_date", s.alias("split"))


TIME_SPLIT_SQL = f"""WITH {CASES_CTE_SQL}
SELECT case_id, decision_date, CASE WHEN decision_date >= DATE '2018-01-01' AND decision_date < DATE '2019-01-01' THEN 'train'
  WHEN decision_date >= DATE '2019-01-01' AND decision_date < DATE '2019-07-01' THEN 'validation'
  WHEN decision_date >= DATE '2019-07-01' AND decision_date < DATE '2020-01-01' THEN 'test' END AS split FROM cases"""


def stratified_folds_of(df: DataFrame, target: str, k: int = 5, salt: str = "fold:", key: str = "case_id") -> DataFrame:
    """fold = ((rank - 1) mod k) + 1 with rank by hash within each class."""
    d = df.withColumn("_h", hash_rank_key(salt, key))
    r = hash_rank(d, [target], "_h", key)
    return r.withColumn("fold", (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_h", "_rank")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    p = _population(spark, data_dir).select("case_id", F.col("fstqpd30").cast("int").alias("y"))
    return stratified_folds_of(p, "y", k).select("case_id", "y", "fold")


STRATIFIED_FOLDS_SQL = f"""WITH {CASES_CTE_SQL}, {_POP_SQL}
SELECT case_id, fstqpd30::INTEGER AS y,
       ((row_number() OVER (PARTITION BY fstqpd30 ORDER BY {md5_key_sql("'fold:' || case_id")}, case_id) - 1) % 5 + 1)::INTEGER AS fold
FROM pop"""
