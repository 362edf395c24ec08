"""Repayment over time: vintage curves, and what was known of a returning client at a decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.plans.balances import BALANCE_DEDUP_SQL, merge_balances
from credere.plans.common import CASES_CTE_SQL, cases, table

ARREARS = [30, 60, 90]


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's and decision month's cases that ever fell 30, 60 or 90 days behind, by age in months.

    A case counts once per threshold, at the age when it first reached it, so the curves are running
    sums over a small table of vintages and ages.
    """
    c = cases(spark, data_dir, columns=["product"]).select("case_id", "product", F.col("month").alias("vintage"))
    b = merge_balances(table(spark, data_dir, "balances")).filter(F.col("dpd").isNotNull())
    age = F.months_between(F.trunc("balance_date", "month"), "vintage").cast("int")
    aged = b.join(c, "case_id").withColumn("age", age).filter("age >= 1")
    firsts = aged.groupBy("case_id", "product", "vintage").agg(
        F.max("age").alias("oldest"), *[F.min(F.when(F.col("dpd") >= d, F.col("age"))).alias(f"first_{d}") for d in ARREARS])
    # per vintage, how many cases reached each threshold at each age: one small array of counts per threshold
    events = firsts.select("product", "vintage", "oldest", F.explode(F.array(
        F.struct(F.lit(0).alias("level"), F.lit(1).alias("age")),
        *[F.struct(F.lit(d).alias("level"), F.col(f"first_{d}").alias("age")) for d in ARREARS])).alias("e"))
    counts = events.groupBy("product", "vintage", "e.level", "e.age").agg(F.count("*").alias("n"), F.max("oldest").alias("oldest"))
    vintages = counts.groupBy("product", "vintage").agg(
        F.max("oldest").alias("oldest"), F.collect_list(F.struct("level", "age", "n")).alias("reached"))

    def upto(level: int) -> F.Column:
        return F.expr(f"aggregate(filter(reached, r -> r.level = {level} and r.age <= age), 0L, (s, r) -> s + r.n)")

    ages = vintages.withColumn("age", F.explode(F.sequence(F.lit(1), "oldest")))
    found = ages.select("product", "vintage", "age", upto(0).alias("cases"), *[upto(d).alias(f"ever_{d}") for d in ARREARS])
    return found.select("*", *[(F.col(f"ever_{d}") / F.col("cases")).alias(f"rate_{d}") for d in ARREARS])


VINTAGE_CURVES_SQL = f"""WITH {CASES_CTE_SQL}, b AS ({BALANCE_DEDUP_SQL}),
a AS (SELECT c.case_id, c.product, c.month AS vintage, b.dpd, date_diff('month', c.month, date_trunc('month', b.balance_date)) AS age
      FROM b JOIN cases c USING (case_id) WHERE b.dpd IS NOT NULL),
v AS (SELECT product, vintage, max(age) AS oldest, count(DISTINCT case_id) AS cases FROM a WHERE age >= 1 GROUP BY ALL),
g AS (SELECT product, vintage, cases, unnest(range(1, oldest + 1)) AS age FROM v)
SELECT g.product, g.vintage, g.age::INTEGER AS age, g.cases, """ + ", ".join(
    f"count(DISTINCT a.case_id) FILTER (WHERE a.dpd >= {d}) AS ever_{d}, count(DISTINCT a.case_id) FILTER (WHERE a.dpd >= {d}) / g.cases AS rate_{d}"
    for d in ARREARS) + """
FROM g JOIN a ON a.product IS NOT DISTINCT FROM g.product AND a.vintage = g.vintage AND a.age BETWEEN 1 AND g.age
GROUP BY g.product, g.vintage, g.age, g.cases"""


def client_repayment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a client had repaid earlier loans, as far as it was known on the day of each decision.

    Of every earlier loan's month the last version loaded before the decision counts, so later
    restatements change nothing. First-time clients have zero counts. The work grows with the pairs of
    loans per client, of which a person has few.
    """
    c = cases(spark, data_dir, columns=["client_id"]).select("case_id", "client_id", "decision_date")
    earlier = c.select("client_id", F.col("case_id").alias("earlier"), F.col("decision_date").alias("earlier_date"))
    pairs = c.join(earlier, "client_id").filter("earlier_date < decision_date").select("case_id", "decision_date", "earlier")
    balances = table(spark, data_dir, "balances").select(F.col("case_id").alias("earlier"), "balance_date", "loaded_at", "dpd")
    known = pairs.join(balances, "earlier").filter("balance_date < decision_date and loaded_at < cast(decision_date as timestamp)")
    months = (known.groupBy("case_id", "earlier", "balance_date").agg(F.max(F.struct("loaded_at", "dpd")).alias("last"))
              .select("case_id", "balance_date", F.col("last.dpd").alias("dpd")).filter("dpd is not null"))
    last = F.max(F.struct("balance_date", "dpd"))
    seen = months.groupBy("case_id").agg(F.count("*").alias("months"), F.count_if(F.col("dpd") > 0).alias("late_months"),
                                         F.max("dpd").alias("worst_dpd"), last.alias("last"))
    loans = pairs.groupBy("case_id").agg(F.count("*").alias("earlier_cases"))
    zero = F.lit(0).cast("long")
    return c.join(loans, "case_id", "left").join(seen, "case_id", "left").select(
        "case_id", *[F.coalesce(n, zero).alias(n) for n in ("earlier_cases", "months", "late_months")],
        F.col("worst_dpd").cast("int").alias("worst_dpd"), F.col("last.balance_date").alias("last_balance"),
        F.col("last.dpd").cast("int").alias("last_dpd"))


CLIENT_REPAYMENT_HISTORY_SQL = f"""WITH {CASES_CTE_SQL},
p AS (SELECT c.case_id, c.decision_date, e.case_id AS earlier FROM cases c JOIN cases e
      ON c.client_id = e.client_id AND e.decision_date < c.decision_date),
m AS (SELECT p.case_id, p.earlier, b.balance_date, arg_max(struct_pack(d := b.dpd), b.loaded_at).d AS dpd
      FROM p JOIN balances b ON b.case_id = p.earlier AND b.balance_date < p.decision_date AND b.loaded_at < p.decision_date GROUP BY ALL),
k AS (SELECT * FROM m WHERE dpd IS NOT NULL)
SELECT c.case_id, (SELECT count(*) FROM p WHERE p.case_id = c.case_id) AS earlier_cases, count(k.dpd) AS months,
       count(*) FILTER (WHERE k.dpd > 0) AS late_months, max(k.dpd) AS worst_dpd, max(k.balance_date) AS last_balance,
       arg_max(k.dpd, (k.balance_date, k.dpd)) AS last_dpd
FROM cases c LEFT JOIN k ON k.case_id = c.case_id GROUP BY c.case_id"""
