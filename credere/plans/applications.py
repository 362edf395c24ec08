"""Case-level jobs: the case extract, geocoding address, income text, affordability,
segment scorecards and weight of evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.functions.columns import logit, safe_div, sigmoid
from credere.operators import metrics as M
from credere.operators.cases import CASE_COLUMNS
from credere.plans.common import CASES_CTE_SQL, GRID_LATEST_CTE_SQL, cases, table
from credere.plans.grids import DEFAULT_SCORE_EXISTING, DEFAULT_SCORE_NEW, history_at
from credere.session import scratch_path


def application_first_record(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The case table written as Parquet partitioned by month and reloaded for later stages.

    Without ``out_path`` a new folder under the session's checkpoint root is used.
    """
    c = cases(spark, data_dir, text=True).select(*CASE_COLUMNS)
    path = out_path or scratch_path(spark, "case-table")
    c.write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.parquet(path).select(*CASE_COLUMNS)


APPLICATION_FIRST_RECORD_SQL = f"WITH {CASES_CTE_SQL}\nSELECT {', '.join(CASE_COLUMNS)} FROM cases"

ADDRESS_PARTS = ["street_number", "street", "locality", "district", "postcode"]


def address_line(parts: list[str], placeholder: str = "XNA", sep: str = ", ") -> F.Column:
    """Parts joined with ``sep``; the placeholder becomes empty; any null part gives ' '."""
    cleaned = [F.when(F.col(p) == placeholder, F.lit("")).otherwise(F.col(p)) for p in parts]
    joined = F.concat(*[x for i, c in enumerate(cleaned) for x in ((F.lit(sep), c) if i else (c,))])
    return F.coalesce(joined, F.lit(" "))


def application_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases(spark, data_dir, text=True).select("case_id", address_line(ADDRESS_PARTS).alias("address"))


APPLICATION_ADDRESS_SQL = f"""WITH {CASES_CTE_SQL}
SELECT case_id, coalesce(""" + " || ', ' || ".join(
    f"CASE WHEN {p} = 'XNA' THEN '' ELSE {p} END" for p in ADDRESS_PARTS) + ", ' ') AS address FROM cases"

# Characters that make an income text unusable (ranges, brackets, comparisons).
INCOME_REJECT_PATTERN = r"[&();\-_><=]"


def income_value(c: str) -> F.Column:
    """Upper-case, drop one leading RS. / RS / INR, remove NA, commas, slashes and spaces, cast."""
    t = F.regexp_replace(F.upper(F.col(c)), r"^(RS\.|RS|INR)", "")
    t = F.regexp_replace(t, r"NA|,|/| ", "")
    return t.try_cast("double")


def income_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared and verified income text as numbers; cases with unusable characters dropped."""
    c = cases(spark, data_dir, text=True)
    bad = (F.coalesce(F.col("declared_income").rlike(INCOME_REJECT_PATTERN), F.lit(False))
           | F.coalesce(F.col("verified_income").rlike(INCOME_REJECT_PATTERN), F.lit(False)))
    return c.filter(~bad).select("case_id", income_value("declared_income").alias("declared"),
                                 income_value("verified_income").alias("verified"))


def _income_sql(c):
    return (f"TRY_CAST(regexp_replace(regexp_replace(upper({c}), '^(RS\\.|RS|INR)', ''), 'NA|,|/| ', '', 'g') AS DOUBLE)")


INCOME_TEXT_CLEAN_SQL = f"""WITH {CASES_CTE_SQL}
SELECT case_id, {_income_sql('declared_income')} AS declared, {_income_sql('verified_income')} AS verified FROM cases
WHERE NOT coalesce(regexp_matches(declared_income, '[&();\\-_><=]'), false)
  AND NOT coalesce(regexp_matches(verified_income, '[&();\\-_><=]'), false)"""

LIVING_COST = 1500.0


def affordability_ratios(spark: SparkSession, data_dir: str, living_cost: float = LIVING_COST) -> DataFrame:
    """(debt + instalment + living cost) / income for reported and bureau-estimated debt
    against reported, grid-predicted and lesser income."""
    return affordability_of(cases(spark, data_dir), table(spark, data_dir, "bureau_accounts"),
                            table(spark, data_dir, "grid_history"), living_cost)


def affordability_of(c: DataFrame, accounts: DataFrame, history: DataFrame, living_cost: float = LIVING_COST,
                     keep: list[str] | None = None) -> DataFrame:
    """The ratios of the cases ``c``, with ``keep`` of their own columns."""
    keep = list(keep or [])
    est = accounts.filter(F.col("closed").isNull()).groupBy("case_id").agg(F.sum("instalment").alias("_est"))
    h = history_at(c.select(*dict.fromkeys(["case_id", "grid_id", "month", "income", "debt", "instalment"] + keep)),
                   history.withColumnRenamed("income", "predicted_income"), ["predicted_income"])
    x = h.join(est, "case_id", "left").withColumn("estimated_debt", F.coalesce("_est", F.lit(0.0)))
    incomes = {"reported": F.col("income"), "predicted": F.col("predicted_income"),
               "lesser": F.least("income", "predicted_income")}
    debts = {"reported": F.col("debt"), "estimated": F.col("estimated_debt")}
    cols = ["case_id", *keep, "estimated_debt", "predicted_income"]
    for dn, d in debts.items():
        for iname, i in incomes.items():
            v = F.when(d.isNotNull() & i.isNotNull() & (i > 0), (d + F.col("instalment") + living_cost) / i)
            cols.append(v.alias(f"dti_{dn}_{iname}"))
    mean = F.when(F.col("income").isNull(), F.col("predicted_income")).when(
        F.col("predicted_income").isNull(), F.col("income")).otherwise((F.col("income") + F.col("predicted_income")) / 2)
    cols += [safe_div(F.col("income"), F.col("predicted_income")).alias("income_ratio"), mean.alias("income_mean")]
    return x.select(*cols)


AFFORDABILITY_RATIOS_SQL = f"""WITH {CASES_CTE_SQL}, {GRID_LATEST_CTE_SQL},
e AS (SELECT case_id, sum(instalment) AS est FROM bureau_accounts WHERE closed IS NULL GROUP BY case_id),
x AS (SELECT c.case_id, c.income, c.debt, c.instalment, coalesce(e.est, 0) AS estimated_debt, gh.income AS predicted_income
      FROM cases c LEFT JOIN gh ON c.grid_id = gh.grid_id AND c.month = gh.month LEFT JOIN e ON e.case_id = c.case_id),
y AS (SELECT *, least(income, predicted_income) AS lesser FROM x)
SELECT case_id, estimated_debt, predicted_income, """ + ", ".join(
    f"CASE WHEN {d} IS NOT NULL AND {i} IS NOT NULL AND {i} > 0 THEN ({d} + instalment + 1500) / {i} END AS dti_{dn}_{iname}"
    for dn, d in [("reported", "debt"), ("estimated", "estimated_debt")]
    for iname, i in [("reported", "income"), ("predicted", "predicted_income"), ("lesser", "lesser")]) + """,
  CASE WHEN predicted_income <> 0 THEN income / predicted_income END AS income_ratio,
  CASE WHEN income IS NULL THEN predicted_income WHEN predicted_income IS NULL THEN income
       ELSE (income + predicted_income) / 2 END AS income_mean FROM y"""

# Segment scorecards: intercept, weight of the incumbent score's logit, weight of the grid score's logit.
SCORECARDS = {"Others": (-0.6, 0.55, 0.30), "NTC": (-0.4, 0.45, 0.40)}


def scorecard_score(segment: F.Column, risk: F.Column, grid: F.Column, cards: dict = SCORECARDS) -> F.Column:
    """sigmoid(b + w1 logit(risk) + w2 logit(grid)) with the segment's coefficients."""
    out = None
    for seg, (b, w1, w2) in cards.items():
        z = sigmoid(F.lit(b) + w1 * logit(risk) + w2 * logit(grid))
        out = F.when(segment == seg, z) if out is None else out.when(segment == seg, z)
    return F.when(risk.isNotNull(), out)


def with_grid_score(c: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``grid_score``: the published score of the case's grid and segment; unscored grids take defaults."""
    g = (F.when(F.col("segment") == "NTC", F.coalesce("score_new", F.lit(DEFAULT_SCORE_NEW)))
         .when(F.col("segment") == "Others", F.coalesce("score_existing", F.lit(DEFAULT_SCORE_EXISTING))))
    return history_at(c, history, ["score_existing", "score_new"]).withColumn("grid_score", g).drop("score_existing", "score_new")


def apply_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment scorecards on the incumbent and grid scores; unscored grids take defaults."""
    c = cases(spark, data_dir).select("case_id", "segment", "grid_id", "month", "risk_score")
    h = with_grid_score(c, table(spark, data_dir, "grid_history"))
    return h.select("case_id", "segment", "grid_score",
                    scorecard_score(F.col("segment"), F.col("risk_score"), F.col("grid_score")).alias("score"))


def _logit_sql(c):
    return f"ln(greatest(least({c}, 1 - 1e-6), 1e-6) / (1 - greatest(least({c}, 1 - 1e-6), 1e-6)))"


APPLY_SCORECARD_SQL = f"""WITH {CASES_CTE_SQL}, {GRID_LATEST_CTE_SQL},
x AS (SELECT c.case_id, c.segment, c.risk_score,
             CASE WHEN c.segment = 'NTC' THEN coalesce(gh.score_new, {DEFAULT_SCORE_NEW})
                  WHEN c.segment = 'Others' THEN coalesce(gh.score_existing, {DEFAULT_SCORE_EXISTING}) END AS grid_score
      FROM cases c LEFT JOIN gh ON c.grid_id = gh.grid_id AND c.month = gh.month)
SELECT case_id, segment, grid_score, CASE WHEN risk_score IS NOT NULL THEN
  CASE WHEN segment = 'Others' THEN 1 / (1 + exp(-(-0.6 + 0.55 * {_logit_sql('risk_score')} + 0.30 * {_logit_sql('grid_score')})))
       WHEN segment = 'NTC' THEN 1 / (1 + exp(-(-0.4 + 0.45 * {_logit_sql('risk_score')} + 0.40 * {_logit_sql('grid_score')}))) END
  END AS score FROM x"""


def woe_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE of each matured case's bureau-score decile; missing scores form bin 0."""
    c = cases(spark, data_dir).filter(F.col("matured_120") == 1).select(
        "case_id", F.col("bureau_score").cast("double").alias("x"), F.col("fstqpd30").alias("y"))
    b = M.assign_quantile_bins(c, "x", M.quantile_edges(c, "x", 10)).withColumn("bin", F.coalesce("bin", F.lit(0)))
    w = M.woe_table(b, "y", [])
    return b.join(w.select("bin", "woe"), "bin").select("case_id", "bin", "woe", (-F.col("woe")).alias("score_woe"))


WOE_APPLY_SQL = f"""WITH {CASES_CTE_SQL}, r AS (SELECT case_id, bureau_score::DOUBLE AS x, fstqpd30 AS y FROM cases WHERE matured_120 = 1),
ed AS (SELECT list_sort(list_distinct(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS e FROM r WHERE x IS NOT NULL),
b AS (SELECT r.*, CASE WHEN x IS NULL THEN 0 ELSE 1 + len(list_filter(e[2:len(e) - 1], lambda v: v < x)) END AS bin FROM r, ed),
w AS (SELECT bin, sum(1 - y) / (SELECT sum(1 - y) FROM r) AS gs, sum(y) / (SELECT sum(y) FROM r) AS bs FROM b GROUP BY bin)
SELECT case_id, bin, CASE WHEN gs > 0 AND bs > 0 THEN ln(gs / bs) END AS woe,
       -CASE WHEN gs > 0 AND bs > 0 THEN ln(gs / bs) END AS score_woe FROM b JOIN w USING (bin)"""
