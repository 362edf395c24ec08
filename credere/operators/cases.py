"""The case table: one record per credit case, as every modelling and scoring job consumes it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.functions.columns import month_start

CASE_COLUMNS = [
    "case_id", "record_id", "client_id", "phone", "record_ts", "decision_date", "month", "product",
    "bureau_score", "segment", "lat", "lon", "grid_id", "outlet_id", "risk_score", "income", "debt",
    "instalment", "fpd10", "fpd30", "fspd30", "fstpd30", "fstqpd30", "fstqpd60", "matured_90", "matured_120",
]


def pick_per_key(df: DataFrame, keys: list[str], order: list[str], latest: bool = False) -> DataFrame:
    """One row per key: the row first (or last) in ``order``; order must be unique within a key.

    Written as ``min(struct(order..., row))`` in a hash aggregate instead of a window,
    so a key holding a large share of the rows is combined map-side before the
    shuffle rather than sorted in one task.
    """
    other = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in other]).alias("_r")
    agg = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_r")).select(*keys, *[F.col("_r." + c).alias(c) for c in order + other])


def add_segment(df: DataFrame, score: str = "bureau_score", cutoff: int = 300) -> DataFrame:
    """segment = 'NTC' (new to credit) below the cutoff, 'Others' at or above, null if unknown."""
    s = F.col(score)
    return df.withColumn("segment", F.when(s < cutoff, "NTC").when(s >= cutoff, "Others"))


def first_approved(applications: DataFrame) -> DataFrame:
    """First APPROVED record of each case (earliest record_ts, ties lowest record_id),
    with ``segment`` and ``month`` (first day of the decision month). All other
    application columns are carried unchanged."""
    approved = applications.filter(F.col("status") == "APPROVED").drop("status")
    one = pick_per_key(approved, ["case_id"], ["record_ts", "record_id"])
    return add_segment(one).withColumn("month", month_start("decision_date"))


def modelling_population(cases: DataFrame, product: str = "CD", start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Durables, existing-customer cases with a matured target and an incumbent score."""
    c = cases.filter((F.col("product") == product) & (F.col("bureau_score") >= 300)
                     & (F.col("matured_120") == 1) & F.col("risk_score").isNotNull())
    if start:
        c = c.filter(F.col("decision_date") >= F.lit(start).cast("date"))
    if end:
        c = c.filter(F.col("decision_date") < F.lit(end).cast("date"))
    return c
