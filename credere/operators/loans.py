"""Loan-term formulas over the bureau trade-line table.

P = principal, B = balance, E = instalment, n = instalments paid, T = tenure in months,
r = EIR / 1200 (monthly rate from an annual percentage).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from credere.functions.columns import safe_div


def fixed_rate(rate: Column) -> Column:
    """Rates written x100 (above 100) are divided by 100."""
    return F.when(rate > 100, rate / 100).otherwise(rate)


def months_between_days(a: Column, b: Column) -> Column:
    """|b - a| in days / 30.5, rounded half to even."""
    return F.bround(F.abs(F.datediff(b, a)) / 30.5, 0).cast("int")


def instalment_from_balance(P: Column, B: Column, r: Column, n: Column) -> Column:
    """(P(1+r)^n - B) r / ((1+r)^n - 1)."""
    g = F.pow(1 + r, n)
    return safe_div((P * g - B) * r, g - 1)


def instalment_from_tenure(P: Column, r: Column, T: Column) -> Column:
    """P r (1+r)^T / ((1+r)^T - 1)."""
    g = F.pow(1 + r, T)
    return safe_div(P * r * g, g - 1)


def tenure_from_instalment(E: Column, P: Column, r: Column) -> Column:
    """ln(E / (E - P r)) / ln(1 + r); null when E <= P r or r = 0."""
    ok = (E > P * r) & (r != 0)
    return F.when(ok, safe_div(F.log(E / (E - P * r)), F.log(1 + r)))


def flat_rate_from_balance(P: Column, B: Column, E: Column, n: Column) -> Column:
    """1200 (B + E n - P) / (P n)."""
    return safe_div(1200 * (B + E * n - P), P * n)


def flat_rate_from_tenure(P: Column, E: Column, T: Column) -> Column:
    """1200 (E T - P) / (P T)."""
    return safe_div(1200 * (E * T - P), P * T)


def clamp_open(x: Column, is_open: Column, lo: Column, hi: Column) -> Column:
    """Open accounts only: cap at hi, floor at lo; a missing estimate becomes hi."""
    return F.when(is_open, F.greatest(F.least(F.coalesce(x, hi), hi), lo)).otherwise(x)
