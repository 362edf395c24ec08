import pytest

from credere.plans import repayment


def test_vintage_counts_never_fall(spark, sf_small):
    curves = {}
    for r in repayment.vintage_curves(spark, sf_small).orderBy("age").collect():
        curves.setdefault((r["product"], r["vintage"]), []).append(r)
    for rows in curves.values():
        assert [r["age"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["ever_30"] <= b["ever_30"] <= b["cases"] == a["cases"] for a, b in zip(rows, rows[1:]))
        assert all(r["ever_30"] >= r["ever_60"] >= r["ever_90"] for r in rows)
