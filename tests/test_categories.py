import math
from collections import Counter

from credere.plans import categories as cat


def test_categories_merge_by_bad_rate(spark):
    """Made-up categories: rows and bads decide the groups, case and outer blanks do not."""
    made = {"a": (100, 10), "b": (100, 12), "c": (100, 50), "d": (8, 4), "e": (200, 160), "rare one": (20, 4), "other": (9, 1), None: (30, 3), " ": (10, 1)}
    rows = [(k, int(i < b)) for k, (n, b) in made.items() for i in range(n)]
    table = spark.createDataFrame([(f" {k.upper()} " if k and i % 2 else k, y) for i, (k, y) in enumerate(rows)], "code string, bad int")
    groups = cat.fit_category_groups(table, ["code"], "bad")
    found = {r.category: r for r in groups.collect()}
    assert {c: (r.rows, r.bads) for c, r in found.items()} == {
        "A": (100, 10), "B": (100, 12), "C": (100, 50), "E": (200, 160), "(rare)": (37, 9), "(missing)": (40, 4)}
    # the rare ones hold over 5% but the fewest rows, and their rate is closer to B's than to C's
    assert {c: r.group for c, r in found.items()} == {"A": 1, "B": 1, "(rare)": 1, "C": 2, "E": 3, "(missing)": 0}
    goods, bads = 577 - 245, 245
    assert math.isclose(found["A"].woe, math.log((237 - 31) / goods / (31 / bads)))
    scored = cat.apply_category_groups(spark.createDataFrame([("A ",), ("never seen",), (None,)], "code string"), groups, ["code"])
    assert {r.code: r.woe_code for r in scored.collect()} == {"A ": found["A"].woe, "never seen": found["(rare)"].woe, None: found["(missing)"].woe}


def test_groups_of_debit_attempts(spark, sf_mid):
    rows = cat.woe_category_groups(spark, sf_mid).collect()
    totals = Counter()
    for r in rows:
        totals[r.predictor] += r.rows
        assert (r.group == 0) == (r.category == cat.MISSING) and r.group <= 3 and r.category == r.category.strip().upper() or r.category == cat.RARE or r.group == 0
    assert len(totals) == 12 and len(set(totals.values())) == 1
    for predictor in totals:
        rates = [sum(r.bads for r in rows if (r.predictor, r.group) == (predictor, g)) / n for g in (1, 2, 3)
                 if (n := sum(r.rows for r in rows if (r.predictor, r.group) == (predictor, g)))]
        assert rates == sorted(rates)
