import random

import pytest
from pyspark.sql import functions as F

from credere.plans import spatial as sp
from oracle import assert_same

CASES = [
    (sp.outlet_distance, sp.OUTLET_DISTANCE_SQL, ["case_id"]),
    (sp.nearest_outlet, sp.NEAREST_OUTLET_SQL, ["case_id"]),
    (sp.outlet_rank, sp.OUTLET_RANK_SQL, ["case_id"]),
    (sp.outlet_vicinity_counts, sp.OUTLET_VICINITY_COUNTS_SQL, ["case_id"]),
    (sp.customer_density, sp.CUSTOMER_DENSITY_SQL, ["case_id"]),
    (sp.application_neighbours, sp.APPLICATION_NEIGHBOURS_SQL, ["case_id", "rank"]),
    (sp.knn_risk_scores, sp.KNN_RISK_SCORES_SQL, ["case_id"]),
    (sp.knn_income, sp.KNN_INCOME_SQL, ["case_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, fn, sql, key):
    assert_same(fn(spark, sf_mid), sql, sf_mid, key)


def _brute(queries, points, k):
    out = {}
    for q in queries:
        ds = sorted(((q[0] - p[1]) ** 2 + (q[1] - p[2]) ** 2, p[0]) for p in points)
        out[q] = [pid for _, pid in ds[:k]]
    return out


def test_knn_equals_brute_force_with_ties_and_duplicates(spark):
    from credere.operators.spatial import knn_join

    rng = random.Random(7)
    # made-up lattice points: clustered, with many exact duplicates and equal distances
    pts = []
    for i in range(400):
        y, x = rng.randint(0, 60), rng.randint(0, 60)
        if i % 5 == 0:
            y, x = 30, 30
        pts.append((i, y / 10000.0 + 20, x / 10000.0 + 78))
    qs = [(20 + rng.randint(-5, 70) / 10000.0, 78 + rng.randint(-5, 70) / 10000.0) for _ in range(40)] + [(20.003, 78.003)]
    qdf = spark.createDataFrame(qs, "lat double, lon double")
    pdf = spark.createDataFrame(pts, "nid long, lat double, lon double")
    for k in (1, 7, 90, 500):
        got = knn_join(qdf, pdf, k, pid="nid", scale=10000.0).collect()
        by_q = {}
        for r in got:
            by_q.setdefault((r["lat"], r["lon"]), []).append((r["rank"], r["nid"]))
        ipts = [(p[0], round(p[1] * 10000), round(p[2] * 10000)) for p in pts]
        want = _brute([(round(q[0] * 10000), round(q[1] * 10000)) for q in qs], ipts, k)
        for q in qs:
            ranks = [nid for _, nid in sorted(by_q[q])]
            assert ranks == want[(round(q[0] * 10000), round(q[1] * 10000))], (k, q)


def test_knn_runs_are_separate(spark):
    from credere.operators.spatial import knn_join

    pts = spark.createDataFrame([(1, 1, 0.0, 0.0), (1, 2, 0.0, 1.0), (2, 3, 0.0, 0.5)], "run int, nid long, lat double, lon double")
    q = spark.createDataFrame([(1, 0.0, 0.4), (2, 0.0, 0.4)], "run int, lat double, lon double")
    got = {(r["run"], r["nid"]) for r in knn_join(q, pts, 1, pid="nid", by=["run"]).collect()}
    assert got == {(1, 1), (2, 3)}


def test_density_counts_are_symmetric(spark, sf_small):
    from pyspark.sql import functions as F

    d = sp.customer_density(spark, sf_small)
    tot = d.agg(*[F.sum(c) for c in d.columns[1:]]).collect()[0]
    assert all(v % 2 == 0 for v in tot)
    for r in d.collect():
        vals = list(r)[1:]
        assert vals == sorted(vals)


GRID_CASES = [
    (sp.rolling_geo_scores, sp.ROLLING_GEO_SCORES_SQL, ["grid_id", "month"]),
    (sp.income_grid_month, sp.INCOME_GRID_MONTH_SQL, ["grid_id"]),
    (sp.gini_backtest, sp.GINI_BACKTEST_SQL, ["month"]),
]


@pytest.mark.parametrize("fn,sql,key", GRID_CASES, ids=[c[0].__name__ for c in GRID_CASES])
def test_grid_scores_match_brute_force(spark, sf_mid, fn, sql, key):
    assert_same(fn(spark, sf_mid), sql, sf_mid, key)


@pytest.mark.parametrize("fn,sql,k", [
    (sp.rolling_geo_scores, sp.ROLLING_GEO_SCORES_SQL, 376),
    (sp.rolling_behaviour_scores, sp.ROLLING_BEHAVIOUR_SCORES_SQL, 350),
    (sp.income_grid_month, sp.INCOME_GRID_MONTH_SQL, 201),
], ids=["geo", "behaviour", "income"])
def test_grid_scores_with_few_neighbours(spark, sf_mid, fn, sql, k):
    """Seven neighbours of many training rows: the choice of neighbours, at exact centroids too, decides the score."""
    assert_same(fn(spark, sf_mid, k=7), sql.replace(f"rn <= {k}", "rn <= 7"), sf_mid, ["grid_id", "month"])


def test_k_tuning_shape(spark, sf_small):
    rows = sp.knn_k_tuning(spark, sf_small).collect()
    assert len(rows) == 10 and sum(r["best"] for r in rows) == 1


def test_knn_mean_equals_brute_force(spark):
    from credere.operators.spatial import knn_mean

    rng = random.Random(3)
    # made-up lattice points with many rows per location (as balance months of one case)
    pts = []
    for i in range(600):
        loc = rng.randint(0, 80)
        y, x = loc // 9, loc % 9
        pts.append((i, 20 + y / 10000.0, 78 + x / 10000.0, float(rng.random() < 0.3)))
    qs = [(20 + rng.randint(-2, 10) / 10000.0, 78 + rng.randint(-2, 10) / 10000.0) for _ in range(30)]
    pdf = spark.createDataFrame(pts, "nid long, lat double, lon double, v double")
    qdf = spark.createDataFrame(qs, "lat double, lon double")
    for k in (1, 5, 37, 200, 700):
        got = {(r["lat"], r["lon"]): (r["neighbours"], r["value_mean"])
               for r in knn_mean(qdf, pdf, k, pid="nid", value="v", scale=10000.0).collect()}
        for q in qs:
            qy, qx = round(q[0] * 10000), round(q[1] * 10000)
            ds = sorted(((qy - round(p[1] * 10000)) ** 2 + (qx - round(p[2] * 10000)) ** 2, p[0], p[3]) for p in pts)[:k]
            n, m = got[q]
            assert n == len(ds) and m == pytest.approx(sum(d[2] for d in ds) / len(ds)), (k, q)


def test_crowded_places_are_split(spark):
    """Nearly all made-up points lie in one small area: results stay exact, and queries there meet few points."""
    from credere.operators import spatial

    rng = random.Random(11)
    town = [(rng.randint(0, 250), rng.randint(0, 250)) for _ in range(9000)]
    country = [(rng.randint(-300_000, 300_000), rng.randint(-300_000, 300_000)) for _ in range(60)]
    pts = [(i, y, x, float(i % 3 == 0)) for i, (y, x) in enumerate(town + country)]
    qs = [(rng.randint(-5, 255), rng.randint(-5, 255)) for _ in range(40)] + country[:10] + [(400, 400), (-90, 20)]
    pdf = spark.createDataFrame([(i, y / 10000, x / 10000, v) for i, y, x, v in pts], "nid long, lat double, lon double, v double").repartition(4)
    qdf = spark.createDataFrame([(y / 10000, x / 10000) for y, x in qs], "lat double, lon double")
    k = 12
    want = {q: sorted(((q[0] - y) ** 2 + (q[1] - x) ** 2, i, v) for i, y, x, v in pts)[:k] for q in qs}
    near = {}
    for r in spatial.knn_join(qdf, pdf, k, pid="nid", scale=10000.0).collect():
        near.setdefault((round(r.lat * 10000), round(r.lon * 10000)), []).append((r["rank"], r.nid))
    assert {q: [i for _, i in sorted(near[q])] for q in want} == {q: [i for _, i, _ in w] for q, w in want.items()}
    means = {(round(r.lat * 10000), round(r.lon * 10000)): r.value_mean for r in spatial.knn_mean(qdf, pdf, k, pid="nid", value="v", scale=10000.0).collect()}
    assert means == pytest.approx({q: sum(v for _, _, v in w) / k for q, w in want.items()})

    p = spatial._xy(pdf, "lat", "lon", 10000.0, "_p").drop("lat", "lon").selectExpr("0 as run", "*", "1 as _w")
    inside = qdf.limit(40).selectExpr("0 as run", "*")
    met = spatial._candidates(inside, p, ["run"], k, spatial._stats(p, ["run"]), "lat", "lon", 10000.0, None).count()
    assert met <= 40 * 15 * k


def test_a_wide_circle_meets_few_tiles(spark, monkeypatch):
    """Made-up outlets: ranks are exact, and a query goes to few groups, however many points its circle holds."""
    import numpy as np

    from credere.operators import spatial as S

    rng = np.random.default_rng(6)
    py, px, y, x, r = rng.uniform(0, 1, 4000), rng.uniform(0, 1, 4000), rng.uniform(0, 1, 200), rng.uniform(0, 1, 200), rng.uniform(0, 0.8, 200)
    points = spark.createDataFrame([(float(a), float(b)) for a, b in zip(py, px)], "lat double, lon double")
    queries = spark.createDataFrame([(i, float(y[i]), float(x[i]), float(r[i])) for i in range(200)], "id long, lat double, lon double, r double")
    expected = (np.hypot(y[:, None] - py, x[:, None] - px) < r[:, None]).sum(axis=1)
    met, task = spark.sparkContext.accumulator(0), S.cell_counts

    def counted(*args):
        run = task(*args)

        def counting(queries, points):
            met.add(queries.num_rows)
            return run(queries, points)
        return counting

    monkeypatch.setattr(S, "cell_counts", counted)
    found = {v["id"]: v["closer"] for v in S.closer_than(queries, points, qkey="id", radius="r").collect()}
    assert [found[i] for i in range(200)] == expected.tolist()
    assert 200 <= met.value <= 4 * 200
    monkeypatch.setattr(S, "DISC_POINTS", 100)  # tiles too full for wide circles
    found = {v["id"]: v["closer"] for v in S.closer_than(queries, points, qkey="id", radius="r").collect()}
    assert [found[i] for i in range(200)] == expected.tolist()


def test_training_months_are_plain_comparisons(spark):
    from datetime import date, timedelta

    days = [date(2018, 1, 1) + timedelta(n) for n in range(0, 800, 7)]
    rows = spark.createDataFrame([(d,) for d in [*days, None]], "d date")
    runs = sp._runs_for(lambda m: (F.date_sub(m, 450) <= F.col("d")) & (F.col("d") < F.date_sub(m, 150)), "2018-11-01", "2019-12-01")
    months = [date(2018, 11, 1), date(2018, 12, 1), *[date(2019, m, 1) for m in range(1, 13)]]
    for r in rows.select("d", runs.alias("runs")).collect():
        assert r["runs"] == [m for m in months if r["d"] and m - timedelta(450) <= r["d"] < m - timedelta(150)]
