"""Geospatial jobs: outlet distances and ranks, vicinity and density counts, and the
neighbourhood (k-nearest-neighbour) risk and income scores per case and per map grid.

Case coordinates carry four decimals, so case-to-case distances are computed on the
1/10000-degree lattice (exact ties, broken by the lower case id). Outlet coordinates are
arbitrary doubles.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credere.functions.columns import flat_km, haversine_km, hash_rank_key, logit, safe_div, sigmoid
from credere.operators import metrics as M
from credere.operators.nearest import knn_summary
from credere.operators.quantiles import exact_quantile
from credere.operators.sampling import smallest_by_hash
from credere.operators.spatial import closer_than, knn_join, knn_mean, radius_counts
from credere.plans.balances import DELINQUENCY_TRANSITIONS_SQL, merge_balances, transitions
from credere.plans.common import CASES_CTE_SQL, cases, md5_key_sql, table, written
from credere.plans.grids import DEFAULT_INCOME, centroids
from credere.session import checkpoint_root
from credere.sources.tables import upsert_partitions, write_partitions, write_snapshot

LATTICE = 10000.0
RADII = [0.005, 0.01, 0.02, 0.03, 0.05]
RADIUS_LABELS = ["500m", "1km", "2km", "3km", "5km"]


def _geocoded(c: DataFrame) -> DataFrame:
    return c.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _date(s: str):
    return F.lit(s).cast("date")


def outlet_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine and flat-earth km from each geocoded case to the outlet it used."""
    c = _geocoded(cases(spark, data_dir)).select("case_id", "outlet_id", "lat", "lon")
    o = table(spark, data_dir, "outlets").select("outlet_id", F.col("lat").alias("olat"), F.col("lon").alias("olon"))
    j = c.join(o, "outlet_id")
    a = (F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon"))
    return j.select("case_id", "outlet_id", haversine_km(*a).alias("haversine_km"), flat_km(*a).alias("flat_km"))


def _hav_sql(a, b, c, d):
    return (f"(2 * 6371 * asin(sqrt(pow(sin((radians({c}) - radians({a})) / 2), 2) + cos(radians({a})) * cos(radians({c})) "
            f"* pow(sin((radians({d}) - radians({b})) / 2), 2))))")


OUTLET_DISTANCE_SQL = f"""WITH {CASES_CTE_SQL}
SELECT c.case_id, c.outlet_id, {_hav_sql('c.lat', 'c.lon', 'o.lat', 'o.lon')} AS haversine_km,
       111.319 * sqrt(pow(o.lat - c.lat, 2) + pow((o.lon - c.lon) * cos((c.lat + o.lat) * pi() / 360), 2)) AS flat_km
FROM cases c JOIN outlets o USING (outlet_id) WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL"""


def nearest_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest outlet by degree distance (ties lowest id), km to it and to the outlet used."""
    c = _geocoded(cases(spark, data_dir)).filter(F.col("product") == "CD").select("case_id", "outlet_id", "lat", "lon")
    o = table(spark, data_dir, "outlets").select("outlet_id", "lat", "lon")
    n = o.select(F.col("outlet_id").alias("nid"), "lat", "lon", F.col("lat").alias("nlat"), F.col("lon").alias("nlon"))
    nn = knn_summary(c, n, 1, lambda distance, *found: [v[:, 0] for v in found], "nid long, nlat double, nlon double", pid="nid",
                     values=["nid", "nlat", "nlon"], per_tile=8.0)
    j = c.join(nn, ["lat", "lon"], "left").join(
        o.select("outlet_id", F.col("lat").alias("ulat"), F.col("lon").alias("ulon")), "outlet_id", "left")
    near = haversine_km(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon"))
    used = haversine_km(F.col("lat"), F.col("lon"), F.col("ulat"), F.col("ulon"))
    return j.select("case_id", F.col("nid").alias("nearest_outlet_id"), near.alias("nearest_km"), used.alias("used_km"),
                    safe_div(used, near).alias("ratio"))


NEAREST_OUTLET_SQL = f"""WITH {CASES_CTE_SQL}, q AS (SELECT case_id, outlet_id, lat, lon FROM cases
  WHERE product = 'CD' AND lat IS NOT NULL AND lon IS NOT NULL),
nn AS (SELECT q.case_id, arg_min(o.outlet_id, (pow(q.lat - o.lat, 2) + pow(q.lon - o.lon, 2), o.outlet_id)) AS nid
       FROM q, outlets o GROUP BY q.case_id)
SELECT q.case_id, nn.nid AS nearest_outlet_id, {_hav_sql('q.lat', 'q.lon', 'n.lat', 'n.lon')} AS nearest_km,
       {_hav_sql('q.lat', 'q.lon', 'u.lat', 'u.lon')} AS used_km,
       CASE WHEN {_hav_sql('q.lat', 'q.lon', 'n.lat', 'n.lon')} <> 0
            THEN {_hav_sql('q.lat', 'q.lon', 'u.lat', 'u.lon')} / {_hav_sql('q.lat', 'q.lon', 'n.lat', 'n.lon')} END AS ratio
FROM q JOIN nn USING (case_id) JOIN outlets n ON n.outlet_id = nn.nid LEFT JOIN outlets u ON u.outlet_id = q.outlet_id"""


def outlet_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 + number of outlets strictly closer (degrees) than the outlet the case used."""
    c = _geocoded(cases(spark, data_dir)).filter(F.col("product") == "CD").select("case_id", "outlet_id", "lat", "lon")
    o = table(spark, data_dir, "outlets").select("outlet_id", "lat", "lon")
    u = c.join(o.select("outlet_id", F.col("lat").alias("ulat"), F.col("lon").alias("ulon")), "outlet_id")
    dy, dx = F.col("lat") - F.col("ulat"), F.col("lon") - F.col("ulon")
    u = u.withColumn("_r", F.sqrt(dy * dy + dx * dx))
    closer = closer_than(u.select("case_id", "lat", "lon", "_r"), o, qkey="case_id", radius="_r")
    return c.join(closer, "case_id", "left").select(
        "case_id", "outlet_id", F.when(F.col("closer").isNotNull(), F.col("closer") + 1).cast("int").alias("rank"))


OUTLET_RANK_SQL = f"""WITH {CASES_CTE_SQL}, q AS (SELECT case_id, outlet_id, lat, lon FROM cases
  WHERE product = 'CD' AND lat IS NOT NULL AND lon IS NOT NULL),
u AS (SELECT q.*, sqrt(pow(q.lat - o.lat, 2) + pow(q.lon - o.lon, 2)) AS r FROM q JOIN outlets o USING (outlet_id)),
k AS (SELECT u.case_id, count(*) FILTER (WHERE sqrt(pow(u.lat - o.lat, 2) + pow(u.lon - o.lon, 2)) < u.r) AS closer
      FROM u, outlets o GROUP BY u.case_id)
SELECT q.case_id, q.outlet_id, (k.closer + 1)::INTEGER AS rank FROM q LEFT JOIN k USING (case_id)"""


def outlet_vicinity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets strictly within 0.005 to 0.05 degrees of every geocoded case."""
    c = _geocoded(cases(spark, data_dir)).select("case_id", "lat", "lon")
    o = table(spark, data_dir, "outlets").select("lat", "lon")
    rc = radius_counts(c, o, RADII)
    return c.join(rc, ["lat", "lon"]).select(
        "case_id", *[F.col(f"within_{i}").alias(f"outlets_{lab}") for i, lab in enumerate(RADIUS_LABELS)])


OUTLET_VICINITY_COUNTS_SQL = f"""WITH {CASES_CTE_SQL}, q AS (SELECT case_id, lat, lon FROM cases WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT q.case_id, """ + ", ".join(
    f"count(o.outlet_id) FILTER (WHERE pow(q.lat - o.lat, 2) + pow(q.lon - o.lon, 2) < {r} * {r}) AS outlets_{lab}"
    for r, lab in zip(RADII, RADIUS_LABELS)) + " FROM q LEFT JOIN outlets o ON abs(q.lat - o.lat) < 0.05 AND abs(q.lon - o.lon) < 0.05 GROUP BY q.case_id"


def customer_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other geocoded cases strictly within each radius of every geocoded case."""
    c = _geocoded(cases(spark, data_dir)).select("case_id", "lat", "lon")
    rc = radius_counts(c, c, RADII, scale=LATTICE)
    return c.join(rc, ["lat", "lon"]).select(
        "case_id", *[(F.col(f"within_{i}") - 1).alias(f"cases_{lab}") for i, lab in enumerate(RADII and RADIUS_LABELS)])


def _lat_sql(a, b):
    return (f"(pow(round({a}.lat * 10000)::BIGINT - round({b}.lat * 10000)::BIGINT, 2) "
            f"+ pow(round({a}.lon * 10000)::BIGINT - round({b}.lon * 10000)::BIGINT, 2))")


CUSTOMER_DENSITY_SQL = f"""WITH {CASES_CTE_SQL}, q AS (SELECT case_id, lat, lon FROM cases WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.case_id, """ + ", ".join(
    f"count(b.case_id) FILTER (WHERE {_lat_sql('a', 'b')} < {int(r * 10000)} * {int(r * 10000)}) AS cases_{lab}"
    for r, lab in zip(RADII, RADIUS_LABELS)) + """ FROM q a LEFT JOIN q b ON a.case_id <> b.case_id
  AND abs(a.lat - b.lat) < 0.051 AND abs(a.lon - b.lon) < 0.051 GROUP BY a.case_id"""


def neighbours(queries: DataFrame, points: DataFrame, k: int, payload: list[str], by: list[str] | None = None) -> DataFrame:
    """k nearest points (by case_id tie-break) for each query row, joined back from locations."""
    by = list(by or [])
    nn = knn_join(queries.select(*by, "lat", "lon"), points, k, pid="nid", by=by, scale=LATTICE, payload=payload)
    return queries.join(nn, by + ["lat", "lon"])


def _points(c: DataFrame, payload: list[str], by: list[str] | None = None) -> DataFrame:
    return c.select(*(by or []), F.col("case_id").alias("nid"), "lat", "lon", *payload)


def application_neighbours(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The 25 nearest earlier cases of each December 2019 case."""
    c = _geocoded(cases(spark, data_dir))
    q = c.filter(F.col("month") == _date("2019-12-01")).select("case_id", "lat", "lon")
    p = _points(c.filter(F.col("decision_date") < _date("2019-12-01")), [])
    return neighbours(q, p, k, []).select("case_id", "rank", F.col("nid").alias("neighbour_id"), "distance")


APPLICATION_NEIGHBOURS_SQL = f"""WITH {CASES_CTE_SQL}, g AS (SELECT * FROM cases WHERE lat IS NOT NULL AND lon IS NOT NULL),
q AS (SELECT case_id, lat, lon FROM g WHERE month = DATE '2019-12-01'),
p AS (SELECT case_id, lat, lon FROM g WHERE decision_date < DATE '2019-12-01'),
r AS (SELECT q.case_id, p.case_id AS neighbour_id, sqrt({_lat_sql('q', 'p')}) / 10000 AS distance,
             row_number() OVER (PARTITION BY q.case_id ORDER BY {_lat_sql('q', 'p')}, p.case_id) AS rank FROM q, p)
SELECT case_id, rank::INTEGER AS rank, neighbour_id, distance FROM r WHERE rank <= 25"""


def mean_known(y: np.ndarray) -> np.ndarray:
    """Mean of every row without its nulls (NaN)."""
    known = ~np.isnan(y)
    with np.errstate(invalid="ignore"):
        return np.where(known, y, 0.0).sum(axis=1) / known.sum(axis=1)


def inverse_distance_means(distance: np.ndarray, y: np.ndarray) -> np.ndarray:
    """1/d-weighted mean of y per row; when some neighbours lie at distance 0, only those count, equally."""
    zero = distance == 0
    weight = 1 / np.where(zero, np.inf, distance)
    with np.errstate(invalid="ignore"):
        weighted = np.where(np.isnan(y), 0.0, y * weight).sum(axis=1) / weight.sum(axis=1)
    return np.where(zero.any(axis=1), mean_known(np.where(zero, y, np.nan)), weighted)


def knn_risk_scores(spark: SparkSession, data_dir: str, k: int = 411) -> DataFrame:
    """Inverse-distance neighbourhood bad share of each December 2019 case."""
    c = _geocoded(cases(spark, data_dir))
    q = c.filter(F.col("month") == _date("2019-12-01")).select("case_id", "lat", "lon")
    t = c.filter((F.col("decision_date") >= _date("2018-09-07")) & (F.col("decision_date") < _date("2019-07-04")))

    def shares(distance, y):
        return [inverse_distance_means(distance, y), np.full(len(y), y.shape[1]), (distance == 0).sum(axis=1)]

    per = knn_summary(q, _points(t, [F.col("fstqpd30").cast("double").alias("y")]), k, shares,
                      "score double, neighbours int, zero_distance int", pid="nid", values=["y"], per_tile=k / 6, scale=LATTICE)
    return q.join(per, ["lat", "lon"]).select("case_id", "score", "neighbours", "zero_distance")


KNN_RISK_SCORES_SQL = f"""WITH {CASES_CTE_SQL}, g AS (SELECT * FROM cases WHERE lat IS NOT NULL AND lon IS NOT NULL),
q AS (SELECT case_id, lat, lon FROM g WHERE month = DATE '2019-12-01'),
p AS (SELECT case_id, lat, lon, fstqpd30 AS y FROM g WHERE decision_date >= DATE '2018-09-07' AND decision_date < DATE '2019-07-04'),
r AS (SELECT q.case_id, p.y, sqrt({_lat_sql('q', 'p')}) / 10000 AS d,
             row_number() OVER (PARTITION BY q.case_id ORDER BY {_lat_sql('q', 'p')}, p.case_id) AS rn FROM q, p),
k AS (SELECT * FROM r WHERE rn <= 411)
SELECT case_id, CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(y) FILTER (WHERE d = 0)
                     ELSE sum(y / d) FILTER (WHERE d > 0) / sum(1 / d) FILTER (WHERE d > 0) END AS score,
       count(*)::INTEGER AS neighbours, (count(*) FILTER (WHERE d = 0))::INTEGER AS zero_distance FROM k GROUP BY case_id"""


def _income_p99(c: DataFrame):
    return exact_quantile(c, "income", 0.99).scalar()


def knn_income(spark: SparkSession, data_dir: str, k: int = 201) -> DataFrame:
    """Mean income of the 201 nearest earlier non-defaulting cases, for December 2019 cases."""
    c = cases(spark, data_dir)
    p99 = _income_p99(c)
    g = _geocoded(c)
    t = g.filter(F.col("income").isNotNull() & (F.col("income") < p99) & (F.col("fstqpd30") == 0)
                 & (F.col("decision_date") >= _date("2019-06-03")) & (F.col("decision_date") < _date("2019-11-30")))
    q = g.filter(F.col("month") == _date("2019-12-01")).select("case_id", "lat", "lon", "income")
    pred = knn_mean(q.select("lat", "lon"), _points(t, [F.col("income").alias("ninc")]), k, pid="nid", value="ninc",
                    scale=LATTICE).select("lat", "lon", F.col("value_mean").alias("predicted_income"))
    return q.join(pred, ["lat", "lon"], "left").select("case_id", "predicted_income", F.col("income").alias("actual_income"))


KNN_INCOME_SQL = f"""WITH {CASES_CTE_SQL}, p99 AS (SELECT quantile_cont(income, 0.99) v FROM cases WHERE income IS NOT NULL),
g AS (SELECT * FROM cases WHERE lat IS NOT NULL AND lon IS NOT NULL),
q AS (SELECT case_id, lat, lon, income FROM g WHERE month = DATE '2019-12-01'),
p AS (SELECT case_id, lat, lon, income FROM g WHERE income IS NOT NULL AND income < (SELECT v FROM p99) AND fstqpd30 = 0
        AND decision_date >= DATE '2019-06-03' AND decision_date < DATE '2019-11-30'),
r AS (SELECT q.case_id, p.income, row_number() OVER (PARTITION BY q.case_id ORDER BY {_lat_sql('q', 'p')}, p.case_id) AS rn FROM q, p)
SELECT q.case_id, (SELECT avg(income) FROM r WHERE r.case_id = q.case_id AND rn <= 201) AS predicted_income,
       q.income AS actual_income FROM q"""


def gini_backtest(spark: SparkSession, data_dir: str, k: int = 376) -> DataFrame:
    """Monthly Gini of a neighbourhood score trained once on the first half of 2018."""
    c = _geocoded(cases(spark, data_dir))
    t = c.filter((F.col("decision_date") >= _date("2018-01-01")) & (F.col("decision_date") < _date("2018-07-01")))
    q = c.filter((F.col("month") >= _date("2018-11-01")) & (F.col("month") <= _date("2019-12-01"))
                 & (F.col("matured_120") == 1)).select("case_id", "month", "lat", "lon", F.col("fstqpd30").alias("y"))
    sc = knn_mean(q.select("lat", "lon"), _points(t, [F.col("fstqpd30").cast("double").alias("ny")]), k, pid="nid",
                  value="ny", scale=LATTICE).select("lat", "lon", F.col("value_mean").alias("score"))
    s = q.join(sc, ["lat", "lon"])
    g = M.auc_by(s, ["month"], "y", "score")
    return g.select("month", F.col("rows").alias("cases"), "bads", (F.col("bads") / F.col("rows")).alias("bad_rate"), "gini")


K_GRID = [51, 101, 201, 301, 411]


def knn_k_tuning(spark: SparkSession, data_dir: str, ks: list[int] | None = None) -> DataFrame:
    """Validation Gini per neighbour count and weighting, from one search at the largest k: the
    nearest neighbours of every smaller k are the first of them."""
    ks = ks or K_GRID
    c = _geocoded(cases(spark, data_dir))
    t = c.filter((F.col("decision_date") >= _date("2018-01-01")) & (F.col("decision_date") < _date("2019-01-01")))
    v = c.filter((F.col("decision_date") >= _date("2019-01-01")) & (F.col("decision_date") < _date("2019-07-01"))).select(
        "case_id", "lat", "lon", F.col("fstqpd30").alias("y"))

    def shares(distance, y):
        out = []
        for k in ks:
            out += [mean_known(y[:, :k]), inverse_distance_means(distance[:, :k], y[:, :k])]
        return out

    per = knn_summary(v.select("lat", "lon"), _points(t, [F.col("fstqpd30").cast("double").alias("ny")]), max(ks), shares,
                      ", ".join(f"`{k}:{w}` double" for k in ks for w in ("uniform", "inverse")), pid="nid", values=["ny"],
                      per_tile=max(ks) / 6, scale=LATTICE)
    names = [f"{k}:{w}" for k in ks for w in ("uniform", "inverse")]
    long = v.join(per, ["lat", "lon"]).select("case_id", "y", *[F.col(f"`{n}`") for n in names]).unpivot(
        ["case_id", "y"], names, "kw", "score")
    long = long.withColumn("k", F.split("kw", ":")[0].cast("int")).withColumn("weighting", F.split("kw", ":")[1])
    g = M.auc_by(long, ["k", "weighting"], "y", "score")
    best = g.select(F.max(F.struct(F.col("gini"), -F.col("k"), F.col("weighting") == "uniform")
                          .alias("b"))).scalar()
    isbest = F.struct(F.col("gini"), -F.col("k"), F.col("weighting") == "uniform") == best
    return g.select("k", "weighting", "gini", F.col("rows").alias("cases"), "bads", F.coalesce(isbest, F.lit(False)).alias("best"))


def balanced_training(t: DataFrame, y: str, salt_key: Column, cap: int | Column, by: list[str]) -> DataFrame:
    """b = min(cap, positives) rows of each class per run, smallest hash first (``_key`` breaks ties).

    ``cap`` can be an expression over the ``by`` columns."""
    positives = F.sum(F.col("_n") * F.col(y)).over(Window.partitionBy(*by))
    most = F.least(cap if isinstance(cap, Column) else F.lit(cap), positives)
    return smallest_by_hash(t.withColumn("_h", salt_key), by + [y], "_h", "_key", most).drop("_size", "_h")


def _month_runs(first: str, last: str):
    return F.sequence(_date(first), _date(last), F.expr("INTERVAL 1 MONTH"))


def _runs_for(ok: Callable[[Column], Column], first: str, last: str) -> Column:
    """The scoring months (month starts in [first, last]) that satisfy ``ok``."""
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    numbers = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    months = [F.lit(date(n // 12, n % 12 + 1, 1)) for n in numbers]
    # one plain comparison a month: a filter over a sequence made for every row takes far longer
    return F.array_compact(F.array(*[F.when(ok(m), m) for m in months]))


def score_grids(train: DataFrame, cents: DataFrame, k: int | Column, runs: Column, count_name: str,
                pid: str = "case_id", value: str = "y", per_tile: float | None = None) -> DataFrame:
    """Point scores over each run's training set (mean ``value`` of the k nearest training rows,
    the row itself included), averaged per grid; a grid without training rows in a run is
    scored at its centroid. One row per (grid with a centroid, run).

    ``train`` holds run, pid, lat, lon, grid_id and ``value``; ``runs`` is the array of all runs (months, or
    names of scores), and ``k`` can be an expression over ``run``.
    """
    train = written(train.select("run", pid, "lat", "lon", "grid_id", value), None, "training-rows")  # read four times below
    pts = train.select("run", F.col(pid).alias("nid"), "lat", "lon", F.col(value).cast("double").alias("nv"))
    # written once: a mean computed again can differ in its last bit, and scores are joined back by location
    checkpoint_root(cents.sparkSession)
    cg = cents.select("grid_id", F.col("lat").alias("clat"), F.col("lon").alias("clon")).checkpoint()
    # every centroid grid once per run: an explode over the (parameter-bounded) list of runs
    grid_runs = cg.withColumn("run", F.explode(runs))
    have = train.select("run", "grid_id").distinct()
    missing = grid_runs.join(have, ["run", "grid_id"], "left_anti")
    qlocs = train.select("run", "lat", "lon").unionByName(
        missing.select("run", F.col("clat").alias("lat"), F.col("clon").alias("lon")))
    ps = knn_mean(qlocs, pts, k, pid="nid", value="nv", by=["run"], scale=LATTICE, per_tile=per_tile).select(
        "run", "lat", "lon", F.col("value_mean").alias("score"))
    trained = (train.join(ps, ["run", "lat", "lon"]).groupBy("run", "grid_id")
               .agg(F.avg("score").alias("score"), F.count(F.lit(1)).alias(count_name)))
    trained = trained.join(cg.select("grid_id"), "grid_id")
    untrained = (missing.join(ps.withColumnRenamed("lat", "clat").withColumnRenamed("lon", "clon"),
                              ["run", "clat", "clon"], "left")
                 .select("run", "grid_id", "score", F.lit(0).cast("long").alias(count_name)))
    return trained.select("run", "grid_id", "score", count_name).unionByName(untrained)


def rolling_geo_scores(spark: SparkSession, data_dir: str, k: int = 376, cap: int = 300000,
                       first: str = "2019-04-01", last: str = "2019-12-01") -> DataFrame:
    """Class-balanced kNN bad share per grid and scoring month M, trained on the matured
    window [M - 450 days, M - 150 days). Each case is expanded to the months it trains
    (at most a dozen) instead of joining cases to months."""
    c = cases(spark, data_dir, columns=["lat", "lon", "grid_id", "fstqpd30"])
    g = _geocoded(c)
    d = F.col("decision_date")
    runs = _runs_for(lambda m: (F.date_sub(m, 450) <= d) & (d < F.date_sub(m, 150)), first, last)
    t = g.select("case_id", "lat", "lon", "grid_id", F.col("fstqpd30").cast("int").alias("y"),
                 F.explode(runs).alias("run")).withColumn("_key", F.col("case_id"))
    bal = balanced_training(t, "y", hash_rank_key("s:", "case_id"), cap, ["run"])
    out = score_grids(bal, centroids(c), k, _month_runs(first, last), "training_points")
    return out.select("grid_id", F.col("run").alias("month"), "score", "training_points")


def behaviour_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged balance rows with y = newly delinquent and no_payment, located at their case's coordinates."""
    tr = transitions(merge_balances(table(spark, data_dir, "balances")))
    loc = _geocoded(cases(spark, data_dir, columns=["lat", "lon", "grid_id"])).select("case_id", "lat", "lon", "grid_id")
    return tr.join(loc, "case_id").select("case_id", "balance_date", "lat", "lon", "grid_id",
                                          F.col("default_flag_change").alias("y"), "no_payment")


def rolling_behaviour_scores(spark: SparkSession, data_dir: str, k: int = 350, cap: int = 400000,
                             first: str = "2019-04-01", last: str = "2019-12-01") -> DataFrame:
    """Class-balanced kNN share of newly delinquent balance rows per grid and month M,
    trained on balance dates in [M - 14 months, M - 1 month)."""
    rows = behaviour_rows(spark, data_dir)
    bd = F.col("balance_date")
    runs = _runs_for(lambda m: (F.add_months(m, -14) <= bd) & (bd < F.add_months(m, -1)), first, last)
    salt = hash_rank_key("r:", F.concat(F.col("case_id").cast("string"), F.lit(":"),
                                         F.date_format("balance_date", "yyyy-MM-dd")))
    # the merged rows are read twice for the sample; a row trains up to 13 months
    rows = written(rows.withColumn("runs", runs).filter(F.size("runs") > 0).select(
        F.struct("case_id", "balance_date").alias("row_key"), "lat", "lon", "grid_id", "y", "runs", salt.alias("hash")), None, "behaviour-rows")
    t = rows.withColumn("run", F.explode("runs")).drop("runs").withColumn("_key", F.col("row_key"))
    bal = balanced_training(t, "y", F.col("hash"), cap, ["run"])
    cents = centroids(cases(spark, data_dir, columns=["lat", "lon", "grid_id"]))
    out = score_grids(bal, cents, k, _month_runs(first, last), "training_rows", pid="row_key")
    return out.select("grid_id", F.col("run").alias("month"), "score", "training_rows")


def income_grid_month(spark: SparkSession, data_dir: str, month: str = "2019-12-01", k: int = 201,
                      history_path: str | None = None, current_path: str | None = None) -> DataFrame:
    """Predicted income per map grid for one scoring month: kNN mean income of trimmed,
    geocoded cases decided in [M - 181 days, M - 1 day), averaged per grid, else at the
    grid centroid; rounded half to even.

    With ``history_path`` the month is written into the income history (replacing only that
    month); with ``current_path`` the current income table is rebuilt from the history's
    latest month, grids without a value taking the default income.
    """
    c = written(cases(spark, data_dir, columns=["lat", "lon", "grid_id", "income"]), None, "cases")  # read three times below
    p99 = _income_p99(c)
    kept = _geocoded(c).filter(F.col("income").isNotNull() & (F.col("income") < p99))
    m = _date(month)
    t = kept.filter((F.col("decision_date") >= F.date_sub(m, 181)) & (F.col("decision_date") < F.date_sub(m, 1)))
    t = t.select("case_id", "lat", "lon", "grid_id", "income", m.alias("run"))
    out = score_grids(t, centroids(c), k, _month_runs(month, month), "training_points", value="income")
    res = out.select("grid_id", F.col("run").alias("month"), F.bround(F.round("score", 8), 0).alias("income"))  # eight decimals first: sums differ in their last bits
    if history_path:
        write_partitions(res.withColumn("score_month", F.col("month")), history_path, ["score_month"])
        if current_path:
            hist = spark.read.parquet(history_path)
            latest = hist.select(F.max("month")).scalar()
            cur = (hist.select("grid_id").distinct()
                   .join(hist.filter(F.col("month") == latest).select("grid_id", "income"), "grid_id", "left")
                   .select("grid_id", F.coalesce("income", F.lit(DEFAULT_INCOME)).alias("income")))
            write_snapshot(cur, current_path)
    return res


GEO_CTE_SQL = f"""{CASES_CTE_SQL}, g AS (SELECT * FROM cases WHERE lat IS NOT NULL AND lon IS NOT NULL),
cent AS (SELECT grid_id, avg(lat) AS lat, avg(lon) AS lon FROM cases
         WHERE lat IS NOT NULL AND lon IS NOT NULL AND grid_id IS NOT NULL GROUP BY grid_id)"""


def grid_score_sql(train_cte: str, k: int | str, value: str, count_name: str, round_even: bool = False, run_name: str = "month") -> str:
    """DuckDB cross-check: brute-force kNN mean of ``value`` per grid and run, centroid fallback."""
    score = "round_even(round(coalesce(tr.score, ps.score), 8), 0)" if round_even else "coalesce(tr.score, ps.score)"
    return f"""{train_cte},
have AS (SELECT DISTINCT run, grid_id FROM bal),
miss AS (SELECT m.run, c.grid_id, c.lat, c.lon FROM m CROSS JOIN cent c
         WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.run = m.run AND h.grid_id = c.grid_id)),
qs AS (SELECT DISTINCT run, lat, lon FROM (SELECT run, lat, lon FROM bal UNION ALL SELECT run, lat, lon FROM miss)),
nn AS (SELECT q.run, q.lat, q.lon, p.{value} AS v,
              row_number() OVER (PARTITION BY q.run, q.lat, q.lon ORDER BY
                pow(round(q.lat * 10000, 8) - round(p.lat * 10000), 2)
                + pow(round(q.lon * 10000, 8) - round(p.lon * 10000), 2), p.pk) AS rn
       FROM qs q JOIN bal p ON q.run = p.run),
ps AS (SELECT run, lat, lon, avg(v) AS score FROM nn WHERE rn <= {k} GROUP BY run, lat, lon),
tr AS (SELECT b.run, b.grid_id, avg(ps.score) AS score, count(*) AS n FROM bal b JOIN ps USING (run, lat, lon)
       GROUP BY b.run, b.grid_id)
SELECT c.grid_id, m.run AS {run_name}, {score} AS {'income' if round_even else 'score'}, coalesce(tr.n, 0) AS {count_name}
FROM m CROSS JOIN cent c LEFT JOIN tr ON tr.run = m.run AND tr.grid_id = c.grid_id
LEFT JOIN ps ON ps.run = m.run AND ps.lat = c.lat AND ps.lon = c.lon"""


ROLLING_GEO_SCORES_SQL = grid_score_sql(f"""WITH {GEO_CTE_SQL},
m AS (SELECT CAST(unnest(generate_series(DATE '2019-04-01', DATE '2019-12-01', INTERVAL 1 MONTH)) AS DATE) AS run),
t AS (SELECT m.run, g.case_id AS pk, g.case_id, g.lat, g.lon, g.grid_id, g.fstqpd30 AS y,
             {md5_key_sql("'s:' || g.case_id")} AS h
      FROM g JOIN m ON g.decision_date >= m.run - INTERVAL 450 DAY AND g.decision_date < m.run - INTERVAL 150 DAY),
bb AS (SELECT run, least(300000, sum(y)) AS b FROM t GROUP BY run),
bal AS (SELECT r.* FROM (SELECT t.*, row_number() OVER (PARTITION BY run, y ORDER BY h, case_id) AS rn FROM t) r
        JOIN bb USING (run) WHERE rn <= bb.b)""", 376, "y", "training_points")

ROLLING_BEHAVIOUR_SCORES_SQL = grid_score_sql(f"""WITH {GEO_CTE_SQL},
m AS (SELECT CAST(unnest(generate_series(DATE '2019-04-01', DATE '2019-12-01', INTERVAL 1 MONTH)) AS DATE) AS run),
b AS ({DELINQUENCY_TRANSITIONS_SQL}),
t AS (SELECT m.run, (b.case_id, b.balance_date) AS pk, g.lat, g.lon, g.grid_id, b.default_flag_change AS y,
             {md5_key_sql("'r:' || b.case_id || ':' || strftime(b.balance_date, '%Y-%m-%d')")} AS h
      FROM b JOIN g USING (case_id)
      JOIN m ON b.balance_date >= m.run - INTERVAL 14 MONTH AND b.balance_date < m.run - INTERVAL 1 MONTH),
bb AS (SELECT run, least(400000, sum(y)) AS b FROM t GROUP BY run),
bal AS (SELECT r.* FROM (SELECT t.*, row_number() OVER (PARTITION BY run, y ORDER BY h, pk) AS rn FROM t) r
        JOIN bb USING (run) WHERE rn <= bb.b)""", 350, "y", "training_rows")

INCOME_GRID_MONTH_SQL = grid_score_sql(f"""WITH {GEO_CTE_SQL},
p99 AS (SELECT quantile_cont(income, 0.99) AS v FROM cases WHERE income IS NOT NULL),
m AS (SELECT DATE '2019-12-01' AS run),
bal AS (SELECT m.run, g.case_id AS pk, g.lat, g.lon, g.grid_id, g.income FROM g, m
        WHERE g.income IS NOT NULL AND g.income < (SELECT v FROM p99)
          AND g.decision_date >= m.run - INTERVAL 181 DAY AND g.decision_date < m.run - INTERVAL 1 DAY)""",
    201, "income", "training_points", round_even=True)


def _gini_backtest_sql() -> str:
    from credere.plans.monitoring import _auc_sql

    rows = f"""WITH {GEO_CTE_SQL},
p AS (SELECT case_id, lat, lon, fstqpd30 AS y FROM g WHERE decision_date >= DATE '2018-01-01' AND decision_date < DATE '2018-07-01'),
q AS (SELECT case_id, month, lat, lon, fstqpd30 AS y FROM g
      WHERE month >= DATE '2018-11-01' AND month <= DATE '2019-12-01' AND matured_120 = 1),
nn AS (SELECT q.case_id, p.y, row_number() OVER (PARTITION BY q.case_id ORDER BY {_lat_sql('q', 'p')}, p.case_id) AS rn FROM q, p),
ksc AS (SELECT case_id, avg(y) AS score FROM nn WHERE rn <= 376 GROUP BY case_id),
r AS (SELECT q.month, q.y, ksc.score AS s FROM q JOIN ksc USING (case_id))"""
    return _auc_sql(rows, ["month"]) + "\nSELECT month, rows AS cases, bads, bads / rows AS bad_rate, 2 * auc - 1 AS gini FROM fin"


GINI_BACKTEST_SQL = _gini_backtest_sql()


def keep_income(rows: DataFrame) -> DataFrame:
    """Old and new publications of a month, the new ones completed by the income their grid last had."""
    last = rows.filter("income is not null").groupBy("grid_id", "month").agg(F.max_by("income", "published_at").alias("_income"))
    return (rows.join(last, ["grid_id", "month"], "left").withColumn("income", F.coalesce("income", "_income"))
            .drop("_income").distinct())


def grid_scoring_month(spark: SparkSession, data_dir: str, month: str = "2019-12-01", history_path: str | None = None,
                       published_at: str | None = None) -> DataFrame:
    """Monthly production run for one scoring month: the neighbourhood risk score and the
    repayment-behaviour score of every grid, merged, turned into existing-customer and
    new-to-credit grid scores by the segment scorecards, and (with ``history_path``)
    published into the grid score history, replacing only that month.

    A grid missing either input takes the fallback score of the unscored grid.
    """
    from credere.plans.applications import SCORECARDS
    from credere.plans.grids import DEFAULT_SCORE_EXISTING, DEFAULT_SCORE_NEW

    geo = rolling_geo_scores(spark, data_dir, first=month, last=month).select(
        "grid_id", "month", F.col("score").alias("risk_score"))
    beh = rolling_behaviour_scores(spark, data_dir, first=month, last=month).select(
        "grid_id", "month", F.col("score").alias("behaviour_score"))
    g = geo.join(beh, ["grid_id", "month"], "full")
    lr, lb = logit("risk_score"), logit("behaviour_score")

    def card(seg, default):
        b, w1, w2 = SCORECARDS[seg]
        s = sigmoid(F.lit(b) + w1 * lr + w2 * lb)
        return F.when(F.col("risk_score").isNotNull() & F.col("behaviour_score").isNotNull(), s).otherwise(F.lit(default))

    ts = F.lit(published_at).cast("timestamp_ntz") if published_at else F.localtimestamp()
    out = g.select("grid_id", "month", ts.alias("published_at"), card("Others", DEFAULT_SCORE_EXISTING).alias("score_existing"),
                   card("NTC", DEFAULT_SCORE_NEW).alias("score_new"), F.lit(None).cast("double").alias("income"),
                   "risk_score", "behaviour_score")
    if history_path:
        published = out.drop("risk_score", "behaviour_score").withColumn("score_month", F.col("month"))
        upsert_partitions(published, history_path, "score_month", keep_income)
    return out
