"""Exact nearest-neighbour and radius joins on coordinates, as tile equi-joins.

Spark has no spatial index, and MLlib's LSH is approximate, which would change scores.
Here points are binned into square tiles; each query location joins only the tiles that
can hold its answer, found from per-tile counts:

* Queries are reduced to distinct locations, so co-located cases are scored once.
* For kNN, points are capped to the k lowest ids per exact location (only those can ever
  be chosen, since ties on distance go to the lower id), so a hot coordinate cannot flood
  a tile.
* For each query tile the smallest ring of tiles holding at least k points bounds the k-th
  distance; only tiles within that bound are joined, then ``row_number() <= k`` (which
  Spark limits map-side before the shuffle).
* Tiles that hold far more points than others (a town in open country) are split, as often as
  needed, and queries there join the small tiles.

With ``scale`` set, points lie on a 1/scale-degree lattice and are held as integers, so equal
distances tie exactly. Query locations between lattice points keep their own coordinates.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.operators.discs import cell_counts, disc_counts
from credere.operators.nearest import knn_summary
from credere.session import checkpoint_root, written_once

FULL = 16  # a tile with so many times the intended points is split
DISC_LEVELS = 12  # sides of the tiles for discs: the span of the points, halved so many times
DISC_POINTS = 500_000  # intended most points in one of these tiles


def _xy(df: DataFrame, lat: str, lon: str, scale: float | None, prefix: str) -> DataFrame:
    if scale:
        y = F.round(F.col(lat) * scale).cast("long")
        x = F.round(F.col(lon) * scale).cast("long")
    else:
        y, x = F.col(lat).cast("double"), F.col(lon).cast("double")
    return df.withColumn(prefix + "y", y).withColumn(prefix + "x", x)


def _query_xy(df: DataFrame, lat: str, lon: str, scale: float | None) -> DataFrame:
    """Query coordinates in lattice steps; eight decimals only remove the noise of the multiplication."""
    y, x = (F.round(F.col(c).cast("double") * (scale or 1.0), 8) if scale else F.col(c).cast("double") for c in (lat, lon))
    return df.withColumn("_qy", y).withColumn("_qx", x)


def _stats(points: DataFrame, by: list[str]) -> dict:
    aggs = [F.sum("_w").alias("n"), F.min("_py").alias("y0"), F.max("_py").alias("y1"),
            F.min("_px").alias("x0"), F.max("_px").alias("x1")]
    if by:
        aggs.append(F.count_distinct(*by).alias("runs"))
    r = points.agg(*aggs).first()
    out = r.asDict()
    out.setdefault("runs", 1)
    return out


def _tile_size(st: dict, per_tile: float, scale: float | None) -> float:
    h = max(float(st["y1"] - st["y0"]), 1e-9)
    w = max(float(st["x1"] - st["x0"]), 1e-9)
    dens = st["n"] / max(st["runs"], 1) / (h * w)
    s = math.sqrt(per_tile / dens) if dens > 0 else max(h, w)
    s = min(max(s, 1e-9), max(h, w))
    if scale:
        s = float(max(1, math.ceil(s)))
    return s


def _tile(c: Column, s: float) -> Column:
    return F.floor(c / F.lit(s)).cast("long")


def knn_join(queries: DataFrame, points: DataFrame, k: int | Column, *, pid: str, by: list[str] | None = None,
             lat: str = "lat", lon: str = "lon", scale: float | None = None, payload: list[str] | None = None,
             per_tile: float | None = None) -> DataFrame:
    """The k nearest points of every distinct query location, by Euclidean distance on
    (lat, lon); ties go to the lower ``pid`` (any orderable column, structs included).

    ``queries`` needs ``by`` + (lat, lon); ``points`` needs ``by`` + pid + (lat, lon) + payload.
    Returns ``by``, lat, lon (the query location), pid, payload, ``distance`` and ``rank``
    (1..k). Points are only matched within equal ``by`` values (e.g. one training set per month).
    ``k`` can be an expression over the ``by`` columns, so that runs take different counts; ``per_tile``
    is then required.
    """
    by = list(by or [])
    payload = list(payload or [])
    if not by:
        queries, points, by = queries.withColumn("_run", F.lit(0)), points.withColumn("_run", F.lit(0)), ["_run"]
        return knn_join(queries, points, k, pid=pid, by=by, lat=lat, lon=lon, scale=scale, payload=payload,
                        per_tile=per_tile).drop("_run")
    p = _xy(points.select(*by, pid, lat, lon, *payload).filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()),
            lat, lon, scale, "_p")
    p = p.drop(lat, lon)
    wcap = Window.partitionBy(*by, "_py", "_px").orderBy(F.col(pid))
    p = p.withColumn("_rn", F.row_number().over(wcap)).filter(F.col("_rn") <= k).drop("_rn").withColumn("_w", F.lit(1))
    # The capped points and the query locations are read several times below; writing them
    # to the shared checkpoint folder cuts their lineage (and survives executor loss).
    checkpoint_root(points.sparkSession)
    p = p.checkpoint()
    st = _stats(p, by)
    if not st["n"]:
        return _empty_knn(queries, points, by, lat, lon, pid, payload)
    cand = _candidates(queries, p, by, k, st, lat, lon, scale, per_tile)
    w = Window.partitionBy(*by, lat, lon).orderBy(F.col("_d2"), F.col(pid))
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    dist = F.sqrt(F.col("_d2").cast("double"))
    if scale:
        dist = dist / scale
    return ranked.select(*by, lat, lon, pid, *payload, dist.alias("distance"), F.col("rank").cast("int"))


def _candidates(queries: DataFrame, p: DataFrame, by: list[str], k: int | Column, st: dict, lat: str, lon: str,
                scale: float | None, per_tile: float | None) -> DataFrame:
    """(query location, point) pairs that can be among the k nearest, with squared distance
    ``_d2``; points carry a weight ``_w`` (rows they stand for)."""
    per_tile = per_tile or max(k / 6.0, 8.0)
    s = _tile_size(st, per_tile, scale)
    p = p.withColumn("_ty", _tile(F.col("_py"), s)).withColumn("_tx", _tile(F.col("_px"), s)).withColumn("_level", F.lit(0))
    q = queries.select(*by, lat, lon).filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()
    q = _query_xy(q, lat, lon, scale)
    q = q.withColumn("_ty", _tile(F.col("_qy"), s)).withColumn("_tx", _tile(F.col("_qx"), s)).checkpoint()
    full, sizes = _split_full_tiles(p, by, s, per_tile, scale)
    q = _with_distance_bound(q, p, by, k, st, [*reversed(sizes), s], lat, lon)
    dm = F.sqrt("_dmax2")
    q = q.withColumn("_level", F.lit(0))
    if sizes:
        # a circle around a query next to a full tile reaches one tile further, if it is no wider than a tile
        around = _surroundings(full, by, 1).withColumn("_split", F.lit(True))
        level = F.lit(0)
        for i, size in enumerate(sizes, start=1):
            level = F.when(F.col("_split") & (dm <= 3 * size) & (dm <= s), i).otherwise(level)
        q = q.join(around, by + ["_ty", "_tx"], "left").withColumn("_level", level).drop("_split")
        small = F.array(*[F.struct(F.lit(i).alias("_level"), _tile(F.col("_py"), size).alias("_ty"), _tile(F.col("_px"), size).alias("_tx"))
                          for i, size in enumerate(sizes, start=1)])
        split = p.join(_surroundings(full, by, 2), by + ["_ty", "_tx"], "left_semi").withColumn("_t", F.explode(small))
        p = p.unionByName(split.select(*[c for c in p.columns if c not in ("_ty", "_tx", "_level")], "_t.*"))
    side = F.element_at(F.array(*[F.lit(float(x)) for x in [s, *sizes]]), F.col("_level") + 1)
    whole = F.col("_dmax2") == float("inf")
    ty0, ty1 = _tile(F.lit(st["y0"]), s), _tile(F.lit(st["y1"]), s)
    tx0, tx1 = _tile(F.lit(st["x0"]), s), _tile(F.lit(st["x1"]), s)

    def reached(at: str, low: Column, high: Column) -> Column:
        first, last = (F.floor((F.col(at) + d) / side).cast("long") for d in (-dm, dm))
        coarse = F.col("_level") == 0  # tiles outside the data hold nothing
        return F.sequence(F.when(whole, low).when(coarse, F.greatest(low, F.least(first, high))).otherwise(first),
                          F.when(whole, high).when(coarse, F.least(high, F.greatest(last, low))).otherwise(last))

    q = q.withColumn("_cy", F.explode(reached("_qy", ty0, ty1))).withColumn("_cx", F.explode(reached("_qx", tx0, tx1)))
    ny = F.greatest(F.lit(0.0), F.col("_cy") * side - F.col("_qy"), F.col("_qy") - (F.col("_cy") + 1) * side)
    nx = F.greatest(F.lit(0.0), F.col("_cx") * side - F.col("_qx"), F.col("_qx") - (F.col("_cx") + 1) * side)
    q = q.filter(ny * ny + nx * nx <= F.col("_dmax2")).drop("_ty", "_tx")
    cand = q.join(p.withColumnRenamed("_ty", "_cy").withColumnRenamed("_tx", "_cx"), by + ["_level", "_cy", "_cx"]).drop("_level")
    dy, dx = F.col("_qy") - F.col("_py"), F.col("_qx") - F.col("_px")
    return cand.withColumn("_d2", dy * dy + dx * dx).filter(F.col("_d2") <= F.col("_dmax2"))


def _split_full_tiles(p: DataFrame, by: list[str], s: float, per_tile: float, scale: float | None) -> tuple[DataFrame, list[float]]:
    """Tiles with more than FULL times ``per_tile`` points, and the smaller sides that bring them near it, largest first.

    Where points spread evenly there are none, and this costs one count.
    """
    counts = p.groupBy(*by, "_ty", "_tx").agg(F.sum("_w").alias("_n"))
    full, sizes, size = counts.filter(F.col("_n") > FULL * per_tile).select(*by, "_ty", "_tx"), [], s
    if full.isEmpty():
        return full, sizes
    full = full.checkpoint()
    inside = p.join(full, by + ["_ty", "_tx"], "left_semi").select(*by, "_py", "_px", "_w").checkpoint()
    while size > (1 if scale else 1e-9):
        size = float(max(1, math.ceil(size / 3))) if scale else size / 3
        sizes.append(size)
        fullest = inside.groupBy(*by, _tile(F.col("_py"), size), _tile(F.col("_px"), size)).agg(F.sum("_w").alias("_n")).agg(F.max("_n")).first()[0]
        if fullest <= 2 * per_tile:
            break
    return full, sizes


def _surroundings(tiles: DataFrame, by: list[str], reach: int) -> DataFrame:
    """The tiles and all within ``reach`` tiles of them."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    return (tiles.withColumn("_y", F.explode(steps)).withColumn("_x", F.explode(steps))
            .select(*by, (F.col("_ty") + F.col("_y")).alias("_ty"), (F.col("_tx") + F.col("_x")).alias("_tx")).distinct())


def knn_mean(queries: DataFrame, points: DataFrame, k: int | Column, *, pid: str, value: str, by: list[str] | None = None,
             lat: str = "lat", lon: str = "lon", scale: float | None = None,
             per_tile: float | None = None) -> DataFrame:
    """Mean of ``value`` over the k nearest points of every distinct query location, exactly as
    :func:`knn_join` ranks them (distance, then lower ``pid``), with a row per query only. A null value counts
    as 0. Returns ``by``, lat, lon, ``neighbours``, ``value_sum``, ``value_mean``.
    """
    def mean(distance, values):
        total = values.sum(axis=1)
        return [np.full(len(total), values.shape[1]), total, total / values.shape[1]]

    return knn_summary(queries, points.withColumn(value, F.coalesce(F.col(value).cast("double"), F.lit(0.0))), k, mean,
                       "neighbours long, value_sum double, value_mean double", pid=pid, values=[value], by=by, lat=lat, lon=lon, scale=scale,
                       per_tile=per_tile or max(k / 6.0, 8.0), ranked=False)


def _empty_knn(queries, points, by, lat, lon, pid, payload):
    q = queries.select(*by, lat, lon).limit(0)
    types = dict(points.dtypes)
    for c in [pid, *payload]:
        q = q.withColumn(c, F.lit(None).cast(types[c]))
    return q.withColumn("distance", F.lit(None).cast("double")).withColumn("rank", F.lit(None).cast("int"))


def _with_distance_bound(q: DataFrame, p: DataFrame, by: list[str], k: int | Column, st: dict, levels: list[float], lat: str, lon: str) -> DataFrame:
    """Adds ``_dmax2``: an upper bound on each query location's squared k-th neighbour distance.

    Tiles are grouped at the given sides and then 3, 9, ... times the last, until one tile spans the data. At each
    level the 5 x 5 block around the query's tile is searched for the smallest ring holding
    at least k points; every point of that block lies within the block's farthest corner,
    so that corner distance bounds the k-th distance. The tightest level wins; infinity
    (take the whole run) when no level holds k points. All levels go through the same joins.
    """
    span = max(st["y1"] - st["y0"], st["x1"] - st["x0"], 1)
    levels = list(levels)
    while levels[-1] < span:
        levels.append(levels[-1] * 3)

    def tiles(y: str, x: str) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(float(side)).alias("_side"), _tile(F.col(y), side).alias("_by"), _tile(F.col(x), side).alias("_bx"))
                                   for side in levels]))

    tile = by + ["_side", "_by", "_bx"]
    counts = p.select(*by, "_w", tiles("_py", "_px").alias("_t")).select(*by, "_w", "_t.*").groupBy(*tile).agg(F.sum("_w").alias("_n"))
    located = q.select(*by, lat, lon, "_qy", "_qx", tiles("_qy", "_qx").alias("_t")).select(*by, lat, lon, "_qy", "_qx", "_t.*")
    off = F.sequence(F.lit(-2), F.lit(2))
    near = (located.select(*tile).distinct().withColumnRenamed("_by", "_ly").withColumnRenamed("_bx", "_lx")
            .withColumn("_dy", F.explode(off)).withColumn("_dx", F.explode(off))
            .withColumn("_by", F.col("_ly") + F.col("_dy")).withColumn("_bx", F.col("_lx") + F.col("_dx")).join(counts, tile)
            .withColumn("_r", F.greatest(F.abs("_dy"), F.abs("_dx"))))
    held = near.groupBy(*by, "_side", F.col("_ly").alias("_by"), F.col("_lx").alias("_bx")).agg(
        *[F.sum(F.when(F.col("_r") <= r, F.col("_n")).otherwise(0)).alias(f"_c{r}") for r in range(3)])
    ring = F.when(F.col("_c0") >= k, 0).when(F.col("_c1") >= k, 1).when(F.col("_c2") >= k, 2)
    hits = held.select(*tile, ring.alias("_ring")).filter("_ring is not null")

    def farthest(at: str, tile: str) -> Column:
        r, side = F.col("_ring"), F.col("_side")
        return F.greatest(F.col(at) - (F.col(tile) - r) * side, (F.col(tile) + r + 1) * side - F.col(at))

    fy, fx = farthest("_qy", "_by"), farthest("_qx", "_bx")
    bounds = located.join(hits, tile).groupBy(*by, lat, lon).agg(F.min(fy * fy + fx * fx).alias("_dmax2"))
    return q.join(bounds, by + [lat, lon], "left").withColumn("_dmax2", F.coalesce("_dmax2", F.lit(float("inf"))))


def radius_counts(queries: DataFrame, points: DataFrame, radii: list[float], *, lat: str = "lat", lon: str = "lon",
                  weight: str | None = None, scale: float | None = None, by: list[str] | None = None) -> DataFrame:
    """Per distinct query location: number (or weighted sum) of points strictly closer than
    each radius. Points are first summed per exact location, so co-located points cost one pair.

    Returns ``by``, lat, lon and ``within_<i>`` for each radius (0 when none). Whole counts
    come from sums along rows, so crowded places cost little more than others.
    """
    by = list(by or [])
    if weight is None or dict(points.dtypes)[weight] in ("int", "bigint", "smallint", "tinyint"):
        if scale:
            return _lattice_counts(queries, points, radii, lat, lon, weight, scale, by)
        q = queries.select(*by, lat, lon).filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()
        q = q.select("*", *[F.lit(float(r) ** 2).alias(f"within_{i}") for i, r in enumerate(radii)])
        return _counts_in_discs(q, points, by + [lat, lon], [f"within_{i}" for i in range(len(radii))], lat, lon, weight, None, by, squared=True)
    rmax = max(radii)
    w = F.col(weight) if weight else F.lit(1)
    p = (points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
         .groupBy(*by, F.col(lat).alias("_plat"), F.col(lon).alias("_plon")).agg(F.sum(w).alias("_w")))
    p = _xy(p, "_plat", "_plon", scale, "_p")
    unit = scale or 1.0
    s = rmax * unit
    p = p.withColumn("_cy", _tile(F.col("_py"), s)).withColumn("_cx", _tile(F.col("_px"), s))
    q = queries.select(*by, lat, lon).filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()
    q = _xy(q, lat, lon, scale, "_q")
    off = F.array(F.lit(-1), F.lit(0), F.lit(1))
    q = (q.withColumn("_oy", F.explode(off)).withColumn("_ox", F.explode(off))
         .withColumn("_cy", _tile(F.col("_qy"), s) + F.col("_oy")).withColumn("_cx", _tile(F.col("_qx"), s) + F.col("_ox"))
         .drop("_oy", "_ox"))
    j = q.join(p, by + ["_cy", "_cx"])
    dy, dx = F.col("_qy") - F.col("_py"), F.col("_qx") - F.col("_px")
    j = j.withColumn("_d2", (dy * dy + dx * dx).cast("double"))
    aggs = [F.sum(F.when(F.col("_d2") < (r * unit) ** 2, F.col("_w")).otherwise(0)).alias(f"within_{i}")
            for i, r in enumerate(radii)]
    g = j.groupBy(*by, lat, lon).agg(*aggs)
    full = queries.select(*by, lat, lon).filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()
    out = full.join(g, by + [lat, lon], "left")
    return out.select(*by, lat, lon, *[F.coalesce(f"within_{i}", F.lit(0)).cast("long").alias(f"within_{i}")
                                       for i in range(len(radii))])


def _lattice_counts(queries: DataFrame, points: DataFrame, radii: list[float], lat: str, lon: str, weight: str | None, scale: float,
                    by: list[str]) -> DataFrame:
    located = lambda df: df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    side = max(radii) * scale
    p = _xy(located(points), lat, lon, scale, "_p").groupBy(*by, "_py", "_px").agg(F.sum(F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"))
    around = lambda t: F.explode(F.sequence(t - 1, t + 1))
    p = p.withColumn("_cy", around(_tile(F.col("_py"), side))).withColumn("_cx", around(_tile(F.col("_px"), side)))
    q = _xy(located(queries.select(*by, lat, lon)).distinct(), lat, lon, scale, "_q")
    q = q.withColumn("_cy", _tile(F.col("_qy"), side)).withColumn("_cx", _tile(F.col("_qx"), side))
    schema = T.StructType([*queries.select(*by, lat, lon).schema.fields, *[T.StructField(f"within_{i}", T.LongType()) for i in range(len(radii))]])
    p, tile = p.toDF(*p.columns), by + ["_cy", "_cx"]  # columns of its own, should queries and points stem from one table
    return q.groupBy(*tile).cogroup(p.groupBy(*tile)).applyInArrow(disc_counts([*by, lat, lon], [(r * scale) ** 2 for r in radii], schema), schema)


def _counts_in_discs(queries: DataFrame, points: DataFrame, keys: list[str], limits: list[str], lat: str, lon: str, weight: str | None,
                     scale: float | None, by: list[str], squared: bool = False) -> DataFrame:
    """``keys`` of every query row, with the columns ``limits`` replaced by the summed weights of the points closer than them.

    Queries and points meet in square tiles. Each query takes tiles at least four times as wide as its widest
    circle, so that it meets few of them, unless such tiles would hold too many points; then it takes smaller ones.
    """
    p = points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    p = _xy(p, lat, lon, scale, "_p").groupBy(*by, F.col("_py").cast("double").alias("_py"), F.col("_px").cast("double").alias("_px")).agg(
        F.sum(F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"))
    st = p.agg(F.min("_py").alias("y0"), F.max("_py").alias("y1"), F.min("_px").alias("x0"), F.max("_px").alias("x1")).first()
    if st["y0"] is None:
        return queries.select(*keys, *[F.lit(0).cast("long").alias(c) for c in limits])
    span = max(st["y1"] - st["y0"], st["x1"] - st["x0"], 1e-9)
    tile = by + ["_level", "_ty", "_tx"]
    side = F.lit(float(span)) / F.pow(F.lit(2.0), F.col("_level"))
    at = lambda c, low: F.floor((c - F.lit(float(low))) / side).cast("long")
    p = (p.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(DISC_LEVELS))))
         .withColumn("_ty", at(F.col("_py"), st["y0"])).withColumn("_tx", at(F.col("_px"), st["x0"])))
    held = p.groupBy(*tile).agg(F.count(F.lit(1)).alias("_n"))
    fullest = {r["_level"]: r["_n"] for r in held.groupBy("_level").agg(F.max("_n").alias("_n")).collect()}
    widest = min((level for level, n in fullest.items() if n <= DISC_POINTS), default=DISC_LEVELS)

    r = F.greatest(*[F.col(c) for c in limits]) if len(limits) > 1 else F.col(limits[0])
    r = (F.sqrt(r) if squared else r) * (1 + 1e-9) + 1e-9
    q = _xy(queries, lat, lon, scale, "_q").withColumn("_qy", F.col("_qy").cast("double")).withColumn("_qx", F.col("_qx").cast("double"))
    level = F.floor(F.log2(F.lit(float(span)) / (4 * r))).cast("int")
    q = q.withColumn("_r", r).withColumn("_level", F.greatest(F.lit(widest), F.least(F.lit(DISC_LEVELS), level)))
    last = F.pow(F.lit(2.0), F.col("_level")).cast("long")

    def reached(c: str, low: float) -> Column:
        first = F.least(F.greatest(at(F.col(c) - F.col("_r"), low), F.lit(0)), last)  # tiles outside the data hold nothing
        return F.explode(F.sequence(first, F.greatest(first, F.least(at(F.col(c) + F.col("_r"), low), last))))

    q = q.withColumn("_ty", reached("_qy", st["y0"])).withColumn("_tx", reached("_qx", st["x0"]))
    q = q.select(*dict.fromkeys([*keys, *by]), "_qy", "_qx", *limits, "_level", "_ty", "_tx")
    # crowded tiles are dealt over several groups, each with all points of the tile
    parts = (q.groupBy(*tile).agg(F.count(F.lit(1)).alias("_q")).join(held, tile)
             .select(*tile, F.ceil(F.col("_q") / F.greatest(F.lit(5000), F.col("_n") / 4)).cast("int").alias("_parts")))
    parts = written_once(parts)
    q = q.join(parts, tile, "left").withColumn("_part", F.pmod(F.hash("_qy", "_qx", *limits), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    p = p.join(parts, tile).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    p, group = p.toDF(*p.columns), tile + ["_part"]  # columns of its own, should queries and points stem from one table
    schema = T.StructType([*queries.select(*keys).schema.fields, *[T.StructField(c, T.LongType()) for c in limits]])
    found = q.groupBy(*group).cogroup(p.groupBy(*group)).applyInArrow(cell_counts(keys, limits, squared, schema), schema)
    found = found.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in limits])
    return queries.select(*keys).join(found, keys, "left").select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in limits])


def closer_than(queries: DataFrame, points: DataFrame, *, qkey: str, radius: str, lat: str = "lat", lon: str = "lon",
                scale: float | None = None) -> DataFrame:
    """Per query row: number of points strictly closer than the query's own ``radius`` column
    (distance units of degrees)."""
    q = queries.select(qkey, lat, lon, (F.col(radius) * (scale or 1.0)).alias("closer"))
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull() & F.col("closer").isNotNull()
    found = _counts_in_discs(q.filter(located), points, [qkey], ["closer"], lat, lon, None, scale, [])
    return queries.select(qkey).join(found, qkey, "left").select(qkey, F.coalesce("closer", F.lit(0)).alias("closer"))
