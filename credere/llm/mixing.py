"""Mix sources to target weights by a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of documents. The blocks that the mix needs of each source are dealt
to the output shards by a binary tree: at each node the blocks still to be dealt are split in two
halves, and how many of each source go left is a multivariate-hypergeometric draw, so every shard has
the exact size it should and a random, unbiased composition. The shards then take disjoint runs of
the source's permuted blocks, and each shard is shuffled on its own. No step orders a whole source.

A source that must give more than it has is read in full passes first, then in part. The last block
taken of a source is filled up document by document, so the words taken end close to the target.
"""

from __future__ import annotations

import math
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credere.llm.common import broadcast_if_small, checkpointed
from credere.sources import read_table

SEED = 20240501
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Add ``number`` (from 0, in code-point order, null last) and ``target`` to (source, source_size, ...).

    The targets share the total size by the repeating weights. A target stops at ``most`` times its
    source's size and the excess is shared again by weight. In order of size per weight, sources stop
    until one stays below its limit; that one's share per unit of weight holds for all that follow.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("limit_per_weight", "number")
    upto, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("number", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
              .withColumn("limit", most * F.col("source_size"))
              .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(upto), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("stops", F.col("limit_per_weight") <= F.col("level")))
    shared = F.min_by(F.when(~F.col("stops"), F.col("level")), F.when(~F.col("stops"), F.col("limit_per_weight"))).over(everything)
    return (ranked.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * shared, F.col("limit"))))
            .drop("weight", "limit", "limit_per_weight", "level", "stops"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series."""
    return bound(F.greatest(n.cast("double"), F.lit(1.0)), lambda x: F.when(x < 2, 0.0).otherwise(
        x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)))


def hypergeometric(marked: Column, total: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``marked`` among ``total`` items are in a sample of ``drawn``: the inverse of the distribution at ``uniform``.

    Values over twelve standard deviations from the mean have no weight in double precision and are skipped.
    """
    given = F.struct(marked.alias("marked"), total.alias("total"), drawn.alias("drawn"), uniform.alias("uniform"),
                     (drawn * marked / F.greatest(total, F.lit(1))).alias("mean"))

    def limits(g: Column) -> Column:
        width = 12 * F.sqrt(g["mean"]) + 2
        return F.struct(F.greatest(F.lit(0), g["drawn"] - g["total"] + g["marked"], F.floor(g["mean"] - width)).cast("long").alias("low"),
                        F.least(g["marked"], g["drawn"], F.ceil(g["mean"] + width)).cast("long").alias("high"))

    def log_weight(g: Column, k: Column) -> Column:
        parts = F.array(k, g["marked"] - k, g["drawn"] - k, g["total"] - g["marked"] - g["drawn"] + k)
        return F.aggregate(parts, F.lit(0.0), lambda s, n: s - log_factorial(n))

    def weigh(g: Column, r: Column) -> Column:
        centre = F.greatest(r["low"], F.least(r["high"], F.floor(g["mean"]).cast("long")))
        return bound(log_weight(g, centre), lambda top: F.transform(
            F.sequence(r["low"], r["high"]), lambda k: F.struct(k.alias("k"), F.exp(log_weight(g, k) - top).alias("w"))))

    def pick(g: Column, weighted: Column) -> Column:
        whole = F.aggregate(weighted, F.lit(0.0), lambda s, x: s + x["w"])
        start = F.struct((g["uniform"] * whole).alias("left"), F.lit(0).cast("long").alias("k"))
        return F.aggregate(weighted, start, lambda s, x: F.struct(
            (s["left"] - x["w"]).alias("left"), F.when(s["left"] > 0, x["k"]).otherwise(s["k"]).alias("k")), lambda s: s["k"])

    return bound(given, lambda g: bound(bound(limits(g), lambda r: weigh(g, r)), lambda weighted: pick(g, weighted)))


def uniform_of(*parts: Column) -> Column:
    return (F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 40)) + 0.5) / (1 << 40)


def deal_blocks(quotas: DataFrame, depth: int) -> DataFrame:
    """(number, quota) of every source -> (number, position, shard): which shard takes a source's nth drawn block."""
    nodes = quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "quota"))), lambda x: x["quota"]).alias("quotas"),
                       F.lit(0).cast("long").alias("node"))
    for level in range(depth):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q)
        start = F.struct(F.expr("aggregate(quotas, 0L, (s, q) -> s + q) div 2").alias("drawn"), total.alias("rest"),
                         F.array().cast("array<bigint>").alias("left"))

        def split(s: Column, q: Column) -> Column:
            uniform = uniform_of(F.lit(level), F.col("node"), F.size(s["left"]))
            return bound(hypergeometric(q, s["rest"], s["drawn"], uniform), lambda k: F.struct(
                (s["drawn"] - k).alias("drawn"), (s["rest"] - q).alias("rest"), F.concat(s["left"], F.array(k)).alias("left")))

        nodes = (nodes.withColumn("left", F.aggregate("quotas", start, split, lambda s: s["left"]))
                 .select("node", F.posexplode(F.array("left", F.zip_with("quotas", "left", lambda q, k: q - k))).alias("side", "quotas"))
                 .select((F.col("node") * 2 + F.col("side")).alias("node"), "quotas"))
    shares = nodes.select(F.col("node").alias("shard"), F.posexplode("quotas").alias("number", "share"))
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("share").over(before), F.lit(0))
    return (shares.withColumn("first", first).filter("share > 0")
            .select("number", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("share") - 1)).alias("position")))


def plan_mix(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0, shards: int = 16,
             rows_per_block: int = 500, into: str = "mix") -> DataFrame:
    """``documents`` with a struct ``into``: size, source_size, target and ``shards``, one entry for each time the document is taken.

    Size is the number of words (0 for a null text). Rows that agree in key and size are taken
    together. ``shards`` is a power of two. Sources are the mix's ingredients: one row each is kept
    for the targets and for the tree. An empty table gives an empty plan.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"),
                             F.xxhash64(F.lit(SEED), F.col(key), size).alias("unit"))
    light = sized.select("source", "size", "unit")
    totals = source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
                            weights, most)
    totals = checkpointed(totals.withColumn("blocks", F.ceil(F.col("rows") / rows_per_block))
              .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
              .withColumn("part", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))))

    same = F.col("l.source").eqNullSafe(F.col("r.source"))
    numbered = (light.alias("l").join(broadcast_if_small(totals).select("source", "number", "blocks").alias("r"), same)
                .select("number", F.pmod(F.xxhash64("unit"), "blocks").alias("block"), "size", "unit"))
    by_draw = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(SEED), "number", "block"), "block")
    blocks = (numbered.groupBy("number", "block").agg(F.sum("size").alias("words"))
              .withColumn("place", F.row_number().over(by_draw) - 1)
              .withColumn("before", F.sum("words").over(by_draw) - F.col("words"))
              .join(totals.select("number", "passes", "part"), "number")
              .withColumn("whole", F.col("before") + F.col("words") <= F.col("part"))
              .withColumn("open", ~F.col("whole") & (F.col("before") < F.col("part")))
              .withColumn("times", (F.col("passes") + (F.col("whole") | F.col("open")).cast("int")).cast("int")))
    quotas = blocks.groupBy("number").agg(F.sum("times").cast("long").alias("quota"))
    drawings = (blocks.filter("times > 0")
                .select("number", "block", "place", F.explode(F.sequence(F.lit(1), "times")).alias("drawing"))
                .withColumn("position", (F.row_number().over(Window.partitionBy("number").orderBy("drawing", "place")) - 1).cast("long")))
    dealt = (drawings.join(deal_blocks(quotas, int(math.log2(shards))), ["number", "position"])
             .groupBy("number", "block").agg(F.transform(F.array_sort(F.collect_list(F.struct("drawing", "shard"))),
                                                         lambda x: x["shard"]).alias("shards")))

    # of the block that holds the end of a source's part: the largest documents that still fit, one after another
    room = blocks.filter("open").select("number", "block", (F.col("part") - F.col("before")).alias("room"))
    units = (numbered.join(room, ["number", "block"]).groupBy("number", "block", "room", "unit")
             .agg(F.sum("size").alias("words")).groupBy("number", "block", "room")
             .agg(F.sort_array(F.collect_list(F.struct("words", "unit")), asc=False).alias("units")))
    start = F.struct(F.col("room").alias("room"), F.array().cast("array<bigint>").alias("units"))
    fits = units.select("number", "block", F.aggregate("units", start, lambda s, u: F.when(
        u["words"] <= s["room"], F.struct((s["room"] - u["words"]).alias("room"), F.concat(s["units"], F.array(u["unit"])).alias("units"))
    ).otherwise(s), lambda s: s["units"]).alias("fitting"))
    plan = broadcast_if_small(checkpointed(dealt.join(fits, ["number", "block"], "left")))

    located = sized.alias("l").join(broadcast_if_small(totals).alias("r"), same).select(
        "row", "size", "unit", "source_size", "target", "number", F.pmod(F.xxhash64("unit"), "blocks").alias("block"))
    left_out = F.col("fitting").isNotNull() & ~F.array_contains("fitting", F.col("unit"))
    times = F.when(left_out, F.slice("shards", 1, F.greatest(F.size("shards") - 1, F.lit(0)))).otherwise(F.col("shards"))
    return located.join(plan, ["number", "block"], "left").select("row.*", F.struct(
        "size", "source_size", "target", F.coalesce(times, F.array().cast("array<bigint>")).alias("shards")).alias(into))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    plan = plan_mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                       (F.col("mix.size") * F.size("mix.shards")).alias("taken"), "mix.shards")


def draw_mix(documents: DataFrame) -> DataFrame:
    """The mix itself: every document once for each time it is taken, columns unchanged, shuffled within output shards.

    Each output partition holds whole shards or a part of one, in random order.
    """
    shard, order, mix = f"shard_{SEED}", f"order_{SEED}", f"mix_{SEED}"
    drawn = plan_mix(documents, into=mix).select("*", F.posexplode(f"{mix}.shards").alias(order, shard)).drop(mix)
    drawn = drawn.withColumn(order, F.xxhash64(F.lit(SEED), order, "doc_id", "text"))
    return drawn.repartitionByRange(shard, order).sortWithinPartitions(shard, order).drop(shard, order)
