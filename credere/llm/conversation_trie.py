"""The prefix trie of conversations: which openings they share, and what sharing them would save.

A node is a distinct sequence of first turns; its members are the conversations that start with it.
Conversations become paths of turn digests. A bounded sample of paths gives splitters, which deal the
sorted paths to shards. Only nodes on a splitter's path can reach over several shards: this skeleton is
small. Each shard streams its sorted paths once and finishes all other nodes by itself; for skeleton
nodes it returns partial sums, which a reduction combines.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.common import bounded_sample, saved
from credere.sources import read_table

STEP = 16  # bytes of a turn's digest
SHARD_TURNS = 100_000  # turns that a shard holds, until there are MOST_SHARDS
MOST_SHARDS = 2_000
SAMPLES = 20  # sampled paths for a splitter
LONGEST = 64  # turns of a splitter's path, so that the skeleton has at most MOST_SHARDS * LONGEST nodes and the root
PIECE = 1 << 16  # characters of member ids sent on at once
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_tokens", pa.int64()), ("size", pa.int64()), ("ends", pa.string()), ("shard", pa.int32()), ("piece", pa.int64())])
NODES_DDL = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
             "n_leaves long, saved_tokens long, size long, ends string, shard int, piece long")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the digest and text size of every turn, by turn with null first.

    Null roles and texts count as empty. Rows of one conversation with equal turn follow their digests.
    Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
                    F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.octet_length(text).alias("size"))
    return (conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.transform("t", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")))


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Conversations rebuilt to open as the one at the start of their block of five ids does.

    Conversation c takes the first h turns of conversation c - c % 5 (none if it is absent), then its own
    turns after its first h, with h = crc32(c) % 9.
    """
    block = F.col("conv_id") - F.col("conv_id") % 5
    heads = turns.filter("conv_id % 5 = 0").select(F.col("conv_id").alias("block"), F.slice("turns", 1, 8).alias("head"))
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9).cast("int")
    own = F.slice("turns", h + 1, F.greatest(F.size("turns") - h, F.lit(0)))
    shared = F.when(F.col("head").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("head", F.lit(1), h))
    return turns.withColumn("block", block).join(heads, "block", "left").select("conv_id", F.concat(shared, own).alias("turns"))


def _splitters(paths: DataFrame, conversations: int, turns: int) -> list[tuple]:
    """Paths and ids that cut the sorted conversations into shards of about equal size.

    A path longer than LONGEST turns is cut there and then stands before everything that continues it.
    """
    shards = min(MOST_SHARDS, turns // SHARD_TURNS + 1)
    if shards == 1:
        return []
    sample = bounded_sample(paths, "conv_id", shards * SAMPLES, conversations, "splitters")
    rows = sample.select("conv_id", F.expr(f"substring(path, 1, {STEP * LONGEST + 1})").alias("path")).toPandas()
    found = sorted((bytes(p)[:STEP * LONGEST], c if len(p) <= STEP * LONGEST else float("-inf")) for p, c in zip(rows["path"], rows["conv_id"]))
    return sorted({found[i * len(found) // shards] for i in range(1, shards)} if found else ())


def _common(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // STEP
    return next(i for i in range(0, n, STEP) if a[i:i + STEP] != b[i:i + STEP]) // STEP


class _Node:
    """An open node of the path being read."""

    __slots__ = ("conv", "convs", "children", "leaves", "saved", "size", "ends", "digest", "waiting", "piece")

    def __init__(self, size: int):
        self.conv = None
        self.convs = self.children = self.leaves = self.saved = self.piece = 0
        self.size, self.ends, self.digest, self.waiting = size, [], None, []


class _Shard:
    """Finishes the nodes of one shard, whose conversations come sorted by path and id.

    It holds the open nodes and the finished children of open nodes, which wait for their parent's smallest member.
    """

    def __init__(self, number: int, splitters: list[tuple]):
        self.number = number
        self.bounds = [splitters[i][0] for i in (number - 1, number) if 0 <= i < len(splitters)]
        self.path, self.skeleton, self.open, self.rows = b"", 0, [_Node(0)], []

    def add(self, conv: int, path: bytes, sizes: list[int]) -> None:
        if path != self.path:
            self._close(_common(path, self.path) + 1)
            self.path = path
            self.skeleton = max((_common(path, b) for b in self.bounds), default=0)
            self.open += [_Node(s) for s in sizes[len(self.open) - 1:]]
        last = self.open[-1]
        last.conv = conv if last.conv is None else min(last.conv, conv)
        last.convs += 1
        last.ends.append(str(conv))
        if len(last.ends) >= PIECE >> 4:
            self._pass_ends(last, len(self.open) - 1)

    def _pass_ends(self, node: _Node, depth: int) -> None:
        """Hash the ids gathered so far; those of a skeleton node are sent on, since other shards hold more."""
        if not node.ends:
            return
        text = ",".join(node.ends)
        node.ends = []
        if depth <= self.skeleton:
            self.rows.append((self._key(depth), None, depth, *[None] * 7, text, self.number, node.piece))
        else:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update((("," if node.piece else "") + text).encode())
        node.piece += 1

    def _key(self, depth: int) -> bytes:
        return hashlib.md5(self.path[:depth * STEP]).digest()

    def _close(self, depth: int) -> None:
        """Finish the open nodes from ``depth`` on."""
        while len(self.open) > depth:
            d, node = len(self.open) - 1, self.open.pop()
            self._pass_ends(node, d)
            above = self.open[-1] if self.open else None
            if above:
                above.conv = node.conv if above.conv is None else min(above.conv, node.conv)
                above.convs += node.convs
            if d <= self.skeleton:
                self.rows.append((self._key(d), self._key(d - 1) if d else None, d, node.conv, None, node.convs, node.children,
                                  node.leaves, node.saved, node.size, None, self.number, None))
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.size
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            self.rows += [(None, None, d + 1, *row[:1], node.conv, *row[1:], None, None) for row in node.waiting]
            ends = node.digest.hexdigest() if node.digest else NO_ENDS
            row = (node.conv, node.convs, node.children, node.leaves, node.saved, node.size, ends)
            if d - 1 <= self.skeleton:
                self.rows.append((None, self._key(d - 1), d, row[0], None, *row[1:], None, None))
            else:
                above.waiting.append(row)

    def end(self) -> None:
        self._close(0)


def _finish_shards(splitters: list[tuple]):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def taken(rows):
            columns = zip(*rows) if rows else [()] * len(NODES)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)

        shard = None
        for batch in batches:
            for number, conv, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path", "sizes"))):
                if shard is None or shard.number != number:
                    if shard:
                        shard.end()
                        yield taken(shard.rows)
                    shard = _Shard(number, splitters)
                shard.add(conv, path, sizes)
                if len(shard.rows) >= 20_000:
                    yield taken(shard.rows)
                    shard.rows = []
        if shard:
            shard.end()
            yield taken(shard.rows)

    return finish


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node over its pieces, which come in order."""
    schema = pa.schema([("node", pa.binary()), ("ends", pa.string())])
    node, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(*(batch.column(c).to_pylist() for c in ("node", "ends"))):
            if key != node:
                if digest:
                    done.append({"node": node, "ends": digest.hexdigest()})
                node, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends": digest.hexdigest()}], schema)


def _skeleton(parts: DataFrame) -> DataFrame:
    """The nodes that reach over shards, from their partial sums.

    Their number is bounded by the splitters, so the sums over subtrees are taken on the driver.
    """
    pieces = parts.filter("piece is not null").select("node", "shard", "piece", "ends")
    ends = pieces.repartition("node").sortWithinPartitions("node", "shard", "piece").mapInArrow(_hash_ends, "node binary, ends string")
    sums = parts.filter("node is not null and piece is null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = {r.node: r.asDict() for r in sums.join(ends, "node", "left").collect()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        above = nodes.get(node["parent"])
        if above:
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    columns = ("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")
    rows = [tuple(n.get(c) if c != "ends" else n[c] or NO_ENDS for c in columns) for n in nodes.values()]
    return parts.sparkSession.createDataFrame(rows, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
                                                    "n_children long, n_leaves long, saved_tokens long, ends string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) -> one row per node of the trie; an empty table has none.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's (null for the root, which
    stands for no turns). ``saved_tokens`` is what storing each shared last text once would save in the
    subtree, in bytes; ``ends_sha256`` digests the members that have no further turn. A conversation must fit in memory
    with 20 bytes a turn; conversations without turns are members of the root.
    """
    paths = saved(turns.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")), "conversation-paths")
    size = paths.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size("sizes")), F.lit(0)).alias("turns")).first()
    splitters = _splitters(paths, size.rows, size.turns)

    @F.udf("int", useArrow=True)
    def shard(path, conv_id):
        return bisect_right(splitters, (path, conv_id))

    sorted_paths = paths.withColumn("shard", shard("path", "conv_id") if splitters else F.lit(0))
    sorted_paths = sorted_paths.repartition(len(splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
    parts = saved(sorted_paths.mapInArrow(_finish_shards(splitters), NODES_DDL), "trie-nodes")
    skeleton = _skeleton(parts)
    above = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    finished = (parts.filter("node is null").join(above, "parent", "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")]
    return finished.select(*columns).unionByName(skeleton.select(*columns))


def conversation_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, rebuilt to share openings within blocks of five."""
    return prefix_trie(with_shared_openings(ordered_turns(read_table(spark, data_dir, "conversations"))))
