"""Remove long strings that occur more than once in a corpus, by blockwise suffix sorting.

Every string of ``LENGTH`` bytes is a suffix cut to that length. A suffix has an anchor, the least hash
of the 16-byte strings inside it, and reaches at least 92 bytes beyond it on one side. Suffixes are dealt
to buckets by the anchor with those 92 bytes, so equal suffixes always share a bucket, stretches of
neighbouring suffixes lie in one bucket together, and a common anchor alone brings nothing together.

A bucket whose stretches are all equal is settled by counting. The others are sorted, one bounded block
of buckets at a time: first by their leading 32 bytes, and where those tie, by the ranks of sample
positions worked out beforehand. The sample is a difference cover for the layout of a block: anchors are
aligned, so equal suffixes start at equal remainders and reach sample positions after equally many bytes.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.common import bit_filter, in_filter, saved
from credere.llm.words import mixed
from credere.sources import read_table

LENGTH = 200
GRAM = 16
WINDOW = LENGTH - GRAM + 1
BESIDE = (LENGTH - GRAM) // 2  # every suffix holds so many bytes before its anchor, or else behind it
STEP = 32  # sample positions are the multiples of this
REACH = 2 * LENGTH  # a stretch never reaches further than this on either side of its anchor
BLOCK = 4096  # stretches sorted together
LARGE = 2048  # buckets with more different stretches than this are settled by counting suffixes

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse up to ``n``, kept for the next text."""
    if len(_POWERS[0]) <= n:
        size = max(2 * n, 1 << 16)
        _POWERS[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x)])) for x in (_BASE, _INVERSE)]
    return _POWERS


class Hashes:
    """Hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, content, first, last, anchor): neighbouring suffixes that share an anchor and its longer side.

    ``first`` and ``last`` are the suffixes' starts, ``content`` a hash of the bytes they cover and of
    the anchor's place in them. The anchor is the leftmost least 16-byte string of each suffix, which
    depends on nothing but the suffix's own bytes.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    hashes = Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    place = np.uint64((1 << 32) - 1)
    ordered = (grams & ~place) | at.astype(np.uint64)
    padded = np.concatenate([ordered, np.full(-len(ordered) % WINDOW, np.uint64(2 ** 64 - 1))]).reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[WINDOW - 1:WINDOW - 1 + n]) & place).astype(np.int64)
    before = anchor - np.arange(n) >= BESIDE
    first = np.flatnonzero(np.diff(2 * anchor + before, prepend=-1))
    last = np.append(first[1:], n) - 1
    anchor, before = anchor[first], before[first]
    start = anchor - BESIDE * before
    bucket = hashes.of(start, start + BESIDE + GRAM) ^ before.astype(np.uint64)
    content = mixed(hashes.of(first, last + LENGTH) + (anchor - first).astype(np.uint64) * _BASE + (last - first).astype(np.uint64))
    return bucket, content, first, last, anchor


def utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def all_stretches(texts: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(row, text) -> one row per stretch, of the buckets in ``wanted`` if given."""
    shared = texts.sparkSession.sparkContext.broadcast(None if wanted is None else bit_filter(wanted, "bucket"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = []
                for row, text in zip(batch["row"].iloc[start:start + 500], batch["text"].iloc[start:start + 500]):
                    data = utf8(text)
                    bucket, content, first, last, anchor = stretches(data)
                    if shared.value is not None:
                        keep = in_filter(shared.value, bucket)
                        bucket, content, first, last, anchor = (x[keep] for x in (bucket, content, first, last, anchor))
                    found.append(pd.DataFrame({"bucket": bucket.view(np.int64), "content": content.view(np.int64), "row": row,
                                               "first": first, "last": last, "anchor": anchor - first}))
                yield pd.concat(found)

    found = texts.select("row", "text").mapInPandas(cut, "bucket long, content long, row long, first int, last int, anchor int")
    return found if wanted is None else found.join(wanted, "bucket", "left_semi")


def with_bytes(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Stretches (bucket, content, anchor, row, first, last) with the bytes they cover, cut from their texts."""
    columns = ["bucket", "content", "anchor"]
    by_row = found.groupBy("row").agg(F.collect_list(F.struct(*columns, "first", "last")).alias("parts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, parts in zip(batch["text"], batch["parts"]):
                data = utf8(text)
                rows = [[*(p[c] for c in columns), data[p["first"]:p["last"] + LENGTH].tobytes()] for p in parts]
                yield pd.DataFrame(rows, columns=columns + ["raw"])

    return texts.join(by_row, "row").select("text", "parts").mapInPandas(cut, "bucket long, content long, anchor int, raw binary")


def sample_ranks(text: np.ndarray) -> np.ndarray:
    """Ranks of the sample positions of ``text`` by what follows them, at least ``LENGTH`` bytes deep."""
    blocks = text.reshape(-1, STEP).copy().view(">u8")
    rank = np.unique(blocks.astype(np.uint64), axis=0, return_inverse=True)[1].ravel()
    depth = 1
    while depth * STEP < LENGTH:
        after = np.append(rank[depth:], np.zeros(depth, rank.dtype))
        rank = np.unique(rank.astype(np.int64) * (len(rank) + 1) + after, return_inverse=True)[1]
        depth *= 2
    return rank


def repeated_suffixes(contents: list[bytes], anchors: np.ndarray) -> list[np.ndarray]:
    """For each stretch, which of its suffixes begin another stretch's suffix of ``LENGTH`` equal bytes too."""
    slot = -(-(REACH + REACH + STEP) // STEP) * STEP
    text = np.zeros(slot * (len(contents) + 1), np.uint8)
    begin = np.arange(len(contents)) * slot + REACH - anchors  # anchors stand at equal remainders
    for b, raw in zip(begin, contents):
        text[b:b + len(raw)] = np.frombuffer(raw, np.uint8)
    count = np.array([len(raw) - LENGTH + 1 for raw in contents])
    owner = np.repeat(np.arange(len(contents)), count)
    start = begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    rank = sample_ranks(text)
    lead = np.lib.stride_tricks.sliding_window_view(text, STEP)[start].copy().view(">u8").astype(np.uint64)
    order = np.lexsort((rank[-(-start // STEP)], start % STEP, *lead.T[::-1]))
    whole = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    same = np.zeros(len(order) + 1, bool)
    for a in range(0, len(order) - 1, 1 << 16):
        left, right = start[order[a:a + (1 << 16)]], start[order[a + 1:a + 1 + (1 << 16)]]
        same[a + 1:a + 1 + len(right)] = (whole[left[:len(right)]] == whole[right]).all(1)
    repeated = np.zeros(len(order), bool)
    repeated[order] = same[:-1] | same[1:]
    return np.split(repeated, np.cumsum(count)[:-1])


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def repeated_parts(texts: DataFrame) -> DataFrame:
    """(row, text) -> (row, first, last): runs of starts of strings that occur again anywhere."""
    buckets = all_stretches(texts).groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).filter("n > 1")
    buckets = saved(buckets.select("bucket", (F.col("low") != F.col("high")).alias("differ")), "repeated-buckets")
    members = saved(all_stretches(texts, buckets.select("bucket")), "stretches")
    equal = members.groupBy("bucket", "content").agg(F.count("*").alias("n"))
    settled = members.join(equal.filter("n > 1"), ["bucket", "content"]).select("row", "first", "last")

    # of stretches with equal bytes one is enough to compare with the others of the bucket
    place = F.min(F.struct("row", "first", "last", "anchor")).alias("place")
    different = saved(members.join(buckets.filter("differ").select("bucket"), "bucket").groupBy("bucket", "content").agg(place),
                      "different-stretches").select("bucket", "content", "place.*")
    sized = saved(different.join(different.groupBy("bucket").agg(F.count("*").alias("size")), "bucket"), "sized-stretches")
    large = sized.filter(F.col("size") > LARGE)
    blocks = max(1, different.count() // BLOCK)

    def sort_block(part: pd.DataFrame) -> pd.DataFrame:
        found = repeated_suffixes(part["raw"].tolist(), part["anchor"].to_numpy())
        rows = [(b, c, first, last) for b, c, flags in zip(part["bucket"], part["content"], found) for first, last in runs(flags)]
        return pd.DataFrame(rows, columns=["bucket", "content", "from", "to"])

    def list_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b, c, anchor, raw in zip(batch["bucket"], batch["content"], batch["anchor"], batch["raw"]):
                at = np.arange(len(raw) - LENGTH + 1)
                h = Hashes(np.frombuffer(raw, np.uint8)).of(at, at + LENGTH)
                yield pd.DataFrame({"bucket": b, "content": c, "from": at, "suffix": h.view(np.int64), "place": anchor - at})

    schema = "bucket long, content long, from int, to int"
    parts = (with_bytes(sized.filter(F.col("size") <= LARGE), texts).withColumn("block", F.pmod(F.xxhash64("bucket"), F.lit(blocks)))
                    .groupBy("block").applyInPandas(sort_block, schema))
    if not large.isEmpty():
        suffixes = with_bytes(large, texts).mapInPandas(list_suffixes, "bucket long, content long, from int, suffix long, place int")
        again = suffixes.groupBy("bucket", "suffix", "place").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
        parts = parts.unionByName(suffixes.join(again, ["bucket", "suffix", "place"])
                                  .select("bucket", "content", "from", F.col("from").alias("to")))
    return settled.unionByName(members.join(parts, ["bucket", "content"]).select(
        "row", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last")))


def without_repeated_text(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct ``kept``: bytes of the text, removed bytes and runs, and what remains.

    A byte goes if a string of ``LENGTH`` bytes over it starts at any other place too, in the same or
    another row; all are judged on the texts as given. ``documents`` must be a table read from files,
    whose rows keep their order when read again. Null counts as empty.
    """
    row = "_row_number"
    numbered = documents.withColumn(row, F.monotonically_increasing_id())
    parts = repeated_parts(numbered.select(F.col(row).alias("row"), "text"))
    spans = parts.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("first", "last")).alias("_spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, remaining binary")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            data = utf8(text)
            if first is None:
                rows.append((len(data), 0, 0, data.tobytes()))
                continue
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.asarray(first), 1)
            np.add.at(change, np.asarray(last) + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows.append((len(data), int(gone.sum()), len(runs(gone)), data[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "remaining"])

    return (numbered.join(spans, row, "left").withColumn("kept", cut("text", F.col("_spans.first"), F.col("_spans.last")))
            .drop(row, "_spans"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur elsewhere are removed."""
    found = without_repeated_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.remaining", 256).alias("kept_sha256"))
