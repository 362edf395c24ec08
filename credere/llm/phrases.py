"""Phrases whose words belong together, mined per language by partitions.

A phrase that is frequent in the whole corpus is frequent, at a proportionally lowered support, in at least one
of a few shards. So each shard is mined completely, the phrases frequent in any shard are the candidates, and
another pass counts exactly these everywhere. Shards spread over tasks by phrase, so none has to fit in one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credere.llm.common import bit_filter, in_filter, saved
from credere.llm.words import FACTOR, gapped_hashes, mixed
from credere.sources import read_table

SHARDS = 4
STRETCH = 1 << 20  # bytes of text handled at once
GATHERED = 1_000_000  # phrase occurrences summed up before they leave a task

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORD_ENDS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))


class Words(NamedTuple):
    """The words of some text: where they start and end, their hashes, and whether the next one is in the same piece."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    joined: np.ndarray

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``n`` words within pieces."""
        first = np.arange(max(0, len(self.starts) - n + 1))
        for k in range(n - 1):
            first = first[self.joined[first + k]]
        return first, gapped_hashes(self.hashes, tuple(range(n)))[first]

    def text(self, first: int, n: int) -> str:
        return b" ".join(self.data[self.starts[i]:self.ends[i]] for i in range(first, first + n)).decode("utf-8")


def find_words(data: bytes, lang: str) -> Words:
    """The lower-case words of UTF-8 text; equal words of different languages get different hashes."""
    data = data.translate(LOWER)
    codes = np.frombuffer(data, np.uint8)
    inside = ~WORD_ENDS[codes]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(data, starts, ends, np.empty(0, np.uint64), np.empty(0, bool))
    sizes = ends - starts
    begins = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), FACTOR, np.uint64))
    letters = codes[inside]
    spread = powers[np.arange(len(letters), dtype=np.int32) - np.repeat(begins.astype(np.int32), sizes)]
    spread *= letters.astype(np.uint64) + np.uint64(1)
    hashes = np.add.reduceat(spread, begins)
    seed = np.frombuffer(lang.encode("utf-8").ljust(8, b"\0")[:8], np.uint64)[0]
    marks = np.flatnonzero(PIECE_ENDS[codes])
    joined = np.append(np.searchsorted(marks, starts[1:]) == np.searchsorted(marks, ends[:-1]), False)
    return Words(data, starts, ends, mixed(hashes ^ mixed(np.full(1, seed))), joined)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The texts of each language in stretches of about STRETCH bytes that end where a piece does."""
    for batch in batches:
        spoken = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            spoken[lang].append(text.as_buffer())
        for lang, texts in spoken.items():
            held, size = [], 0
            for text in texts:
                data = text.to_pybytes() + b"\n"
                at = 0
                while len(data) - at + size > STRETCH:
                    end = max(at + STRETCH - size, at + 1)
                    while not PIECE_ENDS[data[end - 1]]:
                        end += 1
                    yield lang, find_words(b"".join([*held, data[at:end]]), lang)
                    held, size, at = [], 0, end
                held.append(data[at:])
                size += len(data) - at
            yield lang, find_words(b"".join(held), lang)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def _counted(texts: DataFrame, sizes: range, picked=None) -> DataFrame:
    """(lang, words, phrase, f): exact counts of all phrases of these sizes, or of those that ``picked`` marks."""
    def count(batches):
        for lang, words in _stretches(batches):
            for n in sizes:
                first, hashes = words.phrases(n)
                if picked is not None:
                    kept = in_filter(picked, hashes)
                    first, hashes = first[kept], hashes[kept]
                _, at, f = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()), "words": pa.array([n] * len(at), pa.int32()),
                                                  "phrase": pa.array([words.text(i, n) for i in first[at]], pa.string()), "f": f})

    return (texts.mapInArrow(count, "lang string, words int, phrase string, f long")
            .groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")))


def _word_hashes(words: DataFrame) -> DataFrame:
    """Signed hashes of words as :func:`find_words` gives them."""
    def hashed(batches):
        for batch in batches:
            spoken = defaultdict(list)
            for lang, word in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                spoken[lang].append(word)
            for lang, found in spoken.items():
                yield pa.RecordBatch.from_pydict({"hash": find_words("\n".join(found).encode("utf-8"), lang).hashes.view(np.int64)})

    return words.select("lang", "phrase").mapInArrow(hashed, "hash long")


def _mined(texts: DataFrame, sizes: range, support: int, frequent: np.ndarray) -> DataFrame:
    """Hashes of the phrases that one of the shards holds often enough.

    With S shards, a phrase that occurs fewer than (support - 1) // S + 1 times in each has less than the support in all.
    Phrases with a rare word cannot be frequent and are left out.
    """
    local = (support - 1) // SHARDS + 1

    def mine(batches):
        shard = TaskContext.get().partitionId() % SHARDS
        gathered, size = [], 0

        def summed():
            hashes, f = np.unique(np.concatenate(gathered), return_counts=True)
            # the shard takes the lowest bits of the hash, which the filter does not read
            keys = hashes - hashes % np.uint64(SHARDS) + np.uint64(shard)
            return pa.RecordBatch.from_pydict({"hash": keys.view(np.int64), "f": f.astype(np.int32)})

        for _, words in _stretches(batches):
            often = in_filter(frequent, words.hashes)
            for n in sizes:
                first, hashes = words.phrases(n)
                kept = np.logical_and.reduce([often[first + k] for k in range(n)])
                gathered.append(hashes[kept])
                size += int(kept.sum())
            if size > GATHERED:
                yield summed()
                gathered, size = [], 0
        if size:
            yield summed()

    # dealt out first: within a task few phrases repeat, so summing them there as well would only cost memory
    return (texts.mapInArrow(mine, "hash long, f int").repartition("hash").groupBy("hash").agg(F.sum("f").alias("f"))
            .filter(F.col("f") >= local).select("hash"))


def _cut_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds l, r and score of the lowest-scoring cut of each phrase into two parts.

    Counts are multiplied as decimals of 38 digits, so scores are exact.
    """
    longest = phrases.agg(F.max("words")).first()[0] or 2
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))
    found = phrases.withColumn("w", F.split("phrase", " "))
    best = None
    for k in range(1, longest):
        left, right = F.array_join(F.slice("w", 1, k), " "), F.array_join(F.slice("w", k + 1, longest), " ")
        cut = (found.filter(F.col("words") > k).select("lang", "phrase", "words", "a", left.alias("left"), right.alias("right"))
               .join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
               .join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
               .withColumn("num", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("den", l * r)
               .select("lang", "phrase", "words", "a", F.struct(F.expr("num div den").alias("score"), F.lit(k).alias("k"), "l", "r").alias("cut")))
        best = cut if best is None else best.unionByName(cut)
    return best.groupBy("lang", "phrase", "words", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _parts_of(phrases: DataFrame) -> Column:
    """All shorter runs of at least two words of a phrase."""
    return F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(w, i, n), ' '))))")


def mine_phrases(documents: DataFrame, support: int = 10, longest: int = 3, share: int = 50) -> DataFrame:
    """(lang, phrase, words, a, l, r, n, score): the phrases of 2 to ``longest`` words said at least ``support`` times.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language, and
    ``score`` is a million times a * a / (l * r). A phrase is left out if a longer one around it has at least ``share``
    percent of its count. Null texts are empty, null languages count as ``und``, and copies of a text count each time;
    an empty table gives no phrases.
    """
    texts = _texts(documents)
    words = saved(_counted(texts, range(1, 2)), "words")
    frequent = words.filter(F.col("f") >= support)
    sizes = range(2, longest + 1)
    candidates = bit_filter(_mined(texts, sizes, support, bit_filter(_word_hashes(frequent))))
    phrases = saved(_counted(texts, sizes, candidates).filter(F.col("f") >= support), "phrases")
    scored = _cut_scores(phrases.withColumnRenamed("f", "a"), frequent.unionByName(phrases))
    inner = phrases.filter("words > 2").withColumn("w", F.split("phrase", " "))
    around = (inner.select("lang", F.explode(F.array_distinct(_parts_of(inner))).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (scored.join(around, ["lang", "phrase"], "left")
            .filter(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a")))
            .join(F.broadcast(totals), "lang")
            .select("lang", "phrase", "words", "a", "l", "r", "n", "score"))


def top_phrases(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The best-scoring phrases of each language, ranked."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (mine_phrases(read_table(spark, data_dir, "documents")).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
