"""Near-duplicate documents by improved consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its five-word shingles. Consistent weighted samples of two sets are
equal with a probability that is exactly their weighted Jaccard similarity, so texts that agree in all
samples of a band become candidates, and their true similarity decides. Equal texts count as one.

A bucket may hold a large part of the corpus, so its members are compared with one of them, not with
each other. Buckets whose members then still fall into several classes are split by longer bands, in
which hardly any but true near-duplicates meet, and what meets there is compared in full.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.common import saved, text_key
from credere.llm.components import connected_components
from credere.llm.words import gapped_hashes, mixed, word_hashes
from credere.sources import read_table

WORDS = 5
BANDS = (10, 3)  # bands, and samples in each: two texts of similarity 0.8 meet with 99.9%
FINE_BANDS = (40, 10)  # 99% at 0.8, but 2% at 0.5
COUNTER_BITS = 18
CHUNK = 1024

_rng = np.random.default_rng(11)
_FACTORS = (_rng.integers(1, 1 << 62, FINE_BANDS[0] * FINE_BANDS[1], np.uint64) << np.uint64(1)) | np.uint64(1)
_GAMMA = np.sort(_rng.gamma(2.0, 1.0, (1 << 16) * 16)).reshape(-1, 16).mean(1).astype(np.float32)  # quantiles
_LOG_GAMMA = np.log(_GAMMA)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of the whole text and their counts; a text under five words is one shingle."""
    words = word_hashes(text)
    return np.unique(gapped_hashes(words, tuple(range(min(WORDS, max(len(words), 1))))), return_counts=True)


def counter(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_idf(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash counter, over all texts.

    Each task counts its own documents; the 2**18 counters are then added in two levels. A counter
    also gathers other rare shingles, in proportion to the corpus, so weights behave alike at any size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(1 << COUNTER_BITS, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for body in batch["text"]:
                total += np.bincount(counter(shingles(body)[0]), minlength=len(total)) if body else 0
        if rows:
            yield pd.DataFrame({"chunk": np.arange(len(total) // CHUNK), "part": np.random.default_rng(int(total.sum())).integers(0, 64),
                                "counts": [c.tobytes() for c in total.reshape(-1, CHUNK)]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in part["counts"])
        return pd.DataFrame({"chunk": part["chunk"].iloc[:1], "counts": [total.tobytes()]})

    counts = texts.select("text").mapInPandas(count, "chunk long, part int, counts binary")
    chunks = (counts.groupBy("chunk", "part").applyInPandas(add, "chunk long, counts binary")
              .groupBy("chunk").applyInPandas(add, "chunk long, counts binary").collect())
    total = np.zeros((1 << COUNTER_BITS) // CHUNK * CHUNK).reshape(-1, CHUNK)
    for r in chunks:
        total[r["chunk"]] = np.frombuffer(r["counts"], np.int64)
    return np.log1p(max(texts.count(), 1) / np.maximum(total.ravel(), 1)).astype(np.float32)


def weighted_shingles(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = shingles(text)
    return found, (1 + np.log(counts)).astype(np.float32) * idf[counter(found)]


def band_hashes(text: str | None, idf: np.ndarray, bands: tuple[int, int] = BANDS) -> list[int] | None:
    """One hash per band of consistent weighted samples; None for a text without words.

    For a shingle of weight w, with r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1) fixed by its hash, the
    level is t = floor(ln w / r + b), and the sample is the (shingle, t) with the least ln c - r (t - b + 1).
    """
    found, weights = weighted_shingles(text, idf)
    if not len(found):
        return None
    k = np.arange(bands[0] * bands[1])
    best = np.full(len(k), np.inf, np.float32)
    sample = np.zeros(len(k), np.uint64)
    for start in range(0, len(found), 1024):
        piece, log_w = found[start:start + 1024], np.log(weights[start:start + 1024])
        x = piece[None, :] * _FACTORS[:len(k), None]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        low = x.view(np.uint16).reshape(*x.shape, 4)
        r, log_c = _GAMMA[low[..., 3]], _LOG_GAMMA[low[..., 2]]
        b = low[..., 1].astype(np.float32) / np.float32(65536)
        t = np.floor(log_w / r + b)
        a = log_c - r * (t - b + 1)
        at = a.argmin(1)
        better = a[k, at] < best
        best[better] = a[k, at][better]
        chosen = mixed(piece[at] + t[k, at].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        sample[better] = chosen[better]
    h = np.arange(bands[0], dtype=np.uint64)
    for row in sample.reshape(bands).T:
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + row)
    return h.view(np.int64).tolist()


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger; ``a`` and ``b`` are sorted by shingle."""
    total = float(a[1].sum() + b[1].sum())
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    return shared / (total - shared) if total > shared else 0.0


def similarities(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """(a, b) -> (a, b, similarity), reading both texts by their ids."""
    shared = pairs.sparkSession.sparkContext.broadcast(idf)

    @F.pandas_udf("double")
    def similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        weigh = lru_cache(64)(lambda body: weighted_shingles(body, shared.value))
        for left, right in batches:
            yield pd.Series([weighted_jaccard(weighted_shingles(x, shared.value), weigh(y)) for x, y in zip(left, right)],
                            dtype="float64")

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", similarity("left", "right").alias("similarity")))


def duplicate_texts(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """(id, component): for every distinct text, by ``text_key``, with near-duplicates, the class it belongs to."""
    spark = documents.sparkSession
    texts = documents.select("text").filter("text is not null")
    idf = shingle_idf(texts)
    shared = spark.sparkContext.broadcast(idf)

    def bands(size: tuple[int, int]) -> Column:
        @F.pandas_udf("array<long>")
        def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for bodies in batches:
                yield pd.Series([band_hashes(body, shared.value, size) for body in bodies], dtype="object")

        return hashes("text")

    signed = saved(texts.select(text_key().alias("id"), bands(BANDS).alias("bands")).filter("bands is not null")
                   .groupBy("id").agg(F.first("bands").alias("bands")), "shingle-samples")
    members = signed.select("id", F.explode("bands").alias("bucket"))
    shared_buckets = (members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last"), F.count("*").alias("size"))
                      .filter("pivot <> last").drop("last"))
    grouped = saved(members.join(shared_buckets, "bucket"), "shingle-buckets")
    unique = texts.select(text_key().alias("id"), "text").join(
        grouped.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.first("text").alias("text"))
    unique = saved(unique, "candidate-texts")
    pairs = grouped.filter("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    scored = saved(similarities(pairs, unique, idf), "pivot-similarities")
    links = scored.filter(F.col("similarity") >= least).select("a", "b")
    classes = saved(connected_components(links), "classes")

    placed = (grouped.filter("size > 2 and id <> pivot").join(classes, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    several = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    placed = placed.join(several, "bucket").select("id", "component").distinct()
    fine = saved(placed.join(unique, "id").select("id", "component", F.explode(bands(FINE_BANDS)).alias("bucket")), "fine-buckets")
    several = fine.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y").select("bucket")
    fine = fine.join(several, "bucket")
    rest = fine.alias("l").join(fine.alias("r"), (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.component") < F.col("r.component")))
    rest = saved(rest.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct(), "left-over-pairs")
    if rest.isEmpty():
        return classes
    more = similarities(rest, unique, idf).filter(F.col("similarity") >= least).select("a", "b")
    return connected_components(links.unionByName(more))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document: documents of one class are linked by near-duplicates.

    ``class_id`` is the smallest doc_id of the class. Texts without words are in classes of their own.
    """
    documents = read_table(spark, data_dir, "documents")
    return classify(documents, "doc_id").select("doc_id", "class_id", "class_size")


def classify(documents: DataFrame, key: str) -> DataFrame:
    """(key, class, class_id, class_size) of every row of ``documents``."""
    classes = duplicate_texts(documents)
    worded = F.coalesce(F.col("text"), F.lit("")).rlike(r"[\p{Alnum}_[^\x00-\x7F]]")
    rows = documents.select(F.col(key), F.when(worded, text_key()).alias("id"))
    rows = rows.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
    sizes = rows.filter("class is not null").groupBy("class").agg(F.min(key).alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(sizes, "class", "left").select(
        key, "class", F.coalesce("class_id", key).alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of every class, columns unchanged: the one with the smallest doc_id.

    ``documents`` must be a table read from files, whose rows keep their order when read again.
    """
    number = "_row_number"
    numbered = documents.withColumn(number, F.monotonically_increasing_id())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    named = numbered.select(order.alias("place"), "text")
    losers = classify(named, "place").filter("class is not null and place <> class_id").select(F.col(f"place.{number}").alias(number))
    return numbered.join(losers, number, "left_anti").drop(number)
