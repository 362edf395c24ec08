"""Find training documents that hold benchmark passages, by spaced-seed hashing.

A seed is a fixed mask over consecutive words: the words at its marked positions are hashed, the
others ignored, so a replaced word breaks only the seeds that mark it. Documents and benchmark items
are joined on their seeds' hashes, and around every hit the aligned words are compared: a document is
contaminated if 13 consecutive words (the whole item, if shorter) agree in at least 80% of places.
The masks hit every such stretch, wherever its replaced words stand; shorter items have masks of their own.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from credere.llm.common import bit_filter, in_filter, text_key
from credere.llm.words import gapped_hashes, word_hashes
from credere.sources import read_table

MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 3, 4, 5))
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))  # for items of 5 to 12 words
STRETCH = 13
AGREE = 0.8
AROUND = STRETCH - 1  # words on either side of a seed that a stretch through it can reach
WIDTH = 2 * AROUND + 6


def seeds(text: str | None, masks: tuple[tuple[int, ...], ...] = MASKS, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """(hash, words around it) of the text's seeds, and its number of words; ``keep`` is a bit filter of hashes."""
    words = word_hashes(text)
    padded = np.zeros(len(words) + WIDTH + AROUND, np.uint32)
    padded[AROUND:AROUND + len(words)] = (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    hashes, places = [], []
    for mask in masks:
        h = gapped_hashes(words, mask)
        at = np.arange(len(h)) if keep is None else np.flatnonzero(in_filter(keep, h))
        hashes.append(h[at])
        places.append(at)
    at = np.concatenate(places)
    return np.concatenate(hashes).view(np.int64), padded[at[:, None] + np.arange(WIDTH)], len(words)


def seed_table(texts: DataFrame, masks: tuple[tuple[int, ...], ...] = MASKS, keep: np.ndarray | None = None) -> DataFrame:
    """(id, text) -> (seed, around, words, id): one row per seed occurrence."""
    shared = texts.sparkSession.sparkContext.broadcast(keep)
    id_type = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                found = [seeds(body, masks, shared.value) for body in part["text"]]
                count = [len(h) for h, _, _ in found]
                owner = np.repeat(np.arange(len(part)), count)
                yield pd.DataFrame({
                    "seed": np.concatenate([h for h, _, _ in found]),
                    "around": [row.tobytes() for _, around, _ in found for row in around],
                    "words": np.repeat([n for _, _, n in found], count),
                }).join(part[["id"]].iloc[owner].reset_index(drop=True))

    return texts.select("id", "text").mapInPandas(cut, f"seed long, around binary, words long, id {id_type}")


@F.pandas_udf(IntegerType())
def agreement(around: pd.Series, reference: pd.Series, words: pd.Series) -> pd.Series:
    """Percent of agreeing words in the best stretch through the seed."""
    if not len(around):
        return pd.Series([], dtype="int32")
    a = np.frombuffer(b"".join(around), np.uint32).reshape(-1, WIDTH)
    b = np.frombuffer(b"".join(reference), np.uint32).reshape(-1, WIDTH)
    sums = np.cumsum(np.pad((a == b) & (b != 0), ((0, 0), (1, 0))), axis=1)
    width = np.minimum(STRETCH, words.to_numpy())
    best = np.zeros(len(a), np.int64)
    for w in np.unique(width):
        rows = width == w
        best[rows] = (sums[rows, w:] - sums[rows, :-w]).max(1) * 100 // w
    return pd.Series(best.astype(np.int32))


def contaminated_texts(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(id, item_id, agreement): the distinct texts, by ``text_key``, that hold a passage of an item.

    Null and empty texts, and texts and items of fewer than five words, match nothing. Items that agree
    around a seed are compared once, and all of them are named.
    """
    items = benchmark.select(F.col("item_id").alias("id"), "text").filter("text is not null")
    short = seed_table(items, SHORT_MASKS).filter(F.col("words").between(5, STRETCH - 1))
    masks = MASKS if short.isEmpty() else MASKS + SHORT_MASKS
    passage = F.md5(F.concat("around", F.concat_ws(":", "seed", "words").cast("binary"))).alias("passage")
    places = seed_table(items).filter("words >= 5").unionByName(short).select("*", passage)
    reference = places.groupBy("passage").agg(F.first("seed").alias("seed"), F.first("around").alias("reference"), F.first("words").alias("item_words"))
    texts = documents.select(text_key().alias("id"), "text").filter("text is not null")
    hits = seed_table(texts, masks, bit_filter(reference, "seed")).join(reference, "seed")
    found = (hits.select("id", "passage", agreement("around", "reference", "item_words").alias("agreement"))
             .filter(F.col("agreement") >= int(100 * AGREE)).groupBy("id", "passage").agg(F.max("agreement").alias("agreement")))
    named = places.select("passage", F.col("id").alias("item_id")).distinct()
    return found.join(named, "passage").groupBy("id", "item_id").agg(F.max("agreement").alias("agreement"))


def find_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items: one row per document and item."""
    documents = read_table(spark, data_dir, "documents")
    found = contaminated_texts(documents, read_table(spark, data_dir, "benchmark"))
    return documents.select("doc_id", text_key().alias("id")).join(found, "id").drop("id")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, columns unchanged."""
    found = contaminated_texts(documents, benchmark).select(F.col("id").alias("_contaminated_text")).distinct()
    return documents.join(found, text_key() == F.col("_contaminated_text"), "left_anti")
