"""Helpers shared by the corpus operators: bounded samples, held-out rows, saved intermediates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.session import checkpoint_root, scratch_path


def id_remainder(key: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; null for a null id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def bounded_sample(rows: DataFrame, key: str, max_rows: int, total: int, seed: str) -> DataFrame:
    """About ``max_rows`` of ``total`` rows (all, if fewer), picked by a hash of the key.

    The pick is a filter, so it needs no shuffle, and reruns pick the same rows.
    """
    if total <= max_rows:
        return rows
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000))
    return rows.filter(bucket < int(1_000_000 * max_rows / total))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor repeats only its own reads.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table that an iteration keeps replacing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a checkpointed table for broadcast if it has at most ``max_rows`` rows; beyond that a shuffle joins it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def text_key(text: str = "text") -> Column:
    """A 128-bit digest that stands for a whole text: equal texts share it. Null counts as empty."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


FILTER_BITS = 26


def bit_filter(hashes: DataFrame, column: str = "hash") -> np.ndarray:
    """Which of 2**26 ranges of 64-bit hashes occur: 8 MB to broadcast, put together in 16 parts outside the driver.

    It lets tasks leave out most rows that a later join would drop; the join still decides.
    """
    part = 1 << (FILTER_BITS - 10)  # 64-bit numbers

    def packed(rows: pa.Table) -> pa.Table:
        bits, at = np.zeros(part, "<i8"), rows.column("at").to_numpy()
        bits[at % part] = rows.column("bits").to_numpy()
        return pa.table({"part": pa.array([at[0] // part], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary())})

    place = F.shiftrightunsigned(column, 64 - FILTER_BITS).cast("int").alias("place")
    found = (hashes.select(place).groupBy(F.expr("place div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits"))
             .groupBy(F.expr(f"at div {part}")).applyInArrow(packed, "part long, bits binary").collect())
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in found:
        bits[row.part * part * 8:(row.part + 1) * part * 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash lies in a marked range."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
