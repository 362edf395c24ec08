"""Remove lines that repeat, exactly or within a few edits, across a corpus.

Segment-partition edit join: a line cut into ``EDITS`` + 1 segments keeps at least one of them under
``EDITS`` edits. So every line is listed under its segments, and looked up by those of its substrings
that could be a segment of an equally long or shorter line; length and place narrow them down to a few.
Lines that meet are compared by a banded bit-parallel edit distance.

A segment may be shared by very many lines, so those are compared with one of them first, and
afterwards only members of different classes whose letter pairs allow so few edits.

In a short line a few edits make another line, so short lines repeat only exactly. Blank lines separate
paragraphs and stay.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.common import bit_filter, in_filter, saved
from credere.llm.components import connected_components
from credere.llm.words import mixed
from credere.sources import read_table

EDITS = 2
LEAST_LENGTH = 24  # shorter lines repeat only exactly

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def segment_bounds(length: np.ndarray, segment: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the segment in a line of ``length``: the later ones take the remainder."""
    short, longer = length // (EDITS + 1), length % (EDITS + 1)
    first_long = EDITS + 1 - longer
    return segment * short + np.maximum(0, segment - first_long), short + (segment >= first_long)


def segment_keys(starts: np.ndarray, ends: np.ndarray, sums: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line number, key) under which each line is listed or looked up.

    ``sums`` holds running sums of code point * base**place, from which any substring's hash follows.
    A line of length n looks for segments of lines of length n - d, d up to ``EDITS``. A segment moves
    by at most its number of edits before it, and by d less those after it, which bounds its places.
    """
    length, lines, keys = ends - starts, [], []
    for d in range(EDITS + 1):
        other = length - d
        for segment in range(EDITS + 1):
            at, size = segment_bounds(other, segment)
            low, high = max(-segment, d - (EDITS - segment)), min(segment, d + (EDITS - segment))
            for shift in range(low, high + 1):
                a = starts + at + shift
                fits = np.flatnonzero((at + shift >= 0) & (at + shift + size <= length))
                a, b = a[fits], (a + size)[fits]
                h = (sums[b] - sums[a]) * inverse[a]
                keys.append(mixed(h ^ mixed((other[fits] * (EDITS + 1) + segment).astype(np.uint64))))
                lines.append(fits)
    return np.concatenate(lines), np.concatenate(keys)


def edits_within(a: str, b: str, most: int) -> int:
    """Edit distance of ``a`` and ``b``, or ``most`` + 1 if it is larger.

    Bit k of the vectors stands for the cell k - ``most`` places below the diagonal, so one column of
    the band is worked out by a few operations on small numbers.
    """
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    n = 0
    while n < len(a) and a[n] == b[n]:
        n += 1
    a, b = a[n:], b[n:]
    n = 0
    while n < len(a) and a[-1 - n] == b[-1 - n]:
        n += 1
    a, b = a[:len(a) - n], b[:len(b) - n]
    if len(b) - len(a) > most:
        return most + 1
    if not a:
        return len(b)
    width = 2 * most + 1
    every, bottom = (1 << width) - 1, 1 << (width - 1)
    up, down, distance = every & ~((1 << most) - 1), 0, min(most, len(a))
    for j, letter in enumerate(b):
        same = 0
        for k in range(max(0, most - j), min(width, len(a) - j + most)):
            if a[j - most + k] == letter:
                same |= 1 << k
        diagonal = ((((same & up) + up) ^ up) | same | down) & every
        right, left = down | (every & ~(diagonal | up)), diagonal & up
        if j + most < len(a):
            distance += not diagonal & bottom
        else:  # the last row is inside the band and moves up in it
            edge = 1 << (len(a) - 1 - j + most)
            distance += bool(right & edge) - bool(left & edge)
        if distance > 2 * most + 1:
            return most + 1
        up, down = left | (every & ~((diagonal >> 1) | right)), (diagonal >> 1) & right
    return min(distance, most + 1)


def parities(line: str) -> tuple[int, int]:
    """64 parities each of the line's letters and letter pairs; one edit changes at most two and four of them."""
    codes = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)

    def odd(values: np.ndarray) -> int:
        counts = np.bincount((mixed(values) >> np.uint64(58)).astype(np.int64), minlength=64)
        return int(np.packbits((counts & 1).astype(np.uint8)).view(np.int64)[0])

    return odd(codes), odd(codes[:-1] * np.uint64(0x1000003) + codes[1:])


class Lines:
    """Every line of some texts that is not blank, with running sums from which any substring's hash follows."""

    def __init__(self, texts: list[str], powers: np.ndarray, inverses: np.ndarray):
        self.text = "\n".join(texts)
        codes = np.frombuffer(self.text.encode("utf-32-le", "replace"), np.uint32)
        self.inverses = inverses
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(codes.astype(np.uint64) * powers[:len(codes)])])
        breaks = np.flatnonzero(codes == 10)
        starts, ends = np.append(0, breaks + 1), np.append(breaks, len(codes))
        owner = np.repeat(np.arange(len(texts)), [t.count("\n") + 1 for t in texts])
        number = np.arange(len(starts)) - np.searchsorted(owner, owner)
        letters = np.concatenate([[0], np.cumsum(codes > 32)])
        filled = letters[ends] > letters[starts]
        self.starts, self.ends, self.owner, self.number = starts[filled], ends[filled], owner[filled], number[filled]
        content = (self.sums[self.ends] - self.sums[self.starts]) * inverses[self.starts]
        self.hashes = mixed(mixed(content) + (self.ends - self.starts).astype(np.uint64))

    def distinct_long(self) -> np.ndarray:
        """Places of the distinct lines that are long enough to be compared by edits."""
        _, first = np.unique(self.hashes, return_index=True)
        return first[(self.ends - self.starts)[first] >= LEAST_LENGTH]


def each_lines(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Lines]]:
    """The batches in pieces of at most 100 texts, with their lines."""
    powers = inverses = np.ones(1, np.uint64)
    for batch in batches:
        for start in range(0, len(batch), 100):
            part = batch.iloc[start:start + 100]
            size = sum(map(len, part["text"])) + len(part)
            if size >= len(powers):
                powers, inverses = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size + 1, x)])) for x in (_BASE, _INVERSE))
            yield part, Lines(part["text"].tolist(), powers, inverses)


def line_keys(texts: DataFrame) -> DataFrame:
    """(text) -> (key, line): every long line's keys; ``line`` is the hash of the line."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, found in each_lines(batches):
            first = found.distinct_long()
            owner, keys = segment_keys(found.starts[first], found.ends[first], found.sums, found.inverses)
            yield pd.DataFrame({"key": keys.view(np.int64), "line": found.hashes[first][owner].view(np.int64)})

    return texts.select("text").mapInPandas(cut, "key long, line long")


def line_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, content, letters, pairs) of the distinct lines in ``wanted``."""
    shared = texts.sparkSession.sparkContext.broadcast(bit_filter(wanted, "line"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, found in each_lines(batches):
            first = found.distinct_long()
            first = first[in_filter(shared.value, found.hashes[first])]
            content = [found.text[s:e] for s, e in zip(found.starts[first], found.ends[first])]
            odd = np.array([parities(c) for c in content], np.int64).reshape(-1, 2)
            yield pd.DataFrame({"line": found.hashes[first].view(np.int64), "content": pd.Series(content, dtype="object"),
                                "letters": odd[:, 0], "pairs": odd[:, 1]})

    found = texts.select("text").mapInPandas(cut, "line long, content string, letters long, pairs long")
    return found.join(wanted, "line", "left_semi").groupBy("line").agg(
        *[F.first(c).alias(c) for c in ("content", "letters", "pairs")])


def close_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) whose lines are within ``EDITS`` edits."""

    @F.pandas_udf("boolean")
    def close(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([edits_within(a, b, EDITS) <= EDITS for a, b in zip(left, right)], dtype="bool")

    return (pairs.join(texts.select(F.col("line").alias("a"), F.col("content").alias("left")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("content").alias("right")), "b")
            .filter(close("left", "right")).select("a", "b"))


def line_classes(texts: DataFrame) -> DataFrame:
    """(id, component): for every line that has others within ``EDITS`` edits, the class it belongs to."""
    keys = line_keys(texts)
    shared = keys.groupBy("key").agg(F.min("line").alias("pivot"), F.max("line").alias("last")).filter("pivot <> last").drop("last")
    grouped = saved(keys.join(shared, "key").distinct(), "line-keys")
    contents = saved(line_texts(texts, grouped.select("line").distinct()), "line-texts")
    pairs = grouped.filter("line <> pivot").select(F.col("line").alias("a"), F.col("pivot").alias("b")).distinct()
    links = saved(close_lines(pairs, contents), "line-links")
    classes = saved(connected_components(links), "line-classes")

    placed = (grouped.filter("line <> pivot").join(classes.withColumnRenamed("id", "line"), "line", "left")
              .withColumn("component", F.coalesce("component", "line")))
    several = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y").select("key")
    placed = placed.join(several, "key").join(contents.drop("content"), "line").select("key", "line", "component", "letters", "pairs")
    rest = placed.alias("l").join(placed.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.component") < F.col("r.component"))
                                  & (F.bit_count(F.col("l.letters").bitwiseXOR(F.col("r.letters"))) <= 2 * EDITS)
                                  & (F.bit_count(F.col("l.pairs").bitwiseXOR(F.col("r.pairs"))) <= 4 * EDITS))
    rest = saved(rest.select(F.col("l.line").alias("a"), F.col("r.line").alias("b")).distinct(), "left-over-lines")
    if rest.isEmpty():
        return classes
    return connected_components(links.unionByName(close_lines(rest, contents)))


def repeated_lines(documents: DataFrame, row: str) -> DataFrame:
    """(row, repeated): the numbers, from 0, of each row's lines that repeat an earlier one.

    Of each class of lines the first stays: that of the smallest doc_id (null last), row and number.
    """
    texts = documents.filter("text is not null")
    classes = line_classes(texts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, found in each_lines(batches):
            yield pd.DataFrame({"row": part["row"].to_numpy()[found.owner], "number": found.number.astype(np.int32),
                                "line": found.hashes.view(np.int64)}).join(
                part[["doc_id"]].astype(object).iloc[found.owner].reset_index(drop=True))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    places = (texts.select(F.col(row).alias("row"), "doc_id", "text").mapInPandas(cut, f"row long, number int, line long, doc_id {id_type}")
              .join(classes.withColumnRenamed("id", "line"), "line", "left")
              .select(F.coalesce("component", "line").alias("class"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "number").alias("place")))
    first = places.groupBy("class").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return (places.join(first, "class").filter("place <> first").groupBy(F.col("place.row").alias(row))
            .agg(F.sort_array(F.collect_list("place.number")).alias("repeated")))


def without_repeats(documents: DataFrame, into: str = "lines") -> DataFrame:
    """``documents`` with a struct ``into``: number of lines, numbers of those that repeat, and the remaining text.

    ``documents`` must be a table read from files, whose rows keep their order when read again.
    """
    row = "_row_number"
    numbered = documents.withColumn(row, F.monotonically_increasing_id())
    found = repeated_lines(numbered.select(row, "doc_id", "text"), row).withColumnRenamed("repeated", "_repeated")
    repeated = F.coalesce("_repeated", F.array().cast("array<int>"))
    lines = F.split("text", "\n", -1)
    kept = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(repeated, i)), "\n"))
    return numbered.join(found, row, "left").withColumn(
        into, F.struct(F.coalesce(F.size(lines), F.lit(0)).alias("n"), repeated.alias("repeated"), kept.alias("text"))).drop(row, "_repeated")


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, and which of them repeat a line of the corpus exactly or within a few edits."""
    found = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("lines.n").alias("n_lines"), F.size("lines.repeated").alias("n_repeated"),
                        F.col("lines.repeated").alias("repeated"), F.length("lines.text").alias("n_chars_left"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines, columns unchanged; a document that had no other lines goes."""
    left = "_lines_left"
    found = without_repeats(documents, left).filter((F.size(f"{left}.repeated") == 0) | F.col(f"{left}.text").rlike(r"[^\x00-\x20]"))
    return found.withColumn("text", F.col(f"{left}.text")).drop(left)
