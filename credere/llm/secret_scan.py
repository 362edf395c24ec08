"""Secret scan: known credential forms plus high-entropy strings.

Assignments to secret-like names, cloud access ids and long hexadecimal strings are found by form.
Random-looking strings of no known form are found by entropy: over every candidate string a window
slides character by character, keeping counts and their entropy up to date, once for each class of
characters, and windows at or above the class's limit are marked. An allow-list drops marked strings
that only look random (UUIDs, dates, dotted names, alphabets).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log2
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.sources import read_table

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind string, start int, end int>>"


@dataclass(frozen=True)
class CharacterClass:
    """Strings over one alphabet: the window's length and the entropy, in bits, that marks it."""

    form: re.Pattern
    window: int
    limit: float


CLASSES = (
    CharacterClass(re.compile(r"[0-9a-fA-F]{20,}"), 20, 3.0),
    CharacterClass(re.compile(r"[A-Za-z0-9]{20,}"), 20, 3.7),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 4.0),
)

ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    re.compile(r"[0-9/_=+-]+"),  # dates, counters and rules
    re.compile(r"[A-Za-z/_=+-]+"),  # words, paths and names without a digit
    re.compile(r"(?i)(?=.*0123456789)[0-9a-z+/_=-]+"),  # alphabets written out
    re.compile(r"(?:[A-Za-z]+[0-9]{0,4}[/_=-])+[A-Za-z]*[0-9]{0,4}"),  # paths and names with short numbers
)


def entropy_spans(candidate: str, window: int, limit: float) -> list[tuple[int, int]]:
    """Merged stretches of ``candidate`` covered by windows whose entropy reaches ``limit``.

    H = log2(n) - sum(c * log2(c)) / n, so a step changes only the terms of the character that
    enters and of the one that leaves.
    """
    term = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts: Counter[str] = Counter()
    total, found = 0.0, []
    for i, new in enumerate(candidate):
        if i >= window:
            c = counts[candidate[i - window]]
            total += term[c - 1] - term[c]
            counts[candidate[i - window]] = c - 1
        c = counts[new]
        total += term[c + 1] - term[c]
        counts[new] = c + 1
        if i >= window - 1 and log2(window) - total / window >= limit - 1e-9:
            start = i - window + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of the whole text as (kind, start, end) in characters, ordered by start, then kind.

    High-entropy strings that a known form covers already are not repeated.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in found)
    extra: set[tuple[int, int]] = set()
    for m in CANDIDATE.finditer(text):
        candidate = m.group()
        if candidate.isalpha() or any(a.fullmatch(candidate) for a in ALLOWED):
            continue
        for c in CLASSES:
            for run in c.form.finditer(candidate):
                if run.group().isalpha() or run.group().isdigit():
                    continue
                at = m.start() + run.start()
                extra.update((at + s, at + e) for s, e in entropy_spans(run.group(), c.window, c.limit))
    last = -1
    for start, end in sorted(extra, key=lambda s: (s[0], -s[1])):
        if end > last and not any(s < end and start < e for s, e in known):
            found.append(("entropy", start, end))
            last = end
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: str = "text") -> Column:
    """Column expression: the secrets of every whole text as an array of kind, start and end (exclusive)."""

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for bodies in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(body)] for body in bodies],
                            dtype="object")

    return scan(F.col(text))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secrets().alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
