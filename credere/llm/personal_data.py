"""Personal data: checked forms, extended by a skip-chain conditional random field.

E-mail and network addresses, card and phone numbers are found by form and check digits. The same
number or address often recurs in a document in a shape that no form accepts (a phone number without
its plus sign, say). A conditional random field therefore labels every number-like or address-like
mention of a document. Neighbouring mentions share potentials, and so do distant mentions with the
same digits or the same name; loopy message passing carries labels along both kinds of link, so one
certain mention settles its repetitions. Numbers that stand side by side are mentions of their own there,
though the forms take them for one long number.

The field learns from the corpus itself: mentions of a certain form carry that form's label, the
others none. For half of them the evidence of the form is hidden while learning, so that context and
links get weights of their own.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.common import bounded_sample, saved
from credere.llm.secret_scan import SPANS, count_kind, joined
from credere.sources import read_table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # label of a mention that is no personal data
LABELS = NONE + 1

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9])++")
DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[0-9]++")
LONGEST_PHONE = 15

CONTEXT_BUCKETS = 64
LINK_PRIOR = 4.0  # log-odds of equal labels on linked mentions, before any are seen
SHAPES = 16
WIDTH = len(KINDS) + 1 + SHAPES + CONTEXT_BUCKETS


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def email_spans(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long words cost no retries."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append((start, m.end()))
            done = m.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)
    return found


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data of a checked form as (kind, start, end), ordered by kind, then start."""
    found = [("email", s, e) for s, e in email_spans(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if is_card(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 8 <= len(DIGIT.findall(m.group())) <= 15:
                    found.append(("phone", *m.span()))
    return found


def is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def cut_run(groups: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Numbers of seven digits or more in neighbouring groups of digits that hold no card.

    They are one number if a phone could be so long; otherwise a new one starts where the sizes of the groups
    start again, or else as soon as there are seven digits.
    """
    sizes = [e - s for s, e in groups]
    found, first, digits = [], 0, 0
    each = len(sizes) if sum(sizes) <= LONGEST_PHONE else next(
        (n for n in range(1, min(len(sizes), LONGEST_PHONE + 1)) if len(sizes) % n == 0
         and 7 <= sum(sizes[:n]) <= LONGEST_PHONE and sizes[n:] == sizes[:-n]), None)
    for n, size in enumerate(sizes):
        digits += size
        if digits >= 7 and each in (None, n + 1 - first):
            found.append((groups[first][0], groups[n][1]))
            first, digits = n + 1, 0
    return found


def side_by_side(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The numbers in a run of digits and separators that is too long for a phone.

    The run may be a card as a whole. Else cards in it, written in one piece or in groups of four, are found
    by their check digit; any grouping would make too many chance hits.
    """
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    numbers = [text[s:e] for s, e in groups]
    if is_card("".join(numbers)):
        return [(start, end)]
    found, rest, n = [], 0, 0
    while n < len(groups):
        last = n + 1
        while last < len(groups) and last < n + 5 and len(numbers[last - 1]) == 4 >= len(numbers[last]) and not is_card("".join(numbers[n:last])):
            last += 1
        if is_card("".join(numbers[n:last])):
            found += [*cut_run(groups[rest:n]), (groups[n][0], groups[last - 1][1])]
            rest = n = last
        else:
            n += 1
    return found + cut_run(groups[rest:])


@dataclass
class Mentions:
    """One document's mentions in order: places, certain labels (NONE: no form fits), features, links.

    The first features tell the form that fits; a card beside other numbers has its form there, but no certain label.
    """

    spans: list[tuple[int, int]]
    labels: np.ndarray
    features: np.ndarray
    links: np.ndarray  # pairs of repeated or similar mentions


def find_mentions(text: str, certain: list[tuple[str, int, int]]) -> Mentions | None:
    """Certain spans and every other run of seven or more digits; None if the text has neither."""
    spans, last = {}, []
    for kind, s, e in certain:
        spans.setdefault((s, e), KINDS.index(kind))
    taken = sorted(spans)
    i = 0
    if DIGIT.search(text):
        for m in NUMBER.finditer(text):
            while i < len(taken) and taken[i][1] <= m.start():
                i += 1
            overlaps = i < len(taken) and taken[i][0] < m.end()
            digits = 0 if overlaps else len(DIGIT.findall(m.group()))
            if digits > LONGEST_PHONE:
                last += side_by_side(text, *m.span())
            elif digits >= 7:
                last.append(m.span())
    spans.update({s: NONE for s in last})
    if not spans:
        return None
    order = sorted(spans)
    labels = np.array([spans[s] for s in order])
    features = np.zeros((len(order), WIDTH))
    keys: dict[str, int] = {}
    links = []
    for n, (s, e) in enumerate(order):
        mention = text[s:e]
        digits = "".join(DIGIT.findall(mention))
        features[n, KINDS.index("card") if labels[n] == NONE and CARD.fullmatch(mention) and is_card(digits) else labels[n]] = 1.0
        shape = len(KINDS) + 1
        features[n, shape + min(len(digits) // 2, 9)] = 1.0
        features[n, shape + 10 + min(mention.count("."), 3)] = 1.0
        features[n, shape + 14] = "@" in mention
        features[n, shape + 15] = text[max(0, s - 1):s] == "+" or mention[0] == "+"
        before = text[max(0, s - 24):s].lower().split()
        context = zlib.crc32(before[-1].encode("utf-8", "replace")) % CONTEXT_BUCKETS if before else 0
        features[n, shape + SHAPES + context] = 1.0
        key = mention.split("@")[0].lower() if "@" in mention else digits[-7:]
        if key in keys:
            links.append((keys[key], n))
        keys[key] = n
    return Mentions(order, labels, features, np.array(links, np.int64).reshape(-1, 2))


@dataclass
class SkipChainField:
    """Weights of mentions (features x labels), of neighbours (labels x labels) and of links (by label)."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, m: Mentions, rounds: int = 12) -> np.ndarray:
        """Label probabilities of every mention after loopy message passing; certain labels are given."""
        n = len(m.labels)
        node = m.features @ self.unary
        node[m.labels != NONE] = -50.0
        node[np.arange(n)[m.labels != NONE], m.labels[m.labels != NONE]] = 50.0
        a, b = np.arange(n - 1), np.arange(1, n)
        source = np.concatenate([a, b, m.links[:, 0], m.links[:, 1]])
        target = np.concatenate([b, a, m.links[:, 1], m.links[:, 0]])
        k, s = n - 1, len(m.links)
        back = np.concatenate([np.arange(k) + k, np.arange(k), np.arange(s) + 2 * k + s, np.arange(s) + 2 * k])
        skip = np.diag(self.skip)
        pair = np.concatenate([np.repeat(x[None], c, 0) for x, c in
                               ((self.chain, k), (self.chain.T, k), (skip, s), (skip, s))])
        message = np.zeros((len(source), LABELS))
        for _ in range(rounds if len(source) else 0):
            belief = node.copy()
            np.add.at(belief, target, message)
            joint = (belief[source] - message[back])[:, :, None] + pair
            top = joint.max(1, keepdims=True)
            fresh = top[:, 0] + np.log(np.exp(joint - top).sum(1))
            fresh -= fresh.max(1, keepdims=True)
            message = 0.5 * message + 0.5 * fresh
        belief = node
        np.add.at(belief, target, message)
        p = np.exp(belief - belief.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def fit_pseudolikelihood(documents: list[Mentions], steps: int = 300, rate: float = 0.1,
                         ridge: float = 1e-3) -> SkipChainField:
    """Weights that best predict each mention's label from its features and the labels linked to it."""
    sizes = np.array([len(m.labels) for m in documents])
    x = np.concatenate([m.features for m in documents])
    y = x[:, :LABELS].argmax(1)
    n, offsets = len(y), np.cumsum(sizes) - sizes
    hidden = np.random.default_rng(7).random(n) < 0.5
    x[hidden, :LABELS] = 0.0
    first = np.zeros(n, bool)
    first[offsets] = True
    right = np.flatnonzero(~first)
    left = right - 1
    links = np.concatenate([m.links + o for m, o in zip(documents, offsets)])
    agree = np.zeros((n, LABELS))
    np.add.at(agree, (links[:, 0], y[links[:, 1]]), 1.0)
    np.add.at(agree, (links[:, 1], y[links[:, 0]]), 1.0)
    truth = np.eye(LABELS)[y]
    w, chain, skip = np.zeros((WIDTH, LABELS)), np.zeros((LABELS, LABELS)), np.full(LABELS, LINK_PRIOR)
    for _ in range(steps):
        z = x @ w + agree * skip
        z[right] += chain[y[left]]
        z[left] += chain[:, y[right]].T
        p = np.exp(z - z.max(1, keepdims=True))
        r = truth - p / p.sum(1, keepdims=True)
        g = np.zeros_like(chain)
        np.add.at(g, y[left], r[right])
        np.add.at(g.T, y[right], r[left])
        w += rate * (x.T @ r / np.sqrt(n) - ridge * n * w / np.sqrt(n))
        chain += rate * (g / n - ridge * chain)
        skip += rate * ((r * agree).sum(0) / max(1.0, agree.sum()) - ridge * (skip - LINK_PRIOR))
    return SkipChainField(w, chain, skip)


def fit_field(documents: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = 40000,
              part_mentions: int = 50000) -> SkipChainField:
    """Learn the field from the mentions of about ``max_rows`` documents.

    The documents are dealt to as many parts as leave each about ``part_mentions`` mentions, however long the
    texts are. Every part is fitted in its own task, and the weights are averaged.
    """
    bodies = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).filter(
        F.col("text").rlike("[0-9@]"))
    sample = bounded_sample(bodies, "id", max_rows, documents.count(), "mentions")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_mentions(body, certain_spans(body)) for body in batch["text"]]
            rows = [(deal, m.labels.tolist(), m.features.astype(np.float32).tobytes(), m.links.ravel().tolist())
                    for deal, m in zip(batch["deal"], found) if m]
            yield pd.DataFrame(rows, columns=["deal", "labels", "features", "links"])

    def train(part: pd.DataFrame) -> pd.DataFrame:
        documents = [Mentions([], np.array(a, np.int64), np.frombuffer(f, np.float32).reshape(-1, WIDTH).astype(float),
                              np.array(b, np.int64).reshape(-1, 2))
                     for a, f, b in zip(part["labels"], part["features"], part["links"])]
        field = fit_pseudolikelihood(documents)
        return pd.DataFrame({"n": [sum(map(len, part["labels"]))], "w": [np.concatenate([field.unary, field.chain, field.skip[None]]).ravel().tolist()]})

    mentions = saved(sample.select(F.xxhash64("id", "text").alias("deal"), "text").mapInPandas(
        pieces, "deal long, labels array<int>, features binary, links array<int>"), "mentions")
    parts = (mentions.agg(F.sum(F.size("labels"))).first()[0] or 0) // part_mentions + 1
    fitted = (mentions.withColumn("part", F.pmod("deal", F.lit(parts))).groupBy("part")
              .applyInPandas(train, "n long, w array<double>").collect())
    w = np.average([r["w"] for r in fitted], axis=0, weights=[r["n"] for r in fitted]) if fitted else np.zeros((WIDTH + LABELS + 1) * LABELS)
    w = w.reshape(-1, LABELS)
    return SkipChainField(w[:WIDTH], w[WIDTH:-1], w[-1])


def personal_spans(text: str | None, field: SkipChainField, least: float = 0.5) -> list[tuple[str, int, int, bool]]:
    """Personal data of the whole text as (kind, start, end, certain), by kind, then start.

    Every span of a checked form is kept; the field adds mentions whose likeliest label is a kind of
    personal data with a probability of at least ``least``.
    """
    certain = certain_spans(text or "")
    found = [(*s, True) for s in certain]
    m = find_mentions(text or "", certain)
    if m and (m.labels == NONE).any():
        p = field.marginals(m)
        for n in np.flatnonzero(m.labels == NONE):
            best = int(p[n].argmax())
            if best != NONE and p[n, best] >= least:
                found.append((KINDS[best], *m.spans[n], False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(spark: SparkSession, field: SkipChainField, text: str = "text") -> Column:
    """Column expression: struct of all spans and of those with a checked form, for every whole text."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf(f"found {SPANS}, certain {SPANS}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for bodies in batches:
            rows = [[({"kind": k, "start": s, "end": e}, c) for k, s, e, c in personal_spans(body, shared.value)]
                    for body in bodies]
            yield pd.DataFrame({"found": pd.Series([[s for s, _ in row] for row in rows], dtype="object"),
                                "certain": pd.Series([[s for s, c in row if c] for row in rows], dtype="object")})

    return scan(F.col(text))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the checked forms, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", personal_data(spark, fit_field(documents)).alias("data"))
    certain = F.col("data.certain")
    return found.select("doc_id", *[count_kind(certain, k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("data.found")).alias("spans"))
