"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are reduced to lower-case letters and gaps, cut into runs of one to three characters and
counted in a fixed number of hash buckets. The weights are learnt online by the
follow-the-regularised-leader rule with elastic-net penalties, which keeps most of them at exactly
zero; afterwards one temperature, fitted on documents that training has not seen, scales the scores
so that they read as probabilities.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm.common import bounded_sample, id_remainder
from credere.sources import read_table

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNDETERMINED = "und"
TEMPERATURES = np.geomspace(0.05, 5.0, 40)
CHUNK = 1 << 18  # characters handled at once, so a very long text needs no more memory

_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter (built once per process)."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool))
    return _LETTERS[0]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the whole text's character n-grams and how often each occurs; empty without letters."""
    counts = np.zeros(BUCKETS, np.int64)
    text = (text or "").lower()
    seen = False
    for start in range(0, len(text), CHUNK):
        # two characters of overlap complete the n-grams that begin in this piece
        codes = np.frombuffer(text[start:start + CHUNK + 2].encode("utf-32-le", "replace"), np.uint32)
        letter = _is_letter()[codes]
        if not letter.any():
            continue
        seen = True
        gaps_closed = letter.copy()
        gaps_closed[1:] |= letter[:-1]  # one gap after each word stands for all that separates it from the next
        c = np.where(letter, codes, np.uint32(32))[gaps_closed]
        one = c * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + c[1:]
        two *= np.uint32(0xC2B2AE3D)
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0x27D4EB2F) + c[2:] if len(two) > 1 else two[:0]
        three = three * np.uint32(0x165667B1)
        for grams in (one, two, three):
            counts += np.bincount(grams >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    found = np.flatnonzero(counts) if seen else np.empty(0, np.int64)
    return found, counts[found]


def tfidf(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and unit-length TF-IDF weights of the text."""
    found, counts = ngram_counts(text)
    x = (1.0 + np.log(counts)) * idf[found]
    return found, x / max(np.sqrt((x * x).sum()), 1e-12)


class FtrlProximal:
    """Multinomial logistic regression fitted one text at a time (FTRL-proximal, elastic net)."""

    def __init__(self, classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((BUCKETS, classes))
        self.n = np.zeros((BUCKETS, classes))

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, found: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(found)
        p = softmax(x @ w)
        p[label] -= 1.0
        g = x[:, None] * p[None, :]
        n = self.n[found]
        self.z[found] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[found] = n + g * g


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str | None) -> np.ndarray | None:
        """One score per language, or None when the text holds no letter."""
        found, x = tfidf(text, self.idf)
        return x @ self.weights[found] if len(found) else None

    def predict(self, text: str | None) -> tuple[str, float]:
        z = self.logits(text) if self.languages else None
        if z is None:
            return UNDETERMINED, 0.0
        p = softmax(z / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def document_frequencies(texts: DataFrame, text: str) -> np.ndarray:
    """In how many of all ``texts`` each bucket occurs; each task adds up its own rows first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in batch[text]:
                total[ngram_counts(body)[0]] += 1
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    df = np.zeros(BUCKETS)
    for r in texts.select(text).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        df[r[0]] = r[1]
    return df


def fit_language(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                 max_rows: int = 3000, learners: int = 4, epochs: int = 2) -> LanguageModel:
    """Fit on the documents whose language is known.

    Document frequencies cover all of them. The weights are learnt from about ``max_rows`` texts of
    each language, dealt to ``learners`` tasks whose weights are averaged, and the temperature from
    a further ``max_rows`` / 4. Rows with a null language teach nothing; without any known language
    the model answers ``und``.
    """
    known = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        "lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)))
    total = sum(sizes.values())
    idf = np.log((1.0 + total) / (1.0 + document_frequencies(known, "text"))) + 0.1
    parts = [bounded_sample(known.filter(F.col("lang") == name), "id", max_rows * 5 // 4, sizes[name], "language")
             for name in languages]
    sample = parts[0]
    for part in parts[1:]:
        sample = sample.unionByName(part)
    role = F.pmod(F.xxhash64(F.lit("role"), "id", "text"), F.lit(5 * learners)).cast("int")
    sample = sample.withColumn("role", role)
    spark = documents.sparkSession
    shared_idf = spark.sparkContext.broadcast(idf)
    number = {name: i for i, name in enumerate(languages)}

    def train(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("order")
        model = FtrlProximal(len(number))
        rows = [(*tfidf(body, shared_idf.value), number[name]) for body, name in zip(part["text"], part["lang"])]
        for _ in range(epochs):
            for found, x, label in rows:
                if len(found):
                    model.learn(found, x, label)
        return pd.DataFrame({"n": [len(part)], "w": [model.weights().astype(np.float32).tobytes()]})

    fitted = (sample.filter(F.col("role") >= learners)  # a fifth is kept for the temperature
              .withColumn("learner", F.col("role") % learners)
              .withColumn("order", F.xxhash64(F.lit("order"), "id", "text"))
              .groupBy("learner").applyInPandas(train, "n long, w binary").collect())
    if not fitted:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)))
    weights = np.average([np.frombuffer(r["w"], np.float32).reshape(BUCKETS, -1) for r in fitted], axis=0,
                         weights=[r["n"] for r in fitted])
    model = LanguageModel(languages, idf, weights)
    model.temperature = calibrate(sample.filter(F.col("role") < learners), model)
    return model


def calibrate(rows: DataFrame, model: LanguageModel) -> float:
    """The temperature with the least log loss on ``rows`` (text, lang)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted, total = shared.value, np.zeros(len(TEMPERATURES))
        for batch in batches:
            for body, name in zip(batch["text"], batch["lang"]):
                z = fitted.logits(body)
                if z is not None:
                    label = fitted.languages.index(name)
                    total += [-np.log(softmax(z / t)[label] + 1e-300) for t in TEMPERATURES]
        yield pd.DataFrame({"t": np.arange(len(TEMPERATURES)), "loss": total})

    summed = rows.select("text", "lang").mapInPandas(losses, "t int, loss double").groupBy("t").agg(
        F.sum("loss").alias("loss")).orderBy("loss", "t").first()
    return float(TEMPERATURES[summed["t"]]) if summed and summed["loss"] > 0 else 1.0


def language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """Column expression: struct of the predicted language and its probability for every whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for bodies in batches:
            yield pd.DataFrame([fitted.predict(body) for body in bodies], columns=["lang", "score"])

    return predict(F.col(text))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a fifth of the documents held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    model = fit_language(documents.filter(id_remainder("doc_id", 5) != 0))
    found = documents.select("doc_id", held_out.alias("held_out"), language(spark, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
