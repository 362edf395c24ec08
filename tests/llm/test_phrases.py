"""Phrases of made-up texts against a count in plain Python."""

import random
import re
from collections import Counter

import pytest

from credere.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words string, f int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def expected(rows, support, longest, share):
    found = set()
    for lang in {"und" if r[2] is None else r[2] for r in rows}:
        f = Counter()
        for r in rows:
            if ("und" if r[2] is None else r[2]) == lang:
                for piece in re.split("[.,;:!?\n-\r]", lower(r[1])):
                    w = re.findall("[^ \t]+", piece)
                    f.update(tuple(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        for p, a in often.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                found.add((lang, " ".join(p), len(p), a, f[p[:k]], f[p[k:]], sum(c for q, c in f.items() if len(q) == 1), score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["new", "York", "CITY", "été", "ÉTÉ", "a", "b-c", "$$", " ", "the", "of"]
    ends = [" ", " ", " ", " ", " ", "\t ", ", ", ".", "\n", "\x0b", "  "]
    made = [(i, "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))), rng.choice(["en", "en", "fr", None, ""]), "w", 1)
            for i in range(200)]
    return made + [made[1], made[1], (None, None, None, None, None), (7, "", "xx", None, 1), (8, " \t.", "xx", None, 1), (9, "the city " * 3000, "en", None, 1)]


@pytest.mark.parametrize("longest,stretch", [(3, 1 << 20), (4, 50)])
def test_phrases_equal_brute_force(spark, rows, monkeypatch, longest, stretch):
    monkeypatch.setattr(phrases, "STRETCH", stretch)
    monkeypatch.setattr(phrases, "GATHERED", 500)
    found = [tuple(r) for r in phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(7), longest=longest).collect()]
    assert len(found) == len(set(found)) > 50
    assert set(found) == expected(rows, 10, longest, 50)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_037_000_499
    counts = spark.createDataFrame([("en", 1, "a", big + 2), ("en", 1, "b", big + 1), ("en", 2, "a b", big)], "lang string, words int, phrase string, f long")
    row = phrases._cut_scores(counts.filter("words = 2").withColumnRenamed("f", "a"), counts).first()
    assert row.score == 10**6 * big * big // ((big + 1) * (big + 2))


def test_empty_table_has_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
