"""Pipeline stages on made-up rows: columns with unlucky names stay, and benchmark matches equal brute force."""

import random

from pyspark.sql import functions as F

from credere.llm import decontamination, line_dedup, mixing


def words(rng, n):
    return [rng.choice("bcdfgl") + rng.choice("aeiou") + str(rng.randrange(40)) for _ in range(n)]


def test_stages_keep_columns_with_their_helpers_names(spark, tmp_path):
    rows = [(i, f"A made up line that many texts share.\nline {i} of its own text", "s", i, str(i)) for i in range(5)]
    rows += [(None, None, None, None, None), (7, "", "s", 7, "7")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lines long, mix string").write.parquet(str(tmp_path / "d"))
    table = spark.read.parquet(str(tmp_path / "d"))
    for stage in (line_dedup.drop_repeated_lines, mixing.draw_mix):
        left = stage(table)
        assert left.schema.simpleString() == table.schema.simpleString()
        assert left.filter("doc_id is not null and (lines <> doc_id or mix <> cast(doc_id as string))").count() == 0
        assert left.count() > 0 and stage(table.limit(0)).count() == 0


def test_contaminated_texts_equal_brute_force(spark):
    rng = random.Random(4)
    items = {n: words(rng, length) for n, length in enumerate((4, 5, 5, 6, 7, 10, 12, 13, 20, 40))}
    items[90] = items[8]  # the same passage under another id, and one that only begins alike
    items[91] = items[8][:14] + words(rng, 10)
    texts = {}
    for n, item in list(items.items()) * 12:
        body = list(item)
        for place in rng.sample(range(len(body)), rng.randrange(0, min(4, len(body)))):
            body[place] = "other"
        texts[len(texts)] = words(rng, rng.randrange(0, 20)) + body + words(rng, rng.randrange(0, 20))

    def holds(text, item):
        w = min(13, len(item))
        return len(item) >= 5 and any(sum(a == b for a, b in zip(text[i:i + w], item[j:j + w])) * 100 // w >= 80
                                      for i in range(len(text) - w + 1) for j in range(len(item) - w + 1))

    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(None, None)], "item_id long, text string")
    found = decontamination.contaminated_texts(documents, benchmark)
    found = documents.withColumn("id", F.md5("text")).join(found, "id").select("doc_id", "item_id").collect()
    want = {(i, n) for i, t in texts.items() for n, item in items.items() if holds(t, item)}
    assert {tuple(r) for r in found} == want and len(want) > 60
