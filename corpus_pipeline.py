"""A training corpus from raw documents: drop toxic texts, repeated lines, near-duplicates and
benchmark passages, then mix the sources to their target weights.

Each stage takes (spark, docs, data_dir), where ``docs`` is a table read from files with the columns of
``documents``, and returns the table for the next one; ``data_dir`` holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credere.llm.common import saved
from credere.llm.decontamination import drop_contaminated
from credere.llm.line_dedup import drop_repeated_lines
from credere.llm.mixing import draw_mix
from credere.llm.near_duplicates import drop_near_duplicates
from credere.llm.toxicity import drop_toxic
from credere.sources import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return draw_mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus; every stage but the last is written to the checkpoint folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
