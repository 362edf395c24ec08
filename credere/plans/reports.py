"""Bureau report XML: file index, masking of personal data, business-segment filter and
segment audit. One parse per document feeds all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators.documents import (BUSINESS_SEGMENTS, REPORT_PARSE, SENSITIVE_SEGMENTS, map_documents, parse_report,
                                         write_documents)
from credere.plans.common import table

KNOWN_SEGMENTS = BUSINESS_SEGMENTS + SENSITIVE_SEGMENTS


def name_parts(file_name: F.Column) -> tuple[F.Column, F.Column]:
    """client_id = token 0 and created = token 2 less its extension, tokens split on '_'."""
    tok = F.split(file_name, "_")
    created = F.regexp_replace(F.try_element_at(tok, F.lit(3)), r"\..*$", "")
    return F.element_at(tok, 1), created


def parsed_reports(docs: DataFrame) -> DataFrame:
    return map_documents(docs, "xml", REPORT_PARSE, parse_report)


def bureau_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id and report date from each file name, well-formedness and size."""
    docs = table(spark, data_dir, "bureau_reports")
    client, created = name_parts(F.col("file_name"))
    p = parsed_reports(docs.select("file_name", "xml", F.octet_length("xml").cast("long").alias("bytes")))
    return p.select("file_name", client.alias("client_id"), F.try_to_date(created, "yyyyMMdd").alias("created"),
                    "well_formed", "bytes")


def bureau_report_masking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Masked documents of well-formed reports. With ``out_dir`` each is written as
    MASKED_<client_id>_<created>.xml (unknown segments dropped, personal fields masked)."""
    docs = table(spark, data_dir, "bureau_reports")
    client, created = name_parts(F.col("file_name"))
    p = parsed_reports(docs).filter("well_formed")
    out = p.select("file_name", client.alias("client_id"), created.alias("created"), "masked_xml", "segments",
                   "masked_fields", "dropped_segments")
    if out_dir:
        named = out.withColumn("_name", F.concat(F.lit("MASKED_"), F.col("client_id"), F.lit("_"), F.col("created"),
                                                 F.lit(".xml")))
        write_documents(named, "_name", "masked_xml", out_dir)
    return out


def report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau files whose XML does not parse."""
    p = parsed_reports(table(spark, data_dir, "bureau_reports"))
    return p.filter(~F.col("well_formed")).select("file_name")


def bureau_report_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports reduced to score, employment, account and enquiry segments."""
    p = parsed_reports(table(spark, data_dir, "bureau_reports")).filter("well_formed")
    out = p.select("file_name", "filtered_xml", "accounts", "enquiries", "has_score")
    if out_dir:
        write_documents(out.withColumn("_name", F.concat(F.lit("FILTERED_"), F.col("file_name"))), "_name",
                        "filtered_xml", out_dir)
    return out


def bureau_segment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level tag: files carrying it, occurrences, whether it is known, smallest file."""
    p = parsed_reports(table(spark, data_dir, "bureau_reports")).filter("well_formed")
    per_file = p.select("file_name", F.explode("tags").alias("tag")).groupBy("file_name", "tag").agg(
        F.count(F.lit(1)).alias("n"))
    g = per_file.groupBy("tag").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("occurrences"),
                                    F.min("file_name").alias("example_file"))
    return g.select("tag", "documents", "occurrences", F.col("tag").isin(*KNOWN_SEGMENTS).alias("known"), "example_file")
