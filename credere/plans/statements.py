"""Bank-statement XML to tables: the wide statement table, the quarantine list of
documents that cannot be parsed, and the long table of statement months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators.documents import STATEMENT_PARSE, map_documents, parse_statement
from credere.plans.common import table
from credere.sources.tables import write_partitions

# Output names of the statement attributes, mapped by attribute name (never by position).
BLOCK_COLUMNS = [
    ("CustomerInfo_name", "customer_name", "string"), ("CustomerInfo_bank", "bank", "string"),
    ("CustomerInfo_instId", "inst_id", "string"), ("CustomerInfo_accountType", "account_type", "string"),
    ("SummaryInfo_avgBalance", "summary_avg_balance", "double"), ("SummaryInfo_totalCredits", "total_credits", "double"),
    ("SummaryInfo_totalDebits", "total_debits", "double"), ("SummaryInfo_salaryCredits", "salary_credits", "double"),
    ("SummaryInfo_inwardBounces", "inward_bounces", "double"), ("SummaryInfo_outwardBounces", "outward_bounces", "double"),
    ("Account_ifsc", "ifsc", "string"), ("Account_openDate", "open_date", "string"),
]
MONTH_COLUMNS = [("month", "month", "string"), ("credits", "credits", "double"), ("debits", "debits", "double"),
                 ("avgBalance", "avg_balance", "double"), ("salary", "salary", "double"), ("bounces", "bounces", "double"),
                 ("expense", "expense", "double")]
MONTH_SLOTS = 6


def number(c: F.Column) -> F.Column:
    """Attribute text as a double; 'NA', empty or non-numeric text is null."""
    return F.trim(c).try_cast("double")


def parsed_statements(docs: DataFrame) -> DataFrame:
    return map_documents(docs, "xml", STATEMENT_PARSE, parse_statement)


def wide_statements(parsed: DataFrame) -> DataFrame:
    cols = [F.col("request_id"), F.col("client_id"), F.col("load_date")]
    for src, name, kind in BLOCK_COLUMNS:
        cols.append((number(F.col(src)) if kind == "double" else F.col(src)).alias(name))
    for i in range(MONTH_SLOTS):
        m = F.try_element_at("months", F.lit(i + 1))
        for src, name, kind in MONTH_COLUMNS:
            v = m[src]
            cols.append((number(v) if kind == "double" else v).alias(f"{name}_{i}"))
    return parsed.filter("ok").select(*cols)


def statement_ingest(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                     out_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """The wide statement table: customer, summary and account attributes plus the first
    six months. Reads statements by load date (``start`` / ``end`` prune the scan); with
    ``out_path`` it is written partitioned by load month, and unparseable documents go to
    ``quarantine_path`` with their request ids."""
    docs = table(spark, data_dir, "bank_statements")
    if start:
        docs = docs.filter(F.col("load_date") >= F.lit(start).cast("date"))
    if end:
        docs = docs.filter(F.col("load_date") < F.lit(end).cast("date"))
    parsed = parsed_statements(docs)
    wide = wide_statements(parsed)
    if quarantine_path:
        write_partitions(quarantine(parsed, docs).withColumn("load_month", F.trunc("load_date", "MM")), quarantine_path,
                         ["load_month"])
    if out_path:
        write_partitions(wide.withColumn("load_month", F.trunc("load_date", "MM")), out_path, ["load_month"])
        return spark.read.parquet(out_path).drop("load_month")
    return wide


def quarantine(parsed: DataFrame, docs: DataFrame) -> DataFrame:
    bad = parsed.filter(~F.col("ok")).select("request_id", "client_id", "load_date", "reason")
    return bad.join(docs.select("request_id", F.substring("xml", 1, 80).alias("snippet")), "request_id")


def statement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that are not well-formed XML with root PIR, with a reason and a snippet."""
    docs = table(spark, data_dir, "bank_statements")
    return quarantine(parsed_statements(docs), docs).select("request_id", "client_id", "load_date", "reason", "snippet")


def statement_months_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per statement and month, every month kept, in document order."""
    p = parsed_statements(table(spark, data_dir, "bank_statements")).filter("ok")
    e = p.select("request_id", F.posexplode("months").alias("position", "m"))
    cols = [(number(F.col("m")[src]) if kind == "double" else F.col("m")[src]).alias(name) for src, name, kind in MONTH_COLUMNS]
    return e.select("request_id", F.col("position").cast("int"), *cols)

