"""Per-document XML parsing as Arrow-batched map tasks.

Documents are independent, so each partition parses its own rows with the standard XML
parser inside ``mapInArrow``; Spark never shuffles them. The parse returns plain strings,
lists and counts; typing (numbers, dates) stays in Spark expressions.
"""

from __future__ import annotations

import copy
import os
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MASK_TOKEN = "******MASKED*******"

# Top-level bureau segments: kept business segments, and sensitive ones that are masked.
BUSINESS_SEGMENTS = ["ScoreSegment", "EmploymentSegment", "Account", "Enquiry"]
SENSITIVE_SEGMENTS = ["NameSegment", "IDSegment", "TelephoneSegment", "Address", "EmailContactSegment", "Header", "End"]
# Direct children of sensitive segments whose text is replaced by the mask token.
MASKED_FIELDS = (["IDNumber"] + [f"ConsumerName{i}" for i in range(1, 8)] + [f"AddressLine{i}" for i in range(1, 8)]
                 + ["MemberCode", "EnquiryControlNumber", "TelephoneNumber", "EmailID"])

STATEMENT_BLOCKS = {
    "CustomerInfo": ["name", "bank", "instId", "accountType"],
    "SummaryInfo": ["avgBalance", "totalCredits", "totalDebits", "salaryCredits", "inwardBounces", "outwardBounces"],
    "Account": ["ifsc", "openDate"],
}
MONTH_ATTRIBUTES = ["month", "credits", "debits", "avgBalance", "salary", "bounces", "expense"]


def map_documents(df: DataFrame, xml_col: str, out: T.StructType, parse: Callable[[str | None], dict]) -> DataFrame:
    """Apply ``parse`` to every document; output = input columns except ``xml_col`` + ``out`` fields."""
    keep = [f for f in df.schema.fields if f.name != xml_col]
    schema = T.StructType(keep + list(out.fields))
    names = [f.name for f in keep]
    out_names = [f.name for f in out.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = None
        for b in batches:
            docs = b.column(xml_col).to_pylist()
            parsed = [parse(d) for d in docs]
            cols = [b.column(n) for n in names]
            for n in out_names:
                cols.append(pa.array([p.get(n) for p in parsed], type=_arrow_type(schema[n].dataType)))
            if arrow_schema is None:
                arrow_schema = pa.schema([pa.field(n, c.type) for n, c in zip(names + out_names, cols)])
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.BooleanType):
        return pa.bool_()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    if isinstance(t, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in t.fields])
    raise TypeError(f"unsupported type {t}")


def _parse(text: str | None):
    if text is None:
        return None
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


# --- bank statements -----------------------------------------------------------------

MONTH_TYPE = T.StructType([T.StructField(a, T.StringType()) for a in MONTH_ATTRIBUTES])
STATEMENT_PARSE = T.StructType(
    [T.StructField("ok", T.BooleanType()), T.StructField("reason", T.StringType())]
    + [T.StructField(f"{blk}_{a}", T.StringType()) for blk, attrs in STATEMENT_BLOCKS.items() for a in attrs]
    + [T.StructField("months", T.ArrayType(MONTH_TYPE))])


def parse_statement(text: str | None) -> dict:
    """Attributes of the first CustomerInfo, SummaryInfo and Account, and the MonthDetail
    children of the first MonthwiseDetails in document order. Not well-formed, or a root
    other than PIR, gives ok = False with reason 'not_xml' or 'malformed'."""
    root = _parse(text)
    if root is None or root.tag != "PIR":
        starts = (text or "").lstrip().startswith("<")
        return {"ok": False, "reason": "malformed" if starts else "not_xml"}
    out = {"ok": True, "reason": None}
    for blk, attrs in STATEMENT_BLOCKS.items():
        el = root.find(blk)
        for a in attrs:
            out[f"{blk}_{a}"] = el.get(a) if el is not None else None
    md = root.find("MonthwiseDetails")
    months = []
    if md is not None:
        for m in md:
            if m.tag == "MonthDetail":
                months.append({a: m.get(a) for a in MONTH_ATTRIBUTES})
    out["months"] = months
    return out


# --- bureau reports ------------------------------------------------------------------

REPORT_PARSE = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("masked_xml", T.StringType()),
    T.StructField("segments", T.IntegerType()),
    T.StructField("masked_fields", T.IntegerType()),
    T.StructField("dropped_segments", T.ArrayType(T.StringType())),
    T.StructField("filtered_xml", T.StringType()),
    T.StructField("accounts", T.IntegerType()),
    T.StructField("enquiries", T.IntegerType()),
    T.StructField("has_score", T.BooleanType()),
])


def parse_report(text: str | None) -> dict:
    """One pass over a bureau report: its top-level tags; the masked document (known
    segments only, listed direct children of sensitive segments masked); and the filtered
    document (business segments only)."""
    root = _parse(text)
    if root is None:
        return {"well_formed": False}
    known = set(BUSINESS_SEGMENTS) | set(SENSITIVE_SEGMENTS)
    masked_root, filtered_root = ET.Element("CreditReport"), ET.Element("CreditReport")
    tags, dropped, masked = [], [], 0
    for seg in root:
        tags.append(seg.tag)
        if seg.tag not in known:
            dropped.append(seg.tag)
            continue
        m = copy.deepcopy(seg)
        if seg.tag in SENSITIVE_SEGMENTS:
            for child in m:
                if child.tag in MASKED_FIELDS:
                    child.text = MASK_TOKEN
                    masked += 1
        masked_root.append(m)
        if seg.tag in BUSINESS_SEGMENTS:
            filtered_root.append(copy.deepcopy(seg))
    return {
        "well_formed": True, "tags": tags, "masked_xml": ET.tostring(masked_root, encoding="unicode"),
        "segments": len(masked_root), "masked_fields": masked, "dropped_segments": dropped,
        "filtered_xml": ET.tostring(filtered_root, encoding="unicode"),
        "accounts": sum(1 for s in filtered_root if s.tag == "Account"),
        "enquiries": sum(1 for s in filtered_root if s.tag == "Enquiry"),
        "has_score": any(s.tag == "ScoreSegment" for s in filtered_root),
    }


def write_documents(df: DataFrame, name_col: str, text_col: str, out_dir: str) -> None:
    """Write each row's text to ``<out_dir>/<name>`` from the executors.

    ``out_dir`` must be a folder every executor can reach (a shared mount). Each file is
    written under a temporary name and renamed into place, so retried tasks and reruns
    leave exactly one complete file per name.
    """
    def write(rows):
        os.makedirs(out_dir, exist_ok=True)
        for r in rows:
            name, body = r[name_col], r[text_col]
            if name is None or body is None:
                continue
            final = os.path.join(out_dir, name)
            tmp = f"{final}.tmp-{os.getpid()}"
            with open(tmp, "w", encoding="utf-8") as fh:
                fh.write(body)
            os.replace(tmp, final)

    df.select(name_col, text_col).foreachPartition(write)
