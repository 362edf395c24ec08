import xml.etree.ElementTree as ET

import pytest

from credere.operators import documents as D
from credere.plans import reports as rp
from credere.plans import statements as st


def _num(v):
    try:
        return float(v.strip())
    except (AttributeError, ValueError):
        return None


def test_statement_ingest_matches_direct_parse(spark, sf_mid):
    docs = st.table(spark, sf_mid, "bank_statements").toPandas()
    got = {r["request_id"]: r for r in st.statement_ingest(spark, sf_mid).collect()}
    bad = {r["request_id"]: r for r in st.statement_quarantine(spark, sf_mid).collect()}
    assert set(got) | set(bad) == set(docs["request_id"]) and not set(got) & set(bad)
    for _, d in docs.iterrows():
        try:
            root = ET.fromstring(d["xml"])
        except ET.ParseError:
            root = None
        if root is None or root.tag != "PIR":
            assert d["request_id"] in bad
            assert bad[d["request_id"]]["snippet"] == d["xml"][:80]
            continue
        r = got[d["request_id"]]
        si = root.find("SummaryInfo")
        assert r["total_credits"] == (_num(si.get("totalCredits")) if si is not None else None)
        md = root.find("MonthwiseDetails")
        months = [m for m in (md if md is not None else []) if m.tag == "MonthDetail"]
        for i in range(6):
            want = months[i].get("month") if i < len(months) else None
            assert r[f"month_{i}"] == want
            want_c = _num(months[i].get("credits")) if i < len(months) else None
            assert r[f"credits_{i}"] == want_c


def test_months_long_keeps_all_months(spark, sf_mid):
    from pyspark.sql import functions as F

    longf = st.statement_months_long(spark, sf_mid)
    wide = st.statement_ingest(spark, sf_mid)
    n = longf.groupBy("request_id").agg(F.max("position").alias("p")).collect()
    assert max(r["p"] for r in n) >= 6
    assert longf.filter("position < 6").count() == sum(
        wide.select(F.sum(F.col(f"month_{i}").isNotNull().cast("int"))).collect()[0][0] for i in range(6))


def test_quarantine_reasons(spark):
    # made-up statement texts: one valid, one error page, one truncated, one wrong root
    rows = [("a", "c", None, '<PIR><SummaryInfo totalCredits="10"/></PIR>'), ("b", "c", None, "Service unavailable"),
            ("d", "c", None, "<PIR><SummaryInfo"), ("e", "c", None, "<Other/>")]
    df = spark.createDataFrame(rows, "request_id string, client_id string, load_date date, xml string")
    p = {r["request_id"]: r["reason"] for r in st.parsed_statements(df).collect()}
    assert p == {"a": None, "b": "not_xml", "d": "malformed", "e": "malformed"}


# made-up bureau report with personal data, an unknown segment and a repeated segment
REPORT = ("<CreditReport><Header><MemberCode>MC1</MemberCode><ReportDate>20190101</ReportDate></Header>"
          "<NameSegment><ConsumerName1>Asha</ConsumerName1><Gender>2</Gender></NameSegment>"
          "<IDSegment><IDNumber>X1</IDNumber></IDSegment><IDSegment><IDNumber>X2</IDNumber></IDSegment>"
          "<DisputeRemarks><Text>secret</Text></DisputeRemarks><ScoreSegment><Score>700</Score></ScoreSegment>"
          "<Account><AccountNumber>123</AccountNumber></Account><End><TotalLength>1</TotalLength></End></CreditReport>")


def test_mask_report_tree_and_idempotence():
    out = D.parse_report(REPORT)
    root = ET.fromstring(out["masked_xml"])
    assert [s.tag for s in root] == ["Header", "NameSegment", "IDSegment", "IDSegment", "ScoreSegment", "Account", "End"]
    assert out["dropped_segments"] == ["DisputeRemarks"] and out["masked_fields"] == 4
    assert "Asha" not in out["masked_xml"] and "X1" not in out["masked_xml"] and "secret" not in out["masked_xml"]
    assert root.find("Account/AccountNumber").text == "123"
    again = D.parse_report(out["masked_xml"])
    assert ET.tostring(ET.fromstring(again["masked_xml"])) == ET.tostring(root)
    f = ET.fromstring(out["filtered_xml"])
    assert [s.tag for s in f] == ["ScoreSegment", "Account"] and out["accounts"] == 1 and out["has_score"]


def test_report_jobs_run(spark, sf_mid, tmp_path):
    files = rp.bureau_report_files(spark, sf_mid).collect()
    assert files and all(r["bytes"] > 0 for r in files)
    m = rp.bureau_report_masking(spark, sf_mid, out_dir=str(tmp_path / "masked"))
    n = m.count()
    assert n == sum(1 for r in files if r["well_formed"])
    assert len(list((tmp_path / "masked").iterdir())) == m.select("client_id", "created").distinct().count()
    audit = {r["tag"]: r for r in rp.bureau_segment_audit(spark, sf_mid).collect()}
    assert audit["Header"]["known"] and audit["Header"]["documents"] == n
