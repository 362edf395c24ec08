import datetime

import pytest


def test_instalment_known_answer(spark):
    from pyspark.sql import functions as F
    from credere.operators import loans as L

    df = spark.createDataFrame([(100000.0, 12.0, 12)], "P double, rate double, T int")
    r = F.col("rate") / 1200
    e = df.select(L.instalment_from_tenure(F.col("P"), r, F.col("T")).alias("e")).collect()[0]["e"]
    assert round(e, 2) == 8884.88
    t = df.select(L.tenure_from_instalment(F.lit(8884.88), F.col("P"), r).alias("t")).collect()[0]["t"]
    assert t == pytest.approx(12, abs=1e-3)


def test_two_digit_years(spark):
    from credere.functions.columns import parse_dmy2

    df = spark.createDataFrame([("01-02-99",), ("31-02-19",), ("00-00-00",), ("NA",), ("",), (None,), ("15-08-68",)], "t string")
    got = [r[0] for r in df.select(parse_dmy2("t")).collect()]
    assert got == [datetime.date(1999, 2, 1), None, None, None, None, None, datetime.date(2068, 8, 15)]
