"""Column expressions shared by the jobs. All are native Spark expressions (codegen'd)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that stand for "no data" in partner extracts.
MISSING_NUMBER = -9999.0
PLACEHOLDER_DATE_TEXT = "1900-01-01"
PLACEHOLDER_PHONE = "9999999999"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_rank_key(salt: str, key: str | Column, fmt: str | None = None) -> Column:
    """Reproducible uniform key: first 16 hex digits of md5('<salt>' || key), unsigned.

    Returned as DECIMAL(20,0) so the full unsigned 64-bit range orders exactly.
    ``fmt`` formats a date key (e.g. 'yyyy-MM-dd'); otherwise the key is cast to text.
    """
    k = col(key)
    text = F.date_format(k, fmt) if fmt else k.cast("string")
    return F.conv(F.substring(F.md5(F.concat(F.lit(salt), text)), 1, 16), 16, 10).cast("decimal(20,0)")


def clean_number(c: str | Column) -> Column:
    """-9999, NaN and +/-infinity become null."""
    x = col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
                  | (x == MISSING_NUMBER), None).otherwise(x)


def safe_div(a: Column, b: Column) -> Column:
    """a / b; null on a null operand or a zero denominator."""
    return F.try_divide(a, F.when(b != 0, b))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def parse_dmy2(c: str | Column) -> Column:
    """Text ``dd-mm-yy`` to a date; years 69-99 are 19xx, 00-68 are 20xx; other text is null.

    The text must be exactly two digits, '-', two digits, '-', two digits and name a
    real calendar day.
    """
    t = col(c)
    yy = F.substring(t, 7, 2).cast("int")
    full = F.concat(F.substring(t, 1, 6), F.when(yy >= 69, F.lit("19")).otherwise(F.lit("20")), F.substring(t, 7, 2))
    return F.when(t.rlike(r"^\d{2}-\d{2}-\d{2}$"), F.try_to_date(full, "dd-MM-yyyy"))


def parse_dates(c: str | Column, formats: list[str]) -> Column:
    """First format that parses wins; unparseable text is null."""
    return F.coalesce(*[F.try_to_date(col(c), f) for f in formats])


def last_digits_phone(c: str | Column, n: int = 10) -> Column:
    """Trim white space and keep the last ``n`` characters (the whole text if shorter)."""
    t = F.trim(col(c))
    return F.when(F.length(t) > n, F.substring(t, -n, n)).otherwise(t)


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def logit(c: str | Column, eps: float = 1e-6) -> Column:
    """ln(p / (1 - p)) of p clipped to [eps, 1 - eps]."""
    p = clip(col(c).cast("double"), eps, 1 - eps)
    return F.log(p / (1 - p))


def sigmoid(c: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-c))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = 6371.0) -> Column:
    """Great-circle distance in km (earth radius 6371 km)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(a))


def flat_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Equirectangular approximation: 111.319 km per degree, longitude scaled by cos(mean lat)."""
    dlat = lat2 - lat1
    dlon = (lon2 - lon1) * F.cos((lat1 + lat2) * math.pi / 360.0)
    return 111.319 * F.sqrt(dlat * dlat + dlon * dlon)


def degree_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance on raw degrees."""
    dy, dx = lat1 - lat2, lon1 - lon2
    return F.sqrt(dy * dy + dx * dx)


def band(c: Column, edges: list[float], labels: list[str], values: list[float],
         zero_label: str = "0", zero_value: float = 0.0) -> tuple[Column, Column]:
    """Right-closed bands: (0, e1] -> labels[0], (e1, e2] -> labels[1], ..., above -> labels[-1].

    Missing or 0 gives ``zero_label`` / ``zero_value``; negatives fall in the top band.
    """
    x = clean_number(c)
    lab = F.when(x.isNull() | (x == 0), F.lit(zero_label))
    val = F.when(x.isNull() | (x == 0), F.lit(zero_value))
    lo = 0.0
    for e, l, v in zip(edges, labels, values):
        cond = (x > lo) & (x <= e)
        lab, val = lab.when(cond, F.lit(l)), val.when(cond, F.lit(v))
        lo = e
    return lab.otherwise(F.lit(labels[-1])), val.otherwise(F.lit(float(values[-1])))
