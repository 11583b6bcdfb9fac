"""Scalar rules: sub-category path, half-even rounding, floored share, month age."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tillroll.functions import age_in_months, percent_of, subcategory, whole_units

SUBCATEGORY_CASES = [
    ("A|B|C", "B"),
    ("A|B", "B"),
    ("A", "A"),
    ("A|", "A"),
    ("A||", "A"),
    ("A||C", ""),
    ("|B", "B"),
    ("A| B ", " B "),
    ("", ""),
    ("|", ""),
    ("||", ""),
    ("Grocery| Dairy ", " Dairy "),
    ("pet||organic", ""),
]


def test_subcategory(spark):
    df = spark.createDataFrame(SUBCATEGORY_CASES, "c string, expected string")
    got = df.select("expected", subcategory(F.col("c")).alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]


@pytest.mark.parametrize(
    "price, expected",
    [(0.5, 0.0), (1.5, 2.0), (2.5, 2.0), (-1.5, -2.0), (-2.5, -2.0), (-0.4, 0.0), (3.49, 3.0), (None, None)],
)
def test_whole_units(spark, price, expected):
    (row,) = spark.createDataFrame([(price,)], "p double").select(whole_units(F.col("p")).alias("r")).collect()
    assert row.r == expected
    if expected == 0.0:
        assert str(row.r) == "0.0"


@pytest.mark.parametrize(
    "part, total, expected",
    [(29.0, 100.0, 29), (-1.0, 3.0, -34), (4.0, 3.0, 133), (1.0, 0.0, None), (None, 5.0, None), (5.0, None, None)],
)
def test_percent_of(spark, part, total, expected):
    df = spark.createDataFrame([(part, total)], "p double, t double")
    assert df.select(percent_of(F.col("p"), F.col("t")).alias("x")).first().x == expected


@pytest.mark.parametrize(
    "anchor, date, expected",
    [
        (datetime(2021, 6, 30), datetime(2021, 5, 14, 12, 0, 1), 1.0),
        (datetime(2021, 6, 30), datetime(2021, 5, 14, 12, 0, 0), 2.0),
        (datetime(2021, 6, 30), datetime(2021, 6, 30), 0.0),
        (datetime(2021, 6, 30), datetime(2021, 2, 28, 23, 0), 4.0),
        (datetime(2021, 3, 15, 10), datetime(2021, 1, 15, 23), 2.0),
        (datetime(2021, 6, 30), datetime(2021, 7, 20), -1.0),
        (datetime(2021, 6, 30), None, None),
    ],
)
def test_age_in_months(spark, anchor, date, expected):
    df = spark.createDataFrame([(anchor, date)], "a timestamp, d timestamp")
    assert df.select(age_in_months(F.col("a"), F.col("d")).alias("x")).first().x == expected


@pytest.mark.parametrize("months", [0, 1, 7, 20, 31])
@pytest.mark.parametrize(
    "anchor",
    [datetime(2021, 6, 30, 22, 53, 17), datetime(2021, 3, 31), datetime(2020, 2, 29, 12), datetime(2021, 1, 1)],
)
def test_window_start_never_cuts_a_kept_row(spark, months, anchor):
    from tillroll.operators.prepare import window_start_micros

    micros = int(anchor.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
    start = window_start_micros(micros, months)
    # Every hour over the four years before the anchor, and odd seconds near month ends.
    dates = spark.range(0, 4 * 366 * 24).select(
        F.timestamp_micros(F.lit(micros) - F.col("id") * 3_600_000_000 - (F.col("id") % 7) * 1_000_000).alias("d")
    )
    kept = dates.where(age_in_months(F.timestamp_micros(F.lit(micros)), F.col("d")) <= months)
    earliest = kept.agg(F.min(F.unix_micros("d")).alias("m")).first().m
    assert earliest >= start


def _split_model(category: str) -> str:
    """Second field of the path when split on '|' with trailing empty fields dropped."""
    fields = category.split("|")
    while fields and fields[-1] == "":
        fields.pop()
    if not fields:
        return ""
    return fields[1] if len(fields) >= 2 else fields[0]


def test_subcategory_matches_split_model(spark):
    import itertools

    alphabet = ["a", "B", "|", " "]
    cases = ["".join(p) for n in range(0, 6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    got = {r.c: r.s for r in df.select("c", subcategory(F.col("c")).alias("s")).collect()}
    assert got == {c: _split_model(c) for c in cases}


def _month_age_model(a: datetime, d: datetime) -> float:
    """Month age by the stated rule, in whole seconds, rounded to 8 decimals then half-up."""
    import calendar
    import math

    months = (a.year * 12 + a.month) - (d.year * 12 + d.month)
    a_end = a.day == calendar.monthrange(a.year, a.month)[1]
    d_end = d.day == calendar.monthrange(d.year, d.month)[1]
    if a.day == d.day or (a_end and d_end):
        value = float(months)
    else:
        def seconds(t):
            return (t.day - 1) * 86400 + t.hour * 3600 + t.minute * 60 + t.second

        value = months + (seconds(a) - seconds(d)) / 2678400.0
        value = math.floor(value * 1e8 + 0.5) / 1e8
    return float(math.floor(abs(value) + 0.5)) * (1 if value >= 0 else -1)


def test_age_in_months_matches_model(spark):
    base = 1577836800  # 2020-01-01 00:00:00 UTC
    pairs = spark.range(20000).select(
        F.timestamp_seconds(F.lit(base) + (F.abs(F.xxhash64("id", F.lit(1))) % (700 * 86400))).alias("a"),
        F.timestamp_seconds(F.lit(base) + (F.abs(F.xxhash64("id", F.lit(2))) % (700 * 86400))).alias("d"),
    )
    month_ends = spark.range(0, 800, 7).select(
        F.timestamp_seconds(F.unix_timestamp(F.last_day(F.date_add(F.lit("2020-01-01"), F.col("id").cast("int"))))
                            + F.col("id") * 37 % 86400).alias("a"),
        F.timestamp_seconds(F.unix_timestamp(F.last_day(F.date_add(F.lit("2019-02-01"), F.col("id").cast("int") * 3)))
                            + F.col("id") * 101 % 86400).alias("d"),
    )
    rows = pairs.unionByName(month_ends).select("a", "d", age_in_months(F.col("a"), F.col("d")).alias("x")).collect()
    mismatches = [(r.a, r.d, r.x, _month_age_model(r.a, r.d)) for r in rows if r.x != _month_age_model(r.a, r.d)]
    assert not mismatches[:5]
