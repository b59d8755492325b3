"""Column functions: timestamps, amounts, labels, headers and null tokens."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import (
    growth_class,
    money_label,
    normalize_column_name,
    normalize_name,
    null_if_token,
    parse_amount,
    percent_label,
    with_parsed_timestamp,
)

TIMESTAMP_CASES = [
    ("01/01/24 07:00", datetime(2024, 1, 1, 7, 0)),
    ("02/01/24 07:00", datetime(2024, 2, 1, 7, 0)),          # month first
    ("25/06/24 09:30", datetime(2024, 6, 25, 9, 30)),        # day first: first field above 12
    ("7/1/2024 0:00", datetime(2024, 7, 1, 0, 0)),
    ("12/31/2024 21:52", datetime(2024, 12, 31, 21, 52)),
    ("1/2/2023 3:58:07", datetime(2023, 1, 2, 3, 58, 7)),
    ("2024-05-02 08:00:00", datetime(2024, 5, 2, 8, 0)),
    ("2024-12-06T20:57:00Z", datetime(2024, 12, 6, 20, 57)),
    ("2024-03-01 10:00:00+02:00", datetime(2024, 3, 1, 8, 0)),   # offset applied to reach UTC
    ("2024-12-31 18:31:00-02:00", datetime(2024, 12, 31, 20, 31)),
    ("2025-01-01 00:33:00+01:00", datetime(2024, 12, 31, 23, 33)),
    ("2024-09-10", datetime(2024, 9, 10)),
    ("Sep 1, 2023", datetime(2023, 9, 1)),
    ("Feb 29, 2024", datetime(2024, 2, 29)),
    ("2034-12-28 22:49:00", datetime(2034, 12, 28, 22, 49)),  # typed years ahead: still a date
    ("2024-02-30", None),
    ("2023-02-29 00:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("31/31/24 25:00", None),
    ("12/13/24 10:00", datetime(2024, 12, 13, 10, 0)),  # first field 12: still month first
    ("13/13/24 10:00", None),
    ("pending", None),
    ("next month", None),
    (" 2024-09-10", None),         # no trimming
    ("NA", None),
    ("", None),
    (None, None),
]


def test_mixed_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMP_CASES], "t string")
    got = {r["t"]: r["ts"] for r in with_parsed_timestamp(df, "t", "ts").collect()}
    for text, expected in TIMESTAMP_CASES:
        assert got[text] == expected, text


def test_parse_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([("a", "2024-01-01"), ("b", "junk"), ("c", None)], "k string, t string")
    out = with_parsed_timestamp(df, "t", "ts")
    assert out.columns == ["k", "t", "ts"]
    assert out.count() == 3
    assert out.where(F.col("ts").isNotNull()).count() == 1


@pytest.mark.parametrize(
    "text,expected",
    [("19", Decimal("19.00")), ("19.9", Decimal("19.90")), ("-49.00", Decimal("-49.00")), ("0", Decimal("0.00")),
     ("NaN", None), ("", None), ("12,50", None), ("abc", None), (None, None)],
)
def test_parse_amount(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_amount("t").alias("v")).first()
    assert row["v"] == expected


def test_null_tokens_exact_match(spark):
    rows = [("NA",), ("N/A",), ("NULL",), ("null",), ("NaN",), ("None",), ("",), (" NA",), ("na",), ("x",)]
    got = [r["v"] for r in spark.createDataFrame(rows, "t string").select(null_if_token("t").alias("v")).collect()]
    assert got == [None] * 7 + [" NA", "na", "x"]


def test_percent_and_money_labels(spark):
    rows = [(Decimal("0.5"),), (Decimal("-0.5"),), (Decimal("12.505"),), (Decimal("-90.0498"),),
            (Decimal("1234567.891"),), (Decimal("0"),)]
    df = spark.createDataFrame(rows, "g decimal(20,4)")
    got = [r[0] for r in df.select(percent_label(F.col("g"))).collect()]
    assert got == [".50 %", "-.50 %", "12.51 %", "-90.05 %", "1234567.89 %", ".00 %"]
    money = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("-10"),)], "m decimal(28,2)")
    assert [r[0] for r in money.select(money_label(F.col("m"))).collect()] == ["$1,234.50", "$-10.00"]


def test_growth_class(spark):
    df = spark.createDataFrame([(0.0,), (-0.01,), (5.0,), (None,)], "g double")
    assert [r[0] for r in df.select(growth_class(F.col("g"))).collect()] == ["growth", "decline", "growth", None]


@pytest.mark.parametrize(
    "raw,name",
    [("Date (UTC)", "date_utc"), ("Customer ID ", "customer_id_"), ("Transaction ID", "transaction_id"),
     ("Ümlaut Name", "ümlaut_name"), ("customer name", "customer_name")],
)
def test_header_normalisation(spark, raw, name):
    assert normalize_name(raw) == name
    got = spark.createDataFrame([(raw,)], "h string").select(normalize_column_name("h")).first()[0]
    assert got == name
