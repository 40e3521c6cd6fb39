"""Cleansing rules on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    COUNTRY_ALIASES,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_CODES,
    decode_code,
    derived_price,
    normalize_country,
    normalize_synonym,
    null_after,
    parse_yyyymmdd,
    repaired_amount,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_separators,
    trim_spaces,
    whole_years_between,
)

# (amount in, quantity, price in) -> (amount out, price out)
REPAIRS = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, None), (20, 10)),
    ((7, 2, None), (7, 3)),
    ((20, 2, -10), (20, 10)),
    ((30, 2, -10), (20, 15)),
    ((20, 2, 0), (0, 10)),
    ((None, 2, -10), (20, None)),
    ((-7, 2, None), (None, -3)),
    ((20, 0, None), (20, None)),
    ((20, 0, 10), (0, 10)),
    ((None, 2, None), (None, None)),
    ((20, None, 10), (20, 10)),
]


def test_amount_and_price_repair_read_the_raw_row(spark):
    df = spark.createDataFrame([r[0] for r in REPAIRS], "a int, q int, p int")
    got = [tuple(r) for r in df.select(repaired_amount("a", "q", "p"), derived_price("a", "q", "p")).collect()]
    assert got == [r[1] for r in REPAIRS]


def test_yyyymmdd_parsing(spark):
    values = [20240229, 0, 2024011, 202401011, None, 20240230, -2024011, 20230229, 20241301, 20240100, 10000101]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r[0] for r in df.select(parse_yyyymmdd("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None, None, None, dt.date(1000, 1, 1)]


def test_parsing_matches_text_parsing_on_every_day_of_a_leap_cycle(spark):
    days = spark.range(0, 4 * 366 + 40).select(F.date_add(F.lit("2023-12-01").cast("date"), F.col("id").cast("int")).alias("d"))
    ints = days.select((F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).alias("v"), "d")
    assert ints.filter(parse_yyyymmdd("v") != F.col("d")).count() == 0
    bad = spark.range(19990100, 19990135).select(F.col("id").cast("int").alias("v"))
    text = F.try_to_date(F.col("v").cast("string"), "yyyyMMdd")
    assert bad.filter(~parse_yyyymmdd("v").eqNullSafe(text)).count() == 0


def test_trim_removes_only_spaces(spark):
    df = spark.createDataFrame([("  Ann ",), ("\tBo\r",), (" ",), (None,), ("Zoë  Ünal",)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["Ann", "\tBo\r", "", None, "Zoë  Ünal"]


@pytest.mark.parametrize("mapping,values,expected", [
    (MARITAL_CODES, [" s", "Single", None, "m ", ""], ["Single", "n/a", "n/a", "Married", "n/a"]),
    (GENDER_CODES, ["f ", " m", "X", "FEMALE"], ["Female", "Male", "n/a", "n/a"]),
])
def test_decode_code(spark, mapping, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert [r[0] for r in df.select(decode_code("c", mapping)).collect()] == expected


def test_gender_synonyms(spark):
    values = [" female ", "M", "", "MALE", "U", None, "Female"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(normalize_synonym("c", GENDER_SYNONYMS)).collect()]
    assert got == ["Female", "Male", "n/a", "Male", "n/a", "n/a", "Female"]


def test_country_names(spark):
    values = ["USA", " de ", " Peru ", " ", None, "Österreich", "us"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(normalize_country("c", COUNTRY_ALIASES)).collect()]
    assert got == ["United States", "Germany", "Peru", "n/a", "n/a", "Österreich", "United States"]


def test_key_parts(spark):
    df = spark.createDataFrame([("AB-CD-EF-1",), ("AB-CD",), ("AB",), (None,)], "k string")
    got = [tuple(r) for r in df.select(split_category_id("k"), split_product_number("k")).collect()]
    assert got == [("AB_CD", "EF-1"), ("AB_CD", ""), ("AB", ""), (None, None)]


def test_prefix_and_separators(spark):
    df = spark.createDataFrame([("NAS123",), ("NA123",), ("CU123",), ("nas9",), (None,)], "c string")
    assert [r[0] for r in df.select(strip_prefix("c")).collect()] == ["123", "23", "CU123", "9", None]
    df = spark.createDataFrame([("A-B-1",), ("AB",), (None,)], "c string")
    assert [r[0] for r in df.select(strip_separators("c")).collect()] == ["AB1", "AB", None]


def test_future_dates(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(2026, 1, 2),), (dt.date(1900, 1, 1),), (None,)], "d date")
    got = [r[0] for r in df.select(null_after("d", dt.date(2026, 1, 1))).collect()]
    assert got == [dt.date(2026, 1, 1), None, dt.date(1900, 1, 1), None]


def test_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2025, 2, 28)), (dt.date(2000, 3, 1), dt.date(2025, 3, 1)),
                                (dt.date(2030, 1, 1), dt.date(2025, 1, 1))], "b date, o date")
    assert [r[0] for r in df.select(whole_years_between("b", "o")).collect()] == [24, 25, -5]
