"""Scalar building blocks: timestamp, decimal and date parsing, place split, keys, IRI encoding."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from starcube.functions import keys, parsing


def one(spark, column, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("out")).first()["out"]


@pytest.mark.parametrize("text, expected", [
    ("2020-12-31 22:00:00-03:00", dt.datetime(2021, 1, 1, 1, 0)),
    ("2020-12-31 23:59:59.995000+00:00", dt.datetime(2020, 12, 31, 23, 59, 59, 995000)),
    ("2021-05-05 12:00:00.5+0000", dt.datetime(2021, 5, 5, 12, 0, 0, 500000)),
    ("2021-05-05 12:00:00.123456789+00:00", dt.datetime(2021, 5, 5, 12, 0, 0, 123456)),
    ("2021-02-30 00:00:00+00:00", None),
    ("31/12/2023 10:00:00", None),
    ("2022-07-14T08:00:00", None),
    ("2022-07-14 08:00:00", None),
    ("NaT", None),
    ("", None),
])
def test_parse_utc_timestamp(spark, text, expected):
    got = one(spark, parsing.parse_utc_timestamp(F.col("v")), text)
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=None) == expected


def test_offset_and_clock_move_together(spark):
    a = one(spark, parsing.parse_utc_timestamp(F.col("v")), "2021-01-01 00:00:00+00:00")
    b = one(spark, parsing.parse_utc_timestamp(F.col("v")), "2020-12-31 21:00:00-03:00")
    assert a == b


@pytest.mark.parametrize("text, value, valid", [
    ("-23,5", -23.5, True), ("760,0", 760.0, True), ("12", 12.0, True), ("-15.75", -15.75, True),
    ("???", None, True), (None, None, True), ("1,234,5", None, False), ("abc", None, False),
])
def test_decimal_comma(spark, text, value, valid):
    assert one(spark, parsing.parse_decimal_comma(F.col("v")), text) == value
    assert one(spark, parsing.decimal_comma_is_valid(F.col("v")), text) is valid


@pytest.mark.parametrize("raw, expected", [
    (20200101, dt.date(2020, 1, 1)), (20230231, None), (2023021, None), (None, None),
])
def test_yyyymmdd(spark, raw, expected):
    assert one(spark, parsing.parse_yyyymmdd(F.col("v")), raw, "v bigint") == expected


@pytest.mark.parametrize("place, locality, city", [
    ("Campus, São Paulo", "Campus", "São Paulo"),
    ("Sítio, Distrito, Macapá", "Sítio", "Distrito, Macapá"),
    (" Brasília ", None, " Brasília "),
    ("\tVila ,\tCentro\t", "Vila", "Centro"),
    (None, None, None),
])
def test_split_place(spark, place, locality, city):
    loc, cit = parsing.split_place(F.col("v"))
    row = spark.createDataFrame([(place,)], "v string").select(loc.alias("l"), cit.alias("c")).first()
    assert (row["l"], row["c"]) == (locality, city)


def test_size_limit(spark):
    df = spark.createDataFrame([(67108863,), (67108864,), (None,)], "n bigint")
    rows = df.select(parsing.fits_int32(parsing.size_needed(F.col("n"))).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False, True]


def test_key_of_text_fields(spark):
    df = spark.createDataFrame([("leitor", "sim")], "a string, b string")
    got = df.select(keys.key(df, "a", "b").alias("k")).first().k
    assert got == hashlib.sha256(b"leitor|sim").hexdigest()


def test_key_keeps_empty_slots_and_null_when_all_empty(spark):
    df = spark.createDataFrame([("BBB", "Rede Um", None, None, None), (None, "", float("nan"), None, None)],
                               "s string, n string, a double, b double, c double")
    got = [r.k for r in df.select(keys.key(df, "s", "n", "a", "b", "c").alias("k")).collect()]
    assert got[0] == hashlib.sha256("BBB|Rede Um|||".encode()).hexdigest()
    assert got[1] is None


@pytest.mark.parametrize("value", [-23.5, 760.0, 0.0005, 0.00012, 1e-05, 25000000.0, 123456789.125, -0.0, 1e16,
                                   1.5e20, -29.1767])
def test_double_text_matches_python_within_plain_range(spark, value):
    got = one(spark, keys.double_text(F.col("v")), value, "v double")
    if 1e-4 <= abs(value) < 1e16 or value == 0:
        assert got == str(value)
    else:
        assert float(got) == value


def test_timestamp_text_like_python(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 8, 10, 23, 59, 59, 995000, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2021, 1, 1, 0, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    got = [r.x for r in df.select(keys.timestamp_text(F.col("t")).alias("x")).collect()]
    assert got == ["2025-08-10 23:59:59.995000+00:00", "2021-01-01 00:00:00+00:00"]
