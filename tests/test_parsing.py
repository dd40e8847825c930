"""Field parsers: restated unit cases, edge cases, and a brute-force comparison
over every distinct raw value of the drops."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from tidewater.functions import parsing, text
from tidewater.operators import cleaning
from tidewater.sources.tables import read_drops


def _one(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_standardize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Customer ID", "Full Name", " Email "])
    assert text.standardize_columns(df).columns == ["customer_id", "full_name", "email"]


def test_parse_timestamp_layouts(spark):
    values = ["2024-05-03 10:11:12", "2024-05-03T10:11:12", "2024-05-03t10:11:12.000", "03.05.2024 10:11",
              "2024/5/3", "05/03/2024 10:11", "13/05/2024", "31.02.2024", "0000-00-00 00:00:00", "2024-05-03 24:00:00",
              " \t2024-05-03 ", "2024-05-03T10:11:12+03:00", "2024-05-03 10:11:12.1234567", "0000-01-01", "2024-01-01-05"]
    got = _one(spark, parsing.parse_timestamp, values)
    assert got == [brute.parse_timestamp(v) for v in values]
    assert got[3] == datetime(2024, 3, 5, 10, 11)  # month first when valid
    assert got[6] == datetime(2024, 5, 13)  # day first otherwise
    assert got[7] is None and got[8] is None and got[9] is None and got[13] is None and got[14] is None


def test_parse_money_edges(spark):
    values = ["1.250000e+01", "12,50", "NaN", "inf", "1d", " -5 ", "0.123456785", "abc", "", "null", "+3", "5."]
    got = _one(spark, parsing.parse_money, values)
    assert got == [brute.parse_money(v) for v in values]


def test_clean_id(spark):
    cleaned = {"0070": "70", "8.250": "8", "-6.9": "-6", "\t41 ": "41", "7e2": "700", "1.9999999e0": "1", "1e33": "1" + "0" * 33,
               "12345e-3": "12", "-4e-9": "0", "1e999999999": "1e999999999", "x-7 ": "x-7", " ": "", None: None}
    got = _one(spark, parsing.clean_id, list(cleaned))
    assert got == list(cleaned.values())
    # Cleaning is idempotent.
    assert _one(spark, parsing.clean_id, [g for g in got if g is not None]) == [g for g in got if g is not None]


def test_quantity_and_flags(spark):
    assert _one(spark, parsing.parse_quantity, ["2", "2.0", "2.7", "-1", "two", "", None, "-2.7"]) == [
        2, 2, 2, -1, 0, 0, 0, -2]
    assert _one(spark, text.parse_flag, ["true", "1", "t", "T", "yes", "1.0", None, "", "false"]) == [
        True, True, True, True, False, False, False, False, False]


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("-5"),), (Decimal("-12.34"),), (Decimal("-0.5"),), (Decimal("-123456789.12345678"),), (None,)],
                               "v decimal(20,8)")
    assert [r[0] for r in df.select(parsing.money_text("v")).collect()] == [
        "-5.0", "-12.34", "-0.5", "-123456789.12345678", None]


def test_fold_lookalikes(spark):
    # "rosa" in Latin letters folds like the Cyrillic word that looks the same, where letters have a twin.
    twins = {"a": "\u0430", "c": "\u0441", "e": "\u0435", "o": "\u043e"}
    assert _one(spark, text.fold_lookalikes, [*twins, None]) == [*twins.values(), ""]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_value_maps_match_brute_force(spark, tables):
    drops = read_drops(spark, data_dir(tables))
    ids = {r.raw_id: r.clean_id for r in cleaning.clean_id_map(drops).collect()}
    assert ids and all(brute.clean_id(k) == v for k, v in ids.items())
    times = {r.raw_ts: r.ts for r in cleaning.parse_timestamp_map(drops).collect()}
    bad = {k: (v, brute.parse_timestamp(k)) for k, v in times.items() if brute.parse_timestamp(k) != v}
    assert not bad, list(bad.items())[:5]
    money = {r.raw_value: r.value for r in cleaning.parse_money_map(drops).collect()}
    bad = {k: (v, brute.parse_money(k)) for k, v in money.items() if brute.parse_money(k) != v}
    assert not bad, list(bad.items())[:5]
