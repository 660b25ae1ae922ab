"""Text cleaning: money, quantities, dates, epochs and instrument codes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costbook.functions import dates, money, symbols


def apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r.out for r in df.select(fn(F.col("v")).alias("out")).collect()]


MONEY = [
    ("R$ 1.234,56", 1234.56),
    ("R$ 1,234.56", 1234.56),
    ("12,5", 12.5),
    ("-R$ 5,00", -5.0),
    ("(5,00)", 5.0),
    ("1.234", 1.234),
    ("1,234", 1.234),
    ("R$ -", 0.0),
    ("R$  -", 0.0),
    ("-", 0.0),
    ("abc", 0.0),
    ("n/a", 0.0),
    ("1.234.567", 0.0),
    ("", 0.0),
    ("  R$ 26,34 ", 26.34),
    ("R$21,74", 21.74),
    (None, None),
]


def test_clean_money(spark):
    got = apply(spark, money.clean_money, [m[0] for m in MONEY])
    assert got == [m[1] for m in MONEY]


def test_clean_money_can_report_failures_as_null(spark):
    got = apply(spark, lambda c: money.clean_money(c, on_error=None), ["abc", "1.234.567", "R$ -"])
    assert got == [None, None, 0.0]


def test_clean_accounting_quantity(spark):
    got = apply(spark, money.clean_accounting_quantity, ["(1.000)", "2.500", "300", "(100)", "abc", None])
    assert got == [-1000, 2500, 300, -100, None, None]


def test_clean_prefixed_amount(spark):
    got = apply(spark, money.clean_prefixed_amount, ["R$ 12,34", "R$ -", "-R$ 0,40", "R$ 1.234,50", "x"])
    assert got == [12.34, 0.0, -0.4, 1234.5, None]


def test_clean_ptbr_number(spark):
    got = apply(spark, money.clean_ptbr_number, ["1.234,5", "1.234", "19725,00", "abc"])
    assert got == [1234.5, 1234.0, 19725.0, None]


def test_day_first_dates(spark):
    got = apply(spark, dates.parse_day_first, ["5/1/2020", "05/01/2020", "1/2/2024", "31/02/2024", None, "2024-01-01"])
    assert got == [dt.date(2020, 1, 5), dt.date(2020, 1, 5), dt.date(2024, 2, 1), None, None, None]


def test_two_digit_years_are_this_century(spark):
    got = apply(spark, dates.parse_two_digit_year_time, ["24-03-22 16:55:50", "99-01-01 00:00:00"])
    assert got == [dt.date(2024, 3, 22), dt.date(2099, 1, 1)]


def test_iso_dates_as_written(spark):
    got = apply(
        spark,
        dates.parse_iso_written_date,
        ["2024-12-03T23:13:42-03:00", "2023-01-21T21:41:05.414Z", "2020-06-24T17:16:37Z"],
    )
    assert got == [dt.date(2024, 12, 3), dt.date(2023, 1, 21), dt.date(2020, 6, 24)]


def test_ledger_time(spark):
    got = apply(spark, dates.parse_ledger_time, ["2021-10-30 01:37:19", "2021-10-30", "junk"])
    assert got == [dt.date(2021, 10, 30), None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_epochs_are_utc_whatever_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert apply(spark, dates.epoch_seconds_to_date, [1752357069, 0, -1], "long") == [
            dt.date(2025, 7, 12), dt.date(1970, 1, 1), dt.date(1969, 12, 31)
        ]
        assert apply(spark, dates.epoch_ms_to_date, [1743465600000, 1743551999999], "long") == [
            dt.date(2025, 4, 1), dt.date(2025, 4, 1)
        ]
        assert apply(spark, dates.date_to_epoch_ms, [dt.date(2025, 4, 1)], "date") == [1743465600000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_split_instrument(spark):
    df = spark.createDataFrame([(c,) for c in ["BTCBRL", "DOGEBRL", "ETHUSDT", "SOLBTC", "LINKBRL", "XYZW"]], "i string")
    base, quote = symbols.split_instrument("i")
    got = [(r.b, r.q) for r in df.select(base.alias("b"), quote.alias("q")).collect()]
    assert got == [("BTC", "BRL"), ("DOGE", "BRL"), ("ETH", "USDT"), ("SOL", "BTC"), ("LINK", "BRL"), ("XYZ", "W")]


def test_repair_three_character_split(spark):
    df = spark.createDataFrame([(c,) for c in ["DOGEBRL", "LINKBRL", "BTCBRL"]], "i string")
    b, q = symbols.repair_buy_symbols(*symbols.split_three_characters("i"))
    got = [(r.b, r.q) for r in df.select(b.alias("b"), q.alias("q")).collect()]
    assert got == [("DOGE", "BRL"), ("LINK", "BRL"), ("BTC", "BRL")]
