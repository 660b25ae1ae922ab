"""Worked cases of the valuation reports and of the joined trade history."""

import re
from datetime import date

import pytest

from costbook.operators import cost_basis as cb
from costbook.operators import valuation
from costbook.plans import valuation as valuation_plans

TRADE = "portfolio_id long, ticker string, date date, seq long, quantity double, price double, taxes double"
SEED = "portfolio_id long, ticker string, seed_avg_price double, seed_quantity double"
QUOTE = "date date, asset string, currency string, value double"
SWAP = (
    "user_id long, date date, received_currency string, received_amount double, paid_currency string, paid_amount double, "
    "paid_taxes_currency string, paid_taxes_amount double"
)


@pytest.fixture()
def holdings(spark):
    trades = spark.createDataFrame(
        [(1, "AAA", date(2024, 2, 5), 1, 10.0, 4.0, 0.0), (1, "AAA", date(2024, 4, 1), 2, -10.0, 6.0, 0.0), (1, "BBB", date(2024, 3, 31), 3, 5.0, 2.0, 0.0)], TRADE
    )
    seeds = spark.createDataFrame([(1, "CCC", 3.0, 1.0), (2, "CCC", 3.0, -1.0)], SEED)
    return valuation.monthly_holdings(cb.cost_basis(trades, seeds), seeds, "2024-01-01", "2024-04-01")


def test_allocation_shares(spark, holdings):
    quotes = spark.createDataFrame([(date(2023, 5, 1), "CCC", "BRL", 20.0), (date(2024, 3, 2), "AAA", "BRL", 6.0), (date(2024, 4, 1), "AAA", "BRL", None)], QUOTE)
    found = {(r.year_month.month, r.ticker): (r.value, r.share) for r in valuation.allocation_shares(holdings, quotes, "2024-01-01", "2024-04-01").collect()}
    assert found == {
        (1, "CCC"): (20.0, 1.0), (2, "CCC"): (20.0, 1.0), (2, "AAA"): (None, None),
        (3, "CCC"): (20.0, 0.25), (3, "AAA"): (60.0, 0.75), (3, "BBB"): (None, None),
        (4, "CCC"): (20.0, 1.0), (4, "BBB"): (None, None),
    }


def test_index_comparison(spark, holdings):
    quotes = spark.createDataFrame(
        [(date(2024, 2, 9), "IDX", "USD", 50.0), (date(2024, 4, 9), "IDX", "USD", 60.0), (date(2024, 1, 1), "CDI", "prc", 9.0), (date(2024, 2, 1), "CDI", "prc", 10.0), (date(2024, 4, 1), "CDI", "prc", 10.0)],
        QUOTE,
    )
    rows = valuation.index_comparison(holdings, quotes, [("IDX", "USD"), ("CDI", "prc")], "2024-01-01", "2024-04-01").collect()
    index = {r.month.month: (r.cost, r.benchmark_index) for r in rows if r.asset == "IDX"}
    assert index == {2: (43.0, 100.0), 3: (53.0, 100.0), 4: (13.0, 120.0)}
    assert [round(r.benchmark_index, 9) for r in sorted(rows, key=lambda r: r.month) if r.asset == "CDI"] == [100.0, 110.0, 110.0, 121.0]


def test_profit_summary(spark):
    trades = spark.createDataFrame([(1, "AAA", date(2024, 2, 5), 1, 10.0, 4.0, 1.0), (1, "AAA", date(2024, 4, 1), 2, -5.0, 6.0, 1.0)], TRADE)
    seeds = spark.createDataFrame([(1, "CCC", 3.0, 1.0)], SEED)
    income = spark.createDataFrame([(1, "AAA", 2.0), (1, "AAA", None), (1, "DDD", 7.0)], "portfolio_id long, ticker string, value double")
    valued = spark.createDataFrame([(1, "AAA", 35.0), (1, "CCC", None)], "portfolio_id long, ticker string, market_value double")
    found = {r.ticker: tuple(r)[2:] for r in valuation.profit_summary(trades, seeds, income, valued).collect()}
    assert found == {
        "AAA": (40.0, 30.0, 2.0, 2.0, 35.0, 25.0, 23.0, 27.0, 0.575),
        "CCC": (3.0, 0.0, 0.0, 0.0, None, None, None, None, None),
        "DDD": (0.0, 0.0, 0.0, 7.0, 0.0, 0.0, 0.0, 7.0, None),
    }


def test_crypto_portfolio(spark):
    swaps = spark.createDataFrame(
        [
            (1, date(2024, 1, 1), "ETH", 5.0, "BRL", 10.0, None, None),  # no dollar quote yet
            (1, date(2024, 1, 5), "ETH", 2.0, "BRL", 50.0, "ETH", 1.0),
            (1, date(2024, 1, 6), "ETH", 2.0, "USDT", 30.0, "BNB", None),
            (1, date(2024, 3, 1), "ETH", 2.0, "USDT", 30.0, None, None),  # after the report's date
        ],
        SWAP,
    )
    rewards = spark.createDataFrame([(1, date(2024, 1, 9), "USDT", 60.0)], "user_id long, date date, currency string, earning_amount double")
    quotes = spark.createDataFrame([(date(2024, 1, 3), "USD", "BRL", 5.0), (date(2024, 1, 7), "ETH", "USDT", 11.25)], QUOTE)
    found = {r.coin: tuple(r)[2:] for r in valuation.crypto_portfolio(swaps, rewards, quotes, "2024-01-31").collect()}
    assert found == {"ETH": (8.0, 11.25, 90.0, 10.0, 0.75), "USDT": (30.0, 1.0, 30.0, None, 0.25), "BNB": (0.0, None, None, None, None)}


def test_joined_history(spark):
    day = date(2020, 1, 2)
    legacy = spark.createDataFrame([(1, "AAA", day, 0, -10.0, 9.0, 0.0), (1, "AAA", day, 0, 10.0, 2.0, 0.0), (1, "AAA", day, 0, 10.0, 2.0, 0.0)], TRADE)
    current = spark.createDataFrame([(1, "AAA", day, 7, 10.0, 4.0, 0.0), (1, "AAA", date(2019, 1, 2), 8, 10.0, 2.0, 0.0)], TRADE)
    rows = sorted(cb.joined_history(legacy, current).collect(), key=lambda r: r.position_seq)
    assert [(r.position_seq, r.origin, r.current_quantity, r.avg_price) for r in rows] == [
        (1, "current", 10.0, 2.0), (2, "legacy", 20.0, 2.0), (3, "legacy", 30.0, 2.0), (4, "legacy", 20.0, 2.0), (5, "current", 30.0, pytest.approx(8 / 3)),
    ]


def test_swaps_are_not_shuffled_to_find_the_dollar_quote(spark, tables_small):
    # as with tables too large for Spark to broadcast by itself
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = valuation_plans.crypto_portfolio(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [date#" in plan and not re.search(r"hashpartitioning\(date#\d+, \d+\)", plan)
