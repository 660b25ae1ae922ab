"""Worked cases of the tax reports, portfolio health, projections and price checks."""

import re
from datetime import date

import pytest

from costbook.operators import cost_basis as cb
from costbook.operators import ledger as lg
from costbook.operators import performance, tax
from costbook.plans import ledger as ledger_plans
from costbook.plans import tax as tax_plans

TRADE = "portfolio_id long, ticker string, date date, seq long, quantity double, price double, taxes double"
SEED = "portfolio_id long, ticker string, seed_avg_price double, seed_quantity double"
QUOTE = "date date, asset string, currency string, value double"
SWAP = (
    "user_id long, date date, received_currency string, received_amount double, paid_currency string, paid_amount double, "
    "paid_taxes_currency string, paid_taxes_amount double"
)


def test_losses_carry_over_and_small_sales_use_none_up(spark):
    # one share bought at 100 for each sale; (month, quantity sold, price)
    sales = [(1, 10, 70.0), (2, 10, 150.0), (3, 300, 101.0), (4, 300, 102.0), (6, 10, 90.0)]
    rows = [(1, "AAA", date(2023, 12, 1), 0, 1000.0, 100.0, 0.0)] + [(1, "AAA", date(2024, m, 5), m, -float(q), p, 0.0) for m, q, p in sales]
    found = tax.stock_gains_tax(cb.cost_basis(spark.createDataFrame(rows, TRADE)), 20_000.0, 0.15).orderBy("month").collect()
    assert [(r.month.month, r.profit, r.taxable, r.loss_carried) for r in found] == [
        (1, -300.0, 0.0, 300.0), (2, 500.0, 0.0, 300.0), (3, 300.0, 0.0, 0.0), (4, 600.0, 600.0, 0.0), (6, -100.0, 0.0, 100.0),
    ]
    assert [r.tax for r in found] == pytest.approx([0, 0, 0, 90, 0])


def test_tax_return_sections(spark):
    rows = [(1, "AAA", date(2023, 5, 1), 1, 10.5, 4.0, 0.0), (1, "AAA", date(2024, 5, 1), 2, -10.5, 6.0, 1.0), (1, "BBB", date(2025, 1, 1), 3, 5.0, 2.0, 0.0)]
    seeds = spark.createDataFrame([(1, "CCC", 3.0, 2.0), (2, "CCC", 3.0, -1.0)], SEED)
    income = spark.createDataFrame([(1, date(2024, 3, 1), "AAA", "JCP", 2.0), (1, date(2024, 4, 1), "AAA", "JCP", None), (1, date(2023, 4, 1), "AAA", "JCP", 9.0)],
                                   "portfolio_id long, date date, ticker string, type string, value double")
    found = tax.tax_return(cb.cost_basis(spark.createDataFrame(rows, TRADE), seeds), seeds, income, 2024).collect()
    assert {(r.section, r.type, r.ticker): (r.discrimination, r.value_old, r.value_current) for r in found} == {
        ("holding", None, "AAA"): ("AAA - 0 ações emitidas", 42.0, 0.0), ("holding", None, "CCC"): ("CCC - 2 ações emitidas", 6.0, 6.0),
        ("income", "JCP", "AAA"): (None, None, 2.0), ("profit", None, "AAA"): (None, None, 20.0),
    }


def test_coins_cost_what_was_paid_for_them(spark):
    swaps = [
        (1, date(2023, 1, 2), "ETH", 2.0, "BRL", 100.0, "ETH", 0.5),  # 50 a coin, a quarter gone as fee
        (1, date(2024, 1, 2), "ETH", 0.5, "USDT", 10.0, None, None),  # 10 dollars at 5 reais
        (1, date(2024, 2, 1), "BTC", 1.0, "ETH", 1.0, None, None),  # one ETH is worth 30 dollars
        (1, date(2024, 3, 1), "SOL", 4.0, None, 0.0, None, None),  # given
        (1, date(2025, 3, 1), "SOL", 4.0, "BRL", 9.0, None, None),
        (1, None, "SOL", 7.0, "BRL", 9.0, None, None),
    ]
    quotes = [(date(2024, 1, 1), "USD", "BRL", 5.0), (date(2024, 2, 5), "ETH", "USDT", 30.0), (date(2024, 1, 1), "ETH", "USDT", None)]
    rewards = spark.createDataFrame([(1, date(2024, 5, 1), "SOL", 1.0)], "user_id long, date date, currency string, earning_amount double")
    found = tax.crypto_declaration(spark.createDataFrame(swaps, SWAP), rewards, spark.createDataFrame(quotes, QUOTE), 2024).collect()
    assert {r.coin: tuple(r)[2:] for r in found} == {"ETH": (1.5, 75.0, 1.0, 62.5), "BTC": (0.0, 0.0, 1.0, 150.0), "SOL": (0.0, 0.0, 5.0, 0.0)}


def test_health_and_projection(spark):
    returns = spark.createDataFrame([(1, date(2024, m, 1), r) for m, r in ((2, 0.5), (3, -0.5), (4, 0.2))] + [(2, date(2024, 2, 1), 0.1)], "portfolio_id long, month date, return double")
    health = performance.portfolio_health(returns)
    found = {r.portfolio_id: r for r in health.collect()}
    assert (found[1].months, found[1].total_return, found[1].max_drawdown) == (3, pytest.approx(-0.1), pytest.approx(0.5))
    assert found[2].volatility is None and found[1].volatility == pytest.approx(12**0.5 * 0.5131601)
    valued = spark.createDataFrame([(2, 5.0, 100.0), (2, 1.0, None), (2, -1.0, -7.0)], "portfolio_id long, quantity double, market_value double")
    trades = spark.createDataFrame([(2, "AAA", date(2023, 11, 1), 1, 12.0, 2.0, 0.0), (2, "AAA", date(2023, 10, 31), 2, 12.0, 9.0, 0.0)], TRADE)
    ahead = {r.horizon: r for r in performance.wealth_projection(health, valued, trades, "2024-10-01").where("portfolio_id = 2").collect()}
    assert ahead["end_of_year"].months_ahead == 2 and ahead["end_of_year"].projected_value == pytest.approx((100 * 1.1 + 2) * 1.1 + 2)
    december = performance.wealth_projection(health, valued, trades, "2024-12-01").where("horizon = 'end_of_year' and portfolio_id = 2").first()
    assert (december.months_ahead, december.projected_value) == (0, 100.0)


def test_suspect_prices(spark):
    quotes = spark.createDataFrame([(date(2024, 1, 1), "AAA", "BRL", 10.0), (date(2024, 1, 5), "AAA", "BRL", 0.0), (date(2024, 1, 4), "AAA", "USD", 1.0)], QUOTE)
    prices = [(1, 20.0), (2, 20.1), (8, 4.9), (9, 99.0), (9, 0.0), (5, -1.0)]  # (day of January, price)
    trades = spark.createDataFrame([(1, "AAA", date(2024, 1, day), i, 1.0, price, 0.0) for i, (day, price) in enumerate(prices)], TRADE)
    found = {r.seq: (r.reason, r.quote) for r in performance.suspect_prices(trades, quotes, 2.0, 7).collect()}
    assert found == {1: ("too_high", 10.0), 2: ("too_low", 10.0), 4: ("no_price", None), 5: ("no_price", 10.0)}


def test_tasks_of_the_crypto_declaration_follow_the_ledger(spark, tables_small, monkeypatch):
    monkeypatch.setattr(lg, "LEGS_PER_TASK", 100)
    tasks = str(lg.tasks_for(ledger_plans.legs(spark, tables_small)))
    plan = tax_plans.crypto_declaration(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    by_coin = re.findall(r"Exchange hashpartitioning\(user_id#\d+L, coin#\d+.*?, (\d+)\)", plan)
    assert int(tasks) > 8 and len(by_coin) >= 4 and set(by_coin) == {tasks}
