"""Valuation jobs: holdings at the stored daily quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.operators import cost_basis as cb
from costbook.operators import valuation
from costbook.plans import dividends, ledger, positions, quotes
from costbook.plans.sql_parts import COST_BASIS_CTES

DEFAULT_DATE = "2025-07-31"
FIRST_MONTH, LAST_MONTH = "2020-01-01", "2025-07-01"
BENCHMARKS = (("IDXB", "BRL"), ("IDXW", "USD"), ("CDI", "prc"))

MARKET_VALUE_SQL = f"""
WITH RECURSIVE {COST_BASIS_CTES},
quotes AS (SELECT * FROM ({quotes.INGEST_QUOTES_SQL}) WHERE value IS NOT NULL),
states AS (
    SELECT portfolio_id, ticker, date, seq, avg_price, current_quantity FROM cb
    UNION ALL SELECT portfolio_id, ticker, DATE '0001-01-01', -1, sa, sn FROM seeds
),
held AS (
    SELECT portfolio_id, ticker, arg_max(avg_price, (date, seq)) AS avg_price, arg_max(current_quantity, (date, seq)) AS quantity
    FROM states WHERE date <= DATE '{DEFAULT_DATE}' GROUP BY ALL
),
prices AS (
    SELECT asset AS ticker, max(date) AS quote_date, arg_max(value, date) AS price
    FROM quotes WHERE currency = 'BRL' AND date <= DATE '{DEFAULT_DATE}' GROUP BY ALL
)
SELECT portfolio_id, ticker, quantity, avg_price, avg_price * quantity AS cost, quote_date, price, price * quantity AS market_value
FROM held LEFT JOIN prices USING (ticker) WHERE quantity <> 0
"""


def market_value(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE, currency: str = valuation.HOME_CURRENCY
) -> DataFrame:
    """Every position open on ``date`` at its latest stored quote, beside what it cost."""
    opening = positions.seeds(spark, tables_dir)
    trades = positions.clean_trades(spark, tables_dir).where(F.col("date") <= F.lit(date).cast("date"))
    latest = cb.latest_position(cb.cost_basis(trades, opening), opening)
    return valuation.market_value(latest, quotes.current_quotes(spark, tables_dir), date, currency)


PROFIT_SUMMARY_SQL = f"""
WITH valued AS ({MARKET_VALUE_SQL}),
income AS ({dividends.INGEST_DIVIDENDS_SQL}),
flows AS (
    SELECT portfolio_id, ticker, CASE WHEN quantity > 0 THEN price * quantity ELSE 0 END AS i,
           CASE WHEN quantity < 0 THEN -price * quantity ELSE 0 END AS p, taxes AS f, 0.0 AS d
    FROM ({positions.READ_TRADE_SHEET_SQL}) WHERE date <= DATE '{DEFAULT_DATE}'
    UNION ALL SELECT DISTINCT portfolio_id, ticker, avg_price * current_quantity, 0, 0, 0 FROM position_seeds
    UNION ALL SELECT portfolio_id, ticker, 0, 0, 0, value FROM income WHERE date <= DATE '{DEFAULT_DATE}'
),
totals AS (
    SELECT portfolio_id, ticker, sum(i) AS invested, sum(p) AS proceeds, sum(f) AS fees, coalesce(sum(d), 0.0) AS income FROM flows GROUP BY ALL
),
worth AS (
    SELECT t.*, CASE WHEN v.ticker IS NULL THEN 0.0 ELSE v.market_value END AS market_value
    FROM totals t LEFT JOIN valued v USING (portfolio_id, ticker)
)
SELECT *, market_value + proceeds - invested AS gross_profit, market_value + proceeds - invested - fees AS net_profit,
       market_value + proceeds - invested + income AS profit_with_income,
       CASE WHEN invested > 0 THEN (market_value + proceeds - invested - fees) / invested END AS roi
FROM worth
"""


def profit_summary(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Return on each position up to ``date``: invested, proceeds, fees, income, profits and ROI."""
    by_then = F.col("date") <= F.lit(date).cast("date")
    return valuation.profit_summary(
        positions.clean_trades(spark, tables_dir).where(by_then),
        positions.seeds(spark, tables_dir),
        dividends.current_income(spark, tables_dir).where(by_then),
        market_value(spark, tables_dir, date),
    )


MONTHLY_CTES = f"""
WITH RECURSIVE {COST_BASIS_CTES},
quotes AS (SELECT * FROM ({quotes.INGEST_QUOTES_SQL}) WHERE value IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month, last_day(m) AS month_end FROM range(DATE '{FIRST_MONTH}', DATE '{LAST_MONTH}' + 1, INTERVAL 1 MONTH) r(m)),
states AS (
    SELECT portfolio_id, ticker, date, seq, avg_price, current_quantity FROM cb
    UNION ALL SELECT portfolio_id, ticker, DATE '0001-01-01', -1, sa, sn FROM seeds
),
held AS (
    SELECT * FROM (
        SELECT portfolio_id, ticker, month, month_end, arg_max(avg_price, (date, seq)) AS avg_price, arg_max(current_quantity, (date, seq)) AS quantity
        FROM states JOIN months ON date <= month_end GROUP BY ALL
    ) WHERE quantity > 0
),
levels AS (
    SELECT asset, currency, month, arg_max(value, date) AS value FROM quotes JOIN months ON date <= month_end GROUP BY ALL
)"""

ALLOCATION_SHARES_SQL = f"""{MONTHLY_CTES},
valued AS (
    SELECT h.portfolio_id, h.month AS year_month, h.ticker, l.value * h.quantity AS value
    FROM held h LEFT JOIN levels l ON l.asset = h.ticker AND l.currency = 'BRL' AND l.month = h.month
)
SELECT *, value / nullif(sum(value) OVER (PARTITION BY portfolio_id, year_month), 0) AS share FROM valued
"""


def allocation_shares(
    spark: SparkSession, tables_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Each holding's share of its portfolio's market value at every month's end (months by their first day)."""
    holdings = valuation.monthly_holdings(positions.scanned_trades(spark, tables_dir), positions.seeds(spark, tables_dir), first, last)
    return valuation.allocation_shares(holdings, quotes.current_quotes(spark, tables_dir), first, last)


INDEX_COMPARISON_SQL = f"""{MONTHLY_CTES},
costs AS (SELECT portfolio_id, month, sum(avg_price * quantity) AS cost FROM held GROUP BY ALL),
benchmarks AS (
    SELECT * FROM levels WHERE (asset, currency) IN (('IDXB', 'BRL'), ('IDXW', 'USD'), ('CDI', 'prc'))
),
base AS (
    SELECT portfolio_id, asset, currency, min(month) AS base_month, arg_min(cost, month) AS base_cost, arg_min(value, month) AS base_value
    FROM costs JOIN benchmarks USING (month) WHERE cost > 0 GROUP BY ALL
)
SELECT b.portfolio_id, b.asset, b.currency, l.month, coalesce(c.cost, 0.0) AS cost,
       100 * coalesce(c.cost, 0.0) / b.base_cost AS portfolio_index,
       CASE WHEN b.currency <> 'prc' THEN 100 * l.value / b.base_value
            ELSE 100 * coalesce((SELECT product(1 + q.value / 100) FROM quotes q WHERE q.asset = b.asset AND q.currency = b.currency
                                 AND q.date > last_day(b.base_month) AND q.date <= last_day(l.month)), 1) END AS benchmark_index
FROM base b JOIN benchmarks l ON l.asset = b.asset AND l.currency = b.currency AND l.month >= b.base_month
LEFT JOIN costs c ON c.portfolio_id = b.portfolio_id AND c.month = l.month
"""


def index_comparison(
    spark: SparkSession, tables_dir: str, benchmarks: tuple[tuple[str, str], ...] = BENCHMARKS, last: str = LAST_MONTH
) -> DataFrame:
    """Monthly cost of each portfolio against market indices and the interbank rate, all rebased to 100."""
    holdings = valuation.monthly_holdings(positions.scanned_trades(spark, tables_dir), positions.seeds(spark, tables_dir), FIRST_MONTH, last)
    return valuation.index_comparison(holdings, quotes.current_quotes(spark, tables_dir), list(benchmarks), FIRST_MONTH, last)


CRYPTO_PORTFOLIO_SQL = f"""
WITH quotes AS (SELECT * FROM ({quotes.INGEST_QUOTES_SQL}) WHERE value IS NOT NULL AND date <= DATE '{DEFAULT_DATE}'),
swaps AS (SELECT * FROM ({ledger.APPLY_CORRECTIONS_SQL}) WHERE date <= DATE '{DEFAULT_DATE}'),
moves AS (
    SELECT user_id, received_currency AS coin, received_amount AS change FROM swaps
    UNION ALL SELECT user_id, paid_currency, -paid_amount FROM swaps
    UNION ALL SELECT user_id, paid_taxes_currency, -paid_taxes_amount FROM swaps
    UNION ALL SELECT user_id, currency, earning_amount FROM ({ledger.EARN_REWARDS_SQL}) WHERE date <= DATE '{DEFAULT_DATE}'
),
held AS (SELECT user_id, coin, sum(coalesce(change, 0)) AS quantity FROM moves WHERE coin <> 'BRL' GROUP BY ALL),
bought AS (
    SELECT s.user_id, s.received_currency AS coin, coalesce(s.received_amount, 0) AS received,
           coalesce(s.paid_amount, 0) / CASE WHEN s.paid_currency = 'USDT' THEN 1 ELSE d.value END AS paid
    FROM swaps s ASOF LEFT JOIN (SELECT date, value FROM quotes WHERE asset = 'USD' AND currency = 'BRL') d ON s.date >= d.date
    WHERE s.paid_currency IN ('USDT', 'BRL')
),
means AS (SELECT user_id, coin, sum(paid) / nullif(sum(received), 0) AS mean_price FROM bought WHERE paid IS NOT NULL GROUP BY ALL),
prices AS (SELECT asset AS coin, arg_max(value, date) AS quote FROM quotes WHERE currency = 'USDT' GROUP BY ALL),
valued AS (
    SELECT user_id, coin, quantity, CASE WHEN coin = 'USDT' THEN 1.0 ELSE quote END AS price, quantity * CASE WHEN coin = 'USDT' THEN 1.0 ELSE quote END AS total_value, mean_price
    FROM held LEFT JOIN prices USING (coin) LEFT JOIN means USING (user_id, coin)
)
SELECT *, CASE WHEN total_value > 0 THEN total_value / sum(total_value) FILTER (total_value > 0) OVER (PARTITION BY user_id) END AS allocation FROM valued
"""


def crypto_portfolio(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Each owner's coins on ``date`` after corrections: quantity, price, value, mean purchase price and share."""
    return valuation.crypto_portfolio(
        ledger.current_swaps(spark, tables_dir), ledger.earn_rewards(spark, tables_dir),
        quotes.current_quotes(spark, tables_dir), date,
    )
