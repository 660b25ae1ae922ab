"""Performance jobs: portfolio health, where wealth is heading, and trades to check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.operators import performance, valuation
from costbook.plans import positions, quotes
from costbook.plans.valuation import FIRST_MONTH, LAST_MONTH, MARKET_VALUE_SQL, MONTHLY_CTES, market_value

PORTFOLIO_HEALTH_SQL = f"""{MONTHLY_CTES},
returns AS (
    SELECT h.portfolio_id, b.month, sum(h.quantity * b.value) / sum(h.quantity * a.value) - 1 AS r
    FROM held h JOIN levels a ON a.asset = h.ticker AND a.currency = 'BRL' AND a.month = h.month
    JOIN levels b ON b.asset = h.ticker AND b.currency = 'BRL' AND b.month = h.month + INTERVAL 1 MONTH
    GROUP BY h.portfolio_id, b.month HAVING sum(h.quantity * a.value) <> 0
),
grown AS (SELECT *, product(1 + r) OVER (PARTITION BY portfolio_id ORDER BY month) AS level FROM returns),
falls AS (SELECT *, 1 - level / greatest(1, max(level) OVER (PARTITION BY portfolio_id ORDER BY month)) AS fall FROM grown)
SELECT portfolio_id, count(*) AS months, arg_max(level, month) - 1 AS total_return, stddev_samp(r) * sqrt(12) AS volatility, max(fall) AS max_drawdown
FROM falls GROUP BY portfolio_id
"""


def portfolio_health(spark: SparkSession, tables_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Return by price alone, volatility and deepest fall of every portfolio, from monthly returns."""
    holdings = valuation.monthly_holdings(positions.scanned_trades(spark, tables_dir), positions.seeds(spark, tables_dir), first, last)
    return performance.portfolio_health(performance.monthly_returns(holdings, quotes.current_quotes(spark, tables_dir), first, last))


WEALTH_PROJECTION_SQL = f"""
WITH health AS ({PORTFOLIO_HEALTH_SQL}),
worth AS (SELECT portfolio_id, sum(market_value) AS worth FROM ({MARKET_VALUE_SQL}) WHERE quantity > 0 GROUP BY ALL),
added AS (
    SELECT portfolio_id, sum(price * quantity) / 12 AS added FROM ({positions.READ_TRADE_SHEET_SQL})
    WHERE date BETWEEN DATE '2024-08-01' AND DATE '2025-07-31' GROUP BY ALL
),
horizons(horizon, months_ahead) AS (VALUES ('end_of_year', 5), ('3_years', 36), ('5_years', 60), ('10_years', 120)),
known AS (
    SELECT portfolio_id, horizon, months_ahead, coalesce(worth, 0) AS v, pow(1 + total_return, 1 / months) - 1 AS g, coalesce(added, 0) AS c
    FROM health LEFT JOIN worth USING (portfolio_id) LEFT JOIN added USING (portfolio_id) CROSS JOIN horizons
)
SELECT portfolio_id, horizon, months_ahead, v AS current_value, g AS growth, c AS contribution,
       v * pow(1 + g, months_ahead) + c * CASE WHEN g = 0 THEN months_ahead ELSE (pow(1 + g, months_ahead) - 1) / g END AS projected_value
FROM known
"""


def wealth_projection(spark: SparkSession, tables_dir: str, month: str = LAST_MONTH) -> DataFrame:
    """Every portfolio's projected value at the end of the year and 3, 5 and 10 years after ``month`` (its first day)."""
    today = spark.range(1).select(F.last_day(F.lit(month).cast("date")).cast("string")).first()[0]
    return performance.wealth_projection(
        portfolio_health(spark, tables_dir, last=month), market_value(spark, tables_dir, today), positions.clean_trades(spark, tables_dir), month
    )


SUSPECT_PRICES_SQL = f"""
WITH quotes AS (SELECT * FROM ({quotes.INGEST_QUOTES_SQL}) WHERE currency = 'BRL' AND value > 0),
compared AS (
    SELECT t.portfolio_id, t.seq, t.ticker, t.date, t.quantity, t.price,
           CASE WHEN t.date - q.date <= 7 THEN q.date END AS quote_date, CASE WHEN t.date - q.date <= 7 THEN q.value END AS quote
    FROM ({positions.READ_TRADE_SHEET_SQL}) t ASOF LEFT JOIN quotes q ON t.ticker = q.asset AND t.date >= q.date
)
SELECT *, CASE WHEN price <= 0 THEN 'no_price' WHEN price > quote * 2 THEN 'too_high' WHEN price < quote / 2 THEN 'too_low' END AS reason
FROM compared WHERE reason IS NOT NULL
"""


def suspect_prices(spark: SparkSession, tables_dir: str, factor: float = 2.0, days: int = 7) -> DataFrame:
    """Hand-typed trades whose price can't be right, by the ticker's market quote of up to ``days`` days before."""
    return performance.suspect_prices(positions.clean_trades(spark, tables_dir), quotes.current_quotes(spark, tables_dir), factor, days)
