"""Tax jobs: the year's return sheet, tax on stock sales and coins at cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from costbook.operators import tax
from costbook.operators.ledger import tasks_for
from costbook.plans import dividends, ledger, positions, quotes
from costbook.plans.sql_parts import COST_BASIS_CTES
from costbook.session import new_run_dir
from costbook.sources.store import read_report_csv, write_report_csv

DEFAULT_YEAR = 2024

TAX_RETURN_SQL = f"""
WITH RECURSIVE {COST_BASIS_CTES},
states AS (
    SELECT portfolio_id, ticker, date, seq, avg_price, current_quantity FROM cb
    UNION ALL SELECT portfolio_id, ticker, DATE '0001-01-01', -1, sa, sn FROM seeds
),
held AS (
    SELECT portfolio_id, ticker,
           greatest(coalesce(arg_max(current_quantity, (date, seq)) FILTER (date < DATE '{DEFAULT_YEAR}-01-01'), 0), 0) AS n_old,
           coalesce(arg_max(avg_price, (date, seq)) FILTER (date < DATE '{DEFAULT_YEAR}-01-01'), 0) AS a_old,
           greatest(coalesce(arg_max(current_quantity, (date, seq)) FILTER (date <= DATE '{DEFAULT_YEAR}-12-31'), 0), 0) AS n,
           coalesce(arg_max(avg_price, (date, seq)) FILTER (date <= DATE '{DEFAULT_YEAR}-12-31'), 0) AS a
    FROM states GROUP BY ALL
)
SELECT portfolio_id, 'holding' AS section, CAST(NULL AS VARCHAR) AS type, ticker,
       ticker || ' - ' || CAST(trunc(n) AS BIGINT) || ' ações emitidas' AS discrimination, n_old * a_old AS value_old, n * a AS value_current
FROM held WHERE n_old > 0 OR n > 0
UNION ALL
SELECT portfolio_id, 'income', type, ticker, NULL, NULL, sum(coalesce(value, 0))
FROM ({dividends.INGEST_DIVIDENDS_SQL}) WHERE year(date) = {DEFAULT_YEAR} GROUP BY portfolio_id, type, ticker
UNION ALL
SELECT portfolio_id, 'profit', NULL, ticker, NULL, NULL, sum(-quantity * (price - avg_price) - taxes)
FROM cb WHERE quantity < 0 AND year(date) = {DEFAULT_YEAR} GROUP BY portfolio_id, ticker
"""

RETURN_SCHEMA = StructType(
    [
        StructField("portfolio_id", LongType()),
        StructField("section", StringType()),
        StructField("type", StringType()),
        StructField("ticker", StringType()),
        StructField("discrimination", StringType()),
        StructField("value_old", DoubleType()),
        StructField("value_current", DoubleType()),
    ]
)


def tax_return(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, csv_path: str | None = None) -> DataFrame:
    """The year's tax return sheet of every portfolio, written as CSV with a header and read back.

    The CSV goes to ``csv_path`` (by default a run folder in the shared
    folder) and is replaced on rerun.
    """
    sheet = tax.tax_return(
        positions.scanned_trades(spark, tables_dir), positions.seeds(spark, tables_dir), dividends.current_income(spark, tables_dir), year
    )
    path = csv_path or f"{new_run_dir(spark, 'tax_return')}/tax_return.csv"
    write_report_csv(sheet.select(*RETURN_SCHEMA.fieldNames()), path)
    return read_report_csv(spark, path, RETURN_SCHEMA)


STOCK_GAINS_TAX_SQL = f"""
WITH RECURSIVE {COST_BASIS_CTES},
months AS (
    SELECT portfolio_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(price * -quantity) AS sales,
           sum(-quantity * (price - avg_price) - taxes) AS profit
    FROM cb WHERE quantity < 0 GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY month) AS k FROM months),
settled(portfolio_id, k, taxable, loss) AS (
    SELECT DISTINCT portfolio_id, CAST(0 AS BIGINT), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM numbered
    UNION ALL
    SELECT n.portfolio_id, n.k, CASE WHEN n.profit > 0 AND n.sales > 20000 THEN greatest(n.profit - s.loss, 0) ELSE 0 END,
           CASE WHEN n.profit < 0 THEN s.loss - n.profit WHEN n.sales <= 20000 THEN s.loss ELSE greatest(s.loss - n.profit, 0) END
    FROM settled s JOIN numbered n ON n.portfolio_id = s.portfolio_id AND n.k = s.k + 1
)
SELECT n.portfolio_id, n.month, n.sales, n.profit, s.taxable, s.taxable * 0.15 AS tax, s.loss AS loss_carried
FROM numbered n JOIN settled s USING (portfolio_id, k)
"""


def stock_gains_tax(spark: SparkSession, tables_dir: str, exempt: float = 20_000.0, rate: float = 0.15) -> DataFrame:
    """Monthly tax due on each portfolio's stock sales, with small sales exempt and losses carried forward."""
    return tax.stock_gains_tax(positions.scanned_trades(spark, tables_dir), exempt, rate)


CRYPTO_DECLARATION_SQL = f"""
WITH RECURSIVE quotes AS (SELECT * FROM ({quotes.INGEST_QUOTES_SQL}) WHERE value IS NOT NULL),
swaps AS (SELECT row_number() OVER () AS row, * FROM ({ledger.APPLY_CORRECTIONS_SQL}) WHERE date <= DATE '{DEFAULT_YEAR}-12-31'),
in_dollars AS (SELECT asset, date, value FROM quotes WHERE currency = 'USDT'),
in_reais AS (SELECT date, value FROM quotes WHERE asset = 'USD' AND currency = 'BRL'),
rates AS (
    SELECT s.*, coalesce(r.value, (SELECT arg_min(value, date) FROM in_reais)) AS reais,
           coalesce(d.value, f.value) AS dollars
    FROM swaps s ASOF LEFT JOIN in_reais r ON s.date >= r.date
    ASOF LEFT JOIN in_dollars d ON s.paid_currency = d.asset AND s.date >= d.date
    LEFT JOIN (SELECT asset, arg_min(value, date) AS value FROM in_dollars GROUP BY asset) f ON s.paid_currency = f.asset
),
costs AS (
    SELECT *, CASE WHEN paid_currency IS NULL THEN 0
                   WHEN paid_currency = 'BRL' THEN paid_amount
                   WHEN paid_currency = 'USDT' THEN paid_amount * reais
                   WHEN received_currency = 'USDT' THEN received_amount * reais
                   ELSE paid_amount * dollars * reais END AS cost
    FROM rates
),
moves AS (
    SELECT user_id, date, received_currency AS coin, received_amount AS bought, 0 AS spent, cost FROM costs
    UNION ALL SELECT user_id, date, paid_currency, 0, paid_amount, 0 FROM swaps
    UNION ALL SELECT user_id, date, paid_taxes_currency, 0, paid_taxes_amount, 0 FROM swaps
    UNION ALL SELECT user_id, date, currency, earning_amount, 0, 0 FROM ({ledger.EARN_REWARDS_SQL}) WHERE date <= DATE '{DEFAULT_YEAR}-12-31'
),
days AS (
    SELECT user_id, coin, date, sum(coalesce(bought, 0)) AS bought, sum(coalesce(spent, 0)) AS spent, sum(coalesce(cost, 0)) AS cost,
           row_number() OVER (PARTITION BY user_id, coin ORDER BY date) AS k
    FROM moves WHERE coin <> 'BRL' GROUP BY user_id, coin, date
),
scan(user_id, coin, k, date, a, n) AS (
    SELECT DISTINCT user_id, coin, CAST(0 AS BIGINT), DATE '0001-01-01', CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM days
    UNION ALL
    SELECT d.user_id, d.coin, d.k, d.date,
           CASE WHEN d.bought <= 0 THEN s.a WHEN round(s.n + d.bought, 8) > 0 THEN (s.a * s.n + d.cost) / round(s.n + d.bought, 8) ELSE 0 END,
           round(round(s.n + d.bought, 8) - d.spent, 8)
    FROM scan s JOIN days d ON d.user_id = s.user_id AND d.coin = s.coin AND d.k = s.k + 1
),
held AS (
    SELECT user_id, coin,
           greatest(coalesce(arg_max(n, date) FILTER (date < DATE '{DEFAULT_YEAR}-01-01'), 0), 0) AS quantity_old,
           coalesce(arg_max(a, date) FILTER (date < DATE '{DEFAULT_YEAR}-01-01'), 0) AS a_old,
           greatest(arg_max(n, date), 0) AS quantity_current, arg_max(a, date) AS a
    FROM scan GROUP BY ALL
)
SELECT user_id, coin, quantity_old, a_old * quantity_old AS cost_old, quantity_current, a * quantity_current AS cost_current
FROM held WHERE quantity_old > 0 OR quantity_current > 0
"""


def crypto_declaration(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every owner's coins at acquisition cost in reais on both year ends."""
    return tax.crypto_declaration(
        ledger.current_swaps(spark, tables_dir), ledger.earn_rewards(spark, tables_dir), quotes.current_quotes(spark, tables_dir), year,
        tasks_for(ledger.legs(spark, tables_dir)),
    )
