"""Income-tax declaration jobs: year-over-year holdings of every position.

Reads ``trade_sheet``. Opening (before 1 January) and closing (on or before
31 December) snapshots come from one conditional aggregate over one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from costbook.operators import holdings as h
from costbook.plans.sql_parts import TRADES_CTE
from costbook.session import new_run_dir
from costbook.sources import sheets
from costbook.sources.store import read_report_csv, write_report_csv
from costbook.sources.tables import read_table

DEFAULT_CUTOFF = dt.date(2024, 12, 31)


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades, _ = sheets.read_trade_sheet(read_table(spark, tables_dir, "trade_sheet"))
    return trades


def _micro_sum(cond: str) -> str:
    return (
        f"coalesce(CAST(sum(CASE WHEN {cond} THEN CAST(floor((price * quantity + taxes) * 1000000 + 0.5) AS BIGINT) "
        f"END) AS DOUBLE), 0) / 1000000.0"
    )


def _cent_sum(cond: str) -> str:
    return (
        f"coalesce(sum(CASE WHEN {cond} THEN CAST(floor((price * quantity + taxes) * 100 + 0.5) AS BIGINT) END), 0)"
    )


HOLDINGS_SNAPSHOT_SQL = f"""
WITH {TRADES_CTE}
SELECT portfolio_id, ticker, sum(quantity) AS quantity,
       {_micro_sum('quantity > 0')} AS invested,
       0.0 - {_micro_sum('true')} AS profit
FROM trades WHERE date <= DATE '2024-12-31' GROUP BY portfolio_id, ticker
"""


def holdings_snapshot(
    spark: SparkSession, tables_dir: str, cutoff: dt.date | str = DEFAULT_CUTOFF, inclusive: bool = True
) -> DataFrame:
    """Quantity, total invested and net cash flow per position up to ``cutoff``."""
    return h.holdings_snapshot(_trades(spark, tables_dir), cutoff, inclusive)


_COMPARISON_CTES = f"""{TRADES_CTE},
cmp AS (
    SELECT portfolio_id, ticker,
           {_micro_sum("date < DATE '2024-01-01' AND quantity > 0")} AS total_invested_old,
           {_micro_sum('quantity > 0')} AS total_invested_current,
           coalesce(sum(CASE WHEN date < DATE '2024-01-01' THEN quantity END), 0.0) AS quantity_old,
           sum(quantity) AS quantity_current,
           0.0 - {_micro_sum("date < DATE '2024-01-01'")} AS profit_old,
           0.0 - {_micro_sum('true')} AS profit_current,
           {_cent_sum("date < DATE '2024-01-01' AND quantity > 0")} AS inv_c_old,
           {_cent_sum('quantity > 0')} AS inv_c_cur,
           0 - {_cent_sum("date < DATE '2024-01-01'")} AS pro_c_old,
           0 - {_cent_sum('true')} AS pro_c_cur
    FROM trades WHERE date <= DATE '2024-12-31' GROUP BY portfolio_id, ticker
),
zeroed AS (
    SELECT portfolio_id, ticker, total_invested_old, total_invested_current, quantity_old, quantity_current,
           CASE WHEN pro_c_old = -inv_c_old THEN 0.0 ELSE profit_old END AS profit_old,
           CASE WHEN pro_c_cur = -inv_c_cur THEN 0.0 ELSE profit_current END AS profit_current,
           inv_c_old, inv_c_cur,
           CASE WHEN pro_c_old = -inv_c_old THEN 0 ELSE pro_c_old END AS pro_c_old,
           CASE WHEN pro_c_cur = -inv_c_cur THEN 0 ELSE pro_c_cur END AS pro_c_cur
    FROM cmp
),
changed AS (
    SELECT * FROM zeroed
    WHERE NOT (inv_c_old = inv_c_cur AND quantity_old = quantity_current AND pro_c_old = pro_c_cur)
)"""

_COMPARISON_SELECT = (
    "portfolio_id, ticker, total_invested_old, total_invested_current, quantity_old, quantity_current, "
    "profit_old, profit_current"
)
_LABEL_SQL = "ticker || ' - ' || CAST(trunc(quantity_current) AS BIGINT) || ' ações emitidas'"

HOLDINGS_COMPARISON_SQL = f"WITH {_COMPARISON_CTES}\nSELECT {_COMPARISON_SELECT} FROM cmp"
ZERO_UNSOLD_PROFIT_SQL = f"WITH {_COMPARISON_CTES}\nSELECT {_COMPARISON_SELECT} FROM zeroed"
CHANGED_HOLDINGS_SQL = f"WITH {_COMPARISON_CTES}\nSELECT {_COMPARISON_SELECT} FROM changed"
DECLARATION_LABEL_SQL = f"WITH {_COMPARISON_CTES}\nSELECT portfolio_id, ticker, {_LABEL_SQL} AS discrimination FROM changed"
ASSET_DECLARATION_SQL = (
    f"WITH {_COMPARISON_CTES}\nSELECT {_COMPARISON_SELECT}, {_LABEL_SQL} AS discrimination FROM changed\n"
    "ORDER BY quantity_current DESC, quantity_old DESC"
)


def holdings_comparison(spark: SparkSession, tables_dir: str, year: int = h.DEFAULT_YEAR) -> DataFrame:
    """Opening and closing holdings of ``year`` side by side."""
    return h.holdings_comparison(_trades(spark, tables_dir), year)


def zero_unsold_profit(spark: SparkSession, tables_dir: str, year: int = h.DEFAULT_YEAR) -> DataFrame:
    """The comparison with profit set to 0 where nothing was sold."""
    return h.zero_unsold_profit(_trades(spark, tables_dir), year)


def changed_holdings(spark: SparkSession, tables_dir: str, year: int = h.DEFAULT_YEAR) -> DataFrame:
    """Positions whose holdings changed over ``year``."""
    return h.changed_holdings(_trades(spark, tables_dir), year)


def declaration_label(spark: SparkSession, tables_dir: str, year: int = h.DEFAULT_YEAR) -> DataFrame:
    """The declaration text of every changed holding."""
    return h.declaration_label(_trades(spark, tables_dir), year)


DECLARATION_SCHEMA = StructType(
    [
        StructField("portfolio_id", LongType()),
        StructField("ticker", StringType()),
        StructField("total_invested_old", DoubleType()),
        StructField("total_invested_current", DoubleType()),
        StructField("quantity_old", DoubleType()),
        StructField("quantity_current", DoubleType()),
        StructField("profit_old", DoubleType()),
        StructField("profit_current", DoubleType()),
        StructField("discrimination", StringType()),
    ]
)


def asset_declaration(
    spark: SparkSession, tables_dir: str, year: int = h.DEFAULT_YEAR, csv_path: str | None = None
) -> DataFrame:
    """The year's declaration table, written as CSV with a header and returned as written.

    The CSV goes to ``csv_path`` (by default a run folder in the shared
    folder) and is replaced on rerun. The returned frame is read back from
    it, so the table is computed once.
    """
    table = h.asset_declaration(_trades(spark, tables_dir), year)
    path = csv_path or f"{new_run_dir(spark, 'asset_declaration')}/asset_declaration.csv"
    write_report_csv(table, path)
    return read_report_csv(spark, path, DECLARATION_SCHEMA).orderBy(
        F.col("quantity_current").desc(), F.col("quantity_old").desc(), "portfolio_id", "ticker"
    )
