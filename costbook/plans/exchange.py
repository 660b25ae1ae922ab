"""Second-exchange jobs: fiat deposits and order fills as swaps.

Reads ``fiat_postings`` and ``order_fills``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costbook.sources import exchange as ex
from costbook.sources.store import stamp_processed_at as _stamp
from costbook.sources.tables import read_table

EXCHANGE_DEPOSITS_SQL = """
SELECT posting_id, account_id,
       CAST(try_strptime(left(posting_datetime, 10), '%Y-%m-%d') AS DATE) AS deposit_date,
       cr AS value_brl, 'coinext' AS exchange_name
FROM fiat_postings
"""


def exchange_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fiat postings as deposit rows."""
    return ex.exchange_deposits(read_table(spark, tables_dir, "fiat_postings"))


# Longest known quote suffix that leaves a non-empty base, else a three-character split.
_QUOTE_SQL = """CASE
    WHEN suffix(instrument, 'USDT') AND length(instrument) > 4 THEN 'USDT'
    WHEN suffix(instrument, 'USDC') AND length(instrument) > 4 THEN 'USDC'
    WHEN suffix(instrument, 'BRL') AND length(instrument) > 3 THEN 'BRL'
    WHEN suffix(instrument, 'BTC') AND length(instrument) > 3 THEN 'BTC'
    WHEN suffix(instrument, 'ETH') AND length(instrument) > 3 THEN 'ETH'
    ELSE substr(instrument, 4) END"""

SPLIT_INSTRUMENT_SQL = f"""
SELECT instrument, left(instrument, length(instrument) - length(quote)) AS base, quote
FROM (SELECT DISTINCT instrument, {_QUOTE_SQL} AS quote FROM order_fills)
"""


def split_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct instrument with its base and quote currency."""
    return ex.split_instruments(read_table(spark, tables_dir, "order_fills"))


REPAIR_SYMBOLS_SQL = """
SELECT trans_report_id,
       CASE b WHEN 'DOG' THEN 'DOGE' WHEN 'LIN' THEN 'LINK' ELSE b END AS received_currency,
       CASE b WHEN 'DOG' THEN 'DOGE' WHEN 'LIN' THEN 'LINK' ELSE b END AS paid_taxes_currency,
       CASE q WHEN 'EBRL' THEN 'BRL' WHEN 'KBRL' THEN 'BRL' ELSE q END AS paid_currency
FROM (SELECT trans_report_id, left(instrument, 3) AS b, substr(instrument, 4) AS q
      FROM order_fills WHERE side = 'Buy')
"""


def repair_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy fills under the naive three-character split, with its whole-value fixes."""
    return ex.repair_symbols(read_table(spark, tables_dir, "order_fills"))


FILLS_AS_SWAPS_SQL = f"""
WITH f AS (
    SELECT *, left(instrument, length(instrument) - length(quote)) AS base
    FROM (SELECT *, {_QUOTE_SQL} AS quote FROM order_fills WHERE side IN ('Buy', 'Sell'))
)
SELECT account_id, trans_report_datetime AS id,
       CAST(try_strptime(left(trans_report_datetime, 10), '%Y-%m-%d') AS DATE) AS date,
       CASE WHEN side = 'Buy' THEN base_settlement_amount ELSE notional END AS received_amount,
       fee AS paid_taxes_amount,
       CASE WHEN side = 'Buy' THEN notional ELSE abs(base_settlement_amount) END AS paid_amount,
       CASE WHEN side = 'Buy' THEN base ELSE quote END AS received_currency,
       CASE WHEN side = 'Buy' THEN base ELSE quote END AS paid_taxes_currency,
       CASE WHEN side = 'Buy' THEN quote ELSE base END AS paid_currency,
       'coinext' AS exchange_name, trans_report_id
FROM f
"""


def fills_as_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One swap row per Buy or Sell fill."""
    return ex.fills_as_swaps(read_table(spark, tables_dir, "order_fills"))


MERGE_FILLS_SQL = f"""
WITH s AS ({FILLS_AS_SWAPS_SQL})
SELECT account_id, id, date, sum(received_amount) AS received_amount,
       sum(paid_taxes_amount) AS paid_taxes_amount, sum(paid_amount) AS paid_amount,
       received_currency, paid_taxes_currency, paid_currency, exchange_name
FROM s GROUP BY account_id, id, date, received_currency, paid_taxes_currency, paid_currency, exchange_name
"""


def merge_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial fills of one moment summed into one swap."""
    return ex.merge_fills(fills_as_swaps(spark, tables_dir))


def stamp_processed_at(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Fiat postings with one run timestamp on every row (``run_ts``, default now)."""
    postings = read_table(spark, tables_dir, "fiat_postings").select("posting_id")
    return _stamp(postings, run_ts)
