"""Text-cleaning jobs: every distinct raw value of a column with its parsed value.

These make the cleaning rules auditable on real exports: one row per distinct
text, so a reviewer sees exactly how each spelling is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.functions import dates, money
from costbook.plans.sql_parts import money_sql
from costbook.sources import sheets
from costbook.sources.quotes import BIDS_SCHEMA, CANDLES_SCHEMA
from costbook.sources.tables import read_table

CLEAN_MONEY_SQL = f"SELECT DISTINCT price AS text, {money_sql('price')} AS value FROM trade_sheet"


def clean_money(spark: SparkSession, tables_dir: str, on_error: float | None = 0.0) -> DataFrame:
    """Each distinct price text of the trade sheet with its value (unparseable: 0)."""
    texts = read_table(spark, tables_dir, "trade_sheet").select(F.col("price").alias("text")).distinct()
    return texts.select("text", money.clean_money("text", on_error).alias("value"))


CLEAN_ACCOUNTING_QUANTITY_SQL = r"""
SELECT text,
       CASE WHEN regexp_matches(t, '^\(([0-9]+)\)$') THEN -CAST(regexp_extract(t, '^\(([0-9]+)\)$', 1) AS BIGINT)
            WHEN regexp_matches(t, '^-?[0-9]+$') THEN TRY_CAST(t AS BIGINT)
       END AS value
FROM (SELECT DISTINCT qtde AS text, replace(trim(qtde), '.', '') AS t FROM legacy_trades)
"""


def clean_accounting_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct legacy share count with its whole value."""
    texts = read_table(spark, tables_dir, "legacy_trades").select(F.col("qtde").alias("text")).distinct()
    return texts.select("text", money.clean_accounting_quantity("text").alias("value"))


CLEAN_PREFIXED_AMOUNT_SQL = r"""
WITH texts AS (
    SELECT preco AS text FROM legacy_trades UNION SELECT taxas FROM legacy_trades
),
parts AS (
    SELECT text, regexp_replace(replace(trim(text), 'R$', ''), '\s', '', 'g') AS body FROM texts
)
SELECT text,
       CASE WHEN body = '-' THEN 0.0
            WHEN regexp_matches(replace(replace(body, '.', ''), ',', '.'), '^-?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(replace(replace(body, '.', ''), ',', '.') AS DOUBLE)
       END AS value
FROM parts
"""


def clean_prefixed_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct legacy price or fee text with its value."""
    legacy = read_table(spark, tables_dir, "legacy_trades")
    texts = legacy.select(F.col("preco").alias("text")).union(legacy.select(F.col("taxas").alias("text")))
    return texts.distinct().select("text", money.clean_prefixed_amount("text").alias("value"))


CLEAN_PTBR_NUMBER_SQL = r"""
SELECT text,
       CASE WHEN regexp_matches(n, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(n AS DOUBLE) END AS value
FROM (SELECT DISTINCT valor_operacao AS text,
             replace(replace(trim(valor_operacao), '.', ''), ',', '.') AS n FROM legacy_trades)
"""


def clean_ptbr_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct legacy operation value with its pt-BR reading."""
    texts = read_table(spark, tables_dir, "legacy_trades").select(F.col("valor_operacao").alias("text")).distinct()
    return texts.select("text", money.clean_ptbr_number("text").alias("value"))


CLEAN_DATES_SQL = """
SELECT DISTINCT 'yyyy-MM-dd HH:mm:ss' AS format, utc_time AS text,
       CAST(try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS value
FROM ledger_legs WHERE utc_time IS NOT NULL
UNION
SELECT DISTINCT 'yy-MM-dd HH:mm:ss', date_utc,
       CAST(try_strptime('20' || date_utc, '%Y-%m-%d %H:%M:%S') AS DATE)
FROM withdrawals WHERE date_utc IS NOT NULL
UNION
SELECT DISTINCT 'd/M/yyyy', date, CAST(try_strptime(date, '%d/%m/%Y') AS DATE)
FROM trade_sheet WHERE date IS NOT NULL
UNION
SELECT DISTINCT 'iso8601', trans_report_datetime,
       CAST(try_strptime(left(trans_report_datetime, 10), '%Y-%m-%d') AS DATE)
FROM order_fills WHERE trans_report_datetime IS NOT NULL
"""


def clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct date text of the four export layouts with its date.

    ``format`` names the layout: ledger times, two-digit-year withdrawal
    times, day-first sheet dates and ISO 8601 fill times.
    """
    sources = [
        ("ledger_legs", "utc_time", dates.LEDGER_TIME_FORMAT, dates.parse_ledger_time),
        ("withdrawals", "date_utc", dates.WITHDRAWAL_TIME_FORMAT, dates.parse_two_digit_year_time),
        ("trade_sheet", "date", dates.DAY_FIRST_FORMAT, dates.parse_day_first),
        ("order_fills", "trans_report_datetime", dates.ISO_8601, dates.parse_iso_written_date),
    ]
    parts = []
    for table, column, label, parse in sources:
        texts = read_table(spark, tables_dir, table).select(F.col(column).alias("text"))
        texts = texts.where(F.col("text").isNotNull()).distinct()
        parts.append(texts.select(F.lit(label).alias("format"), "text", parse("text").alias("value")))
    return reduce(DataFrame.unionByName, parts)


EPOCH_DATES_SQL = """
WITH bids AS (
    SELECT DISTINCT 'seconds' AS unit, TRY_CAST(e.timestamp AS BIGINT) AS epoch
    FROM (SELECT unnest(from_json(payload, '[{"bid":"VARCHAR","timestamp":"VARCHAR"}]')) AS e
          FROM quote_payloads WHERE provider = 'fx_bids')
),
candles AS (
    SELECT DISTINCT 'milliseconds' AS unit, TRY_CAST(e[1] AS BIGINT) AS epoch
    FROM (SELECT unnest(from_json(payload, '[["VARCHAR"]]')) AS e FROM quote_payloads WHERE provider = 'klines')
),
epochs AS (
    SELECT unit, epoch, CAST(floor(epoch / 86400) AS INTEGER) AS days FROM bids WHERE epoch IS NOT NULL
    UNION ALL
    SELECT unit, epoch, CAST(floor(epoch / 86400000) AS INTEGER) FROM candles WHERE epoch IS NOT NULL
)
SELECT unit, epoch, DATE '1970-01-01' + days AS date, CAST(days AS BIGINT) * 86400000 AS start_ms FROM epochs
"""


def epoch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct epoch of the bid and candle payloads with its UTC date and midnight in ms."""
    payloads = read_table(spark, tables_dir, "quote_payloads")
    bids = payloads.where(F.col("provider") == "fx_bids").select(
        F.lit("seconds").alias("unit"),
        F.explode(F.from_json("payload", BIDS_SCHEMA)).alias("e"),
    ).select("unit", F.col("e.timestamp").try_cast("long").alias("epoch"))
    candles = payloads.where(F.col("provider") == "klines").select(
        F.lit("milliseconds").alias("unit"),
        F.explode(F.from_json("payload", CANDLES_SCHEMA)).alias("e"),
    ).select("unit", F.get(F.col("e"), 0).try_cast("long").alias("epoch"))
    epochs = bids.unionByName(candles).where(F.col("epoch").isNotNull()).distinct()
    day = F.when(F.col("unit") == "seconds", dates.epoch_seconds_to_date("epoch")).otherwise(
        dates.epoch_ms_to_date("epoch")
    )
    return epochs.select("unit", "epoch", day.alias("date")).withColumn(
        "start_ms", dates.date_to_epoch_ms("date")
    )


READ_LEGACY_SHEET_SQL = r"""
SELECT portfolio_id, CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS date, papel AS ticker,
       CASE WHEN regexp_matches(q, '^\(([0-9]+)\)$') THEN -CAST(regexp_extract(q, '^\(([0-9]+)\)$', 1) AS BIGINT)
            WHEN regexp_matches(q, '^-?[0-9]+$') THEN TRY_CAST(q AS BIGINT) END AS quantity,
       CASE WHEN pb = '-' THEN 0.0
            WHEN regexp_matches(replace(replace(pb, '.', ''), ',', '.'), '^-?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(replace(replace(pb, '.', ''), ',', '.') AS DOUBLE) END AS price,
       CASE WHEN tb = '-' THEN 0.0
            WHEN regexp_matches(replace(replace(tb, '.', ''), ',', '.'), '^-?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(replace(replace(tb, '.', ''), ',', '.') AS DOUBLE) END AS taxes
FROM (
    SELECT *, replace(trim(qtde), '.', '') AS q,
           regexp_replace(replace(trim(preco), 'R$', ''), '\s', '', 'g') AS pb,
           regexp_replace(replace(trim(taxas), 'R$', ''), '\s', '', 'g') AS tb
    FROM legacy_trades WHERE data IS NOT NULL AND trim(data) <> ''
)
"""


def read_legacy_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades of the legacy Portuguese sheet (headers checked first)."""
    return sheets.read_legacy_sheet(read_table(spark, tables_dir, "legacy_trades"))
