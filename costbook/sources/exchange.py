"""Exports of the second exchange: order fills and fiat postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from costbook.functions.dates import parse_iso_written_date
from costbook.functions.symbols import repair_buy_symbols, split_instrument, split_three_characters

EXCHANGE = "coinext"

SWAP_AMOUNTS = ("received_amount", "paid_taxes_amount", "paid_amount")


def exchange_deposits(postings: DataFrame) -> DataFrame:
    """Fiat postings as deposit rows: the date as written, the credited BRL."""
    return postings.select(
        "posting_id",
        "account_id",
        parse_iso_written_date("posting_datetime").alias("deposit_date"),
        F.col("cr").cast("double").alias("value_brl"),
        F.lit(EXCHANGE).alias("exchange_name"),
    )


def split_instruments(fills: DataFrame) -> DataFrame:
    """One row per distinct instrument with its base and quote currency."""
    instruments = fills.select("instrument").distinct()
    base, quote = split_instrument("instrument")
    return instruments.select("instrument", base.alias("base"), quote.alias("quote"))


def repair_symbols(fills: DataFrame) -> DataFrame:
    """Buy fills under the naive three-character split, with its whole-value fixes.

    Received and fee currency are the first three characters, the paid
    currency the rest; then DOG becomes DOGE, LIN becomes LINK, and EBRL or
    KBRL become BRL.
    """
    first3, rest = split_three_characters("instrument")
    base, quote = repair_buy_symbols(first3, rest)
    return fills.where(F.col("side") == "Buy").select(
        "trans_report_id",
        base.alias("received_currency"),
        base.alias("paid_taxes_currency"),
        quote.alias("paid_currency"),
    )


def fills_as_swaps(fills: DataFrame) -> DataFrame:
    """One swap row per Buy or Sell fill; other sides are dropped.

    A Buy receives the base amount in base, pays the notional in quote and is
    charged its fee in base. A Sell receives the notional in quote, pays the
    absolute base amount in base and is charged in quote. ``id`` is the fill's
    time text and ``date`` the date written in it.
    """
    base, quote = split_instrument("instrument")
    buy = F.col("side") == "Buy"
    return fills.where(F.col("side").isin("Buy", "Sell")).select(
        "account_id",
        F.col("trans_report_datetime").alias("id"),
        parse_iso_written_date("trans_report_datetime").alias("date"),
        F.when(buy, F.col("base_settlement_amount")).otherwise(F.col("notional")).alias("received_amount"),
        F.col("fee").alias("paid_taxes_amount"),
        F.when(buy, F.col("notional")).otherwise(F.abs("base_settlement_amount")).alias("paid_amount"),
        F.when(buy, base).otherwise(quote).alias("received_currency"),
        F.when(buy, base).otherwise(quote).alias("paid_taxes_currency"),
        F.when(buy, quote).otherwise(base).alias("paid_currency"),
        F.lit(EXCHANGE).alias("exchange_name"),
        "trans_report_id",
    )


def merge_fills(swaps: DataFrame) -> DataFrame:
    """Sum partial fills of one moment into one swap row.

    Fills are grouped by account, id, date, the three currencies and the
    exchange, so the partial fills of one order (which share a time) add up.
    """
    keys = [
        "account_id",
        "id",
        "date",
        "received_currency",
        "paid_taxes_currency",
        "paid_currency",
        "exchange_name",
    ]
    return swaps.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SWAP_AMOUNTS]).select(
        "account_id",
        "id",
        "date",
        *SWAP_AMOUNTS,
        "received_currency",
        "paid_taxes_currency",
        "paid_currency",
        "exchange_name",
    )


LITERAL_SWAP_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("received_amount", DoubleType()),
        StructField("paid_taxes_amount", DoubleType()),
        StructField("paid_amount", DoubleType()),
        StructField("received_currency", StringType()),
        StructField("paid_taxes_currency", StringType()),
        StructField("paid_currency", StringType()),
    ]
)


def literal_swaps(spark: SparkSession, rows: list[tuple], exchange_name: str) -> DataFrame:
    """Hand-written swaps of an exchange that has no export, as typed swap rows.

    ``rows`` are ``(date, received_amount, paid_taxes_amount, paid_amount,
    received_currency, paid_taxes_currency, paid_currency)``; each gets the id
    ``<exchange>_<date>`` so that appending the same rows again can be merged
    by key.
    """
    typed = []
    for day, received, fee, paid, received_currency, fee_currency, paid_currency in rows:
        day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
        amounts = [None if v is None else float(v) for v in (received, fee, paid)]
        typed.append((day, *amounts, received_currency, fee_currency, paid_currency))
    frame = spark.createDataFrame(typed, LITERAL_SWAP_SCHEMA)
    return frame.select(
        F.concat(F.lit(f"{exchange_name}_"), F.date_format("date", "yyyy-MM-dd")).alias("id"),
        "date",
        *[c for c in LITERAL_SWAP_SCHEMA.fieldNames() if c != "date"],
        F.lit(exchange_name).alias("exchange_name"),
    )
