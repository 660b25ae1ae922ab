"""Landed quote-provider responses, normalised to one daily series per asset.

Each landed row holds one provider response as JSON text plus the series it
was fetched for. Four layouts are understood:

* ``fx_bids``  array of objects with text ``bid`` and epoch-second ``timestamp``;
* ``klines``   array of arrays: element 0 is the open time in epoch ms, element
  4 the close as text;
* ``history``  array of objects with ``Date`` (exchange-local) and ``Close``;
* ``rates``    array of objects with ``DATE`` and a monthly percentage value.

All layouts are parsed in one scan, in the JVM: each response's array becomes
an array of dates and values, which are then exploded. A response that landed twice adds nothing, because rows are reduced to one per
``(fetch_id, date)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from costbook.functions.dates import epoch_ms_to_date, epoch_seconds_to_date

SERIES_KEY = ("asset", "currency")
QUOTE_KEY = ("date", "asset", "currency")
PARSED_COLUMNS = ("fetch_id", "asset", "currency", "date", "value")

# An empty series is treated as stored up to this day.
DEFAULT_LAST_DATE = dt.date(2020, 1, 1)
DEFAULT_TODAY = dt.date(2025, 7, 31)

RATE_VALUE_FIELD = "VALUE ((% a.m.))"

BIDS_SCHEMA = ArrayType(StructType([StructField("bid", StringType()), StructField("timestamp", StringType())]))
CANDLES_SCHEMA = ArrayType(ArrayType(StringType()))
HISTORY_SCHEMA = ArrayType(StructType([StructField("Date", StringType()), StructField("Close", DoubleType())]))
RATES_SCHEMA = ArrayType(StructType([StructField("DATE", StringType()), StructField(RATE_VALUE_FIELD, DoubleType())]))


def _one_per_day(elements: DataFrame) -> DataFrame:
    """One row per (fetch_id, date): the element that is last by ``_order``."""
    return elements.groupBy("fetch_id", "date").agg(
        F.max_by("asset", "_order").alias("asset"),
        F.max_by("currency", "_order").alias("currency"),
        F.max_by("value", "_order").alias("value"),
    ).select(*PARSED_COLUMNS)


def _element(date: Column, value: Column, order: Column) -> Column:
    return F.struct(date.alias("date"), value.alias("value"), order.cast("long").alias("_order"))


def _bid(item: Column, _: Column) -> Column:
    """An FX bid, if it has both fields; the latest of a day counts."""
    epoch = F.when(item.bid.isNotNull(), item.timestamp.try_cast("long"))
    return _element(epoch_seconds_to_date(epoch), item.bid.try_cast("double"), epoch)


def _candle(item: Column, _: Column) -> Column:
    """A daily candle's close; the latest of a day counts."""
    opened = F.get(item, 0).try_cast("long")
    return _element(epoch_ms_to_date(opened), F.get(item, 4).try_cast("double"), opened)


def _close(item: Column, place: Column) -> Column:
    """A close on the exchange-local date; the first of a day counts."""
    return _element(F.try_to_date(F.substring(item.Date, 1, 10), "yyyy-MM-dd"), item.Close, -place)


def _rate(item: Column, place: Column) -> Column:
    """A monthly rate; the first of a day counts."""
    return _element(F.try_to_date(F.substring(item.DATE, 1, 10), "yyyy-MM-dd"), item.getField(RATE_VALUE_FIELD), -place)


LAYOUTS = {"fx_bids": (BIDS_SCHEMA, _bid), "klines": (CANDLES_SCHEMA, _candle), "history": (HISTORY_SCHEMA, _close), "rates": (RATES_SCHEMA, _rate)}


def all_elements(payloads: DataFrame) -> DataFrame:
    """The dated elements of all responses, whatever their provider's layout, from one scan of ``payloads``."""
    elements = F.lit(None)
    for provider, (schema, read) in LAYOUTS.items():
        elements = F.when(F.col("provider") == provider, F.transform(F.from_json("payload", schema), read)).otherwise(elements)
    return payloads.select("fetch_id", "asset", "currency", "fetched_at", F.inline(elements)).where("date is not null")


def _of_provider(payloads: DataFrame, provider: str) -> DataFrame:
    return all_elements(payloads.where(F.col("provider") == provider))


def quotes_from_bids(payloads: DataFrame) -> DataFrame:
    """FX bid responses to daily values; elements lacking a field are skipped."""
    return _one_per_day(_of_provider(payloads, "fx_bids"))


def quotes_from_candles(payloads: DataFrame) -> DataFrame:
    """Daily candle responses to closing values."""
    return _one_per_day(_of_provider(payloads, "klines"))


def quotes_from_history(payloads: DataFrame) -> DataFrame:
    """Price-history responses to closes on the exchange-local date (no zone shift)."""
    return _one_per_day(_of_provider(payloads, "history"))


def quotes_from_rate_series(
    payloads: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Monthly rate responses to dated values, optionally kept to ``[start, end]``."""
    elements = _of_provider(payloads, "rates")
    if start is not None:
        elements = elements.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        elements = elements.where(F.col("date") <= F.lit(end).cast("date"))
    return _one_per_day(elements)


def tag_quotes(payloads: DataFrame) -> DataFrame:
    """All providers' parsed rows, each labelled with its response's series (one aggregation)."""
    return _one_per_day(all_elements(payloads))


def all_quotes(payloads: DataFrame) -> DataFrame:
    """One value per (date, asset, currency) across all responses.

    The response fetched last wins; equal fetch times go to the higher
    ``fetch_id``; inside a response the element order decides. Elements carry
    their response's fetch time, so this is one aggregation with no join.
    """
    order = F.struct("fetched_at", "fetch_id", "_order")
    return (
        all_elements(payloads)
        .groupBy(*QUOTE_KEY)
        .agg(F.max_by("value", order).alias("value"))
        .select(*QUOTE_KEY, "value")
    )


def quote_high_water(
    stored: DataFrame, payloads: DataFrame, default: dt.date | str = DEFAULT_LAST_DATE
) -> DataFrame:
    """Latest stored date of every series seen in either table, or ``default``."""
    last = stored.groupBy(*SERIES_KEY).agg(F.max("date").alias("last_date"))
    series = payloads.select(*SERIES_KEY).unionByName(stored.select(*SERIES_KEY)).distinct()
    return series.join(last, list(SERIES_KEY), "left").select(
        *SERIES_KEY, F.coalesce("last_date", F.lit(default).cast("date")).alias("last_date")
    )


def series_registry(payloads: DataFrame) -> DataFrame:
    """Provider, symbol and explicit start of each series, from its latest response."""
    order = F.struct("fetched_at", "fetch_id")
    return payloads.groupBy(*SERIES_KEY).agg(
        F.max_by("provider", order).alias("provider"),
        F.max_by("symbol", order).alias("symbol"),
        F.max("start_date").alias("start_date"),
    )


def quote_fetch_windows(
    stored: DataFrame,
    payloads: DataFrame,
    today: dt.date | str = DEFAULT_TODAY,
    default: dt.date | str = DEFAULT_LAST_DATE,
) -> DataFrame:
    """Date range to load per series.

    The start is the series' explicit start date when given, else the day
    after its last stored date; candle series start one day earlier so the
    last stored close is refreshed. The end is ``today``, inclusive.
    """
    high = quote_high_water(stored, payloads, default)
    registry = series_registry(payloads)
    start = F.coalesce(F.col("start_date"), F.date_add("last_date", 1))
    start = F.when(F.col("provider") == "klines", F.date_sub(start, 1)).otherwise(start)
    return high.join(registry, list(SERIES_KEY), "left").select(
        "provider",
        "symbol",
        *SERIES_KEY,
        start.alias("start"),
        F.lit(today).cast("date").alias("end"),
    )


def quotes_in_windows(quotes: DataFrame, windows: DataFrame) -> DataFrame:
    """Quotes whose date lies inside their series' fetch window."""
    w = windows.select(*SERIES_KEY, F.col("start").alias("_start"), F.col("end").alias("_end"))
    return (
        quotes.join(w, list(SERIES_KEY))
        .where(F.col("date").between(F.col("_start"), F.col("_end")))
        .select(*quotes.columns)
    )
