"""Quote jobs: parse landed provider responses and keep the stored series current.

Reads ``quote_payloads`` (one provider response per row), ``stored_quotes``
(the stored daily series) and, for the wallet job, ``trade_sheet``. All
series load in one job: the fetch windows come from one grouped aggregate
over the stored table, and the in-window rows are merged by key in one
set-based upsert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

from costbook.operators import flows
from costbook.plans.sql_parts import TRADES_CTE
from costbook.sources import quotes as q
from costbook.sources import sheets
from costbook.sources.store import Database, merge_into, new_database, upsert as _upsert
from costbook.sources.tables import read_table

QUOTE_KEY = list(q.QUOTE_KEY)
SERIES_KEY = ["asset", "currency"]
STORED_COLUMNS = ["date", "asset", "currency", "value"]
STORED_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("asset", StringType()),
        StructField("currency", StringType()),
        StructField("value", DoubleType()),
        StructField("_processed_at", TimestampType()),
    ]
)

# --- reference SQL ---------------------------------------------------------------------

QUOTE_CTES = """
bids AS (
    SELECT fetch_id, any_value(asset) AS asset, any_value(currency) AS currency, date, arg_max(value, ts) AS value
    FROM (
        SELECT fetch_id, asset, currency, TRY_CAST(e.timestamp AS BIGINT) AS ts,
               DATE '1970-01-01' + CAST(floor(TRY_CAST(e.timestamp AS BIGINT) / 86400) AS INTEGER) AS date,
               TRY_CAST(e.bid AS DOUBLE) AS value
        FROM (SELECT fetch_id, asset, currency,
                     unnest(from_json(payload, '[{"bid":"VARCHAR","timestamp":"VARCHAR"}]')) AS e
              FROM quote_payloads WHERE provider = 'fx_bids')
        WHERE e.bid IS NOT NULL AND TRY_CAST(e.timestamp AS BIGINT) IS NOT NULL
    ) GROUP BY fetch_id, date
),
candles AS (
    SELECT fetch_id, any_value(asset) AS asset, any_value(currency) AS currency, date, arg_max(value, ts) AS value
    FROM (
        SELECT fetch_id, asset, currency, TRY_CAST(e[1] AS BIGINT) AS ts,
               DATE '1970-01-01' + CAST(floor(TRY_CAST(e[1] AS BIGINT) / 86400000) AS INTEGER) AS date,
               TRY_CAST(e[5] AS DOUBLE) AS value
        FROM (SELECT fetch_id, asset, currency, unnest(from_json(payload, '[["VARCHAR"]]')) AS e
              FROM quote_payloads WHERE provider = 'klines')
        WHERE TRY_CAST(e[1] AS BIGINT) IS NOT NULL
    ) GROUP BY fetch_id, date
),
history AS (
    SELECT DISTINCT fetch_id, asset, currency,
           CAST(try_strptime(left(e.Date, 10), '%Y-%m-%d') AS DATE) AS date, e.Close AS value
    FROM (SELECT fetch_id, asset, currency, unnest(from_json(payload, '[{"Date":"VARCHAR","Close":"DOUBLE"}]')) AS e
          FROM quote_payloads WHERE provider = 'history')
    WHERE try_strptime(left(e.Date, 10), '%Y-%m-%d') IS NOT NULL
),
rates AS (
    SELECT DISTINCT fetch_id, asset, currency,
           CAST(try_strptime(left(e.DATE, 10), '%Y-%m-%d') AS DATE) AS date, e."VALUE ((% a.m.))" AS value
    FROM (SELECT fetch_id, asset, currency,
                 unnest(from_json(payload, '[{"DATE":"VARCHAR","VALUE ((% a.m.))":"DOUBLE"}]')) AS e
          FROM quote_payloads WHERE provider = 'rates')
    WHERE try_strptime(left(e.DATE, 10), '%Y-%m-%d') IS NOT NULL
),
tagged AS (
    SELECT * FROM bids UNION ALL SELECT * FROM candles UNION ALL SELECT * FROM history UNION ALL SELECT * FROM rates
),
fetches AS (SELECT DISTINCT fetch_id, fetched_at FROM quote_payloads),
latest AS (
    SELECT date, asset, currency, value FROM (
        SELECT t.*, row_number() OVER (PARTITION BY date, asset, currency
                                       ORDER BY f.fetched_at DESC, t.fetch_id DESC) AS k
        FROM tagged t JOIN fetches f USING (fetch_id)
    ) WHERE k = 1
),
high AS (
    SELECT s.asset, s.currency, coalesce(max(q.date), DATE '2020-01-01') AS last_date
    FROM (SELECT asset, currency FROM quote_payloads UNION SELECT asset, currency FROM stored_quotes) s
    LEFT JOIN stored_quotes q USING (asset, currency)
    GROUP BY s.asset, s.currency
),
registry AS (
    SELECT asset, currency, arg_max(provider, fetched_at) AS provider, arg_max(symbol, fetched_at) AS symbol,
           max(start_date) AS start_date
    FROM quote_payloads GROUP BY asset, currency
),
windows AS (
    SELECT r.provider, r.symbol, h.asset, h.currency,
           CAST(CASE WHEN r.provider = 'klines'
                     THEN coalesce(r.start_date, h.last_date + 1) - 1
                     ELSE coalesce(r.start_date, h.last_date + 1) END AS DATE) AS start,
           DATE '2025-07-31' AS "end"
    FROM high h LEFT JOIN registry r USING (asset, currency)
),
in_window AS (
    SELECT l.* FROM latest l JOIN windows w USING (asset, currency) WHERE l.date BETWEEN w.start AND w."end"
),
ingested AS (
    SELECT date, asset, currency, value FROM stored_quotes s
    WHERE NOT EXISTS (SELECT 1 FROM in_window i
                      WHERE i.date = s.date AND i.asset = s.asset AND i.currency = s.currency)
    UNION ALL SELECT date, asset, currency, value FROM in_window
)"""


def _quotes_sql(select: str) -> str:
    return f"WITH {QUOTE_CTES}\n{select}\n"


QUOTES_FROM_BIDS_SQL = _quotes_sql("SELECT fetch_id, asset, currency, date, value FROM bids")
QUOTES_FROM_CANDLES_SQL = _quotes_sql("SELECT fetch_id, asset, currency, date, value FROM candles")
QUOTES_FROM_HISTORY_SQL = _quotes_sql("SELECT fetch_id, asset, currency, date, value FROM history")
QUOTES_FROM_RATE_SERIES_SQL = _quotes_sql("SELECT fetch_id, asset, currency, date, value FROM rates")
TAG_QUOTES_SQL = _quotes_sql("SELECT fetch_id, asset, currency, date, value FROM tagged")
ALL_QUOTES_SQL = _quotes_sql("SELECT date, asset, currency, value FROM latest")
QUOTE_HIGH_WATER_SQL = _quotes_sql("SELECT asset, currency, last_date FROM high")
QUOTE_FETCH_WINDOWS_SQL = _quotes_sql('SELECT provider, symbol, asset, currency, start, "end" FROM windows')
INGEST_QUOTES_SQL = _quotes_sql("SELECT date, asset, currency, value FROM ingested")
UPSERT_SQL = _quotes_sql(
    """SELECT date, asset, currency, value FROM stored_quotes s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.date = s.date AND l.asset = s.asset AND l.currency = s.currency)
UNION ALL SELECT date, asset, currency, value FROM latest"""
)
INGEST_WALLET_QUOTES_SQL = f"""
WITH {TRADES_CTE},
held AS (
    SELECT DISTINCT ticker FROM trades GROUP BY portfolio_id, ticker
    HAVING sum(CAST(quantity AS DECIMAL(38, 6))) > 0
),
wallet_payloads AS (
    SELECT p.* FROM quote_payloads p JOIN held h ON p.symbol = h.ticker || '.SA' AND p.currency = 'BRL'
),
wallet_stored AS (
    SELECT s.* FROM stored_quotes s JOIN held h ON s.asset = h.ticker AND s.currency = 'BRL'
),
{QUOTE_CTES.replace("quote_payloads", "wallet_payloads").replace("stored_quotes", "wallet_stored")}
SELECT date, asset, currency, value FROM ingested
"""


# --- jobs --------------------------------------------------------------------------------

def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_payloads")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_quotes")


def quotes_from_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX bid responses as daily values."""
    return q.quotes_from_bids(_payloads(spark, tables_dir))


def quotes_from_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle responses as daily closes."""
    return q.quotes_from_candles(_payloads(spark, tables_dir))


def quotes_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-history responses as closes on the exchange-local date."""
    return q.quotes_from_history(_payloads(spark, tables_dir))


def quotes_from_rate_series(
    spark: SparkSession, tables_dir: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Monthly rate responses as dated values, optionally within ``[start, end]``."""
    return q.quotes_from_rate_series(_payloads(spark, tables_dir), start, end)


def tag_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All providers' parsed rows labelled with their series."""
    return q.tag_quotes(_payloads(spark, tables_dir))


def all_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per date and series across all responses; the latest fetch wins."""
    return q.all_quotes(_payloads(spark, tables_dir))


def quote_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored date per series, 2020-01-01 for empty series."""
    return q.quote_high_water(_stored(spark, tables_dir), _payloads(spark, tables_dir))


def quote_fetch_windows(
    spark: SparkSession, tables_dir: str, today: dt.date | str = q.DEFAULT_TODAY
) -> DataFrame:
    """Date range to load per series."""
    return q.quote_fetch_windows(_stored(spark, tables_dir), _payloads(spark, tables_dir), today)


def merge_quotes(stored: DataFrame, payloads: DataFrame, today=q.DEFAULT_TODAY, run_ts=None) -> DataFrame:
    """The stored series after loading every series' missing dates from the payloads.

    Rows inside a series' fetch window overwrite stored rows of the same
    (date, asset, currency); an empty payload table changes nothing.
    """
    windows = q.quote_fetch_windows(stored, payloads, today)
    fresh = q.quotes_in_windows(q.all_quotes(payloads), windows)
    if "_processed_at" not in stored.columns:
        stored = stored.withColumn("_processed_at", F.lit(None).cast("timestamp"))
    return _upsert(stored.select(*STORED_SCHEMA.fieldNames()), fresh, QUOTE_KEY, run_ts=run_ts)


def current_quotes(spark: SparkSession, tables_dir: str, today=q.DEFAULT_TODAY) -> DataFrame:
    """What :func:`ingest_quotes` stores, for reports that only read it."""
    return merge_quotes(_stored(spark, tables_dir), _payloads(spark, tables_dir), today).select(*STORED_COLUMNS)


# Stored series are partitioned by year, so a run rewrites only the years its
# fetch windows reach.
def year_partition() -> Column:
    return F.coalesce(F.date_format("date", "yyyy"), F.lit("undated"))


def load_quotes(
    database: Database, initial: DataFrame, payloads: DataFrame, today=q.DEFAULT_TODAY, run_ts=None
) -> DataFrame:
    """Merge the payloads' in-window rows into the stored ``quotes`` table; returns it after.

    The first run starts from ``initial`` (the series stored so far) and
    writes the whole merged series; later runs compute the windows from the
    stored table and rewrite only the touched years.
    """
    if not database.exists("quotes"):
        return database.replace("quotes", merge_quotes(initial, payloads, today, run_ts), year_partition(), SERIES_KEY)
    current = database.read("quotes")
    windows = q.quote_fetch_windows(current, payloads, today)
    fresh = q.quotes_in_windows(q.all_quotes(payloads), windows)
    return merge_into(database, "quotes", fresh, QUOTE_KEY, year_partition(), run_ts=run_ts, bucket_by=SERIES_KEY)


def ingest_quotes(
    spark: SparkSession, tables_dir: str, database: str | None = None, today=q.DEFAULT_TODAY
) -> DataFrame:
    """Quote job: the stored series after merging each series' missing dates.

    The stored table starts as ``stored_quotes`` and is kept in ``database``
    (by default a new one in the shared folder).
    """
    stored = Database(spark, database or new_database(spark, "ingest_quotes"))
    written = load_quotes(stored, _stored(spark, tables_dir), _payloads(spark, tables_dir), today)
    return written.select(*STORED_COLUMNS)


def wallet_series(trades: DataFrame) -> DataFrame:
    """Series of held stock tickers: asset is the ticker, symbol ``<ticker>.SA``, currency BRL."""
    held = flows.held_tickers(trades).select("ticker").distinct()
    return held.select(
        F.col("ticker").alias("asset"),
        F.lit("BRL").alias("currency"),
        F.concat(F.col("ticker"), F.lit(".SA")).alias("symbol"),
    )


def ingest_wallet_quotes(
    spark: SparkSession, tables_dir: str, database: str | None = None, today=q.DEFAULT_TODAY
) -> DataFrame:
    """The quote job restricted to the series of held stock tickers (any portfolio)."""
    trades, _ = sheets.read_trade_sheet(read_table(spark, tables_dir, "trade_sheet"))
    series = wallet_series(trades)
    payloads = _payloads(spark, tables_dir).join(
        series.select("symbol", "currency"), ["symbol", "currency"], "left_semi"
    )
    stored = _stored(spark, tables_dir).join(series.select("asset", "currency"), ["asset", "currency"], "left_semi")
    target = Database(spark, database or new_database(spark, "ingest_wallet_quotes"))
    written = load_quotes(target, stored, payloads, today)
    return written.select(*STORED_COLUMNS)


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed merge of all parsed quotes into the stored series (batch values win, even NULL)."""
    merged = _upsert(_stored(spark, tables_dir), q.all_quotes(_payloads(spark, tables_dir)), QUOTE_KEY)
    return merged.select(*STORED_COLUMNS)
