"""Quote loading with provider responses read as a stream.

A stream keeps what the batch quote job would need to know of all responses
so far: the newest value of each series and day, and what the responses say
about each series (provider, symbol, explicit start). Fetch windows depend on
all of them, so they are applied when the series is read. The result equals
the batch job over all responses at once, in whatever order and batches they
arrive. Values are partitioned by year; a micro-batch rewrites only the years
its rows fall in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costbook.sources import quotes as q
from costbook.sources.store import Database, new_database, upsert
from costbook.sources.tables import read_table

STORED = "stored"
FETCHED = "fetched"
SERIES = "series"
KEY = list(q.QUOTE_KEY)


def newest_values(elements: DataFrame) -> DataFrame:
    """Per series and day the element of the newest response."""
    order = F.struct("fetched_at", "fetch_id", "_order")
    best = elements.groupBy(*KEY).agg(F.max_by(F.struct("value", "fetched_at", "fetch_id", "_order"), order).alias("best"))
    return best.select(*KEY, "best.*")


def known_series(responses: DataFrame) -> DataFrame:
    """One row per series that stands for all its responses when fetch windows are computed."""
    last = F.max_by(F.struct("provider", "symbol", "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id"))
    series = responses.groupBy(*q.SERIES_KEY).agg(last.alias("last"), F.max("start_date").alias("start_date"))
    return series.select(*q.SERIES_KEY, "last.*", "start_date")


def _year() -> Column:
    return F.coalesce(F.date_format("date", "yyyy"), F.lit("undated"))


def _merge_batch(database: Database):
    def merge(batch: DataFrame, batch_id: int) -> None:
        series = known_series(batch)
        database.replace(SERIES, known_series(database.read(SERIES, series.schema).unionByName(series)))
        fresh = newest_values(q.all_elements(batch))
        touched = [r[0] for r in fresh.select(_year().alias("_y")).distinct().collect()]
        current = database.read(FETCHED, fresh.schema, touched) if database.exists(FETCHED) else fresh.limit(0)
        database.replace_partitions(FETCHED, newest_values(current.unionByName(fresh)), _year())

    return merge


def start_quote_stream(
    spark: SparkSession,
    source_dir: str,
    stored: DataFrame,
    database: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over landed payload files; the first run keeps ``stored`` as the series to extend."""
    tables = Database(spark, database)
    if not tables.exists(STORED):
        tables.replace(STORED, stored.select(*KEY, "value"))
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(_merge_batch(tables))
        .option("checkpointLocation", f"{tables.location}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stored_quotes(spark: SparkSession, database: str, today: dt.date | str = q.DEFAULT_TODAY) -> DataFrame:
    """The stored series with the values that responses have for their fetch windows."""
    tables = Database(spark, database)
    stored = tables.read(STORED)
    if not tables.exists(FETCHED):
        return stored
    windows = q.quote_fetch_windows(stored, tables.read(SERIES), today)
    fresh = q.quotes_in_windows(tables.read(FETCHED).select(*KEY, "value"), windows)
    return upsert(stored, fresh, KEY, stamp=False)


def streaming_quote_load(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Read the landed payloads as a stream; return the stored series once drained."""
    database = database or new_database(spark, "streaming_quote_load")
    query = start_quote_stream(
        spark, f"{tables_dir}/quote_payloads.parquet*", read_table(spark, tables_dir, "stored_quotes"), database
    )
    query.awaitTermination()
    return stored_quotes(spark, database)
