"""Cost basis kept current as trade-sheet files arrive.

Each micro-batch of trade rows is cleaned, merged into the stored trade
table (resume from the stored state, or recompute a position that receives
a back-dated trade), rewriting only the years it touches. A batch that is
replayed after a failure changes nothing more. The final table equals the
cost-basis scan over everything that arrived, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costbook.plans import positions
from costbook.sources import sheets
from costbook.sources.store import Database, merge_into, new_database

TRADES = "trades"


def _merge_batch(database: Database, opening: DataFrame):
    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = database.read(TRADES, positions.STORED_TRADES_SCHEMA)
        trades, _ = sheets.read_trade_sheet(batch)
        changed = positions.trades_to_store(trades, opening, stored)
        merge_into(database, TRADES, changed, positions.TRADE_KEY, positions.year_partition(), bucket_by=positions.TRADE_KEY)

    return merge


def start_cost_basis_stream(
    spark: SparkSession,
    source_dir: str,
    opening: DataFrame,
    database: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over trade-sheet files in ``source_dir``.

    ``opening`` holds the positions' stored opening states (see
    :func:`costbook.operators.cost_basis.seed_frame`). The checkpoint lives
    in the folder of ``database``, beside the stored trade table.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    tables = Database(spark, database)
    writer = (
        stream.writeStream.foreachBatch(_merge_batch(tables, opening))
        .option("checkpointLocation", f"{tables.location}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_trades(spark: SparkSession, database: str) -> DataFrame:
    return Database(spark, database).read(TRADES, positions.STORED_TRADES_SCHEMA)


def streaming_cost_basis(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Read the trade sheet as a stream and return the stored trades once it is drained."""
    database = database or new_database(spark, "streaming_cost_basis")
    query = start_cost_basis_stream(
        spark, f"{tables_dir}/trade_sheet.parquet*", positions.seeds(spark, tables_dir), database
    )
    query.awaitTermination()
    return stored_trades(spark, database).select(
        "portfolio_id", "ticker", "date", "seq", "avg_price", "current_quantity"
    )
