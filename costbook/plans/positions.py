"""Trade jobs: clean the trade sheet, run the cost-basis scan, period reports.

Reads ``trade_sheet`` (hand-typed trades) and ``position_seeds`` (stored
opening states). The cost-basis scan always runs over each position's full
history; period reports filter afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from costbook.operators import cost_basis as cb
from costbook.operators import flows, reports
from costbook.plans.cleaning import READ_LEGACY_SHEET_SQL
from costbook.plans.sql_parts import COST_BASIS_CTES, COST_BASIS_UNSEEDED_CTES, TRADES_CTE
from costbook.session import new_run_dir
from costbook.sources import sheets
from costbook.sources import store as sinks
from costbook.sources.store import Database, merge_into, new_database, stamp_processed_at, upsert
from costbook.sources.tables import read_table

POSITION = ["portfolio_id", "ticker"]
TRADE_KEY = ["portfolio_id", "ticker", "date", "seq"]
SCANNED = list(reports.SCANNED_COLUMNS)


def clean_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades, _ = sheets.read_trade_sheet(read_table(spark, tables_dir, "trade_sheet"))
    return trades


def seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cb.seed_frame(read_table(spark, tables_dir, "position_seeds"))


def scanned_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-basis rows of every clean trade, resumed from the stored seeds."""
    return cb.cost_basis(clean_trades(spark, tables_dir), seeds(spark, tables_dir))


# --- sheet reading -----------------------------------------------------------------

READ_TRADE_SHEET_SQL = f"""
WITH {TRADES_CTE}
SELECT portfolio_id, ticker, date, seq, quantity, price, taxes FROM trades
"""


def quarantine(database: Database, rejected: DataFrame, run_ts=None, table: str = "trade_quarantine") -> None:
    """Keep the rows that can't be read, with the reason, for someone to correct in the sheet."""
    database.replace(table, stamp_processed_at(rejected, run_ts))


def read_trade_sheet(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Typed trades of the trade sheet with a stable same-day order (``seq``).

    Rejected rows go to the table ``trade_quarantine`` of ``database`` (by
    default a new one in the shared folder).
    """
    trades, rejected = sheets.read_trade_sheet(read_table(spark, tables_dir, "trade_sheet"))
    quarantine(Database(spark, database or new_database(spark, "read_trade_sheet")), rejected)
    return trades


CONFORM_TABLE_SQL = """
WITH variants AS (
    SELECT portfolio_id, sheet_row, count(*) AS n
    FROM (SELECT DISTINCT portfolio_id, sheet_row, date, ticker, quantity, price, taxes FROM trade_sheet)
    GROUP BY portfolio_id, sheet_row
),
checked AS (
    SELECT s.portfolio_id, s.sheet_row,
           CASE WHEN CAST(try_strptime(s.date, '%d/%m/%Y') AS DATE) IS NULL THEN 'date'
                WHEN s.ticker IS NULL OR trim(s.ticker) = '' THEN 'ticker'
                WHEN s.quantity IS NULL OR isnan(s.quantity) THEN 'quantity'
                WHEN s.price IS NULL THEN 'price'
                WHEN s.taxes IS NULL THEN 'taxes'
                WHEN v.n > 1 THEN 'duplicate_key'
           END AS reason
    FROM trade_sheet s JOIN variants v USING (portfolio_id, sheet_row)
)
SELECT portfolio_id, sheet_row, reason IS NULL AS valid, reason FROM checked
"""


def conform_table(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Every trade-sheet row checked against the trade table's rules.

    Rejected rows are written to the table ``trade_quarantine`` of
    ``database`` (by default a new one in the shared folder).
    """
    raw = read_table(spark, tables_dir, "trade_sheet")
    _, rejected = sheets.read_trade_sheet(raw)
    quarantine(Database(spark, database or new_database(spark, "conform_table")), rejected)
    return sheets.conform_trade_sheet(raw)


SEQUENCE_TRADES_SQL = f"""
WITH {TRADES_CTE}
SELECT portfolio_id, ticker, date, seq, quantity, price, taxes,
       row_number() OVER (PARTITION BY portfolio_id, ticker, date ORDER BY seq) AS rn
FROM trades
"""


def sequence_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with their 1-based rank by seq within position and day."""
    return cb.sequence_trades(clean_trades(spark, tables_dir))


HELD_TICKERS_SQL = f"""
WITH {TRADES_CTE}
SELECT portfolio_id, ticker, CAST(sum(CAST(quantity AS DECIMAL(38, 6))) AS DOUBLE) AS quantity
FROM trades GROUP BY portfolio_id, ticker
HAVING sum(CAST(quantity AS DECIMAL(38, 6))) > 0
"""


def held_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions whose net traded quantity is positive."""
    return flows.held_tickers(clean_trades(spark, tables_dir))


# --- cost basis ----------------------------------------------------------------------

COST_BASIS_SQL = f"""
WITH RECURSIVE {COST_BASIS_UNSEEDED_CTES}
SELECT * FROM cb
"""


def cost_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running average price and quantity after every trade, from empty positions."""
    return cb.cost_basis(clean_trades(spark, tables_dir))


COST_BASIS_INCREMENTAL_SQL = f"""
WITH RECURSIVE {COST_BASIS_CTES}
SELECT * FROM cb
"""


def cost_basis_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost-basis scan resumed from each position's stored opening state."""
    return scanned_trades(spark, tables_dir)


SEED_POSITIONS_SQL = f"""
WITH {TRADES_CTE},
seeds AS (SELECT DISTINCT portfolio_id, ticker, avg_price, current_quantity FROM position_seeds)
SELECT t.portfolio_id, t.ticker,
       coalesce(s.avg_price, 0.0) AS seed_avg_price,
       coalesce(s.current_quantity, 0.0) AS seed_quantity
FROM (SELECT DISTINCT portfolio_id, ticker FROM trades) t LEFT JOIN seeds s USING (portfolio_id, ticker)
"""


def seed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each traded position with its stored opening state, or (0, 0)."""
    return cb.seed_positions(clean_trades(spark, tables_dir), seeds(spark, tables_dir))


LATEST_POSITION_SQL = f"""
WITH RECURSIVE {COST_BASIS_CTES},
last_trade AS (
    SELECT portfolio_id, ticker, date, avg_price, current_quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY date DESC, seq DESC) AS k
        FROM cb) WHERE k = 1
)
SELECT * FROM last_trade
UNION ALL
SELECT s.portfolio_id, s.ticker, CAST(NULL AS DATE), s.sa, s.sn
FROM seeds s WHERE NOT EXISTS (
    SELECT 1 FROM last_trade l WHERE l.portfolio_id = s.portfolio_id AND l.ticker = s.ticker)
"""


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent state per position; seeded positions without trades return the seed."""
    return cb.latest_position(scanned_trades(spark, tables_dir), seeds(spark, tables_dir))


# --- period reports ------------------------------------------------------------------

def _period_sql(select: str, extra_ctes: str = "", year: int = 2024) -> str:
    return f"""
WITH RECURSIVE {COST_BASIS_CTES},
p AS (SELECT * FROM cb WHERE date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'){extra_ctes}
{select}
"""


FILTER_TRADES_SQL = _period_sql("SELECT * FROM p")

CLOSING_POSITION_SQL = _period_sql(
    """SELECT portfolio_id, ticker, date, current_quantity, avg_price FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY date DESC, seq DESC) AS k FROM p
) WHERE k = 1"""
)

POSITION_COST_SQL = _period_sql(
    """SELECT portfolio_id, ticker, current_quantity, avg_price * current_quantity AS current_position FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY date DESC, seq DESC) AS k FROM p
) WHERE k = 1"""
)

FEES_BY_TICKER_SQL = _period_sql("SELECT portfolio_id, ticker, sum(taxes) AS taxes FROM p GROUP BY ALL")

REALIZED_PROFIT_SQL = _period_sql(
    """SELECT portfolio_id, ticker, sum(-quantity * (price - avg_price) - taxes) AS profit
FROM p WHERE quantity < 0 GROUP BY ALL"""
)

_ANNUAL_CTES = """,
closing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY date DESC, seq DESC) AS k FROM p
    ) WHERE k = 1
),
fees AS (SELECT portfolio_id, ticker, sum(taxes) AS taxes FROM p GROUP BY ALL),
profit AS (
    SELECT portfolio_id, ticker, sum(-quantity * (price - avg_price) - taxes) AS profit
    FROM p WHERE quantity < 0 GROUP BY ALL
)"""

_ANNUAL_FROM = """
FROM closing c
LEFT JOIN fees f USING (portfolio_id, ticker)
LEFT JOIN profit r USING (portfolio_id, ticker)"""

ANNUAL_REPORT_SQL = _period_sql(
    """SELECT c.portfolio_id, c.ticker, c.date, c.current_quantity,
       c.avg_price * c.current_quantity AS current_position,
       coalesce(f.taxes, 0.0) AS taxes, coalesce(r.profit, 0.0) AS profit"""
    + _ANNUAL_FROM,
    _ANNUAL_CTES,
)

ORDER_REPORT_SQL = _period_sql(
    """SELECT portfolio_id, ticker, date, seq, current_quantity,
       row_number() OVER (PARTITION BY portfolio_id
                          ORDER BY ticker DESC, date DESC, current_quantity ASC, seq ASC) AS rank
FROM p"""
)


def filter_trades(
    spark: SparkSession,
    tables_dir: str,
    year: int = reports.DEFAULT_YEAR,
    ticker: str | None = None,
    sales_only: bool = False,
) -> DataFrame:
    """Cost-basis rows dated in ``year``, optionally of one ticker or sales only."""
    return reports.filter_trades(scanned_trades(spark, tables_dir), year, ticker, sales_only)


def closing_position(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Each position's state on its last trade of ``year``."""
    return reports.closing_position(scanned_trades(spark, tables_dir), year)


def position_cost(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Cost of each closing position of ``year``."""
    return reports.position_cost(scanned_trades(spark, tables_dir), year)


def fees_by_ticker(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Fees of ``year`` per position."""
    return reports.fees_by_ticker(scanned_trades(spark, tables_dir), year)


def realized_profit(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Realised profit of ``year``'s sales per position."""
    return reports.realized_profit(scanned_trades(spark, tables_dir), year)


def annual_report(
    spark: SparkSession,
    tables_dir: str,
    year: int = reports.DEFAULT_YEAR,
) -> DataFrame:
    """Per position traded in ``year``: closing quantity and cost, fees, realised profit."""
    return reports.annual_report(scanned_trades(spark, tables_dir), year)


def order_report(spark: SparkSession, tables_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """``year``'s trades in report order with their rank within each portfolio."""
    return reports.order_report(scanned_trades(spark, tables_dir), clean_trades(spark, tables_dir), year)


REPORT_CSV_SCHEMA = StructType(
    [
        StructField("portfolio_id", LongType()),
        StructField("ticker", StringType()),
        StructField("current_quantity", DoubleType()),
        StructField("current_position", DoubleType()),
        StructField("taxes", DoubleType()),
        StructField("profit", DoubleType()),
    ]
)

WRITE_REPORT_CSV_SQL = _period_sql(
    """SELECT c.portfolio_id, c.ticker, c.current_quantity,
       c.avg_price * c.current_quantity AS current_position,
       coalesce(f.taxes, 0.0) AS taxes, coalesce(r.profit, 0.0) AS profit"""
    + _ANNUAL_FROM,
    _ANNUAL_CTES,
)


def write_report_csv(
    spark: SparkSession, tables_dir: str, path: str | None = None, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Write the annual report as CSV with a header, then read it back.

    The file at ``path`` (by default a run folder in the shared folder) is
    replaced on every run; the returned frame is what was read back.
    """
    report = annual_report(spark, tables_dir, year).select(*REPORT_CSV_SCHEMA.fieldNames())
    target = path or f"{new_run_dir(spark, 'annual_report')}/annual_report.csv"
    sinks.write_report_csv(report, target)
    return sinks.read_report_csv(spark, target, REPORT_CSV_SCHEMA)


# --- stored trade table ----------------------------------------------------------------

STORED_TRADES_SCHEMA = StructType(
    [
        StructField("portfolio_id", LongType()),
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("seq", LongType()),
        StructField("quantity", DoubleType()),
        StructField("price", DoubleType()),
        StructField("taxes", DoubleType()),
        StructField("avg_price", DoubleType()),
        StructField("current_quantity", DoubleType()),
        StructField("_processed_at", TimestampType()),
    ]
)


def _tip(stored: DataFrame) -> DataFrame:
    """The last stored trade of each position: its (date, seq) and state."""
    latest = stored.groupBy(*POSITION).agg(
        F.max_by(F.struct("date", "seq", "avg_price", "current_quantity"), F.struct("date", "seq")).alias("_t")
    )
    return latest.select(
        *POSITION,
        F.col("_t.date").alias("_tip_date"),
        F.col("_t.seq").alias("_tip_seq"),
        F.col("_t.avg_price").alias("_tip_avg_price"),
        F.col("_t.current_quantity").alias("_tip_quantity"),
    )


def year_partition() -> Column:
    """Stored trades are partitioned by year: a run that only appends rewrites the latest year."""
    return F.coalesce(F.date_format("date", "yyyy"), F.lit("undated"))


def trades_to_store(
    trades: DataFrame, opening: DataFrame, stored: DataFrame
) -> DataFrame:
    """Cost-basis rows that a batch of clean trades adds to or changes in the stored table.

    Trades already stored under ``(portfolio_id, ticker, date, seq)`` are
    skipped. A position whose new trades all come after its last stored
    trade resumes from that stored state; a position receiving a back-dated
    trade is recomputed from its opening state over stored and new trades;
    a position with nothing stored starts from its opening state. Only the
    touched positions are scanned.
    """
    new = trades.join(stored.select(*TRADE_KEY), TRADE_KEY, "left_anti")
    first_new = new.groupBy(*POSITION).agg(F.min(F.struct("date", "seq")).alias("_first"))
    touched = first_new.join(_tip(stored), POSITION, "left").withColumn(
        "_mode",
        F.when(F.col("_tip_date").isNull(), F.lit("fresh"))
        .when(F.col("_first") > F.struct(F.col("_tip_date").alias("date"), F.col("_tip_seq").alias("seq")),
              F.lit("resume"))
        .otherwise(F.lit("recompute")),
    )
    trade_cols = ["portfolio_id", "ticker", "date", "seq", "quantity", "price", "taxes"]
    recompute = touched.where(F.col("_mode") == "recompute").select(*POSITION)
    to_scan = new.select(*trade_cols).unionByName(
        stored.select(*trade_cols).join(recompute, POSITION, "left_semi")
    )
    resumed = touched.where(F.col("_mode") == "resume").select(
        *POSITION,
        F.col("_tip_avg_price").alias("seed_avg_price"),
        F.col("_tip_quantity").alias("seed_quantity"),
    )
    restarted = opening.join(touched.where(F.col("_mode") != "resume").select(*POSITION), POSITION, "left_semi")
    return cb.cost_basis(to_scan, resumed.unionByName(restarted.select(*resumed.columns)))


def merge_new_trades(
    trades: DataFrame,
    opening: DataFrame,
    stored: DataFrame,
    run_ts=None,
) -> DataFrame:
    """The whole stored trade table after merging a batch (see :func:`trades_to_store`)."""
    changed = trades_to_store(trades, opening, stored)
    return upsert(stored, changed, TRADE_KEY, run_ts=run_ts).select(*STORED_TRADES_SCHEMA.fieldNames())


def run_trade_ingest(spark: SparkSession, tables_dir: str, database: Database, run_ts=None) -> DataFrame:
    """One run of the trade job against the tables in ``database``; returns the stored trades after it.

    Only the years holding added or recomputed trades are rewritten.
    """
    trades, rejected = sheets.read_trade_sheet(read_table(spark, tables_dir, "trade_sheet"))
    quarantine(database, rejected, run_ts)
    stored = database.read("trades", STORED_TRADES_SCHEMA)
    changed = trades_to_store(trades, seeds(spark, tables_dir), stored)
    merged = merge_into(database, "trades", changed, TRADE_KEY, year_partition(), run_ts=run_ts, bucket_by=TRADE_KEY)
    return merged.select(*STORED_TRADES_SCHEMA.fieldNames())


def ingest_trades(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Trade job: clean the sheet, quarantine rejects, resume cost basis, merge by key.

    The stored trade table lives in ``database`` (by default a new one in the
    shared folder). Rerunning on the same sheet changes nothing
    but ``_processed_at``.
    """
    stored = Database(spark, database or new_database(spark, "ingest_trades"))
    return run_trade_ingest(spark, tables_dir, stored).select(*SCANNED)


INGEST_TRADES_SQL = COST_BASIS_INCREMENTAL_SQL


def rebuild_cost_basis(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Recompute every position over its full history and replace the stored trades.

    Stored rows of trades no longer in the sheet disappear, because the
    table becomes the full recomputation rather than a merge.
    """
    stored = Database(spark, database or new_database(spark, "rebuild_cost_basis"))
    rebuilt = stamp_processed_at(scanned_trades(spark, tables_dir))
    written = stored.replace("trades", rebuilt.select(*STORED_TRADES_SCHEMA.fieldNames()), year_partition(), TRADE_KEY)
    return written.select("portfolio_id", "ticker", "date", "seq", "avg_price", "current_quantity")


REBUILD_COST_BASIS_SQL = f"""
WITH RECURSIVE {COST_BASIS_CTES}
SELECT portfolio_id, ticker, date, seq, avg_price, current_quantity FROM cb
"""


_JOINED_TRADES_CTE = TRADES_CTE.replace("\ntrades AS (", "\nsheet_trades AS (") + f""",
trades AS (
    SELECT portfolio_id, ticker, date, quantity, price, taxes, origin,
           row_number() OVER (PARTITION BY portfolio_id, ticker
                              ORDER BY date, origin DESC, seq, quantity <= 0, quantity, price, taxes) AS seq
    FROM (
        SELECT portfolio_id, ticker, date, seq, quantity, price, taxes, 'current' AS origin FROM sheet_trades
        UNION ALL
        SELECT portfolio_id, ticker, date, NULL, quantity, price, taxes, 'legacy' FROM ({READ_LEGACY_SHEET_SQL})
        WHERE date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND taxes IS NOT NULL
    )
)"""

INGEST_LEGACY_TRADES_SQL = f"""
WITH RECURSIVE {COST_BASIS_UNSEEDED_CTES.replace(TRADES_CTE, _JOINED_TRADES_CTE)}
SELECT c.portfolio_id, c.ticker, c.seq AS position_seq, t.origin, c.date, c.quantity, c.price, c.taxes, c.avg_price, c.current_quantity
FROM cb c JOIN trades t ON t.portfolio_id = c.portfolio_id AND t.ticker = c.ticker AND t.seq = c.seq
"""


def ingest_legacy_trades(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the old trade sheet ahead of the current one: cost basis over the joined history.

    The history replaces the stored opening states, so positions start empty.
    Legacy rows that cannot be read go to ``legacy_quarantine``. Each run
    replaces the ``trade_history`` table, so no trade is stored twice.
    """
    stored = Database(spark, database or new_database(spark, "ingest_legacy_trades"))
    legacy, rejected = sheets.split_legacy_trades(sheets.read_legacy_sheet(read_table(spark, tables_dir, "legacy_trades")))
    quarantine(stored, rejected, table="legacy_quarantine")
    history = cb.joined_history(legacy, clean_trades(spark, tables_dir))
    return stored.replace("trade_history", stamp_processed_at(history), year_partition()).select(*history.columns)
