"""Dividend and income entries merged into the stored income table.

Reads ``dividend_sheet``. The stored table is keyed by (portfolio_id, date,
ticker, type, source); a later sheet row of the same key is a correction and
wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.plans.sql_parts import money_sql
from costbook.sources import sheets
from costbook.sources.store import Database, last_per_key, merge_into, new_database
from costbook.sources.tables import read_table

DIVIDEND_KEY = ["portfolio_id", "date", "ticker", "type", "source"]

INGEST_DIVIDENDS_SQL = f"""
SELECT portfolio_id, date, ticker, type, source, value FROM (
    SELECT portfolio_id, CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS date, ticker, type, source,
           {money_sql('value')} AS value,
           row_number() OVER (PARTITION BY portfolio_id, CAST(try_strptime(date, '%d/%m/%Y') AS DATE),
                                           ticker, type, source ORDER BY sheet_row DESC) AS k
    FROM dividend_sheet
) WHERE k = 1
"""


INCOME_COLUMNS = ["portfolio_id", "date", "ticker", "type", "source", "value"]


def current_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What :func:`ingest_dividends` stores, for reports that only read it."""
    entries = sheets.read_dividend_sheet(read_table(spark, tables_dir, "dividend_sheet"))
    return last_per_key(entries, DIVIDEND_KEY, ["sheet_row"]).select(*INCOME_COLUMNS)


def ingest_dividends(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Merge dividend entries into the stored income table by date, ticker, type and source.

    The entry with the highest sheet row wins; reruns change only
    ``_processed_at``.
    """
    entries = sheets.read_dividend_sheet(read_table(spark, tables_dir, "dividend_sheet"))
    stored = Database(spark, database or new_database(spark, "ingest_dividends"))
    year = F.coalesce(F.date_format("date", "yyyy"), F.lit("undated"))
    written = merge_into(stored, "dividends", entries, DIVIDEND_KEY, year, order_by=["sheet_row"])
    return written.select(*INCOME_COLUMNS)


INCOME_TYPES = {"dividendo": "Dividendo", "jcp": "JCP", "rendimento": "Rendimento", "amortizacao": "Amortizacao"}

INCOME_REPORT_SQL = f"""
SELECT portfolio_id, ticker, CAST(year(date) AS INTEGER) AS year,
       {", ".join(f"coalesce(sum(value) FILTER (type = '{kind}'), 0.0) AS {name}" for name, kind in INCOME_TYPES.items())},
       coalesce(sum(value), 0.0) AS total
FROM ({INGEST_DIVIDENDS_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""


def income_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income per portfolio, ticker and year, split by the types that the tax return asks for.

    Counts the stored entries, so a corrected entry counts once. Entries
    without a readable date belong to no year.
    """
    stored = current_income(spark, tables_dir).where("date is not null")
    value = F.coalesce("value", F.lit(0.0))
    return stored.groupBy("portfolio_id", "ticker", F.year("date").alias("year")).agg(
        *[F.sum(F.when(F.col("type") == kind, value).otherwise(0.0)).alias(name) for name, kind in INCOME_TYPES.items()],
        F.sum(value).alias("total"),
    )
