"""SQL over the landed tables.

The tables of a folder become temporary views and a SQL statement runs over
them with bound parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from costbook.sources.tables import query_tables as _query_tables

# Latest stored date of every series up to a bound day, the question asked
# before each quote refresh.
STORED_HIGH_WATER_QUERY = """
SELECT asset, currency, max(date) AS last_date, count(*) AS stored_days
FROM stored_quotes
WHERE date <= :as_of
GROUP BY asset, currency
"""

DEFAULT_ARGS = {"as_of": dt.date(2025, 7, 31)}

QUERY_TABLES_SQL = """
SELECT asset, currency, max(date) AS last_date, count(*) AS stored_days
FROM stored_quotes
WHERE date <= DATE '2025-07-31'
GROUP BY asset, currency
"""


def query_tables(
    spark: SparkSession,
    tables_dir: str,
    query: str = STORED_HIGH_WATER_QUERY,
    args: dict | None = None,
) -> DataFrame:
    """Run ``query`` over the folder's tables; by default the stored series' high-water marks."""
    if args is None:
        args = DEFAULT_ARGS if query == STORED_HIGH_WATER_QUERY else {}
    return _query_tables(spark, tables_dir, query, args)
