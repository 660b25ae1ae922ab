"""The exchange ledger export and its withdrawal export.

A ledger row is a *leg*: one signed balance change. Legs of one owner in one
second form a transaction, keyed by ``(user_id, id)`` where ``id`` is the
export's time text unchanged.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.functions.dates import parse_ledger_time, parse_two_digit_year_time
from costbook.sources.store import written

EXCHANGE = "binance"

# Columns every ledger export must carry (compared without case).
LEDGER_REQUIRED = ("user_id", "utc_time", "account", "operation", "coin", "change")

# Columns every withdrawal export must carry, and the export's own header
# spellings that mean the same column.
WITHDRAWAL_REQUIRED = ("user_id", "date_utc", "coin", "amount", "fee", "address")
WITHDRAWAL_ALIASES = {"date(utc+0)": "date_utc", "date(utc)": "date_utc"}

LEG_COLUMNS = ("user_id", "id", "date", "account", "operation", "coin", "change")


def _by_lower_name(raw: DataFrame, aliases: dict[str, str] | None = None) -> dict[str, str]:
    names = {}
    for c in raw.columns:
        key = c.strip().lower()
        key = (aliases or {}).get(key, key)
        names[key] = c
    return names


def _require(names: dict[str, str], required: tuple[str, ...], what: str) -> None:
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {sorted(names.values())}")


def read_ledger(raw: DataFrame) -> DataFrame:
    """Typed legs from a landed ledger export.

    ``id`` is the time text unchanged and ``date`` its calendar date (NULL if
    it does not parse). Account, operation and coin are copied exactly, with
    no trimming or case change, and exact repeats are kept.
    """
    names = _by_lower_name(raw)
    _require(names, LEDGER_REQUIRED, "ledger export")
    time_text = F.col(names["utc_time"]).cast("string")
    return raw.select(
        F.col(names["user_id"]).cast("long").alias("user_id"),
        time_text.alias("id"),
        parse_ledger_time(time_text).alias("date"),
        F.col(names["account"]).cast("string").alias("account"),
        F.col(names["operation"]).cast("string").alias("operation"),
        F.col(names["coin"]).cast("string").alias("coin"),
        F.col(names["change"]).try_cast("double").alias("change"),
    )


def _file_headers(spark: SparkSession, paths: list[str], sep: str, names: dict[str, str], required: tuple[str, ...]) -> DataFrame:
    """One row per CSV file: its path, header cells, and how many of the required columns they name.

    The header is the line with most required column names in it, in practice the first.
    """
    line = F.translate("value", '"\ufeff\r', "")
    cells = F.transform(F.split(line, re.escape(sep)), lambda cell: F.lower(F.trim(cell)))
    if names:
        renamed = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
        cells = F.transform(cells, lambda cell: F.coalesce(F.element_at(renamed, cell), cell))
    found = F.size(F.array_intersect(cells, F.array(*map(F.lit, required))))
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("_file"), cells.alias("_header"), found.alias("_found"))
    best = F.max_by(F.struct("_header", "_found"), "_found").alias("_best")
    return written(lines.groupBy("_file").agg(best).select("_file", "_best.*"), "csv_headers")


def _read_csv_files(
    spark: SparkSession, paths: list[str], sep: str, required: tuple[str, ...], what: str, aliases: dict[str, str] | None = None
) -> DataFrame:
    """The required columns of many CSV files as text, each found by its own file's header.

    However many files and column orders there are, one job reads the headers
    and one scan the rows. A file without a required column is an error.
    """
    headers = _file_headers(spark, paths, sep, aliases or {}, required)
    incomplete = headers.where(F.col("_found") < len(required)).first()
    if incomplete:
        missing = [c for c in required if c not in incomplete["_header"]]
        raise ValueError(f"{what} {incomplete['_file']} lacks required column(s) {missing}; it has {incomplete['_header']}")
    width = headers.agg(F.max(F.size("_header"))).first()[0] or 1
    cells = [f"_c{i}" for i in range(width)]
    rows = spark.read.schema(", ".join(f"{c} string" for c in cells)).option("sep", sep).csv(paths)
    rows = rows.select(F.col("_metadata.file_path").alias("_file"), F.array(*cells).alias("_cells")).join(headers, "_file")
    found = rows.select(*[F.get("_cells", F.array_position("_header", F.lit(c)).cast("int") - 1).alias(c) for c in required])
    spellings = {c: [c, *[alias for alias, name in (aliases or {}).items() if name == c]] for c in required}
    is_header = reduce(and_, [F.coalesce(F.lower(F.trim(F.translate(c, "\ufeff", ""))).isin(spellings[c]), F.lit(False)) for c in required])
    return found.where(~is_header)


def read_ledger_csv(spark: SparkSession, paths: list[str], sep: str = ",") -> DataFrame:
    """Read many ledger CSV exports as one table of legs.

    Each file's columns are matched by header name, so exports with different
    column orders line up; a file missing a required header is an error
    rather than a silent misread.
    """
    return read_ledger(_read_csv_files(spark, paths, sep, LEDGER_REQUIRED, "ledger file"))


def read_withdrawals(raw: DataFrame, keep_trace: bool = False) -> DataFrame:
    """Withdrawal rows from a landed withdrawal export.

    Exact repeated rows collapse. ``id`` is the time text unchanged and
    ``date`` its date with two-digit years read as 20yy; the fee is charged in
    the withdrawn coin. Status is not used, so cancelled rows stay. With
    ``keep_trace`` the export's network, txid and status columns (when
    present) are kept too, which tells apart rows that differ only there.
    """
    names = _by_lower_name(raw, WITHDRAWAL_ALIASES)
    _require(names, WITHDRAWAL_REQUIRED, "withdrawal export")
    time_text = F.col(names["date_utc"]).cast("string")
    trace = [F.col(names[c]).cast("string").alias(c) for c in ("network", "txid", "status") if c in names]
    return (
        raw.distinct()
        .select(
            F.col(names["user_id"]).cast("long").alias("user_id"),
            time_text.alias("id"),
            parse_two_digit_year_time(time_text).alias("date"),
            F.col(names["amount"]).try_cast("double").alias("amount"),
            F.col(names["fee"]).try_cast("double").alias("tax"),
            F.col(names["coin"]).cast("string").alias("currency_amount"),
            F.col(names["coin"]).cast("string").alias("currency_tax"),
            F.lit(EXCHANGE).alias("source"),
            F.col(names["address"]).cast("string").alias("destiny"),
            *(trace if keep_trace else []),
        )
    )


def read_withdrawals_csv(spark: SparkSession, paths: list[str], sep: str = ";") -> DataFrame:
    """Read ``;``-separated withdrawal exports, matching columns by header name."""
    return read_withdrawals(_read_csv_files(spark, paths, sep, WITHDRAWAL_REQUIRED, "withdrawal file", WITHDRAWAL_ALIASES))
