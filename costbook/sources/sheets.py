"""Hand-kept worksheet exports: trades, legacy trades, dividends and corrections.

Every cell arrives as text and is parsed explicitly. Rows that cannot become
a valid trade are not dropped silently: :func:`parse_trade_sheet` names the
first rule each row breaks, so callers can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from costbook.functions.dates import parse_day_first
from costbook.functions.money import (
    clean_accounting_quantity,
    clean_money,
    clean_prefixed_amount,
    clean_ptbr_number,
)

TRADE_SHEET_COLUMNS = ("portfolio_id", "sheet_row", "date", "ticker", "quantity", "price", "taxes")
TRADE_COLUMNS = ("portfolio_id", "ticker", "date", "seq", "quantity", "price", "taxes")

# The legacy sheet's expected headers: the owner column and the fifteen
# Portuguese headers of the original worksheet.
LEGACY_HEADERS = (
    "portfolio_id",
    "data",
    "papel",
    "qtde",
    "preco",
    "taxas",
    "corretora",
    "mercado",
    "operacao",
    "prazo",
    "valor_operacao",
    "irrf",
    "nota",
    "conta",
    "observacao",
    "moeda",
)

MANUAL_SWAP_AMOUNTS = ("received_amount", "paid_taxes_amount", "paid_amount")


def _require(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks expected column(s) {missing}")


def parse_trade_sheet(raw: DataFrame) -> DataFrame:
    """Every trade-sheet row, parsed, with the first rule it breaks.

    ``reason`` is ``date`` (missing or impossible day), ``ticker`` (missing or
    blank), ``quantity``, ``price`` or ``taxes`` (missing) or ``duplicate_key`` (its ``(portfolio_id,
    sheet_row)`` holds rows that differ); it is NULL for a valid row. Exact
    repeats of a row are valid copies. Money text is read by
    :func:`~costbook.functions.money.clean_money`.
    """
    _require(raw, TRADE_SHEET_COLUMNS, "trade sheet")
    key = Window.partitionBy("portfolio_id", "sheet_row")
    row_hash = F.xxhash64(*[F.col(c) for c in TRADE_SHEET_COLUMNS])
    parsed = raw.select(
        F.col("portfolio_id").cast("long").alias("portfolio_id"),
        F.col("sheet_row").cast("long").alias("sheet_row"),
        parse_day_first(F.col("date")).alias("date"),
        F.col("ticker").cast("string").alias("ticker"),
        F.col("quantity").try_cast("double").alias("quantity"),
        clean_money(F.col("price")).alias("price"),
        clean_money(F.col("taxes")).alias("taxes"),
        row_hash.alias("_row_hash"),
    )
    differs = F.min("_row_hash").over(key) != F.max("_row_hash").over(key)
    reason = (
        F.when(F.col("date").isNull(), F.lit("date"))
        .when(F.col("ticker").isNull() | F.col("ticker").rlike(r"^\s*$"), F.lit("ticker"))
        .when(F.col("quantity").isNull() | F.isnan("quantity"), F.lit("quantity"))
        .when(F.col("price").isNull(), F.lit("price"))
        .when(F.col("taxes").isNull(), F.lit("taxes"))
        .when(differs, F.lit("duplicate_key"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("_copy", F.row_number().over(key.orderBy("_row_hash")))
    )


def conform_trade_sheet(raw: DataFrame) -> DataFrame:
    """One row per input row: ``(portfolio_id, sheet_row, valid, reason)``."""
    return parse_trade_sheet(raw).select("portfolio_id", "sheet_row", "valid", "reason")


def read_trade_sheet(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(trades, rejected)`` from a trade-sheet export.

    Trades are one per ``(portfolio_id, sheet_row)`` with ``seq = sheet_row``,
    the stable same-day order. Rejected rows keep their parsed values and the
    reason, ready for a quarantine table.
    """
    parsed = parse_trade_sheet(raw)
    trades = parsed.where(F.col("valid") & (F.col("_copy") == 1)).select(
        "portfolio_id",
        "ticker",
        "date",
        F.col("sheet_row").alias("seq"),
        "quantity",
        "price",
        "taxes",
    )
    rejected = parsed.where(~F.col("valid")).select(
        "portfolio_id", "sheet_row", "date", "ticker", "quantity", "price", "taxes", "reason"
    )
    return trades, rejected


def read_legacy_sheet(raw: DataFrame) -> DataFrame:
    """Typed trades from the legacy Portuguese sheet.

    The expected headers are checked first. Rows with a blank date are
    skipped; quantities use the accounting style, price and fees the
    ``R$`` style with a lone dash as 0.
    """
    _require(raw, LEGACY_HEADERS, "legacy trade sheet")
    return raw.where(F.col("data").isNotNull() & (F.trim("data") != "")).select(
        F.col("portfolio_id").cast("long").alias("portfolio_id"),
        F.try_to_date(F.col("data"), "dd/MM/yyyy").alias("date"),
        F.col("papel").alias("ticker"),
        clean_accounting_quantity("qtde").alias("quantity"),
        clean_prefixed_amount("preco").alias("price"),
        clean_prefixed_amount("taxas").alias("taxes"),
    )


def split_legacy_trades(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy trades that can be used, and the others with the first unreadable column as ``reason``."""
    unreadable = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("date", "quantity", "price", "taxes")])
    checked = legacy.withColumn("reason", unreadable)
    return checked.where("reason is null").drop("reason"), checked.where("reason is not null")


def read_manual_swaps(raw: DataFrame) -> DataFrame:
    """Hand-corrected swaps: decimal commas and day-first dates.

    Amounts drop dots and read the comma as the decimal mark; text that does
    not parse is NULL. The other columns are copied.
    """
    _require(raw, ("line_no", "user_id", "id", "date", *MANUAL_SWAP_AMOUNTS), "manual swap file")
    return raw.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("id").cast("string").alias("id"),
        parse_day_first("date").alias("date"),
        *[clean_ptbr_number(c).alias(c) for c in MANUAL_SWAP_AMOUNTS],
        F.col("received_currency").cast("string").alias("received_currency"),
        F.col("paid_taxes_currency").cast("string").alias("paid_taxes_currency"),
        F.col("paid_currency").cast("string").alias("paid_currency"),
        F.col("exchange_name").cast("string").alias("exchange_name"),
        F.col("line_no").cast("long").alias("line_no"),
    )


def read_dividend_sheet(raw: DataFrame) -> DataFrame:
    """Typed dividend and income entries; the value text NULL stays NULL."""
    _require(raw, ("portfolio_id", "sheet_row", "date", "ticker", "type", "source", "value"), "dividend sheet")
    return raw.select(
        F.col("portfolio_id").cast("long").alias("portfolio_id"),
        F.col("sheet_row").cast("long").alias("sheet_row"),
        F.try_to_date(F.col("date"), "dd/MM/yyyy").alias("date"),
        "ticker",
        "type",
        "source",
        clean_money("value").alias("value"),
    )


HEADERLESS_COLUMNS = ("date", "ticker", "quantity", "price", "taxes")


def read_headerless_trades(spark: SparkSession, paths: list[str], portfolio_id: int = 0, sep: str = ",") -> DataFrame:
    """Trades from headerless CSV exports with five positional columns.

    The columns are date (day first), ticker, quantity, price and fee, with
    pt-BR numbers (dots group thousands, the comma is decimal). The files
    carry no owner and no trade number: ``portfolio_id`` is the given
    constant, and ``seq`` numbers the trades of a position and day in a fixed
    order (larger quantity first, then price, then fee) so that reruns give
    the same keys.
    """
    schema = StructType([StructField(c, StringType()) for c in HEADERLESS_COLUMNS])
    raw = spark.read.schema(schema).option("header", False).option("sep", sep).csv(paths)
    typed = raw.select(
        F.lit(portfolio_id).cast("long").alias("portfolio_id"),
        F.trim("ticker").alias("ticker"),
        parse_day_first(F.trim("date")).alias("date"),
        clean_ptbr_number("quantity").alias("quantity"),
        clean_ptbr_number("price").alias("price"),
        clean_ptbr_number("taxes").alias("taxes"),
    )
    day = Window.partitionBy("portfolio_id", "ticker", "date").orderBy(
        F.col("quantity").desc(), F.col("price").asc(), F.col("taxes").asc()
    )
    return typed.withColumn("seq", F.row_number().over(day).cast("long")).select(*TRADE_COLUMNS)
