"""Holdings snapshots and the year-over-year asset declaration.

A snapshot sums trades up to a cutoff: quantity, total invested (price times
quantity plus fees, over buys) and net cash flow (minus the same over all
trades). Money terms are summed in exact fixed point, each term rounded to
1e-6 and added as integers, so totals do not depend on partitioning or
summation order; equality tests between snapshots use whole cents.

Opening rows of a year are a subset of its closing rows, so the opening and
closing snapshots come from one conditional aggregate over one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ("portfolio_id", "ticker")
MICRO = 1_000_000
DEFAULT_YEAR = 2024

COMPARISON_COLUMNS = (
    "portfolio_id",
    "ticker",
    "total_invested_old",
    "total_invested_current",
    "quantity_old",
    "quantity_current",
    "profit_old",
    "profit_current",
)


def _rounded(x: Column) -> Column:
    """Whole units as an exact decimal, wide enough for sums of any size."""
    return F.floor((x + F.lit(0.5)).cast("decimal(38,8)")).cast("decimal(28,0)")


def _micro(x: Column) -> Column:
    return _rounded(x * F.lit(MICRO))


def _cents(x: Column) -> Column:
    return _rounded(x * F.lit(100))


def _flow() -> Column:
    return F.col("price") * F.col("quantity") + F.col("taxes")


def _snapshot_aggs(selected: Column, suffix: str) -> list[Column]:
    buy = selected & (F.col("quantity") > 0)
    flow = _flow()
    return [
        F.sum(F.when(selected, F.col("quantity"))).alias(f"quantity{suffix}"),
        F.sum(F.when(buy, _micro(flow))).alias(f"_invested_micro{suffix}"),
        F.sum(F.when(selected, _micro(flow))).alias(f"_flow_micro{suffix}"),
        F.sum(F.when(buy, _cents(flow))).alias(f"_invested_cents{suffix}"),
        F.sum(F.when(selected, _cents(flow))).alias(f"_flow_cents{suffix}"),
        F.count(F.when(selected, F.lit(1))).alias(f"_rows{suffix}"),
    ]


def _from_micro(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("double") / F.lit(float(MICRO))


def holdings_snapshot(trades: DataFrame, cutoff: dt.date | str, inclusive: bool = True) -> DataFrame:
    """Quantity, total invested and net cash flow per position up to ``cutoff``."""
    cut = F.lit(cutoff).cast("date")
    selected = (F.col("date") <= cut) if inclusive else (F.col("date") < cut)
    agg = trades.where(selected).groupBy(*POSITION).agg(*_snapshot_aggs(F.lit(True), ""))
    return agg.select(
        *POSITION,
        F.col("quantity").cast("double").alias("quantity"),
        _from_micro("_invested_micro").alias("invested"),
        (F.lit(0.0) - _from_micro("_flow_micro")).alias("profit"),
    )


def _comparison(trades: DataFrame, year: int) -> DataFrame:
    """Opening and closing snapshots of ``year`` side by side, with cent totals."""
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    old = F.col("date") < F.lit(start)
    current = F.col("date") <= F.lit(end)
    agg = (
        trades.where(current)
        .groupBy(*POSITION)
        .agg(*_snapshot_aggs(old, "_old"), *_snapshot_aggs(F.lit(True), "_current"))
    )
    out = [*POSITION]
    for s in ("_old", "_current"):
        out += [
            _from_micro(f"_invested_micro{s}").alias(f"total_invested{s}"),
            F.coalesce(F.col(f"quantity{s}"), F.lit(0.0)).cast("double").alias(f"quantity{s}"),
            (F.lit(0.0) - _from_micro(f"_flow_micro{s}")).alias(f"profit{s}"),
            F.coalesce(F.col(f"_invested_cents{s}"), F.lit(0)).alias(f"_invested_cents{s}"),
            (F.lit(0) - F.coalesce(F.col(f"_flow_cents{s}"), F.lit(0))).alias(f"_profit_cents{s}"),
        ]
    return agg.select(*out)


def holdings_comparison(trades: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Holdings before 1 January and on 31 December of ``year``; missing values are 0."""
    return _comparison(trades, year).select(*COMPARISON_COLUMNS)


def _zeroed(trades: DataFrame, year: int) -> DataFrame:
    df = _comparison(trades, year)
    for s in ("_old", "_current"):
        unsold = F.col(f"_profit_cents{s}") == -F.col(f"_invested_cents{s}")
        df = df.withColumn(f"profit{s}", F.when(unsold, F.lit(0.0)).otherwise(F.col(f"profit{s}")))
        df = df.withColumn(f"_profit_cents{s}", F.when(unsold, F.lit(0)).otherwise(F.col(f"_profit_cents{s}")))
    return df


def zero_unsold_profit(trades: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The comparison with each profit set to 0 where nothing was sold.

    "Nothing sold" means the profit equals minus the amount invested, tested
    in whole cents.
    """
    return _zeroed(trades, year).select(*COMPARISON_COLUMNS)


def _changed(trades: DataFrame, year: int) -> DataFrame:
    df = _zeroed(trades, year)
    unchanged = (
        (F.col("_invested_cents_old") == F.col("_invested_cents_current"))
        & (F.col("quantity_old") == F.col("quantity_current"))
        & (F.col("_profit_cents_old") == F.col("_profit_cents_current"))
    )
    return df.where(~unchanged)


def changed_holdings(trades: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Positions whose invested amount, quantity or profit changed over the year."""
    return _changed(trades, year).select(*COMPARISON_COLUMNS)


def discrimination(ticker: Column, quantity: Column) -> Column:
    """``<ticker> - <whole quantity> ações emitidas``, the quantity truncated toward zero."""
    whole = F.when(quantity >= 0, F.floor(quantity)).otherwise(F.ceil(quantity)).cast("long")
    return F.concat(ticker, F.lit(" - "), whole.cast("string"), F.lit(" ações emitidas"))


def declaration_label(trades: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The declaration text of every changed holding."""
    return _changed(trades, year).select(
        *POSITION, discrimination(F.col("ticker"), F.col("quantity_current")).alias("discrimination")
    )


def asset_declaration(trades: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Changed holdings with their declaration text, largest closing quantity first."""
    df = _changed(trades, year)
    return df.select(
        *COMPARISON_COLUMNS, discrimination(F.col("ticker"), F.col("quantity_current")).alias("discrimination")
    ).orderBy(F.col("quantity_current").desc(), F.col("quantity_old").desc(), *POSITION)
