"""Instrument codes of the second exchange, such as ``BTCBRL``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote currencies recognised as instrument suffixes.
QUOTE_SUFFIXES = ("BRL", "USDT", "USDC", "BTC", "ETH")

# Whole-value fixes that the three-character split needs on buy fills:
# received and fee currency, then paid currency.
BASE_REPAIRS = {"DOG": "DOGE", "LIN": "LINK"}
QUOTE_REPAIRS = {"EBRL": "BRL", "KBRL": "BRL"}


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_instrument(col: Column | str, suffixes: tuple[str, ...] = QUOTE_SUFFIXES) -> tuple[Column, Column]:
    """``(base, quote)`` of an instrument code.

    The quote is the longest known suffix that leaves a non-empty base; with
    no known suffix the base is the first three characters. Case is kept.
    """
    code = _as_column(col)
    quote = None
    for suffix in sorted(suffixes, key=len, reverse=True):
        matches = code.endswith(suffix) & (F.length(code) > len(suffix))
        quote = F.when(matches, F.lit(suffix)) if quote is None else quote.when(matches, F.lit(suffix))
    quote = quote.otherwise(F.substring(code, 4, 1 << 20))
    base = F.substring(code, F.lit(1), F.length(code) - F.length(quote))
    return base, quote


def split_three_characters(col: Column | str) -> tuple[Column, Column]:
    """``(first three characters, rest)``: the naive split of an instrument."""
    code = _as_column(col)
    return F.substring(code, 1, 3), F.substring(code, 4, 1 << 20)


def _replace_whole(col: Column, mapping: dict[str, str]) -> Column:
    out = col
    for old, new in mapping.items():
        out = F.when(col == old, F.lit(new)).otherwise(out)
    return out


def repair_buy_symbols(base: Column, quote: Column) -> tuple[Column, Column]:
    """Apply the whole-value fixes to a three-character split."""
    return _replace_whole(base, BASE_REPAIRS), _replace_whole(quote, QUOTE_REPAIRS)
