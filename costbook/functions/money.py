"""Number text in the Brazilian styles found in hand-kept sheets.

Three readers are kept apart on purpose, because they disagree on ``1.234``:

* :func:`clean_money` guesses the decimal mark (``1.234`` is 1.234);
* :func:`clean_ptbr_number` and :func:`clean_prefixed_amount` treat dots as
  thousands separators (``1.234`` is 1234);
* :func:`clean_accounting_quantity` reads whole share counts where
  parentheses mark a sale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for zero in a money column.
ZERO_PLACEHOLDERS = ("R$ -", "R$  -", "R$-", "-")


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_money(col: Column | str, on_error: float | None = 0.0) -> Column:
    """Free-form BRL money text to a double.

    A dash placeholder is 0. Otherwise the ``R$`` prefix is dropped and only
    digits, ``,``, ``.`` and ``-`` are kept. When both separators occur the
    rightmost one is the decimal mark and the other is dropped; otherwise a
    comma is the decimal mark. Text that still does not parse gives
    ``on_error`` (0 by default, or ``None`` for NULL). NULL stays NULL.
    """
    text = F.trim(_as_column(col))
    body = F.regexp_replace(F.regexp_replace(text, r"R\$\s*", ""), r"[^0-9,.\-]", "")
    has_comma = F.instr(body, ",") > 0
    has_dot = F.instr(body, ".") > 0
    rightmost = F.regexp_extract(body, r"([.,])[^.,]*$", 1)
    normalised = (
        F.when(has_comma & has_dot & (rightmost == ","), F.translate(F.translate(body, ".", ""), ",", "."))
        .when(has_comma & has_dot, F.translate(body, ",", ""))
        .otherwise(F.translate(body, ",", "."))
    )
    parsed = normalised.try_cast("double")
    fallback = F.lit(on_error).cast("double")
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(text.isin(*ZERO_PLACEHOLDERS), F.lit(0.0))
        .otherwise(F.coalesce(parsed, fallback))
    )


def clean_accounting_quantity(col: Column | str) -> Column:
    """Whole share counts: dots group thousands, parentheses mean negative.

    ``(1.000)`` is -1000 and ``2.500`` is 2500; other text is NULL.
    """
    body = F.translate(F.trim(_as_column(col)), ".", "")
    wrapped = body.rlike(r"^\([0-9]+\)$")
    inner = F.regexp_extract(body, r"^\(([0-9]+)\)$", 1)
    return (
        F.when(wrapped, -inner.try_cast("long"))
        .when(body.rlike(r"^-?[0-9]+$"), body.try_cast("long"))
        .otherwise(F.lit(None).cast("long"))
    )


def clean_prefixed_amount(col: Column | str) -> Column:
    """``R$``-prefixed amounts with a decimal comma.

    Spaces and ``R$`` are removed, a lone dash is 0, dots are dropped and the
    comma is the decimal mark; a leading minus keeps its sign (``-R$ 0,40`` is
    -0.4). Anything else is NULL.
    """
    body = F.regexp_replace(F.regexp_replace(F.trim(_as_column(col)), r"R\$", ""), r"\s", "")
    number = F.translate(F.translate(body, ".", ""), ",", ".")
    return (
        F.when(body == "-", F.lit(0.0))
        .when(number.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), number.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def clean_ptbr_number(col: Column | str) -> Column:
    """Strict pt-BR numbers: dots group thousands, the comma is decimal.

    ``1.234,5`` is 1234.5 and ``1.234`` is 1234; failure is NULL.
    """
    number = F.translate(F.translate(F.trim(_as_column(col)), ".", ""), ",", ".")
    return (
        F.when(number.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), number.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
