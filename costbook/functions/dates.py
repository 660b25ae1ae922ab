"""Date text and epoch conversions.

Epoch conversions use integer day arithmetic, so they give UTC dates whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400

# The four date layouts of the raw exports, by the name used in reports.
LEDGER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WITHDRAWAL_TIME_FORMAT = "yy-MM-dd HH:mm:ss"
DAY_FIRST_FORMAT = "d/M/yyyy"
ISO_8601 = "iso8601"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_ledger_time(col: Column | str) -> Column:
    """Calendar date of ``yyyy-MM-dd HH:mm:ss`` text; NULL if it does not parse."""
    return F.try_to_date(_as_column(col), LEDGER_TIME_FORMAT)


def parse_two_digit_year_time(col: Column | str) -> Column:
    """Calendar date of ``yy-MM-dd HH:mm:ss`` text; two-digit years are 20yy."""
    return F.try_to_date(_as_column(col), WITHDRAWAL_TIME_FORMAT)


def parse_day_first(col: Column | str) -> Column:
    """Day-first dates with one- or two-digit day and month (``5/1/2024``).

    Days that do not exist (``31/02/2024``) give NULL.
    """
    return F.try_to_date(_as_column(col), DAY_FIRST_FORMAT)


def parse_iso_written_date(col: Column | str) -> Column:
    """The calendar date written in an ISO 8601 timestamp, offsets not applied."""
    return F.try_to_date(F.substring(_as_column(col), 1, 10), "yyyy-MM-dd")


def epoch_seconds_to_date(col: Column | str) -> Column:
    """UTC date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(_as_column(col) / SECONDS_PER_DAY).cast("int"))


def epoch_ms_to_date(col: Column | str) -> Column:
    """UTC date of an epoch in milliseconds."""
    return F.date_from_unix_date(F.floor(_as_column(col) / MS_PER_DAY).cast("int"))


def date_to_epoch_ms(col: Column | str) -> Column:
    """Midnight UTC of a date, in epoch milliseconds."""
    return F.unix_date(_as_column(col)).cast("long") * F.lit(MS_PER_DAY)
