"""Column expressions that clean raw text into typed values.

All of them are built from native Spark functions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from costbook.functions.dates import (
    date_to_epoch_ms,
    epoch_ms_to_date,
    epoch_seconds_to_date,
    parse_day_first,
    parse_iso_written_date,
    parse_ledger_time,
    parse_two_digit_year_time,
)
from costbook.functions.money import (
    clean_accounting_quantity,
    clean_money,
    clean_prefixed_amount,
    clean_ptbr_number,
)
from costbook.functions.symbols import (
    repair_buy_symbols,
    split_instrument,
    split_three_characters,
)

__all__ = [
    "clean_accounting_quantity",
    "clean_money",
    "clean_prefixed_amount",
    "clean_ptbr_number",
    "date_to_epoch_ms",
    "epoch_ms_to_date",
    "epoch_seconds_to_date",
    "parse_day_first",
    "parse_iso_written_date",
    "parse_ledger_time",
    "parse_two_digit_year_time",
    "repair_buy_symbols",
    "split_instrument",
    "split_three_characters",
]
