"""Every job with reference SQL matches it, on the sf0.01 tables and on the odd rows.

The reference SQL constants live beside each job (``<NAME>_SQL`` next to the
function ``<name>``) and state in plain DuckDB SQL what the job returns.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from costbook.plans import cleaning, declaration, dividends, exchange, ledger, performance, positions, quotes, tables, tax, valuation

MODULES = [cleaning, declaration, dividends, exchange, ledger, performance, positions, quotes, tables, tax, valuation]

CASES = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in sorted(vars(module))
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[: -len("_SQL")].lower())
]


def _check(spark, folder, module, job):
    sql = getattr(module, f"{job.upper()}_SQL")
    got = getattr(module, job)(spark, folder)
    assert_same_rows(got, duckdb_result(folder, sql), rel=1e-9, abs_=1e-7)


@pytest.mark.parametrize("module,job", CASES, ids=[f"{m.__name__.split('.')[-1]}.{j}" for m, j in CASES])
def test_matches_reference_sql(spark, tables_mid, module, job):
    _check(spark, tables_mid, module, job)


@pytest.mark.parametrize("module,job", CASES, ids=[f"{m.__name__.split('.')[-1]}.{j}" for m, j in CASES])
def test_matches_reference_sql_on_odd_rows(spark, tables_odd, module, job):
    _check(spark, tables_odd, module, job)
