"""Plan checks over every read-only job.

No job may contain a cartesian product, a row-at-a-time Python UDF, or an
exchange into a single partition (an unpartitioned window or a global
aggregate that funnels rows into one task). Python runs only in the
cost-basis scan and the jobs built on it.
"""

from __future__ import annotations

import inspect
import os

import pytest

from costbook.plans import cleaning, declaration, dividends, exchange, ledger, positions, quotes, valuation
from costbook.session import shared_dir

# Jobs that write stored tables or files are left out: planning them runs them.
WRITERS = {
    "conform_table", "write_report_csv", "ingest_trades", "rebuild_cost_basis", "asset_declaration",
    "read_trade_sheet", "review_queue", "ingest_ledger", "classify_ledger", "apply_corrections", "append", "ingest_quotes", "ingest_wallet_quotes",
}
# Jobs whose plans contain the cost-basis scan.
SCANNING = {
    "cost_basis", "cost_basis_incremental", "latest_position", "filter_trades", "closing_position",
    "position_cost", "fees_by_ticker", "realized_profit", "annual_report", "order_report",
}
HELPERS = {"clean_trades", "seeds", "scanned_trades", "legs", "classified", "merge_quotes",
           "latest_corrections", "load_quotes", "wallet_series", "trades_to_store", "merge_new_trades",
           "run_trade_ingest", "run_ledger_ingest", "run_corrections", "year_partition", "month_partition"}


def _jobs():
    for module in (cleaning, declaration, exchange, ledger, positions, quotes):
        for name, fn in vars(module).items():
            if name.startswith("_") or name in WRITERS or name in HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                yield name, fn


JOBS = sorted(_jobs(), key=lambda item: item[0])


@pytest.mark.parametrize("name,job", JOBS, ids=[name for name, _ in JOBS])
def test_plan_shape(spark, tables_mid, name, job):
    plan = job(spark, tables_mid)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    python_steps = ("MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
    if name not in SCANNING:
        assert not any(step in plan for step in python_steps), name


@pytest.mark.parametrize("job", [quotes.tag_quotes, quotes.all_quotes])
def test_all_quote_layouts_are_parsed_in_one_scan(spark, tables_mid, job):
    plan = job(spark, tables_mid)._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


REPORTS = [
    valuation.market_value, valuation.profit_summary, valuation.allocation_shares, valuation.index_comparison, valuation.crypto_portfolio, dividends.income_report,
]


def _written(spark):
    folder = f"{shared_dir(spark)}/costbook".removeprefix("file:")
    return len(spark.catalog.listDatabases()), sorted(os.listdir(folder)) if os.path.isdir(folder) else []


@pytest.mark.parametrize("report", REPORTS)
def test_reports_write_nothing(spark, tables_small, report):
    before = _written(spark)
    assert report(spark, tables_small).count() > 0
    assert _written(spark) == before
