"""End-to-end jobs: reruns, back-dated trades, corrections and stream restarts."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from costbook.operators import cost_basis as cb
from costbook.plans import dividends, ledger, positions, quotes
from costbook.sources import sheets
from costbook.sources.store import Database
from costbook.streaming import cost_basis as stream_cb
from costbook.streaming import quotes as stream_quotes

STATE = ["portfolio_id", "ticker", "date", "seq", "avg_price", "current_quantity"]


def state_rows(df):
    return sorted(tuple(r[c] for c in STATE) for r in df.select(*STATE).collect())


def assert_same_states(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and x[5] == y[5], (x, y)
        assert math.isclose(x[4], y[4], rel_tol=1e-9, abs_tol=1e-9), (x, y)


def test_trade_job_rerun_changes_nothing(spark, tables_mid, database):
    store = Database(spark, database)
    first = state_rows(positions.run_trade_ingest(spark, tables_mid, store))
    second = state_rows(positions.run_trade_ingest(spark, tables_mid, store))
    assert first == second
    assert first == state_rows(positions.scanned_trades(spark, tables_mid))
    assert store.read("trade_quarantine").count() > 0


def test_back_dated_trade_recomputes_its_position(spark, tables_mid):
    clean = positions.clean_trades(spark, tables_mid)
    opening = positions.seeds(spark, tables_mid)
    cut = dt.date(2023, 6, 1)
    early = clean.where(F.col("date") < cut)
    # keep one late-entered old trade out of the first batch
    target = early.orderBy(F.col("date").desc()).first()
    first_batch = clean.where(F.col("date") >= cut).unionByName(
        early.where(~((F.col("portfolio_id") == target.portfolio_id) & (F.col("seq") == target.seq)))
    )
    empty = spark.createDataFrame([], positions.STORED_TRADES_SCHEMA)
    stored = positions.merge_new_trades(first_batch, opening, empty)
    stored = spark.createDataFrame(stored.collect(), positions.STORED_TRADES_SCHEMA)
    merged = positions.merge_new_trades(clean, opening, stored)
    assert_same_states(state_rows(merged), state_rows(cb.cost_basis(clean, opening)))


def test_ledger_job_rerun_keeps_counts(spark, tables_mid, database):
    first = {r.output: r.rows for r in ledger.ingest_ledger(spark, tables_mid, database).collect()}
    again = {r.output: r.rows for r in ledger.ingest_ledger(spark, tables_mid, database).collect()}
    assert first == again
    assert first["swaps"] == ledger.all_swaps(spark, tables_mid).count()
    assert spark.read.option("header", True).csv(f"{Database(spark, database).location}/review_queue.csv").count() == first["review_queue"]


def test_corrections_replace_swaps_and_are_idempotent(spark, tables_mid, database):
    once = ledger.apply_corrections(spark, tables_mid, database)
    n_once, corrected = once.count(), once.where("corrected").count()
    twice = ledger.apply_corrections(spark, tables_mid, database)
    assert twice.count() == n_once and twice.where("corrected").count() == corrected
    manual_keys = ledger.read_manual_swaps(spark, tables_mid).select("user_id", "id").distinct().count()
    assert corrected == manual_keys
    reviewed = Database(spark, database).read("reviewed_ids")
    assert reviewed.join(once.where("corrected"), ["user_id", "id"], "left_semi").select("user_id", "id").distinct().count() == corrected


def test_quote_job_empty_payloads_change_nothing(spark, tables_mid):
    stored = spark.read.parquet(f"{tables_mid}/stored_quotes.parquet")
    payloads = spark.read.parquet(f"{tables_mid}/quote_payloads.parquet").limit(0)
    merged = quotes.merge_quotes(stored, payloads)
    cols = ["date", "asset", "currency", "value"]
    assert sorted(merged.select(*cols).collect()) == sorted(stored.select(*cols).collect())


def test_quote_job_rerun_changes_only_stamp(spark, tables_mid, database):
    a = sorted(quotes.ingest_quotes(spark, tables_mid, database).collect())
    b = sorted(quotes.ingest_quotes(spark, tables_mid, database).collect())
    assert a == b


def test_dividend_job_rerun(spark, tables_mid, database):
    a = sorted(dividends.ingest_dividends(spark, tables_mid, database).collect())
    b = sorted(dividends.ingest_dividends(spark, tables_mid, database).collect())
    assert a == b


def _pieces_by_year(src):
    """The sheet's rows cut by the year written in their date, newest year first."""
    table = pq.read_table(src)
    frame = table.to_pandas()
    year = frame["date"].fillna("").str[-4:]
    return table.schema, [frame[year == y] for y in sorted(year.unique(), reverse=True)]


def _land(schema, pieces, folder, start):
    for i, part in enumerate(pieces, start=start):
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False),
                       os.path.join(folder, f"part-{i:03d}.parquet"))


def test_trade_stream_restarts_and_equals_batch(spark, tables_mid, scratch_dir, database):
    source = os.path.join(scratch_dir, "landing")
    os.makedirs(source)
    # newest years land first, so later files carry back-dated trades
    schema, pieces = _pieces_by_year(f"{tables_mid}/trade_sheet.parquet")
    opening = positions.seeds(spark, tables_mid)
    _land(schema, pieces[:2], source, 0)
    stream_cb.start_cost_basis_stream(spark, source, opening, database, max_files_per_trigger=1).awaitTermination()
    _land(schema, pieces[2:], source, 2)
    stream_cb.start_cost_basis_stream(spark, source, opening, database, max_files_per_trigger=1).awaitTermination()
    got = state_rows(stream_cb.stored_trades(spark, database))
    trades, _ = sheets.read_trade_sheet(spark.read.parquet(source))
    assert_same_states(got, state_rows(cb.cost_basis(trades, opening)))


def test_quote_stream_equals_batch_job(spark, tables_mid, scratch_dir, database):
    source = os.path.join(scratch_dir, "landing")
    os.makedirs(source)
    table = pq.read_table(f"{tables_mid}/quote_payloads.parquet")
    frame = table.to_pandas().sort_values("fetched_at", ascending=False)
    for i in range(0, len(frame), 5):
        part = frame.iloc[i:i + 5]
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False),
                       os.path.join(source, f"part-{i:04d}.parquet"))
    stored = spark.read.parquet(f"{tables_mid}/stored_quotes.parquet")
    stream_quotes.start_quote_stream(spark, source, stored, database, max_files_per_trigger=2).awaitTermination()
    got = sorted(stream_quotes.stored_quotes(spark, database).collect())
    expected = sorted(quotes.merge_quotes(stored, spark.read.parquet(source)).select(
        "date", "asset", "currency", "value").collect())
    assert got == expected


def test_quote_stream_takes_a_start_date_from_any_response(spark, scratch_dir, database):
    # invented responses: only one of two names the start of the series, and the older one arrives last
    source = os.path.join(scratch_dir, "landing")
    columns = "fetch_id long, provider string, symbol string, asset string, currency string, start_date date, fetched_at timestamp, payload string"
    responses = [
        (2, "history", "AAA", "AAA", "XXX", None, dt.datetime(2024, 3, 2), '[{"Date": "2024-01-03", "Close": 3.0}, {"Date": "2023-12-30", "Close": 9.0}]'),
        (1, "history", "AAA", "AAA", "XXX", dt.date(2024, 1, 1), dt.datetime(2024, 3, 1), '[{"Date": "2024-01-02", "Close": 2.0}]'),
    ]
    stored = spark.createDataFrame([(dt.date(2024, 2, 1), "AAA", "XXX", 1.0)], "date date, asset string, currency string, value double")
    for response in responses:
        spark.createDataFrame([response], columns).coalesce(1).write.mode("append").parquet(source)
        stream_quotes.start_quote_stream(spark, source, stored, database).awaitTermination()
    expected = quotes.merge_quotes(stored, spark.read.parquet(source)).select("date", "asset", "currency", "value")
    got = sorted(stream_quotes.stored_quotes(spark, database).collect())
    assert got == sorted(expected.collect()) and [r.value for r in got] == [2.0, 3.0, 1.0]


def test_rebuild_replaces_the_whole_trade_table(spark, tables_mid, database):
    store = Database(spark, database)
    positions.run_trade_ingest(spark, tables_mid, store)
    stale = spark.createDataFrame(
        [(1, "GONE", dt.date(1999, 1, 4), 1, 1.0, 1.0, 0.0, 1.0, 1.0, None)], positions.STORED_TRADES_SCHEMA
    )
    store.replace_partitions("trades", stale, positions.year_partition())
    assert store.read("trades").where("ticker = 'GONE'").count() == 1
    rebuilt = positions.rebuild_cost_basis(spark, tables_mid, database)
    assert rebuilt.where("ticker = 'GONE'").count() == 0
    assert_same_states(state_rows(rebuilt), state_rows(positions.scanned_trades(spark, tables_mid)))
    assert state_rows(positions.run_trade_ingest(spark, tables_mid, store)) == state_rows(rebuilt)


def test_rejects_and_review_queue_are_written(spark, tables_mid, database, scratch_dir):
    positions.read_trade_sheet(spark, tables_mid, database)
    positions.read_trade_sheet(spark, tables_mid, database)
    _, rejected = sheets.read_trade_sheet(spark.read.parquet(f"{tables_mid}/trade_sheet.parquet"))
    kept = Database(spark, database).read("trade_quarantine")
    assert kept.count() == rejected.count() > 0 and kept.where("reason is null").isEmpty()
    for _ in range(2):
        queue = ledger.review_queue(spark, tables_mid, f"{scratch_dir}/queue.csv")
    lines = spark.read.option("header", True).csv(f"{scratch_dir}/queue.csv")
    assert lines.columns == queue.columns and lines.count() == queue.count() > 0
