"""The cost-basis scan: worked cases, seeds, ties, splitting and partition independence."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from costbook.operators import cost_basis as cb
from costbook.operators.holdings import holdings_snapshot
from costbook.plans import positions

SCHEMA = "portfolio_id long, ticker string, date date, seq long, quantity double, price double, taxes double"
SEED_SCHEMA = "portfolio_id long, ticker string, seed_avg_price double, seed_quantity double"


def trades(spark, rows, ticker="AAA", portfolio=1, start=dt.date(2024, 1, 1)):
    """Rows of (quantity, price, fee), one day apart."""
    data = [
        (portfolio, ticker, start + dt.timedelta(days=i), i + 1, float(q), float(p), float(t))
        for i, (q, p, t) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


def states(df):
    rows = df.orderBy("portfolio_id", "ticker", "date", "seq").collect()
    return [(r.avg_price, r.current_quantity) for r in rows]


def assert_states(got, expected, rel=1e-3):
    assert len(got) == len(expected)
    for (a, n), (ea, en) in zip(got, expected):
        assert math.isclose(a, ea, rel_tol=rel, abs_tol=1e-12), (got, expected)
        assert n == en, (got, expected)


CASES = [
    ("buys only", (0, 0), [(10, 5, 1), (5, 6, 0.5)], [(5.1, 10), (81.5 / 15, 15)]),
    ("buy sell buy", (0, 0), [(10, 5, 1), (-4, 0, 0), (6, 7, 0.5)], [(5.1, 10), (5.1, 6), (73.1 / 12, 12)]),
    ("seeded", (10, 3), [(5, 8, 2), (-2, 0, 0)], [(9, 8), (9, 6)]),
    ("zero quantity seeded", (5, 10), [(0, 10, 0)], [(5, 10)]),
    ("zero quantity", (0, 0), [(0, 10, 0)], [(0, 0)]),
    ("sell out then re-enter", (0, 0), [(10, 5, 1), (-10, 6, 2), (4, 8, 0)], [(5.1, 10), (5.1, 0), (8, 4)]),
    ("buy while short", (0, 0), [(-5, 10, 0), (3, 8, 0), (4, 9, 1)], [(0, -5), (0, -2), (18.5, 2)]),
    ("oversell then cross zero", (0, 0), [(10, 5, 0), (-12, 6, 0), (6, 7, 0)], [(5, 10), (5, -2), (8, 4)]),
]


@pytest.mark.parametrize("name,seed,rows,expected", CASES, ids=[c[0] for c in CASES])
def test_worked_cases(spark, name, seed, rows, expected):
    seeds = spark.createDataFrame([(1, "AAA", float(seed[0]), float(seed[1]))], SEED_SCHEMA)
    got = states(cb.cost_basis(trades(spark, rows), seeds))
    assert_states(got, expected)


def test_interleaved_tickers_are_independent(spark):
    a = trades(spark, [(10, 5, 1), (5, 6, 0.5)], ticker="AAA")
    b = trades(spark, [(8, 10, 2), (-3, 0, 0)], ticker="BBB", start=dt.date(2024, 1, 1))
    got = cb.cost_basis(a.unionByName(b)).orderBy("ticker", "date").collect()
    assert_states([(r.avg_price, r.current_quantity) for r in got], [(5.1, 10), (81.5 / 15, 15), (10.25, 8), (10.25, 5)])


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cb.cost_basis(empty).count() == 0
    seeds = spark.createDataFrame([(1, "AAA", 5.0, 10.0)], SEED_SCHEMA)
    assert cb.cost_basis(empty, seeds).count() == 0


def test_same_day_trades_follow_seq(spark):
    day = dt.date(2024, 3, 1)
    rows = [(1, "AAA", day, 7, -4.0, 0.0, 0.0), (1, "AAA", day, 3, 10.0, 5.0, 1.0)]
    got = cb.cost_basis(spark.createDataFrame(rows, SCHEMA)).orderBy("seq").collect()
    assert [(r.seq, r.current_quantity) for r in got] == [(3, 10.0), (7, 6.0)]
    assert math.isclose(got[1].avg_price, 5.1)


def _rows(df):
    return sorted(
        (r.portfolio_id, r.ticker, r.date, r.seq, r.avg_price, r.current_quantity) for r in df.collect()
    )


def test_split_by_date_and_resume_equals_whole(spark, tables_mid):
    clean = positions.clean_trades(spark, tables_mid)
    seeds = positions.seeds(spark, tables_mid)
    whole = _rows(cb.cost_basis(clean, seeds))
    cut = dt.date(2023, 1, 1)
    first = cb.cost_basis(clean.where(F.col("date") < cut), seeds)
    tip = cb.latest_position(first, seeds).select(
        "portfolio_id", "ticker", F.col("avg_price").alias("seed_avg_price"),
        F.col("current_quantity").alias("seed_quantity"),
    )
    second = cb.cost_basis(clean.where(F.col("date") >= cut), tip)
    resumed = _rows(first.unionByName(second))
    assert [(*r[:4], r[5]) for r in resumed] == [(*r[:4], r[5]) for r in whole]
    # a resumed average starts from the stored one, not from the folded maps: the last bits may differ
    assert all(math.isclose(a[4], b[4], rel_tol=1e-12) for a, b in zip(resumed, whole))


def test_result_ignores_partitioning_and_batch_size(spark, tables_mid):
    clean = positions.clean_trades(spark, tables_mid)
    seeds = positions.seeds(spark, tables_mid)
    base = _rows(cb.cost_basis(clean, seeds))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        shuffled = clean.repartition(13).sortWithinPartitions(F.rand(3))
        assert _rows(cb.cost_basis(shuffled, seeds)) == base
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


@pytest.mark.parametrize("seq_range", [7, 100_000])
def test_a_day_of_many_trades_matches_a_plain_loop(spark, monkeypatch, seq_range):
    monkeypatch.setattr(cb, "SEQ_RANGE", seq_range)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # or few rows end up in one task
    moves = [((-1) ** (i % 3 == 2) * (i % 5 + 0.1), 10 + i % 7, 0.25) for i in range(500)]
    day = spark.createDataFrame([(1, "AAA", dt.date(2024, 1, 2), i, float(q), float(p), t) for i, (q, p, t) in enumerate(moves)],
                                "portfolio_id long, ticker string, date date, seq long, quantity double, price double, taxes double")
    found = cb.cost_basis(day).withColumn("task", F.spark_partition_id()).orderBy("seq").collect()
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    a = n = 0.0
    for row, (q, p, t) in zip(found, moves):
        if q > 0:
            a = (a * n + p * q + t) / (n + q) if n + q > 0 else 0.0
        n += q
        assert math.isclose(row.avg_price, a, rel_tol=1e-9) and math.isclose(row.current_quantity, n, rel_tol=1e-9, abs_tol=1e-9)
    assert len(found) == 500 and (len({row.task for row in found}) > 1) == (seq_range == 7)


def test_latest_position_returns_seed_without_trades(spark):
    seeds = spark.createDataFrame([(1, "AAA", 5.0, 10.0), (1, "ZZZ", 7.0, 3.0)], SEED_SCHEMA)
    scanned = cb.cost_basis(trades(spark, [(10, 5, 1)]), seeds)
    latest = {r.ticker: r for r in cb.latest_position(scanned, seeds).collect()}
    assert latest["ZZZ"].date is None and latest["ZZZ"].current_quantity == 3.0
    assert latest["AAA"].current_quantity == 20.0


@pytest.mark.parametrize("report", [positions.annual_report, positions.order_report])
def test_python_runs_only_in_the_three_passes_of_one_scan(spark, tables_mid, report):
    plan = report(spark, tables_mid)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("MapInArrow") == 3
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_trades_are_shuffled_once_and_numpy_steps_follow_the_longest_chunk(spark, tables_mid):
    plan = cb.cost_basis(positions.clean_trades(spark, tables_mid), positions.seeds(spark, tables_mid))
    text = plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert text.count("REPARTITION_BY_COL") <= 4  # the trades (named once for each of three uses) and the chunk maps
    calls = []
    starts = np.array([True, False, True, True, False, False, True])

    def step(row, total):
        calls.append(len(row))
        return (total + row,)

    (total,) = cb._scan(starts, (np.zeros(7),), step)
    assert total.tolist() == [0, 1, 2, 3, 7, 12, 6] and calls == [4, 2, 1]
