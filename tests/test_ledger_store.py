"""What the stored ledger tables hold after exports overlap, corrections arrive and tables are empty."""

import pytest
from pyspark.sql import functions as F

from costbook.operators import ledger as lg
from costbook.operators.valuation import market_value
from costbook.plans import dividends, ledger, positions
from costbook.sources.store import Database

LEGS = "user_id long, utc_time string, account string, operation string, coin string, change double, remark string"
WITHDRAWALS = "user_id long, date_utc string, coin string, amount double, fee double, address string, network string, txid string, status string"
SECOND = "2024-03-01 10:00:00"


def _run(spark, store, legs, withdrawals=()):
    raw = spark.createDataFrame([(1, second, "Spot", op, coin, change, None) for second, op, coin, change in legs], LEGS)
    out = spark.createDataFrame([(1, "24-03-02 00:00:00", "BTC", 1.0, 0.1, "addr", "net", txid, status) for txid, status in withdrawals], WITHDRAWALS)
    reviewed = spark.createDataFrame([], ledger.REVIEWED_SCHEMA)
    return ledger.run_ledger_ingest(spark, raw, out, reviewed, store, f"{store.location}/queue.csv")


def test_later_exports_replace_a_transaction(spark, database):
    store = Database(spark, database)
    swap = [(SECOND, lg.BUY, "ETH", 1.0), (SECOND, lg.SPEND, "BRL", -5.0)]
    assert _run(spark, store, swap, [(None, "Pending")])["swaps"].count() == 1
    after = _run(spark, store, [*swap, (SECOND, lg.FEE, "BNB", -0.1)], [("t1", "Completed")])
    assert [r.paid_taxes_currency for r in after["swaps"].collect()] == ["BNB"]
    assert after["withdrawals"].count() == 1
    after = _run(spark, store, [*swap, (SECOND, lg.BUY, "ETH", 2.0)])  # an operation twice: no longer a swap
    assert after["swaps"].count() == 0 and after["review_queue"].count() == 3


def test_corrections_survive_the_next_run(spark, database):
    store = Database(spark, database)
    legs = [(SECOND, lg.BUY, "ETH", 1.0), ("2024-04-01 10:00:00", lg.BUY, "ETH", 1.0), ("2024-04-01 10:00:00", lg.SPEND, "BRL", -5.0)]
    first = _run(spark, store, legs)
    assert first["review_queue"].count() == 1
    fix = first["swaps"].drop("_processed_at").limit(1).withColumns(
        {"id": F.lit(SECOND), "date": F.lit("2024-03-01").cast("date"), "received_amount": F.lit(9.0), "line_no": F.lit(1).cast("long")}
    )
    ledger.run_corrections(first["swaps"], fix, spark.createDataFrame([], ledger.REVIEWED_SCHEMA), store)
    again = _run(spark, store, legs)
    assert {r.id: r.received_amount for r in again["swaps"].collect()} == {SECOND: 9.0, "2024-04-01 10:00:00": 1.0}
    assert again["review_queue"].count() == 0


def test_coverage_reports_lost_and_doubled_legs(spark, tables_small):
    labelled = ledger.classified(spark, tables_small)
    earn = labelled.where("label = 'earn'").count()
    lost = lg.ledger_coverage(labelled.withColumn("label", F.expr("nullif(label, 'earn')")))
    assert earn and [tuple(r) for r in lost.groupBy("problem").count().collect()] == [("missing", earn)]
    doubled = labelled.unionByName(labelled.where("label = 'earn'").withColumn("label", F.lit("airdrop")))
    assert [tuple(r) for r in lg.ledger_coverage(doubled).groupBy("problem").count().collect()] == [("multiple", earn)]


def test_every_leg_has_an_output(spark, tables_small):
    found = ledger.classify_ledger(spark, tables_small)
    assert found.count() == ledger.legs(spark, tables_small).count()
    assert found.where("output is null").isEmpty()


@pytest.mark.parametrize("job,table", [(positions.ingest_trades, "trade_sheet"), (positions.rebuild_cost_basis, "trade_sheet"), (dividends.ingest_dividends, "dividend_sheet")])
def test_jobs_on_empty_sheets(spark, tables_small, scratch_dir, job, table):
    for name in ("trade_sheet", "dividend_sheet", "position_seeds"):
        rows = spark.read.parquet(f"{tables_small}/{name}.parquet")
        (rows.limit(0) if name == table else rows).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert job(spark, scratch_dir).count() == 0


def test_market_value(spark):
    held = spark.createDataFrame([(1, "AAA", 2.0, 10.0), (1, "BBB", 3.0, -4.0), (2, "AAA", 2.0, 0.0)], "portfolio_id long, ticker string, avg_price double, current_quantity double")
    quotes = spark.createDataFrame(
        [("2024-01-01", "AAA", "BRL", 5.0), ("2024-01-02", "AAA", "BRL", None), ("2024-02-01", "AAA", "BRL", 9.0), ("2024-01-01", "USD", "BRL", 5.0)],
        "date string, asset string, currency string, value double",
    ).withColumn("date", F.col("date").cast("date"))
    found = {r.ticker: r for r in market_value(held, quotes, "2024-01-31").collect()}
    assert (found["AAA"].market_value, found["AAA"].cost, str(found["AAA"].quote_date)) == (50.0, 20.0, "2024-01-01")
    assert (found["BBB"].market_value, found["BBB"].cost) == (None, -12.0) and len(found) == 2
    assert {r.ticker: r.market_value for r in market_value(held, quotes, "2024-01-31", "USD").collect()} == {"AAA": 10.0, "BBB": None}


def test_a_lost_leg_stops_the_run(spark, database, monkeypatch):
    store = Database(spark, database)
    legs = [(SECOND, lg.BUY, "ETH", 1.0), (SECOND, lg.SPEND, "BRL", -5.0), (SECOND, lg.AIRDROP, "BNB", 2.0), (SECOND, lg.DEPOSIT, "BRL", 7.0), (SECOND, "Unheard of", "BRL", 7.0)]
    for name in ("all_swaps", "fiat_deposits", "review_queue"):
        with monkeypatch.context() as patch:
            whole = getattr(lg, name)
            patch.setattr(lg, name, lambda *args, whole=whole, **options: whole(*args, **options).where("date is null"))
            with pytest.raises(RuntimeError, match="coverage violated"):
                _run(spark, store, legs)
    assert not spark.catalog.listTables(database)
    assert _run(spark, store, legs)["swaps"].count() == 2


def test_a_new_export_changes_only_its_transactions(spark, tables_small, scratch_dir, database):
    """Two exports in turn give what both give at once; transactions of the first that the second doesn't mention keep their stamp."""
    for name in ("ledger_legs", "withdrawals", "reviewed_ids"):
        rows = spark.read.parquet(f"{tables_small}/{name}.parquet")
        late = F.lit(False)
        if name == "ledger_legs":  # some transactions have legs in both exports
            cut = rows.agg(F.max("utc_time")).first()[0][:7]
            late = (F.col("utc_time") >= cut) & (F.col("change") > 0)
        rows.where(~late).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
        if name == "ledger_legs":
            later = rows.where(late).coalesce(1)
    whole = {r.output: r.rows for r in ledger.ingest_ledger(spark, tables_small).collect()}
    first = {r.output: r.rows for r in ledger.ingest_ledger(spark, scratch_dir, database).collect()}
    stored = Database(spark, database)
    before = stored.read("swaps").agg(F.max("_processed_at")).first()[0]
    later.write.mode("append").parquet(f"{scratch_dir}/ledger_legs.parquet")
    second = {r.output: r.rows for r in ledger.ingest_ledger(spark, scratch_dir, database).collect()}
    assert second == whole != first
    changed = stored.read("swaps").where(F.col("_processed_at") > before)
    assert 0 < changed.count() < second["swaps"] / 2
    assert changed.join(later.select("user_id", F.col("utc_time").alias("id")), ["user_id", "id"], "left_anti").isEmpty()
    again = {r.output: r.rows for r in ledger.ingest_ledger(spark, scratch_dir, database).collect()}
    assert again == whole and stored.read("swaps").where(F.col("_processed_at") > before).count() == changed.count()
