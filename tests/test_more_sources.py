"""Headerless trade files, hand-written swaps, SQL over tables, the named ledger outputs."""

from __future__ import annotations

import datetime as dt
import os


from costbook.operators import ledger as lg
from costbook.plans import ledger as ledger_plans
from costbook.plans import tables
from costbook.sources.exchange import literal_swaps
from costbook.sources.sheets import read_headerless_trades
from costbook.sources.tables import query_tables, table_names


def test_headerless_trades(spark, scratch_dir):
    path = os.path.join(scratch_dir, "trades.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('05/01/2024,AAAA3,"1.000","12,34","4,50"\n')
        fh.write('05/01/2024,AAAA3,"-200","13,00","1,00"\n')
        fh.write('6/1/2024,BBBB4,"10","1.234,5","0"\n')
    rows = read_headerless_trades(spark, [path], portfolio_id=9).orderBy("ticker", "seq").collect()
    got = [(r.portfolio_id, r.ticker, r.date, r.seq, r.quantity, r.price, r.taxes) for r in rows]
    assert got == [
        (9, "AAAA3", dt.date(2024, 1, 5), 1, 1000.0, 12.34, 4.5),
        (9, "AAAA3", dt.date(2024, 1, 5), 2, -200.0, 13.0, 1.0),
        (9, "BBBB4", dt.date(2024, 1, 6), 1, 10.0, 1234.5, 0.0),
    ]


def test_literal_swaps_get_exchange_ids(spark):
    # invented swaps
    rows = [("2030-02-11", 1.5, 0, 30, "AAA", "AAA", "XXX"), (dt.date(2031, 7, 3), 4.25, 0, 7, "BBB", None, "YYY")]
    got = literal_swaps(spark, rows, "someplace").orderBy("id").collect()
    assert [(r.id, r.date, r.received_amount, r.paid_amount, r.paid_taxes_currency, r.exchange_name) for r in got] == [
        ("someplace_2030-02-11", dt.date(2030, 2, 11), 1.5, 30.0, "AAA", "someplace"),
        ("someplace_2031-07-03", dt.date(2031, 7, 3), 4.25, 7.0, None, "someplace"),
    ]


def test_query_tables_binds_parameters(spark, tables_mid):
    assert "stored_quotes" in table_names(spark, tables_mid)
    df = query_tables(
        spark, tables_mid, "SELECT count(*) AS n FROM stored_quotes WHERE asset = :asset", {"asset": "USD"}
    )
    direct = spark.read.parquet(f"{tables_mid}/stored_quotes.parquet").where("asset = 'USD'").count()
    assert df.first().n == direct
    high = tables.query_tables(spark, tables_mid).collect()
    assert all(r.last_date <= dt.date(2025, 7, 31) for r in high)


def test_classify_ledger_splits_every_leg(spark, tables_mid):
    outputs = lg.classify_ledger(ledger_plans.legs(spark, tables_mid))
    assert set(outputs) == {
        "swaps", "unresolved_swaps", "converts", "unresolved_converts", "earn", "airdrops",
        "fiat_deposits", "earn_subscription", "withdraws", "unclassified",
    }
    assert outputs["swaps"].count() == ledger_plans.assemble_swaps(spark, tables_mid).count()


def test_leg_without_coin_is_queued_and_covered(spark):
    legs = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", dt.date(2024, 1, 1), "Spot", "Deposit", None, 1.0)],
        "user_id long, id string, date date, account string, operation string, coin string, change double",
    )
    outputs = lg.classify_ledger(legs)
    assert outputs["unclassified"].count() == 1
    assert lg.ledger_coverage(lg.classify_legs(legs)).count() == 0
