"""Ledger classification on hand-built transactions and on the whole test ledger."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from costbook.operators import ledger as lg
from costbook.plans import ledger as plans

LEG_SCHEMA = "user_id long, id string, date date, account string, operation string, coin string, change double"
DAY = dt.date(2024, 5, 1)


def legs(spark, rows, user=7, second="2024-05-01 10:00:00"):
    """Legs of one owner in one second: (operation, coin, change)."""
    return spark.createDataFrame([(user, second, DAY, "Spot", o, c, float(x)) for o, c, x in rows], LEG_SCHEMA)


def classify(spark, rows):
    return lg.classify_legs(legs(spark, rows))


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_buy_spend_fee_is_a_swap(spark):
    c = classify(spark, [(lg.BUY, "ETH", 2), (lg.SPEND, "BRL", -100), (lg.FEE, "BNB", -0.1)])
    s = one(lg.assemble_swaps(c))
    assert (s.received_amount, s.received_currency) == (2.0, "ETH")
    assert (s.paid_amount, s.paid_currency) == (100.0, "BRL")
    assert (s.paid_taxes_amount, s.paid_taxes_currency) == (0.1, "BNB")


def test_sold_revenue_swap_has_no_fee(spark):
    s = one(lg.assemble_swaps(classify(spark, [(lg.SOLD, "ETH", -1), (lg.REVENUE, "BRL", 60)])))
    assert (s.received_amount, s.received_currency, s.paid_amount, s.paid_currency) == (60.0, "BRL", 1.0, "ETH")
    assert s.paid_taxes_amount == 0.0 and s.paid_taxes_currency is None
    assert str(s.paid_taxes_amount) == "0.0"


def test_exact_repeats_add_up(spark):
    c = classify(spark, [(lg.BUY, "ETH", 1), (lg.BUY, "ETH", 1), (lg.SPEND, "BRL", -50), (lg.SPEND, "BRL", -50)])
    s = one(lg.assemble_swaps(c))
    assert (s.received_amount, s.paid_amount) == (2.0, 100.0)
    assert one(lg.clean_swap_keys(c)).n_legs == 2
    assert lg.clean_swap_legs(c).count() == 4


def test_same_operation_twice_goes_to_review(spark):
    c = classify(spark, [(lg.BUY, "ETH", 1), (lg.BUY, "ETH", 2), (lg.SPEND, "BRL", -150)])
    assert lg.assemble_swaps(c).count() == 0
    assert lg.unresolved_swap_legs(c).count() == 3


def test_buy_and_fee_alone_is_not_a_swap(spark):
    c = classify(spark, [(lg.BUY, "ETH", 1), (lg.FEE, "BNB", -0.1)])
    assert lg.assemble_swaps(c).count() == 0
    assert {r.reason for r in lg.unresolved_swap_legs(c).collect()} == {"swap"}


@pytest.mark.parametrize("order", [[(-10, "USDT"), (2, "SOL")], [(2, "SOL"), (-10, "USDT")]])
def test_convert_pairs_in_either_order(spark, order):
    c = classify(spark, [(lg.CONVERT, coin, x) for x, coin in order])
    p = one(lg.pair_converts(c))
    assert (p.received_amount, p.received_currency, p.paid_amount, p.paid_currency) == (2.0, "SOL", 10.0, "USDT")


def test_three_converts_and_same_sign_pairs_go_to_review(spark):
    three = classify(spark, [(lg.CONVERT, "USDT", -10), (lg.CONVERT, "SOL", 2), (lg.CONVERT, "BNB", 0.01)])
    assert lg.pair_converts(three).count() == 0 and lg.unresolved_converts(three).count() == 3
    same = classify(spark, [(lg.CONVERT, "USDT", 10), (lg.CONVERT, "SOL", 2)])
    assert lg.pair_converts(same).count() == 0 and lg.unresolved_converts(same).count() == 2


def test_rewards_in_two_coins_are_both_kept(spark):
    c = classify(spark, [("Staking Rewards", "ETH", 0.1), ("Simple Earn Flexible Interest", "BNB", 0.2)])
    got = sorted((r.currency, r.source) for r in lg.earn_rewards(c).collect())
    assert got == [("BNB", "binance_simple_earn"), ("ETH", "binance_staking")]


def test_unknown_leg_beside_a_reward_is_queued(spark):
    c = classify(spark, [("Staking Rewards", "ETH", 0.1), ("Mystery Bonus", "ETH", 1)])
    assert one(lg.unclassified_records(c)).operation == "Mystery Bonus"
    assert one(lg.review_queue(c)).reason == "unclassified"


def test_foreign_deposit_is_queued_and_staking_purchase_ignored(spark):
    c = classify(spark, [("Deposit", "BTC", 1)])
    assert one(lg.review_queue(c)).operation == "Deposit"
    assert lg.fiat_deposits(c).count() == 0
    ignored = classify(spark, [("Staking Purchase", "ETH", -1)])
    assert lg.unclassified_records(ignored).count() == 1
    assert lg.review_queue(ignored).count() == 0


def test_near_miss_spelling_is_not_a_swap_leg(spark):
    c = classify(spark, [("Transaction Buy ", "ETH", 1), (lg.SPEND, "BRL", -5), ("transaction spend", "BRL", -5)])
    assert {r.operation for r in lg.unclassified_records(c).collect()} == {"Transaction Buy ", "transaction spend"}


def test_reviewed_transactions_leave_the_queue(spark):
    c = classify(spark, [("Deposit", "BTC", 1)])
    reviewed = spark.createDataFrame([(7, "2024-05-01 10:00:00"), (7, "2024-05-01 10:00:00")], "user_id long, id string")
    assert lg.review_queue(c, reviewed).count() == 0


def test_owners_sharing_a_second_stay_apart(spark):
    a = legs(spark, [(lg.BUY, "ETH", 1), (lg.SPEND, "BRL", -5)], user=1)
    b = legs(spark, [(lg.BUY, "BTC", 1), (lg.SPEND, "BRL", -7)], user=2)
    swaps = lg.assemble_swaps(lg.classify_legs(a.unionByName(b))).orderBy("user_id").collect()
    assert [(s.user_id, s.paid_amount) for s in swaps] == [(1, 5.0), (2, 7.0)]


def test_swap_and_airdrop_in_one_second(spark):
    c = classify(spark, [(lg.BUY, "ETH", 1), (lg.SPEND, "BRL", -5), (lg.AIRDROP, "ETH", 0.5)])
    got = sorted((r.source, r.received_amount) for r in lg.all_swaps(c).collect())
    assert got == [("airdrop", 0.5), ("swap", 1.0)]


def test_every_leg_has_exactly_one_label(spark, tables_mid, tables_odd):
    for folder in (tables_mid, tables_odd):
        c = plans.classified(spark, folder)
        assert lg.ledger_coverage(c).count() == 0
        raw = plans.legs(spark, folder).count()
        assert c.agg(F.sum("n_copies")).first()[0] == raw


def test_classification_needs_one_shuffle_of_the_legs(spark, tables_mid):
    plan = plans.all_swaps(spark, tables_mid)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "MapInPandas" not in plan and "BatchEvalPython" not in plan


def test_tasks_follow_the_number_of_legs(spark, monkeypatch):
    monkeypatch.setattr(lg, "LEGS_PER_TASK", 2)
    c = classify(spark, [(lg.AIRDROP, "ETH", 1)] * 80)
    plan = c._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L, id#\d+, 41\)", plan)
    assert one(c).n_copies == 80


def test_leg_local_outputs_filter_at_the_scan(spark, tables_mid):
    plan = plans.earn_rewards(spark, tables_mid)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(operation" in plan
    assert "Window" not in plan


@pytest.mark.parametrize("label", [lg.EARN, lg.AIRDROPPED, lg.FIAT_DEPOSIT, "withdraws", "unclassified"])
def test_leg_local_labels_agree_with_the_full_classification(spark, tables_odd, label):
    every = plans.classified(spark, tables_odd).where(F.col("label") == label).select(*lg.LEG_KEY, "n_copies")
    local = lg.label_legs_locally(plans.legs(spark, tables_odd), [label]).select(*lg.LEG_KEY, "n_copies")
    assert sorted(every.collect()) == sorted(local.collect())


def test_leg_without_operation_is_unclassified_both_ways(spark):
    rows = legs(spark, [(None, "ETH", 1.0)])
    assert lg.unclassified_records(lg.classify_legs(rows)).count() == 1
    assert lg.label_legs_locally(rows, ["unclassified"]).count() == 1


def test_review_rows_count_their_copies(spark):
    c = classify(spark, [(lg.BUY, "ETH", 1), (lg.BUY, "ETH", 1), (lg.FEE, "BNB", -0.1)])
    rows = {r.operation: r.n_copies for r in lg.review_queue(c).collect()}
    assert rows == {lg.BUY: 2, lg.FEE: 1}


def test_empty_ledger_gives_typed_empty_outputs(spark):
    empty = spark.createDataFrame([], LEG_SCHEMA)
    outputs = lg.classify_ledger(empty)
    assert all(df.count() == 0 for df in outputs.values())
    assert dict(outputs["swaps"].dtypes)["received_amount"] == "double"
    assert lg.all_swaps(lg.classify_legs(empty)).count() == 0
