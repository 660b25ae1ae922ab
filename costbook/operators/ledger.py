"""Reconciling exchange ledger legs into swaps, rewards, deposits and a review queue.

The whole classification is one pass. Legs are shuffled once on the
transaction key ``(user_id, id)``; exact repeats are folded into distinct
legs with a copy count; a window over the transaction computes the few facts
that decide each leg's fate; and every leg gets exactly one label. Each
output (swaps, converts, earnings, the review queue ...) is then a filter or
a per-transaction aggregate of that labelled frame, with no further shuffle
of the legs. Transactions are small (one owner, one second), so the key
spreads evenly even when one owner holds a large share of all legs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXCHANGE = "binance"

TX_KEY = ("user_id", "id")
LEG_KEY = ("user_id", "id", "account", "operation", "coin", "change")

# A task holds its legs in memory several times over (about 700 bytes each) to fold and sort them.
LEGS_PER_TASK = 250_000

# Operation names of the ledger export (exact text).
BUY = "Transaction Buy"
SPEND = "Transaction Spend"
REVENUE = "Transaction Revenue"
SOLD = "Transaction Sold"
FEE = "Transaction Fee"
SWAP_OPERATIONS = (BUY, SPEND, REVENUE, SOLD, FEE)
CONVERT = "Binance Convert"
REWARD_SOURCES = {
    "Staking Rewards": "binance_staking",
    "Simple Earn Flexible Interest": "binance_simple_earn",
    "Simple Earn Locked Rewards": "binance_simple_earn",
}
AIRDROP = "Airdrop Assets"
DEPOSIT = "Deposit"
UNSTORED_KINDS = {"Simple Earn Flexible Subscription": "earn_subscription", "Withdraw": "withdraws"}
IGNORABLE_OPERATIONS = ("Simple Earn Flexible Redemption", "Simple Earn Flexible Airdrop", "Staking Purchase")

# Labels a leg can get. Review labels map to the reason shown in the queue.
SWAP, CONVERTED, EARN, AIRDROPPED, FIAT_DEPOSIT = "swap", "convert", "earn", "airdrop", "brl_deposit"
REVIEW_REASONS = {"swap_review": "swap", "convert_review": "convert", "unclassified": "unclassified"}

# The output that takes the legs of each label.
OUTPUTS = {
    SWAP: "default_swaps",
    "swap_review": "manual_input_swaps",
    CONVERTED: "converts",
    "convert_review": "manual_input_needed_converts",
    EARN: "earn",
    AIRDROPPED: "airdrops",
    FIAT_DEPOSIT: "brl_deposits",
    "earn_subscription": "earn_subscription",
    "withdraws": "withdraws",
    "unclassified": "remaining_records",
}

# The stored table that holds the legs of each label. The others are handled without being stored.
STORED_IN = {SWAP: "swaps", CONVERTED: "swaps", AIRDROPPED: "swaps", EARN: "earnings", FIAT_DEPOSIT: "deposits"} | dict.fromkeys(
    REVIEW_REASONS, "review_legs"
)
# In rows that are about to be stored: how many distinct legs a row stands for.
LEGS = "_legs"

SWAP_COLUMNS = (
    "user_id",
    "id",
    "date",
    "received_amount",
    "paid_taxes_amount",
    "paid_amount",
    "received_currency",
    "paid_taxes_currency",
    "paid_currency",
    "exchange_name",
)
REVIEW_COLUMNS = ("user_id", "id", "date", "account", "operation", "coin", "change", "n_copies", "reason")


def tasks_for(legs: DataFrame) -> int:
    """Into how many tasks work on these legs is cut, so that the memory of one doesn't follow the ledger.

    The legs are counted for it, for Parquet tables from the file footers.
    """
    return max(legs.sparkSession.sparkContext.defaultParallelism, 1 + legs.count() // LEGS_PER_TASK)


def distinct_legs(legs: DataFrame, partitions: int) -> DataFrame:
    """Distinct legs with ``n_copies`` (identical rows) and ``change_total``.

    ``change_total`` is the sum of the copies' changes, i.e. what the
    original, undeduplicated rows add up to.
    """
    return (
        legs.repartition(partitions, *TX_KEY)
        .groupBy(*LEG_KEY, "date")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.sum("change").alias("change_total"))
        .select(*LEG_KEY[:2], "date", *LEG_KEY[2:], "n_copies", "change_total")
    )


def scope_condition(scope: tuple[str, ...], fiat_currency: str = "BRL") -> Column:
    """Operations a set of outputs needs: ``swap``, ``convert`` or any leg-local label."""
    op = F.col("operation")
    local = _local_conditions(fiat_currency)
    parts = []
    for name in scope:
        if name == SWAP:
            parts.append(op.isin(*SWAP_OPERATIONS))
        elif name == CONVERTED:
            parts.append(op == CONVERT)
        else:
            parts.append(local[name])
    return reduce(lambda a, b: a | b, parts)


def classify_legs(legs: DataFrame, fiat_currency: str = "BRL", scope: tuple[str, ...] | None = None) -> DataFrame:
    """Label every distinct leg of a ledger with exactly one outcome.

    Swap legs of a transaction form a swap when its distinct swap legs number
    two or three with no operation twice, and the assembled swap receives a
    positive amount and pays a positive amount. Convert legs pair when the
    transaction has exactly two of them (copies counted), one negative and one
    positive. Everything else is labelled by its operation; unknown
    operations, near-miss spellings and deposits in other coins are
    ``unclassified``.

    Besides the label, every leg carries its transaction's assembled swap
    (amounts and currencies) and convert pair, computed once in the same
    window, so the swap outputs need no further aggregation.

    A swap's fate depends only on its transaction's swap legs and a
    convert's only on its convert legs, so ``scope`` (labels such as
    ``swap``, ``convert``, ``airdrop``, ``unclassified``) keeps just the legs
    those outputs need, before the shuffle and at the scan, without changing
    any label. The number of tasks follows the whole ledger (:func:`tasks_for`).
    """
    partitions = tasks_for(legs)
    if scope is not None:
        legs = legs.where(scope_condition(scope, fiat_currency))
    d = distinct_legs(legs, partitions)
    tx = Window.partitionBy(*TX_KEY)
    op = F.col("operation")
    is_swap_op = op.isin(*SWAP_OPERATIONS)
    is_convert = op == CONVERT

    def total(name: str) -> Column:
        return F.sum(F.when(op == name, F.col("change_total"))).over(tx)

    def coin(name: str, extra: Column | None = None) -> Column:
        cond = op == name if extra is None else (op == name) & extra
        return F.max(F.when(cond, F.col("coin"))).over(tx)

    def present(name: str) -> Column:
        return F.max((op == name).cast("int")).over(tx) == 1

    n_swap = F.sum(is_swap_op.cast("int")).over(tx)
    n_swap_ops = sum(F.max((op == name).cast("int")).over(tx) for name in SWAP_OPERATIONS)
    has_buy, has_spend = present(BUY), present(SPEND)
    received = F.when(has_buy, total(BUY)).otherwise(total(REVENUE))
    paid = F.lit(0.0) - F.when(has_spend, total(SPEND)).otherwise(total(SOLD))
    fee = F.lit(0.0) - F.coalesce(total(FEE), F.lit(0.0))
    clean = n_swap.between(2, 3) & (n_swap_ops == n_swap)
    is_swap_tx = clean & (F.coalesce(received, F.lit(0.0)) > 0) & (F.coalesce(paid, F.lit(0.0)) > 0)

    n_convert = F.sum(F.when(is_convert, F.col("n_copies"))).over(tx)
    n_negative = F.sum(F.when(is_convert & (F.col("change") < 0), F.col("n_copies"))).over(tx)
    n_positive = F.sum(F.when(is_convert & (F.col("change") > 0), F.col("n_copies"))).over(tx)
    is_convert_tx = (n_convert == 2) & (n_negative == 1) & (n_positive == 1)

    label = (
        F.when(is_swap_op, F.when(is_swap_tx, F.lit(SWAP)).otherwise(F.lit("swap_review")))
        .when(is_convert, F.when(is_convert_tx, F.lit(CONVERTED)).otherwise(F.lit("convert_review")))
        .when(op.isin(*REWARD_SOURCES), F.lit(EARN))
        .when(op == AIRDROP, F.lit(AIRDROPPED))
        .when((op == DEPOSIT) & (F.col("coin") == fiat_currency), F.lit(FIAT_DEPOSIT))
    )
    for operation, kind in UNSTORED_KINDS.items():
        label = label.when(op == operation, F.lit(kind))
    label = label.otherwise(F.lit("unclassified"))

    return d.select(
        *d.columns,
        F.coalesce(clean, F.lit(False)).alias("clean_swap"),
        n_swap.cast("long").alias("n_swap_legs"),
        F.coalesce(is_swap_tx, F.lit(False)).alias("is_swap"),
        F.coalesce(is_convert_tx, F.lit(False)).alias("is_convert"),
        label.alias("label"),
        # the swap's received leg stands for the transaction's swap row
        (op == F.when(has_buy, F.lit(BUY)).otherwise(F.lit(REVENUE))).alias("_receiving_leg"),
        received.alias("_swap_received"),
        fee.alias("_swap_fee"),
        paid.alias("_swap_paid"),
        F.when(has_buy, coin(BUY)).otherwise(coin(REVENUE)).alias("_swap_received_coin"),
        coin(FEE).alias("_swap_fee_coin"),
        F.when(has_spend, coin(SPEND)).otherwise(coin(SOLD)).alias("_swap_paid_coin"),
        (F.lit(0.0) - F.min(F.when(is_convert, F.col("change"))).over(tx)).alias("_convert_paid"),
        coin(CONVERT, F.col("change") < 0).alias("_convert_paid_coin"),
    )


def _local_conditions(fiat_currency: str) -> dict[str, Column]:
    """The labels that depend on the leg alone, with the condition that gives each."""
    op = F.col("operation")
    fiat = F.coalesce((op == DEPOSIT) & (F.col("coin") == fiat_currency), F.lit(False))
    handled = (
        op.isin(*SWAP_OPERATIONS)
        | (op == CONVERT)
        | op.isin(*REWARD_SOURCES)
        | (op == AIRDROP)
        | fiat
        | op.isin(*UNSTORED_KINDS)
    )
    conditions = {EARN: op.isin(*REWARD_SOURCES), AIRDROPPED: op == AIRDROP, FIAT_DEPOSIT: fiat}
    for operation, kind in UNSTORED_KINDS.items():
        conditions[kind] = op == operation
    conditions["unclassified"] = ~F.coalesce(handled, F.lit(False))
    return conditions


def label_legs_locally(legs: DataFrame, labels: list[str], fiat_currency: str = "BRL") -> DataFrame:
    """Distinct legs of labels that depend on the leg alone, labelled as :func:`classify_legs` would.

    Rewards, airdrops, fiat deposits, the unstored operations and unknown
    operations do not depend on the other legs of their transaction, so
    their legs are filtered before any shuffle (the filter reaches the
    Parquet scan) and folded into distinct legs with map-side partial
    aggregation. Swap and convert labels need the whole transaction and are
    not available here.
    """
    conditions = _local_conditions(fiat_currency)
    unknown = [label for label in labels if label not in conditions]
    if unknown:
        raise ValueError(f"labels {unknown} need the whole transaction; use classify_legs")
    label = None
    for name in labels:
        label = F.when(conditions[name], F.lit(name)) if label is None else label.when(conditions[name], F.lit(name))
    wanted = reduce(lambda a, b: a | b, [conditions[name] for name in labels])
    d = (
        legs.where(wanted)
        .groupBy(*LEG_KEY, "date")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.sum("change").alias("change_total"))
    )
    return d.select(*LEG_KEY[:2], "date", *LEG_KEY[2:], "n_copies", "change_total", label.alias("label"))


def _copies(classified: DataFrame) -> DataFrame:
    """Back from distinct legs to the original rows, repeats included."""
    return classified.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_copies").cast("int"))))


def distinct_swap_legs(classified: DataFrame) -> DataFrame:
    """Distinct legs with one of the five swap operations."""
    return classified.where(F.col("operation").isin(*SWAP_OPERATIONS)).select(*LEG_KEY)


def clean_swap_keys(classified: DataFrame) -> DataFrame:
    """Transactions whose distinct swap legs are two or three, no operation twice."""
    return (
        classified.where(F.col("operation").isin(*SWAP_OPERATIONS) & F.col("clean_swap"))
        .groupBy(*TX_KEY)
        .agg(F.count(F.lit(1)).alias("n_legs"))
    )


def clean_swap_legs(classified: DataFrame) -> DataFrame:
    """All original swap legs (repeats kept) of transactions passing the clean test."""
    rows = classified.where(F.col("operation").isin(*SWAP_OPERATIONS) & F.col("clean_swap"))
    return _copies(rows).select("user_id", "id", "account", "operation", "coin", "change")


def _swap_rows(classified: DataFrame) -> DataFrame:
    """One swap-shaped row per assembled swap, paired convert and airdrop leg, with its kind.

    A swap row is read off its transaction's received leg and a convert row
    off its positive leg, from the values the classification window already
    computed, so this is a projection with no aggregation.
    """
    label = F.col("label")
    swap = (label == SWAP) & F.col("_receiving_leg")
    convert = (label == CONVERTED) & (F.col("change") > 0)
    airdrop = label == AIRDROPPED
    rows = classified.where(swap | convert | airdrop)
    kind = F.when(swap, F.lit(0)).when(convert, F.lit(1)).otherwise(F.lit(2))
    return rows.select(
        "user_id",
        "id",
        "date",
        F.when(swap, F.col("_swap_received")).otherwise(F.col("change")).alias("received_amount"),
        F.when(swap, F.col("_swap_fee")).otherwise(F.lit(0.0)).alias("paid_taxes_amount"),
        F.when(swap, F.col("_swap_paid"))
        .when(convert, F.col("_convert_paid"))
        .otherwise(F.lit(0.0))
        .alias("paid_amount"),
        F.when(swap, F.col("_swap_received_coin")).otherwise(F.col("coin")).alias("received_currency"),
        F.when(swap, F.col("_swap_fee_coin")).otherwise(F.lit(None).cast("string")).alias("paid_taxes_currency"),
        F.when(swap, F.col("_swap_paid_coin"))
        .when(convert, F.col("_convert_paid_coin"))
        .otherwise(F.lit(None).cast("string"))
        .alias("paid_currency"),
        F.lit(EXCHANGE).alias("exchange_name"),
        kind.alias("_kind"),
        F.when(swap, F.col("n_swap_legs")).when(convert, F.lit(2)).otherwise(F.lit(1)).cast("long").alias(LEGS),
    )


def assemble_swaps(classified: DataFrame) -> DataFrame:
    """One swap row per transaction labelled a swap.

    Received is the Buy total, else the Revenue total; paid is minus the Spend
    total, else minus the Sold total; the fee is minus the Fee total, or 0
    with no currency. Totals include exact repeats. Each currency is the coin
    of the leg that gives its amount.
    """
    return _swap_rows(classified).where(F.col("_kind") == 0).select(*SWAP_COLUMNS)


def pair_converts(classified: DataFrame) -> DataFrame:
    """One swap row per paired conversion: the negative leg paid, the positive received."""
    return _swap_rows(classified).where(F.col("_kind") == 1).select(*SWAP_COLUMNS)


def airdrops_as_swaps(classified: DataFrame) -> DataFrame:
    """Airdrop legs as swaps that paid nothing (works on locally labelled legs too)."""
    return classified.where(F.col("label") == AIRDROPPED).select(
        "user_id",
        "id",
        "date",
        F.col("change").alias("received_amount"),
        F.lit(0.0).alias("paid_taxes_amount"),
        F.lit(0.0).alias("paid_amount"),
        F.col("coin").alias("received_currency"),
        F.lit(None).cast("string").alias("paid_taxes_currency"),
        F.lit(None).cast("string").alias("paid_currency"),
        F.lit(EXCHANGE).alias("exchange_name"),
    )


def all_swaps(classified: DataFrame, with_legs: bool = False) -> DataFrame:
    """Assembled swaps, paired converts and airdrops in one swap table.

    Rows of one transaction with the same three currencies (compared
    null-safely) are summed; ``source`` names the first kind in the order
    swap, convert, airdrop. The grouping key contains the transaction key the
    legs are already partitioned by, so this adds no shuffle. ``with_legs``
    adds the number of distinct legs behind each row.
    """
    key = ["user_id", "id", "received_currency", "paid_currency", "paid_taxes_currency"]
    agg = _swap_rows(classified).groupBy(*key, "date").agg(
        F.sum("received_amount").alias("received_amount"),
        F.sum("paid_taxes_amount").alias("paid_taxes_amount"),
        F.sum("paid_amount").alias("paid_amount"),
        F.min("_kind").alias("_kind"),
        F.sum(LEGS).alias(LEGS),
    )
    source = F.element_at(F.array(F.lit("swap"), F.lit("convert"), F.lit("airdrop")), F.col("_kind") + 1)
    return agg.select(*SWAP_COLUMNS[:-1], F.lit(EXCHANGE).alias("exchange_name"), source.alias("source"), *([LEGS] if with_legs else []))


def earn_rewards(classified: DataFrame) -> DataFrame:
    """Reward legs as earnings, with the source label of their operation."""
    source = None
    for operation, label in REWARD_SOURCES.items():
        cond = F.col("operation") == operation
        source = F.when(cond, F.lit(label)) if source is None else source.when(cond, F.lit(label))
    return classified.where(F.col("label") == EARN).select(
        "user_id",
        "id",
        "date",
        F.col("coin").alias("currency"),
        source.alias("source"),
        F.col("change").alias("earning_amount"),
    )


def fiat_deposits(classified: DataFrame) -> DataFrame:
    """Fiat deposit legs as deposit rows."""
    return classified.where(F.col("label") == FIAT_DEPOSIT).select(
        "user_id",
        "id",
        "date",
        F.col("change").alias("value_brl"),
        F.lit(EXCHANGE).alias("exchange_name"),
    )


def ledger_by_operation(classified: DataFrame) -> DataFrame:
    """Legs that count as handled but are never stored (repeats kept), with their kind."""
    rows = classified.where(F.col("label").isin(*UNSTORED_KINDS.values()))
    return _copies(rows).select("user_id", "id", F.col("label").alias("kind"), "coin", "change")


def _review_rows(classified: DataFrame, label: str) -> DataFrame:
    return classified.where(F.col("label") == label).select(
        "user_id",
        "id",
        "date",
        "account",
        "operation",
        "coin",
        "change",
        "n_copies",
        F.lit(REVIEW_REASONS[label]).alias("reason"),
    )


def unresolved_swap_legs(classified: DataFrame) -> DataFrame:
    """Distinct swap legs of transactions that produced no swap."""
    return _review_rows(classified, "swap_review")


def unresolved_converts(classified: DataFrame) -> DataFrame:
    """Distinct convert legs of transactions that did not pair."""
    return _review_rows(classified, "convert_review")


def unclassified_records(classified: DataFrame) -> DataFrame:
    """Distinct legs that no extractor handles."""
    return _review_rows(classified, "unclassified")


def reviewed_keys(reviewed: DataFrame) -> DataFrame:
    """Distinct transactions a person already reviewed (ids compared as exact text)."""
    return reviewed.select(F.col("user_id").cast("long"), F.col("id").cast("string")).distinct()


def review_queue(classified: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """Legs needing review, minus reviewed transactions and ignorable operations."""
    queue = classified.where(
        F.col("label").isin(*REVIEW_REASONS) & ~F.col("operation").isin(*IGNORABLE_OPERATIONS)
    )
    if reviewed is not None:
        queue = queue.join(reviewed_keys(reviewed), list(TX_KEY), "left_anti")
    reason = F.element_at(F.create_map(*[F.lit(x) for kv in REVIEW_REASONS.items() for x in kv]), F.col("label"))
    return queue.select(*REVIEW_COLUMNS[:-1], reason.alias("reason"))


def stored_in() -> Column:
    """Name of the stored table that holds a labelled leg; ``unstored`` for legs that are handled without one, NULL if nothing takes it."""
    name = F.element_at(F.create_map(*[F.lit(x) for pair in STORED_IN.items() for x in pair]), F.col("label"))
    ignorable = F.col("label").isin(*REVIEW_REASONS) & F.col("operation").isin(*IGNORABLE_OPERATIONS)
    return F.when(ignorable | F.col("label").isin(*UNSTORED_KINDS.values()), F.lit("unstored")).otherwise(name)


def leg_output(label: Column) -> Column:
    """Name of the output that takes a leg of this label; NULL if none does."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in OUTPUTS.items() for x in pair]), label)


def ledger_coverage(classified: DataFrame) -> DataFrame:
    """Distinct legs that no output takes (``missing``), or several do (``multiple``).

    A correct classification returns no rows.
    """
    taken = classified.groupBy(*LEG_KEY).agg(F.count_distinct(leg_output(F.coalesce("label", F.lit("")))).alias("_outputs"))
    return taken.where(F.col("_outputs") != 1).select(
        "user_id",
        "id",
        "operation",
        "coin",
        "change",
        F.when(F.col("_outputs") == 0, F.lit("missing")).otherwise(F.lit("multiple")).alias("problem"),
    )


def legs_with_output(classified: DataFrame) -> DataFrame:
    """Every original leg, repeats included, with the ``output`` that takes it."""
    return _copies(classified).select(*LEG_KEY, leg_output(F.col("label")).alias("output"))


def classify_ledger(legs: DataFrame, fiat_currency: str = "BRL", check: bool = True) -> dict[str, DataFrame]:
    """The ledger split into its named outputs, with the coverage check.

    Outputs: ``swaps``, ``unresolved_swaps``, ``converts``,
    ``unresolved_converts``, ``earn``, ``airdrops``, ``fiat_deposits``,
    ``earn_subscription``, ``withdraws`` and ``unclassified``. All are built
    from one labelled frame. With ``check``, a leg claimed by no output or by
    several raises before anything is returned (this runs one small job).
    """
    labelled = classify_legs(legs, fiat_currency)
    if check:
        violations = ledger_coverage(labelled)
        if not violations.isEmpty():
            raise RuntimeError(f"ledger coverage violated: {violations.limit(5).collect()}")
    by_operation = ledger_by_operation(labelled)
    return {
        "swaps": assemble_swaps(labelled),
        "unresolved_swaps": unresolved_swap_legs(labelled),
        "converts": pair_converts(labelled),
        "unresolved_converts": unresolved_converts(labelled),
        "earn": earn_rewards(labelled),
        "airdrops": airdrops_as_swaps(labelled),
        "fiat_deposits": fiat_deposits(labelled),
        "earn_subscription": by_operation.where(F.col("kind") == "earn_subscription"),
        "withdraws": by_operation.where(F.col("kind") == "withdraws"),
        "unclassified": unclassified_records(labelled),
    }
