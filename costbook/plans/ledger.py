"""Ledger jobs: classify exchange legs, build swaps and rewards, the review queue.

Reads ``ledger_legs`` (one signed balance change per row), ``withdrawals``,
``reviewed_ids`` and ``manual_swaps``. Every job starts from the same
labelled frame (:func:`costbook.operators.ledger.classify_legs`), which costs
one shuffle of the legs on the transaction key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from costbook.operators import flows
from costbook.operators import ledger as lg
from costbook.session import new_run_dir
from costbook.sources import sheets
from costbook.sources.ledger import read_ledger as _read_legs
from costbook.sources.ledger import read_withdrawals as _read_withdrawals
from costbook.sources.store import Database, merge_into, new_database, read_report_csv, replace_groups, stamp_processed_at, write_report_csv, written as _written
from costbook.sources.tables import landed_files, read_table, rows_of_files

TX_KEY = list(lg.TX_KEY)
SWAP_KEY = ["user_id", "id", "received_currency", "paid_currency", "paid_taxes_currency"]
EARNING_KEY = ["user_id", "id", "currency", "source"]
DEPOSIT_KEY = ["user_id", "id"]
EXPORTS = "processed_exports"

# Stored ledger tables are partitioned by the month of the transaction, so a
# run rewrites only the months its legs fall in.
def month_partition() -> Column:
    return F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated"))


def legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_legs(read_table(spark, tables_dir, "ledger_legs"))


def classified(
    spark: SparkSession, tables_dir: str, fiat_currency: str = "BRL", scope: tuple[str, ...] | None = None
) -> DataFrame:
    return lg.classify_legs(legs(spark, tables_dir), fiat_currency, scope)


SWAPS_ONLY = (lg.SWAP,)
CONVERTS_ONLY = (lg.CONVERTED,)
SWAP_TABLE = (lg.SWAP, lg.CONVERTED, lg.AIRDROPPED)
REVIEW = (lg.SWAP, lg.CONVERTED, "unclassified")


# --- reference SQL --------------------------------------------------------------------

_SWAP_OPS = "('Transaction Buy', 'Transaction Spend', 'Transaction Revenue', 'Transaction Sold', 'Transaction Fee')"
_REWARD_OPS = "('Staking Rewards', 'Simple Earn Flexible Interest', 'Simple Earn Locked Rewards')"
_IGNORABLE_OPS = "('Simple Earn Flexible Redemption', 'Simple Earn Flexible Airdrop', 'Staking Purchase')"

LEDGER_CTES = f"""
legs AS (
    SELECT user_id, utc_time AS id,
           CAST(try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
           account, operation, coin, change
    FROM ledger_legs
),
dl AS (
    SELECT user_id, id, date, account, operation, coin, change,
           count(*) AS n_copies, sum(change) AS change_total
    FROM legs GROUP BY ALL
),
tx AS (
    SELECT user_id, id,
           count(*) FILTER (WHERE operation IN {_SWAP_OPS}) AS n_swap,
           count(DISTINCT operation) FILTER (WHERE operation IN {_SWAP_OPS}) AS n_swap_ops,
           coalesce(sum(change_total) FILTER (WHERE operation = 'Transaction Buy'),
                    sum(change_total) FILTER (WHERE operation = 'Transaction Revenue')) AS received,
           0.0 - coalesce(sum(change_total) FILTER (WHERE operation = 'Transaction Spend'),
                          sum(change_total) FILTER (WHERE operation = 'Transaction Sold')) AS paid,
           0.0 - coalesce(sum(change_total) FILTER (WHERE operation = 'Transaction Fee'), 0.0) AS fee,
           coalesce(max(coin) FILTER (WHERE operation = 'Transaction Buy'),
                    max(coin) FILTER (WHERE operation = 'Transaction Revenue')) AS received_coin,
           coalesce(max(coin) FILTER (WHERE operation = 'Transaction Spend'),
                    max(coin) FILTER (WHERE operation = 'Transaction Sold')) AS paid_coin,
           max(coin) FILTER (WHERE operation = 'Transaction Fee') AS fee_coin,
           sum(n_copies) FILTER (WHERE operation = 'Binance Convert') AS n_conv,
           sum(n_copies) FILTER (WHERE operation = 'Binance Convert' AND change < 0) AS n_neg,
           sum(n_copies) FILTER (WHERE operation = 'Binance Convert' AND change > 0) AS n_pos
    FROM dl GROUP BY user_id, id
),
flags AS (
    SELECT *,
           (n_swap BETWEEN 2 AND 3 AND n_swap_ops = n_swap) AS clean,
           (n_swap BETWEEN 2 AND 3 AND n_swap_ops = n_swap
            AND coalesce(received, 0) > 0 AND coalesce(paid, 0) > 0) AS is_swap,
           coalesce(n_conv = 2 AND n_neg = 1 AND n_pos = 1, false) AS is_convert
    FROM tx
),
cl AS (
    SELECT dl.*, f.clean, f.is_swap, f.is_convert,
           CASE WHEN dl.operation IN {_SWAP_OPS} THEN CASE WHEN f.is_swap THEN 'swap' ELSE 'swap_review' END
                WHEN dl.operation = 'Binance Convert' THEN
                     CASE WHEN f.is_convert THEN 'convert' ELSE 'convert_review' END
                WHEN dl.operation IN {_REWARD_OPS} THEN 'earn'
                WHEN dl.operation = 'Airdrop Assets' THEN 'airdrop'
                WHEN dl.operation = 'Deposit' AND dl.coin = 'BRL' THEN 'brl_deposit'
                WHEN dl.operation = 'Simple Earn Flexible Subscription' THEN 'earn_subscription'
                WHEN dl.operation = 'Withdraw' THEN 'withdraws'
                ELSE 'unclassified' END AS label
    FROM dl JOIN flags f USING (user_id, id)
),
assembled AS (
    SELECT user_id, id, CAST(try_strptime(id, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
           received AS received_amount, fee AS paid_taxes_amount, paid AS paid_amount,
           received_coin AS received_currency, fee_coin AS paid_taxes_currency,
           paid_coin AS paid_currency, 'binance' AS exchange_name
    FROM flags WHERE is_swap
),
converts AS (
    SELECT user_id, id, any_value(date) AS date, max(change) AS received_amount, 0.0 AS paid_taxes_amount,
           0.0 - min(change) AS paid_amount, arg_max(coin, change) AS received_currency,
           CAST(NULL AS VARCHAR) AS paid_taxes_currency, arg_min(coin, change) AS paid_currency,
           'binance' AS exchange_name
    FROM cl WHERE label = 'convert' GROUP BY user_id, id
),
airdrops AS (
    SELECT user_id, id, date, change AS received_amount, 0.0 AS paid_taxes_amount, 0.0 AS paid_amount,
           coin AS received_currency, CAST(NULL AS VARCHAR) AS paid_taxes_currency,
           CAST(NULL AS VARCHAR) AS paid_currency, 'binance' AS exchange_name
    FROM cl WHERE label = 'airdrop'
),
swaps_all AS (
    SELECT user_id, id, any_value(date) AS date, sum(received_amount) AS received_amount,
           sum(paid_taxes_amount) AS paid_taxes_amount, sum(paid_amount) AS paid_amount,
           received_currency, paid_taxes_currency, paid_currency, 'binance' AS exchange_name,
           ['swap', 'convert', 'airdrop'][min(kind) + 1] AS source
    FROM (SELECT *, 0 AS kind FROM assembled UNION ALL BY NAME SELECT *, 1 AS kind FROM converts
          UNION ALL BY NAME SELECT *, 2 AS kind FROM airdrops)
    GROUP BY user_id, id, received_currency, paid_currency, paid_taxes_currency
),
review AS (
    SELECT user_id, id, date, account, operation, coin, change, n_copies,
           CASE label WHEN 'swap_review' THEN 'swap' WHEN 'convert_review' THEN 'convert'
                ELSE 'unclassified' END AS reason
    FROM cl WHERE label IN ('swap_review', 'convert_review', 'unclassified')
)"""


def _ledger_sql(select: str) -> str:
    return f"WITH {LEDGER_CTES}\n{select}\n"


_SWAP_SELECT = (
    "user_id, id, date, received_amount, paid_taxes_amount, paid_amount, received_currency, "
    "paid_taxes_currency, paid_currency, exchange_name"
)
_REVIEW_SELECT = "user_id, id, date, account, operation, coin, change, n_copies, reason"

READ_LEDGER_SQL = _ledger_sql("SELECT user_id, id, date, account, operation, coin, change FROM legs")
DISTINCT_SWAP_LEGS_SQL = _ledger_sql(
    f"SELECT DISTINCT user_id, id, account, operation, coin, change FROM legs WHERE operation IN {_SWAP_OPS}"
)
CLEAN_SWAP_KEYS_SQL = _ledger_sql("SELECT user_id, id, n_swap AS n_legs FROM flags WHERE clean")
CLEAN_SWAP_LEGS_SQL = _ledger_sql(
    f"""SELECT l.user_id, l.id, l.account, l.operation, l.coin, l.change
FROM legs l JOIN flags f USING (user_id, id) WHERE f.clean AND l.operation IN {_SWAP_OPS}"""
)
ASSEMBLE_SWAPS_SQL = _ledger_sql(f"SELECT {_SWAP_SELECT} FROM assembled")
PAIR_CONVERTS_SQL = _ledger_sql(f"SELECT {_SWAP_SELECT} FROM converts")
AIRDROPS_AS_SWAPS_SQL = _ledger_sql(f"SELECT {_SWAP_SELECT} FROM airdrops")
ALL_SWAPS_SQL = _ledger_sql(f"SELECT {_SWAP_SELECT}, source FROM swaps_all")
EARN_REWARDS_SQL = _ledger_sql(
    """SELECT user_id, id, date, coin AS currency,
       CASE WHEN operation = 'Staking Rewards' THEN 'binance_staking' ELSE 'binance_simple_earn' END AS source,
       change AS earning_amount
FROM cl WHERE label = 'earn'"""
)
FIAT_DEPOSITS_SQL = _ledger_sql(
    "SELECT user_id, id, date, change AS value_brl, 'binance' AS exchange_name FROM cl WHERE label = 'brl_deposit'"
)
LEDGER_BY_OPERATION_SQL = _ledger_sql(
    """SELECT user_id, id,
       CASE WHEN operation = 'Withdraw' THEN 'withdraws' ELSE 'earn_subscription' END AS kind, coin, change
FROM legs WHERE operation IN ('Simple Earn Flexible Subscription', 'Withdraw')"""
)
UNRESOLVED_SWAP_LEGS_SQL = _ledger_sql(f"SELECT {_REVIEW_SELECT} FROM review WHERE reason = 'swap'")
UNRESOLVED_CONVERTS_SQL = _ledger_sql(f"SELECT {_REVIEW_SELECT} FROM review WHERE reason = 'convert'")
UNCLASSIFIED_RECORDS_SQL = _ledger_sql(f"SELECT {_REVIEW_SELECT} FROM review WHERE reason = 'unclassified'")
REVIEWED_KEYS_SQL = "SELECT DISTINCT user_id, id FROM reviewed_ids"
REVIEW_QUEUE_SQL = _ledger_sql(
    f"""SELECT {_REVIEW_SELECT} FROM review r
WHERE operation NOT IN {_IGNORABLE_OPS}
  AND NOT EXISTS (SELECT 1 FROM reviewed_ids v WHERE v.user_id = r.user_id AND v.id = r.id)"""
)
LEDGER_COVERAGE_SQL = _ledger_sql(
    f"""SELECT user_id, id, operation, coin, change,
       CASE WHEN claims = 0 THEN 'missing' ELSE 'multiple' END AS problem
FROM (
    SELECT *,
        CAST(operation IN {_SWAP_OPS} AND is_swap AS INT)
      + CAST(operation = 'Binance Convert' AND is_convert AS INT)
      + CAST(operation IN {_REWARD_OPS} AS INT)
      + CAST(operation = 'Airdrop Assets' AS INT)
      + CAST(operation = 'Deposit' AND coin = 'BRL' AS INT)
      + CAST(operation = 'Simple Earn Flexible Subscription' AS INT)
      + CAST(operation = 'Withdraw' AS INT)
      + CAST(label IN ('swap_review', 'convert_review', 'unclassified') AS INT) AS claims
    FROM cl
) WHERE claims <> 1"""
)

READ_WITHDRAWALS_SQL = """
SELECT user_id, date_utc AS id,
       CAST(try_strptime('20' || date_utc, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
       amount, fee AS tax, coin AS currency_amount, coin AS currency_tax, 'binance' AS source,
       address AS destiny
FROM (SELECT DISTINCT * FROM withdrawals)
"""
WITHDRAWAL_TOTALS_SQL = f"""
WITH w AS ({READ_WITHDRAWALS_SQL})
SELECT user_id, CAST(year(date) AS INTEGER) AS year, currency_amount AS coin,
       sum(amount) AS amount, sum(tax) AS fees
FROM w WHERE date IS NOT NULL GROUP BY ALL
"""
MONTHLY_CRYPTO_FLOWS_SQL = _ledger_sql(
    """, flows AS (
    SELECT user_id, date_trunc('month', date) AS month, received_currency AS currency,
           received_amount AS received, 0.0 AS paid, 0.0 AS fees FROM swaps_all
    UNION ALL SELECT user_id, date_trunc('month', date), paid_currency, 0.0, paid_amount, 0.0 FROM swaps_all
    UNION ALL SELECT user_id, date_trunc('month', date), paid_taxes_currency, 0.0, 0.0, paid_taxes_amount
    FROM swaps_all
)
SELECT user_id, CAST(month AS DATE) AS month, currency, sum(received) AS received, sum(paid) AS paid,
       sum(fees) AS fees
FROM flows WHERE currency IS NOT NULL GROUP BY ALL"""
)
APPEND_SQL = "SELECT user_id, id FROM reviewed_ids UNION ALL SELECT user_id, id FROM reviewed_ids"


# --- jobs over the labelled frame ---------------------------------------------------

def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed legs of the ledger export, repeats kept."""
    return legs(spark, tables_dir)


def distinct_swap_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct legs of the five swap operations."""
    return lg.distinct_swap_legs(classified(spark, tables_dir, scope=SWAPS_ONLY))


def clean_swap_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose distinct swap legs form a clean swap."""
    return lg.clean_swap_keys(classified(spark, tables_dir, scope=SWAPS_ONLY))


def clean_swap_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original swap legs of transactions passing the clean test."""
    return lg.clean_swap_legs(classified(spark, tables_dir, scope=SWAPS_ONLY))


def assemble_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One swap row per clean swap transaction that receives and pays."""
    return lg.assemble_swaps(classified(spark, tables_dir, scope=SWAPS_ONLY))


def pair_converts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One swap row per paired conversion."""
    return lg.pair_converts(classified(spark, tables_dir, scope=CONVERTS_ONLY))


def _local(spark: SparkSession, tables_dir: str, labels: list[str], fiat_currency: str = "BRL") -> DataFrame:
    return lg.label_legs_locally(legs(spark, tables_dir), labels, fiat_currency)


def airdrops_as_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airdrop legs as swaps that paid nothing."""
    return lg.airdrops_as_swaps(_local(spark, tables_dir, [lg.AIRDROPPED]))


def all_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swaps, converts and airdrops of the ledger in one swap table."""
    return lg.all_swaps(classified(spark, tables_dir, scope=SWAP_TABLE))


def earn_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward legs as earnings with their source label."""
    return lg.earn_rewards(_local(spark, tables_dir, [lg.EARN]))


def fiat_deposits(spark: SparkSession, tables_dir: str, currency: str = "BRL") -> DataFrame:
    """Deposit legs in the fiat ``currency`` as deposit rows."""
    return lg.fiat_deposits(_local(spark, tables_dir, [lg.FIAT_DEPOSIT], currency))


def ledger_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earn-subscription and withdrawal legs, handled but never stored."""
    return lg.ledger_by_operation(_local(spark, tables_dir, list(lg.UNSTORED_KINDS.values())))


def unresolved_swap_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct swap legs of transactions that produced no swap."""
    return lg.unresolved_swap_legs(classified(spark, tables_dir, scope=SWAPS_ONLY))


def unresolved_converts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert legs of transactions that did not pair."""
    return lg.unresolved_converts(classified(spark, tables_dir, scope=CONVERTS_ONLY))


def unclassified_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs that no extractor handles."""
    return lg.unclassified_records(_local(spark, tables_dir, ["unclassified"]))


def reviewed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transactions a person already reviewed."""
    return lg.reviewed_keys(read_table(spark, tables_dir, "reviewed_ids"))


def review_queue(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Legs needing review, minus reviewed transactions and ignorable operations.

    The queue is written as CSV with a header to ``path`` (by default a run
    folder in the shared folder) and read back.
    """
    queue = lg.review_queue(
        classified(spark, tables_dir, scope=REVIEW), read_table(spark, tables_dir, "reviewed_ids")
    )
    target = path or f"{new_run_dir(spark, 'review_queue')}/review_queue.csv"
    write_report_csv(queue, target)
    return read_report_csv(spark, target, queue.schema)


def ledger_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs claimed by no output or by several; empty when the labelling is sound."""
    return lg.ledger_coverage(classified(spark, tables_dir))


def read_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal rows of the withdrawal export."""
    return _read_withdrawals(read_table(spark, tables_dir, "withdrawals"))


def withdrawal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawn amount and fees per owner, year and coin."""
    return flows.withdrawal_totals(read_withdrawals(spark, tables_dir))


def monthly_crypto_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, paid and fee amounts per owner, month and currency across all swaps."""
    return flows.monthly_crypto_flows(all_swaps(spark, tables_dir))


def append(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Append the reviewed ids to an empty stored table twice: every row comes back twice."""
    stored = Database(spark, database or new_database(spark, "append"))
    batch = read_table(spark, tables_dir, "reviewed_ids").select(
        F.col("user_id").cast("long"), F.col("id").cast("string")
    )
    stored.append("reviewed_ids", batch)
    return stored.append("reviewed_ids", batch)


# --- stored tables ---------------------------------------------------------------------

SWAPS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("id", StringType()),
        StructField("date", DateType()),
        StructField("received_amount", DoubleType()),
        StructField("paid_taxes_amount", DoubleType()),
        StructField("paid_amount", DoubleType()),
        StructField("received_currency", StringType()),
        StructField("paid_taxes_currency", StringType()),
        StructField("paid_currency", StringType()),
        StructField("exchange_name", StringType()),
        StructField("_processed_at", TimestampType()),
    ]
)
REVIEWED_SCHEMA = StructType([StructField("user_id", LongType()), StructField("id", StringType())])


def _summed(rows: DataFrame, key: list[str], amounts: list[str]) -> DataFrame:
    """One row per key, amounts of colliding rows added."""
    others = [c for c in rows.columns if c not in key and c not in amounts]
    return rows.groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in amounts], *[F.first(c).alias(c) for c in others]
    ).select(*rows.columns)


def _stored_outputs(labelled: DataFrame) -> dict[str, DataFrame]:
    """What a run stores of its labelled legs, with the number of legs behind each row."""
    one = F.lit(1).cast("long")
    return {
        "swaps": lg.all_swaps(labelled, with_legs=True).drop("source"),
        "earnings": _summed(lg.earn_rewards(labelled).withColumn(lg.LEGS, one), EARNING_KEY, ["earning_amount", lg.LEGS]),
        "deposits": _summed(lg.fiat_deposits(labelled).withColumn(lg.LEGS, one), DEPOSIT_KEY, ["value_brl", lg.LEGS]),
        "review_legs": lg.review_queue(labelled).withColumn(lg.LEGS, one),
    }


def accounted_outputs(legs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Classify ``legs`` and write the rows to store, counting the legs on the way.

    Returns the transactions found and the written outputs. The counts are
    taken by the writes themselves: all distinct legs, those labelled for each
    output, and those behind the rows that each output wrote. A leg that no
    output takes, or that is lost or doubled on the way into one, raises an
    error.
    """
    sorted_out = Observation()
    names = ["unstored", *dict.fromkeys(lg.STORED_IN.values())]
    counts = [F.count_if(lg.stored_in() == name).alias(name) for name in names]
    labelled = lg.classify_legs(legs).drop("clean_swap", "is_swap", "is_convert")
    labelled = _written(labelled.observe(sorted_out, F.count(F.lit(1)).alias("legs"), *counts), "labelled_legs")
    expected = dict(sorted_out.get)
    found = expected.pop("legs")
    if sum(expected.values()) != found:
        raise RuntimeError(f"ledger coverage violated: of {found} legs, the outputs take {expected}")
    outputs = {}
    for name, rows in _stored_outputs(labelled).items():
        held = Observation()
        outputs[name] = _written(rows.observe(held, F.coalesce(F.sum(lg.LEGS), F.lit(0)).alias("legs")), name).drop(lg.LEGS)
        if held.get["legs"] != expected[name]:
            raise RuntimeError(f"ledger coverage violated: {name} holds {held.get['legs']} of {expected[name]} legs")
    return labelled.select(*TX_KEY, "date").distinct(), outputs


def run_ledger_ingest(
    spark: SparkSession,
    ledger_raw: DataFrame,
    withdrawals_raw: DataFrame,
    reviewed_raw: DataFrame,
    stored: Database,
    review_csv: str,
    run_ts=None,
) -> dict[str, DataFrame]:
    """One run of the ledger job against the tables in ``stored``.

    ``ledger_raw`` must hold all legs of its transactions; transactions that
    it doesn't mention stay as they are stored. The labelled legs are written
    once to a folder of this run and read back, since every output reads them:
    this cuts the lineage, so a lost executor never recomputes the
    classification. A leg that no output holds stops the run before any stored
    table changes (:func:`accounted_outputs`). A transaction's new swap rows
    and legs to review replace all that were stored for it, unless a person
    has corrected its swap; earnings, deposits and withdrawals are merged by
    key. A rerun on the same input leaves every table's rows unchanged. The
    review queue, without the transactions that are recorded as reviewed, is
    rewritten as CSV.
    """
    processed, outputs = accounted_outputs(_read_legs(ledger_raw))
    swaps, swap_groups = outputs["swaps"].withColumn("corrected", F.lit(False)), processed
    if stored.exists("swaps"):
        corrected = stored.read("swaps").where("corrected").select(*TX_KEY).distinct()
        swaps = swaps.join(corrected, TX_KEY, "left_anti")
        swap_groups = processed.join(corrected, TX_KEY, "left_anti")
    written = {"swaps": replace_groups(stored, "swaps", swaps, swap_groups, month_partition(), run_ts)}
    for name, batch, key in (
        ("earnings", outputs["earnings"], EARNING_KEY),
        ("deposits", outputs["deposits"], DEPOSIT_KEY),
        ("withdrawals", withdrawals := _read_withdrawals(withdrawals_raw).distinct(), list(withdrawals.columns)),
    ):
        written[name] = merge_into(stored, name, batch, key, month_partition(), run_ts=run_ts)
    to_review = replace_groups(stored, "review_legs", outputs["review_legs"], processed, month_partition(), run_ts)
    reviewed = reviewed_raw.select(*TX_KEY).unionByName(stored.read("reviewed_ids", REVIEWED_SCHEMA))
    queue = to_review.join(lg.reviewed_keys(reviewed), TX_KEY, "left_anti").select(*lg.REVIEW_COLUMNS)
    write_report_csv(queue, review_csv)
    written["review_queue"] = queue
    return written


def changed_transactions(ledger_raw: DataFrame, fresh: DataFrame) -> DataFrame:
    """All ledger rows of the transactions that ``fresh``, some of its files, mentions.

    A transaction's legs can be spread over several exports. The time range of
    the fresh rows reaches the scan, so older files are skipped by their statistics.
    """
    keys = fresh.select("user_id", "utc_time").distinct()
    first, last = fresh.agg(F.min("utc_time"), F.max("utc_time")).first()
    return ledger_raw.where(F.col("utc_time").between(first, last)).join(keys, ["user_id", "utc_time"], "left_semi")


def ingest_ledger(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Ledger job: returns each stored output with its row count after the run.

    Tables are kept in ``database`` (by default a new one in the shared
    folder); the review queue is written beside them as ``review_queue.csv``.
    A later run takes only the export files that are new or changed since,
    and processes only the transactions that they mention. The files are
    recorded last, so a run that fails is made up for by the next.
    """
    stored = Database(spark, database or new_database(spark, "ingest_ledger"))
    ledger_raw, withdrawals_raw = read_table(spark, tables_dir, "ledger_legs"), read_table(spark, tables_dir, "withdrawals")
    exports = landed_files(ledger_raw).unionByName(landed_files(withdrawals_raw))
    if stored.exists(EXPORTS):
        exports = _written(exports.join(stored.read(EXPORTS), exports.columns, "left_anti"), EXPORTS)
        fresh = rows_of_files(ledger_raw, exports)
        ledger_raw = changed_transactions(ledger_raw, fresh)
        withdrawals_raw = rows_of_files(withdrawals_raw, exports)
    written = run_ledger_ingest(
        spark,
        ledger_raw,
        withdrawals_raw,
        read_table(spark, tables_dir, "reviewed_ids"),
        stored,
        f"{stored.location}/review_queue.csv",
    )
    stored.append(EXPORTS, exports)
    counts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


INGEST_LEDGER_SQL = _ledger_sql(
    f""", earn AS (
    SELECT user_id, id, coin AS currency,
           CASE WHEN operation = 'Staking Rewards' THEN 'binance_staking' ELSE 'binance_simple_earn' END AS source
    FROM cl WHERE label = 'earn'
)
SELECT 'swaps' AS output, CAST(count(*) AS BIGINT) AS rows FROM swaps_all
UNION ALL SELECT 'earnings', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM earn)
UNION ALL SELECT 'deposits', CAST(count(*) AS BIGINT)
    FROM (SELECT DISTINCT user_id, id FROM cl WHERE label = 'brl_deposit')
UNION ALL SELECT 'withdrawals', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM ({READ_WITHDRAWALS_SQL}))
UNION ALL SELECT 'review_queue', CAST(count(*) AS BIGINT) FROM review r
    WHERE operation NOT IN {_IGNORABLE_OPS}
      AND NOT EXISTS (SELECT 1 FROM reviewed_ids v WHERE v.user_id = r.user_id AND v.id = r.id)"""
)


def classify_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with the one output that takes it; fails if a leg reaches none or several."""
    labelled = classified(spark, tables_dir)
    violations = lg.ledger_coverage(labelled)
    if not violations.isEmpty():
        raise RuntimeError(f"ledger coverage violated: {violations.limit(5).collect()}")
    return lg.legs_with_output(labelled)


# --- corrections ------------------------------------------------------------------------

READ_MANUAL_SWAPS_SQL = """
SELECT user_id, id, CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS date,
       TRY_CAST(replace(replace(received_amount, '.', ''), ',', '.') AS DOUBLE) AS received_amount,
       TRY_CAST(replace(replace(paid_taxes_amount, '.', ''), ',', '.') AS DOUBLE) AS paid_taxes_amount,
       TRY_CAST(replace(replace(paid_amount, '.', ''), ',', '.') AS DOUBLE) AS paid_amount,
       received_currency, paid_taxes_currency, paid_currency, exchange_name, line_no
FROM manual_swaps
"""


def read_manual_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-corrected swaps with decimal commas and day-first dates parsed."""
    return sheets.read_manual_swaps(read_table(spark, tables_dir, "manual_swaps"))


def latest_corrections(manual: DataFrame) -> DataFrame:
    """The last correction (highest ``line_no``) of each transaction."""
    w = F.max_by(F.struct(*[c for c in manual.columns if c not in TX_KEY]), "line_no")
    latest = manual.groupBy(*TX_KEY).agg(w.alias("_c"))
    return latest.select(*TX_KEY, "_c.*").drop("line_no")


def corrected_swaps(swaps: DataFrame, manual: DataFrame) -> DataFrame:
    """Swap rows with all those of a corrected transaction replaced by its last correction (``corrected``)."""
    fixes = latest_corrections(manual).withColumn("corrected", F.lit(True))
    kept = swaps.join(fixes.select(*TX_KEY), TX_KEY, "left_anti").select(*swaps.columns)
    return kept.unionByName(fixes, allowMissingColumns=True)


def run_corrections(
    swaps: DataFrame, manual: DataFrame, reviewed: DataFrame, stored: Database, run_ts=None
) -> tuple[DataFrame, DataFrame]:
    """Merge corrections into the stored swaps and record their ids as reviewed.

    A corrected transaction's stored swap rows are all replaced by its last
    correction; others stay. Corrected ids are appended to the reviewed ids
    unless already there, so a rerun adds nothing.
    """
    if not stored.exists("swaps"):
        stored.replace("swaps", stamp_processed_at(swaps.withColumn("corrected", F.lit(False)), run_ts), month_partition())
    if not stored.exists("reviewed_ids"):
        stored.append("reviewed_ids", reviewed.select(F.col("user_id").cast("long"), F.col("id").cast("string")))
    fixes = _written(latest_corrections(manual).withColumn("corrected", F.lit(True)), "corrections")
    # a correction may move a transaction to another month, so its old rows may stand anywhere
    places = stored.read("swaps").join(fixes.select(*TX_KEY), TX_KEY, "left_semi").select(*TX_KEY, "date")
    written = replace_groups(stored, "swaps", fixes, places.unionByName(fixes.select(*TX_KEY, "date")).distinct(), month_partition(), run_ts)
    fresh = fixes.select(*TX_KEY).join(stored.read("reviewed_ids"), TX_KEY, "left_anti")
    return written, stored.append("reviewed_ids", _written(fresh, "newly_reviewed"))


def apply_corrections(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The swap table after merging the hand-fixed swaps (``corrected`` marks them)."""
    written, _ = run_corrections(
        all_swaps(spark, tables_dir).drop("source"),
        read_manual_swaps(spark, tables_dir),
        read_table(spark, tables_dir, "reviewed_ids"),
        Database(spark, database or new_database(spark, "apply_corrections")),
    )
    return written.select(*[f.name for f in SWAPS_SCHEMA.fields if f.name != "_processed_at"], "corrected")


def current_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What :func:`apply_corrections` stores, for reports that only read it."""
    swaps = all_swaps(spark, tables_dir).drop("source").withColumn("corrected", F.lit(False))
    return corrected_swaps(swaps, read_manual_swaps(spark, tables_dir))


APPLY_CORRECTIONS_SQL = _ledger_sql(
    f""", manual AS ({READ_MANUAL_SWAPS_SQL}),
fixes AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, id ORDER BY line_no DESC) AS k FROM manual
    ) WHERE k = 1
)
SELECT {_SWAP_SELECT}, false AS corrected FROM swaps_all s
WHERE NOT EXISTS (SELECT 1 FROM fixes f WHERE f.user_id = s.user_id AND f.id = s.id)
UNION ALL
SELECT {_SWAP_SELECT}, true AS corrected FROM fixes"""
)
