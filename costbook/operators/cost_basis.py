"""Running average cost and position per holding.

State is the average price ``a`` and position ``n``. For a trade of quantity
``q``, price ``p`` and fee ``t``:

* ``q > 0`` and ``n + q > 0``:  ``a = (a*n + p*q + t) / (n + q)``
* ``q > 0`` and ``n + q <= 0``: ``a = 0``
* ``q <= 0``:                   ``a`` unchanged (sale price and fee ignored)

and always ``n = n + q``. Each trade row carries the state after it. Buy fees
enter the cost, a full sale leaves ``a`` in place (the next buy gives it
weight 0) and overselling is allowed.

The recurrence is sequential, but it splits. Every position is cut into
chunks at points that its own data fix: its days, and within a day ranges of
``seq``. The position at the start of a chunk is an exact sum of the
quantities before it. Given that, each trade changes the average by an affine
step, so a chunk is one affine map; folding the maps in order gives the
average with which each chunk starts, and then all chunks are scanned at once.
A position with very many trades is therefore spread over many tasks, and
results do not depend on how rows are partitioned or batched.

Scans run in ``mapInArrow`` over sorted partitions. Within a batch they advance
all chunks at once: a first numpy step takes the first trade of every chunk,
the next one the second trade, and so on. State is carried across batches, so
memory is bounded by one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("portfolio_id", "ticker")
TRADE_COLUMNS = ("date", "seq", "quantity", "price", "taxes")
STATE_COLUMNS = ("avg_price", "current_quantity")

# A day's trades are cut where ``seq`` passes a multiple of this.
SEQ_RANGE = 100_000
# Quantities are summed exactly, to ten decimal places.
EXACT_QUANTITY = "decimal(38,10)"
CHUNK = ("date", "_bucket")

# What a chunk starts with; ``_leads`` is 1 for the first chunk of a position.
OPENING = ("seed_avg_price", "seed_quantity", "_leads")


def seed_frame(position_seeds: DataFrame, position: tuple[str, ...] = POSITION) -> DataFrame:
    """Stored opening states, one per position: ``seed_avg_price``, ``seed_quantity``."""
    return position_seeds.dropDuplicates(list(position)).select(
        *position,
        F.col("avg_price").cast("double").alias("seed_avg_price"),
        F.col("current_quantity").cast("double").alias("seed_quantity"),
    )


def seed_positions(trades: DataFrame, seeds: DataFrame, position: tuple[str, ...] = POSITION) -> DataFrame:
    """Each traded position with its stored opening state, or ``(0, 0)``."""
    traded = trades.select(*position).distinct()
    return traded.join(seeds, list(position), "left").select(
        *position,
        F.coalesce("seed_avg_price", F.lit(0.0)).alias("seed_avg_price"),
        F.coalesce("seed_quantity", F.lit(0.0)).alias("seed_quantity"),
    )


def sequence_trades(trades: DataFrame, position: tuple[str, ...] = POSITION) -> DataFrame:
    """Trades with ``rn``, their 1-based rank by ``seq`` within position and day."""
    w = Window.partitionBy(*position, "date").orderBy("seq")
    return trades.withColumn("rn", F.row_number().over(w).cast("long"))


def _scan(starts: np.ndarray, entering: Sequence[np.ndarray], step: Callable[..., Sequence[np.ndarray]]) -> list[np.ndarray]:
    """The state after each row of sorted groups.

    ``starts`` marks the first row of each group, for which ``entering`` has
    the state before it. ``step`` is applied to the first rows of all groups
    at once, then to all second rows, and so on.
    """
    first = np.flatnonzero(starts)
    length = np.diff(np.r_[first, len(starts)])
    longest_first = np.argsort(-length, kind="stable")
    first, length = first[longest_first], length[longest_first]
    leaving = [np.empty(len(starts)) for _ in entering]
    for k in range(length[0]):
        row = first[:np.searchsorted(-length, -k)] + k
        before = [state[row - 1] for state in leaving] if k else [state[row] for state in entering]
        for state, values in zip(leaving, step(row, *before)):
            state[row] = values
    return leaving


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _continued(starts: np.ndarray, entering: Sequence[np.ndarray], carried: Sequence[float]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Let a batch that begins inside a group start with the state that the previous batch ended with."""
    if starts[0]:
        return starts, list(entering)
    return np.r_[True, starts[1:]], [np.r_[value, state[1:]] for value, state in zip(carried, entering)]


def _replaced(batch: pa.RecordBatch, without: Sequence[str], **new: np.ndarray) -> pa.RecordBatch:
    columns = {name: batch[name] for name in batch.schema.names if name not in without} | {name: pa.array(values) for name, values in new.items()}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _chunk_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk the map ``a -> alpha * a + beta`` of its trades, in the place of its last trade."""
    carried = ()
    for batch in filter(len, batches):
        first, ends, start, quantity, price, taxes = _columns(batch, "_first", "_last", "seed_quantity", "quantity", "price", "taxes")

        def step(row, alpha, beta, n):
            q = quantity[row]
            after = n + q
            whole = np.where(after > 0, after, 1.0)
            kept, cost = np.where(after > 0, n / whole, 0.0), np.where(after > 0, (price[row] * q + taxes[row]) / whole, 0.0)
            return np.where(q > 0, kept * alpha, alpha), np.where(q > 0, kept * beta + cost, beta), after

        states = _scan(*_continued(first, (np.ones(len(first)), np.zeros(len(first)), start), carried), step)
        carried = [state[-1] for state in states]
        yield _replaced(batch, ("seq", "quantity", "price", "taxes", "_first", "_last"), alpha=states[0], beta=states[1]).filter(pa.array(ends))


def _entry_averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the maps of each position in order: the average with which each chunk starts."""
    carried = ()
    for batch in filter(len, batches):
        leads, average, alpha, beta = _columns(batch, "_leads", "seed_avg_price", "alpha", "beta")
        starts, (average,) = _continued(leads, (average,), carried)
        (after,) = _scan(starts, (average,), lambda row, a: (alpha[row] * a + beta[row],))
        carried = after[-1:]
        yield _replaced(batch, ("alpha", "beta"), seed_avg_price=np.where(starts, average, np.r_[0.0, after[:-1]]))


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average price and quantity after every trade, from those with which its chunk starts."""
    carried = ()
    for batch in filter(len, batches):
        first, average, start, quantity, price, taxes = _columns(batch, "_first", "seed_avg_price", "seed_quantity", "quantity", "price", "taxes")

        def step(row, a, n):
            q = quantity[row]
            after = n + q
            bought = np.where(after > 0, (a * n + price[row] * q + taxes[row]) / np.where(after > 0, after, 1.0), 0.0)
            return np.where(q > 0, bought, a), after

        average, held = _scan(*_continued(first, (average, start), carried), step)
        carried = average[-1], held[-1]
        yield _replaced(batch, ("_first", "_last", *OPENING), avg_price=average, current_quantity=held)


def cost_basis(
    trades: DataFrame, seeds: DataFrame | None = None, position: tuple[str, ...] = POSITION, partitions: int | None = None
) -> DataFrame:
    """The state after every trade, per position, in (date, seq) order.

    ``trades`` has the position columns, ``date``, ``seq``, ``quantity``,
    ``price`` and ``taxes``. ``seeds`` (from :func:`seed_frame`) gives opening
    states; positions without one start at ``(0, 0)``. ``partitions`` is the
    number of tasks for each step, by default that of the session's shuffles.
    """
    chunk = (*position, *CHUNK)
    tasks = [partitions] if partitions else []
    bucket = F.floor(F.col("seq") / SEQ_RANGE).cast("long").alias("_bucket")
    # the only shuffle of the trades themselves; every step below reads it
    rows = trades.select(*position, *TRADE_COLUMNS, bucket).repartition(*tasks, *chunk)
    net = rows.groupBy(*chunk).agg(F.sum(F.col("quantity").cast(EXACT_QUANTITY)).alias("_dq"))
    if seeds is None:
        net = net.withColumns({"seed_avg_price": F.lit(0.0), "seed_quantity": F.lit(0.0)})
    else:
        net = net.join(seeds.select(*position, "seed_avg_price", "seed_quantity"), list(position), "left")
    net = net.repartition(*tasks, *position) if tasks else net
    before = Window.partitionBy(*position).orderBy(*CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.col("seed_quantity").cast(EXACT_QUANTITY), F.lit(0)) + F.coalesce(F.sum("_dq").over(before), F.lit(0))
    openings = net.select(
        *chunk,
        F.coalesce("seed_avg_price", F.lit(0.0)).alias("seed_avg_price"),
        start.cast("double").alias("seed_quantity"),
        (F.count("*").over(before) == 0).alias("_leads"),
    )
    in_chunk = Window.partitionBy(*chunk).orderBy("seq")
    ordered = rows.withColumns({"_first": F.row_number().over(in_chunk) == 1, "_last": F.lead("seq").over(in_chunk).isNull()})

    def behind(openings: DataFrame) -> DataFrame:
        return ordered.join(openings, list(chunk)).sortWithinPartitions(*chunk, "seq")

    maps = behind(openings).mapInArrow(_chunk_maps, _schema(openings, "alpha double", "beta double"))
    entries = maps.repartition(*tasks, *position).sortWithinPartitions(*position, *CHUNK).mapInArrow(_entry_averages, _schema(openings))
    states = behind(entries).mapInArrow(_states, _schema(rows.select(*chunk, *TRADE_COLUMNS[1:]), *[f"{c} double" for c in STATE_COLUMNS]))
    return states.select(*position, *TRADE_COLUMNS, *STATE_COLUMNS)


def _schema(df: DataFrame, *more: str) -> str:
    return ", ".join([*(f"{name} {kind}" for name, kind in df.dtypes), *more])


def latest_position(
    scanned: DataFrame, seeds: DataFrame | None = None, position: tuple[str, ...] = POSITION
) -> DataFrame:
    """The most recent state per position (latest date, then highest seq).

    Positions with a seed but no trades return the seed with a NULL date.
    """
    rows = scanned.select(*position, "date", "seq", "avg_price", "current_quantity")
    if seeds is not None:
        rows = rows.unionByName(
            seeds.select(
                *position,
                F.lit(None).cast("date").alias("date"),
                F.lit(None).cast("long").alias("seq"),
                F.col("seed_avg_price").alias("avg_price"),
                F.col("seed_quantity").alias("current_quantity"),
            )
        )
    order = F.struct(
        F.col("date").isNotNull().alias("_has_date"), F.col("date"), F.col("seq").isNotNull().alias("_has_seq"),
        F.col("seq"),
    )
    latest = rows.groupBy(*position).agg(
        F.max_by(F.struct("date", "avg_price", "current_quantity"), order).alias("_s")
    )
    return latest.select(*position, "_s.date", "_s.avg_price", "_s.current_quantity")


def joined_history(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Old and current trades as one history with ``position_seq`` and the cost basis from empty positions.

    A day's legacy trades come first, purchases before sales, then the current
    ones by ``seq``. Places in a position are counted by day and added up, so
    a position with very many trades is never sorted by one task.
    """
    values = [*POSITION, "date", F.col("quantity").cast("double").alias("quantity"), "price", "taxes"]
    rows = legacy.select(*values, F.lit(None).cast("long").alias("seq"), F.lit(0).alias("_current")).unionByName(
        current.select(*values, "seq", F.lit(1).alias("_current"))
    )
    day = Window.partitionBy(*POSITION, "date").orderBy("_current", "seq", F.col("quantity") <= 0, "quantity", "price", "taxes")
    before = Window.partitionBy(*POSITION).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*POSITION, "date").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    placed = rows.withColumn("_place", F.row_number().over(day)).join(days, [*POSITION, "date"])
    # the scan keeps only ``seq``: its last bit carries the origin
    scanned = cost_basis(placed.withColumn("seq", 2 * (F.col("_before") + F.col("_place")) + F.col("_current")))
    return scanned.select(
        *POSITION, F.expr("seq div 2").alias("position_seq"), F.when(F.col("seq") % 2 == 0, "legacy").otherwise("current").alias("origin"),
        "date", "quantity", "price", "taxes", *STATE_COLUMNS,
    )
