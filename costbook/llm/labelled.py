"""Fitting models on labelled documents, however many there are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def learned_from() -> Column:
    """Whether a model may learn from a row with this ``doc_id`` and ``label``."""
    return F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()


def spread_by_label(labelled: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` ids of each ``label``, spread evenly: ``doc_id, label``.

    Ids fall into ``per_label`` hash buckets, and each bucket gives the one
    with the smallest hash; no task gathers the ids of a label.
    """
    order = F.xxhash64("doc_id")
    return (
        labelled.where(learned_from())
        .groupBy("label", F.pmod(order, F.lit(per_label)).alias("bucket"))
        .agg(F.min_by("doc_id", order).alias("doc_id")).select("doc_id", "label")
    )


def summed(rows: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of what ``terms`` gives for each batch of ``rows``, None without rows.

    Tasks add up their own batches, so the driver gets one array from each.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = terms(batch) if total is None else total + terms(batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()], "shape": [list(total.shape)]})

    found = None
    for part in rows.mapInArrow(partial, "total binary, shape array<long>").collect():
        total = np.frombuffer(part["total"]).reshape(part["shape"])
        found = total if found is None else found + total
    return found


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
