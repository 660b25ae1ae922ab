"""Working tables between the steps of an operator."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costbook.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, read back by any executor."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_executors(spark: SparkSession, model: object) -> Broadcast:
    """A fitted model as a broadcast pickle that holds its class too, for executors without this package."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(model))


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, *carry: str | Column) -> DataFrame:
    """``row, doc_id, source, size`` and ``carry`` of every document, as a working table.

    ``row`` numbers the rows, so documents that share an id, or have none,
    stay apart in later joins.
    """
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"), *carry)
    return written(sizes.select(F.monotonically_increasing_id().alias("row"), "*"), "sizes")


def row_key() -> Column:
    """Digest of a document's id and whole text, by which narrow results find their text again."""
    return F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit(""))), 256)


def texts_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``keys`` (with a ``row_key``) beside ``text, lang, source, n_chars`` of their documents.

    Rows of ``docs`` that repeat an id and its text count once.
    """
    texts = docs.select(row_key().alias("row_key"), "text", "lang", "source", "n_chars").dropDuplicates(["row_key"])
    return texts.join(keys, "row_key")


def numbered(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """A written table ``rows`` with each row's ``position`` in its group (from 0) and the group's ``size``.

    The table is sorted across the cluster, so a group of any size spreads
    over many tasks. A place is the place within the task's range and the
    group's number of rows in earlier ranges. ``group`` is never null.
    """
    ranges = [group, *order]
    placed = written(
        rows.repartitionByRange(*ranges).sortWithinPartitions(*ranges).withColumn("_at", F.monotonically_increasing_id()), "ranges"
    ).withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        group, "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("size"),
    )
    return placed.join(starts, [group, "_range"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of sorted batches, cut only where one of the ``keys`` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = reduce(pc.and_, (pc.equal(batch[key], batch[key][-1]) for key in keys))
        cut = pc.index(last, True).as_py()
        if held and (cut or any(held[-1][key][-1] != batch[key][-1] for key in keys)):
            yield pa.Table.from_batches([*held, batch[:cut]])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch[:cut]])
        held.append(batch[cut:])
    if held:
        yield pa.Table.from_batches(held)
