"""Identical texts, found by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.llm.staging import written

SLOTS = 1 << 20


def exact_duplicates(docs: DataFrame, prefix_chars: int = 256, **carry: Column) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` of every row of ``docs``, and the columns named in ``carry``.

    Rows are equal when their whole texts are (null counts as empty). They
    are compared by length first, then by a hash of the first
    ``prefix_chars`` characters, and only rows that still share both with
    another row have their whole text hashed. One row of each group is kept:
    the one with the largest id, ``keep_id`` (null if no row has an id), and
    of rows that repeat it any one.

    What survives a step is passed on as a set of hash slots, at most a
    million integers whatever the size of the input. A row that meets a slot
    by chance is hashed in vain, nothing more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.octet_length(text)
    start = F.xxhash64(length, F.substring(text, 1, prefix_chars))
    texts = docs.select("text")
    lengths = _slots_of_repeats(texts, length)
    starts = _slots_of_repeats(texts.join(F.broadcast(lengths), _slot(length) == F.col("slot"), "left_semi"), start)

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("_text"),
        _slot(start).alias("slot"), *[column.alias(name) for name, column in carry.items()],
    )
    content = F.when(F.col("repeats"), F.sha2("_text", 256)).otherwise(F.concat(F.lit("row "), F.col("row")))
    keyed = written(
        rows.join(F.broadcast(starts.withColumn("repeats", F.lit(True))), "slot", "left")
        .select("row", "doc_id", content.alias("content"), *carry),
        "texts",
    )
    last = F.max(F.struct("doc_id", "row"))
    # as a table of its own, so that Spark can split the rows of a text with very many copies when joining
    groups = written(keyed.groupBy("content").agg(last.alias("last"), F.count("*").alias("copies")).where("copies > 1"), "groups")
    alone = F.col("copies").isNull()
    return keyed.join(groups, "content", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"),
        *carry,
    )


def _slot(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(SLOTS)).cast("int")


def _slots_of_repeats(docs: DataFrame, value: Column) -> DataFrame:
    repeated = docs.groupBy(value.alias("value")).count().where("count > 1")
    return repeated.select(_slot(F.col("value")).alias("slot")).distinct()
