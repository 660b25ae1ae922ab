"""Near-duplicate vectors by random hyperplanes and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.components import connected_components, join_labels
from costbook.llm.staging import written

BLOCK = 512  # vectors of a bucket compared with each other by one step
BATCH = 1 << 14  # vectors held by a task; one pair of blocks is never cut
RECALL = 0.999


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of equal label and length are linked if their cosine is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach. Null labels, and
    vectors that are null, zero or hold null or non-finite numbers link with
    nothing; neither do rows without an id.

    Identical vectors are one. Each table of hyperplanes puts a vector into
    the bucket named by its side of every plane. The bits of a bucket's name
    grow with the number of vectors, and the tables follow from the chance
    of a pair at the threshold to share a bucket, so that 99.9% of such pairs
    meet in one of them. Every pair that meets is compared exactly and counted
    in the first table where it does. Large buckets are compared in blocks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = written(
        vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    bits = max(6, int(distinct.count()).bit_length() - 6)
    meet = (1 - np.arccos(threshold) / np.pi) ** bits
    tables = int(np.ceil(np.log(1 - RECALL) / np.log(1 - meet)))

    found = written(_compared(distinct, threshold, bits, tables), "near_vectors")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "node", "left").join(components, "node", "left").select(
        "label", "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"),
    )
    rows = vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), "embedding")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _planes(length: int, bits: int, tables: int) -> np.ndarray:
    return np.random.default_rng(42).standard_normal((length, tables * bits))


def _buckets(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket of each vector in each table."""
    sides = (vectors @ _planes(vectors.shape[1], bits, tables) > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _compared(distinct: DataFrame, threshold: float, bits: int, tables: int) -> DataFrame:
    """``node, other, links``: links counted for ``node``, and a node that they connect it with."""

    @F.pandas_udf("array<long>")
    def buckets(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list(_buckets(_matrix(pa.array(embeddings, pa.list_(pa.float64()))), bits, tables)), dtype=object)

    key = ["table", "label", "length", "bucket"]
    keys = written(distinct.select("node", "label", F.size("embedding").alias("length"), F.posexplode(buckets("embedding")).alias("table", "bucket")), "buckets")
    crowded = written(keys.groupBy(key).count().where(F.col("count") > BLOCK).withColumn("blocks", F.ceil(F.col("count") / BLOCK)).drop("count"), "crowded")
    # a block meets every block of its bucket: pair (i, j) gets both, (i, i) one
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    met = (
        keys.join(crowded, key, "left").withColumn("block", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
        .select("node", "block", *key, F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
        .join(distinct.select("node", "copies", "embedding"), "node")
    )
    group = [*key, "low", "high"]
    met = met.select("node", "copies", "embedding", "block", F.xxhash64(*group).alias("group"), "table", *[c for c in group if c != "table"])
    met = met.repartition(*group).sortWithinPartitions(*group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, BATCH):
            node, copies, block, table = (batch[name].to_numpy() for name in ("node", "copies", "block", "table"))
            vectors = _matrix(batch["embedding"].combine_chunks())
            names = _buckets(vectors, bits, tables)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            group, within = batch["group"].to_numpy(), (batch["low"].to_numpy() == batch["high"].to_numpy())
            links, label = np.zeros(len(node), np.int64), np.arange(len(node))
            for apart in range(1, len(node)):
                a = np.flatnonzero(group[apart:] == group[:-apart])
                if not len(a):
                    break
                a = a[within[a] | (block[a] != block[a + apart])]
                a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + apart]) >= threshold]
                a = a[(names[a] == names[a + apart]).argmax(axis=1) == table[a]]
                links[a] += copies[a + apart]
                links[a + apart] += copies[a]
                join_labels(label, a, a + apart)
            hit = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[hit]), pa.array(node[label[hit]]), pa.array(links[hit])], ["node", "other", "links"])

    return met.mapInArrow(compare, "node long, other long, links long")


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows, cut only where ``group`` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        group = table["group"].to_numpy()
        cut = int(np.flatnonzero(np.r_[True, group[1:] != group[:-1]])[-1])
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
    if held and sum(part.num_rows for part in held):
        yield pa.Table.from_batches(held)
