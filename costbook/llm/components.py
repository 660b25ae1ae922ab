"""Connected components, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.staging import written


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]`` in place.

    ``label[i]`` is the smallest position in the group of position ``i``,
    before and after the call.
    """
    while True:
        roots_a, roots_b = label[a], label[b]
        apart = roots_a != roots_b
        if not apart.any():
            return
        a, b, roots_a, roots_b = a[apart], b[apart], roots_a[apart], roots_b[apart]
        np.minimum.at(label, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b))
        while not np.array_equal(above := label[label], label):
            label[:] = above


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``) that is not the smallest of its component.

    The component is its smallest node. Each round points a node's larger
    neighbours, then its smaller ones, at the smallest node next to it, until
    only stars around the smallest nodes are left. Rounds grow with the
    logarithm of the longest chain; every round is written to the shared
    folder. Links with a null end are ignored.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = written(ends.distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = written(_point_smaller(_point_larger(edges)), "links")
    return edges.select("node", F.col("other").alias("component"))


def _state(edges: DataFrame) -> tuple:
    # two sums of hashes: equal only if the set of edges is
    return tuple(edges.agg(
        F.count("*"),
        F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")),
        F.sum(F.hash("other", "node").cast("long")),
    ).first())


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return (
        both.join(smallest, "node").where("other > node")
        .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
    )


def _point_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("other").alias("root"))
    moved = edges.join(smallest, "node").where("other > root").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return moved.unionByName(smallest.withColumnRenamed("root", "other")).distinct()
