"""A Merkle manifest of a dataset: one digest for all of it, and for every row the proof that it belongs to it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costbook.llm.staging import numbered, whole_groups, written

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS  # nodes that one task closes into one
EMIT = 1024  # rows with proofs that are built at a time
PROOF = "array<struct<before string, after string>>"


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values in order: ``-`` for null, else the UTF-8 length, a colon and the value as text."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    framed = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*framed), 256)


def folded(proof: Column | str, leaf: Column | str) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` give."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


class Node:
    """A digest in an open tree; its witness grows as the runs above it close."""

    __slots__ = ("digest", "run", "place", "above")

    def __init__(self, digest: str):
        self.digest, self.run, self.place, self.above = digest, (), 0, None

    def witness(self) -> list[dict[str, str]]:
        """What stands before and after the node in its run, then the same for each node above it."""
        levels, node = [], self
        while node.above:
            levels.append({"before": "".join(node.run[:node.place]), "after": "".join(node.run[node.place + 1:])})
            node = node.above
        return levels


class OpenTree:
    """A tree that grows by one node at a time. Each full run of nodes closes into the hash of their digests."""

    def __init__(self):
        self.runs: list[list[Node]] = [[]]

    def append(self, node: Node, level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [node.digest for node in run]
        above = Node(hashlib.sha256("".join(digests).encode()).hexdigest())
        for place, node in enumerate(run):
            node.run, node.place, node.above = digests, place, above
        self.append(above, level + 1)

    def finish(self, levels: int) -> str:
        """Close the unfinished runs below ``levels``; returns the digest that is left."""
        for level in range(levels):
            if self.runs[level]:
                self._close(level)
        return self.runs[levels][0].digest


def _levels(size: int) -> int:
    """Levels between the nodes of a block and its root, for a tree of ``size`` nodes."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[Node], str]]:
    """Every block's rows, their nodes and the digest of the block. A first row without a digest is no node."""
    for table in whole_groups(batches, "tree", "block"):
        keys = list(zip(table["tree"].to_pylist(), table["block"].to_pylist()))
        starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            rows = table[start:end]
            nodes = [Node(digest) for digest in rows["digest"].to_pylist() if digest]
            tree = OpenTree()
            for node in nodes:
                tree.append(node)
            yield rows, nodes, tree.finish(_levels(rows["size"][-1].as_py()))


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")


def _closed(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes``, in the same order."""

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, digest in _blocks(batches):
            size = -(-rows["size"][0].as_py() // BLOCK)
            row = {"tree": rows["tree"][0].as_py(), "position": rows["block"][0].as_py(), "size": size, "digest": digest}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("tree", "string"), ("position", "int64"), ("size", "int64"), ("digest", "string")]))

    narrow = nodes.select("tree", _block(), "position", "size", "digest")
    return _by_block(narrow).mapInArrow(roots, "tree string, position long, size long, digest string")


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the block roots above them, up to a single node for each tree."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        levels.append(written(_closed(levels[-1]), "block_roots"))
    return levels


def _proven(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``proof, subroot, root``. ``above`` has them for each block, which comes first among its nodes."""
    blocks = above.select("tree", F.col("position").alias("block"), F.lit(-1).cast("long").alias("position"), "proof", "subroot", "root")
    rows = nodes.withColumn("block", _block()).unionByName(blocks, allowMissingColumns=True)
    kept = [name for name in rows.columns if name != "block"]
    schema = StructType([rows.schema[name] for name in kept])

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, nodes, _ in _blocks(batches):
            higher, subroot, root = (rows[name][0].as_py() for name in ("proof", "subroot", "root"))
            for first in range(0, len(nodes), EMIT):
                some = nodes[first:first + EMIT]
                part = rows[1 + first:1 + first + len(some)]
                new = {
                    "proof": pa.array([node.witness() + higher for node in some], rows.schema.field("proof").type),
                    "subroot": pa.array([subroot] * len(some), "string"), "root": pa.array([root] * len(some), "string"),
                }
                columns = {name: new[name] if name in new else part[name] for name in kept}
                yield from pa.table(columns).combine_chunks().to_batches()

    return _by_block(rows).mapInArrow(proofs, schema)


def with_proofs(rows: DataFrame, *carry: str) -> DataFrame:
    """``doc_id, source, digest, position, subroot, root, proof`` of every row, and the columns in ``carry``.

    ``digest`` stands for the row (see :func:`record_digest`). The rows of a
    source, ordered by ``doc_id`` (null first, then by digest), are the leaves
    of its tree; sources, null first, are those of the dataset's. ``position``
    counts from 0 within the source. While several nodes
    remain, every 16 in a row become their hash. ``proof`` has the siblings
    before and after each node on the way from the row to ``root``, which
    :func:`folded` gives again. An empty table has no root and no rows.

    Trees are built in blocks of 4,096 aligned nodes. A task appends the nodes
    of a block one by one, and the runs that close extend the witnesses of all
    nodes below. Block roots are appended to the next level in the same way.
    The way back down hands each block the rest of its proof once, so that
    nothing but digests is ever shuffled or stored.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = written(rows.select(tree.alias("tree"), "doc_id", "source", "digest", *carry), "leaves")
    documents = _climbed(written(numbered(leaves, "tree", "doc_id", "digest"), "numbered"))
    tops = documents.pop().select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = _climbed(written(numbered(tops, "tree", "name"), "subroots"))

    above = sources.pop().select("tree", "position", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    for nodes in reversed(sources):
        above = _proven(nodes, above)
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "proof")
    for nodes in reversed(documents):
        above = _proven(nodes, above)
    return above.drop("tree", "size")
