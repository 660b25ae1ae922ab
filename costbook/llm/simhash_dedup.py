"""Near-duplicate texts by SimHash fingerprints and a hierarchical index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.components import connected_components, join_labels
from costbook.llm.staging import written

SEED = 42
FANOUT = 8
BATCH = 1 << 19  # codes indexed at a time; one bucket is never cut
PAIRS = 1 << 22  # code and group pairs held at a time


def fingerprints(docs: DataFrame, shingle_words: int = 3, *carry: str) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) of every whole text, and the columns in ``carry``.

    A-Z count as a-z, words are runs of characters other than ASCII white
    space, and a bit is set if more than half of the shingles' hashes set it.
    A text with fewer words is one shingle; without words (or null) it is 0.
    """

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(text or b"", shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", of_texts(F.col("text").cast("binary")).alias("fingerprint"), *carry)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, shingles, 1 << 16):  # very long texts in parts
        part = words[first:min(first + (1 << 16), shingles) + shingle_words - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(gram, SEED) for gram in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > shingles, bitorder="little")
    return int(bits.view("<i8")[0])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, fingerprint, component_id, kept`` of every document, and the columns in ``carry``.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked;
    ``component_id`` is the smallest id that links reach, the row's own
    included. One row of each component is kept, the one with that id. Rows
    without an id link nothing, but belong to their fingerprint's component;
    a fingerprint that has no other rows is a component with a null id.

    Equal fingerprints are one code. A code is cut into ``max_bits + 1``
    bands, of which two linked codes share one at least, so codes meet in a
    bucket for each of their bands. A bucket yields the links that join its
    codes, not all of its pairs.
    """
    prints = fingerprints(docs, shingle_words, *carry).select(F.monotonically_increasing_id().alias("row"), "*")
    prints = written(prints, "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    codes = written(prints.groupBy("fingerprint").agg(first.alias("first")).select("fingerprint", F.col("first.doc_id").alias("node"), "first.row"), "codes")
    components = connected_components(near_codes(codes.where("node is not null"), max_bits))
    found = codes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"), F.when(F.col("component").isNull(), F.col("row")).alias("keep_row")
    )
    kept = F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id", kept.alias("kept"), *carry)


def near_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` (nodes) that connect all ``fingerprint``s at ``max_bits`` or fewer bits from each other."""
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    bands = [
        F.shiftrightunsigned("fingerprint", int(low)).bitwiseAND(F.lit((1 << int(high - low)) - 1 if high - low < 64 else -1))
        for low, high in zip(edges[:-1], edges[1:])
    ]
    buckets = codes.select("fingerprint", "node", F.posexplode(F.array(*bands)).alias("band", "part"))
    buckets = buckets.repartition("band", "part").sortWithinPartitions("band", "part")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _whole_buckets(batches):
            code, node, band, part = columns
            bucket = np.cumsum(np.r_[0, (np.diff(band) != 0) | (np.diff(part) != 0)])
            order = np.lexsort((gray_rank(code.view(np.uint64)), bucket))
            label = GrayIndex(code[order].view(np.uint64), bucket[order], max_bits).components()
            moved = np.flatnonzero(label != np.arange(len(label)))
            node = node[order]
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[label[moved]])], ["a", "b"])

    return buckets.mapInArrow(links, "a long, b long")


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of about ``BATCH`` rows, cut only between buckets."""
    held, rows = [], 0
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        rows += batch.num_rows
        if rows < BATCH:
            continue
        columns = [np.concatenate(parts) for parts in zip(*held)]
        last = (columns[2] == columns[2][-1]) & (columns[3] == columns[3][-1])
        cut = int(np.argmax(last))
        if cut:
            yield [column[:cut] for column in columns]
        held, rows = [[column[cut:] for column in columns]], len(last) - cut
    if rows:
        yield [np.concatenate(parts) for parts in zip(*held)]


def gray_rank(code: np.ndarray) -> np.ndarray:
    """Position of each code in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code ^ (code >> np.uint64(shift))
    return code


class GrayIndex:
    """Groups of codes that lie next to each other in Gray order, and groups of groups, up to one for each bucket.

    A group keeps the bits that all its codes share. A search goes down from
    the bucket's group, adds the differences to the bits that each level newly
    shares, and leaves out a group as soon as they exceed the limit.
    """

    def __init__(self, codes: np.ndarray, bucket: np.ndarray, max_bits: int):
        self.codes, self.bucket, self.max_bits = codes, bucket, max_bits
        levels = [(codes, ~codes, np.arange(len(codes)))]  # bits that are 1, and 0, in all codes of a group; its first child
        while len(levels[-1][0]) > bucket[-1] + 1:
            ones, zeros, _ = levels[-1]
            starts = np.flatnonzero(np.r_[True, np.diff(bucket) != 0])
            first = np.flatnonzero((np.arange(len(bucket)) - starts[bucket]) % FANOUT == 0)
            levels.append((np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first), first))
            bucket = bucket[first]
        self.levels = levels

    def components(self) -> np.ndarray:
        """For each code the smallest position that links reach."""
        codes, label = self.codes, np.arange(len(self.codes))
        near = np.flatnonzero((np.bitwise_count(codes[1:] ^ codes[:-1]) <= self.max_bits) & (self.bucket[1:] == self.bucket[:-1]))
        join_labels(label, near, near + 1)
        step = max(1, PAIRS // int(np.bincount(self.bucket).max()))
        for first in range(0, len(codes), step):
            query, found = self._linked(np.arange(first, min(first + step, len(codes))), self._joined(label), label)
            join_labels(label, query, found)
        return label

    def _joined(self, label: np.ndarray) -> list[np.ndarray]:
        """For each group the component that holds all its codes, or -1."""
        low = high = label
        joined = [label]
        for _, _, first in self.levels[1:]:
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            joined.append(np.where(low == high, low, -1))
        return joined

    def _linked(self, query: np.ndarray, joined: list[np.ndarray], label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a code within the limit that is not yet in its component."""
        group, differ, above = self.bucket[query], np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            ones, zeros, first = self.levels[depth]
            shared = ones[group] | zeros[group]
            differ = differ + np.bitwise_count((self.codes[query] ^ ones[group]) & shared & ~above)
            keep = (differ <= self.max_bits) & (joined[depth][group] != label[query])
            query, group, differ, shared = query[keep], group[keep], differ[keep], shared[keep]
            if depth:
                below = len(self.levels[depth - 1][0])
                children = np.diff(np.r_[first, below])[group]
                offset = np.arange(children.sum()) - np.repeat(np.cumsum(children) - children, children)
                group = np.repeat(first[group], children) + offset
                query, differ, above = (np.repeat(x, children) for x in (query, differ, shared))
        return query, group
