"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_DOCUMENTS = 4096
SPANS = "row long, doc_id string, start long, words long, bin string, position int, bin_words long"


class Bins:
    """Open bins by the room they have left; each carries bitmaps of its copy clusters and of the sources that it may take no more of."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = 0  # bit r is set if a bin has room r
        self.left: list[int] = []
        self.clusters: list[int] = []
        self.sources: list[int] = []
        self.counts: Counter[tuple[int, int]] = Counter()  # documents by bin and source

    def place(self, size: int, source: int, cluster: int, limit: int) -> int:
        """Put a document into the tightest bin that may take it, or a new one; ``limit`` of its source fit into one."""
        room = size
        while rest := self.rooms >> room:
            room += (rest & -rest).bit_length() - 1  # the next room that any bin has
            for at, bin_no in enumerate(self.by_room[room]):
                if not self.clusters[bin_no] & cluster and not self.sources[bin_no] & source:
                    self.by_room[room].pop(at)
                    if not self.by_room[room]:
                        self.rooms ^= 1 << room
                    return self._add(bin_no, size, source, cluster, limit)
            room += 1
        self.left.append(self.capacity)
        self.clusters.append(0)
        self.sources.append(0)
        return self._add(len(self.left) - 1, size, source, cluster, limit)

    def _add(self, bin_no: int, size: int, source: int, cluster: int, limit: int) -> int:
        self.clusters[bin_no] |= cluster
        self.counts[bin_no, source] += 1
        if self.counts[bin_no, source] >= limit:
            self.sources[bin_no] |= source
        self.left[bin_no] -= size
        if room := self.left[bin_no]:
            self.by_room[room].append(bin_no)
            self.rooms |= 1 << room
        return bin_no


def pack_group(sizes: Sequence[int], sources: Iterable, clusters: Iterable, capacity: int, per_source: int) -> list[int]:
    """Bin of each document, given in the order in which they are placed.

    A bin takes ``per_source`` documents of a source, or more where the source
    has more for each bin. If that costs over 5% more bins than no limit, the
    limits of such frequent sources are doubled until it does not.
    """
    source_no, cluster_no = pd.factorize(pd.Series(sources, dtype=object), use_na_sentinel=False)[0], pd.factorize(pd.Series(clusters, dtype=object))[0]
    repeated = {c for c, n in Counter(cluster_no.tolist()).items() if n > 1 and c >= 0}
    cluster_bit = {c: 1 << i for i, c in enumerate(sorted(repeated))}
    documents = [(size, source, cluster_bit.get(cluster, 0)) for size, source, cluster in zip(sizes, source_no.tolist(), cluster_no.tolist())]
    counts = Counter(source for _, source, _ in documents)

    def packed(limits: dict[int, int]) -> list[int]:
        bins = Bins(capacity)
        return [bins.place(size, 1 << source, cluster, limits[source]) for size, source, cluster in documents]

    free = packed({source: n + 1 for source, n in counts.items()})
    fewest, share = max(free, default=0) + 1, 1
    while True:
        limits = {source: max(per_source, -(-share * n // fewest)) for source, n in counts.items()}
        found = packed(limits)
        if max(found, default=0) + 1 <= 1.05 * fewest:
            return found
        if all(limits[source] >= n for source, n in counts.items()):
            return free
        share *= 2


def pack_documents(documents: DataFrame, capacity: int = 2048, per_source: int = 4) -> DataFrame:
    """``row, doc_id, start, words, bin, position, bin_words``: where every word of ``documents`` goes.

    ``documents`` has ``row`` (unique), ``doc_id, source, size`` (words) and
    ``cluster`` (null: no copies). A document longer than ``capacity`` fills
    sequences of its own and is packed with what remains. Documents go by
    falling size into the fullest bin with room for them, unless it holds a
    document of the same cluster or ``per_source`` documents of the same
    source; then the next fullest is tried. Sources too frequent for that
    may have more, see ``pack_group``. A null source is a source like any
    other. Documents without words get one row with a null bin.

    Documents are dealt at random into groups of about 4,096, each packed by
    one task, so a group's memory is bounded and copies spread over all groups.
    """
    groups = 1 + documents.count() // GROUP_DOCUMENTS
    rest = F.col("size") % capacity
    whole = (
        documents.where(F.col("size") >= capacity)
        .select("row", "doc_id", F.explode(F.sequence(F.lit(0), F.expr(f"size div {capacity} - 1"))).alias("part"))
        .select(
            "row", "doc_id", (F.col("part") * capacity).alias("start"), F.lit(capacity).cast("long").alias("words"),
            F.concat_ws("-", F.lit("full"), "row", "part").alias("bin"), F.lit(0).alias("position"), F.lit(capacity).cast("long").alias("bin_words"),
        )
    )
    empty = documents.where("size = 0").select(
        "row", "doc_id", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("string").alias("bin"), F.lit(None).cast("int").alias("position"), F.lit(None).cast("long").alias("bin_words"),
    )

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["words", "cluster", "row"], ascending=[False, True, True], ignore_index=True)
        bins = pd.Series(pack_group(group["words"].tolist(), group["source"], group["cluster"], capacity, per_source))
        return group.assign(
            bin=f"{group['part'].iloc[0]}-" + bins.astype(str),
            position=group.groupby(bins).cumcount(), bin_words=group["words"].groupby(bins).transform("sum"),
        )[["row", "doc_id", "start", "words", "bin", "position", "bin_words"]]

    parts = documents.where(rest > 0).select(
        F.pmod(F.xxhash64("row"), F.lit(groups)).alias("part"), "row", F.col("doc_id").cast("string"), "source", F.col("cluster").cast("string"),
        (F.col("size") - rest).alias("start"), rest.alias("words"),
    )
    packed = parts.groupBy("part").applyInPandas(pack, SPANS).withColumn("doc_id", F.col("doc_id").cast("long"))
    return packed.unionByName(whole).unionByName(empty)
