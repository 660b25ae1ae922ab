"""Mixing sources to target weights."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from costbook.llm.staging import row_key, sized_documents, texts_by_key, written

STRAND_BLOCKS = 1024
DRAWS = 1 << 16  # draws listed by one row at a time


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.0, repeats: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources take the ``weights`` in turn, in code point order with null last,
    and divide ``share`` of all words by them. No target exceeds ``repeats``
    times its source; what is cut off is divided among the others by weight
    until none is above.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = share * sum(sizes.values()), order
    while open_sources:
        unit = left / sum(weight[source] for source in open_sources)
        full = [source for source in open_sources if weight[source] * unit > repeats * sizes[source]]
        if not full:
            return targets | {source: weight[source] * unit for source in open_sources}
        targets |= {source: repeats * sizes[source] for source in full}
        left -= sum(targets[source] for source in full)
        open_sources = [source for source in open_sources if source not in targets]
    return targets


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, repeats: float = 3.0,
    block_words: int = 128, shards: int = 256, seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """The mix as spans of documents, and the targets it follows.

    ``documents`` is what ``sized_documents`` returns. The mix has a row for
    every stretch of a document in it: ``shard, slot, turn, row, start,
    words``, where ``turn`` counts how often the source was used up before and
    ``start`` is the first word. The targets are ``source, source_size, target``.

    The words of a source are laid out in blocks of ``block_words``, of which
    only the last of a strand of documents is shorter. Each output shard
    draws its number of blocks from every source from a multinomial
    distribution, weighted by what the sources still owe, so the totals come
    out at the targets. The n-th draw from a source takes the block at the
    n-th place of a pseudorandom permutation of its blocks, a new one for each
    turn, so no block is repeated before all others had their turn. The same
    documents and seed give the same mix.

    The sources and their sizes pass through the driver, one row for each:
    weights are set by source, so their list is one that people keep.
    """
    spark = documents.sparkSession
    sizes = {r["source"]: r["size"] for r in documents.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, repeats)
    order = list(targets)
    table = spark.createDataFrame(
        [(i, source, sizes[source], float(targets[source]), 1 + sizes[source] // (block_words * STRAND_BLOCKS)) for i, source in enumerate(order)],
        "source_no int, source string, source_size long, target double, strands long",
    )
    pieces = written(_blocks(documents, table, block_words), "blocks")
    blocks = {r["source_no"]: r["blocks"] for r in pieces.groupBy("source_no").agg((F.max("block") + 1).alias("blocks")).collect()}

    owed = np.array([round(targets[s] * blocks.get(i, 0) / sizes[s]) if sizes[s] else 0 for i, s in enumerate(order)], np.int64)
    draws = [
        (shard, int(i), blocks[int(i)], int(first[i]), int(counts[i]))
        for shard, first, counts in _drawn(owed, shards, seed) for i in np.flatnonzero(counts)
    ]
    slots = (
        spark.createDataFrame(draws, "shard int, source_no int, blocks long, first long, count long")
        .withColumn("from", F.explode(F.expr(f"sequence(first, first + count - 1, {DRAWS}L)")))
        .repartition(spark.sparkContext.defaultParallelism, "shard", "source_no", "from")
        .select("shard", "source_no", "blocks", F.explode(F.expr(f"sequence(`from`, least(`from` + {DRAWS}, first + count) - 1)")).alias("draw"))
        .select("shard", "source_no", "draw", F.expr("draw div blocks").alias("turn"), _permuted(seed)("draw", "blocks", "source_no").alias("block"))
    )
    # the draws look as small as the list they are made from, so Spark would broadcast all of them
    mix = slots.join(pieces.hint("merge"), ["source_no", "block"]).select(
        "shard", F.xxhash64("source_no", "draw").alias("slot"), "turn", "row", "start", "words"
    )
    return mix, table.select("source", "source_size", "target")


def _blocks(documents: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """``source_no, block, row, start, words``: the stretch of each document in each block of its source."""
    rows = documents.where("size > 0").alias("d").join(F.broadcast(sources.alias("s")), F.expr("d.source <=> s.source"))
    rows = rows.select("source_no", F.expr("pmod(xxhash64(doc_id), strands)").alias("strand"), "doc_id", "row", "size")
    before = Window.partitionBy("source_no", "strand").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))

    strands = rows.groupBy("source_no", "strand").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    earlier = Window.partitionBy("source_no").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    strands = strands.select("source_no", "strand", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("first_block"))

    width = F.lit(block_words)
    return (
        rows.join(strands, ["source_no", "strand"])
        .withColumn("local", F.explode(F.sequence(F.floor(F.col("offset") / width), F.floor((F.col("offset") + F.col("size") - 1) / width))))
        .withColumn("start", F.greatest(F.lit(0), F.col("local") * width - F.col("offset")))
        .withColumn("words", F.least("size", (F.col("local") + 1) * width - F.col("offset")) - F.col("start"))
        .select("source_no", (F.col("first_block") + F.col("local")).alias("block"), "row", "start", "words")
    )


def _drawn(owed: np.ndarray, shards: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: blocks taken from every source before, and in this shard."""
    random, taken = np.random.default_rng(seed), np.zeros_like(owed)
    for shard in range(shards):
        size = (owed - taken).sum() // (shards - shard)
        counts = np.zeros_like(owed)
        while (missing := size - counts.sum()) > 0:
            left = owed - taken - counts
            counts += np.minimum(random.multinomial(missing, left / left.sum()), left)
        yield shard, taken.copy(), counts
        taken += counts


def _permuted(seed: int):
    """Column function: place ``draw % blocks`` of the source's permutation for the turn ``draw // blocks``."""

    @F.pandas_udf("long")
    def permuted(draw: pd.Series, blocks: pd.Series, source_no: pd.Series) -> pd.Series:
        n = blocks.to_numpy(np.uint64)
        turn, place = np.divmod(draw.to_numpy(np.uint64), n)
        key = (turn << np.uint64(32)) + source_no.to_numpy(np.uint64) + (np.uint64(seed) << np.uint64(20))
        half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
        # a Feistel network permutes 2 * half bits; places beyond the last block go through it again
        todo = np.arange(len(n))
        while len(todo):
            place[todo] = _feistel(place[todo], half[todo], key[todo])
            todo = todo[place[todo] >= n[todo]]
        return pd.Series(place.astype(np.int64))

    return permuted


def _feistel(value: np.ndarray, half: np.ndarray, key: np.ndarray) -> np.ndarray:
    low = (np.uint64(1) << half) - np.uint64(1)
    left, right = value >> half, value & low
    for step in range(4):
        mixed = (right + key * np.uint64(4) + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
    return (left << half) | right


def mixed_documents(docs: DataFrame, block_words: int = 512, **mix_options) -> DataFrame:
    """The texts that the mix takes, with the columns of ``documents``.

    A document that is taken whole appears whole, once for each time. Where a
    turn takes only some of a document's blocks, each unbroken stretch of them
    is a text of its own under the document's id. Rows that repeat an id and
    its text count as one document.
    """
    documents = sized_documents(docs.select("doc_id", "text", "source", row_key().alias("row_key")), "row_key")
    first = documents.groupBy("row_key").agg(F.min("row").alias("row"))
    documents = documents.join(first, ["row_key", "row"], "left_semi")
    mix, _ = mix_sources(documents, block_words=block_words, **mix_options)
    earlier = Window.partitionBy("row", "turn").orderBy("start")
    stretch = mix.withColumn("new", F.when(F.lag(F.col("start") + F.col("words")).over(earlier) == F.col("start"), 0).otherwise(1))
    stretch = stretch.withColumn("stretch", F.sum("new").over(earlier)).groupBy("row", "turn", "stretch").agg(F.min("start").alias("start"), F.sum("words").alias("words"))
    taken = texts_by_key(docs, documents.join(stretch, "row").select("row_key", "doc_id", "size", "start", "words"))
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(word_span("text", "start", "words"))
    return taken.select("doc_id", text.alias("text"), "lang", "source").withColumn("n_chars", F.length("text").cast("long"))


@F.pandas_udf(StringType())
def word_span(texts: pd.Series, starts: pd.Series, words: pd.Series) -> pd.Series:
    """``words`` words of a text from word number ``start``, with the white space between them."""
    import re

    word = re.compile(r"[^\x20\x09-\x0D]+")

    def span(text: str, start: int, count: int) -> str:
        ends = [m.span() for i, m in enumerate(word.finditer(text)) if i in (start, start + count - 1)]
        return text[ends[0][0]:ends[-1][1]]

    return pd.Series([span(*x) for x in zip(texts, starts, words)], dtype=object)
