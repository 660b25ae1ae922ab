"""How far the sources of a language differ in their words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbook.llm.staging import numbered, whole_groups, written

#: Words are letters A-Z, which count as a-z, and all characters beyond ASCII.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())
HELD = 500_000  # counts that a task holds before it passes them on
PIECE = 1 << 20  # bytes of a text that are split into words at a time
SCALE = 1_000_000_000
SOURCES = 32  # a tile compares so many sources with so many others
WORDS = 256  # of 64 terms each, in a tile


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs`` of every group, and a row without a term for the group itself.

    ``count`` is the number of times a term stands in the group's texts and
    ``docs`` that of its texts with the term. Null values count as empty.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                count, seen = counts[lang, source], set()
                for words in _pieces(text.as_py()):
                    count.update(words)
                    seen.update(words)
                docs[lang, source].update(seen)
            if sum(map(len, counts.values())) > HELD:
                yield from rows(counts, docs)
                counts, docs = defaultdict(Counter), defaultdict(Counter)
        yield from rows(counts, docs)

    def rows(counts: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), count in counts.items():
            terms = [None, *count]
            columns = [
                pa.array([lang] * len(terms), "string"), pa.array([source] * len(terms), "string"), pa.array(terms, "binary").cast("string"),
                pa.array([0, *count.values()], "int64"), pa.array([0, *map(docs[lang, source].__getitem__, count)], "int64"),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])

    texts = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(counted, "lang string, source string, term string, count long, docs long")
    return written(found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term_counts")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def smoothed_share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's share of all words in billionths, with one more occurrence for each of the ``terms``; at least 1."""
    count, total, terms = (F.col(x) if isinstance(x, str) else x for x in (count, total, terms))
    words = F.greatest(total + terms, F.lit(1))  # 0 in a language without terms
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"), words.cast("decimal(20,0)"))


def relative_square(p: Column, q: Column) -> Column:
    """Squared difference of two shares in units of the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> tuple[DataFrame, DataFrame]:
    """Distances between the sources of each language, and the words that mark a source.

    The first result has ``lang, source, other, value`` for every two sources
    of a language: the sum of :func:`relative_square` over the language's
    terms, those in at least ``min_docs`` of its documents. The second has
    ``lang, source, term, value, rank``: the up to ``top`` terms with the
    highest value that are more frequent in the source than in the language.
    All arithmetic is exact. Null languages, sources and texts count as empty.
    """
    counts = term_counts(docs)
    by_term = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
    # frequent terms first: those that follow have few different counts, so a bitmap holds many of them
    kept = numbered(written(by_term.where(F.col("docs") >= min_docs).drop("docs"), "terms"), "lang", F.desc("lang_count"), "term")
    terms = written(counts.drop("docs").join(kept, ["lang", "term"]), "kept_counts")
    groups = _groups(counts, terms, kept)
    return _distances(terms, groups), _marking_terms(terms, groups, top)


def _groups(counts: DataFrame, terms: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang, source, position, size, total, terms, lang_total`` of every source of each language."""
    totals = terms.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    return written(numbered(groups.fillna(0, ["total", "terms", "lang_total"]), "lang", "source"), "sources")


def _marking_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    shares = terms.select("lang", "source", "term", "count", "lang_count").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", smoothed_share("count", "total", "terms").alias("p"), smoothed_share("lang_count", "lang_total", "terms").alias("q")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    values = shares.where("p > q").select("lang", "source", "term", relative_square(F.col("p"), F.col("q")).alias("value"))
    return values.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, other, value`` from bitmaps of the terms that a source has a given number of times.

    The terms that one source has ``c`` times and another ``d`` times are the
    bits that two bitmaps share; each adds the same value, so a pair of counts
    is valued once. Terms that a source lacks are the complement of all its
    bitmaps. Bitmaps are cut into words of 64 terms, and tiles of the words
    and sources of a language spread over the cluster.
    """
    bit = F.expr("shiftleft(1L, cast(position % 64 as int))")
    bitmaps = written(
        terms.groupBy("lang", "source", "count", F.floor(F.col("position") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")), "count_bitmaps"
    )
    shares = groups.withColumn("others", F.sequence(F.lit(0), F.floor((F.col("size") - 1) / SOURCES).cast("int")))
    chunks = F.sequence(F.lit(0), F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / (64 * WORDS)).cast("int"))
    columns = ["lang", F.col("position").alias("number"), "others", "terms"]
    levels = bitmaps.join(shares, ["lang", "source"]).select(
        *columns, F.floor(F.col("word") / WORDS).cast("int").alias("chunk"), (F.col("word") % WORDS).cast("int").alias("word"), "bits",
        smoothed_share("count", "total", "terms").alias("share"),
    )
    # every source is in all tiles of its language, with the share of the terms that it lacks
    absent = shares.select(
        *columns, F.explode(chunks).alias("chunk"), F.lit(-1).alias("word"), F.lit(0).cast("long").alias("bits"), smoothed_share(F.lit(0), "total", "terms").alias("share")
    )
    block = F.floor(F.col("number") / SOURCES).cast("int")
    tiles = (
        levels.unionByName(absent).withColumn("other", F.explode("others"))
        .select("lang", "chunk", F.least(block, "other").alias("a"), F.greatest(block, "other").alias("b"), "number", "terms", "word", "bits", "share")
        .repartition("lang", "chunk", "a", "b").sortWithinPartitions("lang", "chunk", "a", "b", "word")
    )
    sums = tiles.mapInArrow(_tile_sums, "lang string, number long, other long, value long").groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    names = groups.select("lang", F.col("position").alias("number"), "source")
    others = names.select("lang", F.col("number").alias("other"), F.col("source").alias("name"))
    return sums.join(names, ["lang", "number"]).join(others, ["lang", "other"]).select("lang", "source", F.col("name").alias("other"), "value")


def _tile_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["lang", "chunk", "a", "b"]
    for table in whole_groups(batches, *keys):
        found = list(zip(*(table[key].to_pylist() for key in keys)))
        starts = [i for i, key in enumerate(found) if not i or key != found[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(found)]):
            lang, chunk, a, b = found[start]
            number, value = _tile(*(table[name][start:end].to_numpy() for name in ("number", "word", "bits", "share", "terms")), chunk, a, b)
            one, other = np.divmod(np.arange(value.size), len(number))
            apart = (one != other) & ((number[one] // SOURCES == a) & (number[other] // SOURCES == b) | (number[one] // SOURCES == b) & (number[other] // SOURCES == a))
            one, other = one[apart], other[apart]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(one), "string"), pa.array(number[one]), pa.array(number[other]), pa.array(value[one, other])], ["lang", "number", "other", "value"]
            )


def _tile(number: np.ndarray, word: np.ndarray, bits: np.ndarray, share: np.ndarray, terms: np.ndarray, chunk: int, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The tile's sources and, for each two of them, the sum over its terms."""
    absent = word < 0
    sources, number = np.unique(number[absent]), number
    at = np.searchsorted(sources, number)
    missing_share = np.zeros(len(sources), np.int64)
    missing_share[at[absent]] = share[absent]

    # the last word of a language may be cut short
    left = np.clip(terms[0] - 64 * (chunk * WORDS + np.arange(WORDS)), 0, 64)
    whole = np.array([(1 << int(n)) - 1 for n in left], np.uint64)
    lacking = np.broadcast_to(whole, (len(sources), WORDS)).copy()
    at, word, bits, share = at[~absent], word[~absent], bits[~absent].view(np.uint64), share[~absent]
    np.bitwise_xor.at(lacking, (at, word), bits)
    source, column = np.nonzero(lacking)
    at, word, share = np.r_[at, source], np.r_[word, column], np.r_[share, missing_share[source]]
    bits = np.r_[bits, lacking[source, column]]

    order = np.argsort(word, kind="stable")
    at, bits, share, word = at[order], bits[order], share[order], word[order]
    value = np.zeros((len(sources), len(sources)), np.int64)
    in_a, in_b = sources[at] // SOURCES == a, sources[at] // SOURCES == b
    cuts = np.searchsorted(word, np.arange(WORDS + 1))
    for start, end in zip(cuts[:-1], cuts[1:]):
        left, right = start + np.flatnonzero(in_a[start:end]), start + np.flatnonzero(in_b[start:end])
        shared = np.bitwise_count(bits[left][:, None] & bits[right])
        i, j = np.nonzero(shared)
        n, i, j = shared[i, j].astype(np.int64), left[i], right[j]
        difference = (share[i] - share[j]) ** 2
        np.add.at(value, (at[i], at[j]), n * (difference // share[j]))
        if a != b:
            np.add.at(value, (at[j], at[i]), n * (difference // share[i]))
    return sources, value
