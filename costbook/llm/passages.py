"""Passages of benchmark texts in training documents, found with a positional inverted index."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.llm.staging import to_executors, written

#: ASCII letters count as lower case; all ASCII but letters and digits separates words.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
SEGMENT_WORDS = 1 << 20  # a segment of the index ends with the document that reaches this
PIECE = 1 << 20  # bytes of a text that are split into words at a time
GAP = 64  # free places between documents, so that no phrase crosses from one to the next
CANDIDATES = 1 << 21  # places compared at a time
ITEM_BYTES = 1 << 23  # benchmark text that is searched for in one pass
SPANS = "array<struct<first long, last long>>"


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    text, start = text.translate(FOLDED), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class Postings:
    """Words numbered in the order in which they first come, and the texts as such numbers."""

    def __init__(self):
        self.terms: defaultdict[bytes, int] = defaultdict()
        self.terms.default_factory = self.terms.__len__
        self.texts: list[np.ndarray] = []
        self.words = 0

    def add(self, text: bytes | None) -> None:
        parts = [np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words)) for words in words_of(text or b"")]
        self.texts.append(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        self.words += len(self.texts[-1])

    def lengths(self) -> np.ndarray:
        return np.array([len(text) for text in self.texts], np.int64)


def _first_places(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths + GAP) - lengths - GAP


def positional_index(docs: DataFrame) -> DataFrame:
    """Segments of a positional index of ``docs``, as a table: ``segment, doc_ids, lengths, terms, counts, places``.

    A segment holds about a million words of whole documents: their distinct
    words, and for each of them, one after the other, all places at which it
    stands. Places are kept as differences, which compress well. Null texts
    have no words.
    """
    columns = f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, lengths array<long>, terms binary, counts binary, places binary"

    def segment(doc_ids: list, id_type: pa.DataType, postings: Postings) -> pa.RecordBatch:
        lengths = postings.lengths()
        first = _first_places(lengths)
        place = np.arange(postings.words) + np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
        keyed = np.concatenate(postings.texts) << 32 | place
        keyed.sort()
        blobs = [b" ".join(postings.terms), np.bincount(keyed >> 32).astype("<i4").tobytes(), np.diff(keyed & 0xFFFFFFFF, prepend=0).astype("<i4").tobytes()]
        arrays = [pa.array([doc_ids], pa.list_(id_type)), pa.array([lengths]), *(pa.array([blob], "binary") for blob in blobs)]
        return pa.RecordBatch.from_arrays(arrays, ["doc_ids", "lengths", "terms", "counts", "places"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, postings = [], Postings()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                postings.add(text.as_py())
                if postings.words >= SEGMENT_WORDS:
                    yield segment(doc_ids, id_type, postings)
                    doc_ids, postings = [], Postings()
        if doc_ids:
            yield segment(doc_ids, id_type, postings)

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(segments, columns)
    return written(rows.select(F.monotonically_increasing_id().alias("segment"), "*"), "positional_index", compression="zstd")


class Phrases:
    """All windows of some benchmark items, as numbers of their words."""

    def __init__(self, rows: list, window: int):
        postings = Postings()
        for row in rows:
            postings.add(row["text"])
        self.items = [row["item_id"] for row in rows]
        self.terms, self.words = list(postings.terms), np.concatenate([*postings.texts, np.zeros(window, np.int64)])
        lengths = postings.lengths()
        count = np.where(lengths, np.maximum(lengths - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(lengths)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        self.start = (np.cumsum(lengths) - lengths)[self.item] + within
        self.length = np.minimum(lengths, window)[self.item]
        self.window = window


class Segment:
    """One segment of the index, ready for searches."""

    def __init__(self, row: dict):
        self.lengths = np.array(row["lengths"], np.int64)
        self.first = _first_places(self.lengths)
        self.count = np.frombuffer(row["counts"], "<i4").astype(np.int64)
        self.begin = np.cumsum(self.count) - self.count
        self.place = np.cumsum(np.frombuffer(row["places"], "<i4"), dtype=np.int64)
        self.keyed = np.repeat(np.arange(len(self.count)) << 32, self.count) | self.place
        self.terms = {term: i for i, term in enumerate(row["terms"].split(b" "))} if len(self.count) else {}

    def matches(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(phrase, first place, last place)`` of all matches, in parts of bounded size."""
        term = np.array([self.terms.get(term, -1) for term in phrases.terms] or [-1])[phrases.words]
        missing = np.r_[0, np.cumsum(term < 0)]
        found = np.flatnonzero(missing[phrases.start + phrases.length] == missing[phrases.start])
        for part in np.array_split(found, len(found) * phrases.window // CANDIDATES + 1):
            offset = np.arange(phrases.window)
            inside = offset < phrases.length[part][:, None]
            terms = np.where(inside, term[np.where(inside, phrases.start[part][:, None] + offset, 0)], 0)
            count = np.where(inside, self.count[terms], np.iinfo(np.int64).max) if len(part) else np.zeros((0, phrases.window), np.int64)
            rarest_first = np.argsort(count, axis=1, kind="stable")
            anchor = count.min(axis=1, initial=np.iinfo(np.int64).max)
            held = np.cumsum(anchor) // CANDIDATES
            for step in np.unique(held):
                rows = np.flatnonzero(held == step)
                yield self._intersected(part[rows], terms[rows], rarest_first[rows], anchor[rows], phrases.length[part[rows]], slop)

    def _intersected(self, phrase, terms, order, anchor, length, slop) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(phrase)), anchor)
        rarest = terms[np.arange(len(phrase)), order[:, 0]]
        at = self.place[np.arange(len(row)) - np.repeat(np.cumsum(anchor) - anchor, anchor) + self.begin[rarest][row]]
        start, low, high = at - order[row, 0], at, at
        for column in range(1, terms.shape[1]):
            more = column < length[row]
            offset = order[row, column]
            wanted = (terms[row, offset] << 32) + start + offset
            next_at = np.minimum(np.searchsorted(self.keyed, wanted - slop), len(self.keyed) - 1)
            keep = ~more | (np.abs(self.keyed[next_at] - wanted) <= slop)
            place = np.where(more, self.place[next_at], at)
            row, start, at, low, high = (x[keep] for x in (row, start, at, np.minimum(low, place), np.maximum(high, place)))
        return phrase[row], low, high


def find_passages(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """``doc_id, n_words, spans, items`` of every document in ``index`` (see :func:`positional_index`).

    A phrase is ``window`` words in a row of an item (``item_id, text``), or
    the whole item if it has fewer; items without words have none. ``items``
    lists those with a phrase in the document, each once, and ``spans`` the
    words, counted from 0, that matches cover; spans may overlap. With
    ``slop`` 0 only exact phrases match. Otherwise each word may stand up to
    ``slop`` places away from where the phrase's rarest word puts it.

    A segment looks up the rarest word of a phrase and keeps those of its
    places that fit a place of the next rarest word, and so on. Phrases with a
    word that the segment lacks cost nothing. Items are searched for in parts
    of about 8 MB of text, each in one pass over the index.
    """
    if window + 2 * slop > GAP:
        raise ValueError(f"a phrase and its slop can't take more than {GAP} words")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // ITEM_BYTES)
    part = F.pmod(F.xxhash64("text"), F.lit(max(parts, 1)))
    texts = items.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"), part.alias("part"))
    item_type = items.schema["item_id"].dataType.simpleString()
    found = [written(_matches(index, texts.where(F.col("part") == i).collect(), item_type, window, slop), "passages") for i in range(parts)]

    documents = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("place", "doc")).select(
        "segment", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.lengths").alias("n_words")
    )
    if not found:
        return documents.select("doc_id", "n_words", F.array().cast(SPANS).alias("spans"), F.array().cast(f"array<{item_type}>").alias("items"))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    if len(found) > 1:
        hits = hits.groupBy("segment", "place").agg(*[F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "items")])
    return documents.join(hits, ["segment", "place"], "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
        F.array_distinct(F.coalesce("items", F.array().cast(f"array<{item_type}>"))).alias("items"),
    )


def _matches(index: DataFrame, rows: list, item_type: str, window: int, slop: int) -> DataFrame:
    """``segment, place, spans, items`` of the documents with a match."""
    phrases = to_executors(index.sparkSession, Phrases(rows, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pickle.loads(phrases.value)
        for batch in batches:
            for row in batch.to_pylist():
                segment = Segment(row)
                found = [_in_documents(segment, wanted, *match) for match in segment.matches(wanted, slop)]
                if found and (documents := list(_documents(row["segment"], wanted.items, *(np.unique(np.concatenate(x), axis=0) for x in zip(*found))))):
                    yield pa.RecordBatch.from_pylist(documents)

    return index.mapInArrow(search, f"segment long, place long, spans {SPANS}, items array<{item_type}>")


def _documents(segment: int, item_ids: list, spans: np.ndarray, held: np.ndarray) -> Iterator[dict]:
    """One row for each document of a segment with matches."""
    places, first = np.unique(spans[:, 0], return_index=True)
    items = np.split(held[:, 1], np.searchsorted(held[:, 0], places[1:]))
    for place, mine, its in zip(places.tolist(), np.split(spans[:, 1:], first[1:]), items):
        yield {"segment": segment, "place": place, "spans": [{"first": a, "last": b} for a, b in mine.tolist()], "items": [item_ids[i] for i in its]}


def _in_documents(segment: Segment, phrases: Phrases, phrase: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches as rows ``document, first word, last word`` and ``document, item``, each once."""
    place = np.searchsorted(segment.first, low, "right") - 1
    first = segment.first[place]
    spans = np.stack([place, low - first, high - first], axis=1)
    return np.unique(spans, axis=0), np.unique(np.stack([place, phrases.item[phrase]], axis=1), axis=0)


def covered(spans: Column | str) -> Column:
    """Number of words in at least one of ``spans``."""
    start = F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda so_far, span: F.struct(
            F.greatest(so_far.last, span.last).alias("last"),
            (so_far.words + F.greatest(span.last - F.greatest(so_far.last, span.first - 1), F.lit(0))).alias("words"),
        ),
        lambda total: total.words,
    )
