"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame; all but the last return the columns of ``documents``.
``run`` writes each result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm.exact_dedup import exact_duplicates
from costbook.llm.language_id import identify_languages
from costbook.llm.packing import pack_documents
from costbook.llm.simhash_dedup import near_duplicates
from costbook.llm.source_mix import mixed_documents, word_span
from costbook.llm.staging import row_key, sized_documents, texts_by_key, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is found."""
    return identify_languages(docs, carry=COLUMNS[1:]).where("lang_pred <> 'und'").select(*COLUMNS)


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return texts_by_key(docs, decisions.where("kept").select("doc_id", "row_key")).select(*COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return _kept(docs, exact_duplicates(docs, row_key=row_key()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints nearly agree."""
    return _kept(docs, near_duplicates(docs.select("doc_id", "text", row_key().alias("row_key")), carry=["row_key"]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that a mix by source weights takes; a document may come up to three times, or in part."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 words: ``bin, position, doc_id, text``; repeats of a document never share one."""
    sizes = sized_documents(docs.select("doc_id", "text", "source", row_key().alias("row_key")), "row_key", F.col("doc_id").alias("cluster"))
    places = pack_documents(sizes).where("bin is not null").drop("doc_id")
    texts = texts_by_key(docs, sizes.select("row", "row_key", "doc_id", "size").join(places, "row"))
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(word_span("text", "start", "words"))
    return texts.select("bin", "position", "doc_id", text.alias("text"), "words")


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
