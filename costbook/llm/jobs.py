"""The text operators applied to a folder of tables, with their production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costbook.llm.embedding_dedup import near_vectors
from costbook.llm.exact_dedup import exact_duplicates
from costbook.llm.language_id import identify_languages
from costbook.llm.manifest import folded, record_digest, with_proofs
from costbook.llm.packing import pack_documents
from costbook.llm.passages import covered, find_passages, positional_index
from costbook.llm.quality import score_quality
from costbook.llm.simhash_dedup import near_duplicates
from costbook.llm.source_divergence import divergence
from costbook.llm.source_mix import mix_sources
from costbook.llm.staging import sized_documents, word_count, written
from costbook.llm.surrogates import replace_personal_data
from costbook.llm.token_counts import token_counts


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words; copies and near copies never share one."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source", word_count("text").alias("size"))
    groups = near_duplicates(docs, carry=["source", "size"])
    cluster = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("without id "), "fingerprint"))
    rows = groups.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "size", cluster.alias("cluster"))
    return pack_documents(written(rows, "sizes")).drop("row")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2 and 1 in turn."""
    docs = sized_documents(_table(spark, tables_dir, "documents"))
    mix, targets = mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    rows = docs.join(taken, "row", "left").alias("d").join(F.broadcast(targets.alias("t")), F.expr("d.source <=> t.source"))
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.93 or more under one label."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def pseudonymised_texts(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    The key defaults to ``SURROGATE_KEY`` of the environment. Without one, a
    random key makes stand-ins that no other run has.
    """
    return replace_personal_data(_table(spark, tables_dir, "documents"), key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents and the one that stays, with the digest of each text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_duplicates(_table(spark, tables_dir, "documents"), text_sha256=digest)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the ``lang`` column."""
    return identify_languages(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near copies."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the vocabulary defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    path = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(_table(spark, tables_dir, "documents"), path)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked distances between the sources of each language (part ``pair``) and the words that mark a source (``term``)."""
    pairs, terms = divergence(_table(spark, tables_dir, "documents"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", F.row_number().over(order).alias("rank"))
    return ranked.unionByName(terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the dataset's Merkle manifest, checked again.

    As a trial of the check, a fifth of the documents are checked with a lower-cased text;
    those with capitals A-Z must fail.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    capitals = "".join(map(chr, range(65, 91)))
    trial = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = F.when(trial, record_digest(*fields, F.translate("text", capitals, capitals.lower())))
    rows = _table(spark, tables_dir, "documents").select("doc_id", "source", record_digest(*fields, "text").alias("digest"), changed.alias("changed"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level.before, level.after)), "")
    checked = with_proofs(rows, "changed").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded("proof", F.coalesce("changed", "digest")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items too, as runs of ten words."""
    found = find_passages(positional_index(_table(spark, tables_dir, "documents")), _table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", covered("spans").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
