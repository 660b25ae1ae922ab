"""The corpus pipeline on small documents made for the test."""

import random

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _docs(spark):
    words = "the of and with that from this water house river".split()
    rng = random.Random(4)
    texts = [" ".join(rng.choice(words) + rng.choice("abcdefgh") for _ in range(5 + i * 9)) for i in range(40)]
    rows = [(i, text, "en", f"src{i % 3}", len(text), "x") for i, text in enumerate(texts)]
    rows += [(100, texts[30], None, None, 1, "y"), (101, texts[39] + " more", "en", "src1", 2, None), (102, None, "en", None, None, None)]
    rows += [(103, "12 !!", "de", "src0", 5, None), rows[5], (None, texts[3] + " without an id", "en", "src2", 3, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string"), texts


def test_stages_keep_what_they_should(spark):
    docs, texts = _docs(spark)
    stages = dict(corpus_pipeline.STAGES)
    identified = stages["language_id"](spark, docs, "")
    assert identified.columns == COLUMNS and identified.where("doc_id in (102, 103)").isEmpty()
    assert identified.count() == docs.count() - 2
    distinct = stages["exact_dedup"](spark, identified, "")
    ids = sorted((r.doc_id for r in distinct.collect()), key=lambda i: -1 if i is None else i)
    assert ids == [None, *(i for i in range(40) if i != 30), 100, 101]
    near = stages["simhash_dedup"](spark, distinct, "")
    left = {r.doc_id for r in near.collect()}
    assert len(left & {39, 101}) == 1 and {20, 25, 35, 100} <= left
    mixed = stages["source_mix"](spark, near, "")
    assert mixed.columns == COLUMNS and mixed.count() > 0
    packed = stages["packing"](spark, mixed, "").collect()
    assert sum(r.words for r in packed) == sum(len(r.text.split()) for r in mixed.collect())
    inside = {}
    for r in packed:
        inside.setdefault(r.bin, []).append(r.doc_id)
    assert all(len(ids) == len(set(ids)) for ids in inside.values())


def test_stages_take_empty_documents(spark):
    docs, _ = _docs(spark)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
