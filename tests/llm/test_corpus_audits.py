"""Source divergence, the Merkle manifest and benchmark passages against plain versions of themselves."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from costbook.llm import jobs, passages
from costbook.llm.manifest import folded, record_digest, with_proofs
from costbook.llm.passages import covered, find_passages, positional_index
from costbook.llm.source_divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position long, size string, tree int, value double"
ITEMS = "item_id long, text string, segment long"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: many sources, a source with a third of all rows, nulls, empty and very long texts, a repeated row."""
    rng = random.Random(11)
    words = [a + b for a in ("wa", "Ho", "tre", "é", "lu", "ßi") for b in ("ter", "use", "n", "ла", "", "5")]
    found = []
    for i in range(4_400):
        source = "big" if i % 3 else f"s{rng.randrange(45)}"
        found.append((i, " ".join(rng.choice(words[: rng.choice([5, 36])]) for _ in range(rng.choice([0, 3, 12]))), rng.choice(["en", "de"]), source))
    found += [(5000, None, None, None), (5001, "", "en", None), (5002, "\n\t -- ", "fr", "alone"), (5003, "WATER " * 250_000, "en", "s1")]
    found += [(None, "No id here", "en", None), (5004, "twice", "de", "s2"), (5004, "twice", "de", "s2")]
    return found


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    table = [(*r, len(r[1] or ""), 7, "x", 1, 0.5) for r in rows]  # with columns that clash with internal names
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{path}/documents.parquet")
    items = [(1, " ".join((rows[i][1] or "") for i in range(20, 60)), 0), (2, "NO id, here!", 0), (3, "", 0), (4, None, 0), (5, "water " * 30, 0), (6, "no id here", 0), (7, "not there at all", 0)]
    spark.createDataFrame(items, ITEMS).write.parquet(f"{path}/benchmark.parquet")
    return path


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_divergence_equals_a_plain_count(spark, rows, folder):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))

    def ranked(values):
        return [(item, value, i + 1) for i, (item, value) in enumerate(sorted(values.items(), key=lambda x: (-x[1], x[0].encode())))]

    expected = set()
    for lang in {lang for lang, _ in counts}:
        terms = [term for term, n in docs[lang].items() if n >= 3]
        sources = [s for x, s in counts if x == lang]

        def shares(count):
            total = sum(count[t] for t in terms) + len(terms)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in terms}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = {o: sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in terms) for o in sources if o != s}
            marks = {t: (share[s][t] - whole[t]) ** 2 // whole[t] for t in terms if counts[lang, s][t] and share[s][t] > whole[t]}
            expected |= {(lang, s, "pair", *x) for x in ranked(pairs)} | {(lang, s, "term", *x) for x in ranked(marks)[:200]}
    found = jobs.source_differences(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def _tree(nodes):
    """Root of the nodes, and for each the digests beside it on the way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i // 16 * 16
            proofs[k].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 16])))
            at[k] = i // 16
        nodes = [_sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree(spark, rows, folder):
    def leaf(row, text):
        values = (row[0], row[3], row[2], len(row[1] or ""), text)
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    by_source = defaultdict(list)
    for row in rows:
        trial = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
        by_source[row[3]].append((row[0], leaf(row, row[1]), leaf(row, _lower(row[1]) if trial else row[1])))
    sources = sorted(by_source, key=lambda s: (s is not None, s or ""))
    for source in sources:
        by_source[source].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    trees = [_tree([x[1] for x in by_source[source]]) for source in sources]
    root, tops = _tree([subroot for subroot, _ in trees])
    expected = []
    for source, (subroot, proofs), top in zip(sources, trees, tops):
        for (doc_id, digest, changed), proof in zip(by_source[source], proofs):
            node = changed
            for before, after in proof + top:
                node = _sha(before + node + after)
            expected.append((doc_id, digest, subroot, root, _sha("".join(b + a for b, a in proof + top)), node, node == root))
    found = [tuple(row) for row in jobs.document_proofs(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {verified for *_, verified in found} == {True, False}


def test_a_proof_fails_for_any_other_row(spark):
    docs = spark.createDataFrame([(i, "a" if i < 20 else "b", f"text {i}") for i in range(40)], "doc_id long, source string, text string")
    proofs = with_proofs(docs.withColumn("digest", record_digest("doc_id", "text")), "text")
    changed = proofs.withColumn("other", record_digest("doc_id", F.concat("text", F.lit(" "))))
    checked = changed.select((folded("proof", "digest") == F.col("root")).alias("same"), (folded("proof", "other") == F.col("root")).alias("other"))
    assert {tuple(row) for row in checked.collect()} == {(True, False)}


def _plain_passages(docs, items, window, slop=0):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    phrases = defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            phrases[tuple(found[i:i + window])].add(item)
    lengths = {len(phrase) for phrase in phrases}
    for doc_id, text in docs:
        found, hit, its = words(text), set(), set()
        for length in lengths:
            for i in range(len(found) - length + 1):
                if its_phrase := phrases.get(tuple(found[i:i + length])):
                    hit.update(range(i, i + length))
                    its |= its_phrase
        yield doc_id, len(found), len(hit), len(its), _sha(",".join(sorted(map(str, its)))), bool(hit)


@pytest.mark.parametrize("item_bytes", [passages.ITEM_BYTES, 200])
def test_passages_equal_a_plain_search(spark, rows, folder, monkeypatch, item_bytes):
    monkeypatch.setattr(passages, "ITEM_BYTES", item_bytes)  # the small one needs several passes
    items = [tuple(row) for row in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = sorted(_plain_passages([row[:2] for row in rows], items, 10), key=str)
    found = sorted((tuple(row) for row in jobs.benchmark_passages(spark, folder).collect()), key=str)
    assert found == expected
    assert 1 < sum(row[5] for row in found) < len(found)


def test_proximity_lets_words_move(spark):
    docs = [(1, "one two three four"), (2, "x one two big three four"), (3, "two one three four"), (4, "one two a b c d three four"), (5, "one two"), (6, "three four")]
    index = positional_index(spark.createDataFrame(docs, "doc_id long, text string"))
    item = spark.createDataFrame([("q", "One, two: three four.")], "item_id string, text string")

    def hits(slop):
        found = find_passages(index, item, window=4, slop=slop).where(F.size("spans") > 0)
        return {row["doc_id"]: (row["n"], row["items"]) for row in found.select("doc_id", "items", covered("spans").alias("n")).collect()}

    assert hits(0) == {1: (4, ["q"])}
    assert hits(1) == {1: (4, ["q"]), 2: (5, ["q"])}
    assert hits(2) == {1: (4, ["q"]), 2: (5, ["q"]), 3: (4, ["q"])}  # "two" is two places from where "one" puts it
    with pytest.raises(ValueError):
        find_passages(index, item, window=60, slop=10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert [part.count() for part in divergence(docs)] == [0, 0]
    assert with_proofs(docs.withColumn("digest", record_digest("doc_id"))).count() == 0
    one = spark.createDataFrame([(1, "some words", "en", "s", 10, 1, "", 1, 0.0)], SCHEMA)
    items = spark.createDataFrame([], ITEMS)
    assert find_passages(positional_index(docs), items).count() == 0
    assert [tuple(row) for row in find_passages(positional_index(one), items).collect()] == [(1, 2, [], [])]
    assert find_passages(positional_index(docs), spark.createDataFrame([(1, "some words", 0)], ITEMS)).count() == 0
