"""The jobs over whole tables, every column against plain versions of them.

All rows are made up here, odd ones included.
"""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from staffwise.llm import leaks, mixing, quality, repeats, shards, simhash, tokens, vectors, warc
from tests.llm.test_corpus import groups, plain_fingerprint, plain_repeats, plain_targets, words

ITEM = words(50, 40)
TEXTS = [words(51, 900), words(52, 30), words(52, 30), words(53, 60) + " " + ITEM, ITEM.upper(), None, "",
         " \t\n", "é" * 150, "é" * 150, words(54, 20) + words(55, 40), words(55, 40) + words(56, 20),
         words(57, 600).replace(" ", " ### "), words(58, 50).replace(" ", " ### ")]
DOCUMENTS = [(i * 5 % 17 + 1, t, ("en", None)[i % 5 == 4], ("a", "b", None)[i % 3], i)
             for i, t in enumerate(TEXTS)]
LABELLED = [(100 + i, words(100 + i, 40).replace(" ", " " if i % 4 else " ### "), "en", f"s{i % 3}", 0)
            for i in range(160)]
BENCHMARK = [(1, ITEM), (2, None), (3, "too short"), (4, words(59, 20))]
PAGES = [(4, "http://a/", "x" * 100), (2, None, "x" * 100), (9, "http://b/", "é" * 50), (3, "", "é" * 50),
         (5, "http://c/", None), (6, "http://d/", ""), (7, "http://e/", "x" * 99), (8, "http://f/", "x" * 99)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (DOCUMENTS + LABELLED,
                      "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(r[0], int(r[0] % 4 != 0), None) for r in LABELLED],
                   "doc_id bigint, quality int, toxic int"),
        "benchmark": (BENCHMARK, "item_id bigint, text string"),
        "pages": (PAGES, "page_id bigint, url string, html string"),
        "embeddings": ([(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, None, 1),
                        (5, [0.0, 1.0], None), (6, [0.0, 1.0], None)],
                       "vec_id bigint, embedding array<float>, label int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


TEXT = {r[0]: r[1] or "" for r in DOCUMENTS + LABELLED}


def found(job, spark, root):
    return {r[0]: r.asDict() for r in job(spark, root).collect()}


def test_leaked_items(spark, root):
    rows = leaks.leaked_items(spark, root).collect()
    assert {(r.doc_id, r.item_id, r.similarity, r.first_word) for r in rows} == {
        (DOCUMENTS[3][0], 1, 1.0, 60), (DOCUMENTS[4][0], 1, 1.0, 0)}


def test_document_fingerprints(spark, root):
    prints = {i: plain_fingerprint(t) for i, t in TEXT.items()}
    root_of = groups(prints, [(a, b) for a in prints for b in prints
                              if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert found(simhash.document_fingerprints, spark, root) == {
        i: {"doc_id": i, "fingerprint": f"{p:016x}", "component_id": root_of[i]}
        for i, p in prints.items()}


def test_sharded_documents(spark, root):
    rows = found(shards.sharded_documents, spark, root)
    assert {i: (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for i, r in rows.items()} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode()), "bytes", None) for i, t in TEXT.items()}
    slots = defaultdict(list)
    for row in rows.values():
        slots[row["shard"]].append(row["slot"])
    assert set(slots) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_tokens(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    count = {i: len(library.encode(t, add_special_tokens=False)) for i, t in TEXT.items()}
    assert found(tokens.document_tokens, spark, root) == {
        i: {"doc_id": i, "n_bytes": len(t.encode()), "n_tokens": count[i], "over_limit": count[i] > 512}
        for i, t in TEXT.items()}
    assert 0 < sum(n > 512 for n in count.values()) < len(count)


def test_unrepeated_documents(spark, root):
    want = plain_repeats(TEXT)
    assert sum(w[2] for w in want.values()) >= 4
    assert found(repeats.unrepeated_documents, spark, root) == {
        i: {"doc_id": i, "n_bytes": size, "n_removed": gone, "n_spans": runs,
            "kept_sha256": hashlib.sha256(kept).hexdigest()}
        for i, (size, gone, runs, kept) in want.items()}


def test_archived_pages(spark, root):
    payloads = {r[0]: (r[2] or "").encode() for r in PAGES}
    first = {p: min(i for i in payloads if payloads[i] == p) for p in payloads.values()}
    want = {}
    for i, p in payloads.items():
        again = len(p) >= 100 and first[p] != i
        want[i] = {"page_id": i, "payload_bytes": len(p), "payload_digest": hashlib.sha256(p).hexdigest(),
                   "record_type": "revisit" if again else "response", "refers_to": first[p] if again else None}
    assert found(warc.archived_pages, spark, root) == want


def test_mixed_documents(spark, root):
    source = {r[0]: r[3] for r in DOCUMENTS + LABELLED}
    size = {i: len(t.encode().split()) for i, t in TEXT.items()}
    total, taken = Counter(), Counter()
    for i, n in size.items():
        total[source[i]] += n
    target = plain_targets(dict(total))
    rows = found(mixing.mixed_documents, spark, root)
    assert rows == found(mixing.mixed_documents, spark, root)
    for i, row in rows.items():
        assert (row["size"], row["source_size"]) == (size[i], total[source[i]])
        assert row["target"] == pytest.approx(target[source[i]])
        assert 0 <= row["taken"] <= 3 * size[i]
        taken[source[i]] += row["taken"]
    assert set(rows) == set(size) and all(abs(taken[s] - target[s]) <= 1 for s in total)


def test_vector_duplicates(spark, root):
    rows = vectors.vector_duplicates(spark, root).select("vec_id", "n_links", "component_id", "kept")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True)]


def test_document_quality(spark, root):
    rows = found(quality.document_quality, spark, root)
    assert set(rows) == set(TEXT)
    assert all(r["kept"] == (r["good_score"] >= quality.MIN_GOOD) for r in rows.values())
    assert not rows[DOCUMENTS[12][0]]["kept"] and not rows[DOCUMENTS[13][0]]["kept"]
    assert rows[DOCUMENTS[0][0]]["kept"] and rows[DOCUMENTS[1][0]]["kept"]


def test_labels_of_one_class_reject_nothing_of_it(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = spark.createDataFrame([(r[0], 1, 0) for r in LABELLED], "doc_id bigint, quality int, toxic int")
    assert quality.assess(docs, good).filter("kept").count() == len(TEXT)


def test_each_stage_does_its_part(spark, root):
    """Every stage's decision shows in the documents that reach the next one."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name in ("quality", "near_duplicates", "decontamination", "mixing"):
        result = stages[name](spark, docs, root)
        assert result.columns == docs.columns
        left[name] = Counter(r.doc_id for r in result.collect())
        assert stages[name](spark, docs.limit(0), root).count() == 0
    ids = [r[0] for r in DOCUMENTS]
    assert not {ids[12], ids[13]} & set(left["quality"]) and ids[0] in left["quality"]
    assert (ids[1] in left["near_duplicates"]) != (ids[2] in left["near_duplicates"])
    assert set(TEXT) - set(left["decontamination"]) == {ids[3], ids[4]}
    assert set(left["mixing"]) <= {i for i, t in TEXT.items() if t.split()}
    assert max(left["mixing"].values()) <= 3
    whole = corpus_pipeline.run(spark, root).toPandas()
    assert set(whole.columns) == {*docs.columns, "size", "shard", "slot"}
    assert not set(whole["doc_id"]) & {ids[12], ids[13], ids[3], ids[4]} and len(whole) > 80
