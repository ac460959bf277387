"""Corpus operators against plain versions of themselves, over small rows made up here."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from staffwise.llm import graph, leaks, mixing, quality, repeats, shards, simhash, tokens, vectors

DOCS = "doc_id bigint, text string, lang string, source string, size string, component_id int"


def words(seed, n):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefgh", k=made.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, empty and long texts, repeated rows, near copies, shared passages."""
    long, passage = words(1, 4000), words(2, 40)
    texts = [long, words(3, 30), words(3, 30), words(4, 200), words(4, 200) + " tail", None, "",
             " \t\n", "One two", "one TWO", "é" * 150, "é" * 150, "ab" * 200,
             words(5, 20) + passage, passage + words(6, 20), long[500:900], words(7, 3)]
    made = [(i * 3 % 17 + 1, t, "en", ("a", "b", None)[i % 3], "x", 7) for i, t in enumerate(texts)]
    return [*made, made[3], made[1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def groups(nodes, linked):
    """Smallest node that links lead to, by repeated merging."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_follow_long_paths_and_hubs(spark):
    linked = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)]
    linked += [(7, 7), (200, 300), (300, 200)]
    table = spark.createDataFrame([*linked, (5, None)], "a bigint, b bigint")
    found = dict(map(tuple, graph.components(table).collect()))
    want = groups({n for pair in linked for n in pair}, linked)
    assert found == want
    assert graph.components(table.limit(0)).count() == 0


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    grams = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, rows):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    linked = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = groups(prints, linked)
    found = simhash.near_duplicates(docs).collect()
    assert sorted(map(tuple, found)) == sorted(
        (r[0], f"{prints[r[0]]:016x}", want[r[0]]) for r in rows)
    kept = {r.doc_id for r in simhash.one_per_group(docs).collect()}
    assert kept == set(want.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_simhash_ball_reaches_pairs_two_bits_apart(spark):
    value = -5
    near = spark.createDataFrame([(value,)], "v bigint").select(simhash.ball("v", 1)).first()[0]
    assert len(set(near)) == 65 and all(((n ^ value) & (1 << 64) - 1).bit_count() <= 1 for n in near)


def test_vector_links_equal_all_pairs(spark):
    made = np.random.default_rng(3)
    centres = made.standard_normal((12, 16))
    values = np.concatenate([c + 0.15 * made.standard_normal((12, 16)) for c in centres])
    table = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(values)]
    table += [(200 + i, table[i][1], table[i][2]) for i in range(5)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1),
           (303, table[0][1], None), (304, [None] + [1.0] * 15, 1), (305, [1.0, 2.0], 1), (306, [], 0)]
    found = vectors.near_duplicates(spark.createDataFrame(
        table + odd, "vec_id bigint, embedding array<float>, label int"))
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in table])
    cosine = unit @ unit.T
    linked = [(a[0], b[0]) for i, a in enumerate(table) for j, b in enumerate(table)
              if i != j and a[2] == b[2] and cosine[i, j] >= 0.93]
    root = groups([r[0] for r in table + odd], linked)
    links = Counter(a for a, _ in linked)
    assert len(linked) > 100
    assert sorted(map(tuple, found.collect())) == sorted(
        (n, links[n], root[n], root[n] == n) for n in root)


def test_large_cells_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 8)
    made = np.random.default_rng(4).standard_normal((60, 16)) * 0.02 + 1
    table = [(i, [float(x) for x in v], 1) for i, v in enumerate(made)]
    found = vectors.near_duplicates(spark.createDataFrame(
        table, "vec_id bigint, embedding array<float>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(59, 0)}


def test_e8_points_are_nearest(spark):
    points = np.random.default_rng(5).uniform(-2, 2, (200, 8))
    best = vectors.nearest_point(points)
    around = best[:, None] + vectors.ROOTS
    assert len(vectors.ROOTS) == 240
    assert (((points[:, None] - around) ** 2).sum(2).min(1)
            >= ((points - best) ** 2).sum(1) - 1e-9).all()


def plain_repeats(texts):
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeated_passages_equal_plain_search(docs, rows, monkeypatch):
    want = plain_repeats({r[0]: r[1] for r in rows})
    found = repeats.remove_repeats(docs).collect()
    assert sorted((r[0], *r[1:4], bytes(r[4])) for r in found) == sorted(
        (r[0], *want[r[0]]) for r in rows)
    assert sum(w[1] for w in want.values()) > 500
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_common_phrases_are_compared_string_by_string(spark, docs, rows, monkeypatch):
    """A phrase in other surroundings in each document never gathers them all in one task."""
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", 20)
    phrase = words(9, 40)
    texts = {i: words(1000 + i, 20) + phrase + words(2000 + i, 20) for i in range(300)}
    texts |= {300: texts[7][30:], 301: phrase * 3}
    made = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    compared = repeats.edge_strings(made, repeats.marked_segments(made))
    groups = compared.groupBy("anchor", "string").agg(
        F.count("context").alias("contexts"), F.count("*").alias("rows")).toPandas()
    assert groups["contexts"].max() <= 20 and groups["rows"].max() <= 20
    want = plain_repeats(texts)
    found = repeats.remove_repeats(made).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == want
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", 0)
    want = plain_repeats({r[0]: r[1] for r in rows})
    found = repeats.remove_repeats(docs).collect()
    assert sorted((r[0], *r[1:4], bytes(r[4])) for r in found) == sorted(
        (r[0], *want[r[0]]) for r in rows)


def test_earlier_matches_by_suffix_array():
    data = np.frombuffer(("abcde" * 60 + words(8, 60) + "abcde" * 30).encode(), np.uint8)
    starts = np.arange(len(data) - 99)
    found = repeats.earlier_matches(data, starts, starts)
    text, seen = data.tobytes(), set()
    for at in starts:
        assert found[at] == (text[at:at + 100] in seen)
        seen.add(text[at:at + 100])


def test_shards_are_even_and_slots_gapless(spark, docs):
    made = [(i, words(i % 150, 5 + i % 40)) for i in range(600)] + [(9000 + i, "same " * 30) for i in range(300)]
    many = spark.createDataFrame(made, "doc_id bigint, text string")
    found = shards.shard(many, shards=8).toPandas()
    assert set(found["shard"]) == set(range(8))
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * (max(len(t) for _, t in made) + 16)
    for _, group in found.groupby("shard"):
        assert sorted(group["slot"]) == list(range(len(group)))
    assert sorted(zip(found["doc_id"], found["text"])) == sorted(made)
    odd = shards.shard(docs)
    assert odd.count() == docs.count() and "component_id" in odd.columns
    assert shards.shard(docs.limit(0)).count() == 0


def plain_targets(sizes):
    """Share by weight, stop at three times the size, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in order if s not in full]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: 3 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 900, "c": 50, None: 7}, {"z": 5}, {"a": 1, "b": 1, "c": 1000, "d": 3, "é": 0}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_takes_each_target(docs, rows):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len((r[1] or "").encode().split())
    want = plain_targets(sizes)
    found = mixing.mix(docs).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    taken = found.groupby("source", dropna=False)["taken"].sum()
    for source, words_taken in taken.items():
        source = source if isinstance(source, str) else None
        assert abs(words_taken - want[source]) <= 1
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mixed_corpus(docs).columns == docs.columns


def test_token_counts_come_from_the_cache(docs, rows, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    library = Tokenizer.from_file(file)
    cache = str(tmp_path / "counts")
    half = docs.filter("doc_id % 2 = 0")
    tokens.count_tokens(half, file, cache)
    found = tokens.count_tokens(docs, file, cache)
    assert Counter((r.doc_id, r.n_tokens) for r in found.collect()) == Counter(
        (r[0], len(library.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    stored = docs.sparkSession.read.parquet(cache)
    assert stored.count() == len({hashlib.sha256((r[1] or "").encode()).digest() for r in rows})


def test_words_counted_alone_give_the_tokens_of_the_whole_text():
    """Random texts, made up for the test, of letters, signs, special strings and odd spaces."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    assert tokens._splits_words(definition)
    made = random.Random(8)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\r", "\0", "\x1c", "\x85", "\xa0", "\u180e", "\u2003",
             "\u200b", "\u3000", "\ufeff", "a", "The", "word", "12", "7", "'s", "'", ".", "--", "é",
             "e\u0301", "中文", "😀", "<|endoftext|>", "<|endof"]
    texts = ["", *("".join(made.choices(parts, k=made.randrange(1, 40))) for _ in range(20_000))]
    whole = tokens._tokenizer(definition).encode_batch(texts, add_special_tokens=False)
    assert tokens._lengths(definition, texts) == [len(e) for e in whole]


def test_leaks_are_found_in_spite_of_small_changes(spark, docs):
    item = words(20, 60)
    changed = item.upper().replace(" ", ", ", 20)
    texts = [(1, words(21, 300) + " " + item + " " + words(22, 50)), (2, "x " + changed), (3, item),
             (4, " ".join(item.split()[:25])), (5, None), (6, ""), (7, words(23, 500)),
             (8, " ".join(["zz", *item.split()[1:]])),
             (10, " ".join([words(25, 80), *item.split()[30:], *item.split()[:30]]))]
    bench = spark.createDataFrame([(9, item), (10, None), (11, "too short"), (12, words(24, 30))],
                                  "item_id bigint, text string")
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in leaks.find_leaks(table, bench).collect()}
    assert found == {(1, 9): 300, (2, 9): 1, (3, 9): 0, (8, 9): 0, (10, 9): 80}
    assert {r.doc_id for r in leaks.without_leaks(table, bench).collect()} == {4, 5, 6, 7}
    assert leaks.find_leaks(docs, bench.limit(0)).count() == 0


def test_items_in_scripts_without_spaces_are_found(spark, monkeypatch):
    """The texts are random characters, made up for the test."""
    made = random.Random(9)
    chinese, thai = ("".join(made.choices([chr(c) for c in range(first, first + 40)], k=60))
                     for first in (0x4E00, 0x0E01))
    table = spark.createDataFrame([(1, "前" * 30 + chinese + "。"), (2, thai), (3, chinese[:20])],
                                  "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, chinese), (2, thai), (2, thai)], "item_id bigint, text string")
    monkeypatch.setattr(leaks, "BYTES_PER_PASS", 100)  # so that the items take several passes
    found = leaks.find_leaks(table, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(1, 1, 30), (2, 2, 0)]


def test_hamming_index_finds_all_within_the_radius():
    made = random.Random(6)
    prints = [made.getrandbits(64) for _ in range(200)]
    prints += [p ^ sum(1 << b for b in made.sample(range(64), 16)) for p in prints]
    index = leaks.HammingIndex(prints, leaks.MAX_BITS)
    for value in prints[:50]:
        assert index.near(value) == [i for i, p in enumerate(prints)
                                     if (p ^ value).bit_count() <= leaks.MAX_BITS]
    many = leaks.HammingIndex([made.getrandbits(64) for _ in range(50_000)], leaks.MAX_BITS)
    assert sum(len(many.candidates(made.getrandbits(64))) for _ in range(20)) < 0.16 * 20 * 50_000
    assert leaks.HammingIndex([], leaks.MAX_BITS).near(5) == []


def test_quality_on_held_out_documents(spark, docs):
    """Junk carries rows of signs; half of the labels are held back."""
    made = [(i, words(i, 40) if i % 4 else words(i, 40).replace(" ", " ### "), "en", f"s{i % 5}")
            for i in range(400)]
    table = spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(200)] + [(1, None, 0)],
                                   "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r.kept for r in quality.assess(table, labels).collect()}
    assert sum(found[i] == (i % 4 > 0) for i in range(200, 400)) >= 196
    assert quality.assess(docs, labels.limit(0)).filter("kept").count() == docs.count()
    assert quality.assess(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("sites, most", [(3000, 0.01), (100, 0.1)])
def test_sites_that_differ_by_chance_say_nothing(spark, sites, most):
    rows = spark.range(3000).selectExpr(f"id % {sites} AS host", "'en' AS path", "rand(3) AS p")
    found, _ = quality.with_site_scores(rows)
    scores = [r.site_score for r in found.collect()]
    assert len(scores) == 3000 and max(scores) - min(scores) < most


def test_sites_that_differ_are_told_apart(spark):
    rows = spark.range(3000).selectExpr("id % 3 AS host", "'en' AS path", "(id % 3 + rand(3)) / 3 AS p")
    found, _ = quality.with_site_scores(rows)
    for row in found.collect():
        assert abs(row.site_score - (row.host + 0.5) / 3) < 0.05


def test_mixed_documents_keep_columns_of_any_name(spark):
    table = spark.createDataFrame([(i, "one two", "a", -i, f"t{i}") for i in range(20)],
                                  "doc_id int, text string, source string, Size int, target string")
    found = mixing.mixed_corpus(table)
    assert found.columns == table.columns
    assert set(map(tuple, found.collect())) == set(map(tuple, table.collect()))


def test_crc_of_shard_query_is_unsigned(spark):
    row = spark.createDataFrame([("é",)], "text string").select(F.crc32("text")).first()
    assert row[0] == zlib.crc32("é".encode())
