"""Url rules, spelling groups and vector codes against plain versions of themselves."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from staffwise.llm import codes, spelling, urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/old", "block"),
         ("a.example.org", "", "block"), ("org", "/", "allow"), ("twice.com", "/", "allow"),
         ("twice.com", "/", "block"), (None, "/", "block"), ("com", None, "block")]
URLS = [
    None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://Example.NET/en/x?q=/de/",
    "https://www.example.net/en/old/1#top", "https://example.net/de/", "https://notexample.net/en/",
    "http://a.example.org", "http://b.a.example.org?x", "http://aa.example.org/", "x://twice.com/y",
    "http://twice.com?/", "http://ÄB.net/é/", "http://a.b/http://net/", "http://org/" + "x/" * 5000,
    "http://" + "a." * 5000 + "net/", "http://net:80/", "line\nbreak://net/\n?x"]


def judged(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p) for h, p, _ in RULES if h is not None and p is not None
            and (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule = max(fits)[2] if fits else None
    blocks = any((h or "") + (p or "") == rule and v == "block" for h, p, v in RULES if h and p is not None)
    return host, path, rule, "block" if blocks else "allow"


def test_url_rules_equal_plain_matching(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(i, u, "own") for i, u in enumerate([*URLS, URLS[5]])]
    pages = spark.createDataFrame(rows, "page_id int, url string, Verdict string")
    found = urls.judge_urls(pages, rules)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, found.drop("url").collect())) == [(i, *judged(u)) for i, u, _ in rows]
    free = urls.judge_urls(pages, rules.limit(0))
    assert {(r.rule, r.verdict) for r in free.collect()} == {(None, "allow")}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_has_no_errors_where_its_first_filter_has_many(spark, monkeypatch):
    monkeypatch.setattr(urls, "ERROR_RATE", 0.3)
    keys = spark.range(4000).selectExpr("id", "xxhash64(id) AS low", "xxhash64(1, id) AS high")
    levels = urls.cascade(keys.filter("id % 4 = 0").select("low", "high"), keys.select("low", "high"))
    table = keys.toPandas()
    known = urls.listed(levels, table["low"].to_numpy(), table["high"].to_numpy())
    assert len(levels) > 2
    assert (known == (table["id"] % 4 == 0)).all()


def plain_groups(words, least=7, times=10):
    counts = Counter(w for w in words if w and len(w) >= least)
    known = {w: n for w, n in counts.items() if n >= 2}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = sorted((a, b), key=len, reverse=True)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    near = {w: [v for v in known if one_apart(w, v)] for w in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[word] = best if best and known[best] >= times * known[word] else None
    rows = []
    for word, n in known.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), known.get(form[word])))
    return sorted(rows, key=lambda r: r[0])


@pytest.mark.parametrize("piece", [1 << 22, 7])
def test_spelling_groups_equal_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(spelling, "PIECE", piece)
    made = random.Random(5)
    words = ["letters"] * 300 + ["lettres"] * 3 + ["letterss"] * 30 + ["letterrss"] * 3 + ["lettersé"] * 2
    words += ["aaaaaaaa"] * 40 + ["aaaaaaa"] * 4 + ["aaaaaaab"] * 4 + ["aaaaaaac"] * 40 + ["straße" * 40] * 2
    words += ["straße" * 39 + "strafe"] * 20 + ["once" * 2, None, "", "short", "short"]
    words += ["".join(made.choices("abà", k=made.randint(7, 9))) for _ in range(900)]
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string")
    found = spelling.spelling_groups(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == plain_groups(words)
    assert spelling.spelling_groups(table.limit(0)).count() == 0


def test_letter_runs_are_whole(spark):
    docs = spark.createDataFrame(
        [(1, "Überall's ABCDEFGÀ_abcdefg1abcdef"), (2, None), (3, ""), (3, "x" * 100000)],
        "doc_id int, text string")
    assert sorted(map(tuple, spelling.letter_runs(docs).collect())) == [
        (1, "abcdefg"), (1, "abcdefgÀ"), (1, "Überall"), (3, "x" * 100000)]


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] and len(r[1]) == 8
                   and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[0], r[1]))
    points = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((points[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(parts)], 1)

    for _ in range(rounds):
        code = nearest()
        for part, entry in np.ndindex(books.shape[:2]):
            mine = points[code[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(0) // len(mine)
    code = nearest()
    error = sum(((points[:, p] - books[p][code[:, p]]) ** 2).sum(1) for p in range(parts))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted(((r[0], r[2], bytes(c.tolist()).hex(), int(e), digest) for r, c, e in zip(rows, code, error)), key=str)


@pytest.mark.parametrize("entries, kept", [(1, 24), (3, 24), (40, 2), (200, 24)])
def test_vector_codes_equal_plain_rounds(spark, monkeypatch, entries, kept):
    monkeypatch.setattr(codes, "KEPT", kept)
    monkeypatch.setattr(codes, "LEAST_KEPT", 1)
    random = np.random.default_rng(3)
    table = np.round(random.normal(size=(700, 8)), 2)
    table[100:300] = table[0]
    table[300:320] = 0
    rows = [(i, v, i % 3 if i % 5 else None, "x") for i, v in enumerate(table.tolist())]
    odd = [None, [], [1.0] * 7, [1.0] * 12, [float("nan")] * 8, [float("inf")] * 8, [None] * 8]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(None, [0.5] * 8, 1, "x"), rows[0]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    found = codes.vector_codes(vectors, parts=2, entries=entries)
    assert sorted(map(tuple, found.collect()), key=str) == plain_codes(rows, 2, entries, 4)


def test_vector_codes_of_nothing(spark):
    vectors = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    assert codes.vector_codes(vectors).collect() == []
    assert codes.vector_codes(vectors.limit(0)).collect() == []
