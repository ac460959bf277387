"""Web archives and chat lines, over small records made up here."""

import gzip
import json
import random

import pytest
import zstandard

from staffwise.llm import chat, warc

PAGES = [(1, "http://a.example/x y", "<p>" + "a" * 200), (2, None, "<p>" + "a" * 200), (3, "u", None),
         (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "é\r\n\r\nWARC/1.1\r\n" * 20),
         (None, "u", "b" * 300), (7, "u", "é\r\n\r\nWARC/1.1\r\n" * 20)]


def test_pages_survive_the_round_trip(spark, tmp_path):
    folder = str(tmp_path / "archives")
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    warc.write_archives(pages, folder)
    found = warc.read_archives(spark, folder).collect()
    assert len(found) == len(PAGES) and not any(r.problem for r in found)
    payloads = {r.headers.get("warc-record-id"): (r.headers["warc-type"], bytes(r.payload),
                                                  r.headers.get("warc-refers-to")) for r in found}
    assert payloads["<urn:page:1>"] == ("response", PAGES[0][2].encode(), None)
    assert payloads["<urn:page:2>"] == ("revisit", b"", "<urn:page:1>")
    assert payloads["<urn:page:7>"] == ("response", PAGES[6][2].encode(), None)
    assert payloads["<urn:page:6>"] == ("response", b"short", None)
    assert payloads[None] == ("response", b"b" * 300, None)


def test_large_pages_get_archives_of_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SMALL_PAGE", 10)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 320)
    sizes = [0, 3, 10, 11, 150, 160, 161, 2000, 40_000]
    pages = spark.createDataFrame([(i, "u", chr(65 + i) * n) for i, n in enumerate(sizes)],
                                  "page_id bigint, url string, html string").coalesce(1)
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    archives = {}
    for row in warc.read_archives(spark, folder).collect():
        assert row.problem is None
        archives.setdefault(row.archive, []).append(len(row.payload))
    assert sorted(map(sorted, archives.values())) == [
        [0, 3, 10], [11, 150], [160], [161], [2000], [40_000]]
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def record(number, text, digest=""):
    block = text.encode()
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{number}>\r\n{digest}"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def ids(data):
    return [(start, end, found and found.headers["warc-record-id"], problem)
            for start, end, found, problem in warc.salvage(data)]


def test_salvage_goes_on_after_damage():
    """The damage below is made for the test."""
    plain = [record(i, "text " * i) for i in range(1, 5)]
    broken = plain[1].replace(b"Content-Length: 10", b"Content-Length: 99")
    data = plain[0] + broken + plain[2] + b"rubbish" + plain[3]
    found = ids(data)
    a, b, c = len(plain[0]), len(plain[0] + broken), len(plain[0] + broken + plain[2])
    assert found == [(0, a, "<1>", None), (a, b, None, "wrong content length"), (b, c, "<3>", None),
                     (c, c + 7, None, "no record header"), (c + 7, len(data), "<4>", None)]
    members = [gzip.compress(r) for r in plain]
    hurt = members[1][:20] + b"\0\0\0\0" + members[1][24:]
    found = ids(members[0] + hurt + members[2] + members[3][:-9])
    assert [f[2] for f in found] == ["<1>", None, "<3>", None]
    assert found[1][:2] == (len(members[0]), len(members[0] + hurt))
    wrong = record(1, "x", "WARC-Payload-Digest: sha256:00\r\n")
    assert ids(wrong) == [(0, len(wrong), None, "wrong payload digest")]
    assert ids(b"") == []


@pytest.mark.parametrize("compress", [gzip.compress, zstandard.ZstdCompressor().compress])
def test_salvage_keeps_the_good_records_of_a_damaged_member(compress):
    """The damage below is made for the test."""
    noise = random.Random(1)
    plain = [record(i, noise.randbytes(100_000).hex()) for i in range(1, 5)]
    broken = plain[1].replace(b"Content-Length: 2", b"Content-Length: 1")
    whole = compress(b"".join([plain[0], broken, *plain[2:]]))
    size = len(whole)
    assert ids(whole) == [(0, size, "<1>", None), (0, size, None, "wrong content length"),
                          (0, size, "<3>", None), (0, size, "<4>", None)]
    whole, last = compress(b"".join(plain)), compress(record(5, "after"))
    cut = len(whole) * 7 // 8
    for rest in (b"", last):
        found = ids(whole[:cut] + rest)
        assert [f[2] for f in found] == ["<1>", "<2>", "<3>", None] + ["<5>"] * bool(rest)
        assert found[2][1] == found[3][0] and found[3][1] == cut
        assert found[3][3] in ("member cut short", "damaged member")


SCHEMAS = {"find": {"q": ("string", True), "n": ("integer", False)}, "now": {}}
# Invented chat turns and tool calls.
CALLS = [(1, 1, "c", "find", '{"q": "x", "n": 2}', "b"), (1, 1, "b", "find", '{"n":1,  "q":"y"}', "a"),
         (1, 1, "a", "now", "{}", None), (1, 2, "d", "find", '{"n": 1}', "zz"),
         (1, 2, "e", "find", '{"q": 3}', None), (1, 2, "f", "gone", "{}", None),
         (1, 2, "g", "now", "not json", None), (1, 2, "h", "now", '{"z": 1}', None),
         (2, 1, "l", "now", "{}", "m"), (2, 1, "m", "now", "{}", "l"), (2, 1, "n", "now", "{}", None),
         (2, 1, "o", "now", "{}", "l"), (2, 1, "p", "now", "{}", "o"), (2, 1, "q", "now", "{}", "q"),
         (2, 1, None, "now", "{}", None), (1, 1, "a", "now", "{}", None)]


def test_calls_are_ordered_checked_and_canonical(spark):
    calls = spark.createDataFrame(
        CALLS, "conv_id bigint, turn bigint, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame(
        [(c[0], c[2], f"of {c[2]}") for c in CALLS if c[2] not in ("n", None)] + [(3, "x", None)],
        "conv_id bigint, call_id string, content string")
    messages = spark.createDataFrame([(1, 1, "user", "hi"), (1, 1, "user", "hi"), (None, None, None, None)],
                                     "conv_id bigint, turn bigint, role string, text string")
    found = chat.format_chats(messages, calls, results, SCHEMAS).collect()
    problems = {r.call_id: r.problem for r in found if r.kind == "call"}
    assert problems == {
        "a": None, "b": None, "c": None, "d": "missing q", "e": "q is no string", "f": "unknown tool",
        "g": "not an object", "h": "unknown argument", "l": "builds on itself", "m": "builds on itself",
        "o": "builds on a loop", "p": "builds on a loop", "q": "builds on itself",
        "n": "no result", None: "no identifier"}
    steps = sorted((r.step, r.kind, r.call_id) for r in found if r.call_id in ("a", "b", "c"))
    assert steps == [(1, "call", "a"), (2, "result", "a"), (3, "call", "b"), (4, "result", "b"),
                     (5, "call", "c"), (6, "result", "c")]
    lines = {(r.kind, r.call_id): r.line for r in found}
    assert lines["call", "b"] == '{"arguments":{"n":1,"q":"y"},"call_id":"b","name":"find"}'
    assert json.loads(lines["call", "g"])["arguments"] == "not json"
    assert sum(r.kind == "message" for r in found) == 3
    assert [r.problem for r in found if r.conv_id == 3] == ["no call"]
    assert chat.format_chats(messages.limit(0), calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_every_call_and_result_of_a_repeated_identifier_stays(spark):
    """The calls and results are invented."""
    calls = spark.createDataFrame(
        [(1, 1, "a", "now", "{}", None), (1, 2, "b", "find", '{"q":"x"}', "a"),
         (1, 3, "b", "find", '{"q":"y"}', "a"), (1, 3, "b", "find", '{"q":"y"}', "a")],
        "conv_id bigint, turn bigint, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame(
        [(1, "a", "part 1"), (1, "a", "part 2"), (1, "a", "part 2"), (1, "a", None), (1, "b", "x"),
         (1, "z", "p"), (1, "z", "q")], "conv_id bigint, call_id string, content string")
    messages = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    found = chat.format_chats(messages, calls, results, SCHEMAS).collect()
    again = "repeated identifier"
    assert sorted(((r.call_id, r.kind, r.turn, r.step, r.problem, json.loads(r.line).get("content"))
                   for r in found), key=str) == sorted([
        ("a", "call", 1, 1, None, None), ("a", "result", 1, 2, None, "part 1"),
        ("a", "result", 1, 2, again, "part 2"), ("a", "result", 1, 2, again, None),
        ("b", "call", 2, 3, None, None), ("b", "call", 3, 3, again, None),
        ("b", "result", 2, 4, None, "x"), ("z", "result", None, 2, "no call", "p"),
        ("z", "result", None, 2, again, "q")], key=str)
