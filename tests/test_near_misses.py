"""Words one edit away from a piece of a message, against every piece of every message."""

import random

from staffwise.functions.text import may_hold
from staffwise.operators.messages import candidates, near_misses
from staffwise.plans.conduct import near_miss_review
from tests.rows import ts


def one_edit(piece, word):
    if len(piece) == len(word):
        return sum(a != b for a, b in zip(piece, word)) == 1
    short, long = sorted((piece, word), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_misses_equal_all_pieces(spark):
    """Texts made up for the test from altered words, other letters and line breaks."""
    words = ["ab.c(d", "xyzxyz", "zyx", "q+é|w"]
    made, texts = random.Random(2), []
    while len(texts) < 400:
        parts = []
        for _ in range(made.randint(0, 4)):
            word = list(made.choice(words).upper())
            at = made.randrange(len(word))
            word[at:at + made.randint(0, 1)] = made.choice(["", "x", "\n", "😀", ".."])
            parts.append("".join(word) + made.choice(["", " ", "k"]))
        text = "".join(parts)
        if not any(word in text.lower() for word in words):
            texts.append(text)
    table = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "id int, message string")
    want = sorted((i, word) for i, text in enumerate(texts) for word in words
                  if any(one_edit(text.lower()[a:a + n], word) for a in range(len(text) + 1)
                         for n in range(len(word) - 1, len(word) + 2)))
    assert len(want) > 200
    assert sorted(map(tuple, near_misses(table, words).collect())) == want
    assert near_misses(table, []).count() == 0


def test_only_records_that_may_hold_a_piece_are_parsed(spark):
    """Made-up records: a piece in any case, escaped, across letters of more bytes, or missing."""
    pieces = ["ab", "längerwort", "é"]
    kept = ['{"message": "xABx"}', '{"message": "LÄNGERWORT"}', '{"message": "caf\\u00e9"}',
            '{"message": "É"}']
    gone = ['{"message": "a b"}', '{"message": "langerwort"}', "", '{"message": "e"}']
    rows = [(bytearray(text, "utf-8"),) for text in kept + gone] + [(None,), (bytearray(b"ab\xff"),)]
    records = spark.createDataFrame(rows, "value binary").coalesce(1)

    def found(pieces):
        return sorted(bytes(r.value).decode() for r in candidates(
            records, lambda text: may_hold(text, pieces)).filter("value IS NOT NULL").collect()
            if b"\xff" not in r.value)

    assert found(pieces) == sorted(kept)
    assert found(["", "ab"]) == sorted(kept + gone)
    assert found([]) == kept[2:3]  # the escaped one


def test_near_miss_review_looks_at_records_before_it_parses_them(spark, tmp_path):
    """A made-up topic; the text of most messages never reaches a pattern or a shuffle."""
    value = bytearray('{"sender": "1", "receiver": "2", "message": "a Blocksd letter"}', "utf-8")
    spark.createDataFrame([("t", 0, 1, ts(2024, 6, 1), value)], "topic string, partition int, "
                          "offset long, kafka_ts timestamp, value binary").write.parquet(
        f"{tmp_path}/message_feed.parquet")
    spark.createDataFrame([("blocked",)], "word string").write.parquet(
        f"{tmp_path}/reserved_words.parquet")
    found = near_miss_review(spark, str(tmp_path))
    lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
    looked = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    assert any("from_json" in line for line in lines[:looked])
    assert not any("from_json" in line for line in lines[looked:])
    assert not any("SortMergeJoin" in line for line in lines)
    assert [(r.offset, r.word) for r in found.collect()] == [(1, "blocked")]
