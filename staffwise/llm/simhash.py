"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits: a bit is set where more than half of its
shingle hashes have it set.  Fingerprints that differ in few bits are found by
meeting in the middle: each one is sent to every value within half the allowed
distance, so two fingerprints within that distance meet at a value between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.graph import components
from staffwise.llm.tables import staged
from staffwise.sources.feeds import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Hashes whose bits are counted at once; bounds memory on very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are runs of anything but ASCII white space.  A
    text with fewer words than a shingle has one shingle, the whole sequence; one
    without words, or a null, has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(found) - words + 1)
    starts, ends = starts[:last], ends[-last:]
    counts = np.zeros(64, np.int64)
    for i in range(0, last, CHUNK):
        spans = zip(starts[i:i + CHUNK].tolist(), ends[i:i + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans],
                          np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of each whole text as a signed long."""
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return docs.select("doc_id", F.pandas_udf(of, "long")("text").alias("bits"))


def ball(bits: str, radius: int) -> F.Column:
    """Every 64-bit value within ``radius`` bits of the column ``bits``, as an array."""
    masks = [sum(1 << b for b in flips) for n in range(radius + 1)
             for flips in combinations(range(64), n)]
    signed = ", ".join(f"{m - (1 << 64) if m >> 63 else m}L" if m != 1 << 63
                       else "shiftleft(1L, 63)" for m in masks)
    return F.expr(f"transform(array({signed}), mask -> {bits} ^ mask)")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits (an
    even number); ``component_id`` is the smallest doc_id that links lead to, the
    document itself included.  Equal fingerprints are first reduced to their smallest
    doc_id, so a group of copies of any size stays one row in the search.  All
    fingerprints that meet at a value lie within the distance of each other, so
    linking each to the next one there loses no group.

    Null and empty texts have fingerprint 0 and link like any other.  Repeated rows
    stay in the result.  Rows without a doc_id get the component of their
    fingerprint's other documents, or null.  Other columns are ignored.
    """
    marked = staged(fingerprints(docs, words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    met = distinct.filter("first IS NOT NULL").select(
        "first", "bits", F.explode(ball("bits", max_bits // 2)).alias("value"))
    order = Window.partitionBy("value").orderBy("bits")
    links = (met.select("first", "bits", F.lag("first").over(order).alias("other"),
                        F.lag("bits").over(order).alias("other_bits"))
             .filter(F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits)
             .select("first", "other"))
    group = components(links)
    found = (distinct.join(group, F.col("first") == F.col("node"), "left")
             .select("bits", F.coalesce("component", "first").alias("component_id")))
    return marked.join(found, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies of a document with a smaller doc_id.

    Rows without a doc_id stay, and rows that share one stay or go together.
    """
    copies = near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
