"""Benchmark items that leaked into training documents.

A document is read through windows as long as a benchmark item.  The SimHash of a window
is looked up among those of the items with a multi-index: 64 bits are cut into four blocks,
and fingerprints within the allowed distance differ in at most a quarter of it in at least
one block.  What is found that way is verified by the similarity of the shingles themselves.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.sources.feeds import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Windows at the least similarity differ from the item in 10 bits on average, and in more
# than this many in about one case of a hundred.
MAX_BITS = 16
# Bits of a fingerprint that are looked up together.
BLOCK_BITS = 16
# Benchmark items, and bytes of their texts, held in memory at once; a larger benchmark takes
# a pass for each part.
ITEMS_PER_PASS = 50_000
BYTES_PER_PASS = 64 << 20

NO_WORD = re.compile(r"[\W_]+")
# Thai to Tibetan, Burmese, Khmer, and Chinese and Japanese: written without spaces.
NO_SPACES = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
                       "\U00020000-\U0003ffff])")
MIX = np.uint64(0x9E3779B97F4A7C15)
LEAK = "doc_id bigint, item_id bigint, similarity double, first_word bigint"
# A shingle's first hash bits, looked up before the shingle itself.
SIEVE_BITS = 22


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's five-word shingles; words are lower-case letters and digits.

    In scripts without spaces each character counts as a word.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = NO_SPACES.sub(r" \1 ", text)
    words = NO_WORD.sub(" ", text).split()
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = len(words) - SHINGLE_WORDS + 1
    out = np.zeros(size, np.uint64)
    for i in range(SHINGLE_WORDS):
        out = (out ^ (out >> np.uint64(29))) * MIX + hashed[i:i + size]
    return out ^ (out >> np.uint64(32))


def simhash(hashes: np.ndarray) -> int:
    """A fingerprint whose bits are set where most of the hashes have them set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(0, dtype=np.int64) * 2 > len(hashes)).tobytes())


class HammingIndex:
    """Finds all fingerprints within ``radius`` bits of a given one.

    Of four blocks at least one differs in at most a quarter of the radius, so each block is
    looked up under all values that near.
    """

    def __init__(self, prints: list[int], radius: int):
        self.prints, self.radius = np.array(prints, np.uint64), radius
        values = np.arange(1 << BLOCK_BITS)
        self.flips = values[np.bitwise_count(values) <= radius * BLOCK_BITS // 64]
        self.blocks = []
        for low in range(0, 64, BLOCK_BITS):
            block = self._block(self.prints, low)
            places = np.argsort(block, kind="stable")
            first = np.searchsorted(block[places], np.arange(len(values) + 1))
            self.blocks.append((low, places, first))

    @staticmethod
    def _block(prints: np.ndarray, low: int) -> np.ndarray:
        return (prints >> np.uint64(low) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def candidates(self, value: int) -> np.ndarray:
        """Places of the fingerprints that are near in some block."""
        found = np.zeros(len(self.prints), bool)
        for low, places, first in self.blocks:
            near = self.flips ^ self._block(np.uint64(value), low)
            begin, count = first[near], first[near + 1] - first[near]
            skipped = np.cumsum(count) - count
            found[places[np.arange(count.sum()) + np.repeat(begin - skipped, count)]] = True
        return np.flatnonzero(found)

    def near(self, value: int) -> list[int]:
        """Places of the fingerprints that differ from ``value`` in at most ``radius`` bits."""
        found = self.candidates(value)
        bits = np.bitwise_count(self.prints[found] ^ np.uint64(value))
        return found[bits <= self.radius].tolist()


def similarity(one: Counter, other: Counter) -> float:
    """Shared shingles over all shingles, each weighted by how often it occurs."""
    return (one & other).total() / (one | other).total()


class Benchmark:
    """The items of one pass, ready to be compared with documents."""

    def __init__(self, items: list[tuple[int, str | None]]):
        known = [(item, hashes) for item, text in items if len(hashes := shingles(text))]
        self.ids = [item for item, _ in known]
        self.counts = [Counter(hashes.tolist()) for _, hashes in known]
        self.index = HammingIndex([simhash(hashes) for _, hashes in known], MAX_BITS)
        self.sizes = defaultdict(set)
        for _, hashes in known:
            for value in hashes.tolist():
                self.sizes[value].add(len(hashes))
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[np.fromiter(self.sizes, np.uint64, len(self.sizes))
                   >> np.uint64(64 - SIEVE_BITS)] = True

    def windows(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(start, shingles) of the item-sized windows made up of items' shingles to at
        least the least similarity; no other window can reach it."""
        hits = defaultdict(list)
        for at in np.flatnonzero(self.sieve[hashes >> np.uint64(64 - SIEVE_BITS)]).tolist():
            for size in self.sizes.get(int(hashes[at]), ()):
                hits[size].append(at)
        for size, places in hits.items():
            if len(places) >= MIN_SIMILARITY * size:
                width = min(size, len(hashes))
                before = np.zeros(len(hashes) + 1, np.int64)
                before[np.array(places) + 1] = 1
                before = before.cumsum()
                known = before[width:] - before[:-width]
                for start in np.flatnonzero(known >= MIN_SIMILARITY * size).tolist():
                    yield start, width

    def leaks(self, text: str | None) -> dict[int, tuple[float, int]]:
        """Item -> (similarity, first word) of its best window in the text."""
        hashes, best = shingles(text), {}
        for start, size in sorted(set(self.windows(hashes))):
            window = hashes[start:start + size]
            for place in self.index.near(simhash(window)):
                alike = similarity(Counter(window.tolist()), self.counts[place])
                if alike >= MIN_SIMILARITY and alike > best.get(self.ids[place], (0, 0))[0]:
                    best[self.ids[place]] = alike, start
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for each benchmark item found in a document.

    An item is found when some window of its length has a shingle similarity of at least
    0.8 with it; the best window is reported, its place in words from 0.  Letter case,
    punctuation and white space make no difference.  Of the windows that barely reach that
    similarity, about one in a hundred has a fingerprint too far from the item's and is
    missed; of exact copies none is.

    Items of fewer than five words say too little to be told from ordinary text and are
    never found, nor are null texts; a document shorter than an item is compared whole.
    Repeated documents give repeated rows, and items without an id count like others.
    Other columns are ignored.  Documents are read once for every 50,000 different items, or
    64 MB of them.
    """
    benchmark = benchmark.select("item_id", "text").distinct()
    count, size = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(-(-count // ITEMS_PER_PASS), -(-size // BYTES_PER_PASS))
    found = docs.sparkSession.createDataFrame([], LEAK)
    for part in range(passes):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part
        items = Benchmark([tuple(row) for row in
                           benchmark.filter(mine).collect()])

        def search(batches: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, item, alike, start)
                        for doc, text in zip(batch["doc_id"], batch["text"])
                        for item, (alike, start) in items.leaks(text).items()]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(search, LEAK))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found; rows without a doc_id stay."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
