"""Groups of spelling variants: rare words one letter away from a much more frequent one.

Every word's possible misspellings are generated and looked up in Bloom filters of the
vocabulary that each task holds, one filter for each word length.  Nearly all of them are
no words and end there.  Only what a filter lets through is shuffled to the vocabulary
itself, which removes the filters' few mistakes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.tables import staged

# Letters of western European text; A to Z count as a to z.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
LEAST_LETTERS, LEAST_COUNT, TIMES = 7, 2, 10
# A filter is made of 64-bit blocks, and a word sets five bits of one of them.
BITS_PER_WORD = 24
# Blocks that are sent to the executors at once, 32 MB; larger vocabularies take turns.
PIECE = 1 << 22
# Misspellings that are looked up at once, and words that a task should look up.
CHUNK, WORDS_PER_TASK = 1 << 20, 1 << 15


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word) for each run of at least ``least`` letters of the whole texts.

    Only A to Z become lower case.  A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", UPPER, LOWER))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all of them."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _letter(place: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The number of a letter at its place; a word's number is all of them combined by xor,
    so that a changed letter changes it in one step."""
    return _mixed((place.astype(np.uint64) + np.uint64(1) << np.uint64(21)) | code)


def _spot(number: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a word and its five bits there."""
    number = _mixed(number)
    block = (number >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    bits = np.zeros_like(number)
    for turn in range(5):
        bits |= np.uint64(1) << (number >> np.uint64(6 * turn) & np.uint64(63))
    return block.astype(np.int64), bits


def _codes(words: pd.Series) -> np.ndarray:
    """Words of one length as code points [word, place]."""
    text = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(text, np.uint32).reshape(len(words), -1).astype(np.uint64)


class Filters:
    """Where each word length's filter lies in the row of all blocks."""

    def __init__(self, sizes: dict[int, int]):
        self.blocks = {size: -(-count * BITS_PER_WORD // 64) for size, count in sorted(sizes.items())}
        ends = np.cumsum([0, *self.blocks.values()]).tolist()
        self.starts = dict(zip(self.blocks, ends))
        self.total = ends[-1]

    def lengths(self, first: int) -> list[int]:
        """The word lengths with blocks in the piece that begins at ``first``."""
        return [size for size, start in self.starts.items()
                if start < first + PIECE and start + self.blocks[size] > first]

    def spots(self, words: pd.Series) -> pd.DataFrame:
        at, bits = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint64)
        words = words.reset_index(drop=True)
        for size, same in words.groupby(words.map(len)):
            codes = _codes(same)
            number = np.bitwise_xor.reduce(_letter(np.arange(size), codes), axis=1)
            block, bits[same.index] = _spot(number, self.blocks[size])
            at[same.index] = self.starts[size] + block
        return pd.DataFrame({"at": at, "bits": bits.view(np.int64)})

    def hits(self, piece: np.ndarray, first: int, size: int, numbers: np.ndarray) -> np.ndarray:
        """Which numbers may be words of length ``size``, as far as this piece knows."""
        if size not in self.blocks:
            return np.zeros(numbers.shape, bool)
        block, bits = _spot(numbers, self.blocks[size])
        at = block + (self.starts[size] - first)
        inside = (at >= 0) & (at < len(piece))
        return inside & (piece[np.where(inside, at, 0)] & bits == bits)


def _edits(words: pd.DataFrame, size: int, filters: Filters, piece: np.ndarray,
           first: int) -> Iterator[tuple[int, str]]:
    """(row, other word) for each misspelling of words of one length that may be a word.

    One letter is left out, or replaced by a later one of the alphabet; the other ways
    lead to the same pairs from their other word.
    """
    text, codes = words["word"].to_list(), _codes(words["word"])
    places = np.arange(size)
    own = _letter(places, codes)
    whole = np.bitwise_xor.reduce(own, axis=1)
    before = np.bitwise_xor.accumulate(own, axis=1) ^ own
    moved = _letter(places - 1, codes)
    after = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1] ^ moved
    shorter = filters.hits(piece, first, size - 1, before ^ after)
    # Leaving out any of several equal letters in a row gives one word.
    shorter[:, 1:] &= codes[:, 1:] != codes[:, :-1]
    for row, place in np.argwhere(shorter).tolist():
        yield row, text[row][:place] + text[row][place + 1:]
    step = max(1, CHUNK // (len(words) * len(ALPHABET)))
    for start in range(0, size, step):
        some = slice(start, start + step)
        other = (whole[:, None, None] ^ own[:, some, None]
                 ^ _letter(places[some, None], ALPHABET[None])[None])
        found = (filters.hits(piece, first, size, other)
                 & (ALPHABET[None, None] > codes[:, some, None]))
        for row, place, letter in np.argwhere(found).tolist():
            place += start
            yield row, text[row][:place] + chr(int(ALPHABET[letter])) + text[row][place + 1:]


def _lookup(filters: Filters, piece: Broadcast, first: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["word"].map(len)):
                rows = max(1, CHUNK // (size * len(ALPHABET)))
                for at in range(0, len(same), rows):
                    some = same.iloc[at:at + rows]
                    found = list(_edits(some, size, filters, piece.value, first))
                    if found:
                        row, other = zip(*found)
                        yield some.iloc[list(row)].assign(other=other)

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n): pairs of words that differ by exactly one letter.

    ``vocabulary`` has distinct, non-empty words of the known letters with a count ``n``.
    Each pair comes once, in either order.
    """
    spark = vocabulary.sparkSession
    size = F.length("word")
    counts = dict(map(tuple, vocabulary.groupBy(size).count().collect()))
    filters = Filters(counts)
    spot = F.pandas_udf(filters.spots, "struct<at: bigint, bits: bigint>")
    spots = vocabulary.select(spot("word").alias("s")).select("s.*")
    if filters.total > PIECE:
        spots = staged(spots, "word-spots")
    found = None
    for first in range(0, max(filters.total, 1), PIECE):
        blocks = (spots.filter(F.col("at").between(first, first + PIECE - 1))
                  .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())
        piece = np.zeros(min(PIECE, max(filters.total - first, 1)), np.uint64)
        piece[blocks["at"].to_numpy(np.int64) - first] = blocks["bits"].to_numpy(np.int64).view(np.uint64)
        sizes = filters.lengths(first)
        # Words of these lengths, and those that lose a letter to get there.
        sizes = {*sizes, *(s + 1 for s in sizes)}
        asked = vocabulary.filter(size.isin(sorted(sizes)))
        # The words are short and their misspellings many, so bytes are no measure of the work.
        tasks = 1 + sum(counts.get(s, 0) for s in sizes) // WORDS_PER_TASK
        some = asked.repartition(tasks, "word").mapInPandas(_lookup(filters, spark.sparkContext.broadcast(piece), first),
                                 "word string, n bigint, other string")
        found = some if found is None else found.unionByName(some)
    known = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.join(known, "other").select("word", "n", "other", "other_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Each form is more frequent than its word, so there are no circles, and the number of
    rounds grows with the logarithm of the longest way.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(roots.join(on, "root", "left"), "last-forms")
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.filter("next IS NOT NULL").isEmpty():
            return roots


def spelling_groups(words: DataFrame, least_letters: int = LEAST_LETTERS,
                    least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word.

    ``words`` has a row for each occurrence of a ``word``, as from ``letter_runs``; null
    and empty ones don't count, nor do words with fewer letters or occurrences than asked.
    ``n_near`` counts the words that differ by exactly one inserted, deleted or replaced
    letter.  ``form`` is the most frequent of them (of several the first by code points) if
    it occurs at least ``times`` as often as the word, and ``form_n`` its count; else both
    are null.  ``root`` is the last word that forms lead to, or the word itself.  All other
    columns are ignored.
    """
    vocabulary = staged(
        words.filter(F.length("word") >= max(least_letters, 1)).groupBy("word")
        .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count), "vocabulary")

    def end(word: str, other: str, n: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(other).alias("form"), F.col(n).alias("form_n"))

    pairs = staged(near_words(vocabulary), "near-words")
    ends = pairs.select(F.explode(F.array(
        end("word", "other", "other_n"), end("other", "word", "n"))).alias("e")).select("e.*")
    best = ends.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    near = staged(
        vocabulary.join(best, "word", "left")
        .withColumn("has_form", -F.col("best.col1") >= F.col("n") * times)
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(F.col("has_form"), F.col("best.form")).alias("form"),
                F.when(F.col("has_form"), -F.col("best.col1")).alias("form_n")), "word-forms")
    roots = _last_forms(near.filter("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
