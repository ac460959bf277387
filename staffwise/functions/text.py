"""Text expressions: reserved-word matching and alert messages."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a meaning in Java regular expressions.
_REGEX_SPECIAL = set("\\.^$|?*+()[]{}")


def _escape(word: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in word)


def contains_any_pattern(words: Iterable[str]) -> str | None:
    """A regex matching any of ``words`` as a literal substring.

    Words are escaped so that every character except letters matches only
    itself, and folded into a prefix trie: at each text position the regex
    engine tests the distinct first characters once instead of every word.
    A word that extends another word is dropped, since the shorter one
    already matches.  An empty word list gives None: nothing can match.
    """
    trie: dict = {}
    for word in sorted({w for w in words if w}, key=len):
        node = trie
        for ch in word:
            if _END in node:
                break
            node = node.setdefault(ch, {})
        else:
            node.clear()
            node[_END] = True
    return _trie_pattern(trie) if trie else None


_END = ""


def _trie_pattern(node: dict) -> str:
    if _END in node:
        return ""
    branches = [_escape(ch) + _trie_pattern(child) for ch, child in sorted(node.items())]
    return branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"


# Pieces are looked up by so many first bytes, read as one number, and by a hash of so many bits.
_START, _HASH_BITS, _HASH_FACTOR = 8, 18, np.uint64(0x9E3779B97F4A7C15)


def may_hold(text: Column, pieces: Iterable[str]) -> Column:
    """False only for texts that hold none of ``pieces``; NULL counts as empty.

    All places of many texts are looked up at once by the first bytes of the pieces, which
    takes a small part of the time of a pattern.  Texts that pass still need an exact match.
    """
    pieces = set(pieces)
    if "" in pieces:
        return F.lit(True)
    starts: dict[int, set[int]] = {}
    for piece in pieces:
        start = piece.encode()[:_START]
        starts.setdefault(len(start), set()).add(int.from_bytes(start, "little"))
    known = [(np.uint64(256 ** size - 1), np.array(sorted(found), "<u8"))
             for size, found in sorted(starts.items())]

    def slots(numbers: np.ndarray) -> np.ndarray:
        return (numbers * _HASH_FACTOR) >> np.uint64(64 - _HASH_BITS)

    def held(texts: pa.Array) -> pa.Array:
        texts = pa.array(texts.cast(pa.large_binary()).fill_null(b""))
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, "<i8")[texts.offset:texts.offset + len(texts) + 1]
        size = int(ends[-1] - ends[0])
        found = np.zeros(len(texts), bool)
        if size:
            padded = data.to_pybytes()[ends[0]:ends[-1]] + bytes(_START)
            # The number at each place: its byte and the seven after it.
            numbers = np.ndarray(size, "<u8", padded, strides=(1,))
            for mask, begun in known:
                table = np.zeros(2 ** _HASH_BITS, bool)
                table[slots(begun)] = True
                places = np.flatnonzero(table[slots(numbers & mask)])
                places = places[np.isin(numbers[places] & mask, begun)]
                found[np.searchsorted(ends, places + ends[0], "right") - 1] = True
        return pa.array(found)

    # Spark would run the costly conditions of later filters first, were this deterministic.
    return F.arrow_udf(held, "boolean").asNondeterministic()(text)


def one_edit_pattern(word: str) -> str:
    """A regex for a piece that one replaced, inserted or removed character turns into ``word``.

    It matches the word itself too.
    """
    pieces = [f"{_escape(word[:i])}.?{_escape(word[i + 1:])}" for i in range(len(word))]
    pieces += [f"{_escape(word[:i])}.{_escape(word[i:])}" for i in range(1, len(word))]
    return f"(?s){'|'.join(pieces)}"


def alert_message(emp_id: Column, used_percent: Column, year: Column) -> Column:
    """The manager alert line for an employee's quota use.

    The percentage is rounded half up to two decimals and written in its
    shortest form with at least one decimal (``80.0``, ``83.33``).
    """
    pct = F.round(used_percent, 2).cast("string")
    return F.concat(
        F.lit("Dear Manager, Employee with ID "), emp_id.cast("string"),
        F.lit(" has used "), pct, F.lit(" % of their leave quota in "),
        year.cast("string"), F.lit("."))
