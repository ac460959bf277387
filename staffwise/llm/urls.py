"""Allow and block rules for urls, looked up without a join.

The rules are packed into a cascade of Bloom filters.  The first level encodes the listed
rules, the second what the first takes for a rule among all places named in the corpus, the
third what the second takes wrongly among the rules, and so on until nothing is mistaken.
For every place in the corpus the answer is then exact, though the filters take only a few
bytes a rule; pages never move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.tables import staged
from staffwise.sources.feeds import read_table

# (host, path, verdict); a rule also holds for all subdomains and longer paths.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
BLOCK, ALLOW = "block", "allow"
# Share of other places that a level may take for its own; each costs room one level on.
ERROR_RATE = 0.01
# Filters go to every executor.  This is room for some 300 million rules.
MAX_BYTES = 1 << 30
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Level:
    """One Bloom filter: its bits in 64-bit words, and the number of bits set for a key."""

    words: np.ndarray
    hashes: int
    number: int

    def spots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The bits [key, hash] that belong to each key; every level uses others."""
        with np.errstate(over="ignore"):
            start = _mixed(low.astype(np.uint64) + np.uint64(self.number))
            step = _mixed(high.astype(np.uint64) ^ start) | np.uint64(1)
            at = start[:, None] + np.arange(self.hashes, dtype=np.uint64) * step[:, None]
        return at % np.uint64(64 * len(self.words))

    def holds(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        at = self.spots(low, high)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all of them."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def listed(levels: list[Level], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each key is in the list that the levels encode."""
    inside = np.zeros(len(low), bool)
    left = np.arange(len(low))
    for level in levels:
        left = left[level.holds(low[left], high[left])]
        # Odd levels hold listed keys, even ones their mistakes.
        inside[left] = level.number % 2 == 0
    return inside


def _encoded(keys: DataFrame, count: int, rate: float, number: int) -> Level:
    """A filter of ``keys``; its bits are set by the tasks and only whole words collected."""
    size = int(np.ceil(count * np.log(1 / rate) / np.log(2) ** 2 / 64))
    if 8 * size > MAX_BYTES:
        raise ValueError(f"filters of {count} keys need more than {MAX_BYTES} bytes")
    level = Level(np.zeros(size, np.uint64), max(1, round(np.log2(1 / rate))), number)
    empty = Level(np.broadcast_to(np.uint64(0), size), level.hashes, number)

    @F.pandas_udf("array<bigint>")
    def spots(low: pd.Series, high: pd.Series) -> pd.Series:
        return pd.Series(list(empty.spots(low.to_numpy(), high.to_numpy()).astype(np.int64)))

    bits = (keys.select(F.explode(spots("low", "high")).alias("at"))
            .groupBy(F.expr("at div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS INT)))").alias("bits")).toPandas())
    level.words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return level


def cascade(keys: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell ``keys`` from every other key of ``universe`` without error.

    Both have the columns ``low`` and ``high``, two hashes of a key, and may repeat keys.
    """
    spark = keys.sparkSession
    inside, others = staged(keys.distinct(), "listed-keys"), universe
    count = inside.count()
    known = universe.agg(F.approx_count_distinct("low")).first()[0]
    # The second level then has no more to hold than the first.
    rate = min(ERROR_RATE, count / max(known, 1))
    levels: list[Level] = []
    while count:
        levels.append(_encoded(inside, count, rate, len(levels)))
        level = spark.sparkContext.broadcast(levels[-1])

        @F.pandas_udf("boolean")
        def held(low: pd.Series, high: pd.Series) -> pd.Series:
            return pd.Series(level.value.holds(low.to_numpy(), high.to_numpy()))

        mistaken = others.filter(held("low", "high"))
        if len(levels) == 1:
            mistaken = mistaken.distinct().subtract(inside)
        inside, others = staged(mistaken, "mistaken-keys"), inside
        count, rate = inside.count(), ERROR_RATE
    return levels


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host and path of a url; both are empty without ``://``.

    The host is what stands between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z
    in lower case; the path goes on up to ``?`` or ``#``.
    """
    text = F.coalesce(url, F.lit(""))
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER),
            F.regexp_extract(text, pattern, 2))


def _key_hashes(rule: Column) -> list[Column]:
    return [F.xxhash64(rule).alias("low"), F.xxhash64(F.lit(1), rule).alias("high")]


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The pages with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits a url whose host is the
    rule's or a subdomain of it and whose path starts with the rule's.  The longest rule
    wins, of equally long ones that with the longer host; one listed with both verdicts
    blocks.  Where no rule fits, ``rule`` is null and the page is allowed.

    A null url, or one without ``://``, has an empty host and path.  Rules with a null part
    don't count.  Repeated pages stay, and columns of the four names are replaced.
    """
    spark = pages.sparkSession
    rules = rules.select("host", "path", "verdict").dropna()
    # Places worth asking about have as many host labels and as long a path as some rule.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"),
                          F.length("path").alias("chars")).distinct().collect()
    shape = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars"))
                      for s in shapes]).cast("array<struct<labels:int,chars:int>>")

    def place(s: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"])
        rule = F.concat(host, F.left(F.col("path"), s["chars"]))
        return F.struct(F.length(rule).alias("size"), F.length(host).alias("of_host"),
                        rule.alias("rule"), *_key_hashes(rule))

    host, path = url_parts("url")
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    placed = (pages.select(*own, host.alias("host"), path.alias("path"))
              .withColumn("_places", F.sort_array(F.transform(shape, place), asc=False)))
    corpus = placed.select(F.explode("_places").alias("p")).select("p.low", "p.high")
    keys, blocking = (some.select(*_key_hashes(F.concat("host", "path")))
                      for some in (rules, rules.filter(F.col("verdict") == BLOCK)))
    known, blocked = cascade(keys, corpus), cascade(blocking, keys)
    filters = spark.sparkContext.broadcast((known, blocked))

    @F.pandas_udf("struct<at: int, blocks: boolean>")
    def decide(low: pd.Series, high: pd.Series) -> pd.DataFrame:
        known, blocked = filters.value
        sizes = low.map(len).to_numpy()
        page = np.repeat(np.arange(len(low)), sizes)
        low, high = (np.concatenate([np.empty(0, np.int64), *side]) for side in (low, high))
        hits = np.flatnonzero(listed(known, low, high))
        first = hits[np.unique(page[hits], return_index=True)[1]]
        at, blocks = np.full(len(sizes), -1), np.zeros(len(sizes), bool)
        at[page[first]] = first - (np.cumsum(sizes) - sizes)[page[first]]
        blocks[page[first]] = listed(blocked, low[first], high[first])
        return pd.DataFrame({"at": at, "blocks": blocks})

    found = placed.withColumn("_found", decide("_places.low", "_places.high"))
    return found.select(
        *own, "host", "path",
        F.when(F.col("_found.at") >= 0, F.get("_places", F.col("_found.at"))["rule"]).alias("rule"),
        F.when(F.col("_found.blocks"), BLOCK).otherwise(ALLOW).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")
