"""Cutting a corpus into shards of near-equal bytes.

Documents are sorted by a hash of their text, then by a hash of their id.  The
boundaries between shards are found by histogram sort: exact byte counts below
candidate boundaries are added up across partitions, and only the ranges that a
boundary falls into are counted again with finer candidates.  The documents
themselves move once, when the boundaries are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.tables import staged
from staffwise.sources.feeds import read_table

SHARDS = 40
# Bytes that a document takes in a shard beside its text.
ROW_BYTES = 16
# A boundary may lie off its target by this share of a shard.
TOLERANCE = 0.005
# Each pass tells apart this many bits of the sort key; ten passes see all of it.
DIGIT_BITS = 12
DIGITS = 5
# Bytes of a shard that are numbered in one task.
PART_BYTES = 64 << 20


def _digits(hashed: F.Column) -> list[F.Column]:
    """The first 60 bits of a 64-bit hash as unsigned numbers, most significant first."""
    return [F.shiftrightunsigned(hashed, 64 - DIGIT_BITS * (i + 1)).bitwiseAND(
        (1 << DIGIT_BITS) - 1) for i in range(DIGITS)]


def _sort_key() -> F.Column:
    """Ten digits: of the text's hash, then of the id's, so equal texts lie together."""
    return F.array(*_digits(F.xxhash64("text")), *_digits(F.xxhash64("doc_id")))


def splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[list[int]]:
    """The first key of every shard but the first.

    ``keys`` has a digit array ``key`` and ``size``.  Every pass collects at most
    4,096 sums for each boundary that is still open.  A range that holds one document
    is not cut further; its nearer edge becomes the boundary.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    # Range prefix -> (bytes before the range, targets inside it).
    wanted = {(): (0, [total * i / shards for i in range(1, shards)])}
    found: list[list[int]] = []
    for depth in range(1, 2 * DIGITS + 1):
        inside = keys if depth == 1 else keys.filter(
            F.slice("key", 1, depth - 1).isin([F.array(*map(F.lit, p)) for p in wanted]))
        counted = (inside.groupBy(F.slice("key", 1, depth).alias("prefix"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect())
        ranges: dict[tuple, list] = {}
        for row in sorted(counted, key=lambda r: r.prefix):
            ranges.setdefault(tuple(row.prefix[:-1]), []).append(row)
        still = {}
        for prefix, (below, targets) in wanted.items():
            for row in ranges.get(prefix, []):
                above = below + row["size"]
                for target in [t for t in targets if below <= t < above]:
                    near = min(target - below, above - target)
                    if near <= slack or row["rows"] == 1 or depth == 2 * DIGITS:
                        after = above - target < target - below
                        found.append([*row.prefix[:-1], row.prefix[-1] + after])
                    else:
                        still.setdefault(tuple(row.prefix), (below, []))[1].append(target)
                below = above
        wanted = still
        if not wanted:
            break
    return sorted(found)


def _shard_of(key: F.Column, starts: list[list[int]], low: int = 0) -> F.Column:
    """Binary search for the last start at or before ``key``, as nested conditions."""
    if not starts:
        return F.lit(low)
    mid = len(starts) // 2
    return (F.when(key < F.array(*map(F.lit, starts[mid])), _shard_of(key, starts[:mid], low))
            .otherwise(_shard_of(key, starts[mid + 1:], low + mid + 1)))


def shard(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """The documents with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot``.

    Shards hold near-equal bytes, a text counting its UTF-8 bytes plus a fixed cost; a
    null text has no bytes.  Documents with equal texts share a shard unless a boundary
    has to pass through their group to keep the shards even.  Slots number the documents
    of a shard without gaps from 0, in an order that the data alone decide; rows that are
    equal in text and doc_id share a shard, and their slots may be swapped in a rerun.
    Input columns of these three names are replaced; all others are kept.  An empty
    table gives an empty result.
    """
    own = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    keyed = docs.select(*own, (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
                        .cast("long").alias("size"), _sort_key().alias("_key"))
    sizes = staged(keyed.select(F.col("_key").alias("key"), "size"), "shard-keys")
    starts = splitters(sizes, shards, tolerance)
    parts = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // (shards * PART_BYTES)

    def placed(df: DataFrame, key: str) -> DataFrame:
        return (df.withColumn("shard", _shard_of(F.col(key), starts).cast("int"))
                .withColumn("_part", F.element_at(key, -1) % parts))

    before = (Window.partitionBy("shard").orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (placed(sizes, "key").groupBy("shard", "_part").agg(F.count("*").alias("rows"))
               .select("shard", "_part",
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("shard", "_part").orderBy("_key", "doc_id")
    return (placed(keyed, "_key").withColumn("_number", F.row_number().over(within))
            .join(offsets, ["shard", "_part"])
            .select(*own, "size", "shard", (F.col("_offset") + F.col("_number") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with its size and the checksum of its text."""
    docs = read_table(spark, root, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                              "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
