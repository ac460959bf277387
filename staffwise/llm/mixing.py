"""Mixing sources to target weights, in whole words.

Each source gets a share of the corpus by its weight.  Its documents are put in a
random but repeatable order, their sizes are summed along that order, and the
source is cut where its budget ends; a budget above the source's size takes the
whole source again before it cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.sources.feeds import read_table

# Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
MEASURES = ("size", "source_size", "target", "taken")
WORD = r"[^\x20\x09-\x0D]+"
# The random order is cut into this many ranges, whose sums are added up first.
RANGE_BITS = 12


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    The targets share the sum of all sizes by weight, but stop at ``max_repeats``
    times the source's size; what is cut off goes to the others by weight.  Sources
    in order of limit per weight are full up to some point, and those after it share
    the rest evenly per weight.  The windows see one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    before = (Window.orderBy(F.col("limit") / F.col("weight"), "weight",
                             F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (totals.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * max_repeats)
            .withColumn("level", left / sharing)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"),
                            F.coalesce(F.col("level") * F.col("weight"),
                                       F.col("limit").cast("double"))).alias("target")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        seed: int = 0) -> DataFrame:
    """The documents with their ``size`` in words, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes from a document, repeats included:
    its size for each whole pass over the source, and in the last pass what lies
    before the cut, so that a source's words add up to its target rounded to whole
    words.  The order comes from a hash of doc_id and ``seed``.

    A null or empty text has size 0 and nothing is taken; documents without a source
    are a source of their own, the last in order.  Repeated rows count one by one.
    Columns of these four names are replaced; all others are kept.
    """
    own = [c for c in docs.columns if c.lower() not in MEASURES]
    key = F.xxhash64("doc_id", F.lit(seed))
    sized = docs.select(
        *own, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.struct(F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("range"),
                 key.alias("key")).alias("_at"))
    ranges = sized.groupBy("source", F.col("_at.range").alias("_range")).agg(
        F.sum("size").alias("_words"))
    along = (Window.partitionBy("source").orderBy("_range")
             .rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("source", "_range",
                           F.coalesce(F.sum("_words").over(along), F.lit(0)).alias("_start"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, max_repeats)
    plan = (starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
            .select(F.col("s.source").alias("_source"), "_range", "_start", "source_size", "target"))
    inside = (Window.partitionBy("source", F.col("_at.range")).orderBy("_at.key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.expr("cast(round(target) AS bigint) div nullif(source_size, 0)"), F.lit(0))
    rest = budget - passes * F.col("source_size") - (F.col("_start") + F.col("_inside")
                                                     - F.col("size"))
    return (sized.withColumn("_inside", F.sum("size").over(inside))
            .join(plan, F.expr("source <=> _source AND _at.range = _range"))
            .withColumn("taken", passes * F.col("size")
                        + F.greatest(F.lit(0), F.least("size", rest)))
            .select(*own, "size", "source_size", "target", "taken"))


def mixed_corpus(docs: DataFrame, **settings) -> DataFrame:
    """The mix as whole documents: each is repeated ``taken / size`` times, rounded.

    The one document per source that the cut goes through stays whole if at least
    half of it lies before the cut.  Documents without words are left out.  All columns of
    the documents come back as they were, whatever their names.
    """
    # The mix's own columns would replace others of their names.
    names = {c: f"_own_{c}" if c.lower() in MEASURES else c for c in docs.columns}
    times = F.round(F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("int")
    return (mix(docs.withColumnsRenamed(names), **settings).withColumn("_times", times).filter("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
            .select(*[F.col(held).alias(name) for name, held in names.items()]))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes from every document, against its source's target."""
    return mix(read_table(spark, root, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")
