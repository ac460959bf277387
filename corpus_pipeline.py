"""From raw documents to the shards of a training corpus.

Every stage takes (spark, docs, folder of the input tables) and returns a DataFrame;
its result is written as Parquet and read back as the next stage's documents.  Columns
of any name pass through, an empty table gives an empty one, and equal rows stay or go
together, except where the mix cuts a source off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.llm import leaks, mixing, quality, shards, simhash
from staffwise.llm.tables import staged
from staffwise.sources.feeds import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    A null text is judged like one without words.  Without labels all documents stay.
    """
    return quality.good_documents(docs, read_table(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Texts without words, null ones included, are copies of each other.
    """
    return simhash.one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; null texts hold none."""
    return leaks.without_leaks(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents up to its share; small sources repeat.

    A null source is one of its own.  Documents without words are left out.
    """
    return mixing.mixed_corpus(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents into shards of near-equal bytes: adds ``size``, ``shard`` and ``slot``.

    Columns of these names are replaced.
    """
    return shards.shard(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"corpus-{name}")
    return docs
