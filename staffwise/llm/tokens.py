"""Token counts of texts, kept in a cache by content.

A count depends on the text and the tokenizer alone, so it is stored under the
digests of both.  Only texts without a stored count are encoded, each once however
many documents hold it, and their counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffwise.llm.tables import staged
from staffwise.session import run_dir
from staffwise.sources.feeds import read_table

VOCABULARY = "byte_bpe_50k.json"
MAX_TOKENS = 512
# Characters that are encoded at once; a longer text is encoded alone.
BATCH_CHARS = 1 << 22
WORD_START = re.compile(r"(?<=\S)(?= \S)")

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"


@cache
def _tokenizer(definition: str):
    """A tokenizer of this definition, built once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


@cache
def _splits_words(definition: str) -> bool:
    """Whether the tokenizer never joins a word to what stands before its single space.

    Byte-level tokenizers with their usual pattern do so; their words can be counted alone.
    """
    made = json.loads(definition)
    pattern = made.get("pre_tokenizer") or {}
    return (pattern.get("type") == "ByteLevel" and pattern.get("use_regex", True)
            and not pattern.get("add_prefix_space", True) and not made.get("normalizer")
            and not any(" " in token["content"] or token["lstrip"] or token["rstrip"]
                        or token["single_word"] for token in made.get("added_tokens") or []))


def _group_lengths(definition: str, texts: list[str]) -> list[int]:
    """Tokens of each text; a word that occurs many times is encoded once."""
    cut = [WORD_START.split(text) if _splits_words(definition) else [text] for text in texts]
    pieces = list({piece for text in cut for piece in text})
    encoded = _tokenizer(definition).encode_batch_fast(pieces, add_special_tokens=False)
    known = dict(zip(pieces, map(len, encoded)))
    return [sum(map(known.__getitem__, text)) for text in cut]


def _lengths(definition: str, texts: list[str]) -> list[int]:
    """Tokens of each text, encoded in groups of bounded size."""
    counts: list[int] = []
    group: list[str] = []
    chars = 0
    for text in [*texts, None]:
        if group and (text is None or chars + len(text) > BATCH_CHARS):
            counts += _group_lengths(definition, group)
            group, chars = [], 0
        if text is not None:
            group.append(text)
            chars += len(text)
    return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_folder: str) -> DataFrame:
    """The documents with ``n_tokens``, the tokens of the whole text.

    ``tokenizer_file`` is a tokenizer definition in JSON, read where the job starts and
    sent along with it.  ``cache_folder`` must be reachable by every executor; counts
    missing there are computed and appended before the result is read from it, so a
    failed run can be repeated.  Runs that share a cache must not write at the same time.

    A null text counts as empty and has 0 tokens.  Repeated rows stay.  An input column
    ``n_tokens`` is replaced; all others are kept.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()

    def stored() -> DataFrame:
        try:
            table = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache_folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            table = docs.sparkSession.createDataFrame([], CACHE_SCHEMA)
        return table.filter(F.col("tokenizer") == version).select("content", "n_tokens")

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_lengths(definition, list(texts)), dtype="int64")

    own = [c for c in docs.columns if c.lower() != "n_tokens"]
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    misses = (docs.select(text.alias("text"), content)
              .dropDuplicates(["content"])
              .join(stored().select("content"), "content", "left_anti"))
    (misses.select(F.lit(version).alias("tokenizer"), "content",
                   F.pandas_udf(encode, "long")("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_folder))
    # Written, so that Spark knows its size and can split the copies of a common text.
    counts = staged(stored().groupBy(F.col("content").alias("_content")).agg(
        F.max("n_tokens").alias("n_tokens")), "counts")
    return (docs.select(*own, content.alias("_own"))
            .join(counts, F.col("_own") == F.col("_content")).select(*own, "n_tokens"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's window.

    The tokenizer's file lies in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, root, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY),
                           run_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
