"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staffwise.session import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under ``spark.checkpoint.dir`` and read back.

    Later steps then read the rows from shared storage, so neither a lost executor
    nor a second use computes them again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
