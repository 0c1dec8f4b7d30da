"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimkit.config import checkpoint_root
from claimkit.sources.tables import read_table


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's written tables, in the session's shared
    checkpoint folder."""
    return f"{checkpoint_root(spark)}/claimkit/llm/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back.  This cuts the lineage: a lost
    executor costs the tasks it ran since, and nothing before."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
