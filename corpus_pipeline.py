"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps; run()
writes every stage's result to the shared checkpoint folder and hands it to
the next stage.  All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.llm import benchmark, language, lines, packing, simhash
from claimkit.llm.jobs import vocabulary_path
from claimkit.llm.shared import documents, run_folder, written
from claimkit.sources.tables import read_table

# A text must share this part of its n-grams with its language to count as one.
LEAST_KNOWN = 0.25


def with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns of `docs`, and the whole row as `row`, which keeps clear of
    the columns that an operator adds."""
    return docs.select(*columns, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the languages of the other
    documents; one or two letters are too few to tell, and stay.  NULL texts
    and texts without letters go.  Repeated rows share their fate."""
    found = language.predict_unseen(with_row(docs, "text", "lang"))
    few = F.length(F.regexp_replace("text", r"\P{L}", "")) <= 2
    known = (F.col("lang_pred") != language.UNDETERMINED) & (few | (F.col("score") >= LEAST_KNOWN))
    return found.filter(known).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten or more sources carry; every document stays, those
    with NULL texts or ids and repeated rows too."""
    cleaned = lines.remove_boilerplate(with_row(docs, "doc_id", "text", "source"), min_sites=10)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return benchmark.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in training sequences of 1024 tokens."""
    return packing.pack(docs, vocabulary_path(), limit=1024, end_id=2)


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns the last one's rows."""
    folder, docs = run_folder(spark, "pipeline"), documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
