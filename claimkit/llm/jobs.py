"""Corpus jobs by name: each takes (spark, data_dir) and runs its operator
over the whole table it is meant for."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.llm import benchmark, exact, language, lines, packing, secrets, simhash, substrings, toxicity, urls, warc, whitening
from claimkit.llm.shared import documents, run_folder
from claimkit.sources.tables import read_table


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(parts: int):
    """Which of `parts` equal folds a document falls in, by a checksum of its
    id; -1 for documents without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known kinds, and all spans."""
    found = secrets.scan(documents(spark, data_dir))

    def count(kind: str):
        return F.array_size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_list("known"), 256).alias("base_sha256"),
                        secrets.span_list("spans").alias("spans"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of exact duplicates and whether it stays."""
    return exact.duplicate_groups(documents(spark, data_dir))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and read every record back."""
    path = f"{run_folder(spark, 'warc')}/archive"
    warc.write_archive(read_table(spark, data_dir, "pages"), path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three of four folds."""
    held_out = fold(4) == 2
    found = language.predict_languages(documents(spark, data_dir).select("doc_id", "text", "lang"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, also with other values."""
    leaks = benchmark.find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "start", "copies", "similarity")


def remove_cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that ten or more sites carry."""
    found = lines.remove_boilerplate(documents(spark, data_dir).select("doc_id", "text", "source"), min_sites=10)
    return found.select("doc_id", "n_lines", "n_removed", "text")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return packing.pack(documents(spark, data_dir), vocabulary_path(), limit=1024, end_id=2)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without passages of 35 words or more
    that occur elsewhere, and the checksum of what is left."""
    left = substrings.remove_repeats(documents(spark, data_dir), least=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles and its
    group of near-duplicates."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir), words=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four of five
    folds; one of the four sets the threshold."""
    part = fold(5)
    scores = toxicity.score_toxicity(documents(spark, data_dir), read_table(spark, data_dir, "labels"),
                                     learn_from=part.isin(1, 2, 3), calibrate_on=part == 4)
    return scores.select("doc_id", (part == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


# Sites and sections that were judged by hand.
URL_RULES = (urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
             urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address: by rule, else by its words."""
    return urls.judge(read_table(spark, data_dir, "pages"), URL_RULES, run_folder(spark, "urls"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened coordinates of every embedding, a row each."""
    rows = whitening.whiten(read_table(spark, data_dir, "embeddings"), run_folder(spark, "whitening"), components=16)
    coordinates = rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("pos", "c"))
    return coordinates.select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation",
                              F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")
