"""Materialise the staged, clean and quarantine tables with their audits.

Each build writes to a fresh run folder under the job's shared folder and
never replaces earlier output.  Later steps read the written tables rather
than re-deriving them, which cuts the lineage (a lost executor re-reads a
written file instead of replaying the whole plan) and lets the audits and
reports share one de-duplication shuffle.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimkit.config import job_dir
from claimkit.plans.layers import first_loads, rejected_claims, stage_claims
from claimkit.plans.quality import audit_layer


def new_run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder no earlier run has used."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{job_dir(spark, job, source)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> str:
    """Write a new Parquet table; fails rather than replacing existing data."""
    df.write.mode("errorifexists").parquet(path)
    return path


@dataclass
class CleanBuild:
    """Locations of one clean-table build."""
    audit_staged: str
    clean: str
    audit_clean: str


def build_staged(spark: SparkSession, raw: DataFrame, out_dir: str) -> str:
    """Write the staged table (one row per raw row)."""
    return write_table(stage_claims(raw), f"{out_dir}/staged")


def build_clean(spark: SparkSession, raw: DataFrame, out_dir: str) -> CleanBuild:
    """Stage every raw row and audit it, de-duplicate and validate, audit
    the result, and write each of them.

    The staged rows are not written: the staged audit reads only the six
    raw fields its rules need (the scan prunes the rest), and the clean table
    is built from the raw rows in one pass, so no full copy of the input is
    written and read back.  The clean audit reads the written clean table.
    Each clean row carries its first load, which the same de-duplication
    shuffle finds; reports that do not need it never read those columns."""
    audit_staged = write_table(audit_layer(stage_claims(raw)), f"{out_dir}/audit_staged")
    # Sorting each output partition by claim date (no shuffle) gives row
    # groups narrow date ranges, so period filters of reports skip most of
    # them through the Parquet statistics.
    clean = first_loads(raw).sortWithinPartitions("Claim_Date")
    clean_path = write_table(clean, f"{out_dir}/clean")
    audit_clean = write_table(audit_layer(spark.read.parquet(clean_path)), f"{out_dir}/audit_clean")
    return CleanBuild(audit_staged, clean_path, audit_clean)


def build_rejected(spark: SparkSession, raw: DataFrame, out_dir: str) -> str:
    """Write the quarantine table of distinct invalid staged rows."""
    return write_table(rejected_claims(stage_claims(raw)), f"{out_dir}/rejected")
