"""Structured Streaming versions of the cleaning and the running reports.

Claim files are read as a file stream.  Cleaning keeps de-duplication state
for every distinct staged row (as a fingerprint of its fifteen columns) with
no watermark, because a claim may be
re-sent months later and must still count once; nothing is dropped for
lateness.  For large feeds run these queries with the RocksDB state store
(`spark.sql.streaming.stateStore.providerClass`), which keeps that state on
local disk with changelog checkpoints rather than in executor memory.

Every query runs with a checkpoint under the shared checkpoint folder and
`availableNow`: each run processes the files that landed since the last run
and stops, and a run that dies resumes from the checkpoint without losing
or repeating rows.

Running aggregates are written as a change log: each micro-batch appends
the groups it changed (update mode) tagged with its batch id.  The current
result is the latest row per group.  A micro-batch replayed after a failure
appends the same rows again under the same id, which leaves that result
unchanged, so the sink never rewrites or removes data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimkit.config import hadoop_path
from claimkit.functions import rules
from claimkit.functions.parse import parse_date
from claimkit.operators.reports import MONEY_SUM, claim_month
from claimkit.operators.rows import row_fingerprint
from claimkit.plans.layers import keep_valid, stage_claims

BATCH = "_batch_id"
# Version of the state layout of these queries.  Checkpointed state only
# restores into the same stateful plan, so a change to a query's stateful
# operators must raise this to start from fresh state folders.
STATE_VERSION = 4


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p, _ = hadoop_path(spark, path)
    return fs.getFileStatus(p).isFile()


def claim_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim rows as a stream of the Parquet files under `path`.

    A landing folder is watched for new files.  A single-file table is
    read through a one-file glob (a file stream needs a folder or a
    pattern)."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def clean_stream(raw: DataFrame) -> DataFrame:
    """Distinct valid staged rows of a raw claim stream; a row seen in any
    earlier batch is not emitted again.

    The de-duplication state keeps a 16-byte fingerprint per distinct row
    rather than its fifteen values (about twelve times less state); two
    different rows share a fingerprint with probability about n^2 / 2^129,
    around 1e-17 for a hundred billion rows."""
    staged = keep_valid(stage_claims(raw))
    return (staged.withColumn("_fp", row_fingerprint(rules.CLAIM_FIELDS))
            .dropDuplicates(["_fp"]).drop("_fp"))


def run_available(query_df: DataFrame, checkpoint: str, sink_path: str | None = None,
                  foreach_batch=None, output_mode: str = "append") -> None:
    """Process every file available now, then stop."""
    writer = (query_df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if foreach_batch is not None:
        q = writer.foreachBatch(foreach_batch).start()
    else:
        q = writer.format("parquet").start(sink_path)
    q.awaitTermination()


def clean_available(raw: DataFrame, out: str) -> DataFrame:
    """Clean the claims that a stream has now into the append-only table
    `<out>/clean`, and return that table."""
    cleaned = clean_stream(raw)
    run_available(cleaned, f"{out}/checkpoint", sink_path=f"{out}/clean")
    return raw.sparkSession.read.schema(cleaned.schema).parquet(f"{out}/clean")


def append_changes(path: str):
    """A foreachBatch function that appends a micro-batch's changed groups,
    tagged with the batch id, to a Parquet change log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def latest(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Current value per group of a change log: the row of the highest batch."""
    log_schema = StructType(schema.fields + [StructField(BATCH, LongType())])
    log = spark.read.schema(log_schema).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def province_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Province").agg(F.count(F.lit(1)).alias("Claim_Count"),
                                         F.sum("Claim_Amount").cast(MONEY_SUM).alias("Total_Claim_Amount"))


def month_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(claim_month().alias("claim_month")).agg(F.count(F.lit(1)).alias("num_claims"))


def late_flag(raw: DataFrame, threshold_days: int = 30) -> Column:
    return F.datediff(F.to_date("loaded_at"), parse_date("Claim_Date")) > threshold_days


def file_day_counts(raw: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Rows and late rows per (load day, file): one small state row per file."""
    return raw.groupBy(F.to_date("loaded_at").alias("load_date"), "source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(late_flag(raw, threshold_days), F.lit(False))).alias("late_rows"))


def daily_from_files(per_file: DataFrame) -> DataFrame:
    return per_file.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("raw_rows").alias("raw_rows"),
        F.sum("late_rows").alias("late_rows"))
