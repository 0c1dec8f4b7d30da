"""Append newly landed claim files to a clean table, restartably.

The table is plain Parquet, partitioned by claim month, and only grows.  A
run:

1. finds the feed's files that the list of loaded files lacks (optionally only
   the first `max_files` of them in loaded_at, source_file order);
2. stages and validates their rows and collapses them to distinct rows, each
   with its first load (smallest loaded_at, then source_file).  The smallest
   load time bounds the scan of the wide rows, so files loaded long before are
   skipped by their statistics;
3. compares them with the table's rows.  Equal rows share a claim date, so
   only the months that the new rows fall in are read: the cost follows the
   size of what arrived, not of the whole history;
4. appends the rows that the table lacks, then the files to the list.

A run that stops part way leaves some of its rows in the table and its files
off the list.  The next run takes the same files again and finds those rows
present, so nothing is lost or repeated, and no file is replaced or deleted.

Files may arrive in any order.  When one with an older load time brings a row
that the table already has, the row stays as it is and the older load goes to
the small table `earlier`, which readers consult.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimkit.config import hadoop_path
from claimkit.functions import rules
from claimkit.plans.layers import first_loads

# Version of the table layout; a table written under another layout lives
# in another folder.
LAYOUT_VERSION = 3
MONTH = "claim_month"
LOAD = ("first_loaded_at", "first_source_file")


def exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = hadoop_path(spark, path)
    return fs.exists(root)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _append(rows: DataFrame, path: str) -> None:
    """Range-partitioned by (month, claim), so that a task writes one or two
    month folders instead of a small file in every month it holds; a large
    month still spreads over several tasks."""
    rows.repartitionByRange(MONTH, "Claim_ID").write.mode("append").partitionBy(MONTH).parquet(path)


def _stored(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    schema = StructType(first_loads(feed).schema.fields + [StructField(MONTH, StringType())])
    return spark.read.schema(schema).parquet(path)


def loaded_files(spark: SparkSession, feed: DataFrame, table_dir: str) -> DataFrame:
    """The files loaded so far, with their load times."""
    schema = feed.select("source_file", "loaded_at").schema
    if not exists(spark, f"{table_dir}/files"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/files")


def rows_of(feed: DataFrame, files: DataFrame) -> DataFrame:
    """The feed's rows of some files (source_file, loaded_at).  Their smallest
    load time is a plain value in the filter, which the scan can use."""
    kind = feed.schema["loaded_at"].dataType
    since = files.agg(F.min("loaded_at").cast("string")).first()[0]
    return (feed.filter(F.col("loaded_at") >= F.lit(since).cast(kind))
            .join(files.select("source_file"), "source_file", "left_semi"))


def _in_months_of(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table's rows in the claim months of `rows`.  At most one value per
    calendar month (and NULL) reaches the driver."""
    months = [r[0] for r in rows.select(MONTH).distinct().collect()]
    touched = F.col(MONTH).isin([m for m in months if m is not None])
    return table.filter(touched | F.col(MONTH).isNull() if None in months else touched)


def _add(spark: SparkSession, feed: DataFrame, rows: DataFrame, table_dir: str, run: str) -> None:
    """Append the rows that the table lacks; note older loads of the others."""
    table = f"{table_dir}/clean"
    if not exists(spark, table):
        _append(rows, table)
        return
    old = _in_months_of(_stored(spark, feed, table), rows)
    old = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in (MONTH, *rules.CLAIM_FIELDS)]
    known_load = F.struct(*[f"old_{c}" for c in LOAD])
    compared = (rows.join(old, same, "left").filter(F.col(f"old_{LOAD[0]}").isNull() | (F.struct(*LOAD) < known_load))
                .select(*rows.columns, F.col(f"old_{LOAD[0]}").isNull().alias("is_new")))
    compared = _written(compared, f"{run}/compared")
    _append(compared.filter("is_new").drop("is_new"), table)
    earlier = compared.filter("NOT is_new").drop("is_new", MONTH)
    if not earlier.isEmpty():
        earlier.write.mode("append").parquet(f"{table_dir}/earlier")


def load_new_files(spark: SparkSession, feed: DataFrame, table_dir: str,
                   max_files: int | None = None) -> int:
    """Run one load; return the number of files it loaded (0 when none)."""
    table_dir = table_dir.rstrip("/")
    files = (feed.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
             .join(loaded_files(spark, feed, table_dir).select("source_file"), "source_file", "left_anti"))
    if max_files is not None:
        files = files.orderBy("loaded_at", "source_file").limit(max_files)
    run = f"{table_dir}/runs/{uuid.uuid4().hex}"
    files = _written(files, f"{run}/files")
    number = files.count()
    if number:
        rows = first_loads(rows_of(feed, files)).withColumn(MONTH, F.date_format("Claim_Date", "yyyy-MM"))
        _add(spark, feed, _written(rows, f"{run}/rows"), table_dir, run)
        files.coalesce(1).write.mode("append").parquet(f"{table_dir}/files")
    return number


def read_table(spark: SparkSession, table_dir: str, feed: DataFrame) -> DataFrame:
    """The rows of the incremental clean table, each with its first load."""
    table_dir = table_dir.rstrip("/")
    if not exists(spark, f"{table_dir}/clean"):
        return spark.createDataFrame([], first_loads(feed).schema)
    rows = _stored(spark, feed, f"{table_dir}/clean").drop(MONTH)
    if not exists(spark, f"{table_dir}/earlier"):
        return rows
    earlier = (spark.read.schema(rows.schema).parquet(f"{table_dir}/earlier").groupBy(*rules.CLAIM_FIELDS)
               .agg(F.min(F.struct(*LOAD)).alias("load"))
               .select(*[F.col(c).alias(f"old_{c}") for c in rules.CLAIM_FIELDS], "load"))
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in rules.CLAIM_FIELDS]
    return rows.join(earlier, same, "left").select(
        *rules.CLAIM_FIELDS, *[F.coalesce(F.col(f"load.{c}"), F.col(c)).alias(c) for c in LOAD])


def load_all(spark: SparkSession, feed: DataFrame, table_dir: str,
             files_per_run: int | None = None) -> DataFrame:
    """Load runs until no file is left; return the table."""
    while load_new_files(spark, feed, table_dir, files_per_run):
        if files_per_run is None:
            break
    return read_table(spark, table_dir, feed)
