"""Keep a table with one current row per claim as files land.

Each update writes the table anew in a folder of its own, followed by the list
of files it covers, and readers take the newest folder that has such a list.
An update that stops part way is never read, and the next one starts from the
same table.

Only claims that the new files touch are settled again: the others are copied
as they are, without a shuffle.  An update without new files writes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.config import hadoop_path
from claimkit.operators.versions import has_id, latest_versions


def newest_table(spark: SparkSession, tables_dir: str) -> str | None:
    """Folder of the newest complete table."""
    fs, root, jvm = hadoop_path(spark, tables_dir)
    found = [st.getPath() for st in fs.listStatus(root)] if fs.exists(root) else []
    complete = [p.toString() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "files/_SUCCESS"))]
    return max(complete, default=None)


def update(spark: SparkSession, versions: DataFrame, files: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the current claims up to date with `versions` (every version of
    every claim with its first load), which cover `files` (source_file)."""
    last = newest_table(spark, tables_dir)
    current = latest_versions(versions)
    if last:
        new_files = files.join(spark.read.parquet(f"{last}/files"), "source_file", "left_anti")
        if new_files.isEmpty():
            return spark.read.parquet(f"{last}/claims")
        # A claim changes only with a version that a new file brought first.
        touched = (versions.filter(has_id("Claim_ID"))
                   .join(new_files, versions.first_source_file == new_files.source_file, "left_semi")
                   .select("Claim_ID").distinct())
        settled = latest_versions(versions.join(touched, "Claim_ID", "left_semi"))
        kept = spark.read.parquet(f"{last}/claims").filter(has_id("Claim_ID")).join(touched, "Claim_ID", "left_anti")
        without_id = latest_versions(versions.filter(~has_id("Claim_ID")))
        current = kept.unionByName(settled).unionByName(without_id)
    table = f"{tables_dir}/table-{time.time_ns():020d}"
    current.select(*latest_versions(versions).columns).write.parquet(f"{table}/claims")
    files.select("source_file").distinct().coalesce(1).write.parquet(f"{table}/files")
    return spark.read.parquet(f"{table}/claims")
