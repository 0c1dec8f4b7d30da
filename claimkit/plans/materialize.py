"""The clean claims table as a materialised model of its input.

Reports all read the clean table, whose de-duplication is a whole-row
shuffle.  Rebuilding it for every report would repeat that shuffle dozens
of times, so the clean table is built once per version of its input and
reports read the written table.  A version is identified by a fingerprint
of the input files (paths, sizes, modification times) and one of the code
that cleans them: new files and changed rules both give a new build.

Builds never replace one another: each writes a fresh run folder and marks
it committed only after every table in it is written, so a build that dies
part way is simply never read.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from claimkit.config import hadoop_path, job_dir
from claimkit.functions import parse, rules, standardize
from claimkit.operators import rows
from claimkit.plans import build, layers
from claimkit.sources import tables

COMMITTED = "_COMMITTED"
# The modules that decide what the clean table holds.
RULES = (rules, parse, standardize, rows, layers, build)


def rules_fingerprint() -> str:
    """Hash of the text of the cleaning code."""
    return hashlib.sha1("\n".join(map(inspect.getsource, RULES)).encode()).hexdigest()[:12]


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of every file under `path` with its size and modification time."""
    fs, root, _ = hadoop_path(spark, path)
    entries = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def _committed_runs(spark: SparkSession, base: str) -> list[str]:
    fs, root, jvm = hadoop_path(spark, base)
    if not fs.exists(root):
        return []
    runs = []
    for st in fs.listStatus(root):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMITTED)):
            runs.append(st.getPath().toString())
    return sorted(runs)


def _commit(spark: SparkSession, run: str) -> None:
    fs, _, jvm = hadoop_path(spark, run)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{run}/{COMMITTED}"), False).close()


def _clean_base(spark: SparkSession, data_dir: str) -> str:
    feed = tables.table_path(data_dir, tables.CLAIM_FEED)
    return f"{job_dir(spark, f'clean-{rules_fingerprint()}', data_dir)}/{input_fingerprint(spark, feed)}"


def build_clean_version(spark: SparkSession, data_dir: str) -> build.CleanBuild:
    """Build staged, audits and clean from the current feed and commit them."""
    base = _clean_base(spark, data_dir)
    run = f"{base}/{build.new_run_dir(spark, 'clean', data_dir).rsplit('/', 1)[1]}"
    built = build.build_clean(spark, tables.read_claim_feed(spark, data_dir), run)
    _commit(spark, run)
    return built


def clean_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean claims of the current feed, each with its first load: a
    committed build when one exists for this version, else a new build."""
    runs = _committed_runs(spark, _clean_base(spark, data_dir))
    path = f"{runs[-1]}/clean" if runs else build_clean_version(spark, data_dir).clean
    return spark.read.parquet(path)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean claims of the current feed."""
    return clean_loads(spark, data_dir).select(*rules.CLAIM_FIELDS)
