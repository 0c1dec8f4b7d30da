"""Streaming and incremental loads: split the feed into files, deliver them
in several batches and runs (with a stop part way), and check the final
tables against the batch result stated in DuckDB SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimkit import duckdb_sql as S
from claimkit.functions import rules
from claimkit.operators.rows import row_fingerprint
from claimkit.plans import current, incremental
from claimkit.sources import tables
from claimkit.streaming import claims as stream
from tests.compare import assert_same
from tests.conftest import duck


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    """A fresh landing folder and the odd feed to deliver into it."""
    root = tempfile.mkdtemp(prefix="claimkit-landing-")
    return root, tables.read_claim_feed(spark, odd_dir)


def _stream_in_two_runs(spark, feed, root, make_query, name):
    """Deliver the files in two runs (half, then all), one file per batch."""
    src = f"{root}/{name}-src"
    files = sorted(r.source_file for r in feed.select("source_file").distinct().collect())
    half = set(files[: len(files) // 2])
    first = feed.filter(F.col("source_file").isin(list(half)))
    first.repartition(4, "source_file").write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix=f"claimkit-{name}-")
    schema = feed.schema
    make_query(stream.claim_stream(spark, src, schema, max_files_per_trigger=1), out)
    rest = feed.filter(~F.col("source_file").isin(list(half)))
    rest.repartition(4, "source_file").write.mode("append").parquet(src)
    return make_query(stream.claim_stream(spark, src, schema, max_files_per_trigger=1), out)


def test_stream_clean_claims_restart(spark, odd_dir, landing):
    root, feed = landing

    def run(raw, out):
        cleaned = stream.clean_stream(raw)
        stream.run_available(cleaned, f"{out}/ck", sink_path=f"{out}/clean")
        return spark.read.schema(cleaned.schema).parquet(f"{out}/clean")

    result = _stream_in_two_runs(spark, feed, root, run, "clean")
    assert_same(result, duck(odd_dir), S.STREAM_CLEAN_CLAIMS_SQL)


def test_both_running_reports_follow_one_clean_table(spark, odd_dir, landing):
    """Claims are cleaned once; each report keeps up with the clean table over
    two runs."""
    root, feed = landing

    def run(raw, out):
        cleaned = stream.clean_available(raw, f"{out}/cleaning")
        results = []
        for name, report, key in (("province", stream.province_totals, "Province"), ("month", stream.month_counts, "claim_month")):
            agg = report(spark.readStream.schema(cleaned.schema).parquet(f"{out}/cleaning/clean"))
            stream.run_available(agg, f"{out}/{name}/ck", foreach_batch=stream.append_changes(f"{out}/{name}/log"),
                                 output_mode="update")
            results.append(stream.latest(spark, f"{out}/{name}/log", agg.schema, [key]))
        return results

    provinces, months = _stream_in_two_runs(spark, feed, root, run, "reports")
    assert_same(provinces, duck(odd_dir), S.STREAM_CLAIMS_BY_PROVINCE_SQL)
    assert_same(months, duck(odd_dir), S.STREAM_MONTHLY_CLAIMS_SQL)


def test_stream_daily_load_counts(spark, odd_dir, landing):
    root, feed = landing

    def run(raw, out):
        agg = stream.file_day_counts(raw)
        stream.run_available(agg, f"{out}/ck", foreach_batch=stream.append_changes(f"{out}/log"),
                             output_mode="update")
        return stream.daily_from_files(stream.latest(spark, f"{out}/log", agg.schema,
                                                     ["load_date", "source_file"]))

    result = _stream_in_two_runs(spark, feed, root, run, "daily")
    assert_same(result, duck(odd_dir), S.STREAM_DAILY_LOAD_COUNTS_SQL)


def test_incremental_load_in_small_runs_with_a_stop(spark, odd_dir, monkeypatch):
    feed = tables.read_claim_feed(spark, odd_dir)
    table_dir = tempfile.mkdtemp(prefix="claimkit-incr-")
    # A first run of three files, then runs of 1500 files.
    assert incremental.load_new_files(spark, feed, table_dir, max_files=3) == 3
    # A run that stops after writing some of its rows: its files are not listed.
    def stop_part_way(rows, path, append=incremental._append):
        append(rows.orderBy("Claim_ID").limit(2), path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "_append", stop_part_way)
        incremental.load_new_files(spark, feed, table_dir, max_files=20)
    assert incremental.loaded_files(spark, feed, table_dir).count() == 3
    result = incremental.load_all(spark, feed, table_dir, files_per_run=1500)
    assert_same(result, duck(odd_dir), S.INCREMENTAL_CLEAN_LOAD_SQL)
    # Nothing new: a further run changes nothing.
    before = sorted(os.listdir(f"{table_dir}/clean"))
    assert incremental.load_new_files(spark, feed, table_dir) == 0
    assert sorted(os.listdir(f"{table_dir}/clean")) == before


def test_incremental_keeps_first_load_of_resent_rows(spark, small_dir):
    feed = tables.read_claim_feed(spark, small_dir)
    table_dir = tempfile.mkdtemp(prefix="claimkit-incr-")
    result = incremental.load_all(spark, feed, table_dir, files_per_run=200)
    assert_same(result, duck(small_dir), S.INCREMENTAL_CLEAN_LOAD_SQL)


def test_fingerprint_tells_null_positions_apart(spark):
    # Made-up rows that differ only in where the NULL sits.
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("", "a"), ("a", "")], "x string, y string")
    fps = [tuple(r.fp) for r in df.select(row_fingerprint(["x", "y"]).alias("fp")).collect()]
    assert fps[0] == fps[2]
    assert len({fps[0], fps[1], fps[3], fps[4]}) == 4


def test_second_load_skips_what_was_loaded_before(spark, small_dir):
    feed = tables.read_claim_feed(spark, small_dir)
    last = feed.agg(F.max("loaded_at")).first()[0]
    new = feed.filter(F.col("loaded_at") == F.lit(last).cast("timestamp_ntz")).select("source_file", "loaded_at").distinct()
    plan = incremental.rows_of(feed, new)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThanOrEqual(loaded_at,{last:%Y-%m-%dT%H:%M}" in plan


def test_files_may_arrive_in_any_order(spark, odd_dir):
    """Newest files first: rows keep their earliest load all the same, and so
    do the current claims, which are brought up to date after every run."""
    feed = tables.read_claim_feed(spark, odd_dir)
    table_dir = tempfile.mkdtemp(prefix="claimkit-incr-")
    times = [r[0] for r in feed.select("loaded_at").distinct().orderBy(F.desc("loaded_at")).collect()]
    for since in (times[len(times) // 3], times[2 * len(times) // 3], times[-1]):
        landed = feed.filter(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
        assert incremental.load_new_files(spark, landed, table_dir) > 0
        versions, files = incremental.read_table(spark, table_dir, feed), incremental.loaded_files(spark, feed, table_dir)
        claims = current.update(spark, versions, files, f"{table_dir}/current")
    assert os.path.isdir(f"{table_dir}/earlier")
    assert_same(versions, duck(odd_dir), S.INCREMENTAL_CLEAN_LOAD_SQL)
    assert_same(claims, duck(odd_dir), S.CURRENT_CLAIMS_SQL)
    assert claims.agg(F.sum("n_versions")).first()[0] == versions.count()


def test_current_claims_without_new_files_and_after_a_stop(spark, small_dir):
    feed = tables.read_claim_feed(spark, small_dir)
    table_dir = tempfile.mkdtemp(prefix="claimkit-incr-")

    def run(max_files=None):
        incremental.load_new_files(spark, feed, table_dir, max_files)
        return current.update(spark, incremental.read_table(spark, table_dir, feed),
                              incremental.loaded_files(spark, feed, table_dir), f"{table_dir}/current")

    run(max_files=50)
    first = current.newest_table(spark, f"{table_dir}/current")
    # An update that stopped before it listed its files is not read.
    spark.range(1).write.parquet(f"{table_dir}/current/table-99999999999999999999/claims")
    assert current.newest_table(spark, f"{table_dir}/current") == first
    assert_same(run(), duck(small_dir), S.CURRENT_CLAIMS_SQL)
    tables_made = os.listdir(f"{table_dir}/current")
    assert_same(run(), duck(small_dir), S.CURRENT_CLAIMS_SQL)
    assert os.listdir(f"{table_dir}/current") == tables_made
