"""Session views over the layers, previews, positions, and plain CSV files."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from claimkit import jobs
from claimkit.functions import rules
from claimkit.operators import rows
from claimkit.plans import layers
from claimkit.sources import broker_csv, files, tables


def test_register_views_queryable(spark, small_dir):
    raw = tables.read_claim_feed(spark, small_dir)
    made = layers.register_views(raw, prefix="t_")
    assert spark.sql("SELECT count(*) FROM t_staged").first()[0] == raw.count()
    assert spark.sql("SELECT count(*) FROM t_clean").first()[0] == made["clean"].count()
    desc = [(r.col_name, r.data_type) for r in spark.sql("DESCRIBE TABLE t_clean").collect()]
    assert desc[2] == ("Age", "int") and desc[9] == ("Claim_Date", "date")


def test_positions_share_ties(spark):
    # Made-up rows.
    df = spark.createDataFrame([("x", "a", 3), ("x", "b", 5), ("x", "c", 3), ("x", "d", 1), ("y", "a", 1)], "g string, k string, n int")
    got = {(r.g, r.k): r.place for r in rows.positions(df, "g", {"place": "n"}).collect()}
    assert got == {("x", "b"): 1, ("x", "a"): 2, ("x", "c"): 2, ("x", "d"): 4, ("y", "a"): 1}


def test_previews_show_rows_of_their_layer(spark, small_dir):
    raw = tables.read_claim_feed(spark, small_dir)
    staged = layers.stage_claims(raw)
    for job, layer, repeats in ((jobs.preview_raw_rows, raw, True), (jobs.preview_staged_rows, staged, True),
                                (jobs.preview_clean_rows, layers.clean_claims(staged), False)):
        shown, held = Counter(job(spark, small_dir).collect()), Counter(layer.collect())
        assert shown.total() == 20 and shown <= held
        assert repeats or max(shown.values()) == 1
    dates = jobs.raw_dates_sample(spark, small_dir)
    shown, held = Counter(map(tuple, dates.collect())), Counter(map(tuple, raw.select(*rules.DATE_FIELDS).collect()))
    assert dates.columns == list(rules.DATE_FIELDS) and shown.total() == 50 and shown <= held


def test_dedupe_with_order_keeps_first(spark):
    # Made-up rows with a repeated key and NULL keys.
    df = spark.createDataFrame([("x", 2), ("x", 1), ("y", 5), (None, 1), (None, 0)], "k string, v int")
    got = sorted(map(tuple, rows.dedupe(df, ["k"], [F.col("v").asc()]).collect()), key=str)
    assert got == sorted([("x", 1), ("y", 5), (None, 0)], key=str)


def test_csv_file_round_trip(spark, small_dir):
    """A broker file's header and well-formed lines, written back as a CSV
    file, read the same with Spark's CSV reader as with the line parser:
    padding, blanks, quoted commas and doubled quotes survive."""
    lines = tables.read_claim_feed_lines(spark, small_dir)
    one = sorted(r.source_file for r in lines.select("source_file").distinct().collect())[0]
    bad = broker_csv.quarantine_lines(lines).select("source_file", "line_no")
    mine = lines.filter(F.col("source_file") == one).join(bad, ["source_file", "line_no"], "left_anti")
    folder = tempfile.mkdtemp(prefix="claimkit-csv-")
    path = os.path.join(folder, one)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for r in mine.orderBy("line_no").collect():
            fh.write(r.line.removesuffix("\r") + "\n")
    assert files.read_csv(spark, path).count() == mine.count()
    with_header = files.read_csv(spark, path, header=True)
    header = [c.lstrip("\ufeff").lower() for c in with_header.columns]
    parsed = broker_csv.ingest_lines(mine)
    names = parsed.columns[3:]
    expect = Counter(tuple(r[c] for c in names) for r in parsed.collect())
    got = Counter(tuple(r[header.index(c.lower())] for c in names) for r in with_header.collect())
    assert got == expect


def test_validity_reads_parsed_values(spark, small_dir):
    """No filter parses a field again: each value is parsed once per row."""
    raw = jobs.raw_claims(spark, small_dir)
    for rows in (layers.clean_claims(layers.stage_claims(raw)), layers.first_loads(raw), layers.rejected_claims(layers.stage_claims(raw))):
        plan = rows._jdf.queryExecution().optimizedPlan().toString().split("\n")
        filters = [line for line in plan if line.strip(" +-:").startswith("Filter")]
        assert filters and not any("RLIKE" in line or "try_cast" in line for line in filters)
