"""Broker file parsing against a plain-Python reading of the same lines
(Python's csv module splits each line the same way)."""

import csv
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimkit import jobs
from claimkit.functions import rules
from claimkit.sources import broker_csv, inference, tables

BOM = "﻿"


def split(text):
    fields = next(csv.reader([text], strict=False)) if text != "" else [""]
    return [f if f != "" else None for f in fields]


def brute_force(rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append(r)
    ingested, quarantined = {}, {}
    for f, lines in by_file.items():
        lines.sort(key=lambda r: r.line_no)
        head = lines[0].line.removesuffix("\r").removeprefix(BOM)
        names = [(x or "").lower() for x in split(head)]
        for r in lines[1:]:
            body = r.line.removesuffix("\r")
            fields = split(body)
            quoted_open = body.count('"') % 2 == 1
            if body == "":
                reason = "empty"
            elif [(x or "").removeprefix(BOM).lower() for x in fields] == names:
                reason = "header"
            elif quoted_open:
                reason = "unterminated_quote"
            elif len(fields) != len(rules.CLAIM_FIELDS):
                reason = "field_count"
            else:
                reason = None
            if reason:
                quarantined[(f, r.line_no)] = reason
            else:
                ingested[(f, r.line_no)] = tuple(fields[names.index(c.lower())] for c in rules.CLAIM_FIELDS)
    return ingested, quarantined


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ingest_matches_python_csv(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    lines = tables.read_claim_feed_lines(spark, data_dir)
    want_rows, want_bad = brute_force(lines.collect())
    got_rows = {(r.source_file, r.line_no): tuple(r[c] for c in rules.CLAIM_FIELDS)
                for r in broker_csv.ingest_lines(lines).collect()}
    got_bad = {(r.source_file, r.line_no): r.reason for r in broker_csv.quarantine_lines(lines).collect()}
    assert got_bad == want_bad
    assert got_rows == want_rows


def test_inferred_types_hold_every_value(spark):
    # Made-up columns: each is of one type but for the last two.
    data = [("1", "5000000000", "1.5", "true", "2024-02-29", "x", None), ("-7", "2", "3", "FALSE", "2023-01-01", "1", None)]
    names = ["i", "l", "d", "b", "t", "s", "n"]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in names))
    out = inference.with_inferred_types(df, names)
    assert [t for _, t in out.dtypes] == ["int", "bigint", "double", "boolean", "date", "string", "string"]
    assert [tuple(r) for r in out.collect()] == [
        (1, 5000000000, 1.5, True, date(2024, 2, 29), "x", None), (-7, 2, 3.0, False, date(2023, 1, 1), "1", None)]


def test_inferred_claims_are_the_ingested_ones(spark, small_dir):
    raw = broker_csv.ingest_lines(tables.read_claim_feed_lines(spark, small_dir))
    out = jobs.read_claims_inferred(spark, small_dir)
    assert out.columns == raw.columns
    # Claim text is dirty in every column, so what was read is what was written.
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, raw.collect()))


def test_both_written_tables_hold_every_line_once(spark, odd_dir, tmp_path):
    lines = tables.read_claim_feed_lines(spark, odd_dir)
    broker_csv.write_ingested(lines, f"{tmp_path}/out")
    good, bad = (spark.read.parquet(f"{tmp_path}/out/{n}") for n in ("raw_claims", "quarantine"))
    assert Counter(map(tuple, good.collect())) == Counter(map(tuple, broker_csv.ingest_lines(lines).collect()))
    assert Counter(map(tuple, bad.collect())) == Counter(map(tuple, broker_csv.quarantine_lines(lines).collect()))
    assert good.count() + bad.count() == lines.filter("line_no > 1").count()


def test_lines_are_parsed_after_they_are_shuffled(spark, small_dir):
    lines = tables.read_claim_feed_lines(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = broker_csv.classify_lines(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join = plan.index("Join")
    assert "tokens" not in plan[join:] and "fields" not in plan[join:]


def test_headers_are_searched_once_per_file(spark, small_dir, tmp_path):
    broker_csv.classify_lines(tables.read_claim_feed_lines(spark, small_dir)).write.parquet(f"{tmp_path}/classified")
    claims = broker_csv._accepted(spark.read.parquet(f"{tmp_path}/classified"))
    assert "array_position" not in claims._jdf.queryExecution().optimizedPlan().toString()


def test_quoted_fields_keep_their_text(spark):
    # Made-up fields: plain, empty, with doubled quotes, with text after the quote, unclosed.
    texts = {'"a,b"': "a,b", '""': "", '"a""b"': 'a"b', '""""': '"', '"a"b""': 'ab""', '"': "", '"a""': 'a"', "": None, 'a"b"': 'a"b"'}
    df = spark.createDataFrame([(list(texts),)], "tokens array<string>")
    assert df.select(broker_csv.field_values(F.col("tokens"))).first()[0] == list(texts.values())
