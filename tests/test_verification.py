"""Claims over several sources, customers' records and verification findings:
laws that hold on any data, and rows made up to be hard."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimkit import duckdb_sql as S
from claimkit import jobs
from claimkit.functions import rules
from claimkit.operators import customers, drift, verification, versions
from claimkit.plans import layers
from tests.compare import assert_same, bag
from tests.conftest import duck

VERSION = ", ".join(f"{n} {t}" for n, t in layers.STAGED_TYPES.items()) + ", first_loaded_at timestamp_ntz, first_source_file string"


def version(spark, rows):
    """Made-up versions of claims: the given fields, and the same for the rest."""
    usual = dict.fromkeys(layers.STAGED_TYPES) | {"Age": 40, "Claim_Status": "Approved", "Claim_Amount": Decimal("10.00"),
                                                  "first_loaded_at": datetime(2024, 1, 1), "first_source_file": "a.csv"}
    return spark.createDataFrame([tuple((usual | row).values()) for row in rows], VERSION)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_all_sources(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    got = jobs.clean_all_sources(spark, data_dir)
    con = duck(data_dir)
    jobs.ingest_claim_files(spark, data_dir).write.parquet(str(tmp_path / "broker"))
    con.execute(f"CREATE VIEW broker_claims AS SELECT * FROM read_parquet('{tmp_path}/broker/*.parquet')")
    assert_same(got, con, S.CLEAN_ALL_SOURCES_SQL)
    assert_same(got.filter("extract_rows > 0").select(*rules.CLAIM_FIELDS), con, S.CLEAN_CLAIMS_SQL)
    got.write.parquet(str(tmp_path / "claims"))
    con.execute(f"CREATE VIEW claims AS SELECT * FROM read_parquet('{tmp_path}/claims/*.parquet')")
    assert_same(verification.double_claims(got), con, S.DOUBLE_CLAIMS_SQL)
    assert_same(jobs.claims_to_verify(spark, data_dir), con, S.CLAIMS_TO_VERIFY_SQL)


def test_double_claims_finds_typing_errors_and_missing_numbers(spark):
    day = date(2024, 5, 1)
    rows = [{"Customer_ID": "c", "Claim_ID": i, "Claim_Date": d, "Claim_Amount": Decimal(a)} for i, d, a in (
        ("CLM12", day, 5), ("CLM21", day, 5), (None, None, 5), ("CLM12", day, 6), ("", day, 6), ("CLM9", date(2024, 5, 2), 5), (None, day, 7))]
    got = {tuple(r) for r in verification.double_claims(version(spark, rows)).collect()}
    five, six = Decimal("5.00"), Decimal("6.00")
    assert got == {("CLM12", "CLM21", "c", five, 2), ("CLM12", None, "c", five, None), ("CLM21", None, "c", five, None),
                   ("CLM9", None, "c", five, None), ("CLM12", None, "c", six, None)}


def test_ties_of_customer_values(spark):
    """Most rows first, then the latest load, then the greatest value."""
    rows = [{"Customer_ID": "votes", "Gender": g} for g in ("Male", "Male", "Female", "Unknown", "Unknown", "Unknown", None)]
    rows += [{"Customer_ID": "latest", "Gender": g, "first_loaded_at": datetime(2024, m, 1)} for g, m in (("Male", 1), ("Female", 2))]
    rows += [{"Customer_ID": "greatest", "Monthly_Income": Decimal(i), "Age": a} for i, a in ((900, 30), (1000, 29))]
    rows += [{"Customer_ID": c} for c in (None, "", "Unknown Customer", "nothing")]
    got = {r.Customer_ID: r for r in customers.customer_master(version(spark, rows)).collect()}
    assert set(got) == {"votes", "latest", "greatest", "nothing"}
    assert (got["votes"].Gender, got["votes"].n_genders) == ("Male", 2)
    assert got["latest"].Gender == "Female"
    assert (got["greatest"].Monthly_Income, got["greatest"].n_incomes, got["greatest"].Age) == (Decimal("1000.00"), 2, 30)
    assert (got["nothing"].Gender, got["nothing"].Province, got["nothing"].n_incomes) == (None, None, 0)


def test_bursts_end_after_the_gap(spark):
    """Claims exactly the gap apart belong together, a day more and they don't;
    a burst may last longer than the gap."""
    days = [0, 7, 14, 14, 22, 30, 37]
    rows = [{"Customer_ID": "c", "Claim_ID": str(i), "Policy_ID": "p" if i else "", "Fraud_Flag": "Yes",
             "Claim_Date": date(2024, 3, 1) + timedelta(d)} for i, d in enumerate(days)]
    got = sorted(tuple(r) for r in verification.claim_bursts(version(spark, rows), days=7).collect())
    start = date(2024, 3, 1)
    assert got == [("c", start, start + timedelta(14), 4, 1, Decimal("40.00"), 4),
                   ("c", start + timedelta(30), start + timedelta(37), 2, 1, Decimal("20.00"), 2)]


def test_hot_policy_is_split(spark, tmp_path):
    """A policy that holds most of the rows is joined in several tasks."""
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
           "spark.sql.adaptive.coalescePartitions.enabled": "false",  # the findings are written from several tasks
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    base = version(spark, [{}]).drop("Claim_ID", "Policy_ID", "Claim_Date", "Join_Date")
    claims = spark.range(0, 40000, 1, 8).select(
        F.col("id").cast("string").alias("Claim_ID"), F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("Policy_ID"),
        F.lit(date(2024, 1, 1)).alias("Claim_Date"), F.lit(date(2024, 1, 5)).alias("Join_Date")).crossJoin(base)
    claims.write.parquet(str(tmp_path / "claims"))
    claims = spark.read.parquet(str(tmp_path / "claims"))
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        verification.cover_starts(claims).write.parquet(str(tmp_path / "starts"))
        found = verification.before_cover(claims.repartition(8), spark.read.parquet(str(tmp_path / "starts")))
        assert len(found.collect()) == 40000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in low:
            spark.conf.unset(key)


def test_status_known_on_the_claim_date(spark):
    """A later change does not reach back, and reports of one load are settled
    by their number."""
    reports = [("Active", 1), ("Lapsed", 5), ("Lapsed", 6), ("Active", 9), ("Active", 9), ("Cancelled", 9)]
    rows = version(spark, [{"Policy_ID": "p", "Policy_Status": s, "first_loaded_at": datetime(2024, 1, d, 8)} for s, d in reports])
    periods = versions.status_periods(rows)
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.Policy_Status) for r in periods.orderBy("valid_from").collect()] == [
        (1, 5, "Active"), (5, 9, "Lapsed"), (9, None, "Active")]
    claims = version(spark, [{"Policy_ID": "p", "Claim_ID": str(d), "Claim_Date": date(2024, 1, 1) + timedelta(d - 1)} for d in range(0, 12)])
    found = verification.on_inactive_policies(claims, periods)
    assert sorted(int(r.Claim_ID) for r in found.collect()) == [5, 6, 7, 8]


def test_a_changed_spelling_drifts_most(spark):
    """From the second month on, one field is written in another way."""
    raw = spark.range(0, 600, 1, 2).select(
        F.lit(datetime(2024, 1, 15)).cast("timestamp_ntz").alias("first"), (F.col("id") % 3).cast("int").alias("m"), "id").select(
        F.add_months("first", F.col("m")).cast("timestamp_ntz").alias("loaded_at"),
        F.when(F.col("m") == 0, "KZN").otherwise("Kwa-Zulu").alias("Province"), F.when(F.col("id") % 2 == 0, "M").alias("Gender"),
        F.col("id").cast("string").alias("Claim_ID"))
    found = drift.field_drift(raw, ["Province", "Gender"], ["Claim_ID"]).orderBy(F.desc("drift")).collect()
    assert found[0] == ("Province", "2024-02", 1.0, 200, "Kwa-Zulu")
    assert bag(r for r in found if r.field == "Gender") == bag([("Gender", "2024-02", 0.0, 0, None), ("Gender", "2024-03", 0.0, 0, None)])


def test_status_periods_shuffle_counts_once(spark, small_dir):
    periods = versions.status_periods(layers.first_loads(jobs.raw_claims(spark, small_dir)).localCheckpoint())
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_only_claims_sharing_customer_and_amount_are_compared(spark):
    # Made-up claims: the first two share customer and amount, the others share one of them or neither.
    rows = [("C1", "10", "A"), ("C1", "10", None), ("C1", "11", "B"), ("C2", "10", "C"), ("C2", "10", "C")]
    claims = (spark.createDataFrame(rows, "Customer_ID string, Claim_Amount string, Claim_ID string")
              .withColumn("Claim_Amount", F.col("Claim_Amount").cast("decimal(18,2)"))
              .withColumn("Claim_Date", F.lit("2024-01-01").cast("date")))
    possible = verification.possible_doubles(claims)
    assert {(r.Customer_ID, r.Claim_ID) for r in possible.collect()} == {("C1", "A"), ("C1", None)}
    assert bag(verification.double_claims(possible).collect()) == bag(verification.double_claims(claims).collect())
