"""Laws the layers and reports must keep, and the shape of their plans."""

import pytest
from pyspark.sql import functions as F

from claimkit import jobs
from claimkit.functions import rules
from claimkit.plans import layers, quality
from claimkit.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return tables.read_claim_feed(spark, odd_dir)


def test_staging_keeps_rows_and_is_stable(spark, raw):
    staged = layers.stage_claims(raw)
    assert staged.count() == raw.count()
    # Standardising staged text again changes none of the category columns.
    again = layers.stage_claims(staged.select(*[F.col(c).cast("string").alias(c) for c in rules.CLAIM_FIELDS]))
    cols = ["Gender", "Province", "Policy_Type", "Policy_Status", "Claim_Status", "Fraud_Flag"]
    a = staged.select(*cols).groupBy(*cols).count()
    b = again.select(*cols).groupBy(*cols).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for c in ["Province", "Policy_Type", "Policy_Status", "Claim_Status", "Fraud_Flag"]:
        assert staged.filter(F.col(c).isNull()).count() == 0


def test_cleaning_is_idempotent_and_order_free(spark, raw):
    clean = layers.clean_claims(layers.stage_claims(raw))
    twice = layers.clean_claims(clean)
    shuffled = layers.clean_claims(layers.stage_claims(raw.repartition(13, "Claim_Amount")))
    assert clean.exceptAll(twice).count() == 0 and twice.exceptAll(clean).count() == 0
    assert clean.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(clean).count() == 0
    assert clean.count() == clean.distinct().count()


def test_clean_audit_holds_the_rules(spark, odd_dir):
    row = jobs.audit_clean(spark, odd_dir).first().asDict()
    assert all(v == 0 for k, v in row.items() if k != "Null_Customer_ID")


def test_rejected_and_clean_partition_distinct_staged_rows(spark, odd_dir, raw):
    staged = layers.stage_claims(raw).distinct()
    clean = jobs.clean(spark, odd_dir)
    rejected = jobs.rejected_claims(spark, odd_dir)
    assert rejected.filter(~(F.col("bad_age") | F.col("bad_claim_amount") | F.col("bad_premium_amount")
                             | F.col("bad_monthly_income"))).count() == 0
    both = clean.unionByName(rejected.select(*rules.CLAIM_FIELDS))
    assert both.count() == staged.count()
    assert both.exceptAll(staged).count() == 0


def test_reports_add_up(spark, odd_dir):
    total = jobs.total_claim_amount(spark, odd_dir).first()[0]
    n = jobs.clean_row_count(spark, odd_dir).first()[0]
    prov = jobs.claims_by_province(spark, odd_dir).agg(F.sum("Claim_Count"), F.sum("Total_Claim_Amount")).first()
    assert (prov[0], prov[1]) == (n, total)
    assert jobs.claims_by_policy_type(spark, odd_dir).agg(F.sum("Claim_Count")).first()[0] == n
    facts = jobs.claims_dashboard_facts(spark, odd_dir).agg(F.sum("num_claims"), F.sum("total_claim_amount")).first()
    assert (facts[0], facts[1]) == (n, total)
    shares = jobs.fraud_by_province(spark, odd_dir).agg(F.sum("fraud_share")).first()[0]
    assert shares == pytest.approx(1.0)
    assert jobs.claim_seasonality(spark, odd_dir).agg(F.sum("share")).first()[0] == pytest.approx(1.0)
    for name in ["freq_customer_id", "freq_age", "freq_province_staged"]:
        got = getattr(jobs, name)(spark, odd_dir).agg(F.sum("cnt")).first()[0]
        assert got == tables.read_claim_feed(spark, odd_dir).count()


def test_plans_stay_in_the_jvm_with_one_cleaning_shuffle(spark, raw):
    staged = layers.stage_claims(raw)
    clean = layers.clean_claims(staged)
    for df in (staged, clean, quality.file_load_summary(raw)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Exchange" not in plan_text(staged)
    assert plan_text(clean).count("Exchange") == 1


def test_reports_read_only_the_columns_they_need(spark, odd_dir):
    text = plan_text(jobs.claims_by_province(spark, odd_dir))
    assert "ReadSchema: struct<Province:string,Claim_Amount:decimal(18,2)>" in text
