"""Each job against an independent DuckDB statement of its result, on the
small tables and on the odd tables (NULLs, repeated rows and keys)."""

import pytest

from claimkit import duckdb_sql as S
from claimkit import jobs
from tests.compare import assert_same
from tests.conftest import duck

CASES = {
    "stage_claims": (jobs.stage_claims, S.STAGED_CLAIMS_SQL),
    "clean_claims": (jobs.clean_claims, S.CLEAN_CLAIMS_SQL),
    "rejected_claims": (jobs.rejected_claims, S.REJECTED_CLAIMS_SQL),
    "audit_staged": (jobs.audit_staged, S.AUDIT_STAGED_SQL),
    "audit_clean": (jobs.audit_clean, S.AUDIT_CLEAN_SQL),
    "describe_clean_schema": (jobs.describe_clean_schema, S.DESCRIBE_CLEAN_SCHEMA_SQL),
    "trim_ids": (jobs.trim_ids, S.TRIM_IDS_SQL),
    "parse_age": (jobs.parse_age, S.PARSE_AGE_SQL),
    "fill_customer_id": (jobs.fill_customer_id, S.FILL_CUSTOMER_ID_SQL),
    "standardize_gender": (jobs.standardize_gender_values, S.STANDARDIZE_GENDER_SQL),
    "standardize_province": (jobs.standardize_province_values, S.STANDARDIZE_PROVINCE_SQL),
    "standardize_categories": (jobs.standardize_categories, S.STANDARDIZE_CATEGORIES_SQL),
    "parse_dates": (jobs.parse_dates, S.PARSE_DATES_SQL),
    "parse_money": (jobs.parse_money_values, S.PARSE_MONEY_SQL),
    "standardize_fraud_flag": (jobs.standardize_fraud_flag_values, S.STANDARDIZE_FRAUD_FLAG_SQL),
    "standardize_province_lookup": (jobs.standardize_province_lookup, S.STANDARDIZE_PROVINCE_LOOKUP_SQL),
    "profile_raw_claims": (jobs.profile_raw_claims, S.PROFILE_RAW_CLAIMS_SQL),
    "freq_customer_id": (jobs.freq_customer_id, S.FREQ_CUSTOMER_ID_SQL),
    "freq_policy_type": (jobs.freq_policy_type, S.FREQ_POLICY_TYPE_SQL),
    "freq_claim_status": (jobs.freq_claim_status, S.FREQ_CLAIM_STATUS_SQL),
    "freq_claim_amount": (jobs.freq_claim_amount, S.FREQ_CLAIM_AMOUNT_SQL),
    "freq_province": (jobs.freq_province, S.FREQ_PROVINCE_SQL),
    "freq_gender": (jobs.freq_gender, S.FREQ_GENDER_SQL),
    "freq_age": (jobs.freq_age, S.FREQ_AGE_SQL),
    "freq_fraud_flag": (jobs.freq_fraud_flag, S.FREQ_FRAUD_FLAG_SQL),
    "freq_policy_status": (jobs.freq_policy_status, S.FREQ_POLICY_STATUS_SQL),
    "freq_province_staged": (jobs.freq_province_staged, S.FREQ_PROVINCE_STAGED_SQL),
    "cardinality_customers": (jobs.cardinality_customers, S.CARDINALITY_CUSTOMERS_SQL),
    "cardinality_policies": (jobs.cardinality_policies, S.CARDINALITY_POLICIES_SQL),
    "missing_value_profile": (jobs.missing_value_profile, S.MISSING_VALUE_PROFILE_SQL),
    "filter_blank_customer": (jobs.filter_blank_customer, S.FILTER_BLANK_CUSTOMER_SQL),
    "unknown_customer_claims": (jobs.unknown_customer_claims, S.UNKNOWN_CUSTOMER_CLAIMS_SQL),
    "unparsed_value_counts": (jobs.unparsed_value_counts, S.UNPARSED_VALUE_COUNTS_SQL),
    "unmapped_category_values": (jobs.unmapped_category_values, S.UNMAPPED_CATEGORY_VALUES_SQL),
    "file_load_summary": (jobs.file_load_summary, S.FILE_LOAD_SUMMARY_SQL),
    "late_claim_arrivals": (jobs.late_claim_arrivals, S.LATE_CLAIM_ARRIVALS_SQL),
    "total_claim_amount": (jobs.total_claim_amount, S.TOTAL_CLAIM_AMOUNT_SQL),
    "distinct_customers": (jobs.distinct_customers, S.DISTINCT_CUSTOMERS_SQL),
    "distinct_policies": (jobs.distinct_policies, S.DISTINCT_POLICIES_SQL),
    "claims_by_policy_type": (jobs.claims_by_policy_type, S.CLAIMS_BY_POLICY_TYPE_SQL),
    "clean_row_count": (jobs.clean_row_count, S.CLEAN_ROW_COUNT_SQL),
    "claims_by_status": (jobs.claims_by_status, S.CLAIMS_BY_STATUS_SQL),
    "avg_claim_by_policy_type": (jobs.avg_claim_by_policy_type, S.AVG_CLAIM_BY_POLICY_TYPE_SQL),
    "claims_by_fraud_flag": (jobs.claims_by_fraud_flag, S.CLAIMS_BY_FRAUD_FLAG_SQL),
    "claims_by_province": (jobs.claims_by_province, S.CLAIMS_BY_PROVINCE_SQL),
    "monthly_claim_trend": (jobs.monthly_claim_trend, S.MONTHLY_CLAIM_TREND_SQL),
    "top_claims": (jobs.top_claims, S.TOP_CLAIMS_SQL),
    "duplicate_claim_ids": (jobs.duplicate_claim_ids, S.DUPLICATE_CLAIM_IDS_SQL),
    "headline_kpis": (jobs.headline_kpis, S.HEADLINE_KPIS_SQL),
    "approved_claim_amount": (jobs.approved_claim_amount, S.APPROVED_CLAIM_AMOUNT_SQL),
    "approval_rate": (jobs.approval_rate, S.APPROVAL_RATE_SQL),
    "claim_value_by_policy_type": (jobs.claim_value_by_policy_type, S.CLAIM_VALUE_BY_POLICY_TYPE_SQL),
    "claim_value_by_gender": (jobs.claim_value_by_gender, S.CLAIM_VALUE_BY_GENDER_SQL),
    "risk_by_age_band": (jobs.risk_by_age_band, S.RISK_BY_AGE_BAND_SQL),
    "fraud_by_policy_type": (jobs.fraud_by_policy_type, S.FRAUD_BY_POLICY_TYPE_SQL),
    "fraud_by_province": (jobs.fraud_by_province, S.FRAUD_BY_PROVINCE_SQL),
    "premium_trend": (jobs.premium_trend, S.PREMIUM_TREND_SQL),
    "claim_seasonality": (jobs.claim_seasonality, S.CLAIM_SEASONALITY_SQL),
    "reporting_period_kpis": (jobs.reporting_period_kpis, S.REPORTING_PERIOD_KPIS_SQL),
    "customer_demographics": (jobs.customer_demographics, S.CUSTOMER_DEMOGRAPHICS_SQL),
    "claims_dashboard_facts": (jobs.claims_dashboard_facts, S.CLAIMS_DASHBOARD_FACTS_SQL),
    "claims_rollup": (jobs.claims_rollup, S.CLAIMS_ROLLUP_SQL),
    "risk_ranking": (jobs.risk_ranking, S.RISK_RANKING_SQL),
    "province_claim_surges": (jobs.province_claim_surges, S.PROVINCE_CLAIM_SURGES_SQL),
    "fraud_matrix": (jobs.fraud_matrix, S.FRAUD_MATRIX_SQL),
    "approval_rate_by_province": (jobs.approval_rate_by_province, S.APPROVAL_RATE_BY_PROVINCE_SQL),
    "customer_claim_history": (jobs.customer_claim_history, S.CUSTOMER_CLAIM_HISTORY_SQL),
    "frequent_claimants": (jobs.frequent_claimants, S.FREQUENT_CLAIMANTS_SQL),
    "policy_claim_summary": (jobs.policy_claim_summary, S.POLICY_CLAIM_SUMMARY_SQL),
    "claims_by_branch": (jobs.claims_by_branch, S.CLAIMS_BY_BRANCH_SQL),
    "resent_claim_changes": (jobs.resent_claim_changes, S.RESENT_CLAIM_CHANGES_SQL),
    "premium_to_claim_ratio": (jobs.premium_to_claim_ratio, S.PREMIUM_TO_CLAIM_RATIO_SQL),
    "incremental_clean_load": (jobs.incremental_clean_load, S.INCREMENTAL_CLEAN_LOAD_SQL),
    "current_claims": (jobs.current_claims, S.CURRENT_CLAIMS_SQL),
    "customer_master": (jobs.customer_master, S.CUSTOMER_MASTER_SQL),
    "claim_bursts": (jobs.claim_bursts, S.CLAIM_BURSTS_SQL),
    "claims_before_cover": (jobs.claims_before_cover, S.CLAIMS_BEFORE_COVER_SQL),
    "claim_development_triangle": (jobs.claim_development_triangle, S.CLAIM_DEVELOPMENT_TRIANGLE_SQL),
    "cleaning_impact": (jobs.cleaning_impact, S.CLEANING_IMPACT_SQL),
    "policy_status_history": (jobs.policy_status_history, S.POLICY_STATUS_HISTORY_SQL),
    "claims_on_inactive_policies": (jobs.claims_on_inactive_policies, S.CLAIMS_ON_INACTIVE_POLICIES_SQL),
    "field_drift": (jobs.field_drift, S.FIELD_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duck(data_dir), sql)
