"""Refresh every dashboard report table from one clean table.

The clean table is read once per report from its written files (no
de-duplication is repeated), and each report is written as its own Parquet
table in a fresh run folder, so readers of an earlier refresh are never
disturbed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from claimkit.operators import profiling, reports
from claimkit.plans.quality import audit_layer

# Report table name -> report over the clean claims.
REPORT_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "headline_kpis": reports.headline_kpis,
    "reporting_period_kpis": reports.reporting_period_kpis,
    "approval_rate": reports.approval_rate,
    "approved_claim_amount": reports.approved_claim_amount,
    "claims_by_province": reports.claims_by_province,
    "claims_by_status": lambda c: profiling.value_counts(c, "Claim_Status", name="total_claims"),
    "claims_by_fraud_flag": lambda c: profiling.value_counts(c, "Fraud_Flag", name="num_claims"),
    "claim_value_by_policy_type": reports.ranked_claim_totals,
    "claim_value_by_gender": lambda c: reports.claim_totals(c, "Gender"),
    "avg_claim_by_policy_type": reports.average_claim,
    "monthly_claim_trend": reports.monthly_claims,
    "premium_trend": reports.premium_trend,
    "claim_seasonality": reports.seasonality,
    "claims_dashboard_facts": reports.dashboard_facts,
    "claims_rollup": reports.claims_rollup,
    "fraud_by_policy_type": lambda c: reports.fraud_exposure(c, "Policy_Type"),
    "fraud_by_province": lambda c: reports.fraud_exposure(c, "Province"),
    "fraud_matrix": reports.fraud_matrix,
    "approval_rate_by_province": reports.approval_by,
    "risk_by_age_band": reports.age_band_risk,
    "customer_demographics": reports.demographics,
    "customer_claim_history": reports.customer_history,
    "policy_claim_summary": reports.policy_summary,
    "frequent_claimants": reports.frequent_claimants,
    "top_claims": reports.top_claims,
    "audit_clean": audit_layer,
}


def _write_report(spark: SparkSession, clean: DataFrame, name: str, out_dir: str) -> tuple[str, str, int]:
    path = f"{out_dir}/{name}"
    REPORT_TABLES[name](clean).write.mode("errorifexists").parquet(path)
    return name, path, spark.read.parquet(path).count()


def publish_reports(spark: SparkSession, clean: DataFrame, out_dir: str, parallel: int = 8) -> DataFrame:
    """Write every report table under `out_dir`; return one row per table
    with its location and row count.

    The reports are independent small jobs over the same clean table, so
    they are submitted from several threads at once and share the cluster
    instead of queueing one behind another."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = list(pool.map(lambda n: _write_report(spark, clean, n, out_dir), REPORT_TABLES))
    return spark.createDataFrame(written, "table_name string, path string, num_rows bigint")
