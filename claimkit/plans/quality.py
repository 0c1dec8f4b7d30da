"""Data-quality views of the raw and staged claims: audits, per-file load
summaries, late arrivals and values that failed to parse or map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.functions import rules
from claimkit.functions.parse import parse_date, parse_int, parse_money
from claimkit.functions.standardize import (
    is_blank,
    is_known_fraud_flag,
    is_known_gender,
    is_known_province,
    standardize_fraud_flag,
    standardize_gender,
    standardize_province,
)
from claimkit.operators.profiling import audit, field_value_counts
from claimkit.operators.rows import row_fingerprint
from claimkit.plans.layers import is_valid, stage_claims


def audit_rules() -> dict[str, Column]:
    """The nine rule-violation counts, in report order.  Null_Customer_ID
    counts the blank-customer sentinel, not NULL."""
    age = F.col("Age")
    out: dict[str, Column] = {
        "Null_Age": age.isNull(),
        "Invalid_Age": (age < rules.MIN_AGE) | (age > rules.MAX_AGE),
        "Null_Customer_ID": F.col("Customer_ID") == F.lit(rules.UNKNOWN_CUSTOMER),
    }
    for name in ("Premium_Amount", "Monthly_Income", "Claim_Amount"):
        out[f"Null_{name}"] = F.col(name).isNull()
        out[f"Negative_{name}"] = F.col(name) < 0
    return out


def audit_layer(df: DataFrame) -> DataFrame:
    """One row of the nine violation counts over a staged or clean table."""
    return audit(df, audit_rules())


MISSING_PROFILE = {
    "missing_customerid": "Customer_ID", "missing_policy_id": "Policy_ID",
    "missing_policy_type": "Policy_Type", "missing_claim_status": "Claim_Status",
    "missing_claim_amount": "Claim_Amount", "missing_premium_amount": "Premium_Amount",
    "missing_fraud_flag": "Fraud_Flag", "missing_province": "Province",
    "missing_gender": "Gender", "missing_Age": "Age",
}


def file_load_summary(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows, rows passing validation and the
    parsed claim-date range.

    One aggregation keyed by file.  Distinct rows are counted on a 128-bit
    fingerprint of the fifteen raw fields (NULL positions included), so the
    distinct step shuffles 16 bytes per row instead of the rows themselves."""
    staged = stage_claims(raw, keep=("source_file", "load_id", "loaded_at",
                                     row_fingerprint(rules.CLAIM_FIELDS).alias("_fp")))
    return (staged.groupBy("source_file").agg(
        F.min("load_id").alias("load_id"), F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("_fp").alias("distinct_rows"),
        F.count_if(is_valid()).alias("valid_rows"),
        F.min("Claim_Date").alias("min_claim_date"), F.max("Claim_Date").alias("max_claim_date")))


def late_claim_arrivals(raw: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per load month: rows, rows with a parsed claim date, rows loaded more
    than `threshold_days` after their claim date and the largest lag."""
    lag = F.datediff(F.to_date("loaded_at"), parse_date("Claim_Date"))
    return (raw.select(F.date_format("loaded_at", "yyyy-MM").alias("load_month"), lag.alias("lag"))
            .groupBy("load_month").agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count("lag").alias("dated_rows"),
                F.count_if(F.col("lag") > threshold_days).alias("late_rows"),
                F.max("lag").cast("int").alias("max_lag_days")))


def unparsed_values(raw: DataFrame) -> DataFrame:
    """Per field and raw text: present values that fail their parser."""
    parsers = {
        "Age": parse_int, "Claim_Date": parse_date, "Join_Date": parse_date,
        "Claim_Amount": parse_money, "Monthly_Income": parse_money, "Premium_Amount": parse_money,
    }
    pairs = raw.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"),
                 (~is_blank(f) & fn(f).isNull()).alias("bad"))
        for f, fn in parsers.items()])))
    return pairs.filter("bad").groupBy("field", "raw").agg(F.count(F.lit(1)).alias("cnt"))


def unmapped_categories(raw: DataFrame) -> DataFrame:
    """Per field and raw text: present Gender, Province and Fraud_Flag values
    that match no listed spelling, with the fallback they were given."""
    checks = {
        "Gender": (is_known_gender, standardize_gender),
        "Province": (is_known_province, standardize_province),
        "Fraud_Flag": (is_known_fraud_flag, standardize_fraud_flag),
    }
    pairs = raw.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"), std(f).alias("value"),
                 (~is_blank(f) & ~known(f)).alias("unmapped"))
        for f, (known, std) in checks.items()])))
    return (pairs.filter("unmapped").groupBy("field", "raw")
            .agg(F.first("value").alias("value"), F.count(F.lit(1)).alias("cnt")))


def raw_profile(raw: DataFrame) -> DataFrame:
    """(field, exact raw value, rows) for all fifteen claim fields."""
    return field_value_counts(raw, rules.CLAIM_FIELDS)


def branch_code(source_file: str = "source_file") -> Column:
    """The sending branch: the code after the last '_' of the file name."""
    return F.regexp_extract(F.col(source_file), r"_([^_/]+)\.[A-Za-z]+\z", 1)


def branch_quality(raw: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per sending branch: files, rows, rows passing validation, rows with
    a present but unreadable claim date, and rows loaded late."""
    staged = stage_claims(raw, keep=("source_file", "loaded_at",
                                     F.col("Claim_Date").alias("_raw_claim_date")))
    lag = F.datediff(F.to_date("loaded_at"), F.col("Claim_Date"))
    return staged.groupBy(branch_code().alias("branch")).agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_valid()).alias("valid_rows"),
        F.count_if(~is_blank("_raw_claim_date") & F.col("Claim_Date").isNull()).alias("unparsed_claim_dates"),
        F.count_if(lag > threshold_days).alias("late_rows"),
    ).withColumn("valid_share", F.col("valid_rows") / F.col("raw_rows"))


def claim_lag_distribution(first_loads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days from claim date to first load per sending branch and policy type:
    rows, approximate median, 90th and 99th percentile and the maximum.

    `first_loads` are clean rows with their first load (see
    plans.incremental.first_loads); rows without a claim date are left out.
    The quantiles are mergeable sketches, so a branch or type holding most
    rows costs no more than any other."""
    lag = F.datediff(F.to_date("first_loaded_at"), F.col("Claim_Date"))
    rows = (first_loads.filter(F.col("Claim_Date").isNotNull())
            .select(branch_code("first_source_file").alias("branch"), "Policy_Type", lag.alias("lag_days")))
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("branch", "Policy_Type")
            .agg(F.count(F.lit(1)).alias("dated_claims"), q.alias("_q"), F.max("lag_days").alias("max_lag_days"))
            .select("branch", "Policy_Type", "dated_claims",
                    F.col("_q")[0].alias("p50_lag_days"), F.col("_q")[1].alias("p90_lag_days"),
                    F.col("_q")[2].alias("p99_lag_days"), "max_lag_days"))


_IMPACT = """
WITH staged_row AS (
  SELECT {fields}, count(*) AS copies, sum(Claim_Amount) AS amount FROM {staged} GROUP BY {fields}
), staged AS (
  SELECT Province, sum(copies) AS staged_rows, sum(copies - 1) AS repeated_rows, sum(amount) AS amount
  FROM staged_row GROUP BY Province
), invalid AS (
  SELECT Province, count(*) AS invalid_rows FROM {rejected} GROUP BY Province
), clean AS (
  SELECT Province, count(*) AS clean_rows, sum(Claim_Amount) AS amount FROM {clean} GROUP BY Province
)
SELECT Province, staged_rows, repeated_rows, coalesce(invalid_rows, 0) AS invalid_rows,
       coalesce(clean_rows, 0) AS clean_rows,
       CAST(coalesce(staged.amount, 0) AS DECIMAL(28, 2)) AS staged_amount,
       CAST(coalesce(clean.amount, 0) AS DECIMAL(28, 2)) AS clean_amount,
       CAST(coalesce(clean_rows, 0) AS DOUBLE) / staged_rows AS kept_share
FROM staged LEFT JOIN invalid USING (Province) LEFT JOIN clean USING (Province)
"""


def cleaning_impact(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Per province, the rows and value of the staged and the clean layer and
    how many rows were repeated or invalid, from the views of the layers (see
    `register_views`).  Every staged row is repeated, invalid or clean."""
    return spark.sql(_IMPACT.format(fields=", ".join(rules.CLAIM_FIELDS),
                                    **{v: f"{prefix}{v}" for v in ("staged", "clean", "rejected")}))
