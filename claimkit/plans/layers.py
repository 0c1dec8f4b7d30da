"""The raw -> staged -> clean layers of the claims table.

staged: one row per raw row, each of the fifteen fields standardised by one
        projection (no shuffle).
clean:  distinct staged rows that pass the validity rules.  The only wide
        operation is the whole-row de-duplication, a hash aggregate over all
        fifteen columns; the validity filter reads only grouping columns, so
        it runs before the shuffle and invalid rows are never moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimkit.functions import rules
from claimkit.functions.parse import parse_date, parse_int, parse_money
from claimkit.functions.standardize import (
    fill_blank,
    standardize_fraud_flag,
    standardize_gender,
    standardize_province,
    standardize_title,
    trim_text,
)
from claimkit.operators.rows import dedupe, keep_between, keep_non_negative

STAGED_TYPES = {
    "Policy_ID": "string", "Claim_ID": "string", "Age": "int", "Customer_ID": "string",
    "Gender": "string", "Province": "string", "Policy_Type": "string",
    "Policy_Status": "string", "Claim_Status": "string", "Claim_Date": "date",
    "Join_Date": "date", "Claim_Amount": "decimal(18,2)", "Monthly_Income": "decimal(18,2)",
    "Premium_Amount": "decimal(18,2)", "Fraud_Flag": "string",
}


def staged_columns(raw: DataFrame | None = None, province: Column | None = None) -> list[Column]:
    """The fifteen staging expressions over raw claim fields, in staged order.
    `province` replaces the fixed province rule (e.g. a lookup-table join)."""
    exprs = {
        "Policy_ID": trim_text("Policy_ID"),
        "Claim_ID": trim_text("Claim_ID"),
        "Age": parse_int("Age"),
        "Customer_ID": fill_blank("Customer_ID", rules.UNKNOWN_CUSTOMER),
        "Gender": standardize_gender("Gender"),
        "Province": province if province is not None else standardize_province("Province"),
        "Policy_Type": standardize_title("Policy_Type"),
        "Policy_Status": standardize_title("Policy_Status"),
        "Claim_Status": standardize_title("Claim_Status"),
        "Claim_Date": parse_date("Claim_Date"),
        "Join_Date": parse_date("Join_Date"),
        "Claim_Amount": parse_money("Claim_Amount"),
        "Monthly_Income": parse_money("Monthly_Income"),
        "Premium_Amount": parse_money("Premium_Amount"),
        "Fraud_Flag": standardize_fraud_flag("Fraud_Flag"),
    }
    return [exprs[name].cast(STAGED_TYPES[name]).alias(name) for name in rules.CLAIM_FIELDS]


def stage_claims(raw: DataFrame, keep=(), province: Column | None = None) -> DataFrame:
    """Standardise every raw claim row; one staged row per raw row.

    `keep` carries extra raw columns (names or Columns, for example load
    columns) through unchanged after the fifteen staged ones."""
    return raw.select(*staged_columns(raw, province),
                      *[F.col(k) if isinstance(k, str) else k for k in keep])


def validity_rules() -> dict[str, Column]:
    """Rule name -> Column that is True when a staged row breaks the rule."""
    def bad_amount(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) < 0)
    age = F.col("Age")
    return {
        "bad_age": age.isNull() | (age < rules.MIN_AGE) | (age > rules.MAX_AGE),
        "bad_claim_amount": bad_amount("Claim_Amount"),
        "bad_premium_amount": bad_amount("Premium_Amount"),
        "bad_monthly_income": bad_amount("Monthly_Income"),
    }


def is_valid() -> Column:
    """True when a staged row passes every validity rule (never NULL)."""
    ok = F.col("Age").between(rules.MIN_AGE, rules.MAX_AGE)
    for name in rules.MONEY_FIELDS:
        ok = ok & (F.col(name) >= 0)
    return F.coalesce(ok, F.lit(False))


def parsed_once(staged: DataFrame) -> DataFrame:
    """The same rows, for a filter to follow.

    Spark moves a filter on computed columns before the projection and computes
    them again there, which takes longer than all of staging.  It does not
    move one before a generator."""
    return staged.select(F.inline(F.array(F.struct(*staged.columns))))


def keep_valid(staged: DataFrame) -> DataFrame:
    """Rows with an age in range and every amount present and non-negative."""
    return keep_non_negative(keep_between(parsed_once(staged), "Age", rules.MIN_AGE, rules.MAX_AGE),
                             rules.MONEY_FIELDS)


def clean_claims(staged: DataFrame) -> DataFrame:
    """Distinct valid staged rows over all fifteen columns (NULL equals NULL).

    The filter reads only columns that are part of the de-duplication key,
    so filtering before de-duplicating gives the same rows and shuffles only
    valid ones.  Nothing is repaired."""
    return dedupe(keep_valid(staged.select(*rules.CLAIM_FIELDS)))


def first_loads(feed: DataFrame) -> DataFrame:
    """The clean claims of `feed`, each with the load it first came in: the
    smallest loaded_at, then source_file, of the rows that stage to it.

    Spark sorts rows by the grouping columns for this.  A hash in front of them
    decides nearly every comparison alone."""
    staged = keep_valid(stage_claims(feed, keep=("loaded_at", "source_file")))
    first = F.min(F.struct("loaded_at", "source_file")).alias("_first")
    return (staged.groupBy(F.xxhash64(*rules.CLAIM_FIELDS), *rules.CLAIM_FIELDS).agg(first)
            .select(*rules.CLAIM_FIELDS, F.col("_first.loaded_at").alias("first_loaded_at"),
                    F.col("_first.source_file").alias("first_source_file")))


def rejected_claims(staged: DataFrame) -> DataFrame:
    """Distinct staged rows that fail validation, with one flag per rule."""
    checks = validity_rules()
    distinct = dedupe(parsed_once(staged.select(*rules.CLAIM_FIELDS)).filter(~is_valid()))
    return distinct.select(*rules.CLAIM_FIELDS, *[c.alias(n) for n, c in checks.items()])


def combined_claims(sources: dict[str, DataFrame]) -> DataFrame:
    """Distinct valid claims over several raw sources, with one count column per
    source: how many of its raw rows standardise to the claim."""
    raw = [rows.select(*rules.CLAIM_FIELDS, *[F.lit(int(name == count)).cast("long").alias(count) for count in sources])
           for name, rows in sources.items()]
    staged = keep_valid(stage_claims(reduce(DataFrame.unionByName, raw), keep=tuple(sources)))
    return staged.groupBy(*rules.CLAIM_FIELDS).agg(*[F.sum(count).alias(count) for count in sources])


def register_views(raw: DataFrame, prefix: str = "", clean: DataFrame | None = None) -> dict[str, DataFrame]:
    """Create or replace session views `<prefix>raw`, `<prefix>staged`,
    `<prefix>clean` and `<prefix>rejected` so the layers can be queried with
    spark.sql.  Views are lazy: each query re-plans from the raw source.  Give
    `clean` when the clean claims are already written."""
    staged = stage_claims(raw)
    layers = {"raw": raw, "staged": staged, "clean": clean if clean is not None else clean_claims(staged),
              "rejected": rejected_claims(staged)}
    for name, df in layers.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return layers
