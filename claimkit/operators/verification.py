"""Findings for claims verification: claims that were paid or filed when they
should not have been."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimkit.functions import rules
from claimkit.operators.versions import has_id

APPROVED = "Claim_Status = 'Approved'"
CLAIM = ("Claim_ID", "Policy_ID", "Customer_ID", "Claim_Date")
FINDINGS = ("flagged_fraud", "before_cover", "inactive_policy", "in_burst", "double_claim")


def known_customer() -> Column:
    return has_id("Customer_ID") & (F.col("Customer_ID") != rules.UNKNOWN_CUSTOMER)


def claim_bursts(claims: DataFrame, days: int = 7) -> DataFrame:
    """Runs of two or more claims of one customer, each at most `days` days
    after the one before, with their number, policies, value and fraud.

    Claims of one day and policy are counted together first, so a customer
    with very many claims brings one row per day and policy to the sessions."""
    daily = (claims.filter(known_customer() & F.col("Claim_Date").isNotNull())
             .groupBy("Customer_ID", "Claim_Date", F.nullif("Policy_ID", F.lit("")).alias("Policy_ID"))
             .agg(F.count("*").alias("n"), F.sum("Claim_Amount").alias("amount"),
                  F.count_if(F.col("Fraud_Flag") == "Yes").alias("fraud")))
    # A session ends where its gap does; the extra hour lets a claim that
    # comes exactly `days` days later still belong to it.
    session = F.session_window(F.col("Claim_Date").cast("timestamp_ntz"), f"{days * 24 + 1} hours")
    return (daily.groupBy("Customer_ID", session)
            .agg(F.min("Claim_Date").alias("burst_start"), F.max("Claim_Date").alias("burst_end"),
                 F.sum("n").alias("num_claims"), F.count_distinct("Policy_ID").alias("num_policies"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_claim_amount"), F.sum("fraud").alias("fraud_claims"))
            .filter("num_claims >= 2").drop("session_window"))


def cover_starts(claims: DataFrame) -> DataFrame:
    """First day of cover (earliest Join_Date) of every policy that has an
    approved claim dated before it.

    Both dates come from one aggregate, so policies without a finding never
    reach the join with the claims."""
    return (claims.filter(has_id("Policy_ID")).groupBy("Policy_ID")
            .agg(F.min("Join_Date").alias("policy_start"), F.min(F.when(F.expr(APPROVED), F.col("Claim_Date"))).alias("first_claim"))
            .filter(F.col("first_claim") < F.col("policy_start")).select("Policy_ID", "policy_start"))


def before_cover(claims: DataFrame, starts: DataFrame) -> DataFrame:
    """Approved claims dated before the first day of their policy's cover.

    Give `starts` as a written table (see `cover_starts`): Spark then knows its
    size and either sends it to the claims or splits the claims of a policy
    that holds much of the table."""
    return (claims.filter(APPROVED).join(starts, "Policy_ID").filter(F.col("Claim_Date") < F.col("policy_start"))
            .select(*CLAIM, "policy_start", F.date_diff("policy_start", "Claim_Date").alias("days_before_start"), "Claim_Amount"))


def on_inactive_policies(claims: DataFrame, periods: DataFrame) -> DataFrame:
    """Approved claims on policies whose last status known on the claim date
    was not Active.

    The status is looked up once per policy and claim date, so a policy is at
    most a row per calendar day there, and its claims are joined by day."""
    approved = claims.filter(APPROVED).filter(has_id("Policy_ID") & F.col("Claim_Date").isNotNull())
    known = periods.select("Policy_ID", F.col("valid_from").cast("date").alias("Claim_Date"),
                           F.struct("valid_from", "Policy_Status").alias("known"))
    days = approved.select("Policy_ID", "Claim_Date").distinct().withColumn("known", F.lit(None).cast(known.schema["known"].dataType))
    # Within a day, reports come before claims: what was known at its end counts.
    order = Window.partitionBy("Policy_ID").orderBy("Claim_Date", F.col("known").asc_nulls_last())
    judged = (days.unionByName(known).withColumn("then", F.last("known", ignorenulls=True).over(order))
              .filter(F.col("known").isNull() & (F.col("then.Policy_Status") != "Active"))
              .select("Policy_ID", "Claim_Date", F.col("then.Policy_Status").alias("status_then"),
                      F.col("then.valid_from").alias("status_since")))
    return approved.join(judged, ["Policy_ID", "Claim_Date"]).select(*CLAIM, "status_then", "status_since", "Claim_Amount")


def possible_doubles(claims: DataFrame) -> DataFrame:
    """Claims of known customers that share customer and amount with another:
    the only ones that `double_claims` can pair, usually a small part."""
    rows = (claims.filter(known_customer() & (F.col("Claim_Amount") > 0))
            .select("Customer_ID", "Claim_Amount", "Claim_Date", "Claim_ID").distinct())
    shared = rows.groupBy("Customer_ID", "Claim_Amount").count().filter("count > 1")
    return rows.join(shared, ["Customer_ID", "Claim_Amount"], "left_semi")


def double_claims(claims: DataFrame) -> DataFrame:
    """Pairs of claim numbers that seem to be one claim: same customer and
    amount, the same date or none on either, and different numbers or one
    missing.  `id_edits` counts the characters between the two numbers.

    Pairs are joined by customer, amount and date; only claims without a date
    are compared with all of the same customer and amount.  Give large tables
    as the written rows of `possible_doubles`, since each join reads them anew."""
    rows = (claims.filter(known_customer() & (F.col("Claim_Amount") > 0))
            .select("Customer_ID", "Claim_Amount", "Claim_Date", F.nullif("Claim_ID", F.lit("")).alias("Claim_ID")).distinct())
    first = rows.filter(F.col("Claim_ID").isNotNull())
    second = rows.withColumnRenamed("Claim_ID", "copy_id")
    dated = F.col("Claim_Date").isNotNull()
    same = ["Customer_ID", "Claim_Amount"]
    pairs = [first.join(second, [*same, "Claim_Date"]), first.filter(~dated).join(second.drop("Claim_Date"), same),
             first.filter(dated).drop("Claim_Date").join(second.filter(~dated), same)]
    columns = ("Claim_ID", "copy_id", *same)
    found = pairs[0].select(*columns).union(pairs[1].select(*columns)).union(pairs[2].select(*columns))
    return (found.filter(F.col("copy_id").isNull() | (F.col("Claim_ID") < F.col("copy_id"))).distinct()
            .select("Claim_ID", "copy_id", "Customer_ID", "Claim_Amount", F.levenshtein("Claim_ID", "copy_id").alias("id_edits")))


def work_list(claims: DataFrame, before: DataFrame, inactive: DataFrame, bursts: DataFrame, doubles: DataFrame,
              surges: DataFrame) -> DataFrame:
    """Every current claim with at least one finding, and how unusual its
    province's month was.

    Findings come as the results of the functions above.  They meet by claim
    number, which is unique here.  A burst counts for its customer's claims day
    by day; it has at most eight days for each of its claims."""
    claims = claims.filter(has_id("Claim_ID"))
    days = bursts.select("Customer_ID", F.explode(F.sequence("burst_start", "burst_end")).alias("Claim_Date"))
    ids = (claims.filter("Fraud_Flag = 'Yes'"), before, inactive, claims.join(days, ["Customer_ID", "Claim_Date"]),
           doubles.select(F.explode(F.array("Claim_ID", "copy_id")).alias("Claim_ID")))
    each = [rows.select("Claim_ID", F.lit(name).alias("finding")) for name, rows in zip(FINDINGS, ids)]
    found = (reduce(DataFrame.union, each).groupBy("Claim_ID")
             .agg(*[F.bool_or(F.col("finding") == name).alias(name) for name in FINDINGS]))
    month = surges.select(F.col("Province").alias("of"), "claim_month", "surge_ratio")
    same_month = F.col("Province").eqNullSafe(F.col("of")) & (F.date_format("Claim_Date", "yyyy-MM") == F.col("claim_month"))
    return claims.join(found, "Claim_ID").join(month, same_month, "left").select(
        "Claim_ID", "Policy_ID", "Customer_ID", "Province", "Claim_Status", "Claim_Date", "Claim_Amount", *FINDINGS,
        sum(F.col(name).cast("int") for name in FINDINGS).alias("n_findings"), "surge_ratio")
