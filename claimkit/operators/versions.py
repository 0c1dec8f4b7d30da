"""What claims that come in several times say over time.

Each function takes clean claims with their first load (first_loaded_at,
first_source_file), one row per version of a claim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimkit.functions import rules

LOAD = ("first_loaded_at", "first_source_file")


def has_id(column: str) -> Column:
    """True when an id is neither NULL nor empty."""
    return F.coalesce(F.col(column), F.lit("")) != ""


def latest_versions(versions: DataFrame) -> DataFrame:
    """One current row per claim, with the number of its versions.

    The version loaded last stays; of several, the one from the greatest file
    name, then the greatest in the order of the claim fields (NULL lowest).
    Rows without a claim id cannot be matched, so all of them stay."""
    newest = F.max(F.struct(*LOAD, *rules.CLAIM_FIELDS)).alias("newest")
    known = versions.filter(has_id("Claim_ID")).groupBy("Claim_ID").agg(newest, F.count("*").alias("n_versions"))
    columns = (*rules.CLAIM_FIELDS, *LOAD)
    return (known.select(*[F.col(f"newest.{c}").alias(c) for c in columns], "n_versions")
            .unionByName(versions.filter(~has_id("Claim_ID")).select(*columns, F.lit(1).cast("long").alias("n_versions"))))


def development(versions: DataFrame) -> DataFrame:
    """How each claim month grew with every calendar month after it: new claims
    and value, their running totals, and the share reported so far."""
    def months(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    claims = (versions.filter(F.col("Claim_Date").isNotNull())
              .groupBy(F.date_format("Claim_Date", "yyyy-MM").alias("claim_month"),
                       (months(F.col("first_loaded_at")) - months(F.col("Claim_Date"))).cast("int").alias("dev_month"))
              .agg(F.count("*").alias("new_claims"), F.sum("Claim_Amount").cast("decimal(28,2)").alias("new_amount")))
    month = Window.partitionBy("claim_month")
    so_far = month.orderBy("dev_month")
    to_date = F.sum("new_claims").over(so_far)
    return claims.select("*", to_date.alias("claims_to_date"),
                         F.sum("new_amount").over(so_far).cast("decimal(28,2)").alias("amount_to_date"),
                         (to_date / F.sum("new_claims").over(month)).alias("reported_share"))


def status_periods(versions: DataFrame) -> DataFrame:
    """Each policy's status over time: one row per longest run of reports of
    the same status, ending where the next one begins.

    When reports of one load disagree, the status on most of them counts, then
    the smallest.  A policy has at most one report per load time after that,
    however many claims it has, which bounds the work per policy.  All steps
    after the counts share one shuffle by policy and one sort."""
    votes = (versions.filter(has_id("Policy_ID") & (F.col("Policy_Status") != rules.UNKNOWN))
             .groupBy("Policy_ID", "first_loaded_at", "Policy_Status").agg(F.count("*").alias("n")))
    load = Window.partitionBy("Policy_ID", "first_loaded_at").orderBy(F.desc("n"), "Policy_Status")
    reports = (votes.repartition("Policy_ID").withColumn("place", F.row_number().over(load)).filter("place = 1")
               .select("Policy_ID", "first_loaded_at", "Policy_Status"))
    policy = Window.partitionBy("Policy_ID").orderBy("first_loaded_at")
    changed = ~F.col("Policy_Status").eqNullSafe(F.lag("Policy_Status").over(policy))
    starts = reports.withColumn("changed", changed).filter("changed").withColumnRenamed("first_loaded_at", "valid_from")
    return starts.select("Policy_ID", "valid_from",
                         F.lead("valid_from").over(Window.partitionBy("Policy_ID").orderBy("valid_from")).alias("valid_to"),
                         "Policy_Status")
