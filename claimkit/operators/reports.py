"""Claims, fraud and customer reports over the clean claims table.

Every report is one grouped aggregation with map-side combining; group keys
are low-cardinality labels (province, type, status, month) except the
customer and policy reports, whose hot keys (a group policy, the unknown
customer) are absorbed by partial aggregation before the shuffle.
Windows only ever run over the small aggregated result.

Conventions: approved means Claim_Status = 'Approved'; fraud means
Fraud_Flag = 'Yes'; a rate's denominator is every claim in the group.
Money sums are exact decimal(28,2); counts are bigint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimkit.functions import rules
from claimkit.operators.rows import positions, top_k

MONEY_SUM = "decimal(28,2)"


def approved() -> Column:
    return F.col("Claim_Status") == F.lit(rules.APPROVED)


def fraud() -> Column:
    return F.col("Fraud_Flag") == F.lit(rules.FRAUD)


def total(c: str = "Claim_Amount") -> Column:
    """Exact decimal sum (NULL over no rows)."""
    return F.sum(c).cast(MONEY_SUM)


def total_where(cond: Column, c: str = "Claim_Amount") -> Column:
    """Exact sum over rows meeting `cond`; 0.00 when none do."""
    return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast(MONEY_SUM)


def rate(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rounded_mean(c: str) -> Column:
    """Exact mean rounded half up to 6 places, then to 2 (decimal(19,2))."""
    return F.round(F.avg(c), 2).cast("decimal(19,2)")


def claim_month(c: str = "Claim_Date") -> Column:
    """'yyyy-MM' of a date, NULL for NULL."""
    return F.date_format(F.col(c), "yyyy-MM")


def age_band(c: str = "Age", bands: Sequence[tuple[str, int, int]] = rules.AGE_BANDS) -> Column:
    """Label of the inclusive band holding the age; NULL outside all bands."""
    out = F.lit(None).cast("string")
    for label, low, high in reversed(bands):
        out = F.when(F.col(c).between(low, high), F.lit(label)).otherwise(out)
    return out


def in_period(clean: DataFrame, start: str = rules.PERIOD_START, end: str = rules.PERIOD_END,
              column: str = "Claim_Date") -> DataFrame:
    """Rows whose date lies in [start, end]; NULL dates are left out."""
    return clean.filter(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


# --- single figures -------------------------------------------------------

def total_claim_amount(clean: DataFrame) -> DataFrame:
    return clean.agg(total().alias("Total_Claim_Amount"))


def headline_kpis(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("num_claims"),
        F.count_distinct("Customer_ID").alias("num_customers"),
        total().alias("total_claim_amount"),
        F.count_if(fraud()).alias("fraud_claims"),
    )


def approved_claim_amount(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count_if(approved()).alias("approved_claims"),
        F.sum(F.when(approved(), F.col("Claim_Amount"))).cast(MONEY_SUM).alias("approved_claim_amount"),
    )


def approval_rate(clean: DataFrame) -> DataFrame:
    return (clean.agg(F.count(F.lit(1)).alias("num_claims"),
                      F.count_if(approved()).alias("approved_claims"))
            .withColumn("approval_rate", rate(F.col("approved_claims"), F.col("num_claims"))))


def reporting_period_kpis(clean: DataFrame, start: str = rules.PERIOD_START,
                          end: str = rules.PERIOD_END) -> DataFrame:
    rows = in_period(clean, start, end)
    out = rows.agg(
        F.count(F.lit(1)).alias("num_claims"),
        F.count_distinct("Customer_ID").alias("num_customers"),
        total().alias("total_claim_amount"),
        F.sum(F.when(approved(), F.col("Claim_Amount"))).cast(MONEY_SUM).alias("approved_claim_amount"),
        F.count_if(approved()).alias("_approved"),
        F.count_if(fraud()).alias("fraud_claims"),
    )
    return out.select(
        F.lit(start).cast("date").alias("period_start"), F.lit(end).cast("date").alias("period_end"),
        "num_claims", "num_customers", "total_claim_amount", "approved_claim_amount",
        rate(F.col("_approved"), F.col("num_claims")).alias("approval_rate"), "fraud_claims")


# --- grouped reports ------------------------------------------------------

def claim_totals(clean: DataFrame, by: str, count_name: str = "Claim_Count",
                 amount_name: str = "Total_Claim_Amount") -> DataFrame:
    """Claims and exact claim value per group."""
    return clean.groupBy(by).agg(F.count(F.lit(1)).alias(count_name), total().alias(amount_name))


def claims_by_province(clean: DataFrame) -> DataFrame:
    return claim_totals(clean, "Province").orderBy(F.col("Claim_Count").desc(), "Province")


def average_claim(clean: DataFrame, by: str = "Policy_Type") -> DataFrame:
    return (clean.groupBy(by).agg(rounded_mean("Claim_Amount").alias("Avg_Claim_Amount"))
            .orderBy(F.col("Avg_Claim_Amount").desc(), by))


def monthly_claims(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(claim_month().alias("claim_month"))
            .agg(F.count(F.lit(1)).alias("num_claims"))
            .orderBy(F.col("claim_month").asc_nulls_first()))


def ranked_claim_totals(clean: DataFrame, by: str = "Policy_Type") -> DataFrame:
    """Claim count and value per group, each ranked (ties share a rank).

    For low-cardinality keys such as the policy type (a fixed list after
    staging): the rank windows see one row per group, in one task."""
    totals = claim_totals(clean, by)
    return totals.select(
        by, "Claim_Count", "Total_Claim_Amount",
        F.rank().over(Window.orderBy(F.col("Claim_Count").desc())).alias("count_rank"),
        F.rank().over(Window.orderBy(F.col("Total_Claim_Amount").desc())).alias("value_rank"),
    )


def age_band_risk(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(age_band().alias("age_band"))
            .agg(F.count(F.lit(1)).alias("num_claims"), total().alias("total_claim_amount"),
                 F.count_if(fraud()).alias("fraud_claims"))
            .withColumn("fraud_rate", rate(F.col("fraud_claims"), F.col("num_claims"))))


def fraud_exposure(clean: DataFrame, by: str) -> DataFrame:
    """Fraud count, value, rate and share of all fraud per group.

    The share's denominator is one number (all fraud claims), computed by
    its own global aggregate before the report is planned.  A window over
    all groups would put every group in one task, and free-text province
    notes make the number of groups grow with the data."""
    all_fraud = clean.agg(F.count_if(fraud())).first()[0]
    per = clean.groupBy(by).agg(
        F.count(F.lit(1)).alias("num_claims"),
        F.count_if(fraud()).alias("fraud_claims"),
        total_where(fraud()).alias("fraud_amount"),
    )
    return per.select(
        by, "num_claims", "fraud_claims", "fraud_amount",
        rate(F.col("fraud_claims"), F.col("num_claims")).alias("fraud_rate"),
        rate(F.col("fraud_claims"), F.lit(all_fraud)).alias("fraud_share"),
    )


def premium_trend(clean: DataFrame, date: str = "Claim_Date") -> DataFrame:
    return (clean.groupBy(claim_month(date).alias("claim_month"))
            .agg(F.count(F.lit(1)).alias("num_claims"),
                 total("Premium_Amount").alias("total_premium"),
                 rounded_mean("Premium_Amount").alias("avg_premium"))
            .orderBy(F.col("claim_month").asc_nulls_first()))


def seasonality(clean: DataFrame, start: str = rules.PERIOD_START, end: str = rules.PERIOD_END) -> DataFrame:
    per = (in_period(clean, start, end).groupBy(F.month("Claim_Date").alias("month"))
           .agg(F.count(F.lit(1)).alias("num_claims"), total().alias("total_claim_amount")))
    # At most twelve rows reach this window.
    return per.withColumn("share", rate(F.col("num_claims"), F.sum("num_claims").over(Window.partitionBy())))


def demographics(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Gender", age_band().alias("age_band")).agg(
        F.count_distinct("Customer_ID").alias("num_customers"),
        F.count(F.lit(1)).alias("num_claims"),
        total().alias("total_claim_amount"))


def dashboard_facts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(claim_month().alias("claim_month"), "Province", "Policy_Type").agg(
        F.count(F.lit(1)).alias("num_claims"),
        total().alias("total_claim_amount"),
        F.count_if(approved()).alias("approved_claims"),
        total_where(approved()).alias("approved_amount"),
        F.count_if(fraud()).alias("fraud_claims"),
        total_where(fraud()).alias("fraud_amount"))


def claims_rollup(clean: DataFrame) -> DataFrame:
    """Counts and values per (Province, Policy_Type), per Province, per
    Policy_Type and overall.

    Claims are first summed per pair, so that the grouping sets repeat a few
    sums and not every claim.  The overall row comes from a global
    aggregate, which gives one row also when there are no claims.  Staged
    Province and Policy_Type are never NULL, so a NULL key only marks a
    subtotal; `grouping_id` names the level."""
    pairs = clean.groupBy("Province", "Policy_Type").agg(F.count(F.lit(1)).alias("n"), total().alias("amount"))
    sums = [F.coalesce(F.sum("n"), F.lit(0)).alias("num_claims"), total("amount").alias("total_claim_amount")]
    level = F.when(F.col("_g") == 0, "province_type").when(F.col("_g") == 1, "province").otherwise("type")
    parts = (pairs.cube("Province", "Policy_Type").agg(F.grouping_id().alias("_g"), *sums).filter("_g < 3")
             .select(level.alias("level"), "Province", "Policy_Type", "num_claims", "total_claim_amount"))
    nothing = F.lit(None).cast("string")
    return parts.unionByName(pairs.agg(*sums).select(
        F.lit("all").alias("level"), nothing.alias("Province"), nothing.alias("Policy_Type"),
        "num_claims", "total_claim_amount"))


def risk_ranking(clean: DataFrame) -> DataFrame:
    """Every policy type, province, age band and gender with its position in
    its dimension by claims, value and fraud; ties share a position.

    One aggregate over all four keys together feeds the four dimensions, so
    claims are read once; the positions are ranked over the few segments."""
    keys = {"Policy_Type": F.col("Policy_Type"), "Province": F.col("Province"), "age_band": age_band(), "Gender": F.col("Gender")}
    cells = clean.groupBy(*[k.alias(n) for n, k in keys.items()]).agg(
        F.count(F.lit(1)).alias("n"), total().alias("amount"), F.count_if(fraud()).alias("frauds"))
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(n).alias("segment")) for n in keys]))
    segments = cells.select("n", "amount", "frauds", each).groupBy("dimension", "segment").agg(
        F.sum("n").alias("num_claims"), total("amount").alias("total_claim_amount"), F.sum("frauds").alias("fraud_claims"))
    return positions(segments, "dimension", {
        "claims_position": "num_claims", "value_position": "total_claim_amount", "fraud_position": "fraud_claims"})


def province_surges(clean: DataFrame, months: int = 12) -> DataFrame:
    """Claims per province and month against the monthly mean of the `months`
    calendar months before, to find surges such as those after floods."""
    dated = clean.filter(F.col("Claim_Date").isNotNull())
    number = (F.year("Claim_Date") * 12 + F.month("Claim_Date")).alias("month_no")
    per = dated.groupBy("Province", claim_month().alias("claim_month"), number).agg(
        F.count(F.lit(1)).alias("num_claims"), total().alias("total_claim_amount"))
    by = Window.partitionBy("Province").orderBy("month_no")
    before = F.coalesce(F.sum("num_claims").over(by.rangeBetween(-months, -1)), F.lit(0))
    first = F.min("month_no").over(Window.partitionBy("Province"))
    baseline = F.when(F.col("month_no") - first >= months, before.cast("double") / months)
    return (per.withColumn("baseline_claims", baseline)
            .select("Province", "claim_month", "num_claims", "total_claim_amount", "baseline_claims",
                    rate(F.col("num_claims"), F.col("baseline_claims")).alias("surge_ratio")))


def fraud_matrix(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("Province", "Policy_Type")
            .agg(F.count(F.lit(1)).alias("num_claims"), F.count_if(fraud()).alias("fraud_claims"))
            .withColumn("fraud_rate", rate(F.col("fraud_claims"), F.col("num_claims"))))


def approval_by(clean: DataFrame, by: str = "Province") -> DataFrame:
    return (clean.groupBy(by).agg(F.count(F.lit(1)).alias("num_claims"),
                                  F.count_if(approved()).alias("approved_claims"),
                                  total_where(approved()).alias("approved_amount"))
            .select(by, "num_claims", "approved_claims",
                    rate(F.col("approved_claims"), F.col("num_claims")).alias("approval_rate"),
                    "approved_amount"))


def customer_history(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("num_claims"),
        F.count_distinct("Policy_ID").alias("num_policies"),
        total().alias("total_claim_amount"),
        F.count_if(fraud()).alias("fraud_claims"),
        F.min("Claim_Date").alias("first_claim_date"),
        F.max("Claim_Date").alias("last_claim_date"))


def frequent_claimants(clean: DataFrame, k: int = 20) -> DataFrame:
    per = (clean.filter(F.col("Customer_ID").isNotNull()
                        & ~F.col("Customer_ID").isin(rules.UNKNOWN_CUSTOMER, ""))
           .groupBy("Customer_ID")
           .agg(F.count(F.lit(1)).alias("num_claims"), total().alias("total_claim_amount")))
    order = [F.col("num_claims").desc(), F.col("total_claim_amount").desc_nulls_last(),
             F.col("Customer_ID").asc()]
    return top_k(per, order, k, ["Customer_ID", "num_claims", "total_claim_amount"])


def policy_summary(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("Policy_ID").isNotNull() & (F.col("Policy_ID") != ""))
            .groupBy("Policy_ID").agg(
                F.count(F.lit(1)).alias("num_claims"),
                F.count_distinct("Customer_ID").alias("num_customers"),
                total().alias("total_claim_amount"),
                F.count_if(fraud()).alias("fraud_claims"),
                F.min("Claim_Date").alias("first_claim_date")))


def top_claims(clean: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("Claim_Amount").desc_nulls_last(), F.col("Claim_ID").asc_nulls_last(),
             F.col("Policy_ID").asc_nulls_last()]
    return top_k(clean, order, k, ["Claim_ID", "Policy_ID", "Claim_Amount"])


def duplicate_claim_ids(clean: DataFrame) -> DataFrame:
    """Claims with two or more rows, and their different amounts and statuses.

    Distinct counts hold several rows in memory for each row they read, so
    they only get the claims that have more than one."""
    rows = clean.filter(F.col("Claim_ID").isNotNull() & (F.col("Claim_ID") != ""))
    repeated = rows.groupBy("Claim_ID").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
    return (rows.select("Claim_ID", "Claim_Amount", "Claim_Status").join(repeated, "Claim_ID")
            .groupBy("Claim_ID", "n_rows").agg(
                F.count_distinct("Claim_Amount").alias("n_amounts"),
                F.count_distinct("Claim_Status").alias("n_statuses")))


def resent_claim_changes(loads: DataFrame) -> DataFrame:
    """Claims that exist in more than one clean version, comparing the first
    and the latest version by first load.

    `loads` holds clean rows with `first_loaded_at` and `first_source_file`
    (see plans.incremental.first_loads).  Grouping is by Claim_ID, whose
    versions are few, and the first and last version are picked with
    min_by/max_by, so no per-claim list is built."""
    order = F.struct("first_loaded_at", "first_source_file", "Claim_Status", "Claim_Amount")
    version = F.struct("first_loaded_at", "Claim_Status", "Claim_Amount")
    return (loads.filter(F.col("Claim_ID").isNotNull() & (F.col("Claim_ID") != ""))
            .groupBy("Claim_ID").agg(
                F.count(F.lit(1)).alias("versions"),
                F.min_by(version, order).alias("_first"),
                F.max_by(version, order).alias("_last"))
            .filter(F.col("versions") >= 2)
            .select("Claim_ID", "versions",
                    F.col("_first.first_loaded_at").alias("first_loaded_at"),
                    F.col("_last.first_loaded_at").alias("last_loaded_at"),
                    F.col("_first.Claim_Status").alias("first_status"),
                    F.col("_last.Claim_Status").alias("last_status"),
                    F.col("_first.Claim_Amount").alias("first_amount"),
                    F.col("_last.Claim_Amount").alias("last_amount"),
                    F.datediff(F.to_date(F.col("_last.first_loaded_at")),
                               F.to_date(F.col("_first.first_loaded_at"))).alias("days_between")))


def premium_to_claim(clean: DataFrame) -> DataFrame:
    """Premiums against claim value per policy type and province: the sum of
    the premium on each clean claim (a policy's monthly premium counted once
    per claim, as the claim rows carry it) over the sum of claim amounts."""
    per = clean.groupBy("Policy_Type", "Province").agg(
        F.count(F.lit(1)).alias("num_claims"),
        total("Premium_Amount").alias("total_premium"),
        total().alias("total_claim_amount"))
    return per.withColumn("premium_to_claim", rate(F.col("total_premium"), F.col("total_claim_amount")))
