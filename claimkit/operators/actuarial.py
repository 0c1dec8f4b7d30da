"""How much claims will finally cost, and what drives the cost of a claim."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimkit.operators.reports import age_band, total

RISK_FACTORS = ("Policy_Type", "Province", "age_band", "Gender")


def final_claims(triangle: DataFrame) -> DataFrame:
    """Final number and value of each month's claims by the chain ladder.

    `triangle` has new_claims and new_amount per claim_month and dev_month (see
    `versions.development`): a row per pair of calendar months, however many
    claims there are.  A month grows from here on as the older months grew from
    the same age on; months after the last load are left out."""
    month = F.substring("claim_month", 1, 4).cast("int") * 12 + F.substring("claim_month", 6, 2).cast("int")
    everything = Window.partitionBy()
    cells = (triangle.select("claim_month", "dev_month", "new_claims", "new_amount", month.alias("month"))
             .withColumn("age_months", (F.max(F.col("month") + F.col("dev_month")).over(everything) - F.col("month")).cast("int"))
             .filter("age_months >= 0"))

    def growth(column: str) -> Column:
        later, earlier = (F.sum(F.when(F.col("dev_month") <= F.col("k") + more, F.col(column))).cast("double") for more in (1, 0))
        return F.when(earlier > 0, later / earlier).otherwise(1.0)

    # Every month tells how claims grew from the ages that it has passed.
    passed = cells.filter("age_months > 0").withColumn("k", F.explode(F.sequence(F.lit(0), F.col("age_months") - 1)))
    steps = passed.groupBy("k").agg(growth("new_claims").alias("claims"), growth("new_amount").alias("amount"))
    onwards = Window.orderBy(F.desc("k"))
    still = steps.select(F.col("k").alias("age_months"), *(F.product(c).over(onwards).alias(f"{c}_growth") for c in ("claims", "amount")))
    months = cells.groupBy("claim_month", "age_months").agg(F.sum("new_claims").alias("claims_to_date"), total("new_amount").alias("amount_to_date"))
    return months.join(still, "age_months", "left").select(
        "claim_month", "age_months", "claims_to_date", "amount_to_date",
        *((F.col(f"{c}_to_date").cast("double") * F.coalesce(f"{c}_growth", F.lit(1.0))).alias(f"expected_{c}") for c in ("claims", "amount")))


def expected_costs(clean: DataFrame, work_dir: str, tolerance: float = 2e-6) -> DataFrame:
    """What claims of each policy type, province, age band and gender cost,
    were each of the four a factor of its own.

    The factors are fitted in turn (Bailey's minimum bias method) until every
    single value's expected cost is its actual one, but for `tolerance`.  Only
    the claims' totals per combination are read again for that.  Free text makes
    for many combinations, so they and the factors stay in written tables."""
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{work_dir}/{name}")
        return df.sparkSession.read.parquet(f"{work_dir}/{name}")

    cells = written(clean.groupBy("Policy_Type", "Province", age_band().alias("age_band"), "Gender")
                    .agg(F.count("*").alias("num_claims"), total().alias("total_claim_amount")), "combinations")
    factors: dict[str, DataFrame] = {}

    def expected() -> DataFrame:
        """The combinations with their cost by the factors so far."""
        rows, amount = cells, F.col("num_claims").cast("double")
        for name, values in factors.items():
            rows = rows.join(values, rows[name].eqNullSafe(values[f"of_{name}"])).drop(f"of_{name}")
            amount = amount * F.col(f"{name}_factor")
        return rows.select(*cells.columns, *(f"{name}_factor" for name in factors), amount.alias("expected_amount"))

    for sweep in count():
        worst = 0.0
        for name in RISK_FACTORS:
            before = F.first(f"{name}_factor") if name in factors else F.lit(1.0)
            change = F.coalesce(F.try_divide(F.sum("total_claim_amount").cast("double"), F.sum("expected_amount")), F.lit(1.0))
            found = written(expected().groupBy(F.col(name).alias(f"of_{name}")).agg(before.alias("before"), change.alias("change")), f"{name}-{sweep}")
            worst = max(worst, found.agg(F.max(F.abs(F.col("change") - 1))).first()[0] or 0.0)
            factors[name] = found.select(f"of_{name}", (F.col("before") * F.col("change")).alias(f"{name}_factor"))
        if worst <= tolerance:
            return expected().select(*cells.columns, "expected_amount", (F.col("expected_amount") / F.col("num_claims")).alias("expected_average"))
