"""One record per customer from claims that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.functions import rules
from claimkit.operators.verification import known_customer

SETTLED = {"Gender": "n_genders", "Province": "n_provinces", "Monthly_Income": "n_incomes"}


def customer_master(versions: DataFrame) -> DataFrame:
    """Settle every customer's gender, province and income, each on its own, by
    the known value on most of their claims; then by the latest load, then the
    greatest value.  Age is the greatest one.  `n_...` count the known values.

    Claims are counted per customer, field and value first, with map-side
    combining, so the second step sees each distinct value once."""
    kinds = versions.schema
    # One column per field keeps each value's own type and order.
    values = [F.struct(F.lit(field).alias("field"), *[(F.col(c) if c == field else F.lit(None)).cast(kinds[c].dataType).alias(c)
                                                       for c in SETTLED]) for field in SETTLED]
    counted = (versions.filter(known_customer())
               .select("Customer_ID", "Age", "first_loaded_at", F.inline(F.array(*values)))
               .groupBy("Customer_ID", "field", *SETTLED)
               .agg(F.count("*").alias("n"), F.max("first_loaded_at").alias("latest"), F.max("Age").alias("Age")))

    def known(field: str):
        value = F.col(field)
        return (F.col("field") == field) & value.isNotNull() & (value.cast("string") != rules.UNKNOWN)

    best = [F.max(F.when(known(f), F.struct("n", "latest", f)))[f].alias(f) for f in SETTLED]
    return (counted.groupBy("Customer_ID")
            .agg(F.max("Age").alias("Age"), *best, *[F.count_if(known(f)).alias(n) for f, n in SETTLED.items()]))
