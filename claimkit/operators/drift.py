"""How the spellings and formats of raw fields change from month to month."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def layout(column: str) -> Column:
    """A text's format: digits become 9 and Latin letters A or a."""
    kinds = (string.digits, "9"), (string.ascii_uppercase, "A"), (string.ascii_lowercase, "a")
    return F.translate(column, "".join(k for k, _ in kinds), "".join(to * len(k) for k, to in kinds))


def field_drift(raw: DataFrame, as_written: Sequence[str], by_layout: Sequence[str]) -> DataFrame:
    """Per field and load month but the first: half the sum of the changes in
    the values' shares since the load month before (0 unchanged, 1 nothing in
    common), the rows with a value that no earlier month had, and the most
    frequent such value.  Fields in `by_layout` are compared by format.

    All of it follows from one count of rows per field, month and value."""
    values = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in as_written]
    values += [F.struct(F.lit(f).alias("field"), layout(f).alias("value")) for f in by_layout]
    counts = (raw.select(F.date_format("loaded_at", "yyyy-MM").alias("load_month"), F.inline(F.array(*values)))
              .groupBy("field", "load_month", "value").agg(F.count("*").alias("n")))
    # A row per load month, so the window over all of them stays small.
    months = (raw.groupBy(F.date_format("loaded_at", "yyyy-MM").alias("load_month")).agg(F.count("*").alias("rows"))
              .withColumn("next_month", F.lead("load_month").over(Window.orderBy("load_month"))))
    shares = counts.join(months, "load_month").withColumn("share", F.col("n") / F.col("rows"))
    # Each share counts for its own month and against the next one.
    steps = shares.select("field", "value", F.inline(F.array(*[
        F.struct(F.col(month).alias("load_month"), (F.col("share") * sign).alias("share"))
        for month, sign in (("load_month", 1), ("next_month", -1))])))
    drift = (steps.groupBy("field", "value", "load_month").agg(F.abs(F.sum("share")).alias("change"))
             .groupBy("field", "load_month").agg((F.sum("change") / 2).alias("drift")))
    first = counts.groupBy("field", "value").agg(F.min(F.struct("load_month", "n")).alias("first"))
    frequent = F.min(F.when(F.col("value").isNotNull(), F.struct(-F.col("first.n"), "value")))["value"]
    new = (first.groupBy("field", F.col("first.load_month").alias("load_month"))
           .agg(F.sum("first.n").alias("new_rows"), frequent.alias("new_value")))
    # The first month is nobody's next month.
    later = months.select(F.col("next_month").alias("load_month"))
    return (drift.join(later, "load_month", "left_semi").join(new, ["field", "load_month"], "left")
            .select("field", "load_month", "drift", F.coalesce("new_rows", F.lit(0)).alias("new_rows"), "new_value"))
