"""Profiling and data-quality operators.

All of them are single aggregations.  Frequencies group on one raw column
and combine map-side, so even a key held by a third of all rows (a blank
id, a group policy) leaves each task as one partial count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimkit.functions.standardize import is_blank


def value_counts(df: DataFrame, column: str, name: str = "cnt", order: str | None = "desc") -> DataFrame:
    """Rows per exact value of `column` (NULL is its own group).
    `order` is 'desc', 'asc' or None for no sort."""
    out = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    if order == "desc":
        out = out.orderBy(F.col(name).desc(), F.col(column).asc_nulls_first())
    elif order == "asc":
        out = out.orderBy(F.col(name).asc(), F.col(column).asc_nulls_first())
    return out


def field_value_counts(df: DataFrame, fields: Sequence[str], value_name: str = "value",
                       name: str = "cnt") -> DataFrame:
    """Rows per (field, exact value) for many columns in one pass.

    The columns are unpivoted into (field, value) pairs with `stack`, then
    grouped once, so the scan happens once instead of once per field."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias(value_name))
        for f in fields])))
    return pairs.groupBy("field", value_name).agg(F.count(F.lit(1)).alias(name))


def key_cardinality(df: DataFrame, column: str, total_name: str, unique_name: str) -> DataFrame:
    """Non-NULL and exact distinct counts of one column."""
    return df.agg(F.count(column).alias(total_name), F.count_distinct(column).alias(unique_name))


def missing_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: for each output name, rows whose column is NULL or blank."""
    return df.agg(*[F.count_if(is_blank(src)).alias(out) for out, src in columns.items()])


def audit(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row: for each rule name, rows where the rule's Column is True.
    Counts are 0 on empty input."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(n) for n, cond in rules.items()])


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(column).alias(name))


def row_count(df: DataFrame, name: str) -> DataFrame:
    """Number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))
