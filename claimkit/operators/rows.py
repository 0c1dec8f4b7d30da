"""Row operators: filters, de-duplication, previews, top-k and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_equal(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column equals `value` exactly (NULL never matches)."""
    return df.filter(F.col(column) == F.lit(value))


def keep_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with low <= column <= high; NULL is dropped."""
    return df.filter(F.col(column).between(low, high))


def keep_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present and at least 0."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & (F.col(name) >= 0)
    return df.filter(cond)


def dedupe(df: DataFrame, keys: Sequence[str] | None = None,
           order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per group of rows equal on `keys` (all columns by default;
    NULL equals NULL).

    Without an order this is a hash aggregate with map-side combining, so
    repeated rows collapse before the shuffle and no sort is needed.  With an
    order the first row of each group by that order is kept
    (row_number over a window, which Spark plans as a group limit)."""
    if order_by is None:
        return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()
    part = list(keys) if keys else df.columns
    w = Window.partitionBy(*part).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def preview(df: DataFrame, n: int = 20, columns: Sequence[str] | None = None,
            order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first n rows (by `order_by` when given), optionally of some columns.
    Spark stops scanning once n rows are found when no order is given."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, columns: Sequence[str],
          rank_name: str = "rank") -> DataFrame:
    """The first k rows by a total order, numbered 1..k.

    Planned as TakeOrderedAndProject: each partition keeps its own k best and
    only those k x partitions rows meet in one task, so no global sort or
    unpartitioned window runs over the whole input."""
    best = df.select(*columns).orderBy(*order_by).limit(k)
    # The window below sees at most k rows.
    w = Window.orderBy(*order_by)
    return best.select(F.row_number().over(w).cast("int").alias(rank_name), *columns)


def hash_sample(df: DataFrame, fraction: float, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability `fraction`.

    The decision is a hash of the seed and the row's values, so the same seed
    and rows give the same sample however the input is split or ordered
    (Spark's `sample` depends on partitioning).  Rows equal on `columns` are
    kept or dropped together, which is no restriction on distinct rows."""
    cols = list(columns) if columns else df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(fraction))


def positions(df: DataFrame, within: str, measures: dict[str, str]) -> DataFrame:
    """A report with the position of each row among those that share `within`:
    one column for each measure, largest first.  Ties share a position, and
    the next one is skipped."""
    return df.select("*", *[F.rank().over(Window.partitionBy(within).orderBy(F.col(by).desc_nulls_last())).alias(name)
                            for name, by in measures.items()])


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 128-bit fingerprint of a row: two independently seeded 64-bit
    hashes plus a bitmask of which columns are NULL (Spark's multi-column
    hashes skip NULLs, so without the mask ('a', NULL) and (NULL, 'a')
    would hash alike).  Two different rows share a fingerprint with
    probability about n^2 / 2^129 over n rows, around 1e-17 for a hundred
    billion rows."""
    cols = [F.col(c) for c in columns]
    nulls = sum((F.col(c).isNull().cast("long") * (1 << i) for i, c in enumerate(columns)), F.lit(0))
    return F.struct(F.xxhash64(F.lit(0x5DEECE66), nulls, *cols).alias("h1"),
                    F.xxhash64(F.lit(0x2545F491), nulls, *cols).alias("h2"))
