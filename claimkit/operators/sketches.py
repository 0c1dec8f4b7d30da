"""Approximate and sampled views for very large claim tables.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles): each task builds a small sketch
of its rows, and only the sketches are shuffled, so memory and network do
not grow with the number of rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.operators.rows import hash_sample


def approx_distinct(df: DataFrame, by: str, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of `column` per group (HLL++ with
    relative standard deviation `rsd`)."""
    return df.groupBy(by).agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_quantiles(df: DataFrame, by: str, column: str, quantiles: dict[str, float],
                     accuracy: int = 10000, cast: str | None = None) -> DataFrame:
    """Approximate quantiles per group; rank error at most n / accuracy."""
    q = F.percentile_approx(column, list(quantiles.values()), accuracy)
    out = df.groupBy(by).agg(q.alias("_q"))
    cols = [F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    if cast:
        cols = [c.cast(cast).alias(name) for c, name in zip(cols, quantiles)]
    return out.select(by, *cols)


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str, keep=None) -> DataFrame:
    """Keys holding at least `min_share` of all rows, with their row counts.

    Counting is exact: map-side partial counts mean each task ships one row
    per key it saw, whatever the key's size, so a key holding a third of
    the rows costs no more than any other.  Keys are reported from
    0.75 x min_share up, so every key at min_share or more is included and
    none below half of it.  Shares are of all rows of `df`; `keep` limits
    which keys are reported."""
    total = df.count()
    rows = df if keep is None else df.filter(keep)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return (counts.filter(F.col(name) >= F.lit(0.75 * min_share * total))
            .select(key, F.col(name).cast("double").alias(name)))


def review_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability `fraction`,
    reproducibly for a given seed whatever the partitioning."""
    return hash_sample(df, fraction, seed)
