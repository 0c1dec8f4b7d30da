"""Type inference for text columns, as a CSV reader with `inferSchema` does.

One aggregation checks, for each column at once, whether every present
value reads as an integer, a long, a double, a boolean or an ISO date; the
decision (a handful of booleans per column) is the only thing brought to
the driver, and the cast is then a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CANDIDATES = (
    ("int", lambda c: F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("int"))),
    ("bigint", lambda c: F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("bigint"))),
    ("double", lambda c: F.when(c.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                                c.try_cast("double"))),
    ("boolean", lambda c: F.when(F.lower(c).isin("true", "false"), F.lower(c) == "true")),
    ("date", lambda c: F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))),
)


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Narrowest type, per column, that every non-NULL value reads as;
    'string' when none fits or the column is all NULL."""
    checks = []
    for name in columns:
        c = F.col(name)
        for typ, conv in _CANDIDATES:
            checks.append(F.count_if(c.isNotNull() & conv(c).isNull()).alias(f"{name}\u0000{typ}"))
        checks.append(F.count(c).alias(f"{name}\u0000present"))
    row = df.agg(*checks).first().asDict()
    out = {}
    for name in columns:
        out[name] = "string"
        if row[f"{name}\u0000present"] == 0:
            continue
        for typ, _ in _CANDIDATES:
            if row[f"{name}\u0000{typ}"] == 0:
                out[name] = typ
                break
    return out


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The frame with the listed text columns cast to their inferred types."""
    types = infer_types(df, columns)
    conv = dict(_CANDIDATES)
    return df.select(*[
        (conv[types[c]](F.col(c)).alias(c) if c in types and types[c] != "string" else F.col(c))
        for c in df.columns])
