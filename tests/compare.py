"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert spark_df.columns == names
    got = [tuple(r) for r in spark_df.collect()]
    b1, b2 = bag(got), bag(expected)
    if b1 != b2:
        only_spark = list((b1 - b2).elements())[:5]
        only_duck = list((b2 - b1).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {only_spark}; "
                             f"only in DuckDB: {only_duck}")
