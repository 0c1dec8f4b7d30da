"""Plain CSV file readers for claim extracts kept as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, header: bool = False, infer: bool = False) -> DataFrame:
    """Read CSV files by path.

    header=False: every line is data and every column is a string `_c0..`.
    header=True: the first line names the columns.  infer=True adds a pass
    over the data to guess column types; leave it off for raw claim text so
    values such as ' 42 ' and '007' keep their spelling.  A doubled quote
    inside a quoted field is one quote, as in the broker files."""
    return (spark.read.option("header", header).option("inferSchema", infer).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
