"""Parse broker CSV files that landed as one row per physical line.

A file's first line is its header; field order differs between files, so
every data line is mapped to the claim fields through its own file's
header.  Splitting follows CSV quoting: fields are comma separated, a field
opening with a double quote runs to its closing quote, and a doubled quote
inside stands for one quote.

Everything is done with Spark SQL functions: one regular expression splits
a line into raw field tokens (`regexp_extract_all`), and a higher-order
`transform` unquotes them, so lines are parsed inside the JVM in parallel,
with no Python per row.  The only join attaches each file's header (one row
per file) to its lines; adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimkit.functions import rules

# One field token, matched after a leading comma (the line is given one
# extra comma in front so every token is non-empty).  Alternatives: a
# closed quoted field (with any text up to the next comma after the closing
# quote), an unterminated quoted field running to the end of the line, or
# an unquoted field.  Possessive quantifiers keep long lines from
# backtracking.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_TOKEN = r',(' + _QUOTED + r'[^,]*+|"[^"]*+(?:""[^"]*+)*+\z|[^,]*+)'
_CLOSED = r'\A' + _QUOTED + r'[^,]*+\z'
_CLOSED_PARTS = r'\A"([^"]*+(?:""[^"]*+)*+)"([^,]*+)\z'

BOM = "\ufeff"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(text: Column) -> Column:
    """The text without a leading byte-order mark."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def split_tokens(body: Column) -> Column:
    """Raw field tokens of a line (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_TOKEN), 1)


def _unquote(t: Column) -> Column:
    closed = F.concat(F.replace(F.regexp_extract(t, _CLOSED_PARTS, 1), F.lit('""'), F.lit('"')),
                      F.regexp_extract(t, _CLOSED_PARTS, 2))
    open_ = F.replace(F.substring(t, 2, 1 << 30), F.lit('""'), F.lit('"'))
    # Most quoted fields hold no further quote, and need no regular expression.
    plain = F.locate('"', t, 2) == F.length(t)
    quoted = (F.when(plain & (F.length(t) > 1), F.substring(t, F.lit(2), F.length(t) - 2))
              .when(t.rlike(_CLOSED), closed).otherwise(open_))
    return F.when(t.startswith('"'), quoted).when(t != "", t)


def field_values(tokens: Column) -> Column:
    """Field values of a token list: quotes removed, doubled quotes halved,
    an empty unquoted field as NULL."""
    return F.transform(tokens, _unquote)


def has_unterminated_quote(tokens: Column) -> Column:
    """True when a quoted field never closes (it is always the last token)."""
    last = F.element_at(tokens, -1)
    return last.startswith('"') & ~last.rlike(_CLOSED)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `body` (line less one trailing CR), `tokens` and `fields`."""
    body = strip_line_end(F.col("line"))
    return (lines.withColumn("body", body)
            .withColumn("tokens", split_tokens(F.col("body")))
            .withColumn("fields", field_values(F.col("tokens"))))


def _lower_names(fields: Column) -> Column:
    """Field names for header comparison: BOM removed, lower-cased."""
    return F.transform(fields, lambda f: F.lower(strip_bom(F.coalesce(f, F.lit("")))))


def places_of(header: Column, names: Sequence[str] = rules.CLAIM_FIELDS) -> Column:
    """Position of each claim field in a header (case ignored), 0 when it lacks it."""
    return F.array(*[F.array_position(header, F.lit(name.lower())).cast("int") for name in names])


def classify_lines(lines: DataFrame, n_fields: int = len(rules.CLAIM_FIELDS)) -> DataFrame:
    """Every line after each file's line 1, with its file's header names, the
    `places` of the claim fields among them (found once per file) and `reason`: NULL when the line is ingested, else the first of 'empty',
    'header', 'unterminated_quote', 'field_count' that applies."""
    names = _lower_names(field_values(split_tokens(strip_bom(strip_line_end(F.col("line"))))))
    headers = (lines.filter(F.col("line_no") == 1).select("source_file", names.alias("header"))
               .withColumn("places", places_of(F.col("header"))))
    # Raw lines are joined and parsed afterwards, so a shuffle moves each text once.
    data = parse_lines(lines.filter(F.col("line_no") > 1).join(headers, "source_file", "left"))
    # Claims differ from the header in the first field, which spares them the others.
    first = [F.element_at(names, 1) for names in (_lower_names(F.slice("fields", 1, 1)), F.col("header"))]
    repeats_header = (first[0] == first[1]) & (_lower_names(F.col("fields")) == F.col("header"))
    reason = (F.when(F.col("body") == "", F.lit("empty"))
              .when(repeats_header, F.lit("header"))
              .when(has_unterminated_quote(F.col("tokens")), F.lit("unterminated_quote"))
              .when(F.size("fields") != n_fields, F.lit("field_count")))
    return data.withColumn("reason", reason)


def map_by_header(fields: Column, places: Column, names: Sequence[str] = rules.CLAIM_FIELDS) -> list[Column]:
    """One column per claim field, taken from its place in the file's header
    (see `places_of`); NULL when the header lacks it."""
    return [F.when(places[i] > 0, F.get(fields, places[i] - 1)).alias(name) for i, name in enumerate(names)]


def _accepted(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reason").isNull())
            .select("source_file", "line_no", "loaded_at", *map_by_header(F.col("fields"), F.col("places"))))


def _refused(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Raw claim rows of every well-formed data line, fields by header name
    as text exactly as written; repeated lines stay."""
    return _accepted(classify_lines(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 that cannot be ingested, with the reason."""
    return _refused(classify_lines(lines))


def write_ingested(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the tables `raw_claims` and `quarantine` of all lines under
    `out_dir` and return both.  Lines are parsed once, into a written table."""
    read = lines.sparkSession.read.parquet
    classify_lines(lines).drop("tokens", "body").write.mode("errorifexists").parquet(f"{out_dir}/classified")
    classified = read(f"{out_dir}/classified")
    for name, rows in (("raw_claims", _accepted(classified)), ("quarantine", _refused(classified))):
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return read(f"{out_dir}/raw_claims"), read(f"{out_dir}/quarantine")


def headerless_fields(lines: DataFrame) -> DataFrame:
    """Every non-empty line, header lines included, as an ordered list of
    text fields; nothing is trimmed, typed or renamed."""
    body = strip_line_end(F.col("line"))
    return (lines.filter(body != "")
            .select("source_file", "line_no",
                    field_values(split_tokens(strip_bom(body))).alias("fields")))
