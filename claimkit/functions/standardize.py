"""Column -> Column standardisers for text fields.

Every function accepts a column name or Column, casts it to string and
returns a new Column built only from Spark built-ins, so the whole staging
projection stays inside whole-stage code generation.

"Trim" always means removing leading and trailing U+0020 spaces only; tabs
and no-break spaces are data, not padding.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimkit.functions import rules


def as_text(c: Column | str) -> Column:
    """The column as a string, whatever type it was read with."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def trim_text(c: Column | str) -> Column:
    """Strip outer spaces; text made only of spaces becomes '', NULL stays NULL."""
    return F.trim(as_text(c))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty once outer spaces are removed."""
    t = trim_text(c)
    return t.isNull() | (t == "")


def title_case(c: Column | str) -> Column:
    """Upper-case each character that starts the text or follows a space,
    lower-case every other letter ('north-west' -> 'North-west')."""
    return F.initcap(as_text(c))


def fill_blank(c: Column | str, label: str = rules.UNKNOWN_CUSTOMER) -> Column:
    """Trimmed text, with blank text labelled; NULL is not filled."""
    t = trim_text(c)
    return F.when(t == "", F.lit(label)).otherwise(t)


def lookup(mapping: Mapping[str, str]) -> Column:
    """A literal map column for alias lookups (one hash lookup per row
    instead of a long CASE chain)."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def standardize_title(c: Column | str, missing: str = rules.UNKNOWN) -> Column:
    """Title case of the trimmed text; NULL or blank becomes `missing`.
    Used for policy type, policy status and claim status."""
    t = trim_text(c)
    return F.when(t.isNull() | (t == ""), F.lit(missing)).otherwise(title_case(t))


def standardize_gender(c: Column | str, aliases: Mapping[str, str] = rules.GENDER_ALIASES) -> Column:
    """Known spellings (compared upper-cased) map to Male/Female; blank text
    becomes Unknown; NULL stays NULL; any other text is kept as trimmed."""
    t = trim_text(c)
    mapped = F.try_element_at(lookup(aliases), F.upper(t))
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t == "", F.lit(rules.UNKNOWN))
            .otherwise(F.coalesce(mapped, t)))


def standardize_province(c: Column | str, aliases: Mapping[str, str] = rules.PROVINCE_ALIASES) -> Column:
    """Known spellings (compared lower-cased) map to a province name; NULL or
    blank becomes Unknown; any other text is title-cased."""
    t = trim_text(c)
    mapped = F.try_element_at(lookup(aliases), F.lower(t))
    return (F.when(t.isNull() | (t == ""), F.lit(rules.UNKNOWN))
            .otherwise(F.coalesce(mapped, title_case(t))))


def province_key(c: Column | str) -> Column:
    """The lookup key of a province spelling: trimmed and lower-cased."""
    return F.lower(trim_text(c))


def standardize_province_from(c: Column | str, looked_up: Column | str) -> Column:
    """Province standardisation where the alias match comes from a lookup
    table join (`looked_up` is the joined province, NULL when no alias
    matched)."""
    t = trim_text(c)
    hit = F.col(looked_up) if isinstance(looked_up, str) else looked_up
    return (F.when(t.isNull() | (t == ""), F.lit(rules.UNKNOWN))
            .otherwise(F.coalesce(hit, title_case(t))))


def standardize_fraud_flag(c: Column | str, aliases: Mapping[str, str] = rules.FRAUD_FLAG_ALIASES) -> Column:
    """Known spellings (compared lower-cased) map to Yes/No; everything else,
    NULL and blank included, is Unknown.  Never NULL."""
    mapped = F.try_element_at(lookup(aliases), F.lower(trim_text(c)))
    return F.coalesce(mapped, F.lit(rules.UNKNOWN))


def is_known_gender(c: Column | str, aliases: Mapping[str, str] = rules.GENDER_ALIASES) -> Column:
    """True when the trimmed text is one of the listed gender spellings."""
    return F.upper(trim_text(c)).isin(list(aliases))


def is_known_province(c: Column | str, aliases: Mapping[str, str] = rules.PROVINCE_ALIASES) -> Column:
    """True when the trimmed text is one of the listed province spellings."""
    return F.lower(trim_text(c)).isin(list(aliases))


def is_known_fraud_flag(c: Column | str, aliases: Mapping[str, str] = rules.FRAUD_FLAG_ALIASES) -> Column:
    """True when the trimmed text is one of the listed fraud flag spellings."""
    return F.lower(trim_text(c)).isin(list(aliases))
