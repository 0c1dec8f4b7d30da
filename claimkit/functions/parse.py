"""Column -> Column parsers for numbers, dates and rand amounts.

Each parser first checks the text's shape with an anchored regular
expression and only then converts it with a `try_` built-in, so malformed
values become NULL whatever the session's ANSI setting is.  With
`strict=True` a present-but-malformed value fails the query instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimkit.functions import rules
from claimkit.functions.standardize import as_text, lookup, trim_text

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    """Raise when raw text is present but did not parse."""
    bad = raw.isNotNull() & (F.trim(raw) != "") & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"not a valid {what}: "), raw))).otherwise(parsed)


def parse_int(c: Column | str, strict: bool = False) -> Column:
    """Whole number from trimmed text of an optional sign and ASCII digits
    that fits a 32-bit integer; anything else ('42.0', 'N/A', '') is NULL.
    No range check."""
    t = trim_text(c)
    parsed = F.when(t.rlike(_INTEGER), t.try_cast("int"))
    return _strict(parsed, as_text(c), "whole number") if strict else parsed


def _read_date(text: Column, layout: tuple[str, str]) -> Column:
    """Date from text that has the layout's shape.

    The listed layouts fix the place of year, month and day.  Putting those in
    ISO order and casting takes a fraction of the time of a datetime pattern,
    which other layouts need."""
    fmt = layout[1]
    if layout not in rules.DATE_LAYOUTS:
        return F.try_to_date(text, fmt)
    if fmt == "yyyy-MM-dd":
        return text.try_cast("date")

    def part(letters: str) -> Column:
        return F.substring(text, fmt.index(letters) + 1, len(letters))
    month = F.try_element_at(lookup(rules.MONTHS), F.lower(part("MMM"))) if "MMM" in fmt else part("MM")
    return F.concat(part("yyyy"), F.lit("-"), month, F.lit("-"), part("dd")).try_cast("date")


def parse_date(c: Column | str, layouts: Sequence[tuple[str, str]] = rules.DATE_LAYOUTS,
               strict: bool = False) -> Column:
    """Date from text that matches one layout whole.  The text is not
    trimmed, so padded values are not dates; a shape that is no real
    calendar day (30 February) is NULL."""
    raw = as_text(c)
    parsed = F.lit(None).cast("date")
    for layout in reversed(layouts):
        parsed = F.when(raw.rlike(layout[0]), _read_date(raw, layout)).otherwise(parsed)
    return _strict(parsed, raw, "date") if strict else parsed


def clean_money_text(c: Column | str, strip: str = rules.MONEY_STRIP) -> Column:
    """Amount text with outer spaces, thousands commas and the capital rand
    symbol removed; blank becomes NULL."""
    t = trim_text(c)
    for character in strip:
        t = F.replace(t, F.lit(character), F.lit(""))
    return F.nullif(F.trim(t), F.lit(""))


def parse_money(c: Column | str, strip: str = rules.MONEY_STRIP, scale: int = 2,
                precision: int = 18, strict: bool = False) -> Column:
    """Rand amount as decimal(precision, scale), sign kept, rounded half away
    from zero; text that is not sign-digits[.digits] after removing the
    stripped characters (a lower-case 'r', an inner space, 'N/A') is NULL,
    as is a value too large for the type."""
    # The text stands here once, since Spark would clean it again for each use.
    digits = F.regexp_extract(clean_money_text(c, strip), _DECIMAL, 0)
    parsed = digits.try_cast(f"decimal({precision},{scale})")
    return _strict(parsed, as_text(c), "amount") if strict else parsed
