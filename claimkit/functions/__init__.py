"""Column functions: text standardisers, parsers and the insurance rules."""

from claimkit.functions.parse import clean_money_text, parse_date, parse_int, parse_money
from claimkit.functions.standardize import (
    fill_blank,
    is_blank,
    standardize_fraud_flag,
    standardize_gender,
    standardize_province,
    standardize_title,
    title_case,
    trim_text,
)

__all__ = [
    "clean_money_text", "parse_date", "parse_int", "parse_money", "fill_blank", "is_blank",
    "standardize_fraud_flag", "standardize_gender", "standardize_province",
    "standardize_title", "title_case", "trim_text",
]
