"""Native Column expressions: labels, cleaning, tokens, hashing and formatting."""

from review_insights.functions.columns import (
    binary_label,
    class_probability,
    collapse_whitespace,
    confidence,
    dataset_name,
    dot,
    has_letter,
    has_token,
    helpfulness,
    leaf_category,
    letters_only,
    percent_label,
    sanitize,
    token_count,
    tokens,
    unit_hash,
    utc_day,
    utc_month_start,
)

__all__ = [
    "binary_label",
    "class_probability",
    "collapse_whitespace",
    "confidence",
    "dataset_name",
    "dot",
    "has_letter",
    "has_token",
    "helpfulness",
    "leaf_category",
    "letters_only",
    "percent_label",
    "sanitize",
    "token_count",
    "tokens",
    "unit_hash",
    "utc_day",
    "utc_month_start",
]
