"""Column functions: normalizers, JSON salvage and the fuzzy similarity."""

from billfold.functions.columns import (
    is_json_object,
    normalize_currency,
    normalize_date,
    normalize_for_field,
    normalize_text,
    normalize_whitespace,
    salvage_json,
    split_lines,
    strip_ws,
)
from billfold.functions.fuzzy import fuzzy_score, token_sort

__all__ = [
    "fuzzy_score",
    "is_json_object",
    "normalize_currency",
    "normalize_date",
    "normalize_for_field",
    "normalize_text",
    "normalize_whitespace",
    "salvage_json",
    "split_lines",
    "strip_ws",
    "token_sort",
]
