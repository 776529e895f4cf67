"""Column expressions shared by the jobs. Everything here builds ``Column`` objects and stays JVM-side."""

from starmart.functions.tokens import NULL_TOKENS, SUPPRESSED_TOKEN, NOT_AVAILABLE_TOKEN, null_if_token, null_if_token_named, is_null_token
from starmart.functions.parse import (
    strict_whole_number,
    strict_double,
    strict_date,
    strict_fixed_point,
    strict_narrow_int,
    lenient_number,
    DECIMAL_NUMBER_PATTERN,
    INTEGER_PATTERN,
)
from starmart.functions.numeric import half_away_quotient, exact_mean, exact_rate, strip_affixes, unscaled
from starmart.functions.render import decimal_text, boolean_text, key_text

__all__ = [
    "NULL_TOKENS",
    "SUPPRESSED_TOKEN",
    "NOT_AVAILABLE_TOKEN",
    "null_if_token",
    "null_if_token_named",
    "is_null_token",
    "strict_whole_number",
    "strict_double",
    "strict_date",
    "strict_fixed_point",
    "strict_narrow_int",
    "lenient_number",
    "DECIMAL_NUMBER_PATTERN",
    "INTEGER_PATTERN",
    "half_away_quotient",
    "exact_mean",
    "exact_rate",
    "strip_affixes",
    "unscaled",
    "decimal_text",
    "boolean_text",
    "key_text",
]
