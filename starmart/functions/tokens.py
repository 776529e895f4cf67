"""Text tokens that the raw extracts use for missing or hidden values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.parse import sql_text

# Cell texts read as missing: the empty string and the usual spreadsheet/CSV null spellings.
# Matching is exact: no trimming and no case folding.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The readmission count is hidden behind this text when the count is too small to publish.
SUPPRESSED_TOKEN = "Too Few to Report"

# The facility file writes a missing star rating as this text; it is not a null token.
NOT_AVAILABLE_TOKEN = "Not Available"


def is_null_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the cell equals one of ``tokens`` exactly; null cells give false."""
    return F.coalesce(c.isin(*tokens), F.lit(False))


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The cell, or null when it equals a null token. A null cell stays null."""
    return F.when(~c.isin(*tokens), c)


def null_if_token_named(name: str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """:func:`null_if_token` for a column given by name, built as one SQL expression (one call into
    the JVM instead of one per token); the planner turns the list into a hash-set lookup."""
    listed = ", ".join(sql_text(t) for t in tokens)
    return F.expr(f"CASE WHEN `{name}` IN ({listed}) THEN NULL ELSE `{name}` END")
