"""Cleaning of the two raw extracts.

Both cleaners are one shuffle-free ``select`` over the raw scan: every cell equal to a null token
becomes null, suppressed counts are flagged before they are nulled, and numbers and dates are
parsed strictly, so unreadable text fails the job that writes the cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    SUPPRESSED_TOKEN,
    null_if_token_named,
    strict_date,
    strict_double,
    strict_whole_number,
)
from starmart.functions.parse import col, sql_text
from starmart.sources.parquet import write_parquet_counted
from starmart.sources.tables import FACILITY_COLUMNS

_RESULT_TEXT = ("facility_id", "facility_name", "state", "measure_name")
_RATES = ("excess_readmission_ratio", "predicted_readmission_rate", "expected_readmission_rate")

# Output columns of the cleaned results, in order.
CLEAN_RESULT_COLUMNS = (
    "facility_id",
    "facility_name",
    "state",
    "measure_name",
    "number_of_discharges",
    "footnote",
    "excess_readmission_ratio",
    "predicted_readmission_rate",
    "expected_readmission_rate",
    "number_of_readmissions",
    "start_date",
    "end_date",
    "source_file",
    "row_seq",
    "received_at",
    "is_suppressed",
    "is_reported",
)


def clean_results(raw: DataFrame) -> DataFrame:
    """Typed results, one row per raw row (repeats kept).

    ``is_suppressed`` is true exactly when the readmission text is the suppression token, and that
    cell then becomes null. ``is_reported`` is true when the ratio is present, whatever the footnote.

    Two projections: null tokens first, then parsing over plain column references, so every parse
    expression stays small (the optimizer keeps them apart instead of copying the token test into
    each use) and the generated code stays compact.
    """
    text_columns = [name for name in raw.columns if name not in ("row_seq", "received_at")]
    tokened = raw.select(*[null_if_token_named(name).alias(name) for name in text_columns], "row_seq", "received_at")
    c = {name: F.col(name) for name in text_columns}
    x = {name: col(name) for name in text_columns}
    is_suppressed = c["number_of_readmissions"].eqNullSafe(SUPPRESSED_TOKEN)
    counted = x["number_of_readmissions"]
    readmissions = f"CASE WHEN {counted} <=> {sql_text(SUPPRESSED_TOKEN)} THEN NULL ELSE {counted} END"
    return tokened.select(
        *[c[name].alias(name) for name in _RESULT_TEXT],
        strict_whole_number(x["number_of_discharges"], "number_of_discharges").alias("number_of_discharges"),
        strict_whole_number(x["footnote"], "footnote").alias("footnote"),
        *[strict_double(x[name], name).alias(name) for name in _RATES],
        strict_whole_number(readmissions, "number_of_readmissions").alias("number_of_readmissions"),
        strict_date(x["start_date"], "start_date").alias("start_date"),
        strict_date(x["end_date"], "end_date").alias("end_date"),
        c["source_file"].alias("source_file"),
        F.col("row_seq"),
        F.col("received_at"),
        is_suppressed.alias("is_suppressed"),
        c["excess_readmission_ratio"].isNotNull().alias("is_reported"),
    )


def clean_facilities(raw: DataFrame) -> DataFrame:
    """The facility file with every column still text and null tokens turned into nulls.

    ``Not Available`` is not a null token and stays; IDs and ZIP codes keep their leading zeros.
    """
    return raw.select(*[null_if_token_named(name).alias(name) for name in FACILITY_COLUMNS])


def write_clean(df: DataFrame, path: str) -> int:
    """Write the cleaned table at ``path``, which must be new, and return its row count (parse errors surface here)."""
    return write_parquet_counted(df, path)
