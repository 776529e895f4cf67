"""Profiling operators: shape, frequent values, frequency tables, numeric summaries, key matches,
token counts and leading-zero exposure.

Multi-column profiles unpivot the columns into (column_name, value) rows inside the scan's codegen
stage and aggregate with a map-side combine, so one pass serves every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import NULL_TOKENS, lenient_number
from starmart.operators.joins import mark_membership
from starmart.operators.latest import top_n_per_group

QUARTILES = (0.25, 0.5, 0.75)


def string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _long(df: DataFrame, columns: Sequence[str], value: str = "value") -> DataFrame:
    return df.unpivot([], [F.col(f"`{c}`").alias(c) for c in columns], "column_name", value)


def shape_types(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ordinal, name, simple type name, and the table's row and column counts."""
    entries = [
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"))
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*entries)), "row_count", F.lit(len(df.columns)).alias("column_count"))


def top_values(df: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """Per column, the ``n`` most frequent non-null values (ties by value, binary order)."""
    counts = _long(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    order = [F.col("rows").desc(), F.col("value").asc()]
    top = top_n_per_group(counts, ["column_name"], order, n, "value_rank")
    return top.select("column_name", F.col("value_rank").cast("int"), "value", "rows")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full frequency table per column, null counted as a value of its own."""
    return _long(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, over cells that read as decimal numbers: n, mean, sample stddev, min, quartiles, max.

    Quartiles interpolate linearly at position p*(n-1) of the sorted values (exact). A column with no
    numbers gives n = 0 and nulls elsewhere.
    """
    parsed = _long(df, columns, "raw").select("column_name", lenient_number(F.col("raw")).alias("v"))
    v = F.col("v")
    summary = parsed.groupBy("column_name").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.percentile(v, F.array(*[F.lit(q) for q in QUARTILES])).alias("q"),
        F.max(v).alias("max"),
    )
    return summary.select(
        "column_name",
        "n",
        "mean",
        "stddev",
        "min",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        "max",
    )


def key_match_rate(df: DataFrame, key: str, other: DataFrame, other_key: str, by: Sequence[str]) -> DataFrame:
    """Per ``by`` group: rows, rows whose ``key`` occurs in ``other`` (exact text), and their share.

    Rows are first reduced to one per (group, key), so a hot key is counted map-side.
    """
    per_key = df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("n"))
    marked = mark_membership(per_key, key, other, other_key, "__matched")
    rates = marked.groupBy(*by).agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("__matched"), F.col("n"))), F.lit(0)).alias("matched_rows")
    )
    return rates.withColumn("match_rate", F.col("matched_rows").cast("double") / F.col("rows").cast("double"))


def token_census(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Cells exactly equal to each token, per column; only pairs that occur."""
    return (
        _long(df, columns)
        .where(F.col("value").isin(*tokens))
        .groupBy("column_name", F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def leading_zero_exposure(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-null cells, cells of two or more ASCII digits that start with 0, and distinct such values.

    A single 0 survives a numeric read.
    """
    c = F.col(column)
    at_risk = c.rlike(r"^0[0-9]+\z")
    counts = df.agg(
        F.count(c).alias("cells"),
        F.count_if(at_risk).alias("at_risk"),
        F.count_distinct(F.when(at_risk, c)).alias("distinct_at_risk"),
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "*")
