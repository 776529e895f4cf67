"""Table constraints as validation queries that return the violating keys.

Parquet tables enforce no keys, references or checks, so each constraint is a query yielding rows
``(rule, table_name, key_text, rows)``: the rule broken, the table, the row's key rendered as text
and how many rows break it. Every rule is an aggregate or an anti-join on pre-aggregated keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import key_text
from starmart.sources.parquet import kept

VIOLATION_COLUMNS = ("rule", "table_name", "key_text", "rows")


def _key_text(keys: Sequence[str]) -> Column:
    return key_text(*[F.col(k) for k in keys])


def _shape(df: DataFrame, rule: str, table_name: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table_name).alias("table_name"), "key_text", "rows")


def primary_key_violations(df: DataFrame, table_name: str, keys: Sequence[str], rule: str = "primary_key") -> DataFrame:
    """Keys carried by several rows, or with a null part; ``rows`` = rows with that key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = per_key.where((F.col("rows") > 1) | has_null).withColumn("key_text", _key_text(keys))
    return _shape(bad, rule, table_name)


def not_null_violations(
    df: DataFrame, table_name: str, keys: Sequence[str], required: Iterable[str], rule: str = "not_null"
) -> DataFrame:
    """Rows with any required column null, counted per key."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    bad = df.where(missing).groupBy(_key_text(keys).alias("key_text")).agg(F.count(F.lit(1)).alias("rows"))
    return _shape(bad, rule, table_name)


def unique_violations(df: DataFrame, table_name: str, column: str, rule: str = "unique") -> DataFrame:
    """Non-null values of ``column`` on several rows; ``key_text`` is the value."""
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    bad = per_value.where(F.col("rows") > 1).withColumn("key_text", F.col(column).cast("string"))
    return _shape(bad, rule, table_name)


def foreign_key_violations(
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    references: Sequence[tuple[str, DataFrame, str]],
    rule: str = "foreign_key",
) -> DataFrame:
    """Rows whose non-null reference columns are absent from their parent tables, counted per key.

    ``references`` holds ``(column, parent, parent_column)``. The distinct values of each column are matched with
    its parent first and the absent ones kept as a table, usually an empty one, so that the rows of ``df`` are
    only searched for those.
    """
    flagged, absent = df.select(*dict.fromkeys([*keys, *(c for c, _, _ in references)])), F.lit(False)
    for i, (column, parent, parent_column) in enumerate(references):
        values = df.select(F.col(column).alias(f"__ref_{i}")).distinct().where(F.col(f"__ref_{i}").isNotNull())
        missing = values.join(parent.select(F.col(parent_column).alias("__key")), F.col(f"__ref_{i}") == F.col("__key"), "left_anti")
        flagged = flagged.join(kept(missing, "absent_references"), F.col(column) == F.col(f"__ref_{i}"), "left")
        absent = absent | F.col(f"__ref_{i}").isNotNull()
    bad = flagged.where(absent).groupBy(_key_text(keys).alias("key_text")).agg(F.count(F.lit(1)).alias("rows"))
    return _shape(bad, rule, table_name)


def check_violations(df: DataFrame, table_name: str, keys: Sequence[str], broken: Column, rule: str) -> DataFrame:
    """Rows where the check ``broken`` is true (a null result passes, as in SQL), counted per key."""
    bad = df.where(F.coalesce(broken, F.lit(False))).groupBy(_key_text(keys).alias("key_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _shape(bad, rule, table_name)


def type_fit_violations(
    df: DataFrame, table_name: str, keys: Sequence[str], types: dict[str, str], rule: str = "type_fit"
) -> DataFrame:
    """Rows holding a non-null value that does not fit its declared type."""
    broken = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in types.items()])
    return check_violations(df, table_name, keys, broken, rule)


def table_violations(
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    primary_key: bool = True,
    required: Iterable[str] = (),
    checks: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """All row-level rules of one table in a single grouped aggregate (one pass, one shuffle).

    Per key: ``primary_key`` when the key is shared or has a null part (rows = rows with the key),
    ``not_null`` for rows with a required column null, and each ``(rule, broken)`` check for rows
    where ``broken`` is true (a null result passes).
    """
    required = list(required)
    counters = [F.count(F.lit(1)).alias("__rows")]
    if required:
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        counters.append(F.count_if(missing).alias("__not_null"))
    for i, (_, broken) in enumerate(checks):
        counters.append(F.count_if(F.coalesce(broken, F.lit(False))).alias(f"__check_{i}"))
    per_key = df.groupBy(*keys).agg(*counters)
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    entries = []
    if primary_key:
        entries.append(F.struct(F.lit("primary_key").alias("rule"), F.when((F.col("__rows") > 1) | has_null, F.col("__rows")).alias("rows")))
    if required:
        entries.append(F.struct(F.lit("not_null").alias("rule"), F.col("__not_null").alias("rows")))
    for i, (rule, _) in enumerate(checks):
        entries.append(F.struct(F.lit(rule).alias("rule"), F.col(f"__check_{i}").alias("rows")))
    exploded = per_key.select(_key_text(keys).alias("key_text"), F.inline(F.array(*entries)))
    return exploded.where(F.col("rows") > 0).select("rule", F.lit(table_name).alias("table_name"), "key_text", "rows")


def combine(parts: Iterable[DataFrame]) -> DataFrame:
    """One row per (rule, table_name, key_text), rows summed."""
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.groupBy("rule", "table_name", "key_text").agg(F.sum("rows").cast("long").alias("rows"))
