"""Runs and versions over an ordered sequence per key (gaps-and-islands).

Both operators use per-key windows, so each key's rows meet in one task: callers pass data that
is already one row per (key, position), such as a merged fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(hits: DataFrame, keys: Sequence[str], index: str, label: str) -> DataFrame:
    """Maximal runs of consecutive integer ``index`` values per key.

    ``hits`` holds the positions that qualify (one row per key and index). Returns one row per run:
    the keys, ``run_first`` / ``run_last`` (the ``label`` at the run's ends) and ``run_length``.
    """
    ordered = Window.partitionBy(*keys).orderBy(index)
    grouped = hits.withColumn("__island", F.col(index) - F.row_number().over(ordered))
    return grouped.groupBy(*keys, "__island").agg(
        F.min(label).alias("run_first"), F.max(label).alias("run_last"), F.count(F.lit(1)).alias("run_length")
    ).drop("__island")


def value_versions(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Collapse consecutive rows with the same ``value`` (null equal to null) into versions.

    ``df`` has one row per (key, ``order``). Returns the keys, ``value``, ``version_from`` (first
    ``order`` of the version), ``version_to`` (first ``order`` of the next version, null for the
    last) and ``version_length`` (rows in the version).
    """
    ordered = Window.partitionBy(*keys).orderBy(order)
    previous = F.lag(value).over(ordered)
    is_first = F.row_number().over(ordered) == 1
    starts = df.withColumn("__new", (is_first | ~F.col(value).eqNullSafe(previous)).cast("int"))
    numbered = starts.withColumn(
        "__version", F.sum("__new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = numbered.groupBy(*keys, "__version").agg(
        F.min(value).alias(value), F.min(order).alias("version_from"), F.count(F.lit(1)).alias("version_length")
    )
    following = Window.partitionBy(*keys).orderBy("version_from")
    return versions.withColumn("version_to", F.lead("version_from").over(following)).select(
        *keys, value, "version_from", "version_to", "version_length"
    )
