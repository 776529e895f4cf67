"""Ranks and running totals inside groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slices for each factor of e between two values: a slice spans a tenth of a percent.
SLICES_PER_E = 1000


def rank_with_totals(df: DataFrame, group: str, value: str, tie: str) -> DataFrame:
    """Number each group's rows from 1 by ``value`` descending, then ``tie`` ascending.

    ``value`` must be above 0. Adds ``rank``, ``running_total`` (the values up to this row) and
    ``group_total``. Rows are cut into slices of nearly equal value; each slice is sorted by itself, and
    the counts and sums of the slices above it are added. A group has some 10,000 slices at most.
    """
    sliced = df.withColumn("__slice", F.floor(F.log(F.col(value).cast("double")) * SLICES_PER_E))
    whole = Window.partitionBy(group)
    above = whole.orderBy(F.col("__slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy(group, "__slice")
        .agg(F.count(F.lit(1)).alias("__rows"), F.sum(value).alias("__sum"))
        .select(
            group,
            "__slice",
            F.coalesce(F.sum("__rows").over(above), F.lit(0)).alias("__rows_above"),
            F.coalesce(F.sum("__sum").over(above), F.lit(0)).alias("__sum_above"),
            F.sum("__sum").over(whole).alias("group_total"),
        )
    )
    inside = Window.partitionBy(group, "__slice").orderBy(F.col(value).desc(), F.col(tie).asc_nulls_last())
    running = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        sliced.join(slices, [group, "__slice"])
        .withColumn("rank", F.col("__rows_above") + F.row_number().over(inside))
        .withColumn("running_total", F.col("__sum_above") + running)
        .drop("__slice", "__rows_above", "__sum_above")
    )
