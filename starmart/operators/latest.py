"""Pick one row per key by an ordering: the latest version, the first delivered row, and the like."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order_by]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], near: Sequence[str] = ()) -> DataFrame:
    """The whole row with the greatest ``order_by`` values for each key.

    Rows are shuffled before they are sorted: nearly every key has one row, so a sort on both sides of the
    shuffle would cost twice and drop next to nothing. ``near`` names the keys to shuffle by, all by default;
    a later window over just those keys then needs neither a shuffle nor a sort of its own.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order_by, descending=True))
    rn = "__row_number"
    return df.repartition(*(near or keys)).withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The whole row with the smallest ``order_by`` values for each key (file order, for instance)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by, descending=False))
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_name: str) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1 in ``rank_name``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("long")).where(F.col(rank_name) <= n)
