"""Join helpers: membership marks that never multiply rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_membership(df: DataFrame, key: str, other: DataFrame, other_key: str, mark: str) -> DataFrame:
    """``df`` plus a boolean ``mark``: whether ``df[key]`` occurs among ``other[other_key]``.

    ``other`` is reduced to its distinct keys first, so the join never multiplies ``df`` rows.
    """
    keys = other.select(F.col(other_key).alias("__member_key")).where(F.col("__member_key").isNotNull()).distinct()
    joined = df.join(keys.withColumn("__member", F.lit(True)), df[key] == keys["__member_key"], "left")
    return joined.withColumn(mark, F.coalesce(F.col("__member"), F.lit(False))).drop("__member_key", "__member")
