"""Text expressions and staging shared by the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_path

#: ASCII white space: blank and the control characters 9 to 13.
WHITE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` with every ASCII white-space character deleted (null counts as empty)."""
    return reduce(lambda kept, c: F.replace(kept, F.lit(c), F.lit("")), WHITE, F.coalesce(text, F.lit("")))


def words_of(text: Column) -> Column:
    """The words of ``text`` (runs of characters other than ASCII white space) as an array; null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    Later steps then reuse the rows, and a lost executor costs a reread instead of a recomputation.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
