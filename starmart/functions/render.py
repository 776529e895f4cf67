"""Rendering typed values as text for exports, check details and key labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(c: Column) -> Column:
    """A decimal as plain text without trailing zeros, keeping one digit after the point (1.0040 -> 1.004)."""
    s = c.cast("string")
    trimmed = F.rtrim(s, F.lit("0"))
    return F.when(~s.contains("."), s).when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def boolean_text(c: Column) -> Column:
    """``True`` / ``False`` spelled with a capital, null stays null."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def key_text(*parts: Column) -> Column:
    """Key parts joined with ``|``; a null part is empty; dates print as yyyy-MM-dd."""
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
