"""Exact arithmetic for means and rates.

Averages and rates are computed from integer sums and counts and rounded half away from zero in
integer arithmetic. This avoids Spark's decimal ``avg`` (which rounds once to its own scale and then
again in ``round``) and keeps the aggregation buffers as longs, so the aggregate stays a codegen'd
hash aggregate with partial (map-side) aggregation.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def half_away_quotient(
    num: Column, den: Column, scale: int = 4, num_scale: int = 0, precision: int = 7
) -> Column:
    """``num / 10**num_scale / den`` rounded half away from zero to ``scale`` places, as ``decimal(precision, scale)``.

    ``num`` and ``den`` are integer columns; a zero or null denominator gives null.
    """
    if scale < num_scale:
        raise ValueError("scale must be at least num_scale")
    n = num.cast("long")
    d = den.cast("long")
    magnitude = F.abs(n) * F.lit(10 ** (scale - num_scale))
    q = _div(magnitude * 2 + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed.cast("decimal(20,0)") / F.lit(10**scale).cast("decimal(20,0)")).cast(f"decimal({precision},{scale})")
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), value)


def unscaled(c: Column, scale: int = 4) -> Column:
    """The integer ``c * 10**scale`` of a decimal column with ``scale`` places (exact)."""
    return (c * F.lit(10**scale)).cast("long")


def exact_mean(c: Column, scale: int = 4, precision: int = 7) -> Column:
    """Aggregate: the exact mean of a ``decimal(_, scale)`` column, nulls skipped, rounded half away from zero.

    An all-null or empty group gives null.
    """
    return half_away_quotient(F.sum(unscaled(c, scale)), F.count(c), scale=scale, num_scale=scale, precision=precision)


def exact_rate(hits: Column, total: Column, scale: int = 4, precision: int = 7) -> Column:
    """``hits / total`` for two counts, rounded half away from zero; null when ``total`` is 0 or null."""
    return half_away_quotient(hits, total, scale=scale, num_scale=0, precision=precision)


def strip_affixes(c: Column, prefix: str, suffix: str) -> Column:
    """Remove one leading ``prefix`` and one trailing ``suffix``, each only if present."""
    without_prefix = F.regexp_replace(c, "^" + re.escape(prefix), "")
    return F.regexp_replace(without_prefix, re.escape(suffix) + r"\z", "")


def wide_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to four places as ``decimal(7,4)``, for whole numbers beyond
    the range of a long (up to 33 digits); a zero or null denominator gives null."""
    n, d = num.cast("decimal(33,0)"), den.cast("decimal(33,0)")
    doubled = (F.abs(n) * F.lit(20_000)).cast("decimal(38,0)") + d
    units = _div(doubled.cast("decimal(38,0)"), (d * 2).cast("decimal(38,0)"))
    return F.when(d != 0, (F.when(n < 0, -units).otherwise(units) * F.lit(Decimal("0.0001"))).cast("decimal(7,4)"))
