"""Strict and lenient parsing of raw text cells.

Strict parsers fail the Spark job on text they cannot read, whatever ``spark.sql.ansi.enabled`` says:
the check is a ``raise_error`` inside the value expression, so the optimizer cannot drop it.

Each parser takes its input as a SQL expression (a column name in backticks, see :func:`col`, or
any expression text) and returns a ``Column`` built from one SQL expression, so a wide projection
costs one call into the JVM per output column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number, perhaps with a fraction of zeros.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# A decimal number, perhaps with an exponent; words such as NaN and type suffixes are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Month/day/year, with or without zero padding.
MONTH_DAY_YEAR = "M/d/yyyy"


def col(name: str) -> str:
    """A column name as SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _checked(x: str, value: str, what: str) -> str:
    """``value``, or a job failure naming the text of ``x`` when ``x`` is present but ``value`` is null.

    ``value`` stands in the expression once: parsers built on each other would otherwise repeat it many times per row.
    """
    message = f"concat({sql_text(f'cannot parse {what}: ')}, CAST({x} AS STRING))"
    return f"coalesce({value}, CASE WHEN ({x}) IS NOT NULL THEN raise_error({message}) END)"


def whole_number_sql(x: str, what: str) -> str:
    """SQL text: text to bigint; ``'137'`` and ``'137.0'`` give 137; ``'1.5'`` or ``'abc'`` fail; null stays null."""
    value = f"CASE WHEN trim({x}) RLIKE {sql_text(WHOLE_NUMBER_PATTERN)} THEN try_cast(split_part(trim({x}), '.', 1) AS BIGINT) END"
    return _checked(x, value, what)


def strict_whole_number(x: str, what: str) -> Column:
    return F.expr(whole_number_sql(x, what))


def strict_double(x: str, what: str) -> Column:
    """Text to double; unreadable text fails; null stays null."""
    return F.expr(_checked(x, f"CASE WHEN trim({x}) RLIKE {sql_text(NUMBER_PATTERN)} THEN try_cast({x} AS DOUBLE) END", what))


def strict_date(x: str, what: str, pattern: str = MONTH_DAY_YEAR) -> Column:
    """Month/day/year text to date (``7/1/2021`` and ``07/01/2021`` both read); a bad or impossible date fails."""
    return F.expr(_checked(x, f"try_to_date({x}, {sql_text(pattern)})", what))


def strict_fixed_point(x: str, what: str, precision: int = 7, scale: int = 4) -> Column:
    """Number to ``decimal(precision, scale)``, rounding half away from zero; a value that does not fit fails."""
    return F.expr(_checked(x, f"try_cast({x} AS DECIMAL({precision},{scale}))", f"{what} as decimal({precision},{scale})"))


def strict_narrow_int(x: str, what: str, type_name: str = "int") -> Column:
    """Whole number to a narrower integer type (``int``, ``smallint``); overflow fails."""
    return F.expr(_checked(x, f"try_cast({x} AS {type_name.upper()})", f"{what} as {type_name}"))


def lenient_number(c: Column, pattern: str = DECIMAL_NUMBER_PATTERN) -> Column:
    """Text that reads as a finite decimal number becomes that double; anything else becomes null."""
    return F.when(c.rlike(pattern), c.try_cast("double"))
