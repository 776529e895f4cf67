"""Setting aside raw result rows whose values do not fit the warehouse's types, before any conversion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import SUPPRESSED_TOKEN, null_if_token_named
from starmart.functions.parse import MONTH_DAY_YEAR
from starmart.plans.cleaning import clean_results, write_clean

WHOLE = r"^[+-]?[0-9]+(\.0+)?\z"
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Raw columns and the warehouse types that their values must fit.
COLUMN_TYPES = {
    "number_of_discharges": "int",
    "number_of_readmissions": "int",
    "footnote": "smallint",
    "excess_readmission_ratio": "decimal(7,4)",
    "predicted_readmission_rate": "decimal(7,4)",
    "expected_readmission_rate": "decimal(7,4)",
    "start_date": "date",
    "end_date": "date",
}


def _filled(name: str) -> Column:
    """The cell, or null when it is empty: a null token, or a readmission count hidden as too small."""
    cell = null_if_token_named(name)
    return F.when(cell != SUPPRESSED_TOKEN, cell) if name == "number_of_readmissions" else cell


def misfit(cell: Column, type_name: str) -> Column:
    """``unreadable``, ``out_of_range``, or null for a cell that fits or is empty."""
    if type_name == "date":
        readable, fits = cell.rlike(DATE) & F.try_to_date(cell, MONTH_DAY_YEAR).isNotNull(), F.lit(True)
    elif type_name.startswith("decimal"):
        readable, fits = cell.rlike(NUMBER), cell.try_cast(type_name).isNotNull()
    else:
        readable, fits = cell.rlike(WHOLE), F.split_part(cell, F.lit("."), F.lit(1)).try_cast(type_name).isNotNull()
    return F.when(cell.isNull(), None).when(~readable, "unreadable").when(~fits, "out_of_range")


def with_misfits(raw: DataFrame) -> DataFrame:
    """The raw rows unchanged, plus ``misfits``: each column that does not fit, with the reason."""
    found = [F.struct(F.lit(n).alias("column_name"), misfit(_filled(n), t).alias("reason")) for n, t in COLUMN_TYPES.items()]
    return raw.withColumn("misfits", F.filter(F.array(*found), lambda m: m["reason"].isNotNull()))


def split_by_fit(raw: DataFrame, out_root: str) -> tuple[int, int]:
    """Write misfit rows as delivered to ``quarantine`` and all others cleaned to ``clean`` below
    ``out_root``; returns the rows of both."""
    misfits = reduce(lambda a, b: a | b, [misfit(_filled(n), t).isNotNull() for n, t in COLUMN_TYPES.items()])
    quarantined = write_clean(with_misfits(raw.where(misfits)), f"{out_root}/quarantine")  # reasons are listed for these rows only
    return quarantined, write_clean(clean_results(with_misfits(raw).where(F.size("misfits") == 0).drop("misfits")), f"{out_root}/clean")


def fit_report(raw: DataFrame) -> DataFrame:
    """Per delivered file and column: filled cells, those that cannot be read, and those out of range."""
    fits = [F.when(_filled(n).isNotNull(), F.coalesce(misfit(_filled(n), t), F.lit("fits"))).alias(n) for n, t in COLUMN_TYPES.items()]
    counts = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.count(n).alias("filled"),
            F.count_if(F.col(n) == "unreadable").alias("unreadable"),
            F.count_if(F.col(n) == "out_of_range").alias("out_of_range"),
        )
        for n in COLUMN_TYPES
    ]
    return raw.select("source_file", *fits).groupBy("source_file").agg(F.array(*counts).alias("counts")).select("source_file", F.inline("counts"))
