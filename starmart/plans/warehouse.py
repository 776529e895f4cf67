"""The star schema: facility and measure dimensions and the readmission fact.

Everything here is lazy. ``load_warehouse`` composes the cleaners and builders over the raw tables
so a view reads ``fact``, ``dim_facility`` and ``dim_measure`` without caring whether they come from
the raw tables or from a published run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import NOT_AVAILABLE_TOKEN, strict_fixed_point, strict_narrow_int, strip_affixes
from starmart.functions.parse import col, sql_text, whole_number_sql
from starmart.operators.latest import latest_per_key
from starmart.plans.cleaning import clean_facilities, clean_results
from starmart.sources.tables import read_conditions, read_facilities, read_results

MEASURE_PREFIX = "READM-30-"
MEASURE_SUFFIX = "-HRRP"

FACT_KEY = ("facility_id", "measure_id", "start_date")
VERSION_ORDER = ("received_at", "row_seq")
FACT_COLUMNS = (
    "facility_id",
    "measure_id",
    "start_date",
    "end_date",
    "number_of_discharges",
    "number_of_readmissions",
    "excess_readmission_ratio",
    "predicted_readmission_rate",
    "expected_readmission_rate",
    "footnote",
    "is_suppressed",
    "is_reported",
)
DIM_FACILITY_COLUMNS = (
    "facility_id",
    "facility_name",
    "city",
    "state",
    "zip_code",
    "county",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "overall_rating",
    "record_source",
)
MASTER_SOURCE = "hospital_info"
FALLBACK_SOURCE = "hrrp_fallback"


class UnknownMeasureCodes(ValueError):
    """Raised when measure names carry codes that the condition lookup does not label."""


def measure_code(measure_name):
    """The condition code inside a measure name (``READM-30-HIP-KNEE-HRRP`` -> ``HIP-KNEE``)."""
    return strip_affixes(measure_name, MEASURE_PREFIX, MEASURE_SUFFIX)


def build_dim_facility(facilities: DataFrame, results: DataFrame) -> DataFrame:
    """Every facility-file row tagged ``hospital_info``, plus one ``hrrp_fallback`` row per result facility
    missing from the file, named and placed by that facility's first delivered row.

    ``facilities`` is the cleaned facility file; ``results`` needs facility_id, facility_name, state,
    received_at and row_seq. Rows of listed facilities are left out before anything is grouped, so only the
    few rows of missing ones are sorted.
    """
    rating = col("hospital_overall_rating")
    rating_number = whole_number_sql(
        f"CASE WHEN {rating} <=> {sql_text(NOT_AVAILABLE_TOKEN)} THEN NULL ELSE {rating} END", "hospital_overall_rating"
    )
    master = facilities.select(
        "facility_id",
        "facility_name",
        F.col("city_town").alias("city"),
        "state",
        "zip_code",
        F.col("county_parish").alias("county"),
        "hospital_type",
        "hospital_ownership",
        F.col("emergency_services").eqNullSafe("Yes").alias("emergency_services"),
        strict_narrow_int(f"({rating_number})", "hospital_overall_rating", "smallint").alias("overall_rating"),
        F.lit(MASTER_SOURCE).alias("record_source"),
    )
    unlisted = results.select("facility_id", "received_at", "row_seq", "facility_name", "state").join(facilities.select("facility_id"), "facility_id", "left_anti")
    missing = unlisted.groupBy("facility_id").agg(F.min(F.struct("received_at", "row_seq", "facility_name", "state")).alias("first"))
    text_null = F.lit(None).cast("string")
    fallback = missing.select(
        "facility_id",
        F.col("first.facility_name").alias("facility_name"),
        text_null.alias("city"),
        F.col("first.state").alias("state"),
        text_null.alias("zip_code"),
        text_null.alias("county"),
        text_null.alias("hospital_type"),
        text_null.alias("hospital_ownership"),
        F.lit(None).cast("boolean").alias("emergency_services"),
        F.lit(None).cast("smallint").alias("overall_rating"),
        F.lit(FALLBACK_SOURCE).alias("record_source"),
    )
    return master.unionByName(fallback)


def labelled_measures(results: DataFrame, conditions: DataFrame) -> DataFrame:
    """Distinct measure names with their code and condition label (null label for an unknown code)."""
    ids = results.select(F.col("measure_name").alias("measure_id")).distinct()
    coded = ids.withColumn("measure_code", measure_code(F.col("measure_id")))
    # No hint: the planner broadcasts the lookup when its size statistics are under the broadcast
    # threshold, and falls back to a shuffle join otherwise.
    lookup = conditions.select("measure_code", "condition_name")
    return coded.join(lookup, "measure_code", "left").select("measure_id", "measure_code", "condition_name")


def build_dim_measure(results: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per measure name seen, with its code and condition label.

    Raises :class:`UnknownMeasureCodes` naming every code without a label, so nothing downstream runs on
    an unlabelled measure. What remains has at most four spellings of each code in the lookup (with or
    without prefix and suffix), so it is kept as a small local table.
    """
    labelled = labelled_measures(results, conditions)
    rows = labelled.collect()
    unknown = sorted({r["measure_code"] for r in rows if r["condition_name"] is None}, key=lambda c: (c is None, c))
    if unknown:
        raise UnknownMeasureCodes(f"{len(unknown)} measure codes have no label: " + ", ".join(map(repr, unknown)))
    return results.sparkSession.createDataFrame(rows, labelled.schema)


def build_fact(clean: DataFrame, with_version: bool = False) -> DataFrame:
    """The typed twelve-column fact, one row per cleaned row. Rates become ``decimal(7,4)`` rounded half
    away from zero; a magnitude of 1000 or more fails the job.

    With ``with_version`` the row also keeps source_file, row_seq and received_at, which order versions.
    """
    cols = [
        F.col("facility_id"),
        F.col("measure_name").alias("measure_id"),
        F.col("start_date"),
        F.col("end_date"),
        strict_narrow_int(col("number_of_discharges"), "number_of_discharges").alias("number_of_discharges"),
        strict_narrow_int(col("number_of_readmissions"), "number_of_readmissions").alias("number_of_readmissions"),
        strict_fixed_point(col("excess_readmission_ratio"), "excess_readmission_ratio").alias("excess_readmission_ratio"),
        strict_fixed_point(col("predicted_readmission_rate"), "predicted_readmission_rate").alias(
            "predicted_readmission_rate"
        ),
        strict_fixed_point(col("expected_readmission_rate"), "expected_readmission_rate").alias(
            "expected_readmission_rate"
        ),
        strict_narrow_int(col("footnote"), "footnote", "smallint").alias("footnote"),
        F.col("is_suppressed"),
        F.col("is_reported"),
    ]
    if with_version:
        cols += [F.col("source_file"), F.col("row_seq"), F.col("received_at")]
    return clean.select(*cols)


def merge_releases(versions: DataFrame) -> DataFrame:
    """One row per fact key, taken whole from its latest version (latest received_at, then greatest row_seq).

    Identical repeated lines collapse to one row; a later correction replaces every column, nulls
    included. ``versions`` is :func:`build_fact` output with ``with_version=True``.
    """
    latest = latest_per_key(versions, FACT_KEY, VERSION_ORDER)
    return latest.select(*FACT_COLUMNS, "source_file")


@dataclass(frozen=True)
class Warehouse:
    """The three star-schema tables a view reads."""

    fact: DataFrame
    dim_facility: DataFrame
    dim_measure: DataFrame
    # Rows with the fact's start dates that are cheaper to read than the merged fact, if there are any.
    dated_rows: DataFrame | None = None

    def windows(self) -> DataFrame:
        """The distinct reporting windows, numbered from 1 in date order."""
        dates = (self.fact if self.dated_rows is None else self.dated_rows).select("start_date").distinct()
        return dates.withColumn("window_index", F.row_number().over(Window.orderBy("start_date")))

    def measures(self) -> DataFrame:
        """The measure dimension, broadcast: its size is bounded once every code is known."""
        return F.broadcast(self.dim_measure)


@dataclass(frozen=True)
class RawInputs:
    results: DataFrame
    facilities: DataFrame
    conditions: DataFrame


def read_inputs(spark: SparkSession, root: str) -> RawInputs:
    return RawInputs(read_results(spark, root), read_facilities(spark, root), read_conditions(spark, root))


def build_warehouse(inputs: RawInputs) -> Warehouse:
    """Clean both extracts, build the dimensions and merge every release into the fact."""
    clean = clean_results(inputs.results)
    facilities = clean_facilities(inputs.facilities)
    dim_measure = build_dim_measure(clean, inputs.conditions)
    dim_facility = build_dim_facility(facilities, clean)
    fact = merge_releases(build_fact(clean, with_version=True))
    return Warehouse(fact=fact, dim_facility=dim_facility, dim_measure=dim_measure, dated_rows=clean)


def load_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return build_warehouse(read_inputs(spark, root))
