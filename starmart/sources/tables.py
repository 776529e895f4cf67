"""Readers for the raw tables a readmissions job receives.

``root`` is any Hadoop URI holding one Parquet dataset per table (``<root>/<name>.parquet``).
The raw tables keep every value as delivered text, so they are read as stored with no casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESULTS = "readmission_results"
FACILITIES = "hospital_info"
CONDITIONS = "measure_conditions"
DUAL_STAYS = "dual_eligible_stays"

# Column order of the delivered results table.
RESULT_COLUMNS = (
    "facility_id",
    "facility_name",
    "state",
    "measure_name",
    "number_of_discharges",
    "footnote",
    "excess_readmission_ratio",
    "predicted_readmission_rate",
    "expected_readmission_rate",
    "number_of_readmissions",
    "start_date",
    "end_date",
    "source_file",
    "row_seq",
    "received_at",
)

# Column order of the facility file.
FACILITY_COLUMNS = (
    "facility_id",
    "facility_name",
    "address",
    "city_town",
    "state",
    "zip_code",
    "county_parish",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "hospital_overall_rating",
)


def _text_schema(columns, typed: dict[str, T.DataType] | None = None) -> T.StructType:
    typed = typed or {}
    return T.StructType([T.StructField(c, typed.get(c, T.StringType())) for c in columns])


# Declared schemas: every delivered value is text; the landing process adds row_seq and received_at.
RESULTS_SCHEMA = _text_schema(RESULT_COLUMNS, {"row_seq": T.LongType(), "received_at": T.TimestampType()})
FACILITIES_SCHEMA = _text_schema(FACILITY_COLUMNS)
CONDITIONS_SCHEMA = _text_schema(("measure_code", "condition_name"))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One table; with ``schema`` the columns are bound by name to the declared types and no
    schema-inference job runs."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESULTS, RESULTS_SCHEMA).select(*RESULT_COLUMNS)


def read_facilities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FACILITIES, FACILITIES_SCHEMA).select(*FACILITY_COLUMNS)


def read_conditions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONDITIONS, CONDITIONS_SCHEMA).select("measure_code", "condition_name")


def read_dual_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stays per facility and window, with those of dual-eligible patients."""
    return read_table(spark, root, DUAL_STAYS).select("record_id", "facility_id", "start_date", "stays", "dual_stays")


def read_inputs_schema(results: DataFrame):
    """The stored schema of the results table (used to type landed copies of it)."""
    return results.schema
