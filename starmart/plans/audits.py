"""Audits of the delivered results: orphans, repeated keys, unknown codes, state mismatches,
file deliveries, revisions and row-level rule breaks.

Raw results are reduced to one row per (facility, ...) group with a map-side combine before any
join, so a facility or file that carries a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import half_away_quotient, strict_date, unscaled
from starmart.functions.parse import col
from starmart.plans.warehouse import (
    FACT_KEY,
    FACT_COLUMNS,
    measure_code,
)

RESULT_KEY = ("facility_id", "measure_name", "start_date")


def orphan_facilities(results: DataFrame, facilities: DataFrame) -> DataFrame:
    """Result facilities absent from the facility file (exact text), with rows, names and files they carry."""
    per_name_file = results.groupBy("facility_id", "facility_name", "source_file").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_name_file.join(facilities.select("facility_id").distinct(), "facility_id", "left_anti")
    return orphans.groupBy("facility_id").agg(
        F.sum("n").alias("result_rows"),
        F.count_distinct("facility_name").alias("names"),
        F.count_distinct("source_file").alias("source_files"),
    )


def with_parsed_start(results: DataFrame) -> DataFrame:
    """Raw results with ``start_date`` read as clean results read it (month/day/year, strict)."""
    return results.withColumn("start_date", strict_date(col("start_date"), "start_date"))


def duplicate_result_keys(results: DataFrame) -> DataFrame:
    """(facility, measure, window) keys delivered more than once: rows, distinct lines and files."""
    return (
        with_parsed_start(results)
        .groupBy(*RESULT_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("row_seq").alias("distinct_lines"),
            F.count_distinct("source_file").alias("source_files"),
        )
        .where(F.col("rows") > 1)
    )


def unknown_measure_codes(results: DataFrame, conditions: DataFrame) -> DataFrame:
    """Measure codes without a condition label, with the result rows that carry them."""
    per_name = results.groupBy("measure_name").agg(F.count(F.lit(1)).alias("n"))
    coded = per_name.withColumn("measure_code", measure_code(F.col("measure_name")))
    known = conditions.select("measure_code").distinct()
    return coded.join(known, "measure_code", "left_anti").groupBy("measure_code").agg(F.sum("n").alias("rows"))


def state_mismatch_audit(results: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facilities whose delivered state differs from the facility file's (a null differs from any value)."""
    per_state = results.groupBy("facility_id", F.col("state").alias("results_state")).agg(F.count(F.lit(1)).alias("rows"))
    info = facilities.select("facility_id", F.col("state").alias("info_state"))
    joined = per_state.join(info, "facility_id")
    return joined.where(~F.col("results_state").eqNullSafe(F.col("info_state"))).select(
        "facility_id", "results_state", "info_state", "rows"
    )


def file_delivery_audit(results: DataFrame) -> DataFrame:
    """Per delivered file: receipt time, window, rows, distinct lines, keys it revises, and whether it
    arrived after a file of a newer window.

    Keys are reduced to one row per (key, file) before the per-key window, and the ordering of files
    runs over the file table (one row per delivered file).
    """
    parsed = with_parsed_start(results)
    files = parsed.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.min("start_date").alias("start_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_seq").alias("distinct_lines"),
    )
    # A file has one receipt time, so its keys carry it along and need no join with the file table.
    key_files = parsed.groupBy(*RESULT_KEY, "source_file").agg(F.min("received_at").alias("file_received_at"))
    by_key = Window.partitionBy(*RESULT_KEY)
    revised = (
        key_files.withColumn("first_received_at", F.min("file_received_at").over(by_key))
        .where(F.col("file_received_at") > F.col("first_received_at"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("revised_keys"))
    )
    earlier = Window.orderBy(F.col("received_us")).rangeBetween(Window.unboundedPreceding, -1)
    ordered = files.withColumn("received_us", F.unix_micros("received_at")).withColumn(
        "newest_earlier_start", F.max("start_date").over(earlier)
    )
    return ordered.join(revised, "source_file", "left").select(
        "source_file",
        "received_at",
        "start_date",
        "rows",
        "distinct_lines",
        F.coalesce("revised_keys", F.lit(0)).cast("long").alias("revised_keys"),
        F.coalesce(F.col("newest_earlier_start") > F.col("start_date"), F.lit(False)).alias("after_newer_release"),
    )


def fact_revision_diff(versions: DataFrame) -> DataFrame:
    """For each fact key whose first and latest delivered versions differ, both versions side by side.

    ``versions`` is the unmerged fact with source_file, row_seq and received_at. Versions are ordered by
    (received_at, row_seq); columns are compared null-safely. Rows are shuffled before they are grouped: most
    keys have one row, which grouping on both sides of the shuffle would sort twice and send twice, as first and latest.
    """
    payload = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    version = F.struct("received_at", "row_seq", "source_file", *payload)
    per_key = versions.repartition(*FACT_KEY).groupBy(*FACT_KEY).agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    differs = F.lit(False)
    for c in payload:
        differs = differs | ~F.col(f"first.{c}").eqNullSafe(F.col(f"latest.{c}"))
    return per_key.where(differs).select(
        *FACT_KEY,
        F.col("first.source_file").alias("first_source_file"),
        F.col("latest.source_file").alias("latest_source_file"),
        F.col("first.excess_readmission_ratio").alias("first_ratio"),
        F.col("latest.excess_readmission_ratio").alias("latest_ratio"),
        F.col("first.number_of_readmissions").alias("first_readmissions"),
        F.col("latest.number_of_readmissions").alias("latest_readmissions"),
    )


def _counted():
    return F.col("number_of_readmissions").isNotNull()


def state_bucket_count():
    """How many of counted / suppressed / unreported a cleaned row falls in (exactly one is right)."""
    return _counted().cast("int") + F.col("is_suppressed").cast("int") + (~F.col("is_reported")).cast("int")


def row_rules() -> list[tuple[str, F.Column]]:
    """Row-level rules over cleaned results, as (name, broken). A null value breaks none of the range rules."""
    ratio = F.col("excess_readmission_ratio")
    predicted = F.col("predicted_readmission_rate")
    expected = F.col("expected_readmission_rate")
    discharges = F.col("number_of_discharges")
    readmissions = F.col("number_of_readmissions")
    return [
        ("one_state", state_bucket_count() != 1),
        ("reported_without_rate", F.col("is_reported") & (predicted.isNull() | expected.isNull())),
        ("ratio_not_positive", F.coalesce(ratio <= 0, F.lit(False))),
        ("predicted_out_of_range", F.coalesce(~predicted.between(0, 100), F.lit(False))),
        ("expected_out_of_range", F.coalesce(~expected.between(0, 100), F.lit(False))),
        ("discharges_negative", F.coalesce(discharges < 0, F.lit(False))),
        ("readmissions_over_discharges", F.coalesce(readmissions > discharges, F.lit(False))),
    ]


def result_row_validation(clean: DataFrame) -> DataFrame:
    """One row per (row_seq, rule) a cleaned result row breaks; repeated lines give one row."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules()]), lambda x: x.isNotNull())
    flagged = clean.select("row_seq", "source_file", F.explode(broken).alias("rule"))
    return flagged.distinct()


def result_state_buckets(clean: DataFrame) -> DataFrame:
    """Per delivered file: rows counted, suppressed and unreported, and rows in none or several buckets."""
    return clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_counted()).alias("counted"),
        F.count_if("is_suppressed").alias("suppressed"),
        F.count_if(~F.col("is_reported")).alias("unreported"),
        F.count_if(state_bucket_count() != 1).alias("misfit"),
    )


# One unit in the last place of a four-place ratio.
RATIO_TOLERANCE_UNITS = 1


def ratio_consistency_audit(w, tolerance_units: int = RATIO_TOLERANCE_UNITS) -> DataFrame:
    """Reported results whose published excess ratio differs from predicted / expected rate.

    The implied ratio is the exact quotient of the two published rates rounded half away from zero to
    four places (integer arithmetic); rows differing by more than ``tolerance_units`` in the fourth
    place are listed. A zero expected rate gives no implied ratio and is listed.
    """
    ratio = F.col("excess_readmission_ratio")
    implied = half_away_quotient(
        unscaled(F.col("predicted_readmission_rate")), unscaled(F.col("expected_readmission_rate")), scale=4, precision=18
    )
    rows = w.fact.where("is_reported").select(
        "facility_id", "measure_id", "start_date", "excess_readmission_ratio",
        "predicted_readmission_rate", "expected_readmission_rate", implied.alias("implied_ratio"),
    )
    difference = (ratio - F.col("implied_ratio")).cast("decimal(18,4)")
    off = F.col("implied_ratio").isNull() | (F.abs(difference) > F.lit(tolerance_units) / F.lit(10_000))
    return (
        rows.withColumn("difference", difference)
        .where(off)
        .join(w.measures(), "measure_id")
        .select(
            "facility_id",
            "measure_code",
            "start_date",
            "excess_readmission_ratio",
            "predicted_readmission_rate",
            "expected_readmission_rate",
            "implied_ratio",
            "difference",
        )
    )
