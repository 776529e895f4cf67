"""Runnable jobs: one function per query, each taking a session and the folder holding the raw tables.

A job reads ``readmission_results``, ``hospital_info`` and ``measure_conditions`` below ``root`` and
returns the query's DataFrame. Jobs whose work includes writing (cleaned tables, landed raw tables,
check reports, published warehouses, exports) write below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back. Each run starts in a new folder unless ``out``
names one; a run on the folder of an earlier one replaces its tables, skips landed files and resumes merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import profile as P
from starmart.operators.dependencies import column_dependencies
from starmart.plans import audits, combinations, dashboard, estimates, level_shifts, name_match, penalties, releases, sketches, trends, type_fit, views
from starmart.plans.checks import announced, constraint_violations, quality_check_report, quality_gate
from starmart.plans.cleaning import clean_facilities, clean_results
from starmart.plans.history import run_history_refresh
from starmart.plans.publish import export_views, publish_warehouse, read_published, register_views
from starmart.plans.refresh import run_full_refresh
from starmart.plans.upsert import VERSION_COLUMNS, add_files, read_latest
from starmart.plans.warehouse import (
    read_inputs,
    build_dim_facility,
    build_dim_measure,
    build_fact,
    load_warehouse,
    merge_releases,
)
from starmart.session import new_run_path
from starmart.sources.csv import bind_by_name, infer_column_types, read_csv_text, write_csv_text
from starmart.sources.fs import new_run_id
from starmart.sources.landing import land_files, read_landed
from starmart.sources.parquet import kept, read_current, write_version
from starmart.sources.tables import RESULT_COLUMNS, read_conditions, read_dual_stays, read_facilities, read_inputs_schema, read_results

# Raw result columns with few distinct values, profiled as full frequency tables.
LOW_CARDINALITY_COLUMNS = ("footnote", "measure_name", "state", "source_file")
# Raw result columns that hold numbers as text.
NUMERIC_TEXT_COLUMNS = (
    "number_of_discharges",
    "number_of_readmissions",
    "excess_readmission_ratio",
    "predicted_readmission_rate",
    "expected_readmission_rate",
)
# Raw result columns that describe a result; measured values would identify rows only by chance.
DESCRIPTIVE_COLUMNS = ("facility_id", "facility_name", "state", "measure_name", "start_date", "end_date", "source_file")
PREVIEW_ROWS = 5


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_results(read_results(spark, root))


def _clean_facilities(spark: SparkSession, root: str) -> DataFrame:
    return clean_facilities(read_facilities(spark, root))


# Cleaning and building ----------------------------------------------------------------------


def clean_results_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw results, replace the cleaned Parquet table, and return it (row count logged)."""
    table = out or new_run_path(spark, "clean_results")
    rows = write_version(_clean(spark, root), table)
    print(f"clean_results: wrote {rows:,} rows to {table}")
    return read_current(spark, table)


def clean_facilities_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the facility file, replace the cleaned Parquet table, and return it (row count logged)."""
    table = out or new_run_path(spark, "clean_facilities")
    rows = write_version(_clean_facilities(spark, root), table)
    print(f"clean_facilities: wrote {rows:,} rows to {table}")
    return read_current(spark, table)


def dim_facility(spark: SparkSession, root: str) -> DataFrame:
    """The facility dimension: every facility-file row plus a fallback row per unknown result facility."""
    return build_dim_facility(_clean_facilities(spark, root), _clean(spark, root))


def dim_measure(spark: SparkSession, root: str) -> DataFrame:
    """The measure dimension: one row per measure seen, with code and condition label; unknown codes stop the job."""
    return build_dim_measure(_clean(spark, root), read_conditions(spark, root))


def fact_readmission(spark: SparkSession, root: str) -> DataFrame:
    """The typed twelve-column fact, one row per delivered row (repeats and revisions kept)."""
    return build_fact(_clean(spark, root))


def merged_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every release and correction merged into one fact, all files at once (the lazy form views use)."""
    return merge_releases(build_fact(_clean(spark, root), with_version=True))


def upserted_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add every delivered file not added yet to the table of versions below ``out``, and return the latest
    version of each key: twelve fact columns with the winning source_file."""
    versions = build_fact(_clean(spark, root), with_version=True)
    store = out or new_run_path(spark, "release_merge_upsert")
    added = add_files(spark, versions, store)
    print(f"release_merge_upsert: added {len(added)} files to {store}")
    return read_latest(spark, store, versions.select(*VERSION_COLUMNS).schema)


# Views and dashboard -----------------------------------------------------------------------------


def penalized_facilities(spark: SparkSession, root: str) -> DataFrame:
    return views.penalized_facilities(load_warehouse(spark, root))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.state_summary(load_warehouse(spark, root))


def worst_facilities(spark: SparkSession, root: str) -> DataFrame:
    return views.worst_facilities(load_warehouse(spark, root))


def national_measure_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.national_measure_summary(load_warehouse(spark, root))


def national_totals(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.national_totals(load_warehouse(spark, root))


def measure_coverage(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.measure_coverage(load_warehouse(spark, root))


def state_ranking(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.state_ranking(views.state_summary(load_warehouse(spark, root)))


def penalized_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.penalized_drilldown(views.penalized_facilities(load_warehouse(spark, root)))


def worst_condition_mix(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.worst_condition_mix(views.worst_facilities(load_warehouse(spark, root)))


def measure_spread(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.measure_spread(load_warehouse(spark, root))


def footnote_by_reported(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.footnote_by_reported(load_warehouse(spark, root))


# Trends and distributions --------------------------------------------------------------------------


def release_trend_by_measure(spark: SparkSession, root: str) -> DataFrame:
    return trends.release_trend_by_measure(load_warehouse(spark, root))


def state_summary_by_release(spark: SparkSession, root: str) -> DataFrame:
    return trends.state_summary_by_release(load_warehouse(spark, root))


def facility_ratio_change(spark: SparkSession, root: str) -> DataFrame:
    return trends.facility_ratio_change(load_warehouse(spark, root))


def persistent_penalized_facilities(spark: SparkSession, root: str) -> DataFrame:
    return trends.persistent_penalized_facilities(load_warehouse(spark, root))


def facility_name_history(spark: SparkSession, root: str) -> DataFrame:
    return trends.facility_name_history(_clean(spark, root))


def worst_facilities_by_state(spark: SparkSession, root: str) -> DataFrame:
    return trends.worst_facilities_by_state(load_warehouse(spark, root))


def measure_median_ratio(spark: SparkSession, root: str) -> DataFrame:
    return trends.measure_median_ratio(load_warehouse(spark, root))


def readmission_volume_by_state(spark: SparkSession, root: str) -> DataFrame:
    return trends.readmission_volume_by_state(load_warehouse(spark, root))


def facility_measure_wide(spark: SparkSession, root: str) -> DataFrame:
    return trends.facility_measure_wide(load_warehouse(spark, root))


def ratio_histogram(spark: SparkSession, root: str) -> DataFrame:
    return trends.ratio_histogram(load_warehouse(spark, root))


def ownership_penalty_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.ownership_penalty_summary(load_warehouse(spark, root))


def state_measure_coverage(spark: SparkSession, root: str) -> DataFrame:
    return trends.state_measure_coverage(load_warehouse(spark, root))


def facility_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return trends.facility_scorecard(load_warehouse(spark, root))


def approx_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_ratio_quantiles(load_warehouse(spark, root))


def approx_distinct_facilities_by_state(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_distinct_facilities_by_state(read_results(spark, root))


def peer_median_penalty(spark: SparkSession, root: str) -> DataFrame:
    return penalties.peer_median_penalty(load_warehouse(spark, root), read_dual_stays(spark, root))


def payment_reduction_estimate(spark: SparkSession, root: str) -> DataFrame:
    return penalties.payment_reduction_estimate(load_warehouse(spark, root), read_dual_stays(spark, root))


def excess_readmission_burden(spark: SparkSession, root: str) -> DataFrame:
    return penalties.excess_readmission_burden(load_warehouse(spark, root))


def release_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_drift_report(load_warehouse(spark, root))


def result_version_history(spark: SparkSession, root: str) -> DataFrame:
    return releases.result_version_history(build_fact(_clean(spark, root), with_version=True))


def state_penalty_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.state_penalty_trend(load_warehouse(spark, root))


def report_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The state summary as it stood when each results file had arrived."""
    return releases.report_as_of(build_fact(_clean(spark, root), with_version=True), dim_facility(spark, root))


def release_sketches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct facilities over any span of releases, estimated from one stored summary per window."""
    return sketches.release_sketches(spark, load_warehouse(spark, root), out or new_run_path(spark, "release_sketches"))


def ratio_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Windows in which a facility's excess ratio for a condition moved to a new level."""
    return level_shifts.ratio_level_shifts(load_warehouse(spark, root))


def penalty_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Penalty rates by state, ownership and condition, with every subtotal."""
    return combinations.penalty_subtotals(load_warehouse(spark, root))


def conditions_penalized_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of conditions penalized at the same facility, and how far that exceeds chance."""
    return combinations.conditions_penalized_together(load_warehouse(spark, root))


def penalty_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each state's penalty rate with a 95% confidence interval over its facilities."""
    return estimates.penalty_rate_intervals(load_warehouse(spark, root))


def stabilised_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's lasting excess ratio per condition, small facilities drawn towards the average."""
    return estimates.stabilised_ratios(load_warehouse(spark, root))


def raw_column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which descriptive columns of the raw results determine others, and how many rows break the rule."""
    return column_dependencies(read_results(spark, root), DESCRIPTIVE_COLUMNS)


# Audits ----------------------------------------------------------------------------------------------


def ratio_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.ratio_consistency_audit(load_warehouse(spark, root))


def orphan_facilities(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_facilities(read_results(spark, root), read_facilities(spark, root))


def duplicate_result_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_result_keys(read_results(spark, root))


def unknown_measure_codes(spark: SparkSession, root: str) -> DataFrame:
    return audits.unknown_measure_codes(read_results(spark, root), read_conditions(spark, root))


def state_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.state_mismatch_audit(read_results(spark, root), read_facilities(spark, root))


def file_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.file_delivery_audit(read_results(spark, root))


def fact_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    return audits.fact_revision_diff(build_fact(_clean(spark, root), with_version=True))


def unlisted_facility_match(spark: SparkSession, root: str) -> DataFrame:
    return name_match.unlisted_facility_match(dim_facility(spark, root))


def type_fit_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write misfit rows and cleaned rows apart, and return the misfits counted per file and column."""
    raw, path = read_results(spark, root), new_run_path(spark, "type_fit")
    quarantined, loaded = type_fit.split_by_fit(raw, path)
    print(f"type_fit_quarantine: {quarantined:,} rows set aside, {loaded:,} cleaned, below {path}")
    return type_fit.fit_report(raw)


def result_row_validation(spark: SparkSession, root: str) -> DataFrame:
    return audits.result_row_validation(_clean(spark, root))


def result_state_buckets(spark: SparkSession, root: str) -> DataFrame:
    return audits.result_state_buckets(_clean(spark, root))


def star_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the unpublished star schema, the fact unmerged (keys may repeat)."""
    clean = _clean(spark, root)
    facilities = _clean_facilities(spark, root)
    return constraint_violations(
        build_dim_facility(facilities, clean), build_dim_measure(clean, read_conditions(spark, root)), build_fact(clean)
    )


# Quality checks ----------------------------------------------------------------------------------------


def check_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the fifteen checks for every delivered file, store the report, and return it."""
    raw = read_results(spark, root)
    raw_fac = read_facilities(spark, root)
    report = quality_check_report(raw, clean_results(raw), raw_fac, clean_facilities(raw_fac))
    path = new_run_path(spark, "quality_check_report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def check_gate(spark: SparkSession, root: str) -> DataFrame:
    """Tally the check report per delivered file and decide acceptance; a warning names the rejected files."""
    raw = read_results(spark, root)
    raw_fac = read_facilities(spark, root)
    return announced(kept(quality_gate(quality_check_report(raw, clean_results(raw), raw_fac, clean_facilities(raw_fac))), "quality_gate"))


# Profiling ---------------------------------------------------------------------------------------------


def profile_shape_types(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and each column's type of the raw results table."""
    return P.shape_types(read_results(spark, root))


def profile_top_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent non-null values of each raw text column (exposes sentinels and null tokens)."""
    raw = read_results(spark, root)
    return P.top_values(raw, P.string_columns(raw))


def profile_value_counts_with_null(spark: SparkSession, root: str) -> DataFrame:
    """Full frequency tables, null counted as a value, for the low-cardinality raw columns."""
    return P.value_counts(read_results(spark, root), LOW_CARDINALITY_COLUMNS)


def profile_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each numeric-looking raw column, read leniently."""
    return P.numeric_summary(read_results(spark, root), NUMERIC_TEXT_COLUMNS)


def profile_key_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file, the share of rows whose facility ID (as text) is in the facility file."""
    return P.key_match_rate(read_results(spark, root), "facility_id", read_facilities(spark, root), "facility_id", ["source_file"])


def profile_reporting_windows(spark: SparkSession, root: str) -> DataFrame:
    """The distinct reporting windows as delivered text, with their rows and files."""
    return read_results(spark, root).groupBy("start_date", "end_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("source_files")
    )


def profile_preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first delivered rows by row_seq: a top-k, never a global sort into one task."""
    return read_results(spark, root).orderBy("row_seq").limit(PREVIEW_ROWS)


def leading_zero_audit(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers and ZIP codes that a numeric read would corrupt by dropping leading zeros."""
    results = read_results(spark, root)
    facilities = read_facilities(spark, root)
    return (
        P.leading_zero_exposure(results, "facility_id", "readmission_results")
        .unionByName(P.leading_zero_exposure(facilities, "facility_id", "hospital_info"))
        .unionByName(P.leading_zero_exposure(facilities, "zip_code", "hospital_info"))
    )


def null_token_census(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells equal to each null token, per column: what cleaning will turn into nulls."""
    raw = read_results(spark, root)
    return P.token_census(raw, P.string_columns(raw))


# CSV text ----------------------------------------------------------------------------------------------

# Types bound by header name when the raw results' CSV text is read back.
ROUNDTRIP_TYPES = {c: ("bigint" if c == "row_seq" else "string") for c in RESULT_COLUMNS if c != "received_at"}


def _results_csv(spark: SparkSession, root: str) -> str:
    path = new_run_path(spark, "results_csv")
    write_csv_text(read_results(spark, root).drop("received_at"), path)
    return path


def csv_roundtrip_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw results as headed CSV part files and read them back by header name."""
    return bind_by_name(read_csv_text(spark, _results_csv(spark, root)), ROUNDTRIP_TYPES)


def csv_inferred_types(spark: SparkSession, root: str) -> DataFrame:
    """The type a numeric CSV reader would infer per column, and the values it would change."""
    return infer_column_types(read_csv_text(spark, _results_csv(spark, root)))


# Landing, publishing, exporting, refreshing ------------------------------------------------------------------


def raw_feed_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every delivered file into a raw table (file by file, skipping landed files) and return it."""
    raw = read_results(spark, root)
    table = out or new_run_path(spark, "raw_landing")
    landed = land_files(spark, raw, table)
    print(f"raw_feed_landing: landed {len(landed)} files into {table}")
    return read_landed(spark, table, read_inputs_schema(raw), list(RESULT_COLUMNS))


def warehouse_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and publish the star schema all or nothing; register the views over the published run."""
    target = out or new_run_path(spark, "warehouse")
    published, counts, message = publish_warehouse(spark, load_warehouse(spark, root), target)
    print(f"warehouse_publish: {message}")
    if published:
        register_views(spark, read_published(spark, target))
    return counts


def view_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the warehouse, register its views and export each as a sorted, headed CSV file."""
    target = out or new_run_path(spark, "warehouse")
    published, _, message = publish_warehouse(spark, load_warehouse(spark, root), target)
    print(f"view_csv_export: {message}")
    names = register_views(spark, read_published(spark, target)) if published else []
    return export_views(spark, {n: spark.table(n) for n in names}, f"{target}/exports/{new_run_id()}")


def full_refresh_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per delivered file: clean, check, gate, build, publish, register views and export them."""
    return run_full_refresh(spark, read_inputs(spark, root), out or new_run_path(spark, "full_refresh"))


def history_refresh_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge every accepted file, in order of receipt, into one published warehouse of all releases."""
    return run_history_refresh(spark, read_inputs(spark, root), out or new_run_path(spark, "history_refresh"))


# Models ------------------------------------------------------------------------------------------------


def _model_session(spark: SparkSession) -> SparkSession:
    """A sibling session (same SparkContext) for Spark ML fits.

    Once a session has collected an ``Observation`` (the counted Parquet writes do), that session
    object no longer serializes, and ML fits that capture the session in a task closure fail; a
    fresh sibling session avoids it.
    """
    return spark.newSession()


def penalty_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on earlier windows, save the model, and score the latest window's reported pairs."""
    from starmart.plans.models import train_and_score

    path = new_run_path(spark, "penalty_risk_model")
    _, scored = train_and_score(load_warehouse(_model_session(spark), root), path)
    print(f"penalty_risk_model: saved to {path}")
    return scored.select("facility_id", "measure_code", "score")


def facility_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster facilities by their six-condition excess-ratio profiles."""
    from starmart.plans.models import facility_profile_clusters as clusters

    return clusters(load_warehouse(_model_session(spark), root))
