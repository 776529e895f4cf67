"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from starmart.plans import jobs
from starmart.plans.duckdb_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows

JOB_FOR = {
    "release_merge_upsert": jobs.upserted_fact,
    "build_dim_measure": jobs.dim_measure,
    "build_dim_facility": jobs.dim_facility,
    "national_totals": jobs.national_totals,
    "measure_coverage": jobs.measure_coverage,
    "footnote_by_reported": jobs.footnote_by_reported,
    "release_trend_by_measure": jobs.release_trend_by_measure,
    "state_summary_by_release": jobs.state_summary_by_release,
    "ratio_histogram": jobs.ratio_histogram,
    "state_measure_coverage": jobs.state_measure_coverage,
    "ownership_penalty_summary": jobs.ownership_penalty_summary,
    "readmission_volume_by_state": jobs.readmission_volume_by_state,
    "measure_median_ratio": jobs.measure_median_ratio,
    "facility_ratio_change": jobs.facility_ratio_change,
    "worst_facilities_by_state": jobs.worst_facilities_by_state,
    "facility_scorecard": jobs.facility_scorecard,
    "orphan_facilities": jobs.orphan_facilities,
    "duplicate_result_keys": jobs.duplicate_result_keys,
    "unknown_measure_codes": jobs.unknown_measure_codes,
    "state_mismatch_audit": jobs.state_mismatch_audit,
    "result_state_buckets": jobs.result_state_buckets,
    "profile_reporting_windows": jobs.profile_reporting_windows,
    "profile_value_counts_with_null": jobs.profile_value_counts_with_null,
    "profile_key_match_rate": jobs.profile_key_match_rate,
    "leading_zero_audit": jobs.leading_zero_audit,
    "null_token_census": jobs.null_token_census,
    "profile_preview_rows": jobs.profile_preview_rows,
    "clean_results": jobs.clean_results_table,
    "clean_facilities": jobs.clean_facilities_table,
    "build_fact_readmission": jobs.fact_readmission,
    "raw_feed_landing": jobs.raw_feed_landing,
    "csv_roundtrip_text": jobs.csv_roundtrip_text,
    "warehouse_publish": jobs.warehouse_publish,
    "measure_spread": jobs.measure_spread,
    "facility_measure_wide": jobs.facility_measure_wide,
    "persistent_penalized_facilities": jobs.persistent_penalized_facilities,
    "facility_name_history": jobs.facility_name_history,
    "fact_revision_diff": jobs.fact_revision_diff,
    "result_row_validation": jobs.result_row_validation,
    "file_delivery_audit": jobs.file_delivery_audit,
    "profile_top_values": jobs.profile_top_values,
    "profile_numeric_summary": jobs.profile_numeric_summary,
    "ratio_consistency_audit": jobs.ratio_consistency_audit,
    "state_penalty_trend": jobs.state_penalty_trend,
    "profile_shape_types": jobs.profile_shape_types,
    "csv_inferred_types": jobs.csv_inferred_types,
    "quality_gate": jobs.check_gate,
    "constraint_violations": jobs.star_constraint_violations,
}

# Queries whose jobs live outside the library (they need a feed folder built first); their reference
# SQL is checked from the entry module's own tests.
OUTSIDE_LIBRARY = {"stream_results_landing", "stream_latest_results", "stream_state_release_counts"}


def test_every_reference_query_has_a_job():
    assert set(REFERENCE_SQL) == set(JOB_FOR) | OUTSIDE_LIBRARY


@pytest.mark.parametrize("name", sorted(JOB_FOR))
def test_matches_reference_sql(spark, sf001, name):
    got = JOB_FOR[name](spark, sf001).collect()
    want = duckdb_rows(sf001, REFERENCE_SQL[name])
    assert_same_rows(got, want, name)


@pytest.mark.parametrize("name", ["orphan_facilities", "quality_gate", "constraint_violations"])
def test_matches_reference_sql_on_odd_tables(spark, data_root, name):
    """The tables with nulls, repeated rows and repeated keys."""
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    got = JOB_FOR[name](spark, root).collect()
    assert_same_rows(got, duckdb_rows(root, REFERENCE_SQL[name]), name)
