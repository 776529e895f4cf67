"""Reference SQL for DuckDB: the same queries written independently over the raw tables.

Each constant is a complete query over the views ``readmission_results``, ``hospital_info`` and
``measure_conditions`` and is named for what it computes. The tests run them in DuckDB and compare
with the Spark jobs. Rounding is done in integers (half away from zero), because DuckDB's decimal
``avg`` and ``/`` return doubles.
"""

from __future__ import annotations

from starmart.functions.tokens import NULL_TOKENS, SUPPRESSED_TOKEN


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = "(" + ", ".join(_quote(t) for t in NULL_TOKENS) + ")"


def _nt(col: str) -> str:
    """The cell, or NULL when it is a null token."""
    return f"(CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END)"


def _whole(expr: str) -> str:
    return f"CAST(CAST({expr} AS DOUBLE) AS BIGINT)"


def _round4(num: str, den: str) -> str:
    """num / den rounded half away from zero to 4 places, both integers; NULL for a zero or NULL den."""
    return (
        f"CAST(CAST(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))) END AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(7,4))"
    )


def _mean4(col: str) -> str:
    return _round4(f"CAST(sum(CAST({col} * 10000 AS BIGINT)) AS BIGINT)", f"count({col})")


def _rate4(hits: str, total: str) -> str:
    return _round4(f"CAST(({hits}) * 10000 AS BIGINT)", total)


_PENALIZED = "coalesce(excess_readmission_ratio > 1.0, false)"

# Cleaned results, typed fact versions, merged fact and both dimensions, as CTEs.
WAREHOUSE_CTES = f"""
clean AS (
  SELECT {_nt('facility_id')} AS facility_id, {_nt('facility_name')} AS facility_name, {_nt('state')} AS state,
         {_nt('measure_name')} AS measure_name,
         {_whole(_nt('number_of_discharges'))} AS number_of_discharges,
         {_whole(_nt('footnote'))} AS footnote,
         CAST({_nt('excess_readmission_ratio')} AS DOUBLE) AS excess_readmission_ratio,
         CAST({_nt('predicted_readmission_rate')} AS DOUBLE) AS predicted_readmission_rate,
         CAST({_nt('expected_readmission_rate')} AS DOUBLE) AS expected_readmission_rate,
         CASE WHEN number_of_readmissions = {_quote(SUPPRESSED_TOKEN)} THEN NULL
              ELSE {_whole(_nt('number_of_readmissions'))} END AS number_of_readmissions,
         CAST(strptime({_nt('start_date')}, '%m/%d/%Y') AS DATE) AS start_date,
         CAST(strptime({_nt('end_date')}, '%m/%d/%Y') AS DATE) AS end_date,
         source_file, row_seq, received_at,
         coalesce(number_of_readmissions = {_quote(SUPPRESSED_TOKEN)}, false) AS is_suppressed,
         {_nt('excess_readmission_ratio')} IS NOT NULL AS is_reported,
         {_nt('excess_readmission_ratio')} AS ratio_text,
         {_nt('predicted_readmission_rate')} AS predicted_text,
         {_nt('expected_readmission_rate')} AS expected_text
  FROM readmission_results
),
versions AS (
  SELECT facility_id, measure_name AS measure_id, start_date, end_date,
         CAST(number_of_discharges AS INTEGER) AS number_of_discharges,
         CAST(number_of_readmissions AS INTEGER) AS number_of_readmissions,
         CAST(CAST(ratio_text AS DECIMAL(18,8)) AS DECIMAL(7,4)) AS excess_readmission_ratio,
         CAST(CAST(predicted_text AS DECIMAL(18,8)) AS DECIMAL(7,4)) AS predicted_readmission_rate,
         CAST(CAST(expected_text AS DECIMAL(18,8)) AS DECIMAL(7,4)) AS expected_readmission_rate,
         CAST(footnote AS SMALLINT) AS footnote, is_suppressed, is_reported, source_file, row_seq, received_at
  FROM clean
),
fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, measure_id, start_date
                                 ORDER BY received_at DESC, row_seq DESC) AS rn
    FROM versions) WHERE rn = 1
),
dim_measure AS (
  SELECT m.measure_id, m.measure_code, c.condition_name
  FROM (SELECT DISTINCT measure_name AS measure_id,
               regexp_replace(regexp_replace(measure_name, '^READM-30-', ''), '-HRRP$', '') AS measure_code
        FROM clean) m
  JOIN measure_conditions c USING (measure_code)
),
clean_fac AS (
  SELECT {_nt('facility_id')} AS facility_id, {_nt('facility_name')} AS facility_name, {_nt('address')} AS address,
         {_nt('city_town')} AS city_town,
         {_nt('state')} AS state, {_nt('zip_code')} AS zip_code, {_nt('county_parish')} AS county_parish,
         {_nt('hospital_type')} AS hospital_type, {_nt('hospital_ownership')} AS hospital_ownership,
         {_nt('emergency_services')} AS emergency_services, {_nt('hospital_overall_rating')} AS hospital_overall_rating
  FROM hospital_info
),
first_rows AS (
  SELECT facility_id, facility_name, state FROM (
    SELECT facility_id, facility_name, state,
           row_number() OVER (PARTITION BY facility_id ORDER BY received_at, row_seq) AS rn
    FROM clean WHERE facility_id NOT IN (SELECT facility_id FROM clean_fac WHERE facility_id IS NOT NULL)) WHERE rn = 1
),
dim_facility AS (
  SELECT facility_id, facility_name, city_town AS city, state, zip_code, county_parish AS county, hospital_type,
         hospital_ownership, coalesce(emergency_services = 'Yes', false) AS emergency_services,
         CAST(CASE WHEN hospital_overall_rating = 'Not Available' THEN NULL
                   ELSE CAST(hospital_overall_rating AS DOUBLE) END AS SMALLINT) AS overall_rating,
         'hospital_info' AS record_source
  FROM clean_fac
  UNION ALL
  SELECT facility_id, facility_name, NULL, state, NULL, NULL, NULL, NULL, CAST(NULL AS BOOLEAN), CAST(NULL AS SMALLINT),
         'hrrp_fallback'
  FROM first_rows
)
"""


def _with(body: str) -> str:
    return "WITH " + WAREHOUSE_CTES.strip() + "\n" + body


RELEASE_MERGE_UPSERT_SQL = _with(
    "SELECT * EXCLUDE (row_seq, received_at) FROM fact"
)

BUILD_DIM_MEASURE_SQL = _with("SELECT * FROM dim_measure")

BUILD_DIM_FACILITY_SQL = _with("SELECT * FROM dim_facility")

NATIONAL_TOTALS_SQL = _with(
    f"""SELECT count(*) AS results, count(*) FILTER (WHERE is_reported) AS reported,
       count(*) FILTER (WHERE {_PENALIZED}) AS penalized,
       {_rate4(f"count(*) FILTER (WHERE {_PENALIZED})", 'count(*) FILTER (WHERE is_reported)')} AS penalty_rate
FROM fact"""
)

MEASURE_COVERAGE_SQL = _with(
    f"""SELECT measure_code, condition_name, total, counted, suppressed, unreported,
       {_rate4('counted', 'total')} AS counted_share, {_rate4('suppressed', 'total')} AS suppressed_share,
       {_rate4('unreported', 'total')} AS unreported_share, {_rate4('suppressed', 'reported')} AS suppressed_of_reported
FROM (SELECT m.measure_code, m.condition_name, count(*) AS total, count(f.number_of_readmissions) AS counted,
             count(*) FILTER (WHERE f.is_suppressed) AS suppressed,
             count(*) FILTER (WHERE NOT f.is_reported) AS unreported,
             count(*) FILTER (WHERE f.is_reported) AS reported
      FROM fact f JOIN dim_measure m USING (measure_id) GROUP BY 1, 2)"""
)

FOOTNOTE_BY_REPORTED_SQL = _with("SELECT footnote, is_reported, count(*) AS rows FROM fact GROUP BY 1, 2")

RELEASE_TREND_BY_MEASURE_SQL = _with(
    f"""SELECT f.start_date, m.measure_code, count(*) FILTER (WHERE f.is_reported) AS reported,
       count(*) FILTER (WHERE {_PENALIZED}) AS penalized,
       {_mean4('f.excess_readmission_ratio')} AS avg_excess_ratio,
       {_rate4(f"count(*) FILTER (WHERE {_PENALIZED})", 'count(*) FILTER (WHERE f.is_reported)')} AS penalty_rate
FROM fact f JOIN dim_measure m USING (measure_id) GROUP BY 1, 2"""
)

STATE_SUMMARY_BY_RELEASE_SQL = _with(
    f"""SELECT f.start_date, d.state, count(DISTINCT f.facility_id) AS facilities_with_results,
       count(*) AS reported_results, count(*) FILTER (WHERE {_PENALIZED}) AS penalized_results,
       {_mean4('f.excess_readmission_ratio')} AS avg_excess_ratio,
       {_rate4(f"count(*) FILTER (WHERE {_PENALIZED})", 'count(*)')} AS penalty_rate
FROM fact f JOIN dim_facility d USING (facility_id) WHERE f.is_reported GROUP BY 1, 2"""
)

RATIO_HISTOGRAM_SQL = _with(
    """SELECT m.measure_code, CAST(CAST((CAST(f.excess_readmission_ratio * 10000 AS BIGINT) // 500) * 500 AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(7,4)) AS bin_start,
       count(*) AS rows
FROM fact f JOIN dim_measure m USING (measure_id) WHERE f.is_reported GROUP BY 1, 2"""
)

STATE_MEASURE_COVERAGE_SQL = _with(
    """SELECT d.state, m.measure_code, count(*) AS total, count(f.number_of_readmissions) AS counted,
       count(*) FILTER (WHERE f.is_suppressed) AS suppressed, count(*) FILTER (WHERE NOT f.is_reported) AS unreported
FROM fact f JOIN dim_facility d USING (facility_id) JOIN dim_measure m USING (measure_id) GROUP BY 1, 2"""
)

OWNERSHIP_PENALTY_SUMMARY_SQL = _with(
    f"""SELECT d.hospital_ownership, m.measure_code, count(*) AS reported,
       count(*) FILTER (WHERE {_PENALIZED}) AS penalized,
       {_rate4(f"count(*) FILTER (WHERE {_PENALIZED})", 'count(*)')} AS penalty_rate
FROM fact f JOIN dim_facility d USING (facility_id) JOIN dim_measure m USING (measure_id)
WHERE f.is_reported GROUP BY 1, 2"""
)

READMISSION_VOLUME_BY_STATE_SQL = _with(
    f"""SELECT state, measure_code, start_date, counted_results, discharges, readmissions,
       {_round4('readmissions * 10000', 'discharges')} AS observed_rate
FROM (SELECT d.state, m.measure_code, f.start_date, count(*) AS counted_results,
             CAST(sum(f.number_of_discharges) AS BIGINT) AS discharges,
             CAST(sum(f.number_of_readmissions) AS BIGINT) AS readmissions
      FROM fact f JOIN dim_facility d USING (facility_id) JOIN dim_measure m USING (measure_id)
      WHERE f.number_of_readmissions IS NOT NULL GROUP BY 1, 2, 3)"""
)

MEASURE_MEDIAN_RATIO_SQL = _with(
    """SELECT f.start_date, m.measure_code, count(*) AS reported,
       median(CAST(f.excess_readmission_ratio AS DECIMAL(9,5))) AS median_ratio
FROM fact f JOIN dim_measure m USING (measure_id) WHERE f.is_reported GROUP BY 1, 2"""
)

FACILITY_RATIO_CHANGE_SQL = _with(
    """SELECT facility_id, measure_code, start_date, excess_readmission_ratio, previous_start_date, previous_ratio,
       CAST(excess_readmission_ratio - previous_ratio AS DECIMAL(8,4)) AS change
FROM (SELECT f.facility_id, m.measure_code, f.start_date, f.excess_readmission_ratio,
             lag(f.start_date) OVER w AS previous_start_date, lag(f.excess_readmission_ratio) OVER w AS previous_ratio
      FROM fact f JOIN dim_measure m USING (measure_id) WHERE f.is_reported
      WINDOW w AS (PARTITION BY f.facility_id, f.measure_id ORDER BY f.start_date))
WHERE previous_start_date IS NOT NULL"""
)

WORST_FACILITIES_BY_STATE_SQL = _with(
    """SELECT state, state_rank, facility_id, worst_excess_ratio, reported_measures FROM (
  SELECT d.state, CAST(row_number() OVER (PARTITION BY d.state ORDER BY p.worst_excess_ratio DESC, p.facility_id) AS BIGINT)
         AS state_rank, p.facility_id, p.worst_excess_ratio, p.reported_measures
  FROM (SELECT facility_id, max(excess_readmission_ratio) AS worst_excess_ratio, count(*) AS reported_measures
        FROM fact WHERE is_reported GROUP BY 1) p JOIN dim_facility d USING (facility_id))
WHERE state_rank <= 5"""
)

FACILITY_SCORECARD_SQL = _with(
    f"""SELECT p.facility_id, p.start_date, d.facility_name, d.state, p.reported_measures, p.penalized_measures,
       p.avg_excess_ratio, p.worst_excess_ratio, m.condition_name AS worst_condition
FROM (SELECT facility_id, start_date, count(*) AS reported_measures,
             count(*) FILTER (WHERE {_PENALIZED}) AS penalized_measures,
             {_mean4('excess_readmission_ratio')} AS avg_excess_ratio, max(excess_readmission_ratio) AS worst_excess_ratio,
             arg_min(measure_id, (-excess_readmission_ratio, measure_id)) AS worst_measure_id
      FROM fact WHERE is_reported GROUP BY 1, 2) p
JOIN dim_facility d USING (facility_id) JOIN dim_measure m ON m.measure_id = p.worst_measure_id"""
)

ORPHAN_FACILITIES_SQL = """SELECT facility_id, count(*) AS result_rows, count(DISTINCT facility_name) AS names,
       count(DISTINCT source_file) AS source_files
FROM readmission_results
WHERE facility_id NOT IN (SELECT facility_id FROM hospital_info)
GROUP BY facility_id"""

DUPLICATE_RESULT_KEYS_SQL = """SELECT facility_id, measure_name, CAST(strptime(start_date, '%m/%d/%Y') AS DATE) AS start_date,
       count(*) AS rows, count(DISTINCT row_seq) AS distinct_lines, count(DISTINCT source_file) AS source_files
FROM readmission_results GROUP BY 1, 2, 3 HAVING count(*) > 1"""

UNKNOWN_MEASURE_CODES_SQL = """SELECT code AS measure_code, count(*) AS rows FROM (
  SELECT regexp_replace(regexp_replace(measure_name, '^READM-30-', ''), '-HRRP$', '') AS code FROM readmission_results)
WHERE code NOT IN (SELECT measure_code FROM measure_conditions) GROUP BY 1"""

STATE_MISMATCH_AUDIT_SQL = """SELECT r.facility_id, r.state AS results_state, h.state AS info_state, count(*) AS rows
FROM readmission_results r JOIN hospital_info h USING (facility_id)
WHERE r.state IS DISTINCT FROM h.state GROUP BY 1, 2, 3"""

RESULT_STATE_BUCKETS_SQL = _with(
    """SELECT source_file, count(*) AS rows, count(number_of_readmissions) AS counted,
       count(*) FILTER (WHERE is_suppressed) AS suppressed, count(*) FILTER (WHERE NOT is_reported) AS unreported,
       count(*) FILTER (WHERE CAST(number_of_readmissions IS NOT NULL AS INT) + CAST(is_suppressed AS INT)
                              + CAST(NOT is_reported AS INT) <> 1) AS misfit
FROM clean GROUP BY 1"""
)

PROFILE_REPORTING_WINDOWS_SQL = """SELECT start_date, end_date, count(*) AS rows, count(DISTINCT source_file) AS source_files
FROM readmission_results GROUP BY 1, 2"""

PROFILE_VALUE_COUNTS_WITH_NULL_SQL = """SELECT 'footnote' AS column_name, footnote AS value, count(*) AS rows FROM readmission_results GROUP BY 2
UNION ALL SELECT 'measure_name', measure_name, count(*) FROM readmission_results GROUP BY 2
UNION ALL SELECT 'state', state, count(*) FROM readmission_results GROUP BY 2
UNION ALL SELECT 'source_file', source_file, count(*) FROM readmission_results GROUP BY 2"""

PROFILE_KEY_MATCH_RATE_SQL = """SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE facility_id IN (SELECT facility_id FROM hospital_info)) AS matched_rows,
       (count(*) FILTER (WHERE facility_id IN (SELECT facility_id FROM hospital_info)))::DOUBLE / count(*) AS match_rate
FROM readmission_results GROUP BY 1"""

LEADING_ZERO_AUDIT_SQL = """SELECT 'readmission_results' AS table_name, 'facility_id' AS column_name, count(facility_id) AS cells,
       count(*) FILTER (WHERE regexp_full_match(facility_id, '0[0-9]+')) AS at_risk,
       count(DISTINCT facility_id) FILTER (WHERE regexp_full_match(facility_id, '0[0-9]+')) AS distinct_at_risk
FROM readmission_results
UNION ALL
SELECT 'hospital_info', 'facility_id', count(facility_id),
       count(*) FILTER (WHERE regexp_full_match(facility_id, '0[0-9]+')),
       count(DISTINCT facility_id) FILTER (WHERE regexp_full_match(facility_id, '0[0-9]+'))
FROM hospital_info
UNION ALL
SELECT 'hospital_info', 'zip_code', count(zip_code),
       count(*) FILTER (WHERE regexp_full_match(zip_code, '0[0-9]+')),
       count(DISTINCT zip_code) FILTER (WHERE regexp_full_match(zip_code, '0[0-9]+'))
FROM hospital_info"""

_RESULT_TEXT_COLUMNS = (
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
)

NULL_TOKEN_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS token, count(*) AS cells FROM readmission_results WHERE {c} IN {_TOKENS} GROUP BY 2"
    for c in _RESULT_TEXT_COLUMNS
)

PROFILE_PREVIEW_ROWS_SQL = "SELECT * FROM readmission_results ORDER BY row_seq LIMIT 5"

# Query name -> reference SQL.
REFERENCE_SQL = {
    "release_merge_upsert": RELEASE_MERGE_UPSERT_SQL,
    "build_dim_measure": BUILD_DIM_MEASURE_SQL,
    "build_dim_facility": BUILD_DIM_FACILITY_SQL,
    "national_totals": NATIONAL_TOTALS_SQL,
    "measure_coverage": MEASURE_COVERAGE_SQL,
    "footnote_by_reported": FOOTNOTE_BY_REPORTED_SQL,
    "release_trend_by_measure": RELEASE_TREND_BY_MEASURE_SQL,
    "state_summary_by_release": STATE_SUMMARY_BY_RELEASE_SQL,
    "ratio_histogram": RATIO_HISTOGRAM_SQL,
    "state_measure_coverage": STATE_MEASURE_COVERAGE_SQL,
    "ownership_penalty_summary": OWNERSHIP_PENALTY_SUMMARY_SQL,
    "readmission_volume_by_state": READMISSION_VOLUME_BY_STATE_SQL,
    "measure_median_ratio": MEASURE_MEDIAN_RATIO_SQL,
    "facility_ratio_change": FACILITY_RATIO_CHANGE_SQL,
    "worst_facilities_by_state": WORST_FACILITIES_BY_STATE_SQL,
    "facility_scorecard": FACILITY_SCORECARD_SQL,
    "orphan_facilities": ORPHAN_FACILITIES_SQL,
    "duplicate_result_keys": DUPLICATE_RESULT_KEYS_SQL,
    "unknown_measure_codes": UNKNOWN_MEASURE_CODES_SQL,
    "state_mismatch_audit": STATE_MISMATCH_AUDIT_SQL,
    "result_state_buckets": RESULT_STATE_BUCKETS_SQL,
    "profile_reporting_windows": PROFILE_REPORTING_WINDOWS_SQL,
    "profile_value_counts_with_null": PROFILE_VALUE_COUNTS_WITH_NULL_SQL,
    "profile_key_match_rate": PROFILE_KEY_MATCH_RATE_SQL,
    "leading_zero_audit": LEADING_ZERO_AUDIT_SQL,
    "null_token_census": NULL_TOKEN_CENSUS_SQL,
    "profile_preview_rows": PROFILE_PREVIEW_ROWS_SQL,
}


CLEAN_RESULTS_SQL = _with(
    """SELECT facility_id, facility_name, state, measure_name, number_of_discharges, footnote, excess_readmission_ratio,
       predicted_readmission_rate, expected_readmission_rate, number_of_readmissions, start_date, end_date,
       source_file, row_seq, received_at, is_suppressed, is_reported
FROM clean"""
)

CLEAN_FACILITIES_SQL = _with("SELECT * FROM clean_fac")

BUILD_FACT_READMISSION_SQL = _with("SELECT * EXCLUDE (source_file, row_seq, received_at) FROM versions")

RAW_FEED_LANDING_SQL = "SELECT * FROM readmission_results"

CSV_ROUNDTRIP_TEXT_SQL = "SELECT * EXCLUDE (received_at) FROM readmission_results"

STREAM_RESULTS_LANDING_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_seq ORDER BY source_file) AS rn FROM readmission_results) WHERE rn = 1"""

STREAM_LATEST_RESULTS_SQL = RELEASE_MERGE_UPSERT_SQL

STREAM_STATE_RELEASE_COUNTS_SQL = f"""SELECT state, start_date, count(*) AS result_rows,
       count(*) FILTER (WHERE excess_readmission_ratio IS NOT NULL AND excess_readmission_ratio NOT IN {_TOKENS}) AS reported_rows
FROM (SELECT DISTINCT ON (row_seq) * FROM readmission_results) GROUP BY 1, 2"""

WAREHOUSE_PUBLISH_SQL = _with(
    """SELECT 'dim_facility' AS table_name, count(*) AS row_count FROM dim_facility
UNION ALL SELECT 'dim_measure', count(*) FROM dim_measure
UNION ALL SELECT 'fact_readmission', count(*) FROM fact"""
)

MEASURE_SPREAD_SQL = _with(
    f"""SELECT m.measure_code, count(*) AS reported, {_mean4('f.expected_readmission_rate')} AS avg_expected_rate,
       min(f.excess_readmission_ratio) AS min_ratio, max(f.excess_readmission_ratio) AS max_ratio,
       stddev_samp(CAST(f.excess_readmission_ratio AS DOUBLE)) AS ratio_stddev
FROM fact f JOIN dim_measure m USING (measure_id) WHERE f.is_reported GROUP BY 1"""
)

FACILITY_MEASURE_WIDE_SQL = _with(
    """SELECT facility_id, start_date,
       max(excess_readmission_ratio) FILTER (WHERE measure_code = 'AMI' AND is_reported) AS ratio_ami,
       max(excess_readmission_ratio) FILTER (WHERE measure_code = 'CABG' AND is_reported) AS ratio_cabg,
       max(excess_readmission_ratio) FILTER (WHERE measure_code = 'COPD' AND is_reported) AS ratio_copd,
       max(excess_readmission_ratio) FILTER (WHERE measure_code = 'HF' AND is_reported) AS ratio_hf,
       max(excess_readmission_ratio) FILTER (WHERE measure_code = 'HIP-KNEE' AND is_reported) AS ratio_hip_knee,
       max(excess_readmission_ratio) FILTER (WHERE measure_code = 'PN' AND is_reported) AS ratio_pn,
       CAST(count(DISTINCT measure_code) FILTER (WHERE is_reported AND excess_readmission_ratio IS NOT NULL
            AND measure_code IN ('AMI', 'CABG', 'COPD', 'HF', 'HIP-KNEE', 'PN')) AS INTEGER) AS reported_measures
FROM fact f JOIN dim_measure m USING (measure_id) GROUP BY 1, 2"""
)

PERSISTENT_PENALIZED_FACILITIES_SQL = _with(
    """, windows AS (SELECT start_date, row_number() OVER (ORDER BY start_date) AS idx FROM (SELECT DISTINCT start_date FROM fact)),
hits AS (SELECT f.facility_id, f.measure_id, f.start_date, w.idx,
                w.idx - row_number() OVER (PARTITION BY f.facility_id, f.measure_id ORDER BY w.idx) AS island
         FROM fact f JOIN windows w USING (start_date) WHERE f.excess_readmission_ratio > 1.0)
SELECT h.facility_id, m.measure_code, min(h.start_date) AS first_start_date, max(h.start_date) AS last_start_date,
       count(*) AS windows
FROM hits h JOIN dim_measure m USING (measure_id)
GROUP BY h.facility_id, m.measure_code, h.measure_id, h.island HAVING count(*) >= 3"""
)

FACILITY_NAME_HISTORY_SQL = _with(
    """, per_window AS (
  SELECT facility_id, start_date, facility_name FROM (
    SELECT facility_id, start_date, facility_name,
           row_number() OVER (PARTITION BY facility_id, start_date ORDER BY received_at DESC, row_seq DESC) AS rn
    FROM clean) WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag(start_date) OVER w IS NULL OR facility_name IS DISTINCT FROM lag(facility_name) OVER w
                 THEN 1 ELSE 0 END AS is_new
  FROM per_window WINDOW w AS (PARTITION BY facility_id ORDER BY start_date)),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY facility_id ORDER BY start_date) AS version FROM marked),
name_versions AS (SELECT facility_id, version, min(facility_name) AS facility_name, min(start_date) AS valid_from,
                         count(*) AS windows FROM numbered GROUP BY 1, 2)
SELECT facility_id, facility_name, valid_from,
       lead(valid_from) OVER (PARTITION BY facility_id ORDER BY valid_from) AS valid_to, windows
FROM name_versions"""
)

FACT_REVISION_DIFF_SQL = _with(
    """, ordered AS (
  SELECT *, row_number() OVER k_asc AS first_rn, row_number() OVER k_desc AS last_rn FROM versions
  WINDOW k_asc AS (PARTITION BY facility_id, measure_id, start_date ORDER BY received_at, row_seq),
         k_desc AS (PARTITION BY facility_id, measure_id, start_date ORDER BY received_at DESC, row_seq DESC))
SELECT a.facility_id, a.measure_id, a.start_date, a.source_file AS first_source_file, b.source_file AS latest_source_file,
       a.excess_readmission_ratio AS first_ratio, b.excess_readmission_ratio AS latest_ratio,
       a.number_of_readmissions AS first_readmissions, b.number_of_readmissions AS latest_readmissions
FROM (SELECT * FROM ordered WHERE first_rn = 1) a
JOIN (SELECT * FROM ordered WHERE last_rn = 1) b USING (facility_id, measure_id, start_date)
WHERE a.end_date IS DISTINCT FROM b.end_date
   OR a.number_of_discharges IS DISTINCT FROM b.number_of_discharges
   OR a.number_of_readmissions IS DISTINCT FROM b.number_of_readmissions
   OR a.excess_readmission_ratio IS DISTINCT FROM b.excess_readmission_ratio
   OR a.predicted_readmission_rate IS DISTINCT FROM b.predicted_readmission_rate
   OR a.expected_readmission_rate IS DISTINCT FROM b.expected_readmission_rate
   OR a.footnote IS DISTINCT FROM b.footnote
   OR a.is_suppressed IS DISTINCT FROM b.is_suppressed
   OR a.is_reported IS DISTINCT FROM b.is_reported"""
)

RESULT_ROW_VALIDATION_SQL = _with(
    """, rules AS (
  SELECT row_seq, source_file, 'one_state' AS rule FROM clean
    WHERE CAST(number_of_readmissions IS NOT NULL AS INT) + CAST(is_suppressed AS INT) + CAST(NOT is_reported AS INT) <> 1
  UNION ALL SELECT row_seq, source_file, 'reported_without_rate' FROM clean
    WHERE is_reported AND (predicted_readmission_rate IS NULL OR expected_readmission_rate IS NULL)
  UNION ALL SELECT row_seq, source_file, 'ratio_not_positive' FROM clean WHERE excess_readmission_ratio <= 0
  UNION ALL SELECT row_seq, source_file, 'predicted_out_of_range' FROM clean WHERE NOT (predicted_readmission_rate BETWEEN 0 AND 100)
  UNION ALL SELECT row_seq, source_file, 'expected_out_of_range' FROM clean WHERE NOT (expected_readmission_rate BETWEEN 0 AND 100)
  UNION ALL SELECT row_seq, source_file, 'discharges_negative' FROM clean WHERE number_of_discharges < 0
  UNION ALL SELECT row_seq, source_file, 'readmissions_over_discharges' FROM clean WHERE number_of_readmissions > number_of_discharges)
SELECT DISTINCT row_seq, source_file, rule FROM rules"""
)

FILE_DELIVERY_AUDIT_SQL = """WITH parsed AS (
  SELECT facility_id, measure_name, CAST(strptime(start_date, '%m/%d/%Y') AS DATE) AS start_date, source_file, row_seq,
         received_at FROM readmission_results),
files AS (SELECT source_file, min(received_at) AS received_at, min(start_date) AS start_date, count(*) AS rows,
                 count(DISTINCT row_seq) AS distinct_lines FROM parsed GROUP BY 1),
key_files AS (SELECT DISTINCT p.facility_id, p.measure_name, p.start_date, p.source_file, f.received_at AS file_at
              FROM parsed p JOIN files f USING (source_file)),
revised AS (SELECT k.source_file, count(*) AS revised_keys FROM key_files k
            WHERE EXISTS (SELECT 1 FROM key_files e WHERE e.facility_id = k.facility_id AND e.measure_name = k.measure_name
                          AND e.start_date = k.start_date AND e.file_at < k.file_at) GROUP BY 1)
SELECT f.source_file, f.received_at, f.start_date, f.rows, f.distinct_lines, coalesce(r.revised_keys, 0) AS revised_keys,
       EXISTS (SELECT 1 FROM files g WHERE g.start_date > f.start_date AND g.received_at < f.received_at) AS after_newer_release
FROM files f LEFT JOIN revised r USING (source_file)"""

PROFILE_TOP_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC) AS INTEGER) AS value_rank, {c} AS value, count(*) AS rows
  FROM readmission_results WHERE {c} IS NOT NULL GROUP BY {c}) WHERE value_rank <= 10"""
    for c in _RESULT_TEXT_COLUMNS
)

_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

PROFILE_NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN regexp_full_match({c}, '{_NUMBER_PATTERN}') THEN CAST({c} AS DOUBLE) END AS v FROM readmission_results)"""
    for c in (
        "number_of_discharges",
        "number_of_readmissions",
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
    )
)

RATIO_CONSISTENCY_AUDIT_SQL = _with(
    f""", checked AS (
  SELECT f.facility_id, m.measure_code, f.start_date, f.excess_readmission_ratio, f.predicted_readmission_rate,
         f.expected_readmission_rate,
         {_round4('CAST(f.predicted_readmission_rate * 10000 AS BIGINT) * 10000', 'CAST(f.expected_readmission_rate * 10000 AS BIGINT)')}
           AS implied_ratio
  FROM fact f JOIN dim_measure m USING (measure_id) WHERE f.is_reported)
SELECT *, CAST(excess_readmission_ratio - implied_ratio AS DECIMAL(8,4)) AS difference FROM checked
WHERE implied_ratio IS NULL OR abs(excess_readmission_ratio - implied_ratio) > 0.0001"""
)

STATE_PENALTY_TREND_SQL = (
    "WITH by_release AS (" + STATE_SUMMARY_BY_RELEASE_SQL + ")\n"
    + """SELECT state, start_date, reported_results, penalty_rate,
       lag(penalty_rate) OVER (PARTITION BY state ORDER BY start_date) AS previous_penalty_rate,
       CAST(penalty_rate - lag(penalty_rate) OVER (PARTITION BY state ORDER BY start_date) AS DECIMAL(8,4)) AS change
FROM by_release"""
)

PROFILE_SHAPE_TYPES_SQL = """SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM readmission_results) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'readmission_results') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'readmission_results'"""

_CSV_COLUMNS = (*_RESULT_TEXT_COLUMNS[:12], "source_file", "row_seq")

CSV_INFERRED_TYPES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+')) = count(v) THEN 'bigint'
            WHEN count(*) FILTER (WHERE regexp_full_match(v, '{_NUMBER_PATTERN}')) = count(v) THEN 'double'
            ELSE 'string' END AS inferred_type,
       CASE WHEN count(v) > 0 AND count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+')) = count(v)
            THEN count(*) FILTER (WHERE regexp_full_match(v, '0[0-9]+') OR starts_with(v, '+')) END AS changed_values
FROM (SELECT {_nt(f"CAST({c} AS VARCHAR)")} AS v FROM readmission_results)"""
    for c in _CSV_COLUMNS
)

QUALITY_GATE_SQL = _with(
    f""", raw_stats AS (
  SELECT source_file, count(*) AS raw_rows,
         count(*) FILTER (WHERE number_of_readmissions = {_quote(SUPPRESSED_TOKEN)}) AS raw_suppressed
  FROM readmission_results GROUP BY 1),
clean_stats AS (
  SELECT source_file, count(*) AS clean_rows, count(*) FILTER (WHERE is_suppressed) AS suppressed,
         count(*) FILTER (WHERE CAST(number_of_readmissions IS NOT NULL AS INT) + CAST(is_suppressed AS INT)
                                + CAST(NOT is_reported AS INT) <> 1) AS misfit,
         count(*) FILTER (WHERE facility_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE is_reported AND (predicted_readmission_rate IS NULL OR expected_readmission_rate IS NULL)) AS missing_rates,
         count(*) FILTER (WHERE excess_readmission_ratio <= 0) AS ratio_bad,
         count(*) FILTER (WHERE NOT predicted_readmission_rate BETWEEN 0 AND 100) AS predicted_bad,
         count(*) FILTER (WHERE NOT expected_readmission_rate BETWEEN 0 AND 100) AS expected_bad,
         count(*) FILTER (WHERE number_of_discharges < 0) AS discharges_bad,
         count(*) FILTER (WHERE number_of_readmissions > number_of_discharges) AS readmissions_bad,
         count(DISTINCT (start_date, end_date)) AS windows,
         count(*) FILTER (WHERE NOT coalesce(start_date < end_date, false)) AS window_order_bad
  FROM clean GROUP BY 1),
surplus AS (
  SELECT source_file, sum(n - 1) AS key_surplus
  FROM (SELECT source_file, facility_id, measure_name, count(*) AS n FROM clean GROUP BY 1, 2, 3) GROUP BY 1),
unknown AS (
  SELECT source_file, count(DISTINCT facility_id) AS unknown_ids FROM clean
  WHERE facility_id NOT IN (SELECT facility_id FROM clean_fac WHERE facility_id IS NOT NULL) GROUP BY 1),
fac AS (
  SELECT (SELECT count(*) FROM hospital_info) AS raw_rows, count(*) AS clean_rows,
         count(*) FILTER (WHERE facility_id IS NULL) AS null_ids,
         count(*) - count(DISTINCT facility_id) - CASE WHEN count(*) FILTER (WHERE facility_id IS NULL) > 0 THEN 1 ELSE 0 END AS surplus
  FROM clean_fac),
checks AS (
  SELECT r.source_file,
         [abs(r.raw_rows - coalesce(c.clean_rows, 0)), abs(fac.raw_rows - fac.clean_rows),
          abs(r.raw_suppressed - c.suppressed), c.misfit, c.null_ids + fac.null_ids, coalesce(s.key_surplus, 0),
          fac.surplus, c.missing_rates, coalesce(u.unknown_ids, 0), c.ratio_bad, c.predicted_bad, c.expected_bad,
          c.discharges_bad, c.readmissions_bad,
          c.window_order_bad + CASE WHEN c.windows > 1 THEN c.windows - 1 ELSE 0 END
            + CASE WHEN coalesce(c.clean_rows, 0) = 0 THEN 1 ELSE 0 END] AS v
  FROM raw_stats r LEFT JOIN clean_stats c USING (source_file) LEFT JOIN surplus s USING (source_file)
  LEFT JOIN unknown u USING (source_file), fac),
statuses AS (
  SELECT source_file, i,
         CASE WHEN coalesce(v[i], 0) = 0 THEN 'PASS' WHEN i = 9 THEN 'WARN' ELSE 'FAIL' END AS status
  FROM checks, range(1, 16) t(i))
SELECT source_file, count(*) FILTER (WHERE status = 'PASS') AS passed, count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE status = 'WARN') AS warned, count(*) FILTER (WHERE status = 'FAIL') = 0 AS accepted
FROM statuses GROUP BY 1"""
)

def _key(*parts: str) -> str:
    return " || '|' || ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)


CONSTRAINT_VIOLATIONS_SQL = _with(
    f""", unmerged AS (SELECT * EXCLUDE (source_file, row_seq, received_at) FROM versions),
found AS (
  SELECT 'primary_key' AS rule, 'dim_facility' AS table_name, {_key('facility_id')} AS key_text, count(*) AS rows
  FROM dim_facility GROUP BY facility_id HAVING count(*) > 1 OR facility_id IS NULL
  UNION ALL
  SELECT 'primary_key', 'dim_measure', {_key('measure_id')}, count(*)
  FROM dim_measure GROUP BY measure_id HAVING count(*) > 1 OR measure_id IS NULL
  UNION ALL
  SELECT 'primary_key', 'fact_readmission', {_key('facility_id', 'measure_id', 'start_date')}, count(*)
  FROM unmerged GROUP BY facility_id, measure_id, start_date
  HAVING count(*) > 1 OR facility_id IS NULL OR measure_id IS NULL OR start_date IS NULL
  UNION ALL
  SELECT 'not_null', 'dim_facility', {_key('facility_id')}, count(*) FROM dim_facility
  WHERE facility_name IS NULL OR state IS NULL OR record_source IS NULL GROUP BY 3
  UNION ALL
  SELECT 'not_null', 'dim_measure', {_key('measure_id')}, count(*) FROM dim_measure
  WHERE measure_code IS NULL OR condition_name IS NULL GROUP BY 3
  UNION ALL
  SELECT 'not_null', 'fact_readmission', {_key('facility_id', 'measure_id', 'start_date')}, count(*) FROM unmerged
  WHERE facility_id IS NULL OR measure_id IS NULL OR start_date IS NULL OR end_date IS NULL
     OR is_suppressed IS NULL OR is_reported IS NULL GROUP BY 3
  UNION ALL
  SELECT 'unique_code', 'dim_measure', measure_code, count(*) FROM dim_measure
  WHERE measure_code IS NOT NULL GROUP BY measure_code HAVING count(*) > 1
  UNION ALL
  SELECT 'foreign_key', 'fact_readmission', {_key('facility_id', 'measure_id', 'start_date')}, count(*) FROM unmerged
  WHERE (facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM dim_facility WHERE facility_id IS NOT NULL))
     OR (measure_id IS NOT NULL AND measure_id NOT IN (SELECT measure_id FROM dim_measure WHERE measure_id IS NOT NULL))
  GROUP BY 3
  UNION ALL
  SELECT 'rating_range', 'dim_facility', {_key('facility_id')}, count(*) FROM dim_facility
  WHERE NOT (overall_rating BETWEEN 1 AND 5) GROUP BY 3
  UNION ALL
  SELECT 'source_domain', 'dim_facility', {_key('facility_id')}, count(*) FROM dim_facility
  WHERE record_source NOT IN ('hospital_info', 'hrrp_fallback') GROUP BY 3)
SELECT rule, table_name, key_text, CAST(sum(rows) AS BIGINT) AS rows FROM found GROUP BY 1, 2, 3"""
)

REFERENCE_SQL.update(
    {
        "clean_results": CLEAN_RESULTS_SQL,
        "clean_facilities": CLEAN_FACILITIES_SQL,
        "build_fact_readmission": BUILD_FACT_READMISSION_SQL,
        "raw_feed_landing": RAW_FEED_LANDING_SQL,
        "csv_roundtrip_text": CSV_ROUNDTRIP_TEXT_SQL,
        "stream_results_landing": STREAM_RESULTS_LANDING_SQL,
        "stream_latest_results": STREAM_LATEST_RESULTS_SQL,
        "stream_state_release_counts": STREAM_STATE_RELEASE_COUNTS_SQL,
        "warehouse_publish": WAREHOUSE_PUBLISH_SQL,
        "measure_spread": MEASURE_SPREAD_SQL,
        "facility_measure_wide": FACILITY_MEASURE_WIDE_SQL,
        "persistent_penalized_facilities": PERSISTENT_PENALIZED_FACILITIES_SQL,
        "facility_name_history": FACILITY_NAME_HISTORY_SQL,
        "fact_revision_diff": FACT_REVISION_DIFF_SQL,
        "result_row_validation": RESULT_ROW_VALIDATION_SQL,
        "file_delivery_audit": FILE_DELIVERY_AUDIT_SQL,
        "profile_top_values": PROFILE_TOP_VALUES_SQL,
        "profile_numeric_summary": PROFILE_NUMERIC_SUMMARY_SQL,
        "ratio_consistency_audit": RATIO_CONSISTENCY_AUDIT_SQL,
        "state_penalty_trend": STATE_PENALTY_TREND_SQL,
        "profile_shape_types": PROFILE_SHAPE_TYPES_SQL,
        "csv_inferred_types": CSV_INFERRED_TYPES_SQL,
        "quality_gate": QUALITY_GATE_SQL,
        "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    }
)
