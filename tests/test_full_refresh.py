"""The full refresh: per delivered file, gate decisions and published counts, checked independently."""

from __future__ import annotations

from starmart.plans import jobs
from starmart.plans.checks import quality_check_report, quality_gate
from starmart.plans.cleaning import clean_facilities, clean_results
from starmart.sources.tables import read_facilities, read_results
from tests.compare import duckdb_rows

# Per delivered file: its rows, the facility rows plus its ids missing from the facility file, and its measures.
EXPECTED_COUNTS_SQL = """
SELECT r.source_file, count(*) AS fact_rows,
       (SELECT count(*) FROM hospital_info)
         + (SELECT count(DISTINCT x.facility_id) FROM readmission_results x
            WHERE x.source_file = r.source_file AND x.facility_id NOT IN (SELECT facility_id FROM hospital_info)) AS facility_rows,
       count(DISTINCT r.measure_name) AS measure_rows
FROM readmission_results r GROUP BY r.source_file
"""


def test_full_refresh_outcomes(spark, sf0001):
    outcomes = {r["source_file"]: r for r in jobs.full_refresh_run(spark, sf0001).collect()}
    raw = read_results(spark, sf0001)
    fac = read_facilities(spark, sf0001)
    gate = {r["source_file"]: r["accepted"] for r in quality_gate(quality_check_report(raw, clean_results(raw), fac, clean_facilities(fac))).collect()}
    assert set(outcomes) == set(gate)
    expected = {r[0]: r[1:] for r in duckdb_rows(sf0001, EXPECTED_COUNTS_SQL)}
    for name, o in outcomes.items():
        assert o["accepted"] == gate[name]
        if o["accepted"]:
            assert (o["fact_rows"], o["facility_rows"], o["measure_rows"]) == expected[name]
        else:
            assert o["fact_rows"] is None and o["facility_rows"] is None and o["measure_rows"] is None
    # The views are registered over the newest accepted file.
    assert spark.table("national_measure_summary").count() > 0
