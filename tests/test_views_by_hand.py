"""The views and dashboard figures on a few rows worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from starmart.plans import dashboard, views
from starmart.plans.warehouse import Warehouse

FACT = (
    "facility_id string, measure_id string, start_date date, end_date date, number_of_discharges int, number_of_readmissions int, footnote string, "
    "excess_readmission_ratio decimal(7,4), predicted_readmission_rate decimal(7,4), expected_readmission_rate decimal(7,4), is_reported boolean, is_suppressed boolean"
)


@pytest.fixture(scope="module")
def warehouse(spark):
    def row(facility, measure, ratio, readmissions=10):
        rate = None if ratio is None else D("5.0000")
        return (facility, measure, date(2021, 7, 1), date(2024, 6, 30), 100, readmissions, None, ratio and D(ratio), rate, rate, ratio is not None, ratio is not None and readmissions is None)

    fact = [row("01", "HF", "1.2000"), row("01", "PN", "0.9000", None), row("02", "HF", "1.0000"), row("03", "HF", "1.2000"), row("03", "PN", "1.3001"), row("04", "PN", None, None)]
    facilities = [("01", "A", "X", "CA"), ("02", "B", "X", "CA"), ("03", "C", "Y", "NY"), ("04", "D", "Z", None)]
    return Warehouse(
        fact=spark.createDataFrame(fact, FACT),
        dim_facility=spark.createDataFrame([(*f, "Acute", "hospital_info") for f in facilities], "facility_id string, facility_name string, city string, state string, hospital_type string, record_source string"),
        dim_measure=spark.createDataFrame([("HF", "HF", "Heart failure"), ("PN", "PN", "Pneumonia")], "measure_id string, measure_code string, condition_name string"),
    )


def picked(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_penalized_facilities(warehouse):
    found = views.penalized_facilities(warehouse)
    assert sorted(picked(found, "facility_id", "measure_code", "state")) == [("01", "HF", "CA"), ("03", "HF", "NY"), ("03", "PN", "NY")]
    assert picked(dashboard.penalized_drilldown(found, ["Pneumonia"], ["NY", "CA"]), "facility_id") == [("03",)]


def test_state_summary_and_ranking(warehouse):
    summary = views.state_summary(warehouse)
    columns = ("state", "facilities_with_results", "reported_results", "penalized_results", "avg_excess_ratio", "penalty_rate")
    assert sorted(picked(summary, *columns)) == [("CA", 2, 3, 1, D("1.0333"), D("0.3333")), ("NY", 1, 2, 2, D("1.2501"), D("1.0000"))]
    assert picked(dashboard.state_ranking(summary), "state_rank", "state", "thin_coverage") == [(1, "NY", True), (2, "CA", True)]


def test_worst_facilities(warehouse):
    worst = views.worst_facilities(warehouse, k=2)
    columns = ("national_rank", "facility_id", "worst_condition", "worst_excess_ratio", "reported_measures", "penalized_measures")
    assert sorted(picked(worst, *columns)) == [(1, "03", "Pneumonia", D("1.3001"), 2, 2), (2, "01", "Heart failure", D("1.2000"), 2, 1)]
    assert sorted(picked(dashboard.worst_condition_mix(worst), "worst_condition", "facilities")) == [("Heart failure", 1), ("Pneumonia", 1)]


def test_national_measure_summary(warehouse):
    columns = ("measure_code", "facilities", "reported", "suppressed", "not_reported", "avg_excess_ratio", "penalized", "penalty_rate")
    assert sorted(picked(views.national_measure_summary(warehouse), *columns)) == [
        ("HF", 3, 3, 0, 0, D("1.1333"), 2, D("0.6667")),
        ("PN", 3, 2, 1, 1, D("1.1001"), 1, D("0.5000")),
    ]
