"""Cleaning, strict parsing, exact rounding and tie-breaks on small hand-built rows.

Every facility, name, state and value in these rows is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions import exact_mean, exact_rate, half_away_quotient
from starmart.plans.cleaning import clean_facilities, clean_results
from starmart.plans.views import national_measure_summary, penalized_facilities, state_summary, worst_facilities
from starmart.plans.warehouse import (
    UnknownMeasureCodes,
    Warehouse,
    build_dim_facility,
    build_dim_measure,
    build_fact,
    merge_releases,
)
from starmart.sources.tables import FACILITY_COLUMNS, RESULT_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'row_seq' else 'timestamp' if c == 'received_at' else 'string'}" for c in RESULT_COLUMNS)
FAC_SCHEMA = ", ".join(f"{c} string" for c in FACILITY_COLUMNS)
T0 = dt.datetime(2025, 8, 1, 6, 0)
T1 = dt.datetime(2025, 10, 1, 6, 0)


def raw_row(fid="010001", measure="READM-30-AMI-HRRP", disch="100", foot=None, ratio="1.0500", pred="15.0000",
            exp="14.0000", readm="20", start="07/01/2021", end="06/30/2024", file="raw/a.csv", seq=0, at=T0,
            name="General Hospital", state="CA"):
    return (fid, name, state, measure, disch, foot, ratio, pred, exp, readm, start, end, file, seq, at)


def fac_row(fid="010001", name="General Hospital", state="CA", zip_code="06105", emergency="Yes", rating="4"):
    return (fid, name, "1 Main St", "Springfield", state, zip_code, "County", "Acute Care Hospitals", "Proprietary", emergency, rating)


def results(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def facilities(spark, rows):
    return spark.createDataFrame(rows, FAC_SCHEMA)


def test_clean_flags_and_nulls(spark):
    rows = [
        raw_row(seq=0, readm="Too Few to Report"),
        raw_row(seq=1, disch="N/A", ratio="N/A", pred="N/A", exp="N/A", readm="N/A", foot="5"),
        raw_row(seq=2, foot="29", readm="137.0"),
        raw_row(seq=3, disch="", ratio="", pred="", exp="", readm="", start="7/1/2021", end="6/30/2024", foot="1"),
    ]
    out = {r["row_seq"]: r for r in clean_results(results(spark, rows)).collect()}
    assert out[0]["is_suppressed"] and out[0]["is_reported"] and out[0]["number_of_readmissions"] is None
    assert out[1]["is_suppressed"] is False and out[1]["is_reported"] is False and out[1]["number_of_discharges"] is None
    assert out[2]["number_of_readmissions"] == 137 and out[2]["is_reported"] and out[2]["footnote"] == 29
    assert out[3]["start_date"] == dt.date(2021, 7, 1) and out[3]["number_of_discharges"] is None
    assert out[0]["facility_id"] == "010001"


@pytest.mark.parametrize("column,value", [("number_of_readmissions", "1.5"), ("number_of_discharges", "abc"), ("start_date", "02/30/2021")])
def test_unparseable_text_fails_the_job(spark, column, value):
    kwargs = {"number_of_readmissions": "readm", "number_of_discharges": "disch", "start_date": "start"}
    with pytest.raises(PySparkException):
        clean_results(results(spark, [raw_row(**{kwargs[column]: value})])).collect()


def test_clean_facilities_keeps_text(spark):
    rows = [fac_row(zip_code="06105", rating="Not Available", emergency="N/A")]
    out = clean_facilities(facilities(spark, rows)).first()
    assert out["zip_code"] == "06105" and out["hospital_overall_rating"] == "Not Available" and out["emergency_services"] is None


def test_half_away_rounding(spark):
    df = spark.createDataFrame([(1, 32), (5, 10000), (-5, 10000), (3, 0), (None, 5)], "n long, d long")
    got = [r[0] for r in df.select(half_away_quotient(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.0313"), Decimal("0.0005"), Decimal("-0.0005"), None, None]


def test_exact_mean_does_not_round_twice(spark):
    # 5,000 values of 1.0001 and 5,001 of 1.0000 average to 1.0000 when rounded once.
    rows = [(Decimal("1.0001"),)] * 5000 + [(Decimal("1.0000"),)] * 5001
    df = spark.createDataFrame(rows, "r decimal(7,4)")
    assert df.agg(exact_mean(F.col("r"))).first()[0] == Decimal("1.0000")
    empty = spark.createDataFrame([(None,)], "r decimal(7,4)")
    assert empty.agg(exact_mean(F.col("r"))).first()[0] is None


def test_exact_rate(spark):
    df = spark.createDataFrame([(True,)] + [(False,)] * 31, "p boolean")
    assert df.agg(exact_rate(F.count_if("p"), F.count(F.lit(1)))).first()[0] == Decimal("0.0313")


def _warehouse(spark, result_rows, facility_rows, conditions=(("AMI", "Heart attack"), ("HF", "Heart failure"))):
    clean = clean_results(results(spark, result_rows))
    fac = clean_facilities(facilities(spark, facility_rows))
    cond = spark.createDataFrame(list(conditions), "measure_code string, condition_name string")
    return Warehouse(
        fact=merge_releases(build_fact(clean, with_version=True)),
        dim_facility=build_dim_facility(fac, clean),
        dim_measure=build_dim_measure(clean, cond),
    )


def test_round_then_compare(spark):
    rows = [
        raw_row(fid="1", seq=0, ratio="1.0000"),
        raw_row(fid="2", seq=1, ratio="1.00004"),
        raw_row(fid="3", seq=2, ratio="1.00005"),
    ]
    w = _warehouse(spark, rows, [fac_row(fid=f) for f in "123"])
    assert [r["facility_id"] for r in penalized_facilities(w).collect()] == ["3"]


def test_latest_version_wins_whole(spark):
    rows = [
        raw_row(seq=0, ratio="1.2000", readm="30", file="raw/a.csv", at=T0),
        raw_row(seq=0, ratio="1.2000", readm="30", file="raw/a.csv", at=T0),
        raw_row(seq=9, ratio="0.9000", readm="Too Few to Report", file="raw/b.csv", at=T1),
    ]
    w = _warehouse(spark, rows, [fac_row()])
    fact = w.fact.collect()
    assert len(fact) == 1
    assert fact[0]["excess_readmission_ratio"] == Decimal("0.9000") and fact[0]["number_of_readmissions"] is None
    assert fact[0]["source_file"] == "raw/b.csv"


def test_fallback_member_takes_first_row(spark):
    rows = [
        raw_row(fid="999", name="Later Name", state="NV", seq=5, at=T1),
        raw_row(fid="999", name="First Name", state="NM", seq=7, at=T0, measure="READM-30-HF-HRRP"),
    ]
    w = _warehouse(spark, rows, [fac_row(fid="010001", emergency=None)])
    dims = {r["facility_id"]: r for r in w.dim_facility.collect()}
    assert dims["999"]["facility_name"] == "First Name" and dims["999"]["state"] == "NM"
    assert dims["999"]["record_source"] == "hrrp_fallback" and dims["999"]["emergency_services"] is None
    assert dims["010001"]["emergency_services"] is False


def test_unknown_measure_code_is_named(spark):
    rows = [raw_row(measure="READM-30-XYZ-HRRP"), raw_row(measure="READM-30-HIP-KNEE-HRRP", seq=1)]
    with pytest.raises(UnknownMeasureCodes, match="XYZ"):
        _warehouse(spark, rows, [fac_row()])


def test_worst_condition_ties_and_rank_cut(spark):
    rows = [raw_row(fid=f"{i:03d}", seq=i, ratio="1.5000") for i in range(30)]
    rows += [raw_row(fid="000", seq=100, ratio="1.5000", measure="READM-30-HF-HRRP")]
    w = _warehouse(spark, rows, [fac_row(fid=f"{i:03d}") for i in range(30)])
    top = sorted(worst_facilities(w).collect(), key=lambda r: r["national_rank"])
    assert [r["national_rank"] for r in top] == list(range(1, 26))
    assert [r["facility_id"] for r in top] == [f"{i:03d}" for i in range(25)]
    assert top[0]["worst_condition"] == "Heart attack"


def test_state_comes_from_dimension_and_empty_measure_keeps_nulls(spark):
    rows = [
        raw_row(state="NY", seq=0),
        raw_row(seq=1, measure="READM-30-HF-HRRP", ratio="N/A", pred="N/A", exp="N/A", readm="N/A", disch="N/A"),
    ]
    w = _warehouse(spark, rows, [fac_row(state="CA")])
    assert [r["state"] for r in state_summary(w).collect()] == ["CA"]
    hf = [r for r in national_measure_summary(w).collect() if r["measure_code"] == "HF"][0]
    assert hf["avg_excess_ratio"] is None and hf["penalty_rate"] is None and hf["facilities"] == 1
