"""Constraint rules on violating rows, quality checks on broken input, and physical plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.checks import constraint_violations, quality_check_report, quality_gate
from starmart.plans.cleaning import clean_facilities, clean_results
from starmart.plans.views import worst_facilities
from starmart.plans.warehouse import load_warehouse
from tests.test_cleaning_and_numbers import FAC_SCHEMA, RAW_SCHEMA, fac_row, raw_row


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_constraint_rules_each_fire(spark):
    dim_f = spark.createDataFrame(
        [
            ("1", "A", None, "CA", None, None, None, None, True, 4, "hospital_info"),
            ("1", "A again", None, "CA", None, None, None, None, True, 4, "hospital_info"),
            ("2", None, None, "CA", None, None, None, None, True, 6, "somewhere_else"),
        ],
        "facility_id string, facility_name string, city string, state string, zip_code string, county string, "
        "hospital_type string, hospital_ownership string, emergency_services boolean, overall_rating smallint, record_source string",
    )
    dim_m = spark.createDataFrame(
        [("READM-30-AMI-HRRP", "AMI", "Heart attack"), ("AMI", "AMI", "Heart attack")],
        "measure_id string, measure_code string, condition_name string",
    )
    fact = spark.createDataFrame(
        [("1", "READM-30-AMI-HRRP", "2021-07-01", False, True), ("9", "READM-30-AMI-HRRP", "2021-07-01", False, True)],
        "facility_id string, measure_id string, start_date string, is_suppressed boolean, is_reported boolean",
    ).select(
        "facility_id",
        "measure_id",
        F.col("start_date").cast("date").alias("start_date"),
        F.col("start_date").cast("date").alias("end_date"),
        "is_suppressed",
        "is_reported",
    )
    got = {(r["rule"], r["table_name"], r["key_text"]): r["rows"] for r in constraint_violations(dim_f, dim_m, fact).collect()}
    assert got[("primary_key", "dim_facility", "1")] == 2
    assert got[("not_null", "dim_facility", "2")] == 1
    assert got[("rating_range", "dim_facility", "2")] == 1
    assert got[("source_domain", "dim_facility", "2")] == 1
    assert got[("unique_code", "dim_measure", "AMI")] == 2
    assert got[("foreign_key", "fact_readmission", "9|READM-30-AMI-HRRP|2021-07-01")] == 1
    assert ("foreign_key", "fact_readmission", "1|READM-30-AMI-HRRP|2021-07-01") not in got


def test_quality_checks_fail_on_broken_input(spark):
    rows = [
        raw_row(seq=0, ratio="0.0000"),
        raw_row(seq=1, pred="100.1000"),
        raw_row(seq=2, disch="-1", readm="Too Few to Report"),
        raw_row(seq=3, disch="11", readm="12"),
        raw_row(seq=4),
        raw_row(seq=5, fid="777", start="07/01/2020", end="06/30/2023"),
        raw_row(seq=6, exp="100.0000", measure="READM-30-HF-HRRP"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    fac_raw = spark.createDataFrame([fac_row()], FAC_SCHEMA)
    report = quality_check_report(raw, clean_results(raw), fac_raw, clean_facilities(fac_raw))
    status = {r["check_name"]: (r["status"], r["violations"]) for r in report.collect()}
    assert status["ratio_positive"] == ("FAIL", 1)
    assert status["predicted_0_100"] == ("FAIL", 1)
    assert status["expected_0_100"] == ("PASS", 0)
    assert status["discharges_non_negative"] == ("FAIL", 1)
    assert status["readmissions_le_discharges"] == ("FAIL", 1)
    assert status["facilities_known"] == ("WARN", 1)
    assert status["unique_facility_measure"][0] == "FAIL"
    assert status["single_window"][0] == "FAIL"
    gate = quality_gate(report).first()
    assert gate["passed"] + gate["failed"] + gate["warned"] == 15 and gate["accepted"] is False


def test_every_other_check_has_a_failing_case(spark):
    """Made-up files, each named for the check it breaks; the facility file breaks its own two."""
    rows = [
        raw_row(seq=0, file="results_row_count"),
        raw_row(seq=1, file="results_row_count", measure="READM-30-HF-HRRP"),
        raw_row(seq=2, file="suppressed_reconcile", readm="Too Few to Report"),
        raw_row(seq=3, file="one_state", ratio="N/A"),
        raw_row(seq=4, file="ids_not_null", fid=None),
        raw_row(seq=5, file="reported_have_rates", pred="N/A"),
        raw_row(seq=6, file="expected_0_100", exp="100.0001"),
        raw_row(seq=7, file="sound"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    # Cleaning keeps rows and flags right, so these two faults are put in after it.
    clean = clean_results(raw).where("row_seq != 1").withColumn("is_suppressed", F.col("is_suppressed") & (F.col("row_seq") != 2))
    fac_raw = spark.createDataFrame([fac_row()], FAC_SCHEMA)
    failed = {}
    for r in quality_check_report(raw, clean, fac_raw, clean_facilities(fac_raw)).where("status = 'FAIL'").collect():
        failed.setdefault(r["source_file"], set()).add(r["check_name"])
    assert failed.pop("suppressed_reconcile") == {"suppressed_reconcile", "one_state"}  # the row is in no state any more
    assert failed == {name: {name} for name in ("results_row_count", "one_state", "ids_not_null", "reported_have_rates", "expected_0_100")}
    twice = clean_facilities(spark.createDataFrame([fac_row(), fac_row()], FAC_SCHEMA))
    report = quality_check_report(raw.where("row_seq = 7"), clean.where("row_seq = 7"), fac_raw, twice)
    assert {r["check_name"]: r["violations"] for r in report.where("status = 'FAIL'").collect()} == {"facilities_row_count": 1, "unique_facility": 1}


def test_warning_alone_does_not_reject(spark):
    raw = spark.createDataFrame([raw_row(seq=0), raw_row(fid="777", seq=1)], RAW_SCHEMA)
    fac_raw = spark.createDataFrame([fac_row()], FAC_SCHEMA)
    gate = quality_gate(quality_check_report(raw, clean_results(raw), fac_raw, clean_facilities(fac_raw))).first()
    assert gate["warned"] == 1 and gate["failed"] == 0 and gate["accepted"] is True


def test_plans_stay_in_the_jvm(spark, sf0001):
    for job in (jobs.state_summary, jobs.penalized_facilities, jobs.facility_scorecard, jobs.star_constraint_violations):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_worst_facilities_is_a_top_k(spark, sf0001):
    plan = _plan(worst_facilities(load_warehouse(spark, sf0001)))
    assert "TakeOrderedAndProject" in plan


def test_merge_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.merged_fact(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(jobs.orphan_facilities(spark, sf0001))
    assert "FileScan parquet" in plan
    assert "number_of_discharges" not in plan


def test_fused_rules_equal_one_rule_per_query(spark, data_root):
    """On the tables with nulls and repeats, the one-pass form gives exactly the per-rule results."""
    import os

    from starmart.operators import constraints as K
    from starmart.plans.checks import DIM_FACILITY_REQUIRED, DIM_MEASURE_REQUIRED, FACT_REQUIRED, FACT_TYPES, RECORD_SOURCES
    from starmart.plans.warehouse import build_dim_facility, build_dim_measure, build_fact
    from starmart.sources.tables import read_conditions
    from tests.compare import assert_same_rows

    root = os.path.join(data_root, "odd")
    clean = clean_results(jobs.read_results(spark, root))
    dim_f = build_dim_facility(clean_facilities(jobs.read_facilities(spark, root)), clean)
    dim_m = build_dim_measure(clean, read_conditions(spark, root))
    fact = build_fact(clean)
    key = ["facility_id", "measure_id", "start_date"]
    per_rule = K.combine(
        [
            K.primary_key_violations(dim_f, "dim_facility", ["facility_id"]),
            K.primary_key_violations(dim_m, "dim_measure", ["measure_id"]),
            K.primary_key_violations(fact, "fact_readmission", key),
            K.not_null_violations(dim_f, "dim_facility", ["facility_id"], DIM_FACILITY_REQUIRED),
            K.not_null_violations(dim_m, "dim_measure", ["measure_id"], DIM_MEASURE_REQUIRED),
            K.not_null_violations(fact, "fact_readmission", key, FACT_REQUIRED),
            K.unique_violations(dim_m, "dim_measure", "measure_code", rule="unique_code"),
            K.foreign_key_violations(
                fact, "fact_readmission", key, [("facility_id", dim_f, "facility_id"), ("measure_id", dim_m, "measure_id")]
            ),
            K.check_violations(dim_f, "dim_facility", ["facility_id"], ~F.col("overall_rating").between(1, 5), "rating_range"),
            K.check_violations(
                dim_f, "dim_facility", ["facility_id"], ~F.col("record_source").isin(*RECORD_SOURCES), "source_domain"
            ),
            K.type_fit_violations(fact, "fact_readmission", key, FACT_TYPES),
        ]
    )
    fused = constraint_violations(dim_f, dim_m, fact, include_types=True)
    assert_same_rows(fused.collect(), per_rule.collect(), "constraint rules")


def test_gate_signals_rejection_to_the_caller(spark):
    import pytest

    from starmart.plans.checks import BatchRejected, enforce_gate

    raw = spark.createDataFrame([raw_row(seq=0, file="raw/good.csv"), raw_row(seq=1, file="raw/bad.csv", ratio="0.0000")], RAW_SCHEMA)
    fac_raw = spark.createDataFrame([fac_row()], FAC_SCHEMA)
    gate = quality_gate(quality_check_report(raw, clean_results(raw), fac_raw, clean_facilities(fac_raw)))
    with pytest.raises(BatchRejected, match="raw/bad.csv"):
        enforce_gate(gate)
    enforce_gate(gate.where("source_file = 'raw/good.csv'"))


def test_only_absent_references_are_looked_for_in_the_rows(spark, monkeypatch):
    from starmart.operators import constraints as K

    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "b", "x"), (2, "b", "y"), (3, None, "y"), (4, "a", None)], "id int, one string, two string")
    parents = spark.createDataFrame([("a",), ("a",)], "key string"), spark.createDataFrame([("x",), (None,)], "key string")
    absent = []
    plain = K.kept
    monkeypatch.setattr(K, "kept", lambda df, job: absent.append(plain(df, job)) or absent[-1])
    found = K.foreign_key_violations(rows, "t", ["id"], [("one", parents[0], "key"), ("two", parents[1], "key")])
    assert sorted((r.key_text, r.rows) for r in found.collect()) == [("2", 2), ("3", 1)]
    assert [[tuple(r) for r in df.collect()] for df in absent] == [[("b",)], [("y",)]]


def test_fit_report_counts_before_it_makes_a_row_per_column(spark):
    from starmart.plans.type_fit import fit_report

    report = fit_report(spark.createDataFrame([raw_row()], RAW_SCHEMA))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate") and report.count() == 8
