"""One warehouse of all releases: the same history in one run or several, whatever a bad file does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans.checks import BatchRejected, enforce_gate
from starmart.plans.cleaning import clean_results
from starmart.plans.history import batch_records, run_history_refresh
from starmart.plans.publish import current_manifest, read_published
from starmart.plans.warehouse import FACT_COLUMNS, RawInputs, build_fact, merge_releases
from starmart.session import new_run_path
from starmart.sources.tables import read_conditions, read_facilities, read_results


def test_same_history_in_one_run_or_several(spark, sf0001):
    files = [f"raw/hrrp_{n}.csv" for n in ("fy2024", "fy2025", "fy2026", "fy2025_corrected")]
    raw = read_results(spark, sf0001).where(F.col("source_file").isin(files))
    # Made up for the test: one file carries text that is not a number.
    raw = raw.withColumn("number_of_discharges", F.when(F.col("source_file") == files[2], "1.5d").otherwise(F.col("number_of_discharges")))

    def refresh(results, out):
        return run_history_refresh(spark, RawInputs(results, read_facilities(spark, sf0001), read_conditions(spark, sf0001)), out)

    once, twice = new_run_path(spark, "history"), new_run_path(spark, "history")
    with pytest.warns(UserWarning, match="1.5d"):
        outcome = refresh(raw, once)
    refresh(raw.where(F.col("source_file") == files[0]), twice)
    with pytest.warns(UserWarning, match="1.5d"):
        assert refresh(raw, twice).collect() == outcome.collect()
    rows = {r.source_file: r for r in outcome.collect()}
    assert [r.accepted for r in outcome.collect()] == [True, True, False, True]
    last = 0
    for r in outcome.collect():
        assert r.fact_rows == last + r.new_keys
        last = r.fact_rows
    corrected = raw.where(F.col("source_file") == files[3]).select("facility_id", "measure_name").distinct().count()
    assert (rows[files[3]].new_keys, rows[files[3]].replaced_keys) == (0, corrected)
    good = clean_results(raw.where(F.col("source_file") != files[2]))
    want = merge_releases(build_fact(good, with_version=True)).select(*FACT_COLUMNS)
    for out in (once, twice):
        fact = read_published(spark, f"{out}/warehouse").fact
        assert fact.exceptAll(want).count() == want.exceptAll(fact).count() == 0
    assert len(batch_records(spark, once)) == len(files)
    with pytest.raises(BatchRejected, match="fy2026"):
        enforce_gate(outcome)


def test_a_file_writes_only_its_own_window_again(spark, sf0001):
    files = ["raw/hrrp_fy2024.csv", "raw/hrrp_fy2025.csv"]
    raw, out = read_results(spark, sf0001), new_run_path(spark, "history")
    written = []
    for n in (1, 2):
        inputs = RawInputs(raw.where(F.col("source_file").isin(files[:n])), read_facilities(spark, sf0001), read_conditions(spark, sf0001))
        run_history_refresh(spark, inputs, out)
        written.append(current_manifest(spark, f"{out}/warehouse")["tables"]["fact_readmission"]["windows"])
    assert len(written[0]) == 1 and len(written[1]) == 2
    assert written[0].items() <= written[1].items()
