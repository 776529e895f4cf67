"""A made-up ratio of 1,500, too large for its column, holds back its own file or publish and nothing else."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.checks import announced
from starmart.plans.publish import publish_warehouse, read_published
from starmart.plans.refresh import run_full_refresh
from starmart.plans.warehouse import build_warehouse, read_inputs
from starmart.session import new_run_path


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    """Two delivered files, one of them with a ratio of 1,500."""
    whole = read_inputs(spark, sf0001)
    files = ("raw/hrrp_fy2026.csv", "raw/hrrp_fy2027.csv")
    results = whole.results.where(F.col("source_file").isin(*files))
    row = results.where("source_file = 'raw/hrrp_fy2026.csv' AND excess_readmission_ratio RLIKE '^[0-9]'").agg(F.min("row_seq")).first()[0]
    bad = (F.col("source_file") == files[0]) & (F.col("row_seq") == row)
    return replace(whole, results=results.withColumn("excess_readmission_ratio", F.when(bad, "1500").otherwise(F.col("excess_readmission_ratio"))))


def test_publish_is_rejected_and_the_previous_one_stays(spark, sf0001, inputs):
    target = new_run_path(spark, "oversized")
    assert jobs.warehouse_publish(spark, sf0001, target).count() == 3
    before = read_published(spark, target).fact.count()
    published, counts, message = publish_warehouse(spark, build_warehouse(inputs), target)
    assert not published and counts.count() == 0 and "1500" in message
    assert read_published(spark, target).fact.count() == before


def test_refresh_publishes_the_other_file(spark, inputs):
    outcomes = {r.source_file: tuple(r)[1:] for r in run_full_refresh(spark, inputs, new_run_path(spark, "oversized")).collect()}
    assert outcomes["raw/hrrp_fy2026.csv"][1:] == (None, None, None)
    assert outcomes["raw/hrrp_fy2027.csv"][0] and None not in outcomes["raw/hrrp_fy2027.csv"]


def test_rejected_files_are_announced(spark):
    """Made-up gate decisions."""
    gate = spark.createDataFrame([("good.csv", True), ("bad.csv", False)], "source_file string, accepted boolean")
    with pytest.warns(UserWarning, match="rejected: bad.csv$"):
        assert announced(gate) is gate
