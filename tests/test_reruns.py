"""Running a job again on the folder of an earlier run."""

from __future__ import annotations

import pytest

from starmart.plans import jobs
from starmart.session import new_run_path
from starmart.sources import fs


def test_cleaned_table_is_replaced(spark, sf0001):
    table = new_run_path(spark, "facilities")
    rows = jobs.clean_facilities_table(spark, sf0001, table).count()
    assert jobs.clean_facilities_table(spark, sf0001, table).count() == rows


def test_landing_again_adds_nothing(spark, sf0001):
    table = new_run_path(spark, "landed")
    rows = jobs.raw_feed_landing(spark, sf0001, table).count()
    # Rows of a landing that stopped before it was recorded.
    spark.read.parquet(f"{table}/data").drop("landing").limit(5).write.partitionBy("source_file").parquet(f"{table}/data/landing=stopped")
    assert jobs.raw_feed_landing(spark, sf0001, table).count() == rows


def test_exports_of_unchanged_data_are_identical(spark, sf0001):
    target = new_run_path(spark, "warehouse")
    texts = []
    for _ in range(2):
        jobs.view_csv_export(spark, sf0001, target)
        newest = fs.list_names(spark, f"{target}/exports")[-1]
        texts.append(fs.read_text(spark, f"{target}/exports/{newest}/state_summary.csv"))
    assert texts[0] == texts[1] and len(fs.list_names(spark, f"{target}/exports")) == 2
