"""Late deliveries, stopped commits, new checkpoints and unreadable files lose nothing else."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions.parse import strict_double, strict_whole_number
from starmart.plans.cleaning import clean_results
from starmart.plans.refresh import run_full_refresh
from starmart.plans.upsert import VERSION_COLUMNS, read_latest
from starmart.plans.warehouse import RawInputs, UnknownMeasureCodes, build_dim_measure, build_fact
from starmart.session import new_run_path
from starmart.sources import fs
from starmart.sources.tables import read_conditions, read_facilities, read_results
from starmart.streaming.feed import read_feed
from starmart.streaming.jobs import land_results_stream, maintain_latest_results, read_landed, read_running_counts, running_state_counts


def small(spark, root, file, rows=20):
    return read_results(spark, root).where(F.col("source_file") == file).orderBy("row_seq").limit(rows)


def test_oldest_file_last(spark, sf0001):
    feed, table, counts = (new_run_path(spark, n) for n in ("feed", "landed", "counts"))
    files = ["raw/hrrp_fy2026.csv", "raw/hrrp_fy2024.csv", "raw/hrrp_fy2020.csv"]
    for file in files:
        part = small(spark, sf0001, file).cache()
        part.unionByName(part.limit(3)).coalesce(1).write.mode("append").parquet(feed)
        stream = read_feed(spark, feed, part.schema)
        land_results_stream(stream, table, f"{table}-checkpoint").awaitTermination()
        running_state_counts(stream, counts, f"{counts}-checkpoint").awaitTermination()
    landed = read_landed(spark, table, part.schema)
    assert {r["source_file"]: r["count"] for r in landed.groupBy("source_file").count().collect()} == dict.fromkeys(files, 20)
    assert read_running_counts(spark, counts).agg(F.sum("result_rows")).first()[0] == 60
    land_results_stream(read_feed(spark, feed, part.schema), table, f"{table}-other").awaitTermination()
    assert read_landed(spark, table, part.schema).count() == 60


def test_new_checkpoint_and_replayed_file(spark, sf0001):
    store, schema = new_run_path(spark, "store"), None
    for file in ("raw/hrrp_fy2026.csv", "raw/hrrp_fy2024.csv"):
        feed, part = new_run_path(spark, "feed"), small(spark, sf0001, file)
        part.coalesce(1).write.parquet(feed)
        schema = build_fact(clean_results(part), with_version=True).select(*VERSION_COLUMNS).schema
        for attempt in "ab":  # a lost checkpoint delivers the file again
            maintain_latest_results(read_feed(spark, feed, part.schema), store, f"{feed}-checkpoint-{attempt}").awaitTermination()
    assert read_latest(spark, store, schema).count() == 40


def test_bad_files_are_rejected_alone(spark, sf0001):
    good, bad, odd = (small(spark, sf0001, f"raw/hrrp_fy{y}.csv", 10**6) for y in (2026, 2025, 2024))
    results = good.unionByName(bad.withColumn("number_of_discharges", F.lit("1.5d"))).unionByName(odd.withColumn("measure_name", F.lit("READM-30-XYZ-HRRP")))
    out = new_run_path(spark, "refresh")
    found = {r.source_file: r for r in run_full_refresh(spark, RawInputs(results, read_facilities(spark, sf0001), read_conditions(spark, sf0001)), out).collect()}
    assert {f: r.accepted for f, r in found.items()} == {"raw/hrrp_fy2026.csv": True, "raw/hrrp_fy2025.csv": False, "raw/hrrp_fy2024.csv": False}
    refresh = next(name for name in fs.list_names(spark, out) if name.startswith("refresh-"))
    assert found["raw/hrrp_fy2026.csv"].fact_rows > 0 and "1.5d" in fs.read_text(spark, f"{out}/{refresh}/rejections.json")


def test_every_unknown_code_is_named(spark, sf0001):
    names = spark.range(1500).select(F.format_string("READM-30-Q%04d-HRRP", "id").alias("measure_name"))
    clean = clean_results(small(spark, sf0001, "raw/hrrp_fy2026.csv", 1).drop("measure_name").crossJoin(names))
    with pytest.raises(UnknownMeasureCodes) as error:
        build_dim_measure(clean, read_conditions(spark, sf0001))
    assert all(f"'Q{i:04d}'" in str(error.value) for i in range(1500))


@pytest.mark.parametrize("text", ["1.5d", "Infinity", "NAN", "137d", "137\n", "", "1 2"])
def test_text_that_is_not_a_number(spark, text):
    row = spark.createDataFrame([(text,)], "x string")
    for parse in (strict_double, strict_whole_number):
        with pytest.raises(PySparkException):
            row.select(parse("x", "number")).collect()


def test_large_whole_numbers_are_exact(spark):
    row = spark.createDataFrame([("9007199254740993.0",)], "x string")
    assert row.select(strict_whole_number("x", "number")).first()[0] == 9007199254740993
