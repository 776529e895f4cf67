"""The full refresh: every delivered results file is a batch, processed with the facility file.

1. Clean both inputs once, in parallel for all files: the cleaned results are written partitioned
   by delivered file, the facilities as one table.
2. Run the fifteen checks for all files at once, store the report, and gate each file.
3. For each accepted file: build the dimensions and the fact from that file's rows alone, publish
   them all or nothing and export the views. Files run side by side; each publish carries a run id
   that sorts in receipt order, so the newest accepted file is the one readers bind to, and the
   views are registered over it at the end.

A file that cannot be read, has a measure without a label, fails its checks or holds a value too large for its
column is held back by itself: the others go on, and ``rejections.json`` in the run's folder says why.

Reruns repeat the same steps into a new run folder: inputs are never modified and each published
warehouse and export is complete or absent.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from zlib import crc32

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.checks import quality_check_report, quality_gate
from starmart.plans.cleaning import clean_facilities, clean_results
from starmart.plans.publish import bad_value, current_manifest, export_views, publish_warehouse, read_published, register_views
from starmart.plans.views import VIEWS
from starmart.plans.warehouse import (
    RawInputs,
    UnknownMeasureCodes,
    Warehouse,
    build_dim_facility,
    build_dim_measure,
    build_fact,
    merge_releases,
)
from starmart.sources import fs
from starmart.sources.fs import new_run_id
from starmart.sources.parquet import write_parquet_counted

# Accepted files published and exported at the same time (Spark runs their jobs side by side).
PARALLEL_BATCHES = 4

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("facility_rows", T.LongType()),
        T.StructField("measure_rows", T.LongType()),
    ]
)


def run_full_refresh(spark: SparkSession, inputs: RawInputs, out_root: str, parallel_batches: int = PARALLEL_BATCHES) -> DataFrame:
    """Run the refresh below ``out_root``; one outcome row per delivered file.

    A rerun publishes every file again; whatever it replaces stays readable until then.
    """
    refresh = new_run_id()
    run = f"{out_root}/refresh-{refresh}"
    clean_path, facilities_path = f"{run}/clean/results", f"{run}/clean/facilities"
    unreadable = clean_by_file(inputs.results, clean_path)
    inputs = replace(inputs, results=inputs.results.where(~F.coalesce(F.col("source_file").isin(list(unreadable)), F.lit(False))))
    write_parquet_counted(clean_facilities(inputs.facilities), facilities_path)
    schema = clean_results(inputs.results).schema
    clean = spark.read.schema(schema).parquet(clean_path) if fs.exists(spark, clean_path) else spark.createDataFrame([], schema)
    facilities = spark.read.parquet(facilities_path)

    report_path = f"{run}/checks/report"
    quality_check_report(inputs.results, clean, inputs.facilities, facilities).write.parquet(report_path)
    gate = quality_gate(spark.read.parquet(report_path))
    receipt = inputs.results.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    decisions = gate.join(receipt, "source_file").orderBy("received_at", "source_file").collect()
    warehouse = f"{out_root}/warehouse"
    reasons = dict(unreadable) | {d["source_file"]: "failed its quality checks" for d in decisions if not d["accepted"]}

    def process(seq: int, name: str) -> tuple:
        batch = clean.where(F.col("source_file") == name)
        try:
            measures = build_dim_measure(batch, inputs.conditions)
        except UnknownMeasureCodes as error:
            reasons[name] = str(error)
            return (name, False, None, None, None)
        w = Warehouse(
            fact=merge_releases(build_fact(batch, with_version=True)), dim_facility=build_dim_facility(facilities, batch), dim_measure=measures
        )
        run_id = f"{refresh}-{seq:06d}-{_safe(name)}"
        published, counts, message = publish_warehouse(spark, w, warehouse, run_id=run_id)
        print(f"{name}: {message}")
        if not published:
            reasons[name] = message
            return (name, True, None, None, None)
        n = {r["table_name"]: r["row_count"] for r in counts.collect()}
        current = read_published(spark, warehouse, run_id)
        export_views(
            spark,
            {view: build(current) for view, build in VIEWS.items()},
            f"{run}/exports/{_safe(name)}",
        )
        return (name, True, n["fact_readmission"], n["dim_facility"], n["dim_measure"])

    accepted = [(i, d["source_file"]) for i, d in enumerate(decisions) if d["accepted"]]
    done: dict[str, tuple] = {d["source_file"]: (d["source_file"], False, None, None, None) for d in decisions if not d["accepted"]}
    if accepted:
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_batches, len(accepted)))) as pool:
            for outcome in pool.map(lambda item: process(*item), accepted):
                done[outcome[0]] = outcome
        if current_manifest(spark, warehouse) is not None:
            register_views(spark, read_published(spark, warehouse))
    if reasons:
        fs.write_text(spark, f"{run}/rejections.json", json.dumps(reasons, sort_keys=True))
    outcomes = [done[d["source_file"]] for d in decisions] + [(name, False, None, None, None) for name in sorted(unreadable)]
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def clean_by_file(results: DataFrame, path: str) -> dict[str, str]:
    """Write the cleaned results by delivered file; returns the files that cannot be read, with the reason.

    All files are cleaned at once. Only when that fails is each tried alone, to set the bad ones apart.
    """
    spark = results.sparkSession
    try:
        write_parquet_counted(clean_results(results), path, mode="append", partition_by=["source_file"])
        return {}
    except PySparkException as error:
        bad_value(error)
        unreadable = {}
    for row in results.select("source_file").distinct().collect():  # one row per delivered file
        name = row["source_file"]
        try:
            own = results.where(F.col("source_file").eqNullSafe(F.lit(name)))
            write_parquet_counted(clean_results(own), path, mode="append", partition_by=["source_file"])
        except PySparkException as error:
            unreadable[name] = bad_value(error)
    return unreadable


def _safe(name: str) -> str:
    """A folder name for a delivered file; names that need other characters stay apart by their checksum."""
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return safe if safe == name else f"{safe}-{crc32(name.encode()):08x}"
