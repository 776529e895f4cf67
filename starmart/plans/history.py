"""The scheduled refresh: delivered files merged one by one into a single warehouse of all releases.

Every delivered file is a batch, taken in order of receipt. A batch that cannot be read, has a measure
without a label, fails its quality checks or would break the warehouse's constraints is rejected: the
history stays as it was and the next batch goes on from there. Below the output folder, ``batches``
holds one small record per processed file with its outcome and, if rejected, the reason. A rerun skips
recorded files; one stopped between publishing and recording a batch repeats that batch.
"""

from __future__ import annotations

import json
import warnings
from collections import defaultdict
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.plans.checks import quality_check_report, quality_gate
from starmart.plans.cleaning import clean_facilities, clean_results
from starmart.plans.publish import bad_value, current_manifest, export_views, new_run_id, publish_warehouse, read_published, register_views
from starmart.plans.refresh import clean_by_file
from starmart.plans.views import VIEWS
from starmart.plans.warehouse import FACT_COLUMNS, RawInputs, UnknownMeasureCodes, Warehouse, build_dim_facility, build_dim_measure, build_fact, merge_releases
from starmart.sources import fs
from starmart.sources.parquet import write_parquet_counted

OUTCOME = "source_file string, accepted boolean, new_keys bigint, replaced_keys bigint, fact_rows bigint"


def batch_records(spark: SparkSession, out_root: str) -> list[dict]:
    """The records of all processed files, in the order in which they were processed."""
    log = f"{out_root}/batches"
    return [json.loads(fs.read_text(spark, f"{log}/{name}")) for name in fs.list_names(spark, log) if name.endswith(".json")]


def run_history_refresh(spark: SparkSession, inputs: RawInputs, out_root: str) -> DataFrame:
    """Process the files not recorded below ``out_root`` yet; returns one row per processed file.

    ``new_keys`` and ``replaced_keys`` count the fact keys that a file added and took over, ``fact_rows`` the
    history afterwards. Rejected files raise a warning; ``checks.enforce_gate`` turns the result into an error.
    """
    records = batch_records(spark, out_root)
    pending = inputs.results.where(~F.col("source_file").isin([r["source_file"] for r in records]))
    received = pending.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    order = [r["source_file"] for r in received.orderBy("received_at", "source_file").collect()]  # one row per file
    if order:
        run = f"{out_root}/runs/{new_run_id()}"
        reasons = _gate(spark, pending, inputs.facilities, run)
        for name in order:
            record = {"source_file": name, "clean": f"{run}/results", "accepted": False, "new_keys": 0, "replaced_keys": 0}
            record |= {"fact_rows": records[-1]["fact_rows"] if records else 0, "reason": reasons.get(name)}
            if name not in reasons:
                record |= _merge(spark, records, record, inputs, f"{run}/facilities", f"{out_root}/warehouse")
            fs.write_text(spark, f"{out_root}/batches/{len(records):06d}.json", json.dumps(record, sort_keys=True))
            records.append(record)
            if not record["accepted"]:
                warnings.warn(f"{name} rejected: {record['reason']}", stacklevel=2)
    if current_manifest(spark, f"{out_root}/warehouse") is not None:
        published = read_published(spark, f"{out_root}/warehouse")
        register_views(spark, published)
        if order:
            export_views(spark, {view: build(published) for view, build in VIEWS.items()}, f"{run}/exports")
    columns = [c.split()[0] for c in OUTCOME.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in records], OUTCOME)


def _gate(spark: SparkSession, pending: DataFrame, raw_facilities: DataFrame, run: str) -> dict[str, str]:
    """Clean and check all pending files at once; returns the rejected ones with the reason."""
    reasons = clean_by_file(pending, f"{run}/results")
    write_parquet_counted(clean_facilities(raw_facilities), f"{run}/facilities")
    readable = pending.where(~F.col("source_file").isin(list(reasons)))
    schema = clean_results(pending).schema
    clean = spark.read.schema(schema).parquet(f"{run}/results") if fs.exists(spark, f"{run}/results") else spark.createDataFrame([], schema)
    report = quality_check_report(readable, clean, raw_facilities, spark.read.parquet(f"{run}/facilities"))
    report.write.parquet(f"{run}/checks")
    gate = quality_gate(spark.read.parquet(f"{run}/checks"))
    return reasons | {r["source_file"]: "failed its quality checks" for r in gate.where("NOT accepted").collect()}


def _merge(spark: SparkSession, records: list[dict], batch: dict, inputs: RawInputs, facilities: str, warehouse: str) -> dict:
    """Publish the history with ``batch`` added; returns what changes in the batch's record.

    Only the batch's reporting window is merged, written and validated; the others stay the files of earlier publishes.
    """
    folders = defaultdict(list)
    for r in [*(r for r in records if r["accepted"]), batch]:
        folders[r["clean"]].append(r["source_file"])
    schema = clean_results(inputs.results).schema
    parts = [spark.read.schema(schema).parquet(path).where(F.col("source_file").isin(names)) for path, names in folders.items()]
    history = reduce(DataFrame.unionByName, parts)
    own = spark.read.schema(schema).parquet(batch["clean"]).where(F.col("source_file") == batch["source_file"])
    window = own.select("start_date").first()["start_date"]  # the gate lets files with one window pass
    merged = merge_releases(build_fact(history.where(F.col("start_date") == F.lit(window)), with_version=True))
    taken = Observation()
    fact = merged.observe(taken, F.count_if(F.col("source_file") == batch["source_file"]).alias("rows")).select(*FACT_COLUMNS)
    last = current_manifest(spark, warehouse)
    kept = last["tables"]["fact_readmission"]["windows"] if last else {}
    try:
        measures = build_dim_measure(history, inputs.conditions)
        w = Warehouse(fact, build_dim_facility(spark.read.parquet(facilities), history), measures)
        published, counts, message = publish_warehouse(spark, w, warehouse, f"{len(records):06d}-{new_run_id()}", str(window), kept)
    except UnknownMeasureCodes as error:
        return {"reason": str(error)}
    except PySparkException as error:
        return {"reason": bad_value(error)}
    if not published:
        return {"reason": message}
    rows = {r["table_name"]: r["row_count"] for r in counts.collect()}["fact_readmission"]
    added = rows - batch["fact_rows"]
    return {
        "accepted": True,
        "new_keys": added,
        "replaced_keys": int(taken.get["rows"]) - added,
        "fact_rows": rows,
    }
