"""Distinct facilities over any span of releases, from small stored summaries.

A summary keeps, per reporting window, the smallest hashes of the facilities that reported and of those that
were penalized. Summaries of any windows merge into that of their union. Up to ``SIZE`` facilities the
count is exact; beyond, the largest hash kept tells how densely they lie, with a standard error near 1.1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.latest import top_n_per_group
from starmart.plans.views import penalized
from starmart.plans.warehouse import Warehouse
from starmart.sources import fs
from starmart.sources.fs import new_run_id

#: Hashes kept per window and kind.
SIZE = 8192
KINDS = ("reporting", "penalized")
SCHEMA = "start_date date, kind string, hash long"


def window_summaries(fact: DataFrame, size: int = SIZE) -> DataFrame:
    """start_date, kind and hash of every summary, with a row without kind per window, so that none is lost."""
    facilities = fact.where("is_reported").groupBy("start_date", "facility_id").agg(F.max(penalized()).alias("penalized"))
    kinds = F.when(F.col("penalized"), F.array(*map(F.lit, KINDS))).otherwise(F.array(F.lit(KINDS[0])))
    hashes = facilities.select("start_date", F.explode(kinds).alias("kind"), F.xxhash64("facility_id").alias("hash"))
    smallest = top_n_per_group(hashes.distinct(), ["start_date", "kind"], [F.col("hash")], size, "place")
    windows = fact.select("start_date", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("long").alias("hash")).distinct()
    return smallest.select("start_date", "kind", "hash").unionByName(windows)


def store_summaries(fact: DataFrame, folder: str, size: int = SIZE) -> None:
    """Add the summaries of the windows in ``fact`` to ``folder``, where they replace earlier ones of these windows.

    ``fact`` holds whole windows: all those of a first run, later only new and corrected ones.
    """
    window_summaries(fact, size).repartition("start_date").write.partitionBy("start_date").parquet(f"{folder}/{new_run_id()}")


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The newest summary of every window in ``folder``."""
    runs = fs.list_names(spark, folder)
    parts = [spark.read.schema(SCHEMA).parquet(f"{folder}/{run}").withColumn("run", F.lit(run)) for run in runs]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    newest = rows.where("kind IS NULL").groupBy("start_date").agg(F.max("run").alias("run"))  # one row per window
    return rows.join(F.broadcast(newest), ["start_date", "run"]).drop("run")


def facilities_by_span(summaries: DataFrame, size: int = SIZE) -> DataFrame:
    """Estimated distinct facilities for every span of windows, from the summaries alone."""
    windows = summaries.where("kind IS NULL").select("start_date")
    first, last = windows.withColumnRenamed("start_date", "first_start_date"), windows.withColumnRenamed("start_date", "last_start_date")
    spans = F.broadcast(first.join(last, F.col("first_start_date") <= F.col("last_start_date")))  # pairs of windows
    span = ["first_start_date", "last_start_date"]
    merged = summaries.join(spans, F.col("start_date").between(*map(F.col, span))).select(*span, "kind", "hash").distinct()
    smallest = top_n_per_group(merged.where("kind IS NOT NULL"), [*span, "kind"], [F.col("hash")], size, "place")
    counts = smallest.groupBy(*span, "kind").agg(F.count(F.lit(1)).alias("n"), F.max("hash").alias("largest"))
    density = (F.col("largest").cast("double") + 2.0**63) / 2.0**64
    estimate = F.when(F.col("n") < size, F.col("n")).otherwise(F.round((size - 1) / density).cast("long"))
    found = counts.groupBy(*span).agg(*[F.max(F.when(F.col("kind") == kind, estimate)).alias(kind) for kind in KINDS])
    return spans.join(found, span, "left").select(*span, *[F.coalesce(kind, F.lit(0).cast("long")).alias(f"{kind}_facilities") for kind in KINDS])


def release_sketches(spark: SparkSession, w: Warehouse, folder: str) -> DataFrame:
    """Store the summaries of all windows of ``w`` in ``folder`` and answer every span from them."""
    store_summaries(w.fact, folder)
    return facilities_by_span(read_summaries(spark, folder))
