"""Structured Streaming jobs over the results feed.

* :func:`land_results_stream` appends each delivered line once to a Parquet table, whatever order files
  arrive in: a micro-batch keeps only lines not landed before for the same delivered file. A batch replayed
  after a stop adds just what is missing.
* :func:`maintain_latest_results` cleans and shapes every micro-batch and adds it to the fact's table of
  versions (:mod:`starmart.plans.upsert`); adding a replayed batch again changes nothing.
* :func:`running_state_counts` lands the few columns it counts in the same way; reading the counts adds
  up the landed lines.

All run with ``availableNow`` triggers by default: they process what has landed and stop, and a
later run continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.cleaning import clean_results
from starmart.plans.upsert import VERSION_COLUMNS, add_versions
from starmart.plans.warehouse import build_fact
from starmart.sources import fs
from starmart.streaming.feed import reported_text

COUNTED_LINES = (
    T.StructType().add("source_file", "string").add("row_seq", "long").add("state", "string").add("start_date", "string").add("reported", "boolean")
)


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


LINE = ["source_file", "row_seq"]


def read_landed(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The landed lines, with the columns of ``schema`` (no rows before the first batch)."""
    if not fs.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def land_results_stream(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct delivered line of ``feed`` to the Parquet table at ``table``, one folder per file.

    A micro-batch reads only the folders of its own files, so its cost does not grow with what has landed.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        files = [r["source_file"] for r in batch.select("source_file").distinct().collect()]  # one row per file
        same_file = F.coalesce(F.col("source_file").isin(files), F.lit(None in files))
        landed = read_landed(batch.sparkSession, table, batch.schema).select(*LINE).where(same_file)
        new = batch.repartition(*LINE).dropDuplicates(LINE)  # nearly all lines differ: shuffled first, they are sorted once
        if not landed.isEmpty():  # a delivery that comes in parts, late lines, or a batch that was stopped
            keys = [F.col(f"batch.{c}").eqNullSafe(F.col(f"landed.{c}")) for c in LINE]
            new = new.alias("batch").join(landed.alias("landed"), keys, "left_anti")
        new.write.mode("append").partitionBy("source_file").parquet(table)

    return _start(feed.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), available_now)


def maintain_latest_results(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the merged fact at ``store`` current: each micro-batch is cleaned, shaped and added to its versions."""
    versions = build_fact(clean_results(feed), with_version=True).select(*VERSION_COLUMNS)
    writer = versions.writeStream.foreachBatch(lambda batch, _: add_versions(batch, store)).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def running_state_counts(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land what the running counts need: each distinct line's state, window and whether it is reported."""
    lines = feed.select(*LINE, "state", "start_date", reported_text(F.col("excess_readmission_ratio")).alias("reported"))
    return land_results_stream(lines, table, checkpoint, available_now)


def read_running_counts(spark: SparkSession, table: str) -> DataFrame:
    """Distinct and reported lines landed so far, per (state, window) as delivered text."""
    landed = read_landed(spark, table, COUNTED_LINES)
    return landed.groupBy("state", "start_date").agg(F.count(F.lit(1)).alias("result_rows"), F.count_if("reported").alias("reported_rows"))
