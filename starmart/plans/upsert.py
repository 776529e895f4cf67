"""The readmission fact kept current from deliveries: a plain Parquet table of every delivered version.

Files and stream batches only append their rows, partitioned by reporting window; one Spark job keeps each
key's latest version when the table is read. Adding the same rows again therefore changes nothing, so a run
that stopped is simply repeated, and a delivery costs as much as its own rows, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.warehouse import FACT_COLUMNS, merge_releases
from starmart.sources import fs

VERSION_COLUMNS = (*FACT_COLUMNS, "source_file", "row_seq", "received_at")


def add_versions(versions: DataFrame, root: str) -> None:
    """Append fact rows with source_file, row_seq and received_at to the table below ``root``."""
    versions.select(*VERSION_COLUMNS).write.mode("append").partitionBy("start_date").parquet(f"{root}/versions")


def added_files(spark: SparkSession, root: str) -> list[str]:
    """The delivered files that :func:`add_files` has added whole."""
    log = f"{root}/files"
    if not fs.exists(spark, log):
        return []
    return [r["source_file"] for r in spark.read.schema("source_file string").parquet(log).distinct().collect()]


def add_files(spark: SparkSession, versions: DataFrame, root: str) -> list[str]:
    """Add every delivered file of ``versions`` that is not added yet, in one job; returns those files.

    Files are recorded after their rows are written: a run that stops in between adds them once more.
    """
    pending = versions.where(~F.coalesce(F.col("source_file").isin(added_files(spark, root)), F.lit(False)))
    files = pending.select("source_file").distinct().orderBy("source_file").collect()  # one row per file
    if files:
        add_versions(pending, root)
        spark.createDataFrame(files, "source_file string").coalesce(1).write.mode("append").parquet(f"{root}/files")
    return [r["source_file"] for r in files]


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Each key's latest version: the fact columns and source_file. ``schema`` types the versions.

    A filter on start_date reads only the folders of those windows.
    """
    table = f"{root}/versions"
    versions = spark.read.schema(schema).parquet(table) if fs.exists(spark, table) else spark.createDataFrame([], schema)
    return merge_releases(versions)
