"""Land delivered result files into a raw table, each file whole or not at all, never twice.

Layout below ``root``::

    data/landing=<id>/source_file=<file>/part-*.parquet   landed rows, one folder per landing and delivered file
    _landed/part-*.parquet                                the landing log: one row per landed file

All pending files land in one Spark job, then the log is appended. Readers see only logged landings, so a
run that stops between the two steps leaves nothing visible, and the rerun lands the same files anew.
Landing in any order or over several runs ends with exactly the delivered rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources import fs

FILE_COLUMN = "source_file"
LOG_SCHEMA = T.StructType(
    [
        T.StructField(FILE_COLUMN, T.StringType(), False),
        T.StructField("landing", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)


def landed_files(spark: SparkSession, root: str) -> dict[str, str]:
    """Files recorded as landed, each with the landing that brought it (one entry per delivered file)."""
    log = f"{root}/_landed"
    if not fs.exists(spark, log):
        return {}
    return {r[FILE_COLUMN]: r["landing"] for r in spark.read.schema(LOG_SCHEMA).parquet(log).collect()}


def land_files(spark: SparkSession, rows: DataFrame, root: str) -> list[str]:
    """Land every file of ``rows`` (grouped by ``source_file``) that is not landed yet; return those files."""
    done = landed_files(spark, root)
    delivered = [r[FILE_COLUMN] for r in rows.select(FILE_COLUMN).distinct().collect()]
    pending = sorted(f for f in delivered if f not in done)
    if not pending:
        return []
    landing = fs.new_run_id()
    rows.where(F.col(FILE_COLUMN).isin(pending)).write.partitionBy(FILE_COLUMN).parquet(f"{root}/data/landing={landing}")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(f, landing, now) for f in pending], LOG_SCHEMA).write.mode("append").parquet(f"{root}/_landed")
    return pending


def read_landed(spark: SparkSession, root: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """The landed rows of logged files, columns in ``columns`` order. ``schema`` types every column,
    the partition column included, so file names are never re-typed by partition inference."""
    landings = sorted(set(landed_files(spark, root).values()))  # rows of a landing that was stopped have no entry
    data = spark.read.schema(T.StructType([*schema.fields, T.StructField("landing", T.StringType())])).parquet(f"{root}/data")
    return data.where(F.col("landing").isin(landings)).select(*columns)
