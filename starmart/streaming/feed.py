"""Reading a folder of delivered result files as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.functions import is_null_token


def read_feed(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``folder`` or folders ``name=value`` in it, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder).select(*schema.names)


def reported_text(ratio_text: Column) -> Column:
    """A raw ratio cell that holds a value (not null and not a null token)."""
    return ratio_text.isNotNull() & ~is_null_token(ratio_text)
