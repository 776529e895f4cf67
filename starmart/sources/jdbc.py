"""Loading published tables into an external database over JDBC.

Each executor writes its partitions in batches inside its own transactions, so a JDBC load is not
all-or-nothing; the Parquet publish (``starmart.plans.publish``) is the all-or-nothing copy, and this
sink replicates it for database readers. The JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Rows per INSERT batch.
DEFAULT_BATCH_SIZE = 1000


def load_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    batch_size: int = DEFAULT_BATCH_SIZE,
    partitions: int | None = None,
) -> None:
    """Append (or overwrite) ``df`` into ``table``; ``partitions`` caps concurrent connections."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode(mode).option("batchsize", str(batch_size)).jdbc(url, table, properties=dict(properties or {}))
