"""Session helpers: building a session and finding the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starmart") -> SparkSession:
    """A session with the settings the jobs assume: UTC session time, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Wide projections (the cleaning step) can generate a fused method too large for the JVM to
        # compile; above this bytecode size Spark runs that stage without whole-stage fusion instead.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job outputs that must survive executor loss (landed tables, published runs, exports, lineage
    cuts) go below it. Only a local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder below :func:`shared_root` for one run of ``job``."""
    return f"{shared_root(spark).rstrip('/')}/starmart/{job}-{uuid.uuid4().hex[:12]}"
