"""Publishing the star schema all or nothing, registering the views, and exporting them as CSV.

Write-audit-publish: the three tables are written to a new run folder, read back, validated
(keys, required columns, references, domains and types) and their counts audited against what the
write observed. Only then is a small manifest written under ``_published``. Readers bind to the
newest manifest, so a failed or stopped run is never visible and the previous publish stays
readable. One writer at a time is assumed.
"""

from __future__ import annotations

import csv
import io
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import boolean_text, decimal_text
from starmart.plans.checks import constraint_violations
from starmart.plans.views import VIEWS
from starmart.plans.warehouse import FACT_COLUMNS, Warehouse
from starmart.sources import fs
from starmart.sources.csv import _COMMON as CSV_OPTIONS
from starmart.sources.fs import new_run_id
from starmart.sources.parquet import write_parquet_counted

TABLES = ("dim_facility", "dim_measure", "fact_readmission")
COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
EXPORT_SCHEMA = T.StructType([T.StructField("view_name", T.StringType()), T.StructField("row_count", T.LongType())])
# Violations quoted in a rejection's message; all of them are stored.
VIOLATIONS_QUOTED = 20


def published_runs(spark: SparkSession, root: str) -> list[str]:
    return [n[: -len(".json")] for n in fs.list_names(spark, f"{root}/_published") if n.endswith(".json")]


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    runs = published_runs(spark, root)
    if not runs:
        return None
    return json.loads(fs.read_text(spark, f"{root}/_published/{max(runs)}.json"))


def read_published(spark: SparkSession, root: str, run_id: str | None = None) -> Warehouse:
    """The warehouse of the newest publish (or of the published run ``run_id``), every table read
    from the same run."""
    if run_id is None:
        manifest = current_manifest(spark, root)
        if manifest is None:
            raise FileNotFoundError(f"nothing published under {root}")
    else:
        manifest = json.loads(fs.read_text(spark, f"{root}/_published/{run_id}.json"))
    t = manifest["tables"]
    fact = t["fact_readmission"]
    return Warehouse(
        fact=spark.read.parquet(*(part["path"] for part in fact["windows"].values()) if "windows" in fact else (fact["path"],)),
        dim_facility=spark.read.parquet(t["dim_facility"]["path"]),
        dim_measure=spark.read.parquet(t["dim_measure"]["path"]),
    )


def bad_value(error: PySparkException) -> str:
    """The message of a strict parser about a value it cannot read; any other failure, such as a lost
    cluster, says nothing about the data and is raised again."""
    if "USER_RAISED_EXCEPTION" not in str(error):
        raise error
    return str(error).split("\n")[0]


def publish_warehouse(
    spark: SparkSession, w: Warehouse, root: str, run_id: str | None = None, window: str | None = None, kept: dict[str, dict] | None = None
) -> tuple[bool, DataFrame, str]:
    """Write, validate, audit and publish the three tables; returns (published, counts, message).

    ``counts`` has one row per table with its row count, or no rows when the run was rejected. A value that does
    not fit its column's type rejects the run like any other violation.
    Readers take the greatest published ``run_id``; by default it is the time of the run, and a
    caller publishing several runs at once passes ids that sort in the order they should win.

    With ``window`` the fact holds just that reporting window, and ``kept`` the other windows as an earlier manifest
    lists them. Their files are published again as they are: the window is part of the fact's key, so they stay valid
    as long as the dimensions keep their members.
    """
    run_id = run_id or new_run_id()
    run = f"{root}/runs/{run_id}"
    inputs = {"dim_facility": w.dim_facility, "dim_measure": w.dim_measure, "fact_readmission": w.fact.select(*FACT_COLUMNS)}
    try:
        written = {name: write_parquet_counted(df, f"{run}/{name}") for name, df in inputs.items()}
    except PySparkException as error:
        reason = bad_value(error)
        fs.delete_own(spark, run)
        return False, spark.createDataFrame([], COUNT_SCHEMA), f"rejected: {reason}"
    back = {name: spark.read.parquet(f"{run}/{name}") for name in TABLES}
    violations = constraint_violations(back["dim_facility"], back["dim_measure"], back["fact_readmission"], include_types=True)
    refused = f"{root}/rejected/{run_id}"
    found = write_parquet_counted(violations, refused)
    sample = spark.read.schema(violations.schema).parquet(refused).limit(VIOLATIONS_QUOTED).collect()
    audit = {name: back[name].count() for name in TABLES}
    problems = [f"{r['rule']} {r['table_name']} {r['key_text']!r} x{r['rows']}" for r in sample]
    problems += [f"{n}: wrote {written[n]:,}, read back {audit[n]:,}" for n in TABLES if written[n] != audit[n]]
    if found > len(sample):
        problems.append(f"{found:,} violations in all, see {refused}")
    if not found:
        fs.delete_own(spark, refused)
    if problems:
        fs.delete_own(spark, run)
        return False, spark.createDataFrame([], COUNT_SCHEMA), "rejected: " + "; ".join(problems)
    tables = {n: {"path": f"{run}/{n}", "rows": audit[n]} for n in TABLES}
    if window is not None:
        windows = {**(kept or {}), window: tables["fact_readmission"]}
        audit["fact_readmission"] = sum(part["rows"] for part in windows.values())
        tables["fact_readmission"] = {"windows": windows, "rows": audit["fact_readmission"]}
    manifest = {"run_id": run_id, "tables": tables}
    fs.write_text(spark, f"{root}/_published/{run_id}.json", json.dumps(manifest, sort_keys=True))
    counts = spark.createDataFrame([(n, audit[n]) for n in TABLES], COUNT_SCHEMA)
    return True, counts, f"published {run_id}"


def register_views(spark: SparkSession, w: Warehouse, views: dict = VIEWS) -> list[str]:
    """Create or replace one temporary view per registered view function, in name order."""
    names = sorted(views)
    for name in names:
        views[name](w).createOrReplaceTempView(name)
    return names


def _render(df: DataFrame) -> DataFrame:
    """Every column as export text: decimals without trailing zeros, True/False, dates yyyy-MM-dd."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DecimalType):
            c = decimal_text(c)
        elif isinstance(f.dataType, T.BooleanType):
            c = boolean_text(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_view_csv(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> int:
    """Write one view as ``<out_dir>/<name>.csv``, headed and sorted by every column (typed, ascending, nulls last).

    Tasks write the sorted parts side by side; their bytes are then appended in order. Returns the view's
    rows. Unchanged data gives identical bytes.
    """
    ordered = df.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in df.columns])
    obs = Observation(f"export_{name}_{uuid.uuid4().hex[:8]}")
    text = _render(ordered).observe(obs, F.count(F.lit(1)).alias("rows"))
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:8]}"
    text.write.options(**{**CSV_OPTIONS, "header": "false", "nullValue": "", "emptyValue": ""}).csv(staging)
    head = io.StringIO()
    csv.writer(head, lineterminator="\n").writerow(df.columns)
    fs.write_parts(spark, f"{out_dir}/{name}.csv", head.getvalue(), fs.part_files(spark, staging, ".csv"))
    fs.delete_own(spark, staging)
    return int(obs.get["rows"])


def export_views(
    spark: SparkSession, views: dict[str, DataFrame], out_dir: str, parallel: int = 4
) -> DataFrame:
    """Export every given view, up to ``parallel`` at a time; one row per view with its row count."""
    names = sorted(views)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names) or 1))) as pool:
        rows = list(pool.map(lambda name: export_view_csv(spark, views[name], out_dir, name), names))
    return spark.createDataFrame(list(zip(names, rows)), EXPORT_SCHEMA)
