"""Views defined by SQL files, so that analysts add views without changing code."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmart.plans.publish import EXPORT_SCHEMA, TABLES, export_view_csv, read_published
from starmart.sources import fs
from starmart.sources.fs import new_run_id

SUFFIX = ".sql"
#: Views exported at the same time.
PARALLEL_EXPORTS = 4


class ViewFileFailed(ValueError):
    """Raised when a view's SQL file cannot be run; names the file."""


def _register_tables(spark: SparkSession, published_root: str) -> None:
    w = read_published(spark, published_root)
    for name, table in zip(TABLES, (w.dim_facility, w.dim_measure, w.fact)):
        table.createOrReplaceTempView(name)


def refresh_view_files(spark: SparkSession, published_root: str, folder: str, out_dir: str) -> DataFrame:
    """Create one view per SQL file of ``folder`` over the newest publish, and export each as a CSV file.

    Files are taken in the order of their names, and a query may read the views of earlier files. All are run
    and exported in a session of their own first, into a new folder of ``out_dir``: if one fails, no view of
    ``spark`` and no earlier export changes. The views made are recorded beside the publish; those of the last
    refresh whose file is gone are dropped. Returns each view with its rows.
    """
    files = {n[: -len(SUFFIX)]: fs.read_text(spark, f"{folder}/{n}") for n in fs.list_names(spark, folder) if n.endswith(SUFFIX)}
    trial, run = spark.newSession(), new_run_id()
    _register_tables(trial, published_root)
    views: dict[str, DataFrame] = {}

    def checked(name: str, step):
        try:
            return step()
        except PySparkException as error:
            raise ViewFileFailed(f"{folder}/{name}{SUFFIX}: {error}") from error

    def create(name: str) -> None:
        views[name] = trial.sql(files[name])
        views[name].createOrReplaceTempView(name)

    for name in files:
        checked(name, lambda name=name: create(name))
    try:
        with ThreadPoolExecutor(max_workers=PARALLEL_EXPORTS) as pool:
            rows = list(pool.map(lambda name: checked(name, lambda: export_view_csv(trial, views[name], f"{out_dir}/{run}", name)), files))
    except ViewFileFailed:
        fs.delete_own(spark, f"{out_dir}/{run}")
        raise

    _register_tables(spark, published_root)
    for name, query in files.items():
        spark.sql(query).createOrReplaceTempView(name)
    log = f"{published_root}/view_files"
    earlier = fs.list_names(spark, log) if fs.exists(spark, log) else []
    for name in set(json.loads(fs.read_text(spark, f"{log}/{max(earlier)}")) if earlier else ()) - set(files):
        spark.catalog.dropTempView(name)
    fs.write_text(spark, f"{log}/{run}.json", json.dumps(sorted(files)))
    return spark.createDataFrame(list(zip(files, rows)), EXPORT_SCHEMA)
