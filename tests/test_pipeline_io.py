"""Sinks and reruns: CSV round trip, landing, incremental upsert, publishing and export."""

from __future__ import annotations

import glob
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.plans.cleaning import clean_results
from starmart.plans.publish import export_views, publish_warehouse, read_published, register_views
from starmart.plans.upsert import VERSION_COLUMNS, add_files, add_versions, read_latest
from starmart.plans.warehouse import Warehouse, build_fact, load_warehouse, merge_releases
from starmart.sources.csv import bind_by_name, infer_column_types, read_csv_text, write_csv_text
from starmart.sources.landing import land_files, read_landed
from starmart.sources.tables import RESULT_COLUMNS, read_results
from tests.compare import assert_same_rows
from tests.test_cleaning_and_numbers import RAW_SCHEMA, raw_row


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="starmart-io-")


def test_csv_round_trip_is_identity(spark):
    # Made-up names with the punctuation the extracts carry: commas, quotes, blanks, non-ASCII letters.
    rows = [
        raw_row(name='A "B", C', seq=0),
        raw_row(name=" leading and trailing ", seq=1),
        raw_row(name="", fid="010001", seq=2),
        raw_row(name=None, seq=3),
        raw_row(name="NIÑO & SONS\nWEST", seq=4),
        raw_row(name="N/A", seq=5),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA).drop("received_at")
    path = os.path.join(_fresh(), "csv")
    write_csv_text(df, path)
    types = {c: ("bigint" if c == "row_seq" else "string") for c in df.columns}
    back = bind_by_name(read_csv_text(spark, path), types)
    assert_same_rows(back.collect(), df.collect(), "csv round trip")


def test_inferred_types_count_leading_zeros(spark):
    rows = [raw_row(fid="010001", seq=0), raw_row(fid="+12", seq=1), raw_row(fid="1234", seq=2)]
    df = spark.createDataFrame(rows, RAW_SCHEMA).drop("received_at")
    path = os.path.join(_fresh(), "csv")
    write_csv_text(df, path)
    got = {r["column_name"]: r for r in infer_column_types(read_csv_text(spark, path)).collect()}
    assert got["facility_id"]["inferred_type"] == "bigint" and got["facility_id"]["changed_values"] == 2
    assert got["excess_readmission_ratio"]["inferred_type"] == "double"
    assert got["facility_name"]["inferred_type"] == "string" and got["facility_name"]["changed_values"] is None


def test_landing_is_idempotent_across_runs(spark, sf0001):
    raw = read_results(spark, sf0001)
    root = os.path.join(_fresh(), "landed")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    first = land_files(spark, raw.where(F.col("source_file").isin(files[:3])), root)
    assert first == files[:3]
    # A rerun over everything lands only the rest; a third run lands nothing.
    assert land_files(spark, raw, root) == files[3:]
    assert land_files(spark, raw, root) == []
    landed = read_landed(spark, root, raw.schema, list(RESULT_COLUMNS))
    assert_same_rows(landed.collect(), raw.collect(), "landed")


def test_upsert_file_by_file_equals_merge_all_at_once(spark, sf0001):
    versions = build_fact(clean_results(read_results(spark, sf0001)), with_version=True).select(*VERSION_COLUMNS)
    root = os.path.join(_fresh(), "store")
    files = sorted(r[0] for r in versions.select("source_file").distinct().collect())
    # Stop after a few files, once more before a written file is recorded, then resume.
    assert add_files(spark, versions.where(F.col("source_file").isin(files[:4])), root) == files[:4]
    add_versions(versions.where(F.col("source_file") == files[5]), root)
    assert add_files(spark, versions, root) == files[4:]
    assert add_files(spark, versions, root) == []
    got = read_latest(spark, root, versions.schema)
    assert_same_rows(got.collect(), merge_releases(versions).collect(), "upsert")


def test_rejected_publish_keeps_previous(spark, sf0001):
    root = os.path.join(_fresh(), "warehouse")
    w = load_warehouse(spark, sf0001)
    ok, counts, _ = publish_warehouse(spark, w, root)
    assert ok and {r["table_name"] for r in counts.collect()} == {"dim_facility", "dim_measure", "fact_readmission"}
    bad_dim = w.dim_facility.withColumn("overall_rating", F.lit(6).cast("smallint"))
    ok2, counts2, message = publish_warehouse(spark, Warehouse(w.fact, bad_dim, w.dim_measure), root)
    assert not ok2 and counts2.count() == 0 and "rating_range" in message
    current = read_published(spark, root)
    assert current.dim_facility.where(F.col("overall_rating") == 6).count() == 0


def test_export_is_repeatable_and_formatted(spark, sf0001):
    root = os.path.join(_fresh(), "warehouse")
    ok, _, _ = publish_warehouse(spark, load_warehouse(spark, sf0001), root)
    assert ok
    names = register_views(spark, read_published(spark, root))
    outs = []
    for run in ("a", "b"):
        out = os.path.join(root, "exports", run)
        counts = export_views(spark, {n: spark.table(n) for n in names}, out)
        assert {r["view_name"] for r in counts.collect()} == set(names)
        outs.append(out)
    for name in names:
        a = open(os.path.join(outs[0], f"{name}.csv"), "rb").read()
        b = open(os.path.join(outs[1], f"{name}.csv"), "rb").read()
        assert a == b
    text = open(os.path.join(outs[0], "national_measure_summary.csv"), encoding="utf-8").read().splitlines()
    assert text[0].startswith("measure_code,condition_name,facilities")
    assert not glob.glob(os.path.join(outs[0], "_staging-*"))
    for line in text[1:]:
        for field in line.split(","):
            if "." in field:
                assert not field.endswith("0") or field.endswith(".0"), field


def test_decimal_text_strips_trailing_zeros(spark):
    from starmart.functions import decimal_text

    df = spark.createDataFrame([(Decimal("1.0040"),), (Decimal("1.0000"),), (Decimal("0.0005"),)], "d decimal(7,4)")
    assert [r[0] for r in df.select(decimal_text(F.col("d"))).collect()] == ["1.004", "1.0", "0.0005"]
