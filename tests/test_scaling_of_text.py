"""Parsers that stay cheap when built on each other, and CSV part files of bounded size."""

from starmart.functions import parse
from starmart.sources import csv


def test_a_strict_parser_reads_its_value_once():
    assert parse._checked("`a`", "slow(`a`)", "a").count("slow(") == 1


def test_csv_part_files_are_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("cast(id as string) id", "'a\\nb' text").coalesce(1)
    csv.write_csv_text(rows, f"{tmp_path}/t")
    back = csv.read_csv_text(spark, f"{tmp_path}/t")
    assert len(back.inputFiles()) == 4 and sorted(back.collect()) == sorted(rows.collect())
