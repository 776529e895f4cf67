"""Generic operators against brute-force Python on small made-up rows (ties, nulls, repeats)."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from starmart.operators.latest import first_per_key, latest_per_key, top_n_per_group
from starmart.operators.runs import consecutive_runs, value_versions
from starmart.plans.audits import fact_revision_diff
from starmart.plans.releases import result_version_history
from starmart.plans.warehouse import FACT_COLUMNS

random.seed(11)
# Made-up rows: key, order, payload; keys repeat many times, order values never tie within a key.
ROWS = [(f"k{random.randint(0, 5)}", i, random.choice(["a", "b", None])) for i in random.sample(range(1000), 300)]


def test_first_and_latest_per_key(spark):
    df = spark.createDataFrame(ROWS, "k string, o long, v string")
    by_key = defaultdict(list)
    for k, o, v in ROWS:
        by_key[k].append((o, v))
    first = {r["k"]: (r["o"], r["v"]) for r in first_per_key(df, ["k"], ["o"]).collect()}
    latest = {r["k"]: (r["o"], r["v"]) for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert first == {k: min(v) for k, v in by_key.items()}
    assert latest == {k: max(v) for k, v in by_key.items()}


def test_top_n_per_group_with_null_group(spark):
    rows = [(g, i, s) for g in ("x", "y", None) for i, s in enumerate([5, 3, 5, 1, 9, 3, 7])]
    df = spark.createDataFrame(rows, "g string, i long, s long")
    got = top_n_per_group(df, ["g"], [F.col("s").desc(), F.col("i").asc()], 3, "rank").collect()
    want = set()
    for g, members in itertools.groupby(sorted(rows, key=lambda r: (r[0] is None, r[0] or "")), key=lambda r: r[0]):
        ordered = sorted(members, key=lambda r: (-r[2], r[1]))[:3]
        want |= {(g, r[1], n + 1) for n, r in enumerate(ordered)}
    assert {(r["g"], r["i"], r["rank"]) for r in got} == want


def test_consecutive_runs(spark):
    hits = [("a", i) for i in (1, 2, 3, 5, 6, 9)] + [("b", i) for i in (2, 3, 4, 5)]
    df = spark.createDataFrame(hits, "k string, i long").withColumn("label", F.col("i") * 10)
    got = {(r["k"], r["run_first"], r["run_last"], r["run_length"]) for r in consecutive_runs(df, ["k"], "i", "label").collect()}
    assert got == {("a", 10, 30, 3), ("a", 50, 60, 2), ("a", 90, 90, 1), ("b", 20, 50, 4)}


def test_value_versions_treat_null_as_a_value(spark):
    rows = [("f", 1, "A"), ("f", 2, "A"), ("f", 3, None), ("f", 4, None), ("f", 5, "A"), ("g", 1, None)]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = {
        (r["k"], r["v"], r["version_from"], r["version_to"], r["version_length"]) for r in value_versions(df, ["k"], "o", "v").collect()
    }
    assert got == {("f", "A", 1, 3, 2), ("f", None, 3, 5, 2), ("f", "A", 5, None, 1), ("g", None, 1, None, 1)}


def test_versions_and_revisions_need_one_shuffle_and_one_sort(spark):
    # Made up for the test: one result delivered twice, with a new ratio.
    ratios = ("1.1", "1.2")
    rows = spark.createDataFrame([("010001", "m", i, r, "2021-07-01") for i, r in enumerate(ratios)], "facility_id string, measure_id string, row_seq long, ratio string, day string")
    columns = {"start_date": "cast(day as date)", "excess_readmission_ratio": "cast(ratio as decimal(7,4))", "source_file": "'f'", "received_at": "timestamp_seconds(row_seq)"}
    for c in FACT_COLUMNS:
        if c not in rows.columns:
            columns.setdefault(c, "1")
    versions = rows.select("*", *[F.expr(e).alias(c) for c, e in columns.items()])
    for job, found in ((result_version_history, 2), (fact_revision_diff, 1)):
        result = job(versions)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") <= 1
        assert result.count() == found
