"""Queries without an exact expected output, checked by their stated purpose."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans import jobs, models
from starmart.plans.models import facility_profiles, train_and_score
from starmart.plans.warehouse import load_warehouse
from starmart.sources.tables import read_results


def test_distinct_facilities_within_five_percent(spark, sf001):
    got = {r["state"]: r["estimated_facilities"] for r in jobs.approx_distinct_facilities_by_state(spark, sf001).collect()}
    exact = {
        r["state"]: r["n"]
        for r in read_results(spark, sf001).groupBy("state").agg(F.count_distinct("facility_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


def test_quartiles_within_stated_rank_error(spark, sf001):
    w = load_warehouse(spark, sf001)
    values = defaultdict(list)
    for r in w.fact.where("is_reported").join(w.dim_measure, "measure_id").select("start_date", "measure_code", "excess_readmission_ratio").collect():
        values[(r[0], r[1])].append(float(r[2]))
    for r in jobs.approx_ratio_quantiles(spark, sf001).collect():
        xs = sorted(values[(r["start_date"], r["measure_code"])])
        n = len(xs)
        assert r["reported"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert xs[0] <= q <= xs[-1]
            lo, hi = bisect_left(xs, q), bisect_right(xs, q)
            target = p * n
            # Some rank held by the returned value lies within 0.01 * n of the target rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (p, q, lo, hi, target)


def test_peer_median_flags_match_brute_force(spark, sf0001):
    rows = jobs.peer_median_penalty(spark, sf0001).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["start_date"], r["measure_code"], r["peer_group"])].append(r)
    for (_, _, group), members in groups.items():
        if group is None:
            assert all(m["peer_median"] is None and m["above_median"] is None for m in members)
            continue
        xs = sorted(m["excess_readmission_ratio"] for m in members)
        n = len(xs)
        median = xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2
        for m in members:
            assert m["peer_median"] == median
            assert m["above_median"] == (m["excess_readmission_ratio"] > median)
            assert m["peer_results"] == n


def test_risk_model_ranks_latest_window(spark, sf001, tmp_path):
    model_path = os.path.join(str(tmp_path), "model")
    model, scored = train_and_score(load_warehouse(spark.newSession(), sf001), model_path)
    assert os.path.isdir(model_path)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.65
    scores = [r["score"] for r in scored.select("score").collect()]
    assert scores and all(0.0 <= s <= 1.0 for s in scores)


def test_risk_examples_are_computed_once(spark, sf001, monkeypatch):
    examples, seen = models.risk_examples, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(models, "risk_examples", lambda w: (rows := examples(w)).mapInArrow(counted, rows.schema))
    warehouse = load_warehouse(spark.newSession(), sf001)
    train_and_score(warehouse)[1].collect()
    assert seen.value == examples(warehouse).count()


def test_clusters_assign_each_facility_to_its_nearest_centre(spark, sf0001):
    session = spark.newSession()
    out = jobs.facility_profile_clusters(session, sf0001).collect()
    profiles = facility_profiles(load_warehouse(session, sf0001)).count()
    assert len(out) == profiles and len({r["facility_id"] for r in out}) == len(out)
    names = [c for c in out[0].asDict() if c.startswith("mean_")]
    members = defaultdict(list)
    for r in out:
        members[r["cluster"]].append([r[c] if r[c] is not None else 1.0 for c in names])
    centres = {k: [sum(col) / len(v) for col in zip(*v)] for k, v in members.items()}
    for k, vectors in members.items():
        for v in vectors:
            d = {j: sum((a - b) ** 2 for a, b in zip(v, c)) for j, c in centres.items()}
            assert d[k] <= min(d.values()) + 1e-9
