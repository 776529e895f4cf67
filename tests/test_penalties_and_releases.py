"""Burden, payment reductions, drift, versions, type fit and name matches against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmart.operators.ranking import rank_with_totals
from starmart.plans import jobs
from starmart.plans.name_match import unlisted_facility_match
from starmart.plans.releases import result_version_history
from starmart.plans.type_fit import fit_report, split_by_fit
from starmart.plans.warehouse import FACT_COLUMNS, FACT_KEY, FALLBACK_SOURCE, MASTER_SOURCE, load_warehouse, merge_releases
from starmart.session import new_run_path
from starmart.sources.tables import RESULTS_SCHEMA


def rounded(x: Fraction, places: int = 4) -> Decimal:
    exact = Decimal(x.numerator) / Decimal(x.denominator)
    return exact.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def fact(spark, sf0001):
    w = load_warehouse(spark, sf0001)
    return w.fact.join(w.measures(), "measure_id").collect()


def test_burden_ranks_and_shares(spark, sf0001, fact):
    sums = defaultdict(Fraction)
    for r in fact:
        if r.is_reported and None not in (r.number_of_discharges, r.predicted_readmission_rate, r.expected_readmission_rate):
            sums[r.start_date, r.facility_id] += r.number_of_discharges * Fraction(r.predicted_readmission_rate - r.expected_readmission_rate) / 100
    want = {}
    for day in {d for d, _ in sums}:
        rows = sorted((-x, f) for (d, f), x in sums.items() if d == day and x > 0)
        total, running = sum(x for x, _ in rows), Fraction(0)
        for rank, (x, f) in enumerate(rows, 1):
            running += x
            want[day, rank] = (f, rounded(-x, 6), rounded(running / total))
    got = jobs.excess_readmission_burden(spark, sf0001).collect()
    assert {(r.start_date, r.burden_rank): (r.facility_id, r.excess_readmissions, r.cumulative_share) for r in got} == want


def test_rank_ties_and_one_large_group(spark):
    rows = [("a", v % 7 + 1, f"{v:03}") for v in range(300)] + [("b", 5, "x")]
    got = rank_with_totals(spark.createDataFrame(rows, "g string, v long, t string"), "g", "v", "t").collect()
    ordered = sorted(rows[:300], key=lambda r: (-r[1], r[2]))
    assert [r.t for r in sorted((r for r in got if r.g == "a"), key=lambda r: r["rank"])] == [t for _, _, t in ordered]
    assert max(r.running_total for r in got if r.g == "a") == sum(v for _, v, _ in ordered)


def test_drift_between_windows(spark, sf0001, fact):
    rows = defaultdict(list)
    for r in fact:
        rows[r.start_date, r.measure_code].append(r)
    days, want = sorted({d for d, _ in rows}), {}
    for before, now in zip(days, days[1:]):
        for code in {c for d, c in rows if d in (before, now)}:
            a, b = rows.get((before, code), []), rows.get((now, code), [])
            fa, fb = {r.facility_id for r in a}, {r.facility_id for r in b}
            ra, rb = ([r.excess_readmission_ratio for r in x if r.is_reported] for x in (a, b))
            share = rounded(Fraction(len(rb), len(b)) - Fraction(len(ra), len(a))) if a and b else None
            gap = None
            if ra and rb:
                gap = rounded(max(abs(Fraction(sum(v <= x for v in rb), len(rb)) - Fraction(sum(v <= x for v in ra), len(ra))) for x in {*ra, *rb}))
            want[now, code] = (len(fb - fa), len(fa - fb), share, gap)
    got = jobs.release_drift_report(spark, sf0001).collect()
    assert {(r.start_date, r.measure_code): tuple(r)[2:] for r in got} == want


def test_versions_rebuild_any_past_fact(spark, sf0001):
    base = dict.fromkeys(FACT_COLUMNS) | {"facility_id": "1", "measure_id": "m", "start_date": date(2020, 7, 1), "is_suppressed": False, "is_reported": True}
    lines = [(1, 1, 10), (1, 2, 11), (2, 3, 11), (3, 4, None), (4, 5, 11), (4, 5, 11)]  # day, line, discharges
    schema = jobs.build_fact(jobs._clean(spark, sf0001), with_version=True).schema
    made = [tuple((base | {"number_of_discharges": n}).values()) + (f"f{day}", seq, datetime(2021, 1, day)) for day, seq, n in lines]
    versions = spark.createDataFrame(made, schema)
    history = result_version_history(versions).cache()
    assert [(r.version, r.number_of_discharges, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.orderBy("version").collect()] == [
        (1, 11, 1, 3), (2, None, 3, 4), (3, 11, 4, None)
    ]
    for day in (1, 2, 3, 4):
        then = F.lit(datetime(2021, 1, day))
        valid = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))).select(*FACT_COLUMNS)
        merged = merge_releases(versions.where(F.col("received_at") <= then)).select(*FACT_COLUMNS)
        assert valid.collect() == merged.collect()
    assert set(FACT_KEY) < set(history.columns)


def test_misfits_are_set_aside_whole(spark):
    names = RESULTS_SCHEMA.names
    good = dict.fromkeys(names) | {"source_file": "f", "row_seq": 1, "received_at": datetime(2021, 1, 1), "start_date": "7/1/2017", "end_date": "06/30/2020"}
    cells = [
        ("number_of_discharges", "137.0", None), ("number_of_discharges", "1.5", "unreadable"), ("number_of_discharges", "137\n", "unreadable"),
        ("number_of_discharges", "2147483648", "out_of_range"), ("footnote", "32768", "out_of_range"), ("footnote", "N/A", None),
        ("number_of_readmissions", "Too Few to Report", None), ("number_of_discharges", "Too Few to Report", "unreadable"),
        ("excess_readmission_ratio", "999.99994", None), ("excess_readmission_ratio", "999.99995", "out_of_range"),
        ("excess_readmission_ratio", "NaN", None), ("expected_readmission_rate", "1e3", "unreadable"),
        ("start_date", "02/30/2017", "unreadable"), ("end_date", "6/30/20", "unreadable"),
    ]
    raw = spark.createDataFrame([tuple((good | {c: v}).values()) for c, v, _ in cells], RESULTS_SCHEMA)
    found = {r.column_name: r for r in fit_report(raw).collect()}
    for reason in ("unreadable", "out_of_range"):
        want = Counter(c for c, _, r in cells if r == reason)
        assert {c: r[reason] for c, r in found.items() if r[reason]} == dict(want)
    assert found["footnote"].filled == 1 and found["start_date"].filled == len(cells)
    out = new_run_path(spark, "fit")
    bad = sum(r is not None for _, _, r in cells)
    assert split_by_fit(raw, out) == (bad, len(cells) - bad)
    kept = spark.read.parquet(f"{out}/quarantine")
    assert Counter((m.column_name, m.reason) for r in kept.collect() for m in r.misfits) == Counter((c, r) for c, _, r in cells if r)


def test_most_similar_listed_name(spark, sf0001):
    def pieces(name):
        plain = re.sub(r"[\W_]+", " ", (name or "").upper()).strip()
        return {plain[i : i + 3] for i in range(max(len(plain) - 2, 1))} if plain else set()

    real = jobs.dim_facility(spark, sf0001).select("facility_id", "facility_name", "state", "record_source")
    odd = [("u1", "St. Mary's", "XX", "hrrp_fallback"), ("u2", "ab", "XX", "hrrp_fallback"), ("u3", "--", "XX", "hrrp_fallback"),
           ("u4", None, "XX", "hrrp_fallback"), ("u5", "St Mary S", None, "hrrp_fallback"), ("l2", "ST MARY S", "XX", "hospital_info"),
           ("l1", "st  mary-s!", "XX", "hospital_info"), ("l3", "AB", "XX", "hospital_info"), ("l4", "", "XX", "hospital_info")]
    dim = real.unionByName(spark.createDataFrame(odd, real.schema))
    rows, want = dim.collect(), {}
    listed = [(r, pieces(r.facility_name)) for r in rows if r.record_source == "hospital_info"]
    for r in rows:
        mine = pieces(r.facility_name)
        if r.record_source == "hospital_info" or not mine or r.state is None:
            continue
        scored = [(-Fraction(len(mine & p), len(mine | p)), h.facility_id) for h, p in listed if h.state == r.state]
        best = min(scored, default=(0, None))
        if -best[0] >= Fraction(7, 10):
            want[r.facility_id] = (best[1], rounded(-best[0]))
    got = {r.facility_id: (r.matched_facility_id, r.similarity) for r in unlisted_facility_match(dim).collect()}
    assert got == want and got["u1"] == ("l1", 1) and got["u2"] == ("l3", 1)


def test_unlisted_facilities_match_as_when_all_names_are_compared(spark):
    rng = random.Random(4)
    parts = ["OAK", "DALE", "FIELD", "RIVER", "WEST", "HAVEN", "GENERAL", "MEDICAL", "CENTER", "HOSPITAL"]  # names are made up for the test
    rows = [(f"{i:03}", " ".join(rng.sample(parts, rng.randint(1, 6))), "CA", FALLBACK_SOURCE if i % 4 == 0 else MASTER_SOURCE) for i in range(240)]
    pieces = {i: {name[k : k + 3] for k in range(max(len(name) - 3, 0) + 1)} for i, name, *_ in rows}
    want = {}
    for i in (r[0] for r in rows if r[3] == FALLBACK_SOURCE):
        scores = [(-Fraction(len(pieces[i] & pieces[j]), len(pieces[i] | pieces[j])), j) for j, _, _, source in rows if source == MASTER_SOURCE]
        if min(scores)[0] <= -Fraction(7, 10):
            want[i] = min(scores)[1]
    found = unlisted_facility_match(spark.createDataFrame(rows, "facility_id string, facility_name string, state string, record_source string"))
    assert {r.facility_id: r.matched_facility_id for r in found.collect()} == want
    assert len(want) > 10
