"""Past reports, subtotals, sketches, level shifts, intervals, steadied ratios, condition sets and column dependencies
against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from starmart.plans import jobs, level_shifts, sketches
from starmart.plans.combinations import conditions_penalized_together, penalty_subtotals
from starmart.plans.estimates import penalty_rate_intervals, stabilised_ratios
from starmart.plans.views import state_summary
from starmart.plans.warehouse import Warehouse, build_fact, load_warehouse, merge_releases
from starmart.session import new_run_path
from tests.test_penalties_and_releases import rounded


@pytest.fixture(scope="module")
def warehouse(spark, sf0001):
    w = load_warehouse(spark, sf0001)
    return Warehouse(w.fact.cache(), w.dim_facility.cache(), w.dim_measure)


@pytest.fixture(scope="module")
def reported(warehouse):
    """Reported results with their measure code and the facility dimension's state and ownership."""
    joined = warehouse.fact.where("is_reported").join(warehouse.measures(), "measure_id").join(warehouse.dim_facility, "facility_id")
    return joined.withColumn("hit", F.col("excess_readmission_ratio") > 1).collect()


def test_past_reports_match_the_deliveries_of_their_time(spark, sf0001, warehouse):
    versions = build_fact(jobs._clean(spark, sf0001), with_version=True).cache()
    got = defaultdict(set)
    for r in jobs.report_as_of(spark, sf0001).collect():
        got[r.as_of].add(tuple(r)[1:])
    times = [r[0] for r in versions.select("received_at").distinct().collect()]
    assert set(got) == set(times)
    for time in sorted(times)[-4:]:
        then = Warehouse(merge_releases(versions.where(F.col("received_at") <= F.lit(time))), warehouse.dim_facility, warehouse.dim_measure)
        assert got[time] == {tuple(r) for r in state_summary(then).collect()}


def test_subtotals(warehouse, reported):
    groups = defaultdict(list)
    for r, totalled in product(reported, product((False, True), repeat=3)):
        names = (r.state, r.hospital_ownership, r.measure_code)
        groups[(*(None if t else n for n, t in zip(names, totalled)), *totalled)].append(r)
    want = {k: (len({r.facility_id for r in rows}), len(rows), hits := sum(r.hit for r in rows), rounded(Fraction(hits, len(rows)))) for k, rows in groups.items()}
    found = penalty_subtotals(warehouse).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found} == want and len(found) == len(want)


def made_up_fact(spark, rows):
    """Made-up results: (start_date, first and last number of the facilities, penalized from that number on)."""
    data = [(day, f"f{i}", True, 2.0 if i >= penalized else 0.5) for day, first, last, penalized in rows for i in range(first, last)]
    return spark.createDataFrame(data, "start_date date, facility_id string, is_reported boolean, excess_readmission_ratio double")


def test_sketches_count_spans_and_replace_single_windows(spark):
    a, b, c = (date(2020 + i, 7, 1) for i in range(3))
    folder = new_run_path(spark, "sketches-test")
    sketches.store_summaries(made_up_fact(spark, [(a, 0, 100, 90), (b, 50, 160, 999)]), folder)
    sketches.store_summaries(made_up_fact(spark, [(b, 50, 150, 149), (c, 0, 20000, 5000)]), folder)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in sketches.facilities_by_span(sketches.read_summaries(spark, folder)).collect()}
    exact = {(a, a): (100, 10), (a, b): (150, 11), (b, b): (100, 1), (a, c): (20000, 15010), (b, c): (20000, 15001), (c, c): (20000, 15000)}
    assert {k: v for k, v in found.items() if k[1] < c} == {k: v for k, v in exact.items() if k[1] < c}
    assert found.keys() == exact.keys() and all(abs(x - y) <= 0.05 * y for k in exact for x, y in zip(found[k], exact[k]))


def test_sketches_of_windows_without_results_are_zero(spark):
    fact = made_up_fact(spark, [(date(2020, 7, 1), 0, 3, 9)]).withColumn("is_reported", F.lit(False))
    folder = new_run_path(spark, "sketches-test")
    sketches.store_summaries(fact, folder)
    assert [tuple(r)[2:] for r in sketches.facilities_by_span(sketches.read_summaries(spark, folder)).collect()] == [(0, 0)]


def test_levels_match_all_cuts():
    rng = random.Random(4)
    for _ in range(300):
        series, cost = [rng.choice([8, 10, 12, 30, 31]) for _ in range(rng.randint(1, 8))], rng.choice([1, 2, 50])

        def total(starts):
            runs = [series[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
            return sum(sum((x - Fraction(sum(run), len(run))) ** 2 for x in run) + cost for run in runs), len(runs), starts

        cuts = [(0, *rest) for n in range(len(series)) for rest in combinations(range(1, len(series)), n)]
        assert tuple(level_shifts.levels(series, cost)) == min(map(total, cuts))[2]


def test_level_shifts_of_real_series(spark, sf0001, reported):
    series = defaultdict(list)
    for r in reported:
        series[r.facility_id, r.measure_code].append((r.start_date, int(r.excess_readmission_ratio * 10**4)))
    want = set()
    for key, rows in series.items():
        days, ratios = zip(*sorted(rows))
        starts = level_shifts.levels(ratios, 10**7)
        runs = [ratios[a:b] for a, b in zip(starts, [*starts[1:], len(ratios)])]
        means = [rounded(Fraction(sum(run), len(run) * 10**4)) for run in runs]
        want |= {(*key, days[at], old, new, len(run)) for at, old, new, run in zip(starts[1:], means, means[1:], runs[1:])}
    assert {tuple(r) for r in jobs.ratio_level_shifts(spark, sf0001).collect()} == want and want


def test_intervals_hold_under_resampling(warehouse, reported):
    found = {r.state: r for r in penalty_rate_intervals(warehouse).collect()}
    assert {s: (r.reported_results, r.penalty_rate) for s, r in found.items()} == {r.state: (r.reported_results, r.penalty_rate) for r in state_summary(warehouse).collect()}
    rng = np.random.default_rng(7)
    for state, r in found.items():
        rows = defaultdict(lambda: [0, 0])
        for x in reported:
            if x.state == state:
                rows[x.facility_id][0] += 1
                rows[x.facility_id][1] += x.hit
        results, hits = np.array(list(rows.values())).T
        times = rng.poisson(1, (40_000, len(results)))
        sums = times @ results
        rates = (times @ hits)[sums > 0] / sums[sums > 0]
        assert (rates <= r.lower).mean() >= 0.01 and (rates < r.lower).mean() <= 0.04
        assert (rates >= r.upper).mean() >= 0.01 and (rates > r.upper).mean() <= 0.04
        assert len(rows) > 1 or r.lower == r.upper == hits[0] / results[0]


def test_stabilised_ratios(warehouse, reported):
    measures = defaultdict(lambda: defaultdict(list))
    for r in reported:
        if r.number_of_discharges:
            measures[r.measure_code][r.facility_id].append((r.number_of_discharges, float(r.excess_readmission_ratio)))
    want = {}
    for code, facilities in measures.items():
        n = np.array([sum(d for d, _ in rows) for rows in facilities.values()], float)
        m = np.array([sum(d * x for d, x in rows) for rows in facilities.values()]) / n
        free = sum(map(len, facilities.values())) - len(n)
        s = sum(d * (x - mean) ** 2 for rows, mean in zip(facilities.values(), m) for d, x in rows) / free if free else 0

        def squares(t, v=None if not s else s / n, m=m):
            w = 1 / (v + t)
            mu = (w * m).sum() / w.sum()
            return (w * (m - mu) ** 2).sum(), mu

        steady = m
        if s:
            low, high = 0.0, 100.0
            if squares(0)[0] > len(n) - 1:
                for _ in range(200):
                    middle = (low + high) / 2
                    low, high = (middle, high) if squares(middle)[0] > len(n) - 1 else (low, middle)
            steady = (low * m + s / n * squares(low)[1]) / (low + s / n)
        want |= {(f, code): (int(a), b, c) for f, a, b, c in zip(facilities, n, m, steady)}
    found = {(r.facility_id, r.measure_code): (r.discharges, r.mean_ratio, r.stabilised_ratio) for r in stabilised_ratios(warehouse).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], rel=1e-7) for k in want)


def test_conditions_penalized_together(warehouse, reported):
    cases = defaultdict(dict)
    for r in reported:
        cases[r.facility_id, r.start_date][r.measure_code] = r.hit
    want = {}
    codes = sorted({r.measure_code for r in reported})
    for size in range(2, len(codes) + 1):
        for chosen in combinations(codes, size):
            both = [c for c in cases.values() if all(x in c for x in chosen)]
            if hits := sum(all(c[x] for x in chosen) for c in both):
                chance = np.prod([sum(c[x] for c in both) / len(both) for x in chosen])
                want["|".join(chosen)] = (len(both), hits, rounded(Fraction(hits, len(both))), pytest.approx(hits / len(both) / chance))
    assert {r.measure_codes: tuple(r)[1:] for r in conditions_penalized_together(warehouse).collect()} == want
