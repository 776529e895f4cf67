"""Targets against step-by-step sharing, and what the mix promises for every document."""

import pytest

from starmart.llm import mixing


def shared_out(sizes, share=1.5, most=2.0):
    weights = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        part = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = [s for s in rest if part[s] > most * sizes[s]]
        if not over:
            return full | part
        for s in over:
            full[s] = most * sizes[s]
        left = share * sum(sizes.values()) - sum(full.values())


def test_targets_are_met(spark):
    rows = [(i, "w " * (1 + i * 7919 % 300), f"s{i % 7}" if i % 50 else None) for i in range(700)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = {s: sum(len(t.split()) for _, t, o in rows if o == s) for s in {r[2] for r in rows}}
    want = shared_out(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert all(r.source_size == size and r.target == pytest.approx(want[source]) and 0 <= r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 1
    positions = [r.position for r in found if r.position is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    early = lambda s: sum(r.taken for r in found if r.source == s and (r.position or 1) < 0.3) / want[s]
    assert early("s0") > early("s2")


def test_odd_rows_and_reruns(odd_docs, odd_rows, no_docs):
    found = mixing.mix(odd_docs).collect()
    assert len(found) == len(odd_rows) and found == mixing.mix(odd_docs).collect()
    assert all(r.taken == 0 for r in found if r.size == 0)
    assert mixing.mix(no_docs).count() == 0
    repeated = mixing.repeat_in_order(odd_docs)
    assert repeated.columns == odd_docs.columns and repeated.count() >= 1


def test_every_copy_has_its_own_place_in_training(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    plan = mixing.mix(docs).collect()
    assert all(len(r.positions or []) == r.copies and r.position == (r.positions or [None])[0] for r in plan)
    want = [doc for _, doc in sorted((p, r.doc_id) for r in plan for p in r.positions or [])]
    order = [(r.doc_id, r.source) for r in mixing.repeat_in_order(docs).collect()]
    assert sorted(d for d, _ in order) == sorted(want)
    tenth = len(order) // 10
    late, early = ([s for _, s in part] for part in (order[-tenth:], order[:tenth]))
    assert late.count("c") > early.count("c") > 0 and early.count("a") > late.count("a") > 0
