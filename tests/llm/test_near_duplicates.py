"""Classes and links against all pairs of shingle sets."""

import random

import pytest

from starmart.llm import near_duplicates as nd


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    close = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [{j for j in range(len(rows)) if j != i and close(sets[i], sets[j])} for i in range(len(rows))]
    out = []
    for i, (doc, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((doc, min(rows[j][0] for j in seen), len(links[i])))
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    rows = []
    for _ in range(25):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(3, 160))]
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(words)
            for _ in range(rng.randint(0, 2) if len(words) > 120 else 0):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            rows.append((" ".join(copy)))
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    found = nd.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), target=0.9999).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows)


@pytest.mark.parametrize("limit", ["MOST_TOGETHER", "MOST_SHINGLES"])
def test_full_nodes_are_compared_in_blocks(spark, monkeypatch, limit):
    monkeypatch.setattr(nd, limit, 3)
    rows = made_up_rows()
    found = nd.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), target=0.9999).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (300, 300)], "a long, b long")
    assert {r.a: r.b for r in nd.components(edges).collect()} == {**{i: 0 for i in range(1, 101)}, 201: 200}


def test_odd_rows(odd_docs, no_docs):
    found = nd.join_similar(odd_docs).collect()
    assert len(found) == odd_docs.count() and {(r.class_id, r.n_links) for r in found if r.doc_id in (1, 2)} == {(1, 4)}
    assert nd.join_similar(no_docs).count() == 0
    kept = nd.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 2").count() == 0 and kept.where("doc_id = 1").count() == 1


def test_prefix_is_shortened_to_the_target():
    assert nd.prefix_length(0.8, 0.99, trees=10, depth=8) == 4
    assert nd.prefix_length(0.8, 0.5, trees=10, depth=8) == 8


def test_rows_without_id_are_rows_of_their_own(spark):
    """Made-up texts: two unrelated documents, each with near copies that have no id, and one pair without any id."""
    text = lambda name, *changed: " ".join(f"{name}{'x' if i in changed else ''}{i}" for i in range(150))
    rows = [(5, text("a")), (None, text("a", 0)), (None, text("a", 149)), (900, text("b")), (None, text("b", 0)), (None, text("c")), (None, text("c", 0)), (7, text("d")), (7, text("e")), (8, text("e", 0))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in nd.join_similar(docs, target=0.9999).collect()), key=str)
    want = [(5, 5, 2), (None, 5, 2), (None, 5, 2), (900, 900, 1), (None, 900, 1), (None, None, 1), (None, None, 1), (7, 7, 0), (7, 7, 1), (8, 7, 1)]
    assert found == sorted(want, key=str)
    assert nd.keep_one_of_each(docs).where("doc_id = 900").count() == 1
