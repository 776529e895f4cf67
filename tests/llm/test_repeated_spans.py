"""Repeated passages against a search of every string of 100 bytes."""

import random

import pytest

from starmart.llm import repeated_spans as rs


def brute_force(rows):
    """doc_id -> covered bytes, by looking every string up among all earlier ones."""
    place = lambda doc: (doc is None, doc or 0)
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - rs.LENGTH + 1):
            s = data[i : i + rs.LENGTH]
            first[s] = min(first.get(s, (place(doc), i)), (place(doc), i))
    out = []
    for doc, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - rs.LENGTH + 1):
            if first[data[i : i + rs.LENGTH]] < (place(doc), i):
                gone.update(range(i, i + rs.LENGTH))
        out.append((doc, bytes(b for i, b in enumerate(data) if i not in gone), len(gone)))
    return sorted(out, key=repr)


def made_up_rows():
    """Made-up texts that share passages, repeat themselves, or are odd."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(30) for _ in range(4)]
    rows = [(i, " ".join(rng.choice([prose(12), rng.choice(passages), rng.choice(passages)[:90]]) for _ in range(5))) for i in range(40)]
    rows += [(50 + i, rows[3][1]) for i in range(5)] + [(60, "ab " * 200), (61, "x" * 350), (62, "x" * 99), (63, ""), (64, None), (None, rows[4][1]), (3, rows[3][1]), (3, prose(40) + passages[0])]
    near = rows[7][1].split()
    for i in range(12):
        copy = list(near)
        copy[rng.randrange(len(copy))] = word()
        rows.append((70 + i, " ".join(copy)))
    return rows


@pytest.mark.parametrize("most_in_a_task", [rs.MOST_IN_A_TASK, 3])
def test_matches_brute_force(spark, most_in_a_task):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, own string")
    found = rs.remove_repeats(docs, most_in_a_task).collect()
    got = sorted(((r.doc_id, bytes(r.kept), sum(s.end - s.begin for s in r.removed)) for r in found), key=repr)
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert rs.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_is_read_in_blocks(monkeypatch, spark):
    monkeypatch.setattr(rs, "BLOCK", 256)
    text = "".join(map(str, range(400))).encode()
    covered = [start + i for _, first, number, *_ in rs.anchored_runs(text) for start, n in zip(first, number) for i in range(n)]
    assert covered == list(range(len(text) - rs.LENGTH + 1))
