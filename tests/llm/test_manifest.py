"""Roots and proofs against a tree hashed whole."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm import manifest as mf


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, from its leaves to its root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, at):
    return [level[(at >> i) ^ 1] for i, level in enumerate(tree[:-1]) if (at >> i) ^ 1 < len(level)]


def expected(rows):
    """(doc_id, leaf, subroot, root, siblings) of made-up rows of ``mf.COLUMNS``."""
    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for row in rows:
        trees.setdefault("" if row[2] is None else "=" + row[2], []).append((row[0] is not None, row[0] or 0, digest(*map(shown, row)), row[0]))
    trees = {name: sorted(leaves, key=lambda x: x[:3]) for name, leaves in sorted(trees.items(), key=lambda t: t[0].encode())}
    own = [levels([leaf for _, _, leaf, _ in leaves]) for leaves in trees.values()]
    top = levels([tree[-1][0] for tree in own])
    return [(doc, leaf, tree[-1][0], top[-1][0], siblings(tree, i) + siblings(top, rank)) for rank, (leaves, tree) in enumerate(zip(trees.values(), own)) for i, (_, _, leaf, doc) in enumerate(leaves)]


@pytest.mark.parametrize("group_levels", [1, 2, 10])
def test_matches_whole_trees(spark, monkeypatch, group_levels):
    monkeypatch.setattr(mf, "GROUP_LEVELS", group_levels)
    rows = [(i * 37 % 101, "a", lang, None if i % 5 == 0 else i, f"text {i} é") for lang, n in ((None, 1), ("en", 21), ("", 2), ("é", 8), ("de", 5)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = mf.prove(docs).withColumn("folded", mf.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.folded == r.root for r in found)
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [s.left or s.right for s in r.proof if s.left or s.right]) for r in found]
    assert sorted(got) == sorted(expected(rows))


def test_a_changed_row_fails(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "'s' as source", "'en' as lang", "id as n_chars", "'t' as text")
    changed = mf.leaf_digest([F.lit(7), F.lit("s"), F.lit("en"), F.lit(8), F.lit("t")])
    row = mf.prove(docs).where("doc_id = 7").select("root", mf.folded(changed, F.col("proof")).alias("changed"), mf.folded(F.col("leaf"), F.col("proof")).alias("kept")).first()
    assert row.kept == row.root != row.changed


def test_missing_nodes_are_few():
    assert mf.missing(0, 8, 8) == [] and mf.missing(3, 5, 8) == [(0, 2), (0, 5), (1, 0), (1, 3)]
    assert mf.missing(4, 8, 9) == [(2, 0), (3, 1)]


def test_odd_rows(odd_docs, odd_rows, no_docs):
    docs = odd_docs.withColumn("n_chars", F.length("text"))
    found = mf.prove(docs).withColumn("folded", mf.folded(F.col("leaf"), F.col("proof"))).collect()
    rows = [(doc, source, lang, None if text is None else len(text), text) for doc, text, lang, source in odd_rows]
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root) for r in found), key=key) == sorted((r[:4] for r in expected(rows)), key=key)
    assert all(r.folded == r.root for r in found)
    assert mf.prove(no_docs.withColumn("n_chars", F.lit(1))).count() == 0
