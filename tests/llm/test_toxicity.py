"""N-gram weights against plain Python, held-out accuracy, and odd rows."""

import os
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from starmart.llm import toxicity as tx


def expected_weights(words):
    """Kneser-Ney log ratios of the made-up ``words``: {word: (toxic, ordinary)}."""
    grams = {"toxic": Counter(), "ordinary": Counter()}
    for word, numbers in words.items():
        marked = tx.BEGIN + word + tx.END
        for kind, n in zip(grams, numbers):
            grams[kind].update({g: c * n for g, c in Counter(marked[max(0, i - tx.ORDERS[0] + 1) : i + 1] for i in range(1, len(marked))).items()})
    seen = set(grams["toxic"]) | set(grams["ordinary"])
    levels = [Counter({g: grams["toxic"][g] + grams["ordinary"][g] for g in seen})]
    for size in tx.ORDERS[1:]:
        levels.append(Counter(g[-size:] for g in levels[-1]))

    def smoothed(counts, gram, lower):
        same = {g: n for g, n in counts.items() if g[:-1] == gram[:-1] and n}
        return (max(counts[gram] - tx.DISCOUNT, 0) + tx.DISCOUNT * len(same) * lower) / sum(same.values()) if same else lower

    def shared(gram):
        p = tx.UNSEEN
        for size, counts in reversed(list(zip(tx.ORDERS, levels))):
            p = smoothed(counts, gram[-size:], p)
        return p

    return {g: log(smoothed(grams["toxic"], g, shared(g)) / smoothed(grams["ordinary"], g, shared(g))) for g in seen}


def test_weights_match_plain_python(spark):
    words = {"stupidity": (5, 0), "stupendous": (0, 4), "stupid": (9, 1), "a": (3, 30), "été": (0, 2), "étoile": (1, 1), "😀x": (1, 0)}
    rows = spark.createDataFrame([(w, *n) for w, n in words.items()], "word string, toxic long, ordinary long")
    found = {r.gram: r.weight for r in tx.gram_weights(rows).collect()}
    want = expected_weights(words)
    assert found.keys() == want.keys() and all(found[g] == pytest.approx(want[g]) for g in want)


@pytest.mark.parametrize("held", [0, 12, 1000])
def test_every_ngram_counts_however_many_weights_tasks_hold(spark, monkeypatch, held):
    monkeypatch.setattr(tx, "MAX_HELD_GRAMS", held)
    test_every_ngram_counts_however_many_words_tasks_hold(spark, monkeypatch, 3)


def test_no_row_per_word_is_written_while_tasks_hold_all_weights(spark, monkeypatch):
    weights = tx.gram_weights(spark.createDataFrame([("stupid", 9, 1), ("a", 3, 30)], "word string, toxic long, ordinary long"))
    written = []
    monkeypatch.setattr(tx, "staged", lambda df, name: written.append(name) or df)
    tx.measured(spark.createDataFrame([("a stupid text",)], "text string"), weights).collect()  # made up
    assert written == []


@pytest.mark.parametrize("sent", [0, 3, 1000])
def test_every_ngram_counts_however_many_words_tasks_hold(spark, monkeypatch, sent):
    monkeypatch.setattr(tx, "MAX_SENT_WORDS", sent)
    words = {"stupidity": (5, 0), "stupendous": (0, 4), "stupid": (9, 1), "a": (3, 30), "été": (0, 2)}
    weights = tx.gram_weights(spark.createDataFrame([(w, *n) for w, n in words.items()], "word string, toxic long, ordinary long"))
    expected = expected_weights(words)
    texts = ["Stupid, stupid a stupendous été", "a", "a", "a unknown", "", None, "zzz"]  # made up
    found = tx.measured(spark.createDataFrame([(t,) for t in texts], "text string"), weights).collect()

    def plain(text):
        own = tx.WORD.findall((text or "").lower())
        ratios = []
        for word in own:
            marked = tx.BEGIN + word + tx.END
            ratios.append(sum(expected.get(marked[max(0, i - tx.ORDERS[0]) : i], 0.0) for i in range(2, len(marked) + 1)))
        return sum(sorted(ratios)[-tx.TELLING_WORDS :]) / tx.TELLING_WORDS, sum(ratios) / max(1, sum(map(len, own))), log(1 + len(own))

    want = sorted({plain(t) for t in texts if t is not None})
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: tuple(r)[1:])] == [pytest.approx(w) for w in want]


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    scored = tx.scored_for_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("toxic is not null")
    right = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")).alias("share")).collect()}
    assert right[0] > 0.98 and right[1] > 0.8


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 0), (5, 0), (None, 1), (2, None), (5, 1)], "doc_id long, toxic int")
    model = tx.train(odd_docs, labels)
    scored = tx.score_toxicity(odd_docs, model)
    assert scored.drop("toxicity").columns == odd_docs.columns and scored.where("toxicity between 0 and 1").count() == odd_docs.count()
    assert tx.score_toxicity(no_docs, model).count() == 0
    assert {r.toxicity for r in tx.score_toxicity(odd_docs, tx.train(odd_docs, labels.where("false"))).collect()} == {0.5}
