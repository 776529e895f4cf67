"""Counts against plain Python, cutoffs against the binomial distribution."""

import os
import re
from collections import Counter
from math import exp, lgamma, log

from pyspark.sql import functions as F

from starmart.llm import quality_rules as qr

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark, odd_docs, odd_rows):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (5, 0), (5, 1)], "doc_id long, quality int")
    found = sorted((tuple(r)[:8] for r in qr.judge_quality(odd_docs, labels).collect()), key=repr)
    want = []
    for doc, text, *_ in odd_rows:
        c = counts(text)
        failed = c[0] < 50 or 100 * c[4] > 50 * c[0]
        want.append((doc, *c, failed, not failed))
    assert found == sorted(want, key=repr)


def test_allowed_rejections(spark):
    chance = lambda i, n, p: exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log(1 - p))
    below = lambda k, n, p: sum(chance(i, n, p) for i in range(k + 1))
    for n in (0, 5, 100, 400, 1500):
        row = spark.range(1).select(qr.allowed_rejections(F.lit(n).cast("long"), 0.02, F.lit(0.01)).alias("k")).first()
        assert row.k == max([-1, *(k for k in range(min(n, 60)) if below(k, n, 0.02) <= 0.01)]), n


def test_cutoff_rejects_junk_but_few_good_documents(spark):
    """Made-up words; a tenth of the texts carry symbols."""
    rows = [(i, " ".join(f"w{i}n{j}" + "*" * (i % 10 == 0) for j in range(60)), "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    kept = {r.doc_id: r.kept for r in qr.judge_quality(docs, labels).collect()}
    assert all(kept[i] == (i % 10 != 0) for i in kept)


def test_empty(spark, no_docs):
    assert qr.judge_quality(no_docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_every_language_has_a_cutoff(spark, data_root):
    """No more than the permitted share of good documents goes, and bad ones go in every language."""
    root = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    judged = qr.judged_documents(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null and quality is not null and not base_failed")
    shares = {(r.lang, r.quality): r.gone for r in judged.groupBy("lang", "quality").agg(F.avg((~F.col("kept")).cast("double")).alias("gone")).collect()}
    print(shares)
    assert {lang for lang, _ in shares} == {"en", "de", "fr", "es"}
    assert all(gone > 0.5 if quality == 0 else gone <= 0.02 for (_, quality), gone in shares.items())


def test_copies_count_once(spark):
    """Made-up labels: 300 copies of one good text prove nothing."""
    rows = [("en", True, 10, 1)] * 300 + [("en", False, 90, 2)]
    same = spark.createDataFrame(rows, "stratum string, good boolean, junk long, text_key long")
    assert qr.certified_cutoffs(same, 0.02, 0.05).count() == 0
    apart = spark.createDataFrame([(*r[:3], i) for i, r in enumerate(rows)], same.schema)
    assert [tuple(r) for r in qr.certified_cutoffs(apart, 0.02, 0.05).collect()] == [("en", 10)]
