"""Held-out accuracy of the additive model, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import quality_model as qm


def test_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, len(qm.FEATURES)))
    good = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.5)).astype(float)
    model = qm.fit(x[:3000], good[:3000])
    assert ((model.score(x[3000:]) > 0.5) == good[3000:]).mean() > 0.9


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    scored = qm.scored_documents(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("quality is not null")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("share")).collect()
    assert {r.quality: r.share > 0.95 for r in right} == {0: True, 1: True}


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 0), (None, 1), (2, None)], "doc_id long, quality int")
    model = qm.train(odd_docs, labels)
    scored = qm.score_quality(odd_docs, model)
    assert scored.columns == odd_docs.columns and scored.where("quality_score between 0 and 1").count() == odd_docs.count()
    assert qm.score_quality(no_docs, model).count() == 0
    unlabelled = qm.train(odd_docs, labels.where("false"))
    assert {r.quality_score for r in qm.score_quality(odd_docs, unlabelled).collect()} == {0.5}
