"""The stages in a row on odd documents and on the small tables."""

import os

import corpus_pipeline
import pytest


def test_small_tables(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert 50 < len(ids) < 200


def test_stages_keep_the_columns(spark, odd_docs, no_docs, sf0001):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, sf0001).columns == docs.columns
