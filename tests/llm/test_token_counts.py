"""Totals after inserts, revisions, deletes and a repeated commit, against counting anew."""

import os

import pytest
from sentencepiece import sentencepiece_model_pb2 as model_format

from starmart.llm import token_counts as tc
from starmart.session import new_run_path


def test_deltas(spark):
    ledger = tc.TokenLedger(spark, new_run_path(spark, "token-test"))
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, tokenizer string, tokens long")
    totals = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in ledger.totals().collect()}
    assert totals() == {}
    assert ledger.commit("1", table([(1, "a", "en", "t", 10), (2, "a", "en", "t", 5), (3, None, None, "t", 7), (None, "a", "en", "t", 1)]))
    assert totals() == {("a", "en", "t"): (3, 16), (None, None, "t"): (1, 7)}
    assert not ledger.commit("1", table([(9, "a", "en", "t", 99)]))
    gone = spark.createDataFrame([(3,), (99,)], "doc_id long")
    assert ledger.commit("2", table([(1, "b", "en", "t", 4), (1, "a", "en", "u", 8)]), deleted=gone)
    assert totals() == {("a", "en", "t"): (2, 6), ("b", "en", "t"): (1, 4), ("a", "en", "u"): (1, 8)}


def test_counts_whole_texts(odd_docs, no_docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = {r.doc_id: r.tokens for r in tc.count_tokens(odd_docs).collect()}
    assert found[3] == found[4] == 0 and found[5] > 60_000
    assert tc.count_tokens(no_docs).count() == 0


def test_a_changed_model_is_a_new_version(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    docs, versions = spark.createDataFrame([(1, "a", "en", "x")], "doc_id long, source string, lang string, text string"), []
    for folder in ("old", "new"):  # the same model under two made-up names of its corpus
        model.trainer_spec.model_prefix = folder
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "m.model").write_bytes(model.SerializeToString())
        versions.append(tc.count_tokens(docs, str(tmp_path / folder / "m.model")).first().tokenizer)
    assert len(set(versions)) == 2 and all(v.startswith("m.model@") for v in versions)
