"""Groups against a dictionary of normalised texts; the index against its own digests."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import exact_dedup as ed


def brute_force(rows):
    groups = {}
    normal = lambda text: re.sub("[\x20\x09-\x0d]", "", text or "")
    for doc, text, *_ in rows:
        groups.setdefault(normal(text), []).append((-len(text or ""), doc is None, doc or 0, doc))
    out = []
    for doc, text, *_ in rows:
        own = groups[normal(text)]
        out.append((doc, min(own)[3], len(own), hashlib.sha256(normal(text).encode()).hexdigest()))
    return sorted(out, key=repr)


def test_groups(odd_docs, odd_rows, no_docs):
    for seen in (None, F.lit(True), F.lit(False), F.col("doc_id") < 3):
        found = ed.deduplicate(odd_docs, seen, shard_digests=3).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == brute_force(odd_rows)
        kept = [r.text_sha256 for r in found if r.kept]
        assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in found}) and all(r.doc_id == r.keep_id for r in found if r.kept)
    assert ed.deduplicate(no_docs).count() == 0


def test_kept_rows_keep_their_columns(odd_docs, odd_rows):
    kept = ed.keep_first_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len({r[3] for r in brute_force(odd_rows)})


def test_hash_is_minimal_and_perfect():
    words = np.random.default_rng(2).integers(0, 2**64, (5000, 4), np.uint64)
    sizes, bits = ed.build_hash(words)
    assert sorted(ed.find_slots(words, sizes, bits)) == list(range(5000))
