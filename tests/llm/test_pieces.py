"""Encoding against the library, spans against the texts."""

import os

import numpy as np
import pytest
import sentencepiece as spm
from sentencepiece import sentencepiece_model_pb2 as model_format

from starmart.llm import pieces


def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_same_as_the_library(odd_docs, odd_rows, no_docs):
    library = spm.SentencePieceProcessor(model_file=model_path())
    found = pieces.encode_documents(odd_docs, model_path()).collect()
    assert len(found) == len(odd_rows)
    for row, (doc, text, *_) in zip(found, odd_rows):
        ids, ends, data = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.ends, "<u4"), (text or "").encode()
        assert row.doc_id == doc and ids.tolist() == library.encode(text or "", add_bos=True, add_eos=True)
        assert row.decoded == library.decode(ids.tolist()) and ends[0] == 0 and ends[-1] == len(data)
        for piece, start, end in zip(ids[1:-1].tolist(), ends, ends[1:]):
            name = library.id_to_piece(piece)
            want = bytes([int(name[3:5], 16)]) if library.is_byte(piece) else name.replace(pieces.BLANK, " ").encode()
            assert data[start:end].replace(pieces.BLANK.encode(), b" ") in (want, want[1:])
    assert pieces.encode_documents(no_docs, model_path()).count() == 0


def test_character_map_normalises_like_the_library():
    library = spm.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = model_format.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    spec.add_dummy_prefix, spec.remove_extra_whitespaces = False, True
    normalize = pieces.Normalizer(spec)
    for text in ("Hello  World ﬁ ① x ", "  ㌔ ｶﾞ a\u200bb", "ガ é", "", "   ", "a\u00a0 b"):
        normal, origin = normalize(text.encode())
        assert normal.decode().replace(pieces.BLANK, " ") == library.normalize(text).replace(pieces.BLANK, " ").strip()
        assert len(origin) == len(normal) + 1 and (np.diff(origin) >= 0).all()
    normal, origin = normalize("xﬁ".encode())
    assert normal == b"xfi" and origin.tolist() == [0, 1, 1, 4]
