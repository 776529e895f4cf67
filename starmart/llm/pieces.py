"""SentencePiece encoding that keeps track of the original bytes, and decoding.

Before a text is cut into pieces, the model normalises it: at each place the longest entry of its
character map is replaced. Recording where each replacement came from projects every piece back to the
bytes of the original text that it stands for.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from starmart.llm.batches import bounded, texts_of

#: The mark that stands for a blank in pieces.
BLANK = "▁"
#: Characters of encoded words remembered by each worker, at most: some 600,000 words, or a few very long ones.
REMEMBERED_CHARACTERS = 4_000_000


def read_character_map(compiled: bytes) -> dict[bytes, bytes]:
    """Entries of a compiled character map: source bytes to replacement.

    The map is a double-array trie (length in bytes, then 32-bit units) followed by the replacements, each
    ended by a zero byte. A unit holds the offset to its children, a label, and whether a value follows.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist(), compiled[4 + size :]
    offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    entries, open_nodes = {}, [(0, b"")]
    while open_nodes:
        at, prefix = open_nodes.pop()
        base = at ^ offset(units[at])
        if prefix and units[at] >> 8 & 1:
            start = units[base] & 0x7FFFFFFF
            entries[prefix] = texts[start : texts.index(b"\0", start)]
        open_nodes += [(base ^ c, prefix + bytes([c])) for c in range(1, 256) if base ^ c < len(units) and units[base ^ c] & 0x800000FF == c]
    return entries


class Normalizer:
    """Normalisation as the model asks for, with the original byte offset of each normalised byte."""

    def __init__(self, spec: model_format.NormalizerSpec):
        self.map = read_character_map(spec.precompiled_charsmap)
        self.squeeze, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        self.lengths: dict[int, list[int]] = {}
        for first, size in sorted({(k[0], len(k)) for k in self.map}, reverse=True):
            self.lengths.setdefault(first, []).append(size)

    @property
    def plain(self) -> bool:
        """Whether only blanks change, each by itself."""
        return not self.map and not self.squeeze

    def _replaced(self, text: bytes) -> Iterator[tuple[bytes, int, int]]:
        """Replacement, start and end of the longest map entry at each place, or else of one character."""
        at = 0
        while at < len(text):
            lead = text[at]
            size = next((n for n in self.lengths.get(lead, ()) if at + n <= len(text) and text[at : at + n] in self.map), 0)
            end = at + (size or (1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4))
            yield self.map[text[at:end]] if size else text[at:end], at, end
            at = end

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and the original offset where each begins (one more entry for the end)."""
        out, origin, end = bytearray(), [], 0
        for piece, start, stop in self._replaced(text):
            if self.squeeze and (not out or out.endswith(b" ")):
                piece = piece.lstrip(b" ")
            out += piece
            origin += [start] * len(piece)
            end = stop if piece.strip(b" ") or not self.squeeze else end
        if self.squeeze:
            out = out.rstrip(b" ")
            del origin[len(out) :]
        if self.prefix and out:
            out, origin = b" " + out, [origin[0], *origin]
        sizes = np.where(np.frombuffer(bytes(out), np.uint8) == 32, len(BLANK.encode()), 1)
        return bytes(out).replace(b" ", BLANK.encode()), np.append(np.repeat(np.array(origin, np.int64), sizes), end)


class PieceEncoder(dict):
    """Encodes texts to ids and to the original byte length of each piece.

    No piece holds a blank after another character, so a text's encoding is that of its words, each with
    the blank before it, in a row. Words are encoded once and remembered here. Models for which that does
    not hold, or whose normalisation looks beyond a word, encode whole texts.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.remembered = 0
        self.pieces = spm.SentencePieceProcessor(model_proto=model)
        proto = model_format.ModelProto.FromString(model)
        self.normalize = Normalizer(proto.normalizer_spec)
        names = [p.piece for p in proto.pieces]
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.by_word = self.normalize.plain and self.normalize.prefix and not any(re.search(f"[^{BLANK}]{BLANK}", n) for n in names)
        self.by_word = self.by_word and any(p.type == p.BYTE for p in proto.pieces)
        self.blank = self.pieces.piece_to_id(BLANK)

    def _piece_lengths(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Normalised bytes of each piece; an unknown piece is as long as its text."""
        if (ids == self.pieces.unk_id()).any():
            return np.array([len(p.encode()) for p in self.pieces.encode(text, out_type=str)])
        return self.lengths[ids]

    def _learn(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """For words that start with a blank: each piece's id and original length, as 32-bit numbers."""
        ids = self.pieces.encode([w[1:] for w in words], num_threads=1)  # the model adds one blank itself
        ids = [own or [self.blank] for own in ids]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat, stops = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()), np.cumsum(counts)
        ends = np.cumsum(self.lengths[flat])
        ends -= np.repeat(np.concatenate([[0], ends[stops[:-1] - 1]]), counts)
        blanks = np.repeat(np.fromiter((len(w) - len(w.lstrip(" ")) for w in words), np.int64, len(words)), counts)
        ends = np.where(ends <= 3 * blanks, ends // 3, ends - 2 * blanks)  # a blank has one byte, its mark three
        sizes = np.diff(ends, prepend=0)
        sizes[stops[:-1]] = ends[stops[:-1]]
        both, cuts = np.stack([flat, sizes], axis=1).astype("<u4").tobytes(), (8 * stops).tolist()
        return ((w, both[i:j]) for w, i, j in zip(words, [0, *cuts], cuts))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids without begin and end, and the original byte offset where each piece ends."""
        if not self.by_word:
            return [self._encode_whole(text) for text in texts]
        split = [re.findall(" +[^ ]*", " " + text) if text and BLANK not in text else [] for text in texts]
        new = list(set(chain.from_iterable(split)) - self.keys())
        self.remembered += sum(map(len, new))
        if self.remembered > REMEMBERED_CHARACTERS:
            self.clear()
            new = list(set(chain.from_iterable(split)))
            self.remembered = sum(map(len, new))
        if new:
            self.update(self._learn(new))
        parts = (np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4").reshape(-1, 2) for words in split)
        found = [(part[:, 0], np.cumsum(part[:, 1], dtype=np.int64) - 1) for part in parts]
        return [self._encode_whole(text) if BLANK in text else own for text, own in zip(texts, found)]

    def _encode_whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.pieces.encode(text), np.int64)
        normal, origin = self.normalize(text.encode())
        return ids.astype("<u4"), origin[np.minimum(np.cumsum(self._piece_lengths(text, ids)), len(normal))]

    def decode(self, ids: np.ndarray) -> str:
        return self.pieces.decode(ids.tolist())


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode and decode every whole text of ``docs``.

    Returns doc_id, ids (little-endian 32-bit numbers, with the begin and end ids), ends (likewise: for each
    id, the offset in the text's UTF-8 bytes where its piece ends; it begins where the one before ends) and
    decoded. A null text counts as empty and has only the begin and end ids. Repeated rows are each
    encoded; an empty table gives no rows. ``model_path`` defaults to the model in ``TOKENIZER_DIR``.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        begin, end = (np.array([i], "<u4") for i in (encoder.pieces.bos_id(), encoder.pieces.eos_id()))
        for batch in bounded(batches, "text"):
            ids, ends, decoded = [], [], []
            for own, stops in encoder.encode(texts_of(batch, "text")):
                own = np.concatenate([begin, own, end])
                ids.append(own.tobytes())
                ends.append(np.concatenate([[0], stops, stops[-1:] if len(stops) else [0]]).astype("<u4").tobytes())
                decoded.append(encoder.decode(own))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids), pa.array(ends), pa.array(decoded)], ["doc_id", "ids", "ends", "decoded"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, ids binary, ends binary, decoded string")


def encoded_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Token count, digests of the ids and of the decoded text, ids and piece ends, for every row of ``docs``."""
    return encode_documents(docs, model_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "ids",
        "ends",
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document."""
    return encoded_digests(spark.read.parquet(f"{root}/documents.parquet")).drop("ids", "ends")
