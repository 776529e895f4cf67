"""Removal of long passages that repeat, found by sorting suffixes.

A byte goes when some string of 100 bytes covering it also starts earlier in the corpus. Sorting all
suffixes would shuffle many times the corpus, so the sort is cut into independent parts. Every string of
100 bytes holds an anchor: the 32 bytes in it with the smallest hash. Equal strings have equal anchors at the
same place, so only suffixes with a common anchor are sorted together, and most anchors occur once and
drop out first. Two suffixes are compared by their common extension, found by binary search over prefix
hashes; the finished order is verified against the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import bounded, texts_of
from starmart.llm.hashes import BASES, PrefixHashes
from starmart.llm.text import staged

#: Length of the strings that count as repeats, and of their anchors, in bytes.
LENGTH, ANCHOR = 100, 32
#: Anchors occurring more often than this are handled string by string, over all tasks.
MOST_IN_A_TASK = 60_000
#: Bytes hashed or sorted at once.
BLOCK = 1 << 20

def anchored_runs(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings with a common anchor.

    Gives the anchor's hash, the first start, the number of strings, the anchor's offset, and a hash of the
    bytes that the run covers.
    """
    places = LENGTH - ANCHOR + 1
    for begin in range(0, len(text) - LENGTH + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + LENGTH - 1, len(text) - begin), begin)
        hashes = PrefixHashes(data)
        grams = hashes.all(ANCHOR)
        least, width = grams & ~np.uint64(127), 1  # the last seven bits hold the distance to the smallest
        while width < places:
            step = min(width, places - width)
            least = np.minimum(least[:-step], least[step:] + np.uint64(step))
            width += step
        at = np.arange(len(least)) + (least & np.uint64(127)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        number = np.diff(first, append=len(at))
        yield grams[at[first]].view(np.int64), first + begin, number, at[first] + begin, hashes.of(first, number + LENGTH - 1)


def new_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs whose bytes the text has not had before, and the spans of those it has.

    Monotonous text has an anchor every few bytes, nearly all of them repeats of its first ones, which need
    no look at other documents. Returns the spans as begin and end, then anchor, first, number and offset.
    """
    begins, ends, kept = [], [], []
    for anchor, first, number, at, covered in anchored_runs(text):
        _, earliest, which = np.unique(covered, return_index=True, return_inverse=True)
        repeats = np.flatnonzero(earliest[which] != np.arange(len(first)))
        size, source = number + LENGTH - 1, first[earliest[which]]
        sure = [i for i in repeats.tolist() if text[first[i] : first[i] + size[i]] == text[source[i] : source[i] + size[i]]]
        for i in sure:
            if ends and first[i] <= ends[-1]:
                ends[-1] = int(first[i] + size[i])
            else:
                begins.append(int(first[i]))
                ends.append(int(first[i] + size[i]))
        kept.append(np.delete(np.stack([anchor, first, number, at]), sure, axis=1))
    return np.array(begins, np.int64), np.array(ends, np.int64), *(np.concatenate(kept, axis=1) if kept else np.zeros((4, 0), np.int64))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        docs, owns, parts = (batch.column("doc").to_pylist(), batch.column("own").to_pylist(), [])
        for doc, own, text in zip(docs, owns, texts_of(batch, "text")):
            begin, end, anchor, first, number, at = new_runs(text.encode())
            run = np.concatenate([first << 14 | number << 7 | (at - first), begin])
            apart = begin * 0x5851F42D4C957F2D ^ own  # spreads the spans over the tasks
            parts.append((np.concatenate([anchor, apart]), np.full(len(run), doc), np.full(len(run), own), run, np.concatenate([np.zeros(len(first), np.int64), end])))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["anchor", "doc", "own", "run", "end"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each run of strings covers."""
    for batch in bounded(batches, "text"):
        out = []
        for doc, own, runs, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "own", "runs")), texts_of(batch, "text")):
            data = text.encode()
            for r in runs:
                first, number, place = r["run"] >> 14, r["run"] >> 7 & 127, r["run"] & 127
                out.append((r["anchor"], doc, own, first, place, r["hot"], data[first : first + number - 1 + LENGTH]))
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["anchor", "doc", "own", "first", "place", "hot", "context"])


def sorted_suffixes(hashes: PrefixHashes, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of ``suffixes`` within each group (groups stand together), by merge sort.

    All merges of a level run at once: each suffix finds its place in the neighbouring run by binary
    search, comparing by common extension and then by the hashes' next byte.
    """
    order = np.arange(len(suffixes))
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    size = np.diff(begin, append=len(group))
    width = 1
    while len(size) and size.max() > width:
        large = size > width
        start, own_size = np.repeat(begin[large], size[large]), np.repeat(size[large], size[large])
        inside = np.arange(len(start)) - np.repeat(np.cumsum(size[large]) - size[large], size[large])
        slot, run = start + inside, inside // width
        left, other = run % 2 == 0, (run ^ 1) * width
        low, high = np.minimum(other, own_size), np.minimum(other + width, own_size)
        base, me = low.copy(), suffixes[order[slot]]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = suffixes[order[start[open_] + middle]], me[open_]
            common = hashes.extension(a, b, LENGTH)
            equal = common == LENGTH
            step = np.where(equal, 0, common)
            before = np.where(equal, ~left[open_], hashes.data[a + step] < hashes.data[b + step])
            low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
        moved = start + run // 2 * 2 * width + inside % width + low - base
        order[moved] = order[slot]
        width *= 2
    return order


def _words_at(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """The strings of ``LENGTH`` bytes at ``at``, eight bytes at a time, as numbers in their order."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        yield words[at + i].astype(np.uint64)


def equal_to_previous(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> np.ndarray | None:
    """Which sorted strings equal the one before in their group; None if the order is wrong."""
    same, ordered = group[1:] == group[:-1], np.zeros(max(0, len(at) - 1), bool)
    open_ = same.copy()
    for word in _words_at(data, at):
        if (open_ & (word[1:] < word[:-1])).any():
            return None
        ordered |= open_ & (word[1:] > word[:-1])
        open_ &= word[1:] == word[:-1]
    return np.concatenate([[False], open_])


def repeats_among(anchor: np.ndarray, doc: np.ndarray, at: np.ndarray, place: np.ndarray, contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Strings that also start earlier, among runs sorted by anchor: index of their run, and offset in it.

    ``at`` is the anchor's offset in its document and ``place`` its distance from the run's first string.
    """
    _, where = np.unique(np.array([doc, at]), axis=1, return_inverse=True)
    firsts: dict[tuple[int, int, bytes], int] = {}
    for i in np.argsort(where, kind="stable").tolist():
        firsts.setdefault((int(anchor[i]), int(place[i]), contexts[i]), i)
    first = np.array([firsts[int(a), int(p), c] for a, p, c in zip(anchor, place, contexts)])
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts)) - LENGTH + 1
    copies = np.flatnonzero(where > where[first])
    found_run, found_offset = [np.repeat(copies, sizes[copies])], [np.concatenate([np.arange(n) for n in sizes[copies]] or [np.zeros(0, np.int64)])]
    own = np.unique(first)
    shared = np.isin(anchor[own], (v := np.unique(anchor[own], return_counts=True))[0][v[1] > 1])
    if len(own := own[shared]):
        data = np.frombuffer(b"".join(contexts[i] for i in own), np.uint8)
        begins = np.cumsum([0, *(len(contexts[i]) for i in own[:-1])])
        run = np.repeat(np.arange(len(own)), sizes[own])
        offset = np.arange(len(run)) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
        _, anchor_no = np.unique(anchor[own], return_inverse=True)
        group = anchor_no[run] * 2 * LENGTH + (place[own][run] - offset) + LENGTH
        by_group = np.argsort(group, kind="stable")
        counts = np.unique(group, return_inverse=True, return_counts=True)
        by_group = by_group[counts[2][counts[1]][by_group] > 1]
        run, offset, group = run[by_group], offset[by_group], group[by_group]
        suffixes = begins[run] + offset
        for base in BASES:
            hashes = PrefixHashes(data, base)
            order = sorted_suffixes(hashes, suffixes, group)
            equal = equal_to_previous(data, suffixes[order], group[order])
            if equal is not None:
                break
        else:
            raise ArithmeticError("no multiplier sorts these texts rightly")
        if len(order):
            heads = np.flatnonzero(~equal)
            rank = where[own][run[order]]
            earliest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(heads, append=len(order)))
            late = order[rank > earliest]
            found_run.append(own[run[late]])
            found_offset.append(offset[late])
    return np.concatenate(found_run), np.concatenate(found_offset)


def _sort_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats in a partition sorted by anchor, some anchors at a time; an anchor's runs stay together."""

    def repeats(table: pa.Table) -> pa.RecordBatch:
        anchor, doc, own, first, place = (table.column(c).to_numpy() for c in ("anchor", "doc", "own", "first", "place"))
        run, offset = repeats_among(anchor, doc, first + place, place.astype(np.int64), table.column("context").to_pylist())
        order = np.lexsort((offset, run))
        run, start = run[order], first[run[order]] + offset[order]
        breaks = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        last = np.append(breaks[1:], len(run)) - 1 if len(breaks) else breaks
        return pa.RecordBatch.from_arrays(list(map(pa.array, (doc[run[breaks]], own[run[breaks]], start[breaks], start[last] + LENGTH))), ["doc", "own", "begin", "end"])

    held: list[pa.RecordBatch] = []
    for batch in bounded(batches, "context", BLOCK):
        held.append(batch)
        if sum(b.nbytes for b in held) >= BLOCK:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield repeats(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield repeats(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        out = []
        for text, spans in zip(texts_of(batch, "text"), batch.column("spans").to_pylist()):
            data, merged = text.encode(), []
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([begin, end])
            cuts = [0, *(x for span in merged for x in span), len(data)]
            out.append((b"".join(data[i:j] for i, j in zip(cuts[::2], cuts[1::2])), len(data), [{"begin": b, "end": e} for b, e in merged]))
        kept, sizes, spans = zip(*out)
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, kind)], ["doc_id", "kept", "n_bytes", "removed"])


def remove_repeats(docs: DataFrame, most_in_a_task: int = MOST_IN_A_TASK) -> DataFrame:
    """Cut from every text of ``docs`` the passages of 100 bytes or more that also start earlier.

    Earlier means in a smaller doc_id, or in the same document before. Returns doc_id, kept (the bytes left
    over, which may end inside a character), n_bytes and removed (the cut spans). A null text counts as
    empty. A null doc_id comes after all others. Rows with the same doc_id stand at the same place, so a
    fully repeated row takes nothing from its twin. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.shiftrightunsigned(F.xxhash64(text), 33).alias("own"), text.alias("text"))
    anchors = rows.mapInArrow(_anchors, "anchor long, doc long, own long, run long, end long")
    often = anchors.where("end = 0").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = anchors.join(often, "anchor", "left").where("n > 1 or end > 0").withColumn("hot", F.col("n") > most_in_a_task).drop("n")
    repeated = staged(repeated, "repeated-anchors")
    runs = repeated.where("end = 0").groupBy("doc", "own").agg(F.collect_set(F.struct("anchor", "run", "hot")).alias("runs"))
    contexts = rows.join(runs, ["doc", "own"])  # both joins of the texts share one shuffle of them
    contexts = contexts.mapInArrow(_contexts, "anchor long, doc long, own long, first long, place long, hot boolean, context binary")
    few = contexts.where("not hot").repartition("anchor").sortWithinPartitions("anchor")
    found = few.mapInArrow(_sort_anchors, "doc long, own long, begin long, end long")
    found = found.unionByName(repeated.where("end > 0").select("doc", "own", F.col("run").alias("begin"), "end"))
    if not repeated.where("hot").isEmpty():
        found = found.unionByName(_frequent_repeats(contexts.where("hot")))
    spans = found.groupBy("doc", "own").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    cut = rows.join(spans, ["doc", "own"], "left").select(F.nullif("doc", F.lit(2**63 - 1)).alias("doc_id"), "text", "spans")
    return cut.mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, removed array<struct<begin:long,end:long>>")


def _frequent_repeats(contexts: DataFrame) -> DataFrame:
    """Repeats at very frequent anchors: each string finds its first place by a grouped minimum."""
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("context") - LENGTH)).alias("offset")
    strings = contexts.select("doc", "own", "first", "context", offset)
    strings = strings.select("doc", "own", (F.col("first") + F.col("offset")).alias("begin"), F.unhex(F.md5(F.substring("context", F.col("offset") + 1, F.lit(LENGTH)))).alias("string"))
    place = F.struct("doc", "begin")
    firsts = strings.groupBy("string").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest")
    late = strings.join(firsts, "string").where(place > F.col("earliest"))
    return late.select("doc", "own", "begin", (F.col("begin") + LENGTH).alias("end"))


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated passages, as sizes and a digest."""
    cut = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
