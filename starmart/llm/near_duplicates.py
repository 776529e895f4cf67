"""Near-duplicate documents: a similarity join on five-word shingles over MinHash signatures.

Each document has several signatures, one per tree; documents whose signatures in a tree begin alike are
candidates. How long that common prefix must be follows from the wanted similarity and the target recall, and
is the same for all documents: longer prefixes where many documents meet would miss the links between
dense groups. Candidates are compared by their whole shingle sets, and links are counted where they are found,
so pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import bounded, texts_of
from starmart.llm.hashes import PrefixHashes
from starmart.llm.text import WHITE, staged

#: Words in a shingle, and the least share of common shingles (Jaccard) of near duplicates.
SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Trees, and hash values in a tree's signature before it is shortened.
TREES, DEPTH = 10, 6
#: Documents, and shingles of theirs, compared in one place. A fuller node of a tree is compared block by block.
MOST_TOGETHER, MOST_SHINGLES = 3000, 1 << 23
BLOCK = 1 << 20

_IS_WHITE = np.isin(np.arange(256), list(WHITE.encode()))
_RANDOM = np.random.default_rng(20)
_KEYS = _RANDOM.integers(0, 2**64, (TREES * DEPTH, 2), np.uint64) | np.uint64(1)
_PLACES = _RANDOM.integers(0, 2**64, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def prefix_length(similarity: float, target: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest common prefix that pairs of ``similarity`` share in some tree with probability ``target``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < target:
        depth -= 1
    return depth


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a shorter text with words is one shingle."""
    data = np.frombuffer(b"".join(b"\n" + t.encode() for t in texts) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WHITE[data]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    hashes = PrefixHashes(data)
    words = (hashes.sums[ends] - hashes.sums[starts]) * hashes.down[starts]
    words = (words ^ (words >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t.encode()) + 1 for t in texts)]))
    sets = []
    for i, j in zip(bounds, bounds[1:]):
        own, size = words[i:j], min(SHINGLE_WORDS, j - i)
        mixed = sum(own[k : len(own) - size + 1 + k] * _PLACES[k] for k in range(size)) if size else own
        sets.append(np.unique(mixed ^ (mixed >> np.uint64(29))))
    return sets


def _signed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Digest and size of each text's shingle set, and its node in each tree: the hash of the first ``length`` values."""
    keys = _KEYS.reshape(TREES, DEPTH, 2)[:, :length].reshape(-1, 2)
    for batch in bounded(batches, "text", BLOCK):
        digests, sizes, nodes = [], [], []
        for shingles in shingle_sets(texts_of(batch, "text")):
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            sizes.append(len(shingles))
            least = np.array([((shingles ^ b) * a).min() for a, b in keys] if len(shingles) else [], np.uint64).reshape(-1, length)
            prefixes = np.full(len(least), 7, np.uint64) + np.arange(len(least), dtype=np.uint64)
            for value in least.T:
                prefixes = (prefixes ^ (value >> np.uint64(3))) * np.uint64(0x94D049BB133111EB)
                prefixes ^= prefixes >> np.uint64(32)
            nodes.append(prefixes.view(np.int64).tolist())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "doc", "own")), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))], ["doc_id", "doc", "own", "digest", "size", "nodes"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shingle set, named by doc and own, once for every place it is compared in.

    A node in one block is one place. Otherwise each pair of its blocks is one, and so is each block by itself.
    """

    def written(out: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["node", "left", "right", "block", "doc", "own", "copies", "nodes", "shingles"])

    for batch in bounded(batches, "text", BLOCK):
        out, held = [], 0
        for doc, text, copies, nodes, shingles in zip(*(batch.column(c).to_pylist() for c in ("doc", "own", "copies", "nodes")), shingle_sets(texts_of(batch, "text"))):
            data, met, spread = shingles.tobytes(), sorted(n["node"] for n in nodes), xxhash.xxh64_intdigest(f"{doc} {text}")
            for node, blocks in ((n["node"], n["blocks"]) for n in nodes):
                own = spread % blocks
                for other in range(blocks):
                    out.append((node, min(own, other), max(own, other), own, doc, text, copies, met, data))
                    held += len(data)
                    if held > 16 * BLOCK:
                        yield written(out)
                        out, held = [], 0
        if out:
            yield written(out)


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Matrix of the pairs of sets whose Jaccard similarity is at least ``least``."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), np.zeros((len(sets), len(sets)), np.float32)
    shared = np.bincount(column, minlength=len(shingles)) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    width = max(256, (4 << 20) // len(sets))
    for begin in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[row[part], column[part] - begin] = 1
        common += held @ held.T
    return common >= np.float32(least) * (sizes[:, None] + sizes - common) - 1e-3


def linked(group: list[tuple[int, int, int, int, list[int], bytes]], node: int, across: bool = False) -> Iterator[tuple[int, int, int, int, int]]:
    """For each shingle set in one place of a node: its doc and own, those of the first it is connected to there, and its links.

    ``group`` holds block, doc, own, copies, the nodes it is compared in, and its shingles; ``across`` leaves out pairs
    within a block. A pair that also meets in a lower-numbered node is counted there.
    """
    group = sorted({g[1:3]: g for g in group}.values(), key=lambda g: g[1:3])
    links = similar([np.frombuffer(g[5], np.uint64) for g in group], SIMILARITY)
    np.fill_diagonal(links, False)
    if across:
        block = np.array([g[0] for g in group])
        links &= block[:, None] != block
    leader = np.arange(len(group))
    open_ = np.ones(len(group), bool)
    for first in range(len(group)):
        todo = [first] if open_[first] else []
        open_[first] = False
        while todo:
            found = np.flatnonzero(links[todo.pop()] & open_)
            open_[found], leader[found] = False, first
            todo += found.tolist()
    met: dict[int, list[int]] = {}
    for i, g in enumerate(group):
        for other in g[4]:
            if other < node:
                met.setdefault(other, []).append(i)
    for members in met.values():
        links[np.ix_(members, members)] = False
    counts = links @ np.array([g[3] for g in group], np.int64)
    return ((*g[1:3], *group[i][1:3], n) for g, i, n in zip(group, leader, counts.tolist()))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links in each place, for a partition sorted by place (node, left and right block)."""

    def found(group: list, place: tuple[int, int, int]) -> pa.RecordBatch:
        node, left, right = place
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*linked(group, node, left != right))], ["doc", "own", "first_doc", "first_own", "links"])

    place, group = None, []
    for batch in batches:
        for node, left, right, *rest in zip(*(column.to_pylist() for column in batch.columns)):
            if (node, left, right) != place and group:
                yield found(group, place)
                group = []
            place = node, left, right
            group.append(tuple(rest))
    if group:
        yield found(group, place)


def components(edges: DataFrame) -> DataFrame:
    """Smallest member of each connected component, for every node but that member itself.

    ``edges`` has a and b. Every round hangs each node's neighbours on its smallest neighbour, first the
    larger ones and then the smaller ones, until only stars are left; it takes a few rounds even for long chains.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(moved.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        last, mark = mark, edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == last:
            return edges


def join_similar(docs: DataFrame, target: float = 0.99) -> DataFrame:
    """Class and links of every row of ``docs``.

    Returns doc_id, class_id (the smallest doc_id connected to it through near duplicates) and n_links (other
    rows with at least ``SIMILARITY`` of their shingles in common, equal ones included). Pairs at exactly that
    similarity are found with probability ``target``, closer ones more surely. Texts without words, and null
    texts, have no near duplicates. Rows that repeat a doc_id are versions of one document and share a class. A
    null doc_id comes after all others, and a class of such rows alone has no id; they are compared and connected
    like any other rows, each by its own text. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64(text).alias("own"), text.alias("text"))
    length = prefix_length(SIMILARITY, target)
    signed = staged(rows.mapInArrow(lambda batches: _signed(batches, length), "doc_id long, doc long, own long, digest binary, size long, nodes array<long>"), "signatures")
    same = signed.where("digest is not null").groupBy("digest")
    same = staged(same.agg(F.min(F.struct("doc", "own", "size", "nodes")).alias("one"), F.count(F.lit(1)).alias("copies")).select("digest", "one.*", "copies"), "shingle-sets")

    below = same.select("doc", "own", "copies", "size", F.explode("nodes").alias("node"))
    nodes = below.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.expr("bit_xor(xxhash64(doc, own))").alias("members")).where("n > 1")
    fullness = F.greatest(F.col("n") / MOST_TOGETHER, F.col("size") / MOST_SHINGLES)
    nodes = nodes.withColumn("blocks", F.when(fullness <= 1, 1).otherwise(F.ceil(2 * fullness)).cast("long"))
    nodes = nodes.groupBy("n", "members").agg(F.min(F.struct("node", "blocks")).alias("one")).select("one.*")  # the same documents meet once
    meeting = below.join(nodes, "node").groupBy("doc", "own").agg(F.first("copies").alias("copies"), F.collect_set(F.struct("node", "blocks")).alias("nodes"))
    members = rows.select("doc", "own", "text").join(meeting, ["doc", "own"]).select("doc", "own", "copies", "nodes", "text")
    place = ["node", "left", "right"]
    members = members.mapInArrow(_members, "node long, left long, right long, block long, doc long, own long, copies long, nodes array<long>, shingles binary")
    found = members.repartition(*place).sortWithinPartitions(*place).mapInArrow(_joined, "doc long, own long, first_doc long, first_own long, links long")
    found = staged(found, "similar")

    name = lambda doc, own: F.struct(F.col(doc).alias("doc"), F.col(own).alias("own"))  # the smallest name has the smallest doc
    repeated = signed.where("doc_id is not null and digest is not null").groupBy("doc_id").agg(F.min("digest").alias("one"), F.max("digest").alias("other")).where("one != other")
    versions = signed.join(repeated.select("doc_id"), "doc_id").select("doc_id", "digest").join(same, "digest").select("doc_id", name("doc", "own").alias("a"))
    versions = versions.join(versions.groupBy("doc_id").agg(F.min("a").alias("b")), "doc_id").select("a", "b")
    classes = components(found.select(name("doc", "own").alias("a"), name("first_doc", "first_own").alias("b")).unionByName(versions))
    classes = classes.select("a.*", F.col("b.doc").alias("class"))
    links = found.groupBy("doc", "own").agg(F.sum("links").alias("links"))
    sets = same.select("digest", "doc", "own", "copies").join(links, ["doc", "own"], "left").join(classes, ["doc", "own"], "left")
    sets = sets.select("digest", F.coalesce("class", "doc").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    joined = signed.select("doc_id", "doc", "digest").join(sets, "digest", "left")
    return joined.select("doc_id", F.nullif(F.coalesce("class", "doc"), F.lit(2**63 - 1)).alias("class_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a smaller doc_id, with all their columns."""
    classes = join_similar(docs).where("doc_id is distinct from class_id").select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(classes, F.col("doc_id") == F.col("__copy"), "left_anti")


def classed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and links of every document."""
    return join_similar(spark.read.parquet(f"{root}/documents.parquet"))
