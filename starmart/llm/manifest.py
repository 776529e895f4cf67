"""Merkle manifest of a document table: one root digest for all rows, and a proof for each of them.

Every language has a tree over its documents, and a top tree joins their roots. The trees are hashed in
groups of neighbouring leaves, level by level. Proofs are made group by group too: a group works out which
nodes outside it its leaves need together, fetches each of them once, and derives everything else itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import staged

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree that one group covers: it has up to 2 to this power neighbouring nodes.
GROUP_LEVELS = 10
#: Name of the tree over the roots of all others; theirs are empty or begin with "=".
TOP = "*"

STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in order, each as ``-`` if null, else its UTF-8 byte count, ``:`` and itself."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values))), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to; it differs from the manifest's if anything was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def parents(nodes: list[str]) -> list[str]:
    """Digests of every two neighbours; a last one alone is hashed alone."""
    return [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def missing(first: int, end: int, width: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that prove leaves ``first`` to ``end`` - 1 of a tree of ``width`` leaves.

    These are siblings of the first and last node per level that the leaves themselves don't give.
    """
    found, level = [], 0
    while width > 1:
        if first % 2:
            found.append((level, first - 1))
        if end % 2 and end < width:
            found.append((level, end))
        first, end, width, level = first // 2, (end + 1) // 2, (width + 1) // 2, level + 1
    return found


def expanded(leaves: list[str], first: int, width: int, fetched: dict[tuple[int, int], str]) -> list[list[tuple[str, str]]]:
    """Steps from each of the neighbouring ``leaves`` to the root: the digests to its left and right per level."""
    proofs, nodes, level = [[] for _ in leaves], leaves, 0
    while width > 1:
        start = first >> level
        if start % 2:
            start, nodes = start - 1, [fetched[level, start - 1], *nodes]
        if (end := start + len(nodes)) % 2 and end < width:
            nodes = [*nodes, fetched[level, end]]
        for i, steps in enumerate(proofs):
            at = ((first + i) >> level) - start
            other = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
            steps.append((other, "") if at % 2 else ("", other))
        nodes, width, level = parents(nodes), (width + 1) // 2, level + 1
    return proofs


#: Nodes of a row's tree at the row's level.
NODES = "ceil(width / shiftleft(1L, level))"


def _hasher(inner: bool) -> Callable[[pa.Table], pa.Table]:
    """Hashes a group of neighbours up to their common node; ``inner``: returns the levels between, too."""
    kind = pa.schema({"tree": pa.string(), "width": pa.int64(), "level": pa.int32(), "at": pa.int64(), "hash": pa.string()})

    def hashed(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        tree, width, level, at = (group[c][0].as_py() for c in ("tree", "width", "level", "at"))
        nodes, out, top = group["hash"].to_pylist(), [], level + GROUP_LEVELS
        while level < top and -(-width >> level) > 1:
            nodes, at, level = parents(nodes), at // 2, level + 1
            out = [*(out if inner else []), *((tree, width, level, at + i, h) for i, h in enumerate(nodes))]
        return pa.Table.from_pylist([dict(zip(kind.names, row)) for row in out], kind)

    return hashed


def tree_nodes(leaves: DataFrame, whole: bool = False) -> DataFrame:
    """Nodes of the trees over ``leaves`` (tree, width, at, hash): tree, width, level, at, hash.

    Levels inside the first groups are left out unless ``whole``, as only those groups need them.
    """

    schema = "tree string, width long, level int, at long, hash string"
    rows, level = leaves.select("tree", "width", F.lit(0).alias("level"), "at", "hash"), 0
    parts = [rows if whole else rows.where("width = 1")]
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        groups = rows.where(f"{NODES} > 1").groupBy("tree", F.shiftright("at", GROUP_LEVELS))
        parts.append(staged(groups.applyInArrow(_hasher(whole or level > 0), schema), "manifest-nodes"))
        level, widest = level + GROUP_LEVELS, -(-widest >> GROUP_LEVELS)
        rows = parts[-1].where(F.col("level") == level)
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    return nodes


def _roots(nodes: DataFrame) -> DataFrame:
    return nodes.where(f"{NODES} = 1").select("tree", "width", F.col("hash").alias("subroot"))


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place ``at`` in their tree, by doc_id and digest, and the tree's ``width``.

    Rows are sorted over all tasks; only the sizes of each task's share are summed up, never a whole tree.
    """
    ordered = leaves.repartitionByRange("tree", "doc_id", "leaf").sortWithinPartitions("tree", "doc_id", "leaf")
    ordered = staged(ordered.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    share = F.shiftright("row", 33).alias("share")
    shares = ordered.groupBy("tree", share).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    shares = shares.selectExpr("tree", "share", "first - sum(n) over (partition by tree order by share) + n as start", "sum(n) over (partition by tree) as width")
    placed = ordered.withColumn("share", share).join(shares, ["tree", "share"])
    return placed.withColumn("at", F.col("row") - F.col("start")).drop("row", "share", "start")


def prove(docs: DataFrame, columns: Sequence[str] = COLUMNS, by: str = "lang") -> DataFrame:
    """Manifest of ``docs``: its rows' doc_id, leaf, subroot (of the tree of equal ``by``), root and proof.

    A leaf covers the given ``columns``. Trees are ordered by ``by``, null first. Rows of a tree ascend by
    doc_id, null first, then by digest, so repeated rows have leaves of their own. :func:`folded` checks a proof.
    Empty texts differ from null ones. An empty table gives no rows.
    """
    return prove_leaves(keyed_leaves(docs, columns, by))


def keyed_leaves(docs: DataFrame, columns: Sequence[str], by: str, *more: Column) -> DataFrame:
    """doc_id, tree and leaf of every row, and ``more`` columns."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(by)), F.lit(""))
    return docs.select("doc_id", tree.alias("tree"), leaf_digest([F.col(c) for c in columns]).alias("leaf"), *more)


def prove_leaves(leaves: DataFrame) -> DataFrame:
    """Proofs of ``leaves`` (tree, doc_id, leaf), with all their other columns."""
    leaves = staged(numbered(staged(leaves, "manifest-digests")), "manifest-order")
    nodes = tree_nodes(leaves.withColumnRenamed("leaf", "hash"))
    trees = _roots(nodes).selectExpr("*", "row_number() over (order by tree) - 1L as rank", "count(*) over () as trees")  # one row per tree
    trees = staged(trees, "manifest-trees")
    top = tree_nodes(trees.selectExpr(f"'{TOP}' as tree", "trees as width", "rank as at", "subroot as hash"), whole=True)
    root = _roots(top).select(F.col("subroot").alias("root"))

    group = F.shiftright("at", GROUP_LEVELS).alias("group")
    groups = leaves.groupBy("tree", group).agg(F.min("at").alias("first"), (F.max("at") + 1).alias("end")).join(trees, "tree")

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [[(g["tree"], *p) for p in missing(g["first"], g["end"], g["width"])] + [(TOP, *p) for p in missing(g["rank"], g["rank"] + 1, g["trees"])] for g in batch.to_pylist()]
            kind = pa.list_(pa.struct({"source": pa.string(), "level": pa.int32(), "at": pa.int64()}))
            rows = [[dict(zip(("source", "level", "at"), p)) for p in own] for own in places]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("group"), pa.array(rows, kind)], ["tree", "group", "places"])

    places = groups.mapInArrow(wanted, "tree string, group long, places array<struct<source:string,level:int,at:long>>").select("tree", "group", F.inline("places"))
    held = nodes.unionByName(top).select(F.col("tree").alias("source"), "level", "at", "hash")
    fetched = places.join(held, ["source", "level", "at"]).select("tree", "group", (F.col("source") == TOP).alias("top"), "level", "at", "hash")
    about = groups.select("tree", "group", F.lit(None).cast("boolean").alias("top"), F.lit(0).alias("level"), F.col("rank").alias("at"), F.lit("").alias("hash"), "trees")
    fetched = fetched.withColumn("trees", F.lit(None).cast("long")).unionByName(about)

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        own, others = own.sort_by("at"), others.to_pylist()
        about = next(r for r in others if r["top"] is None)
        inner, outer = ({(r["level"], r["at"]): r["hash"] for r in others if r["top"] is side} for side in (False, True))
        above = expanded([""], about["at"], about["trees"], outer)[0]
        proofs = expanded(own["leaf"].to_pylist(), own["at"][0].as_py(), own["width"][0].as_py(), inner)
        steps = pa.array([[{"left": a, "right": b} for a, b in proof + above] for proof in proofs], pa.list_(pa.struct({"left": pa.string(), "right": pa.string()})))
        return own.select(names).append_column("proof", steps)

    names = [c for c in leaves.columns if c not in ("at", "width")]
    proved = leaves.withColumn("group", group).groupBy("tree", "group").cogroup(fetched.groupBy("tree", "group"))
    proved = proved.applyInArrow(expand, leaves.select(*names, F.lit(None).cast(STEPS).alias("proof")).schema)
    return proved.join(F.broadcast(root)).join(trees.select("tree", "subroot"), "tree").drop("tree")  # one root


def proved_documents(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of all documents, with proofs tried on a copy in which one in seven has a wrong character count."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    wrong = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in COLUMNS]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaves = keyed_leaves(docs, COLUMNS, "lang", F.when(tampered, leaf_digest(wrong)).alias("presented"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    proved = prove_leaves(leaves).select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.coalesce("presented", "leaf"), F.col("proof")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
