"""Exact deduplication against an index of digests seen before.

The index is a minimal perfect hash over the distinct digests, split into shards of bounded size. A
lookup costs one slot: the slot's full digest is compared byte by byte, so a text that was never seen
cannot be taken for a repeat. Texts that the index does not hold group among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import staged, without_white_space

#: Distinct digests in a shard of the index, on average: a shard of this size takes about 6 MB.
SHARD_DIGESTS = 50_000
#: Bits per digest in a level of the hash; more make it larger and quicker to build.
SPREAD = 2
#: Rows without doc_id sort after all others.
NO_ID = 2**63 - 1

GROUPS = "digest binary, chars long, doc long, row long, size long"
INDEX = "shard int, level_bits array<int>, bits binary, digests binary, winners binary"


def _slots(words: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Position of each digest (a row of four 64-bit words) in a level with ``bits`` positions."""
    h = words[:, level % 4] ^ (words[:, (level + 1) % 4] >> np.uint64(7)) ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return ((h ^ (h >> np.uint64(33))) % np.uint64(bits)).astype(np.int64)


def build_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Minimal perfect hash of distinct digests: the size of each level, and all levels' bits.

    At each level, digests alone in their position claim it; the others go on to the next level.
    """
    sizes, levels = [], []
    while len(words):
        at = _slots(words, len(sizes), size := SPREAD * len(words) + 1)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        words = words[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def find_slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest: the number of claimed positions before its own; -1 if no level knows it."""
    rank, found, rest, start = np.cumsum(bits) - 1, np.full(len(words), -1), np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + _slots(words[rest], level, size)
        hit = bits[at]
        found[rest[hit]] = rank[at[hit]]
        rest, start = rest[~hit], start + size
    return found


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _index_shard(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
    words = _words(groups["digest"])
    sizes, bits = build_hash(words)
    order = np.argsort(find_slots(words, sizes, bits))
    winners = groups[["chars", "doc", "row", "size"]].to_numpy(np.int64)[order]
    return pd.DataFrame([[key[0], sizes, np.packbits(bits).tobytes(), words[order].tobytes(), winners.tobytes()]], columns=["shard", "level_bits", "bits", "digests", "winners"])


def _merge_shard(index: pd.DataFrame, arriving: pd.DataFrame) -> pd.DataFrame:
    """The groups of one shard after the arriving ones: repeats join their slot, the others are new."""
    columns = ["chars", "doc", "row", "size"]
    new = arriving[columns].to_numpy(np.int64).reshape(-1, 4)
    digests, seen = _words(arriving["digest"]), np.zeros(len(arriving), bool)
    held, winners = np.zeros((0, 4), np.uint64), np.zeros((0, 4), np.int64)
    if len(index):
        row = index.iloc[0]
        sizes = [int(s) for s in row["level_bits"]]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
        held, winners = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4), np.frombuffer(row["winners"], np.int64).reshape(-1, 4).copy()
        slots = find_slots(digests, sizes, bits)
        seen = (slots >= 0) & (held[slots] == digests).all(axis=1)
        old, hit = winners[slots[seen]], new[seen]
        better = np.array([(-a[0], a[1], a[2]) < (-b[0], b[1], b[2]) for a, b in zip(hit.tolist(), old.tolist())], bool)
        joined = np.where(better[:, None], hit, old)
        joined[:, 3] = old[:, 3] + hit[:, 3]
        winners[slots[seen]] = joined
    out = pd.DataFrame(np.concatenate([winners, new[~seen]]), columns=columns)
    out.insert(0, "digest", [d.tobytes() for d in np.concatenate([held, digests[~seen]])])
    return out


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.crc32("digest"), F.lit(shards)).cast("int"))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Index of distinct digests with their winners (columns of ``GROUPS``): one row per shard."""
    return _sharded(groups, shards).groupBy("shard").applyInPandas(_index_shard, INDEX)


def merge_groups(index: DataFrame, arriving: DataFrame, shards: int) -> DataFrame:
    """Groups after looking ``arriving`` up in ``index``: those of the index, updated, and the new ones."""
    return index.groupBy("shard").cogroup(_sharded(arriving, shards).groupBy("shard")).applyInPandas(_merge_shard, GROUPS)


def groups_of(rows: DataFrame) -> DataFrame:
    """Per digest: the row that stays (most characters, then smallest doc_id) and the number of rows."""
    best = F.min(F.struct((-F.col("chars")).alias("less"), "doc", "row")).alias("best")
    grouped = rows.groupBy("digest").agg(best, F.count(F.lit(1)).alias("size"))
    return grouped.select("digest", (-F.col("best.less")).alias("chars"), "best.doc", "best.row", "size")


def deduplicate(docs: DataFrame, seen_before: Column | None = None, shard_digests: int = SHARD_DIGESTS) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal without white space, and choose the one that stays.

    Rows for which ``seen_before`` holds (default: every other doc_id by its hash) form the index, and the
    remaining ones are looked up in it as a new delivery would be; the result does not depend on the
    split. Returns doc_id, keep_id, group_size, kept, text_sha256, one row per input row. A null text
    counts as empty, and all empty texts are equal. A null doc_id loses against any other. Of fully
    repeated rows exactly one is kept. An empty table gives no rows.
    """
    split = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(2)) == 0
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.monotonically_increasing_id().alias("row"),
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"),
        F.unhex(F.sha2(without_white_space(F.col("text")).cast("binary"), 256)).alias("digest"),
        F.coalesce(split if seen_before is None else seen_before, F.lit(False)).alias("seen"),
    )
    rows = staged(rows, "text-digests")
    shards = 1 + rows.count() // shard_digests
    index = build_index(groups_of(rows.where("seen")), shards)
    groups = merge_groups(index, groups_of(rows.where("not seen")), shards)
    winners = groups.select("digest", F.col("doc").alias("keep"), F.col("row").alias("keep_row"), F.col("size").alias("group_size"))
    return rows.join(winners, "digest").select(
        "doc_id",
        F.nullif("keep", F.lit(NO_ID)).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay after exact deduplication, with all their columns."""
    keep = deduplicate(docs).where("kept").select(F.struct(F.coalesce("doc_id", F.lit(NO_ID)), "text_sha256").alias("__copy"))
    digest = F.sha2(without_white_space(F.col("text")).cast("binary"), 256)
    marked = docs.withColumn("__copy", F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), digest))
    return marked.join(keep, "__copy", "left_semi").dropDuplicates(["__copy"]).drop("__copy")


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group, size and verdict of every document under exact deduplication."""
    return deduplicate(spark.read.parquet(f"{root}/documents.parquet"))
