"""Matching facilities missing from the hospital file with listed hospitals of similar name."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import exact_rate
from starmart.plans.warehouse import FALLBACK_SOURCE, MASTER_SOURCE
from starmart.sources.parquet import kept

PIECE = 3
# Names match when they share at least this percentage of their pieces.
MIN_SIMILARITY_PERCENT = 70
# Similarities looked for before the least one, from the highest on.
FIRST_PERCENTS = (90, 80)
# Words of 64 bits that tell names apart before they are compared.
BIT_WORDS = 4


def plain_name(name: Column) -> Column:
    """Upper case, with each run of characters other than letters and digits as one blank."""
    return F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", " "))


def name_pieces(plain: Column) -> Column:
    """The distinct substrings of three characters; a shorter name is one piece, an empty one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(plain) - (PIECE - 1), F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(plain, i, F.lit(PIECE))))
    return F.when(F.length(plain) > 0, pieces)


def _ordered(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Per name its pieces from the rarest on, their number, and bits that its pieces set."""
    ordered = (
        names.select("state", "plain", F.explode("pieces").alias("piece"))
        .join(counts, "piece")
        .groupBy("state", "plain")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "piece"))).getField("piece").alias("ordered"))
    )
    place = F.transform("ordered", lambda piece: F.pmod(F.xxhash64(piece), F.lit(64 * BIT_WORDS)).cast("int"))

    def bits(word: int) -> Column:
        own = F.filter("places", lambda at: F.floor(at / 64) == word)
        return F.aggregate(own, F.lit(0).cast("long"), lambda seen, at: seen.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at % 64)))

    return ordered.withColumn("places", place).select("state", "plain", "ordered", F.size("ordered").alias("size"), *[bits(word).alias(f"bits{word}") for word in range(BIT_WORDS)])


def _rarest(names: DataFrame, percent: int) -> DataFrame:
    """One row per name and piece, for the few rarest pieces of which two similar names must share one."""
    few = F.slice("ordered", F.lit(1), F.col("size") - F.ceil(F.col("size") * percent / F.lit(100)).cast("int") + 1)
    return names.select("state", "plain", "size", *[f"bits{word}" for word in range(BIT_WORDS)], F.posexplode(few).alias("place", "piece"))


def _similar(wanted: DataFrame, offered: DataFrame, percent: int) -> DataFrame:
    """Pairs of names of a state that share at least ``percent`` of their pieces; a pair may come more than once.

    Before two names are compared, their sizes, the places of the shared piece and the bits set by only one of them
    tell how many pieces they can share at most.
    """
    theirs = _rarest(offered, percent)
    theirs = theirs.select("state", "piece", *[F.col(c).alias(f"other_{c}") for c in theirs.columns if c not in ("state", "piece")])
    both = F.col("size") + F.col("other_size")
    left = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    apart = sum((F.bit_count(F.col(f"bits{word}").bitwiseXOR(F.col(f"other_bits{word}"))) for word in range(BIT_WORDS)), F.lit(0))
    near = _rarest(wanted, percent).join(theirs, ["state", "piece"]).where((left * (100 + percent) >= both * percent) & (apart * (100 + percent) <= both * (100 - percent)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[str, set[str]] = {}
            for name in (n for c in ("plain", "other") for n in batch.column(c).to_pylist()):
                if name not in pieces:
                    pieces[name] = {name[i : i + PIECE] for i in range(max(len(name) - PIECE, 0) + 1)}
            pairs = zip(batch.column("plain").to_pylist(), batch.column("other").to_pylist())
            common = pa.array([len(pieces[mine] & pieces[other]) for mine, other in pairs], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], common, pc.subtract(batch.column("both"), common)], ["state", "plain", "other", "common", "either"])

    pairs = near.select("state", "plain", F.col("other_plain").alias("other"), both.alias("both"))
    return pairs.mapInArrow(scored, "state string, plain string, other string, common int, either int").where(F.col("common") * 100 >= F.col("either") * percent)


def unlisted_facility_match(dim_facility: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """For each result facility missing from the hospital file, the listed hospital of its state whose name
    shares the largest part of its pieces, if that is at least ``percent``; ties go to the smallest ID.

    Equal names of a state are compared once. Two names can only be similar enough if they share one of their
    rarest pieces, so names meet on those instead of all with all. Very similar names are looked for first: they share
    one of even fewer pieces, and a name that has found one needs no less similar ones.
    """
    named = dim_facility.select("facility_id", "facility_name", "state", "record_source", plain_name(F.col("facility_name")).alias("plain"))
    named = kept(named.where("state IS NOT NULL AND plain <> ''"), "unlisted_facility_match")
    unlisted = named.where(F.col("record_source") == FALLBACK_SOURCE)
    listed = named.where(F.col("record_source") == MASTER_SOURCE).groupBy("state", F.col("plain").alias("other")).agg(
        F.min(F.struct("facility_id", "facility_name")).alias("match")
    )
    pieces = named.select("state", "plain").distinct().withColumn("pieces", name_pieces(F.col("plain")))
    counts = pieces.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    tasks = 4 * dim_facility.sparkSession.sparkContext.defaultParallelism  # few bytes, but much to compare
    names = kept(_ordered(pieces, counts).repartition(tasks), "unlisted_facility_match")
    wanted = names.join(unlisted.select("state", "plain"), ["state", "plain"], "left_semi")
    offered = names.join(listed.select("state", F.col("other").alias("plain")), ["state", "plain"], "left_semi")
    found = []
    for least in [p for p in FIRST_PERCENTS if p > percent] + [percent]:
        pairs = _similar(wanted, offered, least).join(listed, ["state", "other"])
        order = (-F.col("common") / F.col("either")).alias("order")
        found.append(kept(pairs.groupBy("state", "plain").agg(F.min(F.struct(order, "match", "common", "either")).alias("best")), "unlisted_facility_match"))
        wanted = wanted.join(found[-1], ["state", "plain"], "left_anti")
    return unlisted.join(reduce(DataFrame.unionByName, found), ["state", "plain"]).select(
        "facility_id",
        "facility_name",
        "state",
        F.col("best.match.facility_id").alias("matched_facility_id"),
        F.col("best.match.facility_name").alias("matched_name"),
        exact_rate(F.col("best.common"), F.col("best.either")).alias("similarity"),
    )
