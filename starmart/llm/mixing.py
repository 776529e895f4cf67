"""Mixing sources to target weights along a curriculum.

Each source gets a number of words to contribute and a schedule that says how its share changes during
training. Its documents, in a shuffled order that reruns repeat, form one stream of words, passed
through up to twice. Inverting the schedule's cumulative demand turns a place in the stream into a
training position, and the result is range-sorted by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import staged, words_of

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Relative weight of a source at the start and at the end of training, by its weight above: what weighs
#: most comes early, the rest makes up for it later.
SCHEDULES = ((1.4, 0.6), (0.8, 1.2), (0.6, 1.4))
#: Documents of a source are laid end to end in slices of about this many.
SLICE_ROWS = 20_000


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words each source contributes: ``share`` of all words by weight, none above ``most`` times its size.

    What a full source cannot take is shared among the others by weight. Sources fill up in the order of
    limit / weight, so the water level follows from running sums over one row per source. ``sizes`` has
    source and size; returns source, source_size, target, opening, closing.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = f"(row_number() over (order by source asc nulls last) - 1) % {len(WEIGHTS)}"
    pick = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("kind"))
    sources = sources.withColumn("kind", F.expr(rank).cast("int"))
    sources = sources.withColumns({"weight": pick(WEIGHTS), "opening": pick([s[0] for s in SCHEDULES]), "closing": pick([s[1] for s in SCHEDULES])})
    sources = sources.withColumns({"full": F.col("source_size") * most, "all": F.expr(f"{share}D * sum(source_size) over ()")})
    before, rest = "order by full / weight, source rows between unbounded preceding and 1 preceding", "order by full / weight, source rows between current row and unbounded following"
    sources = sources.withColumn("level", F.expr(f"(all - coalesce(sum(full) over ({before}), 0)) / sum(weight) over ({rest})"))
    sources = sources.withColumn("water", F.expr("max(case when full / weight > level then level end) over ()"))
    target = F.when(F.col("water").isNull(), F.col("full")).otherwise(F.least("full", F.col("water") * F.col("weight")))
    return sources.select("source", "source_size", target.alias("target"), "opening", "closing")


def position_at(done: Column, opening: Column, closing: Column) -> Column:
    """Training time (0 to 1) by which a source has contributed the share ``done`` of its words.

    The weight runs linearly from ``opening`` to ``closing``; its integral, scaled to 1, is a quadratic.
    """
    slope, whole = closing - opening, (opening + closing) / 2
    curved = (F.sqrt(opening * opening + 2 * slope * whole * done) - opening) / slope + 0.0
    return F.when(slope == 0, done).otherwise(curved)


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How many words of each row of ``docs`` the mix takes, and when.

    Returns doc_id, source, size, source_size, target, taken, copies, position and positions, sorted by
    position (rows not taken last). ``positions`` has one training position for each copy, as every pass
    through a source goes on where the one before ended; ``position`` is the first. ``taken`` counts repeats; the document on which a source's target falls
    contributes only its part, so each source meets its target to the word. ``copies`` rounds taken to
    whole documents, at least one where anything is taken. A null text has no words and is never taken. Null sources form one source.
    Rows that repeat a doc_id each count. An empty table gives no rows.
    """
    sizes = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    sizes = staged(sizes.withColumn("shuffled", F.xxhash64("doc_id", F.lit(seed))), "document-sizes")
    slices = 2 ** max(8, (sizes.count() // SLICE_ROWS).bit_length())
    sizes = sizes.withColumn("slice", F.shiftright("shuffled", 64 - slices.bit_length() + 1))
    offsets = sizes.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = "order by slice rows between unbounded preceding and 1 preceding"  # one row per slice
    offsets = offsets.selectExpr("source", "slice", f"coalesce(sum(words) over (partition by source {earlier}), 0) as slice_start")
    plan = _with_targets(offsets, source_targets(sizes))
    within = "partition by source, slice order by shuffled, doc_id, size rows between unbounded preceding and current row"
    placed = sizes.withColumn("slice_end", F.expr(f"sum(size) over ({within})"))
    key = lambda d: d.withColumn("key", F.struct(F.coalesce("source", F.lit("")), F.col("source").isNull(), "slice"))
    placed = key(placed).join(key(plan).drop("source", "slice"), "key")
    start = F.col("slice_start") + F.col("slice_end") - F.col("size")
    goal = F.round("target").cast("long")
    taken = lambda begin: F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), goal - begin))
    placed = placed.withColumn("start", start).withColumn("taken", taken(F.col("start")) + taken(F.col("start") + F.col("source_size")))
    placed = placed.withColumn("copies", F.when(F.col("taken") > 0, F.greatest(F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))).otherwise(0))
    begins = lambda earlier_passes: position_at((F.col("start") + earlier_passes * F.col("source_size")) / F.col("target"), F.col("opening"), F.col("closing"))
    placed = placed.withColumn("positions", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), begins)))
    placed = placed.withColumn("position", F.get("positions", F.lit(0)))
    columns = ["doc_id", "source", "size", "source_size", "target", "taken", "copies", "position", "positions"]
    return placed.select(columns).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def repeat_in_order(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, once for each pass, sorted by training position."""
    plan = mix(docs).where("copies > 0").groupBy("doc_id").agg(F.min_by("positions", F.struct(-F.col("copies"), "position")).alias("__positions"))
    plan = staged(plan.withColumnRenamed("doc_id", "__taken"), "training-order")
    taken = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("__taken")))
    return taken.withColumn("__position", F.explode("__positions")).orderBy("__position").select(*docs.columns)


def _with_targets(offsets: DataFrame, targets: DataFrame) -> DataFrame:
    """Targets beside each slice of their source; a null source is a source like any other."""
    other = targets.withColumnRenamed("source", "of")
    return offsets.join(other, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document by the mix."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"))
