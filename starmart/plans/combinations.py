"""Penalties over combinations: every subtotal, and conditions penalized at the same facility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import exact_rate
from starmart.plans.views import penalized
from starmart.plans.warehouse import Warehouse


def penalty_subtotals(w: Warehouse) -> DataFrame:
    """Penalty rates by state, ownership and condition, with every subtotal.

    A true ``all_`` flag marks a column that is totalled, and then null; a null with a false flag is a value of
    its own. Results are summed up per facility first, with and without the condition, so each facility is one
    row of every group it belongs to and needs no distinct count.
    """
    reported = w.fact.where("is_reported").join(w.measures().select("measure_id", "measure_code"), "measure_id")
    sums = lambda rows, hits: (F.sum(rows).alias("reported"), F.sum(hits).alias("penalized"))
    by_measure = reported.groupBy("facility_id", "measure_code").agg(*sums(F.lit(1), penalized().cast("int")))
    whole = by_measure.groupBy("facility_id").agg(*sums("reported", "penalized"))
    both = by_measure.withColumn("all_measures", F.lit(False)).unionByName(whole.withColumn("all_measures", F.lit(True)), allowMissingColumns=True)
    placed = both.join(w.dim_facility.select("facility_id", "state", "hospital_ownership"), "facility_id")
    measure = [F.col("all_measures"), F.col("measure_code")]
    sets = [[*measure, *map(F.col, kept)] for kept in (("state", "hospital_ownership"), ("state",), ("hospital_ownership",), ())]
    grouped = placed.groupingSets(sets, *measure, F.col("state"), F.col("hospital_ownership")).agg(
        (F.grouping("state") == 1).alias("all_states"), (F.grouping("hospital_ownership") == 1).alias("all_ownerships"), F.count(F.lit(1)).alias("facilities"), *sums("reported", "penalized")
    )
    return grouped.select(
        "state", "hospital_ownership", "measure_code", "all_states", "all_ownerships", "all_measures", "facilities", "reported", "penalized",
        exact_rate(F.col("penalized"), F.col("reported")).alias("penalty_rate"),
    )


def conditions_penalized_together(w: Warehouse) -> DataFrame:
    """Sets of two or more conditions penalized at the same facility in the same window, with their lift.

    A lift above 1 means more often than if the conditions were independent. Facilities with the same reported
    and penalized conditions are counted together first, so sets are only formed once per such pattern,
    however many facilities there are.
    """
    reported = w.fact.where("is_reported").join(w.measures().select("measure_id", "measure_code"), "measure_id")
    marked = F.struct("measure_code", penalized().alias("hit"))
    patterns = reported.groupBy("facility_id", "start_date").agg(F.array_sort(F.collect_list(marked)).alias("pattern"))
    patterns = patterns.groupBy("pattern").agg(F.count(F.lit(1)).alias("cases")).where(F.size("pattern") > 1)

    chosen = lambda subset: F.filter("pattern", lambda _, i: F.call_function("getbit", subset, i) == 1)
    subsets = F.transform(F.sequence(F.lit(1).cast("long"), F.expr("shiftleft(1L, size(pattern)) - 1")), chosen)
    sets = patterns.select("cases", F.explode(subsets).alias("members")).where(F.size("members") > 1)
    sets = sets.withColumn("measure_codes", F.array_join(F.transform("members", lambda m: m["measure_code"]), "|"))
    together = F.when(F.forall("members", lambda m: m["hit"]), F.col("cases")).otherwise(0)
    totals = sets.groupBy("measure_codes").agg(F.sum("cases").alias("reported_together"), F.sum(together).alias("penalized_together")).where("penalized_together > 0")
    singles = sets.select("measure_codes", "cases", F.inline("members")).groupBy("measure_codes", "measure_code")
    singles = singles.agg((F.sum(F.when(F.col("hit"), F.col("cases")).otherwise(0)) / F.sum("cases")).alias("share"))
    chance = singles.groupBy("measure_codes").agg(F.array_sort(F.collect_list(F.struct("measure_code", "share"))).alias("shares"))
    expected = F.aggregate("shares", F.lit(1.0), lambda product, one: product * one["share"])
    return totals.join(chance, "measure_codes").select(
        "measure_codes", "reported_together", "penalized_together",
        exact_rate(F.col("penalized_together"), F.col("reported_together")).alias("share"),
        (F.col("penalized_together") / F.col("reported_together") / expected).alias("lift"),
    )
