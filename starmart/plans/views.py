"""The four reporting views over the star schema.

Each view is a function of a :class:`~starmart.plans.warehouse.Warehouse`, so it reads the same way
from the raw tables or from a published run. Means and rates are exact (integer sums, rounding half
away from zero). The measure dimension is broadcast (its size is bounded); the facility dimension
grows with the data, so its join strategy is left to the planner and AQE.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exact_mean, exact_rate
from starmart.plans.warehouse import Warehouse

PENALTY_THRESHOLD = Decimal("1.0")
WORST_FACILITIES = 25

RATIO_COLUMN = "excess_readmission_ratio"


def _ratio() -> Column:
    return F.col(RATIO_COLUMN)


def penalized(threshold: Decimal = PENALTY_THRESHOLD) -> Column:
    """Ratio strictly above the threshold; null ratios are not penalized."""
    return F.coalesce(_ratio() > F.lit(threshold), F.lit(False))


def penalized_facilities(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """Every fact row with ratio above ``threshold``, with facility and condition descriptors.

    Suppressed results and fallback facilities are included: the ratio is the only filter.
    """
    fact = w.fact.where(_ratio() > F.lit(threshold))
    joined = fact.join(w.dim_facility, "facility_id").join(w.measures(), "measure_id")
    return joined.select(
        "facility_id",
        "facility_name",
        "city",
        "state",
        "hospital_type",
        "record_source",
        "measure_code",
        "condition_name",
        "start_date",
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
        "number_of_discharges",
        "number_of_readmissions",
        "is_suppressed",
    )


def state_summary_aggregates(threshold: Decimal = PENALTY_THRESHOLD) -> list[Column]:
    n_penalized = F.count_if(penalized(threshold))
    return [
        F.count_distinct("facility_id").alias("facilities_with_results"),
        F.count(F.lit(1)).alias("reported_results"),
        n_penalized.alias("penalized_results"),
        exact_mean(_ratio()).alias("avg_excess_ratio"),
        exact_rate(n_penalized, F.count(F.lit(1))).alias("penalty_rate"),
    ]


def reported_with_state(w: Warehouse) -> DataFrame:
    """Reported fact rows with the facility dimension's state (not the results file's)."""
    return w.fact.where("is_reported").join(w.dim_facility.select("facility_id", "state"), "facility_id")


def state_summary(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """Per state, over reported results: facilities, results, penalized results, mean ratio, penalty rate."""
    return reported_with_state(w).groupBy("state").agg(*state_summary_aggregates(threshold))


def facility_worst_aggregates(threshold: Decimal = PENALTY_THRESHOLD) -> list[Column]:
    """Per-facility aggregates over reported rows; the worst measure breaks ratio ties by smallest measure_id."""
    return [
        F.max(_ratio()).alias("worst_excess_ratio"),
        exact_mean(_ratio()).alias("avg_excess_ratio"),
        F.count(F.lit(1)).alias("reported_measures"),
        F.count_if(penalized(threshold)).alias("penalized_measures"),
        F.min(F.struct((-_ratio()).alias("neg_ratio"), F.col("measure_id"))).getField("measure_id").alias("worst_measure_id"),
    ]


def worst_facilities(w: Warehouse, k: int = WORST_FACILITIES, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """The ``k`` facilities with the highest single reported ratio, each once, with its worst condition.

    One aggregate per facility, then a top-k (planned as ``TakeOrderedAndProject``, never a global
    sort into one task); the rank and the dimension joins run on the ``k`` rows only.
    """
    per = w.fact.where("is_reported").groupBy("facility_id").agg(*facility_worst_aggregates(threshold))
    order = [F.col("worst_excess_ratio").desc_nulls_last(), F.col("facility_id").asc_nulls_last()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("national_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    joined = w.dim_facility.join(F.broadcast(ranked), "facility_id").join(
        w.measures().select(F.col("measure_id").alias("worst_measure_id"), F.col("condition_name").alias("worst_condition")),
        "worst_measure_id",
    )
    return joined.select(
        "national_rank",
        "facility_id",
        "facility_name",
        "city",
        "state",
        "hospital_type",
        "worst_condition",
        "worst_excess_ratio",
        "avg_excess_ratio",
        "reported_measures",
        "penalized_measures",
    )


def national_measure_summary(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """Per measure over all fact rows: coverage counts, mean ratio, penalized results and penalty rate.

    ``facilities`` counts rows, not distinct facilities. A measure with nothing reported keeps a
    null mean and rate.
    """
    n_reported = F.count_if("is_reported")
    n_penalized = F.count_if(penalized(threshold))
    return (
        w.fact.join(w.measures(), "measure_id")
        .groupBy("measure_code", "condition_name")
        .agg(
            F.count(F.lit(1)).alias("facilities"),
            n_reported.alias("reported"),
            F.count_if("is_suppressed").alias("suppressed"),
            F.count_if(~F.col("is_reported")).alias("not_reported"),
            exact_mean(_ratio()).alias("avg_excess_ratio"),
            n_penalized.alias("penalized"),
            exact_rate(n_penalized, n_reported).alias("penalty_rate"),
        )
    )


# The views a published warehouse registers, by name.
VIEWS = {
    "penalized_facilities": penalized_facilities,
    "state_summary": state_summary,
    "worst_facilities": worst_facilities,
    "national_measure_summary": national_measure_summary,
}
