"""Queries across reporting windows and finer groupings: trends, changes, runs, medians, distributions.

All are aggregates or per-key windows over the merged fact. Per-key windows partition by
(facility, measure) or facility, which after the merge hold at most one row per reporting window,
so no window partition grows with the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exact_mean, exact_rate
from starmart.operators.latest import latest_per_key, top_n_per_group
from starmart.operators.runs import consecutive_runs, value_versions
from starmart.plans.views import PENALTY_THRESHOLD, facility_worst_aggregates, penalized, state_summary_aggregates
from starmart.plans.warehouse import Warehouse

RATIO = "excess_readmission_ratio"
# Measure codes and the wide-table columns that hold their ratios.
WIDE_MEASURES = (
    ("AMI", "ratio_ami"),
    ("CABG", "ratio_cabg"),
    ("COPD", "ratio_copd"),
    ("HF", "ratio_hf"),
    ("HIP-KNEE", "ratio_hip_knee"),
    ("PN", "ratio_pn"),
)
HISTOGRAM_BIN_WIDTH = Decimal("0.05")
PERSISTENT_MIN_WINDOWS = 3
STATE_TOP_N = 5
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _ratio():
    return F.col(RATIO)


def release_trend_by_measure(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """Per (window, measure): reported and penalized results, mean ratio and penalty rate."""
    n_reported = F.count_if("is_reported")
    n_penalized = F.count_if(penalized(threshold))
    return (
        w.fact.join(w.measures(), "measure_id")
        .groupBy("start_date", "measure_code")
        .agg(
            n_reported.alias("reported"),
            n_penalized.alias("penalized"),
            exact_mean(_ratio()).alias("avg_excess_ratio"),
            exact_rate(n_penalized, n_reported).alias("penalty_rate"),
        )
    )


def state_summary_by_release(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """The state summary computed separately for each reporting window."""
    from starmart.plans.views import reported_with_state

    return reported_with_state(w).groupBy("start_date", "state").agg(*state_summary_aggregates(threshold))


def facility_ratio_change(w: Warehouse) -> DataFrame:
    """For each reported result, the change in ratio since the pair's previous reported window."""
    pair = Window.partitionBy("facility_id", "measure_id").orderBy("start_date")
    rows = (
        w.fact.where("is_reported")
        .select("facility_id", "measure_id", "start_date", RATIO)
        .withColumn("previous_start_date", F.lag("start_date").over(pair))
        .withColumn("previous_ratio", F.lag(RATIO).over(pair))
        .where(F.col("previous_start_date").isNotNull())
    )
    return rows.join(w.measures(), "measure_id").select(
        "facility_id",
        "measure_code",
        "start_date",
        RATIO,
        "previous_start_date",
        "previous_ratio",
        (_ratio() - F.col("previous_ratio")).cast("decimal(8,4)").alias("change"),
    )


def persistent_penalized_facilities(
    w: Warehouse, min_windows: int = PERSISTENT_MIN_WINDOWS, threshold: Decimal = PENALTY_THRESHOLD
) -> DataFrame:
    """Maximal runs of at least ``min_windows`` consecutive penalized windows per (facility, measure).

    Windows are numbered over the whole fact, so a missing, unreported or unpenalized window breaks a run.
    """
    hits = w.fact.where(penalized(threshold)).select("facility_id", "measure_id", "start_date")
    # One row per reporting window: sent to every task, so no window becomes a hot join key.
    hits = hits.join(F.broadcast(w.windows()), "start_date")
    runs = consecutive_runs(hits, ["facility_id", "measure_id"], "window_index", "start_date")
    return (
        runs.where(F.col("run_length") >= min_windows)
        .join(w.measures(), "measure_id")
        .select(
            "facility_id",
            "measure_code",
            F.col("run_first").alias("first_start_date"),
            F.col("run_last").alias("last_start_date"),
            F.col("run_length").alias("windows"),
        )
    )


def facility_name_history(clean: DataFrame) -> DataFrame:
    """Slowly changing history of each facility's printed name, one row per version.

    The name of a (facility, window) is that of its latest delivered row; consecutive windows with the
    same name (null included) form one version.
    """
    per_window = latest_per_key(
        clean.select("facility_id", "start_date", "facility_name", "received_at", "row_seq"),
        ["facility_id", "start_date"],
        ["received_at", "row_seq"],
    )
    versions = value_versions(per_window, ["facility_id"], "start_date", "facility_name")
    return versions.select(
        "facility_id",
        "facility_name",
        F.col("version_from").alias("valid_from"),
        F.col("version_to").alias("valid_to"),
        F.col("version_length").alias("windows"),
    )


def worst_facilities_by_state(w: Warehouse, n: int = STATE_TOP_N) -> DataFrame:
    """Within each state of the facility dimension, the ``n`` facilities with the highest single ratio."""
    per = w.fact.where("is_reported").groupBy("facility_id").agg(
        F.max(_ratio()).alias("worst_excess_ratio"), F.count(F.lit(1)).alias("reported_measures")
    )
    located = per.join(w.dim_facility.select("facility_id", "state"), "facility_id")
    order = [F.col("worst_excess_ratio").desc_nulls_last(), F.col("facility_id").asc_nulls_last()]
    top = top_n_per_group(located, ["state"], order, n, "state_rank")
    return top.select("state", "state_rank", "facility_id", "worst_excess_ratio", "reported_measures")


def exact_median(c) -> F.Column:
    """Aggregate: the exact median (mean of the two middle values for an even count) as ``decimal(9,5)``."""
    return F.percentile(c, F.lit(0.5)).cast("decimal(9,5)")


def measure_median_ratio(w: Warehouse) -> DataFrame:
    """Exact median ratio per (window, measure) over reported results."""
    return (
        w.fact.where("is_reported")
        .join(w.measures(), "measure_id")
        .groupBy("start_date", "measure_code")
        .agg(F.count(F.lit(1)).alias("reported"), exact_median(_ratio()).alias("median_ratio"))
    )


def readmission_volume_by_state(w: Warehouse) -> DataFrame:
    """Discharges and readmissions per (state, measure, window) over results with a published count."""
    discharges = F.sum("number_of_discharges")
    readmissions = F.sum("number_of_readmissions")
    return (
        w.fact.where(F.col("number_of_readmissions").isNotNull())
        .join(w.dim_facility.select("facility_id", "state"), "facility_id")
        .join(w.measures(), "measure_id")
        .groupBy("state", "measure_code", "start_date")
        .agg(
            F.count(F.lit(1)).alias("counted_results"),
            discharges.alias("discharges"),
            readmissions.alias("readmissions"),
            exact_rate(readmissions, discharges).alias("observed_rate"),
        )
    )


def facility_measure_wide(w: Warehouse) -> DataFrame:
    """One row per (facility, window) with the six conditions' reported ratios side by side."""
    f = w.fact.join(w.measures(), "measure_id")
    ratios = [
        F.max(F.when((F.col("measure_code") == code) & F.col("is_reported"), _ratio())).alias(name)
        for code, name in WIDE_MEASURES
    ]
    wide = f.groupBy("facility_id", "start_date").agg(*ratios)
    present = sum((F.col(name).isNotNull().cast("int") for _, name in WIDE_MEASURES), F.lit(0))
    return wide.withColumn("reported_measures", present.cast("int"))


def ratio_histogram(w: Warehouse, width: Decimal = HISTOGRAM_BIN_WIDTH) -> DataFrame:
    """Reported ratios per measure in bins of ``width``; ``bin_start`` is the ratio rounded down to a multiple."""
    bin_start = (F.floor(_ratio() / F.lit(width)) * F.lit(width)).cast("decimal(7,4)")
    return (
        w.fact.where("is_reported")
        .join(w.measures(), "measure_id")
        .groupBy("measure_code", bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ownership_penalty_summary(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """Penalty rate per (hospital ownership, measure) over reported results; null ownership is a group."""
    n = F.count(F.lit(1))
    n_penalized = F.count_if(penalized(threshold))
    return (
        w.fact.where("is_reported")
        .join(w.dim_facility.select("facility_id", "hospital_ownership"), "facility_id")
        .join(w.measures(), "measure_id")
        .groupBy("hospital_ownership", "measure_code")
        .agg(n.alias("reported"), n_penalized.alias("penalized"), exact_rate(n_penalized, n).alias("penalty_rate"))
    )


def state_measure_coverage(w: Warehouse) -> DataFrame:
    """Per (state, measure) over all results: counted, suppressed and unreported counts."""
    return (
        w.fact.join(w.dim_facility.select("facility_id", "state"), "facility_id")
        .join(w.measures(), "measure_id")
        .groupBy("state", "measure_code")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count("number_of_readmissions").alias("counted"),
            F.count_if("is_suppressed").alias("suppressed"),
            F.count_if(~F.col("is_reported")).alias("unreported"),
        )
    )


def facility_scorecard(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """Per (facility, window) with a reported result: measure counts, mean and worst ratio, worst condition."""
    per = w.fact.where("is_reported").groupBy("facility_id", "start_date").agg(*facility_worst_aggregates(threshold))
    conditions = w.measures().select(F.col("measure_id").alias("worst_measure_id"), F.col("condition_name").alias("worst_condition"))
    return (
        per.join(w.dim_facility.select("facility_id", "facility_name", "state"), "facility_id")
        .join(conditions, "worst_measure_id")
        .select(
            "facility_id",
            "start_date",
            "facility_name",
            "state",
            "reported_measures",
            "penalized_measures",
            "avg_excess_ratio",
            "worst_excess_ratio",
            "worst_condition",
        )
    )


def approx_ratio_quantiles(w: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles per (window, measure); each is a ratio of the group within n/accuracy ranks."""
    q = F.percentile_approx(_ratio(), [0.25, 0.5, 0.75], accuracy)
    return (
        w.fact.where("is_reported")
        .join(w.measures(), "measure_id")
        .groupBy("start_date", "measure_code")
        .agg(F.count(F.lit(1)).alias("reported"), q.alias("q"))
        .select(
            "start_date",
            "measure_code",
            "reported",
            *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        )
    )


def approx_distinct_facilities_by_state(results: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sketch-based count of distinct facilities per delivered state (null a state of its own)."""
    return results.groupBy("state").agg(F.approx_count_distinct("facility_id", rsd).alias("estimated_facilities"))


def state_penalty_trend(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """Per state and window: reported results, penalty rate, and the change since the state's previous
    window with reported results (null for its first)."""
    per = state_summary_by_release(w, threshold).select("state", "start_date", "reported_results", "penalty_rate")
    earlier = Window.partitionBy("state").orderBy("start_date")
    previous = F.lag("penalty_rate").over(earlier)
    return per.select(
        "state",
        "start_date",
        "reported_results",
        "penalty_rate",
        previous.alias("previous_penalty_rate"),
        (F.col("penalty_rate") - previous).cast("decimal(8,4)").alias("change"),
    )
