"""Headline and drill-down queries of the readmissions dashboard, built on the warehouse and the views."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exact_mean, exact_rate
from starmart.plans.views import PENALTY_THRESHOLD, penalized
from starmart.plans.warehouse import Warehouse

# Default filters of the facility drill-down page.
DRILLDOWN_CONDITIONS = ("Hip/knee replacement", "Heart failure")
DRILLDOWN_STATES = ("CA", "NY", "TX")
# A state with fewer reported results than this is flagged as thinly covered.
THIN_COVERAGE_RESULTS = 50


def national_totals(w: Warehouse, threshold: Decimal = PENALTY_THRESHOLD) -> DataFrame:
    """One row: results, reported, penalized and the overall penalty rate (a ratio of sums)."""
    n_reported = F.count_if("is_reported")
    n_penalized = F.count_if(penalized(threshold))
    return w.fact.agg(
        F.count(F.lit(1)).alias("results"),
        n_reported.alias("reported"),
        n_penalized.alias("penalized"),
        exact_rate(n_penalized, n_reported).alias("penalty_rate"),
    )


def measure_coverage(w: Warehouse) -> DataFrame:
    """Per measure: counted, suppressed and unreported shares, and the suppressed share of reported results."""
    total = F.count(F.lit(1))
    counted = F.count("number_of_readmissions")
    suppressed = F.count_if("is_suppressed")
    unreported = F.count_if(~F.col("is_reported"))
    reported = F.count_if("is_reported")
    return (
        w.fact.join(w.measures(), "measure_id")
        .groupBy("measure_code", "condition_name")
        .agg(
            total.alias("total"),
            counted.alias("counted"),
            suppressed.alias("suppressed"),
            unreported.alias("unreported"),
            exact_rate(counted, total).alias("counted_share"),
            exact_rate(suppressed, total).alias("suppressed_share"),
            exact_rate(unreported, total).alias("unreported_share"),
            exact_rate(suppressed, reported).alias("suppressed_of_reported"),
        )
    )


def state_ranking(state_summary: DataFrame, thin_below: int = THIN_COVERAGE_RESULTS) -> DataFrame:
    """States ranked by penalty rate (descending, ties by state, a null state last), flagging thin coverage.

    The input has one row per state, so the global ranking window holds one row per state code.
    """
    order = [F.col("penalty_rate").desc_nulls_last(), F.col("state").asc_nulls_last()]
    return state_summary.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("state_rank"),
        "state",
        "reported_results",
        "penalized_results",
        "penalty_rate",
        (F.col("reported_results") < thin_below).alias("thin_coverage"),
    )


def penalized_drilldown(
    penalized_rows: DataFrame,
    conditions: Iterable[str] = DRILLDOWN_CONDITIONS,
    states: Iterable[str] = DRILLDOWN_STATES,
) -> DataFrame:
    """Penalized results whose condition and state are in the chosen sets (exact text)."""
    return penalized_rows.where(F.col("condition_name").isin(*conditions) & F.col("state").isin(*states))


def worst_condition_mix(worst: DataFrame) -> DataFrame:
    """How many of the worst facilities each condition accounts for."""
    return worst.groupBy("worst_condition").agg(F.count(F.lit(1)).alias("facilities"))


def measure_spread(w: Warehouse) -> DataFrame:
    """Per measure over reported results: mean expected rate, ratio extremes and sample standard deviation."""
    ratio = F.col("excess_readmission_ratio")
    return (
        w.fact.where("is_reported")
        .join(w.measures(), "measure_id")
        .groupBy("measure_code")
        .agg(
            F.count(F.lit(1)).alias("reported"),
            exact_mean(F.col("expected_readmission_rate")).alias("avg_expected_rate"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
            F.stddev_samp(ratio.cast("double")).alias("ratio_stddev"),
        )
    )


def footnote_by_reported(w: Warehouse) -> DataFrame:
    """Rows per (footnote, reported flag); a null footnote is a value of its own."""
    return w.fact.groupBy("footnote", "is_reported").agg(F.count(F.lit(1)).alias("rows"))
