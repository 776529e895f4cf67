"""The fifteen data-quality checks per delivered results file, the acceptance gate, and the
star-schema constraint validation.

The checks run for every file at once: one grouped aggregate over the raw rows, one over the
cleaned rows, and one over rows per key for repeated keys and unknown facilities, each grouped
by ``source_file``. Facility-file figures are three scalars computed once. Only the report rows
(fifteen per file) are produced; nothing row-sized reaches the driver.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import SUPPRESSED_TOKEN
from starmart.operators import constraints as K
from starmart.plans.audits import state_bucket_count
from starmart.plans.warehouse import FACT_KEY, FALLBACK_SOURCE, MASTER_SOURCE

PASS, FAIL, WARN = "PASS", "FAIL", "WARN"
BATCH = "source_file"

# (seq, name, severity on violation)
CHECKS = (
    (1, "results_row_count", FAIL),
    (2, "facilities_row_count", FAIL),
    (3, "suppressed_reconcile", FAIL),
    (4, "one_state", FAIL),
    (5, "ids_not_null", FAIL),
    (6, "unique_facility_measure", FAIL),
    (7, "unique_facility", FAIL),
    (8, "reported_have_rates", FAIL),
    (9, "facilities_known", WARN),
    (10, "ratio_positive", FAIL),
    (11, "predicted_0_100", FAIL),
    (12, "expected_0_100", FAIL),
    (13, "discharges_non_negative", FAIL),
    (14, "readmissions_le_discharges", FAIL),
    (15, "single_window", FAIL),
)


def _facility_figures(raw_facilities: DataFrame, clean_facilities: DataFrame) -> dict[str, int]:
    """Row counts of both facility tables, null IDs, and rows beyond the first per ID (null IDs
    counted as one key), from one aggregate over each table."""
    raw_rows = raw_facilities.count()
    fid = F.col("facility_id")
    clean = clean_facilities.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fid.isNull()).alias("null_ids"),
        F.count_distinct(fid).alias("distinct_ids"),
    ).first()
    null_key = 1 if clean["null_ids"] > 0 else 0
    surplus = clean["rows"] - clean["distinct_ids"] - null_key
    return {"raw_rows": raw_rows, "clean_rows": clean["rows"], "null_ids": clean["null_ids"], "surplus": surplus}


def _fmt(pattern: str, *cols: Column) -> Column:
    return F.format_string(pattern, *cols)


def _num(c: Column) -> Column:
    return F.format_number(c.cast("double"), 0)


def quality_check_report(
    raw_results: DataFrame, clean_results: DataFrame, raw_facilities: DataFrame, clean_facilities: DataFrame
) -> DataFrame:
    """Fifteen checks per delivered file, none stopping early: (source_file, seq, check_name, status,
    violations, detail). Status is PASS without violations, else FAIL (WARN for unknown facilities).
    Null values pass the range checks.
    """
    fac = _facility_figures(raw_facilities, clean_facilities)

    raw_stats = raw_results.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("number_of_readmissions").eqNullSafe(SUPPRESSED_TOKEN)).alias("raw_suppressed"),
    )
    ratio = F.col("excess_readmission_ratio")
    predicted = F.col("predicted_readmission_rate")
    expected = F.col("expected_readmission_rate")
    start, end = F.col("start_date"), F.col("end_date")
    clean_stats = clean_results.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if("is_suppressed").alias("suppressed"),
        F.count(F.col("number_of_readmissions")).alias("counted"),
        F.count_if(~F.col("is_reported")).alias("unreported"),
        F.count_if(state_bucket_count() != 1).alias("misfit"),
        F.count_if(F.col("facility_id").isNull()).alias("null_ids"),
        F.count_if(F.col("is_reported") & (predicted.isNull() | expected.isNull())).alias("missing_rates"),
        F.count_if(ratio <= 0).alias("ratio_bad"),
        F.min(ratio).alias("ratio_min"),
        F.max(ratio).alias("ratio_max"),
        F.count_if(~predicted.between(0, 100)).alias("predicted_bad"),
        F.min(predicted).alias("predicted_min"),
        F.max(predicted).alias("predicted_max"),
        F.count_if(~expected.between(0, 100)).alias("expected_bad"),
        F.min(expected).alias("expected_min"),
        F.max(expected).alias("expected_max"),
        F.count_if(F.col("number_of_discharges") < 0).alias("discharges_bad"),
        F.count_if(F.col("number_of_readmissions") > F.col("number_of_discharges")).alias("readmissions_bad"),
        F.count_distinct(F.struct(start, end)).alias("windows"),
        F.count_if(~F.coalesce(start < end, F.lit(False))).alias("window_order_bad"),
        F.min(start).alias("first_start"),
        F.max(end).alias("last_end"),
    )
    # One row per file and facility, so that no facility's rows meet in one task.
    per_facility = (
        clean_results.groupBy(BATCH, "facility_id", "measure_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(BATCH, "facility_id")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("surplus"))
    )
    known = clean_facilities.select(F.col("facility_id").alias("known_id"), F.lit(True).alias("known")).distinct()
    is_unknown = F.col("known").isNull()
    key_stats = (
        per_facility.join(known, F.col("facility_id").eqNullSafe(F.col("known_id")), "left")
        .groupBy(BATCH)
        .agg(
            F.sum("surplus").alias("key_surplus"),
            F.count_if(is_unknown).alias("unknown_ids"),
            F.coalesce(F.sum(F.when(is_unknown, F.col("n"))), F.lit(0)).alias("unknown_rows"),
        )
    )
    s = (
        raw_stats.join(clean_stats, BATCH, "left")
        .join(key_stats, BATCH, "left")
        .fillna(0, subset=["clean_rows", "key_surplus", "unknown_ids", "unknown_rows"])
    )
    c = F.col
    window_violations = c("window_order_bad") + F.greatest(c("windows") - 1, F.lit(0))
    lit = F.lit
    entries = {
        1: (F.abs(c("raw_rows") - c("clean_rows")), _fmt("%s vs %s", _num(c("raw_rows")), _num(c("clean_rows")))),
        2: (lit(abs(fac["raw_rows"] - fac["clean_rows"])), lit(f"{fac['raw_rows']:,} vs {fac['clean_rows']:,}")),
        3: (F.abs(c("raw_suppressed") - c("suppressed")), _fmt("%s raw vs %s flagged", _num(c("raw_suppressed")), _num(c("suppressed")))),
        4: (c("misfit"), _fmt("%s + %s + %s", _num(c("counted")), _num(c("suppressed")), _num(c("unreported")))),
        5: (c("null_ids") + lit(fac["null_ids"]), _fmt("%s in results, %s in facilities", _num(c("null_ids")), lit(str(fac["null_ids"])))),
        6: (c("key_surplus"), _fmt("%s repeated rows", _num(c("key_surplus")))),
        7: (lit(fac["surplus"]), lit(f"{fac['surplus']:,} repeated rows")),
        8: (c("missing_rates"), _fmt("%s reported rows without a rate", _num(c("missing_rates")))),
        9: (c("unknown_ids"), _fmt("%s facilities, %s rows", _num(c("unknown_ids")), _num(c("unknown_rows")))),
        10: (c("ratio_bad"), _fmt("%.2f to %.2f", c("ratio_min"), c("ratio_max"))),
        11: (c("predicted_bad"), _fmt("%.1f to %.1f", c("predicted_min"), c("predicted_max"))),
        12: (c("expected_bad"), _fmt("%.1f to %.1f", c("expected_min"), c("expected_max"))),
        13: (c("discharges_bad"), _fmt("%s negative", _num(c("discharges_bad")))),
        14: (c("readmissions_bad"), _fmt("%s rows", _num(c("readmissions_bad")))),
        15: (
            window_violations,
            _fmt(
                "%s window(s), %s to %s",
                _num(c("windows")),
                F.date_format(c("first_start"), "yyyy-MM-dd"),
                F.date_format(c("last_end"), "yyyy-MM-dd"),
            ),
        ),
    }
    rows = []
    for seq, name, severity in CHECKS:
        violations, detail = entries[seq]
        v = F.coalesce(violations.cast("long"), lit(0).cast("long"))
        status = F.when(v == 0, lit(PASS)).otherwise(lit(severity))
        rows.append(
            F.struct(
                lit(seq).alias("seq"),
                lit(name).alias("check_name"),
                status.alias("status"),
                v.alias("violations"),
                F.coalesce(detail, lit("")).alias("detail"),
            )
        )
    return s.select(BATCH, F.inline(F.array(*rows)))


def quality_gate(report: DataFrame) -> DataFrame:
    """Per delivered file: checks passed, failed and warned; accepted exactly when none failed."""
    status = F.col("status")
    return report.groupBy(BATCH).agg(
        F.count_if(status == PASS).alias("passed"),
        F.count_if(status == FAIL).alias("failed"),
        F.count_if(status == WARN).alias("warned"),
    ).withColumn("accepted", F.col("failed") == 0)


class BatchRejected(RuntimeError):
    """Raised when the gate rejects one or more delivered files."""


def rejected_files(gate: DataFrame) -> list[str]:
    """The delivered files the gate rejects (one row per file, so this list is as long as the delivery)."""
    return sorted(r[BATCH] for r in gate.where(~F.col("accepted")).select(BATCH).collect())


def announced(gate: DataFrame) -> DataFrame:
    """``gate``, after a warning that names every rejected file, for callers that go on with the accepted ones."""
    if bad := rejected_files(gate):
        warnings.warn("quality gate rejected: " + ", ".join(bad), stacklevel=3)
    return gate


def enforce_gate(gate: DataFrame) -> None:
    """Signal rejection to the caller: raise :class:`BatchRejected` naming every rejected file."""
    bad = rejected_files(gate)
    if bad:
        raise BatchRejected("quality gate rejected: " + ", ".join(bad))


# Required columns of the star schema besides the keys.
DIM_FACILITY_REQUIRED = ("facility_name", "state", "record_source")
DIM_MEASURE_REQUIRED = ("measure_code", "condition_name")
FACT_REQUIRED = ("facility_id", "measure_id", "start_date", "end_date", "is_suppressed", "is_reported")
RECORD_SOURCES = (MASTER_SOURCE, FALLBACK_SOURCE)
RATING_RANGE = (1, 5)
FACT_TYPES = {
    "number_of_discharges": "int",
    "number_of_readmissions": "int",
    "excess_readmission_ratio": "decimal(7,4)",
    "predicted_readmission_rate": "decimal(7,4)",
    "expected_readmission_rate": "decimal(7,4)",
    "footnote": "smallint",
}


def constraint_violations(
    dim_facility: DataFrame, dim_measure: DataFrame, fact: DataFrame, include_types: bool = False
) -> DataFrame:
    """Rows of the star schema that break its keys, required columns, references or domains
    (and, with ``include_types``, values that do not fit their declared types).

    Each table's row-level rules run as one grouped aggregate; references are anti-joins of the
    fact's distinct keys against each dimension's keys.
    """
    lo, hi = RATING_RANGE
    fact_keys = list(FACT_KEY)
    rating = F.col("overall_rating")
    fact_checks = []
    if include_types:
        fits = [F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in FACT_TYPES.items()]
        fact_checks.append(("type_fit", reduce(lambda a, b: a | b, fits)))
    parts = [
        K.table_violations(
            dim_facility,
            "dim_facility",
            ["facility_id"],
            required=DIM_FACILITY_REQUIRED,
            checks=[
                ("rating_range", ~rating.between(lo, hi)),
                ("source_domain", ~F.col("record_source").isin(*RECORD_SOURCES)),
            ],
        ),
        K.table_violations(dim_measure, "dim_measure", ["measure_id"], required=DIM_MEASURE_REQUIRED),
        K.table_violations(fact, "fact_readmission", fact_keys, required=FACT_REQUIRED, checks=fact_checks),
        K.unique_violations(dim_measure, "dim_measure", "measure_code", rule="unique_code"),
        K.foreign_key_violations(
            fact,
            "fact_readmission",
            fact_keys,
            [("facility_id", dim_facility, "facility_id"), ("measure_id", dim_measure, "measure_id")],
        ),
    ]
    return K.combine(parts)
