"""Releases over time: how each differs from the one before, and every version of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exact_rate, half_away_quotient, unscaled
from starmart.functions.numeric import wide_quotient
from starmart.operators.latest import latest_per_key
from starmart.plans.views import penalized
from starmart.plans.warehouse import FACT_COLUMNS, FACT_KEY, Warehouse

RATIO = "excess_readmission_ratio"


def _beside_previous(df: DataFrame, windows: DataFrame, values: list[str]) -> DataFrame:
    """Each row for its own window and again for the next one, ``values`` named ``now_`` or ``before_``.

    The side that does not apply is 0. ``windows`` has each window's index and the date of the next one.
    """
    located = df.join(F.broadcast(windows), "start_date")
    rest = [c for c in df.columns if c not in ("start_date", *values)]

    def side(date: str, used: str, other: str) -> DataFrame:
        return located.where(F.col(date).isNotNull()).select(
            F.col(date).alias("start_date"), *rest,
            *[F.col(v).alias(f"{used}_{v}") for v in values], *[F.lit(0).cast("long").alias(f"{other}_{v}") for v in values],
        )

    return side("own_date", "now", "before").unionByName(side("next_date", "before", "now"))


def release_drift_report(w: Warehouse) -> DataFrame:
    """Per window but the first, and per measure, what changed since the window before.

    Facilities added and dropped, the change in the share of reported results, and the largest distance
    between the two cumulative distributions of reported ratios (0 equal, 1 separate).
    """
    order = Window.orderBy("start_date")  # one row per reporting window
    windows = w.windows().select(
        "start_date",
        F.when(F.col("window_index") > 1, F.col("start_date")).alias("own_date"),
        F.lead("start_date").over(order).alias("next_date"),
    )
    fact = w.fact.join(w.measures(), "measure_id")
    per_facility = fact.groupBy("start_date", "measure_code", "facility_id").agg(F.lit(1).cast("long").alias("present"))
    facilities = (
        _beside_previous(per_facility, windows, ["present"])
        .groupBy("start_date", "measure_code", "facility_id")
        .agg(F.sum("now_present").alias("now"), F.sum("before_present").alias("before"))
        .groupBy("start_date", "measure_code")
        .agg(F.count_if(F.col("before") == 0).alias("facilities_added"), F.count_if(F.col("now") == 0).alias("facilities_dropped"))
    )
    # At most one row per window, measure and four-place ratio, however many results there are.
    counted = fact.groupBy("start_date", "measure_code", F.when(F.col("is_reported"), F.col(RATIO)).alias("ratio")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_reported").alias("reported")
    )
    pair = Window.partitionBy("start_date", "measure_code")
    up_to = pair.orderBy("ratio").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    def wide(count):  # products of two counts exceed a long
        return count.cast("decimal(16,0)")

    sides = _beside_previous(counted, windows, ["rows", "reported"])
    totals = {c: wide(F.sum(c).over(pair)) for c in ("now_rows", "before_rows", "now_reported", "before_reported")}
    running = {c: wide(F.sum(c).over(up_to)) for c in ("now_reported", "before_reported")}
    gaps = sides.select(
        "start_date",
        "measure_code",
        *[c.alias(name) for name, c in totals.items()],
        F.abs(running["now_reported"] * totals["before_reported"] - running["before_reported"] * totals["now_reported"]).alias("gap"),
    )
    keys = ["start_date", "measure_code"]
    shares = gaps.groupBy(*keys, *totals).agg(F.max("gap").alias("gap"))
    moved = F.col("now_reported") * F.col("before_rows") - F.col("before_reported") * F.col("now_rows")
    return facilities.join(shares, keys).select(
        *keys,
        "facilities_added",
        "facilities_dropped",
        wide_quotient(moved, F.col("now_rows") * F.col("before_rows")).alias("reported_share_change"),
        wide_quotient(F.col("gap"), F.col("now_reported") * F.col("before_reported")).alias("ratio_distance"),
    )


def result_version_history(versions: DataFrame) -> DataFrame:
    """Every delivered version of each result with the time span in which it was current.

    ``versions`` is the unmerged fact with source_file, row_seq and received_at. Of rows received together
    the last line counts, and a delivery that changes nothing starts no version. The versions valid at any
    time are the merged fact of what had been received by then.
    """
    delivered = latest_per_key(versions, [*FACT_KEY, "received_at"], ["row_seq"], near=FACT_KEY)
    payload = F.struct(*[c for c in FACT_COLUMNS if c not in FACT_KEY])
    by_time = Window.partitionBy(*FACT_KEY).orderBy("received_at")
    previous = F.lag(payload).over(by_time)
    changed = delivered.withColumn("__new", previous.isNull() | ~payload.eqNullSafe(previous)).where("__new")
    return changed.select(
        *FACT_COLUMNS,
        F.row_number().over(by_time).cast("long").alias("version"),
        "source_file",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_time).alias("valid_to"),
    )


def report_as_of(versions: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """The state summary as it stood when each results file had arrived, one report per receipt time.

    ``versions`` is the unmerged fact with row_seq and received_at; states are those of ``dim_facility``. A
    version adds to its state's figures when it arrives and takes off again when the next one replaces it, so
    the work grows with the changes, not with the number of reports. Only the changes summed up per state and
    receipt time are matched with the reports they belong to.
    """
    delivered = latest_per_key(versions, [*FACT_KEY, "received_at"], ["row_seq"], near=FACT_KEY)
    until = F.lead("received_at").over(Window.partitionBy(*FACT_KEY).orderBy("received_at"))
    spans = delivered.withColumn("until", until).where("is_reported")
    arrives, leaves = (F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign")) for at, sign in (("received_at", 1), ("until", -1)))
    changes = spans.select("facility_id", RATIO, F.inline(F.array(arrives, leaves))).where("at IS NOT NULL")

    amounts = {"results": F.lit(1), "penalized": penalized().cast("int"), "ratios": F.col(RATIO).isNotNull().cast("int"), "ratio_sum": F.coalesce(unscaled(F.col(RATIO)), F.lit(0))}
    per_facility = changes.groupBy("facility_id", "at").agg(*[F.sum(F.col("sign") * amount).alias(name) for name, amount in amounts.items()])
    now = F.sum("results").over(Window.partitionBy("facility_id").orderBy("at"))
    entered = (now > 0).cast("int") - (now - F.col("results") > 0).cast("int")
    named = per_facility.withColumn("facilities", entered).join(dim_facility.select("facility_id", "state"), "facility_id")
    totals = ["facilities", *amounts]
    per_state = named.groupBy("state", "at").agg(*[F.sum(name).alias(name) for name in totals])

    reports = versions.select(F.col("received_at").alias("as_of")).distinct()
    summed = per_state.join(reports, F.col("at") <= F.col("as_of")).groupBy("as_of", "state").agg(*[F.sum(name).alias(name) for name in totals])
    return summed.where("results > 0").select(
        "as_of",
        "state",
        F.col("facilities").alias("facilities_with_results"),
        F.col("results").alias("reported_results"),
        F.col("penalized").alias("penalized_results"),
        half_away_quotient(F.col("ratio_sum"), F.col("ratios"), num_scale=4).alias("avg_excess_ratio"),
        exact_rate(F.col("penalized"), F.col("results")).alias("penalty_rate"),
    )
