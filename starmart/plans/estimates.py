"""How far the figures can be trusted: intervals for penalty rates, and ratios of small facilities steadied."""

from __future__ import annotations

from math import exp, factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import exact_rate
from starmart.plans.views import RATIO_COLUMN, penalized, reported_with_state
from starmart.plans.warehouse import Warehouse
from starmart.sources.parquet import kept

#: Resamples per state: enough to place the 2.5% quantiles within a quarter of a percent.
RESAMPLES = 4000
#: Chances that a Poisson number with mean 1 is at most 0, 1, 2 and so on, up to one in 10^12 beyond.
POISSON = [sum(exp(-1) / factorial(i) for i in range(k + 1)) for k in range(15)]
#: Passes over the facilities to find the spread between them, at most; a few are usual.
MOST_PASSES = 60


def penalty_rate_intervals(w: Warehouse, resamples: int = RESAMPLES, coverage: float = 0.95) -> DataFrame:
    """Each state's penalty rate with an interval that accounts for which facilities it happens to have.

    In every resample a facility counts as often as a Poisson number with mean 1 says, with all its results. The
    number comes from the hash of facility and resample, so the bounds are the same on every run, and sums per
    state and resample are all that tasks exchange. Resamples without any result are ignored.
    """
    per_facility = reported_with_state(w).groupBy("state", "facility_id").agg(F.count(F.lit(1)).alias("results"), F.count_if(penalized()).alias("hits"))
    drawn = per_facility.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))))
    drawn = drawn.withColumn("chance", F.shiftrightunsigned(F.xxhash64("facility_id", "resample"), 11) / float(2**53))
    times = F.when(F.col("chance") < POISSON[0], 0)  # most numbers are small: the first limits decide
    for k, limit in enumerate(POISSON[1:], 1):
        times = times.when(F.col("chance") < limit, k)
    drawn = drawn.withColumn("times", times.otherwise(len(POISSON))).groupBy("state", "resample").agg(*[F.sum(F.col(c) * F.col("times")).alias(c) for c in ("results", "hits")])
    rates = drawn.where("results > 0").groupBy("state").agg(F.array_sort(F.collect_list(F.col("hits") / F.col("results"))).alias("rates"))
    quantile = lambda q: F.get("rates", F.greatest(F.ceil(F.size("rates") * q - 1e-9), F.lit(1)).cast("int") - 1)
    totals = per_facility.groupBy("state").agg(F.sum("results").alias("reported_results"), F.sum("hits").alias("hits"))
    both = totals.alias("t").join(rates.alias("r"), F.col("t.state").eqNullSafe(F.col("r.state")), "left")  # one row per state
    return both.select(
        "t.state", "reported_results", exact_rate(F.col("hits"), F.col("reported_results")).alias("penalty_rate"),
        quantile((1 - coverage) / 2).alias("lower"), quantile((1 + coverage) / 2).alias("upper"),
    )


def _between_facilities(means: DataFrame) -> DataFrame:
    """Per measure, the variance ``t`` between facilities and the weighted mean ``mu`` that goes with it.

    ``means`` has measure_code, m (a facility's mean), v (the variance that chance gives it) and excess (facilities
    less one). ``t`` makes the weighted squares around ``mu`` equal ``excess``. Each pass sums up a few terms per
    measure for its current ``t``; steps are those of Newton's method on the inverse of the squares, which is
    nearly straight, kept between the bounds found so far.
    """
    spark = means.sparkSession
    centres = {r["measure_code"]: r["c"] for r in means.groupBy("measure_code").agg(F.avg("m").alias("c")).collect()}  # one row per measure
    state = {code: {"t": 0.0, "low": 0.0, "high": float("inf"), "done": False} for code in centres}
    schema = "measure_code string, t double, centre double"
    for _ in range(MOST_PASSES):
        if all(s["done"] for s in state.values()):
            break
        tried = spark.createDataFrame([(code, s["t"], centres[code]) for code, s in state.items() if not s["done"]], schema)
        weight, x = 1 / (F.col("v") + F.col("t")), F.col("m") - F.col("centre")
        terms = {"w": weight, "wx": weight * x, "wxx": weight * x * x, "w2": weight**2, "w2x": weight**2 * x, "w2xx": weight**2 * x * x}
        sums = means.join(F.broadcast(tried), "measure_code").groupBy("measure_code").agg(F.first("excess").alias("excess"), *[F.sum(c).alias(n) for n, c in terms.items()])
        for r in sums.collect():  # one row per measure
            s, mu = state[r["measure_code"]], r["wx"] / r["w"]
            squares, slope = r["wxx"] - mu * r["wx"], r["w2xx"] - 2 * mu * r["w2x"] + mu * mu * r["w2"]
            s["mu"] = centres[r["measure_code"]] + mu
            if squares > r["excess"]:
                s["low"] = s["t"]
            else:
                s["high"] = s["t"]
            step = squares * (squares / r["excess"] - 1) / slope if r["excess"] and slope > 0 else 0.0
            target = s["t"] + step
            if not s["low"] <= target <= s["high"]:
                target = (s["low"] + s["high"]) / 2 if s["high"] < float("inf") else 2 * s["low"]
            s["done"] = (s["t"] == 0 and squares <= r["excess"]) or abs(target - s["t"]) <= 1e-13 * target
            s["t"] = s["t"] if s["done"] else target
    return spark.createDataFrame([(code, s["t"], s["mu"]) for code, s in state.items()], "measure_code string, t double, mu double")


def stabilised_ratios(w: Warehouse) -> DataFrame:
    """Each facility's lasting excess ratio per condition, small facilities drawn towards the average.

    The spread of a facility's own ratios between windows tells how far chance moves it, in inverse proportion to
    its discharges; what its distance from the average holds beyond that is kept.
    """
    rows = w.fact.where("is_reported AND number_of_discharges > 0").join(w.measures().select("measure_id", "measure_code"), "measure_id")
    one = F.struct(F.col("number_of_discharges").cast("double").alias("d"), F.col(RATIO_COLUMN).cast("double").alias("ratio"))
    per = rows.groupBy("facility_id", "measure_code").agg(
        F.sum("number_of_discharges").cast("long").alias("discharges"),
        (F.sum(F.col(RATIO_COLUMN) * F.col("number_of_discharges")).cast("double") / F.sum("number_of_discharges")).alias("mean_ratio"),
        F.array_sort(F.collect_list(one)).alias("results"),  # one per window
    )
    apart = F.aggregate("results", F.lit(0.0), lambda total, r: total + r["d"] * (r["ratio"] - F.col("mean_ratio")) ** 2)
    per = kept(per.select("facility_id", "measure_code", "discharges", "mean_ratio", F.size("results").alias("results"), apart.alias("apart")), "stabilised_ratios")
    chance = per.groupBy("measure_code").agg((F.sum("results") - F.count(F.lit(1))).alias("free"), F.sum("apart").alias("apart"), (F.count(F.lit(1)) - 1).alias("excess"))
    chance = chance.select("measure_code", "excess", F.when((F.col("free") > 0) & (F.col("apart") > 0), F.col("apart") / F.col("free")).alias("s"))
    varied = per.join(F.broadcast(chance), "measure_code").withColumn("v", F.col("s") / F.col("discharges"))  # one row per measure
    spread = _between_facilities(varied.where("v IS NOT NULL").select("measure_code", F.col("mean_ratio").alias("m"), "v", "excess"))
    drawn = (F.col("t") * F.col("mean_ratio") + F.col("v") * F.col("mu")) / (F.col("t") + F.col("v"))
    return varied.join(F.broadcast(spread), "measure_code", "left").select("facility_id", "measure_code", "discharges", "mean_ratio", F.coalesce(drawn, "mean_ratio").alias("stabilised_ratio"))
