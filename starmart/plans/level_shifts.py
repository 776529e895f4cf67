"""Windows in which a facility's excess ratio moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import unscaled
from starmart.plans.views import RATIO_COLUMN
from starmart.plans.warehouse import Warehouse

#: What every further level costs, in squared ratios: two windows must differ by about 0.45 to be apart.
LEVEL_COST = Decimal("0.1")


def levels(series: Sequence[int], cost: int) -> list[int]:
    """Where the runs of ``series`` begin in the cut with the smallest squared distances plus ``cost`` per run.

    Totals are whole numbers (multiplied by a common denominator of all run lengths), so equal ones compare
    equal; the cut with fewer runs, then with earlier ones, is taken.
    """
    unit, sums, squares = lcm(*range(1, len(series) + 1)), [0], [0]
    for value in series:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    best: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    for end in range(1, len(series) + 1):
        cuts = []
        for start, (total, runs, starts) in enumerate(best):
            apart = unit * (squares[end] - squares[start]) - unit // (end - start) * (sums[end] - sums[start]) ** 2
            cuts.append((total + apart + unit * cost, runs + 1, (*starts, start)))
        best.append(min(cuts))
    return list(best[-1][2])


def _mean(values: Sequence[int]) -> int:
    """Mean rounded half away from zero."""
    total = sum(values)
    size = (2 * abs(total) + len(values)) // (2 * len(values))
    return size if total >= 0 else -size


def _shifts(batches: Iterator[pa.RecordBatch], cost: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"at": pa.int32(), "before": pa.int64(), "after": pa.int64(), "windows": pa.int64()}))
    for batch in batches:
        found = []
        for series in batch.column("ratios").to_pylist():
            starts = levels(series, cost)
            runs = [series[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
            found.append([{"at": at, "before": _mean(old), "after": _mean(new), "windows": len(new)} for at, old, new in zip(starts[1:], runs, runs[1:])])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("facility_id", "measure_code", "dates")), pa.array(found, kind)], ["facility_id", "measure_code", "dates", "shifts"])


def ratio_level_shifts(w: Warehouse, cost: Decimal = LEVEL_COST) -> DataFrame:
    """One row per change of level in the reported ratios of a facility and condition, in order of windows.

    A series is cut into runs so that the squared distances from the runs' means, plus ``cost`` per run, are
    smallest. A series has one value per reporting window, so it is cut exactly wherever it lies.
    """
    rows = w.fact.where("is_reported").join(w.measures().select("measure_id", "measure_code"), "measure_id")
    series = rows.groupBy("facility_id", "measure_code").agg(F.array_sort(F.collect_list(F.struct("start_date", unscaled(F.col(RATIO_COLUMN)).alias("ratio")))).alias("series"))
    series = series.where(F.size("series") > 1).select("facility_id", "measure_code", F.col("series.start_date").alias("dates"), F.col("series.ratio").alias("ratios"))
    unit = int(cost * 10**8)  # ratios have four places
    cut = series.mapInArrow(lambda batches: _shifts(batches, unit), "facility_id string, measure_code string, dates array<date>, shifts array<struct<at:int,before:long,after:long,windows:long>>")
    level = lambda c: (F.col(c).cast("decimal(11,0)") * F.lit(Decimal("0.0001"))).cast("decimal(7,4)")
    return cut.select("facility_id", "measure_code", "dates", F.inline("shifts")).select(
        "facility_id", "measure_code", F.get("dates", F.col("at")).alias("start_date"), level("before").alias("previous_level"), level("after").alias("new_level"), "windows"
    )
