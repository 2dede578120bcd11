"""Days on which a zone's usual level changed for good.

Each zone's daily values of a metric are cut into stretches so that the squared
distances from each stretch's mean, plus a price for every cut, are least. The
price follows the series' own day-to-day noise, so steady series have no cuts.
A series has one value a day, so it is short whatever the number of zones; all
series are searched in parallel.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.plans.metrics import METRICS
from zonecast.plans.zones import zone_daily_metrics

# The search travels to executors with its code, so a cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Costs this close are equal.
TIE = 1e-9


def best_cuts(values: np.ndarray, least: int = 7, price: float = 3.0) -> list[int]:
    """Where to cut a series into stretches of at least ``least`` values.

    A cut costs ``price`` times the noise times the log of the length; the noise
    is half the mean squared step between successive values. Of equally good
    splits that with the fewest, then the earliest cuts counts.
    """
    n = len(values)
    if n < 2 * least:
        return []
    cut = price * math.log(n) * float(np.mean(np.diff(values) ** 2)) / 2
    x = values - values.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, cuts, then = np.full(n + 1, np.inf), np.zeros(n + 1, "int64"), np.full(n + 1, n)
    cost[n], cuts[n] = -cut, -1  # the end is no cut
    for i in range(n - least, -1, -1):  # the best split of what follows each place
        ends = np.arange(i + least, n + 1)
        whole = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = whole + cut + cost[ends]
        tied = ends[total <= total.min() + TIE]
        then[i] = tied[np.argmin(cuts[tied])]
        cost[i], cuts[i] = total[then[i] - i - least], cuts[then[i]] + 1
    found, at = [], int(then[0])
    while at < n:
        found.append(at)
        at = int(then[at])
    return found


def zone_level_shifts(facts: DataFrame, least: int = 7, price: float = 3.0) -> DataFrame:
    """One row per lasting change: (code, metric, shift_day, mean_before, mean_after, days_before, days_after).

    ``shift_day`` is the first day of the new level; means and days are those of
    the stretches on either side. Days without a value are passed over.
    """
    daily = zone_daily_metrics(facts).select("code", "day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m, _, _ in METRICS])).alias("m")).select("code", "m.metric", "day", "m.value")
    series = (daily.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("code", "metric")
              .agg(F.sort_array(F.collect_list(F.struct("day", "value"))).alias("days")))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for b in batches:
            yield pa.array([best_cuts(np.array(s.as_py(), "float64"), least, price) for s in b], pa.list_(pa.int32()))

    cuts = F.arrow_udf(search, "array<int>")(F.transform("days", lambda d: d["value"]))
    found = series.withColumn("cuts", cuts).select("code", "metric", "days", "cuts", F.posexplode("cuts").alias("k", "at"))
    start, end = F.coalesce(F.get("cuts", F.col("k") - 1), F.lit(0)), F.coalesce(F.get("cuts", F.col("k") + 1), F.size("days"))

    def mean(a, b):
        return F.aggregate(F.slice("days", a + 1, b - a), F.lit(0.0), lambda s, d: s + d["value"]) / (b - a)

    return found.select("code", "metric", F.get("days", "at")["day"].alias("shift_day"), mean(start, F.col("at")).alias("mean_before"),
                        mean(F.col("at"), end).alias("mean_after"), (F.col("at") - start).cast("long").alias("days_before"),
                        (end - F.col("at")).cast("long").alias("days_after"))
