"""The hour-of-day profile as it stood at every past daily export.

A loaded row holds from its first export until a later load of the same zone and
hour replaces it. So each export changes the sums behind a profile value only by
what came new and what it replaced, and running sums over the exports give every
past value in one pass, without building any past table again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.rounding import round_half_even
from zonecast.functions.timefmt import epoch_micros
from zonecast.operators.dedup import latest_per_key
from zonecast.plans.hourly_stats import FACT_COLUMNS, MERGE_KEY, MERGE_ORDER
from zonecast.plans.metrics import METRICS, PROFILE_PLACES, zoned


def export_time(loaded_at: str) -> Column:
    """The first midnight at or after a load."""
    past_midnight = F.pmod(epoch_micros(loaded_at), F.lit(86_400_000_000)) > 0
    return F.date_add(F.to_date(loaded_at), past_midnight.cast("int")).cast("timestamp_ntz")


def profile_export_history(facts: DataFrame, places: int = PROFILE_PLACES) -> DataFrame:
    """(export_at, code, hour, means, day counts) for every export that brought rows of that zone and hour of day.

    At any other export the values of the latest earlier row still hold. Means
    are rounded like the published profile.
    """
    loads = latest_per_key(zoned(facts).select(*FACT_COLUMNS).withColumn("export_at", export_time("loaded_at")), [*MERGE_KEY, "export_at"], MERGE_ORDER)
    versions = Window.partitionBy(*MERGE_KEY).orderBy("export_at")
    changes, sums = [], []
    for name, value, _ in METRICS:
        before, now = F.lag(value).over(versions), F.col(value)

        def change(part, before=before, now=now):
            return part(now) - part(before)

        # a value that is not a number makes the mean one, but must not stay in the sum once it is replaced
        changes += [change(lambda v: F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))).alias(f"{name}_sum"), change(lambda v: v.isNotNull().cast("long")).alias(f"{name}_days"),
                    change(lambda v: F.coalesce(F.isnan(v), F.lit(False)).cast("long")).alias(f"{name}_nan")]
        sums += [f"{name}_sum", f"{name}_days", f"{name}_nan"]
    by_export = (loads.select("export_at", F.col("admin_dong_code").alias("code"), F.hour("hour_at").cast("int").alias("hour"), *changes)
                 .groupBy("export_at", "code", "hour").agg(*[F.sum(c).alias(c) for c in sums]))
    so_far = Window.partitionBy("code", "hour").orderBy("export_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = by_export.select("export_at", "code", "hour", *[F.sum(c).over(so_far).alias(c) for c in sums])

    def mean(name: str) -> Column:
        return F.when(F.col(f"{name}_nan") > 0, F.lit(float("nan"))).when(F.col(f"{name}_days") > 0, F.col(f"{name}_sum") / F.col(f"{name}_days"))

    return (total.select("export_at", "code", "hour", *[mean(n).alias(n) for n, _, _ in METRICS], *[f"{n}_days" for n, _, _ in METRICS])
            .select("export_at", "code", "hour", *[round_half_even(n, places).alias(n) for n, _, _ in METRICS], *[f"{n}_days" for n, _, _ in METRICS]))
