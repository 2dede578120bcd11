"""Better arrival times than the reported ones, learned from how long trains really took.

A sighting is a train reported on its way to a station; its wait is the time until
the same train is reported as arrived there. Candidates are the reported time
itself and the median wait of like sightings: all, those with about the same
reported time, and of these the ones on the same line or at the same station. Where a
group has too few waits, the next wider one speaks for it. The last days of the
training period decide which candidate predicts; it is then fitted on the whole period.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import canonical_name
from zonecast.functions.timefmt import epoch_micros, parse_instant
from zonecast.plans.arrivals import ntz_literal
from zonecast.session import durable

TRAIN = ["station", "subway_id", "btrain_no"]
SIGHTING = [*TRAIN, "event_at", "barvl_dt_sec"]
#: Longest wait that counts, and the width of a step of reported times.
LONGEST_S, STEP_S = 3600, 60
#: Groups of sightings from wide to narrow, by the columns that their members share.
GROUPS = {"of_all": [], "of_step": ["step"], "of_line": ["step", "subway_id"], "of_station": ["step", "subway_id", "station"]}
#: Waits that a group needs to speak for itself, and the training period to correct anything.
LEAST_IN_GROUP, LEAST_IN_ALL = 10, 200


def sightings(log: DataFrame) -> DataFrame:
    """Each distinct sighting of a train on its way; rows with a null in any of the columns are left out."""
    return (log.where(~F.col("arvl_cd").isin(1, 2)).withColumn("station", canonical_name("statn_nm"))
            .select(*SIGHTING).dropna().distinct())


def waits(log: DataFrame) -> DataFrame:
    """Sightings that are followed by an arrival within ``LONGEST_S``, with ``wait_s``.

    Sightings and arrivals meet by hour, so a busy train number never pairs up over the whole log.
    """
    slot = F.floor(F.col("_us") / (LONGEST_S * 1_000_000))
    seen = sightings(log).withColumn("_us", epoch_micros("event_at")).withColumn("_slot", F.explode(F.array(slot, slot + 1)))
    arrived = (log.where(F.col("arvl_cd") == 1).withColumn("station", canonical_name("statn_nm")).withColumn("_us", epoch_micros("event_at"))
               .select(*TRAIN, slot.alias("_slot"), F.col("_us").alias("_arrived")).distinct())
    wait = (F.col("_arrived") - F.col("_us")) / 1_000_000.0
    return (seen.join(arrived, [*TRAIN, "_slot"]).withColumn("wait_s", wait).where((F.col("wait_s") > 0) & (F.col("wait_s") <= LONGEST_S))
            .groupBy(*SIGHTING).agg(F.min("wait_s").alias("wait_s")))


def _reported() -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(float(LONGEST_S)), F.col("barvl_dt_sec").cast("double")))


def with_candidates(seen: DataFrame, known: DataFrame) -> DataFrame:
    """``seen`` with one column for each candidate, fitted on the waits of ``known``."""
    step = F.floor(_reported() / STEP_S)
    out, known, wider = seen.withColumns({"reported": _reported(), "step": step}), known.withColumn("step", step), F.col("reported")
    for name, keys in GROUPS.items():
        median = F.when(F.count("*") >= LEAST_IN_GROUP, F.percentile_approx("wait_s", 0.5, 10_000)).alias("_median")
        medians = known.groupBy(*keys).agg(median)
        if keys in ([], ["step"]):  # one row, or one for each of 61 steps
            out = out.join(F.broadcast(medians), keys, "left") if keys else out.join(F.broadcast(medians), F.lit(True), "left")
        else:
            out = out.join(medians, keys, "left")
        out = out.withColumn(name, F.coalesce("_median", wider)).drop("_median")
        wider = F.col(name)
    return out.drop("step")


def best_candidate(known: DataFrame, split: datetime) -> str:
    """The candidate with the least mean absolute error after ``split``, fitted on the waits before it."""
    names, at = ["reported", *GROUPS], ntz_literal(split)
    later = with_candidates(known.where(F.col("event_at") >= at), known.where(F.col("event_at") < at))
    errors = later.agg(*[F.avg(F.abs(F.col(n) - F.col("wait_s"))).alias(n) for n in names]).first()
    return min(names, key=lambda n: (errors[n] is None, errors[n] or 0.0))


def arrival_time_correction(log: DataFrame, train_end: str | datetime = "2026-07-12 00:00:00", validation_days: int = 3) -> DataFrame:
    """``predicted_s`` for each distinct sighting from ``train_end`` on, from 0 to 3,600 seconds.

    Only log rows before ``train_end`` are learned from. With fewer than
    ``LEAST_IN_ALL`` waits among them the reported time stays as it is.
    """
    end = parse_instant(train_end)
    known = durable(waits(log.where(F.col("event_at") < ntz_literal(end))))
    asked = sightings(log.where(F.col("event_at") >= ntz_literal(end)))
    if known.count() < LEAST_IN_ALL:
        return asked.select(*SIGHTING, _reported().alias("predicted_s"))
    best = best_candidate(known, end - timedelta(days=validation_days))
    return with_candidates(asked, known).select(*SIGHTING, F.col(best).alias("predicted_s"))
