"""Builders of small input tables for tests (all rows are made up)."""

from __future__ import annotations

from datetime import datetime

from zonecast.sources.tables import ARRIVAL_LOG, BOUNDARIES, HOURLY_FACTS, ZONE_DIMENSION


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def facts(spark, rows: list[dict]):
    """Hourly fact rows; missing fields are null, ``loaded_at`` defaults to a fixed load time."""
    names = [f.name for f in HOURLY_FACTS.fields]
    out = []
    for r in rows:
        vals = []
        for n in names:
            v = r.get(n)
            if n == "loaded_at" and v is None:
                v = "2026-07-20 00:00:00"
            if n in ("hour_at", "loaded_at") and isinstance(v, str):
                v = ts(v)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, HOURLY_FACTS)


def dims(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ZONE_DIMENSION)


def shapes(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, BOUNDARIES)


def arrivals(spark, rows: list[dict]):
    names = [f.name for f in ARRIVAL_LOG.fields]
    defaults = {"dag_run_id": "run-1", "statn_nm": "강남", "arvl_cd": 99,
                "ingested_at": "2026-07-13 18:30:00"}
    out = []
    for r in rows:
        vals = []
        for n in names:
            v = r.get(n, defaults.get(n))
            if n in ("event_at", "recptn_dt", "ingested_at") and isinstance(v, str):
                v = ts(v)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, ARRIVAL_LOG)
