"""Column expressions shared by the jobs: text, rounding, time and geometry."""

from zonecast.functions.rounding import round_half_even
from zonecast.functions.text import (
    LINE_LABELS,
    STATION_PRIORITY,
    canonical_name,
    line_label,
    nfc,
    station_rank,
    strip_space,
)
from zonecast.functions.timefmt import export_stamp, minute_text, parse_instant

__all__ = [
    "LINE_LABELS",
    "STATION_PRIORITY",
    "canonical_name",
    "export_stamp",
    "line_label",
    "minute_text",
    "nfc",
    "parse_instant",
    "round_half_even",
    "station_rank",
    "strip_space",
]
