"""Time expressions on naive wall-clock timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_ZONE = "Asia/Seoul"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"


def minute_text(col: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm', truncated to the minute; never shifts the wall clock."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, MINUTE_FORMAT)


def export_stamp(fixed: str | None = None) -> Column:
    """Time of the export in UTC+9 as 'yyyy-MM-dd HH:mm'; ``fixed`` pins it."""
    if fixed is not None:
        return F.lit(fixed)
    local = F.convert_timezone(None, F.lit(EXPORT_ZONE), F.current_timestamp())
    return F.date_format(local, MINUTE_FORMAT)


def parse_instant(value: str | datetime) -> datetime:
    """Validate a wall-clock time parameter before any data is read; zone offsets are refused."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"expected a wall-clock time without a zone: {value}")
        return value
    if not isinstance(value, str):
        raise TypeError(f"expected a timestamp text, got {type(value).__name__}")
    try:
        found = datetime.fromisoformat(value.strip())
    except ValueError as exc:
        raise ValueError(f"not a timestamp: {value!r}") from exc
    return parse_instant(found)


def instant_text(value: datetime) -> str:
    """Canonical 'yyyy-MM-dd HH:mm:ss' text of a parameter time, with its microseconds if it has any."""
    return value.isoformat(sep=" ")


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DAY_US = 86_400_000_000


def epoch_micros(name: str) -> Column:
    """Microseconds of a wall-clock column since 1970-01-01 00:00.

    Built from the date, hour, minute and fractional second of the naive value,
    so no session time zone (and no daylight-saving shift) is ever applied.
    """
    c = F.col(name)
    return (F.unix_date(F.to_date(c)).cast("long") * _DAY_US
            + F.hour(c).cast("long") * 3_600_000_000
            + F.minute(c).cast("long") * 60_000_000
            + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long"))


def from_epoch_micros(name: str) -> Column:
    """Wall-clock TIMESTAMP_NTZ from microseconds since 1970-01-01 00:00."""
    return F.expr(f"timestampadd(MICROSECOND, `{name}`, {_EPOCH})")


def seconds_between(start: str, end: str) -> Column:
    """(end - start) in seconds as a double, fractions kept."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)
