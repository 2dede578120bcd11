"""Table scans with declared schemas, and the JSON sinks of the products."""

from zonecast.sources.tables import (
    ARRIVAL_LOG,
    BOUNDARIES,
    HOURLY_FACTS,
    ZONE_DIMENSION,
    read_arrival_log,
    read_boundaries,
    read_declared,
    read_hourly_facts,
    read_zone_dimension,
    table_location,
)

__all__ = [
    "ARRIVAL_LOG",
    "BOUNDARIES",
    "HOURLY_FACTS",
    "ZONE_DIMENSION",
    "read_arrival_log",
    "read_boundaries",
    "read_declared",
    "read_hourly_facts",
    "read_zone_dimension",
    "table_location",
]
