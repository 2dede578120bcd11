"""Reusable DataFrame operators the jobs are composed of."""

from zonecast.operators.dedup import exact_distinct, latest_per_key
from zonecast.operators.dense import dense_slots
from zonecast.operators.ordering import successive_pairs, with_global_position

__all__ = [
    "dense_slots",
    "exact_distinct",
    "latest_per_key",
    "successive_pairs",
    "with_global_position",
]
