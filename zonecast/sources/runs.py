"""Results that replace each other without anything being deleted.

Every run writes to a new folder of its own under the target. The newest folder
whose last table is complete counts, so readers never see half a result, and a
run that stops changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from zonecast.streaming.io import entries, path_exists


def start_run(spark: SparkSession, target: str) -> str:
    """A new folder under ``target`` that sorts after all others."""
    number = 1 + max((int(n.split("-")[0]) for n in entries(spark, target)), default=0)
    return f"{target.rstrip('/')}/{number:010d}-{uuid.uuid4().hex[:12]}"


def newest_run(spark: SparkSession, target: str, last_table: str) -> str:
    """The newest run of ``target`` whose ``last_table``, the one written last, is complete."""
    for name in reversed(entries(spark, target)):
        if path_exists(spark, f"{target.rstrip('/')}/{name}/{last_table}/_SUCCESS"):
            return f"{target.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no complete run in {target}")
