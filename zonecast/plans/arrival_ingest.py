"""Loading the polled arrival log: validate, de-duplicate, append."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.streaming.arrival_streams import LOG_COLUMNS, append_new_rows


def is_invalid() -> Column:
    """Whether a row lacks run, poll time or station, or has negative seconds."""
    return (F.col("dag_run_id").isNull() | F.col("event_at").isNull() | F.col("statn_nm").isNull()
            | F.coalesce(F.col("barvl_dt_sec") < 0, F.lit(False)))


def invalid_arrival_rows(log: DataFrame) -> DataFrame:
    return log.where(is_invalid())


def valid_arrival_rows(log: DataFrame) -> DataFrame:
    """Valid rows, each distinct row once, all columns unchanged."""
    return log.where(~is_invalid()).dropDuplicates(LOG_COLUMNS)


def ingest_arrival_log(spark: SparkSession, log: DataFrame, table: str, quarantine: str) -> dict[str, int]:
    """Append new valid rows to the log table (by event date) and invalid rows to quarantine.

    Appending the same input again adds nothing to either table.
    """
    added = append_new_rows(spark, log.where(~is_invalid()), table)
    append_new_rows(spark, invalid_arrival_rows(log), quarantine)
    return {"appended": added}


# DuckDB statement of the valid, de-duplicated rows.
VALID_ARRIVAL_ROWS_SQL = """
select distinct * from subway_arrival
where dag_run_id is not null and event_at is not null and statn_nm is not null
  and (barvl_dt_sec is null or barvl_dt_sec >= 0)
"""
