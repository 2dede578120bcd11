"""Reading with declared schemas: binding by name, casts and failures."""

import tempfile

import pytest

from tests.rows import facts
from zonecast.plans import hourly_stats as H
from zonecast.sources.tables import HOURLY_FACTS, bind_schema, read_declared


def test_columns_bind_by_name_not_position(spark):
    df = spark.createDataFrame([(1.5, "2026-07-01 01:00:00", "z")], "bus_congestion_avg double, hour_at string, admin_dong_code string")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("admin_dong_code", T.StringType()),
                           T.StructField("hour_at", T.TimestampNTZType()),
                           T.StructField("bus_congestion_avg", T.DoubleType())])
    row = bind_schema(df, schema).collect()[0]
    assert row["admin_dong_code"] == "z" and row["bus_congestion_avg"] == 1.5 and row["hour_at"].hour == 1


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("z",)], "admin_dong_code string")
    with pytest.raises(ValueError, match="lacks declared column"):
        bind_schema(df, HOURLY_FACTS)


def test_uncastable_value_fails(spark):
    folder = tempfile.mkdtemp(prefix="zonecast-src-")
    f = facts(spark, [{"admin_dong_code": "z", "hour_at": "2026-07-01 01:00:00"}])
    # a text value in a numeric column, made up for the test
    f.withColumn("bus_congestion_avg", f["admin_dong_code"]).write.parquet(f"{folder}/transit_dong_hourly.parquet")
    with pytest.raises(Exception):
        read_declared(spark, folder, "transit_dong_hourly", HOURLY_FACTS).collect()


def test_catalog_tables_are_read_by_name(spark):
    f = facts(spark, [{"admin_dong_code": "z", "hour_at": "2026-07-01 01:00:00", "bus_congestion_avg": 3.0}])
    spark.sql("create database if not exists zonecast_test")
    f.write.mode("overwrite").saveAsTable("zonecast_test.transit_dong_hourly")
    got = read_declared(spark, "zonecast_test", "transit_dong_hourly", HOURLY_FACTS)
    assert got.count() == 1 and got.columns == [x.name for x in HOURLY_FACTS.fields]


def test_table_upsert_is_idempotent_and_order_free(spark):
    rows = [{"admin_dong_code": "z", "hour_at": "2026-07-01 01:00:00", "bus_congestion_avg": v,
             "bus_obs_cnt": 1, "loaded_at": f"2026-07-0{d} 00:00:00"} for v, d in [(3.0, 2), (4.0, 3), (5.0, 1)]]
    table = tempfile.mkdtemp(prefix="zonecast-upsert-") + "/facts"
    for i, r in enumerate([rows[1], rows[0], rows[1], rows[2]]):
        H.upsert_into_table(facts(spark, [r]), table, i)
    state = H.read_current_facts(spark, table).collect()
    assert len(state) == 1 and state[0]["bus_congestion_avg"] == 4.0
