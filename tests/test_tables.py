"""Stored tables: contents equal their definitions, layouts are as documented."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, spark_rows
from tripline.operators.versions import apply_trip_defaults, latest_trip_version, latest_user_version
from tripline.plans import tables as TB
from tripline.session import new_run_folder
from tripline.sources.tables import read_table


def test_users_table(spark, odd):
    out = f"{new_run_folder(spark, 'test-users')}/users"
    stored = TB.write_users_table(spark, odd, output=out)
    assert spark_rows(stored) == spark_rows(latest_user_version(read_table(spark, odd, "users")))
    raw = spark.read.parquet(out)
    assert raw.where(F.col("created_day") != F.to_date("created_at_date")).count() == 0


def test_trips_table(spark, odd):
    out = f"{new_run_folder(spark, 'test-trips')}/trips"
    stored = TB.write_trips_table(spark, odd, output=out)
    expected = apply_trip_defaults(latest_trip_version(read_table(spark, odd, "trips")))
    assert spark_rows(stored) == spark_rows(expected)
    assert stored.count() == stored.select("pk_trip_id").distinct().count()


def test_steps_and_bookings_tables(spark, odd):
    assert_matches_sql(TB.write_steps_table(spark, odd), odd, TB.WRITE_STEPS_TABLE_SQL)
    assert_matches_sql(TB.write_bookings_table(spark, odd), odd, TB.WRITE_BOOKINGS_TABLE_SQL)


def test_files_are_sorted_by_trip(spark, sf001):
    out = f"{new_run_folder(spark, 'test-bookings')}/bookings"
    TB.write_bookings_table(spark, sf001, output=out)
    per_file = (
        spark.read.parquet(out)
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("fk_trip_id").alias("lo"), F.max("fk_trip_id").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    for a, b in zip(per_file, per_file[1:]):
        assert a["hi"] <= b["lo"]
