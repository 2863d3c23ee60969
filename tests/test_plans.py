"""Physical plans: no Python in the data path, filters reach the scan, aggregates combine map-side, skew is absorbed."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tripline.operators.analytics import passenger_activity, trip_occupancy
from tripline.plans import carpool, integrity, lines, loads, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_no_python_in_query_plans(spark, sf0001):
    jobs = [
        carpool.driver_activity, carpool.passenger_activity, carpool.trip_distance_km, carpool.top_routes,
        carpool.signup_to_first_trip, integrity.integrity_report, integrity.invalid_geo_points,
        lines.project_line_fields, lines.feed_quality_by_date, lines.line_history_scd2,
    ]
    for job in jobs:
        plan = physical(job(spark, sf0001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_month_bounds_reach_the_scan(spark, sf001):
    plan = physical(carpool.trips_calendar_month(spark, sf001, as_of="2022-06-15"))
    assert "GreaterThanOrEqual(created_at_date,2022-05-01" in plan
    assert "LessThanOrEqual(created_at_date,2022-06-01" in plan
    assert "IsNull(deleted_at_date)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(carpool.publications_by_country(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<departure_country:string,deleted_at_date:timestamp>"


def test_latest_version_combines_before_the_shuffle(spark, sf001):
    plan = physical(carpool.latest_trip_version(spark, sf001))
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(pk_trip_id")


def test_backfill_prunes_snapshot_dates(spark, sf001):
    df = loads.read_table(spark, sf001, "line_snapshots").where(F.col("snapshot_date") >= F.lit(dt.date(2022, 12, 26)))
    assert "GreaterThanOrEqual(snapshot_date,2022-12-26)" in physical(df)


def test_hot_passenger_is_summed_exactly(spark):
    # Made-up bookings: passenger 7 holds a third of all rows, on one step.
    rows = []
    for i in range(3000):
        passenger = 7 if i % 3 == 0 else 100 + i % 50
        step = 1 if passenger == 7 else 2 + i % 20
        rows.append((i, 10 + step // 4, step, passenger, 1 + i % 2, None))
    rows += rows[:10]  # exact repeats
    bookings = spark.createDataFrame(
        rows, "pk_booking_id bigint, fk_trip_id bigint, fk_step_id bigint, fk_passenger_id bigint, "
        "number_of_seats bigint, total_price bigint"
    )
    steps = spark.createDataFrame([(s, 10 + s // 4, "", "", 3 + s) for s in range(1, 22)],
                                  "pk_step_id bigint, fk_trip_id bigint, departure_gps_coordinate string, "
                                  "arrival_gps_coordinate string, price_per_seat bigint")
    got = {r["fk_passenger_id"]: tuple(r)[1:] for r in passenger_activity(bookings, steps).collect()}
    expected = {}
    unique = {r[0]: r for r in rows}
    per = Counter()
    for pk, trip, step, passenger, seats, _ in unique.values():
        b, trips, s, spend = expected.get(passenger, (0, set(), 0, 0))
        expected[passenger] = (b + 1, trips | {trip}, s + seats, spend + seats * (3 + step))
        per[passenger] += 1
    assert per[7] == 1000
    assert got == {p: (b, len(t), s, sp) for p, (b, t, s, sp) in expected.items()}


def test_bucketed_tables_meet_without_a_shuffle(spark, odd):
    spark.sql("CREATE DATABASE IF NOT EXISTS by_trip")
    stored = tables.store_trip_buckets(spark, odd, "by_trip", buckets=8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        occupancy = trip_occupancy(stored["trips"], stored["bookings"])
        assert "Exchange" not in physical(occupancy)
        assert spark_rows(occupancy) == spark_rows(carpool.trip_occupancy(spark, odd))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql("DROP DATABASE by_trip CASCADE")
