"""Inputs that must be refused, replaced or split: made-up bodies, points, dates and hot keys."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripline.functions.geo import geo_point
from tripline.operators import feed as FD
from tripline.operators.graph import connected_components, pagerank
from tripline.operators.merge import timestamp_column
from tripline.operators.models import booking_demand_forecast
from tripline.operators.storage import write_clustered
from tripline.plans import carpool, integrity, loads
from tripline.session import new_run_folder
from tripline.specs import FEED_RESPONSES
from tripline.streaming.runner import latest_by_key

DAY = dt.date(2022, 12, 20)
ENTRY = '{"DataOwnerCode":"A","LinePlanningNumber":"1","LineDirection":1}'


def responses(spark, rows):
    at = dt.datetime(2022, 12, 20, 5)
    return spark.createDataFrame([(f"u{i}", status, body, at, day) for i, (status, body, day) in enumerate(rows)], FEED_RESPONSES.schema)


@pytest.mark.parametrize(
    "status, body, accepted",
    [
        (200, f'{{"A_1_1":{ENTRY}}}', True),
        (200, f' {{"A_1_1":{ENTRY}}} \n', True),
        (200, "{}", True),
        (200, '{"A_1_1":{"DataOwnerCode":"A","DataOwnerCode":"B","LinePlanningNumber":"1","LineDirection":"1"}}', True),
        (200, f'{{"A_1_1":{ENTRY}}} junk', False),
        (200, f'{{"A_1_1":{ENTRY}}}{{"A_1_1":{ENTRY}}}', False),
        (200, f'{{"A_1_1":{ENTRY}}},{{"A_1_1":{ENTRY}}}', False),
        (200, f'{{"A_1_1":{ENTRY}}}'.replace('"', "'"), False),
        (200, f'[{{"A_1_1":{ENTRY}}}]', False),
        (200, f'{{"A_1_1":{ENTRY}}}'.replace("LineDirection\":1", 'LineDirection":"1\\n"'), False),
        (200, None, False),
        (None, f'{{"A_1_1":{ENTRY}}}', False),
    ],
)
def test_only_whole_json_objects_are_accepted(spark, status, body, accepted):
    row = FD.with_entries(responses(spark, [(status, body, DAY)])).select("accepted", "reject_reason").first()
    assert row["accepted"] == accepted and (row["reject_reason"] is None) == accepted


def test_points_end_where_their_object_ends(spark):
    point = '{"type":"Point","coordinates":[48.5, 2.25]}'
    texts = [point, f" {point} ", f"{point} x", f"{point}{point}", f"{point},{point}", point.replace('"', "'"), None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(geo_point(F.col("t")).alias("p")).collect()
    assert [r["p"] and tuple(r["p"]) for r in rows] == [(48.5, 2.25)] * 2 + [None] * 5


def test_run_time_is_utc_whatever_the_local_zone(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        at = timestamp_column(dt.datetime(2022, 12, 21))
        assert spark.range(1).select(at.cast("string")).first()[0] == "2022-12-21 00:00:00"
    finally:
        os.environ["TZ"] = before or "UTC"
        time.tzset()


def test_a_date_without_accepted_responses_ends_empty(spark):
    out = f"{new_run_folder(spark, 'test-batches')}/lines"
    other = DAY + dt.timedelta(days=1)
    good, bad = f'{{"A_1_1":{ENTRY}}}', "<html>"
    loads.write_snapshot_batches(responses(spark, [(200, bad, DAY)]), out)
    assert loads.read_snapshot_batches(spark, out).count() == 0
    loads.write_snapshot_batches(responses(spark, [(200, good, DAY), (200, good, other)]), out)
    loads.write_snapshot_batches(responses(spark, [(500, good, DAY)]), out)
    assert [r["snapshot_date"] for r in loads.read_snapshot_batches(spark, out).collect()] == [other]
    counts = spark.read.parquet(f"{out}_row_counts")
    assert {r["snapshot_date"]: r["rows_written"] for r in counts.collect()} == {DAY: 0, other: 1}


def test_a_damaged_sink_is_an_error(spark):
    sink = new_run_folder(spark, "test-sink")
    schema = spark.createDataFrame([], "k int, v int").schema
    assert latest_by_key(spark, sink, schema, ["k"]).count() == 0
    spark.createDataFrame([("not parquet",)], "t string").write.text(f"{sink}/batch_id=0")
    with pytest.raises(Exception):
        latest_by_key(spark, sink, schema, ["k"]).collect()


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iterations=2)


def test_components_around_one_busy_node(spark):
    edges = spark.range(1, 2000).selectExpr("id as src", "if(id % 10 < 7, 0, id - 1) as dst")
    assert connected_components(edges).select("component").distinct().count() == 1


def test_equal_cluster_keys_spread_over_files(spark):
    out = f"{new_run_folder(spark, 'test-layout')}/t"
    df = spark.range(4000).selectExpr("id", "'FR' as country").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustered(df, out, ["country"], spread_by=["id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sizes = [r["count"] for r in spark.read.parquet(out).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1500


def test_reports_read_only_their_columns(spark, sf0001):
    for report in (carpool.departure_hour_profile, carpool.driver_activity, carpool.revenue_by_country_month):
        plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "additional_information" not in plan and "departure_display_name" not in plan
    report = integrity.integrity_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "minibio" not in report and "additional_information" not in report


def test_forecast_follows_a_hand_computed_trend(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet").limit(1)
    month = lambda n: dt.datetime(2022, n, 5)
    # Bookings per month of departure: 2, none, 6. The newest trip is of April, so the trend runs over January to March.
    made = [(1, 1), (2, 3), (3, 4)]
    rows = [trips.withColumns({"pk_trip_id": F.lit(i).cast("long"), "departure_country": F.lit("FR"), "departure_date": F.lit(month(n)).cast("date"), "created_at_date": F.lit(month(n))}) for i, n in made]
    table = rows[0].union(rows[1]).union(rows[2])
    bookings = spark.createDataFrame([(b, 1 if b < 2 else 2, 9, 9, 1, 5) for b in range(8)], "pk_booking_id long, fk_trip_id long, fk_step_id long, fk_passenger_id long, number_of_seats long, total_price long")
    row = booking_demand_forecast(table, bookings).first()
    # Least squares through (-2, 2), (-1, 0), (0, 6): slope 2, at 0 it is 14/3, two months on 26/3.
    assert (row["months_observed"], row["month"]) == (3, dt.date(2022, 5, 1))
    assert row["forecast_bookings"] == pytest.approx(26 / 3) and row["mean_bookings"] == pytest.approx(8 / 3)


def test_trip_coordinates_equal_the_json(spark, sf0001):
    trips = {r["pk_trip_id"]: r for r in carpool.parse_trip_coordinates(spark, sf0001).collect()}
    raw = spark.read.parquet(f"{sf0001}/trips.parquet").where("departure_gps_coordinate like '{%Point%[%,%]%'").collect()
    versions = {}
    for r in raw:
        versions.setdefault(r["pk_trip_id"], set()).add(tuple(json.loads(r["departure_gps_coordinate"])["coordinates"]))
    single = {k: next(iter(v)) for k, v in versions.items() if len(v) == 1 and len(next(iter(v))) == 2}
    columns = carpool.parse_trip_coordinates(spark, sf0001).columns
    lat, lon = (next(c for c in columns if c.startswith("dep") and part in c) for part in ("lat", "lon"))
    checked = [(trips[k][lat], trips[k][lon]) == v for k, v in single.items() if trips[k][lat] is not None]
    assert len(checked) > 50 and all(checked)


def test_price_per_km_from_parsed_points(spark, sf0001):
    live = {r["pk_trip_id"]: r for r in carpool.latest_trip_version(spark, sf0001).where("deleted_at_date is null").collect()}
    prices = defaultdict(list)
    for r in carpool.parse_trip_coordinates(spark, sf0001).collect():
        a, b, c, d = (r[name] for name in ("departure_lat", "departure_lon", "arrival_lat", "arrival_lon"))
        if r["pk_trip_id"] not in live or None in (a, b, c, d):
            continue
        a, b, c, d = map(math.radians, (a, b, c, d))
        angle = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        if km := 2 * 6371 * math.asin(math.sqrt(angle)):
            trip = live[r["pk_trip_id"]]
            prices[trip["departure_country"]].append(trip["price_per_seat"] / km)
    got = {r["departure_country"]: (r["trips"], r["avg_price_per_km"]) for r in carpool.price_per_km_by_country(spark, sf0001).collect()}
    assert got == {country: (len(p), pytest.approx(sum(p) / len(p))) for country, p in prices.items()}


def test_step_coordinates_equal_the_json(spark, sf0001):
    raw = {r["pk_step_id"]: r for r in spark.read.parquet(f"{sf0001}/steps.parquet").collect()}
    rows = carpool.parse_step_coordinates(spark, sf0001).collect()
    assert len(rows) == len(raw)
    for r in rows:
        for end in ("departure", "arrival"):
            try:
                point = json.loads(raw[r["pk_step_id"]][f"{end}_gps_coordinate"])["coordinates"] or [None, None]
            except (TypeError, ValueError):
                point = [None, None]
            assert [r[f"{end}_lat"], r[f"{end}_lon"]] == point
