"""Integrity checks against SQL, and GeoJSON parsing against a plain-Python reading."""

from __future__ import annotations

import json
import math

import pytest

from tests.conftest import assert_matches_sql, duckdb_rows
from tripline.plans import carpool as C
from tripline.plans import integrity as I

CASES = [
    (I.duplicate_primary_keys, I.DUPLICATE_PRIMARY_KEYS_SQL),
    (I.orphan_trips, I.ORPHAN_TRIPS_SQL),
    (I.orphan_steps, I.ORPHAN_STEPS_SQL),
    (I.orphan_bookings, I.ORPHAN_BOOKINGS_SQL),
    (I.booking_step_trip_mismatch, I.BOOKING_STEP_TRIP_MISMATCH_SQL),
    (I.trips_without_steps, I.TRIPS_WITHOUT_STEPS_SQL),
    (I.overbooked_steps, I.OVERBOOKED_STEPS_SQL),
    (I.booking_total_price, I.BOOKING_TOTAL_PRICE_SQL),
    (I.booking_price_mismatches, I.BOOKING_PRICE_MISMATCHES_SQL),
    (I.model_required_violations, I.MODEL_REQUIRED_VIOLATIONS_SQL),
    (I.integrity_report, I.INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_check_matches_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, root), root, sql)


def python_point(text):
    """Brute-force reading of a latitude-first GeoJSON point."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, dict) or v.get("type") != "Point":
        return None
    c = v.get("coordinates")
    if not isinstance(c, list) or len(c) != 2:
        return None
    if not all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in c):
        return None
    lat, lon = float(c[0]), float(c[1])
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return None
    return lat, lon


def test_geo_points_match_python(spark, odd):
    _, rows = duckdb_rows(odd, "SELECT DISTINCT departure_gps_coordinate FROM trips UNION SELECT DISTINCT arrival_gps_coordinate FROM steps")
    texts = [r[0] for r in rows] + [
        # made-up edge cases for the parser
        '{"type":"Point","coordinates":[91, 0]}',
        '{"type":"Point","coordinates":["1", 2]}',
        '{"type":"Point","coordinates":[1, 2, 3]}',
        '{"type":"Point","coordinates":[]}',
        "POINT(1 2)",
        '{ "coordinates" : [ -33.5 , 151.25 ] , "type" : "Point", "extra": 1 }',
        '{"type":"point","coordinates":[1, 2]}',
        '{"type":"Point","coordinates":[true, 2]}',
    ]
    from pyspark.sql import functions as F

    from tripline.functions.geo import geo_point

    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", geo_point(F.col("t")).alias("p"))
    for t, p in df.collect():
        expected = python_point(t)
        got = None if p is None else (p["lat"], p["lon"])
        assert (expected is None) == (got is None), t
        if expected:
            assert math.isclose(expected[0], got[0]) and math.isclose(expected[1], got[1]), t


def test_invalid_geo_points_cover_python_reading(spark, odd):
    got = {tuple(r) for r in I.invalid_geo_points(spark, odd).collect()}
    _, rows = duckdb_rows(
        odd,
        """SELECT DISTINCT 'trips', pk_trip_id, 'departure_gps_coordinate', departure_gps_coordinate FROM trips
           UNION SELECT DISTINCT 'trips', pk_trip_id, 'arrival_gps_coordinate', arrival_gps_coordinate FROM trips
           UNION SELECT DISTINCT 'steps', pk_step_id, 'departure_gps_coordinate', departure_gps_coordinate FROM steps
           UNION SELECT DISTINCT 'steps', pk_step_id, 'arrival_gps_coordinate', arrival_gps_coordinate FROM steps""",
    )
    expected = {r for r in rows if python_point(r[3]) is None}
    assert got == expected


def test_trip_distance_is_haversine(spark, sf001):
    rows = C.trip_distance_km(spark, sf001).join(C.parse_trip_coordinates(spark, sf001), "pk_trip_id").collect()
    assert rows
    for r in rows:
        if r["departure_lat"] is None or r["arrival_lat"] is None:
            assert r["distance_km"] is None
            continue
        p1, p2 = math.radians(r["departure_lat"]), math.radians(r["arrival_lat"])
        dl = math.radians(r["arrival_lon"] - r["departure_lon"])
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        assert math.isclose(r["distance_km"], 2 * 6371.0 * math.asin(math.sqrt(a)), rel_tol=1e-9, abs_tol=1e-9)
