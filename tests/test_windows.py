"""Edges of the month windows and the top-country tie-break, on made-up trips."""

from __future__ import annotations

import datetime as dt

from tripline.operators import analytics as A
from tripline.specs import TRIPS


def trips(spark, rows):
    """Trips with only id, country, creation and deletion set; the rest is filler."""
    full = []
    for i, (country, created, deleted) in enumerate(rows):
        full.append(
            (i, 1, "x", country, "{}", dt.date(2024, 1, 1), "10:00:00", "y", country, "{}", "fastest", 3,
             True, 10, False, False, None, created, created, deleted)
        )
    return spark.createDataFrame(full, TRIPS.schema)


def count(df):
    return df.first()["num_trips"]


def test_rolling_month_edges(spark):
    as_of = dt.date(2024, 3, 31)
    df = trips(spark, [
        ("A", dt.datetime(2024, 3, 31, 0, 0, 0), None),   # as_of midnight: in
        ("A", dt.datetime(2024, 3, 31, 0, 0, 1), None),   # one second later: out
        ("A", dt.datetime(2024, 2, 29, 0, 0, 0), None),   # clamped start: in
        ("A", dt.datetime(2024, 2, 28, 23, 59, 59), None),  # before the start: out
        ("A", dt.datetime(2024, 3, 10), dt.datetime(2024, 5, 1)),  # deleted later: still excluded
    ])
    assert count(A.trips_rolling_month(df, as_of)) == 2


def test_calendar_month_closed_and_open(spark):
    as_of = dt.date(2024, 3, 15)
    df = trips(spark, [
        ("A", dt.datetime(2024, 2, 1), None),
        ("A", dt.datetime(2024, 2, 29, 23, 59, 59), None),
        ("A", dt.datetime(2024, 3, 1), None),   # first instant of as_of's month
        ("A", dt.datetime(2024, 1, 31, 23, 59, 59), None),
        ("A", dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 11)),
    ])
    assert count(A.trips_calendar_month(df, as_of)) == 3
    assert count(A.trips_calendar_month(df, as_of, closed=False)) == 2
    assert count(A.trips_calendar_month(df, as_of, include_deleted=True)) == 4


def test_empty_window(spark):
    df = trips(spark, [("A", dt.datetime(2020, 1, 1), None)])
    assert count(A.trips_rolling_month(df, dt.date(2024, 3, 31))) == 0
    assert A.top_country_rolling_month(df, dt.date(2024, 3, 31)).count() == 0


def test_top_country_ties_and_case(spark):
    at = dt.datetime(2024, 3, 20)
    df = trips(spark, [("france", at, None), ("France", at, None), ("France ", at, None), ("Belgium", at, None),
                       ("Belgium", at, None), ("France", at, None), ("Zambia", at, dt.datetime(2024, 3, 21))])
    top = [tuple(r) for r in A.top_country_rolling_month(df, dt.date(2024, 3, 31), k=3).collect()]
    assert top == [("Belgium", 2), ("France", 2), ("France ", 1)]


def test_apply_defaults_fills_nulls_and_adds_absent_columns(spark):
    from pyspark.sql import functions as F

    from tripline.operators.versions import apply_defaults

    df = spark.createDataFrame([(1, None), (2, 5)], "id int, level bigint")
    out = apply_defaults(df, {"level": 2, "load_timestamp": F.lit(dt.datetime(2023, 1, 1))})
    assert [tuple(r) for r in out.orderBy("id").collect()] == [
        (1, 2, dt.datetime(2023, 1, 1)),
        (2, 5, dt.datetime(2023, 1, 1)),
    ]


def test_geo_point_axis_order(spark):
    from pyspark.sql import functions as F

    from tripline.functions.geo import geo_point

    # A made-up point in standard GeoJSON order: longitude first.
    df = spark.createDataFrame([('{"type":"Point","coordinates":[151.2,-33.9]}',)], "t string")
    lat_first, lon_first = df.select(geo_point(F.col("t")), geo_point(F.col("t"), lat_first=False)).first()
    assert lat_first is None
    assert (lon_first["lat"], lon_first["lon"]) == (-33.9, 151.2)
