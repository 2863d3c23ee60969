"""Replacements for deleted trips, whole rides, the wide table of bookings, and the lines table held against the feed."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import plain_feed as R
from tests.conftest import assert_matches_sql, duckdb_rows
from tripline.operators.lines import reconcile_lines
from tripline.operators.matching import rebook_deleted_trips
from tripline.operators.retention import passenger_journeys
from tripline.plans import carpool, lines, loads, tables
from tripline.session import new_run_folder
from tripline.sources.tables import read_table
from tripline.specs import BOOKINGS, LINE_BUSINESS_COLUMNS, STEPS, TRIPS

JOBS = {
    "rebook": (carpool.rebook_deleted_trips, carpool.REBOOK_DELETED_TRIPS_SQL),
    "journeys": (carpool.passenger_journeys, carpool.PASSENGER_JOURNEYS_SQL),
    "facts": (tables.write_booking_facts, tables.WRITE_BOOKING_FACTS_SQL),
    "reuse": (carpool.booking_step_reuse, carpool.BOOKING_STEP_REUSE_SQL),
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, request, dataset, job):
    root = request.getfixturevalue(dataset)
    run, sql = JOBS[job]
    assert_matches_sql(run(spark, root), root, sql)


def rows(spark, spec, records):
    """Rows of a model table from dictionaries; columns that are left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in records], spec.schema)


def trip(number, day, seats, deleted=False, arrival="Lyon"):
    created = dt.datetime(2022, 1, 1)
    return {
        "pk_trip_id": number, "departure_display_name": "Paris", "arrival_display_name": arrival, "departure_date": dt.date(2022, 5, day),
        "number_of_seats": seats, "created_at_date": created, "deleted_at_date": created if deleted else None,
    }


def booking(number, trip_id, step, passenger=1, seats=1):
    return {"pk_booking_id": number, "fk_trip_id": trip_id, "fk_step_id": step, "fk_passenger_id": passenger, "number_of_seats": seats}


def test_replacement_needs_room_and_the_same_route(spark):
    # Made-up trips: 1 and 2 are deleted and need three seats and one.
    trips = rows(spark, TRIPS, [
        trip(1, 3, 4, deleted=True), trip(2, 3, 4, deleted=True), trip(3, 3, 4), trip(4, 2, 9), trip(5, 5, 3), trip(6, 4, 9, arrival="Nice"),
        trip(7, 9, 4, deleted=True), trip(8, 3, 4, deleted=True),
    ])
    bookings = rows(spark, BOOKINGS, [
        booking(1, 1, 10, seats=2), booking(2, 1, 10), booking(3, 1, 11), booking(4, 2, 20), booking(5, 3, 30, seats=2), booking(6, 7, 70, seats=None),
    ])
    found = {tuple(r) for r in rebook_deleted_trips(trips, bookings).collect()}
    assert found == {(1, 3, 3, 5, 2), (2, 1, 1, 3, 0), (7, 1, 0, None, None)}


def test_a_step_in_between_splits_a_ride(spark):
    # Made-up steps of one trip, driven in the order 5, 3, 4, 1; step 1 has no position.
    steps = rows(spark, STEPS, [{"pk_step_id": s, "fk_trip_id": 1, "price_per_seat": s} for s in (1, 3, 4, 5)])
    positions = spark.createDataFrame([(5, 1), (3, 4), (3, 4), (4, 9)], "fk_step_id bigint, position int")
    bookings = rows(spark, BOOKINGS, [
        booking(1, 1, 5), booking(2, 1, 3, seats=2), booking(2, 1, 3, seats=2), booking(3, 1, 3), booking(4, 1, 1, seats=None),
        booking(5, 2, 4), booking(6, 1, 99), booking(7, 1, 4, passenger=2), booking(8, 1, 1, passenger=2),
    ])
    found = {tuple(r) for r in passenger_journeys(bookings, steps, positions).collect()}
    assert found == {(1, 1, 5, 3, 2, 3, 3, 14), (1, 1, 1, 1, 1, 1, 0, 0), (1, 2, 4, 1, 2, 2, 1, 5)}


def test_booking_facts_hold_every_booking_and_spare_the_input(spark, odd):
    folder = new_run_folder(spark, "test-facts")
    facts = tables.write_booking_facts(spark, odd, f"{folder}/facts")
    assert facts.count() == read_table(spark, odd, "bookings").select("pk_booking_id").distinct().count()
    with pytest.raises(ValueError):
        tables.write_booking_facts(spark, odd, f"{odd}/bookings.parquet")


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_reconciled_lines_match_python(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, responses = duckdb_rows(root, "SELECT snapshot_date, fetched_at, url, status, body FROM feed_responses")
    told = {}
    for day, fetched_at, url, status, body in responses:
        if R.accepted(status, body):
            for position, (key, value) in enumerate(R.parse_body(body)):
                told[key] = max(told.get(key, ((),)), ((day, fetched_at, url, position), R.fields(value)), key=lambda e: e[0])
    _, table = duckdb_rows(root, f"SELECT pk_line_id, {', '.join(LINE_BUSINESS_COLUMNS)} FROM transit_lines")
    held = {}
    for key, *values in table.elements():
        held.setdefault(key, []).append(values)
    expected = set()
    for key in told.keys() | held.keys():
        if key not in held or key not in told or len(held[key]) > 1:
            expected.add((key, "missing" if key not in held else "retired" if key not in told else "repeated", None))
            continue
        names = [c for c, old, new in zip(LINE_BUSINESS_COLUMNS, held[key][0], told[key][1]) if old != new]
        if names:
            expected.add((key, "changed", ",".join(names)))
    found = lines.reconcile_lines_table(spark, root).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_a_table_just_built_agrees_with_the_feed(spark, odd):
    built = loads.build_lines_table(spark, odd)
    newest = lines.FD.newest_dated_entries(read_table(spark, odd, "feed_responses"))
    assert reconcile_lines(built, newest).count() == 0
