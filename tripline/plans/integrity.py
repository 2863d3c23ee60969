"""Integrity jobs over a folder of the model's tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import integrity as I
from tripline.plans.carpool import LATEST_TRIPS_SQL, PRICED_BOOKINGS_SQL, USERS_WITH_DEFAULTS_SQL
from tripline.sources.tables import read_table


def _read(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def duplicate_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.duplicate_primary_keys(*_read(spark, root, "users", "trips", "steps", "bookings"))


def _dup_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, {key} AS key_value, sum(n) AS n_rows, count(*) AS n_versions
  FROM (SELECT *, count(*) AS n FROM (SELECT * FROM {table}) GROUP BY ALL) GROUP BY {key} HAVING sum(n) >= 2"""


DUPLICATE_PRIMARY_KEYS_SQL = "\nUNION ALL ".join(
    [
        _dup_sql("users", "pk_user_id"),
        _dup_sql("trips", "pk_trip_id"),
        _dup_sql("steps", "pk_step_id"),
        _dup_sql("bookings", "pk_booking_id"),
    ]
)


def orphan_trips(spark: SparkSession, root: str) -> DataFrame:
    return I.orphan_trips(*_read(spark, root, "trips", "users"))


ORPHAN_TRIPS_SQL = """
SELECT DISTINCT pk_trip_id, fk_driver_id FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.pk_user_id = t.fk_driver_id)"""


def orphan_steps(spark: SparkSession, root: str) -> DataFrame:
    return I.orphan_steps(*_read(spark, root, "steps", "trips"))


ORPHAN_STEPS_SQL = """
SELECT DISTINCT pk_step_id, fk_trip_id FROM steps s
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.pk_trip_id = s.fk_trip_id)"""


def orphan_bookings(spark: SparkSession, root: str) -> DataFrame:
    return I.orphan_bookings(*_read(spark, root, "bookings", "trips", "steps", "users"))


ORPHAN_BOOKINGS_SQL = """
WITH f AS (
  SELECT DISTINCT pk_booking_id,
    NOT EXISTS (SELECT 1 FROM trips t WHERE t.pk_trip_id = b.fk_trip_id) AS missing_trip,
    NOT EXISTS (SELECT 1 FROM steps s WHERE s.pk_step_id = b.fk_step_id) AS missing_step,
    NOT EXISTS (SELECT 1 FROM users u WHERE u.pk_user_id = b.fk_passenger_id) AS missing_passenger
  FROM bookings b)
SELECT * FROM f WHERE missing_trip OR missing_step OR missing_passenger"""


def booking_step_trip_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return I.booking_step_trip_mismatch(*_read(spark, root, "bookings", "steps"))


BOOKING_STEP_TRIP_MISMATCH_SQL = """
SELECT DISTINCT b.pk_booking_id, b.fk_trip_id, b.fk_step_id, s.fk_trip_id AS step_trip_id
FROM bookings b JOIN steps s ON s.pk_step_id = b.fk_step_id
WHERE s.fk_trip_id <> b.fk_trip_id"""


def trips_without_steps(spark: SparkSession, root: str) -> DataFrame:
    return I.trips_without_steps(*_read(spark, root, "trips", "steps"))


TRIPS_WITHOUT_STEPS_SQL = f"""
WITH {LATEST_TRIPS_SQL}
SELECT pk_trip_id, deleted_at_date IS NOT NULL AS is_deleted FROM latest_trips t
WHERE NOT EXISTS (SELECT 1 FROM steps s WHERE s.fk_trip_id = t.pk_trip_id)"""


def overbooked_steps(spark: SparkSession, root: str) -> DataFrame:
    return I.overbooked_steps(*_read(spark, root, "bookings", "trips"))


OVERBOOKED_STEPS_SQL = f"""
WITH {LATEST_TRIPS_SQL},
booked AS (SELECT fk_trip_id, fk_step_id, sum(number_of_seats) AS seats_booked
           FROM (SELECT DISTINCT * FROM bookings) GROUP BY ALL)
SELECT b.fk_trip_id, b.fk_step_id, CAST(b.seats_booked AS BIGINT) AS seats_booked, t.number_of_seats
FROM booked b JOIN latest_trips t ON t.pk_trip_id = b.fk_trip_id
WHERE b.seats_booked > t.number_of_seats"""


def booking_total_price(spark: SparkSession, root: str) -> DataFrame:
    return I.booking_total_price(*_read(spark, root, "bookings", "steps"))


BOOKING_TOTAL_PRICE_SQL = f"""
WITH {PRICED_BOOKINGS_SQL}
SELECT pk_booking_id, fk_step_id, number_of_seats, step_price AS price_per_seat, price AS total_price
FROM priced WHERE has_step"""


def booking_price_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return I.booking_price_mismatches(*_read(spark, root, "bookings", "steps"))


BOOKING_PRICE_MISMATCHES_SQL = f"""
WITH {PRICED_BOOKINGS_SQL}
SELECT pk_booking_id, number_of_seats, total_price, price AS expected_total_price
FROM priced WHERE has_step AND total_price IS DISTINCT FROM price"""


def model_required_violations(spark: SparkSession, root: str) -> DataFrame:
    return I.model_required_violations(*_read(spark, root, "users", "trips", "steps", "bookings"))


def _nulls_sql(table: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {table}"
        for c in columns
    )


def _model_required_sql() -> str:
    from tripline.specs import BOOKINGS, STEPS, TRIPS, USERS

    trips_d = "trips_d AS (SELECT * REPLACE (coalesce(last_updated_at_date, created_at_date) AS last_updated_at_date) FROM trips)"
    body = "\nUNION ALL ".join(
        [
            _nulls_sql("users_d", USERS.required).replace("'users_d'", "'users'"),
            _nulls_sql("trips_d", TRIPS.required).replace("'trips_d'", "'trips'"),
            _nulls_sql("steps", STEPS.required),
            _nulls_sql("bookings", BOOKINGS.required),
        ]
    )
    return f"WITH {USERS_WITH_DEFAULTS_SQL}, {trips_d}\n{body}"


MODEL_REQUIRED_VIOLATIONS_SQL = _model_required_sql()


def invalid_geo_points(spark: SparkSession, root: str) -> DataFrame:
    return I.invalid_geo_points(*_read(spark, root, "trips", "steps"))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return I.integrity_report(*_read(spark, root, "users", "trips", "steps", "bookings"))


INTEGRITY_REPORT_SQL = f"""
WITH dups AS ({DUPLICATE_PRIMARY_KEYS_SQL}),
ob AS ({ORPHAN_BOOKINGS_SQL})
SELECT 'duplicate_users' AS rule, (SELECT count(*) FROM dups WHERE table_name = 'users') AS violations
UNION ALL SELECT 'duplicate_trips', (SELECT count(*) FROM dups WHERE table_name = 'trips')
UNION ALL SELECT 'duplicate_steps', (SELECT count(*) FROM dups WHERE table_name = 'steps')
UNION ALL SELECT 'duplicate_bookings', (SELECT count(*) FROM dups WHERE table_name = 'bookings')
UNION ALL SELECT 'orphan_trips', (SELECT count(*) FROM ({ORPHAN_TRIPS_SQL}))
UNION ALL SELECT 'orphan_steps', (SELECT count(*) FROM ({ORPHAN_STEPS_SQL}))
UNION ALL SELECT 'bookings_missing_trip', (SELECT count(*) FROM ob WHERE missing_trip)
UNION ALL SELECT 'bookings_missing_step', (SELECT count(*) FROM ob WHERE missing_step)
UNION ALL SELECT 'bookings_missing_passenger', (SELECT count(*) FROM ob WHERE missing_passenger)
UNION ALL SELECT 'booking_step_trip_mismatch', (SELECT count(*) FROM ({BOOKING_STEP_TRIP_MISMATCH_SQL}))
UNION ALL SELECT 'trips_without_steps', (SELECT count(*) FROM ({TRIPS_WITHOUT_STEPS_SQL}))
UNION ALL SELECT 'overbooked_steps', (SELECT count(*) FROM ({OVERBOOKED_STEPS_SQL}))
UNION ALL SELECT 'booking_price_mismatches', (SELECT count(*) FROM ({BOOKING_PRICE_MISMATCHES_SQL}))"""
