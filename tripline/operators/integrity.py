"""Checks of the model's documented rules.

Each check returns the offending rows, so a team can inspect them, and
``integrity_report`` counts them all in one table.  Existence tests are
anti-joins against the distinct keys of the parent table; every check reads
each table at most once per rule and never gathers a key's rows in one place
beyond what a grouped count needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions.geo import geo_point
from tripline.operators.bookings import priced_bookings, step_prices
from tripline.operators.versions import apply_trip_defaults, apply_user_defaults, latest_trip_version
from tripline.specs import BOOKINGS, STEPS, TRIPS, USERS


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows, with row and distinct-row counts.

    Keys are counted first, which reads the key column alone; whole rows are
    compared only for the keys that occur twice or more.
    """
    repeated = repeated_keys(df, key)
    own = F.col(key).eqNullSafe(F.col("_key"))
    rows = df.join(repeated.select(F.col("key_value").alias("_key")), own, "left_semi").distinct()
    versions = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("n_versions"))
    return repeated.join(versions, F.col("key_value").eqNullSafe(F.col("_key"))).select(
        F.lit(table_name).alias("table_name"), "key_value", "n_rows", "n_versions"
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``key_value, n_rows`` of keys held by two or more rows."""
    return df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows >= 2")


def duplicate_primary_keys(users: DataFrame, trips: DataFrame, steps: DataFrame, bookings: DataFrame) -> DataFrame:
    parts = [
        duplicate_keys(users, "pk_user_id", "users"),
        duplicate_keys(trips, "pk_trip_id", "trips"),
        duplicate_keys(steps, "pk_step_id", "steps"),
        duplicate_keys(bookings, "pk_booking_id", "bookings"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(F.col(column).alias(alias)).distinct()


def orphan_trips(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Trips whose driver is in no users row (any version, deleted or not)."""
    return (
        trips.select("pk_trip_id", "fk_driver_id")
        .distinct()
        .join(_keys(users, "pk_user_id", "fk_driver_id"), "fk_driver_id", "left_anti")
        .select("pk_trip_id", "fk_driver_id")
    )


def orphan_steps(steps: DataFrame, trips: DataFrame) -> DataFrame:
    return (
        steps.select("pk_step_id", "fk_trip_id")
        .distinct()
        .join(_keys(trips, "pk_trip_id", "fk_trip_id"), "fk_trip_id", "left_anti")
        .select("pk_step_id", "fk_trip_id")
    )


def orphan_bookings(bookings: DataFrame, trips: DataFrame, steps: DataFrame, users: DataFrame) -> DataFrame:
    """Bookings with an unresolved trip, step or passenger, one flag per foreign key.

    The missing parent keys are found first from the distinct referenced keys,
    then flagged back onto bookings, so the heavy side of each join is the set of
    distinct foreign keys rather than the bookings themselves.
    """
    refs = bookings.select("pk_booking_id", "fk_trip_id", "fk_step_id", "fk_passenger_id").distinct()

    def missing(ref: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
        return (
            refs.select(ref)
            .distinct()
            .join(_keys(parent, parent_key, ref), ref, "left_anti")
            .withColumn(flag, F.lit(True))
        )

    flagged = (
        refs.join(missing("fk_trip_id", trips, "pk_trip_id", "missing_trip"), "fk_trip_id", "left")
        .join(missing("fk_step_id", steps, "pk_step_id", "missing_step"), "fk_step_id", "left")
        .join(missing("fk_passenger_id", users, "pk_user_id", "missing_passenger"), "fk_passenger_id", "left")
    )
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("missing_trip", "missing_step", "missing_passenger")]
    return flagged.select("pk_booking_id", *flags).where(
        F.col("missing_trip") | F.col("missing_step") | F.col("missing_passenger")
    )


def booking_step_trip_mismatch(bookings: DataFrame, steps: DataFrame) -> DataFrame:
    """Bookings whose step exists but belongs to another trip."""
    return (
        bookings.select("pk_booking_id", "fk_trip_id", "fk_step_id")
        .distinct()
        .join(step_prices(steps).select("fk_step_id", "step_trip_id"), "fk_step_id", "inner")
        .where(F.col("step_trip_id") != F.col("fk_trip_id"))
        .select("pk_booking_id", "fk_trip_id", "fk_step_id", "step_trip_id")
        .distinct()
    )


def trips_without_steps(trips: DataFrame, steps: DataFrame) -> DataFrame:
    stepless = (
        trips.select("pk_trip_id")
        .distinct()
        .join(_keys(steps, "fk_trip_id", "pk_trip_id"), "pk_trip_id", "left_anti")
    )
    deleted = latest_trip_version(trips).select(
        "pk_trip_id", F.col("deleted_at_date").isNotNull().alias("is_deleted")
    )
    return stepless.join(deleted, "pk_trip_id", "inner")


def overbooked_steps(bookings: DataFrame, trips: DataFrame) -> DataFrame:
    """Steps whose booked seats exceed the seats their trip offers (newest trip version)."""
    booked = (
        bookings.dropDuplicates(["pk_booking_id"])
        .groupBy("fk_trip_id", "fk_step_id")
        .agg(F.sum("number_of_seats").alias("seats_booked"))
    )
    seats = latest_trip_version(trips).select(F.col("pk_trip_id").alias("fk_trip_id"), "number_of_seats")
    return (
        booked.join(seats, "fk_trip_id", "inner")
        .where(F.col("seats_booked") > F.col("number_of_seats"))
        .select("fk_trip_id", "fk_step_id", "seats_booked", "number_of_seats")
    )


def booking_total_price(bookings: DataFrame, steps: DataFrame) -> DataFrame:
    """Each booking's documented total: its step's seat price times its seats."""
    return priced_bookings(bookings, steps).select(
        "pk_booking_id",
        "fk_step_id",
        "number_of_seats",
        F.col("step_price_per_seat").alias("price_per_seat"),
        F.col("expected_total_price").alias("total_price"),
    )


def booking_price_mismatches(bookings: DataFrame, steps: DataFrame) -> DataFrame:
    return (
        priced_bookings(bookings, steps)
        .where(~F.col("total_price").eqNullSafe(F.col("expected_total_price")))
        .select("pk_booking_id", "number_of_seats", "total_price", "expected_total_price")
    )


def null_counts(df: DataFrame, table_name: str, columns) -> DataFrame:
    """NULLs per column in one pass, one output row per column (zeros included)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    ).alias("s")
    return counts.select(stacked).select(F.lit(table_name).alias("table_name"), "s.column_name", "s.null_rows")


def model_required_violations(users: DataFrame, trips: DataFrame, steps: DataFrame, bookings: DataFrame) -> DataFrame:
    parts = [
        null_counts(apply_user_defaults(users), "users", USERS.required),
        null_counts(apply_trip_defaults(trips), "trips", TRIPS.required),
        null_counts(steps, "steps", STEPS.required),
        null_counts(bookings, "bookings", BOOKINGS.required),
    ]
    return reduce(DataFrame.unionByName, parts)


def invalid_geo_points(trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Coordinates that are not a valid GeoJSON point (latitude first), NULL included."""
    parts = []
    for table_name, df, key in (("trips", trips, "pk_trip_id"), ("steps", steps, "pk_step_id")):
        for column in ("departure_gps_coordinate", "arrival_gps_coordinate"):
            parts.append(
                df.select(
                    F.lit(table_name).alias("table_name"),
                    F.col(key).alias("record_id"),
                    F.lit(column).alias("column_name"),
                    F.col(column).alias("value"),
                )
            )
    # Validate before de-duplicating: only the (few) invalid values reach the shuffle.
    values = reduce(DataFrame.unionByName, parts)
    return values.where(geo_point(F.col("value")).isNull()).distinct()


INTEGRITY_RULES = (
    "duplicate_users",
    "duplicate_trips",
    "duplicate_steps",
    "duplicate_bookings",
    "orphan_trips",
    "orphan_steps",
    "bookings_missing_trip",
    "bookings_missing_step",
    "bookings_missing_passenger",
    "booking_step_trip_mismatch",
    "trips_without_steps",
    "overbooked_steps",
    "booking_price_mismatches",
)


def booking_facts(bookings: DataFrame, trips: DataFrame, steps: DataFrame, users: DataFrame) -> DataFrame:
    """Each booking once, with what the integrity rules need to know about its references.

    One pass over bookings: the step (its trip and price) and the existence of
    the trip and the passenger are joined on, each parent side reduced to its
    distinct keys first.
    """
    trip_keys = _keys(trips, "pk_trip_id", "fk_trip_id").withColumn("_trip", F.lit(True))
    user_keys = _keys(users, "pk_user_id", "fk_passenger_id").withColumn("_passenger", F.lit(True))
    return (
        bookings.dropDuplicates(["pk_booking_id"])
        .join(step_prices(steps), "fk_step_id", "left")
        .join(trip_keys, "fk_trip_id", "left")
        .join(user_keys, "fk_passenger_id", "left")
        .select(
            "pk_booking_id",
            "fk_trip_id",
            "fk_step_id",
            "number_of_seats",
            "total_price",
            "step_trip_id",
            F.col("_trip").isNull().alias("missing_trip"),
            F.col("step_trip_id").isNull().alias("missing_step"),
            F.col("_passenger").isNull().alias("missing_passenger"),
            (F.col("step_price_per_seat") * F.col("number_of_seats")).alias("expected_total_price"),
        )
    )


def integrity_report(users: DataFrame, trips: DataFrame, steps: DataFrame, bookings: DataFrame) -> DataFrame:
    """Violations per documented rule, all thirteen rules, zeros included.

    The five booking rules come from one aggregate over ``booking_facts``, so
    bookings, the largest table, are read and shuffled once for all of them.
    """

    def count(rule: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")

    facts = booking_facts(bookings, trips, steps, users)
    has_step = ~F.col("missing_step")
    booking_counts = facts.agg(
        F.count_if(F.col("missing_trip")).alias("bookings_missing_trip"),
        F.count_if(F.col("missing_step")).alias("bookings_missing_step"),
        F.count_if(F.col("missing_passenger")).alias("bookings_missing_passenger"),
        F.count_if(has_step & (F.col("step_trip_id") != F.col("fk_trip_id"))).alias("booking_step_trip_mismatch"),
        F.count_if(has_step & ~F.col("total_price").eqNullSafe(F.col("expected_total_price"))).alias(
            "booking_price_mismatches"
        ),
    )
    booking_rules = ("bookings_missing_trip", "bookings_missing_step", "bookings_missing_passenger",
                     "booking_step_trip_mismatch", "booking_price_mismatches")
    stacked = booking_counts.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in booking_rules]))
        .alias("r")
    ).select("r.rule", "r.violations")

    parts = [
        count("duplicate_users", repeated_keys(users, "pk_user_id")),
        count("duplicate_trips", repeated_keys(trips, "pk_trip_id")),
        count("duplicate_steps", repeated_keys(steps, "pk_step_id")),
        count("duplicate_bookings", repeated_keys(bookings, "pk_booking_id")),
        stacked,
        count("orphan_trips", orphan_trips(trips, users)),
        count("orphan_steps", orphan_steps(steps, trips)),
        count("trips_without_steps", trips_without_steps(trips, steps)),
        count("overbooked_steps", overbooked_steps(bookings, trips)),
    ]
    found = reduce(DataFrame.unionByName, parts)
    rules = users.sparkSession.createDataFrame([(r,) for r in INTEGRITY_RULES], "rule string")
    return rules.join(found, "rule", "left").select(
        "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )
