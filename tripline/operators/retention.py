"""Whether drivers come back, and how passengers and seats move along the steps of a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.bookings import unique_bookings, unique_steps
from tripline.operators.versions import latest_trip_version


def driver_retention_cohorts(trips: DataFrame) -> DataFrame:
    """Per month of a first trip and per month since: drivers, and how many of them published again.

    Months in which nobody of a cohort publishes appear with 0, up to the month
    of the newest trip.
    """
    published = latest_trip_version(trips).where("fk_driver_id is not null and created_at_date is not null")
    active = published.select("fk_driver_id", F.to_date(F.trunc("created_at_date", "MM")).alias("month")).distinct()
    first = active.groupBy("fk_driver_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = (
        active.join(first, "fk_driver_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_drivers"))
    )
    newest = active.select(F.max("month")).scalar()
    cohorts = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("drivers"))
    last = F.months_between(newest, F.col("cohort_month")).cast("int")
    every = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), last)))
    active_drivers = F.coalesce("active_drivers", F.lit(0))
    return every.join(counted, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "drivers", active_drivers.alias("active_drivers"),
        (active_drivers / F.col("drivers")).alias("retention"),
    )


def numbered_steps(steps: DataFrame, positions: DataFrame) -> DataFrame:
    """Every step once, with its ``step_number`` in the driving order of its trip; steps without a position come last."""
    place = positions.groupBy(F.col("fk_step_id").alias("pk_step_id")).agg(F.min("position").alias("position"))
    order = Window.partitionBy("fk_trip_id").orderBy(F.col("position").asc_nulls_last(), "pk_step_id")  # a trip has a few steps
    placed = unique_steps(steps.select("pk_step_id", "fk_trip_id", "price_per_seat")).join(place, "pk_step_id", "left")
    return placed.withColumn("step_number", F.row_number().over(order)).drop("position")


def booking_step_reuse(trips: DataFrame, steps: DataFrame, positions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per step in driving order: seats booked, and how many of them were already sold on an earlier step.

    Seats never sold before go first; what exceeds the trip's seats is
    overbooked and not resold.  Steps without a position come last.
    """
    seats = latest_trip_version(trips).select(F.col("pk_trip_id").alias("fk_trip_id"), "number_of_seats")
    booked = (
        unique_bookings(bookings)
        .groupBy(F.col("fk_step_id").alias("pk_step_id"), "fk_trip_id")
        .agg(F.sum("number_of_seats").alias("seats_booked"))
    )
    before = Window.partitionBy("fk_trip_id").orderBy("step_number").rowsBetween(Window.unboundedPreceding, -1)
    along = (
        numbered_steps(steps, positions)
        .join(seats, "fk_trip_id")
        .join(booked, ["pk_step_id", "fk_trip_id"], "left")
        .withColumn("seats_booked", F.coalesce("seats_booked", F.lit(0)))
        .withColumn("seats_sold_before", F.coalesce(F.sum("seats_booked").over(before), F.lit(0)))
    )
    unsold = F.greatest(F.col("number_of_seats") - F.col("seats_sold_before"), F.lit(0))
    resold = F.greatest(F.least("seats_booked", "number_of_seats") - unsold, F.lit(0))
    return along.select(
        "fk_trip_id", "pk_step_id", "step_number", "number_of_seats", "seats_booked", "seats_sold_before", resold.alias("seats_resold")
    )


def passenger_journeys(bookings: DataFrame, steps: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per ride: neighbouring steps of a trip that one passenger has all booked.

    A step in between that the passenger did not book splits the ride.  Bookings
    whose step is missing or belongs to another trip are left out.  Bookings of
    a step are summed per passenger first, so no group holds more rows than a
    trip has steps.
    """
    booked = (
        unique_bookings(bookings)
        .groupBy("fk_passenger_id", "fk_trip_id", F.col("fk_step_id").alias("pk_step_id"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.coalesce(F.sum("number_of_seats"), F.lit(0)).alias("seats"))
    )
    taken = Window.partitionBy("fk_passenger_id", "fk_trip_id").orderBy("step_number")
    # Along neighbouring steps both numbers grow by one, so their difference names the ride.
    rides = booked.join(numbered_steps(steps, positions), ["pk_step_id", "fk_trip_id"]).withColumn(
        "ride", F.col("step_number") - F.row_number().over(taken)
    )
    return (
        rides.groupBy("fk_trip_id", "fk_passenger_id", "ride")
        .agg(
            F.min_by("pk_step_id", "step_number").alias("first_step_id"),
            F.max_by("pk_step_id", "step_number").alias("last_step_id"),
            F.count(F.lit(1)).cast("int").alias("steps"),
            F.sum("bookings").alias("bookings"),
            F.max("seats").alias("seats"),
            F.sum(F.col("price_per_seat") * F.col("seats")).alias("price"),
        )
        .drop("ride")
    )
