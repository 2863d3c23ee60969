"""Booking prices and per-trip booking aggregates.

A booking's documented total is its **step's** seat price times the seats
booked.  Reports that only need sums pre-aggregate bookings per (trip, step)
before touching steps: price is linear in seats, so
``sum(price * seats) == price * sum(seats)`` per step, and the join then sees
one row per booked step instead of one per booking.  That both shrinks the
shuffle and removes the skew of a heavily booked step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with exact repeats once (rows sharing an id are copies, so they share the trip).

    Naming the trip as well lets bookings that are stored in buckets by trip stay where they are.
    """
    return bookings.dropDuplicates(["pk_booking_id", "fk_trip_id"])


def unique_steps(steps: DataFrame) -> DataFrame:
    """Steps with exact repeats once (rows sharing an id are copies, so they share the trip)."""
    return steps.dropDuplicates(["pk_step_id", "fk_trip_id"])


def step_prices(steps: DataFrame) -> DataFrame:
    return unique_steps(steps).select(
        F.col("pk_step_id").alias("fk_step_id"),
        F.col("fk_trip_id").alias("step_trip_id"),
        F.col("price_per_seat").alias("step_price_per_seat"),
    )


def priced_bookings(bookings: DataFrame, steps: DataFrame, how: str = "inner") -> DataFrame:
    """Unique bookings joined to their step, with ``expected_total_price``.

    ``how='inner'`` drops bookings whose step is missing; ``'left'`` keeps them
    with a NULL price.
    """
    joined = unique_bookings(bookings).join(step_prices(steps), "fk_step_id", how)
    return joined.withColumn(
        "expected_total_price", F.col("step_price_per_seat") * F.col("number_of_seats")
    )


def step_totals(bookings: DataFrame, steps: DataFrame, by: tuple[str, ...] = ("fk_trip_id",)) -> DataFrame:
    """Per ``by`` + step: bookings, seats and revenue, pre-aggregated before the step join.

    ``bookings`` must already hold each booking once.  Revenue counts only
    bookings whose step exists and whose seats are known.
    """
    keys = list(dict.fromkeys([*by, "fk_step_id"]))
    per_step = (
        bookings.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("number_of_seats").alias("seats"),
        )
    )
    prices = step_prices(steps).select("fk_step_id", "step_price_per_seat")
    return per_step.join(prices, "fk_step_id", "left").withColumn(
        "revenue", F.col("step_price_per_seat") * F.col("seats")
    )


def trip_booking_totals(bookings: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per booked trip: bookings, seats, revenue and the fullest step's seats."""
    return (
        step_totals(unique_bookings(bookings), steps)
        .groupBy("fk_trip_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
            F.coalesce(F.max("seats"), F.lit(0)).cast("bigint").alias("peak_step_seats"),
        )
    )


def booked_trips(bookings: DataFrame) -> DataFrame:
    """One row per booked trip: its ``bookings``, and as ``peak`` the most seats booked on any one step."""
    per_step = unique_bookings(bookings).groupBy("fk_trip_id", "fk_step_id").agg(F.count(F.lit(1)).alias("bookings"), F.sum("number_of_seats").alias("seats"))
    return per_step.groupBy("fk_trip_id").agg(F.sum("bookings").alias("bookings"), F.coalesce(F.max("seats"), F.lit(0)).alias("peak"))
