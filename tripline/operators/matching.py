"""Finding rows that belong together: a trip's return, a deleted trip's replacement, and the accounts of one person.

These jobs compare keys instead of pairs of rows, so a driver or a phone number
that a large share of the rows holds adds work in proportion to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.analytics import departure_second
from tripline.operators.bookings import booked_trips
from tripline.operators.graph import connected_components
from tripline.operators.storage import stored
from tripline.operators.versions import latest_trip_version, latest_user_version, live_trip_versions

PLACES = ["departure_display_name", "arrival_display_name"]
ROUTE = ["fk_driver_id", *PLACES]


def _next_after(asked: DataFrame, offered: DataFrame, keys: list[str], at: str, answer: str, pick) -> DataFrame:
    """``keys, at`` of ``asked`` with ``pick`` over the ``answer`` of everything ``offered`` after ``at`` under the same keys.

    Both sides hold each moment once, so a key has a row per moment and not per trip.
    """
    later = Window.partitionBy(*keys).orderBy(F.desc(at)).rangeBetween(Window.unboundedPreceding, -1)
    both = asked.select(*keys, at, F.lit(True).alias("asked")).unionByName(offered.select(*keys, at, answer), allowMissingColumns=True)
    return both.withColumn(answer, pick(answer).over(later)).where("asked").drop("asked")


def match_return_trips(trips: DataFrame) -> DataFrame:
    """For every live trip with an announced return, the first trip back that its driver published.

    A trip back leads between the same places the other way round and leaves
    later.  Of those on the earliest date the smallest id is taken.  Trips are
    first reduced to one row per driver, route and date, and for returns on the
    same day to one per second, so a window never holds more than that.
    """
    live = live_trip_versions(trips).select(
        "pk_trip_id", *ROUTE, "return_trip", F.unix_date("departure_date").alias("day"), departure_second(F.col("departure_time")).alias("second")
    )
    announced = live.where("return_trip").drop("return_trip")
    driver, origin, destination = ROUTE
    back = live.select("pk_trip_id", driver, F.col(origin).alias(destination), F.col(destination).alias(origin), "day", "second")
    by_second = back.where("second is not null").groupBy(*ROUTE, "day", "second").agg(F.min("pk_trip_id").alias("same_day_id"))
    by_day = back.groupBy(*ROUTE, "day").agg(F.min("pk_trip_id").alias("id")).select(*ROUTE, "day", F.struct("day", "id").alias("later"))
    same_day = _next_after(
        announced.where("second is not null").select(*ROUTE, "day", "second").distinct(), by_second, [*ROUTE, "day"], "second", "same_day_id", F.min
    ).where("same_day_id is not null")
    later = _next_after(announced.select(*ROUTE, "day").distinct(), by_day, ROUTE, "day", "later", F.min).where("later is not null")
    found = announced.join(same_day, [*ROUTE, "day", "second"], "left").join(later, [*ROUTE, "day"], "left")
    days = F.when(F.col("same_day_id").isNotNull(), 0).otherwise(F.col("later.day") - F.col("day"))
    return found.select("pk_trip_id", F.coalesce("same_day_id", "later.id").alias("return_trip_id"), days.cast("int").alias("days_until_return"))


def rebook_deleted_trips(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """For every deleted trip with bookings, the next live trip between the same places that has room for its passengers.

    Of the trips on the earliest date, which may be the deleted trip's own, the
    smallest id is taken.  A replacement is proposed to every trip that it
    suits; its seats are not set aside.  Live trips are first reduced to one
    row per route, date and number of free seats, so a busy route holds as many
    rows as its calendar has days, times the few sizes that a car can have.
    """
    booked = booked_trips(bookings).withColumnRenamed("fk_trip_id", "pk_trip_id")
    versions = latest_trip_version(trips).select(
        "pk_trip_id", *PLACES, F.unix_date("departure_date").alias("day"), "number_of_seats", F.col("deleted_at_date").isNotNull().alias("deleted")
    )
    known = stored(versions.join(booked, "pk_trip_id", "left"), "trip-seats")
    asked = known.where("deleted and bookings is not null").select("pk_trip_id", *PLACES, "day", "bookings", F.col("peak").alias("seats_needed"))
    free = F.col("number_of_seats") - F.coalesce("peak", F.lit(0))
    offers = known.where("not deleted").groupBy(*PLACES, "day", free.alias("free")).agg(F.min("pk_trip_id").alias("id"))
    fits = [*PLACES, "seats_needed"]
    fitting = (
        offers.join(asked.select(*fits).distinct(), PLACES)
        .where("free >= seats_needed")
        .groupBy(*fits, "day")
        .agg(F.min("id").alias("id"))
        .select(*fits, "day", F.struct("day", "id").alias("next"))
    )
    # A trip on the day itself will do, so the search starts from the day before.
    day_before = asked.select(*fits, (F.col("day") - 1).alias("day")).distinct()
    found = _next_after(day_before, fitting, fits, "day", "next", F.min).withColumn("day", F.col("day") + 1)
    return asked.join(found, [*fits, "day"], "left").select(
        "pk_trip_id", "bookings", "seats_needed", F.col("next.id").alias("new_trip_id"), (F.col("next.day") - F.col("day")).alias("days_later")
    )


def link_duplicate_accounts(users: DataFrame) -> DataFrame:
    """The person behind every account: accounts that share an email address or phone number are one, also through others.

    Emails are compared without regard to case and surrounding white space,
    phone numbers without any white space; what is empty then links nothing.
    Every account is linked to the first one with its value, not to all others.
    """
    accounts = latest_user_version(users).select("pk_user_id", "email", "phone")
    space = r"(?U)\s"
    email = F.lower(F.regexp_replace("email", rf"\A{space}+|{space}+\z", ""))
    phone = F.regexp_replace("phone", f"{space}+", "")
    values = accounts.select("pk_user_id", F.explode(F.array(F.struct(F.lit("email").alias("kind"), email.alias("value")), F.struct(F.lit("phone").alias("kind"), phone.alias("value")))).alias("v")).select("pk_user_id", "v.*")
    values = values.where("value != ''")
    shared = values.groupBy("kind", "value").agg(F.min("pk_user_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = values.join(shared, ["kind", "value"]).select(F.col("pk_user_id").alias("src"), F.col("first").alias("dst"))
    people = connected_components(links).withColumnsRenamed({"node": "pk_user_id", "component": "person_id"})
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    grouped = people.join(sizes, "person_id")
    return accounts.select("pk_user_id").join(grouped, "pk_user_id", "left").select(
        "pk_user_id", F.coalesce("person_id", "pk_user_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts")
    )
