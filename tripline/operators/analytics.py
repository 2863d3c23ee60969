"""Questions about the carpooling model, as DataFrame functions.

Every function takes the model's tables as DataFrames and returns a
DataFrame; nothing is collected.  Counts follow the model's sample queries
where those exist: a publication count counts rows, so exact repeats and
several versions of one trip each count.  Reports about trips as entities use
one row per trip, the newest version (``latest_trip_version``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.dates import (
    in_previous_calendar_month,
    in_rolling_month,
    month_start,
)
from tripline.functions.geo import geo_point, haversine_km, with_points
from tripline.operators.bookings import step_totals, trip_booking_totals, unique_bookings
from tripline.operators.versions import (
    latest_trip_version,
    latest_user_version,
    live,
    live_trip_versions,
    live_users,
)
from tripline.specs import PREFERENCE_DOMAINS, USER_FLAG_COLUMNS


def day_after_latest_publication(trips: DataFrame):
    """Default report date: the day after the newest ``created_at_date``.

    Resolved to a single value first, so the month bounds reach the Parquet
    scan as literals and row groups outside the window are skipped.
    """
    return trips.agg(F.date_add(F.to_date(F.max("created_at_date")), 1)).first()[0]


# --- publication counts (the model's sample queries) -------------------------------


def _count_trips(trips: DataFrame, window: Column, include_deleted: bool = False) -> DataFrame:
    rows = trips.where(window)
    if not include_deleted:
        rows = live(rows)
    return rows.agg(F.count("pk_trip_id").alias("num_trips"))


def trips_rolling_month(trips: DataFrame, as_of) -> DataFrame:
    """Live trips created from one month before ``as_of`` to ``as_of``, both inclusive."""
    return _count_trips(trips, in_rolling_month(F.col("created_at_date"), as_of))


def trips_calendar_month(trips: DataFrame, as_of, closed: bool = True, include_deleted: bool = False) -> DataFrame:
    """Trips created in the calendar month before ``as_of``.

    ``closed`` also admits the first instant of ``as_of``'s month, as the
    model's BETWEEN does; ``include_deleted`` drops the soft-delete filter.
    """
    window = in_previous_calendar_month(F.col("created_at_date"), as_of, closed=closed)
    return _count_trips(trips, window, include_deleted=include_deleted)


def publications_by_country(trips: DataFrame) -> DataFrame:
    """Live trip rows per departure country, as stored."""
    return live(trips).groupBy("departure_country").agg(F.count(F.lit(1)).alias("num_publications"))


def top_countries(trips: DataFrame, window: Column, k: int = 1) -> DataFrame:
    """The ``k`` countries with most live publications in a window; ties to the smaller name."""
    return (
        publications_by_country(trips.where(window))
        .orderBy(F.desc("num_publications"), F.asc_nulls_last("departure_country"))
        .limit(k)
    )


def top_country_rolling_month(trips: DataFrame, as_of, k: int = 1) -> DataFrame:
    return top_countries(trips, in_rolling_month(F.col("created_at_date"), as_of), k)


def top_country_calendar_month(trips: DataFrame, as_of, k: int = 1) -> DataFrame:
    return top_countries(trips, in_previous_calendar_month(F.col("created_at_date"), as_of), k)


def monthly_trips_by_country(trips: DataFrame) -> DataFrame:
    return (
        live(trips)
        .groupBy(month_start(F.col("created_at_date")).alias("month"), "departure_country")
        .agg(F.count(F.lit(1)).alias("num_trips"))
    )


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    deleted = F.col("deleted_at_date").isNotNull()
    return (
        latest_trip_version(trips)
        .groupBy(month_start(F.col("created_at_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("published"), F.count_if(deleted).alias("deleted"))
        .withColumn("live", F.col("published") - F.col("deleted"))
    )


def daily_departures_by_country(trips: DataFrame) -> DataFrame:
    return (
        live_trip_versions(trips)
        .groupBy("departure_date", "departure_country")
        .agg(F.count(F.lit(1)).alias("num_trips"), F.sum("number_of_seats").alias("seats_offered"))
    )


# --- users ------------------------------------------------------------------------

# Short labels for the preference codes, per preference: code 1, 2, 3.
PREFERENCE_LABELS = (
    ("discussion", "discussion_preference_level", ("chatterbox", "talks when comfortable", "discreet")),
    ("music", "music_preference_level", ("music all the way", "depends on the music", "silence")),
    ("smoking", "smoking_preference_level", ("smokers welcome", "smoking breaks outside", "no smoking")),
    ("animals", "animal_preference_level", ("loves animals", "some animals", "no animals")),
    ("vaccination_pass", "vaccinal_pass_preference_level", ("shows pass", "does not show pass")),
)


def decode_user_preferences(users: DataFrame) -> DataFrame:
    labelled = []
    for name, column, labels in PREFERENCE_LABELS:
        pairs = []
        for code, label in enumerate(labels, start=1):
            pairs += [F.lit(code).cast("bigint"), F.lit(label)]
        labelled.append(F.try_element_at(F.create_map(*pairs), F.col(column)).alias(name))
    return latest_user_version(users).select("pk_user_id", *labelled)


def _preference_codes(users: DataFrame) -> DataFrame:
    """One row per (user, preference column) with its code, after defaults."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code"))
                for c, _, _ in PREFERENCE_DOMAINS
            ]
        )
    ).alias("p")
    return latest_user_version(users).select("pk_user_id", stacked).select("pk_user_id", "p.*")


def preference_distribution(users: DataFrame) -> DataFrame:
    return _preference_codes(users).groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("users"))


def preference_code_violations(users: DataFrame) -> DataFrame:
    in_domain = F.lit(False)
    for column, lo, hi in PREFERENCE_DOMAINS:
        in_domain = in_domain | ((F.col("column_name") == column) & F.col("code").between(lo, hi))
    return _preference_codes(users).where(~in_domain)


def user_confirmation_funnel(users: DataFrame) -> DataFrame:
    return live_users(users).groupBy(*USER_FLAG_COLUMNS).agg(F.count(F.lit(1)).alias("users"))


def user_roles(users: DataFrame, trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Driver if the user published any trip; passenger if they made any booking."""
    drivers = trips.select(F.col("fk_driver_id").alias("pk_user_id")).distinct().withColumn("is_driver", F.lit(True))
    passengers = (
        bookings.select(F.col("fk_passenger_id").alias("pk_user_id")).distinct().withColumn("is_passenger", F.lit(True))
    )
    return (
        users.select("pk_user_id")
        .distinct()
        .join(drivers, "pk_user_id", "left")
        .join(passengers, "pk_user_id", "left")
        .select(
            "pk_user_id",
            F.coalesce("is_driver", F.lit(False)).alias("is_driver"),
            F.coalesce("is_passenger", F.lit(False)).alias("is_passenger"),
        )
    )


ROLE_NAMES = ("neither", "passenger_only", "driver_only", "both")


def user_role_counts(roles: DataFrame) -> DataFrame:
    """Users per role, all four roles present even at zero."""
    role = (
        F.when(F.col("is_driver") & F.col("is_passenger"), "both")
        .when(F.col("is_driver"), "driver_only")
        .when(F.col("is_passenger"), "passenger_only")
        .otherwise("neither")
    )
    counts = roles.groupBy(role.alias("role")).agg(F.count(F.lit(1)).alias("n"))
    spark = roles.sparkSession
    all_roles = spark.createDataFrame([(r,) for r in ROLE_NAMES], "role string")
    return all_roles.join(counts, "role", "left").select(
        "role", F.coalesce("n", F.lit(0)).cast("bigint").alias("users")
    )


def signup_to_first_trip(users: DataFrame, trips: DataFrame) -> DataFrame:
    first_trip = trips.groupBy(F.col("fk_driver_id").alias("pk_user_id")).agg(
        F.min("created_at_date").alias("first_trip_at")
    )
    joined = latest_user_version(users).select("pk_user_id", "created_at_date").join(first_trip, "pk_user_id", "left")
    within = (F.col("first_trip_at") >= F.col("created_at_date")) & (
        F.col("first_trip_at") <= F.col("created_at_date") + F.expr("INTERVAL 720 HOURS")
    )
    return joined.groupBy(month_start(F.col("created_at_date")).alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count("first_trip_at").alias("drivers"),
        F.count_if(within).alias("drivers_30d"),
    )


def driver_candidates(users: DataFrame, trips: DataFrame) -> DataFrame:
    confirmed = live_users(users).where(
        F.col("phone_confirmed") & F.col("email_confirmed") & F.col("identity_document_confirmed")
    )
    per_driver = live_trip_versions(trips).groupBy(F.col("fk_driver_id").alias("pk_user_id")).agg(
        F.count(F.lit(1)).alias("live_trips")
    )
    return confirmed.select("pk_user_id").join(per_driver, "pk_user_id", "inner")


# --- bookings and revenue ----------------------------------------------------------


def trip_occupancy(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    per_step = (
        unique_bookings(bookings)
        .groupBy("fk_trip_id", "fk_step_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("number_of_seats").alias("seats"))
    )
    per_trip = per_step.groupBy(F.col("fk_trip_id").alias("pk_trip_id")).agg(
        F.sum("bookings").alias("bookings"),
        F.sum("seats").alias("seats_booked"),
        F.max("seats").alias("peak_step_seats"),
    )
    out = live_trip_versions(trips).select("pk_trip_id", "number_of_seats").join(per_trip, "pk_trip_id", "left")
    peak = F.coalesce("peak_step_seats", F.lit(0)).cast("bigint")
    return out.select(
        "pk_trip_id",
        "number_of_seats",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("seats_booked", F.lit(0)).cast("bigint").alias("seats_booked"),
        peak.alias("peak_step_seats"),
        F.when(F.col("number_of_seats") != 0, peak / F.col("number_of_seats")).alias("fill_rate"),
    )


def revenue_by_country_month(trips: DataFrame, bookings: DataFrame, steps: DataFrame) -> DataFrame:
    priced = (
        step_totals(
            unique_bookings(bookings).where(F.col("number_of_seats").isNotNull()), steps
        )
        .where(F.col("step_price_per_seat").isNotNull())
    )
    trip_keys = live_trip_versions(trips).select(
        F.col("pk_trip_id").alias("fk_trip_id"),
        month_start(F.col("departure_date")).alias("month"),
        "departure_country",
    )
    return (
        priced.join(trip_keys, "fk_trip_id", "inner")
        .groupBy("month", "departure_country")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("seats").alias("seats"),
            F.sum("revenue").alias("revenue"),
        )
    )


def driver_activity(trips: DataFrame, bookings: DataFrame, steps: DataFrame) -> DataFrame:
    totals = trip_booking_totals(bookings, steps).withColumnRenamed("fk_trip_id", "pk_trip_id")
    driver_trips = live_trip_versions(trips).select("pk_trip_id", "fk_driver_id", "number_of_seats")
    return (
        driver_trips.join(totals, "pk_trip_id", "left")
        .groupBy("fk_driver_id")
        .agg(
            F.count(F.lit(1)).alias("trips_published"),
            F.sum("number_of_seats").alias("seats_offered"),
            F.coalesce(F.sum("bookings"), F.lit(0)).cast("bigint").alias("bookings_received"),
            F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats_sold"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        )
    )


def top_drivers_by_revenue(activity: DataFrame, k: int = 10) -> DataFrame:
    top = activity.orderBy(F.desc("revenue"), F.asc("fk_driver_id")).limit(k)
    order = Window.orderBy(F.desc("revenue"), F.asc("fk_driver_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "fk_driver_id", "revenue", "bookings_received"
    )


def passenger_activity(bookings: DataFrame, steps: DataFrame) -> DataFrame:
    """Per passenger: bookings, distinct trips, seats and spend.

    Bookings are reduced per (passenger, trip, step) before the step join, so a
    passenger holding a large share of all rows is summed map-side first.
    """
    per_step = step_totals(unique_bookings(bookings), steps, by=("fk_passenger_id", "fk_trip_id"))
    return per_step.groupBy("fk_passenger_id").agg(
        F.sum("bookings").alias("bookings"),
        F.count_distinct("fk_trip_id").alias("trips"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("spend"),
    )


def monthly_active_users(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    trip_months = live_trip_versions(trips).select(
        "pk_trip_id", "fk_driver_id", month_start(F.col("departure_date")).alias("month")
    )
    drivers = trip_months.groupBy("month").agg(F.count_distinct("fk_driver_id").alias("active_drivers"))
    riders = (
        bookings.select(F.col("fk_trip_id").alias("pk_trip_id"), "fk_passenger_id")
        .distinct()
        .join(trip_months.select("pk_trip_id", "month"), "pk_trip_id", "inner")
        .groupBy("month")
        .agg(F.count_distinct("fk_passenger_id").alias("active_passengers"))
    )
    return drivers.join(riders, "month", "left").select(
        "month", "active_drivers", F.coalesce("active_passengers", F.lit(0)).cast("bigint").alias("active_passengers")
    )


# --- routes and places -----------------------------------------------------------


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    return (
        live_trip_versions(trips)
        .groupBy("departure_display_name", "arrival_display_name")
        .agg(F.count(F.lit(1)).alias("num_trips"))
        .orderBy(F.desc("num_trips"), F.asc_nulls_last("departure_display_name"), F.asc_nulls_last("arrival_display_name"))
        .limit(k)
    )


def cross_border_share(trips: DataFrame) -> DataFrame:
    def norm(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    crosses = norm("arrival_country") != norm("departure_country")
    return (
        live_trip_versions(trips)
        .groupBy("departure_country")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(crosses).alias("cross_border"))
        .withColumn("share", F.col("cross_border").cast("double") / F.col("trips"))
    )


def departure_second(time_text: Column) -> Column:
    """Seconds since midnight of an ``H:mm``/``HH:mm`` time with optional ``:ss``; NULL unless every part is in range."""
    pattern = r"\A([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"
    hour, minute, second = (F.regexp_extract(time_text, pattern, group).try_cast("int") for group in (1, 2, 4))
    second = F.when(F.regexp_extract(time_text, pattern, 4) == "", 0).otherwise(second)
    ok = time_text.rlike(pattern) & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(F.coalesce(ok, F.lit(False)), hour * 3600 + minute * 60 + second)


def departure_hour(time_text: Column) -> Column:
    """Hour of a departure time; NULL where ``departure_second`` is."""
    return F.floor(departure_second(time_text) / 3600).cast("int")


def departure_hour_profile(trips: DataFrame) -> DataFrame:
    return (
        live_trip_versions(trips)
        .groupBy(departure_hour(F.col("departure_time")).alias("departure_hour"))
        .agg(F.count(F.lit(1)).alias("num_trips"))
    )


def _point_columns(df: DataFrame, *keep: str, lat_first: bool = True) -> DataFrame:
    dep = geo_point(F.col("departure_gps_coordinate"), lat_first)
    arr = geo_point(F.col("arrival_gps_coordinate"), lat_first)
    return df.select(
        *keep,
        dep["lat"].alias("departure_lat"),
        dep["lon"].alias("departure_lon"),
        arr["lat"].alias("arrival_lat"),
        arr["lon"].alias("arrival_lon"),
    )


def trip_points(trips: DataFrame, lat_first: bool = True) -> DataFrame:
    """One row per trip (newest version) with parsed departure and arrival points."""
    return _point_columns(latest_trip_version(trips), "pk_trip_id", lat_first=lat_first)


def step_points(steps: DataFrame, lat_first: bool = True) -> DataFrame:
    return _point_columns(steps.dropDuplicates(["pk_step_id"]), "pk_step_id", "fk_trip_id", lat_first=lat_first)


def _distance() -> Column:
    return haversine_km(F.col("departure_lat"), F.col("departure_lon"), F.col("arrival_lat"), F.col("arrival_lon"))


def trip_distance_km(trips: DataFrame, lat_first: bool = True) -> DataFrame:
    return trip_points(trips, lat_first).select("pk_trip_id", _distance().alias("distance_km"))


def price_per_km_by_country(trips: DataFrame) -> DataFrame:
    points = with_points(
        live_trip_versions(trips), dep=F.col("departure_gps_coordinate"), arr=F.col("arrival_gps_coordinate")
    )
    distance = haversine_km(F.col("dep.lat"), F.col("dep.lon"), F.col("arr.lat"), F.col("arr.lon"))
    return (
        points.select("departure_country", "price_per_seat", distance.alias("distance_km"))
        .where(F.col("distance_km").isNotNull() & (F.col("distance_km") != 0))
        .groupBy("departure_country")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(F.col("price_per_seat") / F.col("distance_km")).alias("avg_price_per_km"),
        )
    )
