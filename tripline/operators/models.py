"""Learned models over trips and bookings, with Spark ML.

Features are built with built-in column expressions and Spark ML stages, so
training and scoring run as ordinary distributed jobs.  Trips are split by a
fixed rule on the trip id (ids ending in 0 or 5 are held out), which keeps the
split reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.geo import haversine_km, with_points
from tripline.operators.analytics import departure_hour
from tripline.operators.bookings import unique_bookings
from tripline.operators.versions import latest_trip_version
from tripline.session import checkpoint_root, new_run_folder


def held_out(trip_id: Column) -> Column:
    return F.pmod(trip_id, F.lit(5)) == 0


def _distance(trips: DataFrame) -> DataFrame:
    points = with_points(trips, _dep=F.col("departure_gps_coordinate"), _arr=F.col("arrival_gps_coordinate"))
    distance = haversine_km(F.col("_dep.lat"), F.col("_dep.lon"), F.col("_arr.lat"), F.col("_arr.lon"))
    return points.withColumn("distance_km", distance).drop("_dep", "_arr")


def publication_features(trips: DataFrame) -> DataFrame:
    """Numeric features known when a trip is published (never its update or deletion)."""
    df = _distance(trips)
    lead_days = F.datediff(F.col("departure_date"), F.to_date("created_at_date"))
    return df.select(
        "*",
        F.coalesce(F.col("distance_km"), F.lit(-1.0)).alias("f_distance"),
        F.pow(F.coalesce(F.col("distance_km"), F.lit(0.0)), 2).alias("f_distance_sq"),
        F.col("distance_km").isNull().cast("double").alias("f_no_distance"),
        F.col("price_per_seat").cast("double").alias("f_price"),
        F.log1p(F.greatest(F.col("price_per_seat"), F.lit(0))).alias("f_log_price"),
        F.when(F.col("distance_km") > 0, F.col("price_per_seat") / F.col("distance_km")).otherwise(-1.0).alias("f_price_per_km"),
        F.col("number_of_seats").cast("double").alias("f_seats"),
        F.col("booking_without_approval").cast("double").alias("f_instant"),
        F.col("return_trip").cast("double").alias("f_return"),
        F.col("insured_trip").cast("double").alias("f_insured"),
        F.coalesce(departure_hour(F.col("departure_time")), F.lit(-1)).cast("double").alias("f_hour"),
        lead_days.cast("double").alias("f_lead_days"),
        F.dayofweek("departure_date").cast("double").alias("f_weekday"),
        F.coalesce(F.length("additional_information"), F.lit(0)).cast("double").alias("f_info_length"),
        F.lower(F.trim(F.col("departure_country"))).alias("c_departure_country"),
        F.lower(F.trim(F.col("arrival_country"))).alias("c_arrival_country"),
        F.coalesce(F.col("favourite_route"), F.lit("")).alias("c_route"),
    )


_CATEGORIES = ("c_departure_country", "c_arrival_country", "c_route")


def features_checkpoint(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Materialise the id, label and features once: every stage fit and the scoring read them
    instead of recomputing versions and parsed points from the raw tables."""
    checkpoint_root(df.sparkSession)
    return df.select("pk_trip_id", "label", *numeric, *_CATEGORIES).checkpoint(eager=True)


def fit_and_keep(pipeline: Pipeline, train: DataFrame, name: str) -> PipelineModel:
    """Fit, save the fitted pipeline to a run folder and score with the saved copy.

    The saved model is the artifact that scored the data; loading it back also
    drops the in-memory training summary, which holds a session reference that
    cannot travel to executors.
    """
    path = f"{new_run_folder(train.sparkSession, name)}/model"
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path)


def _pipeline(numeric: list[str], estimator) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in _CATEGORIES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in _CATEGORIES], outputCols=[f"{c}_vec" for c in _CATEGORIES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in _CATEGORIES], outputCol="features")
    return Pipeline(stages=[*indexers, encoder, assembler, estimator])


_DELETION_FEATURES = [
    "f_distance", "f_no_distance", "f_price", "f_log_price", "f_price_per_km", "f_seats", "f_instant",
    "f_return", "f_insured", "f_hour", "f_lead_days", "f_weekday", "f_info_length",
]


def predict_trip_deletion(trips: DataFrame) -> DataFrame:
    """Deletion probability for every trip (newest version), learned from the training ids.

    A regularised logistic regression over publication-time features: price
    (raw, log and per kilometre), seats, the booking options, timing and the
    countries and route as one-hot categories.
    """
    data = features_checkpoint(
        publication_features(latest_trip_version(trips)).withColumn(
            "label", F.col("deleted_at_date").isNotNull().cast("double")
        ),
        _DELETION_FEATURES,
    )
    train = data.where(~held_out(F.col("pk_trip_id")))
    model = fit_and_keep(
        _pipeline(_DELETION_FEATURES, LogisticRegression(maxIter=100, regParam=0.01)), train, "predict_trip_deletion"
    )
    scored = model.transform(data)
    return scored.select("pk_trip_id", vector_to_array("probability")[1].alias("deletion_probability"))


_PRICE_FEATURES = [
    "f_distance", "f_distance_sq", "f_seats", "f_instant", "f_return", "f_insured", "f_hour", "f_lead_days", "f_weekday",
]


def suggest_seat_price(trips: DataFrame) -> DataFrame:
    """Suggested seat price for trips with both points valid, learned on the training ids.

    A least-squares linear model of the price on route distance (and its
    square), seats, booking options, timing, countries and route.
    """
    data = features_checkpoint(
        publication_features(latest_trip_version(trips))
        .where(F.col("distance_km").isNotNull())
        .withColumn("label", F.col("price_per_seat").cast("double")),
        _PRICE_FEATURES,
    )
    train = data.where(~held_out(F.col("pk_trip_id")))
    model = fit_and_keep(_pipeline(_PRICE_FEATURES, LinearRegression(maxIter=100)), train, "suggest_seat_price")
    return model.transform(data).select(
        "pk_trip_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("suggested_price")
    )


def monthly_bookings_by_country(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings per departure country and month of departure (newest trip versions, live or not)."""
    trip_months = latest_trip_version(trips).select(
        F.col("pk_trip_id").alias("fk_trip_id"), "departure_country", F.trunc("departure_date", "MM").alias("month")
    )
    per_trip = unique_bookings(bookings).groupBy("fk_trip_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_trip.join(trip_months, "fk_trip_id", "inner")
        .groupBy("departure_country", "month")
        .agg(F.sum("n").alias("bookings"))
    )


def booking_demand_forecast(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Next month's bookings per departure country from a linear trend over complete months.

    The current month is the month of the newest publication; the forecast is
    for the month after it.  Departure months from the current one on are still
    filling up, so the trend is fitted on all complete months from a country's
    first bookings on, a month without any counting as zero (least squares per
    country, with ``regr_slope`` and ``regr_intercept``), then evaluated two
    months past the last complete one, never below zero.  A country observed
    for a single month gets that month's count.
    """
    current = trips.select(F.trunc(F.max("created_at_date").cast("date"), "MM")).scalar()
    last_complete = F.add_months(current, -1)
    seen = monthly_bookings_by_country(trips, bookings).where(F.col("month") <= last_complete)
    since_first = F.explode(F.expr("sequence(first_month, last_month, interval 1 month)")).alias("month")
    months = (
        seen.groupBy("departure_country")
        .agg(F.min("month").alias("first_month"))
        .withColumn("last_month", last_complete)
        .select(F.col("departure_country").alias("_country"), since_first)
    )
    same = F.col("_country").eqNullSafe(F.col("departure_country")) & (months["month"] == seen["month"])
    monthly = months.join(seen, same, "left").select(
        F.col("_country").alias("departure_country"), months["month"], F.coalesce("bookings", F.lit(0)).alias("bookings")
    )
    index = F.months_between(F.col("month"), last_complete).cast("double")
    fitted = monthly.groupBy("departure_country").agg(
        F.count(F.lit(1)).alias("months_observed"),
        F.avg("bookings").alias("mean_bookings"),
        F.regr_slope(F.col("bookings").cast("double"), index).alias("slope"),
        F.regr_intercept(F.col("bookings").cast("double"), index).alias("intercept"),
    )
    trend = F.col("intercept") + F.col("slope") * F.lit(2.0)
    forecast = F.when(F.col("slope").isNull(), F.col("mean_bookings")).otherwise(trend)
    return fitted.select(
        "departure_country",
        F.add_months(current, 1).alias("month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_bookings"),
        "mean_bookings",
        "months_observed",
    )
