"""Approximate statistics and learned models over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import models as M
from tripline.operators import sketches as S
from tripline.sources.tables import read_table


def approx_distinct_passengers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_passengers_by_country(read_table(spark, root, "trips"), read_table(spark, root, "bookings"))


def approx_price_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_price_quantiles_by_country(read_table(spark, root, "trips"))


def approx_top_passengers(spark: SparkSession, root: str) -> DataFrame:
    return S.frequent_passengers(read_table(spark, root, "bookings"))


def predict_trip_deletion(spark: SparkSession, root: str) -> DataFrame:
    return M.predict_trip_deletion(read_table(spark, root, "trips"))


def suggest_seat_price(spark: SparkSession, root: str) -> DataFrame:
    return M.suggest_seat_price(read_table(spark, root, "trips"))


def booking_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return M.booking_demand_forecast(read_table(spark, root, "trips"), read_table(spark, root, "bookings"))
