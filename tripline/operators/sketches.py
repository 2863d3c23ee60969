"""Approximate statistics with mergeable summaries.

* Distinct passengers per country: an HLL sketch of passengers is built per
  trip (map-side, while reading bookings), joined to trips as one small sketch
  per trip, and the sketches are unioned per country.  No passenger id crosses
  the shuffle on its own, and a country holding a third of all trips only
  unions sketches.
* Price quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary
  merged across partitions) with a rank error of 1/accuracy.
* Frequent passengers: counts per passenger reduced map-side, then kept when
  they reach the share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.versions import live_trip_versions

# log2 of the number of HLL buckets: relative standard error about 1.04 / sqrt(2^14), under 1%.
HLL_LG_K = 14


def approx_distinct_passengers_by_country(trips: DataFrame, bookings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    per_trip = bookings.groupBy(F.col("fk_trip_id").alias("pk_trip_id")).agg(
        F.hll_sketch_agg("fk_passenger_id", lg_k).alias("sketch")
    )
    countries = live_trip_versions(trips).select("pk_trip_id", "departure_country")
    return (
        per_trip.join(countries, "pk_trip_id", "inner")
        .groupBy("departure_country")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("departure_country", F.hll_sketch_estimate("sketch").cast("bigint").alias("passengers"))
    )


def approx_price_quantiles_by_country(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    quantiles = F.percentile_approx("price_per_seat", [0.5, 0.9], accuracy)
    return (
        live_trip_versions(trips)
        .groupBy("departure_country")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select("departure_country", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def frequent_passengers(bookings: DataFrame, share: float = 0.01) -> DataFrame:
    """Passengers holding at least ``share`` of all booking rows, with their counts."""
    total = bookings.select(F.count(F.lit(1))).scalar()
    return (
        bookings.groupBy("fk_passenger_id")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .where(F.col("bookings") >= F.lit(share) * total)
    )
