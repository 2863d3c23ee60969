"""Approximate statistics within their stated errors, and models above their quality bars."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import duckdb_rows
from tripline.operators.models import held_out
from tripline.operators.versions import latest_trip_version
from tripline.plans import carpool as C
from tripline.plans import estimates as E
from tripline.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distinct_passengers_within_error(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, rows = duckdb_rows(
        root,
        f"""WITH {C.LATEST_TRIPS_SQL}
        SELECT t.departure_country, count(DISTINCT b.fk_passenger_id)
        FROM bookings b JOIN live_trips t ON t.pk_trip_id = b.fk_trip_id GROUP BY 1""",
    )
    exact = {k: n for (k, n), _ in rows.items()}
    got = {r[0]: r[1] for r in E.approx_distinct_passengers_by_country(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_price_quantiles_within_rank_error(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, rows = duckdb_rows(root, f"WITH {C.LATEST_TRIPS_SQL} SELECT departure_country, price_per_seat FROM live_trips")
    prices = defaultdict(list)
    for (k, p), n in rows.items():
        prices[k] += [p] * n
    got = {r[0]: r for r in E.approx_price_quantiles_by_country(spark, root).collect()}
    assert set(got) == set(prices)
    for k, values in prices.items():
        values.sort()
        n = len(values)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (k, col)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_frequent_passengers(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, rows = duckdb_rows(root, "SELECT fk_passenger_id FROM bookings")
    counts = Counter()
    for (p,), n in rows.items():
        counts[p] += n
    total = sum(counts.values())
    got = {r[0]: r[1] for r in E.approx_top_passengers(spark, root).collect()}
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in got and abs(got[p] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert p not in got


def test_deletion_model_auc(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    labels = latest_trip_version(trips).select(
        "pk_trip_id", F.col("deleted_at_date").isNotNull().cast("double").alias("label")
    )
    scored = E.predict_trip_deletion(spark, sf001).join(labels, "pk_trip_id")
    assert scored.count() == labels.count()
    assert scored.where(~F.col("deletion_probability").between(0, 1)).count() == 0
    test = scored.where(held_out(F.col("pk_trip_id")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="deletion_probability", labelCol="label").evaluate(test)
    assert auc >= 0.62


def test_price_model_beats_median(spark, sf001):
    trips = latest_trip_version(read_table(spark, sf001, "trips")).select("pk_trip_id", "price_per_seat")
    joined = E.suggest_seat_price(spark, sf001).join(trips, "pk_trip_id")
    assert joined.where(F.col("suggested_price") < 0).count() == 0
    median = joined.where(~held_out(F.col("pk_trip_id"))).agg(F.median("price_per_seat")).first()[0]
    test = joined.where(held_out(F.col("pk_trip_id")))
    model_mae, median_mae = test.agg(
        F.avg(F.abs(F.col("suggested_price") - F.col("price_per_seat"))),
        F.avg(F.abs(F.lit(median) - F.col("price_per_seat"))),
    ).first()
    assert model_mae <= 0.5 * median_mae


def test_forecast_shape(spark, sf001):
    df = E.booking_demand_forecast(spark, sf001).collect()
    assert df and all(r["forecast_bookings"] >= 0 for r in df)
    assert len({r["month"] for r in df}) == 1
