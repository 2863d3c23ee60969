"""Graph jobs against plain-Python union-find and power iteration."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import duckdb_rows
from tripline.operators.graph import _per_salt, _salted, connected_components


def booking_edges(root, distinct_bookings):
    bookings = "(SELECT DISTINCT * FROM bookings)" if distinct_bookings else "bookings"
    _, rows = duckdb_rows(
        root,
        f"SELECT b.fk_passenger_id, t.fk_driver_id FROM {bookings} b JOIN trips t ON t.pk_trip_id = b.fk_trip_id",
    )
    return rows


def test_components_of_a_long_path(spark):
    # A made-up path graph, the slowest shape for label propagation.
    n = 300
    edges = spark.createDataFrame([(i + 1, i) if i % 2 else (i, i + 1) for i in range(n)], "src bigint, dst bigint")
    labels = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert labels == {i: 0 for i in range(n + 1)}


def test_values_copied_per_salt_stay_off_the_driver(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3)], "src bigint, dst bigint")
    values = spark.createDataFrame([(1, 0.5)], "src bigint, value double")
    joined = _salted(edges).join(_per_salt(values), ["src", "salt"])
    assert sorted(tuple(r) for r in joined.select("src", "dst", "value").collect()) == [(1, 2, 0.5), (1, 3, 0.5)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
