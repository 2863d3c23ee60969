"""Return trips, duplicate accounts, missing feed pages and the load of the whole model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import plain_feed as R
from tests.conftest import assert_matches_sql, duckdb_rows
from tripline.functions.geo import geo_point
from tripline.operators.matching import link_duplicate_accounts
from tripline.plans import carpool, lines, tables
from tripline.session import new_run_folder


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(carpool.match_return_trips, carpool.MATCH_RETURN_TRIPS_SQL), (tables.load_carpool_model, tables.LOAD_CARPOOL_MODEL_SQL)],
    ids=["match_return_trips", "load_carpool_model"],
)
def test_job_matches_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, root), root, sql)


def test_written_model_resolves(spark, odd):
    folder = new_run_folder(spark, "test-model")
    report = {r["table_name"]: r for r in tables.load_carpool_model(spark, odd, folder).collect()}
    stored = {name: layout.read(spark, f"{folder}/{name}") for name, layout in tables.LAYOUTS.items()}
    for name, references in tables.REFERENCES.items():
        assert stored[name].count() == report[name]["rows_written"]
        rejected = spark.read.parquet(f"{folder}/rejected/{name}")
        assert rejected.count() == report[name]["rows_rejected"] == rejected.where("size(reasons) > 0").count()
        for column, parent in references:
            (key,) = tables.LAYOUTS[parent].spec.key
            assert stored[name].join(stored[parent].select(F.col(key).alias(column)), column, "left_anti").count() == 0


def plain_people(accounts: dict[int, tuple[str, str]]) -> dict[int, tuple[int, int]]:
    """Groups of accounts with a common value, by merging groups until none share one."""
    groups = []
    for user, (email, phone) in accounts.items():
        values = {("email", email.strip().lower()), ("phone", "".join(phone.split()))} - {("email", ""), ("phone", "")}
        users = {user}
        for group in [g for g in groups if g[1] & values]:
            groups.remove(group)
            users, values = users | group[0], values | group[1]
        groups.append((users, values))
    return {user: (min(users), len(users)) for users, _ in groups for user in users}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_duplicate_accounts(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, users = duckdb_rows(root, f"SELECT pk_user_id, email, phone FROM ({carpool.LATEST_USER_VERSION_SQL})")
    expected = plain_people({user: (email, phone) for user, email, phone in users})
    found = carpool.link_duplicate_accounts(spark, root).collect()
    assert {r["pk_user_id"]: (r["person_id"], r["accounts"]) for r in found} == expected and len(found) == len(expected)


def test_accounts_linked_through_others(spark, odd):
    # Made-up accounts.
    rows = [(5, " Émile@x.org", "1"), (3, "émile@X.org ", "06 12"), (4, "b@x.org", "0612"), (1, "emile@x.org", " "), (2, "", "\u00a0")]
    template = carpool._users(spark, odd).limit(1).drop("pk_user_id", "email", "phone")
    users = template.crossJoin(spark.createDataFrame(rows, "pk_user_id long, email string, phone string"))
    found = {r[0]: (r[1], r[2]) for r in link_duplicate_accounts(users).collect()}
    assert found == {5: (3, 3), 3: (3, 3), 4: (3, 3), 1: (1, 1), 2: (2, 1)}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_missing_feed_pages(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, feed = duckdb_rows(root, "SELECT url, status, body, fetched_at, snapshot_date FROM feed_responses")
    keys, tried = {}, {}
    for url, status, body, fetched_at, day in feed:
        tried.setdefault((day, url), []).append((fetched_at, status))
        if R.accepted(status, body):
            keys.setdefault((day, url), set()).update(key for key, _ in R.parse_body(body))
    expected = set()
    days = {day for day, _ in tried}
    for day in days:
        held = set().union(*(found for (d, _), found in keys.items() if d == day))
        for url in {url for _, url in tried}:
            if (day, url) not in keys:
                last = max((d for d in days if d < day and (d, url) in keys), default=None)
                attempts = tried.get((day, url), [])
                lost = len(keys[last, url] - held) if last else None
                expected.add((day, url, len(attempts), max(attempts)[1] if attempts else None, last, lost))
    found = lines.missing_feed_pages(spark, root)
    assert found.columns == ["snapshot_date", "url", "attempts", "last_status", "last_accepted_date", "lines_missing"]
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 0


@pytest.mark.parametrize("repeats", ["true", "false"])
def test_points_do_not_depend_on_the_session(spark, repeats):
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    points = [
        '{"type":"Point","coordinates":[1.5,2]}', '{"type":"X","type":"Point","coordinates":[1,2],"more":{"a":1,"a":[2]}}',
        '{"type":"Point","coordinates":["1",2]}', '{"type":"Point","coordinates":[1,2]} x', '[{"type":"Point","coordinates":[1,2]}]',
        '{"type":"Point","coordinates":[1,2]},{"type":"Point","coordinates":[1,2]}', "POINT(1 2)", "", None, '{"Type":"Point","coordinates":[1,2]}',
    ]
    try:
        spark.conf.set(setting, repeats)
        rows = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "i int, p string").select("i", geo_point(F.col("p")).alias("p"))
        found = {r["i"]: tuple(r["p"]) for r in rows.where("p is not null").collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == {0: (1.5, 2.0), 1: (1.0, 2.0)}


def test_references_are_checked_without_moving_whole_rows(spark, sf001, monkeypatch):
    plans = {}

    def staged(session, df, path, stage=tables.stage_table):
        plans[path.split("/checked/")[1]] = df._jdf.queryExecution().executedPlan().toString()
        return stage(session, df, path)

    monkeypatch.setattr(tables, "stage_table", staged)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "12k")  # less than the users' or trips' ids take
    try:
        tables.load_carpool_model(spark, sf001)
    finally:
        spark.conf.set(limit, before)
    assert "hashpartitioning(fk_driver_id" not in plans["trips"]
    assert "hashpartitioning(fk_trip_id" not in plans["steps"]
    assert "hashpartitioning(fk_passenger_id" not in plans["bookings"]
