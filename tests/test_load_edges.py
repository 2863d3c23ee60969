"""Load edge cases on a small made-up feed and lines table."""

from __future__ import annotations

import datetime as dt
import json

from tripline.plans.loads import run_lines_load
from tripline.session import new_run_folder
from tripline.specs import FEED_RESPONSES, TRANSIT_LINES

DAY = dt.date(2022, 12, 20)
RUN = dt.datetime(2022, 12, 21)
OLD = dt.datetime(2022, 11, 1)


def entry(owner="OP", number="0001", direction=1, **extra):
    e = {"DataOwnerCode": owner, "LinePlanningNumber": number, "LineDirection": direction}
    e.update(extra)
    return e


def response(url, status, body, minute=0):
    return (url, status, body, dt.datetime(2022, 12, 20, 6, minute), DAY)


def line(key, name, uuid="old"):
    return (uuid, key, name, "BUS", "001", "OP", "Dest", "0001", 1, OLD, "src")


def run(spark, responses, target):
    feed = spark.createDataFrame(responses, FEED_RESPONSES.schema)
    lines = spark.createDataFrame(target, TRANSIT_LINES.schema)
    work = new_run_folder(spark, "test-edges")
    report = run_lines_load(spark, feed, lines, DAY, RUN, work, source="https://feed.example/")
    rows = spark.read.parquet(report.table_path).select(*TRANSIT_LINES.columns).collect()
    return report, {r["pk_line_id"]: r for r in rows}, rows


def test_load_edges(spark):
    # Made-up responses covering the feed's edge cases.
    body = json.dumps({
        "OP_1_1": entry(LinePublicNumber="007", LineName=None, TransportType="Tram", LineDirection="1"),
        "OP_2_1": entry(LineName="Same", TransportType="BUS", LinePublicNumber="001", DestinationName50="Dest"),
        "OP_3_1": entry(LineName="New", TransportType="FERRY", Unknown="x"),
    })
    repeated = '{"OP_4_1": ' + json.dumps(entry(LineName="first")) + ', "OP_4_1": ' + json.dumps(entry(LineName="last")) + "}"
    responses = [
        response("https://feed.example/?page=0", 200, body),
        response("https://feed.example/?page=1", 200, "{}"),
        response("https://feed.example/?page=2", 204, ""),
        response("https://feed.example/?page=3", 200, '{"OP_9_1": null}'),
        response("https://feed.example/?page=4", 200, repeated),
    ]
    target = [line("OP_1_1", "Old name"), line("OP_2_1", "Same"), line("OP_5_1", "Retired")]
    report, by_key, rows = run(spark, responses, target)

    assert len(rows) == 5 and report.loaded_rows == 4 and report.quarantined == 2
    one = by_key["OP_1_1"]
    assert one["line_name"] is None and one["transport_type"] is None
    assert one["line_public_number"] == "007" and one["line_direction"] == 1 and one["load_timestamp"] == RUN
    same = by_key["OP_2_1"]
    assert same["uuid_line"] != "old" and same["load_timestamp"] == RUN and same["line_name"] == "Same"
    assert by_key["OP_3_1"]["transport_type"] is None and by_key["OP_3_1"]["source_system"] == "https://feed.example/"
    assert by_key["OP_4_1"]["line_name"] == "last"
    retired = by_key["OP_5_1"]
    assert retired["uuid_line"] == "old" and retired["load_timestamp"] == OLD
    assert "OP_9_1" not in by_key


def test_empty_feed_leaves_target_unchanged(spark):
    target = [line("OP_1_1", "A"), line("OP_1_1", "A twice")]
    report, _, rows = run(spark, [response("https://feed.example/?page=0", 200, "{}")], target)
    assert report.loaded_rows == 0
    assert sorted(tuple(r) for r in rows) == sorted(target)


def test_missing_required_field_rejects_the_response(spark):
    body = json.dumps({"OP_1_1": {"DataOwnerCode": "OP", "LineDirection": 1}, "OP_2_1": entry()})
    report, by_key, _ = run(spark, [response("https://feed.example/?page=0", 200, body)], [line("OP_2_1", "Kept")])
    assert report.loaded_rows == 0 and report.quarantined == 1
    assert by_key["OP_2_1"]["line_name"] == "Kept"


def test_later_fetch_wins_and_key_on_two_target_rows_is_replaced_twice(spark):
    early = response("https://feed.example/?page=0", 200, json.dumps({"OP_1_1": entry(LineName="early")}), minute=1)
    late = response("https://feed.example/?page=0", 200, json.dumps({"OP_1_1": entry(LineName="late")}), minute=9)
    _, _, rows = run(spark, [late, early], [line("OP_1_1", "x"), line("OP_1_1", "y")])
    assert [r["line_name"] for r in rows] == ["late", "late"]
