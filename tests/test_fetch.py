"""Fetching runs on executors with a replaceable fetch function; failures land as rows."""

from __future__ import annotations

import datetime as dt

from tripline.plans import lines as LN
from tripline.session import new_run_folder
from tripline.sources.feed import land_responses


def fake_fetch(url):
    # Made-up responses for the test: every page answers with an empty feed object, page 3 fails.
    if url.endswith("page=3"):
        raise ConnectionError("made-up outage")
    return 200, '{"A_1_1": {"DataOwnerCode": "A", "LinePlanningNumber": "1", "LineDirection": 1}}'


def test_land_responses_with_injected_fetch(spark):
    urls = [(f"https://feed.invalid/line/?page={i}",) for i in range(6)]
    endpoints = spark.createDataFrame(urls, "url string")
    day = dt.date(2022, 12, 20)
    landed = land_responses(spark, endpoints, new_run_folder(spark, "test-fetch"), day, fake_fetch).collect()
    assert len(landed) == 6
    failed = [r for r in landed if r["status"] is None]
    assert len(failed) == 1 and "made-up outage" in failed[0]["error"]
    assert all(r["snapshot_date"] == day and r["fetched_at"] is not None for r in landed)


def test_fetch_feed_responses_uses_every_page_url(spark, sf0001):
    df = LN.fetch_feed_responses(spark, sf0001, fetch=fake_fetch)
    urls = {r["url"] for r in df.collect()}
    feed = spark.read.parquet(f"{sf0001}/feed_responses.parquet").select("url").distinct().collect()
    assert urls == {r["url"] for r in feed}


def test_archived_bodies_read_whole_and_flatten(spark, tmp_path):
    from tripline.operators.feed import project_line_fields
    from tripline.sources.feed import read_body_files

    # Made-up archived pages, one JSON object per file, spread over several lines.
    pages = {
        "page0.json": '{\n  "A_1_1": {"DataOwnerCode": "A", "LinePlanningNumber": "1", "LineDirection": 1,\n'
        '            "LinePublicNumber": "007"}\n}',
        "page1.json": '{"B_2_2": {"DataOwnerCode": "B", "LinePlanningNumber": "2", "LineDirection": "2"}}',
    }
    for name, text in pages.items():
        (tmp_path / name).write_text(text)
    responses = read_body_files(spark, str(tmp_path), dt.date(2022, 12, 20))
    assert responses.count() == 2
    rows = {r["pk_line_id"]: r for r in project_line_fields(responses, "archive").collect()}
    assert rows["A_1_1"]["line_public_number"] == "007" and rows["B_2_2"]["line_direction"] == 2
