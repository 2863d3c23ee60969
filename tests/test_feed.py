"""Feed jobs against a plain-Python reading of the same responses."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests import plain_feed as R
from tests.conftest import _norm, duckdb_rows, spark_rows
from tripline.plans import lines as LN


def responses(root):
    _, rows = duckdb_rows(root, "SELECT url, status, body, fetched_at, snapshot_date FROM feed_responses")
    out = []
    for r, n in rows.items():
        out += [r] * n
    return out


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_explode_feed_entries(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    expected = Counter()
    for url, status, body, fetched_at, snapshot_date in responses(root):
        e = R.entries(status, body)
        for pos, (k, v) in enumerate(e or []):
            expected[(url, fetched_at, snapshot_date, pos, k, R.kind(v))] += 1
    assert spark_rows(LN.explode_feed_entries(spark, root)) == expected


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_project_line_fields(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    expected = Counter()
    for url, status, body, fetched_at, snapshot_date in responses(root):
        e = R.entries(status, body)
        for k, (_, v) in R.last_occurrences(e or []).items():
            if isinstance(v, R.Obj):
                expected[(url, fetched_at, snapshot_date, k, *R.fields(v), url.split("?")[0])] += 1
    df = LN.project_line_fields(spark, root).cache()
    got = Counter(tuple(_norm(x) for i, x in enumerate(r) if i != 3) for r in df.collect())
    assert got == expected
    assert df.select("uuid_line").distinct().count() == df.count()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_clean_transport_type(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    counts = Counter()
    for url, status, body, fetched_at, snapshot_date in responses(root):
        for k, (_, v) in R.last_occurrences(R.entries(status, body) or []).items():
            if isinstance(v, R.Obj):
                counts[R.text(v, "TransportType")] += 1
    expected = Counter({(raw, raw if raw in R.ALLOWED else None, n): 1 for raw, n in counts.items()})
    assert spark_rows(LN.clean_transport_type(spark, root)) == expected


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_feed_quality_and_row_counts(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    q = defaultdict(lambda: [0] * 8)
    keys = defaultdict(set)
    for url, status, body, fetched_at, snapshot_date in responses(root):
        row = q[snapshot_date]
        row[0] += 1
        if status != 200:
            row[1] += 1
            continue
        e = R.parse_body(body)
        if e is None:
            row[2] += 1
            continue
        seen = set()
        for k, v in e:
            row[3] += 1
            if not isinstance(v, R.Obj):
                row[4] += 1
            elif not R.has_required(v):
                row[6] += 1
            if k in seen:
                row[5] += 1
            seen.add(k)
        if R.accepted(status, body):
            row[7] += 1
            keys[snapshot_date].update(k for k, _ in e)
    expected = Counter({(d, *v): 1 for d, v in q.items()})
    assert spark_rows(LN.feed_quality_by_date(spark, root)) == expected
    expected_counts = Counter({(d, len(keys[d])): 1 for d in q})
    assert spark_rows(LN.lines_load_row_count(spark, root)) == expected_counts


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_rejected_responses_with_reasons(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    expected = Counter()
    for url, status, body, fetched_at, snapshot_date in responses(root):
        if status != 200:
            reason = f"status {status}"
        elif R.parse_body(body) is None:
            reason = "body is not a JSON object"
        elif not all(isinstance(v, R.Obj) for _, v in R.parse_body(body)):
            reason = "entry is not an object"
        elif not R.accepted(status, body):
            reason = "entry lacks a required field"
        else:
            continue
        expected[(url, status, body, _norm(fetched_at), snapshot_date, reason)] += 1
    assert spark_rows(LN.rejected_feed_responses(spark, root)) == expected
