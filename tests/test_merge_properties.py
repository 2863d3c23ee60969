"""Properties of the upsert and the backfill on small generated tables (all values made up)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripline.operators.merge import merge_upsert, newest_accepted_per_key, settle_batch
from tripline.specs import LINE_SNAPSHOTS, TRANSIT_LINES

RUN_TS = dt.datetime(2023, 1, 1)
KEYS = st.sampled_from(["A_1_1", "A_1_2", "B_7_1", "b_7_1", "C_0007_2", " A_1_1"])
TEXT = st.one_of(st.none(), st.sampled_from(["", "Harbour", "Harbour ", "Gare", "Zürich"]))


def line_row(key, name, n):
    return (f"u{n}", key, name, "BUS", "007", "OP", "Dest", "0001", 1, dt.datetime(2022, 12, 1), "src")


target_rows = st.lists(st.tuples(KEYS, TEXT), max_size=8).map(
    lambda rows: [line_row(k, name, i) for i, (k, name) in enumerate(rows)]
)
batch_rows = st.dictionaries(KEYS, TEXT, max_size=6).map(
    lambda d: [line_row(k, name, 100 + i)[:9] + ("src2",) for i, (k, name) in enumerate(sorted(d.items()))]
)


def expected_upsert(target, batch):
    by_key = {r[1]: r for r in batch}
    out = Counter()
    seen = set()
    for r in target:
        if r[1] in by_key:
            b = by_key[r[1]]
            out[(*b[:9], RUN_TS, b[9])] += 1
            seen.add(r[1])
        else:
            out[r] += 1
    for k, b in by_key.items():
        if k not in seen:
            out[(*b[:9], RUN_TS, b[9])] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=target_rows, batch=batch_rows)
def test_upsert_replaces_matched_keeps_rest_inserts_new(spark, target, batch):
    t = spark.createDataFrame(target, TRANSIT_LINES.schema)
    batch_schema = ", ".join(f"{c} {TRANSIT_LINES.schema[c].dataType.simpleString()}" for c in TRANSIT_LINES.columns if c != "load_timestamp")
    b = spark.createDataFrame(batch, batch_schema)
    got = Counter(tuple(r) for r in merge_upsert(t, b, RUN_TS).collect())
    assert got == expected_upsert(target, batch)


days = st.lists(
    st.lists(st.tuples(KEYS, TEXT, st.booleans()), max_size=6), min_size=1, max_size=3
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=target_rows, daily=days)
def test_backfill_equals_day_by_day_merges(spark, target, daily):
    rows = []
    for d, entries in enumerate(daily):
        day = dt.date(2022, 12, 20) + dt.timedelta(days=d)
        for i, (key, name, drop_owner) in enumerate(entries):
            r = line_row(key, name, 1000 * d + i)
            owner = None if drop_owner and i % 3 == 0 else r[5]
            rows.append((day, r[0], r[1], r[2], r[3], r[4], owner, r[6], r[7], r[8], "src2"))
    snapshots = spark.createDataFrame(rows, LINE_SNAPSHOTS.schema)
    t = spark.createDataFrame(target, TRANSIT_LINES.schema)
    accepted, _ = settle_batch(snapshots)
    one_job = Counter(tuple(r) for r in merge_upsert(t, newest_accepted_per_key(accepted), RUN_TS).collect())

    state = [tuple(r) for r in target]
    for d in range(len(daily)):
        day = dt.date(2022, 12, 20) + dt.timedelta(days=d)
        todays = [r for r in rows if r[0] == day and r[6] is not None]
        distinct = set(todays)
        per_key = Counter(r[2] for r in distinct)
        batch = [r[1:] for r in distinct if per_key[r[2]] == 1]
        state = list(expected_upsert(state, batch).elements())
    assert one_job == Counter(state)
