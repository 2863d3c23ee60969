"""Properties of per-key selection and feed flattening on generated inputs (all values made up)."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_feed as R
from tripline.operators.feed import explode_entries, keep_last_occurrences, with_entries
from tripline.operators.versions import latest_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"])),
    ),
    max_size=25,
)


@SETTINGS
@given(rows=rows)
def test_latest_per_key_is_the_greatest_row(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, p int, v string")
    got = {r["k"]: tuple(r) for r in latest_per_key(df, ["k"], [F.col("t"), F.col("p")]).collect()}

    def rank(r):
        # NULL sorts lowest; ties fall back to the whole row.
        return tuple((x is not None, x if x is not None else 0) for x in (r[1], r[2], r[0], r[1], r[2], r[3]))

    expected = {}
    for r in rows:
        if r[0] not in expected or rank(r) > rank(expected[r[0]]):
            expected[r[0]] = r
    assert got == expected


entry_value = st.one_of(
    st.none(),
    st.sampled_from(["n/a", "", "é"]),
    st.integers(-2, 2),
    st.booleans(),
    st.lists(st.integers(0, 2), max_size=2),
    st.fixed_dictionaries(
        {"DataOwnerCode": st.sampled_from(["OP", "op"]), "LineDirection": st.sampled_from([1, "2", "x", 1.5])}
    ),
)
bodies = st.lists(st.tuples(st.sampled_from(["K1", "K2", "k1", "K 1", "Ké"]), entry_value), max_size=8)


def body_text(pairs, escape):
    parts = [f"{json.dumps(k, ensure_ascii=escape)}: {json.dumps(v, ensure_ascii=escape)}" for k, v in pairs]
    return "{" + ", ".join(parts) + "}"


@SETTINGS
@given(pairs_list=st.lists(bodies, min_size=1, max_size=4), escape=st.booleans())
def test_last_occurrences_match_plain_reading(spark, pairs_list, escape):
    texts = [body_text(p, escape) for p in pairs_list]
    responses = spark.createDataFrame(
        [(f"u{i}", 200, t) for i, t in enumerate(texts)], "url string, status int, body string"
    )
    df = explode_entries(keep_last_occurrences(with_entries(responses)), "url")
    got = Counter((r["url"], r["pk_line_id"], r["position"]) for r in df.collect())
    expected = Counter()
    for i, t in enumerate(texts):
        for k, (pos, _) in R.last_occurrences(R.parse_body(t)).items():
            expected[(f"u{i}", k, pos)] += 1
    assert got == expected


coordinate = st.one_of(
    st.integers(-200, 200),
    st.floats(-200, 200, allow_nan=False),
    st.sampled_from(["1", "", True, None]),
)
point_doc = st.fixed_dictionaries(
    {"type": st.sampled_from(["Point", "point", "LineString", 5])},
    optional={"coordinates": st.lists(coordinate, max_size=3), "extra": st.integers()},
)


@SETTINGS
@given(docs=st.lists(st.tuples(point_doc, st.booleans()), min_size=1, max_size=12))
def test_geo_points_match_plain_reading(spark, docs):
    from tests.test_integrity import python_point
    from tripline.functions.geo import geo_point

    texts = [json.dumps(d, indent=2 if spaced else None) for d, spaced in docs]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", geo_point(F.col("t")).alias("p")).collect()
    for t, p in got:
        expected = python_point(t)
        if expected is None:
            assert p is None, t
        else:
            assert p is not None and abs(p["lat"] - expected[0]) < 1e-9 and abs(p["lon"] - expected[1]) < 1e-9, t
