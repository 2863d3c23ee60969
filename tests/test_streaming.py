"""Streaming jobs equal their batch answers, also across restarts with new files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain_feed as R
from tests.conftest import _norm, assert_matches_sql, duckdb_rows, spark_rows
from tripline.session import new_run_folder
from tripline.sources.tables import read_table
from tripline.streaming import jobs as S
from tripline.streaming.runner import latest_by_key, run_available

PUBLICATIONS_SQL = S.PUBLICATIONS_SQL
REVENUE_SQL = S.TRIP_REVENUE_SQL


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_publications_stream_equals_batch(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_matches_sql(S.stream_country_day_publications(spark, root), root, PUBLICATIONS_SQL)


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one sub-batch each, in a deterministic order."""
    indexed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        indexed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_publications_stream_resumes_without_double_counting(spark, odd):
    work = new_run_folder(spark, "test-stream-restart")
    source = f"{work}/source"
    trips = read_table(spark, odd, "trips")
    indexed = trips.withColumn("_part", F.pmod(F.xxhash64(*trips.columns), F.lit(3)))
    first = indexed.where(F.col("_part") < 2).drop("_part")
    rest = indexed.where(F.col("_part") == 2).drop("_part")
    split_into_files(spark, first, source, 2)
    S.stream_country_day_publications_from(spark, source, work, files_per_batch=1)
    rest.coalesce(1).write.mode("append").parquet(source)
    resumed = S.stream_country_day_publications_from(spark, source, work, files_per_batch=1)
    assert_matches_sql(resumed, odd, PUBLICATIONS_SQL)
    again = S.stream_country_day_publications_from(spark, source, work, files_per_batch=1)
    assert spark_rows(again) == spark_rows(resumed)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_trip_revenue_stream_equals_batch(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_matches_sql(S.stream_trip_revenue(spark, root), root, REVENUE_SQL)


def test_trip_revenue_stream_counts_replayed_bookings_once(spark, odd):
    work = new_run_folder(spark, "test-revenue-restart")
    source = f"{work}/source"
    bookings = read_table(spark, odd, "bookings")
    split_into_files(spark, bookings, source, 2)
    steps = read_table(spark, odd, "steps")
    S.stream_trip_revenue_from(spark, source, steps, work, files_per_batch=1)
    # The same bookings arrive again in a later file.
    bookings.limit(500).coalesce(1).write.mode("append").parquet(source)
    resumed = S.stream_trip_revenue_from(spark, source, steps, work, files_per_batch=1)
    assert_matches_sql(resumed, odd, REVENUE_SQL)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_lines_feed_stream_matches_python(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, feed = duckdb_rows(root, "SELECT url, status, body, fetched_at, snapshot_date FROM feed_responses")
    best = {}
    for (url, status, body, fetched_at, _d), _n in feed.items():
        if not R.accepted(status, body):
            continue
        for pos, (k, v) in enumerate(R.parse_body(body)):
            rank = (fetched_at, url, pos)
            if k not in best or rank > best[k][0]:
                best[k] = (rank, R.fields(v), url.split("?")[0])
    _, target = duckdb_rows(root, "SELECT * FROM transit_lines")
    expected = Counter()
    seen = set()
    for row, n in target.items():
        key = row[1]
        if key in best:
            (fetched_at, _, _), f, src = best[key]
            expected[(key, *f, _norm(fetched_at), src)] += n
            seen.add(key)
        else:
            expected[row[1:]] += n
    for key, ((fetched_at, _, _), f, src) in best.items():
        if key not in seen:
            expected[(key, *f, _norm(fetched_at), src)] += 1
    df = S.stream_lines_feed(spark, root)
    got = Counter(tuple(_norm(x) for x in r[1:]) for r in df.collect())
    assert got == expected


def test_lines_feed_stream_resumes_without_reapplying(spark, odd):
    work = new_run_folder(spark, "test-lines-restart")
    source = f"{work}/source"
    feed = read_table(spark, odd, "feed_responses")
    early = feed.where(F.col("snapshot_date") <= F.lit("2022-12-23"))
    late = feed.where(F.col("snapshot_date") > F.lit("2022-12-23"))
    early.coalesce(1).write.parquet(source)
    initial = read_table(spark, odd, "transit_lines")
    S.stream_lines_feed_from(spark, source, initial, work, files_per_batch=1)
    late.coalesce(1).write.mode("append").parquet(source)
    resumed = S.stream_lines_feed_from(spark, source, initial, work, files_per_batch=1)
    whole = S.stream_lines_feed_from(spark, f"{work}/source", initial, new_run_folder(spark, "test-lines-whole"))

    def no_uuid(df):
        return spark_rows(df.drop("uuid_line"))

    assert no_uuid(resumed) == no_uuid(whole)
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    _, rows = duckdb_rows(odd, "SELECT status, body FROM feed_responses")
    assert quarantined == sum(n for (status, body), n in rows.items() if not R.accepted(status, body))


def test_a_long_stream_is_read_from_its_last_fold(spark):
    # Made-up counters: file n adds n to key 0 and to a key of its own.
    work = new_run_folder(spark, "test-stream-folds")
    for n in range(8):
        spark.createDataFrame([(0, n), (n + 1, n)], "k bigint, v bigint").coalesce(1).write.mode("append").parquet(f"{work}/source")
        stream = spark.readStream.schema("k bigint, v bigint").parquet(f"{work}/source")
        sums = stream.groupBy("k").agg(F.sum("v").alias("v"))
        run_available(sums, f"{work}/sink", f"{work}/checkpoint", ["k"], fold_every=3)  # a restart for every file
    state = latest_by_key(spark, f"{work}/sink", sums.schema, ["k"])
    assert {tuple(r) for r in state.collect()} == {(0, 28)} | {(n + 1, n) for n in range(8)}
    folders = {"/".join(path.split("/")[-3:-1]) for path in state.inputFiles()}
    assert folders == {"sink_folded/upto=5", "sink/batch_id=6", "sink/batch_id=7"}
