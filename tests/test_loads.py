"""Loads: SQL agreement, a plain-Python reading of the feed load, restarts and layout."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain_feed as R
from tests.conftest import _norm, assert_matches_sql, duckdb_rows, spark_rows
from tripline.operators.storage import LINE_TABLE_LABELS, ensure_lines_table, is_committed, publish
from tripline.plans import loads as LD
from tripline.session import new_run_folder
from tripline.sources.tables import read_table
from tripline.specs import TRANSIT_LINES


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (LD.merge_lines_upsert, LD.MERGE_LINES_UPSERT_SQL),
        (LD.load_lines_backfill, LD.LOAD_LINES_BACKFILL_SQL),
        (LD.staged_line_snapshot, LD.STAGE_LINE_SNAPSHOT_SQL),
        (LD.line_load_audit, LD.LINE_LOAD_AUDIT_SQL),
    ],
    ids=["merge_lines_upsert", "load_lines_backfill", "stage_line_snapshot", "line_load_audit"],
)
def test_load_matches_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, root), root, sql)


def expected_snapshot_load(root, day, run_ts):
    """The lines table after loading ``day`` by a plain-Python reading of the feed."""
    _, feed = duckdb_rows(root, "SELECT url, status, body, fetched_at, snapshot_date FROM feed_responses")
    best = {}
    for (url, status, body, fetched_at, snapshot_date), _n in feed.items():
        if snapshot_date != day or not R.accepted(status, body):
            continue
        for pos, (k, v) in enumerate(R.parse_body(body)):
            rank = (fetched_at, url, pos)
            if k not in best or rank > best[k][0]:
                best[k] = (rank, R.fields(v), url.split("?")[0])
    _, target = duckdb_rows(root, "SELECT * FROM transit_lines")
    out = Counter()
    seen = set()
    for row, n in target.items():
        key = row[1]
        if key in best:
            _, f, src = best[key]
            out[(key, *f, run_ts, src)] += n
            seen.add(key)
        else:
            out[row[1:]] += n
    for key, (_, f, src) in best.items():
        if key not in seen:
            out[(key, *f, run_ts, src)] += 1
    return out


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_load_lines_snapshot_matches_python(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    day = dt.date(2022, 12, 27)
    df = LD.load_lines_snapshot(spark, root).cache()
    got = Counter(tuple(_norm(x) for x in r[1:]) for r in df.collect())
    assert got == expected_snapshot_load(root, day, dt.datetime(2022, 12, 28))
    touched = df.where(F.col("load_timestamp") == F.lit(dt.datetime(2022, 12, 28)))
    assert touched.select("uuid_line").distinct().count() == touched.count()


def test_load_quarantines_rejected_responses(spark, odd):
    work = new_run_folder(spark, "test-load")
    feed = read_table(spark, odd, "feed_responses")
    report = LD.run_lines_load(
        spark, feed, read_table(spark, odd, "transit_lines"), "2022-12-27", dt.datetime(2022, 12, 28), work
    )
    quarantine = spark.read.parquet(f"{work}/quarantine")
    _, rows = duckdb_rows(odd, "SELECT status, body FROM feed_responses WHERE snapshot_date = DATE '2022-12-27'")
    rejected = sum(n for (status, body), n in rows.items() if not R.accepted(status, body))
    assert report.quarantined == quarantine.count() == rejected
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0
    assert report.loaded_rows > 0


def test_restart_after_partial_write_equals_clean_load(spark, odd):
    day, run_ts = dt.date(2022, 12, 27), dt.datetime(2022, 12, 28)
    work = new_run_folder(spark, "test-resume")
    # An earlier attempt staged its batch and left output without a commit marker.
    LD.stage_line_snapshot(spark, odd, day, run_ts, work=work)
    read_table(spark, odd, "transit_lines").limit(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{work}/transit_lines")
    assert not is_committed(spark, f"{work}/transit_lines")
    resumed = LD.resume_lines_load(spark, odd, work, day, run_ts)
    clean = LD.load_lines_snapshot(spark, odd, day, run_ts)

    def no_uuid(df):
        return spark_rows(df.drop("uuid_line"))

    assert no_uuid(resumed) == no_uuid(clean)
    again = LD.resume_lines_load(spark, odd, work, day, run_ts)
    assert no_uuid(again) == no_uuid(clean)


def test_lines_table_layout(spark, sf001):
    work = new_run_folder(spark, "test-layout")
    LD.merge_lines_upsert(spark, sf001, output=work)
    raw = spark.read.parquet(f"{work}/transit_lines")
    assert "load_date" in raw.columns
    bad = raw.where(F.col("load_date") != F.to_date("load_timestamp")).count()
    assert bad == 0
    plan = raw.where(F.col("load_date") == F.lit(dt.date(2022, 12, 28)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_date" in plan


def test_write_line_snapshots_one_row_per_key(spark, odd):
    df = LD.write_line_snapshots(spark, odd).cache()
    assert df.count() == df.select("snapshot_date", "pk_line_id").distinct().count()
    _, feed = duckdb_rows(odd, "SELECT url, status, body, fetched_at, snapshot_date FROM feed_responses")
    keys = set()
    for (url, status, body, fetched_at, snapshot_date), _n in feed.items():
        if R.accepted(status, body):
            keys.update((snapshot_date, k) for k, _ in R.parse_body(body))
    assert {(r[0], r[1]) for r in df.select("snapshot_date", "pk_line_id").collect()} == keys


def test_first_load_makes_the_table(spark, odd):
    root = new_run_folder(spark, "test-first-load")
    read_table(spark, odd, "feed_responses").write.parquet(f"{root}/feed_responses.parquet")
    run_ts = dt.datetime(2022, 12, 28)
    first = LD.load_lines_snapshot(spark, root, "2022-12-27", run_ts)
    full = LD.load_lines_snapshot(spark, odd, "2022-12-27", run_ts)
    loaded = {r[0] for r in full.where(F.col("load_timestamp") == F.lit(run_ts)).select("pk_line_id").collect()}
    assert loaded and sorted(r[0] for r in first.select("pk_line_id").collect()) == sorted(loaded)


def test_load_reports_rows_it_wrote(spark, odd):
    work = new_run_folder(spark, "test-load-count")
    report = LD.run_lines_load(
        spark, read_table(spark, odd, "feed_responses"), read_table(spark, odd, "transit_lines"),
        "2022-12-27", dt.datetime(2022, 12, 28), work,
    )
    table = spark.read.parquet(report.table_path)
    assert report.loaded_rows == table.where(F.col("load_timestamp") == F.lit(dt.datetime(2022, 12, 28))).count()
    again = [spark, read_table(spark, odd, "feed_responses"), read_table(spark, odd, "transit_lines")]
    assert LD.run_lines_load(*again, "2022-12-27", dt.datetime(2022, 12, 28), work) == report
    with pytest.raises(ValueError, match="belongs to the load of 2022-12-27"):
        LD.run_lines_load(*again, "2022-12-26", dt.datetime(2022, 12, 27), work)


def test_lines_table_created_with_comments(spark):
    location = new_run_folder(spark, "test-ddl")
    ensure_lines_table(spark, "lines_ddl_check", location, labels={"team": "transit"})
    ensure_lines_table(spark, "lines_ddl_check", location)
    cols = {c.name: c for c in spark.catalog.listColumns("lines_ddl_check")}
    assert all(cols[c].description for c in cols)
    props = dict(spark.sql("SHOW TBLPROPERTIES lines_ddl_check").collect())
    assert props.get("team") == "transit"
    spark.sql("DROP TABLE lines_ddl_check")


def test_upsert_swaps_the_catalog_table_after_commit(spark, sf001):
    ensure_lines_table(spark, "lines_current", new_run_folder(spark, "test-swap"), "Made for a test.", {"team": "transit"})
    first = LD.merge_lines_upsert(spark, sf001, table="lines_current")
    assert spark_rows(spark.table("lines_current").select(*first.columns)) == spark_rows(first)
    later = dt.datetime(2023, 1, 5)
    second = LD.merge_lines_upsert(spark, sf001, run_ts=later, table="lines_current")
    current = spark.table("lines_current").select(*second.columns)
    assert spark_rows(current) == spark_rows(second)
    assert current.where(F.col("load_timestamp") == F.lit(later)).count() > 0
    assert spark.catalog.getTable("lines_current").description == "Made for a test."
    assert dict(spark.sql("SHOW TBLPROPERTIES lines_current").collect())["team"] == "transit"
    spark.sql("DROP TABLE lines_current")


def test_rewriting_one_date_keeps_the_others(spark, odd):
    out = f"{new_run_folder(spark, 'test-dated')}/line_snapshots"
    feed = read_table(spark, odd, "feed_responses")
    LD.write_snapshot_batches(feed, out)
    before = spark.read.parquet(out).cache()
    day = dt.date(2022, 12, 21)
    LD.write_snapshot_batches(feed.where(F.col("snapshot_date") == F.lit(day)), out)
    after = spark.read.parquet(out)
    other = F.col("snapshot_date") != F.lit(day)
    assert spark_rows(after.where(other)) == spark_rows(before.where(other))
    same_keys = after.where(~other).select("pk_line_id").distinct().count()
    assert same_keys == before.where(~other).select("pk_line_id").distinct().count()
    assert after.where(~other).count() == same_keys
    counts = {r["snapshot_date"]: r["rows_written"] for r in spark.read.parquet(f"{out}_row_counts").collect()}
    assert counts[day] == same_keys and len(counts) == before.select("snapshot_date").distinct().count()


def test_failed_load_drops_its_staging(spark, odd):
    from tripline.operators.storage import is_directory

    work = new_run_folder(spark, "test-failed-load")
    # A target missing required columns makes the merge fail after staging.
    broken_target = read_table(spark, odd, "transit_lines").drop("source_system")
    try:
        LD.run_lines_load(
            spark, read_table(spark, odd, "feed_responses"), broken_target, "2022-12-27", dt.datetime(2022, 12, 28), work
        )
    except Exception:
        pass
    else:
        raise AssertionError("the load should have failed")
    assert not is_directory(spark, f"{work}/staging/lines_20221227")
    assert not is_committed(spark, f"{work}/transit_lines")


def test_switching_versions_keeps_the_table_readable(spark, sf001):
    label, text = {"team": "drivers' desk"}, "The operators' lines \\ all of them"
    ensure_lines_table(spark, "lines_switched", new_run_folder(spark, "test-switch"), text, label)
    first = LD.merge_lines_upsert(spark, sf001, table="lines_switched")
    with pytest.raises(RuntimeError, match="incomplete"):
        publish(spark, "lines_switched", new_run_folder(spark, "test-switch"))
    assert spark.table("lines_switched").count() == first.count()
    assert spark.catalog.getTable("lines_switched").description == text
    assert dict(spark.sql("SHOW TBLPROPERTIES lines_switched").collect())["team"] == label["team"]
    day = spark.table("lines_switched").where(F.col("load_date") == F.lit(dt.date(2022, 12, 28)))
    assert "PartitionFilters: [isnotnull(load_date" in day._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE lines_switched")


def test_build_lines_table(spark, odd):
    run_ts = dt.datetime(2023, 1, 1)
    built = LD.build_lines_table(spark, odd, run_ts, "feed", table="lines_built")
    best = {}
    _, feed = duckdb_rows(odd, "SELECT url, status, body, fetched_at, snapshot_date FROM feed_responses")
    for (url, status, body, fetched_at, day), _n in feed.items():
        if R.accepted(status, body):
            for position, (key, value) in enumerate(R.parse_body(body)):
                best[key] = max(best.get(key, ((),)), ((day, fetched_at, url, position), R.text(value, "LineName")), key=lambda e: e[0])
    rows = built.collect()
    assert {r["pk_line_id"]: r["line_name"] for r in rows} == {key: name for key, (_, name) in best.items()}
    assert len({r["uuid_line"] for r in rows}) == len(rows) and {(r["load_timestamp"], r["source_system"]) for r in rows} == {(run_ts, "feed")}
    LD.merge_lines_upsert(spark, odd, table="lines_built")
    again = LD.build_lines_table(spark, odd, dt.datetime(2024, 1, 1), "feed", table="lines_built")
    assert again.where("source_system = 'feed' and load_timestamp >= '2024-01-01'").count() == 0
    properties = dict(spark.sql("SHOW TBLPROPERTIES lines_built").collect())
    assert properties.items() >= LINE_TABLE_LABELS.items()
    described = {c["col_name"]: c["comment"] for c in spark.sql("DESCRIBE TABLE lines_built").collect()}
    assert all(described[column] for column in TRANSIT_LINES.columns)
    spark.sql("DROP TABLE lines_built")


def test_loads_of_nothing_change_nothing(spark, odd):
    root = new_run_folder(spark, "test-empty")
    lines = read_table(spark, odd, "transit_lines")
    lines.write.parquet(f"{root}/transit_lines.parquet")
    for name in ("line_snapshots", "feed_responses"):
        read_table(spark, odd, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    for load in (LD.merge_lines_upsert, LD.load_lines_backfill, LD.load_lines_snapshot):
        assert spark_rows(load(spark, root)) == spark_rows(lines), load.__name__
    for load in (LD.staged_line_snapshot, LD.build_lines_table, LD.line_load_audit):
        assert load(spark, root).count() == 0, load.__name__


def test_a_load_records_what_it_did(spark, odd):
    first = LD.line_load_audit(spark, odd).orderBy("snapshot_date").first()
    work = new_run_folder(spark, "test-audit")
    LD.merge_lines_upsert(spark, odd, first["snapshot_date"], output=work)
    recorded = LD.read_load_audit(spark, work).first()
    assert {c: recorded[c] for c in first.asDict()} == first.asDict()
    assert recorded["required_nulls"].keys() == set(TRANSIT_LINES.required)
