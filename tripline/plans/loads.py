"""Loading the transit-lines table: dated batches, staging, upserts and backfills.

Every load writes into a run folder of its own:

* ``staging``: the staged batch, replaced on each attempt and dropped once the
  merge has been written, also when the load fails;
* ``quarantine``: responses or rows the load refused, with the reason;
* ``transit_lines``: the new table, partitioned by day of ``load_timestamp``
  and sorted by ``line_public_number``;
* ``load_audit``: one row on what the load staged, updated, inserted and left
  untouched.

The table being read is never written over.  A run folder is complete exactly
when ``load_audit``, written last, carries Spark's commit marker, which is what
lets a stopped load be restarted without losing or doubling rows.

Unless given, a load's date is the newest date in its input and its run
timestamp is midnight at the end of that date, so replays are reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripline.operators import feed as FD
from tripline.operators.merge import load_audit, merge_upsert, newest_accepted_per_key, required_present, settle_batch, timestamp_column
from tripline.operators.storage import (
    day_of,
    drop_staging,
    ensure_distinct_paths,
    ensure_lines_table,
    is_committed,
    path_exists,
    publish,
    stage_table,
    write_clustered,
)
from tripline.session import new_run_folder
from tripline.sources.tables import read_table, table_path
from tripline.specs import LINE_BATCH_COLUMNS, LINE_SNAPSHOTS, TRANSIT_LINES


@dataclass
class LoadReport:
    """What one load did."""

    table_path: str
    loaded_rows: int = 0
    quarantined: int = 0
    required_nulls: dict = field(default_factory=dict)


def newest_date(df: DataFrame, column: str = "snapshot_date") -> dt.date:
    """The newest date in ``column``; for an empty table a day on which it holds nothing, so that a load changes nothing."""
    return df.agg(F.max(column)).first()[0] or dt.date(1970, 1, 1)


def end_of_day(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _write_lines(df: DataFrame, path: str, mode: str = "errorifexists", observe=None, drop=()) -> None:
    write_clustered(
        df, path, ["line_public_number"], "load_date", day_of("load_timestamp"), mode=mode, observe=observe, drop=drop,
        spread_by=["pk_line_id"],
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRANSIT_LINES.schema).parquet(path).select(*TRANSIT_LINES.columns)


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines table under ``root``; without rows before the first load has made it."""
    if not path_exists(spark, table_path(root, "transit_lines")):
        return spark.createDataFrame([], TRANSIT_LINES.schema)
    return read_table(spark, root, "transit_lines")


def check_required(batch: DataFrame) -> dict:
    """NULL counts of the required columns, computed in one pass; raises if any is non-zero."""
    row = batch.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in TRANSIT_LINES.required]).first()
    counts = row.asDict()
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise ValueError(f"required line columns hold NULLs: {bad}")
    return counts


# --- dated batches -------------------------------------------------------------------------


def write_snapshot_batches(responses: DataFrame, out: str, source: str | None = None) -> None:
    """Write the dated batches of ``responses`` under ``out``, one folder per snapshot date.

    Dates present in ``responses`` are replaced, by nothing where every response
    was refused; other dates already under ``out`` are left as they are (dynamic
    partition overwrite).  Rows written per date are recorded in
    ``{out}_row_counts`` the same way.
    """
    spark = responses.sparkSession
    batches = FD.snapshot_batches(responses, source)
    seen = Observation("snapshot_batches")
    write_clustered(
        batches, out, ["pk_line_id"], "snapshot_date", mode="overwrite",
        options={"partitionOverwriteMode": "dynamic"},
        observe=(seen, [F.collect_set("snapshot_date").alias("dates")]),
    )
    dates = responses.where("snapshot_date is not null").select("snapshot_date").distinct()
    written = set(seen.get["dates"] or [])
    for (day,) in dates.collect():  # one row per snapshot date
        if day not in written:
            empty = spark.createDataFrame([], LINE_SNAPSHOTS.schema).drop("snapshot_date")
            empty.write.mode("overwrite").parquet(f"{out}/snapshot_date={day.isoformat()}")
    rows = read_snapshot_batches(spark, out).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows_written"))
    counts = dates.join(rows, "snapshot_date", "left").select("snapshot_date", F.coalesce("rows_written", F.lit(0)).alias("rows_written"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(
        f"{out}_row_counts"
    )


def read_snapshot_batches(spark: SparkSession, path: str) -> DataFrame:
    """Dated batches under their declared schema, which also holds when every batch is empty."""
    return spark.read.schema(LINE_SNAPSHOTS.schema).parquet(path).select("snapshot_date", *LINE_BATCH_COLUMNS)


def write_line_snapshots(spark: SparkSession, root: str, output: str | None = None, source: str | None = None) -> DataFrame:
    """Transform each date's responses into its dated batch, one Parquet folder per date, and read them back."""
    out = output or f"{new_run_folder(spark, 'write_line_snapshots')}/line_snapshots"
    write_snapshot_batches(read_table(spark, root, "feed_responses"), out, source)
    return read_snapshot_batches(spark, out)


def stage_line_snapshot(spark: SparkSession, root: str, snapshot_date=None, run_ts=None, work: str | None = None):
    """Read one date's batch under the declared schema, stamp it and stage it.

    Returns ``(staged table, NULL counts per required column, staging folder)``.
    Rows failing a required column are left out of the staging table and
    counted; the caller drops the staging table after its merge.
    """
    snapshots = read_table(spark, root, "line_snapshots")
    day = _as_date(snapshot_date) if snapshot_date is not None else newest_date(snapshots)
    ts = run_ts if run_ts is not None else end_of_day(day)
    rows = snapshots.where(F.col("snapshot_date") == F.lit(day))
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in TRANSIT_LINES.required]).first().asDict()
    stamped = rows.where(required_present()).withColumn("load_timestamp", timestamp_column(ts)).select(*TRANSIT_LINES.columns)
    folder = work or new_run_folder(spark, "stage_line_snapshot")
    path = f"{folder}/staging/lines_{day:%Y%m%d}"
    staged = stage_table(spark, stamped, path)
    return staged, counts, path


def staged_line_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The staging table for the newest snapshot date (left for the merge that follows)."""
    staged, _, _ = stage_line_snapshot(spark, root)
    return staged


# --- upserts ---------------------------------------------------------------------------------


def _write_upsert(target: DataFrame, batch: DataFrame, day: dt.date, run_ts, folder: str, nulls: dict, mode: str = "errorifexists") -> str:
    """Write the table that upserting ``batch`` gives, and then what the load did to it."""
    spark, out = target.sparkSession, f"{folder}/transit_lines"
    staged, outcomes = batch.count(), ("updated", "inserted", "untouched")
    counted = Observation("lines_load")
    metrics = [F.count_if(F.col("_outcome") == outcome).alias(f"rows_{outcome}") for outcome in outcomes]
    merged = merge_upsert(target, batch, run_ts, outcome="_outcome")
    _write_lines(merged, out, mode=mode, observe=(counted, metrics), drop=["_outcome"])
    rows = {"rows_staged": staged} | {f"rows_{outcome}": counted.get[f"rows_{outcome}"] for outcome in outcomes}
    spark.range(1).select(
        F.lit(day).alias("snapshot_date"), timestamp_column(run_ts).alias("load_timestamp"),
        *[F.lit(n).cast("bigint").alias(name) for name, n in rows.items()],
        F.create_map(*[F.lit(x) for pair in nulls.items() for x in pair]).alias("required_nulls"),
    ).write.mode("overwrite").parquet(f"{folder}/load_audit")
    return out


def read_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the load that wrote run folder ``folder`` did: the row that ``line_load_audit`` has for it, and NULLs met per required column."""
    return spark.read.parquet(f"{folder}/load_audit")


def _upsert_staged(spark: SparkSession, target: DataFrame, batch: DataFrame, day: dt.date, run_ts, folder: str) -> str:
    """Stage ``batch``, check it and write the lines table it gives; the staging table goes, also on failure."""
    staging = new_run_folder(spark, "staged_lines")
    try:
        staged = stage_table(spark, batch, staging)
        return _write_upsert(target, staged, day, run_ts, folder, check_required(staged))
    finally:
        drop_staging(spark, staging)


def merge_lines_upsert(
    spark: SparkSession,
    root: str,
    snapshot_date=None,
    run_ts=None,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Upsert one date's settled snapshot rows into the lines table; written to a new folder.

    With ``table``, the catalog table of that name is pointed at the new folder
    once the write has committed, so readers of the table switch only to a
    complete version.
    """
    snapshots = read_table(spark, root, "line_snapshots")
    day = _as_date(snapshot_date) if snapshot_date is not None else newest_date(snapshots)
    ts = run_ts if run_ts is not None else end_of_day(day)
    folder = output or new_run_folder(spark, "merge_lines_upsert")
    ensure_distinct_paths(table_path(root, "transit_lines"), f"{folder}/transit_lines")
    staged, nulls, staging = stage_line_snapshot(spark, root, day, ts, work=folder)
    try:
        accepted, conflicting = settle_batch(staged.select(*LINE_BATCH_COLUMNS), by=())
        _, incomplete = settle_batch(snapshots.where(F.col("snapshot_date") == F.lit(day)).where(~required_present()))
        quarantined = incomplete.unionByName(conflicting.withColumn("snapshot_date", F.lit(day)))
        quarantined.write.mode("overwrite").parquet(f"{folder}/quarantine")
        out = _write_upsert(current_lines(spark, root), accepted, day, ts, folder, nulls)
    finally:
        drop_staging(spark, staging)
    if table:
        publish(spark, table, out)
    return read_lines(spark, out)


def load_lines_backfill(
    spark: SparkSession,
    root: str,
    start=None,
    end=None,
    run_ts=None,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Apply the dated snapshots from ``start`` to ``end`` (inclusive) oldest first, as one job.

    Each date is settled on its own (repeats once, rows missing a required
    column and keys with conflicting rows quarantined); since every upsert
    replaces whole rows, applying the dates in order equals upserting each
    key's row from the latest date that accepted it, which is one merge.
    """
    snapshots = read_table(spark, root, "line_snapshots")
    if start is not None:
        snapshots = snapshots.where(F.col("snapshot_date") >= F.lit(_as_date(start)))
    if end is not None:
        snapshots = snapshots.where(F.col("snapshot_date") <= F.lit(_as_date(end)))
    last = _as_date(end) if end is not None else newest_date(snapshots)
    if run_ts is None:
        run_ts = end_of_day(last)
    folder = output or new_run_folder(spark, "load_lines_backfill")
    accepted, quarantined = settle_batch(snapshots)
    quarantined.write.mode("overwrite").parquet(f"{folder}/quarantine")
    ensure_distinct_paths(table_path(root, "transit_lines"), f"{folder}/transit_lines")
    out = _upsert_staged(spark, current_lines(spark, root), newest_accepted_per_key(accepted), last, run_ts, folder)
    if table:
        publish(spark, table, out)
    return read_lines(spark, out)


# --- the whole load of one date -----------------------------------------------------------------


def _claim_run_folder(spark: SparkSession, work: str, day: dt.date, run_ts) -> None:
    """Tie ``work`` to one date and run timestamp, so that a restart never returns another load's table."""
    path = f"{work}/run"
    own = spark.range(1).select(F.lit(day).alias("snapshot_date"), timestamp_column(run_ts).alias("run_ts"))
    if not is_committed(spark, path):
        own.write.mode("overwrite").parquet(path)
    elif (held := spark.read.schema(own.schema).parquet(path).first()) != own.first():
        raise ValueError(f"{work} belongs to the load of {held['snapshot_date']} at {held['run_ts']}")


def run_lines_load(
    spark: SparkSession,
    feed: DataFrame,
    target: DataFrame,
    snapshot_date,
    run_ts,
    work: str,
    source: str | None = None,
    target_location: str | None = None,
) -> LoadReport:
    """Gate, flatten, clean, stamp, stage, validate and upsert one date's responses.

    ``work`` is the run folder; running again with the same folder finishes an
    interrupted attempt: a committed result is kept as it is, otherwise the
    staging table and any partial output are replaced.  A folder that belongs
    to another date or run timestamp is refused.
    """
    day = _as_date(snapshot_date)
    out = f"{work}/transit_lines"
    if target_location is not None:
        ensure_distinct_paths(target_location, out)
    _claim_run_folder(spark, work, day, run_ts)
    if is_committed(spark, f"{work}/load_audit"):
        return _load_report(spark, work)
    checked = FD.with_entries(feed.where(F.col("snapshot_date") == F.lit(day)))
    rejected = checked.where(~F.col("accepted")).select(*FD.RESPONSE_COLUMNS, "reject_reason")
    rejected.write.mode("overwrite").parquet(f"{work}/quarantine")
    newest = FD.newest_entry_per_key(FD.accepted_entries(checked, source, checked=True))
    batch = newest.select(F.expr("uuid()").alias("uuid_line"), *LINE_BATCH_COLUMNS[1:])
    staging = f"{work}/staging/lines_{day:%Y%m%d}"
    try:
        staged = stage_table(spark, batch, staging)
        _write_upsert(target, staged, day, run_ts, work, check_required(staged), mode="overwrite")
    finally:
        drop_staging(spark, staging)
    return _load_report(spark, work)


def _load_report(spark: SparkSession, work: str) -> LoadReport:
    audit = read_load_audit(spark, work).first()
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    return LoadReport(f"{work}/transit_lines", audit["rows_updated"] + audit["rows_inserted"], quarantined, audit["required_nulls"])


def load_lines_snapshot(
    spark: SparkSession,
    root: str,
    snapshot_date=None,
    run_ts=None,
    source: str | None = None,
    work: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load one snapshot date's feed responses into the lines table and return the new table.

    With ``table``, that catalog table is pointed at the new version once it has committed.
    """
    feed = read_table(spark, root, "feed_responses")
    day = _as_date(snapshot_date) if snapshot_date is not None else newest_date(feed)
    ts = run_ts if run_ts is not None else end_of_day(day)
    folder = work or new_run_folder(spark, "load_lines_snapshot")
    report = run_lines_load(
        spark, feed, current_lines(spark, root), day, ts, folder, source,
        target_location=table_path(root, "transit_lines"),
    )
    if table:
        publish(spark, table, report.table_path)
    return read_lines(spark, report.table_path)


def resume_lines_load(
    spark: SparkSession,
    root: str,
    work: str,
    snapshot_date=None,
    run_ts=None,
    source: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Finish a load of one date that stopped part way, using the run folder it left.

    The previous table is only read, so it stays readable throughout; a leftover
    staging table is replaced; partial output without a commit marker is
    rewritten; a committed result is returned as it is.
    """
    return load_lines_snapshot(spark, root, snapshot_date, run_ts, source, work=work, table=table)


def build_lines_table(
    spark: SparkSession,
    root: str,
    run_ts=None,
    source: str | None = None,
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Make the lines table from all feed responses so far, where there is none yet.

    Loading every date, oldest first, leaves each line with its entry of the
    newest accepted response, so all responses are read as one batch.  Refused
    responses are kept under ``quarantine`` with the reason.  With ``table``,
    the catalog gets an entry of that name; if it is there already, it is
    returned as it is and nothing is loaded.  ``run_ts`` defaults to the time
    of the load.
    """
    if table and spark.catalog.tableExists(table):
        return spark.table(table).select(*TRANSIT_LINES.columns)
    ts = run_ts if run_ts is not None else dt.datetime.now(dt.timezone.utc)
    feed = read_table(spark, root, "feed_responses")
    folder = output or new_run_folder(spark, "build_lines_table")
    FD.rejected_responses(feed).write.parquet(f"{folder}/quarantine")
    batch = FD.newest_dated_entries(feed, source).select(F.expr("uuid()").alias("uuid_line"), *LINE_BATCH_COLUMNS[1:])
    none_yet = spark.createDataFrame([], TRANSIT_LINES.schema)
    out = _upsert_staged(spark, none_yet, batch, newest_date(feed), ts, folder)
    if table:
        ensure_lines_table(spark, table, out)
        return spark.table(table).select(*TRANSIT_LINES.columns)
    return read_lines(spark, out)


def line_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each date's load does to the lines table, had the dates been loaded one after another from the current table."""
    return load_audit(read_table(spark, root, "line_snapshots"), current_lines(spark, root))


# --- SQL statements of the deterministic loads (newest date, run at the end of that day) ----------

_REQUIRED_SQL = " AND ".join(f"{c} IS NOT NULL" for c in TRANSIT_LINES.required)
_BATCH_SQL = ", ".join(LINE_BATCH_COLUMNS)


def _merge_sql(source_cte: str, run_ts_sql: str) -> str:
    cols = []
    for c in TRANSIT_LINES.columns:
        if c == "load_timestamp":
            cols.append(f"CASE WHEN s.pk_line_id IS NOT NULL THEN ({run_ts_sql}) ELSE t.load_timestamp END AS {c}")
        else:
            cols.append(f"CASE WHEN s.pk_line_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}")
    return f"""WITH {source_cte}
SELECT {", ".join(cols)}
FROM transit_lines t FULL OUTER JOIN src s ON s.pk_line_id = t.pk_line_id"""


STAGE_LINE_SNAPSHOT_SQL = f"""
WITH d AS (SELECT max(snapshot_date) AS d FROM line_snapshots)
SELECT uuid_line, pk_line_id, line_name, transport_type, line_public_number, data_owner_code,
  destination_name_50, line_planning_number, line_direction,
  CAST(d.d + 1 AS TIMESTAMP) AS load_timestamp, source_system
FROM line_snapshots, d WHERE snapshot_date = d.d AND {_REQUIRED_SQL}"""

MERGE_LINES_UPSERT_SQL = _merge_sql(
    f"""d AS (SELECT max(snapshot_date) AS d FROM line_snapshots),
rows AS (SELECT DISTINCT {_BATCH_SQL} FROM line_snapshots, d WHERE snapshot_date = d.d AND {_REQUIRED_SQL}),
src AS (SELECT * FROM rows WHERE pk_line_id IN (SELECT pk_line_id FROM rows GROUP BY pk_line_id HAVING count(*) = 1))""",
    "SELECT CAST(d + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' FROM d",
)

LOAD_LINES_BACKFILL_SQL = _merge_sql(
    f"""d AS (SELECT max(snapshot_date) AS d FROM line_snapshots),
rows AS (SELECT DISTINCT snapshot_date, {_BATCH_SQL} FROM line_snapshots WHERE {_REQUIRED_SQL}),
settled AS (SELECT * FROM rows WHERE (snapshot_date, pk_line_id) IN (
  SELECT (snapshot_date, pk_line_id) FROM rows GROUP BY snapshot_date, pk_line_id HAVING count(*) = 1)),
src AS (SELECT {_BATCH_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY pk_line_id ORDER BY snapshot_date DESC) AS rn FROM settled) WHERE rn = 1)""",
    "SELECT CAST(d + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' FROM d",
)

# Rows per date from each key's first load on: a key that the table lacks is inserted once and is one row from then on.
LINE_LOAD_AUDIT_SQL = f"""
WITH rows AS (SELECT DISTINCT snapshot_date, {_BATCH_SQL} FROM line_snapshots WHERE {_REQUIRED_SQL}),
batch AS (SELECT snapshot_date, pk_line_id FROM rows GROUP BY ALL HAVING count(*) = 1),
held AS (SELECT pk_line_id, count(*) AS n FROM transit_lines GROUP BY ALL),
told AS (SELECT snapshot_date, coalesce(n, 0) AS n, row_number() OVER (PARTITION BY pk_line_id ORDER BY snapshot_date) = 1 AS first
  FROM batch LEFT JOIN held USING (pk_line_id)),
runs AS (SELECT d.snapshot_date, count(n) AS staged, coalesce(sum(CASE WHEN n > 0 THEN n WHEN first THEN 0 ELSE 1 END), 0) AS updated,
    count(*) FILTER (n = 0 AND first) AS inserted
  FROM (SELECT DISTINCT snapshot_date FROM line_snapshots) d LEFT JOIN told USING (snapshot_date) GROUP BY ALL)
SELECT snapshot_date, CAST(snapshot_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS load_timestamp,
  staged AS rows_staged, CAST(updated AS BIGINT) AS rows_updated, inserted AS rows_inserted,
  CAST((SELECT count(*) FROM transit_lines) + sum(inserted) OVER (ORDER BY snapshot_date) - inserted - updated AS BIGINT) AS rows_untouched
FROM runs"""
