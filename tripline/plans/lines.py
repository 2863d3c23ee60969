"""Feed and transit-line jobs over a folder of tables, with their SQL statements.

The lineage value ``source`` defaults to the feed's base URL, read from each
response's URL without its query string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import feed as FD
from tripline.operators import lines as L
from tripline.operators.storage import day_of, write_clustered
from tripline.session import new_run_folder
from tripline.sources.tables import read_table
from tripline.specs import TRANSIT_LINES


def _feed(spark, root):
    return read_table(spark, root, "feed_responses")


def _snapshots(spark, root):
    return read_table(spark, root, "line_snapshots")


def _lines(spark, root):
    return read_table(spark, root, "transit_lines")


# --- the feed --------------------------------------------------------------------------


def gate_feed_status(spark: SparkSession, root: str) -> DataFrame:
    return FD.gate_counts(_feed(spark, root))


GATE_FEED_STATUS_SQL = """
SELECT snapshot_date, status, coalesce(status = 200, false) AS passed, count(*) AS responses
FROM feed_responses GROUP BY snapshot_date, status"""


def explode_feed_entries(spark: SparkSession, root: str) -> DataFrame:
    return FD.explode_feed_entries(_feed(spark, root))


def project_line_fields(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    return FD.project_line_fields(_feed(spark, root), source)


def clean_transport_type(spark: SparkSession, root: str) -> DataFrame:
    return FD.raw_transport_types(_feed(spark, root))


def feed_quality_by_date(spark: SparkSession, root: str) -> DataFrame:
    return FD.feed_quality_by_date(_feed(spark, root))


def lines_load_row_count(spark: SparkSession, root: str) -> DataFrame:
    return FD.batch_row_counts(_feed(spark, root))


def rejected_feed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses a load refuses, each with its reason: failed status, unparsable body, bad entry."""
    return FD.rejected_responses(_feed(spark, root))


def feed_fetch_timeliness(spark: SparkSession, root: str) -> DataFrame:
    return FD.fetch_timeliness(_feed(spark, root))


FEED_FETCH_TIMELINESS_SQL = """
WITH r AS (SELECT *, CAST(snapshot_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS day_end FROM feed_responses),
per_url AS (
  SELECT snapshot_date, url, count(*) AS fetches, count(*) FILTER (WHERE fetched_at >= day_end) AS late,
    max(epoch_us(fetched_at) - epoch_us(day_end)) / 3600000000.0 AS lag_hours
  FROM r GROUP BY snapshot_date, url)
SELECT snapshot_date, CAST(sum(fetches) AS BIGINT) AS responses, CAST(sum(late) AS BIGINT) AS late_responses,
  greatest(max(lag_hours), 0.0) AS max_lag_hours, count(*) FILTER (WHERE fetches > 1) AS retried_urls
FROM per_url GROUP BY snapshot_date"""


# --- snapshots and the lines table --------------------------------------------------------


def lines_required_violations(spark: SparkSession, root: str) -> DataFrame:
    return L.required_violations_by_date(_snapshots(spark, root))


LINES_REQUIRED_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT snapshot_date, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM line_snapshots GROUP BY snapshot_date"
    for c in TRANSIT_LINES.required
)


def latest_line_per_key(spark: SparkSession, root: str) -> DataFrame:
    return L.latest_line_per_key(_snapshots(spark, root))


_SNAPSHOT_COLUMNS_SQL = (
    "snapshot_date, uuid_line, pk_line_id, line_name, transport_type, line_public_number, "
    "data_owner_code, destination_name_50, line_planning_number, line_direction, source_system"
)

LATEST_LINE_PER_KEY_SQL = f"""
SELECT {_SNAPSHOT_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY pk_line_id ORDER BY snapshot_date DESC, uuid_line DESC) AS rn
  FROM line_snapshots WHERE pk_line_id IS NOT NULL) WHERE rn = 1"""


def duplicate_line_keys(spark: SparkSession, root: str) -> DataFrame:
    return L.duplicate_line_keys(_lines(spark, root))


DUPLICATE_LINE_KEYS_SQL = """
SELECT pk_line_id, count(*) AS n_rows FROM transit_lines GROUP BY pk_line_id HAVING count(*) >= 2"""


def dedupe_transit_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Repair the lines table to one row per key, written to a new location and read back."""
    path = output or f"{new_run_folder(spark, 'dedupe_transit_lines')}/transit_lines"
    repaired = L.dedupe_lines(_lines(spark, root))
    write_clustered(repaired, path, ["line_public_number"], "load_date", day_of("load_timestamp"))
    return spark.read.schema(TRANSIT_LINES.schema).parquet(path).select(*TRANSIT_LINES.columns)


_LINE_COLUMNS_SQL = (
    "uuid_line, pk_line_id, line_name, transport_type, line_public_number, data_owner_code, "
    "destination_name_50, line_planning_number, line_direction, load_timestamp, source_system"
)

DEDUPE_TRANSIT_LINES_SQL = f"""
SELECT {_LINE_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY pk_line_id
    ORDER BY load_timestamp DESC NULLS LAST, uuid_line DESC NULLS LAST) AS rn
  FROM transit_lines) WHERE rn = 1"""


def line_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return L.snapshot_diff(_snapshots(spark, root))


_DAILY_SQL = """daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, pk_line_id ORDER BY uuid_line DESC) AS rn
    FROM line_snapshots WHERE pk_line_id IS NOT NULL) WHERE rn = 1)"""

_SAME_SQL = " AND ".join(
    f"c.{c} IS NOT DISTINCT FROM p.{c}"
    for c in ("line_name", "transport_type", "line_public_number", "data_owner_code",
              "destination_name_50", "line_planning_number", "line_direction")
)

LINE_SNAPSHOT_DIFF_SQL = f"""
WITH {_DAILY_SQL},
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
          FROM (SELECT DISTINCT snapshot_date FROM line_snapshots)),
cur AS (SELECT d.* FROM daily d JOIN dates x ON x.snapshot_date = d.snapshot_date WHERE x.prev IS NOT NULL),
prv AS (SELECT x.snapshot_date AS at_date, d.* FROM daily d JOIN dates x ON x.prev = d.snapshot_date)
SELECT coalesce(c.snapshot_date, p.at_date) AS snapshot_date, coalesce(c.pk_line_id, p.pk_line_id) AS pk_line_id,
  CASE WHEN p.pk_line_id IS NULL THEN 'added' WHEN c.pk_line_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM cur c FULL OUTER JOIN prv p ON p.at_date = c.snapshot_date AND p.pk_line_id = c.pk_line_id
WHERE p.pk_line_id IS NULL OR c.pk_line_id IS NULL OR NOT ({_SAME_SQL})"""


def line_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return L.history_scd2(_snapshots(spark, root))


_BUSINESS_SQL = (
    "line_name, transport_type, line_public_number, data_owner_code, destination_name_50, "
    "line_planning_number, line_direction"
)

LINE_HISTORY_SCD2_SQL = f"""
WITH {_DAILY_SQL},
marked AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL OR NOT (
      {" AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _BUSINESS_SQL.split(", "))})
    THEN 1 ELSE 0 END AS start
  FROM daily WINDOW w AS (PARTITION BY pk_line_id ORDER BY snapshot_date)),
versioned AS (
  SELECT *, sum(start) OVER (PARTITION BY pk_line_id ORDER BY snapshot_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM marked),
runs AS (
  SELECT pk_line_id, version, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to
  FROM versioned GROUP BY pk_line_id, version)
SELECT r.pk_line_id, r.valid_from, r.valid_to,
  r.version = max(r.version) OVER (PARTITION BY r.pk_line_id) AS is_current,
  {", ".join(f"v.{c}" for c in _BUSINESS_SQL.split(", "))}
FROM runs r JOIN versioned v ON v.pk_line_id = r.pk_line_id AND v.snapshot_date = r.valid_from"""


def stale_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.stale_lines(_lines(spark, root), _snapshots(spark, root))


STALE_LINES_SQL = """
WITH newest AS (SELECT DISTINCT pk_line_id FROM line_snapshots
                WHERE snapshot_date = (SELECT max(snapshot_date) FROM line_snapshots)),
seen AS (SELECT pk_line_id, max(snapshot_date) AS last_snapshot_date FROM line_snapshots GROUP BY pk_line_id)
SELECT t.pk_line_id, max(t.load_timestamp) AS last_load, any_value(s.last_snapshot_date) AS last_snapshot_date
FROM transit_lines t LEFT JOIN seen s ON s.pk_line_id = t.pk_line_id
WHERE t.pk_line_id NOT IN (SELECT pk_line_id FROM newest WHERE pk_line_id IS NOT NULL)
GROUP BY t.pk_line_id"""


def lines_by_owner_type(spark: SparkSession, root: str) -> DataFrame:
    return L.lines_by_owner_type(_lines(spark, root))


LINES_BY_OWNER_TYPE_SQL = """
SELECT data_owner_code, transport_type, count(DISTINCT pk_line_id) AS n_lines
FROM transit_lines GROUP BY ALL"""


def fetch_feed_responses(spark: SparkSession, root: str, snapshot_date=None, fetch=None) -> DataFrame:
    """Fetch again every page URL the feed holds, on executors, and land the responses.

    Responses land in a new run folder for ``snapshot_date`` (today, UTC, by
    default); a transport failure lands as a row with a NULL status and the
    error text, so nothing is lost silently.
    """
    import datetime as dt

    from tripline.sources.feed import http_get, land_responses

    day = snapshot_date or dt.datetime.now(dt.timezone.utc).date()
    endpoints = _feed(spark, root).select("url").distinct()
    folder = new_run_folder(spark, "fetch_feed_responses")
    return land_responses(spark, endpoints, folder, day, fetch or http_get)


def missing_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages to fetch again before their lines pass for retired."""
    return FD.missing_pages(_feed(spark, root))


def reconcile_lines_table(spark: SparkSession, root: str) -> DataFrame:
    """Lines on which the lines table disagrees with what the feed last said, to see whether the loads landed."""
    return L.reconcile_lines(_lines(spark, root), FD.newest_dated_entries(_feed(spark, root)))
