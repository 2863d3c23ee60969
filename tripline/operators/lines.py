"""Transit-line state: snapshots, history, diffs and the destination table's rules.

The dated snapshots carry at most one batch per day, so a line key has at most
one row per date once repeats are settled; windows partitioned by line key
therefore hold one row per snapshot date, a size bounded by the calendar rather
than by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.operators.versions import latest_per_key
from tripline.specs import LINE_BUSINESS_COLUMNS, TRANSIT_LINES


def required_violations_by_date(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date and required column: rows where it is NULL (zeros included)."""
    required = TRANSIT_LINES.required
    counts = snapshots.groupBy("snapshot_date").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in required])
    ).alias("s")
    return counts.select("snapshot_date", stacked).select("snapshot_date", "s.column_name", "s.null_rows")


def latest_line_per_key(snapshots: DataFrame) -> DataFrame:
    """Each key's row from the newest date holding it; greatest uuid among that date's rows."""
    return latest_per_key(snapshots, ["pk_line_id"], [F.col("snapshot_date"), F.col("uuid_line")], drop_null_keys=True)


def one_row_per_date(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot_date, pk_line_id): the greatest uuid_line; NULL keys dropped."""
    return latest_per_key(snapshots, ["snapshot_date", "pk_line_id"], [F.col("uuid_line")], drop_null_keys=True)


def duplicate_line_keys(lines: DataFrame) -> DataFrame:
    return lines.groupBy("pk_line_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per key: the most recently loaded (NULL load time oldest), then the greatest uuid."""
    return latest_per_key(lines, ["pk_line_id"], [F.col("load_timestamp"), F.col("uuid_line")])


def _business_differs(a: str, b: str) -> Column:
    differs = F.lit(False)
    for c in LINE_BUSINESS_COLUMNS:
        differs = differs | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return differs


def _previous_dates(snapshots: DataFrame) -> DataFrame:
    """Each snapshot date with the previous date present in the table.

    The frame holds one row per calendar day of data, so ordering it in a single
    partition is bounded by the calendar, not by the rows.
    """
    dates = snapshots.select("snapshot_date").distinct()
    return dates.select(
        "snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_date")
    )


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Keys added, removed or changed between each date and the previous date present."""
    daily = one_row_per_date(snapshots).select("snapshot_date", "pk_line_id", *LINE_BUSINESS_COLUMNS)
    dates = _previous_dates(snapshots).where(F.col("previous_date").isNotNull())
    current = daily.join(dates.select("snapshot_date"), "snapshot_date", "inner").alias("cur")
    previous = (
        daily.withColumnRenamed("snapshot_date", "previous_date")
        .join(dates, "previous_date", "inner")
        .drop("previous_date")
        .alias("prev")
    )
    joined = current.join(
        previous,
        (F.col("cur.snapshot_date") == F.col("prev.snapshot_date")) & (F.col("cur.pk_line_id") == F.col("prev.pk_line_id")),
        "full_outer",
    )
    change = (
        F.when(F.col("prev.pk_line_id").isNull(), "added")
        .when(F.col("cur.pk_line_id").isNull(), "removed")
        .when(_business_differs("cur", "prev"), "changed")
    )
    return joined.select(
        F.coalesce("cur.snapshot_date", "prev.snapshot_date").alias("snapshot_date"),
        F.coalesce("cur.pk_line_id", "prev.pk_line_id").alias("pk_line_id"),
        change.alias("change_type"),
    ).where(F.col("change_type").isNotNull())


def history_scd2(snapshots: DataFrame) -> DataFrame:
    """Versions of each line: a new one starts whenever a business value changes.

    Dates on which a key is absent neither end nor split a version.
    """
    daily = one_row_per_date(snapshots).select("pk_line_id", "snapshot_date", *LINE_BUSINESS_COLUMNS)
    by_key = Window.partitionBy("pk_line_id").orderBy("snapshot_date")
    changed = F.lit(False)
    for c in LINE_BUSINESS_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_key))
    starts = F.when(F.lag("snapshot_date").over(by_key).isNull() | changed, 1).otherwise(0)
    versioned = daily.withColumn("_start", starts).withColumn(
        "_version", F.sum("_start").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = versioned.groupBy("pk_line_id", "_version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.min(F.struct("snapshot_date", *LINE_BUSINESS_COLUMNS)).alias("_first"),
    )
    newest = F.max("_version").over(Window.partitionBy("pk_line_id"))
    return runs.select(
        "pk_line_id",
        "valid_from",
        "valid_to",
        (F.col("_version") == newest).alias("is_current"),
        *[F.col(f"_first.{c}").alias(c) for c in LINE_BUSINESS_COLUMNS],
    )


def stale_lines(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Table keys absent from the newest snapshot date, with last load and last sighting."""
    newest_date = snapshots.select(F.max("snapshot_date")).scalar()
    on_newest = snapshots.where(F.col("snapshot_date") == newest_date).select("pk_line_id").distinct()
    last_seen = (
        snapshots.where(F.col("pk_line_id").isNotNull())
        .groupBy("pk_line_id")
        .agg(F.max("snapshot_date").alias("last_snapshot_date"))
    )
    return (
        lines.groupBy("pk_line_id")
        .agg(F.max("load_timestamp").alias("last_load"))
        .join(on_newest, "pk_line_id", "left_anti")
        .join(last_seen, "pk_line_id", "left")
        .select("pk_line_id", "last_load", "last_snapshot_date")
    )


def lines_by_owner_type(lines: DataFrame) -> DataFrame:
    return lines.groupBy("data_owner_code", "transport_type").agg(F.count_distinct("pk_line_id").alias("n_lines"))


def reconcile_lines(lines: DataFrame, newest: DataFrame) -> DataFrame:
    """Lines on which the table and the feed's ``newest`` entry per line disagree, with what is wrong.

    ``missing`` lines are only in the feed and ``retired`` ones only in the
    table; a ``repeated`` line stands on several rows of the table; a
    ``changed`` one differs in the columns that ``differences`` names.
    """
    values = F.struct(*LINE_BUSINESS_COLUMNS)
    held = lines.groupBy("pk_line_id").agg(F.count(F.lit(1)).alias("rows"), F.max(values).alias("held"))
    both = held.join(newest.select("pk_line_id", values.alias("told")), "pk_line_id", "full_outer")
    differing = [F.when(~F.col(f"held.{c}").eqNullSafe(F.col(f"told.{c}")), c) for c in LINE_BUSINESS_COLUMNS]
    state = (
        F.when(F.col("rows").isNull(), "missing")
        .when(F.col("told").isNull(), "retired")
        .when(F.col("rows") > 1, "repeated")
        .when(F.coalesce(*differing).isNotNull(), "changed")
    )
    return both.select("pk_line_id", state.alias("state"), F.when(state == "changed", F.concat_ws(",", *differing)).alias("differences")).where(
        "state is not null"
    )
