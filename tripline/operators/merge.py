"""Cleaning a batch of line rows and upserting it into the lines table by key.

The upsert joins the target to the batch by line key: a matched target row takes
every batch column (NULLs overwrite values) and the run's timestamp, and every
other target row passes through unchanged.  Batch keys that the target lacks are
added.  A small batch can then be broadcast, and the table is not shuffled.
Nothing is deleted and no recency test applies, so the last load wins.  A key held by several target rows is replaced on each of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.specs import LINE_BATCH_COLUMNS, TRANSIT_LINES


def timestamp_column(value) -> Column:
    """A timestamp column from a ``datetime``, ISO text, or a column; without a zone the time is UTC."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def required_present() -> Column:
    """Whether a row holds every column that the lines table requires."""
    ok = F.lit(True)
    for c in TRANSIT_LINES.required:
        ok = ok & F.col(c).isNotNull()
    return ok


def settle_batch(rows: DataFrame, by: tuple[str, ...] = ("snapshot_date",)) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) rows of a batch, per ``by`` (usually the snapshot date).

    Exact repeats count once.  Rows missing a required column are quarantined,
    and so is a key that still has several different rows within its group.
    Both checks run in one grouped aggregation: the least and greatest row of a
    key are equal exactly when all its rows are copies.
    """
    cols = [c for c in rows.columns if c not in by]
    row = F.struct(*[F.col(c) for c in cols])
    valid = rows.where(required_present())
    bad_rows = rows.where(~required_present()).withColumn("reason", F.lit("required column is NULL"))
    per_key = valid.groupBy(*by, "pk_line_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    unique = per_key.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    accepted = unique.select(*by, *[F.col(f"_lo.{c}").alias(c) for c in cols if c != "pk_line_id"], "pk_line_id")
    accepted = accepted.select(*rows.columns)
    conflicts = (
        valid.join(per_key.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*by, "pk_line_id"), [*by, "pk_line_id"], "left_semi")
        .withColumn("reason", F.lit("key has several different rows"))
    )
    return accepted, bad_rows.unionByName(conflicts)


def merge_upsert(target: DataFrame, batch: DataFrame, run_ts, outcome: str | None = None) -> DataFrame:
    """The lines table after upserting ``batch`` (one row per key) by ``pk_line_id``.

    The batch is read more than once, so it must give the same rows each time.
    ``outcome`` names a column to add that says of each row whether it was
    updated, inserted or left untouched, so the caller can count them while the
    table is written.
    """
    ts = timestamp_column(run_ts)
    rows = batch.select(*LINE_BATCH_COLUMNS)
    known = target.select("pk_line_id").join(rows.select("pk_line_id"), "pk_line_id", "left_semi").distinct()
    added = rows.join(known, "pk_line_id", "left_anti").withColumn("load_timestamp", ts)
    t = target.select(*TRANSIT_LINES.columns).alias("t")
    s = rows.alias("s")
    joined = t.join(s, F.col("t.pk_line_id") == F.col("s.pk_line_id"), "left")
    from_batch = F.col("s.pk_line_id").isNotNull()
    out = []
    for c in TRANSIT_LINES.columns:
        if c == "load_timestamp":
            out.append(F.when(from_batch, ts).otherwise(F.col("t.load_timestamp")).alias(c))
        else:
            out.append(F.when(from_batch, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    if outcome:
        out.append(F.when(from_batch, "updated").otherwise("untouched").alias(outcome))
        added = added.withColumn(outcome, F.lit("inserted"))
    return joined.select(*out).unionByName(added)


def newest_accepted_per_key(accepted: DataFrame) -> DataFrame:
    """Per key, the row from the latest date on which it was accepted.

    Applying dated batches oldest first with whole-row replacement leaves each
    key with its last applied row, which is this row.
    """
    cols = [c for c in accepted.columns if c not in ("snapshot_date", "pk_line_id")]
    best = F.max(F.struct("snapshot_date", *cols)).alias("_best")
    return accepted.groupBy("pk_line_id").agg(best).select(
        "pk_line_id", F.col("_best.snapshot_date").alias("snapshot_date"), *[F.col(f"_best.{c}").alias(c) for c in cols]
    )


def load_audit(snapshots: DataFrame, target: DataFrame) -> DataFrame:
    """Rows staged, updated, inserted and left untouched by each dated batch, loaded oldest first into ``target``.

    No load is replayed: a key that ``target`` holds is updated on each of its
    rows every time; any other key is inserted on the first date that accepts
    it and is one row to update from then on.
    """
    accepted, _ = settle_batch(snapshots)
    held = target.groupBy("pk_line_id").agg(F.count(F.lit(1)).alias("held"))
    dates = Window.partitionBy("pk_line_id").orderBy("snapshot_date")  # a key has one row per date
    told = (
        accepted.select("snapshot_date", "pk_line_id")
        .withColumn("is_first", F.row_number().over(dates) == 1)
        .join(held, "pk_line_id", "left")
    )
    is_new = F.col("held").isNull() & F.col("is_first")
    runs = told.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.sum(F.when(is_new, 0).otherwise(F.coalesce("held", F.lit(1)))).alias("rows_updated"),
        F.count_if(is_new).alias("rows_inserted"),
    )
    before = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)  # over one row per date
    size = F.coalesce(F.sum("rows_inserted").over(before), F.lit(0)) + F.lit(target.count())
    return (
        snapshots.select("snapshot_date").distinct()
        .join(runs, "snapshot_date", "left").fillna(0)
        .select(
            "snapshot_date", F.date_add("snapshot_date", 1).cast("timestamp").alias("load_timestamp"), "rows_staged", "rows_updated",
            "rows_inserted", (size - F.col("rows_updated")).alias("rows_untouched"),
        )
    )
