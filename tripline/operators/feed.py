"""Gating, flattening and validating feed responses.

A response body is parsed once per row into an ordered array of entries
``(pos, key, value)``.  All per-body logic (last occurrence of a repeated key,
validation of every entry, counts for the quality profile) runs on that array
with higher-order functions inside the row, so no shuffle is needed until rows
from different responses must meet (the newest entry per line key).

Scale comes from many payloads: one body is parsed inside one task, so a
single huge body cannot be split, but a feed of many pages spreads freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.feed import (
    clean_transport_type,
    entry_has_required,
    integer_field,
    json_kind,
    payload_entries,
    string_field,
)
from tripline.operators.storage import stored
from tripline.operators.versions import latest_per_key
from tripline.specs import FEED_FIELD_COLUMNS, LINE_BATCH_COLUMNS

RESPONSE_COLUMNS = ("url", "status", "body", "fetched_at", "snapshot_date")


def passed_gate(status: Column) -> Column:
    """A response may be processed only when its status is exactly 200."""
    return F.coalesce(status == 200, F.lit(False))


def gate_counts(responses: DataFrame) -> DataFrame:
    """Responses per (snapshot_date, status), with whether that status passes."""
    counts = responses.groupBy("snapshot_date", "status").agg(F.count(F.lit(1)).alias("responses"))
    return counts.select("snapshot_date", "status", passed_gate(F.col("status")).alias("passed"), "responses")


def with_entries(responses: DataFrame) -> DataFrame:
    """Adds ``entries``: the ordered entries of a 200 body that is a JSON object, else NULL.

    Also adds the per-body facts later steps need: whether every entry is an
    object carrying the required fields (``accepted``), and why not (``reject_reason``).

    An entry may repeat a field, as JSON allows; the session setting for that is
    turned on here, since it is read when the query runs.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    entries = F.when(passed_gate(F.col("status")), payload_entries(F.col("body")))
    # Produced through a one-element inline, so every later use reads the parsed
    # entries instead of Catalyst inlining the JSON parse into each of them.
    df = responses.select("*", F.inline(F.array(F.struct(entries.alias("entries")))))
    all_objects = F.forall("entries", lambda e: json_kind(e["value"]) == "object")
    all_required = F.forall("entries", lambda e: entry_has_required(e["value"]))
    reason = (
        F.when(~passed_gate(F.col("status")), F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("missing"))))
        .when(F.col("entries").isNull(), F.lit("body is not a JSON object"))
        .when(~all_objects, F.lit("entry is not an object"))
        .when(~all_required, F.lit("entry lacks a required field"))
    )
    return df.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def explode_entries(df: DataFrame, *keep: str) -> DataFrame:
    """One row per top-level occurrence, in body order, with ``position``, key and value."""
    return df.select(*keep, F.explode("entries").alias("e")).select(
        *keep,
        F.col("e.pos").alias("position"),
        F.col("e.key").alias("pk_line_id"),
        F.col("e.value").alias("value"),
    )


def explode_feed_entries(responses: DataFrame) -> DataFrame:
    """Every top-level entry of every 200 object body, with its JSON kind."""
    exploded = explode_entries(with_entries(responses), "url", "fetched_at", "snapshot_date")
    return exploded.select(
        "url",
        "fetched_at",
        "snapshot_date",
        F.col("position").cast("int").alias("position"),
        "pk_line_id",
        json_kind(F.col("value")).alias("entry_kind"),
    )


def _by_key_then_position(left: Column, right: Column) -> Column:
    return (
        F.when(left["key"] < right["key"], -1)
        .when(left["key"] > right["key"], 1)
        .when(left["pos"] < right["pos"], -1)
        .when(left["pos"] > right["pos"], 1)
        .otherwise(0)
    )


def keep_last_occurrences(df: DataFrame, column: str = "entries") -> DataFrame:
    """Keeps, in ``column``, only the entries whose key does not occur again later in the body.

    Sorting the entries by (key, position) puts the occurrences of one key next
    to each other, so the last one is the element whose successor has another
    key; pairing the sorted array with itself shifted by one finds them in one
    pass.  No lambda refers to a column outside itself, so the body is parsed
    once per row whatever Catalyst inlines.
    """
    ordered = F.array_sort(F.col(column), _by_key_then_position)
    df = df.withColumn("_sorted", ordered)
    nxt = F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(1)))
    last = F.zip_with("_sorted", nxt, lambda a, b: F.when(b.isNull() | (b["key"] != a["key"]), a))
    return df.withColumn(column, F.filter(last, lambda e: e.isNotNull())).drop("_sorted")


def source_column(source: str | None) -> Column:
    """Lineage value: the given source, or by default the response URL without its query."""
    if source is None:
        return F.regexp_replace(F.col("url"), r"\?.*$", "")
    return F.lit(source)


def line_fields(value: Column) -> list[Column]:
    """The seven batch columns read from one object entry."""
    out = []
    for field_name, column in FEED_FIELD_COLUMNS:
        if column == "line_direction":
            out.append(integer_field(value, field_name).alias(column))
        elif column == "transport_type":
            out.append(clean_transport_type(string_field(value, field_name)).alias(column))
        else:
            out.append(string_field(value, field_name).alias(column))
    return out


def project_line_fields(responses: DataFrame, source: str | None = None) -> DataFrame:
    """Typed batch rows from every object entry, the last occurrence of a key per body."""
    df = keep_last_occurrences(with_entries(responses))
    exploded = explode_entries(df, "url", "fetched_at", "snapshot_date").where(
        json_kind(F.col("value")) == "object"
    )
    return exploded.select(
        "url",
        "fetched_at",
        "snapshot_date",
        F.expr("uuid()").alias("uuid_line"),
        "pk_line_id",
        *line_fields(F.col("value")),
        source_column(source).alias("source_system"),
    )


def raw_transport_types(responses: DataFrame) -> DataFrame:
    """Raw TransportType values of the entries ``project_line_fields`` reads, with counts."""
    df = keep_last_occurrences(with_entries(responses))
    exploded = explode_entries(df).where(json_kind(F.col("value")) == "object")
    raw = string_field(F.col("value"), "TransportType")
    return (
        exploded.groupBy(raw.alias("raw_transport_type"))
        .agg(F.count(F.lit(1)).alias("entries"))
        .select("raw_transport_type", clean_transport_type(F.col("raw_transport_type")).alias("transport_type"), "entries")
    )


def accepted_entries(responses: DataFrame, source: str | None = None, checked: bool = False) -> DataFrame:
    """Entries of accepted responses, with their response's fetch time, url and position.

    ``checked`` says ``responses`` already went through ``with_entries``.
    """
    df = (responses if checked else with_entries(responses)).where(F.col("accepted"))
    exploded = explode_entries(df, "url", "fetched_at", "snapshot_date")
    return exploded.select(
        "url", "fetched_at", "snapshot_date", "position", "pk_line_id", *line_fields(F.col("value")),
        source_column(source).alias("source_system"),
    )


def newest_entry_per_key(entries: DataFrame, keys: tuple[str, ...] = ("pk_line_id",)) -> DataFrame:
    """Per key, the entry of the latest fetch; ties go to the greater url, then the later position."""
    order = [F.col("fetched_at"), F.col("url"), F.col("position")]
    return latest_per_key(entries, list(keys), order)


def newest_dated_entries(responses: DataFrame, source: str | None = None) -> DataFrame:
    """What the feed last said about each line: its entry of the newest date's latest accepted response."""
    order = [F.col(c) for c in ("snapshot_date", "fetched_at", "url", "position")]
    return latest_per_key(accepted_entries(responses, source), ["pk_line_id"], order)


def snapshot_batches(responses: DataFrame, source: str | None = None) -> DataFrame:
    """The dated batch: one row per (snapshot_date, pk_line_id) from accepted responses."""
    newest = newest_entry_per_key(accepted_entries(responses, source), ("snapshot_date", "pk_line_id"))
    return newest.select("snapshot_date", F.expr("uuid()").alias("uuid_line"), *LINE_BATCH_COLUMNS[1:])


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses a load will not apply, each with the reason."""
    return with_entries(responses).where(~F.col("accepted")).select(*RESPONSE_COLUMNS, "reject_reason")


def feed_quality_by_date(responses: DataFrame) -> DataFrame:
    """Per snapshot date: responses, failures, unparsable bodies, entry faults and accepted responses."""
    df = with_entries(responses)
    ok = passed_gate(F.col("status"))
    parsable = ok & F.col("entries").isNotNull()
    entries = F.coalesce(F.col("entries"), F.array())
    n_entries = F.size(entries)
    bad = F.size(F.filter(entries, lambda e: json_kind(e["value"]) != "object"))
    repeated = n_entries - F.size(F.array_distinct(F.transform(entries, lambda e: e["key"])))
    missing = F.size(
        F.filter(entries, lambda e: (json_kind(e["value"]) == "object") & ~entry_has_required(e["value"]))
    )
    return df.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~ok).alias("non_200"),
        F.count_if(ok & F.col("entries").isNull()).alias("unparsable"),
        F.sum(F.when(parsable, n_entries).otherwise(0)).cast("bigint").alias("entries"),
        F.sum(F.when(parsable, bad).otherwise(0)).cast("bigint").alias("bad_entries"),
        F.sum(F.when(parsable, repeated).otherwise(0)).cast("bigint").alias("repeated_keys"),
        F.sum(F.when(parsable, missing).otherwise(0)).cast("bigint").alias("missing_required"),
        F.count_if(F.col("accepted")).alias("accepted"),
    )


def batch_row_counts(responses: DataFrame) -> DataFrame:
    """Per snapshot date in the feed: rows its batch holds (distinct keys of accepted responses)."""
    dates = responses.select("snapshot_date").distinct()
    keys = (
        explode_entries(with_entries(responses).where(F.col("accepted")), "snapshot_date")
        .groupBy("snapshot_date")
        .agg(F.count_distinct("pk_line_id").alias("result_length"))
    )
    return dates.join(keys, "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("result_length", F.lit(0)).cast("bigint").alias("result_length")
    )


def fetch_timeliness(responses: DataFrame) -> DataFrame:
    """Per snapshot date: responses, those fetched after the date ended, the worst lag, and retried pages.

    A run that fetches after its date stores current data under an old date,
    so late responses are worth watching before a backfill replays them.
    """
    day_end = F.date_add(F.col("snapshot_date"), 1).cast("timestamp")
    lag_hours = (F.unix_micros(F.col("fetched_at")) - F.unix_micros(day_end)) / F.lit(3_600_000_000)
    per_url = responses.groupBy("snapshot_date", "url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("fetched_at") >= day_end).alias("late"),
        F.max(lag_hours).alias("lag_hours"),
    )
    return per_url.groupBy("snapshot_date").agg(
        F.sum("fetches").alias("responses"),
        F.sum("late").alias("late_responses"),
        F.greatest(F.max("lag_hours"), F.lit(0.0)).alias("max_lag_hours"),
        F.count_if(F.col("fetches") > 1).alias("retried_urls"),
    )


def missing_pages(responses: DataFrame) -> DataFrame:
    """Pages without an accepted response on a date, of every url and every date that ``responses`` holds.

    Per page: how often it was tried that day and the last status, the date of
    its last accepted response, and how many of the lines that it held then no
    other page of the day brings.  The urls can be fetched again as they are.
    """
    keys = F.when(F.col("accepted"), F.array_distinct(F.transform("entries", lambda e: e["key"])))
    read = stored(
        with_entries(responses).select("snapshot_date", "url", "status", "fetched_at", F.md5(F.col("body").cast("binary")).alias("body"), keys.alias("keys")),
        "feed-pages",
    )
    pages = read.groupBy("snapshot_date", "url").agg(
        F.count_distinct(F.struct("status", "fetched_at", "body")).alias("attempts"),
        F.max(F.struct("fetched_at", "status"))["status"].alias("last_status"),
        F.max(F.when(F.col("keys").isNotNull(), F.col("snapshot_date"))).alias("accepted_date"),
    )
    dates = [F.lit(day) for (day,) in read.select("snapshot_date").distinct().collect()]  # one value per day
    if not dates:
        dates = [F.lit(None).cast("date")]
    expected = read.select("url").distinct().select(F.explode(F.array(*dates)).alias("snapshot_date"), "url")
    earlier = Window.partitionBy("url").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)  # a row per date
    missing = (
        expected.join(pages, ["snapshot_date", "url"], "left")
        .withColumn("last_accepted_date", F.max("accepted_date").over(earlier))
        .where("accepted_date is null")
        .select("snapshot_date", "url", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status", "last_accepted_date")
    )
    held = read.select("snapshot_date", "url", F.explode("keys").alias("pk_line_id"))
    lost = (
        missing.select("snapshot_date", "url", "last_accepted_date")
        .join(held.withColumnRenamed("snapshot_date", "last_accepted_date"), ["url", "last_accepted_date"])
        .distinct()
        .join(held.select("snapshot_date", "pk_line_id").distinct(), ["snapshot_date", "pk_line_id"], "left_anti")
        .groupBy("snapshot_date", "url")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    lines = F.when(F.col("last_accepted_date").isNotNull(), F.coalesce("lines", F.lit(0)))
    return missing.join(lost, ["snapshot_date", "url"], "left").withColumn("lines_missing", lines).drop("lines")
