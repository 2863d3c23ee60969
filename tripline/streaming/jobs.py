"""Streaming jobs: publication counts, trip revenue and the live lines state.

Each job reads its table as a stream of files, keeps its running state in
Spark's state store (checkpointed with the offsets), and returns the final
state read from its sink.  A restart with the same work folder resumes after
the last committed batch without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators import feed as FD
from tripline.operators.storage import is_directory
from tripline.session import new_run_folder
from tripline.sources.tables import read_table, table_path
from tripline.specs import BOOKINGS, FEED_RESPONSES, LINE_BATCH_COLUMNS, TRANSIT_LINES, TRIPS
from tripline.streaming.runner import latest_by_key, run_available


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """A file stream over a table folder; a single-file table streams its folder filtered to that file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


# --- publications per creation day and country ---------------------------------------------

PUBLICATIONS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("departure_country", T.StringType()),
        T.StructField("publications", T.LongType()),
    ]
)


def stream_country_day_publications_from(
    spark: SparkSession, trips_path: str, work: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running count of live trip rows per UTC creation day and country, late rows included.

    No watermark is set: a row arriving days late still updates its day, and
    the state holds one counter per (day, country), which grows with the
    calendar and the country list, not with the rows.
    """
    trips = _stream(spark, trips_path, TRIPS.schema, files_per_batch)
    counts = (
        trips.where(F.col("deleted_at_date").isNull())
        .groupBy(F.to_date("created_at_date").alias("day"), "departure_country")
        .agg(F.count(F.lit(1)).alias("publications"))
    )
    run_available(counts, f"{work}/sink", f"{work}/checkpoint", ["day", "departure_country"])
    return latest_by_key(spark, f"{work}/sink", PUBLICATIONS_SCHEMA, ["day", "departure_country"])


# The final state equals this batch count over the whole table.
PUBLICATIONS_SQL = """
SELECT CAST(created_at_date AT TIME ZONE 'UTC' AS DATE) AS day, departure_country, count(*) AS publications
FROM trips WHERE deleted_at_date IS NULL GROUP BY ALL"""


def stream_country_day_publications(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    folder = work or new_run_folder(spark, "stream_country_day_publications")
    return stream_country_day_publications_from(spark, table_path(root, "trips"), folder)


# --- running revenue per trip ----------------------------------------------------------------

STEP_STATE_SCHEMA = T.StructType(
    [
        T.StructField("fk_trip_id", T.LongType()),
        T.StructField("fk_step_id", T.LongType()),
        T.StructField("bookings", T.LongType()),
        T.StructField("seats", T.LongType()),
    ]
)


def stream_trip_revenue_from(
    spark: SparkSession, bookings_path: str, steps: DataFrame, work: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running bookings, seats and revenue per trip; each booking id counts once across the stream.

    Bookings are deduplicated by id in the state store and summed per
    (trip, step).  Prices come from the static steps table only when the state
    is read: revenue is linear in seats, so one join of the (trip, step) state
    with the steps gives the same totals as pricing every booking, and no
    micro-batch has to scan the steps table.
    """
    bookings = _stream(spark, bookings_path, BOOKINGS.schema, files_per_batch).dropDuplicates(["pk_booking_id"])
    per_step = bookings.groupBy("fk_trip_id", "fk_step_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("number_of_seats").alias("seats")
    )
    run_available(per_step, f"{work}/sink", f"{work}/checkpoint", ["fk_trip_id", "fk_step_id"])
    state = latest_by_key(spark, f"{work}/sink", STEP_STATE_SCHEMA, ["fk_trip_id", "fk_step_id"])
    prices = steps.dropDuplicates(["pk_step_id"]).select(
        F.col("pk_step_id").alias("fk_step_id"), F.col("price_per_seat").alias("step_price")
    )
    return (
        state.join(prices, "fk_step_id", "left")
        .groupBy("fk_trip_id")
        .agg(
            F.sum("bookings").cast("bigint").alias("bookings"),
            F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats"),
            F.coalesce(F.sum(F.col("step_price") * F.col("seats")), F.lit(0)).cast("bigint").alias("revenue"),
        )
    )


# The final state equals this batch answer over the whole table.
TRIP_REVENUE_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings), s AS (SELECT DISTINCT pk_step_id, price_per_seat FROM steps)
SELECT b.fk_trip_id, count(*) AS bookings, CAST(coalesce(sum(b.number_of_seats), 0) AS BIGINT) AS seats,
  CAST(coalesce(sum(s.price_per_seat * b.number_of_seats), 0) AS BIGINT) AS revenue
FROM b LEFT JOIN s ON s.pk_step_id = b.fk_step_id GROUP BY b.fk_trip_id"""


def stream_trip_revenue(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    folder = work or new_run_folder(spark, "stream_trip_revenue")
    return stream_trip_revenue_from(spark, table_path(root, "bookings"), read_table(spark, root, "steps"), folder)


# --- the lines table kept current from the feed -------------------------------------------------

_WINNER_FIELDS = ["fetched_at", "url", "position", "uuid_line", *LINE_BATCH_COLUMNS[2:]]


def stream_lines_feed_from(
    spark: SparkSession,
    feed_path: str,
    initial: DataFrame,
    work: str,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The lines table after applying every accepted feed response as it arrives.

    Responses are accepted or rejected whole, as in the batch load; rejected
    ones are written to ``quarantine`` per batch.  The state keeps, per line
    key, the entry of the latest fetch (ties: greater url, then later
    position); the final table replaces each initial row of a touched key with
    that entry, stamped with its fetch time, and inserts new keys.
    """
    feed = _stream(spark, feed_path, FEED_RESPONSES.schema, files_per_batch)
    checked = FD.with_entries(feed)
    entries = FD.accepted_entries(checked, source, checked=True).withColumn("uuid_line", F.expr("uuid()"))
    winners = entries.groupBy("pk_line_id").agg(F.max(F.struct(*_WINNER_FIELDS)).alias("w"))
    flat = winners.select("pk_line_id", *[F.col(f"w.{c}").alias(c) for c in _WINNER_FIELDS])
    run_available(flat, f"{work}/sink", f"{work}/checkpoint", ["pk_line_id"])

    rejected = checked.where(~F.col("accepted")).select(*FD.RESPONSE_COLUMNS, "reject_reason")
    quarantine = (
        rejected.writeStream.foreachBatch(
            lambda b, i: b.write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={i}")
        )
        .option("checkpointLocation", f"{work}/quarantine_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    quarantine.awaitTermination()

    schema = T.StructType(
        [T.StructField("pk_line_id", T.StringType())]
        + [f for f in flat.schema.fields if f.name != "pk_line_id"]
    )
    state = latest_by_key(spark, f"{work}/sink", schema, ["pk_line_id"]).alias("s")
    t = initial.select(*TRANSIT_LINES.columns).alias("t")
    joined = t.join(state, F.col("t.pk_line_id") == F.col("s.pk_line_id"), "full_outer")
    touched = F.col("s.pk_line_id").isNotNull()
    cols = []
    for c in TRANSIT_LINES.columns:
        if c == "load_timestamp":
            cols.append(F.when(touched, F.col("s.fetched_at")).otherwise(F.col("t.load_timestamp")).alias(c))
        else:
            cols.append(F.when(touched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*cols)


def stream_lines_feed(spark: SparkSession, root: str, source: str | None = None, work: str | None = None) -> DataFrame:
    folder = work or new_run_folder(spark, "stream_lines_feed")
    return stream_lines_feed_from(
        spark, table_path(root, "feed_responses"), read_table(spark, root, "transit_lines"), folder, source
    )
