"""Writing the carpooling tables as the model stores them.

Each job writes to a new folder (never over its input) and returns the stored
table read back.  Layouts follow the model: users by signup day, clustered by
the confirmation flags; trips by departure date, clustered by departure
country; steps and bookings unpartitioned, clustered by trip so a trip's rows
sit in the same files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.bookings import step_prices, unique_bookings, unique_steps
from tripline.operators.storage import day_of, drop_staging, ensure_distinct_paths, stage_table, write_clustered
from tripline.operators.versions import apply_trip_defaults, latest_per_key, latest_trip_version, latest_user_version
from tripline.session import new_run_folder
from tripline.sources.tables import read_table, table_path
from tripline.specs import BOOKINGS, STEPS, TRIPS, USERS, USER_FLAG_COLUMNS, TableSpec


def require_non_null(df: DataFrame, columns, table: str) -> None:
    """Raise before writing when a required column holds a NULL."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()
    bad = {c: n for c, n in row.items() if n}
    if bad:
        raise ValueError(f"{table}: required columns hold NULLs: {bad}")


def _newest_trips(trips: DataFrame) -> DataFrame:
    return latest_per_key(apply_trip_defaults(trips), ["pk_trip_id"], [F.col("last_updated_at_date"), F.col("price_per_seat")])


@dataclass(frozen=True)
class Layout:
    """How the model stores one table: the rows it keeps, and how they are partitioned and clustered."""

    spec: TableSpec
    rows: Callable[[DataFrame], DataFrame]
    cluster_by: tuple[str, ...]
    partition_by: str | None = None
    day_from: str | None = None

    def write(self, df: DataFrame, path: str) -> None:
        day = day_of(self.day_from) if self.day_from else None
        write_clustered(df, path, self.cluster_by, self.partition_by, day, spread_by=self.spec.key)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.spec.schema).parquet(path).select(*self.spec.columns)


LAYOUTS = {
    "users": Layout(USERS, latest_user_version, USER_FLAG_COLUMNS, "created_day", "created_at_date"),
    "trips": Layout(TRIPS, _newest_trips, ("departure_country",), "departure_date"),
    "steps": Layout(STEPS, unique_steps, ("fk_trip_id",)),
    "bookings": Layout(BOOKINGS, unique_bookings, ("fk_trip_id",)),
}


def _write_table(spark: SparkSession, root: str, name: str, output: str | None, required=()) -> DataFrame:
    layout = LAYOUTS[name]
    path = output or f"{new_run_folder(spark, f'write_{name}_table')}/{name}"
    ensure_distinct_paths(table_path(root, name), path)
    rows = layout.rows(read_table(spark, root, name))
    if required:
        require_non_null(rows, required, name)
    layout.write(rows, path)
    return layout.read(spark, path)


def write_users_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _write_table(spark, root, "users", output, USERS.required)


def write_trips_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _write_table(spark, root, "trips", output)


def write_steps_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _write_table(spark, root, "steps", output)


def write_bookings_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _write_table(spark, root, "bookings", output)


# --- tables in buckets by trip -------------------------------------------------------------


#: Per table, the column that holds the trip.
TRIP_KEYS = {"trips": "pk_trip_id", "steps": "fk_trip_id", "bookings": "fk_trip_id"}


def store_trip_buckets(spark: SparkSession, root: str, database: str, buckets: int = 200, output: str | None = None) -> dict[str, DataFrame]:
    """Store trips, steps and bookings as catalog tables in buckets by trip, and return them by name.

    Reports that join or sum them by trip then read matching buckets side by
    side and move no rows.  Take as many buckets as make one fit a task, and at
    least ``spark.sql.shuffle.partitions``, or Spark prefers to shuffle.  One
    task reads one bucket, so this suits tables in which no single trip holds a
    large share of the rows.  Existing tables are not replaced.
    """
    folder = output or new_run_folder(spark, "store_trip_buckets")
    for name, key in TRIP_KEYS.items():
        ensure_distinct_paths(table_path(root, name), f"{folder}/{name}")
        # Spark shuffles and buckets by the same hash: one file per bucket.
        rows = LAYOUTS[name].rows(read_table(spark, root, name)).repartition(buckets, key)
        rows.write.bucketBy(buckets, key).sortBy(key).option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}")
    return {name: spark.table(f"{database}.{name}") for name in TRIP_KEYS}


# --- one wide table of bookings ---------------------------------------------------------


def write_booking_facts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write one wide table of bookings with their price, trip, driver and passenger, clustered by trip.

    Every booking stays, also where a reference leads nowhere; its columns are
    NULL then.  What bookings look up is stored first, a row per key: both
    sides of each join then come straight from a shuffle, which lets Spark
    split the bookings of a busy trip or passenger among tasks.
    """
    path = output or f"{new_run_folder(spark, 'write_booking_facts')}/booking_facts"
    ensure_distinct_paths(table_path(root, "bookings"), path)
    bookings, steps, trips, users = (read_table(spark, root, name) for name in ("bookings", "steps", "trips", "users"))
    lookups = new_run_folder(spark, "booking_lookups")
    try:
        since = stage_table(spark, users.groupBy("pk_user_id").agg(F.min("created_at_date").alias("since")), f"{lookups}/users")
        prices = stage_table(spark, step_prices(steps), f"{lookups}/steps")
        rides = latest_trip_version(trips).select(
            F.col("pk_trip_id").alias("fk_trip_id"), "fk_driver_id", "departure_date", "departure_country", "arrival_country",
            F.col("deleted_at_date").isNotNull().alias("trip_deleted"),
        )
        rides = stage_table(
            spark, rides.join(since.withColumnsRenamed({"pk_user_id": "fk_driver_id", "since": "driver_since"}), "fk_driver_id", "left"), f"{lookups}/trips"
        )
        facts = (
            unique_bookings(bookings)
            .join(prices, "fk_step_id", "left")
            .join(rides, "fk_trip_id", "left")
            .join(since.withColumnsRenamed({"pk_user_id": "fk_passenger_id", "since": "passenger_since"}), "fk_passenger_id", "left")
            .select(
                "pk_booking_id", "fk_trip_id", "fk_step_id", "fk_passenger_id", "number_of_seats",
                (F.col("step_price_per_seat") * F.col("number_of_seats")).alias("price"),
                (F.col("step_trip_id") == F.col("fk_trip_id")).alias("step_in_trip"),
                "fk_driver_id", "departure_date", "departure_country", "arrival_country", "trip_deleted", "driver_since", "passenger_since",
            )
        )
        write_clustered(facts, path, ["fk_trip_id"], spread_by=["pk_booking_id"])
    finally:
        drop_staging(spark, lookups)
    return spark.read.schema(facts.schema).parquet(path)


WRITE_BOOKING_FACTS_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk_trip_id
  ORDER BY coalesce(last_updated_at_date, created_at_date) DESC, price_per_seat DESC) AS rn FROM trips) WHERE rn = 1),
u AS (SELECT pk_user_id, min(created_at_date) AS since FROM users GROUP BY 1)
SELECT b.pk_booking_id, b.fk_trip_id, b.fk_step_id, b.fk_passenger_id, b.number_of_seats,
  s.price_per_seat * b.number_of_seats AS price, s.fk_trip_id = b.fk_trip_id AS step_in_trip,
  t.fk_driver_id, t.departure_date, t.departure_country, t.arrival_country,
  CASE WHEN t.pk_trip_id IS NOT NULL THEN t.deleted_at_date IS NOT NULL END AS trip_deleted,
  d.since AS driver_since, p.since AS passenger_since
FROM (SELECT DISTINCT * FROM bookings) b
LEFT JOIN (SELECT DISTINCT pk_step_id, fk_trip_id, price_per_seat FROM steps) s ON s.pk_step_id = b.fk_step_id
LEFT JOIN t ON t.pk_trip_id = b.fk_trip_id
LEFT JOIN u d ON d.pk_user_id = t.fk_driver_id
LEFT JOIN u p ON p.pk_user_id = b.fk_passenger_id"""


# --- loading the whole model ----------------------------------------------------------


#: Per table, its references: (column, table it leads to).
REFERENCES = {
    "users": (),
    "trips": (("fk_driver_id", "users"),),
    "steps": (("fk_trip_id", "trips"),),
    "bookings": (("fk_trip_id", "trips"), ("fk_step_id", "steps"), ("fk_passenger_id", "users")),
}


def _with_reasons(name: str, extract: DataFrame, written: dict[str, DataFrame], staging: str) -> DataFrame:
    """The rows to keep of ``extract`` with ``reasons``: required values that are missing and references that lead to no written row.

    Ids that lead nowhere are found among the distinct ids and stored first.
    They are usually few, and Spark then joins them without moving whole rows.
    A booking has to meet its step, since the step's trip counts too.
    """
    rows = LAYOUTS[name].rows(extract)
    columns = rows.columns
    reasons = [F.when(F.col(c).isNull(), f"{c} is NULL") for c in LAYOUTS[name].spec.required]
    for column, parent in REFERENCES[name]:
        (key,) = LAYOUTS[parent].spec.key
        known = F.col(key).alias(column)
        if parent == "steps":
            steps = written[parent].select(known, F.col("fk_trip_id").alias("_step_trip"), F.lit(True).alias(f"_{column}"))
            rows = rows.join(steps, column, "left")
            reasons.append(F.when(F.col("_step_trip") != F.col("fk_trip_id"), "step belongs to another trip"))
            absent = F.col(f"_{column}").isNull()
        else:
            lost = extract.select(column).distinct().join(written[parent].select(known), column, "left_anti").withColumn(f"_{column}", F.lit(True))
            rows = rows.join(stage_table(extract.sparkSession, lost, f"{staging}/{column}"), column, "left")
            absent = F.col(column).isNull() | F.col(f"_{column}").isNotNull()
        reasons.append(F.when(absent, f"{column} is not in {parent}"))
    return rows.select(*columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def load_carpool_model(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load the four extracts into the model's tables, and account for every row that was read.

    Parents come first, so that a row that is kept out takes its children with
    it and every reference in the written tables resolves.  ``output`` then
    holds the tables in their layouts, and under ``rejected`` the rows kept
    out, each with its ``reasons``.
    """
    folder = output or new_run_folder(spark, "load_carpool_model")
    written, counts = {}, []
    try:
        for name, layout in LAYOUTS.items():
            path = f"{folder}/{name}"
            ensure_distinct_paths(table_path(root, name), path)
            extract = read_table(spark, root, name)
            checked = stage_table(spark, _with_reasons(name, extract, written, f"{folder}/checked/lost/{name}"), f"{folder}/checked/{name}")
            # Children look up the staged rows, which lie in fewer files than a table with a folder per day.
            written[name] = checked.where("size(reasons) = 0").drop("reasons")
            layout.write(written[name], path)
            checked.where("size(reasons) > 0").write.parquet(f"{folder}/rejected/{name}")
            rejected, kept = (checked.where(f"size(reasons) {sign} 0").count() for sign in (">", "="))
            read = extract.count()
            counts.append((name, read, read - rejected - kept, rejected, kept))
    finally:
        drop_staging(spark, f"{folder}/checked")
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_superseded bigint, rows_rejected bigint, rows_written bigint"
    )


# Rows left at each step: users by id, their trips, those trips' steps, and bookings that fit all three.
LOAD_CARPOOL_MODEL_SQL = """
WITH u AS (SELECT DISTINCT pk_user_id FROM users),
t0 AS (SELECT pk_trip_id, fk_driver_id FROM (SELECT *, row_number() OVER (PARTITION BY pk_trip_id
  ORDER BY coalesce(last_updated_at_date, created_at_date) DESC, price_per_seat DESC) AS rn FROM trips) WHERE rn = 1),
t AS (SELECT * FROM t0 WHERE fk_driver_id IN (FROM u)),
s0 AS (SELECT DISTINCT pk_step_id, fk_trip_id FROM steps),
s AS (SELECT * FROM s0 WHERE fk_trip_id IN (SELECT pk_trip_id FROM t)),
b0 AS (SELECT DISTINCT * FROM bookings),
b AS (SELECT * FROM b0 WHERE number_of_seats IS NOT NULL AND total_price IS NOT NULL AND fk_passenger_id IN (FROM u)
  AND (fk_step_id, fk_trip_id) IN (SELECT (pk_step_id, fk_trip_id) FROM s)),
n AS (SELECT 'users' AS name, (SELECT count(*) FROM users) AS r, (SELECT count(*) FROM u) AS kept, (SELECT count(*) FROM u) AS w
  UNION ALL SELECT 'trips', (SELECT count(*) FROM trips), (SELECT count(*) FROM t0), (SELECT count(*) FROM t)
  UNION ALL SELECT 'steps', (SELECT count(*) FROM steps), (SELECT count(*) FROM s0), (SELECT count(*) FROM s)
  UNION ALL SELECT 'bookings', (SELECT count(*) FROM bookings), (SELECT count(*) FROM b0), (SELECT count(*) FROM b))
SELECT name AS table_name, r AS rows_read, r - kept AS rows_superseded, kept - w AS rows_rejected, w AS rows_written FROM n"""

WRITE_STEPS_TABLE_SQL = "SELECT DISTINCT * FROM steps"

WRITE_BOOKINGS_TABLE_SQL = "SELECT DISTINCT * FROM bookings"
