"""Writing tables in the model's layouts, staging, and committed-output checks.

Layout: a table partitioned by a day column is range-partitioned on
(day, cluster keys) and sorted the same way before the write, so each task
writes few partition folders, files come out ordered by the cluster keys, and
Parquet min/max statistics let readers skip row groups.  A day that holds most
of the rows (every refreshed line lands on the load day) is still split across
tasks by the cluster keys.

Writes never replace the table they read from: every job writes a new folder
and readers move to it once the write has committed (Spark writes a
``_SUCCESS`` marker only when every task's output is in place).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.session import new_run_folder


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    partition_col: str | None = None,
    partition_value: Column | None = None,
    mode: str = "errorifexists",
    options: dict | None = None,
    observe: tuple | None = None,
    drop: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``path``, partitioned by ``partition_col`` and sorted by the cluster keys.

    ``partition_value`` computes the partition column (for example the day of a
    timestamp); without it the column must already exist.  ``observe`` is an
    ``(Observation, metric columns)`` pair measured on the rows as they are
    written; it sits after the range shuffle, so the sampling pass that picks
    range bounds does not feed it.  ``drop`` names helper columns removed
    before writing.  ``spread_by`` (usually the primary key) comes last in the
    ranges, so that rows with the same cluster keys still spread over tasks.
    """
    if partition_col is not None and partition_value is not None:
        df = df.withColumn(partition_col, partition_value)
    keys = ([partition_col] if partition_col else []) + list(cluster_by)
    ordered = df.repartitionByRange(*keys, *spread_by).sortWithinPartitions(*keys)
    if observe is not None:
        observation, metrics = observe
        ordered = ordered.observe(observation, *metrics)
    writer = ordered.drop(*drop).write.mode(mode)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write sits at ``path``."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p.suffix("/_SUCCESS")))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers N of completed writes at ``{folder}/{name}=N``, in ascending order."""
    fs, p = _fs_path(spark, folder)
    found = fs.globStatus(p.suffix(f"/{name}=*/_SUCCESS")) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)


def ensure_distinct_paths(source: str, destination: str) -> None:
    if source.rstrip("/") == destination.rstrip("/"):
        raise ValueError("a job never writes over the table it reads; choose a new location")


def stage_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the staging folder ``path`` with ``df`` and return it read back.

    Reading back fixes values that are drawn per evaluation (row UUIDs), so the
    checks and the merge see exactly the rows that were staged.  An earlier
    attempt's leftover staging is simply replaced.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Folders made within a ``passing_tables`` block that are still there, oldest first; None outside of one.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """For jobs of several steps: gives a function that removes what the steps so far have stored, but for the newest table.

    Call it once a step's result is stored and nothing else will be read any
    more.  Shared storage then holds the tables of one step at a time.
    """
    made: list[str] = []
    token = _passing.set(made)

    def drop_earlier() -> None:
        while len(made) > 1:
            drop_staging(spark, made.pop(0))

    try:
        yield drop_earlier
    finally:
        _passing.reset(token)


def passing_folder(spark: SparkSession, job: str) -> str:
    """A new run folder for tables that only the running job reads."""
    path, made = new_run_folder(spark, job), _passing.get()
    if made is not None:
        made.append(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new run folder on shared storage, and read back.

    An expensive step is then computed a single time, its lineage ends there,
    and its rows outlive the executor that made them.
    """
    path = passing_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run wrote."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def day_of(column: str) -> Column:
    return F.to_date(F.col(column))


def _quoted(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(spark: SparkSession, table: str, path: str) -> None:
    """Point the catalog entry ``table`` of the lines table at a committed folder, or create it there.

    An existing entry is moved by one catalog statement, so readers find either
    the old version or the new one, also if the statement fails.  Descriptions,
    labels and defaults stay as they are, and so do the files of the previous
    version.  Managed tables are refused, since their files belong to the entry,
    and so are entries that list their partitions, which would go on pointing
    at the old files.
    """
    if not is_committed(spark, path):
        raise RuntimeError(f"refusing to publish an incomplete write at {path}")
    if not spark.catalog.tableExists(table):
        ensure_lines_table(spark, table, path)
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} is not an external table; refusing to replace it")
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} keeps its partitions in the catalog; create it anew with ensure_lines_table")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quoted(path)}")


# Descriptions of the lines table's columns, stored as column comments.
LINE_COLUMN_COMMENTS = {
    "uuid_line": "Random identifier given to the row by the load that wrote it.",
    "pk_line_id": "Line key: owner code, planning number and direction.",
    "line_name": "Name of the line.",
    "transport_type": "One of BUS, TRAIN, METRO, BOAT or TRAM; NULL otherwise.",
    "line_public_number": "Number shown to travellers, kept as text.",
    "data_owner_code": "Code of the operator owning the data.",
    "destination_name_50": "Destination name.",
    "line_planning_number": "Planning number, kept as text.",
    "line_direction": "Direction of the line.",
    "load_timestamp": "Time of the last load that wrote the row.",
    "source_system": "System the row was extracted from.",
}


# What the lines table is found by in a catalog.
LINE_TABLE_LABELS = {"subject": "public_transport", "content": "lines"}


def ensure_lines_table(
    spark: SparkSession,
    name: str,
    location: str,
    description: str = "Latest state of each transit line from the feed.",
    labels: dict | None = None,
) -> None:
    """Create the lines table in the catalog if absent; an existing table is left as it is.

    Columns are typed and described, ``load_timestamp`` defaults to the current
    time, and ``labels`` become table properties.  ``load_date``, the day of
    ``load_timestamp``, is the partition column: Spark finds the partitions from
    the folders, so that one statement can move the table to another version.
    Spark keeps no NOT NULL for Parquet tables, so loads check required columns before they write.
    """
    from tripline.specs import TRANSIT_LINES

    cols = []
    for f in TRANSIT_LINES.schema.fields:
        default = " DEFAULT current_timestamp()" if f.name == "load_timestamp" else ""
        cols.append(f"{f.name} {f.dataType.simpleString()}{default} COMMENT {_quoted(LINE_COLUMN_COMMENTS[f.name])}")
    cols.append("load_date date COMMENT 'Day of load_timestamp; the partition column.'")
    props = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in (labels or LINE_TABLE_LABELS).items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet "
        f"LOCATION {_quoted(location)} COMMENT {_quoted(description)} TBLPROPERTIES ({props})"
    )
