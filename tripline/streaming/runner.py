"""Running a streaming job to completion with exactly-once output.

Each micro-batch's output is written to ``{sink}/batch_id=N`` with overwrite,
so a batch replayed after a restart replaces its own earlier output instead of
adding to it.  Offsets and operator state live under the checkpoint folder;
restarting with the same checkpoint resumes where the last committed batch
ended.  Readers take, per key, the row from the newest batch.

Every so many batches, the finished ones are folded into one table of newest
rows under ``{sink}_folded/upto=N``.  A read opens that table and the few
batches after it, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.storage import committed_numbers, is_committed

#: Batches between two folds.
FOLD_EVERY = 20


def _newest_rows(spark: SparkSession, sink: str, schema: T.StructType, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """Per key, the row and ``batch_id`` of the newest batch (of those ``before`` a batch), from the last fold on."""
    numbered = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    folds = [n for n in committed_numbers(spark, f"{sink}_folded", "upto") if before is None or n < before]
    parts = [spark.read.schema(numbered).parquet(f"{sink}_folded/upto={folds[-1]}")] if folds else []
    batch, paths = folds[-1] + 1 if folds else 0, []
    while (before is None or batch < before) and is_committed(spark, path := f"{sink}/batch_id={batch}"):
        paths.append(path)
        batch += 1
    if paths:
        parts.append(spark.read.schema(numbered).option("basePath", sink).parquet(*paths))
    if not parts:
        return spark.createDataFrame([], numbered)
    written = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in schema.fieldNames() if c not in keys]
    best = written.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values], "_b.batch_id").select(*numbered.fieldNames())


def batch_writer(sink: str, schema: T.StructType, keys: Sequence[str], fold_every: int = FOLD_EVERY):
    """A ``foreachBatch`` function writing each batch to its own folder, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folded = batch.sparkSession, f"{sink}_folded/upto={batch_id - 1}"
        # A batch starts only after all before it are committed, so none of those can be replayed any more.
        if batch_id and batch_id % fold_every == 0 and not is_committed(spark, folded):
            _newest_rows(spark, sink, schema, keys, before=batch_id).write.mode("overwrite").parquet(folded)
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def run_available(stream: DataFrame, sink: str, checkpoint: str, keys: Sequence[str], fold_every: int = FOLD_EVERY) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_writer(sink, stream.schema, keys, fold_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_by_key(spark: SparkSession, sink: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the newest batch (empty when nothing was written yet)."""
    return _newest_rows(spark, sink, schema, keys).select(*schema.fieldNames())
