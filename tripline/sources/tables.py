"""Reading the model's tables under their declared schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of files).  The
declared schema is handed to the reader, so only the declared columns reach the
plan and Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.specs import SPECS, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str | TableSpec) -> DataFrame:
    """Read one of the model's tables from ``root`` with its declared schema."""
    spec = SPECS[name] if isinstance(name, str) else name
    return spark.read.schema(spec.schema).parquet(table_path(root, spec.name))
