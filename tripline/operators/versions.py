"""Documented defaults and one-row-per-key selection.

``latest_per_key`` keeps, for every key, the row that is greatest under an
ordering.  It is a grouped ``max`` over a struct whose leading fields are the
ordering and whose last field is the whole row, so exact repeats collapse, ties
break deterministically on the row itself, and the work runs as a partial
(map-side) aggregation followed by one shuffle on the key.  A key holding a
large share of the rows is reduced inside each map task before it is shuffled,
so it never lands whole in one task the way a window over that key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.specs import PREFERENCE_DOMAINS, USER_FLAG_COLUMNS


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    drop_null_keys: bool = False,
    prunable: bool = False,
) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL sorts lowest), then by the row.

    With ``prunable``, each column is picked by an aggregate of its own and a
    tie keeps either row.  Columns that a query doesn't use are then neither
    read nor shuffled, which suits reports on a few columns of a wide table.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    columns = df.columns
    if prunable:
        ranking = F.struct(*[o.alias(f"_order_{i}") for i, o in enumerate(order)])
        picked = [F.max_by(F.col(c), ranking).alias(c) for c in columns if c not in keys]
        return df.groupBy(*keys).agg(*picked).select(*columns)
    ranked = F.struct(
        *[o.alias(f"_order_{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    )
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(F.max(ranked).alias("_best"))
        .select(*[F.col(f"_best._row.{c}").alias(c) for c in columns])
    )


def apply_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Fill omitted values: ``defaults`` maps a column to a value or a column expression.

    A column present in ``df`` keeps its values and only its NULLs are filled;
    a column absent from ``df`` is added with the default.
    """
    out = []
    for c in df.columns:
        if c in defaults:
            value = defaults[c]
            out.append(F.coalesce(F.col(c), value if isinstance(value, Column) else F.lit(value)).alias(c))
        else:
            out.append(F.col(c))
    for c, value in defaults.items():
        if c not in df.columns:
            out.append((value if isinstance(value, Column) else F.lit(value)).alias(c))
    return df.select(*out)


def user_defaults() -> dict:
    """Documented user defaults: unconfirmed flags, preference level 2, last update at creation."""
    return {
        **{c: False for c in USER_FLAG_COLUMNS},
        **{c: F.lit(2).cast("bigint") for c, _, _ in PREFERENCE_DOMAINS},
        "last_updated_at_date": F.col("created_at_date"),
    }


def trip_defaults() -> dict:
    """Documented trip default: last update at creation."""
    return {"last_updated_at_date": F.col("created_at_date")}


def apply_user_defaults(users: DataFrame) -> DataFrame:
    """FALSE for missing confirmation flags, 2 for missing preferences, last update = creation."""
    return apply_defaults(users, user_defaults())


def apply_trip_defaults(trips: DataFrame) -> DataFrame:
    """A missing last update time equals the creation time."""
    return apply_defaults(trips, trip_defaults())


def latest_user_version(users: DataFrame) -> DataFrame:
    """Newest version of every user, after defaults; deleted users are kept."""
    return latest_per_key(apply_user_defaults(users), ["pk_user_id"], [F.col("last_updated_at_date")], prunable=True)


def latest_trip_version(trips: DataFrame) -> DataFrame:
    """Newest version of every trip as stored: latest update (else creation), then highest price."""
    effective = F.coalesce(F.col("last_updated_at_date"), F.col("created_at_date"))
    return latest_per_key(trips, ["pk_trip_id"], [effective, F.col("price_per_seat")], prunable=True)


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col("deleted_at_date").isNull())


def live_trip_versions(trips: DataFrame) -> DataFrame:
    return live(latest_trip_version(trips))


def live_users(users: DataFrame) -> DataFrame:
    """Current users: newest version per user, dropped when that version is deleted."""
    return live(latest_user_version(users))

