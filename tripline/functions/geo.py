"""GeoJSON points held in strings, and great-circle distances.

The model stores coordinates as GeoJSON point text with latitude first, as in
its own sample.  A point is accepted only when the text is a JSON object whose
``type`` is exactly ``Point`` and whose ``coordinates`` are exactly two JSON
numbers within latitude and longitude range; anything else (WKT, empty arrays,
strings, NULL) yields no point.  Parsing goes through Spark's variant type, so
JSON numbers are told apart from numeric strings without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Schema of a coordinates array whose elements are all JSON numbers.
_NUMERIC_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))>$"

_AFTER_POINT = "end of the point"


def geo_point(text: Column, lat_first: bool = True) -> Column:
    """``struct<lat double, lon double>``, NULL unless ``text`` is a valid point.

    ``lat_first`` follows the model's own sample (latitude, longitude); pass
    ``False`` for standard GeoJSON order (longitude, latitude).

    The text is parsed once; the coordinates array is accepted only when its
    variant schema says every element is a JSON number (a numeric string or a
    boolean makes it ``ARRAY<VARIANT>``), it has exactly two elements, and they
    are a latitude and a longitude in range.
    """
    # As the first element of an array, the text must end where its object ends.
    # Only coordinates are read as a variant, so a repeated member (the last one counts) is no fault in any session.
    framed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_AFTER_POINT}":true}}]')),
        f"array<struct<type: string, coordinates: variant, `{_AFTER_POINT}`: boolean>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    v = F.get(framed, 0)
    coordinates_kind = F.schema_of_variant(v["coordinates"])
    coords = F.try_variant_get(v["coordinates"], "$", "array<double>")
    lat = F.get(coords, 0 if lat_first else 1)
    lon = F.get(coords, 1 if lat_first else 0)
    valid = (
        (F.size(framed) == 2)
        & F.get(framed, 1)[_AFTER_POINT]
        & (v["type"] == F.lit("Point"))
        & coordinates_kind.rlike(_NUMERIC_ARRAY)
        & (F.size(coords) == 2)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
    return F.when(F.coalesce(valid, F.lit(False)), F.struct(lat.alias("lat"), lon.alias("lon")))


def with_points(df, **texts: Column):
    """Adds one parsed point column per keyword (``name=text column``), parsed once per row.

    The points are produced through a one-element ``inline`` so that later
    uses of ``name.lat`` / ``name.lon`` read the parsed value instead of each
    repeating the JSON parse (Catalyst would otherwise inline the expression
    into every use).
    """
    packed = F.struct(*[geo_point(text).alias(name) for name, text in texts.items()])
    return df.select("*", F.inline(F.array(packed)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km; NULL if any input is NULL."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
