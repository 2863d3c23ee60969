"""A plain-Python reading of feed responses, used to check the Spark jobs row by row."""

from __future__ import annotations

import json

ALLOWED = {"BUS", "TRAIN", "METRO", "BOAT", "TRAM"}


class Obj(list):
    """A JSON object kept as its ordered (key, value) pairs, repeats included."""


def parse_body(body):
    try:
        v = json.loads(body, object_pairs_hook=Obj)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, Obj) else None


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, Obj):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    return "number"


def get(obj, name):
    found = None
    for k, v in obj:
        if k == name:
            found = v
    return found


def text(obj, name):
    v = get(obj, name)
    return v if isinstance(v, str) else None


def direction(obj):
    v = get(obj, "LineDirection")
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


def has_required(obj):
    return text(obj, "DataOwnerCode") is not None and text(obj, "LinePlanningNumber") is not None and direction(obj) is not None


def fields(obj):
    tt = text(obj, "TransportType")
    return (
        text(obj, "LineName"),
        tt if tt in ALLOWED else None,
        text(obj, "LinePublicNumber"),
        text(obj, "DataOwnerCode"),
        text(obj, "DestinationName50"),
        text(obj, "LinePlanningNumber"),
        direction(obj),
    )


def entries(status, body):
    """Ordered entries of a processable response, or None."""
    if status != 200:
        return None
    return parse_body(body)


def last_occurrences(pairs):
    last = {}
    for i, (k, v) in enumerate(pairs):
        last[k] = (i, v)
    return last


def accepted(status, body):
    e = entries(status, body)
    return e is not None and all(isinstance(v, Obj) and has_required(v) for _, v in e)
