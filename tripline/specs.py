"""Declared schemas, keys, required columns, defaults and storage layouts.

Every table is read under its declared schema, never an inferred one, so a
file that drifts from the model fails loudly at the scan instead of silently
changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(text: str) -> T.StructType:
    """``"name type, name type"`` with the simple types the model uses."""
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """What the model says about one table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# The ten columns of a transformed feed batch, in stored order.
LINE_BATCH_COLUMNS = (
    "uuid_line",
    "pk_line_id",
    "line_name",
    "transport_type",
    "line_public_number",
    "data_owner_code",
    "destination_name_50",
    "line_planning_number",
    "line_direction",
    "source_system",
)

# The seven business columns of a line: everything but lineage and the key.
LINE_BUSINESS_COLUMNS = (
    "line_name",
    "transport_type",
    "line_public_number",
    "data_owner_code",
    "destination_name_50",
    "line_planning_number",
    "line_direction",
)

FEED_RESPONSES = TableSpec(
    name="feed_responses",
    schema=_schema(
        "url string, status int, body string, fetched_at timestamp, snapshot_date date"
    ),
    key=(),
    required=("url", "status", "body", "fetched_at", "snapshot_date"),
)

TRANSIT_LINES = TableSpec(
    name="transit_lines",
    schema=_schema(
        "uuid_line string, pk_line_id string, line_name string, transport_type string, "
        "line_public_number string, data_owner_code string, destination_name_50 string, "
        "line_planning_number string, line_direction bigint, load_timestamp timestamp, "
        "source_system string"
    ),
    key=("pk_line_id",),
    required=(
        "uuid_line",
        "pk_line_id",
        "data_owner_code",
        "line_planning_number",
        "line_direction",
        "source_system",
    ),
    partition_by="load_timestamp",
    cluster_by=("line_public_number",),
)

LINE_SNAPSHOTS = TableSpec(
    name="line_snapshots",
    schema=_schema(
        "snapshot_date date, uuid_line string, pk_line_id string, line_name string, "
        "transport_type string, line_public_number string, data_owner_code string, "
        "destination_name_50 string, line_planning_number string, line_direction bigint, "
        "source_system string"
    ),
    key=("snapshot_date", "pk_line_id"),
    required=TRANSIT_LINES.required,
    partition_by="snapshot_date",
)

USERS = TableSpec(
    name="users",
    schema=_schema(
        "pk_user_id bigint, first_name string, last_name string, email string, "
        "birthdate date, phone string, gender string, profile_picture string, "
        "phone_confirmed boolean, email_confirmed boolean, "
        "identity_document_confirmed boolean, minibio string, "
        "discussion_preference_level bigint, music_preference_level bigint, "
        "smoking_preference_level bigint, animal_preference_level bigint, "
        "vaccinal_pass_preference_level bigint, created_at_date timestamp, "
        "last_updated_at_date timestamp, deleted_at_date timestamp"
    ),
    key=("pk_user_id",),
    required=(
        "pk_user_id",
        "first_name",
        "last_name",
        "email",
        "birthdate",
        "phone",
        "phone_confirmed",
        "email_confirmed",
        "identity_document_confirmed",
        "discussion_preference_level",
        "music_preference_level",
        "smoking_preference_level",
        "animal_preference_level",
        "vaccinal_pass_preference_level",
        "created_at_date",
        "last_updated_at_date",
    ),
    partition_by="created_at_date",
    cluster_by=("phone_confirmed", "email_confirmed", "identity_document_confirmed"),
)

TRIPS = TableSpec(
    name="trips",
    schema=_schema(
        "pk_trip_id bigint, fk_driver_id bigint, departure_display_name string, "
        "departure_country string, departure_gps_coordinate string, departure_date date, "
        "departure_time string, arrival_display_name string, arrival_country string, "
        "arrival_gps_coordinate string, favourite_route string, number_of_seats bigint, "
        "booking_without_approval boolean, price_per_seat bigint, return_trip boolean, "
        "insured_trip boolean, additional_information string, created_at_date timestamp, "
        "last_updated_at_date timestamp, deleted_at_date timestamp"
    ),
    key=("pk_trip_id",),
    required=(
        "pk_trip_id",
        "fk_driver_id",
        "departure_display_name",
        "departure_country",
        "departure_gps_coordinate",
        "departure_date",
        "departure_time",
        "arrival_display_name",
        "arrival_country",
        "arrival_gps_coordinate",
        "favourite_route",
        "number_of_seats",
        "booking_without_approval",
        "price_per_seat",
        "return_trip",
        "insured_trip",
        "created_at_date",
        "last_updated_at_date",
    ),
    partition_by="departure_date",
    cluster_by=("departure_country",),
)

STEPS = TableSpec(
    name="steps",
    schema=_schema(
        "pk_step_id bigint, fk_trip_id bigint, departure_gps_coordinate string, "
        "arrival_gps_coordinate string, price_per_seat bigint"
    ),
    key=("pk_step_id",),
    required=(
        "pk_step_id",
        "fk_trip_id",
        "departure_gps_coordinate",
        "arrival_gps_coordinate",
        "price_per_seat",
    ),
    cluster_by=("fk_trip_id",),
)

BOOKINGS = TableSpec(
    name="bookings",
    schema=_schema(
        "pk_booking_id bigint, fk_trip_id bigint, fk_step_id bigint, "
        "fk_passenger_id bigint, number_of_seats bigint, total_price bigint"
    ),
    key=("pk_booking_id",),
    required=(
        "pk_booking_id",
        "fk_trip_id",
        "fk_step_id",
        "fk_passenger_id",
        "number_of_seats",
        "total_price",
    ),
    cluster_by=("fk_trip_id",),
)

STEP_POSITIONS = TableSpec(
    name="step_positions",
    schema=_schema("fk_step_id bigint, position bigint"),
    key=("fk_step_id",),
    required=("fk_step_id",),
)

SPECS = {
    spec.name: spec
    for spec in (
        FEED_RESPONSES,
        TRANSIT_LINES,
        LINE_SNAPSHOTS,
        USERS,
        TRIPS,
        STEPS,
        BOOKINGS,
        STEP_POSITIONS,
    )
}

# Transport types the lines table accepts; anything else is stored as NULL.
ALLOWED_TRANSPORT_TYPES = ("BUS", "TRAIN", "METRO", "BOAT", "TRAM")

# Feed field name -> batch column name, for the seven fields a payload entry carries.
FEED_FIELD_COLUMNS = (
    ("LineName", "line_name"),
    ("TransportType", "transport_type"),
    ("LinePublicNumber", "line_public_number"),
    ("DataOwnerCode", "data_owner_code"),
    ("DestinationName50", "destination_name_50"),
    ("LinePlanningNumber", "line_planning_number"),
    ("LineDirection", "line_direction"),
)

# Preference columns with their documented code domains (lowest, highest); default is 2.
PREFERENCE_DOMAINS = (
    ("discussion_preference_level", 1, 3),
    ("music_preference_level", 1, 3),
    ("smoking_preference_level", 1, 3),
    ("animal_preference_level", 1, 3),
    ("vaccinal_pass_preference_level", 1, 2),
)

USER_FLAG_COLUMNS = ("phone_confirmed", "email_confirmed", "identity_document_confirmed")
