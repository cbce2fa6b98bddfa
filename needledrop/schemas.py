"""Schemas for topic records, their JSON payloads and the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
BYTES = BinaryType()
INSTANT = TimestampType()
LONG_ARRAY = ArrayType(LONG)


def fields(**types: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of the schema with the given fields appended."""
    return StructType([*schema, *fields(**types)])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, or the full schema if no names are given."""
    return StructType([schema[name] for name in names]) if names else schema


RECORD = fields(
    record_key=BYTES,
    record_value=BYTES,
    topic=TEXT,
    partition_id=INT,
    record_offset=LONG,
    broker_time=INSTANT,
)
HEADERS = ArrayType(fields(key=TEXT, value=BYTES))
RECORD_POSITION = ("partition_id", "record_offset")

# JSON payload of a listen event, using the field names sent by the client apps.
LISTEN_PAYLOAD = fields(
    ts=LONG,
    auth=TEXT,
    page=TEXT,
    song=TEXT,
    level=TEXT,
    artist=TEXT,
    gender=TEXT,
    method=TEXT,
    status=INT,
    userId=TEXT,
    lastName=TEXT,
    location=TEXT,
    track_id=LONG,
    firstName=TEXT,
    sessionId=LONG,
    userAgent=TEXT,
    registration=LONG,
    itemInSession=INT,
)

# JSON payload of a player interaction (a button press).
INTERACTION_PAYLOAD = fields(
    user_id=TEXT,
    track_id=LONG,
    track_name=TEXT,
    artist_name=TEXT,
    album_title=TEXT,
    track_length_ms=INT,
    unit_price=DOUBLE,
    action_type=TEXT,
    timestamp=TEXT,
)

# Maps payload field names to table column names where they differ.
COLUMN_NAMES = {
    "userId": "user_id",
    "lastName": "last_name",
    "firstName": "first_name",
    "sessionId": "session_id",
    "userAgent": "user_agent",
    "itemInSession": "item_in_session",
    "timestamp": "client_time",
}

RECOMMENDATION = fields(
    user_id=TEXT,
    track_id=LONG,
    track_name=TEXT,
    artist_name=TEXT,
    album_title=TEXT,
    unit_price=DOUBLE,
    score=DOUBLE,
    generated_at=TEXT,
)


def _archive_schema(payload_schema: StructType) -> StructType:
    columns = {
        COLUMN_NAMES.get(field.name, field.name): field.dataType
        for field in payload_schema
    }
    return fields(seq=LONG, **columns)


TABLES = {
    "listen_records": RECORD,
    "interaction_records": RECORD,
    "count_changelog": RECORD,
    "listens": _archive_schema(LISTEN_PAYLOAD),
    "interactions": _archive_schema(INTERACTION_PAYLOAD),
    "artists": fields(artist_id=LONG, artist_name=TEXT),
    "albums": fields(album_id=LONG, album_title=TEXT, artist_id=LONG),
    "tracks": fields(
        track_id=LONG,
        track_name=TEXT,
        album_id=LONG,
        track_length_ms=INT,
        unit_price=DecimalType(10, 2),
        genre=TEXT,
    ),
    "player_actions": fields(
        action_id=LONG, user_id=TEXT, track_id=LONG, action_type=TEXT, acted_at=INSTANT
    ),
    "saved_recommendations": RECOMMENDATION,
    "lookup_requests": fields(
        request_id=LONG, endpoint=TEXT, user_id=TEXT, requested_at=INSTANT
    ),
    "camera_frames": fields(frame_id=LONG, captured_at=INSTANT, image_bytes=BYTES),
}
