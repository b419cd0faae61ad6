"""Schemas for viewing events (user-movie interactions) and the file lines and topic messages that contain them."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Valid values for player events. Event types are listed in the order they occur during a playback.
EVENT_TYPES = ("view", "pause", "resume", "complete", "rating")
PLAYBACK_TYPES = EVENT_TYPES[:4]
DURATION_RANGE = (30, 7200)
RATING_RANGE = (1, 5)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENT_SCHEMA = struct_of(
    event_id=StringType(),
    user_id=IntegerType(),
    movie_id=IntegerType(),
    event_type=StringType(),
    event_time=StringType(),
    duration=IntegerType(),
    rating=IntegerType(),
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# The player-reported `event_time` is named "timestamp" in JSON; all other fields match their column names.
JSON_NAMES = {
    name: "timestamp" if name == "event_time" else name for name in EVENT_COLUMNS
}
JSON_SCHEMA = struct_of(
    **{JSON_NAMES[field.name]: field.dataType for field in EVENT_SCHEMA}
)

LINE_SCHEMA = struct_of(
    file_name=StringType(),
    line_no=LongType(),
    landed_at=TimestampType(),
    line_text=StringType(),
)

MESSAGE_SCHEMA = struct_of(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    broker_ts=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
