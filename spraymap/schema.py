"""Fixed schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("source_path", T.StringType()),
    ]
)
POINT_COLUMNS = [f.name for f in POINTS_SCHEMA.fields]

# Row order of the points of a selection: id, then source_path, image_url and
# tag_name, ascending, NULLs first, strings compared as UTF-8 bytes. The
# coordinates only break ties between rows that agree on all four.
POINT_ORDER = ["id", "source_path", "image_url", "tag_name", "latitude", "longitude"]

PHOTO_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PHOTOS_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("gps_latitude", T.DoubleType()),
        T.StructField("gps_longitude", T.DoubleType()),
        T.StructField("date_time_original", T.StringType()),
    ]
)

VIEWPORT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
VIEWPORT_EVENT_COLUMNS = [f.name for f in VIEWPORT_EVENTS_SCHEMA.fields]

MAP_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("north", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
    ]
)
