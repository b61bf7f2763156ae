"""Fixed record schemas.  Inputs are always read with these, never inferred."""

from pyspark.sql import types as T

# One behaviour record: who did what to which item, and when (epoch seconds).
BEHAVIOR = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts_s", T.LongType()),
    ]
)

# Column order of the headerless behaviour CSV format.
BEHAVIOR_CSV_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]

# One raw line of a behaviour CSV file, with where it came from.
BEHAVIOR_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One received text line.
TEXT_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("conn_id", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# One raw piece of text received on a connection, before line splitting.
TEXT_CHUNK = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("conn_id", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# A typed behaviour record parsed from a CSV line, with its origin and date.
INGESTED_BEHAVIOR = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts_s", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
