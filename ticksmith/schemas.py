"""Fixed schemas of the tick feed and of the tables derived from it.

Payloads are always read with these schemas, never inferred, so a malformed
record can only null a field, not change a column's type.
"""

from pyspark.sql import types as T

# JSON fields a tick payload carries on the wire. Names match exactly.
WIRE_FIELDS = ("symbol", "price", "volume", "bid", "ask", "timestamp")

# The four fields every tick is decoded to, in output order.
TICK_FIELDS = ("symbol", "price", "volume", "timestamp")

TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

QUOTED_TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# Records as a streaming bus source delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BAR_COLUMNS = (
    "symbol",
    "avg_price",
    "total_volume",
    "high_price",
    "low_price",
    "window_start",
    "window_end",
)

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)

ALERT_COLUMNS = (
    "window_start",
    "symbol",
    "alert_type",
    "value_before",
    "value_after",
    "change_percentage",
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("value_before", T.DoubleType()),
        T.StructField("value_after", T.DoubleType()),
        T.StructField("change_percentage", T.DoubleType()),
    ]
)

# Alert type labels, as stored in the alert table.
PRICE_JUMP = "PRICE_JUMP"
HIGH_VOLUME = "HIGH_VOLUME"
