"""Explicit schemas of the inputs and of the stored tables (no inference anywhere)."""

from pyspark.sql import types as T

ACCESS_LOG = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("value", T.StringType()),
])

IP_RANGES = T.StructType([
    T.StructField("ip_from", T.LongType()),
    T.StructField("ip_to", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country", T.StringType()),
])

COUNTER_CELLS = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("cell_ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("caller_ip", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("query", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("referer", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

HITS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("page", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("country", T.StringType()),
])

REJECTED = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

SESSIONS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("ip", T.StringType()),
    T.StructField("session_no", T.LongType()),
    T.StructField("start_ts", T.LongType()),
    T.StructField("end_ts", T.LongType()),
    T.StructField("n_hits", T.LongType()),
    T.StructField("entry_referer", T.StringType()),
])

USER_DAYS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("ip", T.StringType()),
    T.StructField("first_referer", T.StringType()),
    T.StructField("signed_up", T.BooleanType()),
])

AUDIENCE = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("visitors", T.BinaryType()),
])

PROFILE_RESULTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("counts", T.ArrayType(T.LongType())),
    T.StructField("names", T.ArrayType(T.StringType())),
])

DAILY_METRICS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("total_hits", T.LongType()),
    T.StructField("total_users", T.LongType()),
    T.StructField("average_session_length", T.DoubleType()),
    T.StructField("average_session_time", T.DoubleType()),
    T.StructField("bounce_rate", T.DoubleType()),
    T.StructField("users_by_country", T.MapType(T.StringType(), T.LongType())),
    T.StructField("top_10_pages", T.ArrayType(T.StringType())),
    T.StructField("new_users", T.LongType()),
    T.StructField("lost_users", T.LongType()),
    T.StructField("facebook_signup_conversion_3", T.DoubleType()),
    T.StructField("session_referers", T.MapType(T.StringType(), T.LongType())),
    T.StructField("profile_liked_three_days", T.LongType()),
])

DAILY_METRIC_COLUMNS = [f.name for f in DAILY_METRICS.fields]
