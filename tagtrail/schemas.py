"""Explicit schemas of the stored inputs and of the main relations."""

from pyspark.sql import types as T

BID_LOG = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

DICTIONARY_FILE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SEARCH_REPLIES = T.StructType([
    T.StructField("page_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ATTENDEE_REPLIES = T.StructType([
    T.StructField("page_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

INPUT_SCHEMAS = {
    "bid_log": BID_LOG,
    "keyword_file": DICTIONARY_FILE,
    "city_file": DICTIONARY_FILE,
    "search_replies": SEARCH_REPLIES,
    "attendee_replies": ATTENDEE_REPLIES,
}

# One event of a search reply page.  attending_count is read as a JSON
# integer: strings, fractions and out-of-range numbers become null.
SEARCH_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("attending_count", T.LongType()),
    T.StructField("place", T.StructType([
        T.StructField("location", T.StructType([
            T.StructField("city", T.StringType()),
        ])),
    ])),
    T.StructField("start_time", T.StringType()),
])

ATTENDEE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

PAGING = T.StructType([T.StructField("next", T.StringType())])

#: A page of either service; the listed items stay text until they are parsed.
REPLY_PAGE = T.StructType([
    T.StructField("data", T.ArrayType(T.StringType())),
    T.StructField("paging", PAGING),
])

WORD_COUNT = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])
