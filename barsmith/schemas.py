"""Explicit schemas for every table the library reads or writes.

Reading with a declared schema keeps symbols such as ``0700`` as text when
they come back as partition values, and avoids a schema-inference pass over
the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One stored one-minute bar.  ``time`` is HHMM on the session's wall clock.
BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

BAR_COLUMNS = [f.name for f in BARS.fields]

# The stored bar table as it arrives, with its arrival instant.
STORED_BARS = T.StructType(BARS.fields + [T.StructField("received_at", T.TimestampType())])

# A bar with both indicators; ``ticker`` is published as ``stock`` and volume is dropped.
ENRICHED = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("sma21", T.DoubleType()),
        T.StructField("rangeratio21", T.DoubleType()),
    ]
)

ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# One element of a vendor day payload: bar start in epoch milliseconds and OHLCV.
PAYLOAD_BAR = T.StructType(
    [
        T.StructField("t", T.LongType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)

# One stored vendor response for a (ticker, day) request.
PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("query_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("adjusted", T.BooleanType()),
        T.StructField("results", T.ArrayType(PAYLOAD_BAR)),
    ]
)

# Raw answers of the vendor's web service, one per (ticker, day) request.
ANSWERS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("query_date", T.DateType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# A whole-market snapshot page; times are epoch nanoseconds.
SNAPSHOT_ENTRY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("updated", T.LongType()),
        T.StructField("lastTrade", T.StructType([T.StructField("t", T.LongType())])),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("tickers", T.ArrayType(SNAPSHOT_ENTRY)),
    ]
)

# Uploaded CSV files, one row per text line.
CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The watchlist file, one row per line.
WATCHLIST_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Report lines as they are written and read back.
REPORT_LINES = T.StructType(
    [
        T.StructField("session_date", T.DateType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
