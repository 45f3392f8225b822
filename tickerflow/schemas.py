"""Declared schemas of the market-data tables and of the records built from them.

Nothing is inferred from data: every table is read with one of these
StructTypes, so a missing or retyped column fails at read time rather than
deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Provider metadata of a stock series, in record field order.
METADATA_FIELDS = ("information", "symbol", "lastRefreshed", "interval", "outputSize", "timeZone")
# Metadata of a currency-pair series, in record field order.
FX_METADATA_FIELDS = ("information", "fromSymbol", "toSymbol", "lastRefreshed", "interval", "outputSize", "timeZone")
PRICE_FIELDS = ("open", "high", "low", "close")
# Flat column order of a stock record (metadata flattened by name).
RECORD_COLUMNS = METADATA_FIELDS + ("timestamp",) + PRICE_FIELDS + ("volume",)

METADATA = _struct(*[(f, S) for f in METADATA_FIELDS])
FX_METADATA = _struct(*[(f, S) for f in FX_METADATA_FIELDS])

STOCK_RECORD = _struct(
    ("metadata", METADATA), ("timestamp", S),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
)
FX_RECORD = _struct(
    ("metadata", FX_METADATA), ("timestamp", S),
    ("open", D), ("high", D), ("low", D), ("close", D),
)

BAR = _struct(
    ("dateTime", T.TimestampNTZType()),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
)

MESSAGE = _struct(
    ("key", S), ("value", T.BinaryType()),
    ("attributes", T.MapType(S, S, True)), ("publish_time", T.TimestampType()),
)

CELL = _struct(
    ("row_key", S), ("family", S), ("qualifier", S), ("value", S),
    ("publish_time", T.TimestampType()), ("batch_id", L),
)

TABLES: dict[str, T.StructType] = {
    "tickers": _struct(
        ("symbol_id", L), ("symbol", S), ("company", S), ("sector", S), ("exchange", S),
        ("currency", S), ("listed_on", T.DateType()), ("delisted_on", T.DateType()),
    ),
    "currencies": _struct(("code", S), ("name", S), ("kind", S), ("supply", D)),
    "fetch_requests": _struct(
        ("request_id", L), ("symbol", S), ("function", S), ("bar_interval", S),
        ("output_size", S), ("requested_at", T.TimestampType()),
    ),
    "quote_responses": _struct(
        ("response_id", L), ("request_id", L), ("received_at", T.TimestampType()),
        ("http_status", T.IntegerType()), ("error", S),
        ("metadata", T.MapType(S, S, True)), ("bars", T.ArrayType(BAR, True)),
    ),
    "topic_messages": MESSAGE,
    "landed_files": _struct(
        ("event_id", L), ("bucket", S), ("name", S), ("size", L), ("event_type", S),
        ("event_time", T.TimestampType()),
    ),
    "archive_records": _struct(
        ("file_name", S), ("metadata", METADATA), ("timestamp", S),
        ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
    ),
    "fx_quotes": FX_RECORD,
    "publish_polls": _struct(
        ("poll_id", L), ("symbol", S), ("polled_at", T.TimestampType()),
        ("served", T.ArrayType(T.TimestampNTZType(), True)), ("published", T.ArrayType(T.TimestampNTZType(), True)),
    ),
}

# Numbered provider metadata keys, per series kind, in record field order.
DAILY_METADATA_KEYS = {
    "information": "1. Information",
    "symbol": "2. Symbol",
    "lastRefreshed": "3. Last Refreshed",
    "outputSize": "4. Output Size",
    "timeZone": "5. Time Zone",
}
INTRADAY_METADATA_KEYS = {
    "information": "1. Information",
    "symbol": "2. Symbol",
    "lastRefreshed": "3. Last Refreshed",
    "interval": "4. Interval",
    "outputSize": "5. Output Size",
    "timeZone": "6. Time Zone",
}

# Bar widths the provider serves for intraday series.
SUPPORTED_INTERVALS = ("1min", "5min", "15min", "30min", "60min")

# Exchange time zone of every bar time (wall clock, no zone attached).
EXCHANGE_TZ = "America/New_York"
