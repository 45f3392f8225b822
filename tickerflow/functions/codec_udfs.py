"""Arrow UDFs around the stock-record codec.

Decoding is the one step of the stream that needs Python: without the
spark-avro module Spark has no built-in reader for bare Avro datums.  The
UDFs get whole Arrow columns and hand them to the columnar codec as they are.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from tickerflow.functions import avro_codec


DECODED = T.StructType(
    [T.StructField("reason", T.StringType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in avro_codec.METADATA_FIELDS]
    + [T.StructField("timestamp", T.StringType(), True)]
    + [T.StructField(name, T.DoubleType(), True) for name in avro_codec.PRICE_FIELDS]
    + [T.StructField("volume", T.LongType(), True)]
)


@arrow_udf(DECODED)
def _decode_payloads(values: pa.Array) -> pa.Array:
    return avro_codec.decode_payloads(values)


@arrow_udf(T.BinaryType())
def _encode_records(*columns: pa.Array) -> pa.Array:
    return avro_codec.encode_records(list(columns))


# Declared non-deterministic only so that the optimizer evaluates it once: a
# filter on its result would otherwise be pushed below the projection and the
# payload decoded twice.
_decode_once = _decode_payloads.asNondeterministic()


def decode_payload(value: Column) -> Column:
    """Struct of ``reason`` (null when the payload is one valid record) and the
    record's flat fields."""
    return _decode_once(value)


def encode_record_columns(*columns: Column) -> Column:
    """Avro binary payload of the flat record columns, given in record order.

    Callers validate first: every column but ``interval`` must be non-null.
    """
    return _encode_records(*[F.col(c) if isinstance(c, str) else c for c in columns])


__all__ = ["DECODED", "decode_payload", "encode_record_columns"]
