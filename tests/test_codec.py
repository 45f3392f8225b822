"""Stock-record payload codec: golden bytes, round trips and rejects."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from row_codec import read_payload
from tickerflow.functions.avro_codec import RECORD_FIELDS, DecodeError, decode_batch, decode_record, encode_record

# The documented single test record: every text field "TEST", prices 1.0,
# volume 100; with and without an interval.
GOLDEN = ("TEST",) * 7 + (1.0, 1.0, 1.0, 1.0, 100)
GOLDEN_HEX = (
    "0854455354" "0854455354" "0854455354" "02" "0854455354" "0854455354" "0854455354" "0854455354"
    "000000000000f03f" "000000000000f03f" "000000000000f03f" "000000000000f03f" "c801"
)
GOLDEN_NULL_HEX = (
    "0854455354" "0854455354" "0854455354" "00" "0854455354" "0854455354" "0854455354"
    "000000000000f03f" "000000000000f03f" "000000000000f03f" "000000000000f03f" "c801"
)


def test_golden_bytes():
    assert encode_record(GOLDEN).hex() == GOLDEN_HEX
    assert len(bytes.fromhex(GOLDEN_HEX)) == 70


def test_golden_bytes_null_interval():
    record = GOLDEN[:3] + (None,) + GOLDEN[4:]
    assert encode_record(record).hex() == GOLDEN_NULL_HEX
    assert decode_record(bytes.fromhex(GOLDEN_NULL_HEX)) == record


@pytest.mark.parametrize("payload, reason", [
    (b"", "empty payload"),
    (bytes.fromhex("0854"), "truncated information"),
    (bytes.fromhex(GOLDEN_HEX) + b"\x00", "1 bytes left over"),
    (bytes.fromhex(GOLDEN_HEX.replace("02", "04", 1)), "invalid union index 2 for interval"),
    (bytes.fromhex(GOLDEN_HEX)[:-1], "truncated varint"),
    (b"\x04\xff\xfe" + bytes.fromhex(GOLDEN_HEX)[5:], "invalid utf-8 in information"),
])
def test_rejects(payload, reason):
    with pytest.raises(DecodeError) as err:
        decode_record(payload)
    assert str(err.value) == reason


text = st.text(max_size=80)
number = st.floats(allow_nan=False)


@settings(max_examples=300, deadline=None)
@given(st.tuples(text, text, text, st.none() | text, text, text, text, number, number, number, number,
                 st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)))
def test_decode_inverts_encode(record):
    assert decode_record(encode_record(record)) == record


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=120))
def test_decode_never_crashes(payload):
    try:
        values = decode_record(payload)
    except DecodeError:
        return
    assert len(values) == len(RECORD_FIELDS)
    assert encode_record(values) == payload


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.none() | text, number, st.integers(0, 90), st.integers(0, 255)), max_size=12), st.lists(st.binary(max_size=60), max_size=5))
def test_columns_decode_like_single_payloads(damaged, noise):
    """Whole batches with payloads cut short or with one byte changed, which are made up, against a byte-by-byte reader."""
    payloads = [b"", None, bytes.fromhex(GOLDEN_HEX), b"\xff" * 12, b"\x80" * 9 + b"\x01", b"\xfe" + b"\xff" * 8 + b"\x01" + b"x" * 50, *noise]
    for k, (interval, price, place, byte) in enumerate(damaged):
        payload = bytearray(encode_record(GOLDEN[:3] + (interval,) + GOLDEN[4:7] + (price,) + GOLDEN[8:]))
        payload[place % len(payload)] = byte
        payloads.append(bytes(payload[:len(payload) - place]) if k % 3 == 0 else bytes(payload))
    rows, reasons = decode_batch(payloads)
    for payload, row, reason in zip(payloads, rows, reasons):
        assert repr((row, reason)) == repr(read_payload(payload or b""))
