"""A plain reader of one message payload, byte by byte, to compare the columnar codec with."""

from __future__ import annotations

import struct

TEXTS = ("information", "symbol", "lastRefreshed", "interval", "outputSize", "timeZone", "timestamp")
PRICES = ("open", "high", "low", "close")


def read_payload(payload: bytes) -> tuple[tuple | None, str | None]:
    """(fields in record order, None), or (None, why the payload is rejected)."""
    at = 0

    def number() -> int:
        nonlocal at
        value = 0
        for k in range(10):
            if at >= len(payload):
                raise ValueError("truncated varint")
            byte = payload[at]
            at += 1
            value |= (byte & 0x7F) << 7 * k
            if byte < 0x80:
                break
        else:
            raise ValueError("invalid varint")
        if value >= 1 << 64:
            raise ValueError("invalid varint")
        return value // 2 if value % 2 == 0 else -(value // 2) - 1

    def text(name: str) -> str:
        nonlocal at
        length = number()
        if length < 0:
            raise ValueError(f"negative length for {name}")
        if length > len(payload) - at:
            raise ValueError(f"truncated {name}")
        at += length
        try:
            return payload[at - length:at].decode("utf-8")
        except UnicodeDecodeError:
            raise ValueError(f"invalid utf-8 in {name}") from None

    try:
        if not payload:
            raise ValueError("empty payload")
        fields = []
        for name in TEXTS:
            if name == "interval":
                branch = number()
                if branch not in (0, 1):
                    raise ValueError(f"invalid union index {branch} for interval")
                fields.append(text(name) if branch else None)
            else:
                fields.append(text(name))
        if len(payload) - at < 32:
            raise ValueError(f"truncated {PRICES[(len(payload) - at) // 8]}")
        fields += struct.unpack_from("<4d", payload, at)
        at += 32
        fields.append(number())
        if at < len(payload):
            raise ValueError(f"{len(payload) - at} bytes left over")
    except ValueError as wrong:
        return None, str(wrong)
    return tuple(fields), None
