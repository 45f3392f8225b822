"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerflow.schemas import EXCHANGE_TZ

# Bar-time text as used in record timestamps and message ids.
BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bar_time_text(dt: Column | str) -> Column:
    """Wall-clock bar time as ``yyyy-MM-ddTHH:mm``, with ``:ss`` (and any
    fraction) only when the seconds are not zero.

    Built from the string cast, which does not depend on the session zone.
    """
    text = F.regexp_replace(col(dt).cast("string"), " ", "T")
    return F.when(F.substring(text, 17, 100) == F.lit(":00"), F.substring(text, 1, 16)).otherwise(text)


def parse_bar_time(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm[:ss]`` text as TIMESTAMP_NTZ; null if it does not fit."""
    t = col(text)
    return F.when(t.rlike(BAR_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as DATE; null if it is not a valid date."""
    t = col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def bar_date(timestamp_text: Column | str) -> Column:
    """Calendar date of a record timestamp text (its first ten characters)."""
    return parse_date(F.substring(col(timestamp_text), 1, 10))


def message_id(symbol: Column | str, timestamp_text: Column | str) -> Column:
    """Message id ``<symbol>@<timestamp>``."""
    return F.concat(col(symbol), F.lit("@"), col(timestamp_text))


def cell_row_key(symbol: Column | str, timestamp_text: Column | str) -> Column:
    """Wide-column row key ``<timestamp>-<symbol>``."""
    return F.concat(col(timestamp_text), F.lit("-"), col(symbol))


def key_symbol(key: Column | str) -> Column:
    """Text of a message id before its last ``@``; null without an ``@``."""
    k = col(key)
    return F.when(F.instr(k, "@") > 0, F.regexp_extract(k, r"^(.*)@", 1))


def key_time_text(key: Column | str) -> Column:
    """Text of a message id after its last ``@``; null without an ``@``."""
    k = col(key)
    return F.when(F.instr(k, "@") > 0, F.substring_index(k, "@", -1))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_micros_ntz(micros: Column) -> Column:
    """TIMESTAMP_NTZ that many microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def ntz_micros(t: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), t)


def wall_clock(instant: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """An instant (TIMESTAMP) as wall-clock TIMESTAMP_NTZ in zone ``tz``.

    ``from_utc_timestamp`` shifts the instant's microseconds by the zone's
    offset at that instant; the shifted count is read back as a zone-less
    value, so the result does not depend on the session time zone."""
    return epoch_micros_ntz(F.unix_micros(F.from_utc_timestamp(col(instant), tz)))


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes, with microsecond precision."""
    return seconds_between(later, earlier) / F.lit(60.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds, with microsecond precision; both sides
    TIMESTAMP or both TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(1e6)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def java_double_text(x: Column | str) -> Column:
    """A double as Java prints it (``1.0``, ``1.0E7``); Spark's string cast
    uses the same rules."""
    return col(x).cast("string")
