"""Event-time parsing and UTC formatting.

Parsing never depends on the session time zone: every spelling either names
its zone or is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spelling the shop writes: date, time, a space and a zone name.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss z"

# Spellings tried in order by parse_time_multi, as (pattern, suffix). The suffix
# is appended to the text before parsing; " UTC" makes a zone-less spelling UTC.
EVENT_TIME_SPELLINGS = (
    ("yyyy-MM-dd HH:mm:ss z", ""),
    ("yyyy-MM-dd'T'HH:mm:ss'Z' z", " UTC"),
    ("yyyy-MM-dd HH:mm:ss z", " UTC"),
    ("yyyy/MM/dd HH:mm:ss z", ""),
)

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """Instant of ``yyyy-MM-dd HH:mm:ss <zone>``, honouring the zone; NULL if the text does not read so."""
    return F.try_to_timestamp(_col(c), F.lit(EVENT_TIME_PATTERN))


def parse_time_multi(c, spellings=EVENT_TIME_SPELLINGS) -> Column:
    """Instant of the first spelling the whole text matches, else NULL."""
    c = _col(c)
    tries = [
        F.try_to_timestamp(F.concat(c, F.lit(suffix)) if suffix else c, F.lit(pattern))
        for pattern, suffix in spellings
    ]
    return F.coalesce(*tries)


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ, for any session zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def format_utc(ts, pattern: str) -> Column:
    """Format an instant in UTC with a datetime pattern, e.g. ``HH:mm:ss``."""
    return F.date_format(utc_wall_clock(ts), pattern)
