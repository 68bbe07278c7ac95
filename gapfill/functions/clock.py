"""Exchange-clock expressions.

Provider timestamps are UTC instants. The exchange trades on a fixed offset
clock, so local time is the instant plus the offset. Local times are kept as
``timestamp_ntz`` built from epoch microseconds, so neither the session time
zone nor its daylight-saving rules can move a bar across a cutoff or a date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapfill.config import EXCHANGE_UTC_OFFSET_MINUTES

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_of_day(text: str) -> int:
    """'HH:MM' or 'HH:MM:SS' to microseconds after midnight."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    if not (0 <= h < 24 and 0 <= m < 60 and 0 <= s < 60):
        raise ValueError(f"not a time of day: {text!r}")
    return ((h * 60 + m) * 60 + s) * MICROS_PER_SECOND


def format_time_of_day(micros: int) -> str:
    """Microseconds after midnight to 'HH:MM'."""
    minutes = micros // MICROS_PER_MINUTE
    return f"{minutes // 60:02d}:{minutes % 60:02d}"


def local_micros(ts, offset_minutes: int = EXCHANGE_UTC_OFFSET_MINUTES) -> Column:
    """Microseconds since the local-clock epoch of a UTC instant."""
    return F.unix_micros(_col(ts)) + F.lit(offset_minutes * MICROS_PER_MINUTE)


def micros_to_ntz(micros) -> Column:
    """A local-clock microsecond count as a zone-free timestamp."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(_EPOCH_NTZ))


def local_time(ts, offset_minutes: int = EXCHANGE_UTC_OFFSET_MINUTES) -> Column:
    """Exchange wall-clock time of a UTC instant, as ``timestamp_ntz``."""
    return micros_to_ntz(local_micros(ts, offset_minutes))


def local_date(ts, offset_minutes: int = EXCHANGE_UTC_OFFSET_MINUTES) -> Column:
    """Exchange session date of a UTC instant."""
    return F.to_date(local_time(ts, offset_minutes))


def local_midnight(date, offset_minutes: int = EXCHANGE_UTC_OFFSET_MINUTES) -> Column:
    """The UTC instant at which a session date starts. For a literal date it
    folds to a literal, so a comparison with a stored instant reaches Parquet."""
    days = F.unix_date(_col(date)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY) - F.lit(offset_minutes * MICROS_PER_MINUTE))


def local_micros_of_day(ts, offset_minutes: int = EXCHANGE_UTC_OFFSET_MINUTES) -> Column:
    """Microseconds after local midnight of a UTC instant."""
    return F.pmod(local_micros(ts, offset_minutes), F.lit(MICROS_PER_DAY))


def local_bucket_start(ts, minutes: int, offset_minutes: int = EXCHANGE_UTC_OFFSET_MINUTES) -> Column:
    """Start of the local-clock bucket of ``minutes`` that holds the instant.

    Buckets start at whole multiples of ``minutes`` after local midnight; an
    instant exactly on a boundary starts the new bucket.
    """
    m = local_micros(ts, offset_minutes)
    return micros_to_ntz(m - F.pmod(m, F.lit(minutes * MICROS_PER_MINUTE)))


def ntz_micros(ntz) -> Column:
    """Microseconds since the epoch of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ntz))


def ntz_micros_of_day(ntz) -> Column:
    """Microseconds after midnight of a zone-free timestamp."""
    return F.pmod(ntz_micros(ntz), F.lit(MICROS_PER_DAY))


def session_start(date_col, first_bar: str) -> Column:
    """Local start of a session date's first bar as ``timestamp_ntz``."""
    d = _col(date_col)
    day_micros = F.unix_date(d).cast("long") * MICROS_PER_DAY
    return micros_to_ntz(day_micros + F.lit(parse_time_of_day(first_bar)))


def ntz_text(ntz) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a zone-free timestamp, zone-independent."""
    return _col(ntz).cast("string")


def utc_text_to_local_text(text, offset_minutes: int = EXCHANGE_UTC_OFFSET_MINUTES) -> Column:
    """Shift 'yyyy-MM-dd HH:mm:ss' UTC texts to local texts; NULL if malformed.

    Works on zone-free timestamps throughout, so the session zone and its
    daylight-saving gaps play no part.
    """
    t = _col(text)
    strict = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.when(strict, t.try_cast("timestamp_ntz"))
    shifted = F.timestamp_add("MINUTE", F.lit(offset_minutes), parsed)
    return ntz_text(shifted)


def parse_local_text(text) -> Column:
    """First 19 characters of a time text as a zone-free local time.

    Anything after them (such as a UTC offset) is ignored; text that is not
    'yyyy-MM-dd HH:mm:ss' gives NULL.
    """
    head = F.substring(_col(text), 1, 19)
    strict = head.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(strict, head.try_cast("timestamp_ntz"))


