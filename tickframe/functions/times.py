"""Time parsing and formatting that never depends on the session time zone.

Tick documents carry their observation time as ISO-8601 text.  Every operator
parses it with :func:`parse_tx_time`, and every operator that buckets by UTC
minute, hour or day uses the epoch arithmetic below instead of ``date_trunc``
or ``to_date``, whose results follow ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, 'T' or one space, time, optional fraction, optional 'Z'
# or a +HH:MM / -HH:MM offset.  \z anchors at the very end, so a trailing
# newline does not pass.
TX_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
)

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tx_time(text: Column | str) -> Column:
    """Parse ISO tick time text into a timestamp, or null.

    Text without a zone is read as UTC; an offset is applied; a fraction is
    kept to the microsecond (further digits are dropped).  Malformed text,
    impossible dates or times (February 30, 24:00, second 60) and null all
    give null, and no input makes the job fail.

    The shape is checked with one regular expression; the value then goes
    through Spark's own string-to-timestamp cast, with ``Z`` appended when
    the text names no zone so that the session zone never applies.
    """
    s = _col(text)
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    absolute = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(TX_TIME_PATTERN), absolute.try_cast("timestamp"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC; independent of the session zone."""
    return F.unix_micros(_col(ts))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` length that holds ``ts``."""
    width = seconds * MICROS_PER_SECOND
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    m = epoch_micros(ts)
    day_micros = 86_400 * MICROS_PER_SECOND
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(day_micros))) / day_micros).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC.

    Fractions of a second are dropped, not rounded, and null stays null.
    Built from epoch arithmetic, so the session zone does not matter.
    """
    secs = F.unix_seconds(_col(ts))
    of_day = F.pmod(secs, F.lit(86_400))
    days = ((secs - of_day) / 86_400).cast("int")
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit("T"),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
        F.lit("Z"),
    )


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Timestamp from whole seconds since 1970-01-01 UTC."""
    return F.timestamp_seconds(_col(seconds))
