"""Timestamp helpers. Validity is closed at both ends with one-second resolution, and all
timestamps are zone-less (``timestamp_ntz``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import END

# The four text masks accepted for timestamps, tried in this order.
TIMESTAMP_MASKS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd.MM.yyyy HH:mm:ss", "dd.MM.yyyy")

# Regular expressions matching each mask, capturing year, month, day, hour, minute, second.
_MASK_PATTERNS = {
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    "yyyy-MM-dd": (r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3, None, None, None)),
    "dd.MM.yyyy HH:mm:ss": (r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2}):(\d{2})$", (3, 2, 1, 4, 5, 6)),
    "dd.MM.yyyy": (r"^(\d{2})\.(\d{2})\.(\d{4})$", (3, 2, 1, None, None, None)),
}


def now() -> datetime:
    """The current time in whole seconds, the default time of a run."""
    return datetime.now().replace(microsecond=0)


def ts_lit(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value).cast("timestamp_ntz")


def end_ts() -> Column:
    """The open-ended upper bound of a version."""
    return ts_lit(END)


def minus_second(ts: Column) -> Column:
    """``ts`` minus one second, staying zone-less."""
    return (ts - F.expr("INTERVAL 1 SECOND")).cast("timestamp_ntz")


def month_index(ts: Column) -> Column:
    """Calendar month as a running number (year * 12 + month), used as an equi-join bucket."""
    return F.year(ts) * 12 + F.month(ts)


def month_end(ts: Column) -> Column:
    """The last day of ``ts``'s calendar month at 00:00:00."""
    return F.last_day(ts).cast("timestamp_ntz")


def end_of_month(index: Column | str) -> Column:
    """The last day of a month numbered by :func:`month_index`, at 00:00:00."""
    i = F.col(index) if isinstance(index, str) else index
    return F.last_day(F.make_date(((i - 1) / 12).cast("int"), ((i - 1) % 12 + 1).cast("int"), F.lit(1))).cast("timestamp_ntz")


def parse_timestamp(text: Column, masks: tuple[str, ...] = TIMESTAMP_MASKS) -> Column:
    """Parse text under the given masks; NULL when no mask gives a valid timestamp.

    Each mask is matched by a regular expression and the parts are assembled with
    ``try_make_timestamp_ntz``, so impossible dates such as 31.02 give NULL instead of
    failing the job under ANSI mode, and the result never depends on a session time zone.
    """
    s = F.trim(text)
    parsed = []
    for mask in masks:
        pattern, groups = _MASK_PATTERNS[mask]

        def part(i, s=s, pattern=pattern):
            if i is None:
                return F.lit(0)
            return F.regexp_extract(s, pattern, i).cast("int")

        y, mo, d, h, mi, se = (part(g) for g in groups)
        parsed.append(F.when(s.rlike(pattern), F.try_make_timestamp_ntz(y, mo, d, h, mi, se)))
    return F.coalesce(*parsed)
