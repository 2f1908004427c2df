"""Publication-time parsing and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The wire form of publishedAt: date, 'T', time, optional fraction, then a
# zone of Z, +hh:mm, -hh:mm, +hhmm or -hhmm.
PUBLISHED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})\z"


def parse_published_at(raw: Column) -> Column:
    """ISO-8601 text with a zone to a UTC timestamp; anything else is null.

    The shape test rejects forms Spark would otherwise accept (no zone, a
    space for 'T', a bare date); ``try_to_timestamp`` rejects impossible
    calendar values without failing the query under ANSI mode.
    """
    return F.when(F.coalesce(raw.rlike(PUBLISHED_AT_PATTERN), F.lit(False)),
                  F.try_to_timestamp(raw))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(ts)


def cutoff_date(as_of: Column, hours: Column) -> Column:
    """``as_of`` minus a look-back in hours, counting whole days only."""
    return F.date_sub(as_of, F.floor(hours / F.lit(24)).cast("int"))
