"""Timestamp parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a full date, time to seconds, optional fraction and a zone.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def is_iso_instant(text: Column) -> Column:
    """True when ``text`` is an ISO-8601 instant that names a real calendar time."""
    return text.rlike(ISO_INSTANT_PATTERN) & text.try_cast("timestamp").isNotNull()


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 instant to a UTC timestamp; anything else gives NULL.

    The pattern guard matters: Spark's own cast would read ``10:30`` as today.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def pg_timestamp_text(ts: Column) -> Column:
    """Text form of a UTC timestamp as a PostgreSQL ``timestamptz`` prints it.

    ``2024-01-02 03:04:05.12+00``: seconds always, the fraction only when it is
    non-zero and without trailing zeros.  Needs the session time zone to be UTC.
    """
    fraction = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        F.lit("+00"),
    )


def utc_literal(value: str) -> Column:
    """A timestamp literal from ISO text such as ``2025-06-01T00:00:00Z``."""
    return F.lit(value).cast("timestamp")
