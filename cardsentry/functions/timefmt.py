"""Strict wire-time parsing and rendering, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS', zero-padded, 24-hour, nothing before or after.
STRICT_WIRE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_wire_time(text: Column) -> Column:
    """Timestamp of a strict wire-time string read as UTC, else NULL.

    The text must match the strict form exactly and name a real calendar time
    (no 24:00:00, no second 60, no 30 February, year 1 or later). Fields are assembled with
    ``try_make_timestamp`` in UTC, so the session time zone plays no part.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    ts = F.call_function(
        "try_make_timestamp",
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(text.rlike(STRICT_WIRE_TIME) & (part(1, 4) >= 1), ts)


def settle(df: DataFrame) -> DataFrame:
    """The same rows behind a one-row generator, so later filters cannot inline earlier columns.

    Catalyst pushes a filter through projections by substituting the
    projected expressions into it; for a parse or a decode that means running
    it again inside the filter. A filter on a generator's output stays above
    it, so each row is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC (floor for instants before it)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def render_wire_time(ts: Column) -> Column:
    """Render a timestamp as 'YYYY-MM-DD HH:MM:SS' in UTC, whatever the session zone."""
    secs = epoch_seconds(ts)
    day = F.floor(secs / F.lit(86400)).cast("int")
    sod = secs - day.cast("long") * 86400

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day).cast("string"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"), two(F.floor((sod % 3600) / 60)), F.lit(":"), two(sod % 60),
    )


def floor_to_seconds(ts: Column, width: int) -> Column:
    """Start of the epoch-aligned window of ``width`` seconds holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000 * width)) * width)
