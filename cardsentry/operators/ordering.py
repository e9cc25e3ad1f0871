"""Per-key ordered history without putting a hot key into one task.

Spark evaluates ``lag`` over ``Window.partitionBy(key)`` in a single task per
key, so one user holding a third of the traffic would sort and scan a third of
the data alone. Here the history of each key is cut into time segments of
``segment_width``. Each segment is a window partition of its own, and the
first row of a segment takes its predecessor from a *halo*: the last row of
the key's previous non-empty segment. Those tails come from a partial
aggregation (one row per key and segment), so the only data-sized shuffle is
the one by (key, segment).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_segment"
HALO = "_halo"


def previous_row(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    segment_width: int,
    prefix: str = "prev_",
    next_prefix: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: that column of the row just
    before this one among rows of the same ``key`` in ``order``. With
    ``next_prefix``, the row just after it is added too, from the same shuffle.

    ``order`` lists the ordering columns, unique within a key. Its first
    column is a whole number (a time in seconds or microseconds) and segments
    are ``segment_width`` of its units wide. The previous columns are NULL on a
    key's first row.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    rows = df.withColumn(SEGMENT, F.floor(F.col(order[0]) / F.lit(segment_width)).cast("long"))

    # Last row of every (key, segment): a map-side-combined aggregation.
    ends = [F.max_by(F.struct(*fields), F.struct(*order)).alias("_last")]
    # Each segment's halo is the tail of the key's previous non-empty segment.
    # This window holds one row per segment of a key, never the key's rows.
    by_segment = Window.partitionBy(key).orderBy(SEGMENT)
    around = [F.lag("_last").over(by_segment)]
    if next_prefix:
        ends.append(F.min_by(F.struct(*fields), F.struct(*order)).alias("_first"))
        around.append(F.lead("_first").over(by_segment))
    tails = rows.groupBy(key, SEGMENT).agg(*ends)
    halo = tails.withColumn("_around", F.array_compact(F.array(*around))).select(key, SEGMENT, F.inline("_around"))

    rest = [c for c in df.columns if c not in (key, *fields)]
    members = rows.select(key, SEGMENT, *fields, *rest).withColumn(HALO, F.lit(False))
    halo_rows = halo.select(
        key, SEGMENT, *fields, *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in rest]
    ).withColumn(HALO, F.lit(True))

    # Identical copies of a row land in the same (key, segment) partition, so
    # they are collapsed there without a shuffle of their own.
    combined = members.unionByName(halo_rows).repartition(key, SEGMENT).distinct()
    within = Window.partitionBy(key, SEGMENT).orderBy(*order)
    found = {prefix: F.lag(F.struct(*carry)).over(within)}
    if next_prefix:
        found[next_prefix] = F.lead(F.struct(*carry)).over(within)
    out = combined.select("*", *[row.alias(f"_{name}") for name, row in found.items()]).where(~F.col(HALO))
    return out.select(
        *df.columns, *[F.col(f"_{name}.{c}").alias(name + c) for name in found for c in carry]
    )


def latest_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, segment_width: int, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that is not NULL among rows of equal ``keys`` up to this one in ``order``.

    Segments are those of :func:`previous_row`. Each gets the last value of the
    segments before it as a halo, so a hot key is spread over many tasks.
    """
    rows = df.withColumn(SEGMENT, F.floor(F.col(order[0]) / F.lit(segment_width)).cast("long")).withColumn(HALO, F.lit(False))
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    tails = rows.groupBy(*keys, SEGMENT).agg(F.max_by(value, place).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    halo = tails.select(*keys, SEGMENT, F.last("_tail", ignorenulls=True).over(earlier).alias(value), F.lit(True).alias(HALO))
    combined = rows.unionByName(halo.where(F.col(value).isNotNull()), allowMissingColumns=True)
    so_far = (
        Window.partitionBy(*keys, SEGMENT).orderBy(F.col(HALO).desc(), *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return combined.withColumn(name, F.last(value, ignorenulls=True).over(so_far)).where(~F.col(HALO)).select(*df.columns, name)


def greatest_so_far(df: DataFrame, keys: Sequence[str], order: str, value: str, segment_width: int, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of equal ``keys`` up to this one in ``order``, a unique whole number.

    Segments of ``order`` are read side by side; each starts from the maximum of
    those before it. Without ``keys``, it is the maximum of all rows so far.
    """
    rows = df.withColumn(SEGMENT, F.floor(F.col(order) / F.lit(segment_width)).cast("long"))
    peaks = rows.groupBy(*keys, SEGMENT).agg(F.max(value).alias("_peak"))
    earlier = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    started = peaks.select(*keys, SEGMENT, F.max("_peak").over(earlier).alias("_peak"))
    so_far = Window.partitionBy(*keys, SEGMENT).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(started, [*keys, SEGMENT])
    return joined.withColumn(name, F.greatest(F.max(value).over(so_far), "_peak")).select(*df.columns, name)
