"""Half-open intervals over a text's words or bytes, represented as arrays of (``start``, ``end``) structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.llm.words import total

SPANS_TYPE = "array<struct<start: long, end: long>>"


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Return the spans, replacing null with an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent fixed-width windows into spans. ``starts`` must be sorted."""

    def has_gap(distance: Column) -> Column:
        return F.coalesce(distance > width, F.lit(True))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(start - F.get(starts, index - 1))
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(F.get(starts, index + 1) - start)
    )
    return F.zip_with(
        first_starts, last_starts, lambda first, last: span(first, last + width)
    )


def covered(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return total(
        F.transform(spans, lambda interval: interval["end"] - interval["start"])
    )


def between(spans: Column, length: Column) -> Column:
    """Return the complement of the sorted spans within ``[0, length)``."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length.cast("long")),
        span,
    )
