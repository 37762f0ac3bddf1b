"""Bin numeric values into a fixed number of buckets."""

from collections.abc import Sequence

from pyspark.sql import Column


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending `edges` at or below `value`, or null for null input."""
    return sum((value >= edge).cast("int") for edge in edges)
