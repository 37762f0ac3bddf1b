"""Detect hot keys, which have too many rows to process as a single group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_THRESHOLD = 2_000
MAX_ROWS_PER_KEY = 5_000_000
MAX_NAMED_KEYS = 1_000


def build_hot_key_filter(
    rows: DataFrame,
    keys: Sequence[str],
    busy_rows: int = HOT_KEY_THRESHOLD,
    tolerated_rows: float = MAX_ROWS_PER_KEY,
) -> Column:
    """Build a predicate matching the most frequent keys with more than `busy_rows` rows, in one counting pass.

    No unmatched key has more than `tolerated_rows` rows. If that would require listing
    more than `MAX_NAMED_KEYS` keys, the predicate matches all keys instead.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = rows.groupBy(key_hash.alias("fingerprint")).agg(
        F.count("*").alias("rows")
    )
    hot_keys = (
        key_counts.filter(F.col("rows") > busy_rows)
        .orderBy(F.desc("rows"))
        .take(MAX_NAMED_KEYS)
    )
    if not hot_keys:
        return F.lit(False)
    if len(hot_keys) == MAX_NAMED_KEYS and hot_keys[-1].rows > tolerated_rows:
        return F.lit(True)
    return key_hash.isin([key.fingerprint for key in hot_keys])
