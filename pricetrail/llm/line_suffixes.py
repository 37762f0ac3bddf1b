"""Build a suffix array over sequences of line ids by prefix doubling, using only DataFrame operations.

Each sequence is a segment of consecutive lines in one document. Each input row is a line and represents
the suffix starting at that line. It has the document key, `line_no`, the line id (`line`), the segment
length in lines (`stretch`), and the number of remaining lines including this one (`rest`).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.corpus import DOCUMENT_KEY, join_with_skew_handling
from pricetrail.operators.grouping import with_global_row_number
from pricetrail.session import materialize, materialize_with_metric

POSITION_KEY = [*DOCUMENT_KEY, "line_no"]


def build_suffix_array(lines: DataFrame, seed_lines: int = 8) -> tuple[DataFrame, int]:
    """Add each suffix's zero-based sort index (`place`) and longest common prefix (LCP) length (`common`).

    The LCP is measured in lines against the previous suffix. Ties are broken by position. Also returns
    the suffix count. Prefix doubling starts from prefixes of `seed_lines` lines, which are compared
    directly; this setting does not affect the result.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no")
    seed_ids = F.array(
        *(F.lead("line", offset).over(doc_window) for offset in range(seed_lines))
    )
    seeded = lines.withColumn(
        "sort_key", F.slice(seed_ids, 1, F.least("rest", F.lit(seed_lines)))
    )
    seeded, stats = materialize_with_metric(
        seeded, "line-suffixes", F.array(F.count("*"), F.zeroifnull(F.max("stretch")))
    )
    n_suffixes, max_len = stats
    indexed = with_global_row_number(
        _apply_prefix_doubling(seeded, seed_lines, max_len, n_suffixes),
        "line",
        "sort_key",
        *POSITION_KEY
    )
    return (
        _with_lcp(indexed, seeded, seed_lines).select(
            *lines.columns, "place", "common"
        ),
        n_suffixes,
    )


def _apply_prefix_doubling(
    seeded: DataFrame, prefix_len: int, max_len: int, n_rows: int
) -> DataFrame:
    """Extend each `sort_key` until it represents the entire suffix.

    Each iteration ranks all prefixes of `prefix_len` lines, then pairs each suffix's rank with the rank
    `prefix_len` lines ahead to double the prefix length. Fully covered segments skip later iterations.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no")
    finished = []
    current = seeded.withColumn("prefix", F.col("sort_key"))
    while prefix_len < max_len:
        finished.append(current.filter(F.col("stretch") <= prefix_len))
        ranked = _with_rank(current.filter(F.col("stretch") > prefix_len), n_rows)
        next_rank = F.array_compact(
            F.array(
                F.when(
                    F.col("rest") > prefix_len,
                    F.lead("rank", prefix_len).over(doc_window),
                )
            )
        )
        extended = ranked.withColumns(
            {
                "sort_key": F.concat("sort_key", next_rank),
                "prefix": F.concat(F.array("rank"), next_rank),
            }
        )
        prefix_len *= 2
        current, n_rows = materialize_with_metric(
            extended.drop("rank"),
            "line-prefixes",
            F.count_if(F.col("stretch") > prefix_len),
        )
    return reduce(DataFrame.unionByName, [*finished, current]).drop("prefix")


def _with_rank(suffixes: DataFrame, n_rows: int) -> DataFrame:
    """Add a `rank` column that preserves the order of `prefix`. Prefixes are deduplicated before sorting."""
    counts = suffixes.groupBy("prefix").agg(F.count("*").alias("occurrences"))
    ranks = materialize(
        counts.orderBy("prefix").withColumn("rank", F.monotonically_increasing_id()),
        "line-ranks",
    )
    return join_with_skew_handling(suffixes, ranks, "prefix", n_rows)


def _with_lcp(indexed: DataFrame, seeded: DataFrame, seed_lines: int) -> DataFrame:
    """Add the LCP as `common`. Sort keys give it exactly, or within a factor of two if they first differ in a rank."""
    previous = indexed.select(
        (F.col("place") + 1).alias("place"),
        F.struct(*POSITION_KEY, "rest", "sort_key").alias("other"),
    )
    pairs = indexed.join(previous, "place", "left").withColumn(
        "equal", _common_prefix_length("sort_key", "other.sort_key")
    )
    key_lcp = F.col("equal")
    max_lcp = F.least("rest", "other.rest")
    lower_bound = F.when(key_lcp < seed_lines, key_lcp).otherwise(
        seed_lines * F.pow(2, key_lcp - seed_lines)
    )
    upper_bound = F.when(key_lcp < seed_lines, key_lcp).otherwise(2 * lower_bound - 1)
    bounds = {
        "common": F.least(lower_bound, max_lcp).cast("int"),
        "at_most": F.least(upper_bound, max_lcp).cast("int"),
    }
    is_unresolved = F.col("common") < F.col("at_most")
    pairs = (
        pairs.withColumns(bounds)
        .withColumn("other", F.col("other").dropFields("sort_key"))
        .drop("sort_key")
    )
    pairs, n_unresolved = materialize_with_metric(
        pairs, "line-neighbours", F.count_if(is_unresolved)
    )
    if not n_unresolved:
        return pairs
    long_segments = seeded.filter(F.col("stretch") > seed_lines).select(
        *POSITION_KEY, "line"
    )
    return pairs.filter(~is_unresolved).unionByName(
        _resolve_exact_lcp(pairs.filter(is_unresolved), long_segments)
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the common prefix length of two array columns, or 0 if either is null."""
    matches = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.zeroifnull(F.array_position(F.array_append(matches, False), False) - 1)


def _resolve_exact_lcp(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the exact LCP (`common`) by comparing the lines between its lower and upper bounds.

    Pairs on consecutive lines in both documents form a chain whose matches all end at the same
    line. Each chain is compared only once, so long repeats take linear time.
    """
    diagonal_key = [*DOCUMENT_KEY, "other_order", "other_digest", "shift"]
    chain_key = [*diagonal_key, "chain"]
    line_no, other = F.col("line_no"), F.col("other")
    chained = pairs.withColumns(
        {
            "other_order": other["doc_order"],
            "other_digest": other["doc_digest"],
            "shift": other["line_no"] - line_no,
        }
    ).withColumn(
        "chain",
        line_no
        - F.row_number().over(Window.partitionBy(*diagonal_key).orderBy("line_no")),
    )
    match_ends = (
        chained.groupBy(*chain_key)
        .agg(
            F.max(line_no + F.col("common")).alias("first"),
            F.min(line_no + F.col("at_most")).alias("last"),
        )
        .withColumn("line_no", F.explode(F.sequence("first", "last")))
        .withColumn("other_no", line_no + F.col("shift"))
        .join(lines, POSITION_KEY, "left")
        .join(
            lines.toDF("other_order", "other_digest", "other_no", "other_line"),
            [*diagonal_key[2:4], "other_no"],
            "left",
        )
        .filter((line_no == F.col("last")) | (F.col("line") != F.col("other_line")))
        .groupBy(*chain_key)
        .agg(F.min("line_no").alias("end"))
    )
    return (
        chained.join(match_ends, chain_key)
        .withColumn("common", F.col("end") - line_no)
        .select(*pairs.columns)
    )
