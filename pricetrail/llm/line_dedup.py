"""Deduplicate repeated runs of lines, keeping the first occurrence, using only DataFrame operations.

Lines are hashed to ids, and a suffix array is built over the id sequences (see `line_suffixes`). All
occurrences of a run then form a longest common prefix (LCP) interval. The first occurrence in each
interval is kept, and the others are merged into maximal runs and removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.corpus import DOCUMENT_KEY, document_key, join_with_skew_handling
from pricetrail.llm.line_suffixes import POSITION_KEY, build_suffix_array
from pricetrail.session import materialize, materialize_with_metric

_WHITE_SPACE = " \t\n\x0b\f\r"
_LINE_SPLIT_PATTERN = r"\n(?=[^\S\n]*+\S)"
_BLOCK_PLACES = 256


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 20,
    seed_lines: int = 8,
    min_documents: int = 50,
) -> DataFrame:
    """Remove from `text` every run of lines that also starts at an earlier position in the corpus.

    A run qualifies if it has at least `min_lines` lines and `min_chars` characters, so a lone "Yes." may repeat.
    `min_chars` is waived if every line is boilerplate, i.e. occurs in at least `min_documents` documents.
    Positions are ordered by doc_id, then line number. Runs never span documents. Adds `n_lines`,
    `n_deleted` and the maximal `deleted_runs` as zero-based (start, end) ranges.

    Lines are identified by a 64-bit hash of their trimmed text. Blank lines are not counted and are kept
    or removed with the preceding line; leading blank lines count as one line and are always kept. Null
    text stays null. Rows with a null id sort last, different texts sharing an id are ordered by hash,
    and rows with the same id and text are treated as one document. No rows are dropped.
    """
    if min(min_lines, min_chars, seed_lines, min_documents) < 1:
        raise ValueError(
            "min_lines, min_chars, seed_lines and min_documents must be at least 1"
        )
    lines = _find_repeated_lines(docs, min_chars, min_documents)
    suffixes, n_suffixes = build_suffix_array(
        _group_consecutive_lines(lines, min_lines, min_chars), seed_lines
    )
    runs = _merge_overlapping_runs(
        _find_duplicate_runs(_assign_lcp_intervals(suffixes, n_suffixes))
    )
    return _remove_runs(docs, runs)


def _split_lines(text: str) -> Column:
    """Split the `text` column into lines, keeping blank lines attached to the preceding line."""
    return F.split(text, _LINE_SPLIT_PATTERN)


def _find_repeated_lines(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the position, id and `chars` of lines that occur more than once. Only these can be in a repeated run.

    Lines shorter than `min_chars` that occur in at least `min_documents` documents are flagged as `boilerplate`.
    """
    exploded = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY, F.posexplode(_split_lines("text"))
    )
    trimmed = exploded.toDF(*POSITION_KEY, "text").withColumn(
        "text", F.btrim("text", F.lit(_WHITE_SPACE))
    )
    lines = trimmed.select(
        *POSITION_KEY, F.xxhash64("text").alias("line"), F.length("text").alias("chars")
    )
    lines, n_lines = materialize_with_metric(lines, "lines", F.count("*"))
    lines = lines.filter(F.col("chars") > 0)
    repeated_lines = (
        lines.groupBy("line")
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    is_boilerplate = (F.count_distinct(*DOCUMENT_KEY) >= min_documents).alias(
        "boilerplate"
    )
    short_lines = (
        lines.filter(F.col("chars") < min_chars).groupBy("line").agg(is_boilerplate)
    )
    repeated_lines = repeated_lines.join(
        short_lines.filter("boilerplate"), "line", "left"
    )
    return join_with_skew_handling(
        lines, materialize(repeated_lines, "recurring-lines"), "line", n_lines
    )


def _group_consecutive_lines(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Group consecutive lines into segments and compute the candidate run lengths starting at each line.

    Candidates have `shortest` to `longest` lines: they qualify, but would not without their first line
    or without their last line. Every longer qualifying run is covered by the candidates it contains.
    `boilerplate` is set to `min_lines` on lines that start a run of that many boilerplate lines.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no")
    segment_window = Window.partitionBy(*DOCUMENT_KEY, "stretch_no")
    ordered_window = segment_window.orderBy("line_no")
    segmented = (
        lines.repartition(*DOCUMENT_KEY)
        .distinct()
        .withColumn("stretch_no", F.col("line_no") - F.row_number().over(doc_window))
        .withColumn("offset", F.sum("chars").over(ordered_window) - F.col("chars"))
    )
    remaining = F.max("line_no").over(segment_window) - F.col("line_no") + 1
    qualifies = (F.sum("chars").over(segment_window) - F.col("offset") >= min_chars) & (
        remaining >= min_lines
    )
    lines_needed = (
        F.count("*")
        .over(segment_window.orderBy("offset").rangeBetween(0, min_chars - 1))
        .cast("int")
    )
    shortest = F.when(qualifies, F.greatest(lines_needed, F.lit(min_lines)))
    stats = segmented.withColumns(
        {
            "stretch": F.count("*").over(segment_window),
            "rest": remaining,
            "shortest": shortest,
        }
    )
    longest = F.greatest(
        "shortest", F.coalesce(F.lead("shortest").over(ordered_window), "rest")
    )
    is_boilerplate = (
        F.count_if("boilerplate").over(ordered_window.rowsBetween(0, min_lines - 1))
        == min_lines
    )
    length_cols = [
        "shortest",
        longest.alias("longest"),
        F.when(is_boilerplate, min_lines).alias("boilerplate"),
    ]
    return stats.select(*POSITION_KEY, "line", "stretch", "rest", *length_cols)


def _assign_lcp_intervals(suffixes: DataFrame, n_suffixes: int) -> DataFrame:
    """Return one row per run (position, length) with its `interval`: the index of the first suffix starting with it.

    A new interval starts wherever a suffix's LCP with the previous suffix is less than `length`.
    """
    candidate_lengths = F.coalesce(F.sequence("shortest", "longest"), F.array())
    length_col = F.explode(
        F.array_union(candidate_lengths, F.array("boilerplate"))
    ).alias("length")
    runs = suffixes.select(*POSITION_KEY, "place", "common", length_col).filter(
        F.col("length").isNotNull()
    )
    with_starts = runs.withColumn(
        "interval", F.when(F.col("common") < F.col("length"), F.col("place"))
    )
    return _forward_fill_intervals(with_starts, n_suffixes).select(
        *POSITION_KEY, "length", "interval"
    )


def _forward_fill_intervals(rows: DataFrame, n_indices: int) -> DataFrame:
    """Forward-fill null `interval` values in `place` order for each `length`.

    Fills within small blocks first, then recursively across blocks, so that even a very large
    interval is never shuffled to a single task.
    """
    with_blocks = rows.withColumn("block", F.expr(f"place div {_BLOCK_PLACES}"))
    block_window = Window.partitionBy("length", "block").orderBy("place")
    filled = with_blocks.withColumn("interval", F.max("interval").over(block_window))
    if n_indices <= _BLOCK_PLACES:
        return filled
    carry_out = with_blocks.groupBy("length", (F.col("block") + 1).alias("place")).agg(
        F.max("interval").alias("interval")
    )
    carry_in = _forward_fill_intervals(
        carry_out, n_indices // _BLOCK_PLACES + 2
    ).select("length", "place", "interval")
    joined = filled.join(
        carry_in.toDF("length", "block", "carried"), ["length", "block"], "left"
    )
    return joined.withColumn("interval", F.coalesce("interval", "carried"))


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return all runs except the first occurrence in each interval, partitioned by document."""
    first_occurrences = runs.groupBy("length", "interval").agg(
        F.min(F.struct(*POSITION_KEY)).alias("position")
    )
    flagged = runs.select(*POSITION_KEY, "length", F.lit(False).alias("stays")).union(
        first_occurrences.select("position.*", "length", F.lit(True))
    )
    keep_flags = (
        flagged.repartition(*DOCUMENT_KEY)
        .groupBy(*POSITION_KEY, "length")
        .agg(F.bool_or("stays").alias("stays"))
    )
    return keep_flags.filter(~F.col("stays"))


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate runs into a sorted `deleted_runs` array."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no", "length")
    end = F.col("line_no") + F.col("length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("after_gap", F.col("line_no") > prev_max_end)
        .withColumn("run_no", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run_no")
        .agg(
            F.struct(F.min("line_no").alias("start"), F.max(end).alias("end")).alias(
                "run"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("run")).alias("deleted_runs"))
    )


def _remove_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove `runs` from the documents. This is the only step that shuffles text."""
    joined = docs.select(F.struct("*").alias("row"), *document_key()).join(
        runs, DOCUMENT_KEY, "left"
    )
    deleted_runs = F.coalesce("deleted_runs", F.array())
    split_docs = joined.select(
        "row", _split_lines("row.text").alias("lines"), deleted_runs.alias("runs")
    )
    n_lines = F.when(F.col("row.text") != "", F.size("lines")).otherwise(0)
    starts = F.array_prepend("runs.end", 0)
    ends = F.array_append("runs.start", n_lines)
    retained_slices = F.zip_with(
        starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    n_deleted = F.aggregate(
        "runs", F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    new_cols = {
        "text": F.array_join(F.flatten(retained_slices), "\n"),
        "n_lines": n_lines,
        "n_deleted": n_deleted,
        "deleted_runs": F.col("runs"),
    }
    existing_cols = [
        new_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return split_docs.select(
        *existing_cols, *(col.alias(name) for name, col in new_cols.items())
    )
