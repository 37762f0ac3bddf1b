"""An exact similarity join on word sets that avoids an all-pairs comparison.

It uses prefix filtering (Bayardo, Ma and Srikant 2007; Xiao and others 2008). With every set
sorted by ascending word frequency, the first two words that similar sets share must fall within
short prefixes of both. Those word pairs are the join keys, or signatures. When names have no rare
words and a signature becomes a hot key, it is extended with the next shared word.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import words
from pricetrail.operators.joins import Lookup
from pricetrail.session import checkpoint_rows, checkpoint_with_metric, materialize

_MAX_SETS_PER_SIGNATURE = 4
_TILE_ROWS = 2_000


def find_similar_names(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of distinct product name word sets with a Jaccard similarity of at least `threshold`.

    Products with the same words are represented by their lowest `product_id`.
    """
    word_set = F.array_sort(F.array_distinct(words("name"))).alias("words")
    word_sets = checkpoint_rows(
        products.groupBy(word_set).agg(F.min("product_id").alias("id"))
    )
    return find_similar_sets(word_sets, threshold).toDF(
        "product_a", "product_b", "similarity"
    )


def find_similar_sets(word_sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs (a, b, similarity) of `word_sets` (id, words) that meet `threshold`, with a < b.

    The sets must be distinct and the threshold must exceed 0.5, which guarantees that similar
    sets share at least two words.
    """
    min_similarity = Fraction(str(threshold))
    if not Fraction(1, 2) < min_similarity <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    sorted_sets = checkpoint_rows(sort_words_by_frequency(word_sets))
    candidates = join_on_signatures(sorted_sets, min_similarity).filter(
        _is_candidate_pair(min_similarity)
    )
    candidates = candidates.select(
        F.least("small", "large").alias("a"), F.greatest("small", "large").alias("b")
    )

    pairs = (
        candidates.distinct()
        .join(sorted_sets.toDF("a", "words_a"), "a")
        .join(sorted_sets.toDF("b", "words_b"), "b")
    )
    overlap = F.size(F.array_intersect("words_a", "words_b"))
    total_size = F.size("words_a") + F.size("words_b")
    return pairs.filter(
        _meets_similarity_threshold(overlap, total_size, min_similarity)
    ).select("a", "b", (overlap / (total_size - overlap)).alias("similarity"))


def find_subset_pairs(word_sets: DataFrame) -> DataFrame:
    """Return all pairs (small, large) of the distinct `word_sets` (id, words) where small is a subset of large.

    Self-pairs are included and empty sets are excluded. A subset's signature is a prefix of its rarest words,
    extended until few sets share it. Candidate supersets generate every signature their words can form.
    """

    def extend_by_one_word(
        signatures: DataFrame, max_candidates: Column | int
    ) -> DataFrame:
        next_word = F.posexplode(
            F.slice("words", F.col("used") + 1, max_candidates)
        ).alias("gap", "word")
        updates = {
            "used": F.col("used") + F.col("gap") + 1,
            "signature": F.xxhash64("signature", "word"),
        }
        return (
            signatures.select("*", next_word)
            .withColumns(updates)
            .select("id", "words", *updates)
        )

    initial_columns = {"used": F.lit(0), "signature": F.lit(0).cast("bigint")}
    small_sets = large_sets = materialize(
        sort_words_by_frequency(word_sets).withColumns(initial_columns), "word-sets"
    )
    has_more_words = F.col("used") < F.size("words")
    matches = []
    needs_extension = has_more_words & F.col("count").isNotNull()
    while True:
        small_sets = extend_by_one_word(small_sets, 1)
        large_sets = extend_by_one_word(large_sets, F.size("words"))
        signature_counts = (
            small_sets.filter(has_more_words).groupBy("signature").count()
        )
        hot_signatures = Lookup.of(
            signature_counts.filter(F.col("count") > _MAX_SETS_PER_SIGNATURE)
        )
        flagged = hot_signatures.join_to(small_sets, ["signature"], "id", "left")
        finalized = Lookup.of(
            flagged.filter(~needs_extension).select("signature", "id", "words")
        )
        pairs = finalized.renamed("signature", "small", "wanted").join_to(
            large_sets, ["signature"], "id"
        )
        matches.append(
            pairs.filter(F.size(F.array_except("wanted", "words")) == 0).select(
                "small", "id"
            )
        )
        if not hot_signatures.size_in_bytes:
            return reduce(DataFrame.union, matches).toDF("small", "large")
        small_sets = materialize(flagged.filter(needs_extension), "small-sets")
        large_sets = materialize(
            hot_signatures.join_to(large_sets, ["signature"], "id"), "large-sets"
        )


def sort_words_by_frequency(word_sets: DataFrame, min_count: int = 1) -> DataFrame:
    """Sort each of `word_sets` (id, words) by ascending word frequency, dropping words in fewer than `min_count` sets."""
    exploded = word_sets.select("id", F.explode("words").alias("word"))
    word_counts = Lookup.of(
        exploded.groupBy("word").count().filter(F.col("count") >= min_count)
    )
    with_counts = word_counts.join_to(exploded, ["word"], "id")
    return with_counts.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias("words")
    )


def join_on_signatures(sorted_sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Self-join the output of `sort_words_by_frequency` on signature, giving each side's id, size and unskipped word count.

    Signatures that remain hot are salted: large sets are split into tiles, and small sets are replicated to each tile.
    """
    signatures = checkpoint_rows(_build_signatures(sorted_sets, min_similarity))
    set_columns = ["id", "size", F.col("size") - F.col("skipped"), "signature"]
    large_sets = signatures.select(*set_columns, F.pmod(F.hash("id"), "tiles"))
    small_sets = signatures.filter("as_smaller").select(
        *set_columns, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    return large_sets.toDF(
        "large", "large_size", "large_rest", "signature", "tile"
    ).join(
        small_sets.toDF("small", "small_size", "small_rest", "signature", "tile"),
        ["signature", "tile"],
    )


def _build_signatures(sorted_sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Build a signature and `tiles` count for each word sequence that can start an overlap with a similar set.

    `used` is the length of the prefix a signature has consumed, and `skipped` counts the words it
    omits from that prefix. Hot signatures are extended as long as that lowers the estimated cost.
    """
    # The larger set of a pair shares at least `min_similarity` of its words, and the smaller one even more.
    max_skips = _max_unshared_words(min_similarity)
    max_skips_as_smaller = _max_unshared_words(
        2 * min_similarity / (1 + min_similarity)
    )
    can_be_smaller = F.col("skipped") <= max_skips_as_smaller
    set_count = F.count("*")
    small_set_count = F.count_if(can_be_smaller)
    is_hot = (small_set_count > _MAX_SETS_PER_SIGNATURE) | (set_count > _TILE_ROWS)

    def compute_signature_stats(
        signatures: DataFrame,
    ) -> tuple[DataFrame, float, float, float]:
        """Return the hot signatures with their tile counts, and the total row, pair and hot pair counts."""
        stats = signatures.groupBy("signature").agg(
            set_count.alias("sets"),
            (set_count * small_set_count).alias("pairs"),
            F.when(is_hot, F.ceil(set_count / _TILE_ROWS)).cast("int").alias("tiles"),
        )
        count_columns = (
            F.col("sets"),
            F.col("pairs"),
            F.when(F.col("tiles").isNotNull(), F.col("pairs")),
        )
        totals_metric = F.array(
            *(F.zeroifnull(F.sum(column.cast("double"))) for column in count_columns)
        )
        stats, totals = checkpoint_with_metric(stats, totals_metric)
        return stats.select("signature", "tiles").dropna(), *totals

    initial_columns = {
        "size": F.size("words"),
        "used": F.lit(0),
        "skipped": F.lit(0),
        "signature": F.lit(0).cast("bigint"),
    }
    current = _extend_signatures(
        _extend_signatures(sorted_sets.withColumns(initial_columns), max_skips),
        max_skips,
    )
    (hot_signatures, cost_budget, _, cost), finalized = (
        compute_signature_stats(current),
        [],
    )
    while True:
        flagged = Lookup.of(hot_signatures).join_to(
            current, ["signature"], "id", "left"
        )
        if cost <= cost_budget:
            break
        current = checkpoint_rows(
            _extend_signatures(flagged.dropna(subset="tiles").drop("tiles"), max_skips)
        )
        hot_signatures, row_count, pair_count, next_cost = compute_signature_stats(
            current
        )
        if row_count + pair_count >= cost:
            break
        finalized.append(flagged.filter(F.col("tiles").isNull()))
        cost = next_cost
    signatures = reduce(DataFrame.unionByName, [*finalized, flagged]).fillna(
        {"tiles": 1}
    )
    return signatures.select(
        "id",
        "size",
        "skipped",
        "signature",
        "tiles",
        can_be_smaller.alias("as_smaller"),
    )


def _max_unshared_words(min_overlap_ratio: Fraction) -> Column:
    """Return the maximum number of words outside an overlap that covers `min_overlap_ratio` of a set."""
    return F.floor(
        F.col("size")
        * (min_overlap_ratio.denominator - min_overlap_ratio.numerator)
        / min_overlap_ratio.denominator
    ).cast("int")


def _extend_signatures(signatures: DataFrame, max_skips: Column) -> DataFrame:
    """Extend each signature with every possible next word. An empty string marks the end of the set."""
    remaining_words = F.concat(
        F.slice("words", F.col("used") + 1, F.col("size")), F.array(F.lit(""))
    )
    candidates = signatures.select(
        "*",
        F.posexplode(
            F.slice(remaining_words, 1, max_skips - F.col("skipped") + 1)
        ).alias("gap", "word"),
    )
    updates = {
        "used": F.col("used") + F.col("gap") + 1,
        "skipped": F.col("skipped") + F.col("gap"),
        "signature": F.xxhash64("signature", "word"),
    }
    return candidates.withColumns(updates).drop("gap", "word")


def _is_candidate_pair(min_similarity: Fraction) -> Column:
    """Check that a pair from `join_on_signatures` is ordered and has enough words left to reach `min_similarity`."""
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (F.col("small") < F.col("large"))
    )
    return is_ordered & _meets_similarity_threshold(
        F.least("small_rest", "large_rest"), small_size + large_size, min_similarity
    )


def _meets_similarity_threshold(
    shared: Column, total_size: Column, min_similarity: Fraction
) -> Column:
    """Check the Jaccard threshold for two sets with `shared` words in common and sizes summing to `total_size`."""
    return (
        shared * min_similarity.denominator
        >= (total_size - shared) * min_similarity.numerator
    )
