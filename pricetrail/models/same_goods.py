"""Match listings of the same article using unsupervised record linkage.

Listings with similar words are compared on name, model code, brand and prices. A two-class mixture
model (Fellegi and Sunter 1969) learns agreement and disagreement weights for each field from the
counts of the comparison patterns. It then scores every candidate pair: listings that share a model
code, or where the words of one name are a subset of the other's. Likely matches are clustered into
articles using connected components.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.bands import bucketize
from pricetrail.functions.text import clean_label, clean_label_or_null, words
from pricetrail.functions.times import to_utc_date
from pricetrail.operators.graph import with_component
from pricetrail.operators.grouping import with_global_row_number
from pricetrail.operators.joins import Lookup
from pricetrail.operators.similarity import find_subset_pairs, sort_words_by_frequency
from pricetrail.session import checkpoint_rows, get_shuffle_partitions

_NEIGHBOURS = 3
_EM_ITERATIONS = 100

# Number of agreement levels per comparison, from 0 for disagreement up to the closest agreement.
_COMPARISON_LEVELS = {"name": 4, "code": 2, "brand": 2, "level": 3, "drift": 2}


def match_products(
    products: DataFrame, prices: DataFrame, min_probability: float = 0.9
) -> DataFrame:
    """Assign each product an `article_id`, the lowest product_id in its cluster, along with the cluster's size.

    Columns: product_id, cleaned source, article_id, article_listings and article_sources.
    """
    profiles = Lookup.of(_build_profiles(products, prices))
    tokenized = profiles.table.withColumn("words", F.array_sort("profile.words"))
    word_sets = Lookup.of(
        tokenized.groupBy("words").agg(F.min("product_id").alias("id"))
    )
    subset_pairs = Lookup.of(find_subset_pairs(word_sets.table))

    # There are only a few hundred possible patterns, including those with missing values.
    pattern_counts = {
        "".join(pattern): 0
        for pattern in product(
            *(["-", *map(str, range(n))] for n in _COMPARISON_LEVELS.values())
        )
    }
    pattern_counts.update(
        _compare_pairs(
            _select_training_pairs(profiles.table, subset_pairs.table), profiles
        )
        .groupBy("pattern")
        .count()
        .collect()
    )
    match_patterns = [
        pattern
        for pattern, probability in estimate_match_probabilities(pattern_counts).items()
        if probability >= min_probability
    ]
    keyed_profiles = checkpoint_rows(
        word_sets.renamed("words", "word_set")
        .join_to(tokenized, ["words"], "product_id")
        .drop("words")
    )
    matches = (
        _generate_candidate_pairs(keyed_profiles, subset_pairs)
        .filter(_comparison_pattern().isin(match_patterns))
        .select("a", "b")
    )

    listings = profiles.table.select("product_id", "profile.source")
    clustered_listings = checkpoint_rows(
        with_component(listings, "product_id", matches)
    )
    articles = clustered_listings.groupBy("component").agg(
        F.min("product_id").alias("article_id"),
        F.count("*").alias("article_listings"),
        F.count_distinct("source").alias("article_sources"),
    )
    return (
        Lookup.of(articles)
        .join_to(clustered_listings, ["component"], "product_id")
        .drop("component")
    )


def estimate_match_probabilities(pattern_counts: dict[str, int]) -> dict[str, float]:
    """Fit the mixture model by expectation maximisation (EM) and return each pattern's match probability.

    A pattern has one character per comparison: its agreement level, or '-' if either value is missing.
    Listings without a shared model code are treated as different variants, never matches, if each has a
    word that the other lacks. These known non-matches identify which mixture class is the match class.
    """
    patterns = sorted(pattern_counts)
    pair_counts = np.array(
        [pattern_counts[pattern] for pattern in patterns], dtype=float
    )
    level_indicators = [
        np.array(
            [
                [pattern[index] == str(level) for level in range(n_levels)]
                for pattern in patterns
            ],
            dtype=float,
        )
        for index, n_levels in enumerate(_COMPARISON_LEVELS.values())
    ]
    is_candidate = np.array(
        [pattern[0] == "3" or pattern[1] == "1" for pattern in patterns]
    )
    match_probabilities = 0.95 * is_candidate
    for _ in range(_EM_ITERATIONS if patterns else 0):
        likelihoods = []
        for class_counts in (
            pair_counts * match_probabilities,
            pair_counts * (1 - match_probabilities),
        ):
            level_counts = [
                class_counts @ indicator + 0.5 for indicator in level_indicators
            ]
            log_likelihood = sum(
                indicator @ np.log(counts / counts.sum())
                for indicator, counts in zip(level_indicators, level_counts)
            )
            likelihoods.append((class_counts.sum() + 0.5) * np.exp(log_likelihood))
        match_probabilities = is_candidate * likelihoods[0] / sum(likelihoods)
    return dict(zip(patterns, match_probabilities))


def _build_profiles(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Build each product's `profile`: source, words, model codes, brand, median log price `level` and daily `drift`."""
    day = F.unix_date(to_utc_date("collected_at")).alias("day")
    daily_lows = (
        prices.filter(F.col("price_rub") > 0)
        .groupBy("product_id", day)
        .agg(F.log(F.min("price_rub")).alias("low"))
    )
    price_features = daily_lows.groupBy("product_id").agg(
        F.median("low").alias("level"), F.regr_slope("low", "day").alias("drift")
    )
    # Normalize model codes, since shops write the same model as both 'KF-9524' and 'KF9524'.
    name_words = F.array_distinct(
        words(F.regexp_replace("name", r"(?<=\p{L})-(?=\p{N})", ""))
    )
    text_features = products.select(
        "product_id",
        clean_label("source").alias("source"),
        clean_label_or_null("brand").alias("brand"),
        name_words.alias("words"),
    )
    model_codes = F.filter("words", lambda word: word.rlike(r"\A\p{L}+\p{N}"))
    profile = F.struct(
        "source", "words", model_codes.alias("codes"), "brand", "level", "drift"
    )
    return text_features.join(price_features, "product_id", "left").select(
        "product_id", profile.alias("profile")
    )


def _generate_candidate_pairs(listings: DataFrame, subset_pairs: Lookup) -> DataFrame:
    """Return all candidate pairs (a, b) of `listings` with their profiles `one` and `other`. May contain duplicates.

    Listings are indexed by blocking key: their model codes and `word_set`. Each listing probes the index with
    its codes and every word set that is a subset of its own. The probe side is repartitioned to mitigate key skew.
    """
    by_code = listings.select(
        F.explode("profile.codes").alias("key"), "product_id", "profile"
    )
    # Model codes start with a letter, so they cannot collide with numeric word set ids.
    by_word_set = listings.select(
        F.col("word_set").cast("string"), "product_id", "profile"
    )
    blocking_index = Lookup.of(by_code.union(by_word_set)).renamed("key", "b", "other")
    subsets = subset_pairs.renamed("subset", "word_set").join_to(
        listings, ["word_set"], "product_id"
    )
    is_same_set = F.col("subset") == F.col("word_set")
    by_subset = subsets.select(
        F.col("subset").cast("string"), "product_id", "profile", is_same_set
    )
    probes = (
        by_code.select("*", F.lit(True))
        .union(by_subset)
        .toDF("key", "a", "one", "mutual")
    )
    pairs = blocking_index.join_to(
        probes.repartition(get_shuffle_partitions(listings.sparkSession), "a"),
        ["key"],
        "a",
    )
    return pairs.filter(~F.col("mutual") | (F.col("a") > F.col("b")))


def _select_training_pairs(profiles: DataFrame, subset_pairs: DataFrame) -> DataFrame:
    """Select training pairs for the mixture model, limited to a few per listing so that generic names do not dominate.

    Uses sorted neighbourhood blocking, plus one pair for each name that is a subset of another. A listing is
    indexed under each word it shares with another listing, then sorted by its more frequent words, brand and price.
    """
    sorted_words = sort_words_by_frequency(
        profiles.select(F.col("product_id").alias("id"), "profile.words"), min_count=2
    )
    entries = sorted_words.join(profiles.toDF("id", "profile"), "id").select(
        "*", F.posexplode("words").alias("rarer", "word")
    )
    more_frequent_words = F.slice("words", F.col("rarer") + 2, F.size("words")).alias(
        "commoner"
    )
    entries = entries.select(
        "word", more_frequent_words, "words", "profile.brand", "profile.level", "id"
    )
    sorted_index = with_global_row_number(entries, *entries.columns).select(
        "word", "place", "id"
    )
    neighbour_positions = sorted_index.withColumn(
        "place", F.explode(F.sequence(F.col("place") + 1, F.col("place") + _NEIGHBOURS))
    )
    pairs = neighbour_positions.join(
        sorted_index.withColumnRenamed("id", "other"), ["word", "place"]
    ).select("id", "other")
    pairs = pairs.union(
        subset_pairs.filter(F.col("small") != F.col("large"))
        .groupBy("small")
        .agg(F.min("large"))
    )
    return pairs.select(
        F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")
    ).distinct()


def _compare_pairs(pairs: DataFrame, profiles: Lookup) -> DataFrame:
    pairs = profiles.renamed("b", "other").join_to(pairs, ["b"], spread_by="a")
    pairs = pairs.join(profiles.table.toDF("a", "one"), "a")
    return pairs.select("a", "b", _comparison_pattern().alias("pattern"))


def _comparison_pattern() -> Column:
    """Compare the profiles `one` and `other` and encode the agreement levels as a pattern string."""

    def negative_distance(field: str) -> Column:
        return -F.abs(F.col(f"one.{field}") - F.col(f"other.{field}"))

    n_shared_words = F.size(F.array_intersect("one.words", "other.words"))
    overlap_coefficient = n_shared_words / F.least(
        F.size("one.words"), F.size("other.words")
    )
    has_codes = (F.size("one.codes") > 0) & (F.size("other.codes") > 0)
    agreement_levels = {
        "name": bucketize(overlap_coefficient, (0.5, 0.75, 1.0)),
        "code": F.when(has_codes, F.arrays_overlap("one.codes", "other.codes")).cast(
            "int"
        ),
        "brand": (F.col("one.brand") == F.col("other.brand")).cast("int"),
        "level": bucketize(negative_distance("level"), (-0.7, -0.25)),
        "drift": bucketize(negative_distance("drift"), (-0.003,)),
    }
    return F.concat(
        *(
            F.coalesce(agreement_levels[name].cast("string"), F.lit("-"))
            for name in _COMPARISON_LEVELS
        )
    )
