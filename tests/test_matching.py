"""Tests for listing clustering, name similarity, brand inference and product matching."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from pricetrail.models.same_goods import match_products
from pricetrail.operators import similarity
from pricetrail.operators.articles import infer_missing_brands, cluster_listings
from pricetrail.operators.graph import connected_components
from pricetrail.operators.similarity import (
    sort_words_by_frequency,
    join_on_signatures,
    find_similar_names,
    find_similar_sets,
)
from pricetrail.queries import matching
from pricetrail.session import checkpoint_rows
from pricetrail.tables import OFFERS, PRICES, PRODUCTS, Table
from tests import by_hand
from tests.builders import make_df, march, observation, offer, product
from tests.compare import assert_same_rows, collect_tuples

EDGES = Table("edges", {"a": "bigint", "b": "bigint"})


def collect_groups(member_labels):
    groups = defaultdict(set)
    for member, label in member_labels:
        groups[label].add(member)
    return {frozenset(members) for members in groups.values()}


def test_long_paths_and_stars_each_form_one_connected_component(spark):
    ordered = list(range(300))
    shuffled = random.Random(4).sample(range(300, 600), 300)
    star = range(600, 900)
    edges = [
        *pairwise(ordered),
        *pairwise(shuffled),
        *((leaf, 750) for leaf in star),
        (999, 999),
    ]
    components_df = connected_components(
        make_df(spark, EDGES, [{"a": a, "b": b} for a, b in edges])
    )
    assert collect_groups(collect_tuples(components_df)) == set(
        map(frozenset, (ordered, shuffled, star))
    )


def test_clustering_links_renamed_listings_but_not_blank_normalized_names(spark):
    listing_names = [
        ("a", "???"),
        ("a", "red  MUG"),
        ("b", "Red mug!"),
        ("b", "Cup"),
        ("c", "cup"),
        ("d", "???"),
        ("", "Cup"),
    ]
    rows = [
        offer(offer_id, None, external_id, name=name, source=f"shop_{external_id}")
        for offer_id, (external_id, name) in enumerate(listing_names)
    ]
    clusters_df = cluster_listings(make_df(spark, OFFERS, rows)).drop("source")
    assert_same_rows(
        clusters_df, [("a", 0, 3, 3), ("b", 0, 3, 3), ("c", 0, 3, 3), ("d", 5, 1, 1)]
    )


@pytest.mark.parametrize("threshold", [0.55, 0.8])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    bases = [rng.sample(vocabulary, rng.randint(1, 25)) for _ in range(60)]
    sets = [
        frozenset(base[rng.randint(0, 2) :] + rng.sample(vocabulary, rng.randint(0, 2)))
        for base in bases * 6
    ]
    representatives = sorted({sets.index(words) for words in sets if words})
    similarities = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(representatives, 2)
    )
    expected = [pair for pair in similarities if pair[2] >= threshold]
    products_df = make_df(
        spark,
        PRODUCTS,
        [product(i, ", ".join(words).upper()) for i, words in enumerate(sets)],
    )
    assert len(expected) > 100
    assert_same_rows(find_similar_names(products_df, threshold), expected)


def make_common_word_sets(count, num_positions, num_choices):
    """Generate distinct word sets from a small vocabulary per position, so that no word is rare."""
    codes = random.Random(9).sample(range(num_choices**num_positions), count)
    digit_lists = (
        [code // num_choices**pos % num_choices for pos in range(num_positions)]
        for code in codes
    )
    return [
        ["abcdefgh"[pos] + "klmnopqrstuv"[digit] for pos, digit in enumerate(digits)]
        for digits in digit_lists
    ]


def make_sets_df(spark, sets):
    return spark.createDataFrame(
        pa.table({"id": list(range(len(sets))), "words": sets})
    )


def test_similarity_join_scales_near_linearly_without_rare_words(spark):
    def count_candidate_pairs(num_sets):
        sorted_df = checkpoint_rows(
            sort_words_by_frequency(
                make_sets_df(spark, make_common_word_sets(num_sets, 6, 12))
            )
        )
        return join_on_signatures(sorted_df, Fraction(4, 5)).count()

    assert count_candidate_pairs(20_000) <= 15 * count_candidate_pairs(2_000)


def test_extended_and_tiled_signatures_find_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_ROWS", 7)
    rng = random.Random(1)
    sets = sorted(
        {
            frozenset(rng.sample("abcdefghijklmn", rng.randint(2, 10)))
            for _ in range(1500)
        },
        key=sorted,
    )
    similarities = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    pairs_df = find_similar_sets(
        make_sets_df(spark, [sorted(words) for words in sets]), 0.8
    )
    assert_same_rows(pairs_df, [pair for pair in similarities if pair[2] >= 0.8])


def test_brand_inference_prefers_leftmost_longest_match(spark):
    branded = [
        product(-i, brand=brand)
        for i, brand in enumerate(["Red", "RED OAK\t", "red-oak", "Oak", "!!"])
    ]
    names = ["Desk Red Oak, red", "Oak red", "Redwood", "???"]
    unbranded = [product(i, name, brand=" Unknown") for i, name in enumerate(names, 1)]
    inferred_df = infer_missing_brands(make_df(spark, PRODUCTS, branded + unbranded))
    assert_same_rows(
        inferred_df, [(1, "red oak", 4), (2, "oak", 2), (3, None, 0), (4, None, 0)]
    )


def test_product_matches_agree_with_model_code_and_series(spark, data_dir):
    regex_matches = (
        (
            row["product_id"],
            re.search(r"(\w+)\W+([a-z]{2})-?(\d+)", row["name"].lower()),
        )
        for row in by_hand.read_stored_rows(data_dir, "products")
    )
    models = {
        product_id: match.groups() for product_id, match in regex_matches if match
    }
    result = matching.match_same_goods(spark, data_dir).collect()
    assignments = [(row.product_id, row.article_id) for row in result]
    assert all(
        (min(group), min(group)) in assignments for group in collect_groups(assignments)
    )

    true_pairs, predicted_pairs = (
        {
            pair
            for group in collect_groups(member_labels)
            for pair in combinations(sorted(group & models.keys()), 2)
        }
        for member_labels in (models.items(), assignments)
    )
    assert len(true_pairs & predicted_pairs) >= 0.95 * max(
        len(true_pairs), len(predicted_pairs)
    )


def test_matches_name_variants_but_not_related_models(spark):
    rng = random.Random(8)
    products, prices = [], []
    for article in range(60):
        category, brand, series = (
            f"{word}{rng.choice('abcdef')}" for word in ("kind", "brand", "series")
        )
        base_price = 10 ** rng.uniform(1, 5)
        names = [
            f"{category} {brand} {series} KX-{article}",
            f"{brand} «{series}» kx{article}, NEW",
            f"{series} KX{article} {category}",
        ]
        for product_id, name in enumerate(names, 3 * article):
            products.append(
                product(
                    product_id, name, brand=rng.choice([brand, brand.upper(), None])
                )
            )
            prices.append(
                observation(
                    product_id,
                    product_id,
                    round(base_price * rng.choice([0, 0.95, 1, 1.05])),
                    march(1),
                )
            )
    matched_df = match_products(
        make_df(spark, PRODUCTS, products), make_df(spark, PRICES, prices)
    )
    assert_same_rows(
        matched_df.select("product_id", "article_id"),
        [(i, i // 3 * 3) for i in range(180)],
    )


def test_matches_duplicate_listings_without_model_codes_or_rare_words(spark):
    rng = random.Random(2)
    products, prices = [], []
    for article, words in enumerate(make_common_word_sets(3000, 4, 9)):
        price = round(10 ** rng.uniform(1, 5))
        for product_id, shop in ((article, "shop_a"), (article + 3000, "shop_b")):
            products.append(
                product(product_id, " ".join(words), brand=words[0], source=shop)
            )
            prices.append(observation(product_id, product_id, price, march(1)))
    matched_df = match_products(
        make_df(spark, PRODUCTS, products), make_df(spark, PRICES, prices)
    )
    assert_same_rows(
        matched_df.select("product_id", "article_id"),
        [(i, i % 3000) for i in range(6000)],
    )


def test_matches_duplicate_listings_when_one_shop_adds_common_words(spark):
    rng = random.Random(2)
    products, prices = [], []
    for article, words in enumerate(make_common_word_sets(3000, 4, 9)):
        price = round(10 ** rng.uniform(1, 5))
        # The added words are about as frequent as the original ones, so sorting by frequency interleaves them.
        extended_words = [
            *words,
            rng.choice("rrggbbwwy") + "colour",
            rng.choice("ssmmllxxt") + "size",
        ]
        for product_id, shop, name in (
            (article, "shop_a", words),
            (article + 3000, "shop_b", extended_words),
        ):
            products.append(
                product(product_id, " ".join(name), brand=words[0], source=shop)
            )
            prices.append(observation(product_id, product_id, price, march(1)))
    matched_rows = match_products(
        make_df(spark, PRODUCTS, products), make_df(spark, PRICES, prices)
    ).collect()
    assert sum(row.article_id == row.product_id - 3000 for row in matched_rows) == 3000
    assert {row.article_listings for row in matched_rows} == {2}


def test_subset_pairs_match_brute_force(spark):
    rng = random.Random(4)
    sets = sorted(
        {tuple(sorted(rng.sample("abcdefghij", rng.randint(0, 7)))) for _ in range(500)}
    )
    indexed_sets = list(enumerate(map(set, sets)))
    expected = [
        (id_a, id_b)
        for id_a, set_a in indexed_sets
        for id_b, set_b in indexed_sets
        if set_a and set_a <= set_b
    ]
    assert_same_rows(similarity.find_subset_pairs(make_sets_df(spark, sets)), expected)


def test_unrelated_listings_form_singleton_clusters(spark):
    products_df = make_df(
        spark, PRODUCTS, [product(1, "Mug"), product(2, "Lamp"), product(3, "???")]
    )
    matched_df = match_products(products_df, PRICES.empty(spark))
    assert_same_rows(
        matched_df,
        [(product_id, "shop_a", product_id, 1, 1) for product_id in (1, 2, 3)],
    )
