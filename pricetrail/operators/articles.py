"""Match listings across sources by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.money import percent_change
from pricetrail.functions.text import (
    clean_label,
    clean_label_or_null,
    normalize_name,
    is_nonblank_after_normalization,
    words,
)
from pricetrail.operators.current import with_latest_observation
from pricetrail.operators.graph import with_component
from pricetrail.operators.grouping import prevent_recomputation
from pricetrail.operators.joins import Lookup
from pricetrail.session import checkpoint_rows
from pricetrail.tables import LISTING_KEY


def normalize_listings(products: DataFrame) -> DataFrame:
    """Return `product_id`, `name_normalized` and cleaned `source` for products with a non-blank normalised name."""
    named_products = products.filter(is_nonblank_after_normalization(F.col("name")))
    return named_products.select(
        "product_id",
        normalize_name("name").alias("name_normalized"),
        clean_label("source").alias("source"),
    )


def compare_prices_across_sources(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the price range and cheapest listing for each article in stock at multiple sources."""
    current = with_latest_observation(
        normalize_listings(products), prices, "price_rub", "availability"
    )
    source_stats = (
        current.filter(F.col("availability") & (F.col("price_rub") > 0))
        .groupBy("name_normalized", "source")
        .agg(
            F.count("*").alias("listings"),
            F.min(F.struct("price_rub", "product_id", "source")).alias("cheapest"),
            F.max("price_rub").alias("max_price"),
        )
    )
    article_stats = source_stats.groupBy("name_normalized").agg(
        F.sum("listings").alias("listings"),
        F.count("*").alias("sources"),
        F.min("cheapest").alias("cheapest"),
        F.max("max_price").alias("max_price"),
    )
    return article_stats.filter(F.col("sources") > 1).select(
        "name_normalized",
        "listings",
        "sources",
        F.col("cheapest.price_rub").alias("min_price"),
        "max_price",
        F.col("cheapest.product_id").alias("cheapest_product_id"),
        F.col("cheapest.source").alias("cheapest_source"),
        percent_change(F.col("cheapest.price_rub"), F.col("max_price")).alias(
            "spread_pct"
        ),
    )


def cluster_listings(offers: DataFrame) -> DataFrame:
    """Cluster listings into connected components by any normalised name they have ever shared.

    Listings that share a name link to one representative instead of pairwise, so the edge count stays
    linear even for generic names. The cluster ID is the minimum `offer_id` in the cluster.
    """
    valid_offers = offers.filter((F.col("external_id") != "") & (F.col("source") != ""))
    name_variants = checkpoint_rows(
        valid_offers.groupBy(*LISTING_KEY, "name").agg(
            F.min("offer_id").alias("offer_id")
        )
    )
    listings = Lookup.of(
        name_variants.groupBy(*LISTING_KEY).agg(F.min("offer_id").alias("listing"))
    )
    named = listings.join_to(
        name_variants.filter(is_nonblank_after_normalization(F.col("name"))),
        LISTING_KEY,
        "name",
    )
    listing_names = checkpoint_rows(
        named.select(normalize_name("name").alias("name"), F.col("listing").alias("a"))
    )
    edges = Lookup.of(listing_names.groupBy("name").agg(F.min("a").alias("b"))).join_to(
        listing_names, ["name"], "a"
    )

    members = checkpoint_rows(with_component(listings.table, "listing", edges))
    source_stats = members.groupBy("component", "source").agg(
        F.min("listing").alias("lowest"), F.count("*").alias("size")
    )
    clusters = source_stats.groupBy("component").agg(
        F.min("lowest").alias("cluster_id"),
        F.sum("size").alias("cluster_size"),
        F.count("*").alias("cluster_sources"),
    )
    clustered = Lookup.of(clusters).join_to(members, ["component"], "listing")
    return clustered.select(
        *LISTING_KEY, "cluster_id", "cluster_size", "cluster_sources"
    )


def infer_missing_brands(products: DataFrame) -> DataFrame:
    """Infer each missing brand from the first known brand in the product name, and count the candidates.

    Names are split into n-grams with the same word counts as the known brands and matched with an
    equi-join, which avoids a cross join of names and brands.
    """
    cleaned = products.select(
        "product_id",
        "name",
        prevent_recomputation(clean_label_or_null("brand")).alias("brand"),
    )
    brands = cleaned.select("brand").dropna().distinct()
    # Brands that differ only in punctuation map to the same n-gram.
    brand_lookup = Lookup.of(
        brands.groupBy(words("brand").alias("phrase")).agg(
            F.min("brand").alias("brand"), F.count("*").alias("spellings")
        )
    )
    (ngram_lengths,) = brand_lookup.table.agg(
        F.array_remove(F.collect_set(F.size("phrase")), 0)
    ).first()

    unbranded = cleaned.filter(F.col("brand").isNull()).select(
        "product_id", words("name").alias("words")
    )
    tokens = unbranded.select("*", F.posexplode("words").alias("start", "word"))
    spans = tokens.withColumn(
        "length", F.explode(F.lit(ngram_lengths).cast("array<int>"))
    )
    valid_spans = spans.filter(F.col("start") + F.col("length") <= F.size("words"))
    ngrams = valid_spans.select(
        "product_id",
        "start",
        F.slice("words", F.col("start") + 1, "length").alias("phrase"),
    )
    brand_matches = (
        brand_lookup.join_to(ngrams, ["phrase"], "product_id")
        .groupBy(
            "product_id", "brand", "spellings", (-F.size("phrase")).alias("brevity")
        )
        .agg(F.min("start").alias("start"))
        .groupBy("product_id")
        .agg(
            F.min(F.struct("start", "brevity", "brand")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return unbranded.join(brand_matches, "product_id", "left").select(
        "product_id",
        F.col("best.brand").alias("inferred_brand"),
        F.coalesce("candidates", F.lit(0)).cast("int").alias("candidates"),
    )
