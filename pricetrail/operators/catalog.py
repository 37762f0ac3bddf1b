"""Match incoming offers with the stored products and observations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.json_text import to_json_object
from pricetrail.functions.money import to_money
from pricetrail.operators.grouping import generate_surrogate_id, keep_last
from pricetrail.operators.joins import Lookup, merge_rows
from pricetrail.tables import LISTING_KEY, OBSERVATION_KEY


def resolve_product_ids(
    listings: DataFrame, products: DataFrame, last_product_id: int
) -> DataFrame:
    """Add `product_id` and `new_product` to deduplicated listings. New listings get IDs above `last_product_id`.

    If imported products contain a duplicate listing, its offers resolve to the lowest ID.
    """
    existing_ids = products.groupBy(*LISTING_KEY).agg(
        F.min("product_id").alias("product_id")
    )
    joined = listings.join(existing_ids, list(LISTING_KEY), "left")
    is_new = F.col("product_id").isNull()
    return joined.withColumns(
        {
            "new_product": is_new,
            "product_id": F.coalesce(
                "product_id",
                generate_surrogate_id(last_product_id, LISTING_KEY, is_new),
            ),
        }
    )


def semi_join_on_product(df: DataFrame, other: DataFrame) -> DataFrame:
    """Filter `df` to the products in `other`. A small set of IDs is broadcast to avoid shuffling `df`."""
    id_lookup = Lookup.of(other.select("product_id").distinct())
    return df.join(
        F.broadcast(id_lookup.table) if id_lookup.is_small else id_lookup.table,
        "product_id",
        "left_semi",
    )


def with_latest_timestamps(
    listings: DataFrame, latest_observations: DataFrame
) -> DataFrame:
    """Add `newest_times`, each product's min and max timestamp in `latest_observations`, to resolved listings."""
    time_bounds = F.array(F.min("collected_at"), F.max("collected_at"))
    timestamps = latest_observations.groupBy("product_id").agg(
        time_bounds.alias("newest_times")
    )
    return listings.join(timestamps, "product_id", "left")


def compare_with_latest(offers: DataFrame) -> DataFrame:
    """Flag offers as `outdated` if a newer observation exists, and as `unseen` if not yet stored.

    Both flags use the product's two `newest_times`. `unseen` is null for an offer older than both.
    """
    collected_at, (previous_at, latest_at) = F.col("collected_at"), (
        F.col("newest_times")[index] for index in (0, 1)
    )
    is_unseen = F.when(latest_at.isNull(), True).when(
        collected_at >= previous_at, ~F.array_contains("newest_times", collected_at)
    )
    return offers.withColumns(
        {"unseen": is_unseen, "outdated": (latest_at > collected_at).eqNullSafe(True)}
    ).drop("newest_times")


def compare_with_stored(offers: DataFrame, prices: DataFrame) -> DataFrame:
    """Fill null `unseen` flags by looking up the observation key in `prices`."""
    stored_keys = prices.groupBy(*OBSERVATION_KEY).agg(F.lit(True).alias("seen"))
    joined = offers.join(stored_keys, list(OBSERVATION_KEY), "left")
    return joined.withColumn(
        "unseen", F.coalesce("unseen", F.col("seen").isNull())
    ).drop("seen")


def compare_with_quarantined(offers: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Mark duplicates of quarantined observations as seen. Offers with a corrected price can still be loaded."""
    join_keys = [*OBSERVATION_KEY, "amount", "currency"]
    quarantined_keys = (
        quarantined.withColumnRenamed("price", "amount")
        .groupBy(*join_keys)
        .agg(F.lit(True).alias("seen"))
    )
    joined = offers.withColumn("amount", to_money(F.col("price"))).join(
        quarantined_keys, join_keys, "left"
    )
    return joined.withColumn("unseen", F.col("unseen") & F.col("seen").isNull()).select(
        *offers.columns
    )


def merge_products(
    products: DataFrame, offers: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert products with the name, category and brand of their latest offer, and add the merge `outcome`.

    Offers flagged as `outdated` are ignored. A duplicate `product_id` fails when the result is evaluated.
    """
    with_id_counts = products.withColumn(
        "uses", F.count("*").over(Window.partitionBy("product_id"))
    )
    error_message = F.format_string("product_id %d occurs more than once", "product_id")
    stored = with_id_counts.filter(
        F.assert_true(F.col("uses") == 1, error_message).isNull()
    ).drop("uses")

    current = offers.filter(~F.col("outdated")).select(
        *OBSERVATION_KEY, *LISTING_KEY, "name", "category", "brand"
    )
    incoming = keep_last(current, ["product_id"], ["collected_at"]).fillna(
        "", ["category", "brand"]
    )
    incoming = incoming.withColumns(
        {"created_at": F.lit(run_at), "updated_at": F.lit(run_at)}
    )
    created_at = F.when(F.col("outcome") == "inserted", F.col("created_at")).otherwise(
        F.col("old.created_at")
    )
    return (
        merge_rows(stored, incoming, ["product_id"])
        .withColumn("created_at", created_at)
        .drop("old")
    )


def build_new_observations(offers: DataFrame, last_price_id: int) -> DataFrame:
    """Convert offers flagged as `unseen` to rows of the prices table, with IDs above `last_price_id`."""
    return offers.filter("unseen").select(
        generate_surrogate_id(last_price_id, OBSERVATION_KEY).alias("price_id"),
        "product_id",
        to_money(F.col("price")).alias("price"),
        "price_rub",
        "currency",
        "collected_at",
        "availability",
        to_json_object("raw_file", "name_normalized").alias("raw_payload"),
    )
