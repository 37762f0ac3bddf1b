"""Offer source for shops that embed their catalog as JSON, built on the public extension point.

It is decoupled from the other modules, so it also serves as a template for adding a source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.json_text import extract_json_number, parse_json_object
from pricetrail.operators.offers import conform_offers
from pricetrail.sources.markup import CardRule, find_cards
from pricetrail.sources.offer_sources import OfferSource, in_page_batches, page_arrival
from pricetrail.sources.pages import was_fetched

_LAYOUT = "embedded"
_SCRIPT = CardRule(
    card=lambda tag, attrs: tag == "script" and attrs.get("id") == "catalog",
    keep_space=True,
)
_ENTRY = """
    sku string, title string, section string, maker string,
    cost struct<amount variant, unit string>, stock variant
"""


def catalog_offers(pages: DataFrame) -> DataFrame:
    """Extract one offer per entry in each page's first catalog script, with page_id, card_index and fetched_at."""
    scripts = find_cards(F.col("layout"), F.col("html"), {_LAYOUT: _SCRIPT})
    fetched_pages = pages.filter((F.col("layout") == _LAYOUT) & was_fetched())
    catalogs = fetched_pages.withColumn("catalog", F.get(scripts, 0)["title"])
    goods = parse_json_object(F.col("catalog"), "goods array<string>")["goods"]
    # Parse elements individually so that a non-object element nulls only its own fields.
    elements = catalogs.select("*", F.posexplode(goods).alias("card_index", "element"))
    entries = elements.withColumn("entry", F.from_json("element", _ENTRY)).select(
        "page_id",
        "card_index",
        "fetched_at",
        "source",
        F.col("entry.sku").alias("external_id"),
        F.col("entry.title").alias("name"),
        F.col("entry.section").alias("category"),
        F.col("entry.maker").alias("brand"),
        extract_json_number(F.col("entry.cost.amount")).alias("price"),
        F.col("entry.cost.unit").alias("currency"),
        (extract_json_number(F.col("entry.stock")) > 0).alias("availability"),
    )
    return conform_offers(entries, "page_id", "card_index", "fetched_at")


def catalog_source(offers: DataFrame) -> OfferSource:
    """Wrap the output of `catalog_offers` in an `OfferSource` for the ingest stage."""
    return OfferSource(
        "embedded_catalog",
        in_page_batches(offers).withColumn("arrival", page_arrival()),
    )
