"""How dear each shop is for the same articles: least squares with an effect per article and per shop.

Subtracting each article's mean log price removes the article effects and leaves one linear equation
per shop. Conjugate gradients solve those without ever forming their shops-by-shops matrix: each step
only takes article means of one value per shop, and adds them up per shop again.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.articles import normalize_listings
from pricetrail.operators.currency import TRACKED_CURRENCIES, currency_code
from pricetrail.operators.current import with_latest_observation
from pricetrail.operators.joins import Lookup
from pricetrail.session import checkpoint_rows, register_module_by_value

register_module_by_value(__name__)

_SOLVER_TOLERANCE = 1e-13

# Takes a value per shop, and gives per shop the sum over its listings of their articles' mean values.
AveragingOperator = Callable[[np.ndarray], np.ndarray]


def estimate_source_price_levels(
    products: DataFrame, prices: DataFrame, anchor: str
) -> DataFrame:
    """Per shop linked to `anchor` by shared articles: its `listings`, and its `price_level` with the anchor at 1."""
    articles = checkpoint_rows(_aggregate_shared_articles(products, prices))
    shops = (
        articles.select("mean", F.inline("cells"))
        .groupBy("source")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum(F.col("log_sum") - F.col("listings") * F.col("mean")).alias("excess"),
        )
        .toArrow()
        .sort_by("source")
    )
    average = _build_averaging_operator(articles, shops["source"].combine_chunks())
    is_anchor = np.array(
        [source == anchor for source in shops["source"].to_pylist()], bool
    )
    linked = _find_connected_shops(average, is_anchor)
    effects = _solve_shop_effects(
        average,
        shops["listings"].to_numpy(),
        shops["excess"].to_numpy(),
        free=linked & ~is_anchor,
    )
    levels = (
        shops.select(["source", "listings"])
        .append_column("price_level", [np.exp(effects)])
        .filter(linked)
    )
    return products.sparkSession.createDataFrame(
        levels, "source string, listings bigint, price_level double"
    )


def _aggregate_shared_articles(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Per article of several shops: its `mean` log price, and `cells` with each shop's listings and their log sum."""
    current = with_latest_observation(
        normalize_listings(products), prices, "price_rub", "currency"
    )
    return (
        current.filter(
            (F.col("price_rub") > 0) & currency_code().isin(*TRACKED_CURRENCIES)
        )
        .groupBy("name_normalized", "source")
        .agg(F.count("*").alias("listings"), F.sum(F.log("price_rub")).alias("log_sum"))
        .groupBy("name_normalized")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("source", "listings", "log_sum"))
            ).alias("cells"),
            (F.sum("log_sum") / F.sum("listings")).alias("mean"),
        )
        .filter(F.size("cells") > 1)
        .drop("name_normalized")
    )


def _build_averaging_operator(
    articles: DataFrame, shops: pa.Array
) -> AveragingOperator:
    """Articles that are stocked alike count together. Few such rows are fetched; with many, each step is a job."""
    stocked_alike = [
        F.col("cells.source").alias("sources"),
        F.col("cells.listings").alias("listings"),
    ]
    stocks = Lookup.of(articles.groupBy(*stocked_alike).count())
    if stocks.is_small:
        return _build_local_averaging_operator(stocks.table.toArrow(), shops)

    def average(values: np.ndarray) -> np.ndarray:
        def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (
                    _build_local_averaging_operator(batch, shops)(values)
                    for batch in batches
                ),
                np.zeros(len(shops)),
            )
            yield pa.record_batch(
                {"shop": np.flatnonzero(sums), "part": sums[sums != 0]}
            )

        totals = (
            stocks.table.mapInArrow(partial_sums, "shop long, part double")
            .groupBy("shop")
            .sum("part")
            .toArrow()
        )
        return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(shops))

    return average


def _build_local_averaging_operator(
    stocks: pa.Table | pa.RecordBatch, shops: pa.Array
) -> AveragingOperator:
    stock = np.repeat(
        np.arange(len(stocks)), pc.list_value_length(stocks["sources"]).to_numpy()
    )
    shop = pc.index_in(pc.list_flatten(stocks["sources"]), shops).to_numpy()
    listings = pc.list_flatten(stocks["listings"]).to_numpy()
    weight = stocks["count"].to_numpy() / np.bincount(stock, listings, len(stocks))

    def average(values: np.ndarray) -> np.ndarray:
        means = weight * np.bincount(stock, listings * values[shop], len(stocks))
        return np.bincount(shop, listings * means[stock], len(shops))

    return average


def _find_connected_shops(average: AveragingOperator, linked: np.ndarray) -> np.ndarray:
    """Add to the `linked` shops every shop that a chain of shared articles leads to."""
    while not linked.all() and ((reached := average(linked) > 0) != linked).any():
        linked = reached
    return linked


def _solve_shop_effects(
    average: AveragingOperator,
    listings: np.ndarray,
    excess: np.ndarray,
    free: np.ndarray,
) -> np.ndarray:
    """The effects for which `listings * effects - average(effects) = excess` holds in the `free` shops; 0 elsewhere."""
    effects = np.zeros(len(free))
    residual = excess * free
    direction = residual / listings
    error = first_error = residual @ direction
    while error > _SOLVER_TOLERANCE**2 * first_error:
        response = (listings * direction - average(direction)) * free
        step = error / (direction @ response)
        effects = effects + step * direction
        residual = residual - step * response
        error, last_error = residual @ (residual / listings), error
        direction = residual / listings + error / last_error * direction
    return effects
