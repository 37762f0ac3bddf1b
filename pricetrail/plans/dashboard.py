"""Precompute the price dashboard, so that a BI tool reads small tables instead of scanning observations."""

from datetime import datetime

from pricetrail.models.trend import forecast_prices
from pricetrail.operators.categories import category_avg_prices
from pricetrail.operators.current import current_prices
from pricetrail.operators.facets import (
    facet_values,
    filter_by_facets,
    price_history_series,
)
from pricetrail.operators.movers import price_change_leaders
from pricetrail.plans.analytics import refresh_latest_prices
from pricetrail.sources.warehouse import Warehouse
from pricetrail.tables import PRICE_HISTORY, PRICES, PRODUCTS, Table


def publish_dashboard(
    warehouse: Warehouse,
    now: datetime,
    source: str | None = None,
    brand: str | None = None,
    category: str | None = None,
) -> list[Table]:
    """Write one table per panel and return those tables.

    `source`, `brand` and `category` filter the current prices, the series and the
    forecasts. The filter lists, top movers and category means always cover the whole catalogue.
    """
    products, prices, history = (
        warehouse.read(table) for table in (PRODUCTS, PRICES, PRICE_HISTORY)
    )
    filtered_products = filter_by_facets(products, source, brand, category)
    latest_observations = refresh_latest_prices(warehouse)
    panels = {
        "dashboard_filters": facet_values(products),
        "dashboard_current_prices": current_prices(
            filtered_products, latest_observations
        ),
        "dashboard_series": price_history_series(filtered_products, history),
        "dashboard_movers": price_change_leaders(products, latest_observations),
        "dashboard_category_means": category_avg_prices(products, prices, now),
        "dashboard_forecasts": forecast_prices(
            history.join(filtered_products, "product_id", "left_semi")
        ),
    }
    tables = [Table(name, dict(df.dtypes)) for name, df in panels.items()]
    warehouse.replace_all(*zip(tables, panels.values()))
    return tables
