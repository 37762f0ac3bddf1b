"""Test data builders that let each test specify only the fields it needs."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetrail.tables import Table
from tests.compare import collect_tuples


def march(day: int, hour: float = 0) -> datetime:
    """Return a UTC timestamp where day 1 is 1 March 2024. `day` may fall outside the month."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate `expression` over a `value` column built from `values` and return the results."""
    df = make_df(
        spark,
        Table("values", {"value": data_type}),
        ({"value": value} for value in values),
    )
    return [result for (result,) in collect_tuples(df.select(expression))]


def record(
    external_id: str | None = "A-1", price: object = 100.0, **fields: object
) -> dict:
    return {
        "external_id": external_id,
        "name": "Kettle",
        "source": "shop_a",
        "price": price,
        **fields,
    }


def offer(
    offer_id: int,
    collected_at: datetime | None,
    external_id: str | None = "A-1",
    **fields: object,
) -> dict:
    return {
        "offer_id": offer_id,
        "collector": "shop_a",
        "collected_at": collected_at,
        **record(external_id, **fields),
    }


def product(product_id: int, name: str = "Kettle", **fields: object) -> dict:
    timestamps = {"created_at": march(-40), "updated_at": march(-40)}
    listing = {"external_id": f"A-{product_id}", "source": "shop_a"}
    return {"product_id": product_id, "name": name} | listing | timestamps | fields


def observation(
    price_id: int,
    product_id: int,
    price_rub: object,
    collected_at: datetime,
    **fields: object,
) -> dict:
    prices = {
        "price": money(price_rub or 0),
        "price_rub": money(price_rub),
        "currency": "RUB",
        "availability": True,
    }
    return (
        {"price_id": price_id, "product_id": product_id, "collected_at": collected_at}
        | prices
        | fields
    )


def history_row(product_id: int, day: int, avg_price: object, **fields: object) -> dict:
    measures = dict.fromkeys(("min_price", "max_price", "avg_price"), money(avg_price))
    defaults = {"availability_status": "in_stock", "observations_count": 1}
    return (
        {"product_id": product_id, "history_date": march(day).date()}
        | measures
        | defaults
        | fields
    )


def rate(base: str, target: str, value: object, day: date = date(2024, 3, 1)) -> dict:
    return {
        "base_currency": base,
        "target_currency": target,
        "rate": money(value),
        "rate_date": day,
    }


def page(page_id: int, layout: str, html: str | None, **fields: object) -> dict:
    defaults = {
        "source": "shop_a",
        "url": "https://shop.example/search",
        "fetched_at": march(1),
        "http_status": 200,
    }
    return {"page_id": page_id, "layout": layout, "html": html} | defaults | fields


def response(response_id: int, body: str | None, **fields: object) -> dict:
    defaults = {"fetched_at": march(1), "requested_base": "RUB", "http_status": 200}
    return {"response_id": response_id, "body": body} | defaults | fields
