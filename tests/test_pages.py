"""Tests for extracting offers from stored search pages."""

import json
import re

import pytest

from pricetrail.queries import pages
from pricetrail.sources.embedded_catalog import catalog_offers
from pricetrail.tables import SEARCH_PAGES
from tests import by_hand
from tests.builders import make_df, page
from tests.compare import assert_same_rows

# Synthetic HTML, much of it intentionally malformed, with the cards expected from each page.
EDGE_CASE_PAGES = [
    (
        "cards",
        '<div data-nm-id="7"><b class="goods-name">Big <i>Lamp</i></b><ins>2 490 ₽</ins></div>',
        [("7", "BigLamp", 2490)],
    ),
    ("cards", '<div data-nm-id="8"></div><ins>5</ins>', [("8", "WB product 8", 0)]),
    (
        "cards",
        "<DIV DATA-NM-ID=9><B CLASS='x goods-name'> </B><INS>1&nbsp;0",
        [("9", "", 10)],
    ),
    (
        "cards",
        '<p data-nm-id><i class="goods-name-wrap">no</i><img alt="a > b"></p>',
        [("", "WB product ", 0)],
    ),
    (
        "cards",
        "<p data-nm-id=1><b class=goods-name>a < b <!-- c --> d<script>e</script></p>f",
        [("1", "a < bd", 0)],
    ),
    (
        "cards",
        '<p data-nm-id=1></i><b class=goods-name>cut <span class="of',
        [("1", "cut", 0)],
    ),
    (
        "cards",
        f"<p data-nm-id=1><b class=goods-name>&#{'9' * 5000};",
        [("1", "\N{REPLACEMENT CHARACTER}", 0)],
    ),
    (
        "cards",
        f"<p data-nm-id=1><b class=goods-name>&#{'0' * 5000}1071;!",
        [("1", "Я!", 0)],
    ),
    ("cards", "<script>'<p data-nm-id=1>'</script><![x]><!-- <p data-nm-id=2>", []),
    (
        "cards",
        "<ins data-nm-id=1>5</ins><p data-nm-id='2'/><ins>6</ins>",
        [("1", "WB product 1", 0), ("2", "WB product 2", 0)],
    ),
    (
        "tiles",
        '<a>out</a><p data-widget="searchResultsV2">'
        f'<u data-widget="searchResultsV2"><a>{"🔥" * 201}</a></u><a></a></p>',
        [("oz-0", "🔥" * 200, 0), ("oz-1", "Ozon product 1", 0)],
    ),
    (
        "articles",
        '<article><article><h3>in</h3></article><h3>own</h3></article><article><p data-auto="snippet-title">no',
        [("ym-0", "in", 0), ("ym-1", "in", 0), ("ym-2", "YM product 2", 0)],
    ),
    (
        "links",
        '<a href="/Product/1">no</a><a href=/product/2/> a\n<b> b</b>&nbsp;c </a><a href="&#47;product/"><br></a>',
        [("oz-sel-0", "a b c", 0), ("oz-sel-1", "Ozon dynamic 1", 0)],
    ),
]


@pytest.fixture(scope="module")
def stored_pages(data_dir):
    return by_hand.read_stored_rows(data_dir, "search_pages")


def test_parses_only_first_complete_catalog(spark):
    # These pages are synthetic test data.
    first_catalog = '<script id=catalog>{"goods": [{"sku": 1, "title": "<b>&amp;", "stock": 0}, {"stock": "few"}]}</script>'
    ignored_catalog = '<script id="catalog">{"goods": [{"sku": "no"}]}</script>'
    rows = [
        page(
            1, "embedded", f"<!-- {ignored_catalog} -->{first_catalog}{ignored_catalog}"
        ),
        page(2, "embedded", first_catalog[:60]),
    ]
    offers = catalog_offers(make_df(spark, SEARCH_PAGES, rows)).select(
        "page_id", "external_id", "name", "currency", "availability"
    )
    assert_same_rows(
        offers, [(1, "1", "<b>&amp;", "RUB", False), (1, None, None, "RUB", True)]
    )


def test_non_object_catalog_element_affects_only_its_own_fields(spark):
    priced_item = {"sku": "b", "cost": {"amount": 2.5}, "stock": "0"}
    goods = json.dumps(
        [{"sku": 7, "stock": 0}, 5, None, priced_item, {"cost": 3, "sku": "c"}]
    )
    html = f'<script id="catalog">{{"goods": {goods}}}</script>'
    offers = catalog_offers(make_df(spark, SEARCH_PAGES, [page(1, "embedded", html)]))
    assert_same_rows(
        offers.select("card_index", "external_id", "price", "availability"),
        [
            (0, "7", None, False),
            (1, None, None, True),
            (2, None, None, True),
            (3, "b", 2.5, True),
            (4, "c", None, True),
        ],
    )
