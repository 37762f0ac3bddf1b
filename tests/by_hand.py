"""Simple, unoptimised reference parsers for HTML pages and CSV price lists, built on the standard library."""

import csv
import io
import json
import math
import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq

csv.field_size_limit(10_000_000)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "input", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        while (
            tag in [element.tag for element in self.path] and self.path.pop().tag != tag
        ):
            pass

    def handle_data(self, data):
        SubElement(
            self.path[-1],
            "code" if self.path[-1].tag in ("script", "style") else "text",
            value=data,
        )


def _parse_html(page: dict) -> Element:
    builder = _TreeBuilder()
    builder.feed((page["http_status"] == 200 and page["html"]) or "")
    builder.close()
    return builder.path[0]


def _extract_text(element: Element | None) -> str | None:
    return (
        None
        if element is None
        else "".join(node.get("value").strip() for node in element.iter("text"))
    )


def _find_first(card: Element, predicate) -> Element | None:
    return next(
        (
            node
            for node in card.findall(".//*")
            if predicate(node, node.get("class", "").split())
        ),
        None,
    )


def parse_page_cards(page: dict) -> list[tuple[str, str, str | None]]:
    """Return the id, name and price label of each product card on a page."""
    tree, cards = _parse_html(page), []
    if page["layout"] == "cards":
        for card in tree.findall(".//*[@data-nm-id]"):
            name = _extract_text(
                _find_first(
                    card,
                    lambda _, classes: "product-card__name" in classes
                    or "goods-name" in classes,
                )
            )
            label = _extract_text(
                _find_first(
                    card,
                    lambda node, classes: node.tag == "ins"
                    or "price__lower-price" in classes,
                )
            )
            card_id = card.get("data-nm-id")
            cards.append(
                (card_id, f"WB product {card_id}" if name is None else name, label)
            )
    elif page["layout"] == "tiles":
        for index, link in enumerate(
            dict.fromkeys(tree.findall(".//*[@data-widget='searchResultsV2']//a"))
        ):
            cards.append(
                (
                    f"oz-{index}",
                    _extract_text(link)[:200] or f"Ozon product {index}",
                    None,
                )
            )
    elif page["layout"] == "articles":
        titles = {
            *tree.iter("h3"),
            *tree.findall(".//span[@data-auto='snippet-title']"),
        }
        for index, article in enumerate(tree.iter("article")):
            name = _extract_text(_find_first(article, lambda node, _: node in titles))
            cards.append(
                (f"ym-{index}", f"YM product {index}" if name is None else name, None)
            )
    elif page["layout"] == "links":
        for index, link in enumerate(
            link for link in tree.iter("a") if "/product/" in link.get("href", "")
        ):
            name = " ".join(
                "".join(node.get("value") for node in link.iter("text")).split()
            )
            cards.append(
                (f"oz-sel-{index}", name[:512] or f"Ozon dynamic {index}", None)
            )
    return cards


def parse_price_digits(label: str | None) -> float:
    return float("".join(re.findall("[0-9]", label or "")) or 0)


def parse_page_offers(page: dict) -> list[tuple]:
    """Return the id, name, category, brand, source and price of each product card on a page."""
    return [
        (*card[:2], "unknown", "unknown", page["source"], parse_price_digits(card[2]))
        for card in parse_page_cards(page)
    ]


def parse_catalog_entries(page: dict) -> list[dict]:
    script = _parse_html(page).find(".//script[@id='catalog']/code")
    try:
        return (
            []
            if script is None or page["layout"] != "embedded"
            else json.loads(script.get("value"))["goods"]
        )
    except ValueError:
        return []


def parse_csv_offers(body: str) -> dict[int, tuple | None]:
    """Map each row number in a CSV price list to its eight parsed fields, or None if the row is rejected."""
    text = io.StringIO(body.encode().decode("utf-8-sig"), newline="")
    header, *records = [row for row in csv.reader(text) if row] or [[]]
    return {
        row_number: _parse_csv_offer(header, values)
        for row_number, values in enumerate(records, 1)
    }


def _parse_csv_offer(header: list[str], values: list[str]) -> tuple | None:
    padded_row = dict(reversed(list(zip(header, values + [""] * len(header)))))
    columns = (
        "external_id",
        "name",
        "category",
        "brand",
        "source",
        "price",
        "currency",
        "availability",
    )
    external_id, name, category, brand, source, price, currency, availability = (
        padded_row.get(name, "") for name in columns
    )
    try:
        amount = float(price)
        is_available = {"true": True, "1": True, "": True, "false": False, "0": False}[
            availability.lower()
        ]
    except (ValueError, KeyError):
        return None
    if (
        len(values) > len(header)
        or not external_id
        or not name.strip()
        or not math.isfinite(amount)
    ):
        return None
    return (
        external_id,
        name.strip(),
        category,
        brand,
        source or "offline_csv",
        amount,
        currency or "RUB",
        is_available,
    )
