"""Queries for offers on stored shop search pages."""

from pyspark.sql import DataFrame, SparkSession
from pricetrail.sources.warehouse import read_table
from pricetrail.tables import SEARCH_PAGES
