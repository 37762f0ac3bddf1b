"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from pricetrail.queries import all_queries, loading, reports
from pricetrail.queries.statements import has_statement, render_statement
from tests.compare import assert_same_rows, collect_tuples, run_sql

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries. They run concurrently, as a single query leaves most cores idle."""
    selected_tests = [
        test
        for test in request.session.items
        if test.function is test_query_matches_its_statement
    ]
    names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_statement(results, data_dir, name):
    result = results[name].result()
    expected = run_sql(data_dir, render_statement(name))
    assert expected.num_rows > 0
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("query", "statement", "is_new"),
    [
        (loading.load_staged_offers, "staged_offers_after_load", "new_product"),
        (loading.upsert_products, "products_after_upsert", "outcome = 'inserted'"),
    ],
)
def test_query_matches_its_statement_ignoring_generated_ids(
    spark, data_dir, query, statement, is_new
):
    result = query(spark, data_dir)
    ids = [row.product_id for row in result.collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    masked = result.withColumn(
        "product_id", F.when(~F.expr(is_new), F.col("product_id"))
    )
    assert_same_rows(masked, run_sql(data_dir, render_statement(statement)))


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = {
        row[:2]: row[2]
        for row in collect_tuples(
            run_sql(data_dir, render_statement("ascending_weekly_prices"))
        )
    }
    for category, week, count, *quantiles in collect_tuples(
        reports.approx_price_quantiles(spark, data_dir)
    ):
        sorted_prices = groups.pop((category, week))
        assert count == len(sorted_prices)
        for prob, price in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            candidates = (
                x
                for rank, x in enumerate(sorted_prices, 1)
                if abs(rank - prob * count) <= 0.002 * count + 1
            )
            assert price in candidates
    assert not groups
