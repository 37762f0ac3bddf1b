import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import mixing, queries
from pricetrail.llm.mixing import (
    BALANCED_TARGETS,
    TemperatureTarget,
    fit_mix,
    with_tokens_and_topic,
)
from tests.llm.builders import documents, make_edge_case_texts


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus where one source has half the rows, and language and length depend on the source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 6 = 1 THEN 'books' ELSE 'news' END AS source",
        "CASE WHEN id % 7 < 3 + id % 2 THEN 'en' WHEN id % 7 < 6 THEN 'de' END AS lang",
        "id % 5 DIV 2 AS topic",
        "20 + id % 11 + 50 * int(id % 6 = 1) AS n_tokens",
    )


def shares(df, column: str, weight) -> dict:
    totals = dict(
        df.groupBy(F.col(column).cast("string"))
        .agg(F.sum(weight * F.col("n_tokens")))
        .collect()
    )
    return {value: tokens / sum(totals.values()) for value, tokens in totals.items()}


def test_mix_matches_all_target_marginals(corpus):
    targets = {
        "source": {"web": 0.2, "books": 0.4, "news": 0.4},
        "lang": {"en": 0.5, "de": 0.3, None: 0.2},
        "topic": {"0": 0.35, "1": 0.35, "2": 0.3},
    }
    mix = fit_mix(corpus, targets)
    for column, target in targets.items():
        assert shares(corpus, column, mix.probability()) == pytest.approx(
            target, rel=0.006
        )
        assert shares(corpus, column, mix.selects().cast("int")) == pytest.approx(
            target, abs=0.01
        )
    assert corpus.agg(F.sum(mix.probability() * F.col("n_tokens"))).first()[
        0
    ] == pytest.approx(mix.tokens)
    assert (
        mix.error
        <= 0.006
        < fit_mix(corpus, targets, token_budget=1.05 * mix.tokens).error
    )


def test_meets_token_budget_and_drops_values_without_weight(corpus):
    mix = fit_mix(
        corpus, {"source": {"web": 1, "news": 3, "absent": 4}}, token_budget=100_000
    )
    assert mix.tokens == pytest.approx(100_000)
    assert shares(corpus, "source", mix.probability()) == pytest.approx(
        {"web": 0.25, "news": 0.75, "books": 0}
    )


def test_language_only_in_dropped_sources_gets_no_target(corpus):
    df = corpus.withColumn("lang", F.expr("if(source = 'books', 'la', lang)"))
    mix = fit_mix(df, {"source": {"web": 1, "news": 1}, "lang": TemperatureTarget()})
    assert mix.error <= 0.006 and shares(df, "lang", mix.probability())["la"] == 0
    assert (
        fit_mix(df, {"source": {"absent": 1}, "lang": TemperatureTarget()}).tokens == 0
    )


def test_conflicting_targets_report_high_fit_error(corpus):
    df = corpus.withColumn("twin", F.col("source"))
    mix = fit_mix(df, {"source": {"web": 9, "news": 1}, "twin": {"web": 1, "news": 9}})
    assert mix.error > 0.5 and df.filter(~mix.probability().between(0, 1)).isEmpty()


def test_every_source_gets_a_target_at_high_cardinality(corpus):
    df = corpus.withColumn(
        "source", F.expr("if(doc_id % 4 > 0, 'large', string(doc_id))")
    )
    mix = fit_mix(df, {"source": TemperatureTarget()})
    assert mix.margins[0].values.filter("share > 0").count() == 15_001
    assert df.filter(
        (F.col("source") != "large") & (mix.probability() < 0.999)
    ).isEmpty()


@pytest.mark.parametrize("sizes", [[100] * 200, list(range(50, 350))])
def test_downsamples_dominant_source_among_many_small_sources(spark, sizes):
    token_counts = {"hot": sum(sizes) // 2} | {
        f"small{i}": size for i, size in enumerate(sizes)
    }
    df = spark.createDataFrame(
        list(token_counts.items()), "source string, n_tokens long"
    )
    target_shares = TemperatureTarget().of(
        np.array([*token_counts.values()]) / sum(token_counts.values())
    )
    actual_shares = shares(
        df, "source", fit_mix(df, {"source": TemperatureTarget()}).probability()
    )
    assert actual_shares["hot"] < 0.06
    assert actual_shares == pytest.approx(dict(zip(token_counts, target_shares)))


@pytest.mark.parametrize(
    ("targets", "budget"),
    [
        ({"source": TemperatureTarget()}, None),
        (
            {"source": TemperatureTarget(), "lang": {"en": 2, None: 1, "absent": 1}},
            20_000,
        ),
    ],
)
def test_mix_is_unchanged_when_table_is_too_large_to_collect(
    corpus, monkeypatch, targets, budget
):
    df = corpus.withColumn(
        "source", F.expr("if(doc_id % 3 = 0, 'hot', string(doc_id % 307))")
    )
    small_table_mix = fit_mix(df, targets, budget)
    monkeypatch.setattr(mixing, "_SMALL_TABLE_BYTES", 0)
    large_table_mix = fit_mix(df, targets, budget)
    assert large_table_mix.margins[0].busy and large_table_mix.tokens == pytest.approx(
        small_table_mix.tokens
    )
    assert df.filter(
        F.abs(large_table_mix.probability() - small_table_mix.probability()) > 1e-6
    ).isEmpty()


def test_temperature_target_caps_boost_of_small_shares():
    assert TemperatureTarget(2, 10).of(np.array([0.9, 0.1, 0])) == pytest.approx(
        [0.75, 0.25, 0]
    )
    assert TemperatureTarget(2, 1.5).of(np.array([0.9, 0.1])) == pytest.approx(
        [0.85, 0.15]
    )


def test_edge_case_rows_get_valid_probabilities_and_duplicates_are_sampled_consistently(
    spark,
):
    rows = [
        *make_edge_case_texts(),
        (1, "Apples, apples and pears", "en", "a"),
        (2, "more APPLES", "en", "b"),
    ]
    docs = with_tokens_and_topic(documents(spark, rows, clashing=True))
    mix = fit_mix(docs, BALANCED_TARGETS)
    result = docs.select(
        "doc_id", "n_tokens", "topic", mix.probability().alias("chance"), mix.selects()
    ).collect()
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and all(0 <= row.chance <= 1 for row in result)
    assert [by_id[doc_id].n_tokens for doc_id in (1, 900, 901, 903)] == [
        4,
        0,
        0,
        60_000,
    ]
    assert by_id[1].topic == by_id[2].topic is not None and by_id[900].topic is None
    assert len({row for row in result if row.doc_id == 904}) == 1


def test_empty_input_returns_no_rows(spark):
    docs = with_tokens_and_topic(documents(spark, []))
    assert docs.filter(fit_mix(docs, BALANCED_TARGETS).selects()).collect() == []


def test_source_mix_query_rebalances_languages(spark, data_dir):
    df = queries.source_mix(spark, data_dir)
    before = shares(df, "lang", F.lit(1))
    after = shares(df, "lang", F.col("probability"))
    assert [after[lang] for lang in before] == pytest.approx(
        TemperatureTarget().of(np.array([*before.values()])), rel=0.01
    )
