"""Predict categories from product names with naive Bayes.

The model is a table of (word, label, evidence) joined to the tokenized names, so the vocabulary size
is unbounded. Each label's word frequencies are interpolated with the corpus frequencies (Jelinek-Mercer
smoothing), so a word never seen with a label contributes exactly zero to that label's score.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import clean_label_or_null, words
from pricetrail.operators.joins import Lookup
from pricetrail.session import checkpoint_rows

_BACKGROUND_WEIGHT = 0.2


def predict_category(products: DataFrame, train_before: datetime) -> DataFrame:
    """Train on the labelled products created before `train_before`, and predict for all others.

    Columns: product_id, the actual `label` (null if unlabelled), and `predicted_category`.
    """
    label = clean_label_or_null("category").alias("label")
    tokenized = checkpoint_rows(
        products.select(
            "product_id", "created_at", label, _tokenize_name().alias("words")
        )
    )
    is_training = F.col("label").isNotNull() & (
        F.col("created_at") < F.lit(train_before)
    ).eqNullSafe(True)
    training_df = tokenized.filter(is_training)
    inference_df = tokenized.filter(~is_training)

    label_stats = Lookup.of(
        training_df.groupBy("label").agg(
            F.count("*").alias("products"), F.sum(F.size("words")).alias("label_words")
        )
    )
    total_words, majority_label = label_stats.table.agg(
        F.sum("label_words"), F.max(F.struct("products", "label"))["label"]
    ).first()
    word_weights = Lookup.of(
        _compute_word_weights(training_df, label_stats, total_words or 1)
    )

    weighted_words = word_weights.join_to(
        inference_df.select("product_id", F.explode("words").alias("word")),
        ["word"],
        "product_id",
    )
    scores = weighted_words.groupBy("product_id", "label", "prior").agg(
        F.sum("evidence").alias("sum")
    )
    best_label = F.max(F.struct(F.col("prior") + F.col("sum"), "label"))["label"]
    predictions = scores.groupBy("product_id").agg(best_label.alias("best"))
    predicted_category = F.coalesce("best", F.lit(majority_label)).alias(
        "predicted_category"
    )
    return inference_df.join(predictions, "product_id", "left").select(
        "product_id", "label", predicted_category
    )


def _tokenize_name() -> Column:
    """Split the name into distinct words. Sizes such as '12mm' become '0mm', as only the unit predicts the category."""
    return F.array_distinct(
        words(F.regexp_replace("name", r"(?<![\p{L}\p{N}])[0-9]++(?=\p{L})", "0"))
    )


def _compute_word_weights(
    training_df: DataFrame, label_stats: Lookup, total_words: int
) -> DataFrame:
    word_label_counts = (
        training_df.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    word_counts = word_label_counts.groupBy("word").agg(
        F.sum("count").alias("word_count")
    )
    lift = (F.col("count") / F.col("label_words")) / (F.col("word_count") / total_words)
    # Downweight rare words, which may co-occur with a label by chance.
    shrinkage = F.col("word_count") / (F.col("word_count") + 1)
    return label_stats.join_to(
        word_label_counts.join(word_counts, "word"), ["label"], "word"
    ).select(
        "word",
        "label",
        _to_fixed_point(F.log("products")).alias("prior"),
        _to_fixed_point(
            shrinkage * F.log1p(lift * (1 - _BACKGROUND_WEIGHT) / _BACKGROUND_WEIGHT)
        ).alias("evidence"),
    )


def _to_fixed_point(weight: Column) -> Column:
    """Convert to fixed point so that sums are order-independent and identical names get the same prediction."""
    return (weight * 1e6).cast("bigint")
