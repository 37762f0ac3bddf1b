"""Predefined corpus queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding), each stored as `NAME.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.corpus import read_table
from pricetrail.llm.language_id import fit_language_identifier
from pricetrail.llm.line_dedup import remove_repeated_lines
from pricetrail.llm.mixing import BALANCED_TARGETS, fit_mix, with_tokens_and_topic
from pricetrail.llm.neighbours import build_index, search_index
from pricetrail.llm.packing import pack_pieces
from pricetrail.llm.quality import fit_quality_classifier
from pricetrail.llm.simhash import find_near_duplicate_groups
from pricetrail.llm.substring_dedup import remove_repeated_substrings
from pricetrail.llm.tokens import tokenize_and_split


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good. A third are `held_out` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _is_in_fold(1, of=3)
    classifier = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a SHA-256 digest of the remaining text.

    A passage is removed if it repeats 50 or more bytes of an earlier document.
    """
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report which were removed from each document."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and `selected` flag, balancing sources, languages and topics."""
    docs = with_tokens_and_topic(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", "source", "lang"
        )
    )
    mix = fit_mix(docs, BALANCED_TARGETS)
    sampling_cols = [
        mix.probability().alias("probability"),
        mix.selects().alias("selected"),
    ]
    return docs.select("doc_id", *BALANCED_TARGETS, "n_tokens", *sampling_cols)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. A fifth are `held_out` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    predictions_df = fit_language_identifier(docs.filter(~is_held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences, returning each piece's position and token id checksum."""
    pieces_df = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors_df), vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
