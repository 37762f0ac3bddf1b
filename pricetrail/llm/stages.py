"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All
stages except the last preserve their input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.corpus import read_table, text_or_empty
from pricetrail.llm.line_dedup import remove_repeated_lines
from pricetrail.llm.mixing import BALANCED_TARGETS, fit_mix, with_tokens_and_topic
from pricetrail.llm.packing import pack_pieces
from pricetrail.llm.quality import fit_quality_classifier
from pricetrail.llm.simhash import drop_near_duplicates
from pricetrail.llm.tokens import tokenize_and_split
from pricetrail.session import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named `stages` on the documents in `data_dir`, materializing each result to the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the `labels` table in `data_dir` and drop the documents it predicts are low quality."""
    return fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).keep_good(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate lines, update `n_chars`, and drop documents left blank as a result."""
    deduplicated_df = remove_repeated_lines(
        docs.select(
            "doc_id", "text", F.struct(*_non_text_columns(docs)).alias("others")
        )
    )
    filtered_df = deduplicated_df.filter(
        (F.col("n_deleted") == 0) | F.col("text").rlike(r"\S")
    )
    updated_columns = {
        "doc_id": F.col("doc_id"),
        "text": F.col("text"),
        "n_chars": F.length(text_or_empty()).cast("long"),
    }
    return filtered_df.select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the largest sample that is balanced across sources, languages and topics."""
    profiled_df = with_tokens_and_topic(
        docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))
    )
    return profiled_df.filter(fit_mix(profiled_df, BALANCED_TARGETS).selects()).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum, and its sequence id and offset."""
    return pack_pieces(
        tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def _non_text_columns(docs: DataFrame) -> list[str]:
    return [f"`{name}`" for name in docs.columns if name != "text"]
