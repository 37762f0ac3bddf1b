"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm import stages

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("line_dedup", stages.deduplicate_lines),
    ("simhash_near_dedup", stages.deduplicate_documents),
    ("source_mixing", stages.mix_sources),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir` and return one row per packed chunk."""
    return stages.run_stages(spark, sf_dir, STAGES)
