"""Spark helpers shared by the corpus operators: document keys, deterministic random numbers and bounded samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.session import get_shuffle_partitions

MAX_DOC_ID = 2**63 - 1
DOCUMENT_KEY = ["doc_order", "doc_digest"]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, which sort and identify documents even with null or duplicate IDs.

    Null IDs sort last. Rows with the same ID and text are treated as the same document.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return [
        sort_key.alias("doc_order"),
        F.xxhash64(sort_key, text_or_empty()).alias("doc_digest"),
    ]


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def uniform(*columns: Column | str, seed: int) -> Column:
    """Hash `columns` and `seed` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def prepare_for_python_workers(df: DataFrame) -> DataFrame:
    """Prepare `df` for compute-heavy processing in Python workers.

    Inputs small enough to leave cores idle are repartitioned across all cores. Unless the session sets
    its own limit, Arrow batches are capped at 8 MB, since the 10,000-row limit does not bound their byte size.
    """
    spark = df.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    parallelism = spark.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def join_with_skew_handling(
    df: DataFrame, counts_df: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Join `df` (at most `n_rows` rows) to `counts_df`, which has one row per `key` with its `occurrences` in `df`.

    Hot keys, which would fill over a quarter of a partition, use a broadcast join to avoid shuffling
    their rows. The number of hot keys is at most four times the number of partitions.
    """
    is_hot_key = F.col("occurrences") > n_rows / (
        4 * get_shuffle_partitions(df.sparkSession)
    )
    hot_df = F.broadcast(counts_df.filter(is_hot_key))
    cold_df = counts_df.filter(~is_hot_key)
    return (
        df.join(hot_df, key)
        .union(df.join(hot_df, key, "left_anti").join(cold_df, key))
        .drop("occurrences")
    )


def stratified_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` rows from `df`, with an equal quota for each non-null `label`.

    Adds a random sort key, `draw`. Both the sample and its order are independent of partitioning.
    """
    counts = (
        df.filter(F.col("label").isNotNull())
        .groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
    )
    counts = counts.take(max_rows)
    quota = max_rows // max(len(counts), 1)
    rates = (
        F.lit(value) for label, count in counts for value in (label, quota / count)
    )
    sample_rate = F.create_map(*rates)[F.col("label")] if counts else F.lit(None)
    sampled_df = df.withColumn(
        "draw", uniform(*df.columns, seed=seed) / sample_rate
    ).filter(F.col("draw") < 1)
    return sampled_df.orderBy("draw").limit(max_rows)


def sample_excerpts(
    examples_df: DataFrame, max_rows: int, max_chars: int, seed: int
) -> dict[object, list[bytes]]:
    """Sample UTF-8 training excerpts from `examples_df` (doc_id, text, label), grouped by label.

    Takes up to `max_chars` characters at a random offset from each of at most `max_rows` documents.
    Excerpts are deduplicated within each label, and empty ones are dropped.
    """
    max_start = F.greatest(F.length("text") - max_chars + 1, F.lit(1))
    start = (uniform("doc_id", seed=seed + 1) * max_start).cast("int") + 1
    excerpt = F.substring("text", start, max_chars).cast("binary").alias("excerpt")
    # Filter out empty texts after sampling, so that counting labels does not scan the text column.
    sampled_rows = stratified_sample(
        examples_df.select("label", "doc_id", excerpt), max_rows, seed
    ).collect()
    excerpts_by_label: dict[object, list[bytes]] = {}
    for label, text in dict.fromkeys(
        (row.label, bytes(row.excerpt)) for row in sampled_rows if row.excerpt
    ):
        excerpts_by_label.setdefault(label, []).append(text)
    return excerpts_by_label
