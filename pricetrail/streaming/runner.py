"""Helpers for streaming to the warehouse, processing tables incrementally and replaying stored data."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.session import new_scratch_path
from pricetrail.sources.files import list_names, table_path, write_small_file
from pricetrail.sources.warehouse import Warehouse, stream_table
from pricetrail.tables import Table


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and a label that is stable across retries.

    The checkpoint is stored under `name` inside the warehouse, so it shares the lifetime of the target tables.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/stream_progress/{name}")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{name}-{batch_id}"))
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_upserts(
    warehouse: Warehouse, table: Table, aggregate: DataFrame, every: str | None
) -> StreamingQuery:
    """Upsert a streaming `aggregate` into `table`, writing only the rows changed by each micro-batch."""

    def write_batch(changed_rows: DataFrame, _: str) -> None:
        # A replayed micro-batch must be recomputed, or Spark will not commit its state.
        warehouse.patch(table, changed_rows)

    return start_stream(warehouse, table.name, aggregate, write_batch, every, "update")


def process_new_rows(
    warehouse: Warehouse,
    table: Table,
    consumer: str,
    process: Callable[[DataFrame, bool], object],
) -> None:
    """Call `process` with the rows of `table` that `consumer` has not yet processed and a full-refresh flag.

    The first call, and the first after a table rewrite, is a full refresh. Progress is saved after
    `process` returns, so a failure redelivers the same rows (at-least-once semantics).
    """
    checkpoint_path = f"{warehouse.root}/stream_progress/{consumer}"
    current_version = warehouse.version(table)
    processed_version = max(
        (
            int(name)
            for name in list_names(warehouse.spark, checkpoint_path)
            if name.isdigit()
        ),
        default=-1,
    )
    if processed_version < current_version:
        full_refresh = processed_version < warehouse.generation(table)
        process(
            (
                warehouse.read(table)
                if full_refresh
                else warehouse.read_appended(table, processed_version)
            ),
            full_refresh,
        )
        write_small_file(warehouse.spark, f"{checkpoint_path}/{current_version:09d}")


def replay(
    df: DataFrame,
    table: Table,
    order_by: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int,
) -> None:
    """Replay stored rows of `table` through a streaming job in at most `batches` roughly equal batches.

    Batches are ordered by `order_by`, which must be numeric and non-null. The job resumes from its
    checkpoint for each batch.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = df.sparkSession
    quantiles = [index / batches for index in range(1, batches)]
    boundaries = (
        sorted(set(df.agg(F.percentile_approx(order_by, quantiles)).first()[0] or ()))
        if quantiles
        else []
    )
    input_dir = new_scratch_path(spark, "arrivals")
    for low, high in pairwise([None, *boundaries, None]):
        batch = df if low is None else df.filter(order_by > low)
        batch = batch if high is None else batch.filter(order_by <= high)
        batch.write.mode("append").parquet(table_path(input_dir, table))
        start_query(stream_table(spark, input_dir, table)).awaitTermination()
