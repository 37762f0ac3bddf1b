"""Warehouse test doubles for fault injection and write counting, plus a streaming input helper."""

from collections import Counter

import pyarrow.parquet as pq

from pricetrail.sources.warehouse import Warehouse


class FailOnceAfterWrite(Warehouse):
    """Fails once, after the first write to the `stop_after` table and before that step is marked complete."""

    stop_after = None

    def _write(self, table, *args):
        row_count = super()._write(table, *args)
        if table is self.stop_after:
            self.stop_after = None
            raise ConnectionError("lost the cluster")
        return row_count


class WriteCounter(Warehouse):
    """Counts the rows written to each table."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.written = Counter()

    def _write(self, table, *args):
        row_count = super()._write(table, *args)
        self.written[table.name] += row_count
        return row_count


def append_stream_file(input_dir, table, rows):
    """Write `rows` as a new Parquet file in a stream's source table."""
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
