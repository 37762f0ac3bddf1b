"""List folders and read whole text files on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Iterator
from contextlib import closing

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.session import register_module_by_value
from pricetrail.tables import Table

register_module_by_value(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths as a single "{a,b}" string to avoid several JVM round trips per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = paths[0].getParent().toString().rstrip("/") if len(paths) else ""
    return sorted(f",{joined_paths[1:-1]}".split(f",{parent}/")[1:])


def write_small_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write `text` to a new file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a text file, or an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `qualify_path` URI to a PyArrow file system and path, mapping Hadoop's s3a scheme to s3."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def table_path(folder: str, table: Table) -> str:
    """Return the path of `table` in a data folder: a single Parquet file or a folder of them."""
    return f"{folder}/{table.name}.parquet"


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path, relative to the input `folder`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    without_host = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(without_host, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(root) + 2))


def read_text_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    streaming: bool = False,
    by_line: bool = False,
    which: Column | None = None,
) -> DataFrame:
    """Read files matching `pattern` under `folder` as one (file_path, landed_at, body) row per file or line.

    `which` is a predicate on `_metadata` that filters the files. See also `read_hidden_and_empty_files`.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.text(
        folder, wholetext=not by_line, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    if which is not None:
        files = files.filter(which)
    return files.select(
        relative_file_path(spark, folder).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_hidden_and_empty_files(
    spark: SparkSession, folder: str, suffix: str
) -> DataFrame:
    """Read the files that Spark silently skips, with the same schema as `read_text_files`.

    These are empty files and those whose file or folder name starts with '_' or '.'. The `_temporary`
    folders of uncommitted Spark writes are excluded. Top-level entries are distributed across tasks.
    """
    uri = qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(uri)
        for batch in batches:
            for entry in file_system.get_file_info(
                [f"{root}/{name}" for name in batch["name"].to_pylist()]
            ):
                files = (
                    [entry]
                    if entry.is_file
                    else file_system.get_file_info(FileSelector(entry.path, True, True))
                )
                for file in files:
                    path = file.path.removeprefix(root)
                    is_hidden_or_empty = file.size == 0 or "/_" in path or "/." in path
                    if (
                        file.is_file
                        and path.endswith(suffix)
                        and is_hidden_or_empty
                        and "/_temporary/" not in path
                    ):
                        with file_system.open_input_stream(
                            file.path, compression=None
                        ) as stream:
                            body = stream.read().decode(errors="replace")
                        yield pa.record_batch(
                            {
                                "file_path": [path[1:]],
                                "landed_at": [file.mtime],
                                "body": [body],
                            }
                        )

    entries = spark.createDataFrame(
        pa.table({"name": pa.array(list_names(spark, folder), pa.string())})
    )
    return entries.mapInArrow(
        read_partition, "file_path string, landed_at timestamp, body string"
    )
