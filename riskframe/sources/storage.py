"""Helpers for paths, small files and the shared working directory on any file system that Spark supports."""

import json
import tempfile
import uuid
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class PathOverlapError(ValueError):
    """Raised when a job's input and output paths are equal or one contains the other."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be accessible to all executors and outlive them."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/riskframe/{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that later passes do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet. Prefer this to `checkpoint` for large tables that benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified Hadoop path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes. `uri` is percent-encoded, as returned by `DataFrame.inputFiles`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob `pattern`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_last_entry_name(spark: SparkSession, folder: str) -> str | None:
    """Return the entry name that sorts last in `folder`, if any, without fetching the others from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/*")
    sorted_statuses = file_system.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def describe_files(spark: SparkSession, pattern: str) -> list[dict]:
    """Return the path, size and modification time of each match of `pattern`, for input change detection."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        {
            "path": status.getPath().toString(),
            "bytes": file_system.getContentSummary(status.getPath()).getLength(),
            "modified": status.getModificationTime(),
        }
        for status in file_system.globStatus(hadoop_path) or []
    ]


def require_input(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` with a clear message if nothing matches `path`."""
    if not matches_any(spark, path):
        raise FileNotFoundError(f"No input at {path}")


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise `PathOverlapError` if `source` and `output` overlap, since writing would modify the input."""
    source_uri, output_uri = (
        _resolve_hadoop_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (source, output)
    )
    if source_uri.startswith(output_uri) or output_uri.startswith(source_uri):
        raise PathOverlapError(f"The output {output} overlaps the input {source}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"No file at {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def to_json(document: Any) -> str:
    """Serialise fitted state or settings as human-readable JSON, with datetimes as ISO 8601 strings."""
    return json.dumps(document, indent=2, default=datetime.isoformat)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write one small JSON file."""
    write_text(spark, path, to_json(document))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    return json.loads(read_text(spark, path))
