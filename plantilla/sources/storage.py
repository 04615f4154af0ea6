"""Helpers for marker files, JSON metadata and directory checks on any Hadoop-compatible file system."""

import json
import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"

# Non-data entries left by writers: markers, checksums and staging directories from interrupted runs.
_METADATA_GLOBS = "_*,.*.crc,.*staging*"


class UnsafeOverwriteError(RuntimeError):
    """Raised when overwriting a path would delete something other than previous output."""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as Spark's readers and writers resolve it."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def require_safe_overwrite(
    spark: SparkSession, folder: str, earlier_output: str
) -> None:
    """Raise if ``folder`` contains data whose name does not match the ``earlier_output`` glob.

    An overwrite clears the whole directory, so a mistyped path could otherwise delete unrelated data, including inputs.
    """
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return
    allowed_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        f"{{{earlier_output},{_METADATA_GLOBS}}}"
    )
    entries = filesystem.listStatus(hadoop_path)
    # Compare counts to avoid fetching every name in a large directory from the JVM.
    if len(filesystem.listStatus(hadoop_path, allowed_filter)) < len(entries):
        unexpected_name = next(
            entry.getPath().getName()
            for entry in entries
            if not allowed_filter.accept(entry.getPath())
        )
        raise UnsafeOverwriteError(
            f"Not replacing {folder}: {unexpected_name} is not earlier output of this kind"
        )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``. Unlike Spark's ``_SUCCESS`` file, this marker cannot be disabled."""
    touch(spark, f"{folder}/{_COMPLETION_MARKER}")


def touch(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMPLETION_MARKER}")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``folder`` that have a completion marker."""
    filesystem, pattern = resolve_hadoop_path(spark, f"{folder}/*/{_COMPLETION_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern) or []
    ]


def glob_subfolders(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """Return a ``(parent name, entry name)`` pair for each entry matching the glob ``pattern``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    paths = (entry.getPath() for entry in filesystem.globStatus(hadoop_path) or [])
    return [(path.getParent().getName(), path.getName()) for path in paths]


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move data files and partition directories by renaming them. Both paths must be on the same file system."""
    filesystem, _ = resolve_hadoop_path(spark, source)
    for name in list_entry_names(spark, source):
        is_data = "=" in name or not name.startswith(("_", "."))
        if is_data and not filesystem.rename(
            *(
                resolve_hadoop_path(spark, f"{parent}/{name}")[1]
                for parent in (source, target)
            )
        ):
            raise OSError(f"Could not move {name} from {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def write_metadata(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small metadata dict as JSON, overwriting any existing file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a :func:`write_metadata` file. Return ``None`` if it is missing or an interrupted write left it empty."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()) or "null")
    finally:
        stream.close()
