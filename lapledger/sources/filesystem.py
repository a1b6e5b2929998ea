"""Filesystem operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any storage that Spark can write to.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def compute_listing_digest(spark: SparkSession, table_dir: str) -> str:
    """Hash a table's data file names to detect changes. This relies on Spark never reusing a file name."""
    file_names = sorted(
        path.rpartition("/")[2]
        for path in spark.read.load(table_dir, "binaryFile").inputFiles()
    )
    return hashlib.sha256("/".join(file_names).encode()).hexdigest()[:16]


def list_marked_folders(
    spark: SparkSession, parent: str, marker: str, name_glob: str = "*"
) -> list[str]:
    """Return the sorted names of subdirectories of ``parent`` that match ``name_glob`` and contain a ``marker`` file."""
    fs, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(parent)}/{name_glob}/{marker}"
    )
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Return the scheme, authority and absolute path that Spark resolves ``path`` to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
