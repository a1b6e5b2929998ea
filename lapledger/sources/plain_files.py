"""Read and write individual files by name on the executors.

Spark's writers choose their own file names, and its readers skip empty files and names that start with ``_`` or
``.``. Deliveries must keep their original file names, so tasks access them through Arrow's file systems: shared
folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.runtime import add_package_to_worker_path, hash_repartition
from lapledger.sources.filesystem import qualify_path
from lapledger.sources.tables import create_inline_table

_LISTING_SCHEMA = (
    "subfolder string, file_name string, modified_at timestamp_ntz, byte_count bigint"
)
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "subfolder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "byte_count": pa.int64(),
    }
)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row per subfolder file: ``subfolder``, ``file_name``, ``modified_at``, ``byte_count``, ``content``.

    Timestamps are UTC, truncated to seconds. Executors list the subfolders, and the listing is repartitioned
    before reading to avoid skew when one subfolder holds most of the files.
    """
    add_package_to_worker_path(spark)
    location = qualify_path(spark, folder)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_filesystem(*location)
        for subfolder in (
            name for batch in batches for name in batch["subfolder"].to_pylist()
        ):
            files = (
                info
                for info in filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{subfolder}")
                )
                if info.is_file
            )
            rows = (
                (subfolder, info.base_name, info.mtime_ns // 10**9 * 10**6, info.size)
                for info in files
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_LISTING_ARROW_SCHEMA.names, row)) for row in rows],
                _LISTING_ARROW_SCHEMA,
            )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_filesystem(*location)
        for file in (
            batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
        ):
            with filesystem.open_input_file(
                f"{root}/{file['subfolder'][0]}/{file['file_name'][0]}"
            ) as stream:
                yield file.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    filesystem, root = resolve_arrow_filesystem(*location)
    entries = filesystem.get_file_info(fs.FileSelector(root))
    subfolders = (
        {"subfolder": info.base_name}
        for info in entries
        if info.type == fs.FileType.Directory
    )
    listing = hash_repartition(
        create_inline_table(spark, subfolders, "subfolder string"), "subfolder"
    ).mapInArrow(list_files, _LISTING_SCHEMA)
    return hash_repartition(listing, "subfolder", "file_name").mapInArrow(
        read_contents, f"{_LISTING_SCHEMA}, content binary"
    )


def write_files(chunks: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per relative ``path``, concatenating its ``text`` values in ``piece_no`` order.

    Each file is written to a temporary path and then renamed, so a failed or retried task publishes no partial file.
    """
    add_package_to_worker_path(chunks.sparkSession)
    location = qualify_path(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_filesystem(*location)
        ensure_dir = lru_cache(maxsize=1)(filesystem.create_dir)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["bytes"].to_pylist())
        )
        for path, file_rows in groupby(rows, itemgetter(0)):
            parent = posixpath.dirname(f"{root}/{path}")
            ensure_dir(parent)
            temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                stream.writelines(map(itemgetter(1), file_rows))
            filesystem.move(temp_path, f"{root}/{path}")
        yield from ()

    sorted_chunks = hash_repartition(chunks, "path").sortWithinPartitions(
        "path", "piece_no"
    )
    write_df = sorted_chunks.select(
        "path", F.col("text").cast("binary").alias("bytes")
    ).mapInArrow(write_partition, "path string")
    write_df.write.format("noop").mode("append").save()


def resolve_arrow_filesystem(
    scheme: str, authority: str, path: str
) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a qualified path, and the path within it."""
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{path}"
    )
