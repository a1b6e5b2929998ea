"""Read source tables as streams and run streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lapledger.sources.filesystem import escape_glob, exists
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SOURCE_SCHEMAS, SourceFolder, create_inline_table

# State never expires, so keep it off the JVM heap. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a stream.

    By default a job processes all available data and then stops, which suits scheduled runs. With an
    interval such as ``every="1 minute"`` it runs until it is stopped.
    """

    files_per_batch: int = 1_000
    every: str | None = None


def read_source_stream(
    tables: SourceFolder, name: str, pace: TriggerConfig
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    if not exists(tables.spark, tables.path_of(name)):
        raise FileNotFoundError(f"There is no table at {tables.path_of(name)}")
    # A file stream rejects the path of a single file but accepts a glob, which also works for a directory.
    pattern = f"{escape_glob(tables.folder)}/{{{name}.parquet}}"
    reader = tables.spark.readStream.schema(SOURCE_SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    ).parquet(pattern)


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive. The state holds only the keys.

    Streaming deduplication shuffles all rows with the same key to one task. Exact duplicates are therefore
    dropped within each Arrow batch first, so that a heavily duplicated line does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            table = pyarrow.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark`` so that downstream joins can use adaptive skew handling.

    The session of a stateful query has adaptive query execution disabled, even inside ``foreachBatch``.
    """
    return create_inline_table(spark, [], batch_df.schema).union(batch_df)


def build_append_writer(
    stream_df: DataFrame, output: OutputFolder, name: str
) -> DataStreamWriter:
    """Build a stream writer that appends to a Parquet table with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", output.path_of(name))


def run_streams(
    output: OutputFolder, pace: TriggerConfig, **writers: DataStreamWriter
) -> None:
    """Run the queries concurrently, each with a checkpoint under its name; if one fails, stop them all."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    queries = []
    try:
        with _use_state_defaults(output.spark):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", output.path_of(f"checkpoints/{name}")
                )
                queries.append(checkpointed_writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. Queries copy the config on start, so it can be restored right after."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
