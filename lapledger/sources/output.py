"""The output location for a job's tables and reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lapledger.runtime import run_concurrently, new_shared_path
from lapledger.sources.filesystem import exists, touch

_log = logging.getLogger(__name__)


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, so that not every task writes a small file to every partition."""
    return df.hint("rebalance", *partition_by) if partition_by else df


class OutputFolder:
    """A folder of Parquet tables, with reports under ``reports/`` and rejected records under ``quarantine/``.

    A rerun overwrites only tables that lapledger wrote; anything else in the folder is left untouched,
    even if it has a table's name. The path defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_shared_path(spark, "output")

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table in its declared column order, even if it has no rows."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path_of(name))
            .select(*schema.names)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite a whole table and read it back.

        ``gather`` rebalances before writing. It is unnecessary for already shuffled data with few output partitions.
        """
        self.writer(
            name, rebalance_partitions(df, partition_by) if gather else df, partition_by
        ).save()
        return self.read(name, df.schema)

    def write_seasons(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite only the season partitions present in ``df`` and return the full table."""
        self.writer(
            name, rebalance_partitions(df, ["season"]), ["season"], whole=False
        ).save()
        return self.read(name, df.schema)

    def report(self, **reports: DataFrame) -> None:
        """Write reports of issues that need review but do not fail the job."""
        run_concurrently(
            self.spark,
            *(self.writer(f"reports/{name}", df).save for name, df in reports.items()),
        )

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Write rejected input records to the quarantine folder."""
        self.writer(f"quarantine/{name}", df).save()

    def emptied(self, name: str) -> str:
        """Clear the named output and return its path, for jobs that write their own files."""
        self.writer(
            name,
            self.spark.range(0, numPartitions=1).selectExpr("id", "id AS split"),
            ["split"],
        ).save()
        return self.path_of(name)

    def writer(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        whole: bool = True,
    ) -> DataFrameWriter:
        """Return a writer whose ``save`` overwrites all partitions if ``whole``, otherwise only those in ``df``."""
        self.claim(name)
        _log.info("Writing %s", self.path_of(name))
        overwrite_mode = "static" if whole else "dynamic"
        writer = df.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
        return writer.options(
            path=self.path_of(name), partitionOverwriteMode=overwrite_mode
        )

    def claim(self, name: str) -> None:
        """Create an ownership marker before the first write; raise if the path already exists without one."""
        marker_path = self.path_of(f"_lapledger/{name}.claimed")
        if exists(self.spark, marker_path):
            return
        if exists(self.spark, self.path_of(name)):
            raise FileExistsError(
                f"{self.path_of(name)} was not written by lapledger and will not be replaced"
            )
        touch(self.spark, marker_path)
