"""Spark session configuration, checkpointing to shared storage, and concurrent execution of actions."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum number of rows per group that an ordered operator puts in a single window partition.
WINDOW_ROWS_SETTING = "spark.lapledger.windowRows"
DEFAULT_WINDOW_ROWS = 16_384

# Whether line numbers and other positions are sparse rather than mostly consecutive.
SCATTERED_POSITIONS_SETTING = "spark.lapledger.scatteredPositions"

# These settings do not affect results; they help with skew, cleanup and planning time.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # An application has one session, so a class loader per session would only slow down each new plan.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shared_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("lapledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_window_rows(spark: SparkSession) -> int:
    """Return the row count above which an ordered group is split across multiple tasks."""
    return int(spark.conf.get(WINDOW_ROWS_SETTING, str(DEFAULT_WINDOW_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, the package must be installed or passed with ``--py-files``.
    """
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([root, *python_paths])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster the setting is
    required, because a machine-local folder would vanish with its machine.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="lapledger-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/lapledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def iteration_store(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return an alternative to :func:`materialize` for loops whose next state depends only on the current one.

    A checkpoint retains its plan's size estimate. Joins multiply that estimate on each iteration until it is
    large enough to stall query planning, whereas a table read from storage reports its actual size. Writes
    alternate between two new paths in the shared directory.
    """
    paths = cycle([new_shared_path(spark, "iteration") for _ in range(2)])

    def materialize_state(state_df: DataFrame) -> DataFrame:
        path = next(paths)
        state_df.write.mode("overwrite").parquet(path)
        return spark.read.schema(state_df.schema).parquet(path)

    return materialize_state


def hash_repartition(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``rows`` across all shuffle partitions before compute-intensive work on small data.

    The explicit partition count prevents adaptive query execution from coalescing the small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets the short stages of one action use cores that another leaves idle. All actions run to
    completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
