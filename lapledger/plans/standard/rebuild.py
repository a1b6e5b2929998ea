"""End-to-end pipeline from the raw sources to the model table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.operators.checks import require_schema
from lapledger.operators.conform import union_with_label
from lapledger.plans.features.training import join_qualifying, to_model_table
from lapledger.plans.identity.drivers import DriverIndex
from lapledger.plans.identity.rosters import resolve_roster_lines
from lapledger.plans.standard.dimensions import Dimensions
from lapledger.plans.standard.schemas import get_table_schema
from lapledger.plans.standard.sessions import SESSION_TABLES, for_each_session_table
from lapledger.plans.standard.validation import build_validation_report
from lapledger.plans.weather.flags import (
    RACE_WEATHER_COLUMNS,
    WEATHER_FLAGS,
    race_weather,
)
from lapledger.rules import FIRST_SEASON, TEST_SEASON
from lapledger.runtime import run_concurrently
from lapledger.sources import filesystem
from lapledger.sources.csv_tables import read_csv, write_csv
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder

_log = logging.getLogger(__name__)

_INPUT_TABLES = (
    "races",
    "drivers",
    "keyed_results",
    "keyed_qualifying",
    "named_results",
    "named_qualifying",
    "season_drivers",
    "weather_payloads",
    "corrections",
    "venues",
)


class _ResumableRun:
    """Writes each output unless an earlier run completed it from the same inputs.

    A completion marker file is created in each output after its write commits. The marker name includes
    fingerprints of both the input and output files, so it is invalidated if the inputs change or the
    table is later rewritten or corrupted.
    """

    def __init__(self, tables: SourceFolder, output: OutputFolder) -> None:
        self._inputs = tables.fingerprint(_INPUT_TABLES)
        self._output = output

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build, validate and write a table unless it is up to date, then read it with its declared schema."""
        schema = get_table_schema(name)

        def build_and_validate() -> DataFrame:
            df = build()
            require_schema(name, df.schema, schema)
            return df

        self._write_once(name, build_and_validate, ["season"])
        return self._output.read(name, schema)

    def report(self, name: str, build: Callable[[], DataFrame]) -> None:
        self._write_once(f"reports/{name}", build, [])

    def _write_once(
        self, name: str, build: Callable[[], DataFrame], partition_by: list[str]
    ) -> None:
        spark = self._output.spark
        path = self._output.path_of(name)

        def get_marker_path() -> str:
            return f"{path}/_FINISHED_{self._inputs}_{filesystem.compute_listing_digest(spark, path)}"

        if filesystem.exists(spark, path) and filesystem.exists(
            spark, get_marker_path()
        ):
            _log.info("Keeping %s, which an earlier run finished", name)
            return
        self._output.write(name, build(), partition_by, gather=False)
        filesystem.touch(spark, get_marker_path())


def build_dataset(tables: SourceFolder, output: OutputFolder) -> dict[str, DataFrame]:
    """Build or refresh the dataset's eight tables and its validation report, and return the tables.

    Each table is built from its stored upstream tables, so an interrupted run resumes where it left off.
    """
    spark = tables.spark
    tables.check_schemas(_INPUT_TABLES)
    run = _ResumableRun(tables, output)

    rosters, weather = run_concurrently(
        spark,
        lambda: run.table(
            "rosters", lambda: resolve_roster_lines(tables, DriverIndex.of(tables))
        ),
        lambda: run.table(
            "race_weather", lambda: race_weather(tables).select(*RACE_WEATHER_COLUMNS)
        ),
    )
    dimensions = Dimensions(tables, rosters)
    sessions = for_each_session_table(
        spark,
        lambda name: run.table(name, lambda: SESSION_TABLES[name](dimensions, weather)),
    )

    def build_model_tables() -> dict[str, DataFrame]:
        results = sessions["race_results"].filter(
            F.col("season").between(FIRST_SEASON, TEST_SEASON)
        )
        results = results.filter(all_not_null("race_id"))
        training = run.table(
            "training", lambda: join_qualifying(results, sessions["race_qualifying"])
        )
        return {
            "training": training,
            "model": run.table("model", lambda: to_model_table(training)),
        }

    def validate() -> DataFrame:
        return build_validation_report(
            {name: table.drop(*WEATHER_FLAGS) for name, table in sessions.items()}
        )

    model_tables, _ = run_concurrently(
        spark, build_model_tables, lambda: run.report("validation", validate)
    )
    return {"rosters": rosters, "race_weather": weather, **sessions, **model_tables}


def rebuild_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build rosters, weather, the four session tables, the training table and the model table, and validate.

    Reruns with the same output folder skip outputs that are up to date. Returns a manifest of
    row, series and race counts per table and season.
    """
    return _build_manifest(
        build_dataset(SourceFolder(spark, source_dir), OutputFolder(spark, output_dir))
    )


def export_dataset_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each table of the dataset as CSV, partitioned by season, for consumers without Spark.

    Tables missing from the output folder are built first. Returns a manifest computed by reading the CSVs back.
    """
    output = OutputFolder(spark, output_dir)
    dataset = build_dataset(SourceFolder(spark, source_dir), output)

    def export_table(name: str) -> DataFrame:
        write_csv(output, f"csv/{name}", dataset[name], ["season"])
        return read_csv(output, f"csv/{name}", dataset[name].schema)

    return _build_manifest(
        dict(
            zip(
                dataset,
                run_concurrently(
                    spark, *(partial(export_table, name) for name in dataset)
                ),
            )
        )
    )


def _build_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    rows_per_race = (
        union_with_label("table_name", tables)
        .groupBy("table_name", "season", "series_id", "race_id")
        .count()
    )
    return rows_per_race.groupBy("table_name", "season").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("series_id").alias("series_count"),
        F.count("race_id").alias("race_count"),
    )
