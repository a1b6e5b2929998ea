"""Build the four session tables (race and sprint results and qualifying) from both sources."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.conform import union_by_name, union_with_label
from lapledger.plans.standard.dimensions import Dimensions
from lapledger.plans.standard.qualifying import (
    backfilled_race_qualifying,
    standardize_qualifying_sheets,
)
from lapledger.plans.standard.results import (
    backfilled_sprint_results,
    standardize_race_sheets,
    standardize_sprint_sheets,
)
from lapledger.plans.standard.schemas import get_session_schema
from lapledger.plans.weather.flags import (
    WEATHER_FLAGS,
    get_weather_columns,
    with_weather,
)
from lapledger.rules import ENTRY_KEY, RACE, SEASON_KEY, SPRINT
from lapledger.runtime import run_concurrently
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder


def race_results(dimensions: Dimensions, weather: DataFrame | None = None) -> DataFrame:
    """Build race results from the sheets, with no backfill."""
    return standardize_race_sheets(dimensions, weather).rows


def sprint_results(
    dimensions: Dimensions, weather: DataFrame | None = None
) -> DataFrame:
    """Build sprint results from the sheets, backfilling missing seasons from the keyed source."""
    builders = (
        lambda: standardize_sprint_sheets(dimensions).rows,
        lambda: backfilled_sprint_results(dimensions),
    )
    return with_weather(
        union_by_name(*run_concurrently(dimensions.spark, *builders)), weather
    )


def race_qualifying(
    dimensions: Dimensions, weather: DataFrame | None = None
) -> DataFrame:
    """Build race qualifying from the sheets, backfilling missing seasons from the keyed source."""
    source_dfs = run_concurrently(
        dimensions.spark,
        lambda: standardize_qualifying_sheets(dimensions, RACE, weather).rows,
        lambda: backfilled_race_qualifying(dimensions, weather),
    )
    return union_by_name(*source_dfs).select(
        *get_session_schema("race_qualifying").names, *get_weather_columns(weather)
    )


def sprint_qualifying(
    dimensions: Dimensions, weather: DataFrame | None = None
) -> DataFrame:
    """Build sprint qualifying from the sheets, its only source."""
    return standardize_qualifying_sheets(dimensions, SPRINT, weather).rows


# Each builder appends the weather flag columns when race weather is passed.
SESSION_TABLES: dict[str, Callable[..., DataFrame]] = {
    "race_results": race_results,
    "sprint_results": sprint_results,
    "race_qualifying": race_qualifying,
    "sprint_qualifying": sprint_qualifying,
}


def for_each_session_table(
    spark: SparkSession, func: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Call ``func`` concurrently for each session table name and return the results keyed by name."""
    return dict(
        zip(
            SESSION_TABLES,
            run_concurrently(spark, *(partial(func, name) for name in SESSION_TABLES)),
        )
    )


def attach_weather_to_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four session tables with each race's rain and sun flags, and return their union."""
    dimensions = Dimensions(SourceFolder(spark, source_dir))
    output = OutputFolder(spark, output_dir)

    def publish(name: str) -> DataFrame:
        return output.write(
            name,
            SESSION_TABLES[name](dimensions, dimensions.weather),
            ["season"],
            gather=False,
        )

    published_df = union_with_label("dataset", for_each_session_table(spark, publish))
    return published_df.select(
        "dataset", *SEASON_KEY, *ENTRY_KEY, "position_text", *WEATHER_FLAGS
    )
