"""Dimension tables shared by the standard tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup_by_block
from lapledger.plans.calendar.ordering import with_season_ordinal, build_sprint_calendar
from lapledger.plans.calendar.tracks import pair_races_with_tracks
from lapledger.plans.identity.drivers import DriverIndex
from lapledger.plans.identity.rosters import (
    resolve_roster_lines,
    get_latest_roster_teams,
    with_roster_team,
)
from lapledger.plans.weather.flags import WEATHER_FLAGS, race_weather, with_weather
from lapledger.rules import FIRST_SEASON, SEASON_KEY
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources.tables import Tables

ENTRANT_KEY = (*SEASON_KEY, "driver_name")

# Number of consecutive sheet lines batched together for the race and entrant lookups.
_BLOCK_LINES = 512


def _locked_cached_property(build: Callable[[Dimensions], Any]) -> property:
    """Create a thread-safe ``cached_property``: concurrent callers wait for the value instead of recomputing it."""

    @wraps(build)
    def getter(self: Dimensions) -> Any:
        with self._locks.setdefault(build, threading.Lock()):
            if build not in self._built:
                self._built[build] = build(self)
        return self._built[build]

    return property(getter)


class Dimensions:
    """The source ``tables`` and the dimensions derived from them, each computed lazily and cached.

    Pass an already stored ``roster`` to avoid rebuilding it.
    """

    def __init__(self, tables: Tables, roster: DataFrame | None = None) -> None:
        self.tables = tables
        self.spark = tables["races"].sparkSession
        self._roster = roster
        self._built = {}
        self._locks = {}

    @_locked_cached_property
    def drivers(self) -> DriverIndex:
        """Driver ids by name."""
        return DriverIndex.of(self.tables).materialized()

    @_locked_cached_property
    def teams(self) -> DataFrame:
        """The team of each driver in each season."""
        roster = (
            resolve_roster_lines(self.tables, self.drivers)
            if self._roster is None
            else self._roster
        )
        return materialize(get_latest_roster_teams(roster))

    @_locked_cached_property
    def calendar(self) -> DataFrame:
        """Races with their ordinal within the season."""
        return materialize(
            with_season_ordinal(
                self.tables["races"].select("race_id", *SEASON_KEY, "round_no")
            )
        )

    @_locked_cached_property
    def sprints(self) -> DataFrame:
        """Sprints with their ordinal within the season."""
        return materialize(build_sprint_calendar(self.tables))

    @_locked_cached_property
    def tracks(self) -> DataFrame:
        """The track name of each race."""
        calendar = self.calendar.filter(f"season >= {FIRST_SEASON}")
        return materialize(
            pair_races_with_tracks(calendar, self.tables["named_results"]).select(
                "race_id", "track"
            )
        )

    @_locked_cached_property
    def weather(self) -> DataFrame:
        """The rain and sun flags of each race."""
        return materialize(race_weather(self.tables).select("race_id", *WEATHER_FLAGS))

    def materialize_with(self, df: DataFrame, *dimension_names: str) -> DataFrame:
        """Materialise ``df`` while concurrently building the named dimensions for downstream joins."""
        builders = (partial(getattr, self, name) for name in dimension_names)
        return run_concurrently(self.spark, lambda: materialize(df), *builders)[0]

    def entrants(self, sheets: DataFrame) -> DataFrame:
        """Return the ``driver_id`` and roster ``team`` for each distinct ``ENTRANT_KEY`` in the sheets.

        Resolving each name once per season lets callers add both columns with one join instead of three.
        """
        return self._with_entrant(sheets.select(*ENTRANT_KEY).distinct())

    def identify(
        self,
        lines: DataFrame,
        races: DataFrame,
        race_key: Sequence[str],
        weather: DataFrame | None = None,
    ) -> DataFrame:
        """Join race, entrant and optional ``weather`` columns to materialised, numbered lines in one shuffle."""
        block_key = F.xxhash64(*SEASON_KEY, F.expr(f"row_ord div {_BLOCK_LINES}"))
        races = with_weather(races, weather)
        return lookup_by_block(
            lines, block_key, (races, race_key), (self._with_entrant, ENTRANT_KEY)
        )

    def _with_entrant(self, entrant_keys: DataFrame) -> DataFrame:
        return with_roster_team(self.drivers.resolve(entrant_keys), self.teams).select(
            *entrant_keys.columns, "driver_id", "team"
        )
