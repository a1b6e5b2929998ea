"""Test data builder for the source tables. All names and results in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.sources.tables import SOURCE_SCHEMAS

RESULT_HEADER = "Track,Position,No,Driver,Team,Starting Grid,Laps,Time/Retired,Points"
VENUE = {"lat": 1.5, "lng": 2.5}


def make_driver_name(driver_id: int) -> str:
    return f"Zoë Number{driver_id}"


def make_race_id(series_id: int, season: int, round_no: int) -> int:
    """Return an id that decreases with the round, so tests catch sorting by id instead of round."""
    return series_id * 1_000_000 + season * 100 + 50 - round_no


def make_result_csv(track: str, cars: int = 20) -> str:
    lines = (
        f"{track},{car},{car},{make_driver_name(car)},Entered,{car},50,+{car}.5,0"
        for car in range(1, cars + 1)
    )
    return "\n".join([RESULT_HEADER, *lines])


def make_weather_json(
    precipitation: dict[int, float | None] | None = None, cloudcover: float | None = 90
) -> str:
    """Build one day of hourly weather JSON, with zero precipitation except in the given hours."""
    hourly = {
        "time": [f"2024-05-01T{hour:02d}:00" for hour in range(24)],
        "precipitation": [(precipitation or {}).get(hour, 0.0) for hour in range(24)],
        "cloudcover": [cloudcover] * 24,
    }
    return json.dumps({"hourly": hourly})


class League:
    """Buffers records and writes them to a source folder; each ``save`` appends one file per table with new records."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.pending: dict[str, list[dict]] = defaultdict(list)
        self._last_ids: dict[str, int] = defaultdict(int)

    def add(self, table: str, **values) -> dict:
        """Add a record, assigning an auto-incrementing row id if none is given."""
        first_column = SOURCE_SCHEMAS[table].split()[0]
        if first_column in (
            "result_id",
            "qualify_id",
            "correction_id",
            "payload_id",
            "file_id",
        ):
            self._last_ids[table] += 1
            values.setdefault(first_column, self._last_ids[table])
        self.pending[table].append(values)
        return values

    def add_drivers(self) -> None:
        for driver_id in range(1, 21):
            self.add(
                "drivers",
                driver_id=driver_id,
                driver_ref="ref",
                forename="Zoe",
                surname=f"Number{driver_id}",
            )

    def add_race(
        self,
        series_id: int,
        season: int,
        round_no: int,
        track: str = "Alder",
        **overrides,
    ) -> int:
        defaults = {
            "race_id": make_race_id(series_id, season, round_no),
            "series_id": series_id,
            "season": season,
            "round_no": round_no,
            "circuit_id": len(track),
            "race_name": f"{track} Grand Prix",
            "race_date": date(season, 5, round_no),
            "start_time": "13:10:00",
        }
        return self.add("races", **defaults | overrides)["race_id"]

    def add_result(
        self, race_id: int, driver_id: int, finish_pos: int | None, **overrides
    ) -> dict:
        defaults = {
            "session_type": "race",
            "constructor_id": (driver_id + 1) // 2,
            "grid": driver_id,
            "position_text": str(finish_pos or "R"),
            "position_order": finish_pos or 20,
            "points": 1.0,
        }
        return self.add(
            "keyed_results",
            race_id=race_id,
            driver_id=driver_id,
            finish_pos=finish_pos,
            **defaults | overrides,
        )

    def add_line(self, line_no: int, table: str = "named_results", **overrides) -> dict:
        defaults = {
            "series_id": 1,
            "season": 2024,
            "session_type": "race",
            "published_at": datetime(2024, 5, 1, 23, 30),
        }
        return self.add(table, line_no=line_no, **defaults | overrides)

    def add_season(
        self,
        series_id: int,
        season: int,
        tracks: Sequence[str] = ("Alder", "Birchwood"),
    ) -> None:
        """Add a valid season to both sources, in which driver n always qualifies, starts and finishes n-th."""
        season_key = {"series_id": series_id, "season": season}
        for car in range(1, 21):
            self.add(
                "season_drivers",
                **season_key,
                line_no=car,
                driver_name=make_driver_name(car),
                team=f"Team {(car + 1) // 2}",
            )
        for round_no, track in enumerate(tracks, start=1):
            race_id = self.add_race(series_id, season, round_no, track)
            for car in range(1, 21):
                line = {
                    **season_key,
                    "track": track,
                    "position_text": str(car),
                    "driver_name": make_driver_name(car),
                }
                self.add_line(
                    round_no * 100 + car,
                    **line,
                    team="Entered",
                    grid=car,
                    outcome=f"+{car}.5",
                )
                self.add_line(
                    round_no * 100 + car,
                    "named_qualifying",
                    **line,
                    q1=f"1:{20 + car}.0",
                )
                self.add_result(race_id, car, car)
                self.add(
                    "keyed_qualifying",
                    race_id=race_id,
                    driver_id=car,
                    constructor_id=1,
                    quali_pos=car,
                )

    def add_file(self, csv_text: str | None, day: int = 1, **overrides) -> int:
        defaults = {
            "series_id": 1,
            "file_kind": "results",
            "session_type": "race",
            "file_name": "League_2024season_results.csv",
            "modified_at": datetime(2024, 12, day),
        }
        return self.add("season_files", csv_text=csv_text, **defaults | overrides)[
            "file_id"
        ]

    def add_venue(self, track: str = "Alder") -> None:
        self.add("venues", race_name=f"{track} Grand Prix", circuit_id=1, **VENUE)

    def add_payload(
        self, response: str | None, day: int = 1, fetched_day: int = 1, **overrides
    ) -> int:
        defaults = {
            "obs_date": date(2024, 5, day),
            "fetched_at": datetime(2024, 6, fetched_day),
            "http_status": 200,
        }
        return self.add(
            "weather_payloads", response=response, **VENUE | defaults | overrides
        )["payload_id"]

    def change(self, table: str, updates: dict, **filters) -> None:
        """Update the pending records that match all the filters."""
        for record in self.pending[table]:
            if filters.items() <= record.items():
                record.update(updates)

    def remove(self, table: str, **filters) -> None:
        """Remove the pending records that match all the filters."""
        self.pending[table] = [
            record
            for record in self.pending[table]
            if not filters.items() <= record.items()
        ]

    def save(self) -> str:
        for table, schema_ddl in SOURCE_SCHEMAS.items():
            path = self.folder / f"{table}.parquet"
            if self.pending[table] or not path.exists():
                path.mkdir(parents=True, exist_ok=True)
                arrow_table = pyarrow.Table.from_pylist(
                    self.pending.pop(table),
                    to_arrow_schema(StructType.fromDDL(schema_ddl)),
                )
                # A running stream must not see the file before it is complete.
                pyarrow.parquet.write_table(arrow_table, path / "_unfinished")
                (path / "_unfinished").rename(path / f"{uuid.uuid4().hex}.parquet")
        return str(self.folder)
