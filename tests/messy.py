"""Generate a messy copy of the sample tables. All corrupted values are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow
import pyarrow.parquet

from lapledger.sources.tables import SOURCE_SCHEMAS

_NAMES = [None, "", " ", "\t", "李 明", "Ø", "two\nlines", 'a "quote"', "Double  Space"]
_POSITIONS = [
    None,
    "",
    " 3 ",
    "3.0",
    "3.5",
    "03",
    "1",
    "1\n",
    "NaN",
    "1d",
    "99999999999",
]
_OUTCOMES = [
    None,
    "",
    "+",
    "+1:2s",
    "+99999999999 laps",
    "LAP",
    "+.5",
    "+5.",
    "1:",
    '"',
    "\\",
    "a\rb",
    "+5\n",
]
_LAP_TIMES = dict.fromkeys(
    ("q1", "q2", "q3"),
    [None, "", "\\N", "1:", ":1", "1:2:3:4", "1:60", "01:02.5", "1:2\n"],
)
_ENTRANT = {"driver_name": _NAMES, "team": [None, "", " ", "é"]}
_EDGE_CASE_VALUES = {
    "races": {
        "start_time": [None, "", "23:30:00", "24:00:00", "7", "x:00", "0:00"],
        "round_no": [-1, 0, 1, 2],
    },
    "drivers": {"forename": [None, "", " "], "driver_code": [None]},
    "keyed_results": {
        "grid": [None, 0, -1, 99],
        "finish_pos": [None, 0, 1, 25],
        "position_order": [0, 1],
        "points": [0.1, 0.2, 0.3],
        "time_text": [None, "", "+1 Lap"],
        "race_id": [-7],
    },
    "keyed_qualifying": {
        "quali_pos": [None, 0, 1, 30],
        "driver_id": [-7],
        **_LAP_TIMES,
    },
    "named_results": {
        **_ENTRANT,
        "position_text": _POSITIONS,
        "outcome": _OUTCOMES,
        "grid": [None, 0],
    },
    "named_qualifying": {**_ENTRANT, "position_text": _POSITIONS, **_LAP_TIMES},
    "season_drivers": _ENTRANT,
    "tyre_stints": {
        "stint_no": [0, 2, 99],
        "first_lap": [None, 0],
        "compound": [None, "ULTRA"],
    },
    "corrections": dict.fromkeys(
        ("driver_name", "driver_id", "line_no", "qualify_id", "result_id"), [None]
    ),
}
_CORRUPTIONS = {
    "response": [
        lambda text: text[: len(text) // 2],
        lambda text: text[:-1],
        lambda text: text + " x",
        lambda text: text + text,
        lambda text: text.replace('"', "'"),
        lambda text: text.replace("T14:00", "T1"),
        lambda text: text.replace('"time":[', '"time":[null,'),
        lambda text: text.replace('"cloudcover":[', '"cloudcover":[1,"x",'),
    ],
    "csv_text": [
        lambda text: "\n\r\n" + text,
        lambda text: text + "   \n,\n",
        lambda text: text.rstrip(),
        lambda text: text.replace(",1,", ',"1.5",'),
        lambda text: text.replace(",2,", ", 2 ,"),
        lambda text: text.replace("Team", "Track", 1),
    ],
}
_TABLES_WITH_DUPLICATES = ("named_results", "named_qualifying", "season_drivers")


def write_messy_copy(source: Path, target: Path, seed: int = 1) -> None:
    """Copy the tables in random row order, injecting edge-case values, malformed payloads and duplicate rows."""
    rng = random.Random(seed)
    for name in SOURCE_SCHEMAS:
        original = pyarrow.parquet.read_table(source / f"{name}.parquet")
        records = list(
            {tuple(record.values()): record for record in original.to_pylist()}.values()
        )
        for record in records:
            for column, values in _EDGE_CASE_VALUES.get(name, {}).items():
                if rng.random() < 0.05:
                    record[column] = rng.choice(values)
            for column, corruptions in _CORRUPTIONS.items():
                if record.get(column) and rng.random() < 0.4:
                    record[column] = rng.choice(corruptions)(record[column])
        if name in _TABLES_WITH_DUPLICATES:
            records += rng.choices(records, k=len(records) // 10) + records[:1] * (
                len(records) // 2
            )
        rng.shuffle(records)
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(records, original.schema),
            target / f"{name}.parquet",
        )
