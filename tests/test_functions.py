"""Tests for scalar column functions. The names and deliberately malformed strings are synthetic."""

import csv
import io
import random
import unicodedata

import pytest

from lapledger.functions.csv_fields import field_values
from lapledger.functions.lap_times import (
    is_suspect_time,
    parse_lap_seconds,
    participation_flag,
)
from lapledger.functions.numbers import decimal_number, position_from_text, whole_number
from lapledger.functions.outcomes import decode_outcome
from lapledger.functions.text import (
    ascii_key,
    folded_key,
    full_name,
    light_key,
    strip_phrase,
)
from tests.support import evaluate_column_function, rows_of, settings, table


def test_name_key_normalization(spark):
    cases = {
        " Zoë Müller\t": ("zoë müller", "zoe muller", "zoe muller"),
        "\N{NO-BREAK SPACE}Søren  Straße": (
            "søren  straße",
            "søren  straße",
            "sren  strae",
        ),
        "ﬁn\N{NO-BREAK SPACE}Ng": ("ﬁn\N{NO-BREAK SPACE}ng", "fin ng", "fin ng"),
        "Zoe\N{COMBINING DIAERESIS}": ("zoe\N{COMBINING DIAERESIS}", "zoe", "zoe"),
        "李": ("李", "李", ""),
        " ": ("", "", ""),
        None: (None, None, None),
    }
    assert (
        evaluate_column_function(
            spark,
            lambda name: {fn: fn(name) for fn in (light_key, folded_key, ascii_key)},
            cases,
        )
        == cases
    )


def test_name_keys_match_nfkd_normalization_across_scripts(spark):
    chars = (chr(code_point) for code_point in range(0x20, 0x1F000))
    names = [
        f"a{char}b"
        for char in chars
        if unicodedata.decomposition(char) or unicodedata.combining(char)
    ]

    def get_expected_keys(name):
        decomposed = unicodedata.normalize("NFKD", name.lower())
        folded = "".join(char for char in decomposed if not unicodedata.combining(char))
        return folded, decomposed.encode("ascii", "ignore").decode()

    actual = evaluate_column_function(
        spark,
        lambda name: {"folded": folded_key(name), "ascii": ascii_key(name)},
        names,
    )
    assert actual == {name: get_expected_keys(name) for name in names}


def test_full_name_is_null_when_forename_is_null(spark):
    names_df = table(
        spark, "forename string, surname string", [("Ada", "Quill"), (None, "Quill")]
    )
    assert rows_of(names_df.select(full_name())) == [(None,), ("Ada Quill",)]


def test_strip_phrase_is_literal_and_case_insensitive(spark):
    cases = {"Alder G.P. ": "Alder", "g.p. of G.P.": "of", "GxPx": "GxPx", None: None}
    assert (
        evaluate_column_function(spark, lambda text: strip_phrase(text, "g.p."), cases)
        == cases
    )


def test_parses_integers(spark):
    cases = {"12": 12, "12.0": 12, " 3\t": 3, "-4": -4, "007": 7}
    cases |= dict.fromkeys(["12.5", "1d", "1e2", "NaN", "", "٣", "99999999999", None])
    assert evaluate_column_function(spark, whole_number, cases) == cases


def test_parses_decimal_numbers(spark):
    cases = {"12": 12.0, "0.5": 0.5, ".5": 0.5, "-1e2": -100.0} | dict.fromkeys(
        ["1d", "Infinity", "1,5", ".", None]
    )
    assert evaluate_column_function(spark, decimal_number, cases) == cases


def test_unclassified_cars_rank_last(spark):
    cases = {"3": 3, "3.0": 3, "NC": 21, "DQ": 21, "NaN": 21, None: 21}
    assert evaluate_column_function(spark, position_from_text, cases) == cases


def test_decodes_outcomes(spark):
    cases = {
        "1:25:27.325": (1, 0, 0, 0.0),
        "+1:08.213": (1, 0, 0, 0.0),
        "+20.886": (1, 0, 0, 20.886),
        " +5.478S\t": (1, 0, 0, 5.478),
        "+1 lap": (1, 0, 1, None),
        "+12 LAPS": (1, 0, 12, None),
        "+ lap": (1, 0, None, None),
        "+99999999999 laps": (1, 0, None, None),
        "+1.2.3": (1, 0, 0, None),
        "+": (1, 0, 0, None),
        "x" * 50_000 + " 2 laps": (1, 0, 2, None),
    }
    cases |= dict.fromkeys(
        ["DNF", "dns", "Retired", "Gearbox", "7.5", "\\N", "", None], (0, 1, None, None)
    )
    assert evaluate_column_function(spark, decode_outcome, cases) == cases


def test_parses_minute_gaps_when_enabled(spark):
    cases = {
        "+1:08.25": 68.25,
        "+2:01s": 121.0,
        "1:08.25": 0.0,
        "+1:02:03": 0.0,
        "+8.25": 8.25,
        "DNF": None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda text: decode_outcome(text, minute_gaps=True)["time_gap_sec"],
            cases,
        )
        == cases
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_and_flags_lap_times(spark, ansi):
    cases = {
        "1:42.500": (102.5, 102.5, False, 1),
        " 1:02:03.5\t": (3723.5, 3723.5, False, 1),
        "1:35041": (35101.0, None, True, 1),
        "1:11:796": (5056.0, None, True, 1),
    }
    cases |= dict.fromkeys(
        ["DNF", "59.9", "1:11.0.19", "1:", "1:2:3:4", "1:2d"], (None, None, False, 1)
    )
    cases |= dict.fromkeys(["", "\\N", None], (None, None, False, 0))

    def build_columns(text):
        return dict(
            enumerate(
                [
                    parse_lap_seconds(text),
                    parse_lap_seconds(text, True),
                    is_suspect_time(text),
                    participation_flag(text),
                ]
            )
        )

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(spark, build_columns, cases) == cases


def test_field_values_round_trips_csv_writer_output(spark):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('a,", é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(["", 'a long, "quoted" note ' * 20_000, ""])
    cases = {}
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(record)
        cases[buffer.getvalue()] = record
    assert evaluate_column_function(spark, field_values, cases) == cases
