"""Racing constants and table keys shared across jobs."""

# The full field size, the minimum field size that passes validation, and the finishing position
# assigned to unclassified cars.
FIELD_SIZE = 20
MIN_FIELD_SIZE = 19
UNPLACED_POSITION = 21
PODIUM_PLACES = 3

# Form is the mean finishing position over this many races; it defaults to midfield when there is no history.
FORM_RACES = 5
DEFAULT_FORM = 10.0

# The standard tables start in FIRST_SEASON. Models are trained on the seasons before TEST_SEASON,
# evaluated on TEST_SEASON, and used to score NEW_SEASON.
FIRST_SEASON = 2019
TEST_SEASON = 2024
NEW_SEASON = 2025

# Values of session_type.
RACE = "race"
SPRINT = "sprint"

# Composite keys identifying, in order: a championship season, a season file (sheet) of the named
# source, a line in that file, a row in a standard table, and a driver's entry in a race.
SEASON_KEY = ("series_id", "season")
SHEET_KEY = (*SEASON_KEY, "session_type")
LINE_KEY = (*SHEET_KEY, "line_no")
ROW_KEY = (*SEASON_KEY, "row_ord")
ENTRY_KEY = ("race_id", "driver_id")
