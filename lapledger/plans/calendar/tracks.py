"""Map calendar races to the track names in the named source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import ascii_key, strip_phrase
from lapledger.operators.joins import count_keys_by_side, lookup, replace_aliases
from lapledger.operators.sequence import find_first_occurrences, number_rows
from lapledger.plans.calendar.ordering import with_season_ordinal
from lapledger.rules import FIRST_SEASON, RACE, SEASON_KEY
from lapledger.runtime import materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, Tables, filter_by_session


def pair_races_with_tracks(calendar: DataFrame, named_results: DataFrame) -> DataFrame:
    """Join the n-th race of each season, by ``season_ord``, to the n-th distinct ``track`` in its race sheet.

    If ``race_count`` and ``track_count`` differ (e.g. a track hosts two races), matching by position is
    unreliable: ``counts_agree`` is false and ``track`` is null for the whole season.
    """
    tracks = materialize(
        find_first_occurrences(
            filter_by_session(named_results, RACE), SEASON_KEY, "line_no", "track"
        )
    )
    season_counts = count_keys_by_side(
        SEASON_KEY, race_count=calendar, track_count=tracks
    )
    numbered_tracks = number_rows(tracks, SEASON_KEY, "line_no", "season_ord").drop(
        "line_no"
    )
    paired = lookup(
        lookup(calendar, season_counts, SEASON_KEY),
        numbered_tracks,
        [*SEASON_KEY, "season_ord"],
    )
    counts_agree = F.col("race_count") == F.col("track_count")
    return paired.withColumns(
        {"counts_agree": counts_agree, "track": F.when(counts_agree, F.col("track"))}
    )


def map_races_to_tracks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each race id to its track name, and report seasons whose race and track counts differ."""
    tables = SourceFolder(spark, source_dir)
    races = (
        tables["races"]
        .filter(F.col("season") >= FIRST_SEASON)
        .select("race_id", *SEASON_KEY, "round_no")
    )
    paired = materialize(
        pair_races_with_tracks(with_season_ordinal(races), tables["named_results"])
    )
    count_mismatches = paired.filter(
        ~F.col("counts_agree") & (F.col("season_ord") == 0)
    )
    OutputFolder(spark, output_dir).report(
        uneven_track_lists=count_mismatches.select(
            *SEASON_KEY, "race_count", "track_count"
        )
    )
    return paired.select("race_id", *SEASON_KEY, "season_ord", "counts_agree", "track")


def find_mismatched_labels(tables: Tables) -> DataFrame:
    """Return the paired races whose ``race_label`` and ``track_label`` differ.

    ``track_key`` holds the track label before alias resolution.
    """
    calendar = with_season_ordinal(
        tables["races"].select("race_id", *SEASON_KEY, "round_no", "race_name")
    )
    match_keys = {
        "race_label": ascii_key(strip_phrase("race_name", "grand prix")),
        "track_key": ascii_key("track"),
    }
    paired = pair_races_with_tracks(calendar, tables["named_results"]).filter(
        "counts_agree"
    )
    labels = paired.withColumns(match_keys).withColumn(
        "track_label", F.col("track_key")
    )
    aliases = tables["track_aliases"].select("track_key", "race_key")
    for label_column in ("race_label", "track_label"):
        labels = replace_aliases(labels, label_column, aliases)
    return labels.filter(F.col("race_label") != F.col("track_label"))


def track_name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the races whose name differs from their paired track's name.

    A mismatch after normalisation and alias resolution means that an alias is missing, or that the two
    sources list the season's races in different orders.
    """
    mismatched = find_mismatched_labels(SourceFolder(spark, source_dir))
    return mismatched.select("race_id", *SEASON_KEY, "race_label", "track_label")
