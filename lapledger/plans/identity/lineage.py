"""Track team lineage across name changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.text import ascii_key
from lapledger.operators.components import connected_components
from lapledger.operators.joins import lookup
from lapledger.rules import SEASON_KEY
from lapledger.runtime import materialize
from lapledger.sources.tables import SourceFolder

_LINEUP_KEY = [*SEASON_KEY, "team"]
_DRIVER_KEY = [*SEASON_KEY, "name_key"]

# Driver names listed for more teams than this in one season (e.g. placeholders) are treated as common.
_MAX_RARE_NAME_LISTINGS = 4


def team_name_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each team's historical names into a lineage labeled with the earliest name.

    A single driver changing teams is a transfer. Two or more drivers moving together between consecutive
    seasons are treated as a team rename. Renames are resolved transitively, with no limit on chain length.
    """
    season_drivers = SourceFolder(spark, source_dir)["season_drivers"].filter(
        all_not_null("team")
    )
    roster = season_drivers.select(
        *_LINEUP_KEY, ascii_key("driver_name").alias("name_key")
    ).filter(F.col("name_key") != "")
    edges = find_team_rename_links(materialize(roster.distinct())).select(
        F.struct("series_id", "team").alias("before"),
        F.struct("series_id", F.col("next_team").alias("team")).alias("after"),
    )
    roots = connected_components(edges).select(
        "node.*", F.col("root.team").alias("root")
    )
    team_names = (
        season_drivers.groupBy("series_id", "team")
        .agg(F.min("season").alias("first_season"))
        .join(roots, ["series_id", "team"], "left")
        .withColumn("root", F.coalesce("root", "team"))
    )
    lineages = team_names.groupBy("series_id", "root").agg(
        F.min_by("team", F.struct("first_season", "team")).alias("lineage"),
        F.count("*").alias("lineage_size"),
    )
    return lookup(team_names, lineages, ["series_id", "root"]).drop("root")


def find_team_rename_links(roster: DataFrame) -> DataFrame:
    """Return (``team``, ``next_team``) edges connecting teams that share at least two drivers in consecutive seasons.

    Teams are joined pairwise only on rare driver names, so the edge count grows linearly with the roster size.
    """
    next_roster = roster.withColumn("season", F.col("season") - 1).withColumnRenamed(
        "team", "next_team"
    )
    name_flags = next_roster.groupBy(*_DRIVER_KEY).agg(
        (F.count("*") > _MAX_RARE_NAME_LISTINGS).alias("is_common")
    )
    returning_drivers = materialize(lookup(roster, name_flags, _DRIVER_KEY, "inner"))
    common_current = returning_drivers.filter("is_common")
    common_next = lookup(
        next_roster, name_flags.filter("is_common"), _DRIVER_KEY, "left_semi"
    )

    pair_key = [*_LINEUP_KEY, "next_team"]
    rare_matches = (
        returning_drivers.filter("NOT is_common")
        .join(next_roster, _DRIVER_KEY)
        .filter("team != next_team")
        .select(*pair_key)
    )
    common_matches = (
        rare_matches.distinct()
        .join(common_current, _LINEUP_KEY)
        .join(common_next, [*_DRIVER_KEY, "next_team"])
    )
    edges = (
        rare_matches.union(common_matches.select(*pair_key))
        .groupBy(*pair_key)
        .count()
        .filter("count >= 2")
    )
    return edges.select(*pair_key).unionByName(
        _link_teams_via_hubs(common_current, common_next)
    )


def _link_teams_via_hubs(roster: DataFrame, next_roster: DataFrame) -> DataFrame:
    """Link teams that share two common driver names to one hub team, connecting them without pairwise edges."""

    def build_name_pairs(df: DataFrame, team_col: str) -> DataFrame:
        first, second = (
            df.select(*SEASON_KEY, team_col, F.col("name_key").alias(name))
            for name in ("first", "second")
        )
        pairs = first.join(second, [*SEASON_KEY, team_col]).filter("first < second")
        return pairs.withColumnRenamed(team_col, "team").withColumn(
            "is_next", F.lit(team_col == "next_team")
        )

    hub_key = [*SEASON_KEY, "first", "second"]
    name_pairs = build_name_pairs(roster, "team").unionByName(
        build_name_pairs(next_roster, "next_team")
    )
    in_both_seasons = F.bool_or("is_next") & ~F.bool_and("is_next")
    hubs = name_pairs.groupBy(*hub_key).agg(
        F.when(in_both_seasons, F.min("team")).alias("next_team")
    )
    return (
        lookup(name_pairs, hubs, hub_key, "inner")
        .filter("team != next_team")
        .select(*_LINEUP_KEY, "next_team")
    )
