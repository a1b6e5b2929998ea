"""Fit Bradley-Terry strengths from finishing orders without materialising the pairwise comparisons.

Each pair of cars with different positions in a race is one comparison (counted in ``duels``). Win and
comparison counts are derived from ranks. Expected wins depend on the opponents' strengths, which are
quantised to a fine logarithmic grid, so a field of any size is represented exactly by a histogram no
larger than the grid. A large field's histogram is cross-joined with itself in tiles, across many tasks.
A field that fits in one tile needs no histogram: its cars are collected into one row and compared there.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.sequence import with_preceding_totals
from lapledger.runtime import iteration_store, materialize, hash_repartition

# Strength is exp(level / _LEVELS_PER_UNIT) for an integer level, bounded so that it and its inverse fit in a double.
_LEVELS_PER_UNIT = 512
_MAX_LEVEL = int(-math.log(sys.float_info.min)) * _LEVELS_PER_UNIT
_TILE_LEVELS = 256
# A driver's finishes within a chunk of this many race ids are shuffled as a single row.
_RACES_PER_CHUNK = 256

# Maximum change in log-strength per iteration.
_MAX_STEP_SIZE = 2.0


def fit_bradley_terry(
    finishes: DataFrame, tolerance: float = 0.009, max_iterations: int = 2_000
) -> DataFrame:
    """Fit a strength per ``driver_id`` from rows of ``race_id``, ``driver_id`` and a non-null ``finish_pos``.

    A driver of strength s beats one of strength t with probability s / (s + t). A prior of one win and
    one loss against strength 1 keeps the strengths of unbeaten drivers finite. The fit converges once
    each driver's expected wins are within the relative ``tolerance`` of their actual wins.
    """
    comparison_counts = materialize(_count_comparisons(finishes))
    in_large_field = F.col("duels") + F.col("tied") > _TILE_LEVELS
    finish_chunks = materialize(
        _collect_finishes_by_chunk(comparison_counts.filter(~in_large_field))
    )
    large_field_finishes = comparison_counts.filter(in_large_field)
    comparison_groups = (
        None
        if large_field_finishes.isEmpty()
        else materialize(_build_comparison_groups(large_field_finishes))
    )
    driver_totals = comparison_counts.groupBy("driver_id").agg(
        F.sum("duels").alias("duels"), F.sum("wins").alias("wins")
    )
    initial_level = _quantize_log_strength(_log_odds(F.col("wins") + 1))
    checkpoint = iteration_store(finishes.sparkSession)
    ratings = checkpoint(
        driver_totals.withColumns({"level": initial_level, "step": F.lit(0.0)})
    )
    exceeds_tolerance = F.abs(F.col("expected") / (F.col("wins") + 1) - 1) > tolerance
    for iteration in range(1, max_iterations + 1):
        evaluated = checkpoint(
            _with_expected_wins(ratings, finish_chunks, comparison_groups)
        )
        if evaluated.filter(exceeds_tolerance).isEmpty():
            strength = F.exp(F.col("level") / _LEVELS_PER_UNIT)
            return evaluated.select(
                "driver_id", "duels", "wins", strength.alias("strength")
            )
        ratings = _apply_newton_step(evaluated, iteration)
    raise RuntimeError(f"The ratings did not converge in {max_iterations} iterations")


def _apply_newton_step(ratings: DataFrame, iteration: int) -> DataFrame:
    """Take a Newton step on the log-odds of each driver's win rate, which is nearly linear in the level.

    All drivers are updated simultaneously, so two who are only compared with each other would oscillate.
    Momentum damps this. It increases over the iterations, as the remaining error propagates slowly along chains of drivers.
    """
    momentum = min(0.9, max(0.2, iteration / (iteration + 15)))
    expected = F.col("expected")
    num_comparisons = F.col("duels") + 2
    slope = (
        F.col("variance") * num_comparisons / (expected * (num_comparisons - expected))
    )
    newton_step = (_log_odds(F.col("wins") + 1) - _log_odds(expected)) / slope
    return (
        ratings.withColumn(
            "step", _clamp(newton_step + momentum * F.col("step"), _MAX_STEP_SIZE)
        )
        .withColumn(
            "level",
            _quantize_log_strength(F.col("level") / _LEVELS_PER_UNIT + F.col("step")),
        )
        .drop("expected", "variance")
    )


def _count_comparisons(finishes: DataFrame) -> DataFrame:
    """Return finishes with at least one comparison, adding ``duels``, ``wins`` and ``tied`` (cars in that position)."""
    positions = finishes.groupBy("race_id", "finish_pos").agg(
        F.count("*").alias("tied")
    )
    field_sizes = positions.groupBy("race_id").agg(F.sum("tied").alias("field"))
    positions = lookup(
        with_preceding_totals(
            positions, ["race_id"], "finish_pos", {"ahead": F.col("tied")}
        ),
        field_sizes,
        ["race_id"],
    )
    num_comparisons = F.col("field") - F.col("tied")
    positions = positions.withColumns(
        {"duels": num_comparisons, "wins": num_comparisons - F.col("ahead")}
    ).drop("field", "ahead")
    return lookup(
        finishes,
        positions.filter(F.col("duels") > 0),
        ["race_id", "finish_pos"],
        "inner",
    )


def _build_comparison_groups(finishes: DataFrame) -> DataFrame:
    """Assign each finish to its race's whole field (``sign`` 1) and any tie group (``sign`` -1), so ties cancel out."""
    whole_field = finishes.select(
        "driver_id", "race_id", F.lit(1).alias("sign"), F.lit(0).alias("finish_pos")
    )
    ties = finishes.filter(F.col("tied") > 1).select(
        "driver_id", "race_id", F.lit(-1).alias("sign"), "finish_pos"
    )
    return whole_field.unionByName(ties)


def _collect_finishes_by_chunk(finishes: DataFrame) -> DataFrame:
    """Collect each driver's finishes per chunk (``span``) into arrays of ``race`` offsets and ``finish_pos``."""
    finish = F.struct(
        (F.col("race_id") % _RACES_PER_CHUNK).cast("short").alias("race"), "finish_pos"
    )
    chunks = finishes.groupBy(
        "driver_id", F.expr(f"race_id div {_RACES_PER_CHUNK}").alias("span")
    )
    chunks = chunks.agg(F.sort_array(F.collect_list(finish)).alias("finishes"))
    return chunks.select("driver_id", "span", "finishes.race", "finishes.finish_pos")


def _with_expected_wins(
    ratings: DataFrame, finish_chunks: DataFrame, comparison_groups: DataFrame | None
) -> DataFrame:
    """Add the ``expected`` wins at the current levels and their ``variance``, including the prior."""
    levels = ratings.select("driver_id", "level")
    expected_wins = _expected_wins_small_fields(
        lookup(finish_chunks, levels, ["driver_id"], "inner")
    )
    if comparison_groups is not None:
        expected_wins = expected_wins.unionByName(
            _expected_wins_large_fields(
                lookup(comparison_groups, levels, ["driver_id"], "inner")
            )
        )
    prior_win_prob = _win_probability(F.col("level"))
    return (
        expected_wins.groupBy("driver_id")
        .agg(F.sum("expected").alias("expected"), F.sum("variance").alias("variance"))
        .join(ratings, "driver_id")
        .withColumn("expected", F.col("expected") + 2 * prior_win_prob)
        .withColumn(
            "variance", F.col("variance") + 2 * prior_win_prob * (1 - prior_win_prob)
        )
    )


def _expected_wins_small_fields(finish_chunks: DataFrame) -> DataFrame:
    finishes = hash_repartition(finish_chunks, "span").select(
        "span", "driver_id", "level", F.inline(F.arrays_zip("race", "finish_pos"))
    )
    races = finishes.groupBy("span", "race").agg(
        F.collect_list(F.struct("driver_id", "level", "finish_pos")).alias("all")
    )
    pairs = races.select("all", F.inline("all")).withColumn("rival", F.explode("all"))
    win_prob = _win_probability(F.col("level") - F.col("rival.level"))
    pairs = pairs.filter("finish_pos != rival.finish_pos").select(
        "driver_id", win_prob.alias("expected")
    )
    return pairs.withColumn("variance", F.col("expected") * (1 - F.col("expected")))


def _expected_wins_large_fields(driver_levels: DataFrame) -> DataFrame:
    group_cols = ["race_id", "sign", "finish_pos"]
    weight = F.col("sign") * (
        F.col("holders") - (F.col("rival_level") == F.col("level")).cast("int")
    )
    win_prob = F.col("chance")
    level_stats = (
        meeting_levels(driver_levels, group_cols, tiled=True)
        .withColumn("chance", _win_probability(F.col("level") - F.col("rival_level")))
        .groupBy(*group_cols, "level")
        .agg(
            F.sum(weight * win_prob).alias("expected"),
            F.sum(weight * win_prob * (1 - win_prob)).alias("variance"),
        )
    )
    return lookup(driver_levels, level_stats, [*group_cols, "level"], "inner").select(
        "driver_id", "expected", "variance"
    )


def meeting_levels(
    driver_levels: DataFrame, group: list[str], tiled: bool
) -> DataFrame:
    """Return every (``level``, ``rival_level``) pair per group, with the rival level's row count as ``holders``."""
    histograms = (
        driver_levels.groupBy(*group, F.col("level").alias("rival_level"))
        .agg(F.count("*").alias("holders"))
        .groupBy(*group)
        .agg(
            F.sort_array(F.collect_list(F.struct("rival_level", "holders"))).alias(
                "rivals"
            )
        )
        .withColumn("levels", F.col("rivals.rival_level"))
    )
    if tiled:
        for array_col in ("levels", "rivals"):
            tile_starts = F.explode(
                F.sequence(F.lit(1), F.size(array_col), F.lit(_TILE_LEVELS))
            )
            histograms = histograms.withColumn(f"{array_col}_from", tile_starts)
            histograms = histograms.withColumn(
                array_col, F.slice(array_col, F.col(f"{array_col}_from"), _TILE_LEVELS)
            )
            histograms = hash_repartition(
                histograms,
                *group,
                *(name for name in histograms.columns if name.endswith("_from")),
            )
    return histograms.withColumn("level", F.explode("levels")).select(
        *group, "level", F.inline("rivals")
    )


def _win_probability(level_diff: Column) -> Column:
    return 1 / (1 + F.exp(-level_diff / _LEVELS_PER_UNIT))


def _log_odds(wins: Column) -> Column:
    """Return the log-odds of ``wins`` out of a driver's comparisons, including the two from the prior."""
    return F.log(wins / (F.col("duels") + 2 - wins))


def _quantize_log_strength(log_strength: Column) -> Column:
    return _clamp(F.rint(log_strength * _LEVELS_PER_UNIT), _MAX_LEVEL).cast("int")


def _clamp(value: Column, bound: float) -> Column:
    return F.greatest(F.least(value, F.lit(bound)), F.lit(-bound))
