"""Estimate driver, car and circuit effects on race results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.effects import fit_ridge_effects
from lapledger.plans.features.entries import race_entries
from lapledger.sources.tables import SourceFolder


def driver_car_circuit_effects(
    spark: SparkSession, source_dir: str, *, penalty: float = 10.0
) -> DataFrame:
    """Decompose finish positions into driver, constructor-season and driver-circuit effects, in places gained.

    Effects are fitted jointly, so constructor effects control for the drivers. The ridge ``penalty`` acts like that
    many average observations per effect, shrinking effects with few observations toward 0.
    """

    def build_effect_key(kind: str, subject_col: str, context: Column) -> Column:
        fields = {
            "effect_kind": F.lit(kind),
            "subject_id": F.col(subject_col),
            "context_id": context.cast("long"),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    factors = (
        build_effect_key("driver", "driver_id", F.lit(0)),
        build_effect_key("car", "constructor_id", F.col("season")),
        build_effect_key("circuit", "driver_id", F.col("circuit_id")),
    )
    effects = fit_ridge_effects(
        race_entries(SourceFolder(spark, source_dir)),
        factors,
        -F.col("finish_position"),
        penalty,
    )
    return effects.select(
        "effect.*",
        F.col("rows").alias("entry_count"),
        F.col("size").alias("places_gained"),
    )
