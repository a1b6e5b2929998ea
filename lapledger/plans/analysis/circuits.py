"""Position changes and weather impact by circuit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.plans.features.entries import select_race_columns, race_entries
from lapledger.plans.weather.flags import race_weather
from lapledger.sources.tables import SourceFolder


def places_gained() -> Column:
    """Return grid minus finishing position; null for a pit-lane start, an unknown grid or an unclassified car."""
    return F.when(F.col("grid") > 0, F.col("grid") - F.col("finish_pos"))


def circuit_overtaking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate grid-to-finish position changes of classified cars per circuit."""
    # Unlike corr, this returns null instead of raising an error when the grid or finishing position is constant.
    correlation = F.try_divide(
        F.covar_pop("grid", "finish_pos"),
        F.stddev_pop("grid") * F.stddev_pop("finish_pos"),
    )
    return (
        race_entries(SourceFolder(spark, source_dir))
        .withColumn("gain", places_gained())
        .filter(all_not_null("gain"))
        .groupBy("circuit_id")
        .agg(
            F.count_distinct("race_id").alias("race_count"),
            F.count("*").alias("entry_count"),
            F.avg(F.abs("gain")).alias("avg_places_changed"),
            F.avg((F.col("gain") > 0).cast("int")).alias("gainer_share"),
            correlation.alias("grid_finish_corr"),
        )
    )


def weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare retirements and position changes across dry, mixed and wet races at each circuit."""
    tables = SourceFolder(spark, source_dir)
    conditions = (
        F.when(F.col("rain") == 0, "dry")
        .when(F.col("sunny") == 1, "mixed")
        .when(F.col("sunny") == 0, "wet")
        .otherwise("unknown")
    )
    races = select_race_columns(tables).join(
        race_weather(tables).select("race_id", conditions.alias("conditions")),
        "race_id",
    )
    return (
        race_entries(tables, races)
        .groupBy("circuit_id", "conditions")
        .agg(
            F.count_distinct("race_id").alias("race_count"),
            F.count("*").alias("entry_count"),
            F.avg(F.isnull("finish_pos").cast("int")).alias("unclassified_rate"),
            F.avg(F.abs(places_gained())).alias("avg_places_changed"),
        )
    )
