"""Resolve driver names in the named source to driver ids in the keyed source."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.text import ascii_key, folded_key, full_name, light_key
from lapledger.operators.conform import union_by_name
from lapledger.operators.dedupe import latest
from lapledger.operators.fuzzy import find_fuzzy_matches
from lapledger.operators.joins import lookup
from lapledger.rules import LINE_KEY
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import (
    SourceFolder,
    Tables,
    get_corrections,
    deduplicate_sheet_lines,
)

NameKey = Callable[[Column | str], Column]


def group_drivers_by_key(
    drivers: DataFrame, key_func: NameKey = ascii_key
) -> DataFrame:
    """Return the driver count (``namesakes``) and minimum driver id (``lowest_id``) per non-empty ``name_key``."""
    return (
        drivers.select("driver_id", key_func(full_name()).alias("name_key"))
        .filter(F.col("name_key") != "")
        .groupBy("name_key")
        .agg(F.count("*").alias("namesakes"), F.min("driver_id").alias("lowest_id"))
    )


def match_names(
    df: DataFrame, drivers_by_key: DataFrame, key_func: NameKey = ascii_key
) -> DataFrame:
    """Add ``name_key``, ``namesakes`` and ``driver_id``, which is null unless exactly one driver matches the key."""
    matched = lookup(
        df.withColumn("name_key", key_func("driver_name")), drivers_by_key, ["name_key"]
    )
    return matched.withColumn(
        "driver_id", F.when(F.col("namesakes") == 1, F.col("lowest_id"))
    ).drop("lowest_id")


@dataclass(frozen=True)
class DriverIndex:
    """Lookup of known drivers by name key, with manual overrides for unresolved names."""

    by_key: DataFrame
    overrides: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> DriverIndex:
        corrections = get_corrections(
            tables, "driver_id", "driver_name", "driver_id"
        ).select(
            "correction_id",
            light_key("driver_name").alias("spelling"),
            F.col("driver_id").alias("override_id"),
        )
        overrides = latest(corrections, ["spelling"], "correction_id").drop(
            "correction_id"
        )
        return cls(group_drivers_by_key(tables["drivers"]), overrides)

    def materialized(self) -> DriverIndex:
        """Return a materialized copy of the index, to avoid recomputing it when resolving multiple tables."""
        tasks = (partial(materialize, df) for df in (self.by_key, self.overrides))
        return DriverIndex(*run_concurrently(self.by_key.sparkSession, *tasks))

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add ``name_key``, ``driver_id`` and ``match_kind`` to a DataFrame with a ``driver_name`` column.

        Overrides apply only when there is no unique name match. Ambiguous names stay unresolved unless
        overridden, and never cause join fan-out.
        """
        matched = match_names(
            df.withColumn("spelling", light_key("driver_name")), self.by_key
        )
        match_kind = (
            F.when(F.col("driver_id").isNotNull(), "name")
            .when(F.col("override_id").isNotNull(), "correction")
            .when(F.col("namesakes") > 1, "ambiguous")
            .otherwise("unmatched")
        )
        return (
            lookup(matched, self.overrides, ["spelling"])
            .withColumns(
                {
                    "match_kind": match_kind,
                    "driver_id": F.coalesce("driver_id", "override_id"),
                }
            )
            .drop("spelling", "namesakes", "override_id")
        )

    def resolve_by_spelling(self, df: DataFrame, source: DataFrame) -> DataFrame:
        """Like :meth:`resolve` for a ``df`` derived from ``source``, but normalize each distinct name only once."""
        return lookup(
            df,
            self.resolve(source.select("driver_name").distinct()),
            ["driver_name"],
            match_nulls=True,
        )


def resolve_driver_ids(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the driver id for each result line, and report ambiguous or unmatched names."""
    tables = SourceFolder(spark, source_dir)
    named_results = tables["named_results"]
    resolved = DriverIndex.of(tables).resolve_by_spelling(
        deduplicate_sheet_lines(named_results, "driver_name"), named_results
    )
    resolved = materialize(
        resolved.select(*LINE_KEY, "driver_name", "driver_id", "match_kind")
    )
    unresolved = resolved.filter(F.col("driver_id").isNull()).groupBy(
        "driver_name", "match_kind"
    )
    OutputFolder(spark, output_dir).report(
        unresolved_names=unresolved.agg(F.count("*").alias("line_count"))
    )
    return resolved


def normalize_driver_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct driver name in the named source with its three normalized match keys."""
    driver_names = _get_distinct_driver_names(
        SourceFolder(spark, source_dir),
        "named_results",
        "named_qualifying",
        "season_drivers",
    )
    return driver_names.select(
        "driver_name",
        light_key("driver_name").alias("light_key"),
        folded_key("driver_name").alias("folded_key"),
        ascii_key("driver_name").alias("ascii_key"),
    )


def suggest_driver_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest the closest driver within an edit distance of two for each unmatched name key.

    Existing overrides are ignored, so the output can also be used to audit them.
    """
    tables = SourceFolder(spark, source_dir)
    candidates = materialize(group_drivers_by_key(tables["drivers"]))
    name_keys = _get_distinct_driver_names(
        tables, "named_results", "season_drivers"
    ).select(ascii_key("driver_name").alias("name_key"))
    unmatched = materialize(
        name_keys.filter(F.col("name_key") != "")
        .distinct()
        .join(candidates, "name_key", "left_anti")
    )
    candidates = candidates.withColumnRenamed("name_key", "candidate")
    best_matches = (
        lookup(
            find_fuzzy_matches(unmatched, "name_key", candidates, "candidate"),
            candidates,
            ["candidate"],
            "inner",
        )
        .groupBy("name_key")
        .agg(
            F.min_by("lowest_id", F.struct("edit_distance", "lowest_id")).alias(
                "driver_id"
            ),
            F.min("edit_distance").alias("edit_distance"),
            F.sum("namesakes").alias("candidate_count"),
        )
    )
    return unmatched.join(best_matches, "name_key", "left").fillna(
        {"candidate_count": 0}
    )


def _get_distinct_driver_names(tables: Tables, *table_names: str) -> DataFrame:
    return (
        union_by_name(*(tables[name].select("driver_name") for name in table_names))
        .filter(all_not_null("driver_name"))
        .distinct()
    )
