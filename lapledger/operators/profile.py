"""Table profiling and descriptive statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.text import NULL_MARKER
from lapledger.operators.joins import lookup
from lapledger.operators.ranking import with_row_numbers, with_preceding_sum
from lapledger.runtime import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(
    df: DataFrame, null_markers: Sequence[str] = (NULL_MARKER, "")
) -> DataFrame:
    """Return one row per column with its data type and null, non-null and null marker counts, in one scan."""

    def summarize_column(name: str, data_type: str) -> Column:
        is_marker = (
            df[name].isin(*null_markers) if data_type == "string" else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count(name).alias("non_null_count"),
            F.count_if(is_marker).alias("marker_count"),
        )

    summaries = F.array(
        *(summarize_column(name, data_type) for name, data_type in df.dtypes)
    )
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_nulls: bool = True
) -> DataFrame:
    """Count each value per column and rank from 1 by descending frequency, then by value with nulls last."""
    unpivoted = df.unpivot([], list(columns), "column_name", "column_value")
    if not keep_nulls:
        unpivoted = unpivoted.filter(all_not_null("column_value"))
    counts = materialize(
        unpivoted.groupBy("column_name", "column_value").agg(
            F.count("*").alias("row_count")
        )
    )
    order = [F.desc("row_count"), F.asc_nulls_last("column_value")]
    return with_row_numbers(counts, ["column_name"], start=1, count_rank=order)


def describe(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles per group.

    ``percentile`` would collect all distinct values of a group in one task's memory. Instead, this
    builds a histogram and uses its cumulative counts to find the value at any sorted index.
    """
    value, weight = F.col("_value"), F.col("_weight")
    histogram = materialize(
        df.filter(all_not_null(column))
        .groupBy(*group_cols, F.col(column).cast("double").alias("_value"))
        .agg(F.count("*").alias("_weight"))
    )
    group_stats = histogram.groupBy(*group_cols).agg(
        F.sum(weight).alias("value_count"),
        (F.sum(value * weight) / F.sum(weight)).alias("mean_value"),
    )
    indexed = lookup(
        with_preceding_sum(histogram, group_cols, ["_value"], weight, "_first_index"),
        group_stats,
        group_cols,
    )
    last_index = F.col("value_count") - 1

    def interpolate_quantile(fraction: float) -> Column:
        index = last_index * fraction
        lower = F.max(F.when(F.col("_first_index") <= F.floor(index), value))
        upper = F.max(F.when(F.col("_first_index") <= F.ceil(index), value))
        return lower + (upper - lower) * (index - F.floor(index))

    sum_of_squares = F.sum(weight * (value - F.col("mean_value")) ** 2)
    return indexed.groupBy(*group_cols, "value_count", "mean_value").agg(
        F.sqrt(F.try_divide(sum_of_squares, last_index)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )
