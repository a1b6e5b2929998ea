"""Tests for joins, schema conformance, data quality checks and profiling on small tables."""

import random
import statistics

import numpy
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.operators.checks import (
    DataQualityError,
    with_row_assertion,
    require_no_leftover_columns,
    require_same_count,
    require_schema,
    require_unique,
)
from lapledger.operators.conform import (
    conform_to_schema,
    select_allowed_columns,
    union_by_name,
    union_with_label,
    update_where,
)
from lapledger.operators.dedupe import keep_first_per_key, latest
from lapledger.operators.joins import (
    count_keys_by_side,
    fill_missing,
    semi_join,
    anti_join,
    lookup,
    replace_aliases,
)
from lapledger.operators.profile import describe, profile_columns, value_counts
from tests.support import assert_same_rows, rows_of, table


@pytest.fixture
def facts(spark):
    return table(
        spark,
        "k int, label string",
        [(1, "own"), (1, None), (2, None), (None, "keyless")],
    )


@pytest.fixture
def dimension(spark):
    return table(
        spark, "k int, label string", [(1, "one"), (3, "three"), (None, "none")]
    )


def test_lookup_replaces_columns_and_keeps_every_row(facts, dimension):
    assert rows_of(lookup(facts, dimension, ["k"])) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]
    assert (None, "none") in rows_of(lookup(facts, dimension, ["k"], match_nulls=True))


def test_semi_and_anti_joins_split_matched_and_unmatched_rows(facts, dimension):
    assert rows_of(
        semi_join(facts, union_by_name(dimension, dimension), ["k"]), "k"
    ) == [(1,), (1,)]
    assert rows_of(anti_join(facts, dimension, ["k"]), "k") == [(None,), (2,)]


def test_fill_missing_preserves_non_null_values(facts, dimension):
    filled_df = fill_missing(facts, dimension, ["k"], "label")
    assert rows_of(filled_df) == [(None, "keyless"), (1, "one"), (1, "own"), (2, None)]


def test_replace_aliases_is_not_transitive(spark):
    aliases_df = table(spark, "alias string, value string", [("a", "b"), ("b", "c")])
    df = table(spark, "text string", [("a",), ("ab",), (None,)])
    assert rows_of(replace_aliases(df, "text", aliases_df)) == [
        (None,),
        ("ab",),
        ("b",),
    ]


def test_count_keys_by_side_includes_unmatched_keys_from_both_sides(facts, dimension):
    assert rows_of(count_keys_by_side(["k"], left=facts, right=dimension)) == [
        (None, 1, 1),
        (1, 2, 1),
        (2, 1, 0),
        (3, 0, 1),
    ]


def test_deduplication_preserves_nulls_in_selected_row(spark):
    versions_df = table(
        spark,
        "k int, version int, value string",
        [(1, 1, None), (1, 2, "middle"), (1, 3, None)],
    )
    assert rows_of(latest(versions_df, ["k"], "version")) == [(1, 3, None)]
    assert rows_of(keep_first_per_key(versions_df, ["k"], "version")) == [(1, 1, None)]


def test_conform_to_schema_handles_schema_drift(spark):
    drifted_df = table(
        spark,
        "a int, b string, c string, d string",
        [(0, "846.0", "NC", "1.5"), (1, "x", "2", "1d")],
    )
    schema = StructType.fromDDL(
        "position string, driver_id bigint, points double, track string"
    )
    drifted_df = drifted_df.toDF("Unnamed: 0", "driver.Id", " Position ", "POINTS")
    conformed_df = conform_to_schema(drifted_df, schema, {"Driver.ID": "driver_id"})
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert rows_of(conformed_df) == [("2", None, None, None), ("NC", 846, 1.5, None)]


def test_union_handles_seasons_with_different_columns(spark):
    season_dfs = {
        2019: table(spark, "a int, b int", [(1, 2)]),
        2020: table(spark, "c int, a int", [(3, 4), (3, 4)]),
    }
    union_df = union_with_label("season", season_dfs)
    assert rows_of(union_df) == [
        (2019, 1, 2, None),
        (2020, 4, None, 3),
        (2020, 4, None, 3),
    ]
    assert select_allowed_columns(union_df, ["c", "absent", "a"]).columns == ["a", "c"]


def test_update_where_skips_rows_with_null_condition(facts):
    updated_df = update_where(facts, F.col("k") == 1, {"label": None, "k": 7})
    assert rows_of(updated_df) == [(None, "keyless"), (2, None), (7, None), (7, None)]


def test_row_assertion_raises_even_if_its_columns_are_not_selected(facts):
    assert with_row_assertion(facts, F.lit(True), "never").count() == 4
    with pytest.raises(SparkRuntimeException, match="keys must be positive"):
        with_row_assertion(facts, F.col("k") > 0, "keys must be positive").select(
            "label"
        ).collect()


def test_uniqueness_and_row_count_checks(facts, dimension):
    require_unique(dimension, ["k"])
    require_same_count(facts, facts, "never")
    with pytest.raises(DataQualityError, match="'k': 1, 'count': 2"):
        require_unique(facts, ["k"])
    with pytest.raises(DataQualityError, match="4 rows before, 3 after"):
        require_same_count(facts, dimension, "Rows were lost")


@pytest.mark.parametrize(
    ("declared", "problem"),
    [
        ("label string, k int", "columns should be"),
        ("k bigint", "k should be bigint"),
        ("z int", "is missing"),
    ],
)
def test_require_schema_rejects_mismatches(facts, declared, problem):
    with pytest.raises(DataQualityError, match=problem):
        require_schema("facts", facts.schema, StructType.fromDDL(declared))


def test_leftover_columns_are_rejected_but_similar_names_are_allowed(facts):
    require_no_leftover_columns("facts", facts.toDF("race_year", "box"))
    for leftover_col in ("Team_y", "Unnamed: 0", "dnf"):
        with pytest.raises(DataQualityError, match=leftover_col):
            require_no_leftover_columns(
                "facts", facts.toDF("k", leftover_col), forbidden=["dnf"]
            )


def test_profile_columns(spark):
    df = table(
        spark, "n int, text string", [(1, "\\N"), (None, ""), (3, None), (3, "x")]
    )
    assert rows_of(profile_columns(df)) == [
        ("n", "int", 1, 3, 0),
        ("text", "string", 1, 3, 2),
    ]
    assert rows_of(profile_columns(df.limit(0))) == [
        ("n", "int", 0, 0, 0),
        ("text", "string", 0, 0, 0),
    ]


def test_value_counts_can_exclude_nulls(facts):
    counts_df = value_counts(facts, ["label"], keep_nulls=False)
    assert rows_of(counts_df, "count_rank", "column_value", "row_count") == [
        (1, "keyless", 1),
        (2, "own", 1),
    ]


def test_describe_interpolates_quartiles_exactly(spark, any_window_size):
    rng = random.Random(2)
    samples = {
        size: [rng.randrange(12) / 4 for _ in range(size)] for size in (1, 2, 7, 50)
    }
    values = [
        (size, value) for size, sample in samples.items() for value in [*sample, None]
    ]
    expected = [
        (
            size,
            size,
            statistics.mean(sample),
            statistics.stdev(sample) if size > 1 else None,
        )
        + tuple(numpy.percentile(sample, [0, 25, 50, 75, 100]))
        for size, sample in samples.items()
    ]
    assert_same_rows(
        rows_of(
            describe(table(spark, "g int, x double", [*values, (0, None)]), ["g"], "x")
        ),
        expected,
    )
