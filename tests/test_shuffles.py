"""Check how many times wide rows are shuffled when no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup_by_block
from lapledger.plans.features.pre_race import ranker_features
from lapledger.plans.models.race_order import fit_podium_model
from lapledger.plans.standard.dimensions import Dimensions
from lapledger.plans.standard.sessions import SESSION_TABLES
from lapledger.runtime import materialize
from lapledger.sources.tables import SourceFolder
from tests.support import get_physical_plan, rows_of, settings, table


@pytest.fixture
def tables(spark, league):
    league.add_drivers()
    league.add_season(1, 2023)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        yield SourceFolder(spark, league.save())


def count_shuffled_rows(df, column):
    """Collect the DataFrame and count the rows written by shuffles that include the given column."""

    def walk(node):
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    assert len(df.collect()) == 40
    return sum(walk(df._jdf.queryExecution().executedPlan()))


def test_sheet_lines_join_race_entrant_and_weather_in_one_shuffle(tables):
    dimensions = Dimensions(tables)
    assert (
        count_shuffled_rows(
            SESSION_TABLES["race_results"](dimensions, dimensions.weather),
            "position_text",
        )
        == 40
    )


def test_ranker_features_share_a_shuffle_between_form_and_points(tables):
    assert count_shuffled_rows(ranker_features(tables), "q1_time_sec") == 3 * 40


def test_podium_model_does_not_shuffle_training_data(spark, tables, monkeypatch):
    monkeypatch.setattr(
        "pyspark.ml.classification.LogisticRegression.fit",
        lambda _, training_df: training_df,
    )
    entries_df = tables["keyed_results"].withColumnRenamed(
        "finish_pos", "finish_position"
    )
    assert count_shuffled_rows(fit_podium_model(entries_df, ["grid"]), "features") == 0


def test_lookup_by_block_hash_joins_on_keys_without_scanning_block(spark, tables):
    names = [*range(38), 0, None]
    df = materialize(table(spark, "line int, name int", enumerate(names)))
    dimension_df = table(
        spark,
        "name int, value int",
        [(None, 1), *((name, -name) for name in range(30))],
    )
    joined_df = lookup_by_block(df, F.expr("line div 16"), (dimension_df, ["name"]))
    assert count_shuffled_rows(joined_df, "line") == 40
    assert rows_of(joined_df) == [
        (line, name, -name if name in range(30) else None)
        for line, name in enumerate(names)
    ]
    (join_node,) = (
        node
        for node in get_physical_plan(joined_df).splitlines()
        if "ShuffledHashJoin" in node
    )
    assert join_node.endswith("BuildRight")
