"""Tests for output folders, keyed tables and the shared working folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapledger.runtime import run_concurrently, materialize, get_shared_folder
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.output import OutputFolder
from tests.support import rows_of, settings, table

SCHEMA = "k int, season int, value string"


def test_write_seasons_overwrites_only_matching_partitions(spark, out):
    output = OutputFolder(spark, out)
    assert output.write_seasons("t", table(spark, SCHEMA, [])).isEmpty()
    output.write_seasons(
        "t",
        table(spark, SCHEMA, [(1, 2023, "kept"), (2, 2024, "old"), (3, 2024, "old")]),
    )
    stored_df = output.write_seasons("t", table(spark, SCHEMA, [(2, 2024, "new")]))
    assert rows_of(stored_df) == [(1, 2023, "kept"), (2, 2024, "new")]


def test_write_overwrites_table_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    output = OutputFolder(spark, str(tmp_path))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        output.write("t", table(spark, SCHEMA, [(1, 2023, "old")]), ["season"])
        assert rows_of(
            output.write("t", table(spark, SCHEMA, [(2, 2024, "new")]), ["season"])
        ) == [(2, 2024, "new")]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_write_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "model").mkdir()
    (tmp_path / "model" / "weights.bin").write_text("mine")
    with pytest.raises(FileExistsError, match="will not be replaced"):
        OutputFolder(spark, str(tmp_path)).write("model", table(spark, SCHEMA, []))
    assert (tmp_path / "model" / "weights.bin").read_text() == "mine"


def test_interrupted_upsert_is_not_visible_to_readers(spark, out, monkeypatch):
    keyed_table = KeyedTable(OutputFolder(spark, out), "t", ["k"], SCHEMA)
    keyed_table.upsert(table(spark, SCHEMA, [(1, 2024, "old")]), version=0)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr("lapledger.sources.filesystem.touch", raise_interrupted)
        keyed_table.upsert(table(spark, SCHEMA, [(1, 2024, "lost")]), version=1)
    assert rows_of(keyed_table.read(), "value") == [("old",)]

    keyed_table.upsert(table(spark, SCHEMA, [(1, 2024, "new")]), version=1)
    keyed_table.upsert(table(spark, SCHEMA, [(1, 2024, "replayed")]), version=1)
    with pytest.raises(ValueError, match="behind the stored version"):
        keyed_table.upsert(table(spark, SCHEMA, [(1, 2024, "restarted")]), version=0)
    assert rows_of(keyed_table.read(), "value") == [("new",)]


def test_output_defaults_to_shared_folder(spark):
    paths = {OutputFolder(spark).path for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(get_shared_folder(spark)) for path in paths
    )


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(
        spark.range(3).select(
            F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")).alias("drawn")
        )
    )
    assert rows_of(df) == rows_of(df.select("drawn"))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: spark.range(5).count(), lambda: "quick") == [
        5,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
