"""Tests for importing deliveries from a folder. All input files are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from lapledger.plans.deliveries.ingest import ingest_result_files
from lapledger.plans.deliveries.registry import REGISTRY, import_delivery_folder
from lapledger.plans.deliveries.tagging import tag_files_with_driver_ids
from tests.league import RESULT_HEADER, make_driver_name, make_result_csv
from tests.support import list_data_files, rows_of, read_stored_rows

pytestmark = pytest.mark.usefixtures("few_partitions")

QUALIFYING_CSV = f"\N{BYTE ORDER MARK}Driver, sq1 \r\n{make_driver_name(2)},1:20.0\r\nNobody\r\nToo,many,fields\r\n"
SPECIAL_CHARS_FILE_NAME = "_SPRINT 2023 [50%]: é.csv"


def write_delivery_file(base_dir, relative_path, text):
    file_path = Path(base_dir, relative_path)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes(text.encode())
    os.utime(file_path, (86_400.75, 86_400.75))


def read_tagged_copies(output_dir):
    root = Path(output_dir, "tagged_deliveries")
    return {
        str(path.relative_to(root)): path.read_text(encoding="utf-8")
        for path in root.glob("*/*")
    }


@pytest.fixture
def source(league):
    league.add_drivers()
    files = {
        "1/2024.csv": make_result_csv("Alder"),
        f"1/{SPECIAL_CHARS_FILE_NAME}": QUALIFYING_CSV,
        "2/new.csv": RESULT_HEADER,
    }
    for path, text in (
        files
        | {"2/empty.csv": "", "2/notes.txt": "a,b", "misc/2024.csv": RESULT_HEADER}
    ).items():
        write_delivery_file(league.folder / "deliveries", path, text)
    return league.save()


def test_files_are_classified_registered_and_tagged_under_original_names(
    spark, source, out
):
    mtime = datetime(1970, 1, 2)
    size = len(make_result_csv("Alder").encode())
    assert rows_of(import_delivery_folder(spark, source, out).drop("file_id")) == [
        (1, "2024.csv", "results", "race", 2024, mtime, size, 20, 20),
        (
            1,
            SPECIAL_CHARS_FILE_NAME,
            "qualifying",
            "sprint",
            2023,
            mtime,
            len(QUALIFYING_CSV.encode()),
            2,
            1,
        ),
        (2, "new.csv", "results", "race", None, mtime, len(RESULT_HEADER), 0, 0),
    ]
    unrecognised = read_stored_rows(
        spark, f"{out}/reports/unrecognised_files", "subfolder", "file_name"
    )
    assert unrecognised == [
        ("2", "empty.csv"),
        ("2", "notes.txt"),
        ("misc", "2024.csv"),
    ]
    assert (
        read_tagged_copies(out)[f"1/{SPECIAL_CHARS_FILE_NAME}"]
        == f"Driver, sq1 ,driver_id\n{make_driver_name(2)},1:20.0,2\nNobody,,\n"
    )
    assert (QUALIFYING_CSV,) in read_stored_rows(spark, f"{out}/{REGISTRY}", "csv_text")
    assert ingest_result_files(spark, out).count() == 20


def test_rerun_registers_only_new_or_changed_files(spark, source, out, tmp_path):
    def import_and_get_ids():
        return dict(
            rows_of(import_delivery_folder(spark, source, out), "file_name", "file_id")
        )

    initial_ids = import_and_get_ids()
    initial_files = list_data_files(f"{out}/{REGISTRY}")
    write_delivery_file(source, "deliveries/3/added.csv", make_result_csv("Cedar"))
    assert import_and_get_ids() == initial_ids | {"added.csv": 4}
    assert initial_files < list_data_files(f"{out}/{REGISTRY}")

    write_delivery_file(source, "deliveries/1/2024.csv", make_result_csv("Elder"))
    Path(source, "deliveries/2/new.csv").unlink()
    assert import_and_get_ids() == {
        SPECIAL_CHARS_FILE_NAME: initial_ids[SPECIAL_CHARS_FILE_NAME],
        "added.csv": 4,
        "2024.csv": 5,
    }
    full_load_dir = str(tmp_path / "fresh")
    import_delivery_folder(spark, source, full_load_dir)
    assert read_tagged_copies(out) == read_tagged_copies(full_load_dir)
    incremental_rows, full_load_rows = (
        rows_of(spark.read.parquet(f"{folder}/{REGISTRY}").drop("file_id"))
        for folder in (out, full_load_dir)
    )
    assert incremental_rows == full_load_rows


def test_ingest_and_tagging_accept_folder_option(spark, source):
    assert (
        ingest_result_files(spark, source, folder=f"{source}/deliveries").count() == 20
    )
    tagged_df = tag_files_with_driver_ids(spark, source, folder=f"{source}/deliveries")
    assert rows_of(tagged_df, "matched_rows") == [(0,), (1,), (20,)]


def test_landing_files_are_written_once_to_bounded_number_of_directories(
    spark, league, out
):
    def ingest_and_list_files():
        ingest_result_files(spark, league.save(), out)
        return {
            (path, path.stat().st_mtime_ns)
            for path in Path(out, "landing").rglob("*.csv")
        }

    assert ingest_and_list_files() == set()
    for _ in range(40):
        league.add_file(make_result_csv("Alder", cars=1))
    initial_files = ingest_and_list_files()
    league.add_file(make_result_csv("Cedar", cars=1))
    assert (
        len(initial_files),
        len({path.parent for path, _ in initial_files}),
        len(ingest_and_list_files() - initial_files),
    ) == (40, 16, 1)
