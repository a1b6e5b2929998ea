"""Write a standard table along with the data quality reports produced by every build."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapledger.functions.columns import any_null, all_not_null
from lapledger.operators.checks import with_row_assertion
from lapledger.operators.joins import semi_join
from lapledger.plans.standard.schemas import CRITICAL_COLUMNS
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources.filesystem import exists
from lapledger.sources.output import OutputFolder


def find_incomplete_rows(df: DataFrame) -> DataFrame:
    """The rows for which no driver, team or track was found."""
    return df.filter(any_null("driver_id", "team", "track"))


def store_standard_table(
    output: OutputFolder,
    name: str,
    df: DataFrame,
    strict: bool = False,
    whole: bool = True,
    **reports: DataFrame,
) -> DataFrame:
    """Overwrite the table, and write its incomplete rows and ``reports`` as reports named ``<name>_<report>``.

    If ``whole`` is false, existing seasons absent from ``df`` are preserved, but are neither reported nor returned.
    With ``strict``, a null race, driver, team or track fails the write and leaves the table unchanged.
    """
    if strict:
        df = with_row_assertion(
            df,
            all_not_null(*CRITICAL_COLUMNS),
            f"A row of {name} lacks its race, driver, team or track",
        )
        df = materialize(df)

    def write_table() -> DataFrame:
        stored_df = (
            output.write(name, df, ["season"])
            if whole
            else _overwrite_season_partitions(output, name, df)
        )
        output.report(**{f"{name}_incomplete_rows": find_incomplete_rows(stored_df)})
        return stored_df

    prefixed_reports = {
        f"{name}_{report_name}": report_df for report_name, report_df in reports.items()
    }
    return run_concurrently(
        output.spark, write_table, lambda: output.report(**prefixed_reports)
    )[0]


def _overwrite_season_partitions(
    output: OutputFolder, name: str, df: DataFrame
) -> DataFrame:
    table_existed = exists(output.spark, output.path_of(name))
    stored_df = output.write_seasons(name, df)
    return semi_join(stored_df, df, ["season"]) if table_existed else stored_df
