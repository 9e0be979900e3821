"""Readers for raw release files and writers for study outputs."""

from claimflow.sources.raw import (
    BENE_YEARS,
    CSV_RELEASE_FILES,
    PARQUET_RELEASE_FILES,
    load_release,
    read_raw_csv,
    read_raw_table,
    union_by_year,
)
from claimflow.sources.sinks import (
    fresh_folder,
    run_concurrently,
    read_report_lines,
    read_table,
    shared_folder,
    write_reports,
    write_tables,
)

__all__ = [
    "BENE_YEARS",
    "CSV_RELEASE_FILES",
    "PARQUET_RELEASE_FILES",
    "fresh_folder",
    "run_concurrently",
    "load_release",
    "read_raw_csv",
    "read_raw_table",
    "read_report_lines",
    "read_table",
    "shared_folder",
    "union_by_year",
    "write_reports",
    "write_tables",
]
