"""Streaming reads of delivered tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimflow.sources.raw import PARQUET_RELEASE_FILES, _lower_text


def read_table_stream(spark: SparkSession, folder: str, file_glob: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet data in `folder` under names that match `file_glob`, as text.

    A match may be a file or a folder of files. The schema is taken from the
    files present at start, since a streaming source needs a fixed schema.
    """
    # A stream takes a path for a folder unless it is a pattern, so the last
    # letter is written as one.
    path = f"{folder.rstrip('/')}/{file_glob[:-1]}[{file_glob[-1]}]"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _lower_text(reader.parquet(path))


def release_sources(release_dir: str, files: Mapping = PARQUET_RELEASE_FILES) -> dict:
    """Streaming sources of a release folder: table -> (folder, file name glob)."""
    return {table: (release_dir, files[table]) for table in ("inpatient", "outpatient", "pde")}
