"""Distinct dated code-set events maintained while claims arrive as streams.

Both claim streams are reshaped to long diagnoses, filtered to the code set
and de-duplicated on `(bene_id, dx_dt)` in streaming state; each new event
is appended once to a Parquet sink whose commit log makes the output
exactly-once across restarts. No watermark is used because late claims may
carry any date, so the state holds every distinct event seen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimflow.functions.codes import DEPRESSION_PREFIXES
from claimflow.operators.cohort import code_set_events
from claimflow.operators.staging import stage_diagnoses
from claimflow.sources.sinks import fresh_folder
from claimflow.streaming.sources import read_table_stream, release_sources


def start_event_stream(spark: SparkSession, sources: Mapping[str, tuple[str, str]],
                       work_dir: str, prefixes: Sequence[str] = DEPRESSION_PREFIXES,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the event stream; events go to `work_dir/events`.

    `sources` maps `inpatient` and `outpatient` to (folder, file glob).
    """
    claims = {setting: read_table_stream(spark, *sources[setting], max_files_per_trigger)
              for setting in ("inpatient", "outpatient")}
    events = code_set_events(stage_diagnoses(claims), prefixes)
    writer = (events.writeStream.format("parquet").outputMode("append")
              .option("path", f"{work_dir}/events")
              .option("checkpointLocation", f"{work_dir}/checkpoint-events"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(once=True)
    return writer.start()


def event_stream_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Events committed by the stream so far (read through the sink's log)."""
    return spark.read.parquet(f"{work_dir}/events")


def stream_depression_events(spark: SparkSession, release_dir: str) -> DataFrame:
    """Run the depression event stream over a release to completion."""
    work = fresh_folder(spark, "stream-events")
    start_event_stream(spark, release_sources(release_dir), work).awaitTermination()
    return event_stream_result(spark, work)
