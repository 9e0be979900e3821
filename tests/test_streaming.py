"""Streaming jobs give the batch results whatever the arrival order, batching
and restarts."""

from __future__ import annotations

from collections import Counter

import pytest

from claimflow.plans import jobs as J
from claimflow.sources.raw import PARQUET_RELEASE_FILES
from claimflow.streaming.events import event_stream_result, start_event_stream
from claimflow.streaming.quality import quality_counts_result, start_quality_count_streams


@pytest.fixture(scope="module")
def shuffled_sources(spark, small, tmp_path_factory):
    """The claim and drug-event files re-delivered as several files in random order,
    with a repeated slice of rows."""
    root = tmp_path_factory.mktemp("arrivals")
    sources = {}
    for table in ("inpatient", "outpatient", "pde"):
        df = spark.read.parquet(f"{small}/{PARQUET_RELEASE_FILES[table]}")
        again = df.limit(7)
        folder = str(root / table)
        df.unionByName(again).orderBy(spark_rand()).repartition(5).write.parquet(folder)
        sources[table] = (folder, "*.parquet")
    return sources


def spark_rand():
    from pyspark.sql import functions as F
    return F.rand(7)


def batch_counts(spark, sources):
    from claimflow.operators import quality as Q
    from claimflow.operators import staging as T
    ip = T.stage_inpatient(spark.read.parquet(sources["inpatient"][0]))
    op = T.stage_outpatient(spark.read.parquet(sources["outpatient"][0]))
    rx = T.stage_drug_events(spark.read.parquet(sources["pde"][0]))
    rules = [Q.not_null(ip, "from_dt", Q.IP_START_DATE),
             Q.violates(ip, Q.end_before_start(), Q.IP_DATE_ORDER),
             Q.not_null(op, "from_dt", Q.OP_START_DATE),
             Q.violates(op, Q.end_before_start(), Q.OP_DATE_ORDER),
             Q.not_null(rx, "fill_dt", Q.PDE_FILL_DATE),
             Q.violates(rx, Q.bad_days_supply(), Q.PDE_DAYS_SUPPLY),
             Q.unique(ip, ["clm_id", "segment"], Q.IP_DUPLICATES)]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return Counter(map(tuple, out.collect()))


def test_quality_counts_survive_a_restart(spark, shuffled_sources, tmp_path):
    work = str(tmp_path / "work")
    for q in start_quality_count_streams(spark, shuffled_sources, work, max_files_per_trigger=1,
                                         available_now=False):
        q.awaitTermination()
    for q in start_quality_count_streams(spark, shuffled_sources, work, max_files_per_trigger=2):
        q.awaitTermination()
    got = Counter(map(tuple, quality_counts_result(spark, work).collect()))
    assert got == batch_counts(spark, shuffled_sources)


def test_event_stream_survives_a_restart(spark, shuffled_sources, tmp_path):
    from claimflow.operators.cohort import code_set_events
    from claimflow.operators.staging import stage_diagnoses
    work = str(tmp_path / "work")
    start_event_stream(spark, shuffled_sources, work, max_files_per_trigger=1,
                       available_now=False).awaitTermination()
    start_event_stream(spark, shuffled_sources, work, max_files_per_trigger=3).awaitTermination()
    got = sorted(map(tuple, event_stream_result(spark, work).collect()), key=str)
    dx = stage_diagnoses({s: spark.read.parquet(shuffled_sources[s][0])
                          for s in ("inpatient", "outpatient")})
    want = sorted(map(tuple, code_set_events(dx).collect()), key=str)
    assert got == want


def test_event_stream_job_equals_batch_job(spark, small):
    from claimflow.streaming.events import stream_depression_events
    got = sorted(map(tuple, stream_depression_events(spark, small).collect()), key=str)
    want = sorted(map(tuple, J.depression_events(spark, small).collect()), key=str)
    assert got == want
