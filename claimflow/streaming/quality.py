"""Running counts of the single-table claim and drug-event quality rules.

Each arriving row adds to a global count per rule, kept in streaming state;
the duplicate-claim rule also keeps the set of claim keys seen so far. The
result is tiny and is rewritten in full after every micro-batch, so a
replayed batch after a restart rewrites the same snapshot instead of adding
to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.operators import quality as Q
from claimflow.operators import staging as T
from claimflow.sources.sinks import fresh_folder
from claimflow.streaming.sources import read_table_stream, release_sources

STREAM_CHECKS = (Q.IP_START_DATE, Q.IP_DATE_ORDER, Q.OP_START_DATE, Q.OP_DATE_ORDER,
                 Q.PDE_FILL_DATE, Q.PDE_DAYS_SUPPLY, Q.IP_DUPLICATES)


def _flag_rows(df: DataFrame, source: str, checks: list[tuple[str, object]]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(name).alias("check_name"),
                                 F.coalesce(pred, F.lit(False)).alias("flagged"))
                        for name, pred in checks])
    return df.select(F.lit(source).alias("source"), F.inline(entries))


def rule_flags(inpatient: DataFrame, outpatient: DataFrame, pde: DataFrame) -> DataFrame:
    """One row per (input row, rule): `source`, `check_name`, `flagged`."""
    ip = T.stage_inpatient(inpatient)
    op = T.stage_outpatient(outpatient)
    rx = T.stage_drug_events(pde)
    return (_flag_rows(ip, "inpatient", [(Q.IP_START_DATE, F.col("from_dt").isNull()),
                                      (Q.IP_DATE_ORDER, Q.end_before_start())])
            .unionByName(_flag_rows(op, "outpatient", [(Q.OP_START_DATE, F.col("from_dt").isNull()),
                                                    (Q.OP_DATE_ORDER, Q.end_before_start())]))
            .unionByName(_flag_rows(rx, "pde", [(Q.PDE_FILL_DATE, F.col("fill_dt").isNull()),
                                             (Q.PDE_DAYS_SUPPLY, Q.bad_days_supply())])))


def _snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


DISTINCT_KEYS = "inpatient: distinct claim id + segment"


def start_quality_count_streams(spark: SparkSession, sources: Mapping[str, tuple[str, str]],
                                work_dir: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> list[StreamingQuery]:
    """Start the counting stream over the claim and drug-event files.

    `sources` maps `inpatient`, `outpatient` and `pde` to (folder, file glob).
    One streaming query counts, per rule, the rows seen and the rows flagged;
    first occurrences of each inpatient claim key (kept in de-duplication
    state) are counted alongside, which gives the duplicate rule. State and
    progress live in `work_dir/checkpoint-counts`, the latest result in
    `work_dir/counts`. Starting again with the same `work_dir` resumes where
    the last run stopped; `available_now` False processes one micro-batch.
    """
    def stream(table: str) -> DataFrame:
        folder, glob = sources[table]
        return read_table_stream(spark, folder, glob, max_files_per_trigger)

    ip = stream("inpatient")
    first_keys = (T.stage_inpatient(ip).select("clm_id", "segment")
                  .dropDuplicates(["clm_id", "segment"])
                  .select(F.lit("inpatient").alias("source"),
                          F.lit(DISTINCT_KEYS).alias("check_name"),
                          F.lit(False).alias("flagged")))
    counts = (rule_flags(ip, stream("outpatient"), stream("pde")).unionByName(first_keys)
              .groupBy("source", "check_name")
              .agg(F.count_if("flagged").alias("n_flagged"),
                   F.count(F.lit(1)).alias("n_records")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{work_dir}/checkpoint-counts")
              .foreachBatch(_snapshot(f"{work_dir}/counts")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(once=True)
    return [writer.start()]


def quality_counts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The seven rule rows from the stream's latest snapshot; a table without rows counts 0 of 0."""
    counts = spark.read.parquet(f"{work_dir}/counts")
    of = lambda name, col: F.coalesce(F.sum(F.when(F.col("check_name") == name, F.col(col))), F.lit(0))
    surplus = of(Q.IP_START_DATE, "n_records") - of(DISTINCT_KEYS, "n_records")
    rows = F.array(*[F.struct(
        F.lit(name).alias("check_name"),
        (surplus if name == Q.IP_DUPLICATES else of(name, "n_flagged")).cast("long").alias("n_flagged"),
        of(Q.IP_START_DATE if name == Q.IP_DUPLICATES else name, "n_records").cast("long")
        .alias("n_records")) for name in STREAM_CHECKS])
    return counts.agg(rows.alias("rows")).selectExpr("inline(rows)")


def stream_quality_counts(spark: SparkSession, release_dir: str) -> DataFrame:
    """Run the counting stream over a release to completion; the final counts."""
    work = fresh_folder(spark, "stream-quality")
    for q in start_quality_count_streams(spark, release_sources(release_dir), work):
        q.awaitTermination()
    return quality_counts_result(spark, work)
