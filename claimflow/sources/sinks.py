"""Writers and readers for study outputs in shared storage.

Tables are Parquet folders and reports are single headered CSV files, one
folder each, written with Spark's overwrite mode so a rerun replaces the
earlier output instead of appending to it. Spark's commit protocol writes
task files under `_temporary` and publishes them at job commit, marking a
finished write with `_SUCCESS`; the readers here refuse a folder without
that marker, so output of a stopped run is never read as if it were whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by `spark.checkpoint.dir`.

    Falls back to the checkpoint folder set on the SparkContext. Raises when
    neither is set: jobs must not fall back to a machine-local folder.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            folder = None
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for outputs")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run's outputs."""
    return f"{shared_folder(spark)}/claimflow/{name}-{uuid.uuid4().hex}"


def _success_marker_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a write to `folder` committed (Spark's `_SUCCESS` marker is present)."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def run_concurrently(task: Callable[[str], str], names: Sequence[str],
                     on_done: Callable[[str], None] | None = None, parallel: int = 1) -> None:
    """Run `task(name)` for every name, as concurrent Spark jobs when `parallel` > 1.

    Spark schedules jobs submitted from several threads side by side, which
    keeps the cluster busy when each output alone is small. `on_done` is
    called in order with each finished name.
    """
    names = list(names)
    if parallel <= 1 or len(names) <= 1:
        for name in map(task, names):
            if on_done:
                on_done(name)
        return
    pool = ThreadPoolExecutor(max_workers=min(parallel, len(names)))
    try:
        # Each thread takes over the caller's job group, so cancelling that stops it as well.
        inherit = inheritable_thread_target(SparkSession.active())
        for done in [pool.submit(inherit(task), name) for name in names]:
            name = done.result()
            if on_done:
                on_done(name)
    finally:
        pool.shutdown(cancel_futures=True)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, parallel: int = 1) -> None:
    """Persist named tables as `out_dir/<name>` Parquet, replacing earlier output.

    With `parallel` > 1 the tables are written as concurrent jobs.
    """
    frames = {name: tables[name] for name in tables}

    def one(name: str) -> str:
        frames[name].write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
        return name

    run_concurrently(one, list(frames), parallel=parallel)


def read_table(spark: SparkSession, out_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read a table written by `write_tables`; a write that did not commit is an error.

    Passing the `schema` it was written with skips schema discovery.
    """
    folder = f"{out_dir.rstrip('/')}/{name}"
    if not _success_marker_exists(spark, folder):
        raise FileNotFoundError(f"{folder}: no committed output")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def _as_report_text(df: DataFrame) -> DataFrame:
    """Render doubles as the shortest text that reads back as the same value."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            text = c.cast("string")
            c = F.when(text.contains(".") | text.rlike("[eEN]"), text).otherwise(
                F.concat(text, F.lit(".0")))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_reports(reports: Mapping[str, DataFrame], out_dir: str,
                  order_col: str = "ordinal", fallback_order_col: str = "step") -> None:
    """Write each report as one headered CSV file in `out_dir/<name>`, in report order.

    Rows are ordered by `order_col`, which is not written, or else by
    `fallback_order_col`. Fields holding a comma or quote are quoted, inner
    quotes doubled; NULL is an empty field. A rerun rewrites each file in full.
    Reports are small summaries, so each is written by a single task.
    """
    for name, df in reports.items():
        one = df.coalesce(1)
        if order_col in df.columns:
            one = one.sortWithinPartitions(order_col).drop(order_col)
        elif fallback_order_col in df.columns:
            one = one.sortWithinPartitions(fallback_order_col)
        (_as_report_text(one).write.mode("overwrite")
         .option("header", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false")
         .csv(f"{out_dir.rstrip('/')}/{name}"))


def read_report_lines(spark: SparkSession, out_dir: str, names: Sequence[str]) -> DataFrame:
    """Lines of written reports: `report`, `line_no` (1 is the header), `line`."""
    frames = []
    for name in names:
        folder = f"{out_dir.rstrip('/')}/{name}"
        if not _success_marker_exists(spark, folder):
            raise FileNotFoundError(f"{folder}: no committed output")
        text = spark.read.text(folder, wholetext=True)
        frames.append(text.select(
            F.lit(name).alias("report"),
            F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n"))))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.select("report", (F.col("pos") + 1).cast("int").alias("line_no"),
                      F.col("col").alias("line"))
