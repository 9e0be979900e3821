"""Run the study job: `spark-submit --py-files claimflow.zip claimflow/__main__.py RELEASE OUT`
(or `python -m claimflow RELEASE OUT` where pyspark is installed).

Reads the delivered release in RELEASE, writes the study tables under OUT
and the reports under OUT/reports, using the session's settings (the
session must name a shared `spark.checkpoint.dir`).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from claimflow.plans.study import ANY_RECORD, INDEX_YEAR_ROW, Study, run_study_from_release


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="claimflow", description=__doc__)
    ap.add_argument("release_dir")
    ap.add_argument("out_dir")
    ap.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    ap.add_argument("--death-source", choices=(INDEX_YEAR_ROW, ANY_RECORD),
                    default=INDEX_YEAR_ROW)
    ap.add_argument("--parallel", type=int, default=8,
                    help="concurrent Spark jobs per layer of outputs")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("claimflow-study").getOrCreate()
    run_study_from_release(spark, args.release_dir, args.out_dir,
                           Study(death_source=args.death_source), fmt=args.format,
                           parallel=args.parallel)


if __name__ == "__main__":
    main()
