"""A release delivered as CSV files gives the same study as the Parquet copy."""

from __future__ import annotations

import glob
import os
import shutil

from claimflow.plans import study as S
from claimflow.sources.raw import release_paths
from claimflow.sources.sinks import read_report_lines


def write_csv_release(spark, parquet_dir: str, csv_dir: str) -> None:
    """Copy each table to a single CSV file under its delivered name, upper-case header."""
    sources, targets = release_paths(parquet_dir), release_paths(csv_dir, "csv")
    pairs = [(sources["bene"][y], targets["bene"][y]) for y in (2008, 2009, 2010)]
    pairs += [(sources[t], targets[t]) for t in ("inpatient", "outpatient", "pde")]
    for src, dst in pairs:
        df = spark.read.parquet(src)
        df = df.toDF(*[c.upper() for c in df.columns])
        tmp = os.path.join(csv_dir, "_tmp_" + os.path.basename(dst))
        (df.coalesce(1).write.option("header", "true").option("escape", '"')
         .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(tmp))
        (part,) = glob.glob(f"{tmp}/part-*.csv")
        shutil.copyfile(part, dst)


def test_csv_and_parquet_releases_agree(spark, small, tmp_path):
    csv_dir = str(tmp_path / "csv")
    os.makedirs(csv_dir)
    write_csv_release(spark, small, csv_dir)
    from_csv = S.run_study_from_release(spark, csv_dir, str(tmp_path / "a"), fmt="csv")
    from_parquet = S.run_study_from_release(spark, small, str(tmp_path / "b"))
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))
    for name in S.STUDY_TABLES:
        a = spark.read.parquet(str(tmp_path / "a" / name)).count()
        b = spark.read.parquet(str(tmp_path / "b" / name)).count()
        assert a == b, name
    lines_a = read_report_lines(spark, str(tmp_path / "a" / S.REPORTS_FOLDER), S.REPORTS)
    lines_b = read_report_lines(spark, str(tmp_path / "b" / S.REPORTS_FOLDER), S.REPORTS)
    assert sorted(map(tuple, lines_a.collect())) == sorted(map(tuple, lines_b.collect()))
