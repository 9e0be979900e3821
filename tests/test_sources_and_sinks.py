"""CSV reading, idempotent writes, report files and the approximate profile."""

from __future__ import annotations

import os

import pytest

from claimflow.plans import jobs as J
from claimflow.plans import study as S
from claimflow.sources.raw import read_raw_csv
from claimflow.sources.sinks import read_report_lines, read_table, write_reports, write_tables

HEADER = "DESYNPUF_ID,PDE_ID,SRVC_DT,DAYS_SUPLY_NUM\n"


def write_text(path, text: str) -> str:
    with open(path, "w") as f:
        f.write(text)
    return str(path)


def test_csv_keeps_text_and_quotes(spark, tmp_path):
    # Made-up rows: a quoted comma, a doubled quote, padded and empty fields.
    path = write_text(tmp_path / "pde.csv", HEADER
                      + 'A1,"p,1", 20090101 ,30.0\n'
                      + 'A2,"say ""hi""",,\n')
    rows = [tuple(r) for r in read_raw_csv(spark, path).collect()]
    assert rows == [("A1", "p,1", " 20090101 ", "30.0"), ("A2", 'say "hi"', None, None)]
    assert read_raw_csv(spark, path).columns == ["desynpuf_id", "pde_id", "srvc_dt",
                                                  "days_suply_num"]


def test_header_only_file_keeps_columns(spark, tmp_path):
    df = read_raw_csv(spark, write_text(tmp_path / "empty.csv", HEADER))
    assert df.count() == 0 and len(df.columns) == 4


@pytest.mark.parametrize("line", ["A1,p1,20090101\n", "A1,p1,20090101,30,extra\n"])
def test_ragged_rows_fail(spark, tmp_path, line):
    path = write_text(tmp_path / "ragged.csv", HEADER + line)
    with pytest.raises(Exception):
        read_raw_csv(spark, path).collect()


def test_writing_twice_replaces(spark, small, tmp_path):
    staged = S.staged_release(spark, small)
    out = str(tmp_path / "tables")
    write_tables({"stg_pde": staged["stg_pde"]}, out)
    write_tables({"stg_pde": staged["stg_pde"]}, out)
    back = read_table(spark, out, "stg_pde")
    assert back.count() == staged["stg_pde"].count()
    assert back.schema.simpleString() == staged["stg_pde"].schema.simpleString()


def test_uncommitted_folder_is_refused(spark, tmp_path):
    os.makedirs(tmp_path / "half" / "_temporary")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "half")


def test_report_files(spark, small, tmp_path):
    staged = S.staged_release(spark, small)
    out = str(tmp_path / "reports")
    write_reports({"data_quality": S.quality_checks(staged)}, out)
    write_reports({"data_quality": S.quality_checks(staged)}, out)
    lines = [r["line"] for r in sorted(read_report_lines(spark, out, ["data_quality"]).collect(),
                                       key=lambda r: r["line_no"])]
    assert lines[0] == "check_name,n_flagged,n_records,pct_flagged"
    assert len(lines) == 18
    assert lines[15].startswith('"pde: days supply missing, zero, or > 365",')
    for line in lines[1:]:
        pct = line.rsplit(",", 1)[1]
        assert pct == "" or ("." in pct and float(pct) >= 0)


def test_report_job_lines(spark, small):
    lines = J.write_reports_job(spark, small).collect()
    per_report = {}
    for r in lines:
        per_report[r["report"]] = per_report.get(r["report"], 0) + 1
    assert per_report == {"table_profile": 8, "data_quality": 18, "attrition": 8, "table1": 15}


def test_approx_profile_within_two_percent(spark, medium):
    exact = {r["item"]: r["n"] for r in J.profile(spark, medium).collect()}
    approx = {r["item"]: r["n"] for r in J.approx_profile(spark, medium).collect()}
    assert set(exact) == set(approx)
    for item, n in exact.items():
        assert abs(approx[item] - n) <= 0.02 * n, item


def render(value) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return repr(value)
    return str(value)


def test_report_lines_round_trip_exactly(spark, small):
    import csv
    import io

    staged = S.staged_release(spark, small)
    reports = J.study_reports(spark, staged)
    lines = read_report_lines(spark, _written(spark, reports), S.REPORTS).collect()
    by_report = {}
    for r in lines:
        by_report.setdefault(r["report"], {})[r["line_no"]] = r["line"]
    for name, df in reports.items():
        rows = sorted(df.collect(), key=lambda r: r[0])
        cols = [c for c in df.columns if c != "ordinal"]
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\n")
        writer.writerow(cols)
        for row in rows:
            writer.writerow([render(row[c]) for c in cols])
        want = buf.getvalue().rstrip("\n").split("\n")
        got = [by_report[name][i] for i in sorted(by_report[name])]
        assert got == want, name


def _written(spark, reports) -> str:
    import tempfile
    out = tempfile.mkdtemp(prefix="claimflow-reports-")
    write_reports(reports, out)
    return out
