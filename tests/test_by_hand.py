"""Results worked out by hand on small made-up releases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import all_years, bene, claim, fill, release
from claimflow.operators import cohort as C
from claimflow.operators import quality as Q
from claimflow.plans import jobs as J
from claimflow.plans import study as S
from claimflow.sources.raw import load_release, read_raw_csv
from claimflow.streaming.events import stream_depression_events
from claimflow.streaming.quality import stream_quality_counts


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up persons: `P` has two rows without drug coverage and a spoilt birth
    # date, `Q` dies in 2009; `X` and the claim without a person are unknown.
    people = {
        2008: [bene("P", bene_birth_dt="1940XX01"), bene("Q")],
        2009: [bene("P", plan_cvrg_mos_num="0", bene_hi_cvrage_tot_mons="0")] * 2
              + [bene("Q", bene_death_dt="20090610")],
        2010: [bene("P"), bene("Q")],
    }
    inpatient = [claim("P", "1", "20090301"), claim(None, "2", "20090301"), claim("X", "3", "20080301"),
                 claim("Q", "4", "20090611"), claim("Q", "4", "20090610")]
    outpatient = [claim("P", "5", "20090231"), claim("P", "6", "20090305", end="20090304"),
                  claim("P", "7", "20090305")]
    drugs = [fill("P", "8", "20090401", "30"), fill("P", "9", "", "30"), fill("Q", "10", "20100101", "0"),
             fill("Q", "11", "20080101", "400")]
    return S.stage_release(release(spark, people, inpatient, outpatient, drugs))


def test_quality_report_by_hand(dirty):
    rows = S.quality_checks(dirty).collect()
    assert [r["ordinal"] for r in rows] == list(range(1, 18))
    got = {r["check_name"]: (r["n_flagged"], r["n_records"]) for r in rows}
    assert got == {
        Q.BENE_DUPLICATES: (1, 7), Q.BENE_BIRTH_DATE: (1, 7), Q.BENE_AGE: (0, 7), Q.BENE_COVERAGE: (0, 7),
        Q.BENE_AFTER_DEATH: (1, 7), Q.IP_DUPLICATES: (1, 5), Q.IP_START_DATE: (0, 5),
        Q.IP_DATE_ORDER: (0, 5), Q.IP_AFTER_DEATH: (1, 5), Q.IP_ORPHANS: (2, 5),
        Q.IP_UNCOVERED: (2, 5),  # one claim meets two rows without coverage
        Q.OP_START_DATE: (1, 3), Q.OP_DATE_ORDER: (1, 3), Q.PDE_FILL_DATE: (1, 4),
        Q.PDE_DAYS_SUPPLY: (2, 4), Q.PDE_AFTER_DEATH: (1, 4), Q.PDE_UNCOVERED: (2, 4)}


def test_single_rules_equal_the_report(dirty):
    report = {r["check_name"]: (r["n_flagged"], r["n_records"]) for r in S.quality_checks(dirty).collect()}
    people, deaths = dirty["stg_bene"], Q.death_dates(dirty["stg_bene"])
    rules = [Q.after_death(dirty["stg_pde"], "fill_dt", deaths, Q.PDE_AFTER_DEATH),
             Q.orphans(dirty["stg_inpatient"], people, Q.IP_ORPHANS),
             Q.uncovered(dirty["stg_pde"], "fill_dt", people, "part_d_months", Q.PDE_UNCOVERED)]
    for row in (r.first() for r in rules):
        assert report[row["check_name"]] == (row["n_flagged"], row["n_records"])


def test_study_of_another_year_and_covariate_by_hand(spark, tmp_path):
    # Made-up persons of 2010: `Old` enters with heart failure before the index
    # date and a stay after it, `Young` is too young, `Known` was ill before.
    people = all_years({"Old": {"sp_chf": "1"}, "Young": {"bene_birth_dt": "19800101"}, "Known": {}})
    outpatient = [claim("Old", "1", "20100310", ["3110"]), claim("Old", "2", "20100101", ["4280"]),
                  claim("Young", "3", "20100310", ["311"]),
                  claim("Known", "4", "20100310", ["311"]), claim("Known", "5", "20091201", ["311"])]
    raw = release(spark, people, [claim("Old", "6", "20100401")], outpatient, [])
    study = S.Study(index_year=2010, age_on=dt.date(2010, 1, 1), enrollment_years=(2009, 2010),
                    covariates={"cc_chf": "chf_2010"})
    rows = S.run_study(spark, raw, str(tmp_path / "out"), study).collect()
    assert len(rows) == 1
    row = rows[0].asDict()
    assert (row["bene_id"], row["charlson_index"], row["chf_2010"], row["hospitalized_1y"],
            row["age_at_index"]) == ("Old", 1, True, True, 70)
    counts = {r["table_name"] for r in S.output_counts(spark, str(tmp_path / "out")).collect()}
    assert counts == set(S.STUDY_TABLES)
    report = (tmp_path / "out/reports/table1").glob("*.csv")
    assert "chf 2010,100.0%" in "".join(p.read_text() for p in report)


def test_attrition_is_in_order_and_reads_claims_once(spark, small):
    report = J.attrition_report(spark, small)
    rows = report.collect()
    assert [r["step"] for r in rows] == list(range(1, 8))
    left = [r["n_remaining"] for r in rows]
    assert [r["excluded"] for r in rows] == [0] + [a - b for a, b in zip(left, left[1:])]
    text = report._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("icd9_dgns_cd_10") and text.count("Relation [") <= 5


def test_codes_are_matched_before_the_shuffle_by_person(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = J.population_comorbidity(spark, small)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "Join" in line]
    match = next(line for line in joins if "prefix" in line)
    person = [line for line in joins if "bene_id" in line]
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    assert "BroadcastHashJoin" in match and any(depth(p) < depth(match) for p in person)


@pytest.fixture(scope="module")
def folders(spark, small, tmp_path_factory):
    """The small release as folders of several files, with two more claim columns."""
    out = tmp_path_factory.mktemp("release")
    for name in ("bene_2008", "bene_2009", "bene_2010", "inpatient_claims", "outpatient_claims",
                 "drug_events"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        if name.endswith("claims"):
            df = df.withColumn("icd9_dgns_cd_11", F.lit("311")).withColumn("hcpcs_cd_1", F.lit("x"))
        df.repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_every_delivered_column_is_kept(spark, folders):
    raw = load_release(spark, folders)
    assert {"icd9_dgns_cd_11", "hcpcs_cd_1"} <= set(raw["raw_inpatient"].columns)
    positions = {r[0] for r in J.unpivot_outpatient_codes(spark, folders).select("dx_position")
                 .distinct().collect()}
    assert 11 in positions


def test_streams_read_folders_of_files(spark, folders):
    rules = {r["check_name"]: r["n_flagged"] for r in J.quality_report(spark, folders).collect()}
    rows = stream_quality_counts(spark, folders).collect()
    assert len(rows) == 7 and all(rules[r["check_name"]] == r["n_flagged"] for r in rows)
    batch = C.code_set_events(J.stage_diagnoses(spark, folders))
    assert stream_depression_events(spark, folders).exceptAll(batch).count() == 0


@pytest.mark.parametrize("line", ["1,2", "1,2,3,4"])
def test_csv_rows_of_another_width_always_fail(spark, tmp_path, line):
    (tmp_path / "t.csv").write_text(f"a,b,c\n1,2,3\n{line}\n")
    df = read_raw_csv(spark, str(tmp_path / "t.csv"))
    for use in (df.count, df.select("a").collect, Q.not_null(df, "a", "a").collect):
        with pytest.raises(Exception, match="MALFORMED|malformed|FAILED_READ"):
            use()
