"""Boundary cases of the cohort, comorbidity, quality and report rules.

Each case builds a tiny made-up release; the index date is 2009-03-01.
"""

from __future__ import annotations

from builders import all_years, bene, claim, fill, release

from claimflow.operators import cohort as C
from claimflow.operators import quality as Q
from claimflow.operators import reports as R
from claimflow.operators import staging as T
from claimflow.plans import study as S

OLD = {"bene_birth_dt": "19350101"}


def staged(spark, people, overrides=None, inpatient=(), outpatient=(), drugs=()):
    return S.stage_release(release(spark, all_years(people, overrides), list(inpatient),
                                   list(outpatient), list(drugs)))


def index_claim(person, date="20090301", codes=("311",), clm=None):
    return claim(person, clm or f"o{person}{date}", date, list(codes))


def step_counts(st, study=S.DEPRESSION_STUDY):
    rows = C.attrition_counts(S.study_flags(st, study)).collect()
    return [r["n_remaining"] for r in sorted(rows, key=lambda r: r["step"])]


def cohort_rows(spark, st, study=S.DEPRESSION_STUDY):
    final = C.cohort_step(S.study_flags(st, study), 7)
    return {r["bene_id"]: r for r in
            S.final_cohort_outputs(spark, st, final, study)["cohort"].collect()}


def test_age_boundary(spark):
    st = staged(spark, {"a": {"bene_birth_dt": "19440101"}, "b": {"bene_birth_dt": "19440102"},
                        "c": {"bene_birth_dt": "1944X"}},
                outpatient=[index_claim(p) for p in "abc"])
    assert step_counts(st)[:2] == [3, 1]


def test_hmo_null_months(spark):
    st = staged(spark, {"a": OLD, "b": OLD},
                {("a", 2008): {"bene_hmo_cvrage_tot_mons": None},
                 ("b", 2008): {"bene_hmo_cvrage_tot_mons": None},
                 ("b", 2009): {"bene_hmo_cvrage_tot_mons": None}},
                outpatient=[index_claim(p) for p in "ab"])
    assert step_counts(st)[2:4] == [2, 1]


def test_washout_edges(spark):
    st = staged(spark, {"a": OLD, "b": OLD},
                outpatient=[index_claim("a"), index_claim("b"),
                            index_claim("a", "20080301"), index_claim("b", "20080229")])
    assert step_counts(st)[4:6] == [2, 1]
    assert set(cohort_rows(spark, st)) == {"b"}


def test_death_at_index(spark):
    st = staged(spark, {"a": OLD, "b": OLD},
                {("a", 2009): {"bene_death_dt": "20090301"},
                 ("b", 2009): {"bene_death_dt": "20090228"}},
                outpatient=[index_claim("a"), index_claim("b")])
    assert step_counts(st)[5:] == [2, 1]
    row = cohort_rows(spark, st)["a"]
    assert (row["days_followed"], row["died_1y"]) == (0, True)


def test_admission_window_edges(spark):
    people = {p: OLD for p in "abc"}
    admits = [claim("a", "ia", "20090301"), claim("b", "ib", "20100301"),
              claim("c", "ic", "20100302")]
    st = staged(spark, people, inpatient=admits,
                outpatient=[index_claim(p) for p in people])
    rows = cohort_rows(spark, st)
    assert [rows[p]["hospitalized_1y"] for p in "abc"] == [False, True, False]
    assert [rows[p]["days_followed"] for p in "abc"] == [365, 365, 365]


def test_admission_after_death_still_counts(spark):
    st = staged(spark, {"a": OLD}, {("a", 2009): {"bene_death_dt": "20090311"}},
                inpatient=[claim("a", "ia", "20090321")], outpatient=[index_claim("a")])
    row = cohort_rows(spark, st)["a"]
    assert (row["hospitalized_1y"], row["died_1y"], row["days_followed"]) == (True, True, 10)


def test_death_only_on_later_row(spark):
    st = staged(spark, {"a": OLD}, {("a", 2010): {"bene_death_dt": "20100115"}},
                outpatient=[index_claim("a")])
    assert cohort_rows(spark, st)["a"]["died_1y"] is False
    any_death = S.Study(death_source=S.ANY_RECORD)
    row = cohort_rows(spark, st, any_death)["a"]
    assert row["died_1y"] is True and row["days_followed"] == 320


def score_of(spark, codes, date="20080601"):
    st = staged(spark, {"a": OLD}, outpatient=[index_claim("a"), claim("a", "b", date, codes)])
    return cohort_rows(spark, st)["a"]["charlson_index"]


def test_comorbidity_scores(spark):
    assert score_of(spark, ["4280"], "20090301") == 0
    assert score_of(spark, ["40403"]) == 3
    assert score_of(spark, ["4373"]) == 2
    assert score_of(spark, ["5715", "5723"]) == 3
    assert score_of(spark, ["1629", "1970"]) == 6


def test_code_positions(spark):
    rows = [claim("a", "x", "20090301", [], admtng_icd9_dgns_cd="311"),
            claim("b", "y", "20090301", [None] * 9 + ["311"])]
    st = staged(spark, {"a": OLD, "b": OLD}, outpatient=rows)
    dx = [(r["bene_id"], r["dx_position"]) for r in st["stg_claim_dx"].collect()]
    assert dx == [("b", 10)]
    assert step_counts(st)[4] == 1


def test_repeated_qualifying_row_multiplies(spark):
    years = all_years({"a": OLD})
    years[2009].append(bene("a", **OLD))
    st = S.stage_release(release(spark, years, [], [index_claim("a")], []))
    assert counts(S.quality_checks(st))[Q.BENE_DUPLICATES] == 1
    assert step_counts(st)[-1] == 2
    final = C.cohort_step(S.study_flags(st), 7)
    assert S.final_cohort_outputs(spark, st, final)["cohort"].count() == 4


def counts(report):
    return {r["check_name"]: r["n_flagged"] for r in report.collect()}


def test_null_segment_duplicates(spark):
    one = [claim("a", "1", "20090101", segment=None)]
    st1 = staged(spark, {"a": OLD}, inpatient=one)
    st2 = staged(spark, {"a": OLD}, inpatient=one * 2)
    assert counts(S.quality_checks(st1))[Q.IP_DUPLICATES] == 0
    assert counts(S.quality_checks(st2))[Q.IP_DUPLICATES] == 1


def test_age_rule_counts_calendar_years(spark):
    years = {2009: [bene("a", bene_birth_dt="18981231"), bene("b", bene_birth_dt="18990101")]}
    st = S.stage_release(release(spark, years, [], [], []))
    assert counts(S.quality_checks(st))[Q.BENE_AGE] == 1


def test_coverage_rule_checks_parts_a_and_d(spark):
    years = {2009: [bene("a", plan_cvrg_mos_num="13"), bene("b", bene_smi_cvrage_tot_mons="13")]}
    st = S.stage_release(release(spark, years, [], [], []))
    assert counts(S.quality_checks(st))[Q.BENE_COVERAGE] == 1


def test_days_supply_rule(spark):
    fills = [fill("a", str(i), "20090101", d) for i, d in
             enumerate(["30.0", "365", "366", "-1", "abc"])]
    st = staged(spark, {"a": OLD}, drugs=fills)
    assert counts(S.quality_checks(st))[Q.PDE_DAYS_SUPPLY] == 3
    assert sorted(r["days_supply"] for r in st["stg_pde"].collect()
                  if r["days_supply"] is not None) == [-1, 30, 365, 366]


def test_yearly_files_align_by_name(spark):
    from claimflow.sources.raw import union_by_year
    a = spark.createDataFrame([("1", "x")], "desynpuf_id string, sp_depressn string")
    b = spark.createDataFrame([("y", "2", "e")], "sp_depressn string, desynpuf_id string, extra string")
    rows = union_by_year({2008: a, 2009: b}).collect()
    got = sorted((r["desynpuf_id"], r["sp_depressn"], r["extra"], r["file_year"]) for r in rows)
    assert got == [("1", "x", None, 2008), ("2", "y", "e", 2009)]


def test_table_one_rounds_half_to_even(spark):
    rows = [("F" if i == 0 else (None if i == 1 else "M"),) for i in range(16)]
    cohort = spark.createDataFrame(rows, "sex string").selectExpr(
        "sex", "'1' AS race_cd", "70 AS age_at_index", "CAST(0 AS BIGINT) AS charlson_index",
        "CAST(NULL AS BOOLEAN) AS cms_depression_flag_2009", "false AS hospitalized_1y",
        "false AS died_1y")
    table = {r["characteristic"]: r["value"] for r in R.table_one(cohort).collect()}
    assert table["Female"] == "6.2%"
    assert table["CMS chronic-condition depression flag (2009)"] == "0.0%"
    assert table["Beneficiaries"] == "16"


def test_table_one_of_empty_cohort(spark):
    cohort = spark.createDataFrame([], "sex string, race_cd string, age_at_index int, "
                                   "charlson_index bigint, cms_depression_flag_2009 boolean, "
                                   "hospitalized_1y boolean, died_1y boolean")
    table = {r["characteristic"]: r["value"] for r in R.table_one(cohort).collect()}
    assert table["Beneficiaries"] == "0"
    assert table["Female"] == "nan%"
    assert table["Age at index, mean (SD)"] == "nan (nan)"


def test_typing_rules(spark):
    raw = spark.createDataFrame(
        [(" 20080221 ", "12.0", "1", "1"), ("2010029", " 12", "2", ""),
         ("20090231", "7.5", "0", None), ("2009XXXX", "N/A", None, "2"), (None, "1.5d", "", "x")],
        "d string, n string, s string, f string")
    spec = (T.ColumnSpec("d", "d", T.DATE), T.ColumnSpec("n", "n", T.INT),
            T.ColumnSpec("s", "s", T.MAP, T.SEX_LABELS), T.ColumnSpec("f", "f", T.FLAG))
    got = [tuple(r) for r in T.apply_types(raw, spec).collect()]
    import datetime as dt
    assert got == [(dt.date(2008, 2, 21), 12, "M", True), (None, 12, "F", False),
                   (None, 8, None, None), (None, None, None, False), (None, None, None, False)]
