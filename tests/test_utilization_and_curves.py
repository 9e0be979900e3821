"""Totals per person-year, hospital stays, survival curve, flagged records and studies of many conditions."""

import datetime as dt
from collections import Counter

import pytest

from builders import all_years, bene, claim, fill, release
from claimflow.operators import outcomes as O
from claimflow.operators import utilization as U
from claimflow.operators import violations as V
from claimflow.plans import condition_studies as CS
from claimflow.plans import jobs as J
from claimflow.plans import study as S


def test_person_years_by_hand(spark):
    # Made-up persons: `Busy` has every kind of care, `Well` none; `Gone` has no row of 2010.
    people = {2009: [bene("Busy"), bene("Busy"), bene("Well")], 2010: [bene("Busy")]}
    inpatient = [claim("Busy", "1", "20090101", clm_pmt_amt="100.10"), claim("Busy", "2", "20091231", clm_pmt_amt="-0.05"),
                 claim("Busy", "3", "2009XX01", clm_pmt_amt="7"), claim(None, "4", "20090101", clm_pmt_amt="7")]
    outpatient = [claim("Busy", "5", "20100101", clm_pmt_amt=None)] * 2 + [claim("Gone", "6", "20100101")]
    drugs = [fill("Busy", "7", "20090203", "30", tot_rx_cst_amt="12.50"), fill("Busy", "8", "20110101", "30")]
    got = {tuple(r) for r in U.person_year_utilization(
        S.stage_release(release(spark, people, inpatient, outpatient, drugs))).collect()}
    assert got == {("Busy", 2009, 2, 100.05, 0, 0.0, 1, 12.5), ("Busy", 2010, 0, 0.0, 2, 0.0, 0, 0.0),
                   ("Well", 2009, 0, 0.0, 0, 0.0, 0, 0.0)}


def test_stays_by_hand(spark):
    day = lambda m, d: dt.date(2009, m, d)
    rows = [("A", "1", day(3, 1), day(3, 5)), ("A", "1", day(3, 1), day(3, 5)), ("A", "2", day(3, 6), day(3, 9)),
            ("A", "3", day(4, 8), day(4, 8)), ("A", "4", day(5, 9), day(5, 9)), ("A", "5", day(6, 2), day(6, 1)),
            ("B", "6", day(3, 2), day(3, 20)), ("B", "7", day(3, 4), day(3, 5)), (None, "8", day(3, 1), day(3, 2))]
    stays = U.hospital_stays(spark.createDataFrame(rows, "bene_id string, clm_id string, from_dt date, thru_dt date"))
    assert {tuple(r) for r in stays.collect()} == {
        ("A", day(3, 1), day(3, 9), 2, day(4, 8), True), ("A", day(4, 8), day(4, 8), 1, day(5, 9), False),
        ("A", day(5, 9), day(5, 9), 1, None, False), ("B", day(3, 2), day(3, 20), 2, None, False)}
    assert tuple(U.readmission_summary(stays).first()) == (4, 1, 0.25)


def test_curve_by_hand(spark):
    # On day 10 one of five is admitted and one dies; on day 20 one of three is admitted.
    rows = [(10, True), (10, False), (20, True), (365, False), (365, False)]
    got = O.event_free_curve(spark.createDataFrame(rows, "day long, admitted boolean")).orderBy("day").collect()
    assert [tuple(r)[:4] for r in got] == [(10, 5, 1, 1), (20, 3, 1, 0), (365, 2, 0, 2)]
    assert [r["admission_free"] for r in got] == pytest.approx([4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3])


def test_curve_of_a_release_counts_everybody_once(spark, medium):
    curve = J.admission_free_curve(spark, medium).collect()
    left = [r["n_at_risk"] for r in curve] + [0]
    assert all(left[i] - r["n_admitted"] - r["n_censored"] == left[i + 1] for i, r in enumerate(curve))
    assert curve[0]["n_at_risk"] == J.require_alive_at_index(spark, medium).select("bene_id").distinct().count()


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up persons and claims that break most rules, some of them twice.
    people = {2008: [bene("P", bene_birth_dt="1940XX01")] * 3,
              2009: [bene("P", plan_cvrg_mos_num="0", bene_hi_cvrage_tot_mons="0")] * 2
              + [bene("Q", bene_death_dt="20090610", bene_hi_cvrage_tot_mons="13")], 2010: [bene("Q")]}
    inpatient = [claim("P", "1", "20090301"), claim(None, "2", "20090301"), claim("X", "3", "20080301"),
                 claim("Q", "4", "20090611"), claim("Q", "4", "20080610"), claim("Q", "4", None),
                 claim("Q", "5", "20100101", segment=None), claim("Q", "5", "20100101", segment=None)]
    outpatient = [claim("P", "6", "20090231"), claim("P", "7", "20090305", end="20090304")]
    drugs = [fill("P", "8", "20090401", "30"), fill("P", "9", "", "30"), fill("Q", "10", "20100101", "0")]
    return S.stage_release(release(spark, people, inpatient, outpatient, drugs))


def test_flagged_records_by_hand(dirty):
    Q = V.Q
    got = Counter(tuple(r) for r in V.quality_violations(dirty).collect())
    assert got == Counter({
        (Q.BENE_DUPLICATES, "P", 2008): 2, (Q.BENE_DUPLICATES, "P", 2009): 1, (Q.BENE_BIRTH_DATE, "P", 2008): 3,
        (Q.BENE_COVERAGE, "Q", 2009): 1, (Q.BENE_AFTER_DEATH, "Q", 2010): 1,
        (Q.IP_DUPLICATES, "4", None): 2, (Q.IP_DUPLICATES, "5", None): 1, (Q.IP_START_DATE, "4", None): 1,
        (Q.IP_AFTER_DEATH, "4", None): 1, (Q.IP_AFTER_DEATH, "5", None): 2,
        (Q.IP_ORPHANS, "2", None): 1, (Q.IP_ORPHANS, "3", None): 1,
        (Q.IP_UNCOVERED, "1", None): 2,  # one claim meets two rows without coverage
        (Q.OP_START_DATE, "6", None): 1, (Q.OP_DATE_ORDER, "7", None): 1,
        (Q.PDE_FILL_DATE, "9", None): 1, (Q.PDE_DAYS_SUPPLY, "10", None): 1,
        (Q.PDE_AFTER_DEATH, "10", None): 1, (Q.PDE_UNCOVERED, "8", None): 2})


def test_surplus_claims_count_in_their_own_year(dirty):
    got = {r["year"]: (r["n_flagged"], r["n_records"]) for r in V.quality_report_by_year(dirty).collect()
           if r["check_name"] == V.Q.IP_DUPLICATES}
    assert got == {2008: (0, 2), 2009: (1, 3), 2010: (1, 2), None: (1, 1)}


@pytest.mark.parametrize("size", ["small", "dirty"])
def test_flagged_records_and_years_add_up_to_the_report(spark, dirty, request, size):
    staged = dirty if size == "dirty" else S.staged_release(spark, request.getfixturevalue("small"))
    report = {r["check_name"]: (r["n_flagged"], r["n_records"]) for r in S.quality_checks(staged).collect()}
    listed = Counter(r["check_name"] for r in V.quality_violations(staged).collect())
    assert {name: n for name, (n, _) in report.items() if n} == dict(listed)
    years = V.quality_report_by_year(staged).collect()
    for name, counts in report.items():
        own = [r for r in years if r["check_name"] == name]
        assert (sum(r["n_flagged"] for r in own), sum(r["n_records"] for r in own)) == counts


def test_many_studies_equal_single_ones(spark, medium, tmp_path):
    staged = S.staged_release(spark, medium)
    got = {(r["condition"], r["index_year"]): tuple(r)[2:] for r in
           CS.run_condition_studies(spark, staged, str(tmp_path)).collect()}
    assert len(got) == 10
    for key, prefixes in ((("depression", 2009), ("2962", "2963", "3004", "311")), (("alzheimers", 2010), ("290", "2941", "3312"))):
        condition, year = key
        study = S.Study(index_year=year, age_on=dt.date(year, 1, 1), enrollment_years=(year - 1, year),
                        prefixes=prefixes, covariates={f"cc_{condition}": "flag"})
        steps = [r["n_remaining"] for r in J.attrition_counts(spark, medium, study).collect()]
        rows = J.analysis_cohort(spark, medium, study).collect()
        assert got[key] == (*steps, *(sum(bool(r[c]) for r in rows) for c in ("flag", "hospitalized_1y", "died_1y")))
    report = "".join(p.read_text() for p in (tmp_path / "reports/table1_copd_2010").glob("*.csv"))
    assert "CMS chronic-condition copd flag (2010)" in report
    assert len(list((tmp_path / "reports").iterdir())) == 20


def test_studies_without_persons_have_zeros(spark, tmp_path):
    # Made-up release with one young person and no claims.
    raw = release(spark, all_years({"Young": {"bene_birth_dt": "19900101"}}), [], [], [])
    rows = CS.run_condition_studies(spark, S.stage_release(raw), str(tmp_path)).collect()
    assert len(rows) == 10 and all(tuple(r)[2:] == (1, *[0] * 9) for r in rows)
