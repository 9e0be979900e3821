"""Matched controls against brute force; hazard ratios against the equations that define them."""

import datetime as dt
import math
import random

import pytest

from claimflow.operators.hazards import hazard_ratios
from claimflow.operators.matching import nearest_controls
from claimflow.plans import jobs as J

PERSON = "bene_id string, sex string, birth_dt date, until_dt date"
CASE = "case_id string, sex string, birth_dt date, index_dt date"


def test_controls_equal_brute_force(spark):
    # Made-up persons: many share a birth date, some are far from all others.
    rng, start = random.Random(3), dt.date(1930, 1, 1)
    day = lambda most: start + dt.timedelta(days=rng.choice([rng.randrange(6), rng.randrange(most)]))
    until = lambda: rng.choice([None, dt.date(2009, rng.randrange(1, 13), 1)])
    persons = [(f"p{i:03}", rng.choice(["F", "F", "M", None]), day(3000), until()) for i in range(300)]
    persons += [("old", "X", dt.date(1890, 1, 1), None), ("young", "X", dt.date(1944, 1, 1), None)]
    cases = [(f"c{i:02}", rng.choice(["F", "M", None]), day(3000), dt.date(2009, rng.randrange(1, 13), 1))
             for i in range(60)] + [("few", "X", dt.date(1943, 1, 1), dt.date(2009, 5, 5))]
    expected = set()
    for case_id, sex, born, index in cases:
        possible = sorted((abs((b - born).days), p) for p, s, b, u in persons if s == sex and (u is None or u > index))
        expected |= {(case_id, p, index) for _, p in possible[:4]}
    got = nearest_controls(spark.createDataFrame(cases, CASE), spark.createDataFrame(persons, PERSON)).collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected)


def test_no_cases_or_no_controls(spark):
    person, case = ("p", "F", dt.date(1930, 1, 1), None), ("c", "F", dt.date(1930, 1, 1), dt.date(2009, 1, 1))
    for cases, persons in (([], [person]), ([case], [])):
        assert nearest_controls(spark.createDataFrame(cases, CASE), spark.createDataFrame(persons, PERSON)).isEmpty()


def test_hazard_ratios_solve_their_equations(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        age, female = rng.randrange(65, 90), rng.randrange(2)
        day = min(365, int(rng.expovariate(0.002 * math.exp(0.04 * (age - 75) - 0.5 * female))) + 1)
        rows.append((day, day < 365 and rng.random() < 0.8, age, female))
    got = {r["covariate"]: r for r in hazard_ratios(
        spark.createDataFrame(rows, "day int, event boolean, age int, female int"), ["age", "female"]).collect()}
    beta = [got["age"]["coefficient"], got["female"]["coefficient"]]

    def slope(beta):
        total = [0.0, 0.0]
        for day, event, *x in rows:
            if event:
                at_risk = [(math.exp(beta[0] * (r[2] - 75) + beta[1] * r[3]), r[2:]) for r in rows if r[0] >= day]
                whole = sum(w for w, _ in at_risk)
                for k in range(2):
                    total[k] += x[k] - sum(w * v[k] for w, v in at_risk) / whole
        return total

    assert slope(beta) == pytest.approx([0, 0], abs=1e-5)
    # The information matrix is the negative change of the slope.
    h = 1e-4
    change = lambda up, down: [(lo - hi) / (2 * h) for hi, lo in zip(slope(up), slope(down), strict=True)]
    by_age = change([beta[0] + h, beta[1]], [beta[0] - h, beta[1]])
    by_sex = change([beta[0], beta[1] + h], [beta[0], beta[1] - h])
    determinant = by_age[0] * by_sex[1] - by_age[1] * by_sex[0]
    assert got["age"]["standard_error"] == pytest.approx(math.sqrt(by_sex[1] / determinant), rel=1e-3)
    assert got["female"]["standard_error"] == pytest.approx(math.sqrt(by_age[0] / determinant), rel=1e-3)
    assert got["age"]["hazard_ratio"] == pytest.approx(math.exp(beta[0]))


@pytest.mark.parametrize("rows", [[], [(5, False, 1)], [(5, True, 1), (9, False, 1)],
                                  [(5, True, 1), (6, True, 1), (9, False, 0), (9, False, 0)]])
def test_no_finite_hazard_ratio(spark, rows):
    got = hazard_ratios(spark.createDataFrame(rows, "day int, event boolean, x int"), ["x"]).collect()
    assert [r["covariate"] for r in got] == ["x"]


def test_studies_of_a_release(spark, medium):
    members = J.matched_control_study(spark, medium).collect()
    cases = {r["case_id"] for r in members if r["is_case"]}
    assert cases == {r["bene_id"] for r in J.require_alive_at_index(spark, medium).collect()}
    assert len({(r["case_id"], r["bene_id"]) for r in members}) == len(members)
    assert all(r["is_case"] == (r["case_id"] == r["bene_id"]) for r in members)
    ratios = J.admission_hazard_ratios(spark, medium).collect()
    assert [r["covariate"] for r in ratios] == ["age_at_index", "female", "charlson_index"]
