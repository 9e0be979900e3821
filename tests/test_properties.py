"""Typing rules against a plain-Python statement of them, study invariants, and
a made-up release where one person holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import math
import re

from builders import all_years, claim, fill, release
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.operators import cohort as C
from claimflow.operators import staging as T
from claimflow.plans import jobs as J
from claimflow.plans import study as S

NUMERIC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{8}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[4:6]), int(t[6:]))
    except ValueError:
        return None


def py_whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMERIC.match(t):
        return None
    x = float(t)
    if math.isinf(x):
        return None
    r = math.floor(abs(x) + 0.5) * (1 if x >= 0 else -1)
    return int(r) if -2**31 <= r < 2**31 else None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 .-+eX", max_size=10),
    st.sampled_from(["00000101", "20090229", "20080229", " 19991231", "1.5e3", "-0.5", "+7"]),
    st.builds(lambda d, pad: " " * pad + d.strftime("%Y%m%d") + " " * pad,
              st.dates(dt.date(1890, 1, 1), dt.date(2011, 12, 31)), st.integers(0, 2)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_typing_matches_plain_statement(spark, values):
    raw = spark.createDataFrame([(v, v) for v in values], "d string, n string")
    spec = (T.ColumnSpec("d", "d", T.DATE), T.ColumnSpec("n", "n", T.INT))
    got = [tuple(r) for r in T.apply_types(raw, spec).collect()]
    want = [(py_date(v), py_whole(v)) for v in values]
    assert got == want


def test_study_invariants_and_partition_independence(spark, medium):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            cohort = sorted(map(tuple, J.analysis_cohort(spark, medium).collect()), key=str)
            attrition = sorted(map(tuple, J.attrition_report(spark, medium).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        return cohort, attrition

    cohort, attrition = run(8)
    assert (cohort, attrition) == run(3)
    counts = [r[2] for r in attrition]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == J.require_alive_at_index(spark, medium).count()
    assert sum(r[3] for r in attrition) == counts[0] - counts[-1]
    for row in cohort:
        charlson, hospitalized, died, days = row[5], row[7], row[8], row[9]
        assert 0 <= charlson <= 29 and 0 <= days <= 365
        assert hospitalized is not None and died is not None


def test_one_person_with_a_third_of_all_rows(spark):
    # Made-up release: person "hot" has as many claims and fills as everyone else.
    people = {f"p{i}": {"bene_birth_dt": "19350101"} for i in range(20)}
    people["hot"] = {"bene_birth_dt": "19350101"}
    bene = all_years(people, {("hot", 2008): {"plan_cvrg_mos_num": "0"}})
    outpatient = [claim(p, f"o{p}", "20090301", ["311"]) for p in people]
    outpatient += [claim("hot", f"h{i}", f"2009{1 + i % 12:02d}{1 + i % 28:02d}",
                         ["4280" if i % 2 else "29630"]) for i in range(40)]
    inpatient = [claim("hot", f"i{i}", f"2009{1 + i % 12:02d}15") for i in range(20)]
    drugs = [fill("hot", f"d{i}", f"2008{1 + i % 12:02d}10", "30") for i in range(60)]
    drugs += [fill(p, f"x{p}", "20080110", "30") for p in people]
    st_ = S.stage_release(release(spark, bene, inpatient, outpatient, drugs))
    report = {r["check_name"]: r["n_flagged"] for r in S.quality_checks(st_).collect()}
    assert report["pde: fill in a year without Part D coverage"] == 61
    flags = S.study_flags(st_)
    steps = [r["n_remaining"] for r in
             sorted(C.attrition_counts(flags).collect(), key=lambda r: r["step"])]
    assert steps == [21, 21, 20, 20, 20, 20, 20]
