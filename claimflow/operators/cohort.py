"""Cohort selection: seven ordered criteria, each defined once.

Every criterion is written as a person-level fact (one aggregate keyed by
`bene_id`) or a row predicate. The single-step operators apply one
criterion as a filter or semi/anti join, for composing custom studies.
`cohort_flags` evaluates all of them over the base population at once, so
attrition counts and every step's rows come from one frame instead of
seven chained re-computations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.codes import DEPRESSION_PREFIXES
from claimflow.functions.parsing import sql_string

BASE_COLUMNS = ("bene_id", "birth_dt", "sex", "race_cd", "death_dt")
COVERAGE_PARTS = ("part_a_months", "part_b_months", "part_d_months")

# Attrition labels of the default depression study, in step order.
STEP_LABELS = (
    "Beneficiaries with a 2009 record",
    "Aged 65 or older on Jan 1, 2009",
    "Continuous Part A, B, and D coverage in 2008-2009",
    "Fee-for-service only (no HMO months) in 2008-2009",
    "Depression diagnosis in 2009 (index date = first)",
    "New diagnosis: none in the prior 365 days",
    "Alive on the index date",
)


def _year_start(year: int) -> Column:
    return F.lit(dt.date(year, 1, 1))


def code_set_rows(dx: DataFrame, prefixes: Sequence[str] = DEPRESSION_PREFIXES) -> DataFrame:
    """Dated diagnosis rows `(bene_id, dx_dt)` with a code of the set, repeats kept."""
    if not prefixes:
        raise ValueError("a code set needs at least one prefix")
    match = None
    for p in prefixes:
        cond = F.col("icd9").startswith(p)
        match = cond if match is None else (match | cond)
    return dx.where(F.col("dx_dt").isNotNull() & match).select("bene_id", "dx_dt")


def code_set_events(dx: DataFrame, prefixes: Sequence[str] = DEPRESSION_PREFIXES) -> DataFrame:
    """Distinct dated events `(bene_id, dx_dt)` with a code starting with a prefix.

    Matching is literal on the code text. Undated rows are dropped.
    """
    return code_set_rows(dx, prefixes).distinct()


def base_population(bene: DataFrame, year: int = 2009) -> DataFrame:
    """Step 1: every beneficiary row of `year`, with its demographics and death date."""
    return bene.where(F.col("year") == year).select(*BASE_COLUMNS)


def age_ok(on: dt.date = dt.date(2009, 1, 1), years: float = 65.0) -> Column:
    """Aged at least `years` on `on`, with age = days / 365.25; unknown birth fails."""
    return (F.datediff(F.lit(on), F.col("birth_dt")) / F.lit(365.25)) >= F.lit(float(years))


def require_min_age(cohort: DataFrame, on: dt.date = dt.date(2009, 1, 1),
                    years: float = 65.0) -> DataFrame:
    """Step 2: keep rows aged `years` or older on `on`."""
    return cohort.where(age_ok(on, years))


def enrollment_aggs(years: Sequence[int], parts: Sequence[str] = COVERAGE_PARTS) -> list[Column]:
    """`enrolled` and `fee_for_service` aggregates over a person's rows of `years`.

    Rows of other years or without one (other sources in a union) are ignored.
    """
    full = None
    for p in parts:
        cond = F.col(p) == 12
        full = cond if full is None else (full & cond)
    full = F.coalesce(full, F.lit(False))
    enrolled = present = None
    for y in years:
        in_year = F.col("year") == y
        has = F.coalesce(F.max(in_year), F.lit(False))
        has_full = F.coalesce(F.max(in_year & full), F.lit(False))
        present = has if present is None else (present & has)
        enrolled = has_full if enrolled is None else (enrolled & has_full)
    months = F.when(F.col("year").isin(list(years)), F.col("hmo_months"))
    ffs = present & F.coalesce(F.max(months) == 0, F.lit(False))
    return [enrolled.alias("enrolled"), ffs.alias("fee_for_service")]


def enrollment_facts(bene: DataFrame, years: Sequence[int] = (2008, 2009),
                     parts: Sequence[str] = COVERAGE_PARTS) -> DataFrame:
    """Per person over `years`: `enrolled` and `fee_for_service`.

    `enrolled`: every year has a row with exactly 12 months of every part.
    `fee_for_service`: every year has a row and the largest non-NULL HMO
    month count over those rows is 0 (all-NULL fails). One aggregate with
    map-side combining; no distinct aggregation.
    """
    return (bene.where(F.col("year").isin(list(years)))
            .groupBy("bene_id").agg(*enrollment_aggs(years, parts)))


def require_continuous_enrollment(cohort: DataFrame, bene: DataFrame,
                                  years: Sequence[int] = (2008, 2009),
                                  parts: Sequence[str] = COVERAGE_PARTS) -> DataFrame:
    """Step 3: keep persons with full coverage of every part in every year."""
    ok = enrollment_facts(bene, years, parts).where("enrolled").select("bene_id")
    return cohort.join(ok, "bene_id", "left_semi")


def require_fee_for_service(cohort: DataFrame, bene: DataFrame,
                            years: Sequence[int] = (2008, 2009)) -> DataFrame:
    """Step 4: keep persons with rows in every year and no HMO months."""
    ok = enrollment_facts(bene, years).where("fee_for_service").select("bene_id")
    return cohort.join(ok, "bene_id", "left_semi")


def index_dates(events: DataFrame, year: int = 2009) -> DataFrame:
    """First event of each person within calendar `year`: `bene_id`, `index_dt`."""
    in_year = ((F.col("dx_dt") >= _year_start(year)) & (F.col("dx_dt") < _year_start(year + 1)))
    return events.where(in_year).groupBy("bene_id").agg(F.min("dx_dt").alias("index_dt"))


def assign_index_date(cohort: DataFrame, events: DataFrame, year: int = 2009) -> DataFrame:
    """Step 5: keep persons with an event in `year`; `index_dt` is the first one."""
    return cohort.join(index_dates(events, year), "bene_id", "inner")


def apply_washout(cohort: DataFrame, events: DataFrame, days: int = 365) -> DataFrame:
    """Step 6: drop persons with an event in `[index_dt - days, index_dt)`."""
    ev = events.select(F.col("bene_id").alias("ev_bene_id"), "dx_dt")
    cond = ((F.col("bene_id") == F.col("ev_bene_id"))
            & (F.col("dx_dt") >= F.date_sub("index_dt", days))
            & (F.col("dx_dt") < F.col("index_dt")))
    return cohort.join(ev, cond, "left_anti")


def alive_ok() -> Column:
    """No death date, or death on or after the index date."""
    return F.col("death_dt").isNull() | (F.col("death_dt") >= F.col("index_dt"))


def require_alive_at_index(cohort: DataFrame) -> DataFrame:
    """Step 7: keep persons alive on the index date."""
    return cohort.where(alive_ok())


def index_aggs(year: int, date: Column | None = None) -> list[Column]:
    """First event date in `year` and last event date before it, over `dx_dt` or another date."""
    date = F.col("dx_dt") if date is None else date
    start, end = _year_start(year), _year_start(year + 1)
    in_year = (date >= start) & (date < end)
    return [F.min(F.when(in_year, date)).alias("index_dt"),
            F.max(F.when(date < start, date)).alias("last_prior_dt")]


def washout_ok(days: int) -> Column:
    """No earlier event, or the last one lies more than `days` before the index date."""
    return (F.col("last_prior_dt").isNull()
            | (F.col("last_prior_dt") < F.date_sub("index_dt", days)))


def person_facts(bene: DataFrame, events: DataFrame, year: int = 2009,
                 enrollment_years: Sequence[int] = (2008, 2009),
                 parts: Sequence[str] = COVERAGE_PARTS, washout_days: int = 365) -> DataFrame:
    """Enrollment, fee-for-service, index date and washout per person, in one aggregate.

    Beneficiary rows of the enrollment years and event rows (`bene_id`,
    `dx_dt`; repeats allowed, since only minima and maxima are taken) are
    stacked and grouped once by person, so one shuffle serves four criteria.
    """
    rows = bene.where(F.col("year").isin(list(enrollment_years))).select(
        "bene_id", "year", *parts, "hmo_months", F.lit(None).cast("date").alias("dx_dt"))
    ev = events.select("bene_id", "dx_dt")
    facts = rows.unionByName(ev, allowMissingColumns=True).groupBy("bene_id").agg(
        *enrollment_aggs(enrollment_years, parts), *index_aggs(year))
    return facts.select("bene_id", "enrolled", "fee_for_service", "index_dt",
                        washout_ok(washout_days).alias("washout_ok"))


def cohort_flags(bene: DataFrame, events: DataFrame, *, year: int = 2009,
                 age_on: dt.date = dt.date(2009, 1, 1), min_age: float = 65.0,
                 enrollment_years: Sequence[int] = (2008, 2009), washout_days: int = 365,
                 deaths: DataFrame | None = None) -> DataFrame:
    """Base population rows with `index_dt` and `step`, the last step each row passes.

    Rows with `step >= k` are exactly the rows remaining after step k.
    With `deaths` (`bene_id`, `death_dt`), the death date is taken from it
    instead of the base row.
    """
    base = base_population(bene, year)
    if deaths is not None:
        base = (base.drop("death_dt").join(deaths, "bene_id", "left")
                .select(*BASE_COLUMNS))
    flags = base.join(person_facts(bene, events, year, enrollment_years,
                                   washout_days=washout_days), "bene_id", "left")
    passes = [
        age_ok(age_on, min_age),
        F.col("enrolled"),
        F.col("fee_for_service"),
        F.col("index_dt").isNotNull(),
        F.col("washout_ok"),
        alive_ok(),
    ]
    step = leading_passes(passes)
    return flags.select(*BASE_COLUMNS, "index_dt", step.alias("step"))


def leading_passes(passes: Sequence[Column]) -> Column:
    """1 + the number of leading criteria passed; NULL counts as failed."""
    out = F.lit(len(passes) + 1)
    for k in range(len(passes), 0, -1):
        out = F.when(~F.coalesce(passes[k - 1], F.lit(False)), F.lit(k)).otherwise(out)
    return out


def cohort_step(flags: DataFrame, step: int) -> DataFrame:
    """Rows remaining after `step` (1-7); index date carried from step 5 on."""
    cols = list(BASE_COLUMNS) + (["index_dt"] if step >= 5 else [])
    return flags.where(F.col("step") >= step).select(*cols)


def attrition_counts(flags: DataFrame, labels: Sequence[str] = STEP_LABELS) -> DataFrame:
    """Rows remaining after each step: `step`, `criterion`, `n_remaining`, in one pass."""
    counts = flags.selectExpr(*[f"count_if(step >= {k}) AS n{k}"
                                for k in range(1, len(labels) + 1)])
    entries = ", ".join(
        f"named_struct('step', {k}, 'criterion', {sql_string(label)}, "
        f"'n_remaining', CAST(n{k} AS BIGINT))" for k, label in enumerate(labels, start=1))
    return counts.selectExpr(f"inline(array({entries}))")


def exclusion_audit(flags: DataFrame, labels: Sequence[str] = STEP_LABELS) -> DataFrame:
    """Each base-population row with `last_step` passed and `left_at`, the
    criterion that removed it (NULL for rows in the final cohort).

    Rows with `last_step >= k` are exactly the rows counted at step k.
    """
    whens = " ".join(f"WHEN {k} THEN {sql_string(label)}"
                     for k, label in enumerate(labels[1:], start=1))
    return flags.selectExpr(*BASE_COLUMNS, "index_dt", "step AS last_step",
                            f"CASE step {whens} END AS left_at")


def attrition_report(counts: DataFrame) -> DataFrame:
    """Adds `excluded`: the previous step's count minus this one's, 0 for step 1; in step order.

    `counts` has one row per step, so a single window over it is small.
    """
    return counts.selectExpr(
        "step", "criterion", "n_remaining",
        "CAST(lag(n_remaining, 1, n_remaining) OVER (ORDER BY step) - n_remaining AS BIGINT)"
        " AS excluded").orderBy("step")
