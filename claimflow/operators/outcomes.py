"""Covariates and one-year outcomes of cohort members, anchored at `index_dt`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_event_dates(cohort: DataFrame, events: DataFrame, date_col: str = "from_dt",
                      days: int = 365) -> DataFrame:
    """Earliest event date in `(index_dt, index_dt + days]` per `(bene_id, index_dt)`.

    Only persons with such an event get a row (`first_admit_dt`).
    """
    keys = cohort.select("bene_id", "index_dt").distinct()
    ev = events.where(F.col(date_col).isNotNull()).select(
        F.col("bene_id").alias("ev_bene_id"), F.col(date_col).alias("ev_dt"))
    return (ev.join(keys,
                    (F.col("ev_bene_id") == F.col("bene_id"))
                    & (F.col("ev_dt") > F.col("index_dt"))
                    & (F.col("ev_dt") <= F.date_add("index_dt", days)),
                    "inner")
            .groupBy("bene_id", "index_dt").agg(F.min("ev_dt").alias("first_admit_dt")))


def first_event_after_index(cohort: DataFrame, events: DataFrame, date_col: str = "from_dt",
                            days: int = 365) -> DataFrame:
    """First event after the index date for each cohort row, and whether one exists.

    Returns `bene_id`, `index_dt`, `first_admit_dt` and `hospitalized_1y`,
    one row per cohort row. Events after death still count.
    """
    first = first_event_dates(cohort, events, date_col, days)
    return cohort.select("bene_id", "index_dt").join(first, ["bene_id", "index_dt"], "left").select(
        "bene_id", "index_dt", "first_admit_dt",
        F.col("first_admit_dt").isNotNull().alias("hospitalized_1y"))


def age_at_index_col() -> Column:
    """Whole years from `birth_dt` to `index_dt`: floor(days / 365.25)."""
    return F.floor(F.datediff("index_dt", "birth_dt") / F.lit(365.25)).cast("int")


def age_at_index(cohort: DataFrame) -> DataFrame:
    return cohort.select("bene_id", "index_dt", age_at_index_col().alias("age_at_index"))


def died_within_col(days: int = 365) -> Column:
    """A death date on or before `index_dt + days`; never NULL."""
    return F.coalesce(
        F.col("death_dt").isNotNull() & (F.col("death_dt") <= F.date_add("index_dt", days)),
        F.lit(False))


def death_within(cohort: DataFrame, days: int = 365) -> DataFrame:
    return cohort.select("bene_id", "index_dt", died_within_col(days).alias("died_1y"))


def days_followed_col(days: int = 365, admit_col: str = "first_admit_dt") -> Column:
    """Days to the earliest of admission, death and window end (0 to `days`)."""
    end = F.least(F.col(admit_col), F.col("death_dt"), F.date_add("index_dt", days))
    return F.datediff(end, F.col("index_dt")).cast("long")


def follow_up_time(cohort: DataFrame, first_dates: DataFrame, days: int = 365) -> DataFrame:
    """`days_followed` per cohort row; `first_dates` is `first_event_dates` output."""
    return cohort.join(first_dates, ["bene_id", "index_dt"], "left").select(
        "bene_id", "index_dt", days_followed_col(days).alias("days_followed"))


DEFAULT_COVARIATES = {"cc_depression": "cms_depression_flag_2009"}


def attach_year_covariates(cohort: DataFrame, bene: DataFrame, year: int = 2009,
                           cols: Mapping[str, str] = DEFAULT_COVARIATES) -> DataFrame:
    """Pair each cohort row with every `year` beneficiary row of the person.

    Adds the renamed person-year attributes; n repeated year rows of a person
    who appears n times give n * n rows.
    """
    yr = bene.where(F.col("year") == year).select(
        "bene_id", *[F.col(src).alias(dst) for src, dst in cols.items()])
    return cohort.join(yr, "bene_id", "left")


ANALYSIS_COLUMNS = ("bene_id", "index_dt", "sex", "race_cd", "age_at_index", "charlson_index",
                    "cms_depression_flag_2009", "hospitalized_1y", "died_1y", "days_followed")


def analysis_cohort(final_step: DataFrame, bene: DataFrame, inpatient: DataFrame,
                    score: DataFrame, year: int = 2009, days: int = 365,
                    covariates: Mapping[str, str] = DEFAULT_COVARIATES) -> DataFrame:
    """The analysis-ready cohort: demographics, comorbidity score and outcomes.

    `final_step` is the last selection step (with `index_dt` and `death_dt`),
    `score` the comorbidity score (a missing score is 0). Rows follow
    `attach_year_covariates`.
    """
    admissions = first_event_dates(final_step, inpatient, "from_dt", days)
    rows = (final_step
            .join(score.select("bene_id", "charlson_index"), "bene_id", "left")
            .join(admissions, ["bene_id", "index_dt"], "left"))
    rows = attach_year_covariates(rows, bene, year, covariates)
    return rows.select(
        "bene_id", "index_dt", "sex", "race_cd",
        age_at_index_col().alias("age_at_index"),
        F.coalesce("charlson_index", F.lit(0).cast("long")).alias("charlson_index"),
        *[F.col(dst) for dst in covariates.values()],
        F.col("first_admit_dt").isNotNull().alias("hospitalized_1y"),
        died_within_col(days).alias("died_1y"),
        days_followed_col(days).alias("days_followed"),
    )


def event_free_curve(persons: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the time to a first admission.

    `persons` has one row per person: `day`, the last day followed, and
    `admitted`, whether that day ended in an admission (else the person is
    censored). Columns: day, n_at_risk, n_admitted, n_censored, admission_free.
    Windows run over the few rows left after counting by day.
    """
    days = persons.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.count_if("admitted").alias("n_admitted"))
    onwards = Window.orderBy(F.desc("day"))
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(onwards))
    return at_risk.select(
        "day", "n_at_risk", "n_admitted", (F.col("n") - F.col("n_admitted")).alias("n_censored"),
        F.product(1 - F.col("n_admitted") / F.col("n_at_risk")).over(Window.orderBy("day"))
        .alias("admission_free"))
