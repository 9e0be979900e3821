"""Many new-diagnosis studies in one job: one scan of the claims serves them all.

A study is a condition and an index year. Events of all conditions and the
comorbidity codes are matched in one pass over the diagnoses, every person's
dates for all studies come from one aggregate, and later tables are keyed by
study.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.codes import (
    CHARLSON_CONDITIONS,
    DEPRESSION_PREFIXES,
    charlson_codes,
    charlson_hierarchy,
    prefix_lengths,
)
from claimflow.functions.parsing import sql_string
from claimflow.operators import cohort as C
from claimflow.operators import comorbidity as K
from claimflow.operators import outcomes as O
from claimflow.operators import reports as R
from claimflow.plans.study import Study, staged_release
from claimflow.sources.sinks import fresh_folder, read_table, run_concurrently, write_reports, write_tables

# Conditions with a chronic-condition flag, and the comorbidity lists that hold their codes.
CONDITION_LISTS = {
    "depression": (),
    "diabetes": ("diabetes_uncomplicated", "diabetes_complicated"),
    "chf": ("congestive_heart_failure",),
    "copd": ("chronic_pulmonary",),
    "alzheimers": ("dementia",),
}
INDEX_YEARS = (2009, 2010)
EVENT = "event:"  # marks a study's own code set among the comorbidity conditions


def studies(conditions: Sequence[str] = tuple(CONDITION_LISTS),
            years: Sequence[int] = INDEX_YEARS) -> dict[tuple[str, int], Study]:
    """The study of every condition and index year, with all rules moved to that year."""
    return {(condition, year): Study(
        index_year=year, age_on=dt.date(year, 1, 1), enrollment_years=(year - 1, year),
        prefixes=(), condition=condition.capitalize(),
        covariates={f"cc_{condition}": f"cms_{condition}_flag_{year}"})
        for condition in conditions for year in years}


def event_codes(spark: SparkSession) -> DataFrame:
    """Code prefixes of all studied conditions and of the comorbidity score: condition, weight, prefix."""
    codes = charlson_codes(spark)
    of_list = {name: condition for condition, lists in CONDITION_LISTS.items() for name in lists}
    label = F.element_at(F.create_map(*(F.lit(x) for pair in of_list.items() for x in pair)), F.col("condition"))
    own = codes.withColumn("condition", F.concat(F.lit(EVENT), label)).where("condition IS NOT NULL")
    depression = ", ".join(f"({sql_string(EVENT + 'depression')}, 0L, {sql_string(p)})" for p in DEPRESSION_PREFIXES)
    return codes.unionByName(own).unionByName(
        spark.sql(f"SELECT * FROM VALUES {depression} AS t(condition, weight, prefix)"))


def all_study_flags(bene: DataFrame, matched: DataFrame, of: Mapping[tuple[str, int], Study]) -> DataFrame:
    """Rows of every study's base population with `index_dt` and `step`, the last step they pass.

    Columns: condition, index_year, the base columns, index_dt, step.
    """
    years = sorted({year for _, year in of})
    rows = bene.select("bene_id", "year", *C.COVERAGE_PARTS, "hmo_months").unionByName(
        matched.where(F.col("condition").startswith(EVENT)).select(
            "bene_id", F.substring("condition", len(EVENT) + 1, 100).alias("condition"), "dx_dt"),
        allowMissingColumns=True)
    facts = []
    for year in years:
        study = next(s for (_, y), s in of.items() if y == year)
        enrolled, fee = C.enrollment_aggs(study.enrollment_years)
        facts += [enrolled.alias(f"enrolled_{year}"), fee.alias(f"fee_{year}")]
    for condition, year in of:
        first, earlier = C.index_aggs(year, F.when(F.col("condition") == condition, F.col("dx_dt")))
        facts += [first.alias(f"first_{condition}_{year}"), earlier.alias(f"earlier_{condition}_{year}")]
    persons = rows.where("bene_id IS NOT NULL").groupBy("bene_id").agg(*facts)
    entries = F.array(*(F.struct(
        F.lit(condition).alias("condition"), F.lit(year).alias("index_year"),
        F.col(f"enrolled_{year}").alias("enrolled"), F.col(f"fee_{year}").alias("fee_for_service"),
        F.col(f"first_{condition}_{year}").alias("index_dt"),
        F.col(f"earlier_{condition}_{year}").alias("last_prior_dt")) for condition, year in of))
    base = bene.where(F.col("year").isin(years)).select("year", *C.BASE_COLUMNS)
    each = (base.join(persons.select("bene_id", entries.alias("studies")), "bene_id", "left")
            .withColumn("study", F.explode(F.filter("studies", lambda s: s["index_year"] == F.col("year"))))
            .select(*C.BASE_COLUMNS, "study.*"))
    any_study = next(iter(of.values()))
    passes = [F.datediff(F.make_date("index_year", F.lit(1), F.lit(1)), "birth_dt") / F.lit(365.25)
              >= F.lit(float(any_study.min_age)),
              F.col("enrolled"), F.col("fee_for_service"), F.col("index_dt").isNotNull(),
              C.washout_ok(any_study.washout_days), C.alive_ok()]
    return each.select("condition", "index_year", *C.BASE_COLUMNS, "index_dt",
                       C.leading_passes(passes).alias("step"))


def run_condition_studies(spark: SparkSession, staged: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """All studies over staged tables, with reports under `out_dir`; one summary row per study.

    Every study gets an attrition report and a Table 1, named after condition
    and year. Columns: condition, index_year, step_1 to step_7, n_flagged,
    n_hospitalized, n_died.
    """
    of, key = studies(), ["condition", "index_year"]
    lengths = sorted({*prefix_lengths(CHARLSON_CONDITIONS), *map(len, DEPRESSION_PREFIXES)})
    bene = staged["stg_bene"]

    def written(name: str, df: DataFrame) -> DataFrame:
        write_tables({name: df}, out_dir)
        return read_table(spark, out_dir, name, df.schema)

    matched = written("matched_diagnoses", K.match_code_prefixes(
        staged["stg_claim_dx"].where("dx_dt IS NOT NULL AND bene_id IS NOT NULL").select("bene_id", "dx_dt", "icd9"),
        event_codes(spark), lengths=lengths).select("bene_id", "dx_dt", "condition", "weight").distinct())
    flags = written("study_flags", all_study_flags(bene, matched, of))

    final = flags.where("step = 7").select(*key, *C.BASE_COLUMNS, "index_dt")
    person = ["bene_id", "index_dt"]
    comorbid = matched.where(~F.col("condition").startswith(EVENT))
    score = K.comorbidity_score(K.conditions_before(final, comorbid, by=person), charlson_hierarchy(spark), by=person)
    flag = reduce(lambda otherwise, c: F.when(F.col("condition") == c, F.col(f"cc_{c}")).otherwise(otherwise),
                  CONDITION_LISTS, F.lit(None).cast("boolean"))
    flags_of_year = bene.where(F.col("year").isin(list(INDEX_YEARS))).select(
        "bene_id", F.col("year").alias("index_year"), *(f"cc_{c}" for c in CONDITION_LISTS))
    cohort = written("cohorts", (
        final.join(score, person, "left").join(O.first_event_dates(final, staged["stg_inpatient"]), person, "left")
        .join(flags_of_year, ["bene_id", "index_year"], "left").select(
            *key, "bene_id", "index_dt", "sex", "race_cd", O.age_at_index_col().alias("age_at_index"),
            F.coalesce("charlson_index", F.lit(0).cast("long")).alias("charlson_index"), flag.alias("flag"),
            F.col("first_admit_dt").isNotNull().alias("hospitalized_1y"),
            O.died_within_col().alias("died_1y"), O.days_followed_col().alias("days_followed"))))

    every = spark.sql("SELECT * FROM VALUES " + ", ".join(f"({sql_string(c)}, {y})" for c, y in of)
                      + " AS t(condition, index_year)")
    counts = flags.groupBy(*key).agg(*(F.count_if(F.col("step") >= k).alias(f"step_{k}") for k in range(1, 8)))
    outcomes = cohort.groupBy(*key).agg(F.count_if("flag").alias("n_flagged"),
                                        F.count_if("hospitalized_1y").alias("n_hospitalized"),
                                        F.count_if("died_1y").alias("n_died"))
    summary = written("summary", every.join(counts, key, "left").join(outcomes, key, "left").na.fill(0))

    def report(name: str) -> str:
        condition, year = name.rsplit("_", 1)
        study = of[condition, int(year)]
        mine = (F.col("condition") == condition) & (F.col("index_year") == int(year))
        steps = ", ".join(f"named_struct('step', {k}, 'criterion', {sql_string(label)}, 'n_remaining', step_{k})"
                          for k, label in enumerate(study.step_labels, start=1))
        column = study.year_covariates[f"cc_{condition}"]
        write_reports({
            f"attrition_{name}": C.attrition_report(summary.where(mine).selectExpr(f"inline(array({steps}))")),
            f"table1_{name}": R.table_one(cohort.where(mine).withColumnRenamed("flag", column), (column,)),
        }, f"{out_dir}/reports")
        return name

    run_concurrently(report, [f"{condition}_{year}" for condition, year in of], parallel=8)
    return summary.orderBy(*key)


def condition_studies(spark: SparkSession, release_dir: str) -> DataFrame:
    """Attrition, flag agreement and outcomes of five conditions in two index years."""
    return run_condition_studies(spark, staged_release(spark, release_dir), fresh_folder(spark, "condition-studies"))
