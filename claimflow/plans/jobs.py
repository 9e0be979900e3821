"""Ready-to-run jobs over a release folder: `job(spark, release_dir) -> DataFrame`.

Each job reads the delivered files of one release (Parquet, one file per
table) and returns its result lazily, except jobs whose purpose is to
persist: those write under a fresh folder in the cluster's shared folder
(`spark.checkpoint.dir`) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.codes import charlson_codes, charlson_hierarchy, prefix_lengths
from claimflow.operators import cohort as C
from claimflow.operators import comorbidity as K
from claimflow.operators import outcomes as O
from claimflow.operators import quality as Q
from claimflow.operators import reports as R
from claimflow.operators import staging as T
from claimflow.operators import utilization as U
from claimflow.operators import violations as V
from claimflow.operators.hazards import hazard_ratios
from claimflow.operators.matching import nearest_controls
from claimflow.plans import study as S
from claimflow.sources import raw as RAW
from claimflow.sources.sinks import (
    fresh_folder,
    read_report_lines,
    read_table,
    write_reports,
    write_tables,
)


def _staged(spark: SparkSession, release_dir: str) -> Mapping[str, DataFrame]:
    return S.staged_release(spark, release_dir)


def _raw(spark: SparkSession, release_dir: str) -> dict:
    return RAW.load_release(spark, release_dir)


def _raw_table(spark: SparkSession, release_dir: str, table: str) -> DataFrame:
    """One delivered table (`inpatient`, `outpatient` or `pde`) as text."""
    return RAW.read_raw_table(spark, RAW.release_paths(release_dir)[table])


def _raw_bene(spark: SparkSession, release_dir: str) -> DataFrame:
    """The yearly beneficiary files stacked with their year."""
    paths = RAW.release_paths(release_dir)["bene"]
    return RAW.union_by_year({y: RAW.read_raw_table(spark, p) for y, p in paths.items()})


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Raw and staged layers.
def ingest_raw_release(spark: SparkSession, release_dir: str) -> DataFrame:
    """Persist the raw layer; `table_name`, `n_rows`, `n_columns` as read back."""
    out = fresh_folder(spark, "raw")
    write_tables(_raw(spark, release_dir), out, parallel=4)
    frames = []
    for name in S.RAW_TABLES:
        df = read_table(spark, out, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns")))
    return _union(frames)


def stage_release_job(spark: SparkSession, release_dir: str) -> DataFrame:
    """Persist the five staged tables; `table_name`, `n_rows` as read back."""
    out = fresh_folder(spark, "staged")
    write_tables(_staged(spark, release_dir), out, parallel=5)
    return S.output_counts(spark, out, S.STAGED_TABLES)


def union_by_year(spark: SparkSession, release_dir: str) -> DataFrame:
    """The yearly beneficiary files stacked by name over the union of their own columns."""
    return _raw_bene(spark, release_dir)


def write_tables_twice(spark: SparkSession, release_dir: str) -> DataFrame:
    """Write the staged tables twice to one folder; counts of rows and distinct rows."""
    out = fresh_folder(spark, "write-tables")
    staged = _staged(spark, release_dir)
    write_tables(staged, out, parallel=5)
    write_tables(staged, out, parallel=5)
    frames = []
    for name in S.STAGED_TABLES:
        df = read_table(spark, out, name)
        rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
        frames.append(rows.select(F.lit(name).alias("table_name"), "n_rows")
                      .join(distinct.select(F.lit(name).alias("table_name"), "n_distinct_rows"),
                            "table_name"))
    return _union(frames)


def study_reports(spark: SparkSession, staged: dict) -> dict[str, DataFrame]:
    """The four study reports (lazy) over staged tables."""
    flags = S.study_flags(staged)
    final = C.cohort_step(flags, 7)
    cohort = S.final_cohort_outputs(spark, staged, final)["cohort"]
    return {
        "table_profile": S.release_profile(staged),
        "data_quality": S.quality_checks(staged),
        "attrition": C.attrition_report(C.attrition_counts(flags,
                                                          S.DEPRESSION_STUDY.step_labels)),
        "table1": R.table_one(cohort),
    }


def write_reports_job(spark: SparkSession, release_dir: str) -> DataFrame:
    """Write the four reports as CSV; every line read back with its number."""
    out = fresh_folder(spark, "reports")
    write_reports(study_reports(spark, _staged(spark, release_dir)), out)
    return read_report_lines(spark, out, S.REPORTS)


def apply_types_example(spark: SparkSession, release_dir: str) -> DataFrame:
    """Type five beneficiary columns of the 2010 file with a column spec."""
    spec = (
        T.ColumnSpec("desynpuf_id", "bene_id"),
        T.ColumnSpec("bene_birth_dt", "birth_dt", T.DATE),
        T.ColumnSpec("bene_sex_ident_cd", "sex", T.MAP, T.SEX_LABELS),
        T.ColumnSpec("bene_hi_cvrage_tot_mons", "part_a_months", T.INT),
        T.ColumnSpec("sp_depressn", "cc_depression", T.FLAG),
    )
    raw = RAW.read_raw_table(spark, RAW.release_paths(release_dir)["bene"][2010])
    return T.apply_types(raw, spec)


def stage_beneficiaries(spark: SparkSession, release_dir: str) -> DataFrame:
    """Typed beneficiary-years: one row per delivered row, dates, months and flags typed."""
    return T.stage_beneficiaries(_raw_bene(spark, release_dir))


def stage_inpatient(spark: SparkSession, release_dir: str) -> DataFrame:
    """Typed inpatient claims: ids, four dates, payment and DRG; no row dropped."""
    return T.stage_inpatient(_raw_table(spark, release_dir, "inpatient"))


def stage_outpatient(spark: SparkSession, release_dir: str) -> DataFrame:
    """Typed outpatient claims: ids, start and end dates, payment; no row dropped."""
    return T.stage_outpatient(_raw_table(spark, release_dir, "outpatient"))


def stage_drug_events(spark: SparkSession, release_dir: str) -> DataFrame:
    """Typed drug events: ids, fill date, product code, quantity, days supply, cost."""
    return T.stage_drug_events(_raw_table(spark, release_dir, "pde"))


def unpivot_outpatient_codes(spark: SparkSession, release_dir: str) -> DataFrame:
    """All outpatient diagnosis columns as one row per non-empty code and position."""
    return T.unpivot_codes(_raw_table(spark, release_dir, "outpatient"),
                           ["desynpuf_id", "clm_id", "clm_from_dt"])


def stage_diagnoses(spark: SparkSession, release_dir: str) -> DataFrame:
    """Long diagnoses of both claim settings, dated by claim start."""
    return T.stage_diagnoses({"inpatient": _raw_table(spark, release_dir, "inpatient"),
                              "outpatient": _raw_table(spark, release_dir, "outpatient")})


def latest_record(spark: SparkSession, release_dir: str) -> DataFrame:
    """Each person's most recent beneficiary-year row, whole."""
    return Q.latest_record(stage_beneficiaries(spark, release_dir))


def death_dates(spark: SparkSession, release_dir: str) -> DataFrame:
    """Earliest recorded death date per person over all years."""
    return Q.death_dates(stage_beneficiaries(spark, release_dir))


def profile(spark: SparkSession, release_dir: str) -> DataFrame:
    """Seven exact counts describing the staged release."""
    return S.release_profile(_staged(spark, release_dir))


def approx_profile(spark: SparkSession, release_dir: str) -> DataFrame:
    """The release profile with the two person counts estimated by sketches."""
    s = _staged(spark, release_dir)
    return R.approx_profile(s["stg_bene"], s["stg_inpatient"], s["stg_outpatient"],
                            s["stg_pde"], s["stg_claim_dx"])


# Quality rules, one job per rule.
def _bene(spark, d):
    return stage_beneficiaries(spark, d)


def dq_bene_duplicates(spark: SparkSession, release_dir: str) -> DataFrame:
    """Surplus beneficiary rows repeating a person-year."""
    return Q.unique(_bene(spark, release_dir), ["bene_id", "year"], Q.BENE_DUPLICATES)


def dq_bene_birth_date(spark: SparkSession, release_dir: str) -> DataFrame:
    """Beneficiary-years with a missing or unparseable birth date."""
    return Q.not_null(_bene(spark, release_dir), "birth_dt", Q.BENE_BIRTH_DATE)


def dq_bene_age(spark: SparkSession, release_dir: str) -> DataFrame:
    """Beneficiary-years with an age below 0 or above 110 on January 1."""
    return Q.violates(_bene(spark, release_dir), Q.implausible_age(), Q.BENE_AGE)


def dq_bene_coverage_months(spark: SparkSession, release_dir: str) -> DataFrame:
    """Beneficiary-years with Part A or Part D months outside 0-12."""
    return Q.violates(_bene(spark, release_dir), Q.coverage_out_of_range(), Q.BENE_COVERAGE)


def dq_bene_after_death(spark: SparkSession, release_dir: str) -> DataFrame:
    """Beneficiary-years for a year after the person's death."""
    bene = _bene(spark, release_dir)
    return Q.after_death(bene, "year", Q.death_dates(bene), Q.BENE_AFTER_DEATH, grain="year")


def dq_inpatient_duplicates(spark: SparkSession, release_dir: str) -> DataFrame:
    """Surplus inpatient rows repeating a claim id and segment."""
    return Q.unique(stage_inpatient(spark, release_dir), ["clm_id", "segment"],
                    Q.IP_DUPLICATES)


def dq_inpatient_start_date(spark: SparkSession, release_dir: str) -> DataFrame:
    """Inpatient claims with a missing or unparseable start date."""
    return Q.not_null(stage_inpatient(spark, release_dir), "from_dt", Q.IP_START_DATE)


def dq_inpatient_date_order(spark: SparkSession, release_dir: str) -> DataFrame:
    """Inpatient claims that end before they start."""
    return Q.violates(stage_inpatient(spark, release_dir), Q.end_before_start(),
                      Q.IP_DATE_ORDER)


def dq_inpatient_after_death(spark: SparkSession, release_dir: str) -> DataFrame:
    """Inpatient claims starting after the person's death."""
    return Q.after_death(stage_inpatient(spark, release_dir), "from_dt",
                         Q.death_dates(_bene(spark, release_dir)), Q.IP_AFTER_DEATH)


def dq_inpatient_orphans(spark: SparkSession, release_dir: str) -> DataFrame:
    """Inpatient claims of persons in no beneficiary file."""
    return Q.orphans(stage_inpatient(spark, release_dir), _bene(spark, release_dir),
                     Q.IP_ORPHANS)


def dq_inpatient_uncovered(spark: SparkSession, release_dir: str) -> DataFrame:
    """Inpatient claims in a year where the person has a zero Part A month row."""
    return Q.uncovered(stage_inpatient(spark, release_dir), "from_dt",
                       _bene(spark, release_dir), "part_a_months", Q.IP_UNCOVERED)


def dq_outpatient_start_date(spark: SparkSession, release_dir: str) -> DataFrame:
    """Outpatient claims with a missing or unparseable start date."""
    return Q.not_null(stage_outpatient(spark, release_dir), "from_dt", Q.OP_START_DATE)


def dq_outpatient_date_order(spark: SparkSession, release_dir: str) -> DataFrame:
    """Outpatient claims that end before they start."""
    return Q.violates(stage_outpatient(spark, release_dir), Q.end_before_start(),
                      Q.OP_DATE_ORDER)


def dq_pde_fill_date(spark: SparkSession, release_dir: str) -> DataFrame:
    """Drug events with a missing or unparseable fill date."""
    return Q.not_null(stage_drug_events(spark, release_dir), "fill_dt", Q.PDE_FILL_DATE)


def dq_pde_days_supply(spark: SparkSession, release_dir: str) -> DataFrame:
    """Drug events whose days supply is missing, not positive or above 365."""
    return Q.violates(stage_drug_events(spark, release_dir), Q.bad_days_supply(),
                      Q.PDE_DAYS_SUPPLY)


def dq_pde_after_death(spark: SparkSession, release_dir: str) -> DataFrame:
    """Drug fills after the person's death."""
    return Q.after_death(stage_drug_events(spark, release_dir), "fill_dt",
                         Q.death_dates(_bene(spark, release_dir)), Q.PDE_AFTER_DEATH)


def dq_pde_uncovered(spark: SparkSession, release_dir: str) -> DataFrame:
    """Drug fills in a year where the person has a zero Part D month row."""
    return Q.uncovered(stage_drug_events(spark, release_dir), "fill_dt",
                       _bene(spark, release_dir), "part_d_months", Q.PDE_UNCOVERED)


def quality_report(spark: SparkSession, release_dir: str) -> DataFrame:
    """All seventeen quality rules in report order, with the flagged percentage."""
    return S.quality_checks(_staged(spark, release_dir))


def quality_report_by_year(spark: SparkSession, release_dir: str) -> DataFrame:
    """The seventeen quality rules by file year or claim year."""
    return V.quality_report_by_year(_staged(spark, release_dir))


def quality_violations(spark: SparkSession, release_dir: str) -> DataFrame:
    """The records behind every count of the quality report."""
    return V.quality_violations(_staged(spark, release_dir))


# Use of care.
def person_year_utilization(spark: SparkSession, release_dir: str) -> DataFrame:
    """Claims, fills and money per person and year, people without care included."""
    return U.person_year_utilization(_staged(spark, release_dir))


def readmission_study(spark: SparkSession, release_dir: str) -> DataFrame:
    """Hospital stays and those followed by another within 30 days; their rate is written as a report."""
    stays = U.hospital_stays(stage_inpatient(spark, release_dir)).checkpoint()
    write_reports({"readmissions": U.readmission_summary(stays)}, fresh_folder(spark, "readmissions"))
    return stays


# Code sets and comorbidity.
def depression_events(spark: SparkSession, release_dir: str) -> DataFrame:
    """Distinct dated depression diagnosis events (any setting or position)."""
    return C.code_set_events(_claims_diagnoses(spark, release_dir, C.DEPRESSION_PREFIXES))


def _claims_diagnoses(spark: SparkSession, release_dir: str, prefixes: Sequence[str]) -> DataFrame:
    """Diagnoses of the claims that have a code starting with one of `prefixes`."""
    return T.stage_diagnoses({t: _raw_table(spark, release_dir, t) for t in ("inpatient", "outpatient")}, prefixes)


def _flags(spark: SparkSession, release_dir: str, study: S.Study = S.DEPRESSION_STUDY) -> DataFrame:
    """Criterion flags of a study over a release."""
    return S.study_flags({"stg_bene": stage_beneficiaries(spark, release_dir),
                          "stg_claim_dx": _claims_diagnoses(spark, release_dir, study.prefixes)}, study)


def _final_step(spark: SparkSession, release_dir: str, study: S.Study = S.DEPRESSION_STUDY):
    """Staged tables and the final cohort step.

    The final step feeds several joins (baseline window, admissions, output
    rows); a reliable checkpoint computes it once and cuts its lineage. It
    is a small share of the population.
    """
    staged = _staged(spark, release_dir)
    return staged, C.cohort_step(_flags(spark, release_dir, study), 7).checkpoint()


def baseline_conditions(spark: SparkSession, release_dir: str) -> DataFrame:
    """Charlson conditions of final-cohort members in the year before the index date."""
    staged, final = _final_step(spark, release_dir)
    return K.baseline_conditions(final, staged["stg_claim_dx"], charlson_codes(spark),
                                 lengths=prefix_lengths())


def comorbidity_score(spark: SparkSession, release_dir: str) -> DataFrame:
    """Charlson score and condition count of final-cohort members with conditions."""
    return K.comorbidity_score(baseline_conditions(spark, release_dir),
                               charlson_hierarchy(spark))


def population_comorbidity(spark: SparkSession, release_dir: str) -> DataFrame:
    """Charlson score of everyone with a 2009 record, over 2009 diagnoses."""
    staged = _staged(spark, release_dir)
    return K.population_comorbidity(staged["stg_bene"], staged["stg_claim_dx"],
                                    charlson_codes(spark), charlson_hierarchy(spark),
                                    year=2009, index_date=dt.date(2010, 1, 1),
                                    lengths=prefix_lengths())


# Cohort steps.
def _step(spark: SparkSession, release_dir: str, k: int) -> DataFrame:
    """Rows remaining after step k.

    Steps 1-4 need only beneficiary rows, so they apply the single-step
    operators; from step 5 on the criterion flags (which read diagnoses) are used.
    """
    if k >= 5:
        return C.cohort_step(_flags(spark, release_dir), k)
    bene = T.stage_beneficiaries(_raw_bene(spark, release_dir))
    rows = C.base_population(bene)
    if k >= 2:
        rows = C.require_min_age(rows)
    if k >= 3:
        facts = C.enrollment_facts(bene)
        keep = F.col("enrolled") & (F.col("fee_for_service") if k >= 4 else F.lit(True))
        rows = rows.join(facts.where(keep).select("bene_id"), "bene_id", "left_semi")
    return rows


def base_population(spark: SparkSession, release_dir: str) -> DataFrame:
    """Cohort step 1: every 2009 beneficiary row with its demographics."""
    return _step(spark, release_dir, 1)


def require_min_age(spark: SparkSession, release_dir: str) -> DataFrame:
    """Cohort step 2: rows aged 65 or older on 2009-01-01."""
    return _step(spark, release_dir, 2)


def require_continuous_enrollment(spark: SparkSession, release_dir: str) -> DataFrame:
    """Cohort step 3: full Part A, B and D coverage in 2008 and 2009."""
    return _step(spark, release_dir, 3)


def require_fee_for_service(spark: SparkSession, release_dir: str) -> DataFrame:
    """Cohort step 4: no HMO months in 2008 and 2009."""
    return _step(spark, release_dir, 4)


def assign_index_date(spark: SparkSession, release_dir: str) -> DataFrame:
    """Cohort step 5: a depression diagnosis in 2009; the first one is the index."""
    return _step(spark, release_dir, 5)


def apply_washout(spark: SparkSession, release_dir: str) -> DataFrame:
    """Cohort step 6: no depression diagnosis in the 365 days before the index."""
    return _step(spark, release_dir, 6)


def require_alive_at_index(spark: SparkSession, release_dir: str) -> DataFrame:
    """Cohort step 7: alive on the index date; the final cohort."""
    return _step(spark, release_dir, 7)


def attrition_counts(spark: SparkSession, release_dir: str,
                     study: S.Study = S.DEPRESSION_STUDY) -> DataFrame:
    """Rows remaining after each of the seven cohort steps."""
    return C.attrition_counts(_flags(spark, release_dir, study), study.step_labels)


def cohort_exclusions(spark: SparkSession, release_dir: str) -> DataFrame:
    """Where each base-population row leaves the study, for auditing attrition."""
    study = S.DEPRESSION_STUDY
    return C.exclusion_audit(_flags(spark, release_dir, study), study.step_labels)


def attrition_report(spark: SparkSession, release_dir: str) -> DataFrame:
    """The attrition table with the number excluded at each step."""
    return C.attrition_report(attrition_counts(spark, release_dir))


# Outcomes and the analysis cohort.
def first_event_after_index(spark: SparkSession, release_dir: str) -> DataFrame:
    """First inpatient claim within a year after each member's index date."""
    staged, final = _final_step(spark, release_dir)
    return O.first_event_after_index(final, staged["stg_inpatient"])


def age_at_index(spark: SparkSession, release_dir: str) -> DataFrame:
    """Whole years of age at the index date of each member."""
    return O.age_at_index(require_alive_at_index(spark, release_dir))


def death_within(spark: SparkSession, release_dir: str) -> DataFrame:
    """Whether each member died within 365 days of the index date."""
    return O.death_within(require_alive_at_index(spark, release_dir))


def follow_up_time(spark: SparkSession, release_dir: str) -> DataFrame:
    """Days each member is followed: to admission, death or one year."""
    staged, final = _final_step(spark, release_dir)
    return O.follow_up_time(final, O.first_event_dates(final, staged["stg_inpatient"]))


def _followed(final: DataFrame, inpatient: DataFrame) -> DataFrame:
    """The final cohort with `day`, the last day followed, and whether it ended in an admission."""
    return (final.join(O.first_event_dates(final, inpatient), ["bene_id", "index_dt"], "left")
            .withColumn("day", O.days_followed_col())
            .withColumn("admitted", F.coalesce(F.datediff("first_admit_dt", "index_dt") == F.col("day"), F.lit(False))))


def admission_free_curve(spark: SparkSession, release_dir: str) -> DataFrame:
    """Share of the final cohort not yet admitted to hospital, by day after the diagnosis."""
    staged, final = _final_step(spark, release_dir)
    persons = _followed(final, staged["stg_inpatient"]).select("bene_id", "first_admit_dt", "day", "admitted")
    return O.event_free_curve(persons.distinct()).orderBy("day")


def admission_hazard_ratios(spark: SparkSession, release_dir: str) -> DataFrame:
    """How age, sex and comorbidity change the rate of a first admission after the diagnosis."""
    staged, final = _final_step(spark, release_dir)
    score = S.final_cohort_outputs(spark, staged, final)["charlson"].select("bene_id", "charlson_index")
    persons = (_followed(final, staged["stg_inpatient"]).join(score, "bene_id", "left")
               .select("bene_id", "first_admit_dt", "day", F.col("admitted").alias("event"),
                       O.age_at_index_col().alias("age_at_index"),
                       F.coalesce(F.col("sex") == "F", F.lit(False)).cast("int").alias("female"),
                       F.coalesce("charlson_index", F.lit(0)).alias("charlson_index")).distinct())
    return hazard_ratios(persons, ["age_at_index", "female", "charlson_index"])


def matched_control_study(spark: SparkSession, release_dir: str) -> DataFrame:
    """Newly diagnosed persons and four similar persons without depression each, with one-year outcomes.

    Sizes, ages, admissions and deaths of both groups are written as a report.
    """
    staged, final = _final_step(spark, release_dir)
    persons = require_fee_for_service(spark, release_dir).groupBy("bene_id").agg(
        *[F.min(c).alias(c) for c in ("birth_dt", "sex", "death_dt")]).checkpoint()
    diagnosed = (C.code_set_rows(_claims_diagnoses(spark, release_dir, C.DEPRESSION_PREFIXES))
                 .groupBy("bene_id").agg(F.min("dx_dt").alias("first_dx_dt")))
    possible = persons.join(diagnosed, "bene_id", "left").select(
        "bene_id", "sex", "birth_dt", F.least("first_dx_dt", F.date_add("death_dt", 1)).alias("until_dt"))
    cases = final.select("bene_id", "index_dt").distinct().join(persons, "bene_id")
    controls = nearest_controls(cases.withColumnRenamed("bene_id", "case_id"), possible)
    members = (cases.select(F.col("bene_id").alias("case_id"), "bene_id", "index_dt", F.lit(True).alias("is_case"))
               .unionByName(controls.withColumn("is_case", F.lit(False))).checkpoint())
    outcomes = (members.join(persons, "bene_id")
                .join(O.first_event_dates(members, staged["stg_inpatient"]), ["bene_id", "index_dt"], "left")
                .select("case_id", "bene_id", "is_case", "index_dt",
                        F.col("first_admit_dt").isNotNull().alias("hospitalized_1y"),
                        O.died_within_col().alias("died_1y"), O.age_at_index_col().alias("age")).checkpoint())
    summary = outcomes.groupBy("is_case").agg(
        F.count(F.lit(1)).alias("persons"), F.round(F.avg("age"), 2).alias("mean_age"),
        F.count_if("hospitalized_1y").alias("admitted"), F.count_if("died_1y").alias("died"))
    write_reports({"matched_groups": summary}, fresh_folder(spark, "matched-groups"))
    return outcomes.drop("age")


def attach_year_covariates(spark: SparkSession, release_dir: str) -> DataFrame:
    """Each member paired with their 2009 chronic-condition depression flag."""
    staged, final = _final_step(spark, release_dir)
    return O.attach_year_covariates(final.select("bene_id", "index_dt"), staged["stg_bene"])


def analysis_cohort(spark: SparkSession, release_dir: str,
                    study: S.Study = S.DEPRESSION_STUDY) -> DataFrame:
    """The analysis-ready cohort: demographics, Charlson score and one-year outcomes."""
    staged, final = _final_step(spark, release_dir, study)
    return S.final_cohort_outputs(spark, staged, final, study)["cohort"]


def analysis_cohort_any_death(spark: SparkSession, release_dir: str) -> DataFrame:
    """The analysis cohort with death taken from any year's record."""
    return analysis_cohort(spark, release_dir, S.Study(death_source=S.ANY_RECORD))


def table_one(spark: SparkSession, release_dir: str) -> DataFrame:
    """Fourteen formatted baseline and outcome rows of the analysis cohort."""
    return R.table_one(analysis_cohort(spark, release_dir))


# End-to-end jobs.
def build_study_tables(spark: SparkSession, release_dir: str) -> DataFrame:
    """Persist the 24 study tables; `table_name`, `n_rows` as read back."""
    out = fresh_folder(spark, "study")
    S.run_study_from_release(spark, release_dir, out, with_reports=False)
    return S.output_counts(spark, out)


def run_study(spark: SparkSession, release_dir: str) -> DataFrame:
    """The whole study job; returns the analysis cohort read back from storage."""
    out = fresh_folder(spark, "study")
    return S.run_study_from_release(spark, release_dir, out)
