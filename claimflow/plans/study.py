"""The study as a whole: presets, the staged layer and the end-to-end job.

`run_study` turns a raw release into 24 persisted tables and four reports.
It writes layer by layer and reads each finished layer back from storage,
so later stages start from committed files rather than a long lineage: a
lost executor only recomputes from the last written layer. Tables of one
layer do not depend on each other and are written as concurrent Spark jobs.
Every write replaces earlier output, so running the job again after a stop
needs no cleanup and never doubles rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.codes import (
    DEPRESSION_PREFIXES,
    charlson_codes,
    charlson_hierarchy,
    prefix_lengths,
)
from claimflow.operators import cohort as C
from claimflow.operators import comorbidity as K
from claimflow.operators import outcomes as O
from claimflow.operators import quality as Q
from claimflow.operators import reports as R
from claimflow.operators import staging as T
from claimflow.sources.raw import (
    BENE_YEARS,
    load_release,
    read_raw_table,
    release_paths,
    union_by_year,
)
from claimflow.sources.sinks import read_table, run_concurrently, write_reports, write_tables

RAW_TABLES = ("raw_bene", "raw_inpatient", "raw_outpatient", "raw_pde")
STAGED_TABLES = ("stg_bene", "stg_inpatient", "stg_outpatient", "stg_pde", "stg_claim_dx")
STEP_TABLES = ("c1_all", "c2_age", "c3_enrolled", "c4_ffs", "c5_depression", "c6_new_dx",
               "c7_alive")
STUDY_TABLES = (*RAW_TABLES, *STAGED_TABLES, "dq_checks", "charlson_codes",
                "charlson_hierarchy", "dep_dx", *STEP_TABLES, "baseline_conditions",
                "charlson", "cohort", "attrition")
REPORTS = ("table_profile", "data_quality", "attrition", "table1")
REPORTS_FOLDER = "reports"  # reports live apart from tables; `attrition` names both

INDEX_YEAR_ROW = "index_year_row"
ANY_RECORD = "any_record"


@dataclass(frozen=True)
class Study:
    """Parameters of a new-diagnosis cohort study; defaults are the depression study."""

    index_year: int = 2009
    age_on: dt.date = dt.date(2009, 1, 1)
    min_age: float = 65.0
    enrollment_years: Sequence[int] = (2008, 2009)
    prefixes: Sequence[str] = DEPRESSION_PREFIXES
    baseline_days: int = 365
    washout_days: int = 365
    followup_days: int = 365
    # Where the cohort reads death dates: the index-year row only, or the
    # earliest death date on any of the person's rows.
    death_source: str = INDEX_YEAR_ROW
    # Beneficiary columns of the index year and their names in the cohort; by
    # default the depression flag, named after the year.
    covariates: Mapping[str, str] | None = None
    # Name of the code set in the step-5 label.
    condition: str = "Depression"

    @property
    def year_covariates(self) -> Mapping[str, str]:
        if self.covariates is None:
            return {"cc_depression": f"cms_depression_flag_{self.index_year}"}
        return self.covariates

    @property
    def step_labels(self) -> tuple[str, ...]:
        """Attrition labels of the seven steps, worded from the parameters."""
        years = sorted(self.enrollment_years)
        span = f"{years[0]}-{years[-1]}" if len(years) > 1 else f"{years[0]}"
        on = self.age_on
        return (
            f"Beneficiaries with a {self.index_year} record",
            f"Aged {self.min_age:g} or older on {on:%b} {on.day}, {on.year}",
            f"Continuous Part A, B, and D coverage in {span}",
            f"Fee-for-service only (no HMO months) in {span}",
            f"{self.condition} diagnosis in {self.index_year} (index date = first)",
            f"New diagnosis: none in the prior {self.washout_days} days",
            "Alive on the index date",
        )


DEPRESSION_STUDY = Study()


def stage_release(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five staged tables from the four raw tables."""
    return {
        "stg_bene": T.stage_beneficiaries(raw["raw_bene"]),
        "stg_inpatient": T.stage_inpatient(raw["raw_inpatient"]),
        "stg_outpatient": T.stage_outpatient(raw["raw_outpatient"]),
        "stg_pde": T.stage_drug_events(raw["raw_pde"]),
        "stg_claim_dx": T.stage_diagnoses({"inpatient": raw["raw_inpatient"],
                                           "outpatient": raw["raw_outpatient"]}),
    }


class LazyTables(Mapping):
    """Named tables whose plans are built on first use, then kept."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def staged_release(spark: SparkSession, release_dir: str, fmt: str = "parquet") -> Mapping:
    """Raw release folder to the staged tables; each plan is built when first used."""
    if fmt != "parquet":
        return stage_release(load_release(spark, release_dir, fmt))
    paths = release_paths(release_dir)
    raw = LazyTables({
        "raw_bene": lambda: union_by_year({y: read_raw_table(spark, p)
                                           for y, p in paths["bene"].items()}),
        "raw_inpatient": lambda: read_raw_table(spark, paths["inpatient"]),
        "raw_outpatient": lambda: read_raw_table(spark, paths["outpatient"]),
        "raw_pde": lambda: read_raw_table(spark, paths["pde"]),
    })
    return LazyTables({
        "stg_bene": lambda: T.stage_beneficiaries(raw["raw_bene"]),
        "stg_inpatient": lambda: T.stage_inpatient(raw["raw_inpatient"]),
        "stg_outpatient": lambda: T.stage_outpatient(raw["raw_outpatient"]),
        "stg_pde": lambda: T.stage_drug_events(raw["raw_pde"]),
        "stg_claim_dx": lambda: T.stage_diagnoses({"inpatient": raw["raw_inpatient"],
                                                   "outpatient": raw["raw_outpatient"]}),
    })


def reachable(dx: DataFrame, study: Study, days: int) -> DataFrame:
    """Diagnoses that lie in the index year or up to `days` before it.

    Spark applies the dates to whole claims, before each becomes a row per code.
    """
    start = dt.date(study.index_year, 1, 1) - dt.timedelta(days=days)
    return dx.where(F.col("dx_dt").between(start, dt.date(study.index_year, 12, 31)))


def study_flags(staged: Mapping[str, DataFrame], study: Study = DEPRESSION_STUDY,
                events: DataFrame | None = None) -> DataFrame:
    """Criterion flags of the base population (see `cohort_flags`)."""
    bene = staged["stg_bene"]
    if events is None:
        events = C.code_set_rows(reachable(staged["stg_claim_dx"], study, study.washout_days), study.prefixes)
    deaths = Q.death_dates(bene) if study.death_source == ANY_RECORD else None
    return C.cohort_flags(bene, events, year=study.index_year, age_on=study.age_on,
                          min_age=study.min_age, enrollment_years=study.enrollment_years,
                          washout_days=study.washout_days, deaths=deaths)


def final_cohort_outputs(spark: SparkSession, staged: Mapping[str, DataFrame],
                         final_step: DataFrame, study: Study = DEPRESSION_STUDY) -> dict:
    """Baseline conditions, Charlson score and the analysis cohort of a final step."""
    conditions = K.baseline_conditions(final_step, reachable(staged["stg_claim_dx"], study, study.baseline_days),
                                       charlson_codes(spark), study.baseline_days,
                                       prefix_lengths())
    score = K.comorbidity_score(conditions, charlson_hierarchy(spark))
    cohort = O.analysis_cohort(final_step, staged["stg_bene"], staged["stg_inpatient"], score,
                               study.index_year, study.followup_days,
                               study.year_covariates)
    return {"baseline_conditions": conditions, "charlson": score, "cohort": cohort}


def quality_checks(staged: Mapping[str, DataFrame]) -> DataFrame:
    return Q.quality_report(staged["stg_bene"], staged["stg_inpatient"],
                            staged["stg_outpatient"], staged["stg_pde"])


def release_profile(staged: Mapping[str, DataFrame]) -> DataFrame:
    return R.profile(staged["stg_bene"], staged["stg_inpatient"], staged["stg_outpatient"],
                     staged["stg_pde"], staged["stg_claim_dx"])


class _Writer:
    """Writes one layer of outputs concurrently and reads tables back."""

    def __init__(self, spark: SparkSession, out_dir: str,
                 on_written: Callable[[str], None] | None, parallel: int):
        self.spark, self.out_dir = spark, out_dir
        self.on_written, self.parallel = on_written, parallel

    def layer(self, tables: Mapping[str, DataFrame],
              reports: Mapping[str, DataFrame] | None = None,
              actions: Mapping[str, Callable[[], object]] | None = None) -> dict:
        """Write `tables` and `reports` and run `actions`, all concurrently.

        Returns the tables as read back from storage and the actions' results.
        """
        reports, actions = reports or {}, actions or {}
        results: dict[str, object] = {}

        def one(key: str) -> str:
            kind, name = key.split(":", 1)
            if kind == "table":
                write_tables({name: tables[name]}, self.out_dir)
            elif kind == "report":
                write_reports({name: reports[name]}, f"{self.out_dir}/{REPORTS_FOLDER}")
            else:
                results[name] = actions[name]()
            return key

        keys = ([f"action:{n}" for n in actions] + [f"table:{n}" for n in tables]
                + [f"report:{n}" for n in reports])

        def done(key: str) -> None:
            kind, name = key.split(":", 1)
            if kind != "action" and self.on_written:
                self.on_written(name)

        run_concurrently(one, keys, done, self.parallel)
        back = {name: read_table(self.spark, self.out_dir, name, df.schema)
                for name, df in tables.items()}
        return {**back, **results}


def run_study(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str,
              study: Study = DEPRESSION_STUDY, on_written: Callable[[str], None] | None = None,
              parallel: int = 8, with_reports: bool = True) -> DataFrame:
    """Raw tables to the 24 study tables under `out_dir` and four reports under
    `out_dir/reports`.

    Returns the analysis cohort as read back from storage. Quality rules
    only report; whatever they flag, the job continues. `on_written` is
    called with each output's name once it is committed.
    """
    w = _Writer(spark, out_dir, on_written, parallel)
    no_reports: dict[str, DataFrame] = {}

    # Raw and staged layers both read the delivered files.
    first = w.layer({**raw, **stage_release(raw),
                     "charlson_codes": charlson_codes(spark),
                     "charlson_hierarchy": charlson_hierarchy(spark)})
    staged = {name: first[name] for name in STAGED_TABLES}

    # The criterion flags feed seven step tables and the attrition counts;
    # a reliable checkpoint computes them once, next to the quality checks.
    events = C.code_set_events(staged["stg_claim_dx"], study.prefixes)
    second = w.layer(
        {"dq_checks": quality_checks(staged), "dep_dx": events},
        {"table_profile": release_profile(staged)} if with_reports else no_reports,
        {"flags": lambda: study_flags(staged, study).checkpoint()})
    flags = second["flags"]

    steps = {name: C.cohort_step(flags, k) for k, name in enumerate(STEP_TABLES, start=1)}
    steps["attrition"] = C.attrition_counts(flags, study.step_labels)
    steps["baseline_conditions"] = K.baseline_conditions(
        C.cohort_step(flags, 7), reachable(staged["stg_claim_dx"], study, study.baseline_days), first["charlson_codes"],
        study.baseline_days, prefix_lengths())
    third = w.layer(steps, {"data_quality": second["dq_checks"]} if with_reports else no_reports)

    score = K.comorbidity_score(third["baseline_conditions"], first["charlson_hierarchy"])
    cohort = O.analysis_cohort(third["c7_alive"], staged["stg_bene"], staged["stg_inpatient"],
                               score, study.index_year, study.followup_days,
                               study.year_covariates)
    fourth = w.layer(
        {"charlson": score, "cohort": cohort},
        {"attrition": C.attrition_report(third["attrition"])} if with_reports else no_reports)

    if with_reports:
        w.layer({}, {"table1": R.table_one(fourth["cohort"], tuple(study.year_covariates.values()))})
    return fourth["cohort"]


def run_study_from_release(spark: SparkSession, release_dir: str, out_dir: str,
                           study: Study = DEPRESSION_STUDY, fmt: str = "parquet",
                           sample: int = 1, years: Sequence[int] = BENE_YEARS,
                           **kwargs) -> DataFrame:
    """`run_study` over a release folder of delivered files of `years`."""
    raw = load_release(spark, release_dir, fmt, sample=sample, years=years)
    return run_study(spark, raw, out_dir, study, **kwargs)


def output_counts(spark: SparkSession, out_dir: str,
                  names: Sequence[str] = STUDY_TABLES) -> DataFrame:
    """`table_name`, `n_rows` of committed tables under `out_dir`."""
    frames = [read_table(spark, out_dir, n).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
