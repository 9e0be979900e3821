"""Builders of small raw releases for tests.

Rows are made up for the tests: ids such as `A` or `D` stand for invented
persons. Every value is text, as in a delivered file; unset fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.sources.raw import union_by_year

BENE_COLUMNS = (
    "desynpuf_id", "bene_birth_dt", "bene_death_dt", "bene_sex_ident_cd", "bene_race_cd",
    "bene_esrd_ind", "sp_state_code", "bene_county_cd", "bene_hi_cvrage_tot_mons",
    "bene_smi_cvrage_tot_mons", "bene_hmo_cvrage_tot_mons", "plan_cvrg_mos_num",
    "sp_alzhdmta", "sp_chf", "sp_chrnkidn", "sp_cncr", "sp_copd", "sp_depressn",
    "sp_diabetes", "sp_ischmcht", "sp_osteoprs", "sp_ra_oa", "sp_strketia",
)
CLAIM_COLUMNS = (
    "desynpuf_id", "clm_id", "segment", "clm_from_dt", "clm_thru_dt", "prvdr_num",
    "clm_pmt_amt", "clm_admsn_dt", "nch_bene_dschrg_dt", "clm_drg_cd", "admtng_icd9_dgns_cd",
    *[f"icd9_dgns_cd_{i}" for i in range(1, 11)],
)
DRUG_EVENT_COLUMNS = (
    "desynpuf_id", "pde_id", "srvc_dt", "prod_srvc_id", "qty_dspnsd_num", "days_suply_num",
    "ptnt_pay_amt", "tot_rx_cst_amt",
)

DEFAULT_BENE = {
    "bene_birth_dt": "19390817",
    "bene_sex_ident_cd": "2",
    "bene_hi_cvrage_tot_mons": "12",
    "bene_smi_cvrage_tot_mons": "12",
    "bene_hmo_cvrage_tot_mons": "0",
    "plan_cvrg_mos_num": "12",
    "sp_depressn": "2",
}


def frame(spark: SparkSession, columns, rows: list[dict]) -> DataFrame:
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns))


def bene(person: str, **fields) -> dict:
    return {"desynpuf_id": person, **DEFAULT_BENE, **fields}


def claim(person: str | None, clm_id: str, start: str | None, codes=(), end: str | None = None,
          **fields) -> dict:
    row = {"desynpuf_id": person, "clm_id": clm_id, "segment": "1", "clm_from_dt": start,
           "clm_thru_dt": end if end is not None else start}
    for i, code in enumerate(codes, start=1):
        row[f"icd9_dgns_cd_{i}"] = code
    row.update(fields)
    return row


def fill(person: str, pde_id: str, date: str | None, days: str | None, **fields) -> dict:
    return {"desynpuf_id": person, "pde_id": pde_id, "srvc_dt": date, "prod_srvc_id": "55512",
            "days_suply_num": days, **fields}


def release(spark: SparkSession, bene_rows: dict[int, list[dict]], inpatient: list[dict],
            outpatient: list[dict], drugs: list[dict]) -> dict[str, DataFrame]:
    """Raw tables of a release from per-year beneficiary rows and claim rows."""
    return {
        "raw_bene": union_by_year({y: frame(spark, BENE_COLUMNS, rows)
                                   for y, rows in bene_rows.items()}),
        "raw_inpatient": frame(spark, CLAIM_COLUMNS, inpatient),
        "raw_outpatient": frame(spark, CLAIM_COLUMNS, outpatient),
        "raw_pde": frame(spark, DRUG_EVENT_COLUMNS, drugs),
    }


def all_years(rows_by_person: dict[str, dict], overrides: dict[tuple[str, int], dict] | None = None,
              years=(2008, 2009, 2010)) -> dict[int, list[dict]]:
    """Each person's default row in every year, with per-(person, year) overrides."""
    overrides = overrides or {}
    return {y: [bene(p, **{**fields, **overrides.get((p, y), {})})
                for p, fields in rows_by_person.items()] for y in years}
