"""Staging: type the raw text tables and reshape diagnosis codes to long form.

Typing is one projection per table: it renames, parses and never drops or
merges a row. Unparseable values become NULL for the quality rules to count.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import (
    flag_sql,
    label_sql,
    number_sql,
    parse_yyyymmdd,
    quote_ident,
    sql_string,
    whole_number_sql,
    yyyymmdd_sql,
)

TEXT, DATE, INT, DOUBLE, MAP, FLAG = "text", "date", "int", "double", "map", "flag"
CAST_INT = "cast_int"  # an already numeric column, such as the file year tag
SEX_LABELS = {"1": "M", "2": "F"}
DIAGNOSIS_COLUMNS = r"^icd9_dgns_cd_[0-9]+$"


@dataclass(frozen=True)
class ColumnSpec:
    """How one raw text column becomes one typed column."""

    source: str
    target: str
    kind: str = TEXT
    labels: Mapping[str, str] = field(default_factory=dict)


def typed_sql(spec: ColumnSpec) -> str:
    """SQL expression text typing one column by its spec."""
    src = quote_ident(spec.source)
    if spec.kind == TEXT:
        out = f"CAST({src} AS STRING)"
    elif spec.kind == DATE:
        out = yyyymmdd_sql(src)
    elif spec.kind == INT:
        out = whole_number_sql(src)
    elif spec.kind == DOUBLE:
        out = number_sql(src)
    elif spec.kind == MAP:
        out = label_sql(src, spec.labels)
    elif spec.kind == FLAG:
        out = flag_sql(src)
    elif spec.kind == CAST_INT:
        out = f"CAST({src} AS INT)"
    else:
        raise ValueError(f"unknown column kind {spec.kind!r}")
    return f"{out} AS {quote_ident(spec.target)}"


def apply_types(raw: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    """Rename and type a text table by `spec` in a single projection."""
    return raw.selectExpr(*[typed_sql(s) for s in spec])


BENE_SPEC = (
    ColumnSpec("desynpuf_id", "bene_id"),
    ColumnSpec("file_year", "year", CAST_INT),
    ColumnSpec("bene_birth_dt", "birth_dt", DATE),
    ColumnSpec("bene_death_dt", "death_dt", DATE),
    ColumnSpec("bene_sex_ident_cd", "sex", MAP, SEX_LABELS),
    ColumnSpec("bene_race_cd", "race_cd"),
    ColumnSpec("sp_state_code", "state_cd"),
    ColumnSpec("bene_hi_cvrage_tot_mons", "part_a_months", INT),
    ColumnSpec("bene_smi_cvrage_tot_mons", "part_b_months", INT),
    ColumnSpec("bene_hmo_cvrage_tot_mons", "hmo_months", INT),
    ColumnSpec("plan_cvrg_mos_num", "part_d_months", INT),
    ColumnSpec("sp_depressn", "cc_depression", FLAG),
    ColumnSpec("sp_diabetes", "cc_diabetes", FLAG),
    ColumnSpec("sp_chf", "cc_chf", FLAG),
    ColumnSpec("sp_copd", "cc_copd", FLAG),
    ColumnSpec("sp_alzhdmta", "cc_alzheimers", FLAG),
)

INPATIENT_SPEC = (
    ColumnSpec("desynpuf_id", "bene_id"),
    ColumnSpec("clm_id", "clm_id"),
    ColumnSpec("segment", "segment"),
    ColumnSpec("clm_from_dt", "from_dt", DATE),
    ColumnSpec("clm_thru_dt", "thru_dt", DATE),
    ColumnSpec("clm_admsn_dt", "admit_dt", DATE),
    ColumnSpec("nch_bene_dschrg_dt", "discharge_dt", DATE),
    ColumnSpec("clm_pmt_amt", "payment", DOUBLE),
    ColumnSpec("clm_drg_cd", "drg"),
)

OUTPATIENT_SPEC = (
    ColumnSpec("desynpuf_id", "bene_id"),
    ColumnSpec("clm_id", "clm_id"),
    ColumnSpec("segment", "segment"),
    ColumnSpec("clm_from_dt", "from_dt", DATE),
    ColumnSpec("clm_thru_dt", "thru_dt", DATE),
    ColumnSpec("clm_pmt_amt", "payment", DOUBLE),
)

DRUG_EVENT_SPEC = (
    ColumnSpec("desynpuf_id", "bene_id"),
    ColumnSpec("pde_id", "pde_id"),
    ColumnSpec("srvc_dt", "fill_dt", DATE),
    ColumnSpec("prod_srvc_id", "ndc"),
    ColumnSpec("qty_dspnsd_num", "quantity", DOUBLE),
    ColumnSpec("days_suply_num", "days_supply", INT),
    ColumnSpec("tot_rx_cst_amt", "total_cost", DOUBLE),
)


def stage_beneficiaries(raw_bene: DataFrame) -> DataFrame:
    """`stg_bene`: one typed row per beneficiary-year row (needs `file_year`)."""
    return apply_types(raw_bene, BENE_SPEC)


def stage_inpatient(raw_inpatient: DataFrame) -> DataFrame:
    """`stg_inpatient`: ids, four dates, payment and DRG."""
    return apply_types(raw_inpatient, INPATIENT_SPEC)


def stage_outpatient(raw_outpatient: DataFrame) -> DataFrame:
    """`stg_outpatient`: ids, start and end dates, payment."""
    return apply_types(raw_outpatient, OUTPATIENT_SPEC)


def stage_drug_events(raw_pde: DataFrame) -> DataFrame:
    """`stg_pde`: ids, fill date, product code, quantity, days supply, total cost."""
    return apply_types(raw_pde, DRUG_EVENT_SPEC)


def unpivot_codes(raw: DataFrame, ids: Sequence[str],
                  pattern: str = DIAGNOSIS_COLUMNS) -> DataFrame:
    """One row per non-empty numbered code column: `ids`, `dx_position`, `icd9`.

    Only columns whose whole name matches `pattern` are taken, so the
    admitting code is not; the position is the column's numeric suffix.
    Codes are kept exactly as written.
    """
    regex = re.compile(pattern, re.IGNORECASE)
    code_cols = [c for c in raw.columns if regex.match(c)]
    if not code_cols:
        raise ValueError(f"no column matches {pattern!r}")
    long = raw.unpivot(list(ids), code_cols, "dx_column", "icd9")
    return long.where(F.col("icd9").isNotNull() & (F.col("icd9") != "")).select(
        *ids,
        F.regexp_extract("dx_column", r"[0-9]+$", 0).cast("int").alias("dx_position"),
        "icd9",
    )


def claims_with_codes(raw: DataFrame, prefixes: Sequence[str], pattern: str = DIAGNOSIS_COLUMNS) -> DataFrame:
    """Claims with at least one numbered code that starts with one of `prefixes`."""
    columns = [quote_ident(c) for c in raw.columns if re.match(pattern, c, re.IGNORECASE)]
    return raw.where(" OR ".join(f"startswith({c}, {sql_string(p)})" for c in columns for p in prefixes))


def stage_diagnoses(claims: Mapping[str, DataFrame], prefixes: Sequence[str] = ()) -> DataFrame:
    """`stg_claim_dx`: long diagnoses over claim settings, dated by claim start.

    `claims` maps a setting label (`inpatient`, `outpatient`) to its raw claim
    table. Undated rows and repeated codes are kept. With `prefixes`, only
    claims that have such a code are turned into rows at all.
    """
    frames = []
    for setting, raw in claims.items():
        if prefixes:
            raw = claims_with_codes(raw, prefixes)
        long = unpivot_codes(raw, ["desynpuf_id", "clm_id", "clm_from_dt"])
        frames.append(long.select(
            F.col("desynpuf_id").alias("bene_id"),
            "clm_id",
            F.lit(setting).alias("setting"),
            parse_yyyymmdd("clm_from_dt").alias("dx_dt"),
            "dx_position",
            "icd9",
        ))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
