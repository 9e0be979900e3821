"""Summary reports: release profile and Table 1 of the analysis cohort.

Reports are small aggregates computed on the executors; only their handful
of output rows is ever brought together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import quote_ident, sql_string

PROFILE_ITEMS = (
    "beneficiary-years",
    "unique beneficiaries",
    "inpatient claims",
    "outpatient claims",
    "drug events (Part D fills)",
    "diagnosis codes (long format)",
    "beneficiaries who died 2008-2010",
)

# Race codes and their Table 1 labels.
RACE_LABELS = (("1", "White"), ("2", "Black"), ("3", "Other"), ("5", "Hispanic"))


def _items(summary: DataFrame, pairs: Sequence[tuple[int, str]], value_type: str) -> DataFrame:
    """Unpivot profile counts of one summary row into `(ordinal, item, n)` rows."""
    entries = ", ".join(
        f"named_struct('ordinal', {i}, 'item', {sql_string(PROFILE_ITEMS[i - 1])}, "
        f"'n', CAST({value} AS {value_type}))" for i, value in pairs)
    return summary.selectExpr(f"inline(array({entries}))")


def _profile(bene: DataFrame, inpatient: DataFrame, outpatient: DataFrame, pde: DataFrame,
             dx: DataFrame, exact: bool, rsd: float) -> DataFrame:
    value_type = "BIGINT" if exact else "DOUBLE"
    if exact:
        # Collapse to one row per person first (map-side combined), then count.
        persons = bene.groupBy("bene_id").agg(
            F.expr("count(1) AS n"), F.expr("max(death_dt IS NOT NULL) AS died"))
        bene_counts = persons.selectExpr(
            "sum(n) AS rows", "count_if(bene_id IS NOT NULL) AS persons",
            "count_if(bene_id IS NOT NULL AND died) AS died")
    else:
        # Mergeable sketches: no shuffle of person ids at all.
        bene_counts = bene.selectExpr(
            "count(1) AS rows", f"approx_count_distinct(bene_id, {rsd}) AS persons",
            "approx_count_distinct(CASE WHEN death_dt IS NOT NULL THEN bene_id END, "
            f"{rsd}) AS died")
    parts = [_items(bene_counts, [(1, "rows"), (2, "persons"), (7, "died")], value_type)]
    for ordinal, table in ((3, inpatient), (4, outpatient), (5, pde), (6, dx)):
        parts.append(_items(table.selectExpr("count(1) AS c"), [(ordinal, "c")], value_type))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile(bene: DataFrame, inpatient: DataFrame, outpatient: DataFrame, pde: DataFrame,
            dx: DataFrame) -> DataFrame:
    """Seven exact counts of the staged release in order: `ordinal`, `item`, `n`."""
    return _profile(bene, inpatient, outpatient, pde, dx, exact=True, rsd=0.0).orderBy("ordinal")


def approx_profile(bene: DataFrame, inpatient: DataFrame, outpatient: DataFrame,
                   pde: DataFrame, dx: DataFrame, rsd: float = 0.005) -> DataFrame:
    """The profile with the two distinct-person counts estimated by HyperLogLog++.

    Row counts stay exact. At `rsd=0.005` the estimates' relative standard
    error is about 0.5%, and small counts are nearly exact.
    """
    return _profile(bene, inpatient, outpatient, pde, dx, exact=False, rsd=rsd).orderBy("ordinal")


def _fixed(x: str, digits: int) -> str:
    """Fixed-point text rounded half-to-even on the exact double; NULL is `nan`."""
    return f"coalesce(replace(format_number({x}, {digits}), ',', ''), 'nan')"


def _covariate_label(name: str) -> str:
    """`cms_chf_flag_2010` reads as a chronic-condition flag; other names lose underscores."""
    flag = re.fullmatch(r"cms_(\w+)_flag_(\d{4})", name)
    if flag:
        return f"CMS chronic-condition {flag[1].replace('_', ' ')} flag ({flag[2]})"
    return name.replace("_", " ")


def table_one(cohort: DataFrame,
              covariates: Sequence[str] = ("cms_depression_flag_2009",)) -> DataFrame:
    """Formatted rows: `ordinal`, `characteristic`, `value`; one for each true-or-false covariate.

    Percentages are over all rows, a NULL condition counting as not met.
    """
    def pct(cond: str) -> str:
        share = f"try_divide(CAST(count_if(coalesce({cond}, false)) AS DOUBLE), " \
                "CAST(count(1) AS DOUBLE))"
        return f"concat({_fixed(f'100.0D * {share}', 1)}, '%')"

    def mean_sd(col: str, digits: int) -> str:
        return (f"concat({_fixed(f'avg({col})', digits)}, ' (', "
                f"{_fixed(f'stddev_samp({col})', digits)}, ')')")

    rows = [
        ("Beneficiaries", "format_number(CAST(count(1) AS DOUBLE), 0)"),
        ("Age at index, mean (SD)", mean_sd("age_at_index", 1)),
        ("Female", pct("sex = 'F'")),
        *[(f"Race: {label}", pct(f"race_cd = {sql_string(code)}"))
          for code, label in RACE_LABELS],
        ("Charlson index, mean (SD)", mean_sd("charlson_index", 2)),
        ("Charlson index 0", pct("charlson_index = 0")),
        ("Charlson index 1-2", pct("charlson_index BETWEEN 1 AND 2")),
        ("Charlson index 3+", pct("charlson_index >= 3")),
        *[(_covariate_label(name), pct(quote_ident(name))) for name in covariates],
        ("Hospitalized within 1 year", pct("hospitalized_1y")),
        ("Died within 1 year", pct("died_1y")),
    ]
    values = cohort.selectExpr(*[f"{v} AS v{i}" for i, (_, v) in enumerate(rows, start=1)])
    entries = ", ".join(
        f"named_struct('ordinal', {i}, 'characteristic', {sql_string(label)}, 'value', v{i})"
        for i, (label, _) in enumerate(rows, start=1))
    return values.selectExpr(f"inline(array({entries}))")
