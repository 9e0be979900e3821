"""Diagnosis code sets: the Charlson comorbidity lookup and study code lists.

Codes in the claims carry no decimal point (428.0 is written `4280`), so a
condition is a set of literal text prefixes. A prefix item written `lo-hi`
is an inclusive numeric range whose members keep the zero padding of `lo`
(`042-044` gives `042`, `043`, `044`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.parsing import sql_string

# Depression: ICD-9 296.2x, 296.3x, 300.4 and 311 written without the dot.
DEPRESSION_PREFIXES = ("2962", "2963", "3004", "311")

# Charlson conditions after Quan et al. (2005), ICD-9-CM coding algorithm,
# with the original Charlson weights: condition, weight, prefix items.
CHARLSON_CONDITIONS = (
    ("myocardial_infarction", 1, ("410", "412")),
    ("congestive_heart_failure", 1, (
        "39891", "40201", "40211", "40291", "40401", "40403", "40411", "40413", "40491",
        "40493", "4254-4259", "428",
    )),
    ("peripheral_vascular", 1, (
        "0930", "4373", "440", "441", "4431-4439", "4471", "5571", "5579", "V434",
    )),
    ("cerebrovascular", 1, ("36234", "430-438")),
    ("dementia", 1, ("290", "2941", "3312")),
    ("chronic_pulmonary", 1, ("4168", "4169", "490-505", "5064", "5081", "5088")),
    ("rheumatic", 1, ("4465", "7100-7104", "7140-7142", "7148", "725")),
    ("peptic_ulcer", 1, ("531-534",)),
    ("mild_liver", 1, (
        "07022", "07023", "07032", "07033", "07044", "07054", "0706", "0709", "570", "571",
        "5733", "5734", "5738", "5739", "V427",
    )),
    ("diabetes_uncomplicated", 1, ("2500-2503", "2508", "2509")),
    ("diabetes_complicated", 2, ("2504-2507",)),
    ("hemiplegia_paraplegia", 2, ("3341", "342", "343", "3440-3446", "3449")),
    ("renal", 2, (
        "40301", "40311", "40391", "40402", "40403", "40412", "40413", "40492", "40493", "582",
        "5830-5837", "585", "586", "5880", "V420", "V451", "V56",
    )),
    ("malignancy", 2, ("140-172", "174-194", "1950-1958", "200-208", "2386")),
    ("severe_liver", 3, ("4560-4562", "5722-5728")),
    ("metastatic_tumor", 6, ("196-199",)),
    ("hiv_aids", 6, ("042-044",)),
)

# When a person has both forms, only the severe one counts: (milder, severe).
CHARLSON_HIERARCHY = (
    ("mild_liver", "severe_liver"),
    ("diabetes_uncomplicated", "diabetes_complicated"),
    ("malignancy", "metastatic_tumor"),
)


def _values(spark: SparkSession, rows, columns: str) -> DataFrame:
    """A small constant table as a SQL VALUES relation (planned locally)."""
    def lit(v):
        return str(v) if isinstance(v, int) else sql_string(str(v))
    body = ", ".join("(" + ", ".join(lit(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({columns})")


def code_items(spark: SparkSession, conditions=CHARLSON_CONDITIONS) -> DataFrame:
    """One row per (condition, weight, item) of a code list, items unexpanded."""
    rows = [(name, int(weight), item)
            for name, weight, items in conditions for item in items]
    return _values(spark, rows, "condition, weight, item").selectExpr(
        "condition", "CAST(weight AS BIGINT) AS weight", "item")


def prefix_lengths(conditions=CHARLSON_CONDITIONS) -> tuple[int, ...]:
    """Distinct prefix lengths of a code list (a range item has its `lo` width)."""
    return tuple(sorted({len(item.split("-")[0])
                         for _, _, items in conditions for item in items}))


def expand_code_ranges(items: DataFrame, item_col: str = "item",
                       out_col: str = "prefix") -> DataFrame:
    """Expand `lo-hi` range items to one prefix per member, padded to `lo`'s width.

    Literal items (`V434`, `4280`) pass through unchanged.
    """
    lo = F.split(F.col(item_col), "-").getItem(0)
    hi = F.split(F.col(item_col), "-").getItem(1)
    is_range = F.col(item_col).contains("-")
    members = F.when(
        is_range,
        F.transform(F.sequence(lo.cast("int"), hi.cast("int")),
                    lambda n: F.lpad(n.cast("string"), F.length(lo), "0")),
    ).otherwise(F.array(F.col(item_col)))
    others = [c for c in items.columns if c != item_col]
    return items.select(*others, F.explode(members).alias(out_col))


def charlson_codes(spark: SparkSession) -> DataFrame:
    """Charlson lookup: `condition`, `weight`, `prefix` (235 rows)."""
    return expand_code_ranges(code_items(spark)).select("condition", "weight", "prefix")


def charlson_hierarchy(spark: SparkSession) -> DataFrame:
    """Severity pairs `milder`, `severe`: the milder form is dropped when both occur."""
    return _values(spark, CHARLSON_HIERARCHY, "milder, severe")
