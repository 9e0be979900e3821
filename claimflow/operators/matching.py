"""Matched comparison groups: for every case the most similar persons without the condition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days between the birth dates that are searched, one after the other, until a case has its controls.
REACHES = (4, 64, 1024, 1 << 17)


def nearest_controls(cases: DataFrame, persons: DataFrame, n: int = 4) -> DataFrame:
    """(case_id, bene_id, index_dt): the `n` possible controls born closest to each case.

    `cases` has one row per case: case_id, sex, birth_dt, index_dt. `persons`
    has one row per possible control: bene_id, sex, birth_dt and until_dt, the
    first day on which the person can no longer be one (null: never). Controls
    have the sex of their case, null included; of equally close ones the
    smaller bene_id comes first. Cases with fewer possible controls get all of
    them. Rows without a birth date are left out.

    Persons who agree in sex, birth date and until_dt can replace each other,
    so `n` of them are enough, and cases who agree are matched once. That
    bounds a search by the calendar, however many persons there are.
    """
    sex, born = F.coalesce("sex", F.lit("")).alias("sex"), F.unix_date("birth_dt").alias("born")
    alike = Window.partitionBy("sex", "born", "until_dt").orderBy("bene_id")
    pool = (persons.where("birth_dt IS NOT NULL").select("bene_id", sex, born, "until_dt")
            .withColumn("place", F.row_number().over(alike)).where(F.col("place") <= n).drop("place").checkpoint())
    keys = ["sex", "born", "index_dt"]
    cases = cases.where("birth_dt IS NOT NULL").select("case_id", sex, born, "index_dt").checkpoint()
    open_keys, found = cases.select(*keys).distinct(), []
    closest = Window.partitionBy(*keys).orderBy("days", "bene_id")
    for reach in REACHES:
        block = F.floor(F.col("born") / reach)
        near = (open_keys.withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
                .join(pool.select("bene_id", "sex", F.col("born").alias("other"), "until_dt", block.alias("block")),
                      ["sex", "block"])
                .withColumn("days", F.abs(F.col("born") - F.col("other")))
                .where((F.col("days") <= reach) & (F.col("until_dt").isNull() | (F.col("until_dt") > F.col("index_dt"))))
                .withColumn("place", F.row_number().over(closest)).where(F.col("place") <= n)
                .select(*keys, "bene_id", "place").checkpoint())
        full = near.where(F.col("place") == n).select(*keys)
        if reach == REACHES[-1]:
            found.append(near)
            break
        found.append(near.join(full, keys, "left_semi"))
        open_keys = open_keys.join(full, keys, "left_anti").checkpoint()
        if open_keys.isEmpty():
            break
    return cases.join(reduce(DataFrame.union, found), keys).select("case_id", "bene_id", "index_dt")
