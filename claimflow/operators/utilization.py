"""Use of care: totals per person and year, and hospital stays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.exposure import run_starts

# Totals of a person-year: the table, its date and money columns, and the names of its count and sum.
TOTALS = (
    ("stg_inpatient", "from_dt", "payment", "inpatient_claims", "inpatient_paid"),
    ("stg_outpatient", "from_dt", "payment", "outpatient_claims", "outpatient_paid"),
    ("stg_pde", "fill_dt", "total_cost", "drug_fills", "drug_cost"),
)


def person_year_utilization(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Claims, fills and money of every person and year with a beneficiary row.

    People without care have zeros. All tables are stacked and summed once by
    person and year; sums start before the shuffle, so a person with very many
    claims costs a few rows there.
    """
    rows = staged["stg_bene"].select("bene_id", "year", F.lit(True).alias("enrolled"))
    for table, date, money, count, total in TOTALS:
        facts = staged[table].where(F.col(date).isNotNull() & F.col("bene_id").isNotNull())
        rows = rows.unionByName(facts.select(
            "bene_id", F.year(date).alias("year"), F.lit(1).alias(count), F.col(money).alias(total)),
            allowMissingColumns=True)
    sums = []
    for *_, count, total in TOTALS:
        sums.append(F.count(count).alias(count))
        sums.append(F.round(F.coalesce(F.sum(total), F.lit(0.0)), 2).alias(total))
    return (rows.groupBy("bene_id", "year").agg(F.max("enrolled").alias("enrolled"), *sums)
            .where("enrolled").drop("enrolled"))


def hospital_stays(inpatient: DataFrame, readmission_days: int = 30) -> DataFrame:
    """Hospital stays and whether another follows soon.

    Columns: bene_id, start_dt, end_dt, n_claims, next_start_dt,
    readmitted_30d. Claims of a person that overlap or follow on the next day
    are one stay. Claims without a person or start, or that end before they
    start, are left out. Repeated rows change nothing.
    """
    usable = (inpatient.where("bene_id IS NOT NULL AND from_dt IS NOT NULL AND thru_dt >= from_dt")
              .select("bene_id", "clm_id", "from_dt", "thru_dt"))
    daily = usable.groupBy("bene_id", "from_dt").agg(F.max("thru_dt").alias("thru_dt"))
    runs = run_starts(daily, ["bene_id"], "from_dt", "thru_dt")
    # Claims find their stay by their own first day, which no other stay shares.
    claims = (usable.select("bene_id", "clm_id", "from_dt").distinct()
              .join(runs.select("bene_id", "from_dt", "run_start"), ["bene_id", "from_dt"])
              .groupBy("bene_id", F.col("run_start").alias("start_dt"))
              .agg(F.count_distinct("clm_id").alias("n_claims")))
    order = "PARTITION BY bene_id ORDER BY start_dt"
    stays = (runs.groupBy("bene_id", F.col("run_start").alias("start_dt"))
             .agg(F.max("thru_dt").alias("end_dt"))
             .withColumn("next_start_dt", F.expr(f"lead(start_dt) OVER ({order})")))
    soon = F.coalesce(F.datediff("next_start_dt", "end_dt") <= readmission_days, F.lit(False))
    return (stays.withColumn("readmitted_30d", soon).join(claims, ["bene_id", "start_dt"])
            .select("bene_id", "start_dt", "end_dt", "n_claims", "next_start_dt", "readmitted_30d"))


def readmission_summary(stays: DataFrame) -> DataFrame:
    """One row: the number of stays and the share followed by another within the limit."""
    return stays.agg(F.count(F.lit(1)).alias("stays"), F.count_if("readmitted_30d").alias("readmitted")
                     ).withColumn("readmission_rate", F.try_divide("readmitted", "stays"))
