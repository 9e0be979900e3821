"""The records behind the quality report, and the report broken down by year.

Both come from one list of flagged records. Each entry says how many units a
rule counts for the record (`n`): most rules count a record once, a repeated
key counts its surplus rows, and a claim without coverage counts once for each
matching beneficiary row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators import quality as Q

# For each rule family: the staged table, the record's id and the year it belongs to.
RECORDS = {
    "bene": ("stg_bene", "bene_id", "year"),
    "inpatient": ("stg_inpatient", "clm_id", "year(from_dt)"),
    "outpatient": ("stg_outpatient", "clm_id", "year(from_dt)"),
    "pde": ("stg_pde", "pde_id", "year(fill_dt)"),
}
_MOST_AT_ONCE = 10_000


def _family(name: str) -> str:
    return name.split(":")[0]


def _flagged(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """(check_name, record_id, year, n) for rules given as the number of units each row counts."""
    _, record, year = RECORDS[_family(next(iter(rules)))]
    units = F.array(*(F.struct(F.lit(name).alias("check_name"), F.coalesce(n, F.lit(0)).cast("long").alias("n"))
                      for name, n in rules.items()))
    return (rows.select(F.col(record).alias("record_id"), F.expr(year).alias("year"),
                        F.explode(F.filter(units, lambda u: u["n"] > 0)).alias("unit"))
            .select("unit.check_name", "record_id", "year", "unit.n"))


def _repeated(rows: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Surplus rows of repeated keys. One row of a key's earliest year is not surplus; no year is latest."""
    _, record, year = RECORDS[_family(name)]
    counts = (rows.groupBy(*keys, F.expr(year).alias("in_year")).agg(F.count(F.lit(1)).alias("n")))
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("in_year").asc_nulls_last())) == 1
    return (counts.withColumn("n", F.col("n") - first.cast("int")).where("n > 0")
            .select(F.lit(name).alias("check_name"), F.col(record).alias("record_id"),
                    F.col("in_year").alias("year"), "n"))


def flagged_records(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Every record that a default quality rule flags: check_name, record_id, year, n.

    Rules on one table are read off its rows. Of all persons, only those with
    a death date or a year without coverage meet their claims and fills.
    """
    bene, inpatient, outpatient, pde = (staged[table] for table, *_ in RECORDS.values())
    once = lambda condition: condition.cast("int")
    deaths = Q.death_dates(bene)
    zero = (bene.where("part_a_months = 0 OR part_d_months = 0").groupBy("bene_id", "year")
            .agg(F.count_if(F.col("part_a_months") == 0).alias("zero_a"),
                 F.count_if(F.col("part_d_months") == 0).alias("zero_d")))

    def of_persons(claims: DataFrame, date: str, late: str, uncovered: str, months: str) -> list[DataFrame]:
        dated = claims.where(F.col(date).isNotNull())
        return [_flagged(dated.join(deaths, "bene_id"), {late: once(F.col(date) > F.col("death_dt"))}),
                _flagged(dated.withColumn("year", F.year(date)).join(zero, ["bene_id", "year"]),
                         {uncovered: F.col(months)})]

    parts = [
        _repeated(bene, Q.BENE_DUPLICATES, ["bene_id", "year"]),
        _flagged(bene, {Q.BENE_BIRTH_DATE: once(F.col("birth_dt").isNull()), Q.BENE_AGE: once(Q.implausible_age()),
                        Q.BENE_COVERAGE: once(Q.coverage_out_of_range())}),
        _flagged(bene.drop("death_dt").join(deaths, "bene_id"),
                 {Q.BENE_AFTER_DEATH: once(F.col("year") > F.year("death_dt"))}),
        _repeated(inpatient, Q.IP_DUPLICATES, ["clm_id", "segment"]),
        _flagged(inpatient, {Q.IP_START_DATE: once(F.col("from_dt").isNull()),
                             Q.IP_DATE_ORDER: once(Q.end_before_start())}),
        _flagged(inpatient.join(bene.select("bene_id").distinct(), "bene_id", "left_anti"),
                 {Q.IP_ORPHANS: F.lit(1)}),
        *of_persons(inpatient, "from_dt", Q.IP_AFTER_DEATH, Q.IP_UNCOVERED, "zero_a"),
        _flagged(outpatient, {Q.OP_START_DATE: once(F.col("from_dt").isNull()),
                              Q.OP_DATE_ORDER: once(Q.end_before_start())}),
        _flagged(pde, {Q.PDE_FILL_DATE: once(F.col("fill_dt").isNull()), Q.PDE_DAYS_SUPPLY: once(Q.bad_days_supply())}),
        *of_persons(pde, "fill_dt", Q.PDE_AFTER_DEATH, Q.PDE_UNCOVERED, "zero_d"),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_violations(staged: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each unit that the quality report counts: check_name, record_id, file_year.

    `file_year` is the year of a beneficiary row, null for claims and fills.
    """
    # Counts are unrolled in two steps, so that no row holds a long list.
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / _MOST_AT_ONCE))
    rest = F.least(F.col("n") - F.col("block") * _MOST_AT_ONCE, F.lit(_MOST_AT_ONCE)).cast("int")
    return (flagged_records(staged).withColumn("block", F.explode(blocks))
            .withColumn("unit", F.explode(F.array_repeat(F.lit(True), rest)))
            .select("check_name", "record_id",
                    F.when(F.col("check_name").startswith("bene:"), F.col("year")).alias("file_year")))


def quality_report_by_year(staged: Mapping[str, DataFrame]) -> DataFrame:
    """The quality report by file year or claim year, in report order.

    Columns: ordinal, check_name, year, n_flagged, n_records, pct_flagged.
    Undated claims and fills form a group without a year.
    """
    parts = []
    for family, (table, _, year) in RECORDS.items():
        names = [name for name in Q.CHECK_NAMES if _family(name) == family]
        counts = staged[table].groupBy(F.expr(year).alias("year")).agg(F.count(F.lit(1)).alias("n_records"))
        parts.append(counts.select(F.explode(F.array(*map(F.lit, names))).alias("check_name"), "year",
                                   F.lit(0).cast("long").alias("n_flagged"), "n_records"))
    flagged = flagged_records(staged).groupBy("check_name", "year").agg(F.sum("n").alias("n_flagged"))
    parts.append(flagged.select("check_name", "year", "n_flagged", F.lit(0).cast("long").alias("n_records")))
    ordinal = F.array_position(F.array(*map(F.lit, Q.CHECK_NAMES)), F.col("check_name")).cast("int")
    totals = (reduce(DataFrame.unionByName, parts).groupBy("check_name", "year")
              .agg(F.sum("n_flagged").alias("n_flagged"), F.sum("n_records").alias("n_records")))
    return (Q.with_percent(totals.select(ordinal.alias("ordinal"), "check_name", "year", "n_flagged", "n_records"))
            .orderBy("ordinal", F.col("year").asc_nulls_last()))
