"""Data-quality rules over the staged tables.

A rule yields one row `(check_name, n_flagged, n_records)`, where
`n_records` is the row count of the checked table and a NULL predicate is
not a violation. Rules only count; they never remove or change rows.

Six constructors express every rule. Rules that relate claims to persons join
only the columns they compare.

`quality_report` computes all seventeen default rules with one pass per
table: beneficiary-years are summarised per person once, and every claim
rule that needs person facts reads that one summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import sql_string

# Check names of the seventeen default rules, in report order.
CHECK_NAMES = (
    "bene: duplicate beneficiary-year rows",
    "bene: unparseable or missing birth date",
    "bene: implausible age (<0 or >110 on Jan 1 of file year)",
    "bene: coverage months outside 0-12",
    "bene: record in a year after death",
    "inpatient: duplicate claim id + segment",
    "inpatient: missing or unparseable claim start date",
    "inpatient: claim end before start",
    "inpatient: claim after beneficiary death",
    "inpatient: beneficiary missing from summary file",
    "inpatient: claim year without Part A coverage",
    "outpatient: missing or unparseable claim start date",
    "outpatient: claim end before start",
    "pde: missing or unparseable fill date",
    "pde: days supply missing, zero, or > 365",
    "pde: fill after beneficiary death",
    "pde: fill in a year without Part D coverage",
)
(BENE_DUPLICATES, BENE_BIRTH_DATE, BENE_AGE, BENE_COVERAGE, BENE_AFTER_DEATH,
 IP_DUPLICATES, IP_START_DATE, IP_DATE_ORDER, IP_AFTER_DEATH, IP_ORPHANS, IP_UNCOVERED,
 OP_START_DATE, OP_DATE_ORDER,
 PDE_FILL_DATE, PDE_DAYS_SUPPLY, PDE_AFTER_DEATH, PDE_UNCOVERED) = CHECK_NAMES


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def _rule_row(df: DataFrame, name: str, flagged: Column, records: Column) -> DataFrame:
    return df.agg(_zero(flagged).alias("n_flagged"), _zero(records).alias("n_records")).select(
        F.lit(name).alias("check_name"), "n_flagged", "n_records")


# Row predicates of the single-table rules, as SQL text and as Columns.
def implausible_age_sql(low: int = 0, high: int = 110) -> str:
    """Age on January 1 of the file year, counted in calendar years, outside [low, high]."""
    return f"NOT ((year - year(birth_dt)) BETWEEN {low} AND {high})"


def coverage_out_of_range_sql(cols: Sequence[str] = ("part_a_months", "part_d_months")) -> str:
    return " OR ".join(f"NOT ({c} BETWEEN 0 AND 12)" for c in cols)


END_BEFORE_START_SQL = "thru_dt < from_dt"


def bad_days_supply_sql(col: str = "days_supply", high: int = 365) -> str:
    return f"({col} IS NULL OR {col} <= 0 OR {col} > {high})"


def implausible_age(low: int = 0, high: int = 110) -> Column:
    return F.expr(implausible_age_sql(low, high))


def coverage_out_of_range(cols: Sequence[str] = ("part_a_months", "part_d_months")) -> Column:
    return F.expr(coverage_out_of_range_sql(cols))


def end_before_start() -> Column:
    return F.expr(END_BEFORE_START_SQL)


def bad_days_supply(col: str = "days_supply", high: int = 365) -> Column:
    return F.expr(bad_days_supply_sql(col, high))


# Rule constructors.
def unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Surplus rows repeating a key tuple; NULL keys compare equal."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _rule_row(groups, name, F.sum("n") - F.count(F.lit(1)), F.sum("n"))


def not_null(df: DataFrame, col: str, name: str) -> DataFrame:
    """Rows whose typed value is NULL (missing or unparseable)."""
    return _rule_row(df, name, F.count_if(F.col(col).isNull()), F.count(F.lit(1)))


def violates(df: DataFrame, predicate: Column, name: str) -> DataFrame:
    """Rows where `predicate` is true."""
    return _rule_row(df, name, F.count_if(predicate), F.count(F.lit(1)))


def after_death(df: DataFrame, date_col: str, deaths: DataFrame, name: str,
                grain: str = "day") -> DataFrame:
    """Rows dated after the person's earliest death date.

    `grain="day"` compares dates (the day of death is allowed); `"year"`
    compares a year column with the calendar year of death. Only rows of persons
    with a death date are kept in the join; all rows are counted apart from it.
    """
    later = (F.col(date_col) > F.year("death_dt")) if grain == "year" else (
        F.col(date_col) > F.col("death_dt"))
    flagged = df.select("bene_id", date_col).join(deaths.select("bene_id", "death_dt"), "bene_id").agg(
        F.count_if(later).alias("flagged"), F.lit(0).alias("records"))
    records = df.agg(F.lit(0).alias("flagged"), F.count(F.lit(1)).alias("records"))
    return _rule_row(flagged.union(records), name, F.sum("flagged"), F.sum("records"))


def orphans(df: DataFrame, persons: DataFrame, name: str) -> DataFrame:
    """Rows whose `bene_id` matches no row of `persons`; a NULL id always counts."""
    per = df.groupBy("bene_id").agg(F.count(F.lit(1)).alias("n"))
    known = persons.select("bene_id").distinct().withColumn("known", F.lit(True))
    joined = per.join(known, "bene_id", "left")
    return _rule_row(joined, name, F.sum(F.when(F.col("known").isNull(), F.col("n"))),
                     F.sum("n"))


def uncovered(df: DataFrame, date_col: str, bene: DataFrame, months_col: str,
              name: str) -> DataFrame:
    """Pairs of a row and a same-person, same-year beneficiary row with 0 months.

    Pairs, not rows: repeated zero-month person-years multiply.
    """
    per_year = df.groupBy("bene_id", F.year(date_col).alias("year")).agg(
        F.count(F.lit(1)).alias("n"))
    zero = (bene.where(F.col(months_col) == 0).groupBy("bene_id", "year")
            .agg(F.count(F.lit(1)).alias("z")))
    joined = per_year.join(zero, ["bene_id", "year"], "left")
    return _rule_row(joined, name, F.sum(F.col("n") * F.col("z")), F.sum("n"))


def death_dates(bene: DataFrame) -> DataFrame:
    """Earliest non-NULL death date per person over all years: `bene_id`, `death_dt`."""
    return (bene.where(F.col("death_dt").isNotNull())
            .groupBy("bene_id").agg(F.min("death_dt").alias("death_dt")))


def latest_record(bene: DataFrame, key: str = "bene_id", order: str = "year") -> DataFrame:
    """Each person's row with the greatest `order` value, whole.

    Ties between repeated rows are broken on the remaining columns, so the
    result is deterministic. A max over a struct combines map-side, so a
    person with very many rows is reduced before the shuffle.
    """
    rest = [c for c in bene.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("best")
    return bene.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}") for c in
                                                     [order, *rest]]).select(*bene.columns)


# The fused report.
def _rule_rows(summary: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one summary row into `(ordinal, check_name, n_flagged, n_records)` rows."""
    ordinal = {name: i for i, name in enumerate(CHECK_NAMES, start=1)}
    entries = ", ".join(
        f"named_struct('ordinal', {ordinal[name]}, 'check_name', {sql_string(name)}, "
        f"'n_flagged', CAST(coalesce({flagged}, 0) AS BIGINT), "
        f"'n_records', CAST(coalesce({records}, 0) AS BIGINT))"
        for name, flagged, records in rules)
    return summary.selectExpr(f"inline(array({entries}))")


def _aggs(**named: str) -> list[Column]:
    return [F.expr(f"{text} AS {name}") for name, text in named.items()]


def person_summary(bene: DataFrame) -> DataFrame:
    """Per person: earliest death, per-year row and zero-coverage counts, rule tallies.

    `by_year` maps each file year to `(n, zero_a, zero_d)`; it has at most
    one entry per file year, so it is bounded.
    """
    per_year = bene.groupBy("bene_id", "year").agg(*_aggs(
        n="count(1)",
        birth_null="count_if(birth_dt IS NULL)",
        age_bad=f"count_if({implausible_age_sql()})",
        coverage_bad=f"count_if({coverage_out_of_range_sql()})",
        zero_a="count_if(part_a_months = 0)",
        zero_d="count_if(part_d_months = 0)",
        death_dt="min(death_dt)",
    ))
    return per_year.groupBy("bene_id").agg(*_aggs(
        death_dt="min(death_dt)",
        by_year="map_from_entries(collect_list(struct(year, struct(n, zero_a, zero_d))))",
        n="sum(n)",
        n_years="count(1)",
        birth_null="sum(birth_null)",
        age_bad="sum(age_bad)",
        coverage_bad="sum(coverage_bad)",
    ))


# Rows of a person's file years after the year of their earliest death; a
# NULL person id never matches a death, as in a join.
ROWS_AFTER_DEATH_YEAR = (
    "CASE WHEN bene_id IS NOT NULL THEN aggregate("
    "filter(map_entries(by_year), e -> e.key > year(death_dt)), CAST(0 AS BIGINT), "
    "(acc, e) -> acc + e.value.n) END")


def _claim_facts(claims: DataFrame, date_col: str, source: str, order_bad: str,
                  supply_bad: str) -> DataFrame:
    """The few facts of each claim that the rules need, to be shuffled once, to its person."""
    return claims.select("bene_id", F.col(date_col).alias("dt"), F.lit(1).cast("long").alias("n"),
                         *_aggs(order_bad=order_bad, supply_bad=supply_bad), F.lit(source).alias("source"))


def quality_report(bene: DataFrame, inpatient: DataFrame, outpatient: DataFrame,
                   pde: DataFrame) -> DataFrame:
    """All seventeen default rules: `ordinal`, `check_name`, `n_flagged`,
    `n_records`, `pct_flagged` (3 decimals, half away from zero; NULL for an
    empty table).

    Inpatient and drug-event rows are stacked and joined once to the per-person
    summary. Rows come in order.
    """
    persons = person_summary(bene)
    bene_rows = _rule_rows(
        persons.agg(*_aggs(
            n="sum(n)", dup="sum(n) - sum(n_years)", birth_null="sum(birth_null)",
            age_bad="sum(age_bad)", coverage_bad="sum(coverage_bad)",
            after_death=f"sum({ROWS_AFTER_DEATH_YEAR})")),
        [(BENE_DUPLICATES, "dup", "n"), (BENE_BIRTH_DATE, "birth_null", "n"),
         (BENE_AGE, "age_bad", "n"), (BENE_COVERAGE, "coverage_bad", "n"),
         (BENE_AFTER_DEATH, "after_death", "n")])

    claims = (_claim_facts(inpatient, "from_dt", "ip", f"CAST(coalesce({END_BEFORE_START_SQL}, false) AS BIGINT)",
                           "CAST(0 AS BIGINT)")
             .unionByName(_claim_facts(pde, "fill_dt", "rx", "CAST(0 AS BIGINT)",
                                        f"CAST(coalesce({bad_days_supply_sql()}, false) AS BIGINT)")))
    facts = persons.selectExpr("bene_id", "death_dt", "by_year", "true AS known")
    joined = claims.join(facts, "bene_id", "left")

    def of(source: str, value: str) -> str:
        return f"sum(CASE WHEN source = '{source}' THEN {value} END)"

    zero = "coalesce(element_at(by_year, year(dt)).{}, 0)"
    claim_rows = _rule_rows(
        joined.agg(*_aggs(
            ip_n=of("ip", "n"),
            ip_start_null=of("ip", "CASE WHEN dt IS NULL THEN n END"),
            ip_order_bad=of("ip", "order_bad"),
            ip_after_death=of("ip", "CASE WHEN dt > death_dt THEN n END"),
            ip_orphans=of("ip", "CASE WHEN known IS NULL THEN n END"),
            ip_uncovered=of("ip", "n * " + zero.format("zero_a")),
            rx_n=of("rx", "n"),
            rx_fill_null=of("rx", "CASE WHEN dt IS NULL THEN n END"),
            rx_supply_bad=of("rx", "supply_bad"),
            rx_after_death=of("rx", "CASE WHEN dt > death_dt THEN n END"),
            rx_uncovered=of("rx", "n * " + zero.format("zero_d")))),
        [(IP_START_DATE, "ip_start_null", "ip_n"), (IP_DATE_ORDER, "ip_order_bad", "ip_n"),
         (IP_AFTER_DEATH, "ip_after_death", "ip_n"), (IP_ORPHANS, "ip_orphans", "ip_n"),
         (IP_UNCOVERED, "ip_uncovered", "ip_n"),
         (PDE_FILL_DATE, "rx_fill_null", "rx_n"), (PDE_DAYS_SUPPLY, "rx_supply_bad", "rx_n"),
         (PDE_AFTER_DEATH, "rx_after_death", "rx_n"), (PDE_UNCOVERED, "rx_uncovered", "rx_n")])
    ip_dup = _rule_rows(
        inpatient.groupBy("clm_id", "segment").agg(F.count(F.lit(1)).alias("n"))
        .agg(*_aggs(n="sum(n)", dup="sum(n) - count(1)")),
        [(IP_DUPLICATES, "dup", "n")])

    op_rows = _rule_rows(
        outpatient.agg(*_aggs(
            n="count(1)", start_null="count_if(from_dt IS NULL)",
            order_bad=f"count_if({END_BEFORE_START_SQL})")),
        [(OP_START_DATE, "start_null", "n"), (OP_DATE_ORDER, "order_bad", "n")])

    rows = bene_rows.unionByName(ip_dup).unionByName(claim_rows).unionByName(op_rows)
    return with_percent(rows).orderBy("ordinal")


def combine_rules(rules: Sequence[DataFrame]) -> DataFrame:
    """A report of custom rules: each one-row rule frame (from the constructors
    above) in the given order, with `ordinal` and `pct_flagged`."""
    numbered = [r.select(F.lit(i).alias("ordinal"), "check_name", "n_flagged", "n_records")
                for i, r in enumerate(rules, start=1)]
    out = numbered[0]
    for r in numbered[1:]:
        out = out.unionByName(r)
    return with_percent(out)


def with_percent(rules: DataFrame) -> DataFrame:
    """Adds `pct_flagged` = 100 * flagged / records to 3 decimals, NULL for no records.

    Rounds the double half away from zero at the third decimal, as
    `round(x * 1000) / 1000`.
    """
    share = "try_divide(100.0D * n_flagged, CAST(n_records AS DOUBLE))"
    return rules.selectExpr("*", f"round({share} * 1000.0D) / 1000.0D AS pct_flagged")
