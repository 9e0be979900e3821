"""Typing rules for raw release text, as Spark SQL expressions.

Every rule maps a text column to a typed value and never fails: text that
does not satisfy the rule becomes NULL, so a bad value is counted by the
quality rules instead of stopping the job. All rules behave the same with
ANSI mode on or off.

Each rule is written once as SQL expression text (`*_sql`), which lets a
whole table be typed in one `selectExpr`; the Column forms wrap that text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation; rejects Java-only forms such as
# "1.5d", "NaN", "Infinity" and hexadecimal that a bare cast would accept.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Eight digits; year 0000 is not a calendar year.
EIGHT_DIGITS = r"^(?!0000)[0-9]{8}$"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal of `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def yyyymmdd_sql(c: str) -> str:
    """`YYYYMMDD` text to a date.

    Surrounding spaces are ignored; anything other than eight digits naming
    a real calendar day (7-digit text, `2009XXXX`, `20090231`, year 0000) is
    NULL.
    """
    t = f"trim({c})"
    return f"CASE WHEN {t} RLIKE {sql_string(EIGHT_DIGITS)} THEN try_to_date({t}, 'yyyyMMdd') END"


def number_sql(c: str) -> str:
    """Numeric text to a double; empty or non-numeric text is NULL."""
    t = f"trim({c})"
    return f"CASE WHEN {t} RLIKE {sql_string(NUMERIC_TEXT)} THEN try_cast({t} AS DOUBLE) END"


def whole_number_sql(c: str) -> str:
    """Numeric text rounded half away from zero to an int.

    `12.0` is 12, `7.5` is 8, `-30` is -30; non-numeric text and values
    outside the int range are NULL.
    """
    return f"try_cast(round({number_sql(c)}) AS INT)"


def flag_sql(c: str) -> str:
    """Chronic-condition flag: true for exactly `1`, NULL for NULL, else false."""
    return f"({c} = '1')"


def label_sql(c: str, mapping: Mapping[str, str]) -> str:
    """Exact-text code to label lookup; unknown codes are NULL."""
    if not mapping:
        return "CAST(NULL AS STRING)"
    whens = " ".join(f"WHEN {c} = {sql_string(k)} THEN {sql_string(v)}" for k, v in mapping.items())
    return f"CASE {whens} END"


def _expr(sql_of, c: str, *args) -> Column:
    """The rule applied to the column named `c`."""
    return F.expr(sql_of(quote_ident(c), *args))


def parse_yyyymmdd(c: str) -> Column:
    return _expr(yyyymmdd_sql, c)
