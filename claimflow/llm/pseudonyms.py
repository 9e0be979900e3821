"""Format-preserving pseudonyms for personal data by keyed Feistel rounds.

A value is read as a row of symbols, each with its own radix: digits, letters,
the octets of an address, the parts of a day number. In every round the
symbols at even places are shifted by a keyed function of those at odd places,
or the other way round. That permutes the values of a format among
themselves: different values stay different, equal values get the same
pseudonym in every document, and the result looks like the original.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read_table

ROUNDS = 6
KEY_SETTING = "spark.claimflow.pseudonymKey"

# What counts as a value of each format; earlier ones win where several fit.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<!\d)(?:\d{4}(?:-\d{2}-|/\d{1,2}/|\.\d{1,2}\.)\d{1,2}"
            r"|(?<!\d[./-])\d{1,2}(?:-\d{1,2}-|/\d{1,2}/|\. ?\d{1,2}\. ?)\d{4})(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "international phone": r"(?<![\w+])(?:\+|00)[1-9]\d{0,2}[ ./-]?(?:\(\d{1,5}\)[ ./-]?)?\d(?:[ ./-]?\d){5,11}(?!\d)",
    "national phone": r"(?<![\w+]|\d[.,/-])(?:\(0\d{1,4}\)|0\d)(?:[ ./-]?\d){6,10}(?!\d)"
                      r"|(?<![\w+]|\d[ .,/-])[6-9]\d(?:\d[ -]\d{3}[ -]\d{3}|\d(?:[ -]\d{2}){3}|[ -]\d{3}(?:[ -]\d{2}){2})"
                      r"(?![ .,/-]?\d)",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{32,}(?![A-Za-z0-9])",
}
ANY = "|".join(FORMATS.values())
FIRST_DAY, DAY_RADICES = "1901-01-01", (50, 1461)  # fifty times four years


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _permute(symbols: Column, key: Column) -> Column:
    """Feistel rounds over an array of (value, radix); a radix of 1 keeps its symbol."""

    def turn(symbols: Column, number: Column) -> Column:
        fixed = F.array_join(F.transform(symbols, lambda s, i: F.when(
            i % 2 == number % 2, F.lit("")).otherwise(s["value"].cast("string"))), ",")
        digest = F.sha2(F.concat_ws("|", key, number.cast("string"), fixed), 256)
        return _let(digest, lambda d: F.transform(symbols, lambda s, i: _symbol(
            F.when(i % 2 == number % 2, F.pmod(
                s["value"] + F.pmod(F.xxhash64(d, i), s["radix"]), s["radix"])).otherwise(s["value"]),
            s["radix"])))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols, turn)


def _symbol(value: Column, radix: Column | int) -> Column:
    radix = radix if isinstance(radix, Column) else F.lit(radix)
    return F.struct(value.cast("long").alias("value"), radix.cast("long").alias("radix"))


def _characters(text: Column, key: Column) -> Column:
    """Permute the digits, small and capital letters of a text; other characters stay."""
    base = lambda c: (F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97)
                      .when(c.between("A", "Z"), 65).otherwise(F.ascii(c)))
    radix = lambda c: (F.when(c.between("0", "9"), 10)
                       .when(c.between("a", "z") | c.between("A", "Z"), 26).otherwise(1))
    chars = F.split(text, "")
    moved = _permute(F.transform(chars, lambda c: _symbol(F.ascii(c) - base(c), radix(c))), key)
    return F.array_join(F.zip_with(chars, moved, lambda c, s: F.char(base(c) + s["value"])), "")


def _digits(text: Column, move: Callable[[Column], Column]) -> Column:
    """`text` with `move` of its digits, read without separators; these stay where they are.

    The 00 before a country code stays too, so that it reads like a plus sign.
    """
    start = F.when(text.startswith("00"), 2).otherwise(0)
    plain = F.regexp_replace(F.substring(text, start + 1, F.length(text)), r"\D", "")
    before = lambda i: F.length(F.regexp_replace(F.substring(text, start + 1, i - start), r"\D", ""))
    return _let(move(plain), lambda new: F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.between("0", "9") & (i >= start), F.substring(new, before(i) + 1, F.lit(1))).otherwise(c)), ""))


def _account(number: Column, key: Column) -> Column:
    """Permute an account number; one with a valid check digit gets a valid one again."""
    valid = lambda n: F.call_function("luhn_check", n)
    checked = _let(_characters(F.substring(number, F.lit(1), F.length(number) - 1), key), lambda start:
                   F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)),
                                        lambda d: F.concat(start, d.cast("string"))), valid)[0])
    return F.when(valid(number), checked).otherwise(_characters(number, key))


def _date(text: Column, key: Column) -> Column:
    """Permute a date among all days and write it in its own order, with its own separators.

    Where day and month could be either way round, the day counts as first. A
    date that can only have its month first gets another such date, so that no
    two days get the same pseudonym. Impossible dates stay.
    """
    cycles, days = DAY_RADICES
    start = F.lit(FIRST_DAY).cast("date")
    number = F.regexp_extract_all(text, F.lit(r"(\d+)"), F.lit(1))
    read = lambda year, month, day: F.datediff(F.try_to_date(F.concat_ws(
        "-", number[year], F.lpad(number[month], 2, "0"), F.lpad(number[day], 2, "0")), "yyyy-MM-dd"), start)
    written = lambda day, form: F.date_format(F.date_add(start, day.cast("int")), form)

    def moved(day: Column) -> Column:
        parts = F.array(_symbol(F.floor(day / days), cycles), _symbol(F.pmod(day, F.lit(days)), days))
        return _let(_permute(parts, key), lambda p: p[0]["value"] * days + p[1]["value"])

    def month_first(day: Column) -> Column:
        # Days up to the twelfth would read as day first: go on to the next permuted day.
        fits = lambda d: F.dayofmonth(F.date_add(start, d.cast("int"))) > 12
        return F.aggregate(F.sequence(F.lit(1), F.lit(60)), moved(day),
                           lambda d, _: F.when(fits(d), d).otherwise(moved(d)))

    def replaced(day: Column, move: Callable[[Column], Column], order: str) -> Column:
        between = F.regexp_extract(text, r"\d(\D+)", 1)
        short = F.exists(number, lambda n: F.length(n) == 1)
        new = _let(move(day), lambda d: F.when(short, written(d, order.replace("MM", "M").replace("dd", "d")))
                   .otherwise(written(d, order)))
        return F.when(day.between(0, cycles * days - 1), F.replace(new, F.lit("-"), between)).otherwise(text)

    return (F.when(text.rlike(r"^\d{4}"), replaced(read(0, 1, 2), moved, "yyyy-MM-dd"))
            .when(read(2, 1, 0).isNotNull(), replaced(read(2, 1, 0), moved, "dd-MM-yyyy"))
            .otherwise(replaced(read(2, 0, 1), month_first, "MM-dd-yyyy")))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value in one of FORMATS; an impossible date or address stays."""
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    address = F.array_join(F.transform(_permute(F.transform(octets, lambda o: _symbol(o, 256)), key),
                                       lambda s: s["value"].cast("string")), ".")
    is_a = lambda name: value.rlike(f"^(?:{FORMATS[name]})$")
    local = F.substring_index(value, "@", 1)
    return (F.when(is_a("email"), F.concat(_characters(local, key), F.substring(
                value, F.length(local) + 1, F.length(value))))
            .when(is_a("address"), F.when(F.forall(octets, lambda o: o < 256), address).otherwise(value))
            .when(is_a("date"), _date(value, key))
            .when(is_a("account"), _digits(value, lambda number: _account(number, key)))
            .when(is_a("secret"), _characters(value, key))
            .otherwise(_digits(value, lambda number: _characters(number, key))))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with pseudonyms in `text`, and `n_replaced`: how many values were changed.

    E-mail names, internet addresses, dates in digits with a four-digit year,
    phone, identity and account numbers and long mixed tokens are replaced
    wherever they occur in the whole text. Phone numbers start with a country
    code or a 0, or stand in groups as usual in North America or Spain. A
    number has one pseudonym, whatever separators it is written with. Other
    text is kept byte by byte; null and empty texts stay. Nobody without `key`
    can undo or repeat the pseudonyms. A column named `n_replaced` is replaced.
    """
    secret = F.lit(key)
    # Longer than any name of the input, so that none of its columns is lost.
    values, new = (name + "_" * max(map(len, docs.columns)) for name in ("found", "new"))
    found = F.when(F.col("text").rlike(r"[@\d]"), F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(1)))
    return (docs.withColumn(values, found)
            .withColumn(new, F.transform(values, lambda v: pseudonym(v, secret)))
            .withColumn("text", F.when(F.size(values) > 0, F.array_join(F.zip_with(
                F.split("text", ANY, -1), new,
                lambda kept, value: F.concat(kept, F.coalesce(value, F.lit("")))), "")).otherwise(F.col("text")))
            .withColumn("n_replaced", F.coalesce(F.size(F.filter(
                F.zip_with(values, new, lambda old, value: old != value), lambda changed: changed)), F.lit(0)))
            .drop(values, new))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table with pseudonyms.

    The key is the session setting KEY_SETTING. Without it, each run makes up
    a secret key of its own: values are then linked within its result only.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
