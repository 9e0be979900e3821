"""Spelling variants against comparing all pairs of words."""

import random

import pytest
from pyspark.sql import functions as F

from claimflow.llm.spelling import document_words, last_forms, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("asking", [20_000, 7])
def test_pairs_equal_comparing_all(spark, asking):
    rng = random.Random(4)
    # Few letters give many words one edit apart, among them repeated letters and different lengths.
    vocabulary = sorted({"".join(rng.choices("abé", k=rng.randint(2, 9))) for _ in range(500)})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(vocabulary)], "word string, n long")
    got = sorted((r["word"], r["near"], r["near_n"]) for r in near_words(table, asking).collect())
    want = sorted((a, b, j) for a in vocabulary for j, b in enumerate(vocabulary) if one_edit(a, b))
    assert got == want and len(got) > 500


def test_variants_by_hand(spark):
    numbers = {"standard": 300, "standart": 30, "standrt": 3, "standerd": 30, "stendard": 31, "alone_word": 1, "lonelyone": 5,
               "short": 900, "shore": 90}
    words = spark.createDataFrame([(w,) for w, n in numbers.items() for _ in range(n)] + [(None,)], "word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(words.withColumn("n", F.lit("x"))).collect()}
    assert got == {
        "standard": (None, "standard", 300, 3, None),
        "standart": ("standard", "standard", 30, 2, 300),
        "standrt": ("standart", "standard", 3, 1, 30),  # followed on to the last form
        "standerd": ("standard", "standard", 30, 1, 300),
        "stendard": (None, "stendard", 31, 1, None),  # too frequent to be a variant
        "lonelyone": (None, "lonelyone", 5, 0, None)}


def test_equally_frequent_forms_tie_by_code_point(spark):
    words = ["abcdefgz"] * 20 + ["abcdefgé"] * 20 + ["abcdefgq"] * 2
    got = {r["word"]: r["form"] for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {"abcdefgz": None, "abcdefgé": None, "abcdefgq": "abcdefgz"}


def test_long_chains_of_forms_end_at_the_last(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {r["root"] for r in last_forms(chain).collect()} == {"w11"}


def test_words_of_odd_documents(spark, documents):
    rows = [(1, "Straßenbahn HAUSBOOTE, ÄHNLICHE kurz"), (2, None), (3, ""), (4, "x" * 300_000)]
    got = {(r["doc_id"], r["word"]) for r in document_words(documents(rows)).collect()}
    assert got == {(1, "straßenbahn"), (1, "hausboote"), (1, "Ähnliche"), (4, "x" * 300_000)}
    assert spelling_variants(document_words(documents([]))).count() == 0
