"""Spelling variants: rare words that are one edit away from a much more frequent one.

Two words that differ by one inserted, deleted or replaced character agree in
their first or in their last half. Words with equal halves are listed in sorted
order, and one scan of the list compares them with all words that ask: the rows
of their edit matrices belong to prefixes, so a word takes over the rows of what
it shares with the word before it. Only three cells around the diagonal
matter. A word that asks drops out where all three exceed one edit, and where
none is left, the scan skips all words with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read_table, saved

LEAST_LENGTH, LEAST_COUNT = 7, 2
TIMES_AS_FREQUENT = 10
ASKING = 20_000  # words compared with a list in one scan
LETTERS = "A-Za-zÀ-ÿ"
_TILE = ["side", "half_length", "half", "part"]

# A word that asks, and the edits from the scanned prefix of length d to its own first d - 1, d and d + 1 characters.
Band = tuple[str, int, int, int]


def next_row(bands: list[Band], character: str, d: int) -> list[Band]:
    """The bands after one more character; words beyond one edit are left out.

    Words that ask end in three characters that occur nowhere else.
    """
    out = []
    for word, before, at, after in bands:
        low = min(at + 1, before + (word[d - 1] != character))
        mid = min(after + 1, low + 1, at + (word[d] != character))
        high = min(mid + 1, after + (word[d + 1] != character))
        if low < 2 or mid < 2 or high < 2:
            out.append((word, low, mid, high))
    return out


class Scan:
    """Compares words in sorted order, which all start with the same `half`, with the words that ask."""

    def __init__(self, asking: list[str], half: int):
        self.half, self.last = half, ""
        self.rows: list[list[Band]] = [[(word + "\0\0\0", 1, 0, 1) for word in asking]]

    def near(self, word: str) -> list[str]:
        """The asking words exactly one edit away from the next word of the list."""
        same = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(self.last, word, strict=False)))
        self.last = word
        del self.rows[max(same - self.half, 0) + 1 :]
        while self.rows[-1] and len(self.rows) + self.half <= len(word):
            d = len(self.rows) + self.half - 1
            self.rows.append(next_row(self.rows[-1], word[d], d))
        if len(self.rows) + self.half <= len(word):
            return []
        # The cell of a whole word depends on how much longer it is.
        return [band[0][:-3] for band in self.rows[-1]
                if abs(len(band[0]) - 3 - len(word)) < 2 and band[len(band[0]) - 3 - len(word) + 2] == 1]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tile, asking, scan = None, [], None
    for batch in batches:
        out: dict[str, list] = {"word": [], "near": [], "near_n": []}
        for row in batch.to_pylist():
            here = [row[c] for c in _TILE]
            if here != tile:
                tile, asking, scan = here, [], None
            if row["asks"]:
                asking.append(row["text"])
                continue
            half = row["half_length"]
            scan = scan or Scan(asking, half)
            text = row["text"]
            for word in scan.near(text):
                # Lists of another half hold this pair as well: the shorter word's half
                # counts, and the last half only where the first ones differ.
                if min(len(word), len(text)) // 2 != half or row["side"] and word[: -half - 1 : -1] == text[: -half - 1 : -1]:
                    continue
                turn = -1 if row["side"] else 1
                out["word"].append(word[::turn])
                out["near"].append(text[::turn])
                out["near_n"].append(row["n"])
        yield pa.RecordBatch.from_pydict(out, pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))


def near_words(words: DataFrame, asking: int = ASKING) -> DataFrame:
    """All pairs of words one edit apart, in both directions: word, near, near_n.

    `words` has distinct words of at least two characters and their number `n`.
    A list that more than `asking` words ask is scanned for one part of them
    after the other.
    """
    length = F.length("word")
    lists = (words.select("word", "n", F.explode(F.array_distinct(F.array(
                 F.shiftright(length, 1), F.shiftright(length - 1, 1)))).alias("half_length"))
             .select("n", "half_length", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "text"))
             .withColumn("half", F.substring("text", F.lit(1), F.col("half_length"))))
    key = _TILE[:3]
    parts = (lists.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
             .select(*key, F.ceil(F.col("size") / asking).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("text"), F.col("parts")).cast("int")
    turns = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.lit(False).alias("asks")))
    rows = (lists.join(parts, key)
            .withColumn("turn", F.explode(F.array_append(turns, F.struct(own.alias("part"), F.lit(True).alias("asks")))))
            .select(*key, "turn.part", "turn.asks", "text", "n"))
    return (rows.repartition(*_TILE).sortWithinPartitions(*_TILE, F.desc("asks"), "text")
            .mapInArrow(_scan, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following `form` from each row of (word, form) ends. Forms must not go in circles."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onwards = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(onwards, "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root"),
                              F.col("further").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if not moved:
            return roots


def document_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, word) of every run of Latin letters in the whole texts; only A to Z become small letters.

    Shorter runs are left out. Null texts have none.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", letters, letters.lower()),
                                F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    `words` has one row per occurrence. Words that are null, shorter than
    `least_length` or rarer than `least_count` are left out. `n_near` counts
    the words exactly one edit away. `form` is the most frequent of them (of
    equal ones the first in code-point order) if it is at least `times` as
    frequent as the word, `form_n` its number, and `root` where following forms
    ends, the word itself if it has none. Other columns are ignored; no words
    give no rows.
    """
    counted = saved(words.where(F.length("word") >= least_length).groupBy("word")
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    near = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best_n = -F.col("best.less")
    has_form = best_n >= times * F.col("n")
    known = saved(counted.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, best_n).alias("form_n")), "near-words")
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in the whole `documents` table."""
    return spelling_variants(document_words(read_table(spark, folder, "documents")))
