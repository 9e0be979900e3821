"""Benchmark decontamination with SimHash windows and exact verification.

A document leaks a benchmark item when some window of it, as many words long
as the item, has nearly the same shingles. Each run of five words that a
document shares with an item places such a window: it starts as far before the
run as the item does. Fingerprints of windows and items are compared by blocks
of bits: two that differ in few bits nearly agree in at least one block.
Candidates are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read_table, saved

RUN_WORDS = 5  # equal words in a row that place a window
SHINGLE_WORDS = 5  # at most; short items are compared by shorter shingles
SIMILARITY = 0.8
# All fingerprints that differ in at most 15 bits nearly agree in a block. Of
# pairs of similarity 0.8, which differ in 10 of 64 bits on average, 98% are
# within these 15 bits, and more than 99% nearly agree in a block.
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3
BROADCAST_ROWS = 500_000


def word_hashes(text: str = "text") -> Column:
    """Hashes of the words (runs of letters and digits, without case) in text order."""
    words = F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def run_hashes(words: str) -> Column:
    """Hashes of the runs of five words of a column of word hashes; none for fewer words."""
    w = F.col(words)
    return F.when(F.size(w) >= RUN_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(w) - RUN_WORDS),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(RUN_WORDS)))))


def shingle_hashes(words: str, item_words: Column) -> Column:
    """Hashes of the shingles by which words are compared with an item of `item_words` words.

    They are as long as they can be, up to five words, for one replaced,
    inserted or removed word to leave a similarity of 0.8: a tenth of the item.
    """
    size = F.greatest(F.lit(1), F.least(F.lit(SHINGLE_WORDS), F.floor((item_words + 1) / 10))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))),
                       lambda i: F.xxhash64(F.slice(words, i, size)))


def fingerprint(shingles: str) -> Column:
    """SimHash of a window's shingles, each counted as often as it occurs, in blocks of bits."""
    half = F.size(shingles) / 2
    bit = lambda i: (F.aggregate(shingles, F.lit(0), lambda n, x: n + F.getbit(x, i)) > half)
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.aggregate(
        F.sequence(F.lit(0), F.lit(BLOCK_BITS - 1)), F.lit(0),
        lambda n, i: n * 2 + bit(b * BLOCK_BITS + i).cast("int")))


def weighted_similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two shingle lists, shingles weighing as often as they occur."""
    count = lambda xs, g: F.size(F.filter(xs, lambda x: x == g))
    common = F.aggregate(F.array_distinct(a), F.lit(0),
                         lambda n, g: n + F.least(count(F.col(a), g), count(F.col(b), g)))
    return common / (F.size(a) + F.size(b) - common)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame,
                    similarity: float = SIMILARITY) -> DataFrame:
    """Documents that contain benchmark items: (doc_id, item_id, similarity, start_word).

    One row per document and item, with the most similar window's start. Items
    of at least nine words are also found with one word replaced, inserted or
    removed, as long as five words in a row are left. Null texts and ids and
    empty texts leak nothing; items of fewer than five words are too common to
    tell a leak and are not searched. Repeated rows give one result. Other
    columns are ignored.
    """
    items = saved(
        benchmark.where("item_id IS NOT NULL").select("item_id", word_hashes().alias("words"))
        .withColumn("n", F.size("words")).where(F.col("n") >= RUN_WORDS)
        .withColumn("item_grams", shingle_hashes("words", F.col("n")))
        .withColumn("item_print", fingerprint("item_grams")).distinct(), "benchmark-items")
    runs = saved(items.select("n", F.posexplode(run_hashes("words")).alias("offset", "run"))
                 .groupBy("run").agg(F.collect_set(F.struct("offset", "n")).alias("places")), "benchmark-runs")
    if runs.count() <= BROADCAST_ROWS:
        runs = F.broadcast(runs)

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    # A window that would start before the text or end after it is moved inside.
    starts = (texts.select("doc_id", word_hashes().alias("words"))
              .select("doc_id", F.size("words").alias("length"), F.posexplode(run_hashes("words")).alias("at", "run"))
              .join(runs, "run").select("doc_id", "length", "at", F.explode("places").alias("place"))
              .select("doc_id", F.col("place.n").alias("n"), F.greatest(F.lit(0), F.least(
                  F.col("at") - F.col("place.offset"), F.col("length") - F.col("place.n"))).alias("start"))
              .groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("starts")))
    starts = saved(starts, "window-starts")
    windows = (texts.join(starts, "doc_id").select("doc_id", "starts", word_hashes().alias("words"))
               .select("doc_id", F.explode(F.transform("starts", lambda s: F.struct(
                   s["start"].alias("start"), s["n"].alias("n"),
                   F.slice("words", s["start"] + 1, s["n"]).alias("words")))).alias("w"))
               .select("doc_id", "w.start", "w.n", shingle_hashes("w.words", F.col("w.n")).alias("grams")))
    windows = saved(windows, "windows")

    flips = [x for x in range(1 << BLOCK_BITS) if x.bit_count() <= BLOCK_RADIUS]
    item_blocks = (items.select("item_id", "n", F.posexplode("item_print").alias("block", "value"))
                   .withColumn("flip", F.explode(F.expr(f"array({', '.join(map(str, flips))})")))
                   .select("item_id", "n", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    # Windows with the same shingles are compared once.
    prints = saved(windows.select("n", "grams").distinct().withColumn("print", fingerprint("grams")), "window-prints")
    pairs = (prints.select("n", "grams", F.posexplode("print").alias("block", "value"))
             .join(item_blocks, ["n", "block", "value"]).select("n", "grams", "item_id").distinct())
    alike = (pairs.join(items.select("item_id", "n", "item_grams"), ["item_id", "n"])
             .withColumn("similarity", weighted_similarity("grams", "item_grams"))
             .where(F.col("similarity") >= similarity).select("n", "grams", "item_id", "similarity"))
    return (windows.join(alike, ["n", "grams"]).groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"),
                 F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start_word")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the `benchmark` table in the `documents` table."""
    return benchmark_leaks(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "benchmark"))
