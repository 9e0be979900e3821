"""Mixing sources to target weights with a low-discrepancy schedule.

Each source is a stream of its documents in shuffled order, cut into blocks
of equal word counts. The schedule is a row of slots; points of the
golden-ratio sequence, mapped through the cumulative weights, say which source
fills a slot, so every stretch of the schedule holds the sources in their
shares. The n-th slot of a source takes its n-th block, and a source starts
over when its stream ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import read_table, running_total, saved, shuffled

WEIGHTS = (5, 2, 1)  # of the sources by name, repeating
MOST_REPEATS = 3
BLOCK_WORDS = 1024
WORD = r"[^\x20\x09-\x0D]+"

_GOLDEN = (5**0.5 - 1) / 2
_CELLS = 1 << 12


def _golden_point(slot: str) -> Column:
    # The high and low parts of the slot's number are taken apart to keep the fraction exact.
    high, low = F.floor(F.col(slot) / (1 << 20)), F.col(slot) % (1 << 20)
    return F.pmod(F.pmod(high * F.lit((1 << 20) * _GOLDEN % 1), F.lit(1.0)) + low * F.lit(_GOLDEN),
                  F.lit(1.0))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: its number, size, target in words and part of [0, 1).

    Targets share the words of all sources by weight. A target stops at
    `most_repeats` times its source's size, and the rest is shared again by
    weight: sources are capped in the order in which a rising common level
    reaches them, and one pass over the few source rows finds that level.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(every))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("source_no") - 1) % len(weights) + 1))
            .withColumn("cap", most_repeats * F.col("source_size")))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    whole, earlier = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    rows = (rows.withColumn("level", level)
            .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("capped"), F.col("level"))).over(whole))
            .withColumn("target", F.when(F.col("capped"), F.col("cap").cast("double"))
                        .otherwise(F.col("level") * F.col("weight"))))
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("upper", F.sum("target").over(upto))
            .withColumn("total", F.sum("target").over(whole))
            .select("source", "source_no", "source_size", "target",
                    F.try_divide(F.col("upper") - F.col("target"), "total").alias("lower"),
                    F.try_divide("upper", "total").alias("upper")))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: (slot, source_no, block), block being the source's n-th.

    A source gets as many slots as its target fills. The few that the sequence
    still owes a source at the end of the schedule follow after it.
    """
    spark = sources.sparkSession
    quotas = sources.select("source_no", F.ceil(F.col("target") / block_words).alias("quota"))
    slots = int(sources.agg(F.ceil(F.sum("target") / block_words)).first()[0] or 0)
    cells = sources.where("target > 0").select(
        "source_no", "lower", "upper",
        F.explode(F.sequence(F.floor(F.col("lower") * _CELLS), F.floor(F.col("upper") * _CELLS)))
        .alias("cell"))
    points = (spark.range(slots).select(F.col("id").alias("slot"), _golden_point("id").alias("point"),
                                        (F.col("id") / F.lit(max(slots, 1))).alias("place"),
                                        F.lit(1).alias("one"))
              .withColumn("cell", F.floor(F.col("point") * _CELLS)))
    drawn = (points.join(cells, "cell").where("point >= lower AND point < upper")
             .select("slot", "place", "one", "source_no"))
    ranked = running_total(drawn, "source_no", "place", ["slot"], "one", "block")
    regular = (ranked.join(quotas, "source_no").where("block < quota")
               .select("slot", "source_no", "block"))
    owed = (quotas.join(drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("had")),
                        "source_no", "left")
            .withColumn("had", F.coalesce("had", F.lit(0))).where("quota > had")
            .select("source_no", F.explode(F.sequence("had", F.col("quota") - 1)).alias("block")))
    return regular.union(owed.select((F.col("block") + slots).alias("slot"), "source_no", "block"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The pieces of documents in the order of the mix, and documents left out.

    Columns: doc_id, text_hash, size, source_size, target, place (which tells
    rows of one doc_id apart), slot, from_word, words. A piece is `words` words
    of the document from `from_word` on, in schedule slot `slot`; a document
    that the mix does not take has one row without a slot and with 0 words.
    Sources are ordered by code point, a null source last. Null, empty and
    blank texts have size 0 and are never taken. Other columns are ignored.
    """
    sized = saved(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                              .alias("size")), "sized-documents")
    sources = saved(source_targets(sized, weights, most_repeats), "source-targets")
    slots = saved(schedule(sources, block_words), "schedule")
    known = (sized.withColumnRenamed("source", "of_source")
             .join(sources, F.col("of_source").eqNullSafe(F.col("source")))
             .withColumn("place", shuffled("doc_id", "text_hash")))
    stream = saved(running_total(known, "source_no", "place", ["doc_id", "text_hash"], "size", "start")
                   .drop("of_source", "source", "lower", "upper"), "source-streams")
    passes = F.greatest(F.ceil(F.try_divide("target", "source_size")), F.lit(1))
    first = F.col("start") + F.col("pass") * F.col("source_size")
    blocks = F.sequence(F.floor(F.col("first") / block_words),
                        F.floor(F.greatest(F.col("first") + F.col("size") - 1, F.col("first"))
                                / block_words))
    rounds = F.coalesce(passes, F.lit(1)).cast("long")
    pieces = (stream.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), rounds - 1)))
              .withColumn("first", first).withColumn("block", F.explode(blocks)))
    begin = F.greatest("first", F.col("block") * block_words)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words,
                  F.round("target").cast("long"))
    return (pieces.join(slots, ["source_no", "block"], "left")
            .select("doc_id", "text_hash", "size", "source_size", "target", "place", "start", "slot",
                    (begin - F.col("first")).alias("from_word"),
                    F.when(F.col("slot").isNotNull(), F.greatest(end - begin, F.lit(0)))
                    .otherwise(0).cast("long").alias("words")))


def taken_words(docs: DataFrame) -> DataFrame:
    """Per row of `docs`, how many of its words the mix takes, repeats counted."""
    return (mix_sources(docs)
            .groupBy("doc_id", "text_hash", "size", "source_size", "target", "start", "place")
            .agg(F.sum("words").alias("taken")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document of the `documents` table by the mix."""
    return (taken_words(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))
