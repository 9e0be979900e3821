"""Prepare a training corpus from a `documents` table.

Poor documents go, one document of each group of near-duplicates stays,
documents that leak benchmark items go, sources are brought to their target
weights, and the result is dealt into shards. Each stage is written as
Parquet and read back before the next one starts, so a stopped run repeats at
most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import benchmark_leaks
from claimflow.llm.mixing import taken_words
from claimflow.llm.near_documents import near_document_classes
from claimflow.llm.quality import KEEP_SCORE, score_quality, train_quality_model
from claimflow.llm.sharding import shard_documents
from claimflow.llm.tables import read_table, saved, text_bytes


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on the table `labels`, does not reject."""
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return (score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
            .where(F.col("score") >= KEEP_SCORE).select("row.*"))


def _with_row_key(docs: DataFrame) -> DataFrame:
    """`docs` with `_row`, a key that rows without or with a repeated doc_id have too."""
    return docs.withColumn("_row", F.xxhash64(F.struct("doc_id", "text"), F.col("doc_id").isNull()))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; repeated rows count as copies.

    The smallest doc_id stays; a row without one stays only if its whole group has none.
    """
    keyed = _with_row_key(docs)
    classes = near_document_classes(keyed.select(F.col("_row").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("_row"), "class_id").distinct()
    kept = (keyed.select("doc_id", "_row").join(classes, "_row").groupBy("class_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row")))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the table `benchmark`."""
    keyed = _with_row_key(docs)
    leaks = benchmark_leaks(keyed.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as many times as the mix takes it, rounded to whole documents.

    Documents that the mix takes less than half of are left out. Those without
    words, which no mix takes, are left out as well.
    """
    copies = (taken_words(docs).where("taken > 0")
              .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                      F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
              .where("_copies > 0").groupBy("_id", "_hash").agg(F.max("_copies").alias("_copies")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return (docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*docs.columns))


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its `shard` and its `slot` there; columns of these names are replaced.

    Documents with equal text share a shard, and repeated rows have a slot each.
    """
    docs = docs.drop("shard", "slot")
    places = shard_documents(docs).select(F.struct("doc_id", "size", "text_crc32").alias("key"), "shard", "slot")
    key = F.struct("doc_id", (text_bytes() + 1).alias("size"), F.crc32("text").alias("text_crc32"))
    different = docs.groupBy(key.alias("key")).agg(F.first(F.struct("*")).alias("row"))
    return places.join(different, "key").select("row.*", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
