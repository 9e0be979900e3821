"""Exact token totals for every context limit from one histogram of encoded lengths.

Documents with equal encoded length answer every question about totals,
quantiles and truncation alike, so one row per length is enough, and suffix
sums over those rows give the answers for all limits at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read_table, running_total, saved

VOCABULARY = "byte_bpe_50k.tiktoken"  # in the folder named by TOKENIZER_DIR
# Pieces that the vocabulary's tokenizer never merges across.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A longer text is encoded in parts that end before a space, where pieces end too.
PART_CHARACTERS = 100_000


def encoded_length(encoder, text: str | None) -> int:
    """Number of tokens of the whole text; 0 for null."""
    total, start, text = 0, 0, text or ""
    while start < len(text):
        end = start + PART_CHARACTERS
        if end < len(text):
            # A space between two letters always starts a piece.
            while end < len(text) and not (text[end] == " " and text[end - 1].isalpha()
                                           and text[end + 1 : end + 2].isalpha()):
                end += 1
        total += len(encoder.encode_ordinary(text[start:end]))
        start = end
    return total


def encoded_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(n_tokens) of every row of `docs`.

    `vocabulary` is a local file of ranked byte pairs, by default the one named
    VOCABULARY; its contents are sent to the executors.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in lines.value.splitlines() if line)}
        encoder = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [encoded_length(encoder, t) for t in batch["text"]]})

    return docs.select("text").mapInPandas(count, "n_tokens long")


def length_totals(lengths: DataFrame) -> DataFrame:
    """One row per encoded length, which also stands for the context limit of that size.

    `documents` have this length, `documents_over` are longer and `share_within`
    is the part that fits whole. `tokens_within` counts the tokens of the
    documents that fit; `tokens_truncated` what is left of all documents when
    each is cut at the limit. Null and empty texts have length 0; an empty
    table gives no rows.
    """
    histogram = saved(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
                      .withColumn("tokens", F.col("n_tokens") * F.col("documents")), "token-lengths")
    most, documents = histogram.agg(F.max("n_tokens"), F.sum("documents")).first()
    rows = (histogram.withColumn("all", F.lit(0))
            .withColumn("place", F.col("n_tokens") / F.lit(float((most or 0) + 1))))
    rows = running_total(rows, "all", "place", ["n_tokens"], "documents", "shorter")
    rows = running_total(rows, "all", "place", ["n_tokens"], "tokens", "tokens_shorter")
    within = F.col("shorter") + F.col("documents")
    return rows.select(
        "n_tokens", "documents", (F.lit(documents) - within).alias("documents_over"),
        (within / F.lit(documents)).alias("share_within"),
        (F.col("tokens_shorter") + F.col("tokens")).alias("tokens_within"),
        (F.col("tokens_shorter") + F.col("tokens")
         + (F.lit(documents) - within) * F.col("n_tokens")).alias("tokens_truncated"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the whole `documents` table for every context limit."""
    return length_totals(encoded_lengths(read_table(spark, folder, "documents")))
