"""Sharding by Karmarkar-Karp differencing: shards of nearly equal bytes.

Documents with equal text stay together. Tasks split their share of the
groups into partial shards; these partial partitions are then combined the
same way, level by level, until one is left.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read_table, running_total, saved, shuffled, text_bytes

SHARDS = 16
ITEMS_PER_TASK = 2000


def difference(items: list[list[int]]) -> list[list[int]]:
    """Combine partitions into one; returns the part that each part of each item joins.

    Every item is a partition: a list of as many sums as there are parts. The
    two partitions with the largest spread are combined again and again, the
    largest part of one with the smallest of the other.
    """
    parts = len(items[0])
    orders = [sorted(range(parts), key=lambda i, x=x: -x[i]) for x in items]
    heap = [(x[o[-1]] - x[o[0]], n, [x[i] for i in o])
            for n, (x, o) in enumerate(zip(items, orders, strict=True))]
    heapq.heapify(heap)
    pairs = []
    while len(heap) > 1:
        _, a, high = heapq.heappop(heap)
        _, b, low = heapq.heappop(heap)
        sums = [x + y for x, y in zip(high, reversed(low), strict=True)]
        order = sorted(range(parts), key=lambda i: -sums[i])
        sums = [sums[i] for i in order]
        pairs.append((a, b, order))
        heapq.heappush(heap, (sums[-1] - sums[0], len(items) + len(pairs) - 1, sums))
    # Undo the combinations from the last one: each hands its parts' places down.
    places: dict[int, list[int]] = {heap[0][1]: list(range(parts))}
    for n in range(len(pairs) - 1, -1, -1):
        a, b, order = pairs[n]
        own = places.pop(len(items) + n)
        places[a], places[b] = [0] * parts, [0] * parts
        for place, i in zip(own, order, strict=True):
            places[a][i] = places[b][parts - 1 - i] = place
    out = [[0] * parts for _ in items]
    for n, order in enumerate(orders):
        for rank, i in enumerate(order):
            out[n][i] = places[n][rank]
    return out


def _split(parts: int):
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["item", "part"])
        names, first = rows["item"].drop_duplicates(), {}
        first = {name: i for i, name in enumerate(names)}
        sums = [[0] * parts for _ in first]
        for name, part, size in zip(rows["item"], rows["part"], rows["bytes"], strict=True):
            sums[first[name]][part] = int(size)
        joined = difference(sums)
        return rows.assign(place=[joined[first[n]][p]
                                  for n, p in zip(rows["item"], rows["part"], strict=True)])

    return split


def balance(groups: DataFrame, shards: int = SHARDS,
            items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Deal groups (item string, bytes long) into `shards`: (item, shard).

    Every level deals its items to tasks of about `items_per_task`, so memory
    stays bounded however many groups there are.
    """
    level = groups.select("item", F.lit(0).alias("part"), F.col("bytes").cast("long").alias("bytes"))
    items, result = groups.count(), None
    while result is None or items > 1:
        tasks = -(-items // items_per_task) if items > items_per_task else 1
        dealt = (level.withColumn("task", F.pmod(F.xxhash64("item"), F.lit(tasks)).cast("string"))
                 .groupBy("task").applyInPandas(
                     _split(shards), "item string, part int, bytes long, task string, place int"))
        dealt = saved(dealt, "partial-shards")
        if result is None:
            result = dealt.select("item", "task", F.col("place").alias("shard"))
        else:
            upper = dealt.select(F.col("item").alias("task"), F.col("part").alias("shard"),
                                 F.col("task").alias("upper"), "place")
            result = (result.join(upper, ["task", "shard"])
                      .select("item", F.col("upper").alias("task"), F.col("place").alias("shard")))
        # The parts of a task become the item of the next level; empty parts count as well.
        every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("place")
        level = (dealt.select("task").distinct().select("task", every)
                 .join(dealt.groupBy("task", "place").agg(F.sum("bytes").alias("bytes")),
                       ["task", "place"], "left")
                 .select(F.col("task").alias("item"), F.col("place").alias("part"),
                         F.coalesce("bytes", F.lit(0)).alias("bytes")))
        items = tasks
    return result.select("item", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of `docs`: doc_id, size, text_crc32, shard and slot in the shard.

    A document's size is its text's UTF-8 bytes plus one. Rows with equal text
    go to one shard, rows without text together; `text_crc32` is null for
    them. Slots count from 0 without gaps, in shuffled order. Other columns of
    `docs` are ignored.
    """
    sized = saved(docs.select("doc_id", (text_bytes() + 1).alias("size"),
                              F.crc32("text").alias("text_crc32"),
                              F.coalesce(F.md5("text"), F.lit("none")).alias("item")),
                  "sized-documents")
    groups = sized.groupBy("item").agg(F.sum("size").alias("bytes"))
    placed = (sized.join(balance(groups, shards), "item")
              .withColumn("place", shuffled("doc_id", "item")).withColumn("one", F.lit(1)))
    return (running_total(placed, "shard", "place", ["doc_id", "item"], "one", "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; the law kept is near-equal bytes."""
    out = shard_documents(read_table(spark, folder, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
