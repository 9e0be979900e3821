"""Helpers shared by the corpus operators: reading, saving, running totals, components."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.sources.sinks import fresh_folder

# A running total is taken inside each of so many slices first, so that no
# task has to hold a whole group, however large the group is.
SLICES = 4096

# Flipping the bits of node ids puts them in another order, in which another node comes first.
_RANDOM = random.Random(1)
LEADER_ORDERS = [_RANDOM.getrandbits(63) for _ in range(16)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new shared folder and read it back.

    Cuts the lineage, computes shared work once, and gives later joins the
    real size of the data.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def python_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most `rows` rows at once to Python in the jobs that run inside.

    Keeps the memory of Python workers bounded where a row holds a long text.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def broadcast_if_small(df: DataFrame, most_rows: int = 4_000_000) -> DataFrame:
    """`df`, a saved table of a few numbers a row, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= most_rows else df


def text_bytes(text: str = "text") -> Column:
    """Length of the text in UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")


def shuffled(*columns: str) -> Column:
    """A pseudo-random place in [0, 1) that only the row's values decide."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def running_total(df: DataFrame, group: str, place: str, ties: Sequence[str], value: str,
                  out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of the group that come before this one.

    Rows are ordered by `place`, a number in [0, 1) spread evenly, then by
    `ties`. Places also deal each group into slices: totals run inside a
    slice, and the few slice sums of a group give each slice its start.
    `group` must not be null.
    """
    part = df.withColumn("_slice", F.floor(F.col(place) * SLICES))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (part.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
              .select(group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, "_slice").orderBy(place, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (part.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [group, "_slice"])
            .withColumn(out, (F.col("_inside") + F.col("_start")).cast("long"))
            .drop("_slice", "_start", "_inside"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component).

    `links` has two columns of node ids; nulls and self-links are ignored.
    Alternates two contractions: each node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows, until nothing changes.
    Every step is a map-side combined minimum and a join, so a node with very
    many links is never gathered in one place.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                  .distinct(), "links")
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if new == state or not new[0]:
            break
        state = new
        both = edges.union(edges.select("to", "node"))
        low = both.groupBy("node").agg(F.min("to").alias("low"))
        large = (both.where("to > node").join(low, "node")
                 .select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct())
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = (large.join(low, "node")
                 .select(F.when(F.col("to") == F.col("low"), F.col("node")).otherwise(F.col("to"))
                         .alias("node"), F.col("low").alias("to")).distinct())
        edges = saved(small, "links")
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)


def _enough(similarity: float, shared: int) -> Column:
    """Whether `n` rare parts in common suffice for nodes of `size` and `other_size` parts to be similar."""
    larger, smaller = F.greatest("size", "other_size"), F.least("size", "other_size")
    return (smaller >= larger * similarity) & (F.col("n") >= F.least(F.lit(shared), F.ceil(larger * similarity - 1e-9)))


def _leader_links(rare: DataFrame, linked: Callable[[DataFrame], DataFrame], enough: Column) -> DataFrame:
    """Links (a, b) between nodes of different groups and the nodes that lead their rare parts."""
    known = rare.select("node", "group", "size").distinct()
    leader = known.select(F.col("node").alias("leader"), F.col("group").alias("other_group"), F.col("size").alias("other_size"))
    led = (rare.select("node", "group", "size", F.explode(F.array_distinct("leaders")).alias("leader"))
           .groupBy("node", "group", "size", "leader").agg(F.count(F.lit(1)).alias("n"))
           .join(broadcast_if_small(saved(leader, "leaders")), "leader")
           .where((F.col("group") != F.col("other_group")) & enough))
    return saved(linked(led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
                        .distinct()), "links-to-leaders")


def rare_part_pairs(nodes: DataFrame, similarity: float, linked: Callable[[DataFrame], DataFrame] | None = None,
                    shared: int = 3) -> DataFrame:
    """Pairs (a, b) of nodes of different groups that can have enough parts in common.

    `nodes` has (node, group, parts), where `parts` are distinct hashes. No pair
    is left out that has at least `similarity` of the larger node's parts in
    common: of these common parts, the `shared` rarest are among the rarest
    parts of both nodes, as many as a node can lack and `shared` more. So what
    many nodes have in common, such as a template, brings no nodes together.

    Many nodes that are all alike need only a few links to be one group. If
    `linked`, which keeps the links among some pairs, is given, nodes meet the
    leaders of their rare parts first. These links are given, and further pairs
    only of nodes that they leave in different groups.
    """
    by_part = Window.partitionBy("part")
    parts = (nodes.select("node", "group", F.size("parts").alias("size"), F.explode("parts").alias("part"))
             .withColumn("spread", F.count(F.lit(1)).over(by_part)))
    if linked:
        parts = parts.withColumn("leaders", F.array(*(
            F.min(F.col("node").bitwiseXOR(F.lit(order))).over(by_part).bitwiseXOR(F.lit(order))
            for order in LEADER_ORDERS)))
    place = F.row_number().over(Window.partitionBy("node").orderBy("spread", "part"))
    rare = saved(parts.withColumn("place", place).where(F.col("spread") > 1)
                 .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + shared)
                 .drop("place", "spread"), "rare-parts")
    enough = _enough(similarity, shared)
    if linked:
        links = _leader_links(rare, linked, enough)
        groups = connected_components(links.union(rare.select("node", "group").distinct()))
        rare = saved(rare.join(broadcast_if_small(groups), "node", "left")
                     .select("node", F.coalesce("component", "node").alias("group"), "size", "part"), "regrouped-parts")
    # Groups meet first, so that the nodes of one group never meet each other.
    groups = rare.groupBy("part", "group").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    x, y = groups.alias("x"), groups.alias("y")
    meet = (x.join(y, (F.col("x.part") == F.col("y.part")) & (F.col("x.group") < F.col("y.group"))
                   & (F.col("x.high") >= F.col("y.low") * similarity) & (F.col("y.high") >= F.col("x.low") * similarity))
            .select("x.part", "x.group", F.col("y.group").alias("other_group")))
    other = rare.select("part", F.col("group").alias("other_group"), F.col("node").alias("other"),
                        F.col("size").alias("other_size"))
    pairs = (meet.join(rare, ["part", "group"])
             .join(other, (meet["part"] == other["part"]) & (meet["other_group"] == other["other_group"])
                   & (F.least("size", "other_size") >= F.greatest("size", "other_size") * similarity))
             .groupBy("node", "other", "size", "other_size").agg(F.count(F.lit(1)).alias("n")).where(enough)
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")))
    return pairs.union(links) if linked else pairs


def further_pairs(entries: DataFrame, groups: DataFrame, parts: Callable[[DataFrame], DataFrame],
                  similarity: float, small: int = 24,
                  linked: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Pairs (a, b) of nodes that share a key but are not in one group yet.

    `entries` has (key, node), `groups` comes from `connected_components`. All
    such pairs of a key with at most `small` nodes are given. Of larger keys,
    all pairs are given that can have `similarity` of their parts in common;
    `parts` adds these, distinct hashes, to a table of (node, group). With
    `linked`, which keeps the links among some pairs, fewer pairs are given that
    would only link nodes of one group again.
    """
    known = (entries.join(broadcast_if_small(groups), "node", "left")
             .select("key", "node", F.coalesce("component", "node").alias("group")))
    mixed = (known.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low != high").select("key", "n"))
    here = saved(known.join(mixed, "key"), "mixed-keys")
    few = (here.where(F.col("n") <= small).groupBy("key")
           .agg(F.collect_list(F.struct("node", "group")).alias("nodes"))
           .select("nodes", F.explode("nodes").alias("x")).select("x", F.explode("nodes").alias("y"))
           .where("x.node < y.node AND x.group != y.group").select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    many = saved(here.where(F.col("n") > small).select("node", "group").distinct(), "nodes-of-large-keys")
    return few.union(rare_part_pairs(parts(many), similarity, linked)).distinct()
