"""Near-duplicate vectors by a subspace pigeonhole join.

Vectors are scaled to length 1 and rotated at random. Two vectors whose
squared distance is within a budget stay within an equal part of the budget in
at least one block of coordinates. Each block is range-joined on its own. The
signs of its first coordinates, more of them the more vectors there are, deal
vectors to cells. Where two vectors within the budget lie in different cells,
the coordinates that differ in sign add up to at most half the budget, squared,
for one of the two: that one also visits the other's cell. Inside tasks, blocks
are compared as matrices; pairs that pass are verified on the whole vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import connected_components, read_table, saved

COSINE = 0.95
BLOCKS = 4
CELL_ROWS = 4096  # vectors that a cell should hold, and most that a task compares ...
TILE_ROWS = 16384  # ... with at most so many of the cell and its visitors
PRODUCTS = 1 << 23  # numbers in memory at once when blocks are compared
SLACK = 1e-6  # beyond any rounding of the filters; the verification has none


def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix for every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _edges(size: int) -> list[int]:
    return [size * i // BLOCKS for i in range(BLOCKS + 1)]


def _signs(block: np.ndarray, signs: int) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates of a block that make its cells, and the cell of each row."""
    part = block[:, :signs]
    return part, (part > 0) @ (1 << np.arange(part.shape[1]))


def _cells(cosine: float, signs: int):
    """Cells of each vector in each block: its own, and those within its reach (`visits`)."""
    half = (2 - 2 * cosine) / BLOCKS / 2 + SLACK

    def deal(batches):
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                x, edges = _unit(rows["embedding"]) @ rotation(size), _edges(size)
                for block in range(BLOCKS):
                    part, home = _signs(x[:, edges[block] : edges[block + 1]], signs)
                    at, cell, spent = np.arange(len(x)), home, np.zeros(len(x))
                    for i in range(part.shape[1]):
                        crossed = spent + part[at, i] ** 2
                        fine = crossed <= half
                        at, spent = np.append(at, at[fine]), np.append(spent, crossed[fine])
                        cell = np.append(cell, cell[fine] ^ (1 << i))
                    yield pd.DataFrame({"size": size, "block": block, "cell": cell,
                                        "visits": home[at] != cell, "key": rows["key"].to_numpy()[at]})

    return deal


def _compare(cosine: float, signs: int):
    """Links between the vectors of a cell (side 0) and these and its visitors (side 1).

    Gives per vector the number of its links, and a forest of them.
    """
    budget = (2 - 2 * cosine) / BLOCKS

    def within(a: np.ndarray, b: np.ndarray, edges: list[int]) -> np.ndarray:
        """Whether each block of the paired rows is within its part of the budget."""
        apart = (a - b) ** 2
        return np.column_stack([apart[:, s:e].sum(1) for s, e in zip(edges, edges[1:], strict=False)]
                               ) <= budget + SLACK

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows[rows["side"] == 0], rows[rows["side"] == 1]
        block, size = int(rows["block"].iloc[0]), len(rows["embedding"].iloc[0])
        out = {"key": [], "copies": [], "to": []}
        if len(first) and len(second):
            turn, edges = rotation(size), _edges(size)
            exact_a, exact_b = _unit(first["embedding"]), _unit(second["embedding"])
            a, b = exact_a @ turn, exact_b @ turn
            keys_a, keys_b = first["key"].to_numpy(), second["key"].to_numpy()
            n_a, n_b = first["copies"].to_numpy(), second["copies"].to_numpy()
            visits = second["visits"].to_numpy()
            mine = slice(edges[block], edges[block + 1])
            (signs_a, cell_a), (signs_b, cell_b) = _signs(a[:, mine], signs), _signs(b[:, mine], signs)
            # With a column each for the squares, one product tells how far a pair is beyond the budget.
            x, y = a[:, mine], b[:, mine]
            x = np.column_stack([x, (budget + 1e-4 - (x * x).sum(1)) / 2, np.ones(len(x))]).astype(np.float32)
            y = np.column_stack([y, np.ones(len(y)), -(y * y).sum(1) / 2]).astype(np.float32)
            step = max(PRODUCTS // len(y), 1)
            for start in range(0, len(x), step):
                i, j = np.divmod(np.flatnonzero(x[start : start + step] @ y.T >= 0), len(y))
                i += start
                for at in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):
                    p, q = i[at], j[at]
                    # Two vectors of the cell meet twice. Of two that visit each other, the one
                    # that crosses less counts as the visitor.
                    crossed = (cell_a[p] ^ cell_b[q])[:, None] >> np.arange(signs_a.shape[1]) & 1
                    here, there = ((s ** 2 * crossed).sum(1) for s in (signs_a[p], signs_b[q]))
                    smaller = keys_a[p] < keys_b[q]
                    fine = np.where(visits[q], (there < here) | (there == here) & smaller, smaller)
                    p, q = p[fine], q[fine]
                    near = (exact_a[p] * exact_b[q]).sum(1) >= cosine
                    p, q = p[near], q[near]
                    # The first block within its budget counts the pair, other blocks leave it out.
                    own = within(a[p], b[q], edges).argmax(1) == block
                    p, q = p[own], q[own]
                    for keys, k, n in ((keys_a, p, n_b[q]), (keys_b, q, n_a[p])):
                        total = np.bincount(k, n, len(keys)).astype(np.int64)
                        found = np.flatnonzero(total)
                        out["key"].append(keys[found])
                        out["copies"].append(total[found])
                        out["to"].append(np.full(len(found), -1))
                    tree = _forest(keys_a[p], keys_b[q])
                    out["key"].append(tree[:, 0])
                    out["copies"].append(np.zeros(len(tree), np.int64))
                    out["to"].append(tree[:, 1])
        return pd.DataFrame({k: np.concatenate([np.empty(0, np.int64), *v]).astype(np.int64)
                             for k, v in out.items()})

    return compare


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """(node, smallest node of its component) for the links between `a` and `b`."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    own = root != np.arange(len(nodes))
    return np.column_stack([nodes[own], nodes[root[own]]])


def vector_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of `vectors`: vec_id, n_links, component_id, kept.

    Two vectors are linked when their cosine, in double precision, is at least
    `cosine`. `n_links` counts the others linked directly, `component_id` is
    the smallest vec_id reachable by links. Vectors that are null, empty, zero
    or hold null or non-finite components link with nothing, as do vectors of
    different lengths. Equal vectors are compared once and counted as often as
    they occur. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("embedding")))
    distinct = saved(rows.where("key IS NOT NULL").groupBy("key")
                     .agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"),
                          F.min("vec_id").alias("first_id")), "distinct-vectors")
    signs = math.ceil(math.log2(max(distinct.count() / CELL_ROWS, 1)))
    placed = saved(distinct.select("key", "embedding").mapInPandas(
        _cells(cosine, signs), "size int, block int, cell int, visits boolean, key long"), "vector-cells")
    cell = ["size", "block", "cell"]
    parts = lambda n, most: F.ceil(n / most).cast("int")
    counts = (placed.groupBy(*cell).agg(F.count_if(~F.col("visits")).alias("own"), F.count(F.lit(1)).alias("n"))
              .where("own > 0").select(*cell, parts(F.col("own"), CELL_ROWS).alias("rows"),
                                       parts(F.col("n"), TILE_ROWS).alias("columns")))
    # Each part of a cell's own vectors meets each part of them and the visitors.
    places = lambda side, row, column: F.struct(F.lit(side).alias("side"), row.cast("int").alias("row"),
                                                column.cast("int").alias("column"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = F.transform(every("columns"), lambda c: places(0, F.pmod("key", "rows"), c))
    met = F.transform(every("rows"), lambda r: places(1, r, F.pmod("key", "columns")))
    pairs = (placed.join(F.broadcast(counts), cell)
             .withColumn("place", F.explode(F.when(F.col("visits"), met).otherwise(F.concat(own, met))))
             .select(*cell, "place.*", "visits", "key").join(distinct, "key"))
    found = saved(pairs.groupBy(*cell, "row", "column").applyInPandas(
        _compare(cosine, signs), "key long, copies long, to long"), "vector-links")
    links = found.where("to = -1").groupBy("key").agg(F.sum("copies").alias("linked"))
    ids = distinct.select("key", "first_id")
    edges = (found.where("to != -1").join(ids, "key")
             .join(ids.select(F.col("key").alias("to"), F.col("first_id").alias("to_id")), "to")
             .select("first_id", "to_id"))
    known = (distinct.select("key", "copies", "first_id").join(links, "key", "left")
             .join(connected_components(edges), F.col("first_id") == F.col("node"), "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component")))
    return (rows.select("vec_id", "key").join(known, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the whole `embeddings` table."""
    return vector_links(read_table(spark, folder, "embeddings"))
