"""Prefix trie of conversations: which openings conversations share, and what sharing them saves.

Every turn gets a fixed-width big-endian id, so a conversation is a row of
bytes. Sorted conversations are dealt to tasks in ranges, and each task puts
its range, part by part, into adaptive radix trees. A tree branches on single
bytes, but only depths at the end of a turn are nodes of the result. Nodes on
the first or last conversation of a part may go on in the neighbouring part;
only these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import broadcast_if_small, saved

WIDTH = 16  # bytes of a turn id
PART_CONVERSATIONS = 50_000  # different conversations in one tree
SMALL = 48  # children that a node keeps in a list before it gets a table of all bytes
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODES = ("edge boolean, conv_id long, depth int, parent_conv_id long, parent_path binary, path binary, "
          "n_convs long, words long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


class Node:
    """A radix-tree node: the bytes that lead to it and its children by their first byte.

    Few children stand in a list beside the string of their bytes; beyond SMALL
    the node changes to a table with a place for every byte.
    """

    __slots__ = ("children", "ends", "keys", "segment")

    def __init__(self, segment: bytes, ends: tuple | None = None):
        self.segment, self.ends = segment, ends
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        at = self.keys.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Add a child or replace the one with the same first byte."""
        byte = node.segment[0]
        if self.keys is None:
            self.children[byte] = node
            return
        at = self.keys.find(byte)
        if at >= 0:
            self.children[at] = node
        elif len(self.keys) < SMALL:
            self.keys.append(byte)
            self.children.append(node)
        else:
            table: list[Node | None] = [None] * 256
            for key, child in zip(self.keys, self.children, strict=True):
                table[key] = child
            table[byte] = node
            self.keys, self.children = None, table


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


def insert(root: Node, path: bytes, ends: tuple) -> None:
    """Add a conversation; a node in its way whose bytes only partly agree is split."""
    node, at = root, 0
    while at < len(path):
        child = node.child(path[at])
        if child is None:
            node.put(Node(path[at:], ends))
            return
        same = _common(child.segment, path[at : at + len(child.segment)])
        if same < len(child.segment):
            upper = Node(child.segment[:same])
            child.segment = child.segment[same:]
            upper.put(child)
            node.put(upper)
            child = upper
        node, at = child, at + same
    node.ends = ends


def tree_nodes(part: list[tuple[bytes, int, int, list[int], str]]) -> Iterator[tuple]:
    """Rows as in _NODES of the trie over a part: (path, conversations, smallest id, words by turn, hash of ids).

    The part is sorted by path. Nodes on its first and last path are marked as
    edges: their sums leave out other edges below them, and their conversations
    count only as far as they are in this part.
    """
    root = Node(b"")
    for ends in part:
        insert(root, ends[0], ends)
    first, last = part[0][0], part[-1][0]
    rows: list[list] = []
    # Nodes are met twice. Their children then have left in `below`: conversations, the smallest of
    # them, any one, nodes of the next turn without a parent yet, leaves and saved tokens.
    stack: list[tuple[Node, int, list, list | None]] = [(root, 0, [], None)]
    while stack:
        node, depth, above, below = stack.pop()
        if below is None:
            below = []
            stack.append((node, depth, above, below))
            stack += [(c, depth + len(c.segment), below, None) for c in node.children if c is not None]
            continue
        n = low = leaves = saved_words = 0
        heads: list[int] = []
        some = node.ends
        if some:
            n, low = some[1], some[2]
        for count, smallest, other, more, under, tokens in below:
            low = min(low, smallest) if n else smallest
            n, leaves, saved_words, some = n + count, leaves + under, saved_words + tokens, some or other
            heads += more
        # Every turn that ends within this node's bytes is a node of the trie, the deepest first.
        upper = depth - len(node.segment)
        for turn in range(depth // WIDTH, (upper // WIDTH if depth else -1), -1):
            path = some[0][: turn * WIDTH]
            edge = first.startswith(path) or last.startswith(path)
            words = some[3][turn - 1] if turn else 0
            hashed = node.ends[4] if node.ends and depth == turn * WIDTH else NO_ENDS
            for row in heads:
                rows[row][3 if not edge else 4] = low if not edge else path
            if not edge:
                saved_words += (n - 1) * words
                leaves = leaves or 1
            rows.append([edge, low, turn, None, None, path if edge else None, n, words, len(heads), leaves,
                         saved_words, hashed])
            heads = [] if edge else [len(rows) - 1]
            if edge:
                leaves = saved_words = 0
        above.append((n, low, some, heads, leaves, saved_words))
    yield from map(tuple, rows)


def _grow(part_size: int):
    names = [column.split()[0] for column in _NODES.split(", ")]
    types = [pa.bool_(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 5, pa.string()]

    def batch(part: list) -> pa.RecordBatch:
        columns = zip(*tree_nodes(part), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: list[tuple] = []
        path, n, low, words, ids = None, 0, 0, [], hashlib.sha256()
        for rows in batches:
            for new, conv_id, own in zip(rows.column("path").to_pylist(), rows.column("conv_id").to_pylist(),
                                         rows.column("words"), strict=True):
                if new == path:
                    # Equal conversations come in the order of their ids, which are hashed as they pass.
                    n += 1
                    ids.update(b",%d" % conv_id)
                    continue
                if path is not None:
                    part.append((path, n, low, words, ids.hexdigest()))
                    if len(part) == part_size:
                        yield batch(part)
                        part = []
                path, n, low, words, ids = new, 1, conv_id, own.as_py(), hashlib.sha256(b"%d" % conv_id)
        if path is not None:
            yield batch([*part, (path, n, low, words, ids.hexdigest())])

    return grow


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): each conversation's turn ids in a row and the words of its turns."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    name = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    paths = (turns.where("conv_id IS NOT NULL")
             .select("conv_id", F.struct("turn", name.alias("name"), size.alias("words")).alias("turn"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        paths = every.join(paths, "conv_id", "left")
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["name"])), ""))
    return paths.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"),
                        F.coalesce(F.transform("turns", lambda t: t["words"]), F.array().cast("array<long>")).alias("words"))


def _merged(edges: DataFrame) -> DataFrame:
    """Edge nodes of all parts as whole nodes; sums run over the edges below each of them."""
    whole = edges.groupBy("path", "depth").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
        F.sum("n_children").alias("inner"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("tokens"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
        .alias("ends_sha256"))
    whole = saved(whole, "shared-openings")
    start = lambda turns: F.substring("path", F.lit(1), turns * WIDTH)
    parent = start(F.col("depth") - 1)
    children = whole.where("depth > 0").groupBy(parent.alias("path")).agg(F.count(F.lit(1)).alias("outer"))
    known = (whole.join(children, "path", "left")
             .withColumn("n_children", F.col("inner") + F.coalesce("outer", F.lit(0)))
             .withColumn("leaves", F.col("leaves") + (F.col("n_children") == 0).cast("long"))
             .withColumn("tokens", F.col("tokens") + (F.col("n_convs") - 1) * F.col("words")))
    sums = (known.select("path", "leaves", "tokens", F.explode(F.sequence(F.lit(0), "depth")).alias("above"))
            .groupBy(start(F.col("above")).alias("path"))
            .agg(F.sum("leaves").alias("n_leaves"), F.sum("tokens").alias("saved_tokens")))
    parents = known.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return (known.join(sums, "path").withColumn("parent_path", F.when(F.col("depth") > 0, parent))
            .join(parents, "parent_path", "left")
            .select("path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", "ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      part_conversations: int = PART_CONVERSATIONS) -> DataFrame:
    """One row per distinct opening of conversations, from the empty one on.

    `turns` has conv_id, turn, role and text; turns are ordered by `turn`, null
    first, and then by content. Null roles and texts count as empty, rows
    without a conv_id are left out, a repeated row is one more turn, and other
    columns are ignored. Conversations without turns are those of
    `conversations` that `turns` lacks; they only have the empty opening. No
    conversations give no rows.

    Columns: conv_id (smallest one with this opening, which names the node
    together with depth), depth in turns, parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (words that need no second reading if each opening
    is read once) over the node and all below it, and ends_sha256 over the
    comma-joined ids of the conversations that end here, in ascending order.

    The turn ids of one conversation, 16 bytes each, have to fit in a row, and
    the ids of equal conversations pass through one task, as a stream.
    """
    paths = saved(conversation_paths(turns, conversations), "conversation-paths")
    nodes = saved(paths.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
                  .mapInArrow(_grow(part_conversations), _NODES), "trie-nodes")
    shared = saved(_merged(nodes.where("edge")), "merged-nodes")
    names = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("edge_parent"))
    inner = nodes.where("NOT edge").join(broadcast_if_small(names), "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "edge_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return inner.unionByName(shared.drop("path"))
