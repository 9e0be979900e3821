"""The prefix trie of conversations against plain lists."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimflow.llm.conversations import SMALL, Node, conversation_trie, insert


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def below(node):
        leaves, saved = 0, (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves or 1, saved

    ends = {node: ",".join(str(c) for c in own if len(conversations[c]) == len(node)) for node, own in members.items()}
    return {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), *below(node),
             hashlib.sha256(ends[node].encode()).hexdigest()) for node, own in members.items()}


def table(spark, conversations):
    rows = [(c, i, *turn, "extra") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)


@pytest.mark.parametrize("part", [1, 4, 50_000])
def test_nodes_equal_plain_lists(spark, part):
    rng = random.Random(part)
    # Made-up chats: a third start alike, many are equal, and some are the start of others.
    conversations = {c: ([("user", "hello there")] if c % 3 == 0 else [])
                     + [("user" if i % 2 else "bot", rng.choice(["yes", "no no", "", "may be so"])) for i in range(rng.randint(1, 5))]
                     for c in range(1, 200)}
    turns = table(spark, conversations)
    conversations |= {500: [], 501: []}
    every = spark.createDataFrame([(c,) for c in [*conversations, 500, None]], "conv_id long")
    got = [tuple(r) for r in conversation_trie(turns, every, part).collect()]
    assert set(got) == plain_nodes(conversations) and len(got) == len(set(got))


def test_odd_turns(spark):
    # Made-up rows: nulls, a repeated row, and a turn without a number, which comes first.
    rows = [(1, None, "user", "a"), (1, 2, None, None), (1, 2, None, None), (2, 7, "user", "a"), (None, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {tuple(r) for r in conversation_trie(turns).collect()} == plain_nodes(
        {1: [("user", "a"), ("", ""), ("", "")], 2: [("user", "a")]})
    assert conversation_trie(turns.where("conv_id > 9")).count() == 0


def test_long_conversations_and_wide_openings(spark):
    # Made-up chats of 700 turns that part late, and 400 answers to one question.
    long = [("user", f"turn {i}") for i in range(700)]
    conversations = {1: long, 2: [*long[:690], ("user", "x")]} | {c: [("user", "?"), ("bot", str(c))] for c in range(10, 410)}
    got = {tuple(r) for r in conversation_trie(table(spark, conversations)).collect()}
    want = {(c, d, p, n, k, *rest) for c, d, p, n, k, *rest in plain_nodes(conversations)}
    assert got == want


def test_nodes_grow_from_a_list_to_a_table():
    root = Node(b"")
    for byte in range(256):
        insert(root, bytes([byte, 1]), (byte,))
        assert (root.keys is None) == (byte >= SMALL)
    assert [root.child(b).ends[0] for b in range(256)] == list(range(256))
    insert(root, bytes([7, 1, 2]), ("longer",))
    insert(root, bytes([7, 3]), ("parts",))
    upper = root.child(7)
    assert upper.segment == b"\x07" and upper.child(1).ends == (7,) and upper.child(1).child(2).ends == ("longer",)
