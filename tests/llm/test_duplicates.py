"""Near-duplicate documents, lines, passages and vectors against brute force."""

import itertools

import numpy as np
import pytest

from claimflow.llm import vectors
from claimflow.llm.tables import connected_components, further_pairs, rare_part_pairs
from claimflow.llm.vectors import vector_links
from claimflow.llm.words import shingles, word_spans


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)]
    links += [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_further_pairs_of_a_large_key_are_all_that_can_be_similar(spark):
    # One key with 300 nodes that share a template of 60 parts; each has a partner with four fifths of its parts.
    rng = np.random.default_rng(7)
    parts = {}
    for i in range(0, 300, 2):
        own = rng.integers(1000, 6000, 40).tolist()
        parts[i] = {*range(60), *own}
        parts[i + 1] = {*range(60), *own[:31], *rng.integers(1000, 6000, 9).tolist()}
    parts |= {300: {7000}, 301: {7000}, 302: {7000, 7001}}
    group = {i: i - i % 10 if i < 40 else i for i in parts}
    alike = {(a, b) for a, b in itertools.combinations(parts, 2) if group[a] != group[b]
             and len(parts[a] & parts[b]) >= 0.8 * max(len(parts[a]), len(parts[b]))}
    sets = spark.createDataFrame([(i, list(x)) for i, x in parts.items()], "node long, parts array<long>")
    groups = spark.createDataFrame([(i, g) for i, g in group.items() if i < 40], "node long, component long")
    entries = spark.createDataFrame([(1, i) for i in parts], "key long, node long")
    found = {tuple(r) for r in further_pairs(entries, groups, lambda nodes: nodes.join(sets, "node"), 0.8).collect()}
    assert len(alike) > 120 and alike <= found
    assert len(found) < 3000 and all(group[a] != group[b] for a, b in found)


def test_many_nodes_that_are_all_alike_need_few_pairs(spark):
    # 200 nodes lack a few parts each of one set, so that nearly all their 19,900 pairs are links.
    rng = np.random.default_rng(8)
    sets = {i: set(rng.permutation(100)[:92].tolist()) for i in range(200)} | {200: set(range(500, 592))}
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * max(len(sets[a]), len(sets[b]))

    def linked(pairs):
        return spark.createDataFrame([(a, b) for a, b in pairs.collect() if alike(a, b)], "a long, b long")

    nodes = spark.createDataFrame([(i, i, list(x)) for i, x in sets.items()], "node long, group long, parts array<long>")
    found = rare_part_pairs(nodes, 0.8, linked)
    assert dict(connected_components(found).collect()) == dict.fromkeys(range(200), 0)
    assert found.count() < 4000


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("cell_rows, tile_rows", [(4096, 16384), (20, 90)])
def test_vector_links_equal_brute_force(spark, monkeypatch, cell_rows, tile_rows):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 400)] + rng.normal(scale=0.22, size=(400, 16))
    x[7] = x[3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] + [1.0] * 15, 1), (1003, [], 1),
           (1004, [None] + [1.0] * 15, 1), (1005, [1.0, 2.0], 1), (1006, [float("inf")] * 16, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, key int")
    got = {r["vec_id"]: r for r in vector_links(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.95
    assert 0 < link.sum() - 400 < 400 * 399
    component = np.arange(400)
    for _ in range(400):
        component = np.array([component[row].min() for row in link])
    for i in range(400):
        assert (got[i]["n_links"], got[i]["component_id"]) == (link[i].sum() - 1, component[i])
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
               for i in range(1000, 1007))
    assert vector_links(df.limit(0)).count() == 0


def test_shingles_of_short_texts():
    assert [len(shingles(word_spans(t)[0])) for t in ("", "a b", "a b c d e", "a b c d e f")] == [0, 1, 1, 2]
