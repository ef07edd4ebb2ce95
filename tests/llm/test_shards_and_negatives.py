"""Sharding and hard negatives against plain definitions of both."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm import hard_negatives
from voltaic.llm.hard_negatives import mine_hard_negatives
from voltaic.llm.sharding import assign_shards, jump_shard, write_shards


def test_one_more_shard_takes_its_part_and_moves_nothing_else(spark):
    keys = spark.range(20_000).select("id", *(jump_shard(F.col("id"), n).alias(str(n)) for n in range(1, 12)))
    rows = [tuple(r)[1:] for r in keys.collect()]
    for n in range(1, 12):
        sizes = Counter(r[n - 1] for r in rows)
        assert set(sizes) == set(range(n)) and max(abs(s - 20_000 / n) for s in sizes.values()) < 5 * (20_000 / n) ** 0.5
        assert n == 1 or all(r[n - 1] in (r[n - 2], n - 1) for r in rows)


def test_shards_have_no_gaps(documents):
    texts = ["a", None, "", "é", "b" * 100_000, *map(str, range(500))]
    docs = documents(texts)
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None)))
    rows = assign_shards(docs, 4, slice_rows=10).collect()
    assert len(rows) == len(texts) + 2
    for shard in range(4):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    size = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows}
    assert size[1] == size[2] == (8, 0) and size[3][0] == 10 and size[4][0] == 100_008
    assert len({r["shard"] for r in rows if r["doc_id"] == 3}) == 1
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    assert assign_shards(documents([]), 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, 0)


def test_written_shards_hold_every_document(spark, documents, tmp_path):
    docs = documents([f"text {i}" for i in range(60)])
    write_shards(docs, f"{tmp_path}/shards", 3, files_per_shard=2)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.drop("shard").exceptAll(docs).count() == 0 and back.count() == 60
    assert sorted(p.name for p in Path(tmp_path, "shards").glob("shard=*")) == ["shard=0", "shard=1", "shard=2"]


def expected(vectors, anchors, positives, negatives):
    """Every row scored with every anchor."""
    found = []
    for anchor in anchors:
        label, own = vectors[anchor]
        scores = sorted((-int(own @ x), i) for i, (_, x) in vectors.items() if i != anchor)
        for score, positive in [s for s in scores if vectors[s[1]][0] == label][:positives]:
            inside = [(s, i) for s, i in scores if vectors[i][0] != label and -50 * score <= -100 * s <= -95 * score]
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("clusters", [1, 6])
def test_negatives_like_brute_force(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "MOST_CHILDREN", 5)
    rng = random.Random(clusters)
    middles = [[rng.choice([-1.0, 0.0, 1.0]) for _ in range(3)] for _ in range(clusters)]
    rows = [(i, [m + rng.choice([0.0, 0.125, 0.5]) for m in rng.choice(middles)], rng.randrange(3)) for i in range(240)]
    odd = [(900, None, 1), (901, [1.0, None, 1.0], 1), (902, [float("nan")] * 3, 1), (903, [9.0] * 3, None), (904, [9.0], 1), (None, [9.0] * 3, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, score string")
    got = mine_hard_negatives(frame.where("vec_id % 20 = 0"), frame, shard_rows=60, tile_rows=5)
    vectors = {i: (label, np.floor(np.array(x) * 256)) for i, x, label in rows}
    want = expected(vectors, range(0, 240, 20), 5, 3)
    assert sorted(map(tuple, got.collect())) == want and want
    assert mine_hard_negatives(frame.limit(0), frame).count() == mine_hard_negatives(frame, frame.limit(0)).count() == 0


def test_far_nodes_are_skipped():
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(20, 8)) * 100
    points = np.floor(np.repeat(middles, 200, axis=0) + rng.normal(size=(4000, 8)))
    tree = hard_negatives.CoverTree(np.arange(4000), np.zeros(4000, int), points)
    assert sorted(tree.ids) == list(range(4000))
    product = points @ points[7]
    for k, node in enumerate(tree.nodes):
        low, high = (b[0] for b in tree.bounds(k, points[7:8]))
        inside = product[tree.ids[node.start : node.end]]
        assert low <= inside.min() and inside.max() <= high
    leaves = [k for k, n in enumerate(tree.nodes) if not n.children]
    assert sum(tree.bounds(k, points[7:8])[1][0] < np.sort(product)[-5] for k in leaves) > len(leaves) / 2
