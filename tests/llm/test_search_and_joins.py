"""Vector search and the n-gram join against brute force."""

from __future__ import annotations

import math
import random

import numpy as np

from voltaic.llm import near_duplicates
from voltaic.llm.near_duplicates import HASHES, candidate_links, in_blocks, similar_documents, sure_agreement
from voltaic.llm.top_k_search import top_k


def test_top_k_like_brute_force(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.choice([-0.5, 0.25, 1.0, 0.1]) for _ in range(4)]) for i in range(90)]
    odd = [(90, None), (91, [1.0, None, 0.0, 0.0]), (92, [float("nan")] * 4), (93, [float("inf")] * 4), (94, [1.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<float>, score string")
    got = top_k(frame.where("vec_id % 10 = 0"), frame, k=5, tile_rows=4, shard_rows=7, fan_in=3).collect()
    whole = {i: [int(np.floor(float(np.float32(x)) * 1024)) for x in v] for i, v in vectors}
    for query in range(0, 90, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[query], whole[i])), i) for i in whole if i != query)[:5]
        own = sorted((r.rank, -r.score, r.vec_id) for r in got if r.query_id == query)
        assert own == [(n + 1, *pair) for n, pair in enumerate(best)]
    assert {r.query_id for r in got} == set(range(0, 90, 10))
    assert top_k(frame.limit(0), frame).count() == top_k(frame, frame.limit(0)).count() == 0


def brute_force(texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j in sets if j != i and sets[i] & sets[j] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8} for i in sets}
    found = {}
    for i in sets:
        seen, open_ = {i}, [i]
        while open_:
            for j in links[open_.pop()] - seen:
                seen.add(j)
                open_.append(j)
        found[i] = (min(seen), len(links[i]))
    return found


def test_similar_documents_like_brute_force(documents):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(500)}" for _ in range(80)] for _ in range(12)]
    texts: list[str | None] = [None, "", " \n ", "two words", "two words", "two other"]
    for words in base:
        for _ in range(6):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(80)] = "new"
            texts.append(" ".join(changed))
    texts += [texts[-1], texts[10]]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(documents(texts)).collect()}
    assert got == brute_force(texts)
    assert similar_documents(documents([])).count() == 0


def test_blocks_cover_every_pair_once(spark):
    rows = in_blocks(spark.range(40).selectExpr("id member", "7L grp"), "grp", "member", limit=9).collect()
    pairs = []
    for cell in {r.cell for r in rows}:
        own = [r for r in rows if r.cell == cell]
        pairs += [(a.member, b.member) for a in own for b in own if a.member < b.member and (a.left is None or a.left != b.left)]
    assert sorted(pairs) == [(a, b) for a in range(40) for b in range(a + 1, 40)]


def linked(spark, rows):
    texts = spark.createDataFrame([(i, np.array(h, np.uint32).tobytes()) for i, h in enumerate(rows)], "doc_id long, hashes binary")
    return {frozenset((r.a, r.b)) for r in candidate_links(texts, 0.8, 0.99999).collect()}


def test_large_groups_keep_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 8)
    rows = [[k if k < 8 else 1000 * i + k for k in range(HASHES)] for i in range(40)]  # all alike in the first eight hashes
    rows[0] = list(range(HASHES))
    for differ in (8, 21, 42):  # the first two texts agree on all hashes but three in a row
        rows[1] = [k if k < 8 or not differ <= k < differ + 3 else 7000 + k for k in range(HASHES)]
        assert linked(spark, rows) == {frozenset((0, 1))}


def test_few_equal_hashes_still_link(spark):
    rows = [[k if k < equal else 1000 * i + k for k in range(HASHES)] for i, equal in enumerate((HASHES, 38))]
    assert linked(spark, rows) == {frozenset((0, 1))}
    below = sum(math.comb(HASHES, k) * 0.8**k * 0.2 ** (HASHES - k) for k in range(38))
    assert below < 1e-4 and sure_agreement(0.8, 1e-6) * HASHES < 38
