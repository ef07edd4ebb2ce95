"""Documents with similar word n-grams, found by a chosen-path join.

Every text becomes the set of its word n-grams, and each set a row of minimum
hashes. Texts that agree on a hash share a token drawn from both sets. The join
splits all texts by such shared tokens again and again until the groups are
small, and compares the texts of a small group directly. Similar sets share most
tokens, so a pair is missed only if it is parted in every run; runs are repeated
until the target recall is reached.

Texts with the same set stand for each other from the start. Groups that splitting
does not make smaller (many near copies of one text) are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.components import connected_components
from voltaic.session import stage_table

#: Minimum hashes of a text.
HASHES = 64
_draw = np.random.default_rng(20_310)
FACTORS = _draw.integers(1, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 2**63, HASHES, dtype=np.uint64)
#: Largest number of texts that one task compares with each other at a time.
GROUP_ROWS = 1024


def ngram_set(text: str, n: int) -> np.ndarray:
    """Hashes of the text's different word n-grams, sorted; a shorter text is one n-gram, an empty one has none."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        grams = (grams ^ codes[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    grams.sort()
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


def minimum_hashes(grams: np.ndarray) -> np.ndarray:
    """One 32-bit minimum per hash function, in blocks so that long texts stay small in memory."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 4096):
        part = grams[start : start + 4096]
        least = np.minimum(least, (part[None, :] * FACTORS[:, None] + SHIFTS[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``same`` (equal for equal n-gram sets; null without words) and ``hashes`` of every text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, hashes = [], []
            for text in batch.column(1):
                grams = ngram_set(text.as_py() or "", n)
                if len(grams):
                    mixed = grams * np.uint64(0xD6E8FEB86659FD93)
                    same.append(f"{len(grams):x}-{int(grams.sum()):x}-{int((mixed ^ mixed >> np.uint64(32)).sum()):x}")
                    hashes.append(minimum_hashes(grams).tobytes())
                else:
                    same.append(None)
                    hashes.append(None)
            yield pa.record_batch([batch.column(0), pa.array(same, pa.string()), pa.array(hashes, pa.binary())], names=["doc_id", "same", "hashes"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, same string, hashes binary")


def in_groups(frames: Iterator[pd.DataFrame], key: str, work: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Applies ``work`` to each group of a partition sorted by ``key``, whichever batches it is spread over."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        last = frame[key].iloc[-1] if len(frame) else None
        done = frame[frame[key] != last]
        if len(frame) and held and held[0][key].iloc[0] != last or len(done):
            whole = pd.concat([*held, done])
            held = []
            results = [work(group) for _, group in whole.groupby(key, sort=False) if len(group) > 1]
            if results:
                yield pd.concat(results)
        held.append(frame[frame[key] == last])
    if held and len(whole := pd.concat(held)) > 1:
        yield work(whole)


def by_group(rows: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Brings each group of rows into one task and applies ``work``; groups must be small."""
    return rows.repartition(key).sortWithinPartitions(key).mapInPandas(lambda frames: in_groups(frames, key, work), schema)


def in_blocks(rows: DataFrame, group: str, member: str, limit: int = GROUP_ROWS) -> DataFrame:
    """Adds ``cell``: the groups themselves if small, otherwise pairs of blocks that cover all pairs of members.

    ``left`` tells on which side of a pair of different blocks a row stands; it
    is null where a cell's rows are all to be compared with each other.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    rows = rows.join(sizes, group).withColumn("_blocks", F.ceil(F.col("_n") / limit).cast("int"))
    rows = rows.withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return rows.withColumn("cell", F.xxhash64(group, low, high)).withColumn(
        "left", F.when(low != high, F.col("_own") == low)
    ).drop("_n", "_blocks", "_own", "_other")


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` members, one member of its component that stands for all of it."""
    root = list(range(count))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        root[find(x)] = find(y)
    return np.fromiter(map(find, range(count)), np.int64, count)


def alike_by_hashes(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links that hold together a group's texts whose hashes agree on a share of at least ``least``."""
    ids = group["doc_id"].to_numpy()
    hashes = np.frombuffer(b"".join(group["hashes"]), np.uint32).reshape(len(ids), HASHES)
    a, b = [], []
    for i in range(len(ids) - 1):
        near = np.flatnonzero((hashes[i + 1 :] == hashes[i]).mean(axis=1) >= least)
        a += [i] * len(near)
        b += (near + i + 1).tolist()
    found = pd.DataFrame({"a": ids, "b": ids[roots(len(ids), np.array(a, int), np.array(b, int))]})
    return found[found["a"] != found["b"]]


def sure_agreement(similarity: float, lost: float) -> float:
    """The share of hashes on which two texts of this similarity agree at least, but for a probability of ``lost``."""
    least, below = 0, 0.0
    while (below := below + math.comb(HASHES, least) * similarity**least * (1 - similarity) ** (HASHES - least)) <= lost:
        least += 1
    return least / HASHES


def split_by_tokens(rows: DataFrame, first: int, choice: int, tokens: int) -> DataFrame:
    """Sends every row to ``tokens`` groups, each the texts of its old group (then ``parent``) with the same minimum of one hash.

    A group takes its hashes from the ``choice`` ones that begin with ``first``; which they are depends on the group.
    """
    places = [(F.pmod(F.pmod("node", F.lit(choice)) + i, F.lit(choice)) + first).cast("int") for i in range(tokens)]
    parts = [F.xxhash64("node", place, F.substring("hashes", 4 * place + 1, F.lit(4))) for place in places]
    return rows.select("doc_id", F.col("node").alias("parent"), F.explode(F.array(*parts)).alias("node"))


def candidate_links(texts: DataFrame, similarity: float, recall: float, most_levels: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all texts which are probably similar; ``texts`` has ``doc_id`` and ``hashes``.

    Groups that stay large are split again, by as many fresh hashes as the first
    time. All levels together part a similar pair, or its hashes agree too little for
    a link, with a probability of at most 1 - ``recall``. A group whose parts would take more comparisons than the
    group itself (near copies) is compared as it is, like those of the last level.
    """

    def tokens(levels: int) -> int:
        return math.ceil(math.log((1 - recall) / levels) / math.log(1 - similarity))

    levels = max((n for n in range(1, most_levels + 1) if n * tokens(n) <= HASHES), default=0)
    if not levels:
        raise ValueError(f"{HASHES} hashes are too few for this similarity and recall")
    least = sure_agreement(similarity, 1 - recall - levels * (1 - similarity) ** tokens(levels))
    choice = HASHES // levels
    open_ = split_by_tokens(texts.withColumn("node", F.lit(0).cast("long")), 0, choice, tokens(levels))
    ready = []
    for level in range(1, levels + 1):
        sizes = open_.groupBy("node").agg(F.count("*").alias("_size"), F.bit_xor(F.xxhash64("doc_id")).alias("_texts")).where("_size > 1")
        sizes = sizes.groupBy("_texts", "_size").agg(F.min("node").alias("node")).drop("_texts")  # groups of the same texts count once
        sized = stage_table(open_.select("doc_id", "node").join(sizes, "node"), "token-groups")
        small = F.col("_size") <= GROUP_ROWS
        large = sized.where(~small)
        if level == levels or large.isEmpty():
            ready.append(sized.select("doc_id", "node"))
            break
        ready.append(sized.where(small).select("doc_id", "node"))
        parts = stage_table(split_by_tokens(large.join(texts, "doc_id"), level * choice, choice, tokens(levels)), "group-parts")
        work = parts.groupBy("parent", "node").agg(F.count("*").cast("double").alias("_n")).groupBy("parent").agg(F.sum(F.col("_n") * F.col("_n")).alias("_work"))
        whole = large.select("node", "_size").distinct().join(work.withColumnRenamed("parent", "node"), "node")
        whole = stage_table(whole.where(F.col("_work") >= F.col("_size").cast("double") * F.col("_size")).select("node"), "whole-groups")
        ready.append(large.join(whole, "node", "left_semi").select("doc_id", "node"))
        open_ = parts.join(whole.withColumnRenamed("node", "parent"), "parent", "left_anti")
    groups = ready[0]
    for more in ready[1:]:
        groups = groups.union(more)
    cells = in_blocks(groups, "node", "doc_id").select("doc_id", "cell").join(texts, "doc_id")
    return by_group(cells, "cell", lambda g: alike_by_hashes(g, least), "a long, b long")


def count_links(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """For one cell: each text's number of similar documents, and one text that stands for its component."""
    ids, copies = group["doc_id"].to_numpy(), group["copies"].to_numpy()
    sets = [np.frombuffer(grams, np.uint64) for grams in group["grams"]]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    left = group["left"].to_numpy()
    across = left[0] is not None and not pd.isna(left[0])
    marked, total, a, b = np.zeros(len(names), np.int32), np.zeros(len(ids), np.int64), [], []
    for i in range(len(ids)):
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        near = shared >= similarity * (sizes[i] + sizes - shared) - 1e-9
        near[i] = False
        if across:
            near &= left != left[i]
        near = np.flatnonzero(near)
        total[i] = copies[near].sum()
        a += [i] * len(near)
        b += near.tolist()
    return pd.DataFrame({"doc_id": ids, "links": total, "other": ids[roots(len(ids), np.array(a, int), np.array(b, int))]})


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.99999) -> DataFrame:
    """Groups documents whose sets of word ``n``-grams have a Jaccard similarity of at least ``similarity``.

    Words stand between white space. A text of fewer than ``n`` words is one
    n-gram; null, empty and blank texts have none and are similar to nothing.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` among all documents linked with it directly or through others)
    and ``n_links`` (the number of other documents similar to it, copies
    included). Similarities are computed from the whole sets; only candidates
    that the join found are compared, which it does for any similar pair with a
    probability of at least ``recall``.
    """
    sketched = stage_table(sketches(docs, n), "text-sketches")
    same = sketched.where(F.col("same").isNotNull() & F.col("doc_id").isNotNull())
    texts = stage_table(
        same.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("hashes").alias("hashes")), "texts"
    )
    groups = connected_components(candidate_links(texts.select("doc_id", "hashes"), similarity, recall))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([ngram_set(text.as_py() or "", n).tobytes() for text in batch.column(3)], pa.binary())
            yield pa.record_batch([*(batch.column(i) for i in range(3)), sets], names=["doc_id", "root", "copies", "grams"])

    members = groups.select(F.col("node").alias("doc_id"), "root").join(texts.select("doc_id", "copies"), "doc_id")
    found = members.join(docs.select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "root", "copies", "text")
    found = found.mapInArrow(with_sets, "doc_id long, root long, copies long, grams binary")
    compared = stage_table(
        by_group(
            in_blocks(found, "root", "doc_id"), "cell", lambda g: count_links(g, similarity), "doc_id long, links long, other long"
        ),
        "similar-texts",
    )
    classes = connected_components(compared.select(F.col("doc_id").alias("a"), F.col("other").alias("b")))
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    judged = texts.select("same", "doc_id", "copies").join(links, "doc_id", "left").join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("same", F.coalesce("root", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("doc_id", "same").join(judged, "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
