"""Hard negatives: for an anchor and a positive, the best rows of other labels that score clearly below the positive.

The candidates form shards, and each shard a cover tree. One more component
makes all vectors equally long, so the highest inner product belongs to the
nearest vector. A node knows the distance within which all its rows lie. That
bounds their inner products with an anchor from both sides, so a search takes
the nodes with the best bounds first and skips those that lie outside all score
windows of the anchors or cannot beat what was found. The rows of the leaves
that remain are scored exactly.
"""

from __future__ import annotations

import heapq
import pickle
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.session import stage_table

LEAF_ROWS = 128
MOST_CHILDREN = 64
FAR = float(2**62)
WINDOWS = "array<struct<name: bigint, low: double, high: double>>"


class Node(NamedTuple):
    start: int  # its rows in the tree's order
    end: int
    center: int
    radius: float
    children: range


class CoverTree:
    """The rows of one shard in an order in which every node's rows are neighbours."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        squares = (vectors**2).sum(axis=1)
        self.norm = squares.max(initial=0.0)
        points = np.column_stack([vectors, np.sqrt(self.norm - squares)])
        order = np.arange(len(ids))
        self.nodes: list[Node] = []
        waiting = [(0, len(ids), 0)]
        for start, end, center in waiting:  # grows while it is read: level after level
            rows = order[start:end]
            near = np.linalg.norm(points[rows] - points[center], axis=1)
            radius, first = near.max(initial=0.0), len(waiting)
            if len(rows) > LEAF_ROWS and radius > 0:
                centers, nearest = [center], np.zeros(len(rows), int)
                while near.max() > radius / 2 and len(centers) < MOST_CHILDREN:
                    centers.append(rows[near.argmax()])
                    other = np.linalg.norm(points[rows] - points[centers[-1]], axis=1)
                    nearest[other < near] = len(centers) - 1
                    near = np.minimum(near, other)
                order[start:end] = rows[np.argsort(nearest, kind="stable")]
                ends = start + np.cumsum(np.bincount(nearest, minlength=len(centers)))
                waiting += zip([start, *ends[:-1]], ends, centers)
            self.nodes.append(Node(start, end, center, radius, range(first, len(waiting))))
        self.centers = vectors[[n.center for n in self.nodes]]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def bounds(self, node: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and highest inner product that a row of the node can have with each anchor."""
        product, radius = anchors @ self.centers[node], self.nodes[node].radius
        lengths = (anchors**2).sum(axis=1)
        far = np.sqrt(np.maximum(lengths + self.norm - 2 * product, 0))
        high = (lengths + self.norm - np.maximum(far - radius, 0) ** 2) / 2
        low = (lengths + self.norm - (far + radius) ** 2) / 2
        reach, slack = np.sqrt(lengths) * radius, 1e-9 * (lengths + self.norm)
        return np.maximum(low, product - reach) - slack, np.minimum(high, product + reach) + slack


class Best:
    """The ``k`` best rows of each window so far, ties to the smaller id."""

    def __init__(self, windows: int, k: int) -> None:
        self.scores, self.ids = np.full((windows, k), -FAR), np.full((windows, k), np.iinfo(np.int64).max)

    def add(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k, touched = self.scores.shape[1], np.unique(window)
        window = np.concatenate([window, np.repeat(touched, k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, window))
        window, scores, ids = window[order], scores[order], ids[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        first = rank < k
        self.scores[window[first], rank[first]] = scores[first]
        self.ids[window[first], rank[first]] = ids[first]


def search(tree: CoverTree, anchors: pd.DataFrame, same: bool, k: int) -> pd.DataFrame:
    """The ``k`` best rows of the anchors' own label (``same``) or of all others, for each of their windows."""
    vectors = np.stack(list(anchors["x"])).astype(float)
    own, labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
    windows = [(i, w["name"], w["low"], w["high"]) for i, of_anchor in enumerate(anchors["windows"]) for w in of_anchor]
    owner, name, low, high = (np.array(c) for c in zip(*windows))
    best = Best(len(windows), k)
    everyone = np.arange(len(windows))
    waiting = [(0.0, 0, everyone, np.full(len(windows), FAR))]
    while waiting:
        _, at, window, most = heapq.heappop(waiting)
        window = window[most >= np.maximum(low, best.scores[:, -1])[window]]  # others were filled by better rows meanwhile
        if not len(window):
            continue
        node = tree.nodes[at]
        who, place = np.unique(owner[window], return_inverse=True)
        for child in node.children:
            least, most = (b[place] for b in tree.bounds(child, vectors[who]))
            open_ = (least <= high[window]) & (most >= np.maximum(low, best.scores[:, -1])[window])
            if open_.any():
                heapq.heappush(waiting, (-most[open_].max(), child, window[open_], most[open_]))
        if not node.children:
            rows = slice(node.start, node.end)
            scores = vectors[who] @ tree.vectors[rows].T
            fits = (labels[who][:, None] == tree.labels[rows]) == same
            fits &= own[who][:, None] != tree.ids[rows]
            scores = np.where(fits, scores, -2 * FAR)[place]
            bar = np.maximum(low, best.scores[:, -1])[window]
            row, column = np.nonzero((scores >= bar[:, None]) & (scores <= high[window][:, None]))
            best.add(window[row], scores[row, column], tree.ids[rows][column])
    window, rank = np.nonzero(best.scores > -FAR)
    return pd.DataFrame({
        "anchor_id": own[owner[window]], "name": name[window], "vec_id": best.ids[window, rank],
        "score": best.scores[window, rank].astype(np.int64),
    })


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``x`` (floor(scale * component)) and ``length`` of the rows that have all of them."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("long").alias("label"), whole.alias("x"), F.size(x).alias("length")
    )


def best_rows(anchors: DataFrame, trees: DataFrame, tiles: int, same: bool, k: int) -> DataFrame:
    """Searches all trees for every anchor's windows and ranks what they found."""
    left = anchors.join(trees.select(F.col("shard").alias("shard"), "length"), "length").withColumn("tile", F.pmod(F.hash("anchor_id"), F.lit(tiles)))
    right = trees.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))

    def of_tree(rows: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"anchor_id": [], "name": [], "vec_id": [], "score": []})
        return search(pickle.loads(tree["tree"][0]), rows, same, k)

    key = ["tile", "shard", "length"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(of_tree, "anchor_id long, name long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def percent(score: str, part: int) -> Column:
    """A share of a score in whole hundredths, exact as long as the score is."""
    return F.col(score) * part / 100.0


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    shard_rows: int = 8192,
    tile_rows: int = 1024,
) -> DataFrame:
    """Finds hard negatives for every anchor and each of its best positives.

    Both inputs have ``vec_id``, ``embedding`` (array of numbers) and ``label``.
    Components become floor(scale * x) and a score is the inner product, exact
    below 2**53. An anchor's positives are the ``positives`` best other rows of
    its label. For each, the ``negatives`` best rows of other labels are returned
    whose score is between ``low`` and ``high`` percent of the positive's, so that
    they are hard but hardly hidden positives. Ties go to the smaller ``vec_id``.

    Rows with a null in ``vec_id`` or ``label``, with a null vector or with null or
    non-finite components take no part, nor do vectors of another length than
    the anchor's. Rows that share a ``vec_id`` count one by one as
    candidates and once as anchors, by their least label and vector; none counts for its own id. Other columns are not looked at; without anchors, positives or
    rows in a window there are no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = usable(vectors, scale)
    shards = -(-rows.count() // shard_rows) or 1

    def plant(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id")
        points = np.stack(list(shard["x"])).reshape(len(shard), -1)
        tree = pickle.dumps(CoverTree(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), points))
        return pd.DataFrame({"shard": shard["shard"][:1], "length": shard["length"][:1], "tree": [tree]})

    sharded = rows.withColumn("shard", F.pmod(F.hash("vec_id"), F.lit(shards)))
    trees = stage_table(sharded.groupBy("shard", "length").applyInPandas(plant, "shard int, length int, tree binary"), "cover-trees")

    one = F.min(F.struct("label", "length", "x")).alias("row")
    chosen = usable(anchors, scale).groupBy(F.col("vec_id").alias("anchor_id")).agg(one).select("anchor_id", "row.*")
    tiles = -(-chosen.count() // tile_rows) or 1
    all_scores = F.expr(f"array(struct(0L name, double({-FAR / 2}) low, double({FAR / 2}) high))").cast(WINDOWS)
    best = best_rows(chosen.withColumn("windows", all_scores), trees, tiles, True, positives)
    best = stage_table(
        best.select("anchor_id", F.col("rank").cast("long").alias("name"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives",
    )
    window = F.struct("name", percent("positive_score", low).alias("low"), percent("positive_score", high).alias("high"))
    windows = best.groupBy("anchor_id").agg(F.collect_list(window).cast(WINDOWS).alias("windows"))  # at most ``positives`` each
    found = best_rows(chosen.join(windows, "anchor_id"), trees, tiles, False, negatives).join(best, ["anchor_id", "name"])
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
