"""Exact search for the vectors with the highest inner products.

Queries are grouped into tiles and candidates into shards. Every pair of tile
and shard is one matrix product in one task, which keeps each query's best
candidates of the shard. The short lists are then merged level by level, a few
shards at a time, so no task ever holds all lists of a query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, shard int, vec_id long, score long"
#: Every whole number up to this is exact in a double.
EXACT = 2.0**53


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x`` (array of longs, floor(1024 * component)) of the vectors without null or non-finite parts."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 1024)).alias("x")
    )


def best_of_shard(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best candidates in one shard; vectors of another length take no part."""
    found = []
    for length, rows in queries.groupby(queries["x"].map(len)):
        others = shard[shard["x"].map(len) == length]
        if others.empty:
            continue
        a, b = (np.stack(list(f["x"])).reshape(len(f), length) for f in (rows, others))
        ids, own = others["vec_id"].to_numpy(), rows["query_id"].to_numpy()
        top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * length
        scores = (a.astype(float) @ b.astype(float).T).astype(np.int64) if top < EXACT else a @ b.T
        lowest = np.iinfo(np.int64).min
        scores[own[:, None] == ids[None, :]] = lowest
        take = min(k, len(ids))
        bar = np.partition(scores, len(ids) - take, axis=1)[:, len(ids) - take]  # the k-th best score
        row, col = np.nonzero((scores >= bar[:, None]) & (scores > lowest))  # with all that tie with it
        part = pd.DataFrame({"query_id": own[row], "vec_id": ids[col], "score": scores[row, col]})
        part = part.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(part.groupby("query_id").head(k))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def merge_lists(lists: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query and shard, ties to the smaller ``vec_id``, with their ``rank``."""
    order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    tile_rows: int = 4096,
    shard_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Finds for every query the ``k`` other vectors with the highest inner product.

    Both inputs have ``vec_id`` and ``embedding`` (array of numbers). Components
    become floor(1024 * x), so scores are whole numbers and ties are exact; they
    go to the smaller ``vec_id``. Vectors that are null or hold null or
    non-finite components take no part, nor do vectors of another length than
    the query. A repeated ``vec_id`` counts once for each of its rows; rows with
    the query's own id are left out. Other columns are not looked at.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    queries, vectors = usable(queries).withColumnRenamed("vec_id", "query_id"), usable(vectors)
    tiles = -(-queries.count() // tile_rows) or 1
    least = vectors.sparkSession.sparkContext.defaultParallelism
    total = vectors.count()
    shards = max(-(-total // shard_rows), min(least, total), 1)
    left = queries.withColumn("tile", F.pmod(F.hash("query_id"), F.lit(tiles))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    right = vectors.withColumn("shard", F.pmod(F.hash("vec_id"), F.lit(shards))).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    )

    def search(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return best_of_shard(a, b, k).assign(shard=key[1])[["query_id", "shard", "vec_id", "score"]]

    lists = left.groupBy("tile", "shard").cogroup(right.groupBy("tile", "shard")).applyInPandas(search, RESULT)
    while shards > 1:
        lists = merge_lists(lists.withColumn("shard", (F.col("shard") / fan_in).cast("int")), k).drop("rank")
        shards = -(-shards // fan_in)
    return merge_lists(lists, k).select("query_id", "rank", "vec_id", "score")
