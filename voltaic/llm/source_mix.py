"""Mixing document sources so that every stretch of the result has the target weights.

Each turn places one piece of a source. A source with weight w should have
placed w * t pieces after t turns, so its n-th piece may not start before turn
floor((n - 1) / w) and must be placed by turn ceil(n / w). Taking the released
piece with the earliest deadline at every turn keeps each source less than one
piece away from its share.

Turns are cut into stretches that are scheduled apart, as rows of a Spark table.
How many pieces a source has before a stretch follows from its exact weight and
the stretch's number, so nothing adds up from stretch to stretch. Rounding to
whole pieces there costs less than one piece more. A piece is half a block, so
each source stays less than one block away from its share.
"""

from __future__ import annotations

import heapq
from collections.abc import Hashable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights are whole numbers of this unit, relative to all of them.
UNIT = 2.0**-60


def pieces_before(weights: Sequence[int], turn: int) -> list[int]:
    """Each source's pieces before a turn: its exact share without the fraction, one more for the largest fractions."""
    total = sum(weights)
    whole, fractions = zip(*(divmod(w * turn, total) for w in weights))
    found = list(whole)
    for i in sorted(range(len(weights)), key=lambda i: (-fractions[i], i))[: turn - sum(whole)]:
        found[i] += 1
    return found


def schedule(turns: Mapping[Hashable, int]) -> list[Hashable]:
    """The source of each turn of a stretch with so many pieces of each: released ones, earliest deadline first."""
    cycle = sum(turns.values())
    waiting = [(0, -(-cycle // n), s, 1) for s, n in sorted(turns.items())]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready: list[tuple] = []
    order = []
    for turn in range(cycle):
        while waiting and waiting[0][0] <= turn:
            release, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, release, source, block))
        _, _, source, block = heapq.heappop(ready)
        order.append(source)
        if block < turns[source]:
            n = turns[source]
            heapq.heappush(waiting, (block * cycle // n, -(-(block + 1) * cycle // n), source, block + 1))
    return order


def numbered(rows: DataFrame, group: str, order: list[Column], name: str, slices: int) -> DataFrame:
    """Adds ``name``, each row's place (from 0) in its group by ``order``, whose first column is a hash.

    Groups are cut into slices of the hash's range that are numbered apart and
    then moved up by the rows before them, so a hot group is spread over tasks.
    """
    piece = F.pmod(F.shiftright(order[0], 40), F.lit(2**24)) * slices / 2**24
    rows = rows.withColumn("_slice", F.floor(piece).cast("int"))
    sizes = rows.groupBy(group, "_slice").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_slice").orderBy("_slice", *order))
    return (
        rows.withColumn("_inside", inside).join(starts, [group, "_slice"])
        .withColumn(name, F.col("_before") + F.col("_inside") - 1).drop("_slice", "_inside", "_before")
    )


def place_pieces(spark: SparkSession, pieces: Mapping[str, int], weights: Mapping[str, float], turns: int) -> DataFrame:
    """The ``turn`` of every piece: ``source``, ``piece`` (number within the source, from 0) and ``turn``.

    ``pieces`` has the number of pieces of each source. Every source gets a piece in
    each stretch, so a stretch has at least as many turns as the smallest weight
    goes into all of them.
    """
    total = sum(weights.values())
    names = sorted(weights)
    exact = [max(1, round(weights[s] / total / UNIT)) for s in names]
    sizes = [pieces[s] for s in names]
    needed = max(-(-n * sum(exact) // w) + 1 for n, w in zip(sizes, exact))  # turns until the last source ends
    turns = min(max(turns, -(-sum(exact) // min(exact))), needed)

    def stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (int(i) for batch in batches for i in batch["id"]):
            start, end = (pieces_before(exact, turns * k) for k in (number, number + 1))
            order = schedule({i: b - a for i, (a, b) in enumerate(zip(start, end)) if b > a})
            source = np.array(order)
            turn = np.argsort(source, kind="stable")  # by source, each in the order of its turns
            source = source[turn]
            piece = np.arange(len(source)) - np.searchsorted(source, source) + np.array(start)[source]
            there = piece < np.array(sizes)[source]
            yield pd.DataFrame({
                "source": np.array(names, object)[source[there]], "piece": piece[there], "turn": turn[there] + number * turns,
            })

    stretches = -(-needed // turns)
    numbers = spark.range(0, stretches, 1, min(stretches, 10_000))
    return numbers.mapInPandas(stretch, "source string, piece long, turn long")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    power: float = 0.7,
    block_rows: int = 8,
    turns: int = 4096,
    slice_rows: int = 50_000,
) -> DataFrame:
    """Places every document in a mixture that follows the sources' target weights.

    ``weights`` maps sources to target weights; sources it does not name get the
    mean of the others each. Without it, a source's weight is its share of rows
    to the given ``power``, which lifts small sources. Null counts as the source
    "". All rows are kept: when a source runs out, its turns go to the others.
    Up to there, every source is less than one block (``block_rows`` documents,
    an even number) away from its share. Documents of a source are in the order
    of a hash of their id, so a source's stretches are alike.

    There is one weight for each source, so their names must fit in memory. A
    stretch of at least ``turns`` turns is scheduled by one task; a source with a
    weight of one in a million makes that a million turns.

    Returns ``doc_id``, ``source``, ``block`` (number within the source, from 0)
    and ``turn`` (``turn`` and ``slot``, the place in the turn, order the
    documents). An empty table gives no rows.
    """
    if block_rows < 2 or block_rows % 2:
        raise ValueError("a block has two halves")
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"))
    sizes = {r.source: r["count"] for r in rows.groupBy("source").count().collect()}  # one row for each source
    if not sizes:
        return rows.selectExpr("doc_id", "source", "0L block", "0L turn", "0 slot").limit(0)
    if weights:
        mean = sum(weights.values()) / len(weights)
        weights = {s: weights.get(s, mean) for s in sizes}  # sources without documents take no turns
    else:
        weights = {s: (n / sum(sizes.values())) ** power for s, n in sizes.items()}
    half = block_rows // 2
    placed = numbered(rows, "source", [F.xxhash64("doc_id"), F.col("doc_id")], "_row", max(1, sum(sizes.values()) // slice_rows))
    placed = placed.withColumn("piece", F.floor(F.col("_row") / half))
    pieces = {s: -(-n // half) for s, n in sizes.items()}
    placed = placed.join(place_pieces(docs.sparkSession, pieces, weights, turns), ["source", "piece"])
    return placed.select(
        "doc_id", "source", F.floor(F.col("_row") / block_rows).alias("block"), "turn", (F.col("_row") % half).cast("int").alias("slot")
    )
