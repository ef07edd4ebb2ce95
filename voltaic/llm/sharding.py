"""Sharding of documents by jump consistent hashing.

A key starts in shard 0 and jumps to ever higher shards. Where it jumps next
depends on the key and the shard it stands in, not on the number of shards, and
it stays where the next jump would leave the shards there are. One more shard
therefore takes its fair part of the keys, and no other key moves. No table of
shards or ranges is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.source_mix import numbered

#: A key jumps about ln(shards) times; more jumps than this have a probability below 1e-40 with a million shards.
MOST_JUMPS = 100


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (from 0) of a key among ``shards`` shards. All null keys share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, _: Column) -> Column:
        part = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) * F.lit(2.0**-53)  # even in (0, 1]
        further = (at + 1) / part
        return F.when(further < shards, further.cast("int")).otherwise(at)

    if shards == 1:
        return F.lit(0)
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards - 1, MOST_JUMPS))), F.lit(0), jump)


def assign_shards(docs: DataFrame, shards: int, slice_rows: int = 50_000) -> DataFrame:
    """Gives every document its shard and its place in it.

    The ``doc_id`` and the number of shards alone decide the shard. Places
    (``slot``) count from 0 without gaps, in the order of a hash of the id. A
    shard is numbered in slices of about ``slice_rows`` rows, so it may be larger
    than a task could sort.

    Returns ``doc_id``, ``size`` (bytes of the text in UTF-8 and 8 for the id; a
    null text has none), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``,
    the shard once there is one more. Rows that share an id share its shard; so
    do all rows without one. Other columns are not looked at, and an empty table
    gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    slices = max(1, docs.count() // (shards * slice_rows))
    return numbered(rows, "shard", [F.xxhash64("doc_id"), F.col("doc_id")], "slot", slices)


def write_shards(docs: DataFrame, path: str, shards: int, files_per_shard: int = 1) -> None:
    """Writes whole documents below ``path``, one folder ``shard=<n>`` for each shard."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(files_per_shard))
    rows = docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))
    rows.repartition(shards * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)
