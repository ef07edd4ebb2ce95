"""Shared pieces of the Structured Streaming jobs over the broker message stream.

- ``message_stream``: the message table read as a file stream with its declared
  schema (new files are new micro-batches).
- ``stateful``: a job step per key whose state is made of named maps. Only the
  entries that a message touches are read and written, whatever the state holds.
- ``dedupe``: flags redelivered messages. A state entry for each content
  remembers that it was seen, so a copy in a later micro-batch is still
  recognised. Within a micro-batch the lowest ``msg_id`` of a content is the original.
- ``BatchSink``: a ``foreachBatch`` writer that puts every micro-batch's output
  in its own ``batch=<id>`` folder, overwriting on a replay. With the
  checkpoint this makes every output exactly-once across a stop and restart.
- ``run_available``: runs a query over everything available, then stops.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from voltaic.functions.schemas import TABLES
from voltaic.session import numbered_folders


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _delete(spark: SparkSession, path: str) -> None:
    """Removes a folder that this module wrote in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def message_stream(spark: SparkSession, table: str, max_files: int | None = None) -> DataFrame:
    """The broker message table at ``table`` (a Parquet file or folder of files) as a stream."""
    reader = spark.readStream.schema(TABLES["broker_messages"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, table):
        return reader.parquet(table)
    folder, name = os.path.split(table.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def content_key(cols: Sequence[str]) -> Column:
    """A SHA-256 of the named columns, NULLs and boundaries kept distinct."""
    parts = []
    for c in cols:
        v = F.col(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0000V"), v)))
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


class StoredMap:
    """A map from texts to JSON values in the state of the current key."""

    def __init__(self, handle: StatefulProcessorHandle, name: str) -> None:
        self.state = handle.getMapState(name, "key string", "value string")

    def __contains__(self, key: object) -> bool:
        return self.state.containsKey((str(key),))

    def get(self, key: object, default: object = None) -> object:
        found = self.state.getValue((str(key),))
        return default if found is None else json.loads(found[0])

    def __setitem__(self, key: object, value: object) -> None:
        self.state.updateValue((str(key),), (json.dumps(value),))

    def __delitem__(self, key: object) -> None:
        self.state.removeKey((str(key),))

    def items(self) -> list[tuple[str, object]]:
        return [(key[0], json.loads(value[0])) for key, value in self.state.iterator()]


Step = Callable[[tuple, pd.DataFrame, dict[str, StoredMap]], pd.DataFrame]


class MapProcessor(StatefulProcessor):
    """Hands a key's new rows, in msg_id order, and its maps to a step and returns the step's rows."""

    def __init__(self, maps: Sequence[str], step: Step) -> None:
        self.names, self.step = maps, step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.maps = {name: StoredMap(handle, name) for name in self.names}

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        found = pd.concat(list(rows), ignore_index=True).sort_values("msg_id", kind="stable")
        found = found.astype({c: object for c, kind in found.dtypes.items() if pd.api.types.is_string_dtype(kind)})  # plain texts
        made = self.step(key, found, self.maps)
        yield made.astype({c: object for c in made if made[c].isna().all()})  # nulls of any type

    def close(self) -> None:
        pass


def stateful(stream: DataFrame, keys: Sequence[str], maps: Sequence[str], step: Step, schema: T.StructType | str) -> DataFrame:
    """Runs ``step`` for every key with new rows; ``maps`` names the key's maps that outlive the micro-batch."""
    return stream.groupBy(*keys).transformWithStateInPandas(MapProcessor(maps, step), schema, "Append", "None")


#: Groups of contents that are checked together. Fixed, since the state is kept by group.
CONTENT_GROUPS = 1024


def dedupe(stream: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adds ``duplicate``: true for every message whose ``cols`` equal those of
    a message with a lower msg_id, in this or an earlier micro-batch."""
    keyed = stream.withColumn("content", content_key(cols))
    keyed = keyed.withColumn("content_group", F.pmod(F.hash("content"), F.lit(CONTENT_GROUPS)))
    schema = T.StructType(stream.schema.fields + [T.StructField("duplicate", T.BooleanType(), False)])
    names = schema.fieldNames()

    def flag(key: tuple, rows: pd.DataFrame, maps: dict[str, StoredMap]) -> pd.DataFrame:
        seen, again = maps["seen"], rows["content"].duplicated().tolist()
        for i, content in enumerate(rows["content"]):
            if not again[i]:
                again[i] = content in seen
                if not again[i]:
                    seen[content] = 1
        return rows.assign(duplicate=again)[names]

    return stateful(keyed, ["content_group"], ["seen"], flag, schema)


class BatchSink:
    """Writes each micro-batch's tables to ``<root>/<table>/batch=<id>``.

    ``build`` maps a micro-batch DataFrame to a dict of table name to
    DataFrame. A replayed batch overwrites its own folders, so nothing is
    written twice; ``read`` returns a table across batches with a ``batch``
    column. The raw micro-batch is kept under ``_staged`` until its tables are written.

    ``running`` names tables that every micro-batch writes anew as a whole,
    such as totals, with the folder each lives in. Only the version of the
    latest micro-batch counts; the one before it stays for a replay.
    """

    def __init__(self, root: str, build: Callable[[DataFrame, int], dict[str, DataFrame]],
                 running: Mapping[str, str] | None = None):
        self.root = root.rstrip("/")
        self.build = build
        self.running = dict(running or {})
        self.written: list[int] = []

    def path(self, name: str) -> str:
        return f"{self.running.get(name, self.root).rstrip('/')}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is written once and reread, so the tables built from
        # it do not run the stream's (stateful) plan again. The staged copy is
        # removed once every table of the batch is written.
        spark = batch.sparkSession
        staged = f"{self.root}/_staged/batch={batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        rows = spark.read.parquet(staged)
        for name, df in self.build(rows, batch_id).items():
            df.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch_id}")
        _delete(spark, staged)
        self.written.append(batch_id)
        if len(self.written) > 2:  # versions of this run that no replay needs any more
            old = self.written.pop(0)
            for name in self.running:
                _delete(spark, f"{self.path(name)}/batch={old}")

    def read(self, spark: SparkSession, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        path = self.path(name)
        if not _is_dir(spark, path):
            if schema is None:
                raise FileNotFoundError(path)
            empty = spark.createDataFrame([], schema)
            return empty.withColumn("batch", F.lit(None).cast("int"))
        return spark.read.option("basePath", path).parquet(path)

    def previous(self, spark: SparkSession, name: str, batch_id: int | None = None) -> DataFrame | None:
        """A running table as the latest batch before ``batch_id`` (or of all)
        left it, or None if there is none. Only folder names are listed."""
        path = self.path(name)
        ids = [b for b in numbered_folders(spark, path, "batch=") if batch_id is None or b < batch_id]
        if not ids:
            return None
        return spark.read.parquet(f"{path}/batch={max(ids)}")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def run_available(writer, checkpoint: str, name: str) -> None:
    """Starts the query with an available-now trigger and waits for it to finish.

    Maps in the state need Spark's RocksDB store; the query takes the setting over when it starts.
    """
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        q = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "batch") -> DataFrame:
    """Rows of an update-mode output: the version from the latest batch per key."""
    cols = [c for c in df.columns if c not in keys and c != version]
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(version)).alias("__r"))
    return g.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])
