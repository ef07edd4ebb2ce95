"""Session settings and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and models below it, so
    every executor can reach them and lineage can be cut without local disks.
    Only a session on a single machine may leave it unset; it gets a folder of
    its own then. On a cluster that is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    context = spark.sparkContext
    if root:
        return root.rstrip("/")
    if context._jsc.sc().getCheckpointDir().isEmpty():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; point it at a folder all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context._jsc.sc().getCheckpointDir().get().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def numbered_folders(spark: SparkSession, path: str, prefix: str, holding: str = "") -> list[int]:
    """Numbers n of the folders ``<prefix>n`` below ``path`` that hold ``holding``, in order; none if there is no ``path``."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path_of(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [entry.getPath() for entry in files.listStatus(folder) if entry.isDirectory()]
    found = [p for p in found if p.getName().startswith(prefix) and (not holding or files.exists(path_of(p, holding)))]
    return sorted(int(p.getName().removeprefix(prefix)) for p in found)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the shared folder and
    returns it read back.

    Used before plans that read one input along several branches (blocked
    window helpers join their own per-block tables back): the branches then
    read the small written table instead of each re-scanning and re-parsing
    the source. It also cuts the lineage, so a lost executor costs a re-read,
    not a recomputation. The folder is deleted when the application ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
