"""Stream ingestion: per-kind message tables, the tariff logs and reward normalization.

All three read the message stream, drop redelivered copies with ``dedupe`` and
write through a ``BatchSink``. Values that run across micro-batches (log
sequence numbers, running reward moments) are carried in small running-total
tables in the checkpoint folder: batch ``b`` reads the totals of the latest
batch before it, so a replay of ``b`` computes the same rows, and a stream that
resumes with another output folder goes on from the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.ordered import ordinal, running_sums
from voltaic.functions.schemas import MESSAGE_SCHEMAS, TARIFF_OBS, TARIFF_OBS_FIELDS, TARIFF_REWARD_FIELDS
from voltaic.sources.messages import KINDS, payload_valid
from voltaic.streaming.common import BatchSink, dedupe, message_stream, run_available

MESSAGE_KEY = ["kind", "game_id", "timeslot", "episode_id", "payload"]
TARIFF_COPY_KEY = ["kind", "episode_id", "payload"]
TARIFF_PAYLOAD = T.StructType([
    T.StructField("observation", TARIFF_OBS), T.StructField("reward", T.DoubleType()),
    T.StructField("reward_info", T.MapType(T.StringType(), T.DoubleType())), T.StructField("last_action", T.DoubleType()),
])


def _ingest_tables(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    b = batch.withColumn("valid", payload_valid("kind", "payload"))
    tables = {"status": b.select("msg_id", "kind", "duplicate", "valid")}
    fresh = b.filter(~F.col("duplicate"))
    tables["quarantine"] = fresh.filter(~F.col("valid")).drop("valid", "duplicate")
    good = fresh.filter("valid")
    for kind in KINDS:
        schema = MESSAGE_SCHEMAS[kind]
        rows = good.filter(F.col("kind") == kind).withColumn("p", F.from_json("payload", schema))
        # Row columns the payload does not carry itself are kept next to its fields.
        extra = [c for c in ("game_id", "timeslot", "episode_id") if c not in schema.fieldNames()]
        tables[f"kind={kind}"] = rows.select("msg_id", "received_at", *extra, "p.*")
    return tables


def message_ingest(spark: SparkSession, table: str, out: str, checkpoint: str, max_files: int | None = None) -> BatchSink:
    """Runs the ingest stream over what is available: one status row per message
    (``status``), parsed valid messages per kind (``kind=<kind>``, appended per
    micro-batch) and invalid ones (``quarantine``)."""
    stream = dedupe(message_stream(spark, table, max_files), MESSAGE_KEY)
    sink = BatchSink(out, _ingest_tables)
    run_available(stream.writeStream.foreachBatch(sink), checkpoint, "message_ingest")
    return sink


def _flat_tariff(batch: DataFrame) -> DataFrame:
    kinds = {"tariff_action": "action", "tariff_reward": "reward"}
    rows = batch.filter(F.col("kind").isin(*kinds) & ~F.col("duplicate"))
    p = F.from_json("payload", TARIFF_PAYLOAD)
    rows = rows.withColumn("p", p).withColumn("log", F.when(F.col("kind") == "tariff_action", "action").otherwise("reward"))
    is_reward = F.col("log") == "reward"
    parts = [F.when(is_reward, F.try_element_at("p.reward_info", F.lit(name))).alias(name) for name in TARIFF_REWARD_FIELDS[1:]]
    return rows.select(
        "log", "msg_id", "episode_id", *[F.col(f"p.observation.{name}").alias(name) for name, _ in TARIFF_OBS_FIELDS],
        F.when(is_reward, F.col("p.last_action").cast("int")).alias("last_action"),
        F.when(is_reward, F.col("p.reward")).alias("reward"), *parts,
    )


def tariff_log_sink(spark: SparkSession, table: str, out: str, checkpoint: str, max_files: int | None = None) -> BatchSink:
    """Appends tariff decisions and rewards to the action and reward logs with a
    per-log ``seq`` counted from 0 in msg_id order across micro-batches.

    Rows hold every observation and reward column of the logs. Reward columns
    are null in the action log, and a component is null where the message lacks it."""
    holder: dict = {}

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = _flat_tariff(batch)
        # Running row counts per log as of the previous batch (one row per log).
        prev = holder["sink"].previous(spark, "counts", batch_id)
        base = (
            prev.select("log", F.col("n").alias("__base"))
            if prev is not None else spark.createDataFrame([], "log string, __base bigint")
        )
        rows = ordinal(rows, ["log"], "msg_id", "__i").join(base, "log", "left")
        rows = rows.withColumn("seq", F.coalesce("__base", F.lit(0)) + F.col("__i")).drop("__i", "__base")
        now = rows.groupBy("log").agg(F.count(F.lit(1)).alias("__k"))
        counts = base.join(now, "log", "full").select(
            "log", (F.coalesce("__base", F.lit(0)) + F.coalesce("__k", F.lit(0))).alias("n")
        )
        return {"log": rows, "counts": counts}

    sink = BatchSink(out, build, {"counts": checkpoint})
    holder["sink"] = sink
    stream = dedupe(message_stream(spark, table, max_files).filter(F.col("kind").isin("tariff_action", "tariff_reward")),
                    TARIFF_COPY_KEY)
    run_available(stream.writeStream.foreachBatch(sink), checkpoint, "tariff_log_sink")
    return sink


# Prior of the running reward variance: count, mean and variance.
PRIOR_COUNT, PRIOR_MEAN, PRIOR_VAR = 1e-4, 0.0, 1.0
VAR_EPS = 1e-8


def running_variance(n: F.Column, s: F.Column, q: F.Column, c: float = PRIOR_COUNT) -> tuple[F.Column, F.Column]:
    """(N, var) of the prior merged with n rewards of sum s and sum of squares q."""
    big_n = F.lit(c) + n
    mean = s / big_n
    sq = q - F.lit(2.0) * mean * s + n * mean * mean
    var = (F.lit(c) * (F.lit(PRIOR_VAR) + (F.lit(PRIOR_MEAN) - mean) ** 2) + sq) / big_n
    return big_n, var


def stream_normalize_rewards(spark: SparkSession, table: str, out: str, checkpoint: str,
                             max_files: int | None = None) -> BatchSink:
    """Normalizes each accepted tariff reward by the running variance of all
    rewards up to it, in msg_id order. The moments (count, sum, sum of squares)
    at the end of every micro-batch are stored in the checkpoint folder."""
    holder: dict = {}

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = batch.filter(~F.col("duplicate")).select(
            "msg_id", F.get_json_object("payload", "$.reward").try_cast("double").alias("reward")
        ).filter(F.col("reward").isNotNull())
        # Running moments as of the previous batch (one row).
        prev = holder["sink"].previous(spark, "moments", batch_id)
        base = (prev.select(F.col("n").alias("n0"), F.col("s").alias("s0"), F.col("q").alias("q0"))
                if prev is not None else spark.createDataFrame([(0, 0.0, 0.0)], "n0 bigint, s0 double, q0 double"))
        rows = rows.withColumn("__k", F.lit(1))
        rows = running_sums(rows, ["__k"], "msg_id", {"__n": F.lit(1), "__s": F.col("reward"),
                                                       "__q": F.col("reward") * F.col("reward")})
        rows = rows.join(F.broadcast(base.withColumn("__k", F.lit(1))), "__k")  # one row
        n = F.col("__n") + F.coalesce("n0", F.lit(0))
        s = F.col("__s") + F.coalesce("s0", F.lit(0.0))
        q = F.col("__q") + F.coalesce("q0", F.lit(0.0))
        _, var = running_variance(n, s, q)
        rows = rows.select("msg_id", "reward", var.alias("var"))
        rows = rows.withColumn("normalized", F.col("reward") / F.sqrt(F.col("var") + F.lit(VAR_EPS)))
        moments = batch.filter(~F.col("duplicate")).select(
            F.get_json_object("payload", "$.reward").try_cast("double").alias("r")
        ).filter(F.col("r").isNotNull()).agg(
            F.count(F.lit(1)).alias("n1"), F.coalesce(F.sum("r"), F.lit(0.0)).alias("s1"),
            F.coalesce(F.sum(F.col("r") * F.col("r")), F.lit(0.0)).alias("q1"),
        ).withColumn("__k", F.lit(1)).join(F.broadcast(base.withColumn("__k", F.lit(1))), "__k").select(
            (F.col("n0") + F.col("n1")).alias("n"), (F.col("s0") + F.col("s1")).alias("s"),
            (F.col("q0") + F.col("q1")).alias("q"),
        )
        return {"rewards": rows, "moments": moments}

    sink = BatchSink(out, build, {"moments": checkpoint})
    holder["sink"] = sink
    stream = dedupe(message_stream(spark, table, max_files).filter(F.col("kind") == "tariff_reward"), TARIFF_COPY_KEY)
    run_available(stream.writeStream.foreachBatch(sink), checkpoint, "stream_normalize_rewards")
    return sink
