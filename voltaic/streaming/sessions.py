"""Tariff training sessions tracked from the message stream.

A session is an ``episode_id``: it opens at its first ``tariff_action`` and
closes at its first ``tariff_end``. Actions and rewards outside an open session
are rejected to a side table. Two stateful steps follow one another: the first
removes redelivered copies, the second keeps a session's counters and whether it
is open or closed, and nothing else. No message is too late, so the result is the
same however the messages fall into micro-batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.streaming.common import BatchSink, StoredMap, dedupe, latest_per_key, message_stream, run_available, stateful

KINDS = ["tariff_action", "tariff_reward", "tariff_end"]
OUT = ("row_type string, episode_id string, game_id string, n_actions bigint, n_rewards bigint, reward_sum double, "
       "closed boolean, n_rejected bigint, msg_id bigint, kind string, reason string")
OUT_NAMES = [p.strip().split(" ")[0] for p in OUT.split(",")]


def track_session(key: tuple, rows: pd.DataFrame, maps: dict[str, StoredMap]) -> pd.DataFrame:
    """Counts a session's new messages; returns its counters and the messages it rejects."""
    session = maps["session"].get("now") or {
        "game_id": rows["game_id"].iloc[0], "opened": False, "closed": False, "n_actions": 0, "n_rewards": 0, "reward_sum": 0.0, "n_rejected": 0,
    }
    out = []
    for kind, reward, msg_id in zip(rows["kind"], rows["reward"], rows["msg_id"]):
        if kind == "tariff_end":
            session["closed"] = True
        elif session["closed"] or kind == "tariff_reward" and not session["opened"]:
            session["n_rejected"] += 1
            reason = "after close" if session["closed"] else "before open"
            out.append({"row_type": "rejected", "episode_id": key[0], "msg_id": msg_id, "kind": kind, "reason": reason})
        elif kind == "tariff_action":
            session["opened"] = True
            session["n_actions"] += 1
        else:
            session["n_rewards"] += 1
            session["reward_sum"] += 0.0 if pd.isna(reward) else float(reward)
    maps["session"]["now"] = session
    out.append({"row_type": "session", "episode_id": key[0], **{k: v for k, v in session.items() if k != "opened"}})
    return pd.DataFrame(out, columns=OUT_NAMES)


def stream_tariff_sessions(spark: SparkSession, table: str, out: str, checkpoint: str,
                           max_files: int | None = None) -> BatchSink:
    """Per session: first game, accepted action and reward counts, reward sum,
    whether it closed, and rejected messages (``sessions`` with a row for every
    micro-batch that changed one, ``rejected`` appended)."""
    m = message_stream(spark, table, max_files).filter(F.col("kind").isin(*KINDS))
    ep = F.coalesce(F.col("episode_id"), F.get_json_object("payload", "$.episode_id"))
    fresh = dedupe(m, ["kind", "episode_id", "payload"]).filter(~F.col("duplicate"))
    events = fresh.select(
        ep.alias("episode_id"), "msg_id", "kind", "game_id", F.get_json_object("payload", "$.reward").try_cast("double").alias("reward"),
    ).filter(F.col("episode_id").isNotNull())
    rows = stateful(events, ["episode_id"], ["session"], track_session, OUT)

    def build(b: DataFrame, i: int) -> dict[str, DataFrame]:
        return {
            "sessions": b.filter(F.col("row_type") == "session").select(
                "episode_id", "game_id", "n_actions", "n_rewards", "reward_sum", "closed", "n_rejected"),
            "rejected": b.filter(F.col("row_type") == "rejected").select("episode_id", "msg_id", "kind", "reason"),
        }

    sink = BatchSink(out, build)
    run_available(rows.writeStream.foreachBatch(sink), checkpoint, "stream_tariff_sessions")
    return sink


def sessions_result(spark: SparkSession, sink: BatchSink) -> DataFrame:
    d = latest_per_key(sink.read(spark, "sessions"), ["episode_id"])
    mean = F.when(F.col("n_rewards") > 0, F.col("reward_sum") / F.col("n_rewards"))
    return d.select("episode_id", "game_id", "n_actions", "n_rewards", mean.alias("mean_reward"), "closed",
                    "n_rejected")
