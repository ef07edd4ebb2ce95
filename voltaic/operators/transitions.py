"""Training transitions from tariff logs: transitions, n-step returns, replay.

Episodes are keyed by (run_id, episode_id). Rewards are attached to decisions by
an as-of fill (each reward goes to the latest decision at or before its
timeslot), and look-ahead values use reversed ordinals with bounded windows, so
no step ever pairs every decision with every reward.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.ordered import forward_fill, halo_window, ordinal, running_sums
from voltaic.operators.runs import RUN, tariff_features
from voltaic.session import stage_table

EP = [RUN, "episode_id"]


def build_transitions(actions: DataFrame, rewards: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(obs, action, summed reward, next_obs, done) per tariff decision.

    Decisions repeated at one (run, episode, timeslot) count once (lowest seq).
    A decision's reward sums reward rows of its episode from its timeslot up to,
    not including, the next decision's. ``keep`` names columns of the action log
    to return with each decision, and as ``next_<name>`` from the next one.
    """
    feats = tariff_features(actions, keep)
    dec = feats.groupBy(*EP, "timeslot").agg(F.min_by(F.struct("seq", "features", "action", *keep), "seq").alias("d"))
    dec = dec.select(*EP, "timeslot", "d.seq", F.col("d.features").alias("obs"), "d.action", *[f"d.{c}" for c in keep])
    dec = ordinal(dec, EP, "timeslot", "step")
    # Each reward row takes the step of the latest decision at or before it.
    marks = dec.select(*EP, "timeslot", F.lit(0).alias("__kind"), "seq", "step", F.lit(None).cast("double").alias("reward"))
    rew = rewards.select(*EP, "timeslot", F.lit(1).alias("__kind"), "seq", F.lit(None).cast("long").alias("step"), "reward")
    both = forward_fill(marks.unionByName(rew), EP, ["timeslot", "__kind", "seq"], ["step"])
    got = both.filter((F.col("__kind") == 1) & F.col("step").isNotNull()).groupBy(*EP, "step").agg(
        F.sum("reward").alias("r"), F.count(F.lit(1)).alias("n_rewards")
    )
    nxt = dec.select(*EP, (F.col("step") - 1).alias("step"), F.col("obs").alias("next_obs"),
                     F.lit(True).alias("__has_next"), *[F.col(c).alias(f"next_{c}") for c in keep])
    out = dec.join(got, [*EP, "step"], "left").join(nxt, [*EP, "step"], "left")
    return out.select(
        *EP,
        F.col("step").cast("int").alias("step"),
        "seq", "timeslot", "obs", "action",
        F.coalesce(F.col("r"), F.lit(0.0)).alias("reward"),
        F.coalesce(F.col("n_rewards"), F.lit(0)).cast("long").alias("n_rewards"),
        "next_obs",
        F.col("__has_next").isNull().alias("done"),
        *keep, *[f"next_{c}" for c in keep],
    )


def action_values(transitions: DataFrame, gamma: float = 0.99) -> DataFrame:
    """What each action is worth in the long run at each market position.

    Spark adds up the transitions by position, action and next position. A value
    is the pair's mean reward plus ``gamma`` times the mean worth of where its
    transitions lead; a position is worth its best action, the end of an episode
    nothing. Policy iteration solves this exactly: it takes the best known action
    of every position, solves the linear equations for these, and goes on until no
    action does better. Only the sums come to one place: one row for each action
    at a position and each position that follows.
    """
    grouped = transitions.groupBy(
        F.col("marketPosition").alias("position"), "action", F.when(~F.col("done"), F.struct("next_marketPosition")).alias("next")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("total")).collect()
    pairs = sorted({(r.position, r.action) for r in grouped}, key=lambda p: (p[0] is not None, p))
    positions = list(dict.fromkeys(position for position, _ in pairs))
    pair_at, position_at = ({x: i for i, x in enumerate(xs)} for xs in (pairs, positions))
    n, reward, leads = np.zeros(len(pairs)), np.zeros(len(pairs)), np.zeros((len(pairs), len(positions)))
    for r in grouped:
        i = pair_at[r.position, r.action]
        n[i] += r.n
        reward[i] += r.total
        if r.next is not None:
            leads[i, position_at[r.next[0]]] += r.n
    reward, leads = reward / np.maximum(n, 1), leads / np.maximum(n, 1)[:, None]
    own = np.array([position_at[position] for position, _ in pairs], int)
    best = np.array([int(np.flatnonzero(own == k)[0]) for k in range(len(positions))], int)
    while True:
        worth = np.linalg.solve(np.eye(len(positions)) - gamma * leads[best], reward[best])
        value = reward + gamma * leads @ worth
        better = value > worth[own] + 1e-12 * (1 + np.abs(worth[own]))  # beyond what rounding does
        if not better.any():
            break
        for k in set(own[better]):
            best[k] = max(np.flatnonzero(own == k), key=lambda i: value[i])
    for k in range(len(positions)):  # the lowest action on a tie; pairs are in the order of actions
        best[k] = np.flatnonzero((own == k) & (value >= worth[k] - 1e-12 * (1 + abs(worth[k]))))[0]
    rows = [(*pair, int(n[i]), float(reward[i]), float(value[i]), bool(best[own[i]] == i)) for i, pair in enumerate(pairs)]
    return transitions.sparkSession.createDataFrame(rows, "position int, action int, n bigint, mean_reward double, value double, best boolean")


def n_step_returns(transitions: DataFrame, n: int = 12, gamma: float = 0.99) -> DataFrame:
    """ret = sum of gamma^k * reward[i+k] for k < n within the episode; obs_n is
    the observation n steps on, NULL (and done_n true) past the episode's end."""
    size = transitions.groupBy(*EP).agg(F.max("step").alias("__last"))
    d = transitions.join(size, EP).withColumn("__rev", (F.col("__last") - F.col("step")).cast("long"))

    def build(w):
        ret = F.lit(0.0)
        for k in range(n):
            ret = ret + F.lit(gamma**k) * F.coalesce(F.lag("reward", k).over(w), F.lit(0.0))
        return {"ret": ret, "obs_n": F.lag("obs", n).over(w)}

    d = halo_window(d, EP, "__rev", n, build)
    return d.select(*EP, "step", "ret", "obs_n", (F.col("step") + n > F.col("__last")).alias("done_n"))


# Prioritized replay presets: (alpha, beta, eps).
REPLAY_PRESETS = {"td3": (0.8, 0.4, 1e-6), "dqn": (0.5, 0.2, 1e-5)}


def replay_candidates(
    returns: DataFrame,
    transitions: DataFrame,
    capacity: int = 100_000,
    alpha: float = 0.8,
    beta: float = 0.4,
    eps: float = 1e-6,
) -> DataFrame:
    """Sampling probability and importance weight of each run's newest ``capacity``
    transitions, with the n-step return as priority."""
    d = returns.select(*EP, "step", "ret").join(transitions.select(*EP, "step", "seq"), [*EP, "step"])
    d = stage_table(d, "returns")  # narrow rows, read along several branches below
    d = ordinal(d.withColumn("__neg", -F.col("seq")), [RUN], ["__neg"], "__age").filter(F.col("__age") < capacity)
    d = d.withColumn("__q", F.pow(F.abs(F.col("ret")) + F.lit(eps), F.lit(alpha)))
    tot = d.groupBy(RUN).agg(F.sum("__q").alias("__sq"), F.count(F.lit(1)).alias("__n"), F.min("__q").alias("__least"))
    d = d.join(tot, RUN).withColumn("prob", F.col("__q") / F.col("__sq"))

    def importance(prob: Column) -> Column:
        return F.pow(F.col("__n") * prob, F.lit(-beta))

    # The least likely candidate has the largest weight.
    d = d.withColumn("weight", importance(F.col("prob")) / importance(F.col("__least") / F.col("__sq")))
    return d.select(*EP, "step", "seq", "prob", "weight", "__age")


def draw_replay(candidates: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Draws k candidates per run with replacement, by prob, reproducibly from ``seed``.

    Each candidate owns the interval [cum - prob, cum) of [0, 1); k seeded points
    per run are matched to intervals through buckets of width 1 / (candidates),
    an equi-join on (run, bucket), so no draw is compared with every candidate.
    """
    c = running_sums(candidates, [RUN], ["__age"], {"__cum": F.col("prob")})
    sizes = candidates.groupBy(RUN).agg(F.count(F.lit(1)).alias("__nb"))
    c = c.join(sizes, RUN).withColumns({"__lo": F.col("__cum") - F.col("prob"), "__hi": F.col("__cum")})
    nb = F.col("__nb")
    first_b = F.floor(F.col("__lo") * nb).cast("long")
    last_b = F.least(F.floor(F.col("__hi") * nb).cast("long"), nb - 1)
    c = c.withColumn("__b", F.explode(F.sequence(first_b, F.greatest(first_b, last_b))))
    runs = sizes.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    # A uniform number in [0, 1) from a hash of (seed, run, draw): the same on any cluster.
    h = F.xxhash64(F.lit(seed), F.col(RUN), F.col("draw"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    pts = runs.withColumn("u", u).withColumn("__b", F.least(F.floor(F.col("u") * nb).cast("long"), nb - 1))
    last = F.col("__age") == F.col("__nb") - 1  # its interval ends at 1 whatever the sums' rounding
    m = pts.join(c.drop("__nb"), [RUN, "__b"]).filter(
        (F.col("u") >= F.col("__lo")) & ((F.col("u") < F.col("__hi")) | last)
    )
    m = m.groupBy(RUN, "draw").agg(F.min_by(F.struct("episode_id", "step", "prob", "weight"), "__lo").alias("x"))
    return m.select(RUN, "draw", "x.episode_id", "x.step", "x.prob", "x.weight")
