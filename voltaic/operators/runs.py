"""Analysis of tariff run logs: games, episodes, learning curves and checks.

A run is one log directory in which games follow one another; its rows carry a
``seq`` (line position). Game numbering, ordinals, trailing means and running
statistics go through the blocked helpers in ``voltaic.functions.ordered``, so a
long run is processed by many tasks rather than one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import label_map
from voltaic.functions.ordered import halo_window, number_segments, ordinal, running_sums
from voltaic.functions.schemas import TARIFF_OBS_FIELDS, TARIFF_REWARD_FIELDS

RUN = "run_id"
# Order of the 11 tariff features the policy reads (not the logged field order).
TARIFF_FEATURE_ORDER = [
    "timeslot",
    "gridImbalance",
    "ownImbalanceKwh",
    "customerNetDemand",
    "wholesalePrice",
    "ownWholesalePrice",
    "cashPosition",
    "consumptionShare",
    "productionShare",
    "customerCount",
    "marketPosition",
]


def segment_games(log: DataFrame, keys: Sequence[str] = (RUN,)) -> DataFrame:
    """Numbers the games of each run: a game starts where the timeslot falls.

    Adds game_no (from 0) and game_key: 'game<N>' when the run's log has at
    least one fall, else the logged gameId.
    """
    keys = list(keys)
    seg = number_segments(log, keys, "seq", "timeslot", "game_no")
    key = F.when(F.col("falls") > 0, F.concat(F.lit("game"), F.col("game_no").cast("string")))
    return seg.withColumn("game_key", key.otherwise(F.col("gameId"))).drop("fall", "falls")


def action_counts(actions: DataFrame) -> DataFrame:
    """Rows per chosen action with its label."""
    return actions.groupBy("action").agg(F.count(F.lit(1)).alias("n")).select(
        "action", label_map("action").alias("label"), "n"
    )


def action_counts_by_game(actions_seg: DataFrame) -> DataFrame:
    """Count of each action 0..4 per run and game, zero-filled."""
    counts = actions_seg.filter(F.col("action").between(0, 4)).groupBy(RUN, "game_no", "action").agg(
        F.count(F.lit(1)).alias("n")
    )
    games = actions_seg.select(RUN, "game_no").distinct()
    grid = games.withColumn("action", F.explode(F.array(*[F.lit(a) for a in range(5)])))
    return grid.join(counts, [RUN, "game_no", "action"], "left").select(
        RUN, "game_no", "action", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def action_fractions(actions_seg: DataFrame, rewards_seg: DataFrame) -> DataFrame:
    """count(game, action) / reward rows of the game x ceil(run reward rows / run action rows)."""
    a_run = actions_seg.groupBy(RUN).agg(F.count(F.lit(1)).alias("a_rows"))
    r_run = rewards_seg.groupBy(RUN).agg(F.count(F.lit(1)).alias("r_rows"))
    ratio = a_run.join(r_run, RUN).select(RUN, F.ceil(F.col("r_rows") / F.col("a_rows")).alias("ratio"))
    r_game = rewards_seg.groupBy(RUN, "game_no").agg(F.count(F.lit(1)).alias("r_game"))
    counts = actions_seg.groupBy(RUN, "game_no", "action").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(r_game, [RUN, "game_no"])
        .join(ratio, RUN)
        .select(RUN, "game_no", "action", (F.col("n") / F.col("r_game") * F.col("ratio")).alias("fraction"))
    )


def episode_summary(rewards_seg: DataFrame) -> DataFrame:
    """Per (run, episode): row count, mean/min/max reward, first seq, first game, ordinal."""
    ep = rewards_seg.groupBy(RUN, "episode_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("reward").alias("mean_reward"),
        F.min("reward").alias("min_reward"),
        F.max("reward").alias("max_reward"),
        F.min("seq").alias("first_seq"),
        F.min_by("game_key", "seq").alias("first_game"),
    )
    ep = ordinal(ep, [RUN], "first_seq", "episode_no")
    return ep.select(
        RUN, "episode_id", "episode_no", "n", "mean_reward", "min_reward", "max_reward", "first_seq", "first_game"
    )


def episode_means(rewards: DataFrame) -> DataFrame:
    """Per (run, episode): its ordinal and mean reward, without numbering games."""
    ep = rewards.groupBy(RUN, "episode_id").agg(F.avg("reward").alias("mean_reward"), F.min("seq").alias("first_seq"))
    return ordinal(ep, [RUN], "first_seq", "episode_no")


def run_totals(actions: DataFrame, rewards: DataFrame) -> DataFrame:
    """Per run: distinct episodes, decisions, and reward rows per decision in the first episode."""
    r_ep = rewards.groupBy(RUN, "episode_id").agg(F.count(F.lit(1)).alias("r_n"))
    r_run = r_ep.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.min("episode_id").alias("first_episode"),
        F.min_by("r_n", "episode_id").alias("r_first"),
    )
    a_ep = actions.groupBy(RUN, "episode_id").agg(F.count(F.lit(1)).alias("a_n"))
    a_run = a_ep.groupBy(RUN).agg(F.sum("a_n").alias("n_decisions"))
    out = r_run.join(a_run, RUN, "full_outer")
    out = out.join(
        a_ep.withColumnRenamed("episode_id", "first_episode"), [RUN, "first_episode"], "left"
    )
    a_first = F.coalesce(F.col("a_n"), F.lit(0))
    return out.select(
        RUN,
        F.coalesce(F.col("n_episodes"), F.lit(0)).cast("long").alias("n_episodes"),
        F.coalesce(F.col("n_decisions"), F.lit(0)).cast("long").alias("n_decisions"),
        "first_episode",
        F.when(a_first > 0, F.col("r_first") / a_first).cast("double").alias("rewards_per_decision"),
    )


def reward_by_action(rewards: DataFrame) -> DataFrame:
    """Mean reward per last action over rows with no null (or NaN) column."""
    complete = rewards.dropna(how="any")
    return complete.groupBy("last_action").agg(F.avg("reward").alias("mean_reward"), F.count(F.lit(1)).alias("n"))


def final_cash(rewards_seg: DataFrame) -> DataFrame:
    """Cash on each game's last row, raw and scaled by game length over the run's longest."""
    last = rewards_seg.groupBy(RUN, "game_no").agg(
        F.max_by(F.struct("timeslot", "cashPosition"), "seq").alias("last")
    )
    last = last.select(RUN, "game_no", F.col("last.timeslot").alias("last_timeslot"), F.col("last.cashPosition").alias("final_cash"))
    longest = last.groupBy(RUN).agg(F.max("last_timeslot").alias("__max_ts"))
    return last.join(longest, RUN).select(
        RUN, "game_no", "last_timeslot", "final_cash",
        (F.col("final_cash") * F.col("last_timeslot") / F.col("__max_ts")).alias("adjusted_cash"),
    ).drop("__max_ts")


def rolling_mean(df: DataFrame, keys: Sequence[str], ord_col: str, cols: dict[str, str], n: int) -> DataFrame:
    """Trailing mean over the row and the n - 1 before it; NULL unless all n hold a value.

    ``ord_col`` is a dense 0-based ordinal. Sums start anew in every block of n
    rows, and n rows that end anywhere are the end of one block and the start of
    the next. So each row costs the same whatever n is, and a sum holds only
    values of its own n rows: large ones elsewhere take no digits from it.
    """
    block = F.floor(F.col(ord_col) / n)
    start = Window.partitionBy(*keys, block).orderBy(ord_col).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys, block).orderBy(F.desc(ord_col)).rowsBetween(Window.unboundedPreceding, -1)
    d = df.withColumns({
        **{f"__{f.__name__}_{c}": f(c).over(start) for c in cols for f in (F.sum, F.count)},
        **{f"__after_{f.__name__}_{c}": f(c).over(after) for c in cols for f in (F.sum, F.count)},
    })
    ends = [c for c in d.columns if c.startswith("__after_")]
    before = d.select(*keys, (F.col(ord_col) + n).alias(ord_col), *ends)
    d = d.drop(*ends).join(before, [*keys, ord_col], "left")

    def both(name: str) -> Column:
        return F.coalesce(f"__{name}", F.lit(0)) + F.coalesce(f"__after_{name}", F.lit(0))

    means = {out: F.when(both(f"count_{c}") == n, both(f"sum_{c}") / n) for c, out in cols.items()}
    return d.withColumns(means).select(*df.columns, *means)


def reward_rolling_mean(rewards: DataFrame, n: int = 168) -> DataFrame:
    if not 1 <= n <= 3500:
        raise ValueError("n must be within 1..3500")
    d = ordinal(rewards.select(RUN, "seq", "reward", "cashPosition"), [RUN], "seq", "__ord")
    d = rolling_mean(d, [RUN], "__ord", {"reward": "reward_mean", "cashPosition": "cash_mean"}, n)
    return d.select(RUN, "seq", "reward_mean", "cash_mean")


def learning_curve(episodes: DataFrame, n: int = 10) -> DataFrame:
    """Rolling mean of episode mean rewards over n episodes, by episode ordinal."""
    d = rolling_mean(episodes, [RUN], "episode_no", {"mean_reward": "curve"}, n)
    return d.select(RUN, "episode_no", "episode_id", "mean_reward", "curve")


def game_boundaries(rewards_seg: DataFrame, episodes: DataFrame, offset: int = 0) -> DataFrame:
    """First row of each game: its seq, row ordinal in the run and episode ordinal."""
    d = ordinal(rewards_seg.select(RUN, "seq", "game_no", "episode_id"), [RUN], "seq", "__ord")
    first = d.groupBy(RUN, "game_no").agg(F.min_by(F.struct("seq", "__ord", "episode_id"), "seq").alias("f"))
    first = first.select(RUN, "game_no", "f.seq", "f.__ord", "f.episode_id")
    out = first.join(episodes.select(RUN, "episode_id", "episode_no"), [RUN, "episode_id"], "left")
    return out.select(
        RUN, "game_no", F.col("seq").alias("first_seq"),
        (F.col("__ord") + offset).alias("first_row"),
        (F.col("episode_no") + offset).alias("first_episode_no"),
    )


def least_squares(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: n, slope, intercept and r2 of the least-squares line of y on x.

    Slope and intercept are NULL when x is constant; r2 also when y is.
    """
    d = df.filter(F.col(y).isNotNull() & ~F.isnan(F.col(y)) & F.col(x).isNotNull())
    g = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.avg(F.col(x).cast("double")).alias("mx"),
        F.avg(F.col(y)).alias("my"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r2 = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return g.select(
        *keys, "n", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2")
    )


def reward_trend(rewards: DataFrame, by: str = "row") -> DataFrame:
    """Least-squares trend of reward per run, against row, episode or game ordinal."""
    if by == "row":
        d = ordinal(rewards.select(RUN, "seq", "reward"), [RUN], "seq", "x")
        return least_squares(d, [RUN], "x", "reward")
    if by == "episode":
        return least_squares(episode_means(rewards), [RUN], "episode_no", "mean_reward")
    if by == "game":
        g = segment_games(rewards).groupBy(RUN, "game_no").agg(F.avg("reward").alias("mean_reward"))
        return least_squares(g, [RUN], "game_no", "mean_reward")
    raise ValueError("by must be 'row', 'episode' or 'game'")


# Numeric reward-log columns in table order; timeslot and seq are left out.
REWARD_CORR_COLUMNS = [
    *TARIFF_REWARD_FIELDS,
    "gridImbalance", "ownImbalanceKwh", "customerCount", "customerNetDemand", "marketPosition",
    "wholesalePrice", "ownWholesalePrice", "cashPosition", "consumptionShare", "productionShare",
    "last_action",
]


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair (col_a after col_b).

    Each row is turned into one (pair, y, x) row per pair where both values are
    present, and one grouped aggregate (partial on every task) gives the
    moments of all pairs: a few small aggregation buffers per pair instead of
    one very wide aggregate. corr is NULL when either side is constant or fewer
    than two rows remain.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    cells = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("y"), F.col(b).alias("x"))
        for a, b in pairs
    ])
    long = d.select(F.inline(cells)).filter(F.col("y").isNotNull() & F.col("x").isNotNull())
    g = long.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    # Pairs with no complete row still get a row (n = 0).
    every = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    out = every.join(g, ["col_a", "col_b"], "left")
    return out.select("col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), corr.alias("corr"))


def reward_correlations(rewards: DataFrame, components: bool = True) -> DataFrame:
    cols = REWARD_CORR_COLUMNS if components else [c for c in REWARD_CORR_COLUMNS if c not in TARIFF_REWARD_FIELDS[1:]]
    return pairwise_correlations(rewards, cols)


def from_game(rewards_seg: DataFrame, run_id: str | None, game_no: int) -> DataFrame:
    """The run's rows from the given game onward, renumbered from 0.

    With ``run_id`` None every run is cut at its own game ``game_no``.
    """
    d = rewards_seg if run_id is None else rewards_seg.filter(F.col(RUN) == run_id)
    start = d.filter(F.col("game_no") == game_no).groupBy(RUN).agg(F.min("seq").alias("__start"))
    d = d.join(start, RUN).filter(F.col("seq") >= F.col("__start"))
    d = ordinal(d, [RUN], "seq", "new_seq")
    return d.select(RUN, "seq", "new_seq", (F.col("game_no") - game_no).alias("new_game_no"), "reward")


def tariff_features(actions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 11-value feature vector of each decision, NULL if any value is missing, next to its key, action and ``keep``."""
    vals = [F.col(c).cast("double") for c in TARIFF_FEATURE_ORDER]
    ok = F.lit(True)
    for v in vals:
        ok = ok & v.isNotNull() & ~F.isnan(v)
    return actions.select(RUN, "seq", F.when(ok, F.array(*vals)).alias("features"), *[
        c for c in actions.columns if c in ("episode_id", "timeslot", "action", *keep)
    ])


# Prior of the running reward variance: count, mean and variance.
PRIOR_COUNT, PRIOR_MEAN, PRIOR_VAR = 1e-4, 0.0, 1.0
VAR_EPS = 1e-8


def normalize_rewards(rewards: DataFrame) -> DataFrame:
    """reward / sqrt(var + 1e-8), var of the prior merged with all rewards of the
    run's episodes up to and including this one (not centred)."""
    batch = rewards.groupBy(RUN, "episode_id").agg(
        F.count("reward").alias("bn"), F.sum("reward").alias("bs"), F.sum(F.col("reward") * F.col("reward")).alias("bss"),
        F.min("seq").alias("first_seq"),
    )
    cum = running_sums(batch, [RUN], "first_seq", {
        "episodes": F.lit(1).cast("long"), "cn": F.col("bn"), "cs": F.col("bs"), "css": F.col("bss"),
    })
    c = F.lit(PRIOR_COUNT)
    n_tot = c + F.col("cn")
    mean = (c * PRIOR_MEAN + F.col("cs")) / n_tot
    dev = F.col("css") - 2 * mean * F.col("cs") + F.col("cn") * mean * mean
    prior = c * (PRIOR_VAR + (PRIOR_MEAN - mean) * (PRIOR_MEAN - mean))
    cum = cum.select(RUN, "episode_id", (F.col("episodes") - 1).alias("episode_no"), ((prior + dev) / n_tot).alias("var"))
    out = rewards.select(RUN, "seq", "episode_id", "reward").join(cum, [RUN, "episode_id"])
    return out.select(
        RUN, "seq", "episode_no", "reward", "var", (F.col("reward") / F.sqrt(F.col("var") + VAR_EPS)).alias("normalized")
    )


def running_standardize(features: DataFrame) -> DataFrame:
    """Z-scores each feature position against the run's values so far (sample std).

    Values are centred on the run mean before summing squares, and a running
    min/max detects constant prefixes exactly, so z is 0 there.
    """
    d = features.filter(F.col("features").isNotNull()).select(RUN, "seq", "features")
    k = len(TARIFF_FEATURE_ORDER)
    centre = d.groupBy(RUN).agg(*[F.avg(F.col("features")[j]).alias(f"__c{j}") for j in range(k)])
    d = d.join(centre, RUN)
    y = {j: F.col("features")[j] - F.col(f"__c{j}") for j in range(k)}
    sums = {"__n": F.lit(1)}
    sums.update({f"__s{j}": y[j] for j in range(k)})
    sums.update({f"__q{j}": y[j] * y[j] for j in range(k)})
    d = running_sums(
        d, [RUN], "seq", sums,
        mins={f"__lo{j}": F.col("features")[j] for j in range(k)},
        maxs={f"__hi{j}": F.col("features")[j] for j in range(k)},
    )
    n = F.col("__n")
    zs = []
    for j in range(k):
        s, q = F.col(f"__s{j}"), F.col(f"__q{j}")
        mean = F.col(f"__c{j}") + s / n
        var = F.greatest((q - s * s / n) / (n - 1), F.lit(0.0))
        std = F.sqrt(var)
        const = (n < 2) | (F.col(f"__lo{j}") == F.col(f"__hi{j}")) | (std == 0)
        zs.append(F.when(const, F.lit(0.0)).otherwise((F.col("features")[j] - mean) / std))
    return d.select(RUN, "seq", F.array(*zs).alias("z"))


def chronological_split(df: DataFrame, keys: Sequence[str] = (RUN,), order: str = "seq") -> DataFrame:
    """Labels rows train/validation/test: the last ceil(n/4) are test, and the last
    ceil(m/4) of the m before them validation."""
    keys = list(keys)
    d = ordinal(df, keys, order, "__ord")
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    d = d.join(sizes, keys)
    n = F.col("__n")
    m = n - F.ceil(n / 4)
    part = F.when(F.col("__ord") >= m, "test").when(F.col("__ord") >= m - F.ceil(m / 4), "validation").otherwise("train")
    return d.withColumn("part", part).drop("__ord", "__n")


def split_sizes(n: int) -> tuple[int, int, int]:
    """(train, validation, test) sizes of chronological_split for n rows."""
    test = math.ceil(n / 4)
    m = n - test
    val = math.ceil(m / 4)
    return m - val, val, test


# Validation rules of tariff observations: (reason, violated condition).
def tariff_row_problems(log_kind: str) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    for name, _ in TARIFF_OBS_FIELDS:
        c = F.col(name)
        missing = c.isNull() | (F.isnan(c) if name not in ("gameId",) else F.lit(False))
        rules.append((f"{name} is missing", missing))
    ts = F.col("timeslot")
    rules += [
        ("timeslot outside 360..4000", ~ts.between(360, 4000)),
        ("wholesalePrice outside 0..1000", ~F.col("wholesalePrice").between(0, 1000)),
        ("ownWholesalePrice outside 0..1000", ~F.col("ownWholesalePrice").between(0, 1000)),
        ("consumptionShare outside 0..1", ~F.col("consumptionShare").between(0, 1)),
        ("productionShare outside 0..1", ~F.col("productionShare").between(0, 1)),
        ("customerCount outside 0..1000000", ~F.col("customerCount").between(0, 1_000_000)),
        ("marketPosition outside 0..3", ~F.col("marketPosition").between(0, 3)),
    ]
    if log_kind == "action":
        rules.append(("action outside 0..4", ~F.col("action").between(0, 4)))
    else:
        rules.append(("last_action outside 0..4", F.col("last_action").isNotNull() & ~F.col("last_action").between(0, 4)))
    return rules


def check_tariff_rows(log: DataFrame, log_kind: str) -> DataFrame:
    """Adds reasons (one entry per broken rule) and valid (no reason)."""
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(r)) for r, cond in tariff_row_problems(log_kind)]))
    return log.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
