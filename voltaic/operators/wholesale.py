"""Analysis of wholesale run logs: games, customer counts, scaling and feature statistics.

Each log row is one trading step. The JSON observation is parsed once and only
the fields a job needs are carried forward, so the wide rows (several kB each)
are never shuffled when a narrow projection will do. Ordered work within a run
or a game goes through the blocked helpers in ``voltaic.functions.ordered``.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.ordered import halo_window, number_segments, ordinal, slice_rows
from voltaic.functions.schemas import OBS_SCALARS, OBS_VECTORS
from voltaic.session import stage_table
from voltaic.sources.wholesale import migrate_observation, with_observation

RUN = "run_id"
# Reward measures of a wholesale log row.
REWARD_MEASURES = ["reward", "balancing_reward", "wholesale_reward", "tariff_reward", "shaped_return", "sum_mWh"]
# 24-long vectors that must be whole for a row to be valid; the weather vectors
# are repaired later and may have any length.
WEATHER_VECTORS = ["p_cloud_cover", "p_temperature", "p_wind_speed"]


def parsed_log(log: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """The log with ``parsed`` and ``timeslot``, ``gameId`` and the named
    observation fields as top-level columns; ``obs`` is dropped unless asked for."""
    d = with_observation(log)
    cols = {"timeslot": F.col("obs.timeslot"), "gameId": F.col("obs.gameId")}
    cols.update({f: F.col(f"obs.{f}") for f in fields})
    d = d.withColumns(cols)
    return d if "obs" in fields else d.drop("obs", "observation")


def number_games(steps: DataFrame) -> DataFrame:
    """Adds ``game_no`` per run: a new game starts where the timeslot falls.

    Rows with no timeslot (observation not parsed) are left out. The steps are
    written once to the shared folder first: the numbering reads its input
    along several branches, and each would otherwise re-scan and re-parse the log.
    """
    staged = stage_table(steps.filter(F.col("timeslot").isNotNull()), "steps")
    return number_segments(staged, [RUN], "seq", "timeslot", "game_no").drop("fall", "falls")


def lagged_within_game(steps: DataFrame, value: str, lag: int, out: str) -> DataFrame:
    """Adds ``out``, the value ``lag`` rows earlier in the same run and game, and
    ``__has_prev`` (false when there is no such row)."""
    keys = [RUN, "game_no"]
    d = ordinal(steps, keys, "seq", "__gord")
    d = halo_window(d, keys, "__gord", lag, lambda w: {out: F.lag(value, lag).over(w)})
    return d.withColumn("__has_prev", F.col("__gord") >= F.lit(lag)).drop("__gord")


def customer_change(log: DataFrame, lag: int = 24, warmup: str = "zero") -> DataFrame:
    """Customer count minus its value ``lag`` rows earlier in the same game.

    Without an earlier row the change is 0 (``warmup='zero'``) or the count
    itself (``warmup='count'``).
    """
    if warmup not in ("zero", "count"):
        raise ValueError("warmup must be 'zero' or 'count'")
    steps = parsed_log(log.select(RUN, "seq", "observation"), ["customer_count"]).filter("parsed")
    d = number_games(steps.select(RUN, "seq", "timeslot", "customer_count"))
    d = lagged_within_game(d, "customer_count", lag, "__prev")
    cc = F.col("customer_count")
    first = F.lit(0.0) if warmup == "zero" else cc
    change = F.when(cc.isNull(), F.lit(None)).when(F.col("__has_prev"), cc - F.col("__prev")).otherwise(first)
    return d.select(RUN, "seq", "game_no", cc.alias("customer_count"), change.cast("double").alias("customer_change"))


def customer_jumps(log: DataFrame, threshold: float = 8000.0) -> DataFrame:
    """Rows whose customer count moved by more than ``threshold`` since the previous row of the game."""
    steps = parsed_log(log.select(RUN, "seq", "observation"), ["customer_count"]).filter("parsed")
    d = number_games(steps.select(RUN, "seq", "timeslot", "customer_count"))
    d = lagged_within_game(d, "customer_count", 1, "__prev")
    change = F.col("customer_count") - F.col("__prev")
    return d.filter(F.col("__has_prev") & (F.abs(change) > F.lit(threshold))).select(
        RUN, "seq", "timeslot", "customer_count", change.alias("change")
    )


def reward_outliers(log: DataFrame, below: float = -0.3) -> DataFrame:
    """Log rows whose total reward is strictly below ``below``."""
    rows = log.filter(F.col("reward") < F.lit(below))
    d = parsed_log(rows.select(RUN, "seq", "observation", *REWARD_MEASURES[:4]))
    ts = F.when(F.col("parsed"), F.col("timeslot"))
    return d.select(RUN, "seq", ts.alias("timeslot"), *REWARD_MEASURES[:4])


def game_means(log: DataFrame) -> DataFrame:
    """Mean of each reward measure and of customer count and total prosumption per game."""
    fields = ["customer_count", "total_prosumption"]
    steps = parsed_log(log.select(RUN, "seq", "observation", *REWARD_MEASURES), fields).filter("parsed")
    d = number_games(steps.select(RUN, "seq", "timeslot", *REWARD_MEASURES, *fields))
    return d.groupBy(RUN, "game_no").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in REWARD_MEASURES + fields]
    )


def min_max_scale(log: DataFrame, cols: Sequence[str] = ("reward", "balancing_reward", "wholesale_reward",
                                                          "tariff_reward", "sum_mWh")) -> DataFrame:
    """(x - min) / (max - min) over each run; NULL for a constant column.

    The per-run extremes are one small row per run, joined back (broadcast at
    run time when small), so no window holds a whole run.
    """
    cols = list(cols)
    ext = log.groupBy(RUN).agg(*[F.min(c).alias(f"__min_{c}") for c in cols],
                                *[F.max(c).alias(f"__max_{c}") for c in cols])
    d = log.select(RUN, "seq", *cols).join(ext, RUN)
    scaled = [
        F.try_divide(F.col(c) - F.col(f"__min_{c}"), F.col(f"__max_{c}") - F.col(f"__min_{c}")).alias(f"{c}_scaled")
        for c in cols
    ]
    return d.select(RUN, "seq", *scaled)


def range_max(log: DataFrame, column: str = "reward", lo: int = 0, hi: int = 168) -> DataFrame:
    """Per run: rows whose 0-based ordinal by seq lies in [lo, hi), and their largest ``column`` value."""
    d = ordinal(log.select(RUN, "seq", column), [RUN], "seq", "__ord")
    inside = (F.col("__ord") >= F.lit(lo)) & (F.col("__ord") < F.lit(hi))
    return d.groupBy(RUN).agg(
        F.count(F.when(inside, F.lit(1))).alias("n"),
        F.max(F.when(inside, F.col(column))).cast("double").alias("max_value"),
    )


def _long_values(d: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(keep..., field, pos, value): every element of every observation vector
    and every present scalar (pos NULL) of the parsed rows of ``d``.

    Built with generators (one row per field, then one per element) rather than
    per-element lambdas, which Spark evaluates outside its generated code.
    """
    obs = F.col("obs")
    per_field = F.array(*[F.struct(F.lit(n).alias("field"), obs[n].alias("arr")) for n in OBS_VECTORS])
    vectors = d.select(*keep, F.inline(per_field)).select(
        *keep, "field", F.posexplode("arr").alias("pos", "value")
    ).withColumn("pos", F.col("pos").cast("int"))
    present = _raw_scalars_present()
    scalars = F.array(*[
        F.when(present[n], F.struct(F.lit(n).alias("field"), obs[n].alias("value"))) for n in OBS_SCALARS
    ])
    singles = d.select(*keep, F.inline(F.filter(scalars, lambda x: x.isNotNull()))).select(
        *keep, "field", F.lit(None).cast("int").alias("pos"), "value"
    )
    return vectors.unionByName(singles)


def _raw_scalars_present(col: str = "observation") -> dict[str, Column]:
    """Whether each scalar key is present in the raw JSON (a NaN value counts as
    present). The observation has no nested objects, so a key test on the text
    is exact; Spark's strict key listing rejects documents holding NaN."""
    return {n: F.col(col).rlike(f'"{n}"\\s*:') for n in OBS_SCALARS}


def observation_values(log: DataFrame) -> DataFrame:
    """Every element of every observation vector (and each scalar) as a long row.

    Generators per log row, inside the scan's stage: no shuffle.
    """
    d = with_observation(log.select(RUN, "seq", "observation")).filter("parsed")
    return _long_values(d, [RUN, "seq"])


def logged_series(log: DataFrame, families: Sequence[str] = ("market_position", "p_customer_prosumption"),
                  tail: int = 50, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Column families over a stretch of each run's log, as long rows to chart.

    A family is every observation feature (field, or field_position) and reward
    measure whose name starts with its prefix. The stretch is the last ``tail``
    rows, or the half-open range from ``start`` to ``stop`` of ``ordinal``,
    which numbers all rows of a run from 0.
    """
    ranged = start is not None or stop is not None
    part = slice_rows(log.select(RUN, "seq", "observation", *REWARD_MEASURES), [RUN], "seq", start, stop, None if ranged else tail)
    part = with_observation(part.withColumnRenamed("ord", "ordinal"))
    place = F.when(F.col("pos").isNull(), F.col("field")).otherwise(F.concat_ws("_", "field", F.col("pos").cast("string")))
    observed = _long_values(part.filter("parsed"), [RUN, "ordinal"]).select(RUN, "ordinal", place.alias("series"), "value")
    measures = F.array(*[F.struct(F.lit(m).alias("series"), F.col(m).alias("value")) for m in REWARD_MEASURES])
    wanted = F.lit(False)
    for prefix in families:
        wanted = wanted | F.startswith(F.col("series"), F.lit(prefix))
    return observed.unionByName(part.select(RUN, "ordinal", F.inline(measures))).filter(wanted)


def feature_stats(values: DataFrame) -> DataFrame:
    """Count, mean and sample std per (field, pos) and pooled per field (pos NULL).

    One rollup over the long values: partial aggregation on every task, then one
    small shuffle of (field, pos) groups. For scalars the per-position and
    pooled rows coincide, so only the pooled one is kept.
    """
    v = values.filter(F.col("value").isNotNull())
    agg = v.rollup("field", "pos").agg(
        F.grouping_id().alias("__g"),
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    # grouping_id: 0 = (field, pos), 1 = field pooled, 3 = grand total.
    keep = ((F.col("__g") == 0) & F.col("pos").isNotNull()) | (F.col("__g") == 1)
    std = F.when(F.col("n") >= 2, F.col("std"))
    return agg.filter(keep).select("field", "pos", "n", "mean", std.alias("std"))


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson's r over rows where both are non-null; NULL when either is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def rank_correlations(log: DataFrame, below: float | None = None) -> DataFrame:
    """Each observation feature's and reward measure's correlation with the step reward.

    Features are generated per row next to the row's reward, so pairing needs no
    join; one grouped aggregate (partial on every task) gives the moments.
    The ranking sorts only the final per-feature rows, one per feature.
    """
    rows = log if below is None else log.filter(F.col("reward") < F.lit(below))
    d = with_observation(rows.select(RUN, "seq", "observation", *REWARD_MEASURES))
    d = d.withColumn("__y", F.col("reward"))
    obs_long = _long_values(d.filter("parsed"), ["__y"]).select(
        "__y",
        F.when(F.col("pos").isNull(), F.col("field"))
        .otherwise(F.concat(F.col("field"), F.lit("_"), F.col("pos").cast("string"))).alias("feature"),
        "value",
    )
    measures = F.array(*[
        F.struct(F.lit(m).alias("feature"), F.col(m).alias("value")) for m in REWARD_MEASURES[1:]
    ])
    long = obs_long.unionByName(d.select("__y", F.inline(measures)))
    agg = long.groupBy("feature").agg(
        F.regr_count("__y", "value").alias("n"), pearson("__y", "value").alias("corr")
    )
    # One row per feature: a global ordering of a few hundred rows.
    w = F.row_number().over(Window.orderBy(F.asc_nulls_last("corr"), "feature"))
    return agg.select("feature", "n", "corr", w.cast("int").alias("rank"))


def forecast_residuals(log: DataFrame, h: int = 0) -> DataFrame:
    """Gaps between prosumption forecast (kWh), traded balance and position (MWh)."""
    d = parsed_log(log.select(RUN, "seq", "observation", "sum_mWh"),
                   ["p_customer_prosumption", "market_position"]).filter("parsed")
    f = F.col("p_customer_prosumption")
    f_h = F.get(f, F.lit(h)) / F.lit(1000.0)
    f_0 = F.get(f, F.lit(0)) / F.lit(1000.0)
    m_0 = F.get(F.col("market_position"), F.lit(0))
    return d.select(
        RUN,
        "seq",
        (F.col("sum_mWh") + f_h).alias("residual_h"),
        (F.abs(F.col("sum_mWh")) + f_0).alias("residual_abs"),
        (-F.abs(F.abs(f_0) - m_0)).alias("position_gap"),
    )


def vector_lengths_ok(obs: Column) -> Column:
    """True when every 24-vector but the weather ones has 24 elements and both
    group vectors have 20. A missing vector fails the check; the weekday
    one-hot is not checked."""
    ok = F.lit(True)
    for name in OBS_VECTORS:
        if name in WEATHER_VECTORS or name == "day_of_week":
            continue
        want = 20 if name in ("percentageSubs", "prosumptionPerGroup") else 24
        ok = ok & F.coalesce(F.size(obs[name]) == F.lit(want), F.lit(False))
    return ok


def ingest_rows(log: DataFrame) -> DataFrame:
    """The log parsed, migrated and checked, with games numbered.

    The parsed rows are written once. Games are numbered on their narrow columns
    (run_id, seq, timeslot) and joined back on the row key, so the wide rows pass
    through one shuffle only.
    """
    d = with_observation(log).drop("observation")
    migrated, filled = migrate_observation("obs")
    d = d.withColumns({"obs": migrated, "migrated": F.col("parsed") & filled})
    valid = F.col("parsed") & vector_lengths_ok(F.col("obs"))
    n_bids = F.coalesce(F.size(F.filter(F.split("last_action", ";"), lambda t: F.trim(t).try_cast("double").isNotNull())), F.lit(0))
    d = d.withColumns({
        "gameId": F.col("obs.gameId"),
        "timeslot": F.col("obs.timeslot"),
        "valid": valid,
        "n_bids": n_bids.cast("int"),
    })
    d = stage_table(d, "parsed-log")
    games = number_games(d.select(RUN, "seq", "timeslot")).select(RUN, "seq", "game_no")
    return d.join(games, [RUN, "seq"], "left")


def analysis_table(log: DataFrame) -> DataFrame:
    """One wide row per log step: game number and key, rewards, the 24 bids as
    energy_1..24 and price_1..24, and every observation vector flattened to
    ``<name>_<i>`` columns next to the scalars. ``complete`` is false where a
    vector has missing or surplus elements, so that its columns are not all of it.

    The parsed rows are written once. Games are numbered on their narrow columns
    and joined back on the row key; the flattening is the last step, so nothing
    upstream carries 500 columns.
    """
    from voltaic.operators.bids import HORIZONS, bid_numbers

    d = with_observation(log).drop("observation")
    migrated, _ = migrate_observation("obs")
    d = stage_table(d.withColumn("obs", migrated).filter("parsed"), "parsed-log")
    games = number_games(d.select(RUN, "seq", F.col("obs.timeslot").alias("timeslot"))).select(RUN, "seq", "game_no")
    d = d.join(games, [RUN, "seq"])
    falls = games.groupBy(RUN).agg(F.max("game_no").alias("__last_game"))
    d = d.join(falls, RUN)
    key = F.when(F.col("__last_game") > 0, F.concat(F.lit("game"), F.col("game_no").cast("string"))).otherwise(
        F.col("obs.gameId")
    )
    nums = bid_numbers("last_action")
    bid_cols = [F.get(nums, F.lit(2 * h)).alias(f"energy_{h + 1}") for h in range(HORIZONS)]
    bid_cols += [F.get(nums, F.lit(2 * h + 1)).alias(f"price_{h + 1}") for h in range(HORIZONS)]
    lengths = {n: (20 if n in ("percentageSubs", "prosumptionPerGroup") else 7 if n == "day_of_week" else 24)
               for n in OBS_VECTORS}
    obs_cols = [F.col(f"obs.{n}").alias(n) for n in OBS_SCALARS]
    for n, k in lengths.items():
        obs_cols += [F.get(F.col(f"obs.{n}"), F.lit(i)).alias(f"{n}_{i}") for i in range(k)]
    complete = functools.reduce(Column.__and__, [F.coalesce(F.size(f"obs.{n}") == k, F.lit(False)) for n, k in lengths.items()])
    return d.select(
        RUN, "seq", "episode_id", "game_no", key.alias("game_key"), F.col("obs.timeslot").alias("timeslot"), complete.alias("complete"),
        *REWARD_MEASURES, *bid_cols, *obs_cols,
    )
