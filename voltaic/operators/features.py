"""Policy and forecaster feature vectors.

- ``horizon_features``: per observation and horizon h, the 137-value vector the
  wholesale policy reads, and the 505-value full form in which the 16
  single-element entries become whole 24-vectors.
- ``forecast_features``: the 338-value per-observation vector for demand forecasting.

Vectors are assembled with ``concat`` of array expressions inside one
projection; a horizon fan-out is one generator per observation row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.operators import observations as obsops
from voltaic.operators.trading import bid_history
from voltaic.operators.wholesale import RUN, number_games
from voltaic.session import stage_table
from voltaic.sources.wholesale import migrate_observation, with_observation

HORIZONS = 24
# Canonical observation vectors, in feature order, and their wholesale-log JSON names.
PER_HORIZON = [
    ("grid_imbalance", "p_grid_imbalance"),
    ("prosumption", "p_customer_prosumption"),
    ("price", "p_wholesale_price"),
    ("cloud", "p_cloud_cover"),
    ("temperature", "p_temperature"),
    ("wind", "p_wind_speed"),
    ("order_price", "cleared_orders_price"),
    ("order_energy", "cleared_orders_energy"),
    ("trade_price", "cleared_trade_price"),
    ("trade_energy", "cleared_trade_energy"),
]
NEXT_HORIZON = [
    ("asks_mwh", "unclearedOrdersMWhAsks"),
    ("bids_mwh", "unclearedOrdersMWhBids"),
    ("ask_price", "weigthedAvgPriceAsks"),
    ("bid_price", "weigthedAvgPriceBids"),
]
OTHER = [
    ("total_prosumption", "total_prosumption"),
    ("position", "market_position"),
    ("shares", "percentageSubs"),
    ("group_prosumption", "prosumptionPerGroup"),
    ("needed", "needed_mWh"),
    ("hour", "hour_of_day"),
    ("weekday", "day_of_week"),
    ("customer_count", "customer_count"),
    ("customer_change", "customer_change"),
]
WEATHER = ["cloud", "temperature", "wind"]


def _one(c: Column) -> Column:
    return F.array(c.cast("double"))


def _at(name: str, i: Column) -> Column:
    return _one(F.get(F.col(name), i))


def _next(name: str, h: Column) -> Column:
    """Element h + 1, or 0 at the last horizon."""
    return _one(F.when(h < HORIZONS - 1, F.get(F.col(name), h + 1)).otherwise(F.lit(0.0)))


def _whole(name: str) -> Column:
    return F.col(name).cast("array<double>")


def horizon_vector(h: Column, full: bool = False) -> Column:
    """The 137-value (or 505-value full) vector of horizon ``h`` from canonical columns
    plus ``timeslot`` and ``history`` (24 values)."""
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(HORIZONS - 1)), lambda k: F.when(k == h, 1.0).otherwise(0.0))
    parts = [(_whole(n) if full else _at(n, h)) for n, _ in PER_HORIZON]
    parts += [
        _one(F.col("total_prosumption")),
        _whole("position") if full else _next("position", h),
        _whole("shares"),
        _whole("group_prosumption"),
        _whole("needed") if full else _at("needed", h),
        _whole("hour"),
        _whole("weekday"),
        _one(F.col("timeslot")),
        one_hot,
        _whole("history"),
    ]
    parts += [(_whole(n) if full else _next(n, h)) for n, _ in NEXT_HORIZON]
    return F.concat(*parts)


def log_observations(log: DataFrame) -> DataFrame:
    """Parsed, migrated wholesale-log observations under canonical names, with
    games numbered and short weather vectors repaired to 24 zeros (written once
    to the shared folder)."""
    d = with_observation(log.select(RUN, "seq", "observation"))
    migrated, _ = migrate_observation("obs")
    d = d.withColumn("obs", migrated).filter("parsed")
    names = PER_HORIZON + NEXT_HORIZON + OTHER
    zeros = F.array_repeat(F.lit(0.0), HORIZONS)
    cols = {}
    for canon, raw in names:
        c = F.col(f"obs.{raw}")
        if canon in WEATHER:
            c = F.when(F.coalesce(F.size(c) == HORIZONS, F.lit(False)), c).otherwise(zeros)
        cols[canon] = c
    d = d.select(RUN, "seq", F.col("obs.timeslot").alias("timeslot"), *[c.alias(n) for n, c in cols.items()])
    # Parsed once and written to the shared folder: later steps (game numbering,
    # scaling statistics, feature vectors) read typed columns, not the JSON text.
    d = stage_table(d, "observations")
    games = number_games(d.select(RUN, "seq", "timeslot")).select(RUN, "seq", "game_no")
    return d.join(games, [RUN, "seq"])


def spread_horizons(obs: DataFrame, history: DataFrame) -> DataFrame:
    """One row per observation and horizon ``h`` with its bid ``history`` (24 zeros where there is none).

    The histories of a slot are gathered first, so each wide observation goes
    through the join once and is copied per horizon only afterwards."""
    keys = [RUN, "game_no", "timeslot"]
    by_slot = history.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("h", "history"))).alias("__past"))
    d = obs.join(by_slot, keys, "left").withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(HORIZONS - 1))))
    past = F.coalesce(F.try_element_at("__past", F.col("h")), F.array_repeat(F.lit(0.0), HORIZONS))
    return d.withColumn("history", past).drop("__past")


def horizon_features(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per observation and horizon: ``features`` (137 values), ``features_full``
    (505 values) and ``valid`` (both have those lengths, i.e. no vector of the
    observation had a wrong length).

    Rows come from the wholesale log (with ``run_id``, ``seq`` and ``game_no``)
    and from the message stream (with ``game_id``). The log's bid history is
    rebuilt from its bids (see ``bid_history``); messages have 24 zeros."""
    h = F.col("h")
    vectors = [horizon_vector(h).alias("features"), horizon_vector(h, full=True).alias("features_full")]
    logged = spread_horizons(log_observations(log), bid_history(log)).select(
        RUN, "seq", "game_no", F.lit(None).cast("string").alias("game_id"), "timeslot", "h", *vectors)
    received = message_horizons(messages).select("game_id", "timeslot", "h", *vectors)
    d = logged.unionByName(received, allowMissingColumns=True)
    # A vector of the wrong length anywhere in the observation shows in the full form.
    valid = (F.size("features") == 137) & (F.size("features_full") == 505)
    return d.withColumn("valid", F.coalesce(valid, F.lit(False)))


MESSAGE_MARKET = ["cleared_orders_price", "cleared_orders_energy", "cleared_trade_price", "cleared_trade_energy",
                  "market_position", "needed_mwh", "uncleared_asks_mwh", "uncleared_bids_mwh", "avg_ask_price",
                  "avg_bid_price"]


def message_observations(messages: DataFrame, change_lag: int = 24) -> DataFrame:
    """Observations assembled from the message stream with all ten market-state
    vectors, under canonical names, plus the customer change over ``change_lag``
    observations of the same game (0 before that)."""
    obs = obsops.assemble_observations(messages, MESSAGE_MARKET)
    w = Window.partitionBy("game_id").orderBy("timeslot")
    prev = F.lag("customer_count", change_lag).over(w)
    change = F.when(prev.isNull() & (F.row_number().over(w) <= change_lag), F.lit(0.0)).otherwise(
        (F.col("customer_count") - prev).cast("double"))
    return obs.select(
        "game_id", "timeslot", "episode_id", "customer_count", change.alias("customer_change"), "total_prosumption",
        "grid_imbalance", F.col("prosumption_forecast").alias("prosumption"), "price", "cloud", "temperature", "wind",
        F.col("cleared_orders_price").alias("order_price"), F.col("cleared_orders_energy").alias("order_energy"),
        F.col("cleared_trade_price").alias("trade_price"), F.col("cleared_trade_energy").alias("trade_energy"),
        F.col("market_position").alias("position"), F.col("needed_mwh").alias("needed"), "shares",
        "group_prosumption", "hour", "weekday", F.col("uncleared_asks_mwh").alias("asks_mwh"),
        F.col("uncleared_bids_mwh").alias("bids_mwh"), F.col("avg_ask_price").alias("ask_price"),
        F.col("avg_bid_price").alias("bid_price"),
    )


def message_horizons(messages: DataFrame) -> DataFrame:
    """One row per horizon of every observation assembled from the message
    stream. Messages carry no bids, so the bid history is 24 zeros."""
    obs = message_observations(messages).withColumn("history", F.array_repeat(F.lit(0.0), HORIZONS))
    return obs.withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(HORIZONS - 1))))


def message_horizon_features(messages: DataFrame) -> DataFrame:
    """The 137-value horizon vectors of the message stream's observations."""
    return message_horizons(messages).select("game_id", "timeslot", "h", horizon_vector(F.col("h")).alias("features"))


def _fixed(name: str, n: int) -> Column:
    """Elements 0..n-1 of a vector; missing elements are NULL and extra ones dropped."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.get(F.col(name), i).cast("double"))


# Vectors of the forecasting layout after the ten per-horizon ones, with their lengths.
FORECAST_TAIL = [("position", 24), ("shares", 20), ("group_prosumption", 20), ("hour", 24), ("weekday", 7)]


def forecast_vector() -> Column:
    """338 values: ten vectors whole, customer count, change and total
    prosumption, position, group shares and prosumption, hour and weekday.

    Every vector is read at fixed positions, so the layout is always 338 long;
    ``forecast_lengths_ok`` tells whether the inputs had the expected lengths."""
    parts = [_fixed(n, HORIZONS) for n, _ in PER_HORIZON]
    parts += [_one(F.col("customer_count")), _one(F.col("customer_change")), _one(F.col("total_prosumption"))]
    parts += [_fixed(n, k) for n, k in FORECAST_TAIL]
    return F.concat(*parts)


def forecast_lengths_ok() -> Column:
    ok = F.lit(True)
    for n, k in [(n, HORIZONS) for n, _ in PER_HORIZON] + FORECAST_TAIL:
        ok = ok & F.coalesce(F.size(n) == k, F.lit(False))
    return ok


def forecast_features(messages: DataFrame) -> DataFrame:
    """Per (game_id, timeslot) observation from the message stream: the 338-value
    forecasting vector, its length, and ``valid`` when every input vector had
    its expected length (a short forecast message leaves NULL elements)."""
    obs = message_observations(messages)
    d = obs.select("game_id", "timeslot", forecast_vector().alias("features"), forecast_lengths_ok().alias("valid"))
    return d.select("game_id", "timeslot", "features", F.size("features").alias("n_features"), "valid")
