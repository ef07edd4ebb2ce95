"""Declared schemas of the input tables, the logged observations and the messages."""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()
ARR = T.ArrayType(T.DoubleType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Fields of a tariff observation, in the order the logs hold them.
TARIFF_OBS_FIELDS: list[tuple[str, T.DataType]] = [
    ("gameId", S),
    ("timeslot", L),
    ("gridImbalance", D),
    ("ownImbalanceKwh", D),
    ("customerCount", L),
    ("customerNetDemand", D),
    ("marketPosition", I),
    ("wholesalePrice", D),
    ("ownWholesalePrice", D),
    ("cashPosition", D),
    ("consumptionShare", D),
    ("productionShare", D),
]
TARIFF_OBS = _struct(*TARIFF_OBS_FIELDS)

# Reward components of a tariff reward row, in log order.
TARIFF_REWARD_FIELDS = [
    "reward",
    "consumption_profit",
    "action_penalty",
    "consumption_fees",
    "balancing_costs",
    "capacity_costs",
    "wholesale_costs",
]

TABLES: dict[str, T.StructType] = {
    "tariff_transactions": _struct(
        ("game_id", S), ("timeslot", L), ("broker", S), ("power_type", S), ("tx_type", S),
        ("customer", S), ("charge", D), ("kwh", D),
    ),
    "market_share_reports": _struct(
        ("game_id", S), ("timeslot", L), ("broker", S), ("power_type", S), ("subscriptions", L),
    ),
    "balancing_transactions": _struct(
        ("game_id", S), ("timeslot", L), ("broker", S), ("kwh", D), ("charge", D),
    ),
    "game_file_lines": _struct(("file_path", S), ("line_no", L), ("line", S)),
    "tariff_action_log": _struct(
        ("run_id", S), ("seq", L), ("episode_id", S), *TARIFF_OBS_FIELDS, ("action", I),
    ),
    "tariff_reward_log": _struct(
        ("run_id", S), ("seq", L), ("episode_id", S), *[(f, D) for f in TARIFF_REWARD_FIELDS],
        *TARIFF_OBS_FIELDS, ("last_action", I),
    ),
    "wholesale_log": _struct(
        ("run_id", S), ("seq", L), ("episode_id", S), ("reward", D), ("balancing_reward", D),
        ("wholesale_reward", D), ("tariff_reward", D), ("shaped_return", D), ("observation", S),
        ("last_action", S), ("sum_mWh", D), ("raw_action", S),
    ),
    "broker_messages": _struct(
        ("msg_id", L), ("received_at", T.TimestampType()), ("kind", S), ("game_id", S),
        ("timeslot", L), ("episode_id", S), ("payload", S),
    ),
}

# 24-long vectors of a wholesale observation: the six forecasts, then market state.
FORECAST_VECTORS = [
    "p_grid_imbalance",
    "p_customer_prosumption",
    "p_wholesale_price",
    "p_cloud_cover",
    "p_temperature",
    "p_wind_speed",
]
MARKET_VECTORS = [
    "cleared_orders_price",
    "cleared_orders_energy",
    "cleared_trade_price",
    "cleared_trade_energy",
    "market_position",
    "needed_mWh",
    "unclearedOrdersMWhAsks",
    "unclearedOrdersMWhBids",
    "weigthedAvgPriceAsks",
    "weigthedAvgPriceBids",
]
# The order-book vectors that older logs lack.
ORDER_BOOK_VECTORS = MARKET_VECTORS[6:]
GROUP_VECTORS = ["percentageSubs", "prosumptionPerGroup"]
ONE_HOT_VECTORS = ["hour_of_day", "day_of_week"]
OBS_SCALARS = ["customer_count", "customer_change", "total_prosumption"]
# Every list field of the observation except the bid history, in layout order.
OBS_VECTORS = FORECAST_VECTORS + MARKET_VECTORS + GROUP_VECTORS + ONE_HOT_VECTORS

WHOLESALE_OBS = _struct(
    ("gameId", S),
    ("timeslot", L),
    *[(n, D) for n in OBS_SCALARS],
    *[(n, ARR) for n in FORECAST_VECTORS + MARKET_VECTORS + GROUP_VECTORS + ONE_HOT_VECTORS],
    ("action_history", T.ArrayType(ARR)),
)

# Message payloads, one schema per kind.
FORECAST_MSG = _struct(("game_id", S), ("timeslot", L), ("obs", ARR))
MARKET_STATE_STRINGS = [
    "cleared_orders_price",
    "cleared_orders_energy",
    "cleared_trade_price",
    "cleared_trade_energy",
    "market_position",
    "needed_mWh",
    "unclearedOrdersMWhAsks",
    "unclearedOrdersMWhBids",
    "weigthedAvgPriceAsks",
    "weigthedAvgPriceBids",
]
# Output names of the decoded market-state vectors, in the same order.
MARKET_STATE_COLUMNS = [
    "cleared_orders_price",
    "cleared_orders_energy",
    "cleared_trade_price",
    "cleared_trade_energy",
    "market_position",
    "needed_mwh",
    "uncleared_asks_mwh",
    "uncleared_bids_mwh",
    "avg_ask_price",
    "avg_bid_price",
]
MARKET_STATE_MSG = _struct(
    ("episode_id", S), ("game_id", S), ("timeslot", L), ("customer_count", L),
    ("total_prosumption", S), *[(n, S) for n in MARKET_STATE_STRINGS],
)
SETTLEMENT_FIELDS = [
    "reward",
    "balancing_reward",
    "wholesale_reward",
    "tariff_reward",
    "sum_mWh",
    "final_market_balance",
]
SETTLEMENT_MSG = _struct(("episode_id", S), *[(n, D) for n in SETTLEMENT_FIELDS])
GROUP_HISTORY_MSG = _struct(
    ("gameId", S), ("timeslot", L), ("groupName", L),
    ("prosumption", T.MapType(S, D)), ("percentageSubs", S),
)
TARIFF_START_MSG = _struct(("training_enabled", T.BooleanType()))
TARIFF_ACTION_MSG = _struct(("episode_id", S), ("observation", TARIFF_OBS))
TARIFF_REWARD_MSG = _struct(
    ("episode_id", S), ("reward", D), ("reward_info", T.MapType(S, D)),
    ("observation", TARIFF_OBS), ("last_action", L),
)
TARIFF_END_MSG = TARIFF_ACTION_MSG

MESSAGE_SCHEMAS: dict[str, T.StructType] = {
    "forecast": FORECAST_MSG,
    "market_state": MARKET_STATE_MSG,
    "settlement": SETTLEMENT_MSG,
    "group_history": GROUP_HISTORY_MSG,
    "tariff_start": TARIFF_START_MSG,
    "tariff_action": TARIFF_ACTION_MSG,
    "tariff_reward": TARIFF_REWARD_MSG,
    "tariff_end": TARIFF_END_MSG,
}

# Payload fields a message of each kind must carry to be accepted.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "forecast": ["game_id", "timeslot", "obs"],
    "market_state": ["episode_id", "game_id", "timeslot", "customer_count", "total_prosumption", *MARKET_STATE_STRINGS],
    "settlement": ["episode_id", *SETTLEMENT_FIELDS],
    "group_history": ["gameId", "timeslot", "groupName", "prosumption", "percentageSubs"],
    "tariff_start": ["training_enabled"],
    "tariff_action": ["episode_id", "observation"],
    "tariff_reward": ["episode_id", "reward", "reward_info", "observation"],
    "tariff_end": ["episode_id", "observation"],
}
