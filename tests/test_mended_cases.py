"""Worked examples with expected values; all rows are made up for the tests."""

from __future__ import annotations

import pytest

from voltaic.operators import bids, transitions
from voltaic.sources import messages


def test_draws_follow_the_probabilities(spark):
    rows = [("r", "e", i, 9 - i, p, 1.0, i) for i, p in enumerate([0.0001] + [0.1111] * 9)]
    cand = spark.createDataFrame(rows, "run_id string, episode_id string, step int, seq long, prob double, weight double, __age long")
    counts = {r.step: r["count"] for r in transitions.draw_replay(cand, k=20_000, seed=3).groupBy("step").count().collect()}
    assert sum(counts.values()) == 20_000 and counts.get(0, 0) < 15
    assert all(abs(counts[i] - 2222) < 250 for i in range(1, 10))


def test_required_fields_must_stand_at_the_top(spark):
    inner = '{"episode_id": "a", "reward_info": {"reward": 1}, "observation": {}}'
    outer = '{"episode_id": "a", "reward": NaN, "reward_info": {}, "observation": {}}'
    d = spark.createDataFrame([("tariff_reward", inner), ("tariff_reward", outer)], "kind string, payload string")
    assert [r[0] for r in d.select(messages.payload_valid()).collect()] == [False, True]


def test_bid_outcomes(spark):
    packed = ";".join(["", "2.0", "-30.0", "0.0", "0.0"] + ["1.0", "-10.0"] * 22)
    sent = [(1, "g", 100, f'{{"bids": "{packed}"}}'), (2, "g", 100, '{"bids": ";9;9"}'), (3, "g", 101, '{"bids": ";1;2"}')]
    trades = [(1, "g", 100, 100, 0.5, -20.0), (1, "g", 100, 100, 0.5, -20.0), (2, "g", 100, 100, 0.5, -30.0), (3, "g", 101, 101, 1.0, -1.0)]
    out = bids.bid_outcomes(
        spark.createDataFrame(sent, "msg_id long, game_id string, timeslot long, payload string"),
        spark.createDataFrame(trades, "trade_id long, game_id string, timeslot long, delivery long, mwh double, price double"),
    )
    rows = {r.h: r for r in out.collect()}
    assert len(rows) == 24
    assert tuple(rows[0]) == ("g", 100, 0, 2.0, -30.0, 1.0, 0.5, -25.0, 0.5)
    assert rows[1].cleared_share is None and rows[1].hour_share is None and rows[2].cleared_mwh == 0.0 and rows[2].cleared_price is None
