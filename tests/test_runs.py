"""Tariff run-log queries against reference SQL and hand-worked cases."""

from __future__ import annotations

import numpy as np
import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from voltaic.functions import ordered
from voltaic.functions.schemas import TARIFF_OBS_FIELDS
from voltaic.operators import runs, transitions
from voltaic.plans import runs as plans

CASES = [
    ("segment_games", plans.SEGMENT_GAMES_SQL),
    ("action_counts", plans.ACTION_COUNTS_SQL),
    ("action_counts_by_game", plans.ACTION_COUNTS_BY_GAME_SQL),
    ("action_fractions", plans.ACTION_FRACTIONS_SQL),
    ("episode_summary", plans.EPISODE_SUMMARY_SQL),
    ("reward_by_action", plans.REWARD_BY_ACTION_SQL),
    ("final_cash", plans.FINAL_CASH_SQL),
    ("reward_rolling_mean", plans.REWARD_ROLLING_MEAN_SQL),
    ("learning_curve", plans.LEARNING_CURVE_SQL),
    ("game_boundaries", plans.GAME_BOUNDARIES_SQL),
    ("reward_trend", plans.REWARD_TREND_SQL),
    ("chronological_split", plans.CHRONOLOGICAL_SPLIT_SQL),
    ("tariff_features", plans.TARIFF_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(plans, name)(spark, sf01), duck(sf01), sql)


def _log(spark, slots):
    rows = [("r", i, "e", "g", t) for i, t in enumerate(slots)]
    return spark.createDataFrame(rows, "run_id string, seq long, episode_id string, gameId string, timeslot long")


def test_segments_example(spark):
    out = runs.segment_games(_log(spark, [360, 361, 361, 360, 362, 360])).orderBy("seq")
    assert [r.game_no for r in out.collect()] == [0, 0, 0, 1, 1, 2]
    assert out.first().game_key == "game0"


def test_blocked_helpers_match_unblocked(spark):
    """Small blocks must give the same answer as one block."""
    d = _log(spark, [360 + (i * 7) % 23 for i in range(200)])
    one = runs.segment_games(d).select("seq", "game_no").orderBy("seq").collect()
    seg = ordered.number_segments(d, ["run_id"], "seq", "timeslot", "game_no", span=16)
    many = seg.select("seq", "game_no").orderBy("seq").collect()
    assert one == many
    o = ordered.ordinal(d, ["run_id"], "seq", "o", span=8).orderBy("seq").collect()
    assert [r.o for r in o] == list(range(200))


def test_rolling_mean_example(spark):
    d = spark.createDataFrame(
        [("r", i, v) for i, v in enumerate([1.0, 2.0, 3.0, None, 5.0])], "run_id string, ord long, x double"
    )
    out = runs.rolling_mean(d, ["run_id"], "ord", {"x": "m"}, 2).orderBy("ord").collect()
    assert [r.m for r in out] == [None, 1.5, 2.5, None, None]


def test_final_cash_example(spark):
    d = spark.createDataFrame(
        [("r", 0, 0, 1000, 500.0), ("r", 1, 1, 2000, 800.0)],
        "run_id string, seq long, game_no long, timeslot long, cashPosition double",
    )
    out = runs.final_cash(d).orderBy("game_no").collect()
    assert [r.adjusted_cash for r in out] == [250.0, 800.0]


def test_action_fractions_example(spark):
    acts = spark.createDataFrame(
        [("r", 0, a) for a in (1, 1, 1, 0)], "run_id string, game_no long, action int"
    )
    rews = spark.createDataFrame([("r", 0)] * 30, "run_id string, game_no long")
    out = {r.action: r.fraction for r in runs.action_fractions(acts, rews).collect()}
    assert out[1] == pytest.approx(0.8) and out[0] == pytest.approx(4 / 15)


def test_split_sizes(spark):
    assert runs.split_sizes(100) == (56, 19, 25)
    d = spark.createDataFrame([("r", i) for i in range(100)], "run_id string, seq long")
    got = {r.part: r["count"] for r in runs.chronological_split(d).groupBy("part").count().collect()}
    assert got == {"train": 56, "validation": 19, "test": 25}


def test_n_step_example(spark):
    tr = spark.createDataFrame(
        [("r", "e", i, float(v), [float(i)]) for i, v in enumerate([1, 2, 3])],
        "run_id string, episode_id string, step int, reward double, obs array<double>",
    )
    out = transitions.n_step_returns(tr, n=2, gamma=0.5).orderBy("step").collect()
    assert [r.ret for r in out] == [2.0, 3.5, 3.0]
    assert [r.done_n for r in out] == [False, True, True]
    assert out[0].obs_n == [2.0]


def test_normalize_matches_direct_formula(spark, sf01):
    out = plans.normalize_rewards(spark, sf01).filter(F.col("episode_no") == 0).limit(1).collect()[0]
    seg = plans._rewards_seg(spark, sf01)
    first = plans.episode_summary(spark, sf01).filter("episode_no = 0").select("run_id", "episode_id")
    r = [x.reward for x in seg.join(first, ["run_id", "episode_id"]).filter(F.col("run_id") == out.run_id).collect()]
    n = 1e-4 + len(r)
    mean = sum(r) / n
    var = (1e-4 * (1 + mean * mean) + sum((x - mean) ** 2 for x in r)) / n
    assert out.var == pytest.approx(var)


def test_transitions_sum_rewards(spark, sf01):
    tr = plans.build_transitions(spark, sf01)
    assert tr.filter("done").groupBy("run_id", "episode_id").count().filter("count > 1").count() == 0
    assert tr.count() == tr.select("run_id", "episode_id", "step").distinct().count()


def test_replay_draws(spark, sf01):
    tr = plans.build_transitions(spark, sf01)
    cand = transitions.replay_candidates(transitions.n_step_returns(tr), tr)
    total = cand.groupBy("run_id").agg(F.sum("prob").alias("p"), F.max("weight").alias("w")).collect()
    assert all(abs(r.p - 1) < 1e-9 and abs(r.w - 1) < 1e-12 for r in total)
    draws = transitions.draw_replay(cand, k=50, seed=7)
    assert draws.count() == 50 * len(total)
    assert sorted(draws.collect()) == sorted(transitions.draw_replay(cand, k=50, seed=7).collect())


def test_reward_correlations_brute_force(spark, sf01):
    import math

    import pandas as pd

    from voltaic.operators.runs import REWARD_CORR_COLUMNS

    got = {(r.col_a, r.col_b): r for r in plans.reward_correlations(spark, sf01).collect()}
    pdf = pd.read_parquet(f"{sf01}/tariff_reward_log.parquet")[REWARD_CORR_COLUMNS].astype(float)
    want = pdf.corr(min_periods=2)
    assert len(got) == len(REWARD_CORR_COLUMNS) * (len(REWARD_CORR_COLUMNS) - 1) // 2
    for (a, b), r in got.items():
        w = want.loc[a, b]
        pair = pdf[[a, b]].dropna()
        assert r.n == len(pair)
        if r.corr is None:
            assert math.isnan(w) or pair[a].nunique() < 2 or pair[b].nunique() < 2
        else:
            assert math.isclose(r.corr, w, rel_tol=1e-6, abs_tol=1e-9)


def test_slice_rows_and_select_family(spark):
    from voltaic.functions.columns import select_family

    d = _log(spark, [360 + i for i in range(30)])
    got = [r.seq for r in ordered.slice_rows(d, ["run_id"], "seq", 5, 9, ).orderBy("seq").collect()]
    assert got == [5, 6, 7, 8]
    tail = [r.seq for r in ordered.slice_rows(d, ["run_id"], "seq", tail=3).orderBy("seq").collect()]
    assert tail == [27, 28, 29]
    assert select_family(d, prefixes=("game",), contains=("slot",), exclude=("timeslot",)).columns == ["gameId"]


@pytest.mark.parametrize("name, most", [
    ("segment_games", 4), ("normalize_rewards", 3), ("learning_curve", 4), ("game_boundaries", 6), ("reward_trend", 2), ("replay_sample", 9),
])
def test_plans_read_their_input_a_few_times(spark, tiny, name, most):
    """Helpers that read their input twice must not be stacked until plans multiply."""
    plan = getattr(plans, name)(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("Relation [") <= most


def test_rolling_mean_forgets_a_large_value(spark):
    values = [1e17, *[0.1 * i for i in range(1, 40)]]
    d = spark.createDataFrame([("r", i, v) for i, v in enumerate(values)], "run_id string, ord long, x double")
    got = {r.ord: r.m for r in runs.rolling_mean(d, ["run_id"], "ord", {"x": "m"}, 4).collect()}
    assert [got[i] for i in range(3)] == [None] * 3
    assert all(got[i] == pytest.approx(sum(values[i - 3 : i + 1]) / 4, rel=1e-14) for i in range(3, 40))


def test_from_game_and_run_totals(spark, sf01):
    """Both against plain Python over the logs."""
    seg = plans._rewards_seg(spark, sf01).select("run_id", "seq", "game_no", "reward", "episode_id").toPandas().sort_values(["run_id", "seq"])
    run = seg["run_id"].iloc[0]
    own = seg[seg["run_id"] == run]
    own = own[own["seq"] >= own[own["game_no"] == 1]["seq"].min()]
    got = [tuple(r) for r in plans.from_game(spark, sf01, run, 1).orderBy("seq").collect()]
    assert got == [(run, r.seq, k, r.game_no - 1, r.reward) for k, r in enumerate(own.itertuples())] and got
    assert plans.from_game(spark, sf01, run, 99).count() == 0
    actions = plans._actions_seg(spark, sf01).select("run_id", "episode_id").toPandas()
    for r in plans.run_totals(spark, sf01).collect():
        decisions, rewards = (t[t["run_id"] == r.run_id] for t in (actions, seg))
        first = rewards["episode_id"].min()
        assert r.n_episodes == rewards["episode_id"].nunique() and r.n_decisions == len(decisions)
        decided = (decisions["episode_id"] == first).sum()
        assert r.rewards_per_decision == (pytest.approx((rewards["episode_id"] == first).sum() / decided) if decided else None)


def test_running_standardize_by_hand(spark, sf01):
    rows = [r for r in plans.tariff_features(spark, sf01).collect() if r.features is not None]
    got = {(r.run_id, r.seq): r for r in plans.running_standardize(spark, sf01).collect()}
    assert got.keys() == {(r.run_id, r.seq) for r in rows}
    for run in {r.run_id for r in rows}:
        own = sorted((r.seq, r.features) for r in rows if r.run_id == run)
        for k in (0, 1, len(own) // 2, len(own) - 1):
            seen = np.array([f for _, f in own[: k + 1]])
            deviation = seen.std(axis=0, ddof=1) if k else np.zeros(11)
            z = np.divide(seen[-1] - seen.mean(axis=0), deviation, out=np.zeros(11), where=deviation > 1e-12)
            assert np.allclose(got[run, own[k][0]][-1], z, atol=1e-6)


BOUNDS = [
    ("timeslot", 360, 4000), ("wholesalePrice", 0, 1000), ("ownWholesalePrice", 0, 1000), ("consumptionShare", 0, 1),
    ("productionShare", 0, 1), ("customerCount", 0, 1_000_000), ("marketPosition", 0, 3),
]


def test_tariff_log_ingest_by_hand(spark, sf01, tmp_path):
    got = {(r.log, r.run_id, r.seq): (r.valid, r.reasons) for r in plans.tariff_log_ingest(spark, sf01, str(tmp_path / "out")).collect()}
    for kind, log in (("action", plans.tariff_action_log(spark, sf01)), ("reward", plans.tariff_reward_log(spark, sf01))):
        for r in log.collect():
            broken = any(r[name] is None or r[name] != r[name] for name, _ in TARIFF_OBS_FIELDS)
            choice = r.action if kind == "action" else r.last_action
            broken |= choice is not None and not 0 <= choice <= 4
            for name, low, high in BOUNDS:
                broken |= r[name] is not None and not low <= r[name] <= high
            valid, reasons = got[kind, r.run_id, r.seq]
            assert valid == (not reasons) == (not broken)
    assert {p.name for p in (tmp_path / "out" / "reward").glob("valid=*")} == {"valid=true", "valid=false"}
