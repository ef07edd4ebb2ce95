"""Long-run action values and the transitions behind them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from voltaic.operators.transitions import action_values
from voltaic.plans import runs
from voltaic.sources.tables import tariff_action_log, tariff_reward_log


def steps(spark, rows):
    return spark.createDataFrame(rows, "marketPosition int, action int, reward double, done boolean, next_marketPosition int")


def test_small_case_solved_by_hand(spark):
    rows = [
        (0, 1, 1.0, False, 1),  # leads on, so worth 1 + 0.5 * best of position 1
        (0, 2, 3.0, True, None),
        (1, 1, 4.0, False, 0), (1, 1, 2.0, False, 1),  # mean reward 3, half the time each way
        (1, 3, 1.0, True, None),
        (None, 0, 2.0, True, None), (None, 4, 2.0, True, None),
    ]
    got = {(r.position, r.action): (r.n, r.mean_reward, r.value, r.best) for r in action_values(steps(spark, rows), 0.5).collect()}
    # With x = 1 + y / 2 for (0, 1) and y = 3 + (x + y) / 4 for (1, 1): x = 3.6, y = 5.2.
    assert got.keys() == {(0, 1), (0, 2), (1, 1), (1, 3), (None, 0), (None, 4)}
    assert got[0, 1] == (1, 1.0, pytest.approx(3.6), True) and got[0, 2] == (1, 3.0, pytest.approx(3.0), False)
    assert got[1, 1] == (2, 3.0, pytest.approx(5.2), True) and got[1, 3] == (1, 1.0, pytest.approx(1.0), False)
    assert got[None, 0][3] and not got[None, 4][3]
    assert action_values(steps(spark, [])).count() == 0


def test_logged_values_solve_their_equation(spark, sf01):
    actions, rewards = tariff_action_log(spark, sf01).collect(), tariff_reward_log(spark, sf01).collect()
    episodes, paid = defaultdict(dict), defaultdict(list)
    for a in sorted(actions, key=lambda a: -a.seq):  # the lowest seq of a slot stays
        episodes[a.run_id, a.episode_id][a.timeslot] = a
    for r in rewards:
        paid[r.run_id, r.episode_id].append((r.timeslot, r.reward))
    pairs, transitions = defaultdict(list), {}
    for key, own in episodes.items():
        slots = sorted(own)
        for slot, after in zip(slots, [*slots[1:], None]):
            reward = sum(r for t, r in paid[key] if slot <= t and (after is None or t < after))
            transitions[(*key, slot)] = reward
            pairs[own[slot].marketPosition, own[slot].action].append((reward, own[after].marketPosition if after else "end"))
    got = {(r.position, r.action): r for r in runs.tariff_action_values(spark, sf01).collect()}
    assert got.keys() == pairs.keys()
    worth = defaultdict(lambda: -float("inf"), end=0.0)
    for (position, _), row in got.items():
        worth[position] = max(worth[position], row.value)
    for pair, led in pairs.items():
        mean = sum(r for r, _ in led) / len(led)
        assert (got[pair].n, got[pair].mean_reward) == (len(led), pytest.approx(mean))
        assert got[pair].value == pytest.approx(mean + 0.99 * sum(worth[p] for _, p in led) / len(led))
    assert sum(r.best for r in got.values()) == len({p for p, _ in pairs})
    built = {(r.run_id, r.episode_id, r.timeslot): r.reward for r in runs.build_transitions(spark, sf01).collect()}
    assert built.keys() == transitions.keys() and all(built[k] == pytest.approx(v) for k, v in transitions.items())
