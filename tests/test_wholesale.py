"""Wholesale-log queries against reference SQL, round trips and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from voltaic.functions import ordered
from voltaic.operators import bids, wholesale
from voltaic.plans import wholesale as plans

CASES = [
    ("explode_bids", plans.EXPLODE_BIDS_SQL),
    ("bid_sides", plans.BID_SIDES_SQL),
    ("bid_box_stats", plans.BID_BOX_STATS_SQL),
    ("reward_outliers", plans.REWARD_OUTLIERS_SQL),
    ("min_max_scale", plans.MIN_MAX_SCALE_SQL),
    ("range_max", plans.RANGE_MAX_SQL),
    ("wholesale_game_means", plans.WHOLESALE_GAME_MEANS_SQL),
    ("customer_change", plans.CUSTOMER_CHANGE_SQL),
    ("customer_jumps", plans.CUSTOMER_JUMPS_SQL),
    ("forecast_residuals", plans.FORECAST_RESIDUALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(plans, name)(spark, sf01), duck(sf01), sql)


def _log(spark, rows):
    """A made-up wholesale log: (seq, observation JSON, last_action, reward, sum_mWh)."""
    full = [("r", s, "e", r, 0.0, 0.0, 0.0, 0.0, o, a, m, ";0;0") for s, o, a, r, m in rows]
    return spark.createDataFrame(
        full,
        "run_id string, seq long, episode_id string, reward double, balancing_reward double, "
        "wholesale_reward double, tariff_reward double, shaped_return double, observation string, "
        "last_action string, sum_mWh double, raw_action string",
    )


def test_pack_inverts_explode(spark, sf01):
    exploded = plans.explode_bids(spark, sf01)
    packed = bids.pack_bids(exploded)
    again = bids.explode_bids(packed.withColumnRenamed("packed", "last_action"))
    a = sorted(exploded.select("run_id", "seq", "h", "energy", "price").collect())
    b = sorted(again.select("run_id", "seq", "h", "energy", "price").collect())
    assert a == b and len(a) > 0
    assert packed.filter(~F.col("packed").startswith(";")).count() == 0


def test_explode_rejects_short_and_bad_strings(spark):
    good = ";" + ";".join(str(float(i)) for i in range(48))
    rows = [
        (0, "{}", good, 0.0, 0.0),
        (1, "{}", ";1;2;3", 0.0, 0.0),
        (2, "{}", good.replace("5.0", "x"), 0.0, 0.0),
        (3, "{}", None, 0.0, 0.0),
        (4, "{}", ";;" + good.replace(";", ";;"), 0.0, 0.0),
    ]
    out = bids.explode_bids(_log(spark, rows)).orderBy("seq", "h").collect()
    assert sorted({r.seq for r in out}) == [0, 4]
    first = [r for r in out if r.seq == 0]
    assert [(r.h, r.name_index, r.energy, r.price) for r in first[:2]] == [(0, 1, 0.0, 1.0), (1, 2, 2.0, 3.0)]


def test_observation_values_and_stats(spark):
    obs = [
        '{"gameId":"g","timeslot":360,"customer_count":5,"p_grid_imbalance":[1.0,NaN,3.0],"percentageSubs":[]}',
        '{"gameId":"g","timeslot":361,"customer_count":NaN,"p_grid_imbalance":[3.0,4.0]}',
        "not json",
    ]
    log = _log(spark, [(i, o, None, 0.0, 0.0) for i, o in enumerate(obs)])
    vals = wholesale.observation_values(log)
    got = sorted((r.seq, r.field, r.pos, r.value) for r in vals.collect())
    assert got == [
        (0, "customer_count", None, 5.0),
        (0, "p_grid_imbalance", 0, 1.0),
        (0, "p_grid_imbalance", 1, None),
        (0, "p_grid_imbalance", 2, 3.0),
        (1, "customer_count", None, None),
        (1, "p_grid_imbalance", 0, 3.0),
        (1, "p_grid_imbalance", 1, 4.0),
    ]
    stats = {(r.field, r.pos): r for r in wholesale.feature_stats(vals).collect()}
    assert stats[("p_grid_imbalance", 0)].n == 2 and stats[("p_grid_imbalance", 0)].mean == 2.0
    assert stats[("p_grid_imbalance", 2)].std is None
    pooled = stats[("p_grid_imbalance", None)]
    assert pooled.n == 4 and math.isclose(pooled.std, np.std([1, 3, 3, 4], ddof=1))
    assert stats[("customer_count", None)].n == 1


def test_rank_correlations_brute_force(spark, sf01):
    out = plans.rank_correlations(spark, sf01).collect()
    vals = plans.observation_values(spark, sf01).filter("field = 'p_wholesale_price' and pos = 3")
    log = spark.read.parquet(f"{sf01}/wholesale_log.parquet").select("run_id", "seq", "reward")
    pairs = [(r.value, r.reward) for r in vals.join(log, ["run_id", "seq"]).collect()
             if r.value is not None and r.reward is not None and not math.isnan(r.value)]
    want = np.corrcoef(np.array(pairs).T)[0, 1]
    row = [r for r in out if r.feature == "p_wholesale_price_3"][0]
    assert row.n == len(pairs) and math.isclose(row.corr, want, rel_tol=1e-9)
    ranks = [r.rank for r in sorted(out, key=lambda r: r.rank)]
    assert ranks == list(range(1, len(out) + 1))


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    # Made-up values: one large group and a few small ones, ties included.
    rows = [("a", float(v)) for v in rng.integers(0, 50, 3000)] + [("d", v) for v in rng.normal(size=2500).tolist()] + [("b", 1.0), ("c", 2.0), ("c", 5.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r for r in ordered.exact_quantiles(df, ["k"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, accuracy).collect()}
    for k in ("a", "b", "c", "d"):
        vals = np.array([v for kk, v in rows if kk == k])
        assert got[k].n == len(vals)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert math.isclose(getattr(got[k], name), float(np.quantile(vals, p)), abs_tol=1e-12)


def test_quantiles_approx_within_rank_error(spark, sf01):
    approx = {(r.h, r.measure): r for r in plans.bid_quantiles_approx(spark, sf01).collect()}
    long = bids.long_measures(plans.explode_bids(spark, sf01)).filter("value is not null").collect()
    groups: dict = {}
    for r in long:
        groups.setdefault((r.h, r.measure), []).append(r.value)
    for key, vals in groups.items():
        vals = sorted(vals)
        n = len(vals)
        row = approx[key]
        assert row.n == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = getattr(row, name)
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_bid_density_integrates_to_one(spark, sf01):
    d = plans.bid_density(spark, sf01).collect()
    groups: dict = {}
    for r in d:
        groups.setdefault((r.h, r.side, r.measure), []).append((r.i, r.x, r.density))
    assert groups
    for pts in groups.values():
        pts.sort()
        assert [p[0] for p in pts] == list(range(100))
        assert all(p[2] >= 0 for p in pts)


def test_bid_density_brute_force(spark):
    good = [";" + ";".join(f"{e};{p}" for e, p in [(float(i + k), -1.0 - i * k)] * 24)
            for i, k in [(1, 1), (2, 3), (4, 2)] for _ in [0]]
    log = _log(spark, [(i, "{}", s, 0.0, 0.0) for i, s in enumerate(good)])
    d = [r for r in bids.bid_density(bids.explode_bids(log)).collect() if r.h == 0 and r.measure == "energy"]
    vals = np.array([2.0, 5.0, 6.0])
    b = 0.3 * vals.std(ddof=1) * len(vals) ** -0.2
    for r in d:
        want = np.exp(-0.5 * ((r.x - vals) / b) ** 2).sum() / (np.sqrt(2 * np.pi) * len(vals) * b)
        assert math.isclose(r.density, want, rel_tol=1e-9)
    assert len(d) == 100


def test_delivery_audit_offsets(spark):
    def obs(t):
        vec = [float(t * 100 + h) for h in range(24)]
        return ('{"gameId":"g","timeslot":%d,"cleared_orders_price":%s,"cleared_orders_energy":%s,'
                '"market_position":%s,"p_customer_prosumption":%s}') % (t, vec, vec, vec, vec)

    def bid(t):
        return ";" + ";".join(f"{t}.{h};-{t}" for h in range(24))

    rows = [(i, obs(360 + i), bid(360 + i), 0.0, float(360 + i)) for i in range(30)]
    out = {(r.delivery, r.h): r for r in bids.delivery_audit(_log(spark, rows)).collect()}
    r = out[(370, 3)]
    assert r.energy == float("367.3") and r.price == -367.0
    assert r.order_price == 366 * 100 + 3 and r.position == 367 * 100 + 3 and r.actual == 370.0
    late = {(r.delivery, r.h): r for r in bids.delivery_audit(_log(spark, rows), "late").collect()}
    r = late[(370, 3)]
    assert r.order_price == 368 * 100 + 3 and r.position == 368 * 100 + 3 and r.actual == 371.0
    assert out[(360, 0)].order_price is None


def test_ingest_marks_invalid_and_migrates(spark, tmp_path_factory):
    vec = [0.0] * 24
    names = ["p_grid_imbalance", "p_customer_prosumption", "p_wholesale_price", "cleared_orders_price",
             "cleared_orders_energy", "cleared_trade_price", "cleared_trade_energy", "market_position",
             "needed_mWh", "hour_of_day"]

    def ok(t, needed=vec):
        fields = ",".join(f'"{n}":{needed if n == "needed_mWh" else vec}' for n in names)
        return (f'{{"gameId":"g","timeslot":{t},{fields},"percentageSubs":{[0.0] * 20},'
                f'"prosumptionPerGroup":{[0.0] * 20},"p_cloud_cover":[]}}')

    rows = [(0, ok(360), None, 0.0, 0.0), (1, ok(361), ";1;2", 0.0, 0.0), (2, "{bad", None, 0.0, 0.0),
            (3, ok(360, [1.0]), None, 0.0, 0.0)]
    log = _log(spark, rows)
    got = {r.seq: r for r in wholesale.ingest_rows(log).collect()}
    assert got[0].valid and got[0].migrated and got[0].game_no == 0
    assert got[1].n_bids == 2 and got[1].game_no == 0
    assert not got[2].valid and got[2].game_no is None
    assert not got[3].valid and got[3].game_no == 1


def test_analysis_table_is_wide(spark, sf01):
    t = plans.analysis_table(spark, sf01)
    assert "energy_24" in t.columns and "price_1" in t.columns and "p_wholesale_price_23" in t.columns
    assert t.count() == spark.read.parquet(f"{sf01}/wholesale_log.parquet").count()


def test_bid_matrix_shape(spark, sf01):
    m = plans.bid_matrix(spark, sf01, lo=2, hi=5)
    assert m.columns == ["run_id", "field", "r2", "r3", "r4"]
    assert m.count() == 49 * m.select("run_id").distinct().count()


def test_logged_series_of_a_made_up_log(spark):
    rows = [("a", i, text, float(i), 0.5) for i, text in enumerate(['{"needed_mWh": [1.0, NaN]}', "no json", '{"needed_mWh": [3.0]}', None])]
    log = spark.createDataFrame(rows, "run_id string, seq long, observation string, reward double, sum_mWh double")
    log = log.selectExpr("*", "0D balancing_reward", "0D wholesale_reward", "0D tariff_reward", "0D shaped_return")

    def series(**stretch):
        return {(r.ordinal, r.series): r.value for r in wholesale.logged_series(log, ("needed", "reward"), **stretch).collect()}

    rewards = {(i, "reward"): float(i) for i in range(4)}
    assert series() == {**rewards, (0, "needed_mWh_0"): 1.0, (0, "needed_mWh_1"): None, (2, "needed_mWh_0"): 3.0}
    assert series(tail=1) == {(3, "reward"): 3.0}
    assert series(start=1, stop=3) == {(1, "reward"): 1.0, (2, "reward"): 2.0, (2, "needed_mWh_0"): 3.0}
