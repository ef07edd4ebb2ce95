"""Market queries against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from voltaic.operators import market
from voltaic.plans import market as plans

CASES = [
    ("tariff_market_position", plans.TARIFF_MARKET_POSITION_SQL),
    ("market_shares", plans.MARKET_SHARES_SQL),
    ("balancing_costs", plans.BALANCING_COSTS_SQL),
    ("imbalance_stats", plans.IMBALANCE_STATS_SQL),
    ("market_clearing_prices", plans.MARKET_CLEARING_PRICES_SQL),
    ("tariff_publication_flags", plans.TARIFF_PUBLICATION_FLAGS_SQL),
    ("game_file_inventory", plans.GAME_FILE_INVENTORY_SQL),
    ("hourly_margin", plans.HOURLY_MARGIN_SQL),
    ("publication_effects", plans.PUBLICATION_EFFECTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(plans, name)(spark, sf01), duck(sf01), sql)


def test_position_example(spark):
    tx = spark.createDataFrame(
        [
            ("g", 1, "Ember", "CONSUMPTION", 10.0, -100.0),
            ("g", 1, "Ember", "CONSUMPTION", 60.0, -300.0),
            ("g", 1, "Other", "CONSUMPTION", 20.0, -100.0),
            ("g", 1, "Other", "CONSUMPTION", 5.0, 0.0),
        ],
        "game_id string, timeslot long, broker string, power_type string, charge double, kwh double",
    )
    r = market.tariff_market_position(tx, "Ember").first()
    assert r.own_rate == pytest.approx(-0.15)
    assert r.customerNetDemand == -400 and r.consumption_profit == 70
    assert r.marketPosition == 3  # -0.15 is above the only competitor rate -0.2


def test_shares_fill(spark):
    rep = spark.createDataFrame(
        [("g", t, "Ember", "CONSUMPTION", 30) for t in (360, 366, 372)]
        + [("g", 360, "Other", "CONSUMPTION", 70)],
        "game_id string, timeslot long, broker string, power_type string, subscriptions long",
    )
    out = market.market_shares(rep, "Ember").orderBy("timeslot").collect()
    assert len(out) == 13
    assert out[0].consumptionShare == pytest.approx(0.3)
    assert out[6].consumptionShare == 0.0 and out[-1].report_timeslot == 372


ACCOUNTS = "broker,cash,ctx-c,ctx-d,mtx-c,mtx-d,btx-c,btx-d"
GAME = {
    "imbalance_g": ["timeslot,imbalance,Other,Ember", "360,5.5,1,-2", "361,6,1,", "362,7,1,-4"],
    "accounting_g": [
        "", "ts," + ACCOUNTS + "," + ",".join(f"{c}.1" for c in ACCOUNTS.split(",")),
        "360,Other,9,9,9,9,9,9,9,Ember,100,1,-3,10,-40,0,0", "362,Other,9,9,9,9,9,9,9,Ember,200,0,-1,5,-6,0,0",
    ],
    "clearing_g": ["360,x,y,[1.00 20.0],[0.00 0.00],[2.00 40.0]", "362,x,y,[0.00 0.00]"],
    "prices_g": ["ts, Other, Ember", "360,[1, 2],[3, -25.5]", "362,[1, 2],[4, 30]"],
    "publications_g": ["game;timeslot;tariff-id;broker;type", "g;360, 7; Ember; CONSUMPTION", "g;362, 8; Other; CONSUMPTION"],
    "accounting_empty": [" "], "accounting_plain": ["ts," + ACCOUNTS + "," + ACCOUNTS, "5,Ember,1,2,3,4,5,6,7,Other,8,8,8,8,8,8,8"],
    "accounting_without": ["ts," + ACCOUNTS, "5,Other,1,2,3,4,5,6,7"], "prices_bad": ["ts, Ember", "360,[x, 2]", "361,oops"],
}


def test_offline_dataset_written(spark, tiny):
    df = plans.offline_dataset(spark, tiny)
    assert df.count() > 0
    assert df.columns == market.OFFLINE_COLUMNS
    assert df.filter(F.col("tariff_publication").isNull()).count() == 0


def test_gaps_add_up(spark, sf01):
    gaps = plans.offline_dataset_gaps(spark, sf01).collect()
    whole = {r.game_id: r.n for r in plans.offline_dataset(spark, sf01).groupBy("game_id").agg(F.count_distinct("timeslot").alias("n")).collect()}
    for game in {r.game_id for r in gaps}:
        own = [r for r in gaps if r.game_id == game]
        assert len(own) == 7 and len({r.slots + r.missing for r in own}) == 1 and all(r.only_missing <= r.missing for r in own)
        assert {r.dataset_slots for r in own} == {whole.get(game, 0)}


def test_gaps_by_hand(spark):
    def keys(*slots):
        return spark.createDataFrame([("g", t) for t in slots], "game_id string, timeslot long")

    got = {tuple(r) for r in market.dataset_gaps({"a": keys(1, 2, 3, 3), "b": keys(2, 3), "c": keys(3, 4, None)}).collect()}
    assert got == {("g", "a", 3, 1, 0, 1), ("g", "b", 2, 2, 0, 1), ("g", "c", 2, 2, 1, 1)}
