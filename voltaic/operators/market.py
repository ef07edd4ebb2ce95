"""Per-game, per-timeslot market features of one broker, and the offline dataset.

Every source here is keyed by (game_id, timeslot). Aggregations combine partial
results on the map side before their shuffle, and the joins of the offline
dataset all share that key, so each input is hash-partitioned once and the
joins run without further exchanges.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.sources import game_files

KEY = ["game_id", "timeslot"]
PRODUCTION_TYPES = ["PRODUCTION", "SOLAR_PRODUCTION", "WIND_PRODUCTION"]
# Added to the share denominator, so a zero total gives a share of zero.
SHARE_EPS = 1e-8


def tariff_market_position(tx: DataFrame, broker: str) -> DataFrame:
    """Where the own consumption rate stands against competitors' rates.

    rate = charge / kwh per CONSUMPTION row. Rows are slots with at least one
    competitor rate. marketPosition: 3 above the competitors' max, 1 below their
    min, 2 strictly between, 0 on a tie or without an own rate.
    """
    d = tx.filter(F.col("power_type") == "CONSUMPTION").select(
        *KEY,
        (F.col("broker") == broker).alias("own"),
        F.when(F.col("kwh") != 0, F.try_divide("charge", "kwh")).alias("rate"),
        "charge",
        "kwh",
    )
    own = F.col("own")
    g = d.groupBy(*KEY).agg(
        F.min(F.when(~own, F.col("rate"))).alias("min_competitor_rate"),
        F.max(F.when(~own, F.col("rate"))).alias("max_competitor_rate"),
        F.avg(F.when(own, F.col("rate"))).alias("own_rate"),
        F.coalesce(F.sum(F.when(own, F.col("kwh"))), F.lit(0.0)).alias("customerNetDemand"),
        F.coalesce(F.sum(F.when(own, F.col("charge"))), F.lit(0.0)).alias("consumption_profit"),
    )
    g = g.filter(F.col("min_competitor_rate").isNotNull())
    r, lo, hi = F.col("own_rate"), F.col("min_competitor_rate"), F.col("max_competitor_rate")
    position = (
        F.when(r > hi, 3).when(r < lo, 1).when((r > lo) & (r < hi), 2).otherwise(0).cast("int")
    )
    return g.select(
        *KEY, "min_competitor_rate", "max_competitor_rate", "own_rate",
        position.alias("marketPosition"), "customerNetDemand", "consumption_profit",
    )


def market_shares(reports: DataFrame, broker: str) -> DataFrame:
    """Own customer count and consumption/production shares, reports carried forward.

    Report slots are those with an own CONSUMPTION row. A report holds from its
    slot up to, not including, the game's next report slot; the last report
    covers only its own slot.
    """
    own = F.col("broker") == broker
    cons = F.col("power_type") == "CONSUMPTION"
    prod = F.col("power_type").isin(PRODUCTION_TYPES)
    subs = F.coalesce(F.col("subscriptions"), F.lit(0))

    def total(cond):
        return F.sum(F.when(cond, subs).otherwise(0))

    def rows(cond):
        return F.count(F.when(cond, F.lit(1)))

    g = reports.groupBy(*KEY).agg(
        total(own & cons).alias("own_c"), total(~own & cons).alias("oth_c"),
        total(own & prod).alias("own_p"), total(~own & prod).alias("oth_p"),
        rows(own & cons).alias("n_own_c"), rows(~own & cons).alias("n_oth_c"),
        rows(own & prod).alias("n_own_p"), rows(~own & prod).alias("n_oth_p"),
    ).filter(F.col("n_own_c") > 0)

    def share(o, x, no, nx):
        s = F.col(o) / (F.col(o) + F.col(x) + F.lit(SHARE_EPS))
        return F.when((F.col(no) > 0) & (F.col(nx) > 0), s).otherwise(F.lit(0.0))

    g = g.select(
        *KEY,
        F.col("own_c").cast("long").alias("customerCount"),
        share("own_c", "oth_c", "n_own_c", "n_oth_c").alias("consumptionShare"),
        share("own_p", "oth_p", "n_own_p", "n_oth_p").alias("productionShare"),
    )
    # After aggregation a game holds one row per report slot (bounded by the
    # game's length), so the next-report lookup is a small per-game window.
    nxt = F.lead("timeslot").over(Window.partitionBy("game_id").orderBy("timeslot"))
    g = g.withColumn("report_timeslot", F.col("timeslot")).withColumn("_next", nxt)
    covered = F.sequence(F.col("timeslot"), F.coalesce(F.col("_next") - 1, F.col("timeslot")))
    return g.select(
        "game_id", F.explode(covered).alias("timeslot"), "customerCount", "consumptionShare",
        "productionShare", "report_timeslot",
    )


def balancing_costs(bal: DataFrame, broker: str) -> DataFrame:
    """Own balancing charges, one row per settlement (no aggregation)."""
    return bal.filter(F.col("broker") == broker).select(*KEY, F.col("charge").alias("balancing_costs"))


def compose_reward(df: DataFrame) -> DataFrame:
    """reward = profit + capacity + wholesale + balancing costs; NULL if any term is."""
    return df.withColumn(
        "reward",
        F.col("consumption_profit") + F.col("capacity_costs") + F.col("wholesale_costs") + F.col("balancing_costs"),
    )


OFFLINE_COLUMNS = [
    "game_id", "timeslot", "cashPosition", "capacity_costs", "wholesale_costs", "ownImbalanceKwh",
    "gridImbalance", "customerCount", "consumptionShare", "productionShare", "customerNetDemand",
    "marketPosition", "consumption_profit", "wholesalePrice", "ownWholesalePrice", "balancing_costs",
    "reward", "tariff_publication",
]


def offline_dataset(
    lines: DataFrame, tx: DataFrame, reports: DataFrame, bal: DataFrame, broker: str
) -> DataFrame:
    """The broker's observation and reward table per game and timeslot.

    Inner join of seven sources on (game_id, timeslot); a key with k balancing
    settlements gives k rows. tariff_publication flags slots with an own
    consumption-tariff publication.
    """
    out = game_files.hourly_values(lines, broker)
    shares = market_shares(reports, broker).drop("report_timeslot")
    pos = tariff_market_position(tx, broker).select(*KEY, "customerNetDemand", "marketPosition", "consumption_profit")
    for part in (shares, pos, balancing_costs(bal, broker)):
        out = out.join(part, KEY, "inner")
    return compose_reward(out).select(*OFFLINE_COLUMNS)


def write_offline_dataset(df: DataFrame, path: str) -> None:
    """Writes the table as Parquet, replacing any earlier version, keys included."""
    df.write.mode("overwrite").parquet(path)


def dataset_gaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """How many timeslots each of the dataset's sources has and lacks, per game.

    Every source gives its (game_id, timeslot) keys one bit. ``missing`` timeslots
    are in another source, ``only_missing`` ones in all others; ``dataset_slots``
    are in all of them.
    """
    parts = [df.select(*KEY, F.lit(1 << k).alias("has")) for k, df in enumerate(sources.values())]
    slots = functools.reduce(DataFrame.unionByName, parts).groupBy(*KEY).agg(F.bit_or("has").alias("has"))
    every = (1 << len(parts)) - 1

    def count(condition: Column) -> Column:
        return F.count(F.when(condition & F.col("timeslot").isNotNull(), 1))

    rows = []
    for k, name in enumerate(sources):
        here = F.col("has").bitwiseAND(1 << k) != 0
        rows.append(F.struct(
            F.lit(name).alias("source"), count(here).alias("slots"), count(~here).alias("missing"),
            count(F.col("has") == every - (1 << k)).alias("only_missing"), count(F.col("has") == every).alias("dataset_slots"),
        ))
    return slots.groupBy("game_id").agg(F.array(*rows).alias("rows")).select("game_id", F.inline("rows"))


def hourly_margin(tx: DataFrame, trades: DataFrame, bal: DataFrame, broker: str) -> DataFrame:
    """What each timeslot earned the broker once its energy and its balancing are paid.

    A trade counts in the slot of its delivery, however early it was made, and
    once even if it was reported twice. Only games with trades count. All three
    tables become rows of the same columns, so one aggregation adds them up.
    """
    sold = tx.filter(F.col("broker") == broker).select(*KEY, F.col("kwh").alias("retail_kwh"), F.col("charge").alias("retail_cash"))
    once = trades.dropDuplicates(["trade_id"])
    bought = once.select(
        "game_id", F.col("delivery").alias("timeslot"), F.col("mwh").alias("traded_mwh"), (F.abs("mwh") * F.col("price")).alias("wholesale_cash")
    )
    settled = bal.filter(F.col("broker") == broker).select(*KEY, F.col("charge").alias("balancing_cash"))
    rows = sold.unionByName(bought, True).unionByName(settled, True)
    names = [c for c in rows.columns if c not in KEY]
    sums = rows.groupBy(*KEY).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in names])
    margin = F.col("retail_cash") + F.col("wholesale_cash") + F.col("balancing_cash")
    return sums.join(trades.select("game_id").distinct(), "game_id", "left_semi").withColumn("margin", margin)


def publication_effects(published: DataFrame, tx: DataFrame, shares: DataFrame, broker: str) -> DataFrame:
    """Profit per hour and customers from each tariff publication until the next.

    ``published`` has the (game_id, timeslot) of publications, ``shares`` the
    customer counts. A game's last period ends with its transactions. Games have
    at most some thousand timeslots, so a period is spread over its slots and
    meets the slots' profits in a plain join.
    """
    game = Window.partitionBy("game_id").orderBy("timeslot")
    ends = tx.groupBy("game_id").agg(F.max("timeslot").alias("last"))
    periods = published.select(*KEY).join(ends, "game_id", "left").select(
        *KEY, F.coalesce(F.lead("timeslot").over(game) - 1, F.greatest("last", "timeslot")).alias("end")
    )
    own = tx.filter((F.col("broker") == broker) & (F.col("power_type") == "CONSUMPTION"))
    hourly = own.groupBy("game_id", F.col("timeslot").alias("slot")).agg(F.sum("charge").alias("charge"))
    spread = periods.select("*", F.explode(F.sequence("timeslot", "end")).alias("slot")).join(hourly, ["game_id", "slot"], "left")
    profit = F.coalesce(F.sum("charge"), F.lit(0.0)) / F.count(F.lit(1))
    found = spread.groupBy(*KEY, "end").agg(F.count(F.lit(1)).alias("n_slots"), profit.alias("profit_per_slot"))
    for place, name in (("timeslot", "customers_start"), ("end", "customers_end")):
        counts = shares.select("game_id", F.col("timeslot").alias(place), F.col("customerCount").alias(name))
        found = found.join(counts, ["game_id", place], "left")
    return found.select(
        *KEY, "n_slots", "profit_per_slot", (F.col("profit_per_slot") - F.lag("profit_per_slot").over(game)).alias("profit_change"),
        "customers_start", "customers_end", (F.col("customers_end") - F.col("customers_start")).alias("customer_change"),
    )


def season_standings(finals: DataFrame) -> DataFrame:
    """Ranks brokers by their mean final cash over all games (``game_id``, ``broker``, ``cash``).

    The best brokers of a game each win it. Equal means share a place.
    """
    best = F.max("cash").over(Window.partitionBy("game_id"))
    totals = finals.withColumn("won", (F.col("cash") == best).cast("long")).groupBy("broker").agg(
        F.count("*").alias("n_games"), F.sum("won").alias("wins"), F.sum("cash").alias("total_cash"), F.avg("cash").alias("mean_cash")
    )
    # One row per broker by now, so one task can rank them.
    return totals.withColumn("place", F.rank().over(Window.orderBy(F.desc("mean_cash"))))
