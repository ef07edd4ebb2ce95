"""Bids of the wholesale log: unpacking, packing, side counts, distributions and audits.

A logged step carries its 24 bids as one packed string ``;e0;p0;...;e23;p23``.
Jobs unpack it into long rows ``(run_id, seq, h, energy, price)`` with one
generator per log row (no shuffle), and aggregate per horizon with partial
aggregation on every task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import split_numbers
from voltaic.functions.ordered import exact_quantiles
from voltaic.operators.wholesale import RUN, number_games, parsed_log

HORIZONS = 24
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def bid_numbers(c: str | Column) -> Column:
    """The packed bid string as 48 doubles, or NULL unless it holds exactly 48 numbers."""
    nums = split_numbers(c, ";")
    ok = (F.size(nums) == F.lit(2 * HORIZONS)) & F.forall(nums, lambda x: x.isNotNull())
    return F.when(ok, nums)


def bid_rows(nums: str | Column) -> Column:
    """Generator input: one (h, name_index, energy, price) struct per horizon."""
    arr = F.col(nums) if isinstance(nums, str) else nums
    return F.transform(
        F.sequence(F.lit(0), F.lit(HORIZONS - 1)),
        lambda h: F.struct(
            h.alias("h"),
            (h + 1).alias("name_index"),
            F.get(arr, h * 2).alias("energy"),
            F.get(arr, h * 2 + 1).alias("price"),
        ),
    )


def explode_bids(log: DataFrame, col: str = "last_action") -> DataFrame:
    """24 horizon rows of (energy, price) per log row whose string holds 48 numbers."""
    if col not in ("last_action", "raw_action"):
        raise ValueError("col must be 'last_action' or 'raw_action'")
    d = log.select(RUN, "seq", bid_numbers(col).alias("__nums")).filter(F.col("__nums").isNotNull())
    return d.select(RUN, "seq", F.inline(bid_rows("__nums")))


def _num_text(c: Column) -> Column:
    return c.cast("string")


def pack_bids(bids: DataFrame) -> DataFrame:
    """Packs the horizon rows of each step back into ';e0;p0;...;e23;p23'.

    The rows of one step come from one log row, so they sit in one input
    partition and the partial aggregate collapses them before the shuffle.
    """
    g = bids.groupBy(RUN, "seq").agg(F.sort_array(F.collect_list(F.struct("h", "energy", "price"))).alias("__b"))
    tokens = F.flatten(F.transform(F.col("__b"), lambda b: F.array(_num_text(b["energy"]), _num_text(b["price"]))))
    packed = F.concat(F.lit(";"), F.array_join(tokens, ";"))
    return g.select(RUN, "seq", packed.alias("packed"))


def side_of(price: str | Column) -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p < 0, F.lit("buy")).when(p > 0, F.lit("sell")).when(p == 0, F.lit("none"))


def bid_sides(bids: DataFrame) -> DataFrame:
    """Per horizon and side: bid count, mean energy and mean price."""
    return (
        bids.withColumn("side", side_of("price"))
        .filter(F.col("side").isNotNull())
        .groupBy("h", "side")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("energy").alias("mean_energy"), F.avg("price").alias("mean_price"))
    )


def long_measures(bids: DataFrame, keys: Sequence[str] = ("h",)) -> DataFrame:
    """(keys..., measure, value) with measure 'energy' or 'price'."""
    m = F.array(
        F.struct(F.lit("energy").alias("measure"), F.col("energy").alias("value")),
        F.struct(F.lit("price").alias("measure"), F.col("price").alias("value")),
    )
    return bids.select(*keys, F.inline(m))


def bid_box_stats(bids: DataFrame) -> DataFrame:
    """Box-plot statistics of bid energy and price per horizon.

    Quartiles are exact (see ``exact_quantiles``); whiskers
    and outliers come from one more pass with the per-group quartiles joined in
    (one row per horizon and measure).
    """
    long = long_measures(bids).filter(F.col("value").isNotNull())
    q = exact_quantiles(long, ["h", "measure"], "value", QUARTILES)
    q = q.withColumn("__iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("__iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("__iqr")
    j = long.join(q.select("h", "measure", lo_fence.alias("__lf"), hi_fence.alias("__hf")), ["h", "measure"])
    v = F.col("value")
    # Whiskers and outliers in one pass; outliers lie outside the fences, i.e. the whiskers.
    tails = j.groupBy("h", "measure").agg(
        F.min(F.when(v >= F.col("__lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__hf"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("__lf")) | (v > F.col("__hf")), F.lit(1))).alias("n_outliers"),
    )
    return q.join(tails, ["h", "measure"]).select(
        "h", "measure", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def bid_quantiles_approx(bids: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per horizon and measure from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group on every task, so
    its memory does not grow with the data; its rank error is at most n / accuracy.
    """
    long = long_measures(bids).filter(F.col("value").isNotNull())
    qs = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    g = long.groupBy("h", "measure").agg(F.count(F.lit(1)).alias("n"), qs.alias("__q"))
    return g.select("h", "measure", "n", *[F.get("__q", i).alias(k) for i, k in enumerate(QUARTILES)])


#: Standard deviations beyond which exp(-z * z / 2) is zero in a double.
KERNEL_REACH = 39.0


def bid_density(bids: DataFrame, points: int = 100, scale: float = 0.3) -> DataFrame:
    """Gaussian kernel density of bid energy and price per horizon and side.

    Bandwidth ``scale x s x n^(-1/5)``; the grid spans each group's range in
    ``points`` steps. Each value meets only the grid points at which its kernel is
    above zero in double precision: fewer, the more values there are. Partial
    sums per grid point are shuffled, never values. The per-group statistics are
    one row per group.
    """
    sided = bids.withColumn("side", side_of("price")).filter(F.col("side").isin("buy", "sell"))
    long = long_measures(sided, ["h", "side"]).filter(F.col("value").isNotNull())
    keys = ["h", "side", "measure"]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("b", F.lit(scale) * F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    stats = stats.withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(points - 1))

    def grid_point(value: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(points - 1), value.cast("int")))

    reach = F.lit(KERNEL_REACH) * F.col("b")
    first = grid_point(F.floor((F.col("value") - reach - F.col("lo")) / F.col("step")))
    last = grid_point(F.ceil((F.col("value") + reach - F.col("lo")) / F.col("step")))
    j = long.join(stats, keys).select(*keys, "value", "b", "lo", "step", F.explode(F.sequence(first, last)).alias("i"))
    z = (F.col("lo") + F.col("i") * F.col("step") - F.col("value")) / F.col("b")
    near = j.groupBy(*keys, "i").agg(F.sum(F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))).alias("__k"))
    grid = stats.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    density = F.coalesce("__k", F.lit(0.0)) / (F.col("n") * F.col("b"))
    return grid.join(near, [*keys, "i"], "left").select(
        *keys, "i", (F.col("lo") + F.col("i") * F.col("step")).alias("x"), density.alias("density")
    )


def slot_rows(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per (run_id, game_no, timeslot): the lowest-seq log row of that slot.

    Carries the 48 bid numbers, ``sum_mWh`` and the named observation fields.
    """
    d = parsed_log(log.select(RUN, "seq", "observation", "last_action", "sum_mWh"), fields).filter("parsed")
    d = d.withColumn("__nums", bid_numbers("last_action"))
    d = number_games(d.select(RUN, "seq", "timeslot", "__nums", "sum_mWh", *fields))
    cols = ["seq", "__nums", "sum_mWh", *fields]
    g = d.groupBy(RUN, "game_no", "timeslot").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("__r"))
    return g.select(RUN, "game_no", "timeslot", *[F.col(f"__r.{c}").alias(c) for c in cols])


def delivery_audit(log: DataFrame, offsets: str = "early") -> DataFrame:
    """For every delivery slot, the 24 bids made for it with the cleared order,
    position, forecast and the actual traded balance.

    Offsets 'early': order row d-h-1, position row d-h, actual row d; 'late':
    d-h+1, d-h+1 and d+1. Row lookups are equi-joins on (run, game, slot).
    """
    if offsets not in ("early", "late"):
        raise ValueError("offsets must be 'early' or 'late'")
    fields = ["cleared_orders_price", "cleared_orders_energy", "market_position", "p_customer_prosumption"]
    slots = slot_rows(log, fields)
    keys = [RUN, "game_no"]
    # Every bid row gives 24 rows; a row without a readable bid string gives NULL bids.
    bids = slots.select(*keys, F.col("timeslot").alias("bid_t"), F.inline(bid_rows("__nums")))
    bids = bids.withColumn("delivery", F.col("bid_t") + F.col("h"))
    shift = -1 if offsets == "early" else 1
    pos_shift = 0 if offsets == "early" else 1
    act_shift = 0 if offsets == "early" else 1
    orders = slots.select(*keys, (F.col("timeslot") - F.lit(shift)).alias("bid_t"),
                          F.col("cleared_orders_price").alias("__op"), F.col("cleared_orders_energy").alias("__oe"))
    pos = slots.select(*keys, (F.col("timeslot") - F.lit(pos_shift)).alias("bid_t"),
                       F.col("market_position").alias("__mp"), F.col("p_customer_prosumption").alias("__fc"))
    act = slots.select(*keys, (F.col("timeslot") - F.lit(act_shift)).alias("delivery"),
                       F.col("sum_mWh").alias("actual"))
    j = bids.join(orders, [*keys, "bid_t"], "left").join(pos, [*keys, "bid_t"], "left").join(
        act, [*keys, "delivery"], "left"
    )
    h = F.col("h")
    return j.select(
        RUN, "game_no", "delivery", h.cast("int").alias("h"), "energy", "price",
        F.get("__op", h).alias("order_price"), F.get("__oe", h).alias("order_energy"),
        F.get("__mp", h).alias("position"), F.get("__fc", h).alias("forecast"), "actual",
    )


def bid_matrix(log: DataFrame, run_id: str | None = None, lo: int = 0, hi: int = 24) -> DataFrame:
    """Transposes log rows [lo, hi) of a run: one row per bid field
    (energy_1..24, price_1..24), one column per row of the range named by its
    position ``r<k>`` (k = lo..hi-1) and a timeslot header row.

    Columns are named by row position, which the caller chose, so the pivot
    needs no values collected from the data.
    """
    from voltaic.functions.ordered import ordinal

    if hi <= lo:
        raise ValueError("hi must exceed lo")
    src = log if run_id is None else log.filter(F.col(RUN) == F.lit(run_id))
    d = parsed_log(src.select(RUN, "seq", "observation", "last_action"))
    d = ordinal(d.select(RUN, "seq", "timeslot", "last_action"), [RUN], "seq", "__ord")
    d = d.filter((F.col("__ord") >= lo) & (F.col("__ord") < hi))
    nums = bid_numbers("last_action")
    names = [f"energy_{i + 1}" for i in range(HORIZONS)] + [f"price_{i + 1}" for i in range(HORIZONS)]
    cells = F.array(
        F.struct(F.lit("timeslot").alias("field"), F.lit(-1).alias("k"), F.col("timeslot").cast("double").alias("v")),
        *[F.struct(F.lit(n).alias("field"), F.lit(i).alias("k"),
                   F.get(nums, F.lit(2 * (i % HORIZONS) + (i // HORIZONS))).alias("v"))
          for i, n in enumerate(names)],
    )
    long = d.select(RUN, F.concat(F.lit("r"), F.col("__ord").cast("string")).alias("__c"), F.inline(cells))
    cols = [f"r{k}" for k in range(lo, hi)]
    return long.groupBy(RUN, "field", "k").pivot("__c", cols).agg(F.first("v")).orderBy(RUN, "k").drop("k")


def bid_outcomes(messages: DataFrame, clearings: DataFrame) -> DataFrame:
    """How much of each submitted bid cleared and at what price.

    The first message of a slot counts and every trade counts once. ``hour_share``
    is the share of all energy bid for the same delivery hour that cleared.
    """
    slot = ["game_id", "timeslot"]
    first = messages.groupBy(*slot).agg(F.min_by("payload", "msg_id").alias("payload"))
    numbers = first.withColumn("bids", F.get_json_object("payload", "$.bids")).select(*slot, bid_numbers("bids").alias("__nums"))
    bids = numbers.filter(F.col("__nums").isNotNull()).select(*slot, F.inline(bid_rows("__nums")))
    bids = bids.select(
        *slot, (F.col("timeslot") + F.col("h")).alias("delivery"), "h", F.col("energy").alias("bid_mwh"), F.col("price").alias("limit_price")
    )
    trades = clearings.dropDuplicates(["trade_id"]).groupBy(*slot, "delivery").agg(
        F.sum("mwh").alias("mwh"), F.sum(F.col("mwh") * F.col("price")).alias("paid")
    )
    hour = Window.partitionBy("game_id", "delivery")  # at most 24 bids
    cleared = F.coalesce("mwh", F.lit(0.0))
    return bids.join(trades, [*slot, "delivery"], "left").select(
        "game_id", "delivery", F.col("h").cast("int").alias("h"), "bid_mwh", "limit_price", cleared.alias("cleared_mwh"),
        F.try_divide(cleared, "bid_mwh").alias("cleared_share"), F.try_divide("paid", "mwh").alias("cleared_price"),
        F.try_divide(F.sum(F.abs(cleared)).over(hour), F.sum(F.abs("bid_mwh")).over(hour)).alias("hour_share"),
    )
