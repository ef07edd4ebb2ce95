"""Queries over the wholesale run log.

Each query takes ``(spark, tables_dir)``. The SQL constants state the same
results for DuckDB over the same tables (NaN tokens in the JSON are read as
null); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import bids, wholesale
from voltaic.functions.schemas import WHOLESALE_OBS
from voltaic.session import fresh_dir
from voltaic.sources.tables import doubles_nan_to_null, read_table
from voltaic.sources.wholesale import wholesale_log

OBS_FIELDS = [f.name for f in WHOLESALE_OBS.fields]


def logged_series(spark: SparkSession, root: str, **stretch) -> DataFrame:
    return wholesale.logged_series(wholesale_log(spark, root), **stretch)


def explode_bids(spark: SparkSession, root: str, col: str = "last_action") -> DataFrame:
    return bids.explode_bids(wholesale_log(spark, root), col)


def pack_bids(spark: SparkSession, root: str) -> DataFrame:
    return bids.pack_bids(explode_bids(spark, root))


def bid_sides(spark: SparkSession, root: str) -> DataFrame:
    return bids.bid_sides(explode_bids(spark, root))


def bid_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return bids.bid_box_stats(explode_bids(spark, root))


def bid_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return bids.bid_quantiles_approx(explode_bids(spark, root))


def bid_density(spark: SparkSession, root: str) -> DataFrame:
    return bids.bid_density(explode_bids(spark, root))


def delivery_audit(spark: SparkSession, root: str, offsets: str = "early") -> DataFrame:
    return bids.delivery_audit(wholesale_log(spark, root), offsets)


def bid_matrix(spark: SparkSession, root: str, run_id: str | None = None, lo: int = 0, hi: int = 24) -> DataFrame:
    return bids.bid_matrix(wholesale_log(spark, root), run_id, lo, hi)


def customer_change(spark: SparkSession, root: str, lag: int = 24, warmup: str = "zero") -> DataFrame:
    return wholesale.customer_change(wholesale_log(spark, root), lag, warmup)


def customer_jumps(spark: SparkSession, root: str, threshold: float = 8000.0) -> DataFrame:
    return wholesale.customer_jumps(wholesale_log(spark, root), threshold)


def _log_below(spark: SparkSession, root: str, below: float | None) -> DataFrame:
    """The log, keeping rows with reward < ``below`` when given. The filter is
    applied to the stored column, before NaN is read as NULL, so it reaches the
    Parquet scan (a NaN reward is never below anything, so nothing changes)."""
    raw = read_table(spark, root, "wholesale_log")
    if below is not None:
        raw = raw.filter(F.col("reward") < F.lit(below))
    return doubles_nan_to_null(raw)


def reward_outliers(spark: SparkSession, root: str, below: float = -0.3) -> DataFrame:
    return wholesale.reward_outliers(_log_below(spark, root, below), below)


def wholesale_game_means(spark: SparkSession, root: str) -> DataFrame:
    return wholesale.game_means(wholesale_log(spark, root))


def min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    return wholesale.min_max_scale(wholesale_log(spark, root))


def range_max(spark: SparkSession, root: str, column: str = "reward", lo: int = 0, hi: int = 168) -> DataFrame:
    return wholesale.range_max(wholesale_log(spark, root), column, lo, hi)


def observation_values(spark: SparkSession, root: str) -> DataFrame:
    return wholesale.observation_values(wholesale_log(spark, root))


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    return wholesale.feature_stats(observation_values(spark, root))


def rank_correlations(spark: SparkSession, root: str, below: float | None = None) -> DataFrame:
    return wholesale.rank_correlations(_log_below(spark, root, below), below)


def forecast_residuals(spark: SparkSession, root: str, h: int = 0) -> DataFrame:
    return wholesale.forecast_residuals(wholesale_log(spark, root), h)


def analysis_table(spark: SparkSession, root: str) -> DataFrame:
    return wholesale.analysis_table(wholesale_log(spark, root))


def wholesale_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parses, migrates and checks the log and writes it once as a typed table
    (observation fields as columns, vectors as arrays): valid rows below
    ``valid=true``, the others below ``valid=false``. Returns one status row per
    log row, read back from what was written."""
    path = out or fresh_dir(spark, "wholesale_log_ingest")
    rows = wholesale.ingest_rows(wholesale_log(spark, root)).select(
        "run_id", "seq", "episode_id", "game_no", "migrated", "parsed", "valid", "n_bids", "reward", "balancing_reward",
        "wholesale_reward", "tariff_reward", "shaped_return", "sum_mWh", "last_action", "raw_action",
        *[F.col(f"obs.{f}") for f in OBS_FIELDS],
    )
    rows.write.mode("overwrite").partitionBy("valid").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(
        "run_id", "seq", "gameId", "timeslot", "game_no", "migrated", "valid", "n_bids"
    )


# The observation with NaN tokens read as null, and its parsed fields.
_OBS = "replace(observation, 'NaN', 'null')"
_PARSED = f"""
  SELECT *, json_extract({_OBS}, '$.timeslot')::BIGINT AS ts,
         json_extract({_OBS}, '$.customer_count')::DOUBLE AS cc,
         json_extract({_OBS}, '$.total_prosumption')::DOUBLE AS tp
  FROM wholesale_log WHERE json_valid({_OBS})
"""
# Games per run: a game starts where the observation timeslot falls.
_GAMES = f"""
  SELECT *, sum(fall) OVER (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS game_no
  FROM (SELECT *, CASE WHEN ts < lag(ts) OVER (PARTITION BY run_id ORDER BY seq) THEN 1 ELSE 0 END AS fall
        FROM ({_PARSED}) WHERE ts IS NOT NULL)
"""
# The 48 numbers of a packed bid string, or NULL unless there are exactly 48.
_NUMS = """
  CASE WHEN len(list_filter(string_split({c}, ';'), lambda x: trim(x) <> '')) = 48
        AND len(list_filter(list_transform(list_filter(string_split({c}, ';'), lambda x: trim(x) <> ''),
                                           lambda x: TRY_CAST(trim(x) AS DOUBLE)), lambda x: x IS NULL)) = 0
       THEN list_transform(list_filter(string_split({c}, ';'), lambda x: trim(x) <> ''), lambda x: CAST(trim(x) AS DOUBLE))
  END
"""
_BIDS = f"""
  SELECT run_id, seq, h::INTEGER AS h, (h + 1)::INTEGER AS name_index, nums[2 * h + 1] AS energy, nums[2 * h + 2] AS price
  FROM (SELECT run_id, seq, {_NUMS.format(c='last_action')} AS nums FROM wholesale_log), range(24) t(h)
  WHERE nums IS NOT NULL
"""

EXPLODE_BIDS_SQL = _BIDS

BID_SIDES_SQL = f"""
SELECT h, side, count(*) AS n, avg(energy) AS mean_energy, avg(price) AS mean_price
FROM (SELECT *, CASE WHEN price < 0 THEN 'buy' WHEN price > 0 THEN 'sell' WHEN price = 0 THEN 'none' END AS side
      FROM ({_BIDS}))
WHERE side IS NOT NULL GROUP BY h, side
"""

_LONG_BIDS = f"""
  SELECT h, 'energy' AS measure, energy AS value FROM ({_BIDS}) WHERE energy IS NOT NULL
  UNION ALL SELECT h, 'price', price FROM ({_BIDS}) WHERE price IS NOT NULL
"""
BID_BOX_STATS_SQL = f"""
WITH q AS (
  SELECT h, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM ({_LONG_BIDS}) GROUP BY h, measure)
SELECT q.h, q.measure, q.n, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN ({_LONG_BIDS}) l ON q.h = l.h AND q.measure = l.measure
GROUP BY q.h, q.measure, q.n, q1, median, q3
"""

REWARD_OUTLIERS_SQL = f"""
SELECT run_id, seq,
       CASE WHEN json_valid({_OBS}) THEN json_extract({_OBS}, '$.timeslot')::BIGINT END AS timeslot,
       reward, balancing_reward, wholesale_reward, tariff_reward
FROM wholesale_log WHERE reward < -0.3
"""

MIN_MAX_SCALE_SQL = """
SELECT run_id, seq,
  """ + ",\n  ".join(
    f"CASE WHEN max({c}) OVER w > min({c}) OVER w THEN ({c} - min({c}) OVER w) / (max({c}) OVER w - min({c}) OVER w) "
    f"END AS {c}_scaled"
    for c in ["reward", "balancing_reward", "wholesale_reward", "tariff_reward", "sum_mWh"]
) + """
FROM wholesale_log WINDOW w AS (PARTITION BY run_id)
"""

RANGE_MAX_SQL = """
SELECT run_id, count(*) FILTER (WHERE o >= 0 AND o < 168) AS n,
       max(reward) FILTER (WHERE o >= 0 AND o < 168) AS max_value
FROM (SELECT run_id, reward, row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1 AS o FROM wholesale_log)
GROUP BY run_id
"""

WHOLESALE_GAME_MEANS_SQL = f"""
SELECT run_id, game_no::BIGINT, count(*) AS n, avg(reward), avg(balancing_reward), avg(wholesale_reward),
       avg(tariff_reward), avg(shaped_return), avg(sum_mWh), avg(cc), avg(tp)
FROM ({_GAMES}) GROUP BY run_id, game_no
"""

CUSTOMER_CHANGE_SQL = f"""
SELECT run_id, seq, game_no::BIGINT, cc AS customer_count,
       CASE WHEN cc IS NULL THEN NULL
            WHEN row_number() OVER g > 24 THEN cc - lag(cc, 24) OVER g
            ELSE 0.0 END AS customer_change
FROM ({_GAMES}) WINDOW g AS (PARTITION BY run_id, game_no ORDER BY seq)
"""

CUSTOMER_JUMPS_SQL = f"""
SELECT run_id, seq, ts AS timeslot, cc AS customer_count, change
FROM (SELECT *, cc - lag(cc) OVER (PARTITION BY run_id, game_no ORDER BY seq) AS change FROM ({_GAMES}))
WHERE abs(change) > 8000
"""

FORECAST_RESIDUALS_SQL = f"""
SELECT run_id, seq, sum_mWh + f0 / 1000 AS residual_h, abs(sum_mWh) + f0 / 1000 AS residual_abs,
       -abs(abs(f0 / 1000) - m0) AS position_gap
FROM (SELECT run_id, seq, sum_mWh,
             json_extract({_OBS}, '$.p_customer_prosumption[0]')::DOUBLE AS f0,
             json_extract({_OBS}, '$.market_position[0]')::DOUBLE AS m0
      FROM wholesale_log WHERE json_valid({_OBS}))
"""
