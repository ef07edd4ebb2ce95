"""Queries over the tariff run logs (action log and reward log).

Each query takes ``(spark, tables_dir)``. The SQL constants state the same
results for DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import runs, transitions
from voltaic.functions.schemas import TABLES
from voltaic.session import fresh_dir, stage_table
from voltaic.sources.tables import tariff_action_log, tariff_logs, tariff_reward_log


def _actions_seg(spark, root):
    return runs.segment_games(tariff_action_log(spark, root))


def _rewards_seg(spark, root):
    return runs.segment_games(tariff_reward_log(spark, root))


def segment_games(spark: SparkSession, root: str) -> DataFrame:
    seg = runs.segment_games(tariff_logs(spark, root), keys=("log", "run_id"))
    return seg.select("log", "run_id", "seq", "timeslot", "game_no", "game_key")


def action_counts(spark: SparkSession, root: str) -> DataFrame:
    return runs.action_counts(tariff_action_log(spark, root))


def action_counts_by_game(spark: SparkSession, root: str) -> DataFrame:
    return runs.action_counts_by_game(_actions_seg(spark, root))


def action_fractions(spark: SparkSession, root: str) -> DataFrame:
    return runs.action_fractions(_actions_seg(spark, root), _rewards_seg(spark, root))


def episode_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.episode_summary(_rewards_seg(spark, root))


def run_totals(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_totals(tariff_action_log(spark, root), tariff_reward_log(spark, root))


def reward_by_action(spark: SparkSession, root: str) -> DataFrame:
    return runs.reward_by_action(tariff_reward_log(spark, root))


def final_cash(spark: SparkSession, root: str) -> DataFrame:
    return runs.final_cash(_rewards_seg(spark, root))


def reward_rolling_mean(spark: SparkSession, root: str, n: int = 168) -> DataFrame:
    return runs.reward_rolling_mean(tariff_reward_log(spark, root), n)


def learning_curve(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return runs.learning_curve(runs.episode_means(tariff_reward_log(spark, root)), n)


def game_boundaries(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    episodes = runs.episode_means(tariff_reward_log(spark, root))
    return runs.game_boundaries(_rewards_seg(spark, root), episodes, offset)


def reward_trend(spark: SparkSession, root: str, by: str = "row") -> DataFrame:
    return runs.reward_trend(tariff_reward_log(spark, root), by)


def reward_correlations(spark: SparkSession, root: str, components: bool = True) -> DataFrame:
    return runs.reward_correlations(tariff_reward_log(spark, root), components)


def from_game(spark: SparkSession, root: str, run_id: str | None = None, game_no: int = 1) -> DataFrame:
    return runs.from_game(_rewards_seg(spark, root), run_id, game_no)


def tariff_features(spark: SparkSession, root: str) -> DataFrame:
    return runs.tariff_features(tariff_action_log(spark, root)).select("run_id", "seq", "features")


def normalize_rewards(spark: SparkSession, root: str) -> DataFrame:
    return runs.normalize_rewards(tariff_reward_log(spark, root))


def running_standardize(spark: SparkSession, root: str) -> DataFrame:
    return runs.running_standardize(runs.tariff_features(tariff_action_log(spark, root)))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return runs.chronological_split(tariff_reward_log(spark, root).select("run_id", "seq")).select("run_id", "seq", "part")


def tariff_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Checks both logs and writes each once, clean rows below ``valid=true`` and
    rejected ones with their reasons below ``valid=false``. Returns one status row
    per log row, read back from what was written."""
    path = out or fresh_dir(spark, "tariff_log_ingest")
    parts = []
    for kind, log in (("action", tariff_action_log(spark, root)), ("reward", tariff_reward_log(spark, root))):
        checked = runs.check_tariff_rows(runs.segment_games(log).withColumn("log", F.lit(kind)), kind)
        checked.write.mode("overwrite").partitionBy("valid").parquet(f"{path}/{kind}")
        written = spark.read.schema(checked.schema).parquet(f"{path}/{kind}")
        reasons = F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")
        parts.append(written.select("log", "run_id", "seq", "game_no", "valid", reasons))
    return parts[0].unionByName(parts[1])


def build_transitions(spark: SparkSession, root: str) -> DataFrame:
    return transitions.build_transitions(tariff_action_log(spark, root), tariff_reward_log(spark, root))


def n_step_returns(spark: SparkSession, root: str, n: int = 12, gamma: float = 0.99) -> DataFrame:
    return transitions.n_step_returns(build_transitions(spark, root), n, gamma)


def tariff_action_values(spark: SparkSession, root: str, gamma: float = 0.99) -> DataFrame:
    """Long-run value of every tariff action at every market position, over all runs' decisions."""
    steps = transitions.build_transitions(tariff_action_log(spark, root), tariff_reward_log(spark, root), keep=["marketPosition"])
    return transitions.action_values(steps, gamma)


def replay_sample(
    spark: SparkSession, root: str, capacity: int = 100_000, alpha: float = 0.8, beta: float = 0.4, eps: float = 1e-6,
    k: int = 1024, seed: int = 0, out: str | None = None,
) -> DataFrame:
    """Replay candidates with their probabilities and weights. ``k`` draws per run
    are written to ``out`` (by default a fresh folder below the shared one)."""
    tr = stage_table(build_transitions(spark, root), "transitions")
    cand = stage_table(
        transitions.replay_candidates(transitions.n_step_returns(tr), tr, capacity, alpha, beta, eps), "replay_candidates"
    )
    transitions.draw_replay(cand, k, seed).write.parquet(out or fresh_dir(spark, "replay_draws"))
    return cand.select("run_id", "episode_id", "step", "prob", "weight")


# Games per run and log: a game starts where the timeslot falls below the previous row's.
_SEG = """
  SELECT *, sum(fall) OVER (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS game_no,
         max(fall) OVER (PARTITION BY run_id) AS any_fall
  FROM (SELECT *, CASE WHEN timeslot < lag(timeslot) OVER (PARTITION BY run_id ORDER BY seq) THEN 1 ELSE 0 END AS fall
        FROM {table})
"""
_SEG_KEYED = "SELECT *, CASE WHEN any_fall = 1 THEN 'game' || game_no ELSE gameId END AS game_key FROM ({seg})"
ACTIONS_SEG = _SEG_KEYED.format(seg=_SEG.format(table="tariff_action_log"))
REWARDS_SEG = _SEG_KEYED.format(seg=_SEG.format(table="tariff_reward_log"))

SEGMENT_GAMES_SQL = f"""
SELECT 'action' AS log, run_id, seq, timeslot, CAST(game_no AS BIGINT), game_key FROM ({ACTIONS_SEG})
UNION ALL
SELECT 'reward' AS log, run_id, seq, timeslot, CAST(game_no AS BIGINT), game_key FROM ({REWARDS_SEG})
"""

ACTION_COUNTS_SQL = """
SELECT action, CASE action WHEN 0 THEN 'NO_OP' WHEN 1 THEN 'TRAILER' WHEN 2 THEN 'AVERAGE'
  WHEN 3 THEN 'LEADER' WHEN 4 THEN 'NEW_ITERATION' END AS label, count(*) AS n
FROM tariff_action_log GROUP BY action
"""

ACTION_COUNTS_BY_GAME_SQL = f"""
WITH s AS ({ACTIONS_SEG}),
g AS (SELECT DISTINCT run_id, game_no FROM s),
a AS (SELECT unnest(range(0, 5)) AS action)
SELECT g.run_id, CAST(g.game_no AS BIGINT), CAST(a.action AS INTEGER),
  (SELECT count(*) FROM s WHERE s.run_id = g.run_id AND s.game_no = g.game_no AND s.action = a.action) AS n
FROM g, a
"""

ACTION_FRACTIONS_SQL = f"""
WITH a AS ({ACTIONS_SEG}), r AS ({REWARDS_SEG}),
ratio AS (SELECT run_id, ceil((SELECT count(*) FROM r WHERE r.run_id = x.run_id) / count(*)) AS ratio
          FROM a x GROUP BY run_id),
rg AS (SELECT run_id, game_no, count(*) AS rn FROM r GROUP BY 1, 2),
c AS (SELECT run_id, game_no, action, count(*) AS n FROM a GROUP BY 1, 2, 3)
SELECT c.run_id, CAST(c.game_no AS BIGINT), c.action, c.n / rg.rn * ratio.ratio AS fraction
FROM c JOIN rg USING (run_id, game_no) JOIN ratio USING (run_id)
"""

EPISODE_SUMMARY_SQL = f"""
WITH r AS ({REWARDS_SEG}),
e AS (SELECT run_id, episode_id, count(*) AS n, avg(reward) AS mean_reward, min(reward) AS min_reward,
        max(reward) AS max_reward, min(seq) AS first_seq, arg_min(game_key, seq) AS first_game
      FROM r GROUP BY 1, 2)
SELECT run_id, episode_id, row_number() OVER (PARTITION BY run_id ORDER BY first_seq) - 1 AS episode_no,
  n, mean_reward, min_reward, max_reward, first_seq, first_game FROM e
"""

_REWARD_LOG_COLUMNS = [f.name for f in TABLES["tariff_reward_log"].fields]
_DOUBLE_COLUMNS = [f.name for f in TABLES["tariff_reward_log"].fields if f.dataType.typeName() == "double"]
REWARD_BY_ACTION_SQL = (
    "SELECT last_action, avg(reward) AS mean_reward, count(*) AS n FROM tariff_reward_log WHERE "
    + " AND ".join([f"{c} IS NOT NULL" for c in _REWARD_LOG_COLUMNS] + [f"NOT isnan({c})" for c in _DOUBLE_COLUMNS])
    + " GROUP BY last_action"
)

FINAL_CASH_SQL = f"""
WITH r AS ({REWARDS_SEG}),
l AS (SELECT run_id, game_no, arg_max(timeslot, seq) AS last_timeslot,
        arg_max(CASE WHEN isnan(cashPosition) THEN NULL ELSE cashPosition END, seq) AS final_cash,
        max(seq) AS mseq FROM r GROUP BY 1, 2)
SELECT run_id, CAST(game_no AS BIGINT), last_timeslot,
  (SELECT CASE WHEN isnan(cashPosition) THEN NULL ELSE cashPosition END FROM r
   WHERE r.run_id = l.run_id AND r.seq = l.mseq) AS final_cash,
  final_cash * last_timeslot / max(last_timeslot) OVER (PARTITION BY run_id) AS adjusted_cash
FROM l
"""

REWARD_ROLLING_MEAN_SQL = """
WITH r AS (SELECT run_id, seq, CASE WHEN isnan(reward) THEN NULL ELSE reward END AS x,
             CASE WHEN isnan(cashPosition) THEN NULL ELSE cashPosition END AS c FROM tariff_reward_log),
w AS (SELECT run_id, seq,
  count(x) OVER win AS nx, avg(x) OVER win AS mx, count(c) OVER win AS nc, avg(c) OVER win AS mc
  FROM r WINDOW win AS (PARTITION BY run_id ORDER BY seq ROWS BETWEEN 167 PRECEDING AND CURRENT ROW))
SELECT run_id, seq, CASE WHEN nx = 168 THEN mx END AS reward_mean, CASE WHEN nc = 168 THEN mc END AS cash_mean FROM w
"""

LEARNING_CURVE_SQL = f"""
WITH e AS ({EPISODE_SUMMARY_SQL})
SELECT run_id, episode_no, episode_id, mean_reward,
  CASE WHEN count(*) OVER w = 10 THEN avg(mean_reward) OVER w END AS curve
FROM e WINDOW w AS (PARTITION BY run_id ORDER BY episode_no ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

GAME_BOUNDARIES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1 AS ord FROM ({REWARDS_SEG})),
e AS ({EPISODE_SUMMARY_SQL}),
f AS (SELECT run_id, game_no, min(seq) AS first_seq, arg_min(ord, seq) AS first_row,
        arg_min(episode_id, seq) AS episode_id FROM r GROUP BY 1, 2)
SELECT f.run_id, CAST(f.game_no AS BIGINT), f.first_seq, f.first_row, e.episode_no AS first_episode_no
FROM f LEFT JOIN e USING (run_id, episode_id)
"""

REWARD_TREND_SQL = """
WITH r AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1 AS DOUBLE) AS x, reward AS y
           FROM tariff_reward_log),
g AS (SELECT run_id, count(*) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
        avg(x) AS mx, avg(y) AS my FROM r WHERE y IS NOT NULL AND NOT isnan(y) GROUP BY run_id)
SELECT run_id, n, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
  my - CASE WHEN sxx > 0 THEN sxy / sxx END * mx AS intercept,
  CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM g
"""

CHRONOLOGICAL_SPLIT_SQL = """
WITH r AS (SELECT run_id, seq, row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1 AS o,
             count(*) OVER (PARTITION BY run_id) AS n FROM tariff_reward_log),
m AS (SELECT *, n - ceil(n / 4) AS m FROM r)
SELECT run_id, seq, CASE WHEN o >= m THEN 'test' WHEN o >= m - ceil(m / 4) THEN 'validation' ELSE 'train' END AS part
FROM m
"""

TARIFF_FEATURES_SQL = """
SELECT run_id, seq,
  CASE WHEN timeslot IS NULL OR gridImbalance IS NULL OR isnan(gridImbalance) OR ownImbalanceKwh IS NULL
    OR isnan(ownImbalanceKwh) OR customerNetDemand IS NULL OR isnan(customerNetDemand)
    OR wholesalePrice IS NULL OR isnan(wholesalePrice) OR ownWholesalePrice IS NULL OR isnan(ownWholesalePrice)
    OR cashPosition IS NULL OR isnan(cashPosition) OR consumptionShare IS NULL OR isnan(consumptionShare)
    OR productionShare IS NULL OR isnan(productionShare) OR customerCount IS NULL OR marketPosition IS NULL
  THEN NULL ELSE [CAST(timeslot AS DOUBLE), gridImbalance, ownImbalanceKwh, customerNetDemand, wholesalePrice,
    ownWholesalePrice, cashPosition, consumptionShare, productionShare, CAST(customerCount AS DOUBLE),
    CAST(marketPosition AS DOUBLE)] END AS features
FROM tariff_action_log
"""
