"""Model jobs: demand-forecast training sets, the per-horizon forest bank,
forecast errors and evaluation, and policy scoring.

Each query takes ``(spark, tables_dir)``. Models and error logs are written
below the shared folder (``spark.checkpoint.dir``) unless a path is given. The
bank of forecasters has one place there; training and refreshing replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import features, forecast, policy, runs
from voltaic.session import fresh_dir, shared_dir
from voltaic.sources.messages import broker_messages
from voltaic.sources.tables import tariff_action_log
from voltaic.sources.wholesale import wholesale_log


def bank_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/forecasters"


def forecast_training_set(spark: SparkSession, root: str) -> DataFrame:
    return forecast.training_set(wholesale_log(spark, root))


def train_forecasters(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return forecast.train_bank(spark, forecast.prepare(wholesale_log(spark, root)), path or bank_path(spark))


def predict_demand(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Scores every (run, game, row, horizon) with the saved bank at ``path``;
    without a path the bank is first trained on these tables."""
    data = forecast.prepare(wholesale_log(spark, root))
    if path is None:
        path = bank_path(spark)
        forecast.train_bank(spark, data, path)
    return forecast.predict(spark, data, path)


def forecast_bank_drift(spark: SparkSession, root: str) -> DataFrame:
    """Trains the bank and compares its error on each later game with its holdout error."""
    data = forecast.prepare(wholesale_log(spark, root))
    forecast.train_bank(spark, data, bank_path(spark))
    return forecast.bank_drift(spark, data, bank_path(spark))


def refresh_forecasters(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Refits the bank with the newer rows weighted and saves it in place of the
    bank at ``path``, or of that in the shared folder."""
    return forecast.refresh_bank(spark, forecast.prepare(wholesale_log(spark, root)), path or bank_path(spark))


def forecast_bank_history(spark: SparkSession, root: str, refreshes: int = 2, path: str | None = None) -> DataFrame:
    """Training size and error of every version of a bank that is refreshed as its log grows."""
    return forecast.bank_history(spark, wholesale_log(spark, root), path or fresh_dir(spark, "forecaster-history"), refreshes)


def forecast_errors(spark: SparkSession, root: str, error_log: str | None = None) -> DataFrame:
    return forecast.forecast_errors(spark, wholesale_log(spark, root), error_log or fresh_dir(spark, "forecast-errors"))


def evaluate_forecaster(spark: SparkSession, root: str, lead: int = 10) -> DataFrame:
    return forecast.evaluate_forecaster(spark, wholesale_log(spark, root), lead)


# Layer sizes of the default networks: the tariff Q-network (11 features, 5
# actions) and the wholesale actor (137 features, 3 outputs).
TARIFF_NET = [11, 64, 64, 5]
WHOLESALE_NET = [137, 256, 256, 3]


def score_policy(spark: SparkSession, root: str, tariff_layers=None, wholesale_layers=None,
                 seed: int = 0) -> DataFrame:
    """Applies a tariff Q-network to every logged tariff decision (best action)
    and a wholesale actor to every horizon of every observation assembled from
    the message stream (energy, price and gate outputs). Without supplied
    weights, reproducible networks drawn from ``seed`` are used."""
    t_layers = tariff_layers or policy.random_network(TARIFF_NET, seed)
    w_layers = wholesale_layers or policy.random_network(WHOLESALE_NET, seed + 1)
    tariff = policy.score_tariff(runs.tariff_features(tariff_action_log(spark, root)), t_layers)
    tariff = tariff.select(
        F.lit("tariff").alias("policy"), "run_id", F.col("seq").alias("seq"), F.lit(None).cast("string").alias("game_id"),
        F.lit(None).cast("long").alias("timeslot"), F.lit(None).cast("int").alias("h"), "best_action",
        F.col("q_values").alias("outputs"),
    )
    whole = policy.score_wholesale(features.message_horizon_features(broker_messages(spark, root)), w_layers)
    whole = whole.select(
        F.lit("wholesale").alias("policy"), F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("long").alias("seq"),
        "game_id", "timeslot", "h", F.lit(None).cast("int").alias("best_action"), F.array("e", "p", "g").alias("outputs"),
    )
    return tariff.unionByName(whole)
