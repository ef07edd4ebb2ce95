"""Demand forecasting: per-horizon training sets and a bank of MLlib random forests.

The training set pairs each logged step t and horizon h with the demand that
followed (label y(t + h + 1)) and a demand value from a day before
(y(t - 25 - h)), both found by equi-joins on computed slot keys. One forest per
horizon is fitted with MLlib (distributed tree induction); the 24 fits are
independent jobs submitted concurrently from a small thread pool. Their input is
written to the shared folder once, with one row per logged slot: its feature
vector and, for each horizon, the label and the past demand. A horizon's
vectors, with its own past demand, are built once for all forests fitted to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.ordered import ordinal
from voltaic.functions.schemas import OBS_SCALARS, OBS_VECTORS
from voltaic.operators.features import HORIZONS, forecast_vector, log_observations
from voltaic.operators.runs import chronological_split
from voltaic.operators.wholesale import RUN, number_games, parsed_log
from voltaic.session import numbered_folders, stage_table

GAME = [RUN, "game_no"]
FIT_THREADS = 8


def demand_by_slot(obs: DataFrame, log: DataFrame) -> DataFrame:
    """(run_id, game_no, timeslot, seq, y): the lowest-seq row per slot and its sum_mWh."""
    d = obs.select(RUN, "seq", "game_no", "timeslot").join(log.select(RUN, "seq", "sum_mWh"), [RUN, "seq"])
    g = d.groupBy(*GAME, "timeslot").agg(F.min_by(F.struct("seq", "sum_mWh"), F.col("seq")).alias("r"))
    return g.select(*GAME, "timeslot", F.col("r.seq").alias("seq"), F.col("r.sum_mWh").alias("y"))


def horizon_steps(log: DataFrame, obs: DataFrame) -> DataFrame:
    """Every (run, game, slot row t, h) with label y(t + h + 1) (NULL when absent)
    and past_demand y(t - 25 - h), without the features."""
    slots = demand_by_slot(obs, log)
    rows = slots.select(*GAME, "timeslot", "seq", F.explode(F.sequence(F.lit(0), F.lit(HORIZONS - 1))).alias("h"))
    y = slots.select(*GAME, F.col("timeslot").alias("__ts"), "y")
    lab = y.withColumnRenamed("__ts", "__lt").withColumnRenamed("y", "label")
    past = y.withColumnRenamed("__ts", "__pt").withColumnRenamed("y", "past_demand")
    rows = rows.withColumns({"__lt": F.col("timeslot") + F.col("h") + 1, "__pt": F.col("timeslot") - 25 - F.col("h")})
    return rows.join(lab, [*GAME, "__lt"], "left").join(past, [*GAME, "__pt"], "left").drop("__lt", "__pt")


def by_slot(steps: DataFrame, obs: DataFrame) -> DataFrame:
    """One row per slot: its 338 forecasting features and ``steps``, the other columns of each horizon, NULL where it has none."""
    values = [c for c in steps.columns if c not in (*GAME, "timeslot", "seq", "h")]
    found = [F.max(F.when(F.col("h") == h, F.struct("h", *values))) for h in range(HORIZONS)]
    slots = steps.groupBy(*GAME, "timeslot", "seq").agg(F.array(*found).alias("steps"))
    return slots.join(obs.select(RUN, "seq", forecast_vector().alias("features")), [RUN, "seq"]).drop("seq")


def training_rows(log: DataFrame, obs: DataFrame | None = None) -> DataFrame:
    """Every (run, game, slot row t, h) with label y(t + h + 1) (NULL when absent),
    past_demand y(t - 25 - h) and the 338-value forecasting features of row t.
    ``obs`` may pass in ``log_observations(log)`` already built."""
    obs = obs if obs is not None else log_observations(log)
    return by_slot(horizon_steps(log, obs), obs).select(*GAME, "timeslot", "features", F.inline("steps")).select(
        *GAME, "timeslot", "h", "label", "past_demand", "features"
    )


def training_set(log: DataFrame) -> DataFrame:
    """Training rows that have a label."""
    return training_rows(log).filter(F.col("label").isNotNull())


def with_split(rows: DataFrame) -> DataFrame:
    """Adds ``part`` (train, validation, test) per run over rows ordered by game, slot and horizon."""
    key = F.col("game_no") * F.lit(1_000_000) + F.col("timeslot") * F.lit(HORIZONS) + F.col("h")
    return chronological_split(rows.withColumn("__order", key), [RUN], "__order").drop("__order")


def at_horizon(data: DataFrame, h: int) -> DataFrame:
    """One horizon's rows of the slot table with their model vector: the features, then past_demand (NULLs as 0)."""
    step = F.get("steps", F.lit(h))
    return data.withColumn("vec", model_vector(h)).select(*GAME, "timeslot", "vec", step.alias("step")).select(
        *GAME, "timeslot", "vec", "step.*"
    )


def model_vector(h: int) -> Column:
    past = F.coalesce(F.get("steps", F.lit(h))["past_demand"], F.lit(0.0))
    return array_to_vector(F.concat(F.transform("features", lambda x: F.coalesce(x, F.lit(0.0))), F.array(past)))


def forest(num_trees: int = 20, seed: int = 7, weight: str | None = None) -> RandomForestRegressor:
    rf = RandomForestRegressor(featuresCol="vec", labelCol="label", numTrees=num_trees,
                               featureSubsetStrategy="sqrt", maxDepth=6, seed=seed)
    if weight:
        rf = rf.setWeightCol(weight)
    return rf


def prepare(log: DataFrame) -> DataFrame:
    """The slot table of all logged rows, labelled or not, written once. Labelled
    steps also have their chronological ``part``, over a run's rows of all horizons."""
    obs = log_observations(log)
    steps = stage_table(horizon_steps(log, obs), "forecast-steps")
    parts = with_split(steps.filter(F.col("label").isNotNull())).select(*GAME, "timeslot", "h", "part")
    return stage_table(by_slot(steps.join(parts, [*GAME, "timeslot", "h"], "left"), obs), "forecast-slots")


def next_version(spark: SparkSession, bank: str, ahead: int = 0) -> str:
    """Folder for a new version of the bank, or for one ``ahead`` of it. It takes the old one's place once its scores are written."""
    return f"{bank}/version={max(numbered_folders(spark, bank, 'version='), default=-1) + 1 + ahead}"


def current_version(spark: SparkSession, bank: str) -> str:
    """Folder of the bank's newest complete version."""
    complete = numbered_folders(spark, bank, "version=", "scores/_SUCCESS")
    if not complete:
        raise FileNotFoundError(f"no forecasters at {bank}")
    return f"{bank}/version={complete[-1]}"


class Version(NamedTuple):
    """A version of the bank to fit: its folder, the steps it is fitted on and which of them are new."""

    path: str
    used: Column
    new: Column


def fit_bank(data: DataFrame, versions: Sequence[Version], held: Column, weight_new: float = 10.0,
             num_trees: int = 20, seed: int = 0) -> list[list[Row]]:
    """Fits one forest per version and horizon on the version's ``used`` steps, of
    which ``new`` ones weigh more, saves them below its path and scores the
    ``held`` steps with the reloaded ones. Returns each version's counts and
    errors by horizon; one without used steps has no forest and no errors."""

    def fit(part: DataFrame, h: int, version: Version, sizes: Row, n_held: int) -> Row:
        path, mse, mse_mean = f"{version.path}/h={h}", None, None
        if sizes.n_used:
            weight = F.when(version.new, F.lit(weight_new)).otherwise(F.lit(1.0))
            forest(num_trees, seed + h, "w").fit(part.filter(version.used).withColumn("w", weight)).write().overwrite().save(path)
        if sizes.n_used and n_held:
            scored = RandomForestRegressionModel.load(path).transform(part.filter(held))
            mse, mse_mean = scored.agg(*[F.avg(F.pow(guess - F.col("label"), 2)) for guess in (F.col("prediction"), F.lit(sizes.mean))]).first()
        return Row(h=h, n_used=sizes.n_used, n_new=sizes.n_new, n_held=n_held, mse=mse, mse_mean=mse_mean)

    def fit_horizon(h: int) -> list[Row]:
        # A fit reads its rows several times, so the vectors are kept until all versions are fitted.
        part = at_horizon(data, h).filter(F.col("label").isNotNull()).persist()
        try:
            sizes = [F.struct(
                F.count(F.when(v.used, 1)).alias("n_used"), F.count(F.when(v.used & v.new, 1)).alias("n_new"),
                F.avg(F.when(v.used, F.col("label"))).alias("mean"),
            ) for v in versions]
            n_held, *sizes = part.agg(F.count(F.when(held, 1)), *sizes).first()
            return [fit(part, h, version, size, n_held) for version, size in zip(versions, sizes)]
        finally:
            part.unpersist()

    with ThreadPoolExecutor(FIT_THREADS) as pool:
        return [list(rows) for rows in zip(*pool.map(fit_horizon, range(HORIZONS)))]


def save_scores(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> DataFrame:
    """Writes a version's scores, which completes it."""
    scores = spark.createDataFrame(rows, schema)
    scores.write.parquet(f"{path}/scores")
    return scores


def train_bank(spark: SparkSession, data: DataFrame, bank: str, num_trees: int = 20) -> DataFrame:
    """Fits, saves and reloads one forest per horizon on the train part of the
    slot table; scores the held-out steps (validation and test) with the reloaded
    models. The forests become the bank's current version."""
    path, train = next_version(spark, bank), F.col("part") == "train"
    [found] = fit_bank(data, [Version(path, train, F.lit(False))], ~train, num_trees=num_trees)
    rows = [(r.h, r.n_used, r.n_held, r.mse, r.mse_mean) for r in found]
    return save_scores(spark, rows, "h int, n_train bigint, n_holdout bigint, mse double, mse_mean double", path)


def predict(spark: SparkSession, data: DataFrame, bank: str, *keep: str) -> DataFrame:
    """Every step of the slot table (labelled or not) scored by its horizon's
    forest in the bank's current version (NULL for a horizon that had no training
    rows, hence no forest); ``keep`` names further values of the steps to return.
    All forests score a slot as its row is read."""
    path = current_version(spark, bank)
    found = []
    for h in range(HORIZONS):
        prediction = F.lit(None).cast("double")
        if model := load_model(f"{path}/h={h}"):
            data = model.setPredictionCol(f"prediction_{h}").transform(data.withColumn("vec", model_vector(h))).drop("vec")
            prediction = F.col(f"prediction_{h}")
        step = F.get("steps", F.lit(h))
        found.append(F.struct(F.lit(h).alias("h"), prediction.alias("prediction"), *[step[c].alias(c) for c in keep]))
    return data.select(*GAME, "timeslot", F.inline(F.array(*found)))


def bank_drift(spark: SparkSession, data: DataFrame, bank: str) -> DataFrame:
    """Each forest's mean squared error on every later game, compared with its
    holdout error: a ratio well above 1 says that the bank needs a refresh.

    ``data`` is the slot table that the bank was trained on. A game is later when
    it follows, in its run, the last game with training rows; the holdout error
    is that over the held-out rows of games which also have training rows.
    """
    trained = data.filter(F.exists("steps", lambda s: s["part"] == "train")).groupBy(*GAME).agg(F.lit(True).alias("__trained"))
    last = trained.groupBy(RUN).agg(F.max("game_no").alias("__last"))
    held = predict(spark, data, bank, "label", "part").filter("part != 'train'").join(last, RUN).join(trained, GAME, "left")
    error = F.avg(F.pow(F.col("prediction") - F.col("label"), 2))
    usual = held.filter("__trained").groupBy("h").agg(error.alias("holdout_mse"))
    later = held.filter("game_no > __last").groupBy("h", *GAME).agg(F.count(F.lit(1)).alias("n"), error.alias("mse"))
    return later.join(usual, "h", "left").select(
        "h", *GAME, "n", "mse", "holdout_mse", F.try_divide("mse", "holdout_mse").alias("ratio")
    )


def load_model(path: str) -> RandomForestRegressionModel | None:
    """The saved forest at ``path``, or None when none was saved there."""
    try:
        return RandomForestRegressionModel.load(path)
    except Exception as e:  # a missing folder surfaces as an analysis or JVM error
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise


def refresh_bank(spark: SparkSession, data: DataFrame, bank: str, weight_new: float = 10.0, num_trees: int = 20) -> DataFrame:
    """Refits each horizon's forest from scratch on the train (weight 1) and
    validation (weight ``weight_new``) parts of the slot table and scores the
    test part. The refitted forests take the place of the bank's old ones."""
    path, test, new = next_version(spark, bank), F.col("part") == "test", F.col("part") == "validation"
    [found] = fit_bank(data, [Version(path, ~test, new)], test, weight_new, num_trees, seed=100)
    rows = [(r.h, r.n_used - r.n_new, r.n_new, r.n_used + (weight_new - 1) * r.n_new, r.mse) for r in found]
    return save_scores(spark, rows, "h int, n_old bigint, n_new bigint, total_weight double, mse double", path)


def bank_history(spark: SparkSession, log: DataFrame, bank: str, refreshes: int = 2, num_trees: int = 20) -> DataFrame:
    """What each of several refreshes brings: size and error of every version of a bank.

    Each run's steps of a horizon are split in order of time. Version 0 is fitted
    on the train parts. The validation parts arrive in ``refreshes`` batches; each
    gives a version fitted from scratch on all steps so far, the latest batch
    weighing ten times. All versions stay in the bank, and each is scored on the
    test parts as reloaded. ``gain`` is how much lower the error is than before.
    """
    obs = log_observations(log)
    steps = stage_table(horizon_steps(log, obs), "forecast-steps").filter(F.col("label").isNotNull())
    steps = steps.withColumn("__order", F.col("game_no") * F.lit(1_000_000) + F.col("timeslot"))
    steps = stage_table(chronological_split(steps, [RUN, "h"], "__order"), "forecast-parts")
    arriving = ordinal(steps.filter("part = 'validation'"), [RUN, "h"], "__order", "__i")
    sizes = arriving.groupBy(RUN, "h").agg(F.count(F.lit(1)).alias("__m"))
    batch = (F.lit(1) + F.floor(F.col("__i") * refreshes / F.col("__m"))).cast("int")
    arriving = arriving.join(sizes, [RUN, "h"]).select(*GAME, "timeslot", "h", batch.alias("batch"))
    steps = steps.join(arriving, [*GAME, "timeslot", "h"], "left").withColumn("batch", F.when(F.col("part") == "train", 0).otherwise(F.col("batch")))
    data = stage_table(by_slot(steps.select(*GAME, "timeslot", "seq", "h", "label", "past_demand", "part", "batch"), obs), "forecast-slots")
    batch = F.col("batch")
    versions = [Version(next_version(spark, bank, k), batch <= k, (batch == k) if k else F.lit(False)) for k in range(refreshes + 1)]
    before: dict[int, float | None] = {}
    rows = []
    for version, fitted in enumerate(fit_bank(data, versions, F.col("part") == "test", num_trees=num_trees)):
        found = [r for r in fitted if r.n_used]
        own = [(version, r.h, r.n_used, r.n_new, r.mse, before[r.h] - r.mse if before.get(r.h) is not None and r.mse is not None else None) for r in found]
        save_scores(spark, own, "version int, h int, n_train bigint, n_new bigint, mse double, gain double", versions[version].path)
        before = {r.h: r.mse for r in found}
        rows += own
    return spark.createDataFrame(rows, "version int, h int, n_train bigint, n_new bigint, mse double, gain double")


def forecast_errors(spark: SparkSession, log: DataFrame, error_log: str) -> DataFrame:
    """Per horizon: count, mean and largest absolute error of the stand-in
    prediction -p_customer_prosumption[h] / 1000 of row t against the label.
    The (timeslot, h, prediction, truth) pairs are appended to ``error_log``."""
    obs = log_observations(log)
    truth = training_rows(log, obs).filter(F.col("label").isNotNull()).select(
        *GAME, "timeslot", "h", F.col("label").alias("truth")
    )
    # The stand-in prediction comes from the same parsed observations (prosumption forecast, kWh).
    pred = obs.groupBy(*GAME, "timeslot").agg(F.min_by("prosumption", "seq").alias("f"))
    pred = pred.select(*GAME, "timeslot", F.posexplode("f").alias("h", "v")).select(
        *GAME, "timeslot", F.col("h").cast("int").alias("h"), (-F.col("v") / F.lit(1000.0)).alias("prediction")
    )
    pairs = pred.join(truth, [*GAME, "timeslot", "h"]).filter(F.col("prediction").isNotNull())
    pairs = stage_table(pairs, "forecast-errors")
    pairs.select("run_id", "game_no", "timeslot", "h", "prediction", "truth").write.mode("append").parquet(error_log)
    err = F.abs(F.col("prediction") - F.col("truth"))
    return pairs.groupBy("h").agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"), F.max(err).alias("max_error"))


# Lengths of the observation vectors when flattened for the ten-step forest.
def _length(name: str) -> int:
    return 20 if name in ("percentageSubs", "prosumptionPerGroup") else 7 if name == "day_of_week" else 24


def evaluate_forecaster(spark: SparkSession, log: DataFrame, lead: int = 10, num_trees: int = 40) -> DataFrame:
    """Fits a forest to sum_mWh ``lead`` rows ahead (same run and game) from the
    flattened observation and the current sum_mWh; R-squared on the test part."""
    fields = list(OBS_VECTORS) + list(OBS_SCALARS)
    d = parsed_log(log.select(RUN, "seq", "observation", "sum_mWh"), fields).filter("parsed")
    d = number_games(d.drop("parsed", "gameId"))
    d = ordinal(d, GAME, "seq", "__g")
    ahead = d.select(*GAME, (F.col("__g") - lead).alias("__g"), F.col("sum_mWh").alias("label"))
    d = d.join(ahead, [*GAME, "__g"]).filter(F.col("label").isNotNull())
    cells = []
    for n in OBS_VECTORS:
        cells += [F.get(F.col(n), F.lit(i)) for i in range(_length(n))]
    cells += [F.col(n) for n in OBS_SCALARS] + [F.col("sum_mWh")]
    vec = array_to_vector(F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in cells]))
    d = chronological_split(d.select(RUN, "seq", "label", vec.alias("vec")), [RUN], "seq")
    d = stage_table(d, "evaluate-forecaster")
    train = d.filter(F.col("part") != "test")
    test = d.filter(F.col("part") == "test")
    model = forest(num_trees, seed=11).fit(train)
    r2 = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2").evaluate(
        model.transform(test)
    )
    return spark.createDataFrame([(train.count(), test.count(), float(r2))], "n_train bigint, n_test bigint, r2 double")

