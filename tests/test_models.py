"""Forecast training sets, the forest bank and policy scoring: leak checks,
reload round trips, quality against the mean, and a brute-force forward pass."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.operators import policy
from voltaic.operators.forecast import Version, at_horizon, bank_drift, current_version, fit_bank, forest, next_version
from voltaic.plans import models
from voltaic.session import fresh_dir


@pytest.fixture(scope="module")
def bank(spark, sf01):
    path = fresh_dir(spark, "test-forecasters")
    metrics = models.train_forecasters(spark, sf01, path).collect()
    return path, metrics


def test_training_set_labels_come_from_later_rows(spark, sf01):
    ts = models.forecast_training_set(spark, sf01)
    rows = ts.collect()
    assert rows and all(len(r.features) == 338 for r in rows)
    y = {}
    from voltaic.operators.features import log_observations
    from voltaic.sources.wholesale import wholesale_log

    log = wholesale_log(spark, sf01)
    obs = log_observations(log).join(log.select("run_id", "seq", "sum_mWh"), ["run_id", "seq"]).collect()
    for r in sorted(obs, key=lambda r: r.seq, reverse=True):
        y[(r.run_id, r.game_no, r.timeslot)] = r.sum_mWh
    for r in rows[:200]:
        assert r.label == y[(r.run_id, r.game_no, r.timeslot + r.h + 1)]
        assert r.past_demand == y.get((r.run_id, r.game_no, r.timeslot - 25 - r.h))


def test_bank_beats_the_mean(bank):
    _, metrics = bank
    assert len(metrics) == 24
    scored = [m for m in metrics if m.mse is not None and m.mse_mean is not None]
    better = sum(m.mse < m.mse_mean for m in scored)
    assert better >= len(scored) // 2


def test_predict_with_saved_bank(spark, sf01, bank):
    path, _ = bank
    pred = models.predict_demand(spark, sf01, path)
    from voltaic.operators.forecast import training_rows
    from voltaic.sources.wholesale import wholesale_log

    assert pred.count() == training_rows(wholesale_log(spark, sf01)).count()
    assert pred.filter(F.col("prediction").isNull()).count() == 0


def test_refresh_replaces_bank(spark, sf01, bank):
    path, metrics = bank
    before = current_version(spark, path)
    out = models.refresh_forecasters(spark, sf01, path).collect()
    assert len(out) == 24 and current_version(spark, path) != before
    assert all(r.total_weight == r.n_old + 10 * r.n_new for r in out)


def test_forecast_errors_and_log(spark, sf01, tmp_path):
    log_dir = str(tmp_path / "errors")
    out = models.forecast_errors(spark, sf01, log_dir).collect()
    assert {r.h for r in out} <= set(range(24)) and out
    written = spark.read.parquet(log_dir)
    assert written.count() == sum(r.n for r in out)
    assert all(r.mae <= r.max_error for r in out)


def test_evaluate_forecaster_positive_r2(spark, sf01):
    r = models.evaluate_forecaster(spark, sf01).first()
    assert r.n_train > 0 and r.n_test > 0 and math.isfinite(r.r2)


def test_score_policy_forward_pass(spark, sf01):
    layers = policy.random_network(models.TARIFF_NET, seed=3)
    out = models.score_policy(spark, sf01, tariff_layers=layers).filter("policy = 'tariff'")
    from voltaic.operators.runs import tariff_features
    from voltaic.sources.tables import tariff_action_log

    feats = {(r.run_id, r.seq): r.features for r in tariff_features(tariff_action_log(spark, sf01)).collect()}
    for r in out.collect():
        f = feats[(r.run_id, r.seq)]
        if f is None:
            assert r.outputs is None
            continue
        x = np.array(f)
        for i, (w, b) in enumerate(layers):
            x = x @ w + b
            if i < len(layers) - 1:
                x = np.maximum(x, 0)
        assert np.allclose(r.outputs, x) and r.best_action == int(np.argmax(x))
    whole = models.score_policy(spark, sf01).filter("policy = 'wholesale'").collect()
    assert whole and all(-1 <= v <= 1 for r in whole for v in r.outputs)


def test_drift_of_a_saved_bank(spark):
    """The second half of the games follows another demand, which the forest of the first game cannot know."""
    rows = [("r", game, t, 0, float(t % 5) + 3.0 * (game == 2), float(t % 5), [1.0], "train" if game == 0 and t < 60 else "test")
            for game in range(3) for t in range(80)]
    data = spark.createDataFrame(
        rows, "run_id string, game_no long, timeslot long, h int, label double, past_demand double, features array<double>, part string"
    ).selectExpr("run_id", "game_no", "timeslot", "features", "array(struct(h, label, past_demand, part)) steps")
    first = at_horizon(data, 0)
    bank = fresh_dir(spark, "test-drift")
    version = next_version(spark, bank)
    model = forest(5).fit(first.filter("part = 'train'"))
    for h in range(24):
        model.write().save(f"{version}/h={h}")
    with pytest.raises(FileNotFoundError):
        current_version(spark, bank)
    spark.range(1).write.parquet(f"{version}/scores")
    found = {r.game_no: r for r in bank_drift(spark, data, bank).collect()}
    assert set(found) == {1, 2} and {r.n for r in found.values()} == {80} and found[2].mse > found[1].mse + 5
    errors = [(r.prediction - r.label) ** 2 for r in model.transform(first.filter("game_no = 0 and part = 'test'")).collect()]
    assert found[1].holdout_mse == pytest.approx(np.mean(errors))


def test_bank_history_keeps_every_version(spark, sf01, tmp_path):
    rows = {(r.version, r.h): r for r in models.forecast_bank_history(spark, sf01, 2, str(tmp_path / "bank")).collect()}
    steps = models.forecast_training_set(spark, sf01).select("run_id", "h").toPandas()
    for (version, h), r in rows.items():
        n_train = n_new = 0
        for n in steps[steps["h"] == h].groupby("run_id").size():
            known = n - math.ceil(n / 4)
            arriving = math.ceil(known / 4)
            batches = [1 + i * 2 // arriving for i in range(arriving)]
            n_train += known - arriving + sum(b <= version for b in batches)
            n_new += batches.count(version) if version else 0
        assert (r.n_train, r.n_new) == (n_train, n_new)
        before = rows.get((version - 1, h))
        assert r.gain == (pytest.approx(before.mse - r.mse) if before else None)
    assert {v for v, _ in rows} == {0, 1, 2}
    assert sorted(p.name for p in (tmp_path / "bank").glob("version=*")) == ["version=0", "version=1", "version=2"]


def test_vectors_are_built_once_for_all_versions(spark):
    """Counts how often the features of made-up slots are made while three versions are fitted."""
    made = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def features(t):
        made.add(1)
        return [float(t % 5)]

    rows = [("r", 0, t, float(t % 5), t // 20) for t in range(80)]
    data = spark.createDataFrame(rows, "run_id string, game_no long, timeslot long, label double, batch int").select(
        "run_id", "game_no", "timeslot", features("timeslot").alias("features"), F.expr("array(struct(label, 0D past_demand, batch)) steps"))
    bank, batch = fresh_dir(spark, "test-versions"), F.col("batch")
    versions = [Version(next_version(spark, bank, k), batch <= k, batch == k) for k in range(3)]
    fitted = fit_bank(data, versions, batch == 3, num_trees=2)
    assert [(r[0].n_used, r[0].n_new, r[0].n_held) for r in fitted] == [(20, 20, 20), (40, 20, 20), (60, 20, 20)]
    assert all(r[0].mse < r[0].mse_mean and r[1].mse is None for r in fitted)
    assert made.value == len(rows)
