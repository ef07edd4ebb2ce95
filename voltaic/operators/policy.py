"""Scoring logged observations with a supplied feed-forward policy network.

The network is a list of (weights, bias) layers with ReLU between them. It is
small and fixed in size (it does not grow with the data), so it is shipped to
the tasks inside the function's closure and applied to Arrow batches of
feature vectors with NumPy: one matrix product per layer and batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Layers = Sequence[tuple[np.ndarray, np.ndarray]]


def random_network(sizes: Sequence[int], seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """A reproducible network with the given layer sizes (He-scaled normal weights)."""
    rng = np.random.default_rng(seed)
    return [
        (rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)), np.zeros(b))
        for a, b in zip(sizes[:-1], sizes[1:])
    ]


def _forward(x: np.ndarray, layers: Layers) -> np.ndarray:
    for i, (w, b) in enumerate(layers):
        x = x @ w + b
        if i < len(layers) - 1:
            x = np.maximum(x, 0.0)
    return x


def network_udf(layers: Layers, squash: bool):
    """A pandas UDF from a feature array column to the network's output array.
    A NULL vector and one of another length than the network's input give NULL;
    NULL or NaN elements count as 0."""
    n_in = layers[0][0].shape[0]

    def run(col: pd.Series) -> pd.Series:
        x = np.zeros((len(col), n_in))
        present = np.zeros(len(col), dtype=bool)
        for i, v in enumerate(col):
            if v is not None and len(v) == n_in:
                x[i] = np.nan_to_num(np.asarray([np.nan if e is None else e for e in v], dtype=float))
                present[i] = True
        y = _forward(x, layers)
        if squash:
            y = np.tanh(y)
        return pd.Series([list(r) if p else None for r, p in zip(y, present)])

    return F.pandas_udf(run, T.ArrayType(T.DoubleType()))


def best_action(outputs: Column) -> Column:
    """Index of the largest output (the first on ties)."""
    m = F.array_max(outputs)
    return (F.array_position(outputs, m) - 1).cast("int")


def score_tariff(features: DataFrame, layers: Layers) -> DataFrame:
    """Q-values of the tariff actions for each 11-value tariff feature vector,
    and the best action."""
    q = network_udf(layers, squash=False)(F.col("features"))
    d = features.withColumn("q_values", q)
    return d.withColumn("best_action", best_action(F.col("q_values")))


def score_wholesale(features: DataFrame, layers: Layers) -> DataFrame:
    """The three wholesale outputs (energy, price, gate) in -1..1 for each
    137-value horizon feature vector."""
    out = network_udf(layers, squash=True)(F.col("features"))
    d = features.withColumn("__out", out)
    return d.withColumns({"e": F.get("__out", 0), "p": F.get("__out", 1), "g": F.get("__out", 2)}).drop("__out")
