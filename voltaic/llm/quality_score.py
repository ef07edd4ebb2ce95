"""Document quality by quadratic discriminant analysis.

Each document becomes a few statistics (shares of symbols, capitals and
digits, word lengths, repetition), transformed to be less skewed. Both classes
get a mean and a covariance that is shrunk towards the pooled diagonal. The
score is the difference of the two log densities, squashed to 0..1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import stage_table

STATISTICS = (
    "words", "word length", "word length spread", "capitals", "digits", "marks", "exclamations", "bars", "stops",
    "different words", "commonest word", "repeated lines",
)
KINDS = {  # ASCII characters of each share
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "marks": b"#$%&*+<=>@\\^_`{}~",
    "exclamations": b"!?", "bars": b"|/[]", "stops": b".,;:",
}


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``; all 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    chars = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), float, len(words))
    shares = {k: np.sqrt(chars[np.frombuffer(v, np.uint8)].sum() / lengths.sum()) for k, v in KINDS.items()}
    numbers = np.unique(np.fromiter(map(hash, words), np.int64, len(words)), return_counts=True)[1]
    lines = [line for line in text.split("\n") if line]
    return [
        float(np.log(len(words))), float(np.log(lengths.mean())), float(np.log1p(lengths.std())),
        *map(float, shares.values()),
        float(np.log(len(numbers)) / (np.log(len(words)) + 1e-9)) if len(words) > 1 else 1.0,
        float(np.sqrt(numbers.max() / len(words))),
        float(np.sqrt(1 - len(set(lines)) / max(1, len(lines)))),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of the whole text, for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, x array<double>")


@dataclass(frozen=True)
class Gaussian:
    """One class: its mean, the inverse Cholesky factor of its covariance and the constant of its log density."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


def fit_classes(labelled: DataFrame, shrinkage: float = 0.1, tail: float = 0.05) -> dict[int, Gaussian]:
    """Fits both classes on rows with ``x`` and ``label`` (0 or 1) from sums that Spark aggregates.

    ``shrinkage`` is the weight of the pooled diagonal in each covariance;
    ``tail`` is added to every variance so that a constant statistic stays usable.
    Classes without rows are missing from the result.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(F.col("x")[i]) for i in range(size)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
    rows = labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.count("*"), *sums).collect()  # two rows
    counts = {r[0]: r[1] for r in rows}
    means, covers = {}, {}
    for r in rows:
        means[r[0]] = np.array(r[2 : 2 + size]) / r[1]
        square = np.zeros((size, size))
        for (i, j), total in zip(pairs, r[2 + size :]):
            square[i, j] = square[j, i] = total / r[1]
        covers[r[0]] = square - np.outer(means[r[0]], means[r[0]])
    pooled = sum(counts[c] * np.diag(covers[c]) for c in covers) / max(1, sum(counts.values()))
    classes = {}
    for c, cover in covers.items():
        shrunk = (1 - shrinkage) * cover + np.diag(shrinkage * pooled + tail**2)
        factor = np.linalg.cholesky(shrunk)
        share = np.log(counts[c] / sum(counts.values()))
        classes[c] = Gaussian(means[c], np.linalg.inv(factor), share - np.log(np.diag(factor)).sum())
    return classes


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document's whole text between 0 (poor) and 1 (good).

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 poor; other values are
    ignored) and is only used to fit. Returns ``doc_id`` and ``score``, one row
    per input row. A null text counts as empty. Without labels of both classes
    every score is the share of good labels, or 0.5 if there are none.
    """
    measured = stage_table(with_statistics(docs), "text-statistics")
    classes = fit_classes(measured.join(labels.select("doc_id", "label"), "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            if len(classes) == 2:
                lead = classes[1].log_density(x) - classes[0].log_density(x)
                scores = 1 / (1 + np.exp(-np.clip(lead, -500, 500)))
            else:
                scores = np.full(len(x), float(next(iter(classes), 0.5)))
            yield pa.record_batch([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
