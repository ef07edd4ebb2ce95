"""Toxicity scores from a weighted lexicon of insults.

Texts are folded first: lower case, look-alike letters of other alphabets to
Latin ones, invisible characters out, digits and signs that stand for letters
inside words back to those letters. The lexicon's terms are found with one
Aho-Corasick automaton as whole words, unless they are part of an exception
phrase. Term weights and the final score are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Insults known without any labels, in English.
INSULTS = (
    "idiot", "moron", "imbecile", "scum", "loser", "pathetic", "worthless", "stupid", "dumbass", "bastard",
    "asshole", "retard", "scumbag", "dickhead",
)
#: Phrases in which a term is no insult.
EXCEPTIONS = ("pond scum", "clown fish", "class clown", "sore loser", "bastard sword", "flame retard")
#: Cyrillic and Greek letters that look like Latin ones, and the Latin letters below them.
LOOKALIKES = "абвеѕіјкмнорстухԁɡԛԝαβεικνορτυχ"
LATIN = "abbesijkmhopctyxdgqwabeiknoptux"
INVISIBLE = "­​‌‍⁠﻿"
FOLDS = str.maketrans(LOOKALIKES, LATIN, INVISIBLE) | {0xFF41 + i: 0x61 + i for i in range(26)}
#: What stands for a letter when it touches one.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
STAND_IN = re.compile(r"[0134578](?=[^\W\d_])|(?<=[^\W\d_])[0134578]|(?<![^\s])[@$](?=[^\W\d_])|(?<=[^\W\d_])[@$](?=[^\W\d_])")
WORD = re.compile(r"[^\W\d_]+")


#: Letters of the stems; a term that ends in * stands for all words that begin so.
STEMS = (5, 7)


def terms_of(text: str) -> set[str]:
    """The words of a folded text, and the stems of the longer ones."""
    words = set(WORD.findall(text))
    return words.union(*({word[:size] + "*" for word in words if len(word) > size} for size in STEMS))


def fold(text: str) -> str:
    text = text.lower()
    if not text.isascii():
        text = text.translate(FOLDS)
    return STAND_IN.sub(lambda m: DIGITS[m[0]], text)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and how the score follows from their weight and the text's length."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 2.0
    length_slope: float = -0.5
    offset: float = -1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in [*self.weights.items(), *((phrase, 0.0) for phrase in self.exceptions)]:
            found.add_word(term.rstrip("*"), (len(term.rstrip("*")), weight, term.endswith("*")))
        found.make_automaton()
        return found


def weigh(text: str, terms: ahocorasick.Automaton) -> tuple[float, float]:
    """Logarithms of the weight of a folded text's terms and of its length; both 0 without terms."""
    total, hits = 0.0, []
    for last, (length, weight, stem) in terms.iter(text) if len(terms) else ():
        start, end = last - length + 1, last + 1
        if (start == 0 or not text[start - 1].isalpha()) and (
            stem or end == len(text) or not text[end].isalpha()
        ):
            if hits and hits[-1][0] <= start and hits[-1][2] == end:
                continue  # part of the longer term that ends here too
            while hits and hits[-1][0] >= start:  # a longer term takes the place of those in it
                total -= hits.pop()[1]
            hits.append((start, weight, end))
            total += weight
    return (math.log1p(total), math.log1p(text.count(" ") / 100)) if total > 1e-9 else (0.0, 0.0)


def term_counts(labelled: DataFrame) -> DataFrame:
    """``term`` with the numbers of toxic and of clean documents that hold it; rows have ``text`` and ``label``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[label].update(terms_of(fold(text.as_py() or "")))
            terms = list(seen[0] | seen[1])
            yield pa.record_batch(
                [pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))],
                names=["term", "toxic", "clean"],
            )

    return labelled.select("text", "label").mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def learn_weights(labelled: DataFrame, toxic: int, clean: int, most_terms: int = 5000) -> dict[str, float]:
    """Log-odds weights of the terms that toxic documents hold far more often than clean ones.

    A term counts if its likelihood ratio beats what the best of all terms
    would reach by chance. The ``most_terms`` with the most evidence are kept.
    """
    counts = term_counts(labelled).where("toxic + clean > 1").cache()
    expected = (F.col("toxic") + F.col("clean")) * toxic / (toxic + clean)
    others = (F.col("toxic") + F.col("clean")) - expected
    ratio = 2 * (
        F.when(F.col("toxic") > 0, F.col("toxic") * F.log(F.col("toxic") / expected)).otherwise(0.0)
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / others)).otherwise(0.0)
    )
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    bar = 2 * math.log(counts.count() + 2)
    kept = counts.select("term", weight.alias("weight"), ratio.alias("ratio")).where(
        (F.col("ratio") > bar) & (F.col("weight") > math.log(6)) & (F.length("term") > 2)
    )
    found = {r.term: r.weight for r in kept.orderBy(F.desc("ratio"), "term").limit(most_terms).collect()}
    counts.unpersist()
    return found


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> list[float]:
    """Slope of each column and offset of a lightly penalised logistic curve, by Newton's method."""
    rows = np.column_stack([x, np.ones(len(x))])
    b = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ b, -30, 30)))
        slope = rows.T @ (p - y) + 0.1 * b
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(b))
        b = b - np.linalg.solve(bend, slope)
    return b.tolist()


def weigh_documents(docs: DataFrame, lexicon: Lexicon, extra: str = "doc_id long") -> DataFrame:
    """One column of each row (named and typed by ``extra``) with ``weight`` and ``length`` of its text (see ``weigh``)."""
    name = extra.split()[0]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = lexicon.automaton()
        for batch in batches:
            found = np.array([weigh(fold(text.as_py() or ""), terms) for text in batch.column(1)], float).reshape(-1, 2)
            yield pa.record_batch([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], names=[name, "weight", "length"])

    return docs.select(name, "text").mapInArrow(measure, f"{extra}, weight double, length double")


def learn_lexicon(docs: DataFrame, labels: DataFrame, fit_rows: int = 40_000) -> Lexicon:
    """Learns terms, weights and score from at most ``fit_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean; others are ignored).
    Without labels of both classes, the known insults alone make the lexicon.
    """
    plain = dict.fromkeys(INSULTS, 3.0)
    rows = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int"))
    picked = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").cache()
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Lexicon(plain)
    weights = plain | learn_weights(labelled, counts[1], counts[0])
    fitted = weigh_documents(labelled, Lexicon(weights), "label int").toPandas()  # three numbers a row
    labelled.unpersist()
    return Lexicon(weights, EXCEPTIONS, *fit_logistic(fitted[["weight", "length"]].to_numpy(), fitted["label"].to_numpy()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Scores every document's whole text between 0 (clean) and 1 (toxic).

    Returns ``doc_id`` and ``score``, one row per input row. Null and empty
    texts get the score of a text without any term.
    """
    odds = F.col("weight") * lexicon.slope + F.col("length") * lexicon.length_slope + lexicon.offset
    return weigh_documents(docs, lexicon).select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
