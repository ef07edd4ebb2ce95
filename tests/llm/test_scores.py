"""Quality, toxicity and perplexity on small corpora that the tests make up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm.perplexity_rules import ORDER, LetterModel, apply_quality_rules, fit_models, letter_keys, repeated_words, split_words
from voltaic.llm.quality_score import score_quality
from voltaic.llm.toxicity import fold, learn_lexicon, score_toxicity


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "green", "table", "winter", "letter", "music"]) + rng.choice(["", "s", "ed"]) for _ in range(n)) + "."


def test_quality_on_held_out_documents(documents, spark):
    rng = random.Random(1)
    good = [sentence(rng, rng.randrange(20, 200)) for _ in range(150)]
    poor = [" ".join(w + "$$" for w in sentence(rng, rng.randrange(20, 200)).split()) for _ in range(150)]
    texts = [t for pair in zip(good, poor) for t in pair] + [None, ""]
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).alias("label"))
    scores = {r.doc_id: r.score for r in score_quality(documents(texts), labels).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 2 == 0) for i in range(200, 300)]) > 0.95
    assert {r.score for r in score_quality(documents(texts[:3]), labels.limit(0)).collect()} == {0.5}


def test_toxicity_on_held_out_documents(documents, spark):
    rng = random.Random(3)
    texts = [sentence(rng, 60) + (rng.choice([" You grobnik!", " GR0BNIK", " idiоt"]) if i % 3 == 0 else "") for i in range(300)] + [None, ""]
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    docs = documents(texts)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn_lexicon(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(200, 300)) and scores[300] == scores[301] < 0.3
    calm = documents(["He is the class clown and a sore loser.", "What an idiot"])
    assert [r.score >= 0.3 for r in score_toxicity(calm, learn_lexicon(docs, labels.limit(0))).orderBy("doc_id").collect()] == [False, True]


def test_folding():
    assert fold("1D10T M0r0n іdiot s​cum") == "idiot moron idiot scum"


def test_letter_probabilities_add_up():
    words = ["river", "rivers", "stone", "stoned", "green", "rs"]
    keys, lengths = letter_keys(words)
    assert lengths.tolist() == [len(w) + 1 for w in words]
    model = LetterModel.fit(*np.unique(keys, return_counts=True))
    letters = model.keys[0]
    for context in ("\2\2\2", "riv", "zzz", "ers"):
        key = 0
        for char in context:
            key = key << 16 | ord(char)
        total = np.exp(model._log(np.uint64(key << 16) | letters, ORDER - 1)).sum()
        assert 0.8 < total < 1.0001


def test_measures():
    assert split_words(" a\tb c\x1fd \r\n") == ["a", "b c\x1fd"]
    assert repeated_words("a b c x a b c y a b c".split()) == 9 and repeated_words("a a a a".split()) == 4 and repeated_words([]) == 0


def test_rules_reject_odd_texts_and_keep_plain_ones(documents):
    rng = random.Random(4)
    texts = [sentence(rng, 120) for _ in range(60)] + [" ".join("".join(rng.choices("qxzwvkj", k=6)) for _ in range(80)), None, "short", "again and " * 90]
    rows = {r.doc_id: r for r in apply_quality_rules(documents(texts, lang=["en"] * 60 + [None if i == 2 else "en" for i in range(4)])).collect()}
    assert [i for i, r in rows.items() if not r.kept] and sum(rows[i].kept for i in range(60)) >= 58
    assert not any(rows[i].kept for i in (61, 62, 63)) and [rows[i].base_failed for i in (60, 61, 62, 63)] == [False, True, True, True]
    assert not rows[60].kept and rows[61].n_words == 0
    with pytest.raises(StopIteration):
        next(iter(apply_quality_rules(documents([], lang=[])).collect()))


def test_small_language_keeps_its_model(documents):
    letters = np.random.default_rng(6).integers(0x4E00, 0x9FFF, (84, 50_000), dtype=np.uint32)
    letters[:, ::50] = ord(" ")
    texts = [row.tobytes().decode("utf-32-le") for row in letters]  # over four million different letter n-grams
    models = fit_models(documents([*texts, "few words"], lang=["aa"] * 84 + ["zz"]))
    assert set(models) == {"aa", "zz"} and len(models["aa"].keys[-1]) > 4_000_000 and len(models["zz"].keys[-1]) == 10


def test_perplexity_rejects_poor_texts_and_keeps_good_ones(spark):
    """Labels play no part in the rules, so all of them are held out."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    judged = apply_quality_rules(docs).where("NOT base_failed").join(labels.where("quality IS NOT NULL"), "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] >= 0.99 and kept[0] < 0.35
