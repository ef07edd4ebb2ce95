"""The pipeline's stages on rows whose ids are missing or repeated; all data is made up for the tests."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, hide_personal_data, keep_good, keep_one_of_alike, mix, run


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string")


def test_every_row_is_judged_by_its_own_text(spark):
    rng = random.Random(8)
    alike, other = (" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(2))
    private = rows_of(spark, [(None, "ask a@b.com now"), (7, "write to me@x.org"), (7, "x@y.net wrote"), (7, "nothing here")])
    hidden = hide_personal_data(spark, private, "")
    assert sorted(r.text for r in hidden.collect()) == ["<email> wrote", "ask <email> now", "nothing here", "write to <email>"]
    kept = keep_one_of_alike(spark, rows_of(spark, [(None, alike), (3, alike), (3, alike), (5, alike), (3, other), (None, other)]), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(3, alike), (3, other)])
    good = keep_good(spark, rows_of(spark, [(None, "short"), (1, alike), (1, "short")]), "")
    assert [(r.doc_id, r.text) for r in good.collect()] == [(1, alike)]
    assert mix(spark, good, "").count() == 1


def test_any_column_names_pass_through(spark):
    names = ["row_number", "_row", "spans", "place", "number", "Row_Number_"]
    rows = [(i, f"write to a{i}@b.com or not", "en", "s", *[0] * len(names)) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for stage in (keep_one_of_alike, hide_personal_data, mix):
        docs = stage(spark, docs, "")
    kept = docs.select("doc_id", "text", *names).collect()
    assert sorted(map(tuple, kept)) == [(i, "write to <email> or not", *[0] * len(names)) for i in range(3)]


@pytest.mark.parametrize("stage", [s for _, s in STAGES])
def test_no_documents(spark, stage):
    assert stage(spark, rows_of(spark, []), "").count() == 0


def test_whole_run(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(90)) + " a@b.org" for _ in range(30)]
    docs = rows_of(spark, [*enumerate(texts), (30, texts[0]), (31, None), (32, ""), (33, "short"), (34, "again and again " * 50)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokens = run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in tokens) == list(range(30))
    assert all(r.n_tokens == len(r.ids) // 4 > 90 for r in tokens)
