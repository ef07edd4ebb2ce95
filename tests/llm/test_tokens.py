"""Encoding, decoding and counting against the sentencepiece library."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from voltaic.llm.piece_codec import encode_documents, load_codec, read_model
from voltaic.llm.queries import model_path
from voltaic.llm.token_counts import count_tokens, load_counter

TEXTS = [
    None, "", "   ", "  a  b ", "A\tb\n\nc", "▁x a▁b", "<s>x</s> 😀 ½ Ａ².5", "a\0b", "日本語 テスト 벨벨", "x" * 5000, " " * 300,
    "the same text", "the same text", "É" * 33 + "!!" * 20,
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def test_documents_like_the_library(documents, library):
    docs = documents(TEXTS)
    for row in encode_documents(docs, model_path()).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, model_path()).collect()}
    assert counts == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert encode_documents(docs.limit(0), model_path()).count() == count_tokens(docs.limit(0), model_path()).count() == 0


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aeionrst  THE.,%&²1٣²ꙋ́éß日▁\n"), max_size=60) | st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
def test_any_text_like_the_library(text):
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = processor.encode(text, add_bos=True, add_eos=True)
    packed = load_codec(model).encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert load_codec(model).decode(packed) == processor.decode(ids)
    assert load_counter(model).of(text) == len(ids) - 2


@pytest.mark.parametrize("char", ["\0", "\U0001d400", "\u1200", "ab", "the"])
def test_very_long_parts(library, char):
    text = "a" + char * (1_000_000 if char == "ab" else 100_000) + " b"
    codec = load_codec(read_model(model_path()))
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
