"""Ids and decoded texts equal those of the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from dimforge.llm.sentencepiece_bpe import BpeModel, decode_ids, encode_texts

PARTS = ["a", "b", "e", "s", "t", " ", "  ", "the", "ing", "é", "ß", "中", "文", "😀", "\0", "\n", "<s>", "0", "=", "Please", "return",
         "ﬁ", "́", "▁"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return BpeModel(path)


def same(model, path, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = [library.encode(t, add_bos=True, add_eos=True) for t in texts]
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == want
    assert model.decode(ids).to_pylist() == [library.decode(i) for i in want]


def test_short_texts(model, path):
    rng = random.Random(3)
    same(model, path, ["", " ", "a"] + ["".join(rng.choices(PARTS, k=rng.randint(0, 50))) for _ in range(5000)])


def test_runs_of_spaces(model, path):
    same(model, path, [" " * k + end for k in range(60) for end in ("", "b", "\n")])


def test_long_texts_without_word_borders(model, path):
    rng = random.Random(9)
    same(model, path, ["ab" * 20_000, "a" * 50_000, "=" * 10_001, "".join(rng.choices("abcdefABCDEF0123456789+/", k=50_000)), " " * 50_000])


def test_frames(model, rows):
    docs = rows([(1, "Hello  world", "x"), (2, None, "x"), (None, "", "x")], "doc_id int, text string, ids string")
    out = {r.doc_id: r for r in decode_ids(encode_texts(docs, model), model).collect()}
    assert out[1].decoded == "Hello  world" and len(out[2].ids) == len(out[None].ids) == 2 and out[2].decoded == ""
    assert encode_texts(docs.limit(0), model).collect() == []
