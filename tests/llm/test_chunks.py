"""Chunk tables give the ids that the libraries give for whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spraymap.llm import chunks

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# Made-up texts with blanks, control characters, special strings and combining marks in odd places.
PARTS = st.sampled_from(
    ["a", "Word", "it's", " ", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "́", "é", "ΑΣ", "İ",
     "漢字", "12", "...", "!", "<|endoftext|>", "<|", "</s>", "▁", "\0", "🙂", "ﬁ"]
)
TEXTS = st.lists(PARTS, max_size=14).map("".join)
_LOADED = {}


def loaded(path, load):
    if path not in _LOADED:
        _LOADED[path] = load(path)
    return _LOADED[path]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=600, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_json_ids(name, texts):
    path = os.path.join(FOLDER, name)
    ids, lengths = chunks.json_table(path).ids(texts)
    want = [loaded(path, Tokenizer.from_file).encode(t, add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


@settings(max_examples=1000, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_pieces(texts):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = loaded(path, lambda p: SentencePieceProcessor(model_file=p))
    ids, lengths, decoded = chunks.piece_table(path).ids_and_decoded(texts)
    want = [model.encode(t) for t in texts]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]
    assert decoded == [model.decode(w) for w in want]


def test_bounded_table_forgets_new_chunks():
    table = chunks.ChunkTable(str.split, lambda new: [[len(w)] * 2 for w in new], keep=2)
    assert table.lengths(["a bb", ""]).tolist() == [4, 0]
    for _ in range(2):
        ids, lengths = table.ids(["ccc dddd a", "bb"])
        assert ids.tolist() == [3, 3, 4, 4, 1, 1, 2, 2] and lengths.tolist() == [6, 2]
        assert len(table._codes) == 2
