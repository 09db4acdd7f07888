"""Token alignment against a plain version that encodes whole texts."""

import os
import random
from collections import Counter

import pytest

from spraymap.llm.alignment import align_tokens, byte_alphabet

NAMES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in NAMES]


def plain_alignments(texts, files):
    """For each text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups), by comparing all byte ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    alphabet, per_text, counts = byte_alphabet(), [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            per_text.append(([], [], [], []))
            continue
        a_ends, b_ends = ([sum(map(len, x[: i + 1])) for i in range(len(x))] for x in (a_bytes, b_bytes))
        links = [
            (i, j)
            for i, x, e in zip(a, a_bytes, a_ends)
            for j, y, f in zip(b, b_bytes, b_ends)
            if e - len(x) < f and f - len(y) < e
        ]
        counts.update(links)
        groups, start = [], -1
        for end in sorted(set(a_ends) & set(b_ends)):
            inside = [[str(i) for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(map(",".join, inside)))
            start = end
        per_text.append((a, b, groups, links))
    best = {}
    for (i, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (len(a), len(b), len(g), len(k), sum(counts[x] == best[x[1]] for x in k), sum(counts[x] for x in k), ";".join(g))
        for a, b, g, k in per_text
    ]


@pytest.mark.parametrize("common_pairs", [1 << 20, 40, 0])
def test_alignment_is_that_of_whole_texts(spark, files, common_pairs):
    random.seed(11)
    parts = ["the", "über", "dont", "don't", "naïve", "12,5", "\n", "  ", "x\ty", "<|endoftext|>", "</s>", "日本", "😀", "<0x41>", "a▁b", " ", "\x1c", "antidisestablishment"]
    weights = [9, 5, 5, 5, 5, 5, 3, 2, 2, 1, 1, 2, 2, 1, 0.2, 1, 1, 5]
    texts = [" ".join(random.choices(parts, weights, k=random.randint(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "\n", "  a", "a ", "\x00", "word " * 800, "y" * 3000] + [texts[0]] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in align_tokens(rows, *files, common_pairs=common_pairs).collect()}
    want = plain_alignments(texts, files)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == want[i], repr(text)


def test_empty_table_repeated_ids_and_extra_columns(spark, files):
    schema = "doc_id long, text string, row long, pair string, n int, groups int"
    assert align_tokens(spark.createDataFrame([], schema), *files).collect() == []
    rows = [(1, "a b", 1, "x", 2, 3), (1, "a b", 1, "x", 2, 3), (None, "c", None, None, None, None)]
    got = align_tokens(spark.createDataFrame(rows, schema), *files).collect()
    assert sorted((str(r.doc_id), r.n_a, r.n_groups, r.count_sum) for r in got) == [("1", 2, 2, 4), ("1", 2, 2, 4), ("None", 1, 1, 1)]
