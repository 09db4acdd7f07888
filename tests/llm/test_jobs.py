"""Token counts and packed sequences of whole tables against the tokenizers library."""

import os
import tempfile
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from spraymap.llm import jobs, packing

TEXTS = [None, "", "one two", "one two", "É漢字 <|endoftext|>\n\n\t x", "many ordinary words " * 4000, "ab " * 2100]


def tables(spark, rows):
    folder = tempfile.mkdtemp(prefix="spraymap-test-")
    # Columns named like results must not get in the way.
    schema = "doc_id bigint, text string, source string, n_tokens int, content string, start int, ids int"
    spark.createDataFrame([(i, t, "s", 1, "c", 2, 3) for i, t in rows], schema).write.parquet(f"{folder}/documents.parquet")
    return folder


def library_ids(name, text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids


def test_a_second_count_takes_over_stored_counts(spark):
    folder = tables(spark, [*enumerate(TEXTS), (None, "one two"), (2, "again")])
    cache = tempfile.mkdtemp(prefix="spraymap-test-") + "/cache"
    want = sorted((len((t or "").encode()), n := len(library_ids("byte_bpe_50k.json", t)), n > 512) for t in [*TEXTS, "one two", "again"])
    for _ in range(2):
        got = jobs.count_document_tokens(spark, folder, cache).collect()
        assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in got) == want
        # Each distinct text has been encoded once, in the first run.
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1
    assert jobs.count_document_tokens(spark, tables(spark, []), cache).collect() == []


def test_packed_documents_hold_each_token_once(spark):
    sequences, found = defaultdict(list), defaultdict(list)
    for r in jobs.pack_documents(spark, tables(spark, enumerate(TEXTS))).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    for i, text in enumerate(TEXTS):
        ids = np.array([*library_ids("word_bpe_49k.json", text), 1], "<u4")
        want = [(at, len(part := ids[at : at + 2048]), zlib.crc32(part.tobytes()), len(ids)) for at in range(0, len(ids), 2048)]
        assert sorted(found[i]) == want


def test_copies_without_id_are_spread_over_all_groups(spark):
    pieces = spark.createDataFrame([(None, 0, 700)] * 400, "doc_id bigint, start bigint, length bigint")
    packed = packing.pack(pieces, per_group=50).collect()
    assert len(packed) == 400
    assert len({r.sequence_id >> 32 for r in packed}) == 9
