"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into pieces that fit a sequence. Pieces are dealt at random
into groups of a few thousand, and each group is packed on its own by first-fit
decreasing: the largest piece first, always into the first sequence with room
for it, which a tournament tree over the free room finds in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.llm.chunks import json_table, slices
from spraymap.session import ship_package, written

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048) -> DataFrame:
    """The documents (doc_id, text, any other columns) as pieces of at most ``size`` tokens.

    A document's ids are those of its text, without special tokens, and ``end_id``;
    a null text counts as empty, which leaves ``end_id`` alone. Returns doc_id,
    start (ids before the piece), length, doc_tokens and ids (little-endian
    unsigned 32-bit numbers).
    """
    ship_package(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = json_table(tokenizer_file)
        for batch in batches:
            for some, texts in slices(batch, "text"):
                ids, lengths = table.ids(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
                lengths = lengths + 1
                pieces = -(-lengths // size)
                doc = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, lengths[doc] - start)
                offsets = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id").take(pa.array(doc)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(lengths[doc]),
                        pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES_SCHEMA)


def first_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it of each item, in the given order, each in the first bin with room.

    ``room`` is a tournament tree: leaves hold the free room of the bins, and every inner node the larger of its two.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(size - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, per_group: int = 4096, size: int = 2048, seed: int = 0) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, start, length up to ``size``, any other columns).

    Random groups of about ``per_group`` pieces leave little room unused. The pieces
    are written and numbered first: each goes its own way, also without id or with
    a repeated one, and a task that is repeated packs the same sequences again.
    Sequence ids are unique, not dense.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id bigint, offset bigint"

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_piece"], ascending=[False, True])
        bins, group["offset"] = first_fit(group["length"].tolist(), size)
        group["sequence_id"] = (int(key[0]) << 32) + np.array(bins)
        return group.drop(columns=["_group", "_piece"])

    numbered = written(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    groups = numbered.count() // per_group + 1
    dealt = numbered.withColumn("_group", F.pmod(F.xxhash64("_piece", F.lit(seed)), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(fill, schema)
