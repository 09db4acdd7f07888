"""Encoding and decoding with a sentencepiece model.

When no piece of the model crosses a white-space marker, the marked words of a
text are encoded independently of one another. Each task keeps a table of the
distinct marked words, segments each once, and joins ids and decoded words back
by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spraymap.llm.chunks import piece_table, slices
from spraymap.session import ship_package

ENCODED_SCHEMA = "doc_id bigint, ids array<int>, decoded string"


def encode_and_decode(documents: DataFrame, model_file: str, end_id: int) -> DataFrame:
    """The ids of each text of ``documents`` (doc_id, text, any other columns), and the text they decode to.

    ``ids`` are those that the library gives for the whole text, and ``end_id``.
    A null text counts as empty. Raises an error for a model with pieces that
    cross a marker. ``model_file`` must be readable on every executor.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model_file)
        for batch in batches:
            for some, texts in slices(batch, "text"):
                ids, lengths, decoded = table.ids_and_decoded(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                ends = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(decoded)],
                    ["doc_id", "ids", "decoded"],
                )

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)
