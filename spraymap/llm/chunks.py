"""Token ids by way of a table of distinct text chunks.

A tokenizer never joins characters across certain blanks. Texts are cut there,
each distinct chunk is encoded once, and the ids are joined back by position
with array operations. The table lives in a Python worker and serves all the
tasks that the worker runs; ``keep`` bounds it, and chunks beyond that bound
are forgotten after the batch that met them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Cut = Callable[[str], list[str]]
Encode = Callable[[list[str]], list[Sequence[int]]]

#: Characters of text handled at a time, whatever the size of the Arrow batch.
SLICE_CHARS = 8_000_000


class _Codes(dict):
    """Numbers chunks in the order they are met."""

    def __init__(self) -> None:
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = code = len(self)
        self.fresh.append(chunk)
        return code


class ChunkTable:
    """Ids of the distinct chunks met so far, and optionally their decoded text."""

    def __init__(self, cut: Cut, encode: Encode, decode: Callable | None = None, keep: int = 500_000) -> None:
        self.cut, self.encode, self.decode, self.keep = cut, encode, decode, keep
        self._codes = _Codes()
        self._ids = np.empty(1024, np.int32)
        self._ends = np.zeros(1024, np.int64)
        self._decoded: list[str] = []

    def _learn(self) -> None:
        fresh = self._codes.fresh
        ids = self.encode(fresh)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        before = len(self._codes) - len(fresh)
        used = int(self._ends[before])
        need = used + int(lengths.sum())
        if need > len(self._ids):
            self._ids = np.concatenate([self._ids[:used], np.empty(2 * need - used, np.int32)])
        if len(self._codes) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros(2 * len(self._codes) - len(self._ends) + 1, np.int64)])
        self._ids[used:need] = np.fromiter((i for one in ids for i in one), np.int32, need - used)
        self._ends[before + 1 : before + 1 + len(ids)] = used + np.cumsum(lengths)
        if self.decode:
            self._decoded += self.decode(ids)
        self._codes.fresh = []

    def _forget(self, size: int) -> None:
        """Back to the first ``size`` chunks if the table has outgrown its bound."""
        if len(self._codes) > self.keep:
            while len(self._codes) > size:
                self._codes.popitem()
            del self._decoded[size:]

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text."""
        return self._look_up(texts)[1]

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        return self._look_up(texts, want_ids=True)[:2]

    def ids_and_decoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """As :meth:`ids`, with each text as its ids decode."""
        return self._look_up(texts, want_ids=True, want_text=True)

    def _look_up(self, texts: list[str], want_ids: bool = False, want_text: bool = False):
        size = len(self._codes)
        chunks = [self.cut(t) for t in texts]
        counts = np.fromiter(map(len, chunks), np.int64, len(chunks))
        flat = [c for one in chunks for c in one]
        codes = np.fromiter(map(self._codes.__getitem__, flat), np.int64, len(flat))
        del flat, chunks
        if self._codes.fresh:
            self._learn()
        sizes = self._ends[codes + 1] - self._ends[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        last = np.cumsum(counts)
        lengths = ends[last] - ends[last - counts]
        ids = decoded = None
        if want_ids:
            ids = self._ids[np.repeat(self._ends[codes] - ends[:-1], sizes) + np.arange(ends[-1])]
        if want_text:
            parts = [self._decoded[c] for c in codes.tolist()]
            decoded = [" ".join(parts[b - n : b]) for b, n in zip(last.tolist(), counts.tolist())]
        self._forget(size)
        return ids, lengths, decoded


def slices(batch: pa.RecordBatch, column: str, chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with about ``chars`` characters of text at most, or one longer text; each with its texts (null: empty)."""
    sizes = np.asarray(pc.fill_null(pc.utf8_length(batch.column(column)), 0), np.int64)
    part = np.cumsum(sizes) // chars
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            some = batch.slice(a, b - a)
            yield some, [t or "" for t in some.column(column).to_pylist()]


_LOOSE = re.compile(r" (?:\s|\Z)")
_BEFORE_BLANK = re.compile(r"(?<=\S)(?= \S)")


def cut_before_blanks(text: str) -> list[str]:
    """Chunks for byte-level BPE, which opens a token at a blank between two visible characters.

    Only blanks followed by a visible character are cut; runs of white space and
    special strings stay whole, as their neighbours decide how they are split.
    """
    if "\0" in text or "<|" in text or _LOOSE.search(text):
        return _BEFORE_BLANK.split(text)
    return text.replace(" ", "\0 ").split("\0")


_SEPARATORS = re.compile("[^\\S\x1c-\x1f]+")


def cut_words(text: str) -> list[str]:
    """Chunks for tokenizers that drop white space: the words.

    Python also counts four control characters as white space; texts with them take the slower way.
    """
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [w for w in _SEPARATORS.split(text) if w]
    return text.split()


_MARKED = re.compile(" +[^ ]*")


def cut_marked_words(text: str) -> list[str]:
    """Chunks for sentencepiece models whose pieces have markers only at their start.

    Each chunk is a word with the blanks before it but one: the library puts one marker before any input.
    """
    text = text.replace("▁", " ")
    if not text or "  " in text or text[0] == " " or text[-1] == " ":
        return [c[1:] for c in _MARKED.findall(f" {text}")] if text else []
    return text.split(" ")


_TABLES: dict[tuple[str, str], ChunkTable] = {}


def _table(kind: str, path: str, make: Callable[[], ChunkTable]) -> ChunkTable:
    if (kind, path) not in _TABLES:
        _TABLES[kind, path] = make()
    return _TABLES[kind, path]


def _json_table(path: str) -> ChunkTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    drops_blanks = [e for e in encode(["a b"])[0]] == [i for one in encode(["a", "b"]) for i in one]
    return ChunkTable(cut_words if drops_blanks else cut_before_blanks, encode)


def json_table(path: str) -> ChunkTable:
    """This worker's table for a file of the tokenizers library.

    Meant for byte-level BPE that keeps blanks at the start of tokens and for BPE with word ends that drops them.
    """
    return _table("json", path, lambda: _json_table(path))


def _piece_table(path: str) -> ChunkTable:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.vocab_size())):
        raise ValueError(f"{path} has pieces that cross a marker; its words can't be encoded alone")
    marker = model.piece_to_id("▁")

    def encode(chunks: list[str]) -> list[list[int]]:
        return [i or [marker] for i in model.encode(chunks, num_threads=1)]

    return ChunkTable(cut_marked_words, encode, lambda ids: model.decode(ids, num_threads=1))


def piece_table(path: str) -> ChunkTable:
    """This worker's table for a sentencepiece model."""
    return _table("piece", path, lambda: _piece_table(path))
