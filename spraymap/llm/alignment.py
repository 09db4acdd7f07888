"""Alignment of the tokens of two tokenizers, byte by byte, with corpus-wide counts.

Tokenizer A is byte-level BPE, tokenizer B a sentencepiece model. Neither joins
characters across a blank between two visible ones, so texts are cut there and each
distinct chunk is aligned once in a worker. An array names for each A id the B id with the
same bytes. Where these two stand for the same place of a text, they are counted in a
vector of vocabulary length; only pairs of other groups are shuffled.

The most frequent pairs, at most ``common_pairs``, are then looked up in place. The
rest are joined, so that every link is weighed by its exact count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spraymap.llm.chunks import slices
from spraymap.session import ship_package, written

COUNTS = "pair bigint, n bigint, same array<bigint>"
ALIGNED_COLUMNS = [
    "doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"
]
ALIGNED = ", ".join(f"{name} bigint" for name in ALIGNED_COLUMNS[:8]) + ", groups string, rare array<bigint>"
#: Distinct pairs that a task counts before it hands them on.
PAIRS_IN_TASK = 1_000_000
#: Characters of text that a task aligns at a time.
SLICE_CHARS = 4_000_000
#: A pair of ids as one number: the B id in the upper half.
HALF = 1 << 32

_CUT = re.compile(r"(?<=\S)(?= \S)")


def byte_alphabet() -> dict[str, int]:
    """The characters with which byte-level BPE writes bytes: visible ones stand for themselves, others follow from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codes(dict):
    """Numbers chunks in the order they are met."""

    def __init__(self) -> None:
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = code = len(self)
        self.fresh.append(chunk)
        return code


class Aligner:
    """Aligned tokens of the distinct chunks met so far; forgets them all beyond ``keep`` chunks."""

    def __init__(self, a_file: str, b_file: str, keep: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.keep = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file), keep
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{b_file} has pieces that cross a blank; chunks can't be encoded alone")
        alphabet = byte_alphabet()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        # Of two pieces with the same bytes, the model uses the byte's own only if it has no other.
        by_bytes = {x: i for i, x in sorted(enumerate(self.b_bytes), key=lambda item: not self.b.is_byte(item[0]))}
        self.same = np.array([by_bytes.get(x, -1) for x in self.a_bytes], np.int64)
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)], np.int64) for x in (self.a_bytes, self.b_bytes))
        self.weights: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        self._clear()

    def _clear(self) -> None:
        self.codes = Codes()
        self.is_spelled = np.empty(0, bool)
        #: For each chunk: A tokens, B tokens, groups, links, links that are their B id's best, sum of counts.
        self.numbers = np.empty((0, 6), np.int64)
        self.groups: list[pa.Array] = []
        self.pairs, self.ends, self.weighed = np.empty(0, np.int64), np.zeros(1, np.int64), 0
        #: Of each pair, whether both tokens have the same place and the ids that ``same`` names.
        self.is_same = np.empty(0, bool)
        self.is_rare = np.empty(0, bool)

    def weigh_by(self, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> None:
        """Sets the counts of common pairs, in order of ``pairs``, and the highest count of each B id."""
        if self.weights is None or self.weights[0] is not pairs:
            self.weights, self.weighed = (pairs, counts, best), 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all chunks, text after text, and the number of chunks of each text."""
        if len(self.codes) > self.keep:
            self._clear()
        chunks = [_CUT.split(" " + text) if text else [] for text in texts]
        counts = np.fromiter(map(len, chunks), np.int64, len(chunks))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(chunks)), np.int64, counts.sum())
        if self.codes.fresh:
            self._learn(self.codes.fresh)
            self.codes.fresh = []
        return codes, counts

    def _learn(self, chunks: list[str]) -> None:
        # A encodes runs of chunks faster than each alone. Its tokens spell all bytes, which tells where a chunk ends.
        a = [e.ids for e in self.a.encode_batch_fast(_runs(chunks), add_special_tokens=False)]
        b = self.b.encode([c[1:] for c in chunks], num_threads=1)
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        sizes = np.fromiter((len(c.encode()) for c in chunks), np.int64, len(chunks))
        n_a = np.diff(np.searchsorted(np.cumsum(self.a_sizes[a_ids]), np.cumsum(sizes), "right"), prepend=0)
        n_b = np.fromiter(map(len, b), np.int64, len(b))
        is_spelled = self._spelled(chunks, sizes, a_ids, n_a, b_ids, n_b)
        a_ids, b_ids = a_ids[np.repeat(is_spelled, n_a)], b_ids[np.repeat(is_spelled, n_b)]
        n_a, n_b = n_a * is_spelled, n_b * is_spelled

        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_starts, b_starts = a_ends - self.a_sizes[a_ids], b_ends - self.b_sizes[b_ids]
        # The B tokens that overlap an A token run from the first that ends after its start to the last that starts before its end.
        first = np.searchsorted(b_ends, a_starts, "right")
        links = np.searchsorted(b_starts, a_ends, "left") - first
        ends = np.cumsum(links)
        linked = np.repeat(first - ends + links, links) + np.arange(links.sum())
        is_same = (a_starts == b_starts[first]) & (a_ends == b_ends[first]) & (self.same[a_ids] == b_ids[first])
        n_links = _sums(links, n_a)
        # Offsets at which tokens of both end; each closes a group.
        a_closes, b_closes = (np.flatnonzero(np.isin(x, y)) + 1 for x, y in ((a_ends, b_ends), (b_ends, a_ends)))
        n_groups = np.diff(np.searchsorted(a_closes, np.cumsum(np.append(0, n_a)), "right"))
        groups = pc.binary_join_element_wise(_joined(_as_text(a_ids), a_closes, ","), _joined(_as_text(b_ids), b_closes, ","), "|")

        zeros = np.zeros_like(n_a)
        self.groups.append(_joined(groups, np.cumsum(n_groups), ";"))
        self.numbers = np.concatenate([self.numbers, np.stack([n_a, n_b, n_groups, n_links, zeros, zeros], 1)])
        self.is_spelled = np.concatenate([self.is_spelled, is_spelled])
        self.is_rare = np.concatenate([self.is_rare, np.zeros(len(chunks), bool)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(n_links)])
        self.pairs = np.concatenate([self.pairs, b_ids[linked] * HALF + np.repeat(a_ids, links)])
        self.is_same = np.concatenate([self.is_same, np.repeat(is_same, links)])

    def _spelled(
        self, chunks: list[str], sizes: np.ndarray, a_ids: np.ndarray, n_a: np.ndarray, b_ids: np.ndarray, n_b: np.ndarray
    ) -> np.ndarray:
        """Whether the tokens of both spell each chunk."""
        fits = (_sums(self.a_sizes[a_ids], n_a) == sizes) & (_sums(self.b_sizes[b_ids], n_b) == sizes)
        as_bytes = lambda parts: np.frombuffer(b"".join(parts), np.uint8)
        want = as_bytes(["".join(compress(chunks, fits.tolist())).encode()])
        a = as_bytes(map(self.a_bytes.__getitem__, a_ids[np.repeat(fits, n_a)].tolist()))
        b = as_bytes(map(self.b_bytes.__getitem__, b_ids[np.repeat(fits, n_b)].tolist()))
        fits[fits] = _sums((a != want) | (b != want), sizes[fits]) == 0
        return fits

    def groups_of(self, codes: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The groups of each text, of which text i has the next ``counts[i]`` chunks."""
        self.groups = [pa.concat_arrays(self.groups)] if self.groups else [pa.array([], pa.string())]
        return _joined(self.groups[0].take(pa.array(codes)), np.cumsum(counts), ";")

    def links_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``pairs`` the links of the chunks ``codes`` stand, chunk after chunk, and how many each has."""
        sizes = self.ends[codes + 1] - self.ends[codes]
        ends = np.cumsum(sizes)
        return np.repeat(self.ends[codes] - ends + sizes, sizes) + np.arange(len(ends) and ends[-1]), sizes

    def weigh(self) -> None:
        """Adds the counts of their pairs to chunks learned since the last call; marks those with a pair that isn't common."""
        pairs, counts, best = self.weights
        start = self.ends[self.weighed]
        mine = self.pairs[start:]
        at = np.minimum(np.searchsorted(pairs, mine), max(len(pairs) - 1, 0))
        known = pairs[at] == mine if len(pairs) else np.zeros(len(mine), bool)
        n = np.where(known, counts[at], 0) if len(pairs) else np.zeros(len(mine), np.int64)
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (known & (n == best[mine // HALF]), n, ~known)]
        ends = self.ends[self.weighed :] - start
        self.numbers[self.weighed :, 4], self.numbers[self.weighed :, 5] = (np.diff(x[ends]) for x in sums[:2])
        self.is_rare[self.weighed :] = np.diff(sums[2][ends]) > 0
        self.weighed = len(self.numbers)

    def rare_pairs(self, codes: np.ndarray) -> np.ndarray:
        """The pairs of all links of the chunks ``codes`` that aren't common."""
        pairs = self.pairs[self.links_of(codes[self.is_rare[codes]])[0]]
        return pairs[~np.isin(pairs, self.weights[0])]


def _runs(chunks: list[str], most: int = 1000) -> list[str]:
    """The chunks, with those joined that start with one blank and have no other white space at their ends."""
    runs = []
    for can_join, some in groupby(chunks, lambda c: c.strip() == c[1:]):
        part = list(some)
        step = most if can_join else 1
        runs += ["".join(part[i : i + step]) for i in range(0, len(part), step)]
    return runs


def _as_text(ids: np.ndarray) -> pa.Array:
    return pa.array(ids).cast(pa.string())


def _joined(parts: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Joins the texts ``parts`` up to each of ``ends``."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.append(0, ends)), parts), separator)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` for each text, of which text i has the next ``counts[i]``."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    last = np.cumsum(counts)
    return total[last] - total[last - counts]


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner(a_file: str, b_file: str) -> Aligner:
    """This worker's aligner for two vocabulary files."""
    if (a_file, b_file) not in _ALIGNERS:
        _ALIGNERS[a_file, b_file] = Aligner(a_file, b_file)
    return _ALIGNERS[a_file, b_file]


def _counted(pairs: np.ndarray | None, n: np.ndarray | None, same: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of counted pairs, or one row with the vector of counts by A id."""
    size = 1 if pairs is None else len(pairs)
    vector = pa.nulls(size, pa.list_(pa.int64())) if same is None else pa.array([same])
    numbers = [pa.nulls(size, pa.int64()) if x is None else pa.array(x) for x in (pairs, n)]
    return pa.RecordBatch.from_arrays([*numbers, vector], ["pair", "n", "same"])


def _add_up(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, times, len(distinct)).astype(np.int64)


def count_pairs(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How often each pair (the B id in the upper half of a long, the A id in the lower) is linked in all texts."""
    spark = documents.sparkSession
    ship_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = aligner(a_file, b_file)
        same, none = np.zeros(len(table.same), np.int64), np.empty(0, np.int64)
        pairs, n = none, none
        for batch in batches:
            for _, texts in slices(batch, "text", SLICE_CHARS):
                codes, counts = table.encode(texts)
                is_spelled = _sums(~table.is_spelled[codes], counts) == 0
                seen = np.bincount(codes[np.repeat(is_spelled, counts)])
                links, sizes = table.links_of(np.flatnonzero(seen))
                times, is_same = np.repeat(seen[seen > 0], sizes), table.is_same[links]
                same += np.bincount(table.pairs[links[is_same]] % HALF, times[is_same], len(same)).astype(np.int64)
                pairs, n = _add_up(np.append(pairs, table.pairs[links[~is_same]]), np.append(n, times[~is_same]))
                if len(pairs) > PAIRS_IN_TASK:
                    yield _counted(pairs, n)
                    pairs, n = none, none
        yield _counted(pairs, n)
        yield _counted(None, None, same)

    counted = written(documents.select("text").mapInArrow(count, COUNTS), "token-pairs")
    same = counted.where("same is not null").select(F.posexplode("same").alias("a", "n")).where("n > 0")
    same = same.groupBy("a").agg(F.sum("n").alias("n")).toPandas()  # at most one row for each A id
    b_ids = aligner(a_file, b_file).same[same["a"].to_numpy(np.int64)]
    same = pa.table({"pair": pa.array(b_ids * HALF + same["a"].to_numpy(np.int64)), "n": pa.array(same["n"], pa.int64())})
    counted = counted.where("pair is not null").select("pair", "n").unionByName(spark.createDataFrame(same))
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


def _least_common(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` pairs reach."""
    by_bits = counts.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("pairs")).collect()
    least, total = 1 << 62, 0
    for bits, pairs in sorted(by_bits, reverse=True):
        total += pairs
        if total > most:
            break
        least = 1 << (bits - 1)
    return least


def align_tokens(
    documents: DataFrame,
    a_file: str,
    b_file: str,
    common_pairs: int = 1 << 20,
    groups: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Aligns the tokens of each text of ``documents`` (doc_id, text, any other columns), one row per input row.

    A encodes a blank and the text; B encodes the text, before which it puts a blank
    itself. Tokens that share a byte are linked. Where tokens of both end at the same
    byte, a group ends. Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair of ids is
    the most frequent of its B id in the corpus), count_sum (how often the pair of each link is linked in the corpus, added
    up) and ``groups``, written as ``a1,a2|b1;a3|b2`` and passed through the function of that name. Texts
    that are null or empty, or whose tokens don't spell the text, have no tokens: zeros and an empty string.

    ``a_file`` is a file of the tokenizers library, ``b_file`` a sentencepiece model;
    every executor must be able to read both.
    """
    spark = documents.sparkSession
    totals = written(count_pairs(documents, a_file, b_file), "token-pair-counts")
    highest = totals.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("n").alias("highest")).toArrow()  # one row for each B id
    best = np.zeros(len(aligner(a_file, b_file).b_bytes), np.int64)
    best[highest["b"].to_numpy()] = highest["highest"].to_numpy()
    least = _least_common(totals, common_pairs)
    common = totals.where(F.col("n") >= least).toArrow().sort_by("pair")  # at most ``common_pairs`` rows
    weights = spark.sparkContext.broadcast((common["pair"].to_numpy(), common["n"].to_numpy(), best))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = aligner(a_file, b_file)
        table.weigh_by(*weights.value)
        for batch in batches:
            for some, texts in slices(batch, "text", SLICE_CHARS):
                codes, counts = table.encode(texts)
                table.weigh()
                is_spelled = _sums(~table.is_spelled[codes], counts) == 0
                has_rare = is_spelled & (_sums(table.is_rare[codes], counts) > 0)
                numbers = _sums(table.numbers[codes], counts) * is_spelled[:, None]
                groups = table.groups_of(codes[np.repeat(is_spelled, counts)], counts * is_spelled)
                last = np.cumsum(counts)
                rare = [table.rare_pairs(codes[i - n : i]) if x else codes[:0] for i, n, x in zip(last, counts, has_rare)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("row"), *map(pa.array, numbers.T.copy()), groups, pa.array(rare, pa.list_(pa.int64()))],
                    ALIGNED_COLUMNS,
                )

    # Ids may be missing or repeated, so rows are told apart by numbers, which are written to stay the same.
    rows = documents.select(F.col("doc_id").cast("bigint"), "text", F.monotonically_increasing_id().alias("row"))
    aligned = rows.mapInArrow(align, ALIGNED).withColumn("groups", groups(F.col("groups")))
    aligned = written(aligned, "aligned-tokens")
    rare = totals.where(F.col("n") < least).withColumn("b", F.shiftright("pair", 32))
    rare = rare.join(F.broadcast(spark.createDataFrame(highest)), "b")
    rare = aligned.select("row", F.explode("rare").alias("pair")).join(rare, "pair").groupBy("row").agg(
        F.count_if(F.col("n") == F.col("highest")).alias("more_best"), F.sum("n").alias("more")
    )
    return aligned.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups",
    )
