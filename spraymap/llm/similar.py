"""Similarity join of texts on their sets of five-word shingles.

1. Each text gets a MinHash signature; texts that agree on all values of a band
   are linked, which joins them into candidate groups. With 40 bands of 6 values,
   a pair of similarity 0.8 is missed with a probability of 5 in a million.
2. Within a group, signatures are compared a few values at a time. A pair is
   dropped as soon as the posterior probability that it reaches the threshold
   falls below a tolerance; the remaining pairs are compared exactly.

A large group is cut into blocks, and each pair of blocks is a task's work. It
returns counts of links and a spanning forest of them, never the pairs. What the links
within a block connect is returned for the block alone, not again for each of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.llm.text import whole_text, words
from spraymap.operators.spatial import connected_labels
from spraymap.session import ship_package, written

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 6
#: Signature values compared at a time.
STEP = 24
#: Texts in a block, and the most that small groups bring to one task together.
BLOCK = 512

_RANDOM = np.random.default_rng(20_250_101)
_WORD_FACTORS = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * 2 + 1
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * 2 + 1
_SHIFTS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text, from its words' hashes; a text of fewer words has one shingle."""
    count = len(hashes)
    if not count:
        return np.empty(0, np.uint64)
    row = np.zeros(max(count, SHINGLE_WORDS), np.uint64)
    row[:count] = hashes.view(np.uint64)
    mixed = np.zeros(len(row) - SHINGLE_WORDS + 1, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        mixed += row[i : i + len(mixed)] * factor
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _WORD_FACTORS[0])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row for each non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_FACTORS)), np.uint32)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        out[:, i] = np.minimum.reduceat(flat * factor + shift, starts)
    return out


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` with which a pair may still reach the threshold.

    With a uniform prior, the posterior probability of a similarity over t after m
    matches of n is that of at most m successes in n + 1 trials of probability t.
    """
    total, n = 0.0, compared + 1
    for matches in range(compared + 1):
        total += comb(n, matches) * threshold**matches * (1 - threshold) ** (n - matches)
        if total >= tolerance:
            return matches
    return compared


def links(
    left: np.ndarray, right: np.ndarray, sets: list[np.ndarray], signs: np.ndarray, threshold: float, tolerance: float
) -> Iterator[tuple[int, int]]:
    """The pairs, one of ``left`` and one of ``right``, whose sets have at least the similarity ``threshold``."""
    a, b = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
    if left is right:
        a, b = a[a < b], b[a < b]
    matches = np.zeros(len(a), np.int32)
    for at in range(0, signs.shape[1], STEP):
        part = signs[:, at : at + STEP]
        matches += (part[a] == part[b]).sum(axis=1, dtype=np.int32)
        open_ = matches >= least_matches(at + part.shape[1], threshold, tolerance)
        a, b, matches = a[open_], b[open_], matches[open_]
    known: dict[int, frozenset] = {}
    for i, j in zip(a.tolist(), b.tolist()):
        x, y = (known.get(k) or known.setdefault(k, frozenset(sets[k].tolist())) for k in (i, j))
        shared = len(x & y)
        if shared >= threshold * (len(x) + len(y) - shared):
            yield i, j


def _forest(
    pairs: Iterable[tuple[int, int]], degrees: np.ndarray, known: Iterable[tuple[int, int]] = ()
) -> list[tuple[int, int]]:
    """Counts the links of each text in ``degrees``; returns enough of them to connect what they and the ``known`` ones connect."""
    parent = list(range(len(degrees)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i, j in known:
        parent[root(j)] = root(i)
    tree = []
    for i, j in pairs:
        degrees[i] += 1
        degrees[j] += 1
        if (a := root(i)) != (b := root(j)):
            parent[b] = a
            tree.append((i, j))
    return tree


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingles(np.asarray(x.values)) for x in part.column("words")]
            full = [i for i, s in enumerate(sets) if len(s)]
            if not full:
                continue
            signs = np.ascontiguousarray(signatures([sets[i] for i in full]))
            keys = np.zeros((len(full), BANDS), np.uint64)
            for row in range(ROWS):
                keys = (keys + signs[:, row::ROWS]) * _WORD_FACTORS[1]
                keys ^= keys >> np.uint64(29)
            keys += np.arange(BANDS, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("node").take(pa.array(np.repeat(full, BANDS))), pa.array(keys.ravel().view(np.int64))],
                ["node", "band"],
            )


def similar_documents(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Joins the texts of ``documents`` (doc_id, text, any other columns) by similarity.

    Returns for each row doc_id, copy_of (the least doc_id with an equal text),
    class_id (the least doc_id of all that are connected by links and equal texts)
    and n_links: how many different texts have a Jaccard similarity of at least
    ``threshold`` to this one. Shingles are five words as they stand, or all words of a
    shorter text. A null text counts as empty; texts without words have no links.
    Rows with the same doc_id count as one document.
    """
    ship_package(documents.sparkSession)
    text = whole_text("text")
    node = F.xxhash64(text).alias("node")
    keys = documents.select("doc_id", F.sha2(text, 256).alias("content"), node)
    texts = written(keys.groupBy("content", "node").agg(F.min("doc_id").alias("copy_of")), "distinct-texts")
    hashes = F.transform(words(text), lambda w: F.xxhash64(w)).alias("words")

    banded = documents.select(node, hashes).mapInArrow(_banded, "node bigint, band bigint")
    banded = written(banded, "bands")
    shared = banded.groupBy("band").agg(F.min("node").alias("src"), F.max("node").alias("last")).where("src < last")
    edges = banded.join(written(shared, "shared-bands"), "band").where("src != node")
    # Near copies agree in many bands, each with a least text of its own. Linking these to the
    # least of them instead of to every copy connects the same texts by far fewer links.
    edges = edges.groupBy("node").agg(F.array_min(F.collect_set("src")).alias("src"), F.collect_set("src").alias("others"))
    edges = edges.select("src", F.explode(F.array_append("others", F.col("node"))).alias("dst")).where("src != dst")
    edges = written(edges.distinct(), "candidates")
    nodes = edges.select("src").union(edges.select("dst")).distinct().toDF("node")
    groups = connected_labels(nodes.select("node", F.struct(F.col("node").alias("min_id"), "node").alias("label")), edges)

    members = written(groups.select("node", F.col("label.node").alias("group")).join(texts, "node"), "candidate-groups")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(written(sizes, "group-sizes"), "group")
    is_member = F.col("doc_id").eqNullSafe(F.col("copy_of")) & (F.sha2(text, 256) == F.col("content"))
    rows = documents.select("doc_id", "text").join(members.hint("shuffle_hash"), is_member)
    rows = rows.select("copy_of", "content", "group", "blocks", hashes)
    # A text meets its own block and every other; groups of one block share tasks.
    tasks = F.greatest(F.lit(1), F.lit(members.count() // BLOCK))
    own = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({
        "low": F.least("own", "other"), "high": F.greatest("own", "other"),
        "task": F.when(F.col("blocks") > 1, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), tasks)),
    })

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("content").reset_index(drop=True)
        sets = [shingles(np.asarray(x)) for x in rows["words"]]
        signs, degrees, trees = signatures(sets), np.zeros(len(rows), np.int64), []
        for _, index in rows.groupby("group").indices.items():
            block, (low, high) = rows["own"].to_numpy()[index], rows.loc[index[0], ["low", "high"]]
            low, high = (index, index) if low == high else (index[block == low], index[block == high])
            found = lambda a, b: links(a, b, sets, signs, threshold, tolerance)
            known = () if low is high else chain(found(low, low), found(high, high))
            trees += _forest(found(low, high), degrees, known)
        ids = rows["copy_of"].to_numpy()
        tree = np.array(trees, np.int64).reshape(-1, 2)
        return pd.concat([
            pd.DataFrame({"src": ids, "dst": ids, "n": degrees}),
            pd.DataFrame({"src": ids[tree[:, 0]], "dst": ids[tree[:, 1]], "n": 0}),
        ])

    found = rows.groupBy("task", "low", "high").applyInPandas(compare, "src bigint, dst bigint, n bigint")
    found = written(found, "links")
    degrees = found.groupBy(F.col("src").alias("copy_of")).agg(F.sum("n").alias("n_links")).where("n_links > 0")
    linked = degrees.select(F.col("copy_of").alias("node"), F.struct(F.col("copy_of").alias("min_id"), F.col("copy_of").alias("node")).alias("label"))
    classes = connected_labels(linked, found.where("src != dst").select("src", "dst"))
    classes = classes.select(F.col("node").alias("copy_of"), F.col("label.node").alias("class_id"))
    texts = written(texts.join(degrees, "copy_of", "left").join(classes, "copy_of", "left").drop("node"), "classes")
    return keys.drop("node").join(texts, "content", "left").select(
        "doc_id", "copy_of", F.coalesce("class_id", "copy_of").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
