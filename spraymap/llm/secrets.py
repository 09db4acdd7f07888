"""Scans of texts for secrets, with a random forest that removes false positives.

Patterns find candidates: blocks of private keys, whatever stands after a secret's
name, and other long tokens with digits.
Many are harmless, such as addresses, identifiers, digests and card numbers. A
random forest tells them apart by their length, the transitions between kinds of
characters, the share of letters that form common words of the texts, signs of a
path, and the words before. It is trained from labelled findings.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.session import ship_package, written

#: A block of a private key; one without end goes on as long as there are lines of a key.
KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----|(?:\s*[A-Za-z0-9+/=]{16,})*)"
)
_PASSWORD = r"(?:pass(?:word|wd|phrase)?|pwd)"
_NAME = rf"(?:{_PASSWORD}|secret|token|key|auth|credentials?)"
_IS = r"[\"']?[ \t]{0,8}(?:=>|:=|[=:]{1,3})[ \t]{0,8}"
#: A value after a secret's name: all between quotes, or else up to the next white space.
NAMED_VALUE = re.compile(_NAME + _IS + r"""(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|(\S+))""", re.I)
#: What may follow a value without quotes.
CLOSING = ".,;)]}>\"'"
TOKEN = re.compile(r"[A-Za-z0-9+/_.~-]{12,}={0,2}")
BEFORE_CHARS = 32
NAMES_SECRET = re.compile(_NAME + _IS + "[\"']?$", re.I)
NAMES_PASSWORD = re.compile(_PASSWORD + _IS + "[\"']?$", re.I)
NAMES_OTHER = re.compile(r"(sha\d*|md5|digest|checksum|commit|revision|etag|[ug]uid|version|build|\bid)[\"']?\s*[=:# ]\s*[\"']?$", re.I)
FEATURES = ("size", "digits", "capitals", "letters", "turns", "distinct", "in_words", "slashes", "dots", "named_secret", "named_password", "named_other")
SCHEMA = "doc_id bigint, content string, start bigint, value string, before string, " + ", ".join(f"{f} double" for f in FEATURES)

#: Values with the format of cloud access keys, tokens of code hosts and chat services, signed web tokens, and key blocks.
KEY_FORMATS = r"(?s)^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-.*|eyJ[\w-]+\.eyJ.*|-----BEGIN.*)$"
#: Stand-ins of documentation.
STAND_INS = r"(?is)^.*(example|changeme|your|xxxx|dummy|\*\*\*).*$"
#: Numbers, dates and addresses, and unique ids.
HARMLESS = r"(?i)^([\d.+/_~-]*|[\da-f]{8}(-[\da-f]{4}){3}-[\da-f]{12})$"
#: The share of a value's characters in known words from which it counts as plain words.
PLAIN_WORDS = 0.8


def cut_candidates(text: str) -> tuple[list[tuple[int, int]], str]:
    """Start and end of every candidate in ``text``, and the text with line feeds in their place."""
    spans = []

    def cut(found: re.Match) -> str:
        start, end = found.span(found.lastindex or 0)
        if found.lastindex == 3:
            end = start + len(text[start:end].rstrip(CLOSING))
        if start == end or found.re is TOKEN and not re.search(r"\d", found[0]):
            return found[0]
        spans.append((start, end))
        at = found.start()
        return found[0][: start - at] + "\n" * (end - start) + found[0][end - at :]

    rest = text
    for pattern in (KEY_BLOCK, NAMED_VALUE, TOKEN):
        rest = pattern.sub(cut, rest)
    return sorted(spans), rest


def common_words(documents: DataFrame, min_documents: int = 20, most: int = 100_000) -> frozenset[str]:
    """The words that stand outside candidates in at least ``min_documents`` of the texts; the ``most`` frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column("text").to_pylist():
                counts.update(set(re.findall("[a-z]{3,}", cut_candidates(text or "")[1].lower())))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    common = counted.where(F.col("n") >= min_documents).orderBy(F.desc("n"), "word").limit(most)
    return frozenset(row.word for row in common.collect())


def _features(value: str, before: str, known_words: frozenset[str]) -> list[float]:
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    size = len(kinds)
    in_words = sum(len(w) for w in re.findall("[a-z]{3,}", value.lower()) if w in known_words)
    return [
        float(len(value)), kinds.count("d") / size, kinds.count("u") / size, (kinds.count("u") + kinds.count("l")) / size,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size, len(set(value)) / size, in_words / size,
        value.count("/") / size, value.count(".") / size,
        float(bool(NAMES_SECRET.search(before))), float(bool(NAMES_PASSWORD.search(before))), float(bool(NAMES_OTHER.search(before))),
    ]


def candidates(documents: DataFrame) -> DataFrame:
    """The candidates in ``documents`` (doc_id, text, any other columns): doc_id, content (the text's SHA-256), start (code points before), value, before, features.

    A null text has none.
    """
    ship_package(documents.sparkSession)
    known_words = documents.sparkSession.sparkContext.broadcast(common_words(documents))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                spans, _ = cut_candidates(text)
                content = hashlib.sha256(text.encode()).hexdigest() if spans else ""
                for start, end in spans:
                    before = text[max(0, start - BEFORE_CHARS) : start]
                    rows.append([doc_id, content, start, text[start:end], before, *_features(text[start:end], before, known_words.value)])
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()] + [pa.float64()] * len(FEATURES))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, SCHEMA)


def label_clear_cases(found: DataFrame) -> DataFrame:
    """Labels candidates whose format or name leaves no doubt: adds ``is_secret`` and drops the others."""
    value, named = F.col("value"), F.col("named_secret") == 1
    is_harmless = value.rlike(HARMLESS) | (F.col("in_words") >= PLAIN_WORDS)
    # Any value may be a password, also a number or a word.
    named_value = named & ~value.rlike(STAND_INS) & (~is_harmless | (F.col("named_password") == 1))
    is_secret = value.rlike(KEY_FORMATS) | named_value
    is_clear = is_secret | value.rlike(HARMLESS) | value.rlike(STAND_INS) | named | (F.col("named_other") == 1)
    return found.where(is_clear).withColumn("is_secret", is_secret)


def find_secrets(
    documents: DataFrame, labelled: DataFrame | None = None, max_labelled: int = 20_000, threshold: float = 0.5
) -> DataFrame:
    """The secrets in ``documents`` (doc_id, text, any other columns), one row for each place.

    Returns the columns of :func:`candidates` and ``probability``, which is at least
    ``threshold``. The forest is fitted on ``labelled`` (candidates with a column
    ``is_secret``), or else on the clear cases among the documents' own candidates: on
    different rows, up to half of ``max_labelled`` of each kind. Without labelled rows of
    both kinds there is no forest, and the secrets are those that are clear by the rules.
    """
    found = written(candidates(documents), "secret-candidates")
    examples = label_clear_cases(found) if labelled is None else labelled
    examples = examples.select(*FEATURES, F.col("is_secret").cast("double").alias("label")).distinct()
    some = lambda label: examples.where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES)).limit(max_labelled // 2)
    examples = written(some(0.0).union(some(1.0)), "labelled-findings")
    if examples.select("label").distinct().count() < 2:
        return label_clear_cases(found).where("is_secret").select(*found.columns, F.lit(1.0).alias("probability"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=1).fit(assembler.transform(examples))
    judged = forest.transform(assembler.transform(found))
    judged = judged.withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= threshold).select(*found.columns, "probability")


def without_secrets(documents: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret found in a text replaced by ``mask``.

    Values that are no plain or short word are also replaced wherever else they stand in the same text.
    """
    places = found.select(
        F.col("doc_id").alias("_id"), F.col("content").alias("_content"),
        F.struct((-F.col("start")).cast("int").alias("start"), F.length("value").alias("size"), "value").alias("place"),
    )
    places = written(places.groupBy("_id", "_content").agg(F.sort_array(F.collect_set("place")).alias("_places")), "secrets")
    # From the last place to the first, so that those before it stay where they are.
    text = F.aggregate("_places", F.col("text"), lambda text, p: F.overlay(text, F.lit(mask), 1 - p["start"], p["size"]))
    is_telling = lambda v: (F.length(v) >= 12) | (F.length(v) >= 6) & v.rlike("[^A-Za-z]")
    telling = F.filter(F.array_distinct("_places.value"), is_telling)
    longest_first = F.transform(F.sort_array(F.transform(telling, lambda v: F.struct(-F.length(v), v.alias("v")))), lambda s: s["v"])
    text = F.aggregate(longest_first, text, lambda text, v: F.replace(text, v, F.lit(mask)))
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.sha2("text", 256) == F.col("_content"))
    rows = documents.join(places, same, "left")
    return rows.withColumn("text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(text)).select(*documents.columns)
