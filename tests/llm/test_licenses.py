"""Licence scan against a plain search, and notices with changed words."""

import random
import re

from spraymap.llm.license_texts import NOTICES, STATEMENTS
from spraymap.llm.licenses import find_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_statements(text):
    words = plain_words(text)
    return sorted(
        (label, at)
        for phrase, label in STATEMENTS.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    )


def scan(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in find_licenses(rows, **options).collect()}


def test_statements_are_found_like_in_a_plain_search(spark):
    random.seed(5)
    parts = ["MIT", "License", "Apache", "GENERAL", "public", "license.", "cc-by", "by", "NC", "mit_license", "é", "Mİt", "licenKe", "\n"]
    texts = [" ".join(random.choices(parts, k=random.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n", "MIT license " * 4000, "mit license", "mit", "MIT LİCENSE", "Apache\x00License"] + [texts[0]] * 3
    got = scan(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].n_words == len(plain_words(text))
        found = [(x.label, x.first_word) for x in got[i].licenses if x.is_statement]
        assert sorted(found) == plain_statements(text)


def test_notices_are_found_with_changed_inserted_and_missing_words(spark):
    notice = next(iter(NOTICES)).split()
    changed = list(notice)
    changed[20] = "program"
    changed[50:50] = "that is to say".split()
    del changed[70:73]
    half = notice[: len(notice) // 2]
    texts = [" ".join(["before"] * 9 + x + ["after"] * 9) for x in (notice, changed, half, notice + notice, notice[::-1])]
    got = {i: [(x.label, x.first_word, x.last_word, round(x.share, 2)) for x in r.licenses] for i, r in scan(spark, texts).items()}
    n = len(plain_words(" ".join(notice)))
    assert got[0] == [("mit", 9, 8 + n, 1.0)]
    assert got[1][0][:3] == ("mit", 9, 9 + n) and 0.8 < got[1][0][3] < 1
    assert got[2] == [] and got[4] == []
    assert got[3] == [("mit", 9, 8 + n, 1.0), ("mit", 9 + n, 8 + 2 * n, 1.0)]


def test_empty_table_repeated_ids_and_extra_columns(spark):
    schema = "doc_id long, text string, label string, hash int, content string, licenses int, n_words int"
    assert find_licenses(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "the isc license", "a", 1, "b", 2, 3), (1, "the isc license", "a", 1, "b", 2, 3), (None, "x", None, None, None, None, None)]
    got = find_licenses(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), r.n_words, len(r.licenses)) for r in got) == [("1", 3, 1), ("1", 3, 1), ("None", 1, 0)]
