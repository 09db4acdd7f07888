"""The similarity join against a comparison of all pairs."""

import random

from spraymap.llm import similar


def brute_force(rows, threshold=0.8):
    def grams(text):
        w = [x for x in (text or "").replace("\n", " ").split(" ") if x]
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    texts = {}
    for doc_id, text in rows:
        texts.setdefault(text or "", []).append(doc_id)
    sets = {t: grams(t) for t in texts}
    near = {
        t: [u for u in texts if u != t and sets[t] | sets[u] and len(sets[t] & sets[u]) >= threshold * len(sets[t] | sets[u])]
        for t in texts
    }
    result, seen = {}, set()
    for start in texts:
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            for u in near[todo.pop()]:
                if u not in group:
                    group.add(u)
                    todo.append(u)
        seen |= group
        least = min(i for t in group for i in texts[t])
        result |= {i: (min(texts[t]), least, len(near[t])) for t in group for i in texts[t]}
    return result


def changed(rng, words, count):
    words = list(words)
    for at in rng.sample(range(len(words)), count):
        words[at] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 16)
    rng = random.Random(5)
    base = [[f"w{rng.randrange(3000)}" for _ in range(n)] for n in (40, 150, 150, 400, 7, 3)]
    texts = [" ".join(b) for b in base] + [None, "", " ", "\n", "one", "one", "a b c d", "a b c d e"]
    texts += [changed(rng, base[1], rng.randrange(8)) for _ in range(70)]  # a group of several blocks
    texts += [changed(rng, b, 1) for b in base for _ in range(4)]
    texts += ["z " * 5000, "z " * 5001]
    rows = list(enumerate(texts, 100))
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, node int, content string")
    got = {r.doc_id: (r.copy_of, r.class_id, r.n_links) for r in similar.similar_documents(frame).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert similar.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pruning_keeps_what_may_reach_the_threshold():
    assert similar.least_matches(24, 0.8, 1e-6) < 0.8 * 24
    assert similar.least_matches(240, 0.8, 1e-6) > 0.5 * 240
