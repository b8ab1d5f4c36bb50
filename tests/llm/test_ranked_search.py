import math
import random
import re
from collections import Counter

from bedside.llm import ranked_search


def ranking(rows, query, top):
    """Score all documents by the definition."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    docs = [(doc_id, Counter(split(text)), len(split(text))) for doc_id, text in rows]
    total, documents = sum(n for _, _, n in docs), sum(n > 0 for _, _, n in docs)
    scored = []
    for doc_id, counts, n in docs:
        score = 0
        for term in split(query):
            if counts[term]:
                holding = sum(term in c for _, c, _ in docs)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * (75 + 25 * n * documents // total)))
        if score > 0:
            scored.append((-score, doc_id is None, doc_id or 0))
    return [(rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scored)[:top], 1)]


def test_rankings_match_a_full_scan(documents, spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_CELLS", 6_000)  # many small parts
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 700)  # and blocks of queries
    rng = random.Random(2)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 500}"
    text = lambda n: " ".join(word() for _ in range(n))
    rows = [(n, text(rng.choice([0, 1, 5, 40, 300]))) for n in range(700)]
    rows += [(900 + n, rows[3][1] + " w7 É") for n in range(40)]  # ties
    rows += [(5, rows[5][1]), (None, "w1 é É"), (2**60 + 1, "W1 w1-w2"), (990, None)]
    queries = {n: text(rng.randint(1, 40)) for n in range(25)} | {30: "É w7", 31: "nowhere", 32: "", 33: "w1 w1 w2", 34: None}
    asked = [*queries.items(), (30, "É w7")]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in asked], "item_id long, text string, score string")
    found = {}
    for r in ranked_search.search(documents(rows), benchmark, top=20).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    expected = {i: ranking(rows, t, 20) for i, t in queries.items() if t}
    assert {i: sorted(x) for i, x in found.items()} == {i: x for i, x in expected.items() if x}


def test_empty_tables(documents, spark):
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(documents([]), benchmark).count() == 0
    assert ranked_search.search(documents([(1, "a")]), benchmark.limit(0)).count() == 0
