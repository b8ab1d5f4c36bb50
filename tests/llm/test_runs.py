import random

from bedside.llm.runs import collapse, find_runs, runs_of


def all_runs(words, periods, least):
    """Every stretch that repeats with a period and none of its divisors, by comparing all words at all distances."""
    out = []
    for q in range(1, len(words) // 2 + 1):
        at = q
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            begin, length = at - q, end - at + q
            smaller = any(all(words[t] == words[t - p] for t in range(begin + p, end)) for p in range(1, q))
            if length >= max(least, periods * q) and end > at and not smaller:
                out.append((begin, length, q))
            at = end + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def some_texts(count):
    rng = random.Random(3)
    for _ in range(count):
        letters, n = rng.choice([1, 2, 2, 3, 5]), rng.randint(0, 70)
        words = [b"%d" % rng.randrange(letters) for _ in range(n)]
        if n and rng.random() < 0.6:
            a = rng.randrange(n)
            p = rng.randint(1, max(1, (n - a) // 2))
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
        if n and rng.random() < 0.2:
            words[rng.randrange(n)] = b"x"
        yield words


def test_runs_match_brute_force():
    for words in some_texts(2_000):
        for periods, least in ((2, 2), (3, 3), (4, 6)):
            assert runs_of(words, periods, least) == all_runs(words, periods, least), words


def test_one_period_of_each_run_stays():
    for words in some_texts(300):
        runs = runs_of(words, 4, 6)
        dropped = {i for begin, length, q in runs for i in range(begin + q, begin + length)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_documents(documents):
    rows = [(1, "a " + "b\tc " * 5 + "\nd"), (2, None), (3, ""), (None, "é é é é é é"), (1, "x y"), (2**60 + 1, "w " * 30_000)]
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in find_runs(documents(rows)).collect()}
    assert found == {
        (1, "a b c d"): [(1, 10, 2)], (2, ""): [], (3, ""): [], (None, "é"): [(0, 6, 1)], (1, "x y"): [],
        (2**60 + 1, "w"): [(0, 30_000, 1)],
    }
    assert find_runs(documents([])).count() == 0
