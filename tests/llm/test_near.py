import hashlib
import itertools
import random

import numpy as np
import xxhash

from bedside.llm import components, simhash
from bedside.llm.components import connected_components
from bedside.llm.decontamination import PassageIndex, characters, edits_within, find_passages, without_benchmark_passages
from bedside.llm.substring_dedup import remove_repeats
from bedside.session import materialize


def groups_of(nodes, linked):
    """Smallest node that each node reaches, by repeated search."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(n, n + 1) for n in range(1_000, 1_060)] + [(5, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert found == groups_of({n for link in real for n in link}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_take_few_steps(spark, monkeypatch):
    """Each intermediate table costs memory and time on the driver, however small the graph."""
    tables = []
    monkeypatch.setattr(components, "materialize", lambda df, label: tables.append(label) or materialize(df, label))
    hubs = [(hub, hub + n) for hub in (1_000, 2_000) for n in range(1, 200)] + [(1_100, 2_100)]
    found = components.connected_components(spark.createDataFrame(hubs, "a long, b long"))
    assert {r.component for r in found.collect()} == {1_000}
    assert len(tables) <= 8


def test_fingerprint_definition(sample_texts):
    for text in ["", " \n", "one", "A b\x0bc É d e", *sample_texts[:40]]:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) % 2**64 == expected


def test_copied_fingerprints_are_not_broadcast(spark, monkeypatch):
    """There are far more copies than Spark expects, and a broadcast gathers them on the driver."""
    plans = []

    def recorded(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links)

    monkeypatch.setattr(simhash, "connected_components", recorded)
    nodes = spark.createDataFrame([(0,), (1,), (2**40 - 1,)], "bits long")
    found = {r.bits: r.component for r in simhash.near_links(nodes, 4).collect()}
    assert found == {0: 0, 1: 0, 2**40 - 1: 2**40 - 1}
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_close_fingerprints_always_meet():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 3_000, dtype=np.int64)
    b = a.copy()
    for i in range(len(a)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            b[i : i + 1].view(np.uint64)[0] ^= np.uint64(1) << np.uint64(bit)
    home, copied = simhash.meeting_places(a, 4, copies=False), simhash.meeting_places(b, 4, copies=True)
    met = set(zip(home[0].tolist(), home[1].tolist())) & set(zip(copied[0].tolist(), copied[1].tolist()))
    assert {row for row, _ in met} == set(range(len(a)))


def test_near_duplicates_match_brute_force(documents, sample_texts):
    rng = random.Random(5)
    rows = list(enumerate(sample_texts[:250]))
    for n in range(60):  # a dense group of near-copies
        words = sample_texts[0].split(" ")
        words[rng.randrange(len(words))] = f"w{n}"
        rows.append((1_000 + n, " ".join(words)))
    rows += [(2_000, None), (2_001, ""), (2_002, "one two"), (2_003, "ONE two"), (0, sample_texts[0])]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = {i: simhash.fingerprint(text, 4) % 2**64 for i, text in rows}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in found.items()} == groups_of(prints, linked)
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}


def test_one_document_of_each_group_stays(documents):
    docs = documents([(4, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (9, "entirely other words stand in this one"), (None, "a b c d e")])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 9, None]
    assert simhash.without_near_duplicates(documents([])).count() == 0


def infix_edits(passage, text):
    """Fewest edits by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        before, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(before[j - 1] + (c != d), before[j] + 1, row[-1] + 1))
    return min(row)


def test_alignment_matches_the_textbook_table():
    rng = random.Random(1)
    for _ in range(60):
        passage, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 30))
        edits, begin, end = edits_within(characters(passage), characters(text))
        assert edits == infix_edits(passage, text)
        assert infix_edits(passage, text[begin:end]) == edits


def test_edited_passages_are_found(documents, spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)] + ["é" * 700]
    rows, expected = [], set()
    for n in range(150):
        item, copy = n % 12, list(passages[n % 12].upper() if n % 7 == 0 else passages[n % 12])
        index = PassageIndex([("0", passages[item])], 0.1)
        for _ in range(rng.randint(0, int(index.budget[0]))):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], ["#"], [copy[at], "#"]])
        around = [" ".join(word() for _ in range(rng.randint(0, 300))) for _ in (0, 1)]
        rows.append((n, "".join([around[0], " ", *copy, " ", around[1]])))
        expected.add((n, item))
    clean = [(1_000 + n, " ".join(word() for _ in range(200))) for n in range(50)] + [(2_000, None), (2_001, ""), (2_002, passages[0][:40])]
    benchmark = spark.createDataFrame([*enumerate(passages), (90, None), (91, "short")], "item_id long, text string")
    docs = documents(rows + clean)
    found = find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    kept = without_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in clean}
    assert find_passages(docs, benchmark.limit(0)).count() == 0
    assert find_passages(documents([]), benchmark).count() == 0


def test_passages_match_a_search_at_every_place(documents, spark):
    """Random texts of few letters: every text with a near copy is found, no other is, and places are the text's own."""
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passages = {n: text(rng.randint(16, 60)).strip() for n in range(12)} | {20: "tiny", 21: "a+b"}
    rows = []
    for n in range(120):
        copy = list(passages[n % 12])
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "ab"])
        rows.append((n, f"{text(rng.randint(0, 90))}{''.join(copy)}{text(rng.randint(0, 90))}"))
    rows += [(500, "İİİ it is TINY, a+b"), (501, "İ" * 10 + passages[0]), (502, "destiny tinyx xa+b")]
    benchmark = spark.createDataFrame([*passages.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(documents(rows), benchmark).collect()}
    budget = {n: int(PassageIndex([("0", p)], 0.1).budget[0]) for n, p in passages.items() if len(p) >= 8}
    expected = {(i, n) for i, t in rows if i != 502 for n in budget if infix_edits(passages[n], t.lower()) <= budget[n]}
    assert found.keys() == expected | {(500, 20), (500, 21)}
    assert (found[501, 0].begin, found[501, 0].end) == (10, 10 + len(passages[0]))
    assert (found[500, 20].begin, found[500, 20].end) == (10, 14)


def expected_repeats(rows, window):
    """Every word of a window that also starts in a document with a smaller id, window by window."""
    first, expected = {}, []
    split = {i: text.encode().split() for i, text in rows if i is not None and text}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][at : at + window]), i)
    for i, text in rows:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        longest = max((len(list(run)) for removed, run in itertools.groupby(range(len(words)), gone.__contains__) if removed), default=0)
        expected.append((i, len(words), len(gone), longest, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(expected, key=str)


def test_repeats_match_brute_force(documents, sample_texts):
    rng = random.Random(4)
    passage = [f"p{n}" for n in range(75)]
    rows = list(enumerate(sample_texts[:200]))
    for n in range(40):
        words = [f"u{n}_{i}" for i in range(rng.randint(0, 60))]
        cut = rng.randrange(30)
        rows.append((500 + n, "\n ".join([*words, *passage[cut:], *words[:10], *passage[: rng.randint(45, 75)]])))
    rows += [(600, None), (601, ""), (None, " ".join(passage)), (602, "same " * 400), (603, "same " * 90), (500, rows[200][1])]
    assert sorted((tuple(r) for r in remove_repeats(documents(rows)).collect()), key=str) == expected_repeats(rows, 50)
    assert remove_repeats(documents([])).count() == 0


def test_long_repeats_are_followed_over_all_lengths(documents):
    """Parts of one long text of every length, in any order of ids, with words changed here and there."""
    rng = random.Random(6)
    source, rows = [f"s{rng.randrange(300)}" for _ in range(1_500)], []
    for n in rng.sample(range(1_000), 60):
        begin = rng.randrange(1_400)
        words = source[begin : begin + rng.choice([9, 30, 100, 400, 1_500])]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{n}"
        rows.append((n, " ".join(words * rng.choice([1, 1, 2]))))
    for window in (7, 20):
        assert sorted((tuple(r) for r in remove_repeats(documents(rows), window).collect()), key=str) == expected_repeats(rows, window)
