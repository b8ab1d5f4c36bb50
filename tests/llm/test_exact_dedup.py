import hashlib
import random
import re

from bedside.llm.exact_dedup import DigestIndex, deduplicate, without_exact_copies

ROWS = [
    (3, "one two"), (1, "one\ttwo\n"), (2, "onetwo"), (4, "other"), (5, None), (6, ""), (7, " \n"), (None, "alone"),
    (8, "ünï\x85x"), (9, "ünïx"), (10, "same"), (10, "same"), (11, "x" * 200_000),
]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    best = {key: min(group) for key, group in groups.items()}
    out = []
    for doc_id, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = None if best[key][1] else best[key][2]
        out.append((doc_id, keep, len(groups[key]), hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=str)


def test_groups_match_brute_force(documents, scratch):
    found = deduplicate(documents(ROWS), DigestIndex(f"{scratch}/index")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in found), key=str) == expected(ROWS)
    assert sum(r.kept for r in found) == len({r.digest for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_later_batches_yield_to_the_index(documents, scratch):
    index = DigestIndex(f"{scratch}/index")
    deduplicate(documents([(5, "first text"), (6, "second")]), index).collect()
    found = {r.doc_id: r for r in deduplicate(documents([(1, "first  text, no"), (2, "firsttext"), (3, "new")]), index).collect()}
    assert (found[2].keep_id, found[2].kept) == (5, False)
    assert found[1].kept and found[3].kept
    again = deduplicate(documents([(5, "first text"), (6, "second")]), index).collect()
    assert all(r.kept for r in again)


def test_overlapping_batches_never_lose_a_text(documents, scratch):
    """Random batches against a plain loop: a stored document stays whenever it comes again, and its copies never do."""
    rng, index, stored = random.Random(6), DigestIndex(f"{scratch}/index"), {}
    texts = {n: f"text {n % 9}" + " " * rng.randrange(4) for n in range(40)}
    for _ in range(4):
        batch = [(n, texts[n]) for n in rng.sample(range(40), 14)]
        for n, text in sorted(batch, key=lambda row: (-len(row[1]), row[0])):
            stored.setdefault(text.strip(), n)
        found = without_exact_copies(documents(batch), index).collect()
        assert sorted(r.doc_id for r in found) == sorted(n for n, text in batch if stored[text.strip()] == n)


def test_of_rows_with_equal_id_the_longest_text_stays(documents):
    assert [r.text for r in without_exact_copies(documents([(1, "a b"), (1, "a  b "), (1, "ab"), (2, "a b")])).collect()] == ["a  b "]


def test_stage_keeps_columns_and_one_row_of_each_text(documents):
    docs = documents(ROWS)
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 4, 7, None, 8, 9, 10, 11], key=str)


def test_empty_table(documents):
    assert without_exact_copies(documents([])).count() == 0
