"""Benchmark passages in documents, found by shared character q-grams.

A copy of a passage of m characters with at most k edits shares at least
m + 1 - q - k q of its q-grams with the document, all on diagonals (position in the
document less position in the passage) within a band of k.  So every document is
looked up in an index of the passages' q-grams, hits are counted in overlapping
bands of diagonals, bands that reach the bound are kept, and a banded alignment
gives the true number of edits.

Letters are compared in lower case.  The edit budget is ``edit_rate`` of a
passage's length, or less where the bound would be below one q-gram; passages
shorter than q are found where they stand unchanged, as whole words.  Null and empty texts on either side match
nothing.  Repeated rows match alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8  # characters of a q-gram: one 64-bit number at a byte a character
EDIT_RATE = 0.1
BLOCK_CHARS = 4_000_000  # passages are searched for in blocks of so many characters
SLOT_BITS = 21
MATCHES = "doc_id string, item_id string, begin int, end int, edits int"


def characters(text: str) -> np.ndarray:
    """Lower-case code points, one for each character (some have a longer lower case)."""
    return np.frombuffer(in_lower_case(text).encode("utf-32-le"), np.uint32)


def in_lower_case(text: str) -> str:
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def grams(points: np.ndarray) -> np.ndarray:
    """A number for each of the q-grams; rare collisions only cost an alignment."""
    small = np.ascontiguousarray((points ^ (points >> 8)).astype(np.uint8))
    if len(small) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(small) - Q + 1,), "<u8", small, 0, (1,)).copy()


def slots(found: np.ndarray) -> np.ndarray:
    return (found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def edits_within(passage: np.ndarray, text: np.ndarray, budget: int | None = None) -> tuple[int, int, int]:
    """Fewest edits that turn the passage into some part of ``text``, and where that part begins and ends.

    With a ``budget`` the search ends once more edits are certain; their number is then a lower bound.
    """
    width = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), width.copy()
    for i, c in enumerate(passage.tolist(), 1):
        diagonal = cost[:-1] + (text != c)
        up = cost + 1
        best = np.concatenate(([i], np.minimum(diagonal, up[1:])))
        source = np.concatenate(([0], np.where(diagonal <= up[1:], begin[:-1], begin[1:])))
        # An insertion takes the value on the left plus one: a running minimum without the slope.
        level = best - width
        run = np.minimum.accumulate(level)
        came = np.maximum.accumulate(np.where(level == run, width, 0))
        cost, begin = run + width, source[came]
        if budget is not None and i % 8 == 0 and cost.min() > budget:
            break
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


class PassageIndex:
    """The q-grams of all passages: sorted, with the passage and position of each."""

    def __init__(self, items: list[tuple[str, str]], edit_rate: float):
        short = [(item_id, in_lower_case(text.strip())) for item_id, text in items if len(text) < Q]
        self.short = [(item_id, re.compile(rf"(?<!\w){re.escape(text)}(?!\w)")) for item_id, text in short if text]
        self.items = [(item_id, characters(text)) for item_id, text in items]
        self.items = [(item_id, points) for item_id, points in self.items if len(points) >= Q]
        lengths = np.array([len(points) for _, points in self.items], np.int64)
        self.budget = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - Q) // Q)
        self.needed = lengths + 1 - Q - self.budget * Q
        self.band = int(2 * self.budget.max(initial=0) + 1)  # diagonals that one copy can spread over
        self.before = 2 + int(lengths.max(initial=0)) // self.band  # bands before a document's first character
        found = [slots(grams(points)) for _, points in self.items]
        flat = np.concatenate([*found, np.zeros(0, np.uint64)]).astype(np.int64)
        order = np.argsort(flat, kind="stable")
        self.begins = np.concatenate(([0], np.cumsum(np.bincount(flat, minlength=1 << SLOT_BITS))))
        self.used = np.diff(self.begins) > 0
        self.item = np.repeat(np.arange(len(found)), [len(x) for x in found])[order]
        self.position = np.concatenate([*(np.arange(len(x)) for x in found), np.zeros(0, np.int64)])[order]

    def matches(self, text: str) -> list[tuple[str, int, int, int]]:
        """``item_id``, begin, end and edits of the best copy of each passage in each band."""
        if self.short:
            lower = in_lower_case(text)
            exact = [(item_id, m.start(), m.end(), 0) for item_id, pattern in self.short for m in pattern.finditer(lower)]
            return exact + self._near(text)
        return self._near(text)

    def _near(self, text: str) -> list[tuple[str, int, int, int]]:
        points = characters(text)
        slot = slots(grams(points)).view(np.int64)
        at = np.flatnonzero(self.used[slot])
        if not len(at):
            return []
        begins = self.begins[slot[at]]
        count = self.begins[slot[at] + 1] - begins
        entry = np.arange(count.sum()) + np.repeat(begins - np.cumsum(count) + count, count)
        # Bands of twice the spread, one beginning every spread: each copy lies whole in one of them.
        # First the hits in single bands are counted, then those of neighbours are put together.
        across = self.before + len(points) // self.band + 2
        source = np.repeat(at, count)
        band = (source - self.position[entry]) // self.band + self.before
        order = np.argsort(self.item[entry] * across + band, kind="stable")
        entry, source = entry[order], source[order]
        place, start, hits = np.unique(self.item[entry] * across + band[order], return_index=True, return_counts=True)
        ends = start + hits
        # The band after each, if it has hits: a passage's last band is never followed by another passage's first.
        joined = np.flatnonzero(np.diff(place, append=-1) == 1)
        ends[joined] = ends[joined + 1]
        out = {}
        for i in np.flatnonzero(ends - start >= self.needed[place // across]).tolist():
            n, number = divmod(int(place[i]), across)
            first = (number - self.before) * self.band
            # Repeated q-grams count once on either side.
            own = slice(int(start[i]), int(ends[i]))
            if min(len(np.unique(self.position[entry[own]])), len(np.unique(source[own]))) < self.needed[n]:
                continue
            item_id, passage = self.items[n]
            slack = int(self.budget[n])
            low, high = max(0, first - slack), min(len(points), first + 2 * self.band + len(passage) + slack)
            if high <= low:
                continue
            edits, begin, end = edits_within(passage, points[low:high], slack)
            if edits <= slack:
                out[(item_id, low + end)] = (item_id, low + begin, low + end, edits)
        return list(out.values())


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """All copies of benchmark passages: ``doc_id``, ``item_id``, ``begin``, ``end`` and ``edits``.

    The passages, however many, are sent to the executors in blocks of bounded size.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text IS NOT NULL")
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        index = PassageIndex(list(part.itertuples(index=False, name=None)), edit_rate)

        def search(batches: Iterator[pd.DataFrame], index: PassageIndex = index) -> Iterator[pd.DataFrame]:
            names = [x.split()[0] for x in MATCHES.split(", ")]
            for some in batches:
                hits = [(doc_id, *m) for doc_id, text in zip(some["doc_id"], some["text"]) if text for m in index.matches(text)]
                yield pd.DataFrame(hits, columns=names)

        one = rows.mapInPandas(search, MATCHES)
        found = one if found is None else found.unionByName(one)
    return found.withColumns({name: F.col(name).cast("long") for name in ("doc_id", "item_id")})


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The documents that hold no copy of a benchmark passage, with all their columns."""
    leaked = find_passages(docs, benchmark, edit_rate).select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("__id"), "left_anti")
