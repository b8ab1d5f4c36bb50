"""Periodic runs of words, found while the text is read.

A run is a stretch of words that repeats with a period and can't be extended on
either side.  Every completed block of 2^k words becomes a catcher: it waits for
its words to stand at the end of the text again, at a distance that suits its
size.  A catch starts a comparison of the text with itself that many words
earlier, which each appended word advances.  As soon as it covers a whole
period there is a square; the squares that follow merge into one run, which is
reported when a word breaks it.

Blocks are named by the names of their halves, so equal names mean equal words,
and the end of a text is only looked up at a size while its halves are known.

Words are runs of anything but ASCII white space.  A null or empty text has no
runs; repeated rows give the same result each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Run = tuple[int, int, int]  # first word, length, period


class RunFinder:
    """Takes words as they come; ``finish`` gives all runs of at least two periods."""

    def __init__(self) -> None:
        self.words: list[bytes] = []
        self.levels: list[tuple[dict, dict, list]] = []  # names by halves, names by last word, names of the blocks
        self.comparing: dict[int, int] = {}  # period: first word that equals the one a period before it
        self.runs: list[Run] = []

    def append(self, new: Iterable[bytes]) -> None:
        """Read more words, one after the other."""
        words, levels, comparing = self.words, self.levels, self.comparing
        before, left = (words[-2:] + [None, None])[:2] if len(words) > 1 else (None, *words, None)[:2]
        for at, word in enumerate(new, len(words)):
            words.append(word)
            if comparing:
                for period in [p for p in comparing if words[at - p] != word]:
                    self._end(period, at)
            if left == word:
                self._caught(1, at - 1, at)
            if before == word:
                self._caught(2, at - 2, at)
            before, half, name, size, level, length = left, left, word, 2, 0, at + 1
            left = word
            while half is not None and length >= size:
                if level == len(levels):
                    levels.append(({}, {}, []))
                names, ends, blocks = levels[level]
                if length % size:
                    name = names.get((half, name))
                    if name is None:
                        break
                    ends[at] = name
                else:
                    known = len(names)
                    ends[at] = name = names.setdefault((half, name), known)
                    blocks.append(name)
                    if name == known:  # never seen before
                        half, size, level = ends.get(at - size), 2 * size, level + 1
                        continue
                first = length - size
                # Blocks that begin 2 size - 1 to 4 size - 2 words before this occurrence.
                oldest = first - 4 * size + 2
                if not (comparing and any(2 * p <= size and start - p <= oldest for p, start in comparing.items())):
                    for number in range(max(0, -(-oldest // size)), (first - 2 * size + 1) // size + 1):
                        if blocks[number] == name:
                            self._caught(first - number * size, number * size, at)
                half, size, level = ends.get(at - size), 2 * size, level + 1

    def _caught(self, period: int, begin: int, at: int) -> None:
        """Compare the words from ``begin`` on at this period, unless a run of it or of a divisor covers them."""
        for other, start in self.comparing.items():
            if period % other == 0 and start - other <= begin:
                return
        words, start = self.words, begin + period
        while start > period and words[start - 1] == words[start - 1 - period]:
            start -= 1
        self.comparing[period] = start

    def _end(self, period: int, at: int) -> None:
        begin = self.comparing.pop(period) - period
        if at - begin >= 2 * period:
            self.runs.append((begin, at - begin, period))

    def finish(self) -> list[Run]:
        for period in list(self.comparing):
            self._end(period, len(self.words))
        return sorted(self.runs, key=lambda run: (run[0], run[2]))


def hopeful_parts(words: list[bytes], periods: int, least: int) -> list[tuple[int, int]]:
    """Begin and end of the parts of a text that may hold runs of this size.

    Each pair of neighbours in a run of n periods occurs n - 1 times or more, so no
    run crosses a rarer pair.  Pairs are told apart by hashes; a collision only
    lets a part through.
    """
    if periods < 3 or len(words) < least:
        return [(0, len(words))]
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    _, kind, count = np.unique(codes[1:] * 3 + codes[:-1], return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(count[kind] >= periods - 1, prepend=False, append=False)).tolist()
    return [(a, b + 1) for a, b in zip(edges[::2], edges[1::2]) if b + 1 - a >= least]


def runs_of(words: list[bytes], periods: int = 2, least: int = 2) -> list[Run]:
    """Runs of at least ``periods`` periods and ``least`` words, by first word and then period."""
    found = []
    for a, b in hopeful_parts(words, periods, max(least, periods)):
        finder = RunFinder()
        finder.append(words[a:b])
        found += [(a + begin, n, period) for begin, n, period in finder.finish() if n >= max(least, periods * period)]
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run repeats, so one period of each run stays."""
    if not runs:
        return words
    marks = np.zeros(len(words) + 1, np.int64)
    for begin, length, period in runs:
        marks[begin + period] += 1
        marks[begin + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """``doc_id``, the ``runs`` of each text (start, length, period) and its ``collapsed`` words, joined by single spaces."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found, texts = [], []
            for text in rows.pop("text"):
                words = (text or "").encode().split()
                runs = runs_of(words, periods, least)
                found.append([{"start": a, "length": b, "period": c} for a, b, c in runs])
                texts.append(b" ".join(collapse(words, runs)).decode())
            yield rows.assign(runs=found, collapsed=texts)

    # The id travels as text: pandas would turn a column with nulls into floats.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    runs = "array<struct<start: long, length: long, period: long>>"
    found = rows.mapInPandas(find, f"doc_id string, runs {runs}, collapsed string")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
