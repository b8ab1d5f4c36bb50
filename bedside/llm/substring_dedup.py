"""Removal of passages that repeat across documents, by level-wise doubling.

A passage can only repeat if its parts of half that length do.  The first level
looks at half windows: of those within reach of any full window, the ones with the
smallest hash are chosen by content alone, so that copies choose the same ones, and
those that occur in one document only are dropped.  Each further level looks at
passages of twice the length, again the chosen ones only, and only those whose part
survived the level before.  The levels end when nothing survives.

A surviving passage of at least a full window that also stands in a document with a
smaller id is removed as a whole.  What remains are the windows at the edges of
passages and in the first document of each; they are compared one by one.  The first
document that holds a window never has it removed as part of a longer passage, so
every other document still meets it there.

Words are runs of anything but ASCII white space.  Every word that lies in a
window which also starts in a document with a smaller id is removed; what is
compared is the input, not what is left.  A null text has no words.  Rows with a
null id neither lose words nor make others lose them.  Rows that share an id
count as one document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize

FACTOR = 0x5851F42D4C957F2D  # any odd number


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(text: str | None) -> np.ndarray:
    import xxhash

    words = split_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WordHashes:
    """Hashes of any stretch of a text's words, from sums over its beginnings."""

    def __init__(self, codes: np.ndarray, factor: int = FACTOR):
        self.codes, self.size = codes, len(codes)
        up = np.cumprod(np.full(self.size, factor, np.uint64))
        self.down = np.cumprod(np.full(self.size, pow(factor, -1, 1 << 64), np.uint64))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up)))

    @functools.cached_property
    def second(self) -> WordHashes:
        """Independent hashes of the same words."""
        return WordHashes(self.codes, FACTOR + 2)

    def of(self, length: int, begins: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The hashes of ``length`` words from each of ``begins``, or from every word that has as many after it."""
        last = max(0, self.size - length + 1)
        return mix((self.sums[length:][begins] - self.sums[:last][begins]) * self.down[:last][begins])

    def checks(self, length: int, begins: np.ndarray) -> np.ndarray:
        """31 more bits, which tell apart stretches whose hashes are equal by chance."""
        return (self.second.of(length, begins) >> np.uint64(33)).astype(np.int32)


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbours, the place of the first with the smallest upper half."""
    low = np.uint64(0xFFFFFFFF)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    return (best & low).astype(np.int64)


def levels(hashes: WordHashes, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Length, begins and hashes of the chosen passages of each level, and the hash of the part that they extend.

    Any stretch of twice the length (on the first level, of a full window) holds a chosen passage.
    """
    length, reach = window // 2, window
    parts = np.zeros(max(0, hashes.size - length + 1), np.uint64)
    while hashes.size >= reach:
        every = hashes.of(length)
        least = least_places(every, reach - length + 1)
        chosen = least[np.flatnonzero(np.diff(least, prepend=-1))]  # places never go back
        yield length, chosen, every[chosen], parts[chosen]
        length, reach, parts = reach, 2 * reach, every[least]


def _key(docs: DataFrame) -> DataFrame:
    """Ids, texts and a number that rows with another text don't share."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )


def chosen_passages(rows: DataFrame, window: int) -> DataFrame:
    """One row per document, level and different chosen passage."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text in rows[["doc_id", "text"]].itertuples(index=False):
                hashes = WordHashes(word_codes(text))
                for length, begins, found, parts in levels(hashes, window):
                    found, at = np.unique(found, return_index=True)
                    checks = hashes.checks(length, begins[at]) if length >= window else np.zeros(len(at), np.int32)
                    ids = np.full((2, len(at)), [[doc_id], [length]])
                    out.append((*ids, found.view(np.int64), checks, parts[at].view(np.int64)))
            if out:
                names = ("doc_id", "length", "passage", "check", "part")
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*out)))))

    return rows.mapInPandas(choose, "doc_id long, length int, passage long, check int, part long")


def repeated_passages(chosen: DataFrame, window: int) -> DataFrame:
    """``passage``, ``check`` and ``first`` document of the chosen passages that several documents hold."""
    length, candidates, survivors = window // 2, chosen.filter(F.col("length") == window // 2), []
    while True:
        found = materialize(
            candidates.groupBy("passage", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .filter("first < last").drop("last"),
            f"repeats-of-{length}-words",
        )
        if found.isEmpty():
            return functools.reduce(DataFrame.unionByName, survivors, found)
        survivors.append(found)
        length = window if length < window else 2 * length
        parts = found.select(F.col("passage").alias("part")).distinct()
        candidates = chosen.filter(F.col("length") == length).join(parts, "part", "left_semi")


def repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``key``, ``begin`` and ``words`` of stretches whose every window also starts in a document with a smaller id."""
    rows = _key(docs).filter("doc_id IS NOT NULL")
    chosen = materialize(chosen_passages(rows, window), "chosen-passages")
    half = F.col("length") < window
    survivors = (
        chosen.drop("part").join(repeated_passages(chosen, window), ["passage", "check"])
        .filter(half | (F.col("first") < F.col("doc_id")))
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(half, F.col("passage"))).alias("halves"),
            F.collect_set(F.when(~half, F.col("passage"))).alias("copied"),
            F.max("length").alias("longest"),
        )
    )

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, key, text, halves, copied, longest in rows.itertuples(index=False):
                hashes = WordHashes(word_codes(text))
                near, inside = np.zeros((2, hashes.size + 2), np.int64)  # window begins: +1 where a range starts, -1 behind it
                for length, begins, found, _ in levels(hashes, window):
                    if length > longest:
                        break
                    if length < window:
                        begins = begins[np.isin(found.view(np.int64), halves)]
                        np.add.at(near, np.maximum(0, begins - (window - length)), 1)
                        np.add.at(near, begins + 1, -1)
                    else:
                        begins = begins[np.isin(found.view(np.int64), copied)]
                        np.add.at(inside, begins, 1)
                        np.add.at(inside, begins + length - window + 1, -1)
                near, inside = (np.cumsum(x)[: hashes.size - window + 1] > 0 for x in (near, inside))
                edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
                alone = np.flatnonzero(near & ~inside)
                begins = np.concatenate((edges[::2], alone))
                words = np.concatenate((edges[1::2] - edges[::2], np.ones_like(alone))) + window - 1
                compare = np.arange(len(begins)) >= len(edges) // 2
                ids = np.full((2, len(begins)), [[doc_id], [key]])
                out.append((*ids, begins, words, compare, hashes.of(window, begins).view(np.int64), hashes.checks(window, begins)))
            if out:
                names = ("doc_id", "key", "begin", "words", "compare", "hash", "check")
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*out)))))

    stretches = materialize(
        rows.join(survivors, "doc_id").select("doc_id", "key", "text", "halves", "copied", "longest")
        .mapInPandas(extend, "doc_id long, key long, begin int, words int, compare boolean, hash long, check int"),
        "stretches",
    )
    windows = stretches.filter("compare")
    first = materialize(
        windows.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last").drop("last"),
        "first-documents",
    )
    single = windows.join(first, ["hash", "check"]).filter("doc_id > first")
    columns = ["doc_id", "key", "begin", "words"]
    return single.select(columns).unionByName(stretches.filter("NOT compare").select(columns))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``longest_removed`` and ``kept``.

    ``longest_removed`` is the greatest number of neighbouring words removed, ``kept`` the
    other words joined by single spaces.  ``window`` is at least 2.
    """
    repeats = materialize(
        repeated_stretches(docs, window).groupBy("doc_id", "key")
        .agg(F.collect_list(F.struct("begin", "words")).alias("found"))
        .select("doc_id", "key", F.col("found.begin").alias("begins"), F.col("found.words").alias("words")),
        "repeats",
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, begins, lengths in zip(rows["text"], rows["begins"], rows["words"]):
                words = split_words(text)
                if begins is None:
                    out.append((len(words), 0, 0, b" ".join(words).decode()))
                    continue
                marks = np.zeros(len(words) + 1, np.int64)
                np.add.at(marks, begins, 1)
                np.add.at(marks, begins + lengths, -1)
                stay = np.flatnonzero(np.cumsum(marks)[:-1] == 0)
                longest = np.diff(stay, prepend=-1, append=len(words)).max() - 1
                kept = b" ".join([words[i] for i in stay.tolist()]).decode()
                out.append((len(words), len(words) - len(stay), longest, kept))
            part = pd.DataFrame(out, columns=["n_words", "n_removed", "longest_removed", "kept"])
            part.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield part

    return (
        _key(docs).join(repeats, ["doc_id", "key"], "left").select(F.col("doc_id").cast("string"), "text", "begins", "words")
        .mapInPandas(remove, "doc_id string, n_words long, n_removed long, longest_removed long, kept string")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
