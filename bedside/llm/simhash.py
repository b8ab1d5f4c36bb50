"""Near-duplicates by SimHash, found through the anchor points of a covering code.

A fingerprint has 64 bits, cut into three parts.  Two fingerprints that differ in
at most ``max_bits`` bits differ in at most a third of them in some part.  The
anchors of a part are the words of the binary Golay code, of which one lies
within 3 bits of any part.  Each fingerprint is at home at its nearest anchor and
is copied to all anchors within 3 bits plus that third, so one of the two meets
the other at home.  Anchors are split further by the value of one of
``max_bits + 1`` slices of the remaining bits, at least one of which is equal in
both.  Only fingerprints that meet are compared.

Links within dense groups of near-copies are found first, from each fingerprint
to a few representatives of its anchors.  The full comparison then only returns
links between fingerprints that are not yet connected, so the number of links
does not grow with the square of a group's size.

Both comparisons shuffle their two sides.  Spark takes the copies of a fingerprint
for as few rows as there are fingerprints, and would otherwise gather all of them on
the driver to broadcast them.

A text without words has fingerprint zero and is linked like any other.  A null
id belongs to its text's group but never names one; a group without any other id
has a null ``component_id``.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.llm.components import connected_components
from bedside.session import materialize

PARTS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
GOLAY = 0b101011100011  # generator polynomial of the binary Golay code of length 23
RADIUS = 3  # no 23-bit word is farther from that code


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, with XXH64 (seed 42) as their hash."""
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined, ends = b" ".join(words), list(itertools.accumulate(len(w) + 1 for w in words))
    width = min(shingle_words, len(words))
    digest = functools.partial(xxhash.xxh64_intdigest, seed=42)
    hashes = [digest(joined[a : b - 1]) for a, b in zip([0, *ends], ends[width - 1 :])]
    counts = np.zeros(64, np.int64)
    for part in itertools.batched(hashes, 8_192):
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bits = [fingerprint(text, shingle_words) for text in rows.pop("text")]
            yield rows.assign(bits=np.array(bits, np.int64))

    # The id travels as text: pandas would turn a column with nulls into floats.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text"))
    return rows.mapInPandas(compute, "doc_id string, bits long").withColumn("doc_id", F.col("doc_id").cast("long"))


@functools.cache
def _code(distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words modulo the code, and the changes of up to ``distance`` bits by their remainder.

    Changes with the same remainder lie between two entries of the third array,
    fewest bits first; applied to a word with that remainder they give an anchor.
    """
    remainder = np.zeros(1, np.int64)
    for bit in range(23):
        value = 1 << bit
        while value.bit_length() > 11:
            value ^= GOLAY << (value.bit_length() - 12)
        remainder = np.concatenate([remainder, remainder ^ value])
    changes = np.array(
        [sum(1 << b for b in bits) for n in range(distance + 1) for bits in itertools.combinations(range(23), n)]
    )
    order = np.argsort(remainder[changes], kind="stable")
    return remainder, changes[order], np.searchsorted(remainder[changes][order], np.arange(2**11 + 1))


def meeting_places(bits: np.ndarray, max_bits: int, copies: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of where each fingerprint is at home or, with ``copies``, of all it is copied to."""
    bits = bits.view(np.uint64)
    remainder, changes, begins = _code(RADIUS + max_bits // len(PARTS))
    rows, keys = [], []
    for number, (first, size) in enumerate(PARTS):
        part = ((bits >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64)
        begin, end = begins[remainder[part]], begins[remainder[part] + 1]
        count = end - begin if copies else np.ones_like(begin)
        row = np.repeat(np.arange(len(bits)), count)
        place = np.arange(count.sum()) + np.repeat(begin - np.concatenate(([0], np.cumsum(count)[:-1])), count)
        anchor = part[row] ^ changes[place]
        others = [b for b in range(64) if not first <= b < first + size]
        for n, some in enumerate(np.array_split(others, max_bits + 1)):
            slice_ = np.zeros(len(bits), np.int64)
            for i, b in enumerate(some.tolist()):
                slice_ |= ((bits >> np.uint64(b)) & np.uint64(1)).astype(np.int64) << i
            rows.append(row)
            keys.append((((slice_[row] << 23) | anchor) * len(PARTS) + number) * (max_bits + 1) + n)
    return np.concatenate(rows), np.concatenate(keys)


def _places(nodes: DataFrame, max_bits: int, copies: bool) -> DataFrame:
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            row, key = meeting_places(rows["bits"].to_numpy(), max_bits, copies)
            out = {name: rows[name].to_numpy()[row] for name in rows}
            yield pd.DataFrame(out | {"place": key})

    return nodes.mapInPandas(place, ", ".join(f"{name} long" for name in [*nodes.columns, "place"]))


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Components of distinct fingerprints (``bits``) that are linked by at most ``max_bits`` differing bits."""
    near = lambda x, y: (F.col(x) != F.col(y)) & (F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_bits)
    home = _places(nodes, max_bits, copies=False)
    chosen = materialize(
        home.groupBy("place").agg(
            F.count(F.lit(1)).alias("n"), F.min("bits").alias("lowest"), F.max("bits").alias("highest"),
            F.min_by("bits", F.xxhash64("bits")).alias("any"),
        ).filter("n > 1").drop("n"),
        "anchor-representatives",
    )
    # Most fingerprints that share a place do so by chance, so the join itself tells them apart.
    any_near = near("bits", "lowest") | near("bits", "highest") | near("bits", "any")
    sparse = home.hint("merge").join(chosen, (home["place"] == chosen["place"]) & any_near).select(
        F.col("bits").alias("a"), F.explode(F.array("lowest", "highest", "any")).alias("b")
    ).filter(near("a", "b"))
    first = connected_components(sparse)
    known = materialize(
        nodes.join(first, nodes["bits"] == first["node"], "left")
        .select("bits", F.coalesce("component", "bits").alias("component")),
        "first-components",
    )
    at_home = _places(known, max_bits, copies=False).toDF("a", "component_a", "place")
    copied = _places(known, max_bits, copies=True).toDF("b", "component_b", "place")
    met = at_home.hint("merge").join(
        copied,
        (at_home["place"] == copied["place"]) & (F.col("component_a") != F.col("component_b")) & near("a", "b"),
    ).select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
    merged = connected_components(met)
    return known.join(merged, known["component"] == merged["node"], "left").select(
        "bits", F.coalesce(merged["component"], known["component"]).alias("component")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id reachable over links."""
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = near_links(nodes.select("bits"), max_bits).join(nodes, "bits")
    linked = materialize(linked, "linked-fingerprints")
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(linked.join(names, "component").select("bits", "component_id"), "named-fingerprints")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Rows without an id stay.  Of rows with equal id and text one stays.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("__id")).distinct()
    stay = docs.join(first, F.col("doc_id") == F.col("__id"), "left_semi").withColumn("__text", F.xxhash64("text"))
    return stay.dropDuplicates(["doc_id", "__text"]).drop("__text").unionByName(docs.filter("doc_id IS NULL"))
