"""Packing of tokenised documents into fixed-length training sequences.

A document longer than a sequence is first cut into full ones.  What is left of
it, and every shorter document, is placed by best-fit decreasing: longest first,
each piece into the open sequence with the least room that still holds it.  A
segment tree over the amounts of remaining room finds that sequence.

Only the pieces' positions, lengths and checksums are shuffled, not tokens or
texts, into groups of some ``GROUP_PIECES`` that are packed independently.  A
null or empty text is a document of the end token alone; a null id stays null;
repeated rows are packed once each.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize

GROUP_PIECES = 20_000
CACHED_WORDS = 600_000
ENCODED_ROWS = 2_500  # at once, to bound memory
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# The rules of tokenizers that can be asked word by word: what happens to a text before merges.
WORD_RULES = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True,
         "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
)
# Words of printable ASCII and Latin-1 letters, which no Unicode normalisation changes,
# and the parts that the vocabulary's own splitter makes of them in lower case.
PLAIN_WORD = re.compile(r"[!-~\t\n\v\f\rÀ-ÖØ-öø-ÿ]*")
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t\n\v\f\ra-z0-9ß-öø-ÿ]+")


class WordEncoder:
    """Token ids of texts, found once per distinct word where the tokenizer's rules allow it.

    A tokenizer with ``WORD_RULES`` splits at white space before anything else, so a
    text's ids are those of its space-separated words in order.  Plain words go straight to
    the tokenizer's merge model, part by part; other words, and any that
    may hold a special token, through the whole tokenizer.  With any other
    rules whole texts go through the tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        self.by_word = (rules["normalizer"], rules["pre_tokenizer"]) == WORD_RULES
        self.bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.part = functools.lru_cache(CACHED_WORDS // 4)(self._part)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())  # the n-th word's ids lie between the n-th end and the next
        self.ids, self.ends = array("I"), array("q", [0])

    def _part(self, part: str) -> list[int]:
        if not part.isascii():
            part = self.bytewise.pre_tokenize_str(part)[0][0]
        return [t.id for t in self.tokenizer.model.tokenize(part)]

    def _learn(self, words: pa.Array) -> None:
        """Add ids of words that are not known yet."""
        found: list[list[int] | None] = []
        for word in words.to_pylist():
            if PLAIN_WORD.fullmatch(word) and "<|" not in word:
                found.append([i for part in PLAIN_PARTS.findall(word.lower()) for i in self.part(part)])
            else:
                found.append(None)
        rest = [word for word, ids in zip(words.to_pylist(), found) if ids is None] if None in found else []
        encoded = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        for ids in found:
            self.ids.extend(next(encoded).ids if ids is None else ids)
            self.ends.append(len(self.ids))
        self.known = pa.concat_arrays([self.known, words])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in a row, and the offsets at which each text's begin."""
        import pyarrow.compute as pc

        if not self.by_word:
            whole = [x.ids for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            ends = np.cumsum([0, *map(len, whole)])
            return np.fromiter(itertools.chain.from_iterable(whole), np.uint32, ends[-1]), ends
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        if len(self.known) > CACHED_WORDS:
            self._forget()
        self._learn(coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, value_set=self.known))))
        places = pc.index_in(coded.dictionary, value_set=self.known).to_numpy(zero_copy_only=False).astype(np.int64)
        places = places[coded.indices.to_numpy(zero_copy_only=False)]
        bounds = np.array(self.ends, np.int64)
        sizes = bounds[places + 1] - bounds[places]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        flat = np.array(self.ids, np.uint32)[np.arange(ends[-1]) + np.repeat(bounds[places] - ends[:-1], sizes)]
        offsets = words.offsets.to_numpy()
        return flat, ends[offsets - offsets[0]]


class RoomTree:
    """Open sequences by remaining room: a segment tree whose leaves are the amounts of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest open sequence with room for ``length``, and its room."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: what lies to the right is under an ancestor's sibling
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.sequences[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = RoomTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        number, room = tree.take(length) or (used, capacity)
        used += number == used
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            tree.add(room - length, number)
    return sequence, offset


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise every document, add the end token and cut at multiples of ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for rows in (b.slice(at, ENCODED_ROWS) for b in batches for at in range(0, b.num_rows, ENCODED_ROWS)):
            flat, offsets = encoder.encode(rows["text"].cast(pa.large_string()))
            out = []
            for doc_id, a, b in zip(rows["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                ids = np.append(flat[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    out.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*out)] or [pa.array([], pa.int64())] * 5,
                names=[x.split()[0] for x in PIECES.split(", ")],
            )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    return rows.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: where it comes from, and its ``sequence_id`` and ``offset`` there."""
    pieces = materialize(cut_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], ignore_index=True)  # the same result on a retry
        sequence, offset = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="bin").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    spread = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    # The id travels as text: pandas would turn a column with nulls into floats.
    named = pieces.withColumns({"bin": spread, "doc_id": F.col("doc_id").cast("string")})
    placed = named.groupBy("bin").applyInPandas(place, PIECES.replace("long", "string", 1) + ", sequence_id long, offset long")
    return placed.withColumn("doc_id", F.col("doc_id").cast("long"))
