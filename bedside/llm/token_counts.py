"""Exact token counts with a SentencePiece model, in memory bounded by the chunk size.

A text longer than a chunk is encoded in overlapping chunks.  Two neighbours are
joined in their overlap, at a boundary that both encodings have and that no
token can span: the model's vocabulary holds no piece with those two characters
side by side, so no merge ever crosses it and the text on either side encodes
as if it stood alone.  Where an overlap has no such boundary it is doubled, at
worst up to the end of the text.  A null text has no tokens; a null id stays null;
repeated rows are counted each.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
SPACE = "▁"  # how the model writes a space


@functools.lru_cache(maxsize=2)
def load_model(path: str):
    """The model and all character pairs that lie side by side in one of its pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model, frozenset(pair for p in pieces for pair in zip(p, p[1:]))


def _boundaries(model, text: str, start: int, end: int) -> dict[int, int]:
    """Positions in ``text`` at which a token of ``text[start:end]`` begins, with the tokens before each."""
    offsets = model.EncodeAsOffsetMapping(text[start:end])["offsets"]
    begins: dict[int, int] = {}
    for n, (begin, _) in enumerate(offsets):
        begins.setdefault(start + begin, n)
    return begins | {min(end, len(text)): len(offsets)}


def count_tokens(text: str, model, pairs: frozenset, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, equal to encoding it whole."""
    if len(text) <= chunk + overlap:
        return len(model.encode(text))
    total = start = counted = 0  # tokens so far, first character of this chunk, first one not counted
    own = _boundaries(model, text, 0, chunk + overlap)
    while (following := start + chunk) + overlap < len(text):
        width = overlap
        while True:
            end = min(len(text), following + width)
            if width > overlap:
                own = _boundaries(model, text, start, end)
            other = _boundaries(model, text, following, max(end, following + chunk + overlap))
            common = next(
                (
                    i for i in range(following + 1, end)
                    if i in own and i in other and tuple(text[i - 1 : i + 1].replace(" ", SPACE)) not in pairs
                ),
                None,
            )
            if common is not None or end == len(text):
                break
            width *= 2
        if common is None:
            break
        total += own[common] - own[counted]
        start, counted, own = following, common, other
    return total + own[len(text)] - own[counted]


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, without special tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, pairs = load_model(model_path)
        for rows in batches:
            texts = rows.pop("text")
            short = texts.str.len() <= CHUNK_CHARS
            rows["n_tokens"] = 0
            rows.loc[short, "n_tokens"] = [len(x) for x in model.encode(texts[short].tolist(), num_threads=1)]
            rows.loc[~short, "n_tokens"] = [count_tokens(x, model, pairs) for x in texts[~short]]
            yield rows

    text = F.coalesce(F.col(text_col), F.lit(""))
    # The id travels as text: pandas would turn a column with nulls into floats.
    rows = docs.select(
        F.col(id_col).cast("string").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    counted = rows.mapInPandas(count, "doc_id string, n_bytes long, n_tokens long")
    return counted.withColumn("doc_id", F.col("doc_id").cast("long"))
