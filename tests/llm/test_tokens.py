import zlib

import numpy as np
import pyarrow as pa
import pytest

from bedside.llm.packing import WordEncoder, best_fit_decreasing, pack
from bedside.llm.token_counts import count_tokens, load_model, token_counts

ODD = [
    "", "  ", "a  b", "DON'T İstanbul ΑΣ ß", "x\x1cy\x0bz\x00", "<|endoftext|> a<|startoftext|>b", "</s> ▁▁ ▁a", "é ́a \x85 　",
    "a" * 3_000, "ab" * 1_500 + " " * 700 + "c", "😀é" * 900, "x\n" * 900, "I'll 'S ''s _a_ 12ab3",
]


def test_spliced_counts_equal_whole_encoding(tokenizer_dir, sample_texts):
    model, pairs = load_model(f"{tokenizer_dir}/piece_bpe_32k.model")
    for text in [*ODD, *sample_texts]:
        assert count_tokens(text, model, pairs, chunk=200, overlap=20) == len(model.encode(text)), text[:80]


def test_token_counts(documents, tokenizer_dir):
    model, _ = load_model(f"{tokenizer_dir}/piece_bpe_32k.model")
    long = "the quick brown fox é " * 3_000
    found = token_counts(documents([(1, "a é"), (2, None), (None, ""), (1, "a é"), (2**60 + 1, long)]), f"{tokenizer_dir}/piece_bpe_32k.model")
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(
        [(1, 4, 2), (1, 4, 2), (2, 0, 0), (None, 0, 0), (2**60 + 1, len(long.encode()), len(model.encode(long)))], key=str
    )


def test_word_encoder_equals_the_tokenizer(tokenizer_dir, sample_texts):
    encoder, texts = WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json"), [*ODD, *sample_texts]
    for _ in range(2):  # the second time from memory
        flat, offsets = encoder.encode(pa.array(texts, pa.large_string()))
        for n, whole in enumerate(encoder.tokenizer.encode_batch(texts, add_special_tokens=False)):
            assert flat[offsets[n] : offsets[n + 1]].tolist() == whole.ids, texts[n][:80]


def test_other_tokenizers_read_whole_texts(tokenizer_dir, sample_texts):
    encoder, texts = WordEncoder(f"{tokenizer_dir}/byte_bpe_50k.json"), [*ODD, *sample_texts[:50]]
    flat, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    assert [flat[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_best_fit_equals_a_linear_search():
    lengths, capacity = np.random.default_rng(1).integers(1, 65, 500), 64
    sequence, offset = best_fit_decreasing(lengths, capacity)
    rooms, at = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [room for room in rooms if room >= lengths[i]]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        at[i] = capacity - room
        rooms.append(room - lengths[i])
    assert [at[i] for i in range(len(lengths))] == offset.tolist()
    assert len(rooms) == sequence.max() + 1


def test_packed_pieces_cover_every_document(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = [(n, "some words here " * (n * 7 % 90)) for n in range(60)] + [(60, None), (2**60 + 1, "word " * 5_000)]
    found = [r.asDict() for r in pack(documents(rows), path).collect()]
    encoder = WordEncoder(path).tokenizer
    for doc_id, text in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for piece in sorted((p for p in found if p["doc_id"] == doc_id), key=lambda p: p["start"]):
            part = np.array(ids[at : at + piece["length"]], "<u4")
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += piece["length"]
        assert at == len(ids)
    sequences = {}
    for piece in found:
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 2048


def test_a_null_id_changes_no_other_id(documents, tokenizer_dir):
    found = pack(documents([(2**60 + 1, "a"), (None, "b")]), f"{tokenizer_dir}/word_bpe_49k.json").collect()
    assert {r.doc_id for r in found} == {2**60 + 1, None}


def test_pack_empty_table(documents, tokenizer_dir):
    assert pack(documents([]), f"{tokenizer_dir}/word_bpe_49k.json").count() == 0
