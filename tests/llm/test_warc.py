import hashlib
import io
import struct

import pytest
import zstandard

from bedside.llm.warc import SKIPPABLE, decode_record, encode_record, read_archive, read_archives, write_archives

LONG = "<p>" + "made-up page é " * 40
ROWS = [
    (5, "http://a.example/ü\r\nX: 1", LONG), (3, None, LONG), (9, "http://b.example", LONG), (1, "u", "short"), (2, "u", "short"),
    (7, "u", None), (8, "u", ""), (None, "u", LONG), (2**60 + 1, "u", "z" * 300_000), (3, None, LONG),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    archives = write_archives(pages, scratch)
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in read_archives(archives, scratch).collect()]
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        revisit = html == LONG and page_id != 3
        expected.append((page_id, "revisit" if revisit else "response", 3 if revisit else None, len(payload), hashlib.sha256(payload).hexdigest()))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark, scratch):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archives(archives, scratch).count() == 0


def test_damaged_records_are_refused():
    record = encode_record("1", "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert decode_record(record)[1] == b"payload"
    for damaged in (record[:-1], record.replace(b"payload", b"pAyload"), record.replace(b"Content-Length: 7", b"Content-Length: 6")):
        with pytest.raises(ValueError):
            decode_record(damaged)


def test_required_headers():
    for refers_to in (None, "3"):
        one, other = (decode_record(encode_record(None, None, b"x" * 200, hashlib.sha256(b"x" * 200).hexdigest(), refers_to))[0] for _ in (0, 1))
        assert {"warc-type", "warc-record-id", "warc-date", "content-length"} <= one.keys()
        assert one["warc-record-id"] != other["warc-record-id"] and ("warc-profile" in one) == (refers_to is not None)


def test_a_dictionary_may_be_compressed():
    texts = [f"made-up page {n} with common words and links {n * 7}".encode() * 3 for n in range(500)]
    dictionary = zstandard.train_dictionary(2_000, texts)
    packer = zstandard.ZstdCompressor(dict_data=dictionary)
    for body in (dictionary.as_bytes(), zstandard.ZstdCompressor().compress(dictionary.as_bytes())):
        archive = struct.pack("<II", SKIPPABLE, len(body)) + body + b"".join(map(packer.compress, texts[:5]))
        assert list(read_archive(io.BytesIO(archive))) == texts[:5]
