"""Web archives in the Zstandard form of the WARC format.

Every archive starts with a skippable frame that holds a compression dictionary,
followed by one frame per record, so that a reader can start at any record.  Of
pages with equal payloads of ``min_bytes`` or more, the one with the smallest id
is stored as ``response`` and the others as ``revisit`` records that refer to it;
a revisit carries the payload's digest and length but not the payload.

A null payload is empty; a null URL or page id leaves its header out.  Repeated
rows get a record each, with an id of its own.  ``WARC-Date`` is the time of writing.
"""

from __future__ import annotations

import datetime
import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlparse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize, new_run_dir

SKIPPABLE = 0x184D2A5D  # magic number of the frame that holds the dictionary
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 2_000_000  # payload bytes of an archive's first pages that its dictionary is trained on
ARCHIVE_BYTES = 64_000_000  # an archive is closed once it is this long
READ_BYTES = 32_768
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string"


def filesystem(uri: str):
    """The PyArrow file system and path of ``uri``; Hadoop's names for object stores are known too."""
    from pyarrow import fs

    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed.path
    scheme = {"s3a": "s3", "s3n": "s3"}.get(parsed.scheme, parsed.scheme)
    return fs.FileSystem.from_uri(parsed._replace(scheme=scheme).geturl())


PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def encode_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) has an empty block."""
    revisit = refers_to is not None
    block = b"" if revisit else payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Date: {datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}",
        *([] if page_id is None else [f"X-Page-ID: {page_id}"]),
        *([f"WARC-Profile: {PROFILE}", f"X-Refers-To-Page: {refers_to}"] if revisit else []),
        *([] if url is None else [f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}"]),
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and block of a record; raises ``ValueError`` if it is malformed."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    length = int(headers.get("content-length", -1))
    complete = {"warc-record-id", "warc-date", "warc-type"} <= headers.keys()
    if not found or not complete or version != "WARC/1.1" or length < 0 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"malformed record {headers.get('warc-record-id')}")
    block = rest[:length]
    if headers["warc-type"] == "response":
        if int(headers["x-payload-length"]) != length:
            raise ValueError(f"wrong payload length in {headers['warc-record-id']}")
        if headers["warc-payload-digest"] != "sha256:" + hashlib.sha256(block).hexdigest():
            raise ValueError(f"wrong payload digest in {headers['warc-record-id']}")
    return headers, block


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary for these payloads, or nothing where they are too few or too alike."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_archive(stream) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    import zstandard

    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == SKIPPABLE:
        body = stream.read(struct.unpack("<I", data[4:])[0])
        if body.startswith(zstandard.FRAME_HEADER):  # the dictionary may be compressed itself
            body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
        dictionary, data = zstandard.ZstdCompressionDict(body) if body else None, b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(READ_BYTES):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
        data = frame.unused_data
        yield b"".join(parts)


def _writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        files, root = filesystem(folder)
        files.create_dir(root, recursive=True)
        stream = None
        for rows in batches:
            for page_id, url, html, digest, refers_to in rows.itertuples(index=False):
                payload = html.encode()
                if stream is None:
                    name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    samples = [x.encode() for x in rows["html"]]
                    sizes = itertools.accumulate(map(len, samples))
                    dictionary = train_dictionary([x for x, total in zip(samples, sizes) if total <= SAMPLE_BYTES])
                    packer = zstandard.ZstdCompressor(
                        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
                    )
                    stream = files.open_output_stream(f"{root}/{name}")
                    stream.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
                stream.write(packer.compress(encode_record(page_id, url, payload, digest, refers_to)))
                records += 1
                if stream.tell() >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
                    yield pd.DataFrame({"archive": [name], "records": [records]})
        if stream is not None:
            stream.close()
            yield pd.DataFrame({"archive": [name], "records": [records]})

    return write


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100) -> DataFrame:
    """Archive every page into ``folder``; return the written files (``archive``, ``records``).

    A retried task writes files of its own; only files in the returned table
    belong to the archive.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        payload.alias("html"), F.sha2(payload, 256).alias("digest"),
    )
    first = materialize(
        rows.filter((F.octet_length("html") >= min_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1").select("digest", "first_id"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = rows.join(first, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", refers_to.cast("string").alias("refers_to")
    )
    return materialize(records.mapInPandas(_writer(folder), "archive string, records long"), "archive-files")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every record of the listed archives; fail on a malformed one.

    A revisit's length and digest are those of the payload it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = filesystem(folder)
        number = lambda x: None if x is None else int(x)
        for rows in batches:
            for name, expected in zip(rows["archive"], rows["records"]):
                found, part = 0, []
                with files.open_input_stream(f"{root}/{name}") as stream:
                    for record in read_archive(stream):
                        headers, _ = decode_record(record)
                        found += 1
                        part.append((
                            number(headers.get("x-page-id")), headers["warc-type"], number(headers.get("x-refers-to-page")),
                            int(headers["x-payload-length"]), headers["warc-payload-digest"].removeprefix("sha256:"),
                            headers.get("warc-target-uri"),
                        ))
                        if len(part) == 5_000:
                            yield _frame(part)
                            part = []
                if found != expected:
                    raise ValueError(f"{name} holds {found} records, not {expected}")
                yield _frame(part)

    listed = archives.select("archive", "records").repartition(max(1, archives.count()), "archive")
    return listed.mapInPandas(read, RECORDS)


def _frame(records: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(records, columns=[x.split()[0] for x in RECORDS.split(", ")])
    return out.astype({"page_id": "Int64", "refers_to": "Int64"})
