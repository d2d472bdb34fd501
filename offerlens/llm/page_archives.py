"""Web archives (WARC) compressed with Zstandard, one frame per record.

Each archive begins with a skippable frame that holds a compression dictionary
trained on its own first records, so small pages compress well and every record
can still be read alone.  Archives are written by Spark, one file each, to any
file system that it can write to.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ARCHIVE_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 2 << 20
DICTIONARY_MAGIC = 0x184D2A5D
# Written after each archive by Spark's text writer: an empty skippable frame.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
_RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long, payload binary")


class WarcError(ValueError):
    """An archive that breaks the format or contradicts itself."""


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without payload if ``refers_to`` is given."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", RECORD_ID.format(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha1:{hashlib.sha1(payload).hexdigest()}"),
              ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        fields.append(("WARC-Target-URI", " ".join(url.splitlines())))
    if revisit:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", RECORD_ID.format(refers_to))]
    else:
        block += payload
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """A compressed archive of ``records`` with its dictionary in front."""
    samples, size = [], 0
    for r in records:
        samples.append(r[:TRAINING_BYTES - size])
        size += len(samples[-1])
        if size >= TRAINING_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # Too few or too small records to train on.
        trained = b"".join(samples)[:DICTIONARY_BYTES]
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained),
                                          write_checksum=True, write_content_size=True)
    return b"".join([struct.pack("<II", DICTIONARY_MAGIC, len(trained)), trained, *map(compressor.compress, records)])


def _fields(text: bytes, first_line: bytes) -> dict[str, str]:
    start, *lines = text.split(b"\r\n")
    if not start.startswith(first_line):
        raise WarcError(f"a header begins with {start[:40]!r}")
    named = (line.decode("utf-8").partition(": ") for line in lines)
    return {name.lower(): value for name, _, value in named}


def _page_id(record_id: str | None) -> int | None:
    start, end = RECORD_ID.split("{}")
    inner = (record_id or "").removeprefix(start).removesuffix(end)
    return None if inner in ("", "None") else int(inner)


def parse_record(record: bytes) -> tuple:
    """Fields of one record, after checking its lengths, type and digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    if not found or len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise WarcError("a record's length differs from its Content-Length")
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(_fields(http, b"HTTP/1.")["content-length"])
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response":
        if len(payload) != length or hashlib.sha1(payload).hexdigest() != digest:
            raise WarcError("a payload differs from its length or digest")
    elif kind != "revisit" or payload or "warc-refers-to" not in fields:
        raise WarcError(f"unexpected record of type {kind!r}")
    return (_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), length, digest, kind,
            _page_id(fields.get("warc-refers-to")), payload if kind == "response" else None)


def archive_records(content: bytes) -> Iterator[tuple]:
    """Parsed records of an archive, decoding one frame at a time."""
    magic, size = struct.unpack_from("<II", content) if len(content) >= 8 else (0, 0)
    if magic != DICTIONARY_MAGIC or len(content) < 8 + size:
        raise WarcError("the archive does not begin with a dictionary frame")
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
    rest = memoryview(content)[8 + size:]
    while len(rest):
        if len(rest) >= 8 and 0x184D2A50 <= struct.unpack_from("<I", rest)[0] <= 0x184D2A5F:
            rest = rest[8 + struct.unpack_from("<I", rest, 4)[0]:]
            continue
        frame = decoder.decompressobj()
        record = frame.decompress(rest)
        if not frame.eof:
            raise WarcError("the archive ends inside a frame")
        yield parse_record(record)
        rest = rest[len(rest) - len(frame.unused_data):]


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Pages with their ``payload`` and the page that holds it if another does (``refers_to``).

    Of pages with equal payloads of at least ``min_bytes`` the largest ``page_id`` keeps
    the payload.  Extra columns are dropped; a null ``html`` is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = sized.where(F.octet_length("payload") >= min_bytes)
    keepers = (large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("pages"))
               .where("pages > 1").select("digest", "keeper"))
    other = (F.octet_length("payload") >= min_bytes) & (F.col("keeper") != F.col("page_id"))
    return sized.join(keepers, "digest", "left").select(
        "page_id", "url", "payload", F.when(other, F.col("keeper")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``payload``, ``refers_to``) as archives below ``path``."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0
        for frame in frames:
            for page_id, url, payload, refers_to in zip(*(frame[c].astype(object).where(frame[c].notna(), None)
                                                          for c in ("page_id", "url", "payload", "refers_to"))):
                to = None if refers_to is None else int(refers_to)
                records.append(warc_record(None if page_id is None else int(page_id), url, bytes(payload), to))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"content": [archive(records)]})
                    records, size = [], 0
        if records:
            yield pd.DataFrame({"content": [archive(records)]})

    packed = pages.select("page_id", "url", "payload", "refers_to").mapInPandas(pack, "content binary")
    (packed.select(F.col("content").cast("string").alias("value")).write
     .option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``; a damaged archive fails the job."""
    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _RECORDS.split(", ")]
        for frame in frames:
            for content in frame["content"]:
                rows = list(archive_records(bytes(content))) if len(content) else []
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInPandas(unpack, _RECORDS)
