"""Web archives (WARC): one compressed record per page, and a reader that survives damage.

Archives are written by Spark's text writer and read by its text source, which hands on raw bytes, so they can lie
in any store that Spark reaches. The separator on reading is what every record starts with: the signature of a gzip
member, or the version line. A record is checked by its compression, its lengths and its digests. After a failed
check the search goes on at the next such start; the bytes passed over are reported as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import ship_package

MEMBER = b"\x1f\x8b\x08"
VERSION_LINE = b"WARC/1."
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
# Ends in the zero byte that the text writer puts after each record.
EMPTY_MEMBER = zlib.compress(b"", wbits=31)

RECORD = ("offset bigint, length bigint, fault string, type string, record_id string, target_uri string, date string, "
          "refers_to string, payload_digest string, payload_bytes bigint, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, date: str, original: object = None) -> bytes:
    """A compressed record of a page: a response, or a revisit of the page ``original`` with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    name = lambda key: f"<{PAGE}{'' if key is None else quote(str(key), safe='')}>"
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    if original is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": name(original)}
    lines = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return zlib.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + END, 3, wbits=31)


def write_archives(pages: DataFrame, path: str, records_per_archive: int = 50_000) -> None:
    """Write ``page_id``, ``url`` and ``html`` (null: empty) as archives under ``path``; other columns are ignored.

    Of pages with equal payloads, the one with the greatest page_id is a response and the others revisit it. Pages
    without an id are always responses, as are rows that repeat the greatest one. An empty table writes no record."""
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("same"), F.xxhash64(payload).alias("as"))
    # Only payloads of several pages have anything to join.
    originals = rows.groupBy("same", "as").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least")).where("least < original")
    rows = rows.join(originals.drop("least"), ["same", "as"], "left")

    @F.pandas_udf("binary")
    def records(ids: pd.Series, urls: pd.Series, payloads: pd.Series, originals: pd.Series) -> pd.Series:
        found = (record(*row[:3], date, row[3]) for row in zip(ids, urls, payloads, originals))
        return pd.Series([(r if r[-1] == 0 else r + EMPTY_MEMBER)[:-1] for r in found], dtype=object)

    text = lambda column: F.col(column).cast("string")
    revisited = F.when(F.col("page_id") < F.col("original"), text("original"))
    (rows.select(records(text("page_id"), "url", "payload", revisited).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_archive).text(path))


class _Member:
    """A gzip member that arrives in pieces."""

    def __init__(self) -> None:
        self.unpacker = zlib.decompressobj(wbits=31)
        self.out: list[bytes] = []

    def add(self, piece: bytes) -> tuple[bytes, bytes] | None:
        """The content and the bytes after it, once the member is complete."""
        try:
            self.out.append(self.unpacker.decompress(piece))
        except zlib.error as error:
            raise ValueError(f"damaged member: {error}") from error
        return (b"".join(self.out), self.unpacker.unused_data) if self.unpacker.eof else None


class _Plain:
    """An uncompressed record that arrives in pieces; its header says where it ends."""

    def __init__(self) -> None:
        self.pieces: list[bytes] = []
        self.held, self.needed = 0, 0

    def add(self, piece: bytes) -> tuple[bytes, bytes] | None:
        self.pieces.append(piece)
        self.held += len(piece)
        if not self.needed:
            self.pieces = [b"".join(self.pieces)]
            head, end, _ = self.pieces[0].partition(END)
            if not end:
                return None
            self.needed = len(head) + 2 * len(END) + _number(_fields(head), "content-length")
        if self.held < self.needed:
            return None
        whole = b"".join(self.pieces)
        return whole[:self.needed], whole[self.needed:]


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")[1:]
    return {name.strip().lower().decode(errors="replace"): value.strip().decode(errors="replace") for name, _, value in (line.partition(b":") for line in lines)}


def _number(fields: dict[str, str], name: str) -> int:
    if not re.fullmatch("[0-9]{1,18}", fields.get(name, "")):
        raise ValueError(f"no valid {name}")
    return int(fields[name])


def parse_record(content: bytes) -> tuple:
    """Columns of a record from ``type`` on; raises ValueError with the check that failed."""
    head, _, block = content.partition(END)
    if not head.startswith(VERSION_LINE):
        raise ValueError("no version line")
    fields = _fields(head)
    if not block.endswith(END) or len(block) - len(END) != _number(fields, "content-length"):
        raise ValueError("wrong length")
    block = block[:-len(END)]
    http, end, payload = block.partition(END)
    if "application/http" not in fields.get("content-type", "") or not end:
        http, payload = b"", block
    revisit = fields.get("warc-type") == "revisit"
    for name, data in (("warc-block-digest", block), *(() if revisit else (("warc-payload-digest", payload),))):
        kind, _, expected = fields.get(name, "").partition(":")
        if kind.lower() == "sha1" and expected.upper() != digest(data):
            raise ValueError(f"wrong {name}")
    length = _fields(http).get("content-length", "")
    size = (int(length) if re.fullmatch("[0-9]{1,18}", length) else None) if revisit else len(payload)
    return (*(fields.get(name) for name in ("warc-type", "warc-record-id", "warc-target-uri", "warc-date", "warc-refers-to")),
            fields.get("warc-payload-digest", "").rpartition(":")[2] or None, size, None if revisit else payload)


def salvage(pieces: Iterator[bytes], start: Callable[[], _Member | _Plain]) -> Iterator[tuple]:
    """Rows of ``RECORD`` from the pieces of one archive, each of which begins where a record may begin.

    A piece that only looks like a start belongs to the record before it, so pieces are added until a record is
    complete. If a check fails, its first piece is passed over and the search goes on with the next."""
    waiting: deque[bytes] = deque()
    held: list[bytes] = []
    at, gap, fault = 0, 0, ""
    nothing = (None,) * 8
    reader = start()

    def gaps() -> Iterator[tuple]:
        nonlocal gap
        if gap:
            yield at - gap, gap, fault, *nothing
        gap = 0

    ended = False
    while waiting or held or not ended:
        if not waiting and not ended:
            piece = next(pieces, None)
            ended = piece is None
            waiting.extend([] if ended else [piece])
            continue
        try:
            if not waiting:
                raise ValueError("cut off")
            held.append(waiting.popleft())
            if not (found := reader.add(held[-1])):
                continue
            content, rest = found
            parsed = parse_record(content) if content else None
        except ValueError as error:
            fault = fault if gap else str(error)
            gap += len(held[0])
            at += len(held[0])
            waiting.extendleft(reversed(held[1:]))
        else:
            yield from gaps()
            size = sum(map(len, held)) - len(rest)
            if parsed:
                yield at, size, None, *parsed
            at += size
            if rest.strip(b"\0\r\n"):
                gap, fault = len(rest), "no record"
            at += len(rest)
        held, reader = [], start()
    yield from gaps()


def read_archives(spark: SparkSession, path: str, compressed: bool = True, suffix: str = ".gz", payloads: bool = True) -> DataFrame:
    """Read the records of all archives under ``path``, and the gaps between them.

    Returns ``archive`` and the columns of ``RECORD``: a record has no ``fault``; a gap has one, with its ``offset`` and
    ``length`` in bytes, and no other value. ``payload`` is null for revisits, and for all records without ``payloads``. ``suffix`` ends
    the names of the archives. One task reads an archive from start to end and holds one record at a time; a wrong length in an
    uncompressed archive can make it hold the rest of that archive."""
    ship_package(spark)
    opening = MEMBER if compressed else VERSION_LINE
    # Without this codec, which changes nothing, compressed files would be unpacked whole and others be split between
    # tasks. Releases of Hadoop read the name of its setting with or without a prefix.
    options = {f"{prefix}{name}": value for prefix in ("", "org.apache.hadoop.shaded.") for name, value in (
        ("io.compression.codecs", "org.apache.hadoop.io.compress.PassthroughCodec"), ("io.compress.passthrough.extension", suffix))}
    lines = spark.read.options(**options).option("encoding", "ISO-8859-1").option("lineSep", opening.decode("latin-1")).text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((name.as_py(), piece.as_py()) for batch in batches for name, piece in zip(*batch.columns))
        following = next(rows, None)
        schema = pa.schema([("archive", pa.string()), *[(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                                                       for n, t in (field.split() for field in RECORD.split(", "))]])

        def pieces(archive: str) -> Iterator[bytes]:
            nonlocal following
            first = True
            while following and following[0] == archive:
                piece = following[1] if first else opening + following[1]
                following = next(rows, None)
                if piece:
                    yield piece
                first = False

        found, size = [], 0
        while following:
            archive = following[0]
            for row in salvage(pieces(archive), _Member if compressed else _Plain):
                found.append((archive, *(row if payloads else (*row[:-1], None))))
                size += 1000 + len(found[-1][-1] or b"")
                if size > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    return lines.mapInArrow(records, f"archive string, {RECORD}")


def page_key(name: str) -> Column:
    """The page id in a column of record ids, as text; null if the page had none."""
    return F.url_decode(F.nullif(F.regexp_extract(name, f"^<{PAGE}(.*)>$", 1), F.lit("")))
