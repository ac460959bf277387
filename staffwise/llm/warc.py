"""Web archives: writing pages as WARC records and reading damaged archives.

Each record is a compressed member of its own, so a reader can start at any of them.
Members are Zstandard frames, written by Spark's text writer with an empty skippable
frame as the line separator, which readers pass over.  Pages with a payload that an
earlier page already has are written as ``revisit`` records without the payload.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.tables import staged
from staffwise.session import run_dir
from staffwise.sources.feeds import read_table

# Payloads of fewer bytes are always written in full.
MIN_REVISIT_BYTES = 100
# No archive gets more payload than this, unless a single page has more.
ARCHIVE_BYTES = 1 << 30
SMALL_PAGE = 1 << 18
CAPTURED = "2024-01-01T00:00:00Z"
ID_PREFIX = "urn:page:"
SEPARATOR = "P*M\x18\0\0\0\0"  # a skippable Zstandard frame of no bytes

ZSTD, GZIP, SKIP = b"\x28\xb5\x2f\xfd", b"\x1f\x8b\x08", re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
START = re.compile(rb"\x28\xb5\x2f\xfd|\x1f\x8b\x08|WARC/1\.[0-9]\r\n|[\x50-\x5f]\x2a\x4d\x18")
VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
HEAD = re.compile(rb"WARC/1\.[0-9]\r\n(.*?)\r\n\r\n", re.S)
FEED = 1 << 16
BATCH_BYTES = 8 << 20


def _record(page_id, url, html, digest, first) -> bytes:
    """One compressed record: a response, or a revisit of page ``first``."""
    payload = (html or "").encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = not pd.isna(first)
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Date: {CAPTURED}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if not pd.isna(page_id):
        lines.append(f"WARC-Record-ID: <{ID_PREFIX}{int(page_id)}>")
    if revisit:
        lines.append(f"WARC-Refers-To: <{ID_PREFIX}{int(first)}>")
    if url:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {safe}")
    raw = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return zstandard.ZstdCompressor(write_checksum=True).compress(raw)


def _records(page_id: pd.Series, url: pd.Series, html: pd.Series, digest: pd.Series,
             first: pd.Series) -> pd.Series:
    return pd.Series([_record(*row) for row in zip(page_id, url, html, digest, first)],
                     dtype=object)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write each page (page_id, url, html) as one record to archives in a new folder.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id
    is a response and the others revisit it.  A null html is an empty payload and a null
    url leaves its header out.  A page without an id has no record id and is never
    referred to.  Repeated rows are written as often as they occur.  Pages are written in
    classes of size, each with as many to an archive as surely fit.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"),
                         F.octet_length(html).alias("size"))
    # Written, so that Spark knows its size and can split the copies of a common page.
    firsts = staged(keyed.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("rows"))
                    .filter("rows > 1").select("digest", "first"), "first-pages")
    largest = keyed.agg(F.max("size")).first()[0] or 0
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    record = F.pandas_udf(_records, "binary")
    above, upto = -1, SMALL_PAGE
    while above < largest:
        (keyed.filter((F.col("size") > above) & (F.col("size") <= upto)).join(firsts, "digest", "left")
         .select(record("page_id", "url", "html", "digest", refers).cast("string"))
         .write.mode("error" if above < 0 else "append").option("lineSep", SEPARATOR)
         .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // upto)).text(folder))
        above, upto = upto, 16 * upto


class Record(NamedTuple):
    """A valid record: its headers, the HTTP headers before the payload, and the payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _has_digest(headers: dict[str, str]) -> bool:
    """Whether the payload can be checked against a digest."""
    return (headers.get("warc-type") != "revisit"
            and headers.get("warc-payload-digest", "").startswith("sha256:"))


def parse_record(data: bytes, start: int = 0) -> tuple[Record, int]:
    """The record at ``start`` and where it ends; raises ValueError when a check fails."""
    head = HEAD.match(data, start)
    if not head:
        raise ValueError("no record header")
    headers = _fields(head[1])
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        raise ValueError("no content length")
    end = head.end() + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block, http, payload = data[head.end():end], {}, data[head.end():end]
    if headers.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(top)
    if (_has_digest(headers)
            and hashlib.sha256(payload).hexdigest() != headers["warc-payload-digest"][7:]):
        raise ValueError("wrong payload digest")
    return Record(headers, http, payload), end + 4


def _pieces(data: bytes, start: int, fine: int) -> Iterator[tuple[int, bytes]]:
    """The content of the compressed member at ``start``, each piece with where it ends in
    ``data``.  From ``fine`` on it is read byte by byte, so nothing before damage is lost."""
    member = (zstandard.ZstdDecompressor().decompressobj() if data.startswith(ZSTD, start)
              else zlib.decompressobj(31))
    at = start
    while not member.eof:
        if at >= len(data):
            raise ValueError("member cut short")
        step = FEED if at < fine else 1
        try:
            piece = member.decompress(data[at:at + step])
        except (zlib.error, zstandard.ZstdError) as broken:
            raise ValueError("damaged member") from broken
        at = min(at + step, len(data))
        yield at - len(member.unused_data), piece


def _inflate(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """The content of the compressed member at ``start``, where the member ends, and what is
    wrong with it; of a damaged member, the content before the damage."""
    out, at = [], start
    try:
        for at, piece in _pieces(data, start, len(data)):
            out.append(piece)
        return b"".join(out), at, None
    except ValueError as failed:
        problem, out = str(failed), bytearray()
    try:
        for at, piece in _pieces(data, start, at):
            out += piece
    except ValueError:
        pass
    return bytes(out), at, problem


def _reached(data: bytes, start: int, length: int) -> int:
    """Where in ``data`` the damaged member at ``start`` has given ``length`` bytes."""
    fine, size = start, 0
    try:
        for at, piece in _pieces(data, start, len(data)):
            size += len(piece)
            if size >= length:
                break
            fine = at
    except ValueError:
        pass
    size = 0
    for at, piece in _pieces(data, start, fine):
        size += len(piece)
        if size >= length:
            return at
    raise ValueError("member too short")


def _inside(content: bytes) -> list[tuple[int, Record | None, str | None]]:
    """(end, record, problem) of every record and every gap in a member's content."""
    found, at, problem = [], 0, None
    while at < len(content):
        try:
            record, end = parse_record(content, at)
        except ValueError as failed:
            problem = problem or str(failed)
            following = VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if problem:
            found.append((at, None, problem))
            problem = None
        found.append((end, record, None))
        at = end
    if problem:
        found.append((len(content), None, problem))
    return found


def _read_at(data: bytes, start: int) -> tuple[list[tuple[Record | None, str | None]], int, str | None]:
    """The records and gaps of the member or plain record at ``start``, where it ends, and
    what is wrong with the rest of the member.  Raises ValueError when no record is good."""
    if SKIP.match(data, start):
        end = start + 8 + int.from_bytes(data[start + 4:start + 8], "little")
        if end > len(data):
            raise ValueError("member cut short")
        return [], end, None
    if not data.startswith((ZSTD, GZIP), start):
        record, end = parse_record(data, start)
        return [(record, None)], end, None
    content, end, broken = _inflate(data, start)
    found = _inside(content)
    good = [place for place, (stop, record, _) in enumerate(found)
            if record and (not broken or stop < len(content) or _has_digest(record.headers))]
    if not good and (broken or found):
        raise ValueError(broken or found[0][2])
    if broken:
        found = found[:good[-1] + 1]
        end = _reached(data, start, found[-1][0])
    return [(record, problem) for _, record, problem in found], end, broken


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None, str | None]]:
    """(start, end, record, problem) for every record and every unreadable gap of an archive.

    After a failed check the search goes on at the next byte where a member or a version
    line begins and a record passes; the bytes up to there are one gap, reported with the
    first problem.  The same search goes on inside a compressed member with several records:
    its records and gaps have the bytes of the member, or of its readable part when it is
    damaged.  No checksum vouches for the records of a damaged member: those without a payload
    digest are only checked for their headers and length, and one that ends right at the
    damage counts as damaged.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            found, end, broken = _read_at(data, at)
        except ValueError as failed:
            if gap is None:
                gap, problem = at, str(failed)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, None, problem
            gap = None
        for record, wrong in found:
            yield at, end, record, wrong
        at = end
        if broken:
            gap, problem = end, broken
            following = START.search(data, end)
            at = following.start() if following else len(data)
    if gap is not None:
        yield gap, len(data), None, problem


ROW = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                 ("problem", pa.string()), ("headers", pa.map_(pa.string(), pa.string())),
                 ("http", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and every gap of the archives in ``folder``.

    Archives may hold Zstandard or gzip members or plain records.  A gap has a
    ``problem`` and no headers; ``start`` and ``end`` are its bytes in ``archive``.  Each
    archive is read by one task, which has to hold it, so archives should have at most a
    few hundred MB.  A folder without archives gives an empty result.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for start, end, record, problem in salvage(content.as_py()):
                    headers, http, payload = record or (None, None, None)
                    held.append((path.as_py(), start, end, problem, headers and [*headers.items()],
                                 http and [*http.items()], payload))
                    size += 1000 + len(payload or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*held), ROW.types)], schema=ROW)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*held), ROW.types)], schema=ROW)

    return (spark.read.format("binaryFile").load(folder).select("path", "content")
            .mapInArrow(rows, "archive string, start bigint, end bigint, problem string, "
                              "headers map<string,string>, http map<string,string>, "
                              "payload binary"))


def _page(header: str) -> F.Column:
    return F.regexp_extract(F.col("headers")[header], f"{ID_PREFIX}(-?[0-9]+)", 1).try_cast("bigint")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of all pages hold, read back record by record."""
    folder = run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder).filter("problem IS NULL").select(
        _page("warc-record-id").alias("page_id"),
        F.col("http")["content-length"].cast("bigint").alias("payload_bytes"),
        F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        _page("warc-refers-to").alias("refers_to"))
