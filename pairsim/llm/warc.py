"""Web archives (WARC 1.1): writing pages, and reading files that may be damaged.

Each record is a gzip member of its own. A payload that another page has already
is written as a revisit, which refers to that page and keeps only the HTTP header.
The reader checks every record. Where one fails, it searches for the next member or
version line at which a whole record starts, and reports the bytes between as a gap.
Inside a member of many records it searches the unpacked bytes in the same way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.files import create, mapped, opened
from pairsim.llm.tables import read
from pairsim.storage import new_run_path
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
STEP = 1 << 16
#: A file is closed once it has so many bytes.
FILE_BYTES = 1 << 27


class Damaged(Exception):
    """A record that can't be read as a whole."""


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit if it refers to another page."""
    clean = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if refers_to is not None else payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": clean,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write a record for each page to a new folder of archives; returns the list of files.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id keeps it and the others refer to it. Needs ``page_id``, ``url`` and
    ``html``; a null html is an empty payload, and other columns are left out. Every
    attempt of a task writes files of its own name, and only those of attempts that
    ended well are listed.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest"))
    slim = rows.where(F.col("size") >= least_bytes).select("page_id", "digest")
    first = slim.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    # Only ids meet on the digest, where one payload may have very many pages.
    again = slim.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = opened(folder)
        out, name, size, count = None, "", 0, 0
        for row in (r for batch in batches for r in batch.to_pylist()):
            if out is None:
                name, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                # The stream must not compress members once more.
                out = fs.open_output_stream(f"{root}/{name}", compression=None)
            packed = record(**row)
            out.write(packed)
            size, count = size + len(packed), count + 1
            if size >= FILE_BYTES:
                out.close()
                out = None
                yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    create(folder)
    joined = rows.join(again, ["page_id", "digest"], "left").select("page_id", "url", "payload", "size", "digest", "refers_to")
    joined.mapInArrow(write, "name string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def unpack(data: memoryview, at: int) -> tuple[bytes, int, str]:
    """What the gzip member at a position yields, where reading ended, and what is wrong with it, if anything."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            return b"".join(parts), at, "a member is cut short"
        chunk, before = data[at : at + STEP], member.copy()
        try:
            parts.append(member.decompress(chunk))
        except zlib.error:
            # Byte by byte, all that comes before the error is unpacked.
            for i in range(len(chunk)):
                try:
                    parts.append(before.decompress(chunk[i : i + 1]))
                except zlib.error:
                    break
            return b"".join(parts), at + i + 1, "a member is corrupt"
        at += len(chunk)
    return b"".join(parts), at - len(member.unused_data), ""


def packed_end(data: memoryview, at: int, end: int, size: int) -> int:
    """Where about the first ``size`` unpacked bytes of the gzip member at a position end."""
    member = zlib.decompressobj(31)
    # One byte less, so that the member's check sum is not reached.
    member.decompress(data[at:end], size - 1)
    return end - len(member.unconsumed_tail)


def header_fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def fits(declared: str, data: bytes) -> bool:
    """Whether bytes have the declared digest, in hexadecimal or base 32; one of an unknown kind can't tell."""
    kind, _, value = declared.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    made = hashlib.new(kind, data).digest()
    return value.lower() == made.hex() or value.upper().rstrip("=") == base64.b32encode(made).decode().rstrip("=")


def parse(data, at: int) -> tuple[dict, int]:
    """The record whose version line is at a position, after all checks, and where it ends."""
    if not VERSION.match(data, at):
        raise Damaged("no version line")
    head = re.compile(rb"\r\n\r\n").search(data, at)
    lines = bytes(data[at : head.start()]) if head else b""
    if not all(b":" in line for line in lines.split(b"\r\n")[1:]):
        raise Damaged("a header line is broken")
    fields = header_fields(lines)
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no length")
    end = head.end() + int(fields["content-length"])
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise Damaged("the length is wrong")
    block = bytes(data[head.end() : end])
    http, _, payload = block.partition(b"\r\n\r\n")
    if not fields.get("content-type", "").startswith("application/http"):
        http, payload = b"", block
    revisit = fields.get("warc-type") == "revisit"
    declared, digest = fields.get("warc-payload-digest", ""), hashlib.sha256(payload).hexdigest()
    if not revisit and declared != f"sha256:{digest}" and not fits(declared, payload):
        raise Damaged("the payload differs from its digest")
    if not fits(fields.get("warc-block-digest", ""), block):
        raise Damaged("the block differs from its digest")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type", ""),
        "url": fields.get("warc-target-uri", ""),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": None if revisit else payload,
        "payload_bytes": int(header_fields(http).get("content-length") or 0) if revisit else len(payload),
        "payload_digest": declared.removeprefix("sha256:") if revisit else digest,
    }, end + 4


def inside(text: bytes) -> tuple[list[dict], int]:
    """The whole records of an unpacked member with the gaps before them, and where the last record ends."""
    found, at, end, reason = [], 0, 0, ""
    while at < len(text):
        try:
            one, following = parse(text, at)
        except Damaged as error:
            reason = reason or str(error)
            start = VERSION.search(text, at + 1)
            at = start.start() if start else len(text)
            continue
        if at > end:
            found.append({"gap": reason, "member_offset": end, "member_length": at - end})
        found.append({"member_offset": at, "member_length": following - at, **one})
        at, end, reason = following, following, ""
    return found, end


def records_at(data: memoryview, at: int) -> tuple[list[dict], int]:
    """The record or member of records at a position, and where it ends.

    A broken member ends after its last whole record, and the gap behind that tells what
    is wrong. If it held only one record, the damage may be in that, so it isn't whole.
    """
    if data[at : at + 3] != MEMBER:
        found, end = parse(data, at)
        return [found], end
    text, end, wrong = unpack(data, at)
    found, last = inside(text)
    if not found or wrong and len(found) == 1 and not VERSION.search(text, last):
        if not wrong:
            parse(text, 0)
        raise Damaged(wrong)
    if wrong:
        return found, packed_end(data, at, end, last)
    if last < len(text):
        found.append({"gap": "no whole record", "member_offset": last, "member_length": len(text) - last})
    return found, end


def salvage(data: memoryview) -> Iterator[dict]:
    """All whole records of an archive in order, and the gaps between them.

    Rows have ``offset`` and ``length`` in the file; those of gaps have ``gap``, the
    reason, and no record. Records and gaps in a gzip member have the member's place
    there, and their own in its unpacked bytes as ``member_offset`` and ``member_length``.
    """
    start = re.compile(re.escape(MEMBER) + rb"|WARC/1\.[0-9]\r\n")
    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            found, end = records_at(data, at)
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "gap": reason}
            gap = None
        for one in found:
            yield {"offset": at, "length": end - at, **one}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "gap": reason}


RECORD = pa.schema(
    [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("gap", pa.string()), ("record_id", pa.string())]
    + [("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("member_offset", pa.int64()), ("member_length", pa.int64())]
)
COLUMNS = "file string, offset long, length long, gap string, record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, payload_digest string, member_offset long, member_length long"


def read_archives(names: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives that ``names`` lists (column ``name``), and their gaps.

    Each file is read by one task. Rows with a ``gap`` tell which bytes were left out
    and why; all others are whole records.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = opened(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows, size = [], 0
            for row in salvage(memoryview(mapped(fs, f"{root}/{name}", "u1"))):
                size += row["length"]
                if not with_payload:
                    row["payload"] = None
                rows.append({"file": name, **row})
                if len(rows) >= 1000 or size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    listed = names.select("name")
    return listed.repartitionByRange(max(1, listed.count()), "name").mapInArrow(scan, COLUMNS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and list what the archives hold, from reading them back."""
    folder = new_run_path(spark, "archives")
    names = write_archives(read(spark, tables, "pages"), folder)
    number = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return read_archives(names, folder, with_payload=False).where("gap is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
