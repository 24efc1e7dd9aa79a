"""Web archives in ZIP packages: writing, and reading records by range."""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limes.llm.stores import create_file, new_folder, one_task_each, open_store

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
DATE = "1970-01-01T00:00:00Z"
#: Payload bytes after which a task starts another package.
PACKAGE_BYTES = 1 << 28
END, END64, LOCATOR64, MEMBER, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
PAGE = "<urn:page:{}>"


def plan_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` as ``(page_id, url, html, digest, refers_to)``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id is stored, and the others refer to it. Null html is an empty payload.
    """
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = known.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    other = F.coalesce(F.col("page_id") != F.col("first"), F.lit(True))
    return known.join(first, "digest", "left").select("page_id", "url", "html", "digest", F.when(other, F.col("first")).alias("refers_to"))


def record(page_id, url, html: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http + (html if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {PAGE.format('' if page_id is None else page_id)}", f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {PAGE.format(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def index_line(row: dict, at: int, length: int) -> bytes:
    """A record's line in the index: sort key, date, and where its archive holds it, as JSON."""
    url = " ".join((row["url"] or "").split())
    try:
        place = urlsplit(url)
        key = f"{','.join(reversed((place.hostname or '').split('.')))}){place.path or '/'}{'?' * bool(place.query)}{place.query}".lower()
    except ValueError:  # not an address
        key = url.lower()
    says = {"url": url, "offset": str(at), "length": str(length), "filename": ARCHIVE.rpartition("/")[2]}
    return f"{key.replace(' ', '%20')} {''.join(filter(str.isdigit, DATE))} {json.dumps(says)}\n".encode()


def write_packages(planned: DataFrame, folder: str) -> DataFrame:
    """Write planned records to ZIP packages; returns the written list ``(file, records)``.

    A package stores its archive uncompressed, as each record is a gzip member
    of its own, and an index with every record's place and length in it.
    """

    def write(batches):
        rows = ((row, payload) for batch in batches for part in range(0, batch.num_rows, 256)
                for row in batch.slice(part, 256).to_pylist() for payload in [row.pop("html").encode()])
        pending = next(rows, None)
        while pending is not None:
            stream, address = create_file(folder, "pages.wacz")
            index, at, held = [], 0, 0
            with stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while pending is not None and held < PACKAGE_BYTES:
                        row, payload = pending
                        gzip = zlib.compressobj(1, wbits=31)
                        data = gzip.compress(record(html=payload, **row)) + gzip.flush()
                        archive.write(data)
                        index.append(index_line(row, at, len(data)))
                        at, held = at + len(data), held + len(payload)
                        pending = next(rows, None)
                package.writestr(INDEX, b"".join(sorted(index)))
            yield pa.RecordBatch.from_pylist([{"file": address, "records": len(index)}])

    return planned.mapInArrow(write, "file string, records long").checkpoint()


def members(file) -> dict[str, tuple[int, int]]:
    """Place and size of each member that is stored as it is, from a package's central directory.

    Reads the end record, or the ZIP64 one where a field is full, then the
    directory, whose entries may keep large values in a ZIP64 extra field.
    """
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("no end record: not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20) : end][:4] == LOCATOR64:
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        large = file.read_at(56, at)
        if large[:4] != END64:
            raise ValueError("damaged ZIP64 end record")
        count, length, start = struct.unpack_from("<QQQ", large, 32)
    directory, at, out = file.read_at(length, start), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != MEMBER:
            raise ValueError("damaged central directory")
        method, packed, full, name, extra, comment, place = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        text = directory[at + 46 : at + 46 + name].decode()
        more = directory[at + 46 + name : at + 46 + name + extra]
        while len(more) >= 4:
            kind, n = struct.unpack_from("<HH", more)
            if kind == 1:
                values = iter(struct.unpack_from(f"<{n // 8}Q", more, 4))
                full, packed, place = (next(values) if v == 0xFFFFFFFF else v for v in (full, packed, place))
            more = more[4 + n :]
        if method == zipfile.ZIP_STORED:  # others can't be read by range
            local = file.read_at(30, place)
            if local[:4] != LOCAL:
                raise ValueError("damaged member header")
            out[text] = place + 30 + sum(struct.unpack_from("<HH", local, 26)), full
        at += 46 + name + extra + comment
    return out


def headers(text: str) -> dict[str, str]:
    """Header fields by lower-case name."""
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in text.split("\r\n")[1:]) if colon}


def parse(data: bytes) -> dict:
    """What a record says: its ids, type, payload and where a revisit points.

    ``page_id`` and ``refers_to`` are null unless this module named the
    record. The payload is what follows an HTTP header, or else the whole
    block. A payload that contradicts its SHA-1 digest is an error, unless it
    is stored in a transfer encoding; without a digest, it is computed.
    """
    head, _, block = (zlib.decompress(data, wbits=31) if data[:2] == b"\x1f\x8b" else data).partition(b"\r\n\r\n")
    fields = headers(head.decode(errors="replace"))
    payload, http, kind = block[: int(fields["content-length"])], {}, fields["warc-type"]
    if fields.get("content-type", "").startswith("application/http"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = headers(start.decode(errors="replace"))
    given, known, whole = fields.get("warc-payload-digest", ""), None, kind != "revisit"
    if given.startswith("sha1:"):
        known = given.removeprefix("sha1:")
    if whole and "transfer-encoding" not in http:
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if known not in (None, found):
            raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
        known = found
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix("<urn:page:")[:-1]).isdecimal() else None
    length = http.get("content-length", "")
    return {
        "record_id": fields.get("warc-record-id"), "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
        "record_type": kind, "payload_bytes": len(payload) if whole else int(length) if length.isdecimal() else None,
        "payload_digest": known, "refers_to": number("warc-refers-to"), "payload": payload if whole else None,
    }


def index_lines(file, at: int, size: int) -> Iterator[str]:
    """The lines of an index member, plain or gzipped, read in pieces."""
    packed, rest, unpack = file.read_at(min(size, 2), at) == b"\x1f\x8b", b"", None
    for start in range(at, at + size, 1 << 20):
        piece = file.read_at(min(1 << 20, at + size - start), start)
        while piece:
            if packed:
                unpack = unpack or zlib.decompressobj(wbits=31)
                plain, piece = unpack.decompress(piece), unpack.unused_data
                unpack = None if unpack.eof else unpack  # an index may hold several gzip members
            else:
                plain, piece = piece, b""
            *lines, rest = (rest + plain).split(b"\n")
            yield from (line.decode() for line in lines)
    yield rest.decode()


def records(file) -> Iterator[bytes]:
    """Each record that a package's indexes list, read by its range in its archive.

    An index line ends in JSON with ``offset``, ``length`` and ``filename``,
    or in these three as plain fields, length first. Indexes lie in
    ``indexes/``, archives in ``archive/``; both must be stored uncompressed.
    """
    found = members(file)
    indexes = [place for name, place in found.items() if name.startswith("indexes/") and name.removesuffix(".gz").endswith((".cdx", ".cdxj"))]
    if not indexes:
        raise ValueError("the package has no index that is stored uncompressed")
    for at, size in indexes:
        for line in index_lines(file, at, size):
            if not line.strip() or line.startswith((" CDX", "!")):
                continue
            _, brace, says = line.partition(" {")
            if brace:
                says = json.loads("{" + says)
                length, place, name = says["length"], says["offset"], says["filename"]
            else:
                length, place, name = line.split()[-3:]
            archive = f"archive/{name.rpartition('/')[2]}"
            if archive not in found:
                raise ValueError(f"{archive} is missing or compressed; only stored members can be read by range")
            yield file.read_at(int(length), found[archive][0] + int(place))


def read_packages(files: DataFrame, payloads: bool = True) -> DataFrame:
    """One row for each record of the listed packages; ``payload`` is left out on request."""
    kinds = {"record_id": pa.string(), "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payloads else {})
    schema = pa.schema(list(kinds.items()))

    def read(batches):
        for batch in batches:
            for address in batch.column("file").to_pylist():
                store, path = open_store(address)
                with store.open_input_file(path) as file:
                    held = []
                    for data in records(file):
                        held.append(parse(data))
                        if len(held) == 256:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, schema)

    types = "record_id string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    return one_task_each(files, "file").mapInArrow(read, types + ", payload binary" * payloads)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table, each distinct payload once, and describe the records read back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    files = write_packages(plan_records(pages), new_folder(spark, "page-archives"))
    return read_packages(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
