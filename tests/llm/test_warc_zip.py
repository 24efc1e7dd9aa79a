import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow.fs as fs

from limes.llm import warc_zip

SCHEMA = "page_id long, url string, html string, digest string, file string"


def test_every_page_comes_back(spark, tmp_path):
    # Invented pages: copies, empty and null payloads, a blank line as in headers, one very long page.
    html = ["<p>a</p>", "<p>é</p>\r\n\r\nx", "", None, "<p>a</p>", "b" * 3_000_000, "<p>a</p>", "WARC/1.1\r\n\r\n"]
    rows = [(20 - i, None if i == 2 else f"http://x.example/{i}\r\nX: y", h, "x", "y") for i, h in enumerate(html)]
    rows.append((None, "u", "<p>a</p>", "x", "y"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in warc_zip.page_archives(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for page_id, _, text, *_ in rows:
        payload = (text or "").encode()
        same = min(r[0] for r in rows if r[0] is not None and (r[2] or "") == (text or ""))
        first = page_id == same
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(got[page_id]) == (page_id, len(payload), digest, "response" if first else "revisit", None if first else same)


def test_payloads_and_a_lowest_size(spark):
    pages = spark.createDataFrame([(1, "u", "ab", "", ""), (2, "u", "ab", "", ""), (3, "u", "abcd", "", ""), (4, "u", "abcd", "", "")], SCHEMA)
    from limes.llm.stores import new_folder
    files = warc_zip.write_packages(warc_zip.plan_records(pages, 3), new_folder(spark, "test-archives"))
    got = {r.page_id: (r.record_type, r.payload) for r in warc_zip.read_packages(files).collect()}
    assert got == {1: ("response", b"ab"), 2: ("response", b"ab"), 3: ("response", b"abcd"), 4: ("revisit", None)}
    assert warc_zip.write_packages(warc_zip.plan_records(pages.limit(0)), new_folder(spark, "test-archives")).count() == 0


def test_zip64_directories(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # small members then use the fields of huge ones
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as package:
        for name in ("one", "two", "é"):
            package.writestr(name, name * 20)
        package.comment = b"a comment"
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "x.zip")) as file:
        found = warc_zip.members(file)
        assert {n: file.read_at(size, at).decode() for n, (at, size) in found.items()} == {n: n * 20 for n in ("one", "two", "é")}


def test_packages_made_elsewhere(spark, tmp_path):
    # An invented package as other tools write it: two archives, one of them plain, a gzipped JSON index in two
    # members, a plain index with a header line, and a compressed page list.
    def warc(name, kind, block, *more):
        head = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", f"WARC-Target-URI: http://x.example/{name}", *more]
        return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    first = [gzip.compress(warc("a", "response", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\nhello", http)),
             gzip.compress(warc("b", "resource", b"no\r\n\r\nheader", "Content-Type: text/plain"))]
    second = [warc("c", "response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n", http, "WARC-Payload-Digest: sha1:X"),
              warc("d", "revisit", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Payload-Digest: sha1:Y")]
    line = lambda at, data: b"example,x)/ 2020 " + json.dumps({"offset": at, "length": len(data), "filename": "one.warc.gz"}).encode() + b"\n"
    with zipfile.ZipFile(tmp_path / "x.wacz", "w") as package:
        package.writestr("pages/pages.jsonl", "{}" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("archive/one.warc.gz", b"".join(first))
        package.writestr("archive/two.warc", b"".join(second))
        package.writestr("indexes/index.cdx.gz", gzip.compress(line(0, first[0])) + gzip.compress(line(len(first[0]), first[1])))
        package.writestr("indexes/two.cdx", f" CDX N b S V g\nx 2020 {len(second[0])} 0 two.warc\nx 2020 {len(second[1])} {len(second[0])} two.warc\n")
    files = spark.createDataFrame([(f"file://{tmp_path}/x.wacz",)], "file string")
    got = {r.record_id[10:-1]: (r.page_id, r.record_type, r.payload_bytes, r.payload) for r in warc_zip.read_packages(files).collect()}
    chunks = b"2\r\nhi\r\n0\r\n\r\n"
    assert got == {"a": (None, "response", 5, b"hello"), "b": (None, "resource", 12, b"no\r\n\r\nheader"),
                   "c": (None, "response", len(chunks), chunks), "d": (None, "revisit", None, None)}
