"""Write web captures to WARC archives and assemble them again when reading.

A capture is a request, a response (or a revisit, for a payload that is stored
elsewhere) and a metadata record; the request and the metadata name the
response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .files import open_folder

CRAWL_DATE = "2022-02-07T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, record_id: str, block: bytes, **headers: str | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {CRAWL_DATE}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def digest_text(payload: bytes) -> str:
    """Bare upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _response_id(page_id: int | None, digest: str) -> str:
    """The record id of a page's stored payload, which revisits can name without looking it up."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}"


def _clean(value: str | None) -> str | None:
    """A header value on one line."""
    return None if value is None else " ".join(value.split())


def _host_and_path(url: str | None) -> tuple[str, str]:
    """What a request for ``url`` asks of whom; an address that isn't well formed is split as it stands."""
    try:
        parts = urlsplit(url.replace("[", "").replace("]", "") if url else "")
    except ValueError:
        host, _, path = url.partition("://")[2].partition("/")
        return host, f"/{path}"
    return parts.netloc, (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _capture(page_id: int | None, url: str | None, html: str | None, original: int | None) -> bytes:
    """The three records of a page; ``original`` is the page whose response holds the payload, if another does."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    url = _clean(url)
    revisit = original is not None
    digest = digest_text(payload)
    response = f"urn:uuid:{uuid.uuid4()}" if revisit else _response_id(page_id, digest)
    host, path = _host_and_path(url)
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    named = {"WARC_Target_URI": url, "WARC_Payload_Digest": f"sha1:{digest}"}
    if revisit:
        main = _record("revisit", response, status, **named, WARC_Refers_To=f"<{_response_id(original, digest)}>", WARC_Profile=_REVISIT_PROFILE, Content_Type="application/http;msgtype=response")
    else:
        main = _record("response", response, status + payload, **named, Content_Type="application/http;msgtype=response")
    ask = f"GET {path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    request = _record("request", f"urn:uuid:{uuid.uuid4()}", ask, WARC_Target_URI=url, WARC_Concurrent_To=f"<{response}>", Content_Type="application/http;msgtype=request")
    about = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    metadata = _record("metadata", f"urn:uuid:{uuid.uuid4()}", about, WARC_Target_URI=url, WARC_Concurrent_To=f"<{response}>", Content_Type="application/warc-fields")
    return request + main + metadata


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page's records to gzip WARC files and return the list of files with their captures.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored and
    a null ``html`` is an empty payload.  Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest ``page_id`` is stored and the
    others refer to it; rows that repeat that very page are stored each, and so
    are payloads whose pages all have a null id.  The list is stored in
    ``folder``/files and names only files of tasks that succeeded.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    digest = F.sha1(F.coalesce("html", F.lit("")))
    shared = (
        pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes)
        .groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
        .where("pages > 1 and first_page is not null")
        .select("digest", "first_page")
    )
    original = F.when(~F.col("first_page").eqNullSafe(F.col("page_id")), F.col("first_page"))
    planned = pages.join(shared, digest == F.col("digest"), "left").select("page_id", "url", "html", original.alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, out, captures = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(b"".join(map(_capture, *(c.to_pylist() for c in rows.columns))))
                captures += rows.num_rows
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([captures])], ["file", "captures"])

    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    planned.mapInArrow(write, "file string, captures long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def parse_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an open, uncompressed WARC stream."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := source.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = source.read(int(headers.get("content-length", 0)))
        if len(block) != int(headers.get("content-length", 0)):
            raise ValueError("the archive ends inside a record")
        yield headers, block


_RECORD = "record_id string, type string, target_uri string, concurrent_to string, refers_to string, payload_bytes long, payload_digest string, payload binary, fields map<string,string>"


def read_records(files: DataFrame, folder: str, *, with_payload: bool = True) -> DataFrame:
    """One row per WARC record of the listed ``file`` names.

    Payload columns describe what the record itself holds: the HTTP body of a
    response, else null.  ``fields`` are the lines of a metadata record.
    """
    names = [part.split()[0] for part in _RECORD.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary(), pa.map_(pa.string(), pa.string())]

    def as_row(headers: dict[str, str], block: bytes) -> tuple:
        bare = lambda name: headers[name].strip("<>") if name in headers else None
        payload = fields = None
        if headers["warc-type"] == "response":
            payload = block.partition(b"\r\n\r\n")[2]
        elif headers["warc-type"] == "metadata":
            fields = [tuple(part.strip() for part in line.split(":", 1)) for line in block.decode("utf-8", "replace").splitlines() if ":" in line]
        own = (None, None) if payload is None else (len(payload), digest_text(payload))
        return (bare("warc-record-id"), headers["warc-type"], headers.get("warc-target-uri"), bare("warc-concurrent-to"), bare("warc-refers-to"), *own, payload if with_payload else None, fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{root}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for headers, block in parse_archive(source):
                        rows.append(as_row(headers, block))
                        held += len(block) if with_payload else 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return files.select("file").repartition(files.count() or 1, "file").mapInArrow(read, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``response`` (or revisit), ``requests`` and ``metadata`` as nested records.

    Requests and metadata join the record that they name in concurrent-to.  Those
    whose response is missing form a capture with a null ``response``; responses
    that repeat a record id (a page written twice) are a row each.
    """
    record = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    main = F.col("type").isin("response", "revisit")
    gathered = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.collect_list(F.when(main, record)).alias("_main"),
        F.collect_list(F.when(F.col("type") == "request", record)).alias("requests"),
        F.collect_list(F.when(F.col("type") == "metadata", record)).alias("metadata"),
    )
    return gathered.select("capture_id", F.explode_outer("_main").alias("response"), "requests", "metadata")


def page_captures(captures: DataFrame) -> DataFrame:
    """Captures by page, with revisits resolved to the response that holds their payload."""
    about = F.get("metadata", F.lit(0))["fields"]
    flat = captures.select(about["page-id"].cast("long").alias("page_id"), "capture_id", *(F.col(f"response.{c}") for c in ("type", "refers_to", "payload_bytes", "payload_digest")))
    stored = flat.where("type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("_page"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest")
    )
    # Rows that repeat a stored page share its record id.
    joined = flat.join(stored.dropDuplicates(["refers_to"]), "refers_to", "left")
    return joined.select(
        "page_id",
        F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("_page").alias("refers_to"),
    )
