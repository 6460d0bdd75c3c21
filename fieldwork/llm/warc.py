"""Web pages in WARC files: sorted, rolled by compressed size, with repeated payloads written once."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.columns import col
from fieldwork.llm.shared_files import read_files, write_files
from fieldwork.session import scratch_path
from fieldwork.tables import load_table

LEAST_SHARED_BYTES = 100  # payloads below this are cheaper to repeat than to refer to
FILE_BYTES = 1 << 30
LEVEL = 5
CAPTURED_AT = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload binary, "
               "payload_bytes long, payload_digest string")


def record_id(page_id: int | None, digest: str) -> str:
    """The same id for the same page and payload in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           captured_at: str) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` names the page that has the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": captured_at, "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Length": len(block), "Payload-Length": len(payload)}
    if page_id is not None:
        headers["Page-Id"] = page_id
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(refers_to, digest),
                    "Refers-To-Page-Id": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(LEVEL, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload a page with a smaller id has as well.

    ``pages`` has ``page_id`` and ``payload``. Only ids and digests are shuffled.
    """
    digests = pages.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).select(
        "page_id", F.sha2("payload", 256).alias("digest"))
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
             .filter("pages > 1 and refers_to is not null").drop("pages"))
    return (digests.join(first, "digest").filter("page_id is null or page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_warc(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", file_bytes: int = FILE_BYTES, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write each row of ``pages`` as a record into files in ``folder``, by ascending id, and return the manifest.

    The payload is the html in UTF-8; a null counts as empty. Of equal payloads of
    100 bytes or more, the page with the smallest id keeps the payload and the
    others refer to it. Rows that repeat that page's id as well are written in
    full. Rows without an id come first and refer to a page with an id if one has
    their payload. The pages' references travel beside them to the sorted
    partitions, so the pages themselves are shuffled once.
    """
    rows = pages.select(col(id_col).cast("long").alias("page_id"), col(url_col).cast("string").alias("url"),
                        F.coalesce(col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    notes = revisits(rows).select("page_id", F.lit(None).cast("string").alias("url"),
                                  F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    rows = rows.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")})
    rows = (notes.unionByName(rows).repartitionByRange("page_id")
            .sortWithinPartitions("page_id", F.col("refers_to").asc_nulls_last(), "url", "payload"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int]]:
        current, known = None, {}
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if page_id != current:
                    current, known = page_id, {}
                if payload is None:
                    known[digest] = refers_to
                    continue
                digest = hashlib.sha256(payload).hexdigest()
                yield record(page_id, url, payload, digest, known.get(digest), captured_at), 1, len(payload)

    return write_files(rows, folder, ".warc.gz", file_bytes, encode)


def records_of(stream: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an opened WARC file."""
    while line := stream.readline():
        if line.strip():
            headers = {}
            while text := stream.readline().strip().decode():
                name, _, value = text.partition(": ")
                headers[name] = value
            yield headers, stream.read(int(headers["Content-Length"]))


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files in ``manifest``: page id and url, type, and payload with its size and digest.

    A revisit has no payload of its own; its size and digest are those that its
    headers state. For a response both are taken from the payload.
    """
    def number(text: str | None) -> int | None:
        return None if text is None else int(text)

    def decode(stream: pa.NativeFile, file: dict) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string())])
        for headers, block in records_of(gzip.GzipFile(fileobj=stream)):
            row = {"page_id": number(headers.get("Page-Id")), "url": headers["WARC-Target-URI"],
                   "record_type": headers["WARC-Type"], "refers_to": number(headers.get("Refers-To-Page-Id"))}
            if row["record_type"] == "response":
                payload = block[block.index(b"\r\n\r\n") + 4:]
                row |= {"payload": payload, "payload_bytes": len(payload),
                        "payload_digest": hashlib.sha256(payload).hexdigest()}
            else:
                row |= {"payload": None, "payload_bytes": int(headers["Payload-Length"]),
                        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:")}
            rows.append(row)
            held += len(block)
            if held >= 1 << 24:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return read_files(manifest, folder, READ_SCHEMA, decode)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list what each record holds."""
    folder = scratch_path(spark, "warc")
    manifest = write_warc(load_table(spark, data_dir, "pages"), folder)
    return read_warc(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
