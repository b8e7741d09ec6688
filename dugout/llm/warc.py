"""WARC archives: write one gzip member per record, read them back sequentially with checks.

Tasks write archives straight into a shared folder through pyarrow's file systems. Every attempt uses
file names of its own and the index of a successful attempt names its files, so a rerun task
leaves nothing half-written in the result. The reader walks a file member by member with an
incremental decompressor, frames each record by its content length and verifies its digests; it
holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import run_path, stored
from dugout.llm.common import lookup_join, table

FILE_BYTES = 256 << 20
READ_BYTES = 1 << 18
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """A record whose framing or digest is wrong."""


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(record_id: object | None) -> str:
    """The record's name in an archive; one without an id gets a random name of its own."""
    return f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else f"<urn:record:{quote(str(record_id), safe='')}>"


def record_id(uri: str | None) -> str | None:
    return unquote(uri[len("<urn:record:") : -1]) if uri and uri.startswith("<urn:record:") else None


def make_record(page_id: object, url: str | None, payload: bytes, refers_to: object | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit without payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = record_uri(page_id)
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url) if url else name[1:-1]
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of ``stream``, one at a time."""
    data = stream.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data:
                raise WarcError("the archive ends inside a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Records of one archive in order, each verified.

    A record gives ``id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (None for a revisit),
    ``payload_bytes`` and ``payload_digest`` (both of the full payload). Wrong framing or a digest that
    does not match raises ``WarcError``.
    """
    for member in gzip_members(stream):
        head, gap, rest = member.partition(b"\r\n\r\n")
        fields = _headers(head)
        length = int(fields.get("content-length", -1))
        block = rest[:length]
        if not head.startswith(b"WARC/") or not gap or len(block) != length or rest[length:] != b"\r\n\r\n":
            raise WarcError(f"a record is not framed by its content length: {fields.get('warc-record-id')}")
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        whole = fields["warc-type"] != "revisit"
        if fields["warc-block-digest"] != f"sha1:{digest(block)}" or whole and stated != digest(payload):
            raise WarcError(f"a digest does not match: {fields['warc-record-id']}")
        yield {
            "id": record_id(fields["warc-record-id"]),
            "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"],
            "refers_to": record_id(fields.get("warc-refers-to")),
            "payload": payload if whole else None,
            "payload_bytes": int(_headers(http)["content-length"]),
            "payload_digest": stated,
        }


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    text_col: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write every row of ``pages`` as a WARC record under ``folder``; returns the index (``path``, ``records``).

    The payload is the text in UTF-8, empty for a null. Among equal payloads of at least
    ``min_revisit_bytes`` the row with the smallest id is a response and the others revisit it. Every row gives
    one record: rows that repeat an id are responses if that id is the smallest among their equals, and each
    revisit is told apart by its payload digest. Rows without an id come back with a null id; they revisit an
    equal payload that has an id, else they are responses. ``folder`` must be visible to all executors. A file is
    closed once it passes ``file_bytes``. Other columns are ignored.
    """
    from pyarrow.fs import FileSystem

    payload = F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    keyed = rows.withColumn("sha1", F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha1("payload")))
    groups = keyed.where("sha1 is not null").groupBy("sha1").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = groups.where("n > 1").select("sha1", "first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        out, name, records, size = None, "", 0, 0
        for batch in batches:
            refers = batch["refers_to"].astype(object).where(batch["refers_to"].notna(), None)
            for page_id, url, data, first in zip(batch["id"], batch["url"], batch["payload"], refers, strict=True):
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                member = make_record(page_id, url, data, first, date)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    refers_to = F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first"))
    typed = lookup_join(keyed, repeated, "sha1", "id").select(
        F.col("id").cast("string"), "url", "payload", refers_to.cast("string").alias("refers_to")
    )
    return stored(typed.mapInPandas(write, "path string, records long"), "warc-index")


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the archives that ``index`` names (column ``path``), one file per task at a time.

    Columns as in ``read_records``; ids are strings. Without ``with_payload`` payloads are verified but
    not returned. An empty index gives no records; a damaged archive fails the job.
    """
    from pyarrow.fs import FileSystem

    columns = ["id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    kinds = ["string", "string", "string", "string", "binary", "long", "string"]
    keep = [(c, k) for c, k in zip(columns, kinds, strict=True) if with_payload or c != "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                files, name = FileSystem.from_uri(path)
                held, size = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream):
                        held.append([record[c] for c, _ in keep])
                        size += 1000 + (len(record["payload"] or b"") if with_payload else 0)
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(held, columns=[c for c, _ in keep])
                            held, size = [], 0
                yield pd.DataFrame(held, columns=[c for c, _ in keep])

    files = index.select("path").repartition(max(1, min(index.count(), 100_000)))
    return files.mapInPandas(read, ", ".join(f"{c} {k}" for c, k in keep))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read the archives back and list what they hold."""
    pages = table(spark, data_dir, "pages")
    index = write_archives(pages, run_path(spark, "warc"))
    id_type = pages.schema["page_id"].dataType
    return read_archives(index, with_payload=False).select(
        F.col("id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        "url",
    )
