"""Web pages in WARC archives, read through an index of their records.

Writing compresses each record on its own and notes where it lies, so any
selection of records can be read without scanning an archive: the selected
byte ranges are sorted, near ones are joined into one read, and each record is
cut out of it. Of equal payloads of at least ``REVISIT_BYTES`` bytes only one
is stored; the others are revisit records that point to it.

A null page is an empty payload, a null URL becomes a URN of the page's key.
An empty table gives no archives and an empty result. Keys must be unique.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.files import attempt_name, coalesced, open_store
from hiring_mart.llm.work import new_folder, stored
from hiring_mart.sources.tables import table_path

REVISIT_BYTES = 1000
BROADCAST_ROWS = 1_000_000
READ_GAP, READ_BYTES = 64 << 10, 8 << 20
_LINE = "\r\n"
_INDEX = "page_id long, url string, digest string, file string, offset long, length long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def record(page_id: int, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> tuple[str, bytes]:
    """The payload's digest and the page's record; one that refers to another page holds no payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: {len(payload)}{_LINE * 2}"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}"),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": record_id(refers_to)}
    head = "".join(f"{k}: {v}{_LINE}" for k, v in fields.items())
    return digest, f"WARC/1.1{_LINE}{head}{_LINE}".encode() + block + (_LINE * 2).encode()


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC fields, its HTTP fields, and its payload."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(x.split(": ", 1) for x in head.decode().split(_LINE)[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, dict(x.split(": ", 1) for x in http.decode().split(_LINE)[1:]), payload


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes a record per page (page_id, url, html) and returns the stored index of the records."""
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.octet_length("html").alias("size"), F.sha2("html", 256).alias("sha256"))
    stored_digests = stored(digests.where(F.col("size") >= REVISIT_BYTES), "digests")
    latest = stored_digests.groupBy("sha256").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(stored_digests.join(latest, "sha256").where("page_id <> refers_to").select("page_id", "refers_to"), "revisits")
    # Few revisits go to where the pages are read; many are joined by key.
    side = F.broadcast(revisits) if revisits.count() <= BROADCAST_ROWS else revisits

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = attempt_name("pages", TaskContext.get().partitionId()) + ".warc.gz"
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        at = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    digest, data = record(page_id, url, html.encode(), date, None if pd.isna(refers_to) else int(refers_to))
                    packer = zlib.compressobj(1, wbits=31)
                    packed = packer.compress(data) + packer.flush()
                    out.write(packed)
                    rows.append((page_id, url, digest, name, at, len(packed)))
                    at += len(packed)
                yield pd.DataFrame(rows, columns=["page_id", "url", "digest", "file", "offset", "length"])

    return stored(pages.join(side, "page_id", "left").mapInPandas(write, _INDEX), "warc-index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of selected index rows: type, record ids, payload size and SHA-1, and the payload itself."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        for batch in batches:
            for file, rows in batch.groupby("file", sort=False):
                ranges = list(zip(rows["offset"].tolist(), rows["length"].tolist(), strict=True))
                with store.open_input_file(f"{path}/{file}") as source:
                    for at, size, first, end in coalesced(ranges, READ_GAP, READ_BYTES):
                        data, out = source.read_at(size, at), []
                        for page_id, (offset, length) in zip(rows["page_id"].iloc[first:end], ranges[first:end], strict=True):
                            fields, http, payload = parse(zlib.decompress(data[offset - at : offset - at + length], wbits=31))
                            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                            kind = fields["WARC-Type"]
                            if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                                raise ValueError(f"damaged record of page {page_id} in {file}")
                            out.append((
                                page_id, fields["WARC-Record-ID"], kind, fields.get("WARC-Refers-To"),
                                int(http["Content-Length"]), digest, payload if kind == "response" else None,
                            ))
                        yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    schema = (
        "page_id long, record_id string, record_type string, refers_to_record string, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    ordered = selected.select("page_id", "file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, schema)


def archived_pages(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archives all pages, reads every record back, and tells which page each revisit refers to."""
    index = write_archives(pages, folder, date)
    records = stored(read_records(index, folder).drop("payload"), "records")
    revisited = records.where("refers_to_record is not null").select("refers_to_record").distinct()
    targets = records.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to")).join(
        revisited, "refers_to_record"
    )
    return records.join(targets, "refers_to_record", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archived_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back through their index."""
    pages = spark.read.parquet(table_path(source_dir, "pages"))
    return archived_pages(pages, new_folder(spark, "warc"))
