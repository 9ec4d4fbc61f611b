"""Web archives: pages written as WARC records, and records read back in parallel.

Archives are read in splits, so a task starts somewhere inside a file and sees
only places that look like the start of a record. Some of them may lie inside
a payload. Every task therefore emits candidates: where a record seems to
start, and where its successor would. Pointer jumping from the start of the
file then keeps the records that the chain really reaches.

Payloads never leave the task that reads them, except for the rare record
whose payload holds such a false start.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import small
from tallyhouse.session import checkpointed, work_dir
from tallyhouse.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
# What records of both versions begin with; the rest of the line is 0 or 1.
START = "WARC/1."
END = "\r\n\r\n"

# Shorter payloads are always stored: a reference would take more room.
MIN_SHARED_BYTES = 100

RECORD_FIELDS = "record_type string, page_id long, refers_to long, payload_bytes long, payload_digest string, record_id string, url string"
PIECE_FIELDS = f"file string, split long, piece long, bytes long, record_bytes long, {RECORD_FIELDS}"

_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)[ \t]*$", re.M)
_PAGE = re.compile(rb"<urn:page:(-?\d+)>")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """One record per row of ``(page_id, url, html)``, in archives under ``folder``.

    Of equal payloads of ``MIN_SHARED_BYTES`` or more, the one with the
    smallest page id is stored as a response and the others refer to it. A
    null page has an empty payload; line ends in a URL are percent-encoded.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    first = (
        rows.where(F.octet_length("html") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    rows = rows.join(small(checkpointed(first)), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END)
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">\r\n"))

    header = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "),
        F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first"))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END),
    )
    rows.select(F.concat(header, block).alias("value")).write.option("lineSep", END).text(folder)


def _page(value: bytes | None) -> int | None:
    found = _PAGE.fullmatch(value or b"")
    return int(found[1]) if found else None


def parse(piece: bytes) -> tuple | None:
    """``(bytes up to the successor, *RECORD_FIELDS)`` of what follows ``START``; None if it's no record.

    The digest is null if the payload goes on behind the piece. Only pages of
    ``write_archives`` have a page id; every record has its own id and URL, if
    it names them. What isn't an HTTP message is payload as a whole.
    """
    head, gap, _ = piece.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in _FIELD.findall(head.replace(b"\r\n", b"\n"))}
    length = fields.get(b"content-length", b"")
    if head[:3] not in (b"0\r\n", b"1\r\n") or not gap or not length.isdigit() or b"warc-type" not in fields:
        return None
    start, size = len(head) + 4, int(length)
    block = piece[start : start + size]
    kind, count = fields[b"warc-type"].decode("latin-1"), b""
    http, payload = b"", block
    if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "revisit":
        digest = fields.get(b"warc-payload-digest", b"").rpartition(b":")[2].decode("latin-1")
        count = {k.lower(): v for k, v in _FIELD.findall(http.replace(b"\r\n", b"\n"))}.get(b"content-length", b"")
    else:
        digest = hashlib.sha256(payload).hexdigest() if len(block) == size else None
    own, url = (fields[k].decode("utf-8", "replace").strip("<>") if k in fields else None for k in (b"warc-record-id", b"warc-target-uri"))
    pages = _page(fields.get(b"warc-record-id")), _page(fields.get(b"warc-refers-to"))
    return start + size + 4, kind, *pages, int(count) if count.isdigit() else len(payload), digest, own, url


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between one ``START`` and the next, as bytes; the first piece of a file is empty."""
    lines = spark.read.option("lineSep", START).text(folder)
    return lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("value"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """``(file, split, piece, value)``; a task reads each of its splits in file order."""
    here, piece = None, 0
    for batch in batches:
        for file, split, value in zip(*(c.to_pylist() for c in batch.columns)):
            here, piece = (file, split), piece + 1 if here == (file, split) else 0
            yield file, split, piece, value


def _rows(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _arrow(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, kinds[t]) for n, t in (f.split() for f in fields.split(", "))])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = ((f, s, p, len(v) + len(START), *(parse(v) or (None,) * 8)) for f, s, p, v in _numbered(batches))
    yield from _rows(found, _arrow(PIECE_FIELDS))


def follow(pieces: pd.DataFrame) -> pd.DataFrame:
    """All pieces of one file with ``record``, the number of the reachable record they belong to.

    Null before the first record and behind a record whose successor is
    missing. The table holds a few numbers per record, not the records.
    """
    pieces = pieces.sort_values(["split", "piece"], ignore_index=True)
    ends = pieces["bytes"].to_numpy().cumsum()
    starts = ends - pieces["bytes"].to_numpy()  # of what follows each START
    size = pieces["record_bytes"].to_numpy(float, na_value=np.nan)
    n = len(pieces)
    # Where the record ends, the next magic begins; a file ends without one.
    goal = np.where(np.isnan(size), -1, starts + np.nan_to_num(size)).astype(np.int64) + len(START)
    to = np.searchsorted(starts, goal)
    jump = np.append(np.where((to < n) & (starts[np.minimum(to, n - 1)] == goal), to, n), n)
    reached = np.zeros(n + 1, bool)
    if n < 2 or pieces["bytes"][0] != len(START) or np.isnan(size[1]):
        raise ValueError(f"{pieces['file'][0]} has no WARC record at its start")
    reached[1] = True
    for _ in range(n.bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    reached = reached[:n] & ~np.isnan(size)
    owner = np.maximum.accumulate(np.where(reached, np.arange(n), -1))
    inside = (owner >= 0) & (starts < np.where(owner >= 0, starts[owner] + np.nan_to_num(size[owner]), 0))
    return pieces.assign(record=pd.array(np.where(inside, owner, -1), "Int64")).replace({"record": {-1: pd.NA}}).assign(first=reached)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``RECORD_FIELDS`` of every record in the archives under ``folder``.

    Archives may be of version 1.0 or 1.1 and by any writer. ``payload_digest``
    is computed from the stored payload; a revisit has the one it was written
    with. A file without a record at its start is an error.
    """
    candidates = _pieces(spark, folder).mapInArrow(_candidates, PIECE_FIELDS)
    fields = f"{PIECE_FIELDS}, record long, first boolean"
    followed = checkpointed(candidates.groupBy("file").applyInPandas(follow, fields).where("record IS NOT NULL"))
    names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
    whole = followed.where("first AND payload_digest IS NOT NULL").select(*names)
    cut = followed.where("first AND payload_digest IS NULL").select("file", "record")
    if cut.isEmpty():
        return whole
    parts = followed.join(cut, ["file", "record"]).select("file", "split", "piece", "record")
    keys = "file string, split long, piece long, value binary"
    values = _pieces(spark, folder).mapInArrow(lambda b: _rows(_numbered(b), _arrow(keys), 100), keys)

    @F.pandas_udf(f"record_bytes long, {RECORD_FIELDS}")
    def joined(pieces: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse(START.encode().join(p["value"] for p in row)) for row in pieces], columns=["record_bytes", *names])

    mended = (
        values.join(small(checkpointed(parts)), ["file", "split", "piece"])
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("split", "piece", "value"))).alias("pieces"))
        .select(joined("pieces").alias("r"))
    )
    return whole.unionByName(mended.select(*(f"r.{n}" for n in names)))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page under ``root``, written to archives and read back from them."""
    folder = work_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
