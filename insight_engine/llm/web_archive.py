"""WARC archives with a two-level capture index.

Pages are written as gzipped WARC records, one member for each record.  A page whose payload equals an
earlier one is a revisit record, which refers to it and carries no payload.

The index lists every capture under its URL key, host reversed, in sorted order.  Its lines are kept in
compressed blocks, and a sparse directory holds the first key of each block.  A lookup searches the
directory, reads one or a few blocks, and then only the bytes of the records it wants.
"""

from __future__ import annotations

import gzip
import json
import re
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha1
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insight_engine.llm.shared_files import create, new_name, open_ranges, read_range
from insight_engine.llm.stored_tables import stored
from insight_engine.session import fresh_dir

BLOCK_LINES = 1000
READ_BYTES = 64 << 20
"""Bytes of records that one task reads, at most, unless a single record is longer."""

_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
ENTRY = "url_key string, file string, offset long, length long"
RECORD = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def url_key(url: Column) -> Column:
    """``com,example)/path?query`` for ``https://www.example.com/path?query#top``; empty for null.

    Scheme, user, port, a leading www and the fragment play no part.
    """
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)", 1))
    path = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), "#.*$", "")
    return F.when(url == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path))


def _record(page: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record with its HTTP header; a revisit keeps the header only.  Control characters in the URL are escaped."""
    url = _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _parse(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields by lower-case name, length of the full payload, and the payload stored here."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    return {k.lower(): v for k, v in fields.items()}, length, payload


@dataclass
class Archive:
    """Index parts in key order: (first key, last key, block file, directory file)."""

    parts: list[tuple[str, str, str, str]]

    def __post_init__(self) -> None:
        self.firsts, self.lasts = ([part[end].encode() for part in self.parts] for end in (0, 1))


def _first_with_payload(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of each page whose payload occurs under a smaller page id.

    Only ids and digests are shuffled.  The first ids are stored, so that the join back can split a payload
    shared by very many pages.
    """
    slim = stored(pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
                  .where(F.col("size") >= least_bytes), "payload-digests")
    firsts = stored(slim.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "first-payloads")
    return slim.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                  date: str = "1970-01-01T00:00:00Z", revisit_least_bytes: int = 0, folder: str | None = None) -> Archive:
    """Write every page to WARC files below ``folder`` and index them.

    The payload is the page in UTF-8, empty for null.  Of pages with equal payloads of at least
    ``revisit_least_bytes`` bytes, that with the smallest id is a response and the others revisit it.  Rows that
    repeat an id and payload are of one kind.  ``date`` is the capture time in every record.
    """
    folder = folder or fresh_dir(pages.sparkSession, "web-archive")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8").alias("payload"))
    repeats = _first_with_payload(rows, revisit_least_bytes).withColumnRenamed("page_id", "repeat_id")
    marked = (rows.join(repeats, (F.col("page_id") == F.col("repeat_id")) & (F.sha1("payload") == F.col("digest")), "left")
              .select(F.col("page_id").cast("string"), "url", url_key(F.col("url")).alias("url_key"),
                      F.col("refers_to").cast("string"), "payload"))  # as text, nullable ids stay exact in tasks

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, offset = new_name(folder, ".warc.gz"), 0
        with create(name) as out:
            for batch in batches:
                entries = []
                for page, address, key, refers_to, payload in batch.itertuples(index=False):
                    payload = bytes(payload)
                    member = gzip.compress(_record(page or "", address, payload, _digest(payload), refers_to, date), 5, mtime=0)
                    out.write(member)
                    entries.append((key, name, offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(entries, columns=["url_key", "file", "offset", "length"])

    return _write_index(stored(marked.mapInPandas(write, ENTRY), "captures"), folder)


def _write_index(entries: DataFrame, folder: str) -> Archive:
    """Sort the captures into parts, each with its compressed blocks and their directory."""
    keys = ["url_key", "file", "offset"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks, directory, offset, last = new_name(folder, ".cdx.gz"), [], 0, ""
        with create(blocks) as out:
            for batch in batches:
                for at in range(0, len(batch), BLOCK_LINES):
                    lines = batch.iloc[at:at + BLOCK_LINES].values.tolist()
                    data = gzip.compress("".join(json.dumps(line) + "\n" for line in lines).encode(), mtime=0)
                    out.write(data)
                    directory.append((lines[0][0], offset, len(data)))
                    offset, last = offset + len(data), lines[-1][0]
        if directory:
            names = new_name(folder, ".idx")
            with create(names) as out:
                out.write(json.dumps(directory).encode())
            yield pd.DataFrame([(directory[0][0], last, blocks, names)], columns=["first", "last", "blocks", "directory"])

    parts = (entries.repartitionByRange(*keys).sortWithinPartitions(*keys).select("url_key", "file", "offset", "length")
             .mapInPandas(write, "first string, last string, blocks string, directory string"))
    return Archive(sorted(map(tuple, parts.collect()), key=lambda p: [x.encode() for x in p]))


@lru_cache(maxsize=64)
def _directory(name: str) -> tuple[list[bytes], list[tuple[int, int]]]:
    """First keys of the blocks, and where each block lies."""
    with open_ranges(name) as file:
        entries = json.loads(bytes(read_range(file, 0, file.size())))
    return [key.encode() for key, *_ in entries], [(offset, length) for _, offset, length in entries]


def _blocks_of(key: bytes, archive: Archive) -> Iterator[tuple[str, int, int]]:
    """Blocks that may hold ``key``: those from the last that starts before it to the last that starts with it.

    Both levels are searched by bisection: the parts of the index, then the directory of each part found.
    """
    for *_, blocks, names in archive.parts[bisect_left(archive.lasts, key):bisect_right(archive.firsts, key)]:
        starts, places = _directory(names)
        for offset, length in places[max(bisect_left(starts, key) - 1, 0):bisect_right(starts, key)]:
            yield blocks, offset, length


def look_up(archive: Archive, keys: DataFrame) -> DataFrame:
    """All captures of the distinct URL keys in the one column of ``keys``: where each record lies.

    Keys are matched to index blocks first, and each block is then read by one task, so a key with very
    many captures is spread over as many tasks as it has blocks.
    """
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(*block, key) for key in batch.iloc[:, 0] for block in _blocks_of(key.encode(), archive)]
            yield pd.DataFrame(found, columns=["file", "offset", "length", "url_key"])

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (name, offset, length), wanted in groupby(rows, lambda r: (r.file, r.offset, r.length)):
            wanted = {row.url_key for row in wanted}
            with open_ranges(name) as file:
                lines = gzip.decompress(read_range(file, offset, length)).splitlines()
            yield pd.DataFrame([x for x in map(json.loads, lines) if x[0] in wanted],
                               columns=["url_key", "file", "offset", "length"])

    blocks = keys.toDF("url_key").distinct().mapInPandas(locate, "file string, offset long, length long, url_key string")
    return (blocks.repartition("file", "offset").sortWithinPartitions("file", "offset")
            .mapInPandas(match, ENTRY))


def read_records(captures: DataFrame) -> DataFrame:
    """The records at the given places, read in file order: one row each, payload length and digest in full
    also for revisits, ``refers_to`` null for responses.  The digest of a response is computed from what was read.

    The number of tasks follows from the bytes to read, not from the few that say where they lie."""
    captures = stored(captures.select("file", "offset", "length"), "captures-to-read")
    size = captures.agg(F.sum("length")).first()[0] or 0
    tasks = max(captures.sparkSession.sparkContext.defaultParallelism, -(-size // READ_BYTES))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for name, rows in batch.groupby("file", sort=False):
                with open_ranges(name) as file:
                    for offset, length in zip(rows["offset"], rows["length"]):
                        head, size, payload = _parse(gzip.decompress(read_range(file, offset, length)))
                        page, kind = head["warc-record-id"][10:-1], head["warc-type"]
                        digest = _digest(payload) if kind == "response" else head["warc-payload-digest"][5:]
                        refers_to = head["warc-refers-to"][10:-1] if kind == "revisit" else None
                        found.append((page or None, head["warc-target-uri"], size, digest, kind, refers_to))
            yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORD.split(", ")])

    ids = {name: F.col(name).cast("long") for name in ("page_id", "refers_to")}
    return (captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInPandas(read, RECORD).withColumns(ids))
