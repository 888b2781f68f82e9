"""Web archives packed into ZIP files, written and read by Spark tasks.

An archive holds WARC members, each record compressed on its own, and for each
member an index with the place of every record. Members are stored in the ZIP
as they are, so a record can be read from the middle of the file: the reader
parses the central directory (ZIP64 included), finds members and indexes, and
deals ranges of records out to tasks. Nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored
from stablewatch.operators.lookup import bounded_broadcast

MEMBER_BYTES = 16 << 20
RANGE_BYTES = 4 << 20
PAGE_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record with the HTTP
    header alone if an equal payload is stored under ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    target: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for each row of ``pages`` and return the archives' paths.

    Of records with equal payloads, the one with the largest id is a response
    and the others are revisits of it; NULL html is an empty payload. Rows
    that share the largest id are all responses, and so are rows without any
    id in their group. ``target`` is a folder that all executors reach. A task
    that runs again writes a new file; only the returned ones count.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    digest = F.unhex(F.sha1(F.col("html").cast("binary")))
    repeated = stored(
        rows.select("page_id", digest.alias("digest"))
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))
    records = rows.withColumn("digest", digest).join(bounded_broadcast(repeated), "digest", "left").select("page_id", "url", "html", refers_to)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder)
        name = f"pages-{uuid.uuid4().hex}.zip"
        with store.open_output_stream(f"{folder}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            data, index, member = bytearray(), [], 0

            def close_member() -> None:
                archive.writestr(f"archive/{member:05d}.warc.gz", bytes(data))
                archive.writestr(f"indexes/{member:05d}.idx", "".join(index))

            for batch in (b for group in ([first], batches) for b in group):
                for values in zip(*batch.columns):
                    page_id, url, html, other = (v.as_py() for v in values)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    record = packer.compress(warc_record(page_id, url, html.encode(), other, date)) + packer.flush()
                    index.append(f"{len(data)} {len(record)}\n")
                    data += record
                    if len(data) >= MEMBER_BYTES:
                        close_member()
                        data, index, member = bytearray(), [], member + 1
            if index:
                close_member()
        yield pa.RecordBatch.from_arrays([pa.array([f"{target.rstrip('/')}/{name}"])], names=["path"])

    return stored(records.mapInArrow(written, "path string"), "archives")


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member, from the central
    directory at the end of ``file`` (ZIP64 records where there are any)."""

    def at(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    tail_start = max(0, size - (1 << 16) - 22)
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    n, length, offset = struct.unpack("<HII", tail[end + 10 : end + 20])
    if (n == 0xFFFF or 0xFFFFFFFF in (length, offset)) and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (record,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        length, offset = struct.unpack("<QQ", at(record + 40, 16))
    directory, found, p = at(offset, length), {}, 0
    while directory[p : p + 4] == b"PK\x01\x02":
        (method,) = struct.unpack("<H", directory[p + 10 : p + 12])
        packed, plain, name_len, extra_len, note_len = struct.unpack("<IIHHH", directory[p + 20 : p + 34])
        (header,) = struct.unpack("<I", directory[p + 42 : p + 46])
        name = directory[p + 46 : p + 46 + name_len].decode()
        extra = directory[p + 46 + name_len : p + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n_bytes = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # Only the fields that overflowed are here, in this order.
                longs = iter(struct.unpack(f"<{n_bytes // 8}Q", extra[4 : 4 + n_bytes // 8 * 8]))
                plain = next(longs) if plain == 0xFFFFFFFF else plain
                packed = next(longs) if packed == 0xFFFFFFFF else packed
                header = next(longs) if header == 0xFFFFFFFF else header
            extra = extra[4 + n_bytes :]
        if method == 0:
            local = struct.unpack("<HH", at(header + 26, 4))
            found[name] = (header + 30 + sum(local), packed)
        p += 46 + name_len + extra_len + note_len
    return found


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page id, payload length, payload digest, record type and the page that a
    revisit refers to. A stored payload must have the digest that it claims."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(PAGE_URN)) else None
    if fields["WARC-Type"] == "response" and payload_digest(rest[:length]) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return number("WARC-Record-ID"), length, digest, fields["WARC-Type"], number("WARC-Refers-To")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records in the archives at ``path``: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``.

    One pass reads directories and indexes, and gives ranges of some megabytes;
    these are spread over all tasks, each of which reads only its ranges.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                out = []
                with store.open_input_file(name) as file:
                    members = zip_members(file, file.size())
                    for index in (m for m in members if m.startswith("indexes/")):
                        base, _ = members[index.replace("indexes/", "archive/").replace(".idx", ".warc.gz")]
                        file.seek(members[index][0])
                        lengths: list[int] = []
                        for line in io.BytesIO(file.read(members[index][1])):
                            offset, length = map(int, line.split())
                            if not lengths or sum(lengths) >= RANGE_BYTES:
                                lengths = []
                                out.append((base + offset, lengths))
                            lengths.append(length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(out), pa.string()), pa.array([o for o, _ in out], pa.int64()), pa.array([x for _, x in out], pa.list_(pa.int64()))],
                    names=["path", "offset", "lengths"],
                )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for path, offset, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    file.seek(offset)
                    rows = [parse_record(zlib.decompress(file.read(n), 31)) for n in lengths]
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    placed = stored(archives.select("path").mapInArrow(ranges, "path string, offset long, lengths array<long>"), "archive-ranges")
    # The rows are tiny but each is megabytes of work, so their number sets that of the tasks.
    return placed.repartition(max(1, placed.count())).mapInArrow(
        records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
