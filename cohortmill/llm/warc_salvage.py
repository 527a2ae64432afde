"""Read WARC files and recover the records that follow corrupt regions.

When validation fails, the reader resynchronises at the next gzip member or version line that
starts a valid record. The skipped bytes are reported as a quarantined gap, so every byte of a file
belongs to either a record or a gap. The content of a valid gzip member is scanned the same way, so
one corrupt record doesn't discard the rest of a file that was compressed as a single member.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.llm.task_files import open_file
from cohortmill.session import get_shuffle_partitions

ENTRY_SCHEMA = (
    "path string, offset bigint, length bigint, inner_offset bigint, inner_length bigint, "
    "damage string, record_type string, record_id string, target_uri string, refers_to string, "
    "headers map<string, string>, http_headers binary, payload binary, payload_bytes bigint, "
    "payload_digest string"
)

type _Reader = Callable[[BinaryIO, int, int], tuple[list[dict], int]]

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/(?:1\.[01]|0\.1[78])\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n", re.DOTALL)
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_CHUNK_BYTES = 2**14
_BATCH_BYTES = 2**23
# Spark can't store a larger record in a single row.
_MAX_RECORD_BYTES = 2**30


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


def list_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``path`` of each file under the given directories or globs."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select("path")


def salvage(archives_df: DataFrame, payloads: bool = True) -> DataFrame:
    """Return one row per record and per gap in the files listed in the ``path`` column.

    Files may be uncompressed or consist of gzip members, and are streamed regardless of size. For
    storage that only Spark can open, also pass the ``content`` column of the ``binaryFile`` source.

    A gap has only ``path``, ``offset``, ``length`` and ``damage``, which names the first failed
    check: the gzip stream or its checksum, the version line, the header fields, the length, the
    trailing blank lines or the block digest. A member larger than 1 GiB is also reported as a gap.
    A record has a null ``damage``, the offset and length of its member, ``headers`` keyed by
    lowercase name, and a ``payload`` that excludes any ``http_headers``. ``payload_digest`` is the
    base32 SHA-1 of the payload as read. If ``payloads`` is false, ``payload`` and ``http_headers``
    are null.

    Within a valid gzip member, ``inner_offset`` and ``inner_length`` locate each record and gap in
    the decompressed bytes. They are null elsewhere. A member with no valid records is a single gap.

    Null paths and empty files produce no rows, paths are deduplicated, and other columns are
    ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in _iter_entries(batch)):
            buffered_bytes += entry.get("inner_length", entry["length"])
            buffer.append(
                entry if payloads else entry | {"payload": None, "http_headers": None}
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files_df = archives_df.select(
        "path", *({"content"} & set(archives_df.columns))
    ).dropna(subset="path")
    partitioned_df = files_df.repartition(
        get_shuffle_partitions(archives_df.sparkSession), "path"
    )
    return partitioned_df.dropDuplicates(["path"]).mapInArrow(
        read_partition, ENTRY_SCHEMA
    )


def base32_sha1(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _iter_entries(files: pa.RecordBatch) -> Iterator[dict]:
    for row_index, path in enumerate(files["path"].to_pylist()):
        content = (
            files["content"][row_index].as_py()
            if "content" in files.column_names
            else None
        )
        with open_file(path) if content is None else io.BytesIO(content) as stream:
            yield from (entry | {"path": path} for entry in scan(stream))


def scan(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records and gaps of a seekable file in order."""
    return _scan(stream, _read_at)


def _scan(stream: BinaryIO, read_at: _Reader) -> Iterator[dict]:
    size, offset, gap = stream.seek(0, io.SEEK_END), 0, None
    while offset < size:
        try:
            entries, end = read_at(stream, offset, size)
        except _CorruptRecordError as error:
            gap = gap or {"offset": offset, "damage": str(error)}
            offset = _find_next_record_start(stream, offset + 1, size)
            continue
        if gap:
            yield gap | {"length": offset - gap["offset"]}
        yield from (
            entry | {"offset": offset, "length": end - offset} for entry in entries
        )
        offset, gap = end, None
    if gap:
        yield gap | {"length": size - gap["offset"]}


def _find_next_record_start(stream: BinaryIO, at: int, size: int) -> int:
    for start in range(at, size, _CHUNK_BYTES):
        stream.seek(start)
        if match := _RECORD_START_PATTERN.search(
            stream.read(_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return size


def _read_at(stream: BinaryIO, at: int, size: int) -> tuple[list[dict], int]:
    """Return the entries and end offset of the gzip member or plain record at offset ``at``."""
    stream.seek(at)
    if stream.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_plain_at(stream, at, size)
    member, end = _inflate_at(stream, at)
    entries = list(_scan(member, _read_plain_at))
    if all("damage" in entry for entry in entries):
        raise _CorruptRecordError(
            entries[0]["damage"] if entries else "no version line"
        )
    return [
        e | {"inner_offset": e["offset"], "inner_length": e["length"]} for e in entries
    ], end


def _read_plain_at(stream: BinaryIO, at: int, size: int) -> tuple[list[dict], int]:
    stream.seek(at)
    return [_read_record(stream, size)], stream.tell()


def _inflate_at(stream: BinaryIO, at: int) -> tuple[BinaryIO, int]:
    stream.seek(at)
    decompressor = zlib.decompressobj(wbits=31)
    member = io.BytesIO()
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated member")
        try:
            member.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt member") from error
        if member.tell() > _MAX_RECORD_BYTES:
            raise _CorruptRecordError("oversized member")
    return member, stream.tell() - len(decompressor.unused_data)


def _read_record(stream: BinaryIO, size: int) -> dict:
    if not _VERSION_LINE.fullmatch(stream.readline(_MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _read_headers(stream)
    start = stream.tell()
    length = int(headers["content-length"])
    if start + length + 4 > size:
        raise _CorruptRecordError("truncated record")
    stream.seek(start + length)
    if stream.read(4) != b"\r\n\r\n" or length > _MAX_RECORD_BYTES:
        raise _CorruptRecordError("wrong length")
    stream.seek(start)
    block = stream.read(length)
    stream.seek(4, io.SEEK_CUR)
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")

    # No digest covers the header fields, so detect HTTP responses even without a content type.
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    is_http |= headers["warc-type"] == "response" and block.startswith(b"HTTP/")
    blank_line = re.search(rb"\n\r?\n", block) if is_http else None
    payload = block[blank_line.end() :] if blank_line else block
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": list(headers.items()),
        "http_headers": block[: blank_line.end()] if blank_line else None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": base32_sha1(payload),
    }


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline(_MAX_RECORD_BYTES)) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            headers[name] += " " + line.strip().decode(errors="replace")
        elif field := _FIELD_PATTERN.fullmatch(line):
            name = field[1].decode().lower()
            # A record truncated mid-header would otherwise absorb the next record's fields.
            if name in headers and name in _MANDATORY_FIELDS:
                raise _CorruptRecordError("malformed header")
            headers[name] = field[2].strip().decode(errors="replace")
        else:
            raise _CorruptRecordError("malformed header")
    has_mandatory_fields = _MANDATORY_FIELDS <= headers.keys()
    if not has_mandatory_fields or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("malformed header")
    return headers


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check the block against the expected digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    return value.rstrip("=") in encoded_digests
