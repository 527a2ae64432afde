"""Archive web pages as WARC files with deduplicated payloads."""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.batches import slice_batches, sanitize_text
from cohortmill.llm.corpus import deduplicate_by_key
from cohortmill.llm.task_files import write_file
from cohortmill.llm.warc_salvage import base32_sha1
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import write_scratch
from cohortmill.sources import storage

MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Archive ``page_id, url, html`` rows under a new ``output_dir`` and return the file manifest.

    Each page is one gzip member, with the UTF-8 html as its payload and its id in the
    ``WARC-Page-ID`` header. Among pages with identical payloads of at least ``min_revisit_bytes``,
    the one with the largest id becomes a response record and the rest become revisit records. Only
    digests are shuffled to find these duplicates.

    Each task writes its own files, rolling over after ``file_bytes``. The ``manifest`` Parquet
    table is written last and lists the committed files.

    Null html is treated as empty, and a null or empty url becomes ``about:blank``. Control
    characters and spaces in a url are percent-encoded. Rows with a null id are dropped, and for
    duplicate ids the row with the maximum html is archived. Other columns are ignored.
    """
    spark = pages.sparkSession
    root = storage.qualify(spark, output_dir)
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    rows = pages.select(
        F.col("page_id").cast("bigint"), sanitize_text("url").alias("url"), payload
    )
    rows = deduplicate_by_key(rows, "page_id", "payload", "url")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        members = (
            gzip.compress(build_page_record(date=date, **row), 3, mtime=0)
            for row in page_rows
        )
        for first_member in members:
            sizes: list[int] = []
            chunks = _take_until_size_limit(
                chain([first_member], members), file_bytes, sizes
            )
            path = (
                f"{root}/archives/{write_file(f'{root}/archives', '.warc.gz', chunks)}"
            )
            yield pa.record_batch(
                {"path": [path], "records": [len(sizes)], "bytes": [sum(sizes)]}
            )

    records = _find_revisits(rows, min_revisit_bytes).join(rows, ["page_id"], "left")
    records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{root}/manifest"
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        storage.escape_glob(f"{root}/manifest")
    )


def extract_archived_pages(entries: DataFrame) -> DataFrame:
    """Extract pages from the materialized output of :func:`~cohortmill.llm.warc_salvage.salvage`.

    Returns ``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest``. A
    revisit takes its payload columns from the referenced response, whose page id is in
    ``refers_to``. All four columns are null if that response is missing.
    """
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    page_id = F.try_element_at("headers", F.lit("warc-page-id")).try_cast("bigint")
    records = entries.withColumns({"page_id": page_id, "url": F.col("target_uri")})
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").selectExpr(
        "page_id", "url", "record_type", "refers_to AS record_id"
    )
    target_ids = Lookup.of(revisits.select("record_id").distinct())
    targets = responses.selectExpr("record_id", "page_id AS refers_to", *payload_cols)
    targets = target_ids.join(targets, ["record_id"], "left_semi").dropDuplicates(
        ["record_id"]
    )
    resolved = Lookup.of(targets, write_scratch).join(revisits, ["record_id"], "left")
    return resolved.drop("record_id").unionByName(
        responses.select("page_id", "url", "record_type", *payload_cols),
        allowMissingColumns=True,
    )


def build_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    response_id: int | None = None,
) -> bytes:
    """Build an uncompressed response record, or a revisit of page ``response_id`` if given."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    block = http_headers + payload if response_id is None else http_headers
    fields = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if response_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(response_id, date)
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _find_revisits(pages: DataFrame, min_bytes: int) -> Lookup:
    """Return a ``page_id, response_id`` lookup of pages that duplicate another page's payload."""
    eligible = pages.where(F.octet_length("payload") >= min_bytes)
    digests = write_scratch(
        eligible.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    duplicates = Lookup.of(
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits = duplicates.join(digests, ["digest"], uses="pages").where(
        "page_id != response_id"
    )
    return Lookup.of(revisits.select("page_id", "response_id"))


def _record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page/{page_id}/{date}').urn}>"


def _take_until_size_limit(
    members: Iterator[bytes], limit: int, sizes: list[int]
) -> Iterator[bytes]:
    """Yield gzip members until ``limit`` bytes are reached, appending their sizes to ``sizes``."""
    for member in members:
        sizes.append(len(member))
        yield member
        if (limit := limit - len(member)) <= 0:
            return
