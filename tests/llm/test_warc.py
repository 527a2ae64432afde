"""Tests for writing WARC files and reading intact or corrupt archives."""

import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm import queries
from cohortmill.llm.warc import (
    extract_archived_pages,
    build_page_record,
    write_archives,
)
from cohortmill.llm.warc_salvage import list_archives, salvage, scan
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import to_multiset, data_dir, make_df

# All pages and file corruption in these tests are synthetic.
PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2020-01-01T00:00:00Z"
PAYLOADS = [
    random.Random(n).randbytes(200) + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for n in range(5)
]
UNCOMPRESSED_RECORDS = [
    build_page_record(n, f"http://example.org/{n}", p, DATE)
    for n, p in enumerate(PAYLOADS)
]
GZIPPED_RECORDS = [gzip.compress(record) for record in UNCOMPRESSED_RECORDS]


def read(content: bytes):
    """Return a file's payloads and corrupt byte ranges, asserting its entries cover it exactly."""
    entries = list(scan(io.BytesIO(content)))
    spans = sorted({(entry["offset"], entry["length"]) for entry in entries})
    assert [*(offset for offset, _ in spans), len(content)] == [
        0,
        *accumulate(size for _, size in spans),
    ]
    corrupt_ranges = [
        (e["offset"], e["length"], e["damage"]) for e in entries if "damage" in e
    ]
    return [entry["payload"] for entry in entries if "payload" in entry], corrupt_ranges


def expected_pages(pages, min_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = max_id_by_payload[payload] != page_id and len(payload) >= min_bytes
        record_fields = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), digest, *record_fields


@pytest.mark.parametrize(
    "parts",
    [
        UNCOMPRESSED_RECORDS,
        GZIPPED_RECORDS,
        [gzip.compress(b"".join(UNCOMPRESSED_RECORDS))],
    ],
)
def test_valid_files_have_no_corrupt_ranges(parts):
    assert read(b"".join(parts)) == (PAYLOADS, [])


@pytest.mark.parametrize(
    "parts, broken, reason",
    [
        (
            GZIPPED_RECORDS,
            GZIPPED_RECORDS[1][:-6] + b"\0\0" + GZIPPED_RECORDS[1][-4:],
            "corrupt member",
        ),
        (GZIPPED_RECORDS, gzip.compress(b"no record"), "no version line"),
        (GZIPPED_RECORDS, bytes(40_000), "no version line"),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(PAYLOADS[1][:4], b"oops"),
            "wrong block digest",
        ),
        (UNCOMPRESSED_RECORDS, UNCOMPRESSED_RECORDS[1][:-90], "wrong length"),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(b"Length: 2", b"Length: 99992"),
            "truncated record",
        ),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(b"WARC-Date", b"WARC Date"),
            "malformed header",
        ),
        (UNCOMPRESSED_RECORDS, UNCOMPRESSED_RECORDS[1][:60], "malformed header"),
    ],
    ids=range(8),
)
def test_recovers_records_after_corrupt_range(parts, broken, reason):
    content = b"".join([parts[0], broken, *parts[2:]])
    assert read(content) == (
        [PAYLOADS[0], *PAYLOADS[2:]],
        [(len(parts[0]), len(broken), reason)],
    )


@pytest.mark.parametrize("place", [0, 2, 4])
def test_corrupt_record_does_not_affect_others_in_gzip_member(place):
    parts = [
        *UNCOMPRESSED_RECORDS[:place],
        UNCOMPRESSED_RECORDS[place][:60],
        *UNCOMPRESSED_RECORDS[place + 1 :],
    ]
    member = gzip.compress(b"".join(parts))
    payloads, corrupt_ranges = read(GZIPPED_RECORDS[0] + member)
    assert payloads == [PAYLOADS[0], *PAYLOADS[:place], *PAYLOADS[place + 1 :]]
    assert corrupt_ranges == [
        (len(GZIPPED_RECORDS[0]), len(member), "malformed header")
    ]
    inner_spans = [
        (e["inner_offset"], e["inner_length"]) for e in scan(io.BytesIO(member))
    ]
    assert inner_spans == list(zip([0, *accumulate(map(len, parts))], map(len, parts)))


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIPPED_RECORDS]),
    st.floats(0, 1),
    st.integers(0, 900),
    st.binary(max_size=30),
)
def test_corruption_affects_only_overlapping_records(
    parts, offset_fraction, n_removed, inserted_bytes
):
    content = b"".join(parts)
    end_offsets = list(accumulate(map(len, parts)))
    offset = int(offset_fraction * len(content))
    payloads, _ = read(
        content[:offset] + inserted_bytes + content[offset + n_removed :]
    )
    intact_payloads = [
        p
        for p, start, end in zip(PAYLOADS, [0, *end_offsets], end_offsets)
        if end <= offset or start >= offset + n_removed
    ]
    assert set(intact_payloads) <= set(payloads) <= set(PAYLOADS)


def test_pages_round_trip(spark, tmp_path, any_scale):
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<p>long</p>" * 400_000,
        "WARC/1.1\r\n\r\n",
    ]
    pages = [
        (n, [None, "", "http://a/b c\r\nX: y"][n % 3], html)
        for n, html in enumerate(htmls)
    ]
    rows = [*pages, pages[4], (None, "http://no.id", "lost")]
    pages_df = make_df(
        spark, [(*row, 7) for row in rows], f"{PAGES_SCHEMA}, response_id int"
    ).repartition(2)
    files_df = write_archives(
        pages_df, str(tmp_path / "w x"), min_revisit_bytes=2, file_bytes=2000
    )
    result_df = extract_archived_pages(salvage(files_df))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert to_multiset(result_df, *columns) == to_multiset(
        expected_pages(pages, min_bytes=2)
    )
    stored_pages = {
        row.page_id: (row.payload.decode(), row.url) for row in result_df.collect()
    }
    assert [stored_pages[n][0] for n in range(len(htmls))] == [
        html or "" for html in htmls
    ]
    assert {url for _, url in stored_pages.values()} == {
        "about:blank",
        "http://a/b%20c%0D%0AX:%20y",
    }
    archive_paths = list((tmp_path / "w x" / "archives").iterdir())
    assert len(archive_paths) == files_df.count() > 2
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_paths
    )


def test_reports_corrupt_ranges_and_keeps_orphaned_revisits(spark, tmp_path):
    revisit = gzip.compress(
        build_page_record(9, None, PAYLOADS[0], DATE, response_id=0)
    )
    Path(tmp_path, "a b%41.warc.gz").write_bytes(
        GZIPPED_RECORDS[0][:20] + GZIPPED_RECORDS[1] + revisit + GZIPPED_RECORDS[2][:50]
    )
    Path(tmp_path, "empty.warc").touch()
    archives_df = list_archives(spark, str(tmp_path))
    binary_files_df = spark.read.format("binaryFile").load(str(tmp_path))
    for files_df in (
        archives_df.union(archives_df).union(make_df(spark, [(None,)], "path string")),
        binary_files_df,
    ):
        entries_df = salvage(files_df)
        corrupt_ranges = to_multiset(
            entries_df.where("damage IS NOT NULL"), "offset", "length"
        )
        assert corrupt_ranges == to_multiset(
            [(0, 20), (20 + len(GZIPPED_RECORDS[1] + revisit), 50)]
        )
    pages = to_multiset(
        extract_archived_pages(entries_df), "page_id", "record_type", "payload_bytes"
    )
    assert pages == to_multiset(
        [(1, "response", len(PAYLOADS[1])), (9, "revisit", None)]
    )


def test_handles_empty_input(spark, tmp_path):
    assert extract_archived_pages(
        salvage(write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)))
    ).isEmpty()


def test_query_returns_metadata_for_every_page(spark):
    page_columns = (
        pq.read_table(f"{data_dir('sf0.01')}/pages.parquet").to_pydict().values()
    )
    assert to_multiset(
        queries.archived_pages(spark, data_dir("sf0.01"))
    ) == to_multiset(expected_pages(zip(*page_columns)))
