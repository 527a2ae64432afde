"""Tests for line deduplication."""

import random
from collections import defaultdict

from cohortmill.llm.line_dedup import drop_repeated_lines
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents
from tests.support import to_multiset, make_df, get_physical_plan

FOOTER = "All rights are reserved"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_dedup(texts):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 20
            or len(doc_ids := doc_ids_by_line[normalize(line)]) < 3
            or max(doc_ids) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_matches_brute_force(spark, any_scale):
    rng = random.Random(1)
    base_lines = [
        FOOTER,
        "x" * 19,
        "y" * 20,
        "é" * 19,
        "É" * 20,
        "é" * 20,
        "Ⅻ" * 20,
        "ⅻ" * 20,
        "",
    ]
    base_lines += [f"Ünusual Line number {number} of some" for number in range(60)]
    formatters = [str, str.upper, " {}\t\r".format, "\xa0{}".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(base_lines))
            for _ in range(rng.randint(1, 9))
        )
        for _ in range(120)
    ] + EDGE_CASE_TEXTS * 3
    assert to_multiset(
        drop_repeated_lines(make_documents(spark, texts)), *RESULT_COLUMNS
    ) == to_multiset(brute_force_dedup(texts))


def test_line_frequency_counts_distinct_doc_ids(spark):
    rows = [
        (1, f"{FOOTER}\n{FOOTER}\n{FOOTER}"),
        (2, FOOTER),
        (2, FOOTER),
        (None, FOOTER),
    ]
    assert to_multiset(
        drop_repeated_lines(make_df(spark, rows, DOCUMENTS_SCHEMA)), "doc_id", "text"
    ) == to_multiset(rows)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, f"a\n{FOOTER}"),
        (1, f"{FOOTER}\nb"),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
    ]
    deduped_df = drop_repeated_lines(
        make_df(spark, [*rows, (None, f"c\n{FOOTER}")], DOCUMENTS_SCHEMA)
    )
    expected = [(1, "a"), (1, "b"), (2, ""), rows[3], (None, "c")]
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(expected)


def test_handles_very_long_document(spark):
    text = "\n".join([FOOTER, "short"] * 100_000)
    long_doc_df = drop_repeated_lines(
        make_documents(spark, [text, FOOTER, FOOTER])
    ).where("doc_id = 0")
    assert to_multiset(long_doc_df, *RESULT_COLUMNS) == to_multiset(
        [(0, "\n".join(["short"] * 100_000), 200_000, 100_000)]
    )


def test_preserves_extra_columns_and_avoids_python_udfs(spark):
    schema = f"{DOCUMENTS_SCHEMA}, row string, id string, hash string, dropped string, n_lines string"
    deduped_df = drop_repeated_lines(
        make_df(spark, [(i, FOOTER, *"abcde") for i in range(3)], schema)
    )
    assert (0, "", *"abcd", 1, 1) in to_multiset(deduped_df)
    assert "Python" not in get_physical_plan(
        deduped_df
    ) and "MapInArrow" not in get_physical_plan(deduped_df)


def test_handles_empty_input(spark):
    assert (
        drop_repeated_lines(make_df(spark, [], DOCUMENTS_SCHEMA))
        .select(*RESULT_COLUMNS)
        .isEmpty()
    )
