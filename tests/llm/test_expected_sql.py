"""Compare the corpus queries that are expressible in SQL with their reference SQL."""

import duckdb
import pytest

from cohortmill.expected_sql import expected_sql
from cohortmill.llm import queries
from cohortmill.llm.__main__ import main
from tests.support import assert_same_table, data_dir

# Maps each query to a predicate that some output row must match, so the test can't pass trivially.
EXPECTED_EFFECT_PREDICATES = {
    queries.deduplicated_lines: "n_dropped > 0",
    queries.near_duplicate_documents: "doc_id != component_id",
    queries.archived_pages: "payload_bytes > 0",
}


@pytest.mark.parametrize(
    "query", EXPECTED_EFFECT_PREDICATES, ids=lambda query: query.__name__
)
def test_cli_output_matches_reference_sql(spark, tmp_path, query):
    sf_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(expected_sql(query)).to_arrow_table()
    main([query.__name__, "--data", sf_dir, "--out", f"{tmp_path}/result"])
    actual = spark.read.parquet(f"{tmp_path}/result")
    assert not actual.where(EXPECTED_EFFECT_PREDICATES[query]).isEmpty()
    assert_same_table(actual.toArrow(), expected)
