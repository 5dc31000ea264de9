"""Check queries that have exact results against their reference SQL."""

import pytest

from fiscalign.llm import queries
from tests.support import assert_matches_sql, sample_folder

EXACT_QUERIES = [
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.infilling_examples,
    queries.near_duplicate_groups,
    queries.nearest_vectors,
]


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, query):
    folder = sample_folder("sf0.001")
    assert (
        assert_matches_sql(
            query(spark, folder), folder, queries.get_reference_sql(query)
        )
        > 0
    )
