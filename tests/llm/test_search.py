import math

import numpy as np
import pyarrow as pa
import pytest

from fiscalign.llm import search
from fiscalign.llm.queries import nearest_vectors
from fiscalign.llm.search import top_inner_products
from tests.llm.corpus import with_clashing_columns, write_tables
from tests.support import assert_same_rows


def vectors(spark, rows, element_type="long"):
    return with_clashing_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    ).cache()


def brute_force_top_k(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        products = (matrix @ matrix[query_id]).tolist()
        scores = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(products)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("kind", ["long", "double"])
def test_matches_brute_force_across_blocks_with_ties_and_skew(at_scale, kind):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(900, 12))
        * np.linspace(4, 0.5, 12)
        * rng.lognormal(size=(900, 1))
    ).astype(int)
    matrix[::3], matrix[10] = matrix[1], 0
    matrix = matrix if kind == "long" else matrix / 8
    vectors_df = vectors(at_scale, list(enumerate(matrix.tolist())), kind)
    actual = top_inner_products(
        vectors_df.where("vec_id % 2 = 0"), vectors_df, k=7, block_bytes=50_000
    )
    assert_same_rows(actual, brute_force_top_k(matrix, range(0, 900, 2), 7))


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng, scored_counts = np.random.default_rng(2), []
    matrix = (
        rng.normal(size=(5000, 16))
        * np.geomspace(8, 0.5, 16)
        * rng.lognormal(size=(5000, 1))
    )
    original_scores = search._TileSearch._scores
    monkeypatch.setattr(
        search._TileSearch,
        "_scores",
        lambda *args: scored_counts.append(len(args[2])) or original_scores(*args),
    )
    columns = {
        "vec_id": np.arange(5000),
        "embedding": list(matrix),
        "to_beat": pa.nulls(5000, pa.float64()),
    }
    tile_search = search._TileSearch(
        np.linalg.svd(matrix.T @ matrix)[0][:, :7], 16, 5, True, False
    )
    assert (
        len(tile_search.best(pa.table(columns | {"is_query": np.arange(5000) < 100})))
        == 500
    )
    assert sum(scored_counts) < 0.02 * 100 * 4900


def test_most_blocks_are_pruned_before_shuffle_when_norms_vary(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_tiles = search._VectorBlocks.tiles
    shuffled_ids = set()
    matrix = (100 * rng.normal(size=(2000, 8)) * rng.lognormal(size=(2000, 1))).astype(
        int
    )

    def spy_on_tiles(*args):
        if (tiles_df := original_tiles(*args)) is not None:
            shuffled_ids.update(
                row.vec_id for row in tiles_df.where("NOT is_query").collect()
            )
        return tiles_df

    monkeypatch.setattr(search._VectorBlocks, "tiles", spy_on_tiles)
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    actual = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, k=5, block_bytes=8 * 20 * 40
    )
    assert_same_rows(actual, brute_force_top_k(matrix, range(0, 2000, 10), 5))
    assert 40 < len(shuffled_ids) < 400


def test_large_components_score_exactly_and_int64_overflow_is_null(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0, 1 / 64]),
        (1, [0.0, 1e16]),
        (2, [0.0, 3e38, 1.0]),
        (3, [2.0**50, 0.0, 1 / 64]),
    ]
    rows += [
        (4, [2.0**50, 0.0, 1 / 32]),
        (5, [1e30]),
        (6, [2e30]),
        (7, [-1e30]),
        (8, [0.0] * 50_000),
    ]
    actual = nearest_vectors(
        spark, write_tables(tmp_path, embeddings=vectors(spark, rows, "float"))
    )
    expected = [
        (6, None),
        (5, None),
        (4, 2**62 + 2),
        (3, 2**62 + 1),
        (2, 64),
        (1, 0),
        (8, 0),
        (7, None),
    ]
    assert_same_rows(
        actual, [(0, rank, *pair) for rank, pair in enumerate(expected, start=1)]
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 1.0]),
        (13, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, []),
        (4, [1.0, 0.0]),
        (4, [0.0, 1.0]),
    ]
    vectors_df = vectors(spark, valid_rows + invalid_rows, "double")
    actual = top_inner_products(
        vectors_df.where("vec_id = 1 OR vec_id >= 10"),
        vectors_df,
        k=5,
        exclude_self=False,
    )
    assert_same_rows(
        actual, [(1, 1, 1, 5.0), (1, 2, 4, 2.0), (1, 3, 3, 0.0), (1, 4, 2, -3.0)]
    )


def test_empty_tables(spark):
    empty_df = vectors(spark, [])
    one_row_df = vectors(spark, [(1, [1])])
    for queries_df, vectors_df in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (empty_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert top_inner_products(queries_df, vectors_df, k=3).collect() == []
