from collections import Counter

from fiscalign.llm.frames import top_k_by_count, sample_training_rows


def test_heavy_duplication_does_not_reduce_sample_size(spark):
    texts_df = spark.range(1_000_000).selectExpr(
        "concat('text ', least(id, 2000)) AS text"
    )
    assert len(sample_training_rows(texts_df, max_rows=4000, max_bytes=2**20)) == 2001
    assert len(sample_training_rows(texts_df, max_rows=50, max_bytes=2**20)) == 50


def test_top_k_includes_ties_up_to_the_limit(at_scale):
    counts_df = at_scale.range(5000).selectExpr(
        "id", "id < 10 AS is_small_group", "if(id % 100 = 0, 9, 1) AS n"
    )
    top_rows = top_k_by_count(counts_df, 1000, ["is_small_group"]).collect()
    sizes = Counter((row.is_small_group, row.n) for row in top_rows)
    assert sizes == {(True, 9): 1, (True, 1): 9, (False, 9): 49, (False, 1): 951}
