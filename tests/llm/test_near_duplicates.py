import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from fiscalign.llm import near_duplicates, neighbourhoods
from fiscalign.llm.components import connected_components
from fiscalign.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from fiscalign.llm.parity import SimilarityRule
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows


def shingle_sets(rows: list[tuple], width: int = 5) -> dict[int, frozenset]:
    shingles_by_id = {}
    for doc_id, text in rows:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingles_by_id[doc_id] = frozenset(
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        )
    return shingles_by_id


def brute_force_duplicate_groups(
    rows: list[tuple], percent: int = 80, width: int = 5
) -> list[tuple]:
    shingles_by_id = shingle_sets(rows, width)
    group_ids = {doc_id: doc_id for doc_id in shingles_by_id}
    for (a, a_shingles), (b, b_shingles) in combinations(shingles_by_id.items(), 2):
        if (
            a_shingles
            and group_ids[a] != group_ids[b]
            and 100 * len(a_shingles & b_shingles)
            >= percent * len(a_shingles | b_shingles)
        ):
            min_label, max_label = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id])
        for doc_id, shingles in shingles_by_id.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 2)])
def test_groups_match_brute_force_near_threshold_and_band_boundaries(
    spark, percent, width
):
    rng, texts = random.Random(1), []
    for seed, size in enumerate([3, 6, 9, 14, 30, 66, 70, 130, 140, 270, 520] * 2):
        words = generate_text(seed, size).split()
        for _ in range(10):
            truncated = " ".join(words[: rng.randint(size * 3 // 4, size)])
            texts.append(
                apply_random_edits(truncated, rng.randint(0, 1 + size // 50), rng)
            )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    assert_same_rows(
        find_similar_groups(documents(spark, rows), percent / 100, width),
        brute_force_duplicate_groups(rows, percent, width),
    )


def test_chunking_large_group_preserves_all_pairs(at_scale, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_CHUNK_SETS", 12)
    rng = random.Random(2)
    footer = generate_text("footer", 40)
    texts = [
        apply_random_edits(generate_text("hot", 100), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(seed, rng.randint(1, 30))}\n{footer}" for seed in range(100)
    ] + [generate_text("copied")] * 100
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        find_similar_groups(documents(at_scale, rows)),
        brute_force_duplicate_groups(rows),
    )

    shingles_by_id = shingle_sets(rows)
    canonical_ids = {}
    exact_pairs = [
        (canonical_ids[shingles], n, len(shingles), len(shingles))
        for n, shingles in shingles_by_id.items()
        if canonical_ids.setdefault(shingles, n) != n
    ]
    all_pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b), len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]
    similar_pairs = [pair for pair in all_pairs if 100 * pair[2] >= 80 * pair[3]]
    assert_same_rows(
        find_similar_pairs(documents(at_scale, rows)), exact_pairs + similar_pairs
    )


def test_shared_passage_creates_no_candidates_even_if_not_detected_as_common(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "MAX_COMMON_BLOCKS", 0)
    texts = [
        f"{generate_text(seed, 400)} {generate_text('passage', 100)}"
        for seed in range(300)
    ]
    docs = documents(spark, enumerate([*texts, texts[7] + " more"]))
    _, members_df = neighbourhoods.find_neighbourhoods(
        docs, SimilarityRule(Fraction(4, 5), 5)
    )
    assert {row.doc_id for row in members_df.collect()} == {7, 300}


def test_finds_pairs_at_exact_threshold_for_every_set_size(spark):
    sizes = range(1, 140)
    rows = [
        (10 * n + factor, make_numbered_words(1000 * n, 1000 * n + factor * n + 4))
        for n in sizes
        for factor in (4, 5)
    ]
    assert_same_rows(
        find_similar_pairs(documents(spark, rows)),
        [(10 * n + 4, 10 * n + 5, 4 * n, 5 * n) for n in sizes],
    )


def test_edge_case_texts_and_exact_threshold(spark):
    long_text = generate_text("long", 300_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "ONE\ttwo\x0b",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        "x " * 9,
        "x " * 50,
        make_numbered_words(0, 14),
        make_numbered_words(0, 12),
        make_numbered_words(100, 114),
        make_numbered_words(100, 111),
    ]
    texts += [
        long_text,
        long_text + " more",
        long_text[: len(long_text) // 2] + generate_text("other", 150_000),
    ]
    texts += [
        make_numbered_words(1000 + 4 * step, 1050 + 4 * step) for step in range(20)
    ]
    rows = list(enumerate(texts))
    expected = brute_force_duplicate_groups(rows)
    assert {(14, 8, 13), (16, 7, 16), (39, 46, 20)} <= set(expected)
    assert_same_rows(
        find_similar_groups(with_clashing_columns(documents(spark, rows))), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (7, "short"),
        (7, generate_text(2)),
        (None, text),
        (8, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, text + " end"), (7, generate_text(2)), (None, text), (8, None)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "duplicate_id"),
        [(*row, "mine") for row in expected],
    )


def test_empty_table(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 500]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
