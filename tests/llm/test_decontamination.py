import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalign.llm import queries
from fiscalign.llm.arrays import mix64
from fiscalign.llm.benchmark_windows import BenchmarkWindowIndex, IndexedTexts
from fiscalign.llm.decontamination import (
    drop_contaminated,
    drop_residual_leaks,
    find_leaks,
    trace_leaks,
)
from fiscalign.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    documents,
    generate_text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"
SYMBOL = st.integers(1, 3)
LETTER_LISTS = st.lists(st.text("abc", max_size=14), min_size=1, max_size=4)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(
    st.lists(SYMBOL, min_size=3, max_size=40),
    st.lists(SYMBOL, max_size=12),
    st.integers(1, 4),
)
def test_suffix_array_finds_every_occurrence(symbols, pattern, length):
    symbols, starts = [*symbols, 0], np.arange(len(pattern) - length + 1)
    index = SuffixArray.of(np.array(symbols))
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    pairs = product(starts, range(len(symbols)))
    expected = [
        (pattern_pos, text_pos)
        for pattern_pos, text_pos in pairs
        if pattern[pattern_pos:][:length] == symbols[text_pos:][:length]
    ]
    matches = zip(
        *index.search(np.array([*pattern, -1]), starts, np.full(len(starts), length)),
        strict=True,
    )
    assert (
        sorted(
            (pattern_pos, text_pos)
            for pattern_pos, rank, count in matches
            for text_pos in index.order[rank:][:count]
        )
        == expected
    )


def find_benchmark_matches(
    texts: list[str], benchmark: list[str], window: int
) -> list[list[dict]]:
    ids = np.arange(len(benchmark))
    table = pa.table(
        {
            "item_id": ids,
            "id_hash": mix64(ids.view(np.uint64) + 1).view(np.int64),
            "text": benchmark,
        }
    )
    return (
        BenchmarkWindowIndex(table, window)
        .search(IndexedTexts.of(pa.array(texts)))[0]
        .to_pylist()
    )


@settings(deadline=None, max_examples=300)
@given(LETTER_LISTS, LETTER_LISTS, st.integers(1, 4))
def test_search_returns_maximal_exact_matches(texts, benchmark, window):
    actual = find_benchmark_matches(
        [" ".join(text) for text in texts],
        [" ".join(item) for item in benchmark],
        window,
    )
    for text, matches in zip(texts, actual, strict=True):
        spans = combinations(range(len(text) + 1), 2)
        spans = [
            (a, b)
            for a, b in spans
            if any(
                text[a:b] in item and b - a >= min(window, len(item))
                for item in benchmark
            )
        ]
        maximal_spans = [
            (a, b)
            for a, b in spans
            if sum(low <= a and b <= high for low, high in spans) == 1
        ]
        assert [
            (match["start"], match["start"] + match["length"]) for match in matches
        ] == maximal_spans
        for match, (start, end) in zip(matches, maximal_spans, strict=True):
            assert benchmark[match["item_id"]].startswith(
                text[start:end], match["item_start"]
            )


def test_long_item_matches_fully_before_and_after_an_edit():
    words = list(map(str, np.random.default_rng(1).integers(1, 50_000, 200_000)))
    (matches,) = find_benchmark_matches(
        [" ".join(words)],
        [" ".join([*words[7:120_007], "other", *words[120_008:]])],
        10,
    )
    assert [list(match.values()) for match in matches] == [
        [7, 120_000, 0, 0],
        [120_008, 79_992, 0, 120_001],
    ]


def test_shared_template_output_is_linear_in_occurrences_plus_items(at_scale):
    benchmark = items(
        at_scale, [(n, f"{BENCHMARK_ITEM} question{n}") for n in range(5000)]
    )
    docs = documents(
        at_scale,
        [
            (0, f"{BENCHMARK_ITEM} and " * 1000),
            *((n, f"text{n} {BENCHMARK_ITEM}") for n in range(1, 200)),
        ],
    )
    leaks = trace_leaks(docs, benchmark)
    assert leaks.documents.agg(F.sum(F.size("matches"))).first()[0] == 1000 + 199
    assert [sorted(row.item_ids) for row in leaks.items.collect()] == [
        list(range(5000))
    ]


def test_overlapping_short_and_repetitive_items_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    words = ["a", "B,", "b", "É", "é_a"]
    texts = [
        " ".join(rng.choices(words, [9, 4, 4, 1, 1], k=rng.randint(0, 60)))
        for _ in range(90)
    ]
    benchmark = [
        *enumerate(texts[:12]),
        (20, "É a"),
        (100, "É a"),
        (21, None),
        (22, "?!"),
        (23, "a " * 30),
        (23, "é"),
    ]
    docs = documents(spark, enumerate([*texts[10:], None, "", "a " * 500]))
    folder = write_tables(tmp_path, documents=docs, benchmark=items(spark, benchmark))
    assert_matches_sql(
        queries.benchmark_overlap(spark, folder),
        folder,
        queries.get_reference_sql(queries.benchmark_overlap),
    )


def test_match_lengths_and_offsets_are_independent_of_block_boundaries(spark):
    words = BENCHMARK_ITEM.split()
    rows = [
        (1, f"Intro: {BENCHMARK_ITEM.upper()}!"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:])),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (4, "-".join(words[2:])),
            (5, f"{generate_text(1, 700_000)} {BENCHMARK_ITEM}"),
        ],
    )
    benchmark = items(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (8, "Intro, one"),
            (9, generate_text(2)),
        ],
    )
    expected = [
        (1, 13, [(0, 2, 8, 0), (1, 12, 7, 0)]),
        (2, 9, []),
        (3, 3, []),
        (4, 10, [(0, 10, 7, 2)]),
        (5, 700_012, [(700_000, 12, 7, 0)]),
    ]
    assert_same_rows(
        find_leaks(docs, benchmark, block_bytes=200).drop("text_hash"), expected
    )


def test_drop_contaminated_filters_by_text_not_doc_id(at_scale):
    clean_rows = [
        (1, "clean"),
        (None, "clean"),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = with_clashing_columns(
        documents(
            at_scale,
            [
                *clean_rows,
                (1, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (5, BENCHMARK_ITEM),
                (5, BENCHMARK_ITEM),
            ],
        )
    )
    decontaminated_df = drop_contaminated(
        docs, with_clashing_columns(items(at_scale, [(None, BENCHMARK_ITEM)]))
    )
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_drops_trimmed_doc_only_if_residual_leak_remains(at_scale):
    original_docs = documents(
        at_scale,
        [
            (doc_id, f"Own two words.\n{BENCHMARK_ITEM}\nEnd")
            for doc_id in (1, 2, 3, None)
        ],
    )
    clean_rows = [
        (2, "Own two words.\nEnd"),
        (3, None),
        (4, "eleven twelve"),
        (None, "eleven twelve"),
    ]
    docs = with_clashing_columns(
        documents(at_scale, [(1, "Own two words.\neleven twelve\nEnd"), *clean_rows])
    )
    assert_same_rows(
        drop_residual_leaks(
            docs, original_docs, items(at_scale, [(1, BENCHMARK_ITEM)])
        ).select("doc_id", "text"),
        clean_rows,
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), items(spark, [])
        ).count()
        == 1
    )
    assert (
        find_leaks(documents(spark, []), items(spark, [(1, BENCHMARK_ITEM)])).collect()
        == []
    )
