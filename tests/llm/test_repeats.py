import contextlib
import io
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fiscalign.llm.passages import TextWindows
from fiscalign.llm.queries import PASSAGE_DEDUP_OPTIONS, deduplicated_lines, read_table
from fiscalign.llm.repeats import remove_duplicate_units
from tests.llm.corpus import (
    documents,
    generate_text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_same_rows

SHARED_LINE = "Ünïcode 😀 in a line that several texts have in common."


@pytest.mark.parametrize("split_sentences", [False, True])
def test_matches_sequential_deduplication(at_scale, split_sentences):
    rng = random.Random(1)
    lines = (
        [generate_text(seed, rng.randint(1, 12)) for seed in range(80)]
        + [SHARED_LINE] * 40
        + [""]
    )
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 6))))
        for doc_id in rng.sample(range(999), 150)
    ]
    seen, expected = {}, []
    for doc_id, text in sorted(rows):
        cleaned_text, removed_spans, start = "", [], 0
        for line in text.splitlines(keepends=True):
            first_occurrence = seen.setdefault(line.strip(), (doc_id, start))
            if first_occurrence == (doc_id, start) or len(line.strip()) < 32:
                cleaned_text += line
            else:
                removed_spans.append((start, start + len(line), *first_occurrence))
            start += len(line)
        expected.append((doc_id, cleaned_text, removed_spans))
    assert_same_rows(
        remove_duplicate_units(
            documents(at_scale, rows), split_sentences=split_sentences
        ),
        expected,
    )


def test_normalizes_case_whitespace_and_unicode_before_matching(spark, tmp_path):
    line = f"{SHARED_LINE} {generate_text(1, 10)}"
    variant = "  " + line.upper().replace(" IN ", "\xa0ｉｎ\t") + "\r\n"
    folder = write_tables(
        tmp_path, documents=documents(spark, [(2, f"😀\n{variant}End"), (1, line)])
    )
    expected = [
        (1, line, 0, 0, 0, ""),
        (2, "😀\nEnd", 1, 0, len(variant), f"2-{2 + len(variant)}"),
    ]
    assert_same_rows(deduplicated_lines(spark, folder), expected)


def test_removes_inline_passage_but_keeps_isolated_sentence(spark):
    opening = generate_text("opening", 10)
    passage = generate_text("passage", 50)
    unique = [generate_text(n, 10) for n in range(8)]
    texts = [
        f"{unique[0]} {opening} {passage} {SHARED_LINE} {unique[1]}",
        f"{unique[2]} Pasted: {opening} {passage} {unique[3]}",
        f"{unique[4]} {passage}\n{unique[5]}",
        f"{unique[6]} {SHARED_LINE} {unique[7]}",
    ]
    expected = [
        texts[0],
        f"{unique[2]} Pasted: {unique[3]}",
        f"{unique[4]} \n{unique[5]}",
        texts[3],
    ]
    cleaned = sorted(
        remove_duplicate_units(
            documents(spark, enumerate(texts)), **PASSAGE_DEDUP_OPTIONS
        ).collect()
    )
    assert [row.text for row in cleaned] == expected
    for span in cleaned[1].removed:
        assert texts[span.kept_in].startswith(
            texts[1][span.start : span.end], span.kept_start
        )


def test_removes_isolated_duplicate_line(spark):
    texts = [f"Before {n}\n{SHARED_LINE}\n{n} after" for n in range(3)]
    cleaned = sorted(
        remove_duplicate_units(
            documents(spark, enumerate(texts)), **PASSAGE_DEDUP_OPTIONS
        ).collect()
    )
    assert [row.text for row in cleaned] == [
        texts[0],
        "Before 1\n1 after",
        "Before 2\n2 after",
    ]


def test_removes_entire_duplicate_passages_of_short_lines(spark):
    # Synthetic passages: a list, indented code, short sentences, double-spaced lines and text without spaces.
    passages = [
        "\n".join(f"- item {n}" for n in range(40)),
        "\n".join(f"    x{n} = {n}" for n in range(40)),
        "\n".join(f"Who {n}? Me {n}." for n in range(40)),
        "\n\n".join(f"Verse {n} is short." for n in range(40)),
        "\n".join(f"第{chr(0x4E00 + n)}句。" for n in range(40)),
    ]
    originals = [f"a{n}\n{passage}\nb{n}\nYes." for n, passage in enumerate(passages)]
    copies = [f"c{n}\n{passage}\nd{n}\nYes." for n, passage in enumerate(passages)]
    cleaned = sorted(
        remove_duplicate_units(
            documents(spark, enumerate(originals + copies)), **PASSAGE_DEDUP_OPTIONS
        ).collect()
    )
    assert [row.text for row in cleaned] == originals + [
        f"c{n}\nd{n}\nYes." for n in range(len(passages))
    ]


def test_passage_length_threshold_is_exact_and_ignores_sentence_boundaries(spark):
    below_threshold = " ".join(f"a{n:03}" for n in range(20))
    at_threshold = below_threshold.replace("a", "b") + "!"
    texts = [
        f"p {at_threshold} q {below_threshold} r",
        f"s {at_threshold.upper()} t {below_threshold} u",
        None,
        "",
        " \n",
    ]
    cleaned = sorted(
        remove_duplicate_units(
            documents(spark, enumerate(texts)), **PASSAGE_DEDUP_OPTIONS
        ).collect()
    )
    assert [row.text for row in cleaned] == [
        texts[0],
        f"s t {below_threshold} u",
        *texts[2:],
    ]


@pytest.mark.parametrize(
    ("sampled_share", "windows_per_run"), [(0, 64), (1, 64), (0.3, 3)]
)
def test_passage_deduplication_matches_brute_force(
    at_scale, monkeypatch, sampled_share, windows_per_run
):
    monkeypatch.setattr("fiscalign.llm.passage_search.SAMPLED_SHARE", sampled_share)
    monkeypatch.setattr("fiscalign.llm.passages.WINDOWS_PER_RUN", windows_per_run)
    rng = random.Random(2)
    source = generate_text("source", 900).lower().split()
    texts = ["to and fro " * 30, "echo " * 60]
    for _ in range(60):
        starts = rng.choices(rng.sample(range(len(source)), 3), k=rng.randint(0, 4))
        words = [
            word
            for start in starts
            for word in source[start : start + rng.randint(1, 40)]
        ]
        texts.append(
            "".join(
                word + rng.choice([" ", " ", "\t ", "\n", "\n\n  "]) for word in words
            )
        )
    seen, expected = set(), []
    for words in map(str.split, texts):
        duplicate_positions = set()
        for start, end in combinations(range(len(words) + 1), 2):
            if len(passage := " ".join(words[start:end])) >= 100 and passage in seen:
                duplicate_positions.update(range(start, end))
            seen.add(passage)
        expected.append(
            [word for n, word in enumerate(words) if n not in duplicate_positions]
        )
    cleaned = remove_duplicate_units(
        documents(at_scale, enumerate(texts)), min_chars=10_000, min_run_chars=100
    )
    assert (
        [row.text.split() for row in sorted(cleaned.collect())]
        == expected
        != [text.split() for text in texts]
    )


def test_duplicate_passages_share_run_hashes_regardless_of_context():
    texts = [
        f"{generate_text(n, 8)} {generate_text('passage', 1000)} {generate_text(-n, 8)}"
        for n in range(1, 201)
    ]
    runs, _ = TextWindows(texts, 100).by_run()
    distinct_runs = {
        digest: texts[row][start:end]
        for row, start, end, digest in zip(*runs, strict=True)
    }
    windows, _ = TextWindows(list(distinct_runs.values()), 100).one_by_one()
    assert len(runs.hashes) + len(windows.hashes) < 0.1 * 1000 * len(texts)


def test_text_column_is_shuffled_once(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n)} {generate_text('passage')}", "xa") for n in range(3)
    ]
    folder = write_tables(tmp_path, documents=documents(spark, rows, "lang string"))
    cleaned = remove_duplicate_units(
        read_table(spark, folder, "documents"), **PASSAGE_DEDUP_OPTIONS
    )
    assert sorted(len(row.removed) for row in cleaned.collect()) == [0, 1, 1]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        cleaned.explain()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*text",
                plan.getvalue().split("== Initial Plan ==")[0],
            )
        )
        == 1
    )


def test_deduplicates_paragraphs_by_rank_then_doc_id(spark):
    paragraph = f"{generate_text(1, 8)}\n{generate_text(2, 8)}"
    rows = [
        (1, paragraph, None),
        (2, f"Own\n\n{paragraph}\n \n\nEnd", 5),
        (4, paragraph, 3),
        (3, paragraph, 3),
    ]
    docs = documents(
        spark, [*rows, (5, f"{generate_text(1, 8)}\nother", 9)], "priority int"
    )
    cleaned = remove_duplicate_units(docs, unit="paragraph", rank="priority").select(
        "doc_id", "text"
    )
    assert_same_rows(
        cleaned,
        [
            (1, ""),
            (2, "Own\n\nEnd"),
            (3, paragraph),
            (4, ""),
            (5, f"{generate_text(1, 8)}\nother"),
        ],
    )


@pytest.mark.parametrize("min_run_chars", [0, 200])
def test_handles_edge_case_rows(spark, min_run_chars):
    unique_lines = [
        f"line number {n} of a very long made-up text\n" for n in range(50_000)
    ]
    long_text = "".join(f"{line}{SHARED_LINE}\n" for line in unique_lines)
    rows = [
        (1, None),
        (2, ""),
        (None, SHARED_LINE),
        (3, SHARED_LINE),
        (3, SHARED_LINE),
        (3, "less"),
        (4, long_text),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "removed", F.lit("replaced")
    )
    cleaned = remove_duplicate_units(docs, min_run_chars=min_run_chars)
    assert cleaned.columns == docs.columns
    expected = [
        (1, None, 0),
        (2, "", 0),
        (None, SHARED_LINE, 0),
        (3, SHARED_LINE, 0),
        (4, "".join(unique_lines), 50_000),
    ]
    assert_same_rows(
        cleaned.select("doc_id", "text", F.size("removed"), "cuts"),
        [(*row, "mine") for row in expected],
    )


@pytest.mark.parametrize("rules", [{}, PASSAGE_DEDUP_OPTIONS])
def test_empty_table(spark, rules):
    assert remove_duplicate_units(documents(spark, []), **rules).collect() == []
