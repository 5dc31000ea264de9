import random
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalign.llm import queries
from fiscalign.llm.infilling import fill_in_middle, restore_texts
from fiscalign.llm.piece_table import PieceTable, invert_permutation
from tests.llm.corpus import (
    documents,
    generate_text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows

FRAGMENTS = [
    "word",
    "Z",
    "é",
    "😀",
    "\n",
    "\r\n",
    " ",
    "@",
    "[",
    "`",
    "{",
    "<",
    "P>",
    "<S",
    ">",
    "M",
]


@given(st.binary(), st.data())
def test_piece_table_splits_permutes_and_restores_without_copying_buffers(text, data):
    offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=4)))
    pieces = [
        b"<",
        *(
            text[start:end]
            for start, end in zip([0, *offsets], [*offsets, len(text)], strict=True)
        ),
    ]
    order = data.draw(st.permutations(range(len(pieces))))
    table = PieceTable.of(b"<", text).split(1, offsets).arranged(order)
    assert (
        bytes(table) == b"".join(pieces[index] for index in order)
        and table.buffers[1].obj is text
    )
    assert (
        table.arranged(invert_permutation(order)).sha256()
        == sha256(b"<" + text).hexdigest()
    )


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(600)]
    folder = write_tables(
        tmp_path, documents=documents(spark, enumerate([*texts, None], start=-300))
    )
    actual_df = queries.infilling_examples(spark, folder)
    assert_matches_sql(
        actual_df, folder, queries.get_reference_sql(queries.infilling_examples)
    )
    assert Counter(row.form for row in actual_df.collect()).keys() == {
        "plain",
        "psm",
        "spm",
    }


@pytest.mark.parametrize(
    ("spm_percent", "layout"),
    [(0, "‹p›{0}‹suf›{2}‹mid›{1}"), (100, "‹suf›{2}‹p›{0}‹mid›{1}")],
)
def test_examples_use_requested_format_and_sentinels_and_round_trip(
    spark, spm_percent, layout
):
    text = "Sí, <P> one 😀 two"
    sentinels = ("‹p›", "‹suf›", "‹mid›")
    examples_df = fill_in_middle(
        documents(spark, [(n, text) for n in range(40)]), 7, 100, spm_percent, sentinels
    )
    for row in examples_df.collect():
        middle_start = row.prefix_chars
        middle_end = row.prefix_chars + row.middle_chars
        assert row.text == layout.format(
            text[:middle_start], text[middle_start:middle_end], text[middle_end:]
        )
    assert_same_rows(
        restore_texts(examples_df, sentinels).select("text").distinct(), [(text,)]
    )


@pytest.mark.parametrize(
    "sentinels", [("P", "P", "M"), ("|P|", "S", "M"), ("<P>", "P", "M"), ("", "S", "M")]
)
def test_rejects_ambiguous_sentinels(spark, sentinels):
    with pytest.raises(ValueError, match="cannot overlap"):
        fill_in_middle(spark.sql("SELECT 1 AS doc_id, '' AS text"), sentinels=sentinels)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice over"),
        (3, "twice over"),
        (4, generate_text(1, 500_000)),
    ]
    examples_df = fill_in_middle(
        with_clashing_columns(documents(spark, rows)).withColumn("form", F.lit(0)),
        percent=100,
    )
    assert examples_df.where("doc_id = 3").distinct().count() == 1
    assert_same_rows(
        examples_df.where("doc_id < 3").drop("doc_id", "sha256"),
        [(0, "plain", None, None, "")] * 2,
    )
    restored_df = restore_texts(
        examples_df.withColumn("restored", F.lit("mine"))
    ).select("doc_id", "text", "restored")
    assert_same_rows(
        restored_df, [(doc_id, text or "", "mine") for doc_id, text in rows]
    )


def test_example_with_missing_sentinel_restores_to_null(spark):
    # Deliberately corrupted for the test.
    rows = [
        (1, "<P>a<S>b", "psm"),
        (2, "<P>a<S>b<M>c", "spm"),
        (3, None, "psm"),
        (4, "<P>a", None),
    ]
    restored_df = restore_texts(documents(spark, rows, "form string"))
    assert_same_rows(
        restored_df.select("doc_id", "text"),
        [(1, None), (2, None), (3, None), (4, "<P>a")],
    )


def test_empty_table(spark):
    assert restore_texts(fill_in_middle(documents(spark, []))).collect() == []
