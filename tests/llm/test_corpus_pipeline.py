import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES, run
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_same_rows

EXTRA_FIELDS_DDL = "lang string, source string, n_chars long"
PASSAGE = generate_text("passage", 70)
ITEM = generate_text("item", 20)
QUESTION = "Kalomina suteri hokalo mina suterina hoka lomiri nasute?"
ANSWER = generate_text("answer", 7)
CLEAN_DOCS = [
    (100 * lang_index + n, generate_text(n, 80, lang), lang)
    for lang_index, lang in enumerate(SYLLABLES)
    for n in range(70)
]
BAD_DOCS = {
    500: "12345 67890",
    501: generate_text(0, 80),
    502: generate_text(1, 80) + " Kalo.",
    503: f"{generate_text(503)}\n{PASSAGE}",
    504: f"{generate_text(504)}\n{PASSAGE}\nKalo.",
    505: PASSAGE,
    506: f"{generate_text(506)} {ITEM}",
    507: f"{generate_text(507)}\n{QUESTION}",
    508: f"{generate_text(508)}\n{QUESTION}\n{ANSWER}",
}


def table(spark, rows):
    rows_with_metadata = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows
    ]
    return with_clashing_columns(documents(spark, rows_with_metadata, EXTRA_FIELDS_DDL))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs = table(
        spark, CLEAN_DOCS + [(doc_id, text, "xa") for doc_id, text in BAD_DOCS.items()]
    )
    benchmark = documents(
        spark, [(1, ITEM), (2, f"{QUESTION}\n{ANSWER}")]
    ).withColumnRenamed("doc_id", "item_id")
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs, benchmark=benchmark
    )


def test_stages_drop_expected_docs_and_rerun_skips_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    packed_df = run(spark, folder, str(tmp_path))
    remaining_ids = {doc_id for doc_id, *_ in CLEAN_DOCS} | BAD_DOCS.keys()
    for (name, _), dropped_ids in zip(
        STAGES, [{500}, {501, 502}, {505}, {506, 508}], strict=False
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(str(tmp_path / f"{name}.parquet")),
            remaining_ids - dropped_ids,
        )
        assert stage_df.columns == COLUMNS
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)
    texts = [BAD_DOCS[503], f"{generate_text(504)}\nKalo.", BAD_DOCS[507]]
    assert_same_rows(
        stage_df.where("doc_id >= 500").select("text", "n_chars"),
        [(text, len(text)) for text in texts],
    )
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in STAGES])
    assert run(spark, folder, str(tmp_path)).count() == packed_df.count()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4, 5]),
        ("near_duplicates", [None, 1, 2, 3, 5]),
        ("repeated_lines", [None, 1, 2, 3, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 4, 5]),
        ("packing", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    rows = [
        (None, generate_text(1), "xa"),
        (1, None, None),
        (2, "", "xa"),
        (5, generate_text(5, 100_000), None),
    ]
    rows += [(doc_id, generate_text(3), "xa") for doc_id in (3, 3, 4)]
    stage = dict(STAGES)[name]
    result_df = stage(spark, table(spark, rows), folder)
    per_doc_df = result_df.where("start = 0") if name == "packing" else result_df
    assert_same_rows(per_doc_df.select("doc_id"), [(doc_id,) for doc_id in kept])
    assert stage(spark, table(spark, []), folder).collect() == []
