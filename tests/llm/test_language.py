import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fiscalign.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from fiscalign.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sample_folder

TRAINING_ROWS = [
    (n, generate_text(n, 30, language), language)
    for language in SYLLABLES
    for n in range(120)
]
UNSEEN_LANGUAGE_TEXT = "Съешь же ещё этих мягких французских булок, да выпей чаю. " * 3


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xa"), (2, "12 34", "digits"), (3, "unlabelled", None)]
    return fit_language_model(
        with_clashing_columns(
            documents(spark, TRAINING_ROWS + invalid_rows, "lang string")
        )
    )


def kneser_ney_entropy(training_texts: list[str], text: str) -> float:
    def extract_ngrams(text):
        padded = f"   {text.lower()} "
        return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]

    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    probabilities = dict.fromkeys(extract_ngrams(text), 2**-16)
    for order in (1, 2, 3, 4):
        count_of_counts = Counter(counts[order].values())
        counts_by_context = defaultdict(list)
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        for ngram, count in counts[order].items():
            counts_by_context[ngram[:-1]].append(count)
        for ngram, lower_order_prob in probabilities.items():
            if context_counts := counts_by_context[ngram[-order:-1]]:
                discounted_count = max(counts[order][ngram[-order:]] - discount, 0)
                probabilities[ngram] = (
                    discounted_count + discount * len(context_counts) * lower_order_prob
                ) / sum(context_counts)
    return -sum(
        math.log2(probabilities[ngram]) for ngram in extract_ngrams(text)
    ) / len(extract_ngrams(text))


def test_cross_entropy_matches_reference_kneser_ney_model(spark, model):
    texts = [generate_text("new", 20, "xb"), "Kalo zzz qué", "k"]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        expected = {
            language: kneser_ney_entropy(
                [text for _, text, lang in TRAINING_ROWS if lang == language],
                texts[row.doc_id],
            )
            for language in SYLLABLES
        }
        assert row.lang_pred == min(expected, key=expected.get)
        assert row.cross_entropy == pytest.approx(min(expected.values()))


def test_cross_entropy_is_independent_of_chunk_size(model, monkeypatch):
    texts = pa.array(
        [generate_text(1), "", "k", None, "😀 " + generate_text(2, 30, "xb")]
    )
    expected = model.measure(texts).field("cross_entropy").to_pylist()
    monkeypatch.setattr("fiscalign.llm.language.UNITS_AT_ONCE", 2)
    assert model.measure(texts).field("cross_entropy").to_pylist() == pytest.approx(
        expected
    )


def test_pruned_model_respects_max_ngrams_and_stays_normalized(spark):
    pruned_model = fit_language_model(
        documents(spark, TRAINING_ROWS, "lang string"), max_ngrams=600
    )
    assert (
        sum(len(char_model.ngrams) for char_model in pruned_model.languages.values())
        <= 600
    )
    code_units = np.arange(
        1, 2**16, dtype=np.uint64
    )  # Code unit 0 never occurs because it is normalized to a space.
    kal_ngrams = code_units << np.uint64(48) | int.from_bytes(
        "kal".encode("utf-16-le"), "little"
    )
    assert pruned_model.languages["xa"].probabilities(
        kal_ngrams
    ).sum() == pytest.approx(1)


def test_prunes_model_only_when_total_size_exceeds_max_ngrams(spark, caplog):
    docs = documents(
        spark,
        TRAINING_ROWS + [(n, "stray", f"label {n}") for n in range(20)],
        "lang string",
    )

    def fit_and_count_ngrams(**kwargs):
        return {
            name: len(char_model.ngrams)
            for name, char_model in fit_language_model(docs, **kwargs).languages.items()
        }

    full_sizes = fit_and_count_ngrams()
    assert (
        fit_and_count_ngrams(max_ngrams=sum(full_sizes.values())) == full_sizes
        and "max_ngrams" not in caplog.text
    )
    pruned_sizes = fit_and_count_ngrams(max_ngrams=sum(full_sizes.values()) - 1)
    assert [name for name in full_sizes if pruned_sizes[name] < full_sizes[name]] == [
        max(full_sizes, key=full_sizes.get)
    ]
    assert (
        f"keeps {sum(pruned_sizes.values())} of {sum(full_sizes.values())}"
        in caplog.text
    )


def test_edge_case_texts(spark, model):
    mostly_xc_text = generate_text(0, 2000) + " " + generate_text(0, 400_000, "xc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 …"),
        (4, UNSEEN_LANGUAGE_TEXT),
        (5, mostly_xc_text),
        (None, generate_text(-1)),
    ]
    rows += [(6, generate_text(-2))] * 2
    docs = with_clashing_columns(documents(spark, rows))
    predictions = identify_languages(docs, model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == 8 and len(set(predictions)) == 7
    assert [tuple(by_id[n])[1:] for n in (1, 2, 3)] == [("und", 0.0, None, True)] * 3
    assert by_id[4].rejected and by_id[4].lang_pred in SYLLABLES
    assert [by_id[n].lang_pred for n in (5, None, 6)] == ["xc", "xa", "xa"]
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert Counter(identified_df.select("doc_id", "measure").collect()) == {
        (5, "mine"): 1,
        (None, "mine"): 1,
        (6, "mine"): 2,
    }


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], "lang string"
    )
    predictions = (
        identify_languages(docs, fit_language_model(docs))
        .select("lang_pred", "score", "rejected")
        .collect()
    )
    assert predictions == [("aa", 0.5, False)] * 2


def test_empty_tables(spark, model):
    empty_df = documents(spark, [], "lang string")
    assert identify_languages(empty_df, model).collect() == []
    prediction = identify_languages(
        documents(spark, [(1, "words")]), fit_language_model(empty_df)
    ).first()
    assert (prediction.lang_pred, prediction.rejected) == ("und", False)


def test_held_out_accuracy_on_sample_documents(spark):
    held_out_df = document_languages(spark, sample_folder()).where("held_out")
    joined_df = held_out_df.join(read_sample_table(spark, "documents"), "doc_id")
    accuracy, rejection_rate = joined_df.agg(
        F.expr("avg(int(lang = lang_pred))"), F.expr("avg(int(rejected))")
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.03
