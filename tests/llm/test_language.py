import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillwatch.llm import queries
from tillwatch.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_identified_languages,
)

LABELLED_ROWS = [
    (100 * lang_index + doc_index, generate_text(doc_index, 150, language), language)
    for lang_index, language in enumerate(SYLLABLES)
    for doc_index in range(6 - lang_index)
]


def test_identifies_language_of_held_out_documents(spark, shop_dir):
    labels_df = queries.read_corpus_table(spark, shop_dir).select("doc_id", "lang")
    rows = collect_tuples(
        queries.document_languages(spark, shop_dir).join(labels_df, "doc_id")
    )
    held_out_correct = [
        lang_pred == lang for _, is_held_out, lang_pred, _, lang in rows if is_held_out
    ]
    assert (
        len(rows) == labels_df.count() and 0.2 < len(held_out_correct) / len(rows) < 0.3
    )
    assert np.mean(held_out_correct) >= 0.98
    assert all(0 <= score <= 1 for _, _, _, score, _ in rows)


def test_predicts_language_for_every_edge_case_row(spark):
    filters = fit_language_filters(
        with_conflicting_columns(
            create_documents_df(spark, LABELLED_ROWS + make_edge_case_rows())
        )
    )
    unseen_rows = [
        (1, generate_text("new", 5, "east").upper(), "south"),
        (2, "αβγ δεζ ηθι"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + unseen_rows)
    )
    rows = collect_tuples(
        identify_languages(docs, filters), "doc_id", "lang_pred", "score", "document"
    )
    predictions = {
        doc_id: (lang_pred, round(score)) for doc_id, lang_pred, score, _ in rows
    }
    assert len(rows) == docs.count() and {row[3] for row in rows} == {"theirs"}
    assert [predictions[doc_id] for doc_id in range(900, 904)] == [("und", 0)] * 4
    assert (predictions[905], predictions[1], predictions[2]) == (
        ("north", 1),
        ("east", 1),
        ("north", 0),
    )

    filtered_df = filter_identified_languages(docs, filters)
    assert filtered_df.columns == docs.columns
    # Two labelled texts are also dropped, because their n-grams are too rare in their language.
    dropped_ids = predictions.keys() - {
        doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")
    }
    assert dropped_ids == {2, *range(900, 904), 904, -911}


def test_predicts_undetermined_without_labels(spark):
    filters = fit_language_filters(
        create_documents_df(spark, [(1, "some words", None)])
    )
    assert (
        collect_tuples(identify_languages(create_documents_df(spark, []), filters))
        == []
    )
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "some words")]), filters
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_fits_many_languages_from_bounded_sample(spark):
    alphabets = [
        chr(0x3B1 + 2 * lang_index) + chr(0x430 + lang_index)
        for lang_index in range(11)
    ]
    rows = [
        (
            10 * lang_index + doc_index,
            f"{letters * 4} {letters}{'abcd'[doc_index] * 9}",
            f"l{lang_index}",
        )
        for lang_index, letters in enumerate(alphabets)
        for doc_index in range(4)
    ]
    filters = fit_language_filters(
        create_documents_df(spark, rows), documents_per_language=2
    )
    predictions = filters.predict(pa.array([letters * 4 for letters in alphabets]))
    assert predictions.field("lang_pred").to_pylist() == [
        f"l{lang_index}" for lang_index in range(11)
    ]
    scores = (
        filters.predict(pa.array([text for _, text, _ in rows]))
        .field("score")
        .to_numpy()
    )
    assert (scores.reshape(11, 4) > 0.999).sum(axis=1).tolist() == [2] * 11


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    filters = fit_language_filters(create_documents_df(spark, LABELLED_ROWS))
    noise = np.random.default_rng(0).random(filters.planes.shape) < 0.95
    false_positive_rates = np.array([0.95**3, *filters.false_positive_rates[1:]])
    saturated_filters = LanguageFilters(
        filters.languages, filters.orders, filters.planes | noise, false_positive_rates
    )
    unknown_text = "".join(np.random.default_rng(1).choice(list("αβγδεζηθ "), 2000))
    mixed_texts = pa.array([f"{generate_text(1, 300, 'east')} {unknown_text}"])
    assert saturated_filters.predict(mixed_texts).field("lang_pred").to_pylist() == [
        "east"
    ]
