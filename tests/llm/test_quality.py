import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillwatch.llm import queries
from tillwatch.llm.boosting import NUM_BINS, fit_boosted_tables, lookup_term_scores
from tillwatch.llm.quality_model import fit_quality_model, score_quality
from tillwatch.llm.quality_rules import drop_low_quality, evaluate_quality
from tillwatch.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tillwatch.llm.text_statistics import compute_text_statistics

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts():
    rng = random.Random(0)
    fragments = [*" \n\n\t\r\v\f\x1c\x85 #|é😀", "a ", "b ", "a b a b a b ", "A.\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    counts = compute_text_statistics(pa.array(["cut off", *texts])[1:])
    assert list(zip(*(counts[name] for name in BASE_COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, shop_dir):
    docs, labels_df = (
        queries.read_corpus_table(spark, shop_dir, table)
        for table in ("documents", "labels")
    )
    evaluated_df = queries.quality_verdicts(spark, shop_dir).join(docs, "doc_id")
    columns = "text", "quality", "base_failed", "kept", *BASE_COUNT_COLUMNS
    rows = collect_tuples(evaluated_df.join(labels_df, "doc_id", "left"), *columns)
    outcome_counts = Counter()
    for text, quality, base_failed, kept, *counts in rows:
        assert tuple(counts) == plain_counts(text)
        assert base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        outcome_counts[quality, base_failed, kept] += 1
    assert len(rows) == docs.count() and not any(
        base_failed and kept for _, base_failed, kept in outcome_counts
    )
    assert outcome_counts[1, False, False] <= 0.01 * outcome_counts[1, False, True]
    assert outcome_counts[0, False, True] <= 0.1 * outcome_counts[0, False, False]


def test_outliers_are_detected_per_source(spark, as_if_large):
    def make_tabular_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    rows = [
        *((doc_id, generate_text(doc_id, 80), "north", None) for doc_id in range(60)),
        *(
            (doc_id, make_tabular_text(doc_id), "north", None)
            for doc_id in range(60, 80)
        ),
        *(
            (doc_id, make_tabular_text(doc_id), "north", "tables")
            for doc_id in range(100, 160)
        ),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert sorted(doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")) == [
        *range(60),
        *range(100, 160),
    ]


def test_evaluates_quality_for_every_edge_case_row(spark):
    evaluated_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    expected = [(row[0], *plain_counts(row[1] or "")) for row in make_edge_case_rows()]
    assert Counter(
        collect_tuples(evaluated_df, "doc_id", *BASE_COUNT_COLUMNS, "kept")
    ) == Counter((*row, row[1] >= 20) for row in expected)


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900.0, 600.0], [600.0, 900.0]])
    inliers = rng.multivariate_normal([100, -50], covariance, 4000)
    points = np.rint([*inliers, *rng.normal([400, -350], 3, (2000, 2))])
    table = pa.table(
        {"group": [1] * 6000 + [2] * 4000, "point": [*points, *points[:4000]]}
    )
    estimates_df = fit_robust_covariance(
        spark.createDataFrame(table), 2, 0.6, ridge=1, tolerance=0.005
    )
    for group, center, (a, b, c) in collect_tuples(estimates_df):
        whitening = np.array([[a, 0], [b, c]])
        estimated_cov = np.linalg.inv(whitening.T @ whitening)
        assert center == pytest.approx([100, -50], abs=4)
        assert estimated_cov[0, 1] / np.sqrt(
            estimated_cov[0, 0] * estimated_cov[1, 1]
        ) == pytest.approx(2 / 3, abs=0.06)
        assert group == 1 or estimated_cov == pytest.approx(covariance, rel=0.15)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-3)
    assert chi_square_quantile(0.999, 8) == pytest.approx(26.1245, abs=1e-3)


def test_model_predicts_held_out_labels(spark, shop_dir):
    labels_df = queries.read_corpus_table(spark, shop_dir, "labels")
    scored_df = queries.quality_scores(spark, shop_dir).join(
        labels_df, "doc_id", "left"
    )
    rows = collect_tuples(scored_df, "held_out", "quality", "score", "predicted")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    for label in (0, 1):
        is_correct = [
            predicted == label
            for is_held_out, quality, _, predicted in rows
            if is_held_out and quality == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_learning_feature_interaction_requires_pairwise_term():
    bins = np.random.default_rng(0).integers(NUM_BINS, size=(4, 3000))
    labels = (bins[1] > 20) ^ (bins[3] > 40)

    def compute_accuracy(pairs):
        tables = fit_boosted_tables(
            bins[:, :2000], labels[:2000].astype(float), cycles=40, pairs=pairs
        )
        log_odds = sum(
            lookup_term_scores(table, term, bins[:, 2000:])
            for term, table in tables.items()
        )
        return np.mean((log_odds > 0) == labels[2000:])

    assert compute_accuracy(pairs=0) < 0.8 and compute_accuracy(pairs=1) > 0.98


def test_model_handles_edge_case_rows_and_labels(spark):
    good_rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)]
    uppercase_rows = [
        (doc_id, generate_text(doc_id, 50).upper()) for doc_id in range(40, 80)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, good_rows + uppercase_rows + make_edge_case_rows())
    )
    edge_case_labels = [
        (None, 0),
        (900, None),
        (901, 0),
        (907, 1),
        (907, 1),
        (908, 1),
        (79, 7),
    ]
    label_rows = [
        (doc_id, int(doc_id < 40)) for doc_id in range(1, 79)
    ] + edge_case_labels
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = fit_quality_model(docs, labels_df, sample_rows=60)
    rows = collect_tuples(score_quality(docs, model), "doc_id", "score")
    assert len(rows) == docs.count() and all(0 <= score <= 1 for _, score in rows)
    assert dict(rows)[0] > 0.7 > dict(rows)[79]
    untrained_scores_df = score_quality(
        docs, fit_quality_model(docs, labels_df.limit(0))
    )
    assert set(collect_tuples(untrained_scores_df, "score")) == {(0.5,)}
