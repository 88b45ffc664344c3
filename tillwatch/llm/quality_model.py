"""Score text quality with a generalised additive model with pairwise interactions.

The model is a set of small lookup tables, each indexed by one or two binned text features. The sum
of the looked-up scores is the log odds that the text is of good quality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    percentile,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.batches import map_batches, map_texts
from tillwatch.llm.boosting import (
    NUM_BINS,
    Term,
    fit_boosted_tables,
    lookup_term_scores,
    sigmoid,
)
from tillwatch.llm.text_statistics import compute_text_statistics
from tillwatch.scale.lineage import materialize

# Each feature is a count from ``compute_text_statistics``, or the ratio of two counts.
FEATURES = (
    ("n_words", None),
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_stops", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_letters", "word_chars"),
    ("n_upper", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_other", "word_chars"),
)

_BAG_PERCENT = 85


@dataclass(frozen=True)
class QualityModel:
    """Bin edges for each feature, and score tables keyed by their indices into ``FEATURES``."""

    edges: np.ndarray
    tables: dict[Term, np.ndarray]

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is of good quality."""
        bins = _bin_features(self.edges, _extract_features(texts))
        log_odds = np.zeros(len(texts))
        for term, table in self.tables.items():
            log_odds += lookup_term_scores(table, term, bins)
        return pa.array(sigmoid(log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 50_000,
    cycles: int = 60,
    pairs: int = 6,
    bags: int = 4,
) -> QualityModel:
    """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Null ids and null labels are ignored. Multiple labels for an id are averaged, and duplicate
    rows count once. If there are no labelled documents, every text scores 0.5.

    Args:
        sample_rows: Maximum number of labelled documents to train on. They are sampled by the hash
            of their id, so the sample is deterministic.
        cycles: Number of boosting rounds (trees) per table.
        pairs: Number of pairwise interaction tables per bag.
        bags: Number of bagging tasks. Each trains on most of the sample, and their tables are
            averaged.
    """
    sample_df = _sample_labelled_features(docs, labels, sample_rows)
    quantile_levels = (np.arange(1, NUM_BINS) / NUM_BINS).tolist()
    quantiles = [
        percentile(col("features")[i], quantile_levels) for i in range(len(FEATURES))
    ]
    edges = np.array(
        [values or quantile_levels for values in sample_df.agg(*quantiles).first()]
    )

    def fit_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (bag.values for batch in batches for bag in batch["rows"]):
            features = (
                rows.field("features").flatten().to_numpy().reshape(len(rows), -1).T
            )
            label = rows.field("label").to_numpy()
            tables = fit_boosted_tables(
                _bin_features(edges, features), label, cycles, pairs
            )
            terms = pa.array(list(tables), pa.list_(pa.int32()))
            yield pa.record_batch(
                {"term": terms, "cells": list(map(np.ravel, tables.values()))}
            )

    bags_df = (
        sample_df.withColumn("bag", explode(lit(list(range(bags)))))
        .filter(pmod(xxhash64("bag", "doc_id"), lit(100)) < _BAG_PERCENT)
        .repartitionByRange(bags, "bag")
        .groupBy("bag")
        .agg(
            sort_array(collect_list(struct("doc_id", "features", "label"))).alias(
                "rows"
            )
        )
    )
    tables: dict[Term, np.ndarray] = {}
    tables_df = map_batches(bags_df, fit_bags, "term array<int>, cells array<double>")
    for term, cells in sorted(tables_df.collect()):
        table = np.reshape(cells, (NUM_BINS,) * len(term))
        tables[tuple(term)] = tables.get(tuple(term), 0) + table / bags
    return QualityModel(edges, tables)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1. Null and empty texts are scored on all-zero features."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        docs.sparkSession, lambda texts: model_bc.value.score(texts), "double"
    )
    return docs.withColumn("score", score)


def _sample_labelled_features(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return pa.array(_extract_features(texts).T.tolist(), pa.list_(pa.float64()))

    quality = col("quality").cast("double")
    id_hash = xxhash64("doc_id")
    valid_df = labels.filter(quality.isin(0, 1) & col("doc_id").isNotNull())
    sample_df = (
        valid_df.groupBy("doc_id")
        .agg(avg(quality).alias("label"))
        .orderBy(id_hash)
        .limit(max_rows)
    )
    features = map_texts(
        docs.sparkSession, extract_feature_lists, "array<double>"
    ).alias("features")
    labelled_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    # Different texts may share an id, so deduplicate by keeping the smallest feature vector.
    grouped_by_id = labelled_df.select("doc_id", "label", features).groupBy(
        "doc_id", "label"
    )
    return materialize(grouped_by_id.agg(F.min("features").alias("features")))


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_text_statistics(texts)
    return np.array(
        [counts[num] / np.maximum(counts.get(denom, 1), 1) for num, denom in FEATURES]
    )


def _bin_features(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(*edges_and_values)
            for edges_and_values in zip(edges, features)
        ]
    )
