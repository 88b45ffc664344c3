"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and
are stored with one bit per language in every slot, so the bitwise AND of an n-gram's slots is the
mask of all languages that contain it. Counting the hits per bit over a text and correcting for the
false positive rate gives each language's coverage of that text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillwatch.llm.arrays import (
    sizes_to_bounds,
    group_sums,
    hash_windows,
    concat_ranges,
)
from tillwatch.llm.batches import (
    SLICE_BYTES,
    map_batches,
    map_texts,
    slice_by_bytes,
    struct_array,
    sanitize_text,
)
from tillwatch.llm.documents import with_struct_fields
from tillwatch.llm.words import to_code_points, in_categories, lower_case_of
from tillwatch.scale.lineage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# An n-gram's three slot indices are three 21-bit fields of its hash.
_SLOT_BITS = 21
_SLOT_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)
_NUM_SLOTS = 1 << _SLOT_BITS
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageFilters:
    """A fitted language identification model. Uses 2 MB per eight languages at any corpus size.

    Attributes:
        languages: Language labels, in descending order of labelled document count.
        orders: N-gram lengths.
        planes: Bloom filter slots, with one row per eight languages and one bit per language.
        false_positive_rates: False positive rate of each language's Bloom filter.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the language with the highest n-gram coverage of each text, and that coverage."""
        letters, bounds = _normalize_letters(texts)
        hits = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for order in self.orders:
            ngrams, ngram_bounds = _hash_ngrams(letters, bounds, order)
            hits += self._count_hits(ngrams, ngram_bounds)
            ngram_counts += np.diff(ngram_bounds)
        fp_rates = self.false_positive_rates[:, None]
        coverage = (hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates)
        # Append a row for "undetermined". It is the argmax only if the model has no languages.
        coverage = np.vstack([coverage.clip(0, 1), np.zeros(len(texts))])
        has_letter = group_sums(in_categories("L").take(letters), bounds) > 0
        best_idx = np.where(has_letter, coverage.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return struct_array(
            {"lang_pred": labels, "score": coverage[best_idx, np.arange(len(texts))]}
        )

    def _count_hits(self, ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        slots = [
            ((ngrams >> shift) & (_NUM_SLOTS - 1)).view(np.int64)
            for shift in _SLOT_SHIFTS
        ]
        masks = [
            np.bitwise_and.reduce([plane.take(indices) for indices in slots])
            for plane in self.planes
        ]
        hits = np.zeros((len(self.languages), len(bounds) - 1))
        for lang_idx in range(len(hits)):
            hits[lang_idx] = group_sums(
                (masks[lang_idx // 8] >> lang_idx % 8) & 1, bounds
            )
        return hits


def fit_language_filters(
    labelled_df: DataFrame,
    *,
    documents_per_language: int = 2_000,
    orders: Sequence[int] = (3, 5),
    min_frequency: float = 2e-6,
    min_relative_frequency: float = 0.1,
) -> LanguageFilters:
    """Fit the Bloom filters on the ``text`` of the documents with a non-null ``lang``.

    If there are no labelled documents, the model predicts every text as undetermined.

    Args:
        documents_per_language: Maximum number of document ids sampled per language. Sampling is
            hash-based and deterministic. Rows that share an id are sampled together.
        orders: N-gram lengths.
        min_frequency: Minimum fraction of a language's n-grams that an n-gram must account for to
            be added to its filter. Its inverse bounds the number of entries in a filter.
        min_relative_frequency: Minimum ratio of an n-gram's frequency to its highest frequency in
            any language. This filters out quotations and foreign-language boilerplate.
    """
    training_df = labelled_df.select(
        "doc_id", col("lang").cast("string"), "text"
    ).dropna(subset="lang")
    counts_df = training_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    planes = np.zeros((-(-len(doc_counts) // 8), _NUM_SLOTS), np.uint8)
    fp_rates = np.zeros(len(doc_counts))
    if doc_counts:
        sample_df = _sample_per_language(
            training_df, doc_counts, documents_per_language
        )
        ngrams_df = _select_frequent_ngrams(
            sample_df, orders, min_frequency, min_relative_frequency
        )
        for lang_idx, bits in enumerate(
            _build_bloom_filters(ngrams_df, len(doc_counts))
        ):
            planes[lang_idx // 8] |= bits << lang_idx % 8
            fp_rates[lang_idx] = bits.mean() ** len(_SLOT_SHIFTS)
    return LanguageFilters(tuple(doc_counts), tuple(orders), planes, fp_rates)


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that language covers.

    Null texts and texts without letters get "und" with score 0. Ties, such as for a text in an
    unknown script, go to the language with the most labelled documents. No shuffle is required.
    """
    return with_struct_fields(docs_df, _predict_language(docs_df, filters))


def filter_identified_languages(
    docs_df: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score`` for one of the model's languages."""
    if min_score <= 0:
        raise ValueError(
            "min_score must be above 0, which is the score of an undetermined text"
        )
    return docs_df.filter(_predict_language(docs_df, filters)["score"] >= min_score)


def _predict_language(docs_df: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = docs_df.sparkSession.sparkContext.broadcast(filters)
    return map_texts(
        docs_df.sparkSession,
        lambda texts: broadcast_filters.value.predict(texts),
        _PREDICTION_SCHEMA,
    )


def _sample_per_language(
    df: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Return the ``language`` index and ``text`` of rows with each language's lowest id hashes."""
    lang_idx = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    hashed_df = df.select(
        lang_idx.alias("language"),
        normalized_hash.alias("draw"),
        sanitize_text().alias("text"),
    )

    def filter_by_cutoffs(cutoffs: list[float]) -> DataFrame:
        return hashed_df.filter(col("draw") <= lit(cutoffs)[col("language")])

    # Prefilter with a loose cutoff so that only a few thousand ids per language need ranking.
    candidates_df = filter_by_cutoffs(
        [(2 * limit + 100) / count for count in doc_counts.values()]
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    ranked_df = (
        candidates_df.select("language", "draw").distinct().withColumn("rank", rank)
    )
    cutoffs = dict(
        ranked_df.filter(col("rank") <= limit).groupBy("language").max("draw").collect()
    )
    return filter_by_cutoffs(
        [cutoffs.get(idx, 1.0) for idx in range(len(doc_counts))]
    ).drop("draw")


def _select_frequent_ngrams(
    sample_df: DataFrame,
    orders: Sequence[int],
    min_frequency: float,
    min_relative_frequency: float,
) -> DataFrame:
    partial_counts_df = map_batches(
        sample_df, partial(_count_ngrams, orders), "language int, gram long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    frequency = col("n") / col("total")
    return (
        counts_df.join(broadcast(totals_df), "language")
        .filter(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= min_relative_frequency * col("highest"))
    )


def _build_bloom_filters(
    ngrams_df: DataFrame, num_languages: int
) -> Iterator[np.ndarray]:
    """Return each language's Bloom filter as a 0/1 array. Spark sets the bits, 64 slots per row."""
    slots = [
        shiftrightunsigned("gram", shift).bitwiseAND(_NUM_SLOTS - 1)
        for shift in _SLOT_SHIFTS
    ]
    bitmaps_df = (
        ngrams_df.select("language", explode(array(*slots)).alias("slot"))
        .groupBy("language", shiftright("slot", 6))
        .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")))
    )
    lang_idx, word_idx, bits = (
        column.to_numpy() for column in bitmaps_df.toArrow().columns
    )
    bitmaps = np.zeros((num_languages, _NUM_SLOTS // 64), "<i8")
    bitmaps[lang_idx, word_idx] = bits
    return (
        np.unpackbits(bitmap.view(np.uint8), bitorder="little") for bitmap in bitmaps
    )


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_indices = batch["language"].to_numpy()
        for lang_idx in np.unique(lang_indices):
            texts = batch["text"].filter(lang_indices == lang_idx)
            for text_slice in slice_by_bytes(texts, 2 * SLICE_BYTES):
                letters, bounds = _normalize_letters(texts[text_slice])
                ngrams = np.concatenate(
                    [_hash_ngrams(letters, bounds, order)[0] for order in orders]
                )
                unique_ngrams, counts = np.unique(
                    ngrams.view(np.int64), return_counts=True
                )
                lang_column = np.full(len(counts), lang_idx)
                yield pa.record_batch(
                    {"language": lang_column, "gram": unique_ngrams, "n": counts}
                )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with a single 0 separating words, and the bounds of each text."""
    code_points, bounds = to_code_points(texts)
    letters = lower_case_of("L", "M").take(code_points)
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[bounds[:-1]] = True
    return letters[keep_mask], sizes_to_bounds(group_sums(keep_mask, bounds))


def _hash_ngrams(
    letters: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text bounds. A text's last n-gram ends at the next separator."""
    counts = (np.diff(bounds) - max(order - 2, 0)).clip(min=0)
    is_valid_start = np.ones(len(letters), bool)
    is_valid_start[concat_ranges(bounds[:-1] + counts, np.diff(bounds) - counts)] = (
        False
    )
    return hash_windows(letters, order)[is_valid_start], sizes_to_bounds(counts)
