"""Detect personal data (PII) by bootstrapping from identifiers recognised by rules.

Those identifiers are the seeds. Each mention of a seed or candidate links its value to a few
lexical patterns, forming a bipartite graph of patterns and values over the whole corpus. Spark
scores the two sides alternately:

* A pattern's confidence for a kind is the total score (``belief``) of the distinct values of that
  kind that it matches, divided by one plus the number of all the distinct values that it matches.
* A seed scores 1. Any other value scores slightly less than the confidence of the best trusted
  pattern that matches it.

Newly discovered values raise the confidence of further patterns. Matches of trusted patterns are
reported, which detects identifiers in formats that no rule covers.

User names and PINs look like ordinary words, so they become candidates by appearing in a trusted
context. The patterns are then rescored against all the words that they match.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillwatch.llm.batches import map_texts
from tillwatch.llm.documents import DOCUMENT_KEY, document_key, left_join_by_document
from tillwatch.llm.identifiers import (
    RULE_KINDS,
    SECRET,
    find_identifiers,
    extract_lexical_patterns,
)
from tillwatch.llm.plain_words import (
    WORD_PREFIX,
    build_prefilter,
    sieve_slots,
    filter_word_mentions,
)
from tillwatch.llm.spans import Edit, replace_spans
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import materialize, materialize_with_metrics

DISCOVERED = "identifier"
KINDS = (*RULE_KINDS, SECRET, DISCOVERED)

# Scores decay with each hop from the seeds to prevent self-reinforcing feedback loops.
_CONFIDENCE_DECAY = 0.9
_MENTIONS_SCHEMA = "array<struct<kind string, start long, end long, value string, patterns array<string>>>"
_MENTION_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "value": pa.string(),
    "patterns": pa.list_(pa.string()),
}


def find_personal_data(
    docs: DataFrame,
    *,
    known: DataFrame | None = None,
    min_confidence: float = 0.7,
    generations: int = 3,
) -> DataFrame:
    """Return one row per span: ``DOCUMENT_KEY``, ``kind``, ``start`` and ``end`` (in code points).

    Rule matches from ``find_identifiers`` are always reported under their own kind. All other spans
    have the kind "identifier". Only distinct values count as evidence, so duplicate documents do
    not affect the scores.

    Args:
        known: Additional seeds with ``kind`` and ``value`` columns. Rows with a null are ignored.
        min_confidence: Minimum confidence for a pattern to be trusted. At 0.7, a pattern must match
            five seeds for one unknown value to be accepted.
        generations: Maximum number of scoring iterations, which limits how far trust propagates.
    """
    mentions = materialize(_extract_mentions(docs, _extract_identifier_mentions))
    recognised = mentions.filter(col("kind").isNotNull())
    candidates = mentions.filter(col("kind").isNull()).withColumn(
        "kind", lit(DISCOVERED)
    )
    seeds = recognised.select("kind", "value")
    if known is not None:
        known_seeds = (
            known.select("kind", "value")
            .dropna()
            .withColumn("value", xxhash64("value"))
        )
        seeds = seeds.unionByName(known_seeds)
        recognised = recognised.unionByName(
            join_lookup(candidates, known_seeds, ["value"], "left_semi")
        )

    def learn_patterns(training_mentions: DataFrame) -> DataFrame:
        trusted_patterns = learn_trusted_patterns(
            training_mentions, seeds, min_confidence, generations
        ).select("pattern")
        if known is None:
            return trusted_patterns
        known_values = known.select("kind", "value").dropna()
        return trusted_patterns.union(
            known_values.select(concat(lit(WORD_PREFIX), "value"))
        ).distinct()

    trusted_patterns = learn_patterns(mentions)
    # Match identifier-like values separately, so plain words in the same context can't exclude them.
    discovered = _match_patterns(candidates, trusted_patterns).unionByName(
        _discover_with_words(
            docs, mentions, trusted_patterns, learn_patterns
        ).withColumn("kind", lit(DISCOVERED))
    )
    return (
        recognised.unionByName(discovered)
        .select(DOCUMENT_KEY, "kind", "start", "end")
        .distinct()
    )


def with_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Add a ``spans`` column from ``find_personal_data``, sorted in ``KINDS`` order, then start."""
    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    sorted_spans = sort_array(collect_list(struct(rank, "kind", "start", "end")))
    spans = transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    spans_by_doc = find_personal_data(docs, **options).groupBy(DOCUMENT_KEY).agg(spans)
    return left_join_by_document(docs, spans_by_doc).withColumn(
        "spans", coalesce("spans", array())
    )


def redact_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Replace each ``find_personal_data`` span with a tag such as [EMAIL], keeping every row.

    Rule matches are recomputed per row. Only the much rarer discovered spans are joined, so the
    texts are shuffled only if those spans are too large for Spark to broadcast.
    """

    def find_rule_edits(text: str) -> list[Edit]:
        return [
            (start, end, _redaction_tag(kind))
            for kind, start, end in find_identifiers(text)
            if kind
        ]

    discovered = find_personal_data(docs, **options).filter(col("kind") == DISCOVERED)
    replacements = discovered.withColumn("replacement", lit(_redaction_tag(DISCOVERED)))
    return replace_spans(docs, replacements, find_rule_edits)


def learn_trusted_patterns(
    mentions: DataFrame, seeds: DataFrame, min_confidence: float, generations: int
) -> DataFrame:
    """Return the ``pattern``, ``kind`` and ``confidence`` of each trusted pattern.

    ``mentions`` must have ``value`` and ``patterns`` columns.
    """
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    hot_keys = {column: find_hot_keys(edges, [column]) for column in edges.columns}
    seed_scores = materialize(seeds.distinct().withColumn("belief", lit(1.0)))

    def score_patterns(value_scores: DataFrame) -> tuple[DataFrame, dict]:
        best_kinds = _select_most_confident_kind(value_scores, "value")
        scores_by_kind = (
            join_lookup(edges, best_kinds, ["value"], hot=hot_keys["value"])
            .groupBy("pattern", "kind")
            .agg(F.sum("belief").alias("belief"), count("*").alias("matched"))
        )
        scored = _select_most_confident_kind(
            scores_by_kind, "pattern", F.sum("matched").alias("matched")
        )
        confidence = (col("belief") / (col("matched") + 1)).alias("confidence")
        accepted = scored.filter(confidence >= min_confidence).select(
            "pattern", "kind", confidence
        )
        return materialize_with_metrics(accepted, total=F.round(F.sum("confidence"), 6))

    trusted_patterns, metrics = score_patterns(seed_scores)
    for _ in range(generations - 1):
        matched = join_lookup(
            edges, trusted_patterns, ["pattern"], "inner", hot=hot_keys["pattern"]
        )
        inferred_scores = matched.select(
            "kind", "value", (_CONFIDENCE_DECAY * col("confidence")).alias("belief")
        )
        previous_metrics = metrics
        trusted_patterns, metrics = score_patterns(
            seed_scores.unionByName(inferred_scores)
        )
        if metrics == previous_metrics:
            break
    return trusted_patterns


def _discover_with_words(
    docs: DataFrame,
    mentions: DataFrame,
    trusted_patterns: DataFrame,
    learn_patterns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the mentions matching trusted patterns when every word in the corpus is a candidate.

    Words are fetched on demand until all words in trusted contexts and all mentions of discovered
    words are loaded. Each pattern is searched for at most once, so the loop terminates.
    """
    discovered = mentions.limit(0)
    searched_patterns = trusted_patterns.limit(0)
    while True:
        required_patterns = trusted_patterns.union(
            discovered.select(col("patterns")[0])
        )
        pending_patterns = materialize(
            required_patterns.filter("pattern NOT LIKE 'shape:%'").subtract(
                searched_patterns
            )
        )
        if pending_patterns.isEmpty():
            return discovered
        word_mentions = materialize(_find_matching_words(docs, pending_patterns))
        if word_mentions.isEmpty():
            return discovered
        mentions = mentions.unionByName(word_mentions)
        searched_patterns = searched_patterns.union(pending_patterns)
        trusted_patterns = learn_patterns(mentions)
        discovered = materialize(
            _match_patterns(mentions.filter(col("kind").isNull()), trusted_patterns)
        )


def _find_matching_words(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    slot = map_texts(docs.sparkSession, sieve_slots, "int").alias("slot")
    # Collects at most one row per prefilter bit, regardless of the number of patterns.
    slots = (
        patterns.select(col("pattern").alias("text")).select(slot).distinct().toArrow()
    )
    extract_fn = partial(
        _extract_word_mentions, build_prefilter(slots["slot"].to_numpy())
    )
    return _match_patterns(materialize(_extract_mentions(docs, extract_fn)), patterns)


def _match_patterns(mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each mention once for every pattern in ``patterns`` that it matches."""
    exploded = mentions.withColumn("pattern", explode("patterns"))
    return join_lookup(exploded, patterns, ["pattern"], "left_semi").drop("pattern")


def _extract_mentions(
    docs: DataFrame, extract_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    mentions_col = map_texts(docs.sparkSession, extract_fn, _MENTIONS_SCHEMA).alias(
        "found"
    )
    return (
        docs.select(document_key(), mentions_col)
        .select(DOCUMENT_KEY, inline("found"))
        .withColumn("value", xxhash64("value"))
    )


def _extract_word_mentions(sieve: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.array(
        list(filter_word_mentions(sieve, texts)), pa.list_(pa.struct(_MENTION_FIELDS))
    )


def _redaction_tag(kind: str) -> str:
    return f"[{kind.upper()}]"


def _select_most_confident_kind(
    df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Select the ``kind`` with the highest ``belief`` per key. Ties go to the last by name."""
    best = F.max(struct("belief", "kind")).alias("best")
    return df.groupBy(key).agg(best, *extra_aggs).select("*", "best.*").drop("best")


def _extract_identifier_mentions(texts: pa.Array) -> pa.Array:
    mentions = [
        [
            (
                kind,
                start,
                end,
                text[start:end],
                extract_lexical_patterns(text, start, end),
            )
            for kind, start, end in find_identifiers(text)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(mentions, pa.list_(pa.struct(_MENTION_FIELDS)))
