"""Remove exact and near-duplicate passages from a corpus, keeping the first occurrence of each.

1. Shuffle only the passage keys, without the text, to find the keys that occur more than once.
2. Re-split only the documents that contain such a key, and extract the matching passages.
3. Collapse identical passages into one node. Verify distinct paragraphs that share an LSH bucket
   (``cell``) by exact Jaccard similarity. First compare each with the bucket's most frequent
   paragraph (the pivot), which resolves a typical near-duplicate cluster in linear time. Then
   compare the unmatched ones with all the others, in blocks. Before that second pass, prune pairs
   in skewed buckets that have too many exclusive shingles to match.
4. Compute connected components over the matches and keep only the first occurrence in each.
"""

from collections import namedtuple
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from tillwatch.llm.arrays import sizes_to_bounds, group_sums
from tillwatch.llm.batches import SLICE_BYTES, map_batches, map_texts, slice_by_weight
from tillwatch.llm.blocks import gather_blocks, assign_blocks
from tillwatch.llm.documents import DOCUMENT_KEY, document_key, left_join_by_document
from tillwatch.llm.passages import (
    PassageRules,
    find_passages,
    shingle_hashes,
    build_shingle_sets,
)
from tillwatch.llm.spans import replace_spans
from tillwatch.scale.components import connected_components
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import materialize, release_materialized, release_shuffles

DEFAULT_RULES = PassageRules()
CHARS_PER_BLOCK = 1 << 19
# Below this LSH bucket size, comparing paragraphs directly is cheaper than pruning them first.
CROWDED_BAND = 100

_OCCURRENCES_SCHEMA = "array<struct<start long, end long, node long, cells array<long>, paragraph string>>"
_OCCURRENCE_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "node": pa.int64(),
    "cells": pa.list_(pa.int64()),
    "paragraph": pa.string(),
}
_Occurrence = namedtuple("_Occurrence", _OCCURRENCE_FIELDS)


def find_duplicate_passages(
    docs: DataFrame,
    rules: PassageRules = DEFAULT_RULES,
    block_chars: int = CHARS_PER_BLOCK,
) -> DataFrame:
    """Return one row per occurrence of each passage duplicated within or across documents.

    The columns are ``DOCUMENT_KEY``, ``start`` and ``end`` in code points, ``passage_class``,
    ``first_doc_id`` and ``is_first``. The first occurrence is determined by ``doc_id``, then by
    position. Rows with the same id and text count as one document, so they are not duplicates of
    each other. Every non-null text with at least one word has a passage.
    """
    occurrences = _find_candidate_occurrences(
        docs.select(document_key(), "text"), rules
    )
    release_shuffles(docs.sparkSession)
    components = connected_components(_link_paragraphs(occurrences, rules, block_chars))
    release_shuffles(docs.sparkSession)
    locations = occurrences.select(
        "node", struct(DOCUMENT_KEY, "start", "end").alias("place")
    )
    passage_class = coalesce("component", "node").alias("passage_class")
    clustered = materialize(
        join_lookup(locations, components, ["node"]).select(passage_class, "place")
    )
    cluster_stats = clustered.groupBy("passage_class").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    return join_lookup(
        clustered, cluster_stats.filter("copies > 1"), ["passage_class"], "inner"
    ).select(
        "place.*",
        "passage_class",
        col("first")[DOCUMENT_KEY]["doc_id"].alias("first_doc_id"),
        (col("place") == col("first")).alias("is_first"),
    )


def with_duplicate_spans(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES
) -> DataFrame:
    """Add the merged, sorted ``removed`` spans and ``repeats_from`` to every row.

    ``repeats_from`` lists the ids of the documents where the row's duplicate passages first occur.
    It includes the row's own id if the row holds a first occurrence, and is empty if the row has
    no duplicate passages.
    """
    duplicates = materialize(find_duplicate_passages(docs, rules))
    span_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    removed_spans = (
        duplicates.filter(~col("is_first"))
        .withColumn("opens", col("start") > coalesce(previous_max_end, lit(-1)))
        .withColumn("island", count_if("opens").over(span_window))
        .groupBy(DOCUMENT_KEY, "island")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias("removed"))
    )
    first_doc_ids = sort_array(collect_set("first_doc_id")).alias("repeats_from")
    duplicates_by_doc = (
        duplicates.groupBy(DOCUMENT_KEY)
        .agg(first_doc_ids)
        .join(removed_spans, DOCUMENT_KEY, "left")
    )
    array_columns = {
        name: coalesce(name, array()) for name in ("removed", "repeats_from")
    }
    return left_join_by_document(docs, duplicates_by_doc).withColumns(array_columns)


def remove_duplicate_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES
) -> DataFrame:
    """Remove all but the first occurrence of each passage from ``text``, keeping every row."""
    duplicates = find_duplicate_passages(docs, rules).filter(~col("is_first"))
    return replace_spans(docs, duplicates.withColumn("replacement", lit("")))


def _find_candidate_occurrences(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the passages that share a key with another, including the text of paragraphs."""
    spark = texts.sparkSession
    # Compact surrogate key. A collision only makes two documents look up each other's keys.
    keyed_texts = texts.withColumn("route", xxhash64(DOCUMENT_KEY))
    keys_col = map_texts(
        spark, partial(_compute_passage_keys, rules), "array<long>"
    ).alias("keys")
    materialized_keys = materialize(keyed_texts.select("route", keys_col))
    keys = materialized_keys.select("route", explode("keys").alias("key"))

    # Hot keys are already known to be shared, so their rows can skip the shuffle by key.
    is_hot = xxhash64("key").isin(*find_hot_keys(keys, ["key"]))
    key_counts = keys.filter(~is_hot).withColumn(
        "uses", count("*").over(Window.partitionBy("key"))
    )
    shared_keys = (
        key_counts.filter(col("uses") > 1).drop("uses").union(keys.filter(is_hot))
    )
    keys_by_doc = materialize(
        shared_keys.groupBy("route").agg(collect_set("key").alias("keys"))
    )
    release_materialized(materialized_keys)
    release_shuffles(spark)

    occurrences_col = map_texts(
        spark, partial(_extract_shared_passages, rules), _OCCURRENCES_SCHEMA, "keys"
    )
    # Partitioning the window by the join key deduplicates rows without another shuffle.
    previous_key = lag(DOCUMENT_KEY).over(
        Window.partitionBy("route").orderBy(DOCUMENT_KEY)
    )
    candidate_docs = keyed_texts.join(keys_by_doc, "route").withColumn(
        "previous", previous_key
    )
    distinct_docs = candidate_docs.filter(
        ~col("previous").eqNullSafe(col(DOCUMENT_KEY))
    )
    extracted = distinct_docs.select(DOCUMENT_KEY, occurrences_col.alias("found"))
    return materialize(extracted.select(DOCUMENT_KEY, inline("found")))


def _compute_passage_keys(rules: PassageRules, texts: pa.Array) -> pa.Array:
    passages = find_passages(texts, rules)
    passage_bounds = np.searchsorted(passages.starts, passages.words.bounds)
    return pa.ListArray.from_arrays(passages.key_bounds[passage_bounds], passages.keys)


def _extract_shared_passages(
    rules: PassageRules, texts: pa.Array, shared: pa.Array
) -> pa.Array:
    passages = find_passages(texts, rules)
    strings = texts.to_pylist()
    words = passages.words
    occurrences = [[] for _ in strings]
    is_shared = pc.is_in(passages.keys, shared.flatten()).to_numpy(zero_copy_only=False)
    selected = np.flatnonzero(group_sums(is_shared, passages.key_bounds))
    for index, text_index in zip(
        selected.tolist(), words.text_at(passages.starts[selected]).tolist()
    ):
        first_word = passages.starts[index]
        last_word = passages.starts[index] + passages.sizes[index] - 1
        node = int.from_bytes(
            xxh3_64_digest(words.hashes[first_word : last_word + 1]), signed=True
        )
        start = words.starts[first_word]
        end = words.ends[last_word]
        bucket_keys = None
        paragraph = None
        if passages.is_paragraph[index]:
            text = strings[text_index]
            key_slice = slice(*passages.key_bounds[index : index + 2])
            bucket_keys = passages.keys[key_slice][is_shared[key_slice]]
            paragraph = text[start:end]
            start = text.rfind("\n", 0, start) + 1
            end = text.find("\n", end) + 1 or len(text)
            # Invert the id so an excerpt with the same words is not a duplicate of the paragraph.
            node = ~node
        _add_occurrence(
            occurrences[text_index],
            _Occurrence(start, end, node, bucket_keys, paragraph),
        )
    return pa.array(occurrences, pa.list_(pa.struct(_OCCURRENCE_FIELDS)))


def _add_occurrence(occurrences: list[_Occurrence], new: _Occurrence) -> None:
    """Append an occurrence, merging contiguous repeats after the first into a single span."""
    if [previous.node for previous in occurrences[-2:]] == [
        new.node
    ] * 2 and new.start <= occurrences[-1].end:
        occurrences[-1] = occurrences[-1]._replace(end=new.end)
    else:
        occurrences.append(new)


def _link_paragraphs(
    occurrences: DataFrame, rules: PassageRules, block_chars: int
) -> DataFrame:
    paragraphs = occurrences.filter(col("paragraph").isNotNull())
    bucket_entries = (
        paragraphs.select("node", "cells", length("paragraph").alias("chars"))
        .groupBy("node", "cells")
        .agg(count("*").alias("copies"), F.max("chars").alias("chars"))
        .select("node", "copies", "chars", explode("cells").alias("cell"))
    )
    bucket_entries = materialize(bucket_entries)
    buckets = bucket_entries.groupBy("cell").agg(
        count("*").alias("size"), F.max(struct("copies", "node"))["node"].alias("pivot")
    )
    members = materialize(
        join_lookup(bucket_entries, buckets.filter("size > 1"), ["cell"], "inner")
    )
    distinct_paragraphs = paragraphs.groupBy("node").agg(
        F.min("paragraph").alias("paragraph")
    )
    texts = materialize(
        distinct_paragraphs.join(members.select("node"), "node", "left_semi")
    )

    def compare_with_hosts(candidates: DataFrame) -> DataFrame:
        assigned = assign_blocks(candidates, col("chars"), block_chars).join(
            texts, "node"
        )
        blocks = gather_blocks(assigned, struct("node", "paragraph"))
        return map_batches(
            blocks, partial(_link_blocks, rules), "cell long, node long, root long"
        )

    is_pivot = col("node") == col("pivot")
    pivot_edges = materialize(
        compare_with_hosts(members.withColumn("is_host", is_pivot))
    )
    non_pivots = members.filter(~is_pivot & (col("size") > 2))
    with_roots = non_pivots.join(pivot_edges, ["cell", "node"], "left")
    candidates = with_roots.select(
        "cell", "node", "chars", "size", isnull("root").alias("is_host")
    )
    remaining_edges = compare_with_hosts(
        materialize(_prune_skewed_bands(materialize(candidates), texts, rules))
    )
    return pivot_edges.union(remaining_edges).drop("cell")


def _prune_skewed_bands(
    members: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Reduce the members and hosts of skewed LSH buckets without losing any match.

    Hosts are the paragraphs that each member is compared with. Templated texts share buckets
    without being similar. A shingle exclusive to one paragraph counts toward the union of each of
    its pairs but never the intersection, so a paragraph with too many cannot match anything.

    In any matching pair, the paragraph with fewer exclusive shingles satisfies ``is_plain``: it
    could match a paragraph with as many as it has itself. Those paragraphs are therefore
    sufficient as hosts, and replace the current hosts when there are fewer of them.
    """
    is_skewed = col("size") >= CROWDED_BAND
    skewed_members = members.filter(is_skewed)
    paragraphs = texts.join(
        skewed_members.select("node").distinct(), "node", "left_semi"
    )
    num_exclusive = coalesce("own", lit(0))
    num_shingles = coalesce("shingles", lit(1))
    candidates = materialize(
        skewed_members.join(
            _count_exclusive_shingles(paragraphs, rules), "node", "left"
        )
        .filter((num_shingles - num_exclusive) / num_shingles >= rules.min_similarity)
        .withColumn(
            "is_plain",
            (num_shingles - num_exclusive) / (num_shingles + num_exclusive)
            >= rules.min_similarity,
        )
    )
    has_fewer_plain = (count_if("is_plain") < count_if("is_host")).alias("fewer_plain")
    is_host = when(col("fewer_plain"), col("is_plain")).otherwise(col("is_host"))
    pruned = join_lookup(
        candidates, candidates.groupBy("cell").agg(has_fewer_plain), ["cell"], "inner"
    )
    return members.filter(~is_skewed).unionByName(
        pruned.withColumn("is_host", is_host).select(members.columns)
    )


def _count_exclusive_shingles(paragraphs: DataFrame, rules: PassageRules) -> DataFrame:
    """Count each node's distinct ``shingles`` and those exclusive to it (``own``).

    Nodes with no exclusive shingles are omitted.
    """
    hash_shingles = partial(shingle_hashes, shingle_words=rules.shingle_words)
    distinct_shingles = array_distinct(
        map_texts(paragraphs.sparkSession, hash_shingles, "array<long>")
    )
    return (
        paragraphs.withColumnRenamed("paragraph", "text")
        .select("node", distinct_shingles.alias("set"))
        .withColumn("shingles", size("set"))
        .select("node", "shingles", explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("uses"),
            *(F.max(name).alias(name) for name in ("node", "shingles"))
        )
        .filter(col("uses") == 1)
        .groupBy("node", "shingles")
        .agg(count("*").alias("own"))
    )


def _link_blocks(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paragraph_bytes = pc.binary_length(
            batch["members"].flatten().field("paragraph")
        ).to_numpy()
        block_bytes = group_sums(
            paragraph_bytes,
            sizes_to_bounds(batch["members"].value_lengths().to_numpy()),
        )
        for row_slice in slice_by_weight(block_bytes, SLICE_BYTES):
            edges = np.concatenate(
                list(_match_similar_paragraphs(batch[row_slice], rules)), axis=1
            )
            yield pa.record_batch(list(edges), names=["cell", "node", "root"])


def _match_similar_paragraphs(
    blocks: pa.RecordBatch, rules: PassageRules
) -> Iterator[np.ndarray]:
    """Yield an array per block with rows ``cell``, ``node`` and ``root`` for matched paragraphs."""
    sides = blocks["hosts"], blocks["members"]
    paragraphs = pa.concat_arrays([side.flatten() for side in sides])
    block_bounds = sizes_to_bounds(
        np.concatenate([side.value_lengths() for side in sides])
    )
    nodes = paragraphs.field("node").to_numpy()
    shingles, bounds = build_shingle_sets(
        paragraphs.field("paragraph"), rules.shingle_words
    )
    set_sizes = np.diff(bounds)
    in_host = np.zeros(len(shingles), np.int32)

    for block, bucket_key in enumerate(blocks["cell"].to_pylist()):
        hosts = range(block_bounds[block], block_bounds[block + 1])
        members = slice(*block_bounds[len(blocks) + block : len(blocks) + block + 2])
        member_shingles = shingles[bounds[members.start] : bounds[members.stop]]
        member_offsets = bounds[members] - bounds[members.start]
        unique_nodes, node_indices = np.unique(
            np.append(nodes[hosts], nodes[members]), return_inverse=True
        )
        roots = unique_nodes.copy()
        for host, host_node_index in zip(hosts, node_indices):
            host_shingles = shingles[bounds[host] : bounds[host + 1]]
            in_host[host_shingles] = 1
            overlap = np.add.reduceat(in_host.take(member_shingles), member_offsets)
            in_host[host_shingles] = 0
            is_similar = (
                overlap / (len(host_shingles) + set_sizes[members] - overlap)
                >= rules.min_similarity
            )
            roots_to_merge = {
                roots[host_node_index],
                *roots[node_indices[len(hosts) :][is_similar]],
            }
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, list(roots_to_merge))] = min(roots_to_merge)
        is_linked = np.isin(roots, roots[roots != unique_nodes])
        yield np.array(
            [
                np.full(is_linked.sum(), bucket_key),
                unique_nodes[is_linked],
                roots[is_linked],
            ]
        )
