import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    brute_force_components,
    create_documents_df,
    make_edge_case_rows,
    rows_equal_unordered,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_tuples
from tillwatch.llm import queries
from tillwatch.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from tillwatch.scale.lineage import materialize


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = brute_force_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 3
    )

    def get_min_doc_id(value):
        doc_ids = (
            doc_id
            for doc_id, other in fingerprints
            if doc_id is not None and other in components[value]
        )
        return min(doc_ids, default=None)

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


def test_query_matches_brute_force_groups(spark, shop_dir):
    expected = reference_groups(
        collect_tuples(queries.read_corpus_table(spark, shop_dir), "doc_id", "text")
    )
    actual = collect_tuples(queries.near_duplicate_groups(spark, shop_dir))
    assert rows_equal_unordered(
        actual,
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )


@pytest.mark.parametrize(
    ("distance", "block_points"), [(1, 2000), (3, 2000), (3, 4), (4, 2000)]
)
def test_grid_join_preserves_connected_components(
    spark, as_if_large, distance, block_points
):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1]
    fingerprints += [rng.getrandbits(64) for _ in range(60)]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = [(value - (value >> 63 << 64),) for value in set(fingerprints)]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint long")
    edges = collect_tuples(link_fingerprints(fingerprints_df, distance, block_points))
    unsigned_edges = {(node % 2**64, root % 2**64) for node, root in edges}
    actual = brute_force_components(fingerprints, lambda a, b: (a, b) in unsigned_edges)
    assert actual == brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )


@pytest.mark.parametrize("salted", [False, True])
def test_grid_is_not_broadcast_when_fingerprints_are_below_threshold(
    spark, configure, request, salted
):
    if salted:
        request.getfixturevalue("as_if_large")
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    fingerprints_df = materialize(
        spark.range(64).selectExpr("shiftleft(1L, int(id)) AS fingerprint")
    )
    plan = get_executed_plan(link_fingerprints(fingerprints_df, 3))
    assert "BroadcastExchange" not in plan
    assert ("_salt" in plan) == salted


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    expected = reference_groups(make_edge_case_rows())
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in collect_tuples(simhash_groups(docs))
    ]
    assert rows_equal_unordered(actual, expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows_equal_unordered(
        [doc_id for (doc_id,) in collect_tuples(deduped_df, "doc_id")],
        [900, *range(903, 909), 908, None, -911],
    )


def test_texts_are_shuffled_once(spark, shop_dir, as_if_large):
    plan = get_executed_plan(
        drop_near_duplicates(queries.read_corpus_table(spark, shop_dir))
    )
    assert plan.count("Exchange") == 2
