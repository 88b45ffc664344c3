import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillwatch.llm import queries
from tillwatch.llm.cgk import find_closest_passage
from tillwatch.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    flag_contaminated,
)


def edit_distance(item, text, anywhere=False):
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["more", words[pos]]])
    return " ".join(words)


def build_benchmark_index(items):
    table = pa.table({"item_id": range(len(items)), "text": items})
    return BenchmarkIndex(table, edit_rate=0.2, recall=0.97, min_words=5)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_edit_distance_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(1000):
        item, text = (
            rng.choices(range(3), k=rng.randint(min_length, 20))
            for min_length in (1, 0)
        )
        distance, start, end = find_closest_passage(item, text)
        assert distance == edit_distance(item, text, anywhere=True)
        assert distance == edit_distance(item, text[start:end])


@pytest.mark.parametrize("words", [5, 13, 30, 64, 65, 300])
def test_recall_at_max_edit_rate(words):
    rng = random.Random(words)
    items = [generate_text(seed, words) for seed in range(150)]
    texts = [
        f"{generate_text(-1, 30)} {apply_random_edits(item, words // 5, rng)} {generate_text(-2, 9)}"
        for item in items
    ]
    results = build_benchmark_index(items).search(pa.array(texts)).to_pylist()
    assert sum(map(bool, results)) >= 0.93 * len(items)
    for item_id, matches in enumerate(results[:20]):
        expected_distance = edit_distance(
            items[item_id].split(), texts[item_id].split(), anywhere=True
        )
        assert all(
            (match["item_id"], match["distance"]) == (item_id, expected_distance)
            for match in matches
        )


def test_search_enforces_edit_limit_and_finds_repetitive_items():
    item = generate_text(0, 40)
    repetitive_item = "matrix " + "0 " * 19
    texts = [" ".join(item.split()[:num_words]) for num_words in (32, 31)] + [
        f"the {repetitive_item}",
        "",
    ]
    results = (
        build_benchmark_index([item, repetitive_item])
        .search(pa.array(texts))
        .to_pylist()
    )
    assert [[match["distance"] for match in matches] for matches in results] == [
        [8],
        [],
        [0],
        [],
    ]


def test_query_finds_all_verbatim_matches(spark, shop_dir):
    docs, items = (
        dict(
            collect_tuples(
                queries.read_corpus_table(spark, shop_dir, table), id_column, "text"
            )
        )
        for table, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    rows = collect_tuples(
        queries.benchmark_contamination(spark, shop_dir), "doc_id", "matches"
    )
    actual = {
        (doc_id, match["item_id"]) for doc_id, matches in rows for match in matches
    }
    expected = {
        (d, i) for d in docs for i in items if items[i].lower() in docs[d].lower()
    }
    assert len(rows) == len(docs) and expected and expected <= actual
    assert len(actual - expected) <= 0.1 * len(expected)


def test_handles_edge_case_rows_and_items_across_multiple_blocks(spark):
    short_item = generate_text("first", 30)
    long_item = generate_text("second", 100)
    items = [
        (1, short_item),
        (1, short_item),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "x"),
    ]
    contaminated_rows = [
        (doc_id, f"😀 {short_item.upper().replace(' ', ', ')}.")
        for doc_id in (1, 1, None, 908)
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_rows(), *contaminated_rows, (2, long_item)]
        )
    )
    flagged_df = flag_contaminated(
        docs, create_benchmark_df(spark, items), block_segments=6
    )
    rows = collect_tuples(flagged_df.filter("contaminated"), "doc_id", "matches")
    assert rows_equal_unordered(
        [(doc_id, *match.values()) for doc_id, matches in rows for match in matches],
        [(doc_id, 1, 2, len(text) - 1, 0) for doc_id, text in contaminated_rows]
        + [(2, None, 0, len(long_item), 0)],
    )
    clean_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    assert rows_equal_unordered(
        collect_tuples(drop_contaminated(docs, create_benchmark_df(spark, items))),
        collect_tuples(clean_df),
    )
    assert (
        drop_contaminated(docs, create_benchmark_df(spark, [])).count() == docs.count()
    )
