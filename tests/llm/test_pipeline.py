import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_tuples
from tillwatch.llm import queries
from tillwatch.scale.lineage import materialize

QUERIES = [
    queries.document_languages,
    queries.personal_data_spans,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.archived_captures,
    queries.quality_scores,
    queries.packed_pieces,
    queries.stored_token_ids,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(shop_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name in ("documents", "pages", "labels", "benchmark"):
        schema = pq.read_schema(f"{shop_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result(spark, empty_corpus, query):
    assert collect_tuples(query(spark, empty_corpus)) == []


def test_each_stage_processes_previous_stage_output(spark, shop_dir):
    (benchmark_text,) = (
        queries.read_corpus_table(spark, shop_dir, "benchmark").select("text").first()
    )
    # The email address is synthetic.
    input_rows = [
        (1, generate_text(1, 2000)),
        (2, generate_text(1, 2000) + " kakiku"),
        (3, f"{generate_text(3, 200)} {benchmark_text}"),
        (4, f"{generate_text(4, 200)} ada@shop.invalid"),
        (5, "αβγ δεζ ηθι", None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, input_rows + make_edge_case_rows())
    )
    deduped_ids = [1, 3, 4, *range(905, 909), 908, None]
    clean_ids = [doc_id for doc_id in deduped_ids if doc_id != 3]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        cleaning_stages, ([*deduped_ids, 2, 907], deduped_ids, clean_ids, clean_ids)
    ):
        output_df = materialize(stage(spark, docs, shop_dir))
        assert output_df.dtypes == docs.dtypes
        assert rows_equal_unordered(
            [doc_id for (doc_id,) in collect_tuples(output_df, "doc_id")], expected_ids
        )
        docs = output_df
    assert (
        dict(collect_tuples(docs, "doc_id", "text"))[4]
        == f"{generate_text(4, 200)} [EMAIL]"
    )
    first_chunks = collect_tuples(
        pack(spark, docs, shop_dir).filter("piece = 0"), "doc_id"
    )
    assert rows_equal_unordered([doc_id for (doc_id,) in first_chunks], clean_ids)


def test_near_dedup_does_not_broadcast_corpus_keys(spark, shop_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    docs = materialize(
        create_documents_df(
            spark,
            [(doc_id, generate_text(doc_id % 20, 60)) for doc_id in [*range(30), 0]],
        )
    )
    deduped_df = corpus_pipeline.keep_one_of_each_group(spark, docs, shop_dir)
    plan = get_executed_plan(deduped_df)
    assert "BroadcastExchange" not in plan
    assert plan.count("Exchange") == 2
    assert rows_equal_unordered(
        [doc_id for (doc_id,) in collect_tuples(deduped_df, "doc_id")], range(20)
    )
