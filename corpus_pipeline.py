"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import queries
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.language import fit_language_filters, filter_identified_languages
from tillwatch.llm.packing import tokenize_and_chunk, pack_chunks
from tillwatch.llm.personal_data import redact_personal_data
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.scale.lineage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text matches none of the languages in the ``lang`` column.

    Texts that are null, empty or contain no letters are also dropped. A null ``lang`` alone does
    not exclude a document, but if every ``lang`` is null, no language is learned and the result
    is empty.
    """
    return filter_identified_languages(docs, fit_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, exact duplicates included, keeping one lowest-id row per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and rows without PII are unchanged."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.PACKING_END_ID
    )
    return pack_chunks(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
