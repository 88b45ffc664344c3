"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillwatch.llm.capture_index import index_captures
from tillwatch.llm.decontamination import flag_contaminated
from tillwatch.llm.identifiers import RULE_KINDS
from tillwatch.llm.language import fit_language_filters, identify_languages
from tillwatch.llm.packing import tokenize_and_chunk, pack_chunks
from tillwatch.llm.paragraph_dedup import with_duplicate_spans
from tillwatch.llm.personal_data import with_personal_data
from tillwatch.llm.quality_model import fit_quality_model, score_quality
from tillwatch.llm.quality_rules import evaluate_quality
from tillwatch.llm.simhash import simhash_groups
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.warc import read_archives, write_archives
from tillwatch.sources.files import ScratchFolder, literal

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2
GOOD_QUALITY_SCORE = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(literal(f"{data_dir}/{name}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return true for the 25% of ids that are held out from training, and for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the four rules' matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each document passes the base rules and is an inlier for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans to remove from each document because they duplicate an earlier passage.

    ``class_id`` is the smallest id among the documents where its duplicated passages first occur,
    or the document's own id if it has no duplicates.
    """
    removed_chars = aggregate(
        "removed", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return with_duplicate_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        coalesce(array_min("repeats_from"), "doc_id").alias("class_id"),
        (size("repeats_from") > 0).alias("has_repeats"),
        removed_chars.alias("removed_chars"),
        "removed",
        "repeats_from",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items and positions."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_matches = size("matches").cast("long").alias("n_matches")
    return flag_contaminated(docs, benchmark_df).select(
        "doc_id", "contaminated", n_matches, "matches"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and index the captures by URL and time."""
    output = output or ScratchFolder(spark, "archives").path
    write_archives(read_corpus_table(spark, data_dir, "pages"), output)
    return index_captures(read_archives(spark, output)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_number"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a model fitted on the training split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.filter(~is_held_out()))
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return their positions."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, PACKING_END_ID
    )
    return pack_chunks(chunks_df.drop("ids"), SEQUENCE_TOKENS)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, read them back, and return their checksums."""
    output = output or ScratchFolder(spark, "tokens").path
    tokenizer_path = get_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir), output, tokenizer_path, STORAGE_END_ID
    )
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
