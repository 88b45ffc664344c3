"""Filter out documents whose text statistics are outliers for their language and source.

Each text is mapped to a feature vector of log-transformed sizes and arcsine-transformed ratios. The
distribution for each language and source is fitted with a minimum covariance determinant (MCD)
estimate, which is robust to outliers, unlike a plain mean and covariance. A text is rejected if its
Mahalanobis distance from that estimate exceeds a chi-square threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, rint, sqrt, struct, when

from tillwatch.llm.batches import map_texts, struct_array
from tillwatch.llm.documents import DOCUMENT_KEY, document_key, exclude_documents
from tillwatch.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from tillwatch.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from tillwatch.scale.joins import join_lookup
from tillwatch.scale.lineage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each statistic and its minimum standard deviation, however uniform a group's texts are. Without
# this floor, a single symbol would make a text an outlier in a group where most texts have none.
_STATISTIC_SCALES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_distinct_words / n_words))": 0.08,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_dup_lines / n_lines))": 0.25,
    "asin(sqrt(n_symbols / word_chars))": 0.035,
    "asin(sqrt(n_upper / word_chars))": 0.06,
    "asin(sqrt((n_digits + n_stops + n_other) / word_chars))": 0.08,
}
_QUANTIZATION_STEPS = 16


def evaluate_quality(
    docs: DataFrame,
    *,
    support: float = 0.6,
    tail: float = 1e-4,
    min_group_rows: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, ``DOCUMENT_KEY``, text statistics and quality check results.

    ``base_failed`` flags texts with fewer than 20 words, including null and empty ones, and texts
    with over 30% of their words in repeated windows. These rows have ``kept`` set to false and a
    null ``distance``, and are excluded from the fit. All other rows are used, including duplicates.
    A null ``lang`` or ``source`` is treated as a regular grouping value.

    Args:
        support: Fraction of each group assumed to be inliers.
        tail: Fraction of normally distributed vectors that would be rejected.
        min_group_rows: Sources with fewer rows than this in a language are pooled into one group.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = map_texts(
        docs.sparkSession,
        lambda texts: struct_array(compute_text_statistics(texts)),
        schema,
    )
    group_cols = [col(name).cast("string").alias(name) for name in ("lang", "source")]
    group = struct(*group_cols, lit(False).alias("pooled")).alias("group")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    stats_df = materialize(
        docs.select(document_key(), group, counts.alias("counts"))
        .select(DOCUMENT_KEY, "group", "counts.*")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("point", when(~col("base_failed"), _quantized_features()))
    )
    grouped_df = materialize(_merge_small_groups(stats_df, min_group_rows))
    valid_df = grouped_df.filter(~col("base_failed")).select("group", "point")
    estimates_df = fit_robust_covariance(
        valid_df, len(_STATISTIC_SCALES), support, ridge=_QUANTIZATION_STEPS**2
    )

    threshold = chi_square_quantile(1 - tail, len(_STATISTIC_SCALES)) ** 0.5
    distance = sqrt(squared_mahalanobis_distance(len(_STATISTIC_SCALES))).alias(
        "distance"
    )
    return (
        join_lookup(grouped_df, estimates_df, ["group"])
        .select(
            f"{DOCUMENT_KEY}.doc_id",
            DOCUMENT_KEY,
            *COUNT_COLUMNS,
            "base_failed",
            distance,
        )
        .withColumn("kept", ~col("base_failed") & (col("distance") <= threshold))
    )


def drop_low_quality(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``."""
    return exclude_documents(
        docs, evaluate_quality(docs, **kwargs).filter(~col("kept"))
    )


def _quantized_features() -> Column:
    scaled = (
        F.expr(expr) * (_QUANTIZATION_STEPS / scale)
        for expr, scale in _STATISTIC_SCALES.items()
    )
    return array(*map(rint, scaled))


def _merge_small_groups(stats_df: DataFrame, min_rows: int) -> DataFrame:
    group_sizes_df = stats_df.filter(~col("base_failed")).groupBy("group").count()
    null_source = lit(None).cast("string")
    pooled_group = (
        col("group").withField("source", null_source).withField("pooled", lit(True))
    )
    group = when(col("count") >= min_rows, col("group")).otherwise(pooled_group)
    return (
        join_lookup(stats_df, group_sizes_df, ["group"])
        .withColumn("group", group)
        .drop("count")
    )
