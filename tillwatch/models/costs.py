"""Estimate a product's unit cost from its price and the cost ratios of other products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    inline,
    lit,
    log,
    rint,
    struct,
    when,
)

from tillwatch.functions.text import normalize_case_and_padding
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import materialize

# log(cost / price) is binned at this resolution, which bounds the size of every histogram.
_RATIO_BINS_PER_UNIT = 1000
# Shrinkage prior: a category with this many labelled rows weighs as much as the catalog median.
_PRIOR_ROWS = 0.5
# Sentinel group key for the whole catalog. It cannot collide with a trimmed category name.
_CATALOG_GROUP_KEY = " "


def estimate_costs(products: DataFrame) -> DataFrame:
    """Return priced catalog rows with ``estimated_cost_usd``: price times the typical cost ratio.

    The ratio is the category median, shrunk toward the catalog median for small categories. Both
    medians exclude all of the product's own rows and no others. A recorded cost therefore never
    leaks into its own estimate, and a large gap between the two is worth investigating.
    """
    priced_products = products.filter(col("price_usd") > 0).select(
        "product_id", "category", "price_usd", "cost_usd"
    )
    log_ratio = log(col("cost_usd").cast("double") / col("price_usd").cast("double"))
    binned = materialize(
        priced_products.withColumns(
            {
                "kind": coalesce(normalize_case_and_padding("category"), lit("")),
                "catalog": lit(_CATALOG_GROUP_KEY),
                "step": when(
                    col("cost_usd") > 0, rint(log_ratio * _RATIO_BINS_PER_UNIT)
                ),
            }
        )
    )
    exploded = binned.select(
        explode(array("kind", "catalog")).alias("kind"), "product_id", "step"
    )
    medians = materialize(_compute_leave_one_out_medians(exploded))
    catalog_medians = medians.filter(col("kind") == _CATALOG_GROUP_KEY).select(
        "product_id", col("median").alias("overall")
    )

    weight = col("others") / (col("others") + _PRIOR_ROWS)
    shrunk_median = coalesce(
        weight * col("median") + (1 - weight) * col("overall"), "overall"
    )
    estimate = col("price_usd") * exp(shrunk_median / _RATIO_BINS_PER_UNIT)
    with_category_median = join_lookup(binned, medians, ["kind", "product_id"])
    return join_lookup(
        with_category_median,
        catalog_medians,
        ["product_id"],
        hot=find_hot_keys(binned, ["product_id"]),
    ).select(*priced_products.columns, estimate.alias("estimated_cost_usd"))


def _compute_leave_one_out_medians(binned: DataFrame) -> DataFrame:
    """Per group and product, return the ``median`` bin and row count (``others``) of other products.

    Excluding n rows shifts a median by at most n ranks, so only the few bins near the middle of a
    group's histogram are candidates. Each product's median is selected from those.
    """
    count, ratio_bin = col("count"), col("step")
    bin_counts = binned.groupBy("kind", "product_id", "step").agg(
        F.count(ratio_bin).alias("count")
    )
    product_histograms = materialize(
        bin_counts.groupBy("kind", "product_id").agg(
            collect_list(when(count > 0, struct(ratio_bin, count))).alias("own_steps"),
            F.sum(count).alias("own_rows"),
        )
    )
    group_window = Window.partitionBy("kind")
    midpoint_offset = 2 * col("reached") - col("rows")
    median_candidates = (
        product_histograms.select("kind", "own_rows", inline("own_steps"))
        .groupBy("kind", "step")
        .agg(F.sum(count).alias("count"), F.max("own_rows").alias("most_own"))
        .withColumns(
            {
                "rows": F.sum(count).over(group_window),
                "most_own": F.max("most_own").over(group_window),
                "reached": F.sum(count).over(group_window.orderBy(ratio_bin)),
            }
        )
        .filter(midpoint_offset.between(-col("most_own"), col("most_own") + 2 * count))
        .groupBy("kind", "rows")
        .agg(collect_list(struct(ratio_bin, "reached")).alias("candidates"))
    )
    other_count = col("rows") - col("own_rows")

    def is_at_or_above_median(candidate: Column) -> Column:
        excluded_bins = F.filter(
            "own_steps", lambda entry: entry["step"] <= candidate["step"]
        )
        cumulative_count = aggregate(
            excluded_bins, candidate["reached"], lambda acc, entry: acc - entry["count"]
        )
        return (other_count > 0) & (2 * cumulative_count >= other_count)

    median = array_min(F.filter("candidates", is_at_or_above_median)["step"]).alias(
        "median"
    )
    return join_lookup(product_histograms, median_candidates, ["kind"], "inner").select(
        "kind", "product_id", other_count.alias("others"), median
    )
