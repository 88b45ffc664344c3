"""Market basket analysis of whether loss leaders are offset by profit on co-purchased products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    lit,
    row_number,
    sort_array,
    struct,
)

from tillwatch.functions.money import coalesce_zero, round_amount
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import materialize

MAX_PAIRED_BASKET_SIZE = 500

_ORDER, _PRODUCT = ["order_id"], ["product_id"]


def find_loss_leaders(
    items_df: DataFrame,
    products_df: DataFrame,
    max_paired_basket_size: int = MAX_PAIRED_BASKET_SIZE,
) -> DataFrame:
    """Return each loss-making product with its basket counts, companion profit and top companion.

    A companion is another product in the same basket. A line's cost is its quantity times the
    product's highest catalog cost. Lines with a null order id or a null profit are excluded.

    Args:
        max_paired_basket_size: Baskets with more products are counted without enumerating all of
            their product pairs. This affects performance only, not the result.
    """
    costs_df = products_df.groupBy(_PRODUCT).agg(F.max("cost_usd").alias("unit_cost"))
    profit = col("line_total_usd") - col("unit_cost") * col("quantity")
    basket_items_df = materialize(
        join_lookup(
            items_df.filter(col("order_id").isNotNull()), costs_df, _PRODUCT, "inner"
        )
        .filter(profit.isNotNull())
        .groupBy(*_ORDER, *_PRODUCT)
        .agg(F.sum(profit).alias("profit"))
    )
    baskets_df = basket_items_df.groupBy(_ORDER).agg(
        F.sum("profit").alias("basket_profit"), count("*").alias("size")
    )
    basket_items_df = materialize(
        join_lookup(basket_items_df, baskets_df, _ORDER, "inner")
    )
    loss_leaders_df = materialize(
        basket_items_df.groupBy(_PRODUCT)
        .agg(
            round_amount(F.sum("profit")).alias("own_profit_usd"),
            count("*").alias("basket_count"),
            count_if(col("size") == 1).alias("solo_baskets"),
            round_amount(F.sum(col("basket_profit") - col("profit"))).alias(
                "companion_profit_usd"
            ),
            (F.sum("basket_profit") > 0).alias("pays_off"),
        )
        .filter(col("own_profit_usd") < 0)
    )
    top_companion = F.min(struct((-col("shared")).alias("rank"), "companion")).alias(
        "best"
    )
    top_companions_df = (
        _find_companion_candidates(
            basket_items_df, loss_leaders_df.select(_PRODUCT), max_paired_basket_size
        )
        .groupBy(_PRODUCT)
        .agg(top_companion)
    )
    return loss_leaders_df.join(top_companions_df, _PRODUCT, "left").select(
        *loss_leaders_df.columns,
        col("best.companion").alias("top_companion_id"),
        coalesce_zero(-col("best.rank")).alias("shared_baskets"),
    )


def _find_companion_candidates(
    basket_items_df: DataFrame, loss_leaders_df: DataFrame, max_paired_basket_size: int
) -> DataFrame:
    """Return each loss leader's top ``companion`` candidates with their ``shared`` basket counts.

    Products that appear in the same set of large baskets tie unless they also share a small basket
    with the loss leader. Ties go to the smallest id, so each set needs only two representatives:
    the smallest id, and the next one in case the smallest is the loss leader itself.
    """
    is_large = col("size") > max_paired_basket_size
    small_baskets_df = basket_items_df.filter(~is_large).select(*_ORDER, *_PRODUCT)
    large_baskets_df = basket_items_df.filter(is_large).select(*_ORDER, *_PRODUCT)
    basket_sets_df = materialize(
        large_baskets_df.groupBy(_PRODUCT).agg(
            sort_array(collect_list("order_id")).alias("large")
        )
    )
    row_num = row_number().over(Window.partitionBy("large").orderBy(*_PRODUCT))
    representatives_df = basket_sets_df.withColumn("place", row_num).filter(
        col("place") <= 2
    )

    def build_pairs(
        left_df: DataFrame, right_df: DataFrame, small_basket_flag: int
    ) -> DataFrame:
        leader_items_df = join_lookup(
            left_df, loss_leaders_df, _PRODUCT, "left_semi", hot=hot_keys
        )
        companions_df = right_df.withColumnRenamed("product_id", "companion")
        return leader_items_df.join(companions_df, _ORDER).withColumn(
            "in_small", lit(small_basket_flag)
        )

    hot_keys = find_hot_keys(basket_items_df, _PRODUCT)
    pairs_df = (
        build_pairs(small_baskets_df, small_baskets_df, 1)
        .unionByName(
            build_pairs(
                large_baskets_df,
                large_baskets_df.join(representatives_df, _PRODUCT, "left_semi"),
                0,
            )
        )
        .filter(col("product_id") != col("companion"))
        .groupBy(*_PRODUCT, "companion")
        .agg(F.sum("in_small").alias("in_small"))
    )
    pairs_df = join_lookup(pairs_df, basket_sets_df, _PRODUCT, hot=hot_keys)
    pairs_df = join_lookup(
        pairs_df,
        basket_sets_df.toDF("companion", "theirs"),
        ["companion"],
        hot=hot_keys,
    )
    shared_large_count = coalesce_zero(array_size(array_intersect("large", "theirs")))
    return pairs_df.select(
        *_PRODUCT, "companion", (col("in_small") + shared_large_count).alias("shared")
    )
