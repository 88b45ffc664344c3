"""Predict whether an order will be flagged, at checkout and before its total is known."""

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    log,
    pmod,
    rint,
    when,
    xxhash64,
)

from tillwatch.functions.money import coalesce_zero
from tillwatch.functions.rules import is_invalid_discount, is_flagged
from tillwatch.functions.text import normalize_case_and_padding
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.scale.joins import join_lookup
from tillwatch.scale.lineage import materialize, materialize_with_metrics
from tillwatch.sources.store import Store

_WEIGHTS = "flag_weights"
_CUSTOMER_RECORDS = "flag_customer_records"
_CATEGORICAL_COLUMNS = ("source", "device", "payment_method")
_FEATURE_COLUMNS = (
    *(f"{column}_kind" for column in _CATEGORICAL_COLUMNS),
    "discount_band",
    "customer_excess",
)
_NUM_HASH_FEATURES = 2**13
_DISCOUNT_BIN_WIDTH = 10
_EXCESS_STEP = 0.2
_NUM_FOLDS = 5
# Smoothing prior: a pseudo-count added to each customer's actual and expected flags.
_PRIOR_FLAGS = 1.5
# The inverse variance of the prior on each weight. It shrinks rare values toward the average.
_L2_PENALTY = 4.0


@dataclass(frozen=True)
class FlagModel:
    """Logistic regression on channel, device, payment method, discount band and customer history.

    Orders with an invalid discount are flagged by rule, so they score 1 and are excluded from
    training. Categorical values use feature hashing, which needs no vocabulary and handles unseen
    values.

    Attributes:
        weights: The fitted regression model.
        customers: ``customer_excess``, the log of actual over expected flags, per ``customer_id``.
    """

    weights: LogisticRegressionModel
    customers: DataFrame

    @classmethod
    def train(
        cls, audited_orders: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
    ) -> "FlagModel":
        """Train the model in two passes over the audited orders.

        Orders with the same features and label are aggregated into one weighted example, so solver
        iterations do not scale with the number of orders. Each example's customer history is
        computed out-of-fold to prevent target leakage.
        """
        examples = audited_orders.filter(
            ~is_invalid_discount(policy).eqNullSafe(True)
        ).select(
            "customer_id",
            "discount_pct",
            *_CATEGORICAL_COLUMNS,
            is_flagged().cast("int").alias("label"),
            pmod(xxhash64("order_id"), lit(_NUM_FOLDS)).cast("int").alias("fold"),
        )
        customer_stats, totals = materialize_with_metrics(
            _compute_customer_flag_stats(examples),
            orders=F.sum("orders"),
            flags=F.sum("flags"),
        )
        # Add one synthetic example per label so the model can be fitted to any input, even empty.
        num_examples = (totals["orders"] or 0) + 2
        base_rate = ((totals["flags"] or 0) + 1) / num_examples

        out_of_fold_excess = _log_excess_flag_ratio(
            get("other_flags", "fold"), get("other_orders", "fold"), base_rate
        )
        enriched_examples = join_lookup(examples, customer_stats, ["customer_id"])
        synthetic_examples = examples.sparkSession.range(2).select(
            col("id").cast("int").alias("label")
        )
        training_df = enriched_examples.withColumn(
            "customer_excess", out_of_fold_excess
        ).unionByName(synthetic_examples, allowMissingColumns=True)
        weighted_examples = materialize(
            _add_features(training_df).groupBy(*_FEATURE_COLUMNS, "label").count()
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_L2_PENALTY / num_examples,
            standardization=False,
            tol=1e-4,
        )
        excess = _log_excess_flag_ratio(col("flags"), col("orders"), base_rate)
        return cls(
            regression.fit(_hash_features(weighted_examples)),
            customer_stats.select("customer_id", excess.alias("customer_excess")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FlagModel":
        """Load the latest model version that ``save`` wrote to ``path``."""
        store = Store(spark, path)
        customers = store.read(_CUSTOMER_RECORDS)
        weights_path = f"{store.path}/{store.marks[_WEIGHTS]}"
        return cls(
            LogisticRegressionModel.read().session(spark).load(weights_path), customers
        )

    def save(self, path: str) -> None:
        """Save a new model version atomically. Until it commits, ``load`` returns the previous one."""
        store = Store(self.customers.sparkSession, path)
        version = f"_{_WEIGHTS}/{uuid.uuid4().hex}"
        with store.commit() as commit:
            self.weights.write().session(store.spark).save(f"{store.path}/{version}")
            commit.replace(_CUSTOMER_RECORDS, self.customers)
            commit.marks[_WEIGHTS] = version

    def score(
        self, orders: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
    ) -> DataFrame:
        """Add ``score``, the probability that each order is flagged. Order amounts are not used."""
        enriched_orders = join_lookup(orders, self.customers, ["customer_id"])
        predictions = self.weights.transform(
            _hash_features(_add_features(enriched_orders))
        )
        probability = vector_to_array(col("probability"))[1]
        score = when(is_invalid_discount(policy), 1.0).otherwise(probability)
        return predictions.select(*orders.columns, score.alias("score"))


def _compute_customer_flag_stats(examples: DataFrame) -> DataFrame:
    """Count each customer's orders and flags, in total and as arrays of out-of-fold counts."""
    out_of_fold_filters = [col("fold") != fold for fold in range(_NUM_FOLDS)]
    flagged = col("label") == 1
    return examples.groupBy("customer_id").agg(
        count("*").alias("orders"),
        count_if(flagged).alias("flags"),
        array(*(count_if(condition) for condition in out_of_fold_filters)).alias(
            "other_orders"
        ),
        array(
            *(count_if(condition & flagged) for condition in out_of_fold_filters)
        ).alias("other_flags"),
    )


def _log_excess_flag_ratio(
    flag_count: Column, order_count: Column, base_rate: float
) -> Column:
    return log((flag_count + _PRIOR_FLAGS) / (order_count * base_rate + _PRIOR_FLAGS))


def _add_features(orders: DataFrame) -> DataFrame:
    discount_band = floor(col("discount_pct").cast("int") / _DISCOUNT_BIN_WIDTH).cast(
        "string"
    )
    return orders.withColumns(
        {
            **{
                f"{column}_kind": normalize_case_and_padding(column)
                for column in _CATEGORICAL_COLUMNS
            },
            "discount_band": coalesce(discount_band, lit("unknown")),
            "customer_excess": rint(coalesce_zero("customer_excess") / _EXCESS_STEP)
            * _EXCESS_STEP,
        }
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
    )
    return hasher.transform(df)
