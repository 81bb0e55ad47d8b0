"""Predict delivery time and late-delivery risk from features available at purchase.

Effects on delivery time are multiplicative, so the target is log-transformed. A linear regression
is fitted on distance, promised days and seller count. Its residuals are then target-encoded by
destination state and then by seller, using leave-one-out means.
"""

from datetime import date

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.numbers import as_double, coalesce_zero
from commerce_mart.functions.times import calendar_date
from commerce_mart.mart import shipments
from commerce_mart.mart.dimensions import Geocoder
from commerce_mart.mart.orders import (
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    get_dated_orders,
)
from commerce_mart.operators.joins import skew_join
from commerce_mart.sources.tables import Snapshot
from commerce_mart.workspace import checkpoint, with_runtime_stats

# Smooth each state's or seller's mean residual with this many zero-residual pseudo-observations.
PRIOR_ORDERS = 4
RIDGE_PENALTY = 1e-4


def build_order_features(snapshot: Snapshot, training_end: date) -> DataFrame:
    """Build purchase-time features for the training and holdout orders.

    `known` marks training orders, purchased and delivered before `training_end`; holdout orders
    were purchased on or after that date. Multi-seller orders use the farthest seller.
    """
    geocoder = Geocoder(snapshot.geolocation)
    is_holdout = calendar_date(PURCHASED_AT_COL) >= training_end
    orders = (
        get_dated_orders(snapshot.orders)
        .filter(present(ESTIMATED_DELIVERY_COL))
        .filter(is_holdout | (calendar_date(DELIVERED) < training_end))
        .withColumns(
            {
                "known": ~is_holdout,
                "promised_days": F.datediff(ESTIMATED_DELIVERY_COL, PURCHASED_AT_COL),
            }
        )
    )
    order_cols = (
        "known",
        "promised_days",
        "customer_state",
        "days_to_deliver",
        "is_delayed",
    )
    orders = shipments.with_destination(orders, snapshot.customers, geocoder)
    orders = checkpoint(orders.select("order_id", "destination", *order_cols))

    sales = snapshot.items.select("order_id", "seller_id").distinct()
    farthest_seller = F.max(F.struct("distance_km", "seller_id"))
    routes = (
        shipments.build_shipments(
            shipments.with_origin(sales, snapshot.sellers, geocoder), orders
        )
        .groupBy("order_id")
        .agg(F.count("*").alias("sellers"), farthest_seller.alias("far"))
    )
    return orders.join(routes, "order_id", "left").select(
        "order_id", *order_cols, "sellers", "far.*"
    )


def predict_delivery_days(features: DataFrame) -> DataFrame:
    """Return predicted and actual days for each holdout order from `build_order_features`."""
    predicted_days = F.greatest(F.expm1("expected"), F.lit(0.0)).alias("predicted_days")
    holdout = _with_expected_log_days(features).filter(~F.col("known"))
    return holdout.select("order_id", predicted_days, "days_to_deliver")


def predict_late_risk(features: DataFrame) -> DataFrame:
    """Return late_probability and the outcome for each holdout order from `build_order_features`.

    A logistic regression maps the slack between promised and expected log days to a probability.
    """
    slack = (_clipped_log1p("promised_days") - F.col("expected")).alias("room")
    outcome_cols = ("order_id", "known", "days_to_deliver", "is_delayed")
    orders = checkpoint(_with_expected_log_days(features).select(*outcome_cols, slack))
    training = orders.filter("known")
    holdout = orders.filter(~F.col("known"))
    num_examples, num_late = training.agg(
        F.count("*"), F.count_if("is_delayed")
    ).first()
    if 0 < num_late < num_examples:
        estimator = LogisticRegression(regParam=RIDGE_PENALTY)
        probability = 1 / (
            1
            + F.exp(
                -_fit_linear_model(estimator, training, [F.col("room")], "is_delayed")
            )
        )
    else:
        probability = F.lit((num_late + 1) / (num_examples + 2))
    outcome = F.when(F.isnotnull("days_to_deliver"), F.col("is_delayed"))
    return holdout.select(
        "order_id", probability.alias("late_probability"), outcome.alias("was_delayed")
    )


def _clipped_log1p(col_name: str) -> Column:
    return F.log1p(F.greatest(col_name, F.lit(0)))


def _fit_linear_model(
    estimator: Predictor,
    training: DataFrame,
    feature_cols: list[Column],
    label_col: str,
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression.

    This avoids shipping the model object to tasks: Spark 4.1 fails to serialise it once the
    session has observed a query.
    """
    features = array_to_vector(F.array(*feature_cols)).alias("features")
    model = estimator.fit(
        training.select(features, as_double(label_col).alias("label"))
    )
    return model.intercept + sum(
        x * float(w) for x, w in zip(feature_cols, model.coefficients.toArray())
    )


def _with_expected_log_days(features: DataFrame) -> DataFrame:
    """Add predicted log days as `expected`. Only training orders get a label, to avoid leakage."""
    scaled_distance = coalesce_zero("distance_km") / 1000
    distance_missing = F.isnull("distance_km").cast("double")
    log_promised_days = _clipped_log1p("promised_days")
    distance_features = [
        scaled_distance,
        F.sqrt(scaled_distance),
        distance_missing,
        distance_missing * log_promised_days,
    ]
    label = F.when(F.col("known"), _clipped_log1p("days_to_deliver"))
    orders = checkpoint(features.withColumn("label", label))
    training = orders.filter("known")
    if training.isEmpty():
        return orders.withColumn("expected", log_promised_days)

    estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    base_prediction = _fit_linear_model(
        estimator,
        training,
        [*distance_features, log_promised_days, _clipped_log1p("sellers")],
        "label",
    )
    orders = orders.withColumn("expected", base_prediction)
    return _add_mean_residual(_add_mean_residual(orders, "customer_state"), "seller_id")


def _add_mean_residual(orders: DataFrame, key: str) -> DataFrame:
    """Add the smoothed mean residual per `key` to `expected`, leave-one-out for training orders."""
    residual = F.col("label") - F.col("expected")
    residual_stats = orders.groupBy(key).agg(
        F.sum(residual).alias("errors"), F.count(residual).alias("cases")
    )
    loo_sum = coalesce_zero(F.col("errors") - coalesce_zero(residual))
    loo_count = coalesce_zero(F.col("cases") - F.col("known").cast("int"))
    return (
        skew_join(orders, with_runtime_stats(residual_stats), key, "left")
        .withColumn(
            "expected", F.col("expected") + loo_sum / (loo_count + PRIOR_ORDERS)
        )
        .drop("errors", "cases")
    )
