"""Top-down forecasting of weekly demand per category.

Weekly demand for a single category is noisy, but the marketplace total follows a steady trend. The
forecast is that trend multiplied by the category's recent share.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import coalesce_zero, safe_divide, total
from commerce_mart.mart.dimensions import CATEGORY_COL, product_categories
from commerce_mart.mart.orders import PURCHASED_AT_COL
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import checkpoint

# Exponential decay half-lives, in weeks. The share half-life is selected by backtest: a long one
# smooths out noise, while a short one tracks growing or declining categories.
TREND_HALF_LIFE = 26
SHARE_HALF_LIVES = (52, 16, 5)
_IRLS_ITERATIONS = 20


def aggregate_weekly_units(
    orders: DataFrame, items: DataFrame, products: DataFrame, start: date
) -> DataFrame:
    """Count dated orders' units per category and `week` (0 begins at `start`, earlier is < 0)."""
    categorized_items = skew_join(items, product_categories(products), "product_id")
    week = (
        F.floor(F.datediff(PURCHASED_AT_COL, F.lit(start)) / 7)
        .cast("int")
        .alias("week")
    )
    sales = skew_join(categorized_items, orders.select("order_id", week), "order_id")
    return sales.groupBy(CATEGORY_COL, "week").agg(F.count("*").alias("units"))


def forecast_demand(weekly_units: DataFrame, start: date, weeks: int) -> DataFrame:
    """Return `weeks` weeks of forecast and actual units per category with sales before `start`."""
    weekly_units = checkpoint(weekly_units)
    history = weekly_units.filter(F.col("week") < 0)
    # Safe to collect: one row per calendar week, regardless of data volume.
    totals = dict(history.groupBy("week").agg(F.sum("units")).collect())
    intercept, slope = _fit_robust_trend(totals)
    share = _decayed_share(totals, 0, _select_half_life(history, totals, weeks))
    total_forecast = F.greatest(intercept + slope * F.col("week"), F.lit(0.0))
    return (
        history.groupBy(CATEGORY_COL)
        .agg(share.alias("share"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .join(weekly_units, [CATEGORY_COL, "week"], "left")
        .select(
            CATEGORY_COL,
            F.date_add(F.lit(start), 7 * F.col("week")).alias("week_start"),
            (F.col("share") * total_forecast).alias("forecast_units"),
            coalesce_zero("units").alias("actual_units"),
        )
    )


def _decayed_share(totals: Mapping[int, int], end_week: int, half_life: int) -> Column:
    """Build an aggregate for a category's exponentially weighted unit share before `end_week`."""
    prior_totals = {week: units for week, units in totals.items() if week < end_week}
    latest_week = max(prior_totals, default=end_week)
    weighted_total = sum(
        units * 2 ** ((week - latest_week) / half_life)
        for week, units in prior_totals.items()
    )
    weight = F.when(
        F.col("week") < end_week, F.pow(2.0, (F.col("week") - latest_week) / half_life)
    )
    return coalesce_zero(
        safe_divide(F.sum(weight * F.col("units")), F.lit(weighted_total))
    )


def _select_half_life(history: DataFrame, totals: Mapping[int, int], weeks: int) -> int:
    """Select the half-life with the lowest share error in a backtest on the last `weeks` weeks."""
    recent_total = sum(units for week, units in totals.items() if week >= -weeks)
    actual_share = safe_divide(
        total(F.when(F.col("week") >= -weeks, F.col("units"))), F.lit(recent_total)
    )
    abs_errors = {
        f"miss_{h}": F.abs(_decayed_share(totals, -weeks, h) - actual_share)
        for h in SHARE_HALF_LIVES
    }
    category_errors = history.groupBy(CATEGORY_COL).agg(
        *(error.alias(name) for name, error in abs_errors.items())
    )
    total_errors = category_errors.agg(*map(total, abs_errors)).first()
    return SHARE_HALF_LIVES[np.argmin(total_errors)]


def _fit_robust_trend(totals: Mapping[int, int]) -> tuple[float, float]:
    """Fit a linear trend to the weekly totals and return its week-0 intercept and weekly slope.

    Huber reweighting limits the influence of outliers such as sales events and incomplete weeks.
    """
    if len(totals) < 3:
        return sum(totals.values()) / max(len(totals), 1), 0.0
    weeks, units = np.array(sorted(totals.items()), dtype=float).T
    decay_weights = 2 ** ((weeks - weeks.max()) / TREND_HALF_LIFE)
    huber_weights = np.ones_like(units)
    for _ in range(_IRLS_ITERATIONS):
        slope, intercept = np.polyfit(
            weeks, units, 1, w=np.sqrt(decay_weights * huber_weights)
        )
        abs_residuals = np.abs(units - intercept - slope * weeks)
        threshold = max(2 * np.median(abs_residuals), 1.0)
        huber_weights = threshold / np.maximum(abs_residuals, threshold)
    return float(intercept), float(slope)
