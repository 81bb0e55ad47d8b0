"""Reports on delivery performance, open order backlog and shipping lanes."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import safe_divide, total
from commerce_mart.functions.text import normalize_label
from commerce_mart.functions.times import calendar_date, hours_between, parse_timestamp
from commerce_mart.mart.dimensions import with_customer
from commerce_mart.mart.orders import (
    APPROVED_AT_COL,
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from commerce_mart.schemas import MONTH_COLUMNS

NEVER_SHIPPED_STATUSES = ("canceled", "unavailable")


def compute_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the delay rate and mean, median and p90 delivery days per state and month.

    The percentiles are exact. They are computed from a histogram of delivery days, so no task
    has to hold all of a state's orders.
    """
    group_cols = ("customer_state", *MONTH_COLUMNS)
    days = F.col("days_to_deliver")
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        with_customer(orders, customers)
        .groupBy(*group_cols, days)
        .agg(
            F.count("*").alias("orders"),
            F.count(days).alias("delivered"),
            F.count_if("is_delayed").alias("delayed"),
        )
        .withColumn("all_delivered", F.sum("delivered").over(group_window))
        .withColumn("this_fast", F.sum("delivered").over(group_window.orderBy(days)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("this_fast") >= percent * F.col("all_delivered"), days)
        )

    return histogram.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        F.sum("delivered").alias("delivered_orders"),
        F.sum("delayed").alias("delayed_orders"),
        safe_divide(F.sum("delayed"), F.sum("delivered")).alias("delay_rate"),
        safe_divide(F.sum(days * F.col("delivered")), F.sum("delivered")).alias(
            "avg_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def compute_open_order_backlog(
    orders: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count end-of-day open and overdue orders per state, omitting days with no open orders.

    To avoid exploding each order into daily rows, it emits +1 when it opens or becomes overdue
    and -1 when it is delivered. The backlog is the running sum of these deltas.
    """
    end_exclusive = F.lit(end_date + timedelta(days=1))
    open_date = F.greatest(calendar_date(PURCHASED_AT_COL), F.lit(start_date))
    close_date = F.least(calendar_date(DELIVERED), end_exclusive)
    # If an order is never overdue, both overdue deltas fall on its close date and cancel out.
    past_due_date = F.coalesce(
        F.date_add(calendar_date(ESTIMATED_DELIVERY_COL), 1), close_date
    )
    overdue_start = F.least(F.greatest(past_due_date, open_date), close_date)

    def build_delta(day: Column, open_delta: int, overdue_delta: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(open_delta).alias("open"),
            F.lit(overdue_delta).alias("late"),
        )

    backlog_orders = orders.filter(
        ~normalize_label("order_status").isin(*NEVER_SHIPPED_STATUSES)
        & (open_date < close_date)
    )
    deltas = F.array(
        build_delta(open_date, 1, 0),
        build_delta(overdue_start, 0, 1),
        build_delta(close_date, -1, -1),
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = (
        with_customer(backlog_orders, customers)
        .select("customer_state", F.inline(deltas))
        .groupBy("customer_state", "day")
        .agg(
            F.date_sub(F.lead("day").over(state_window), 1).alias("until"),
            F.sum(F.sum("open")).over(state_window).alias("open_orders"),
            F.sum(F.sum("late")).over(state_window).alias("overdue_orders"),
        )
    )
    backlog_date = F.explode(F.sequence("day", "until")).alias("backlog_date")
    return running_totals.filter(F.col("open_orders") > 0).select(
        "customer_state", backlog_date, "open_orders", "overdue_orders"
    )


def attribute_late_deliveries(
    orders: DataFrame, raw_orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each late order's hours per fulfillment stage and the cause of its delay.

    The cause is the seller if carrier handover came after the order's latest shipping deadline,
    otherwise the carrier, or unknown if either timestamp is null. The cleaned `orders` have no
    handover time, so the latest one in `raw_orders` is used. All three join inputs have one row
    per order.
    """
    handover = F.max(parse_timestamp(F.col("order_delivered_carrier_date"))).alias(
        "handed_over_at"
    )
    deadline = F.max("shipping_limit_date").alias("shipping_deadline")
    missed_deadline = F.col("handed_over_at") > F.col("shipping_deadline")
    stages = {
        "approval_hours": (PURCHASED_AT_COL, APPROVED_AT_COL),
        "handling_hours": (APPROVED_AT_COL, "handed_over_at"),
        "transit_hours": ("handed_over_at", DELIVERED),
    }
    return (
        orders.filter("is_delayed")
        .join(raw_orders.groupBy("order_id").agg(handover), "order_id")
        .join(items.groupBy("order_id").agg(deadline), "order_id", "left")
        .select(
            "order_id",
            "delivery_delay_days",
            "shipping_deadline",
            "handed_over_at",
            F.when(missed_deadline, "seller")
            .when(~missed_deadline, "carrier")
            .otherwise("unknown")
            .alias("cause"),
            *(hours_between(*bounds).alias(name) for name, bounds in stages.items()),
        )
    )


def summarize_shipping_lanes(shipments: DataFrame) -> DataFrame:
    """Compute units and mean distance, freight and delivery days per seller and customer state."""
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("units"),
        F.count("distance_km").alias("located_units"),
        F.avg("distance_km").alias("avg_distance_km"),
        safe_divide(total("freight_value"), F.count("freight_value")).alias(
            "avg_freight"
        ),
        F.avg("days_to_deliver").alias("avg_days_to_deliver"),
    )
