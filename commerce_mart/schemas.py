"""Column names and types of the raw and curated tables, in schema order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MONEY_TYPE = "decimal(18,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

RAW_TABLES: Mapping[str, Columns] = {
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIMESTAMP_TYPE,
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
    "raw_order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
    "raw_order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": TIMESTAMP_TYPE,
        "review_answer_timestamp": TIMESTAMP_TYPE,
    },
    "raw_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
        "product_photos_qty": "int",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
}

# The eight snapshot tables plus the supplementary input feeds.
INPUT_TABLES: Mapping[str, Columns] = {
    **RAW_TABLES,
    "raw_order_updates": {**RAW_TABLES["raw_orders"], "exported_at": TIMESTAMP_TYPE},
    "model_replies": {
        "call_id": "bigint",
        "review_id": "string",
        "called_at": TIMESTAMP_TYPE,
        "http_status": "int",
        "body": "string",
    },
    "dataset_archives": {
        "archive_id": "bigint",
        "received_at": TIMESTAMP_TYPE,
        "content": "binary",
    },
}

MONTH_COLUMNS: Columns = {"year": "int", "month": "int"}
COORDINATE_COLUMNS: Columns = {"latitude": "double", "longitude": "double"}

_ORDER_LIFECYCLE_COLUMNS: Columns = {
    "order_status": "string",
    "order_purchase_timestamp": TIMESTAMP_TYPE,
    "order_approved_at": TIMESTAMP_TYPE,
    "order_delivered_customer_date": TIMESTAMP_TYPE,
    "order_estimated_delivery_date": TIMESTAMP_TYPE,
    "days_to_deliver": "int",
    "delivery_delay_days": "int",
    "is_delayed": "boolean",
}

CLEAN_ORDER_COLUMNS: Columns = {
    "order_id": "string",
    "customer_id": "string",
    **_ORDER_LIFECYCLE_COLUMNS,
}
CURRENT_ORDER_COLUMNS: Columns = {**CLEAN_ORDER_COLUMNS, "exported_at": TIMESTAMP_TYPE}

CURATED_TABLES: Mapping[str, Columns] = {
    "fact_orders": {
        "order_id": "string",
        **RAW_TABLES["raw_customers"],
        **_ORDER_LIFECYCLE_COLUMNS,
        "total_items": "bigint",
        "total_price": "double",
        "total_freight": "double",
        "total_order_value": "double",
        "total_payment": "double",
        "payment_count": "bigint",
        "max_installments": "int",
        **MONTH_COLUMNS,
    },
    "fact_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "ai_sentiment": "string",
        "ai_sentiment_score": "double",
        "ai_topics": "string",
    },
    "dim_customers": {**RAW_TABLES["raw_customers"], **COORDINATE_COLUMNS},
    "dim_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "dim_sellers": {**RAW_TABLES["raw_sellers"], **COORDINATE_COLUMNS},
}


def to_ddl(columns: Columns) -> str:
    """Return `columns` as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
