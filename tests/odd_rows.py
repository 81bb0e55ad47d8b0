"""Small synthetic input tables in which nearly every row is an edge case.

Keys have low cardinality, producing duplicates, conflicting records and orphaned foreign keys.
They are also skewed: one value per key accounts for about a third of the rows. Every nullable
column contains some nulls.
"""

import json
import random
import unicodedata
from datetime import datetime, timedelta

INVALID_TIMESTAMPS = [
    "",
    "n/d",
    "2024",
    "10:30:00",
    "17/05/2024 14:20",
    "2023-02-30 00:00:00",
    "0000-01-01 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01 10:00:00+02:00",
    "2024-01-01\n",
]
# Timestamps around a daylight-saving gap or far outside the usual date range.
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 01:59:59",
    "2024-03-10 02:30:00",
    "1999-12-31 23:59:59",
    "2031-01-01",
]
STATUSES = [
    "delivered",
    "delivered",
    " DELIVERED ",
    "shipped",
    "Canceled",
    "unavailable",
    "",
]
PREFIXES = [
    "01310",
    "1310",
    "01311",
    "20000",
    "20001",
    "55555",
    "01310-100",
    "",
    "7",
    "99999",
]
CITIES = ["são paulo", " SÃO PAULO", "sao paulo", "maçã", "", "ﬁm", "😀"]
STATES = ["VX", "VX", "vx", "TN", ""]
CATEGORIES = ["casa", "Casa", "pesca", "som", "água", ""]
AMOUNTS = [
    "0.00",
    "0.01",
    "0.02",
    "0.10",
    "0.20",
    "19.90",
    "19.90",
    "-19.90",
    "123456789.99",
]
MESSAGES = [
    "",
    "bom",
    " " + "x" * 20 + "  ",
    "x" * 21,
    "\t" * 21,
    "  produto bom demais! ",
    "\tproduto bom demais!!\n",
    "😀" * 11,
    "Produto ÓTIMO, entrega no prazo, bom preço. Boa qualidade!",
    'ruim,ruim\r\nruim "bom" \\ atendimento péssimo',
    "Embalagem boa, mas veio com defeito. 100%s",
    "bombom bom2 _ruim_ 𝐚bom bom𝐚 😀bom entregas prazo",
    unicodedata.normalize("NFD", "ótimo preço, péssimo atendimento"),
    "palavra 😀 " * 70 + "entrega horrível",
]
MODEL_REPLIES = [
    '{"sentiment": "positive", "score": 0.75, "topics": ["entrega", null, "entrega"]}',
    '```json\n{\n "sentiment": "Misto",\n "score": 1,\n "topics": []\n}\n```',
    '{"outer": {"sentiment": "negative", "score": "0.5", "topics": "entrega"}}',
    '{"sentiment": "neutral", "score": true, "topics": [null], "extra": 1} ou {"score": 2}',
    '{"sentiment": null, "score": 1e-2, "topics": ["preço", 5]}',
    '{"sentiment": "positive", "topics": [\'cor\']}',
    'No formato {pedido}: {"sentiment": "positive"}',
    '{"sentiment": "positive", "sco',
    "sem objeto",
    "[]",
    "",
]
MALFORMED_RESPONSE_BODIES = [
    "",
    "null",
    '{"message": "slow down"}',
    '{"content": []}',
    '{"content": [{"text": 5}]}',
    '{"content": [{"text": {"sentiment": "positive"}}]}',
    '{"content": [{"text": "{}"}], "usage": {"inp',
    '{"content": [{"text": "{}"}]} trailing',
    '[{"content": [{"text": "{}"}]}]',
]


class _RandomDataGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str:
        return (
            f"{prefix}0"
            if self.random() < 1 / 3
            else f"{prefix}{self.randrange(cardinality)}"
        )

    def time(self) -> datetime:
        """Return a random mid-2024 timestamp at 12-hour granularity so that ties are common."""
        return datetime(2024, 5, 25) + timedelta(hours=12 * self.randrange(140))

    def time_text(self) -> str:
        timestamp = self.time()
        random_value = self.random()
        if random_value < 0.15:
            return self.choice(
                INVALID_TIMESTAMPS if random_value < 0.1 else EDGE_CASE_TIMESTAMPS
            )
        return self.choice(
            [
                str(timestamp),
                f"  {timestamp} ",
                timestamp.isoformat(),
                str(timestamp.date()),
            ]
        )

    def rows(
        self, num_rows: int, row_factory, never_null=(), repeats=True
    ) -> list[dict]:
        rows = [
            {
                column: value
                for column, value in row_factory().items()
                if column in never_null or self.random() > 0.06
            }
            for _ in range(num_rows)
        ]
        rows += self.sample(rows, num_rows // 8) if repeats else []
        self.shuffle(rows)
        return rows


def tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)

    def make_order(cardinality=150):
        return {
            "order_id": rng.key("o", cardinality),
            "customer_id": rng.key("c", 70),
            "order_status": rng.choice(STATUSES),
            "order_purchase_timestamp": rng.time_text(),
            "order_approved_at": rng.time_text(),
            "order_delivered_carrier_date": rng.time_text(),
            "order_delivered_customer_date": rng.time_text(),
            "order_estimated_delivery_date": rng.time_text(),
        }

    def make_order_update():
        return {
            **make_order(cardinality=180),
            "exported_at": datetime(2025, 1, rng.randint(2, 4), 2),
        }

    def make_address(column_prefix):
        return {
            f"{column_prefix}_zip_code_prefix": rng.choice(PREFIXES),
            f"{column_prefix}_city": rng.choice(CITIES),
            f"{column_prefix}_state": rng.choice(STATES),
        }

    def make_customer():
        ids = {"customer_id": rng.key("c", 60), "customer_unique_id": rng.key("u", 25)}
        return {**ids, **make_address("customer")}

    def make_seller():
        return {"seller_id": rng.key("s", 12), **make_address("seller")}

    def make_order_item():
        return {
            "order_id": rng.key("o", 160),
            "order_item_id": rng.randint(1, 3),
            "product_id": rng.key("p", 60),
            "seller_id": rng.key("s", 14),
            "shipping_limit_date": rng.time(),
            "price": rng.choice(AMOUNTS),
            "freight_value": rng.choice(AMOUNTS[:-1]),
        }

    def make_payment():
        return {
            "order_id": rng.key("o", 160),
            "payment_sequential": rng.randint(1, 2),
            "payment_type": rng.choice(["voucher", " Voucher ", "credit_card", ""]),
            "payment_installments": rng.randrange(4),
            "payment_value": rng.choice(AMOUNTS),
        }

    def make_review():
        return {
            "review_id": rng.key("r", 90),
            "order_id": rng.key("o", 160),
            "review_score": rng.choice([0, 1, 1, 2, 3, 4, 5, 10]),
            "review_comment_title": rng.choice(["", "título"]),
            "review_comment_message": rng.choice(MESSAGES),
            "review_creation_date": rng.time(),
            "review_answer_timestamp": rng.time(),
        }

    def make_product():
        return {
            "product_id": rng.key("p", 50),
            "product_category_name": rng.choice(CATEGORIES),
            "product_weight_g": rng.choice([0, 100, 2500]),
            "product_length_cm": 10,
            "product_height_cm": 0,
            "product_width_cm": 10,
            "product_photos_qty": rng.randint(1, 2),
        }

    def make_geolocation():
        zip_prefix = rng.choice(PREFIXES[:-1])
        latitude = rng.gauss(-23 + PREFIXES.index(zip_prefix) / 5, 0.02)
        longitude = rng.gauss(-46, 0.02)
        if zip_prefix in ("20000", "55555") and rng.random() < 0.3:
            latitude, longitude = rng.choice([(0.0, 0.0), (-0.0, 180.0), (95.0, -46.0)])
        if zip_prefix == "7" and rng.random() < 0.3:
            latitude = float("nan")
        coordinates = {"geolocation_lat": latitude, "geolocation_lng": longitude}
        return {
            **make_address("geolocation"),
            "geolocation_zip_code_prefix": zip_prefix,
            **coordinates,
        }

    def make_model_reply():
        valid_body = json.dumps({"content": [{"text": rng.choice(MODEL_REPLIES)}, 7]})
        return {
            "call_id": rng.getrandbits(60),
            "review_id": rng.key("r", 100),
            "called_at": datetime(2025, 1, 1, 2, rng.randrange(3)),
            "http_status": rng.choice([200] * 6 + [429]),
            "body": (
                valid_body
                if rng.random() < 0.7
                else rng.choice(MALFORMED_RESPONSE_BODIES)
            ),
        }

    return {
        "raw_orders": rng.rows(300, make_order),
        "raw_order_updates": rng.rows(
            90, make_order_update, never_null=["exported_at"]
        ),
        "raw_customers": rng.rows(150, make_customer),
        "raw_sellers": rng.rows(24, make_seller),
        "raw_order_items": rng.rows(500, make_order_item),
        "raw_order_payments": rng.rows(300, make_payment),
        "raw_order_reviews": rng.rows(400, make_review),
        "raw_products": rng.rows(120, make_product),
        "raw_geolocation": rng.rows(300, make_geolocation),
        "model_replies": rng.rows(
            300, make_model_reply, never_null=["call_id", "called_at"], repeats=False
        ),
    }
