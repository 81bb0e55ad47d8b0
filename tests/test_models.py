"""Check that models outperform a naive baseline on held-out data without target leakage."""

import random
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from commerce_mart.learning import delivery, demand, recommendations
from commerce_mart.learning.freight import fit_freight_tariff
from commerce_mart.learning.segments import RFM_COLUMNS, segment_buyers
from commerce_mart.learning.sentiment import predict_sentiment
from commerce_mart.learning.topics import discover_topics
from commerce_mart.mart.orders import (
    APPROVED_AT_COL,
    DELIVERED,
    PURCHASED_AT_COL,
    get_dated_orders,
)
from commerce_mart.mart.reviews import MESSAGE_COL
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.plans import curated, models, sql
from commerce_mart.plans.defaults import TRAINING_END
from commerce_mart.sources.tables import Snapshot, read_snapshot
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_duckdb_query,
    collect_sorted_rows,
)

WEEKLY_UNITS_SCHEMA = "product_category_name string, week int, units bigint"
UPCOMING_ORDERS_SQL = """-- uses: customer_orders
    SELECT order_id, days_to_deliver, if(days_to_deliver IS NULL, NULL, is_delayed)
    FROM customer_orders
    WHERE purchase_date >= '2024-07-01' AND order_estimated_delivery_date IS NOT NULL"""
PURCHASES_SQL = """-- uses: customer_orders
    SELECT DISTINCT customer_unique_id, product_id, purchase_date < '2024-07-01' AS earlier
    FROM customer_orders JOIN raw_order_items USING (order_id)
    WHERE customer_unique_id || product_id || earlier IS NOT NULL"""


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


@pytest.fixture(scope="module", autouse=True)
def after_a_counted_write(spark, empty_dir):
    """Run an observed write first, after which Spark 4.1 cannot serialize some fitted models for tasks."""
    curated.fact_orders(spark, empty_dir)


@pytest.mark.parametrize(
    "job",
    [
        models.learned_review_sentiment,
        models.learned_review_topics,
        models.late_delivery_risk,
        models.delivery_days_forecast,
        models.product_recommendations,
        models.category_demand_forecast,
        models.customer_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_sentiment_ranks_holdout_reviews_using_only_message_text(spark, sample_dir):
    scored_df = models.learned_review_sentiment(spark, sample_dir)
    labeled_pdf = scored_df.where("review_score in (1, 2, 4, 5)").toPandas()
    assert (
        compute_roc_auc(labeled_pdf.positive_probability, labeled_pdf.review_score > 3)
        >= 0.9
    )

    is_holdout = F.col("review_creation_date").cast("date") >= TRAINING_END
    perturbed_df = read_snapshot(spark, sample_dir).reviews.withColumns(
        {
            "review_score": F.when(is_holdout, 1).otherwise(F.col("review_score")),
            MESSAGE_COL: F.when(is_holdout, F.upper(MESSAGE_COL)).otherwise(
                F.col(MESSAGE_COL)
            ),
        }
    )
    columns = ("review_id", "order_id", "positive_probability", "ai_sentiment")
    rescored_df = predict_sentiment(perturbed_df, TRAINING_END)
    assert_same_rows(
        collect_sorted_rows(rescored_df, *columns),
        collect_sorted_rows(scored_df, *columns),
    )


def test_sentiment_probability_is_half_with_single_class_training_data(spark):
    days = ["2024-01-01", "2024-07-01", None]
    rows = [
        {MESSAGE_COL: "x" * 21, "review_score": 5, "review_creation_date": day}
        for day in days
    ]
    scored_df = predict_sentiment(
        create_input_df(spark, "raw_order_reviews", rows), TRAINING_END
    )
    assert collect_sorted_rows(scored_df, "positive_probability", "ai_sentiment") == [
        (0.5, "positive")
    ]


def test_topic_model_recovers_synthetic_topics(spark):
    # Generate synthetic reviews from four topic vocabularies.
    vocabularies = [
        "bateria carga tomada carregador energia".split(),
        "tamanho apertado largo medida manga".split(),
        "montagem parafuso manual chave encaixe".split(),
        "cheiro perfume aroma odor fragrancia".split(),
    ]
    rng = random.Random(0)
    expected_topics = {
        f"r{n}": set(rng.sample(range(4), rng.randint(1, 3))) for n in range(300)
    }
    messages = {
        review_id: " ".join(
            f"O {' e a '.join(rng.sample(vocabularies[topic_id], 4))}."
            for topic_id in topic_ids
        )
        for review_id, topic_ids in expected_topics.items()
    }
    messages |= {"no words": "?" * 30, "short": "bateria", "none": None}
    rows = [
        {"review_id": review_id, MESSAGE_COL: text}
        for review_id, text in messages.items()
    ]

    tagged_df = discover_topics(create_input_df(spark, "raw_order_reviews", rows), 4)
    tags = dict(collect_sorted_rows(tagged_df, "review_id", "ai_topics"))
    assert [tags.pop(review_id) for review_id in ("no words", "short", "none")] == [
        "",
        None,
        None,
    ]
    topic_by_word = {
        word: topic_id for topic_id, words in enumerate(vocabularies) for word in words
    }
    actual_topics = {
        review_id: {topic_by_word[word] for word in re.findall(r"\w{3,}", labels)}
        for review_id, labels in tags.items()
    }
    assert actual_topics == expected_topics


def test_topic_model_recovers_rare_topics_in_large_vocabulary(spark):
    # Generate 20 synthetic topics with 100 random words each.
    rng = random.Random(0)
    vocabularies = [
        ["".join(rng.choices("bcdfglm", k=9)) for _ in range(100)] for _ in range(20)
    ]
    rows = [
        {"review_score": topic_id, MESSAGE_COL: " ".join(rng.sample(words, 6))}
        for topic_id, words in enumerate(vocabularies)
        for _ in range(600 if topic_id < 12 else 120)
    ]
    tagged_df = discover_topics(create_input_df(spark, "raw_order_reviews", rows), 20)
    for topic_id, label in collect_sorted_rows(tagged_df, "review_score", "ai_topics"):
        assert label and set(label.split()) <= set(vocabularies[topic_id])


def test_late_delivery_risk_ranks_holdout_orders(spark, sample_dir):
    risks_pdf = models.late_delivery_risk(spark, sample_dir).toPandas().dropna()
    assert (
        compute_roc_auc(risks_pdf.late_probability, risks_pdf.was_delayed.astype(bool))
        >= 0.75
    )
    assert risks_pdf.late_probability.mean() == pytest.approx(
        risks_pdf.was_delayed.mean(), rel=0.5
    )


def test_delivery_days_forecast_outperforms_median_baseline(spark, sample_dir):
    forecast_pdf = models.delivery_days_forecast(spark, sample_dir).toPandas().dropna()
    baseline_mae = (
        (forecast_pdf.days_to_deliver - forecast_pdf.days_to_deliver.median())
        .abs()
        .mean()
    )
    assert (
        forecast_pdf.days_to_deliver - forecast_pdf.predicted_days
    ).abs().mean() <= 0.75 * baseline_mae


def test_every_holdout_order_gets_a_prediction(spark, odd_dir):
    expected = run_duckdb_query(odd_dir, UPCOMING_ORDERS_SQL)
    predictions_df = models.delivery_days_forecast(spark, odd_dir).join(
        models.late_delivery_risk(spark, odd_dir), "order_id"
    )
    valid_df = predictions_df.where(
        "predicted_days between 0 and 1e6 and late_probability between 0 and 1"
    )
    assert_same_rows(
        collect_sorted_rows(valid_df, "order_id", "days_to_deliver", "was_delayed"),
        expected,
    )


def test_late_delivery_risk_has_no_target_leakage(spark, sample_dir):
    snapshot = read_snapshot(spark, sample_dir)
    orders_df = get_dated_orders(snapshot.orders)
    is_holdout = F.col(PURCHASED_AT_COL).cast("date") >= TRAINING_END
    outcomes = {
        "order_status": "lost",
        APPROVED_AT_COL: "2030-01-01",
        DELIVERED: "2030-01-01",
    }
    perturbed_df = orders_df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name).cast("string"))
            for name, value in outcomes.items()
        }
    )
    perturbed_snapshot = Snapshot(
        lambda name: perturbed_df if name == "raw_orders" else snapshot.table(name)
    )
    risk_dfs = (
        delivery.predict_late_risk(delivery.build_order_features(s, TRAINING_END))
        for s in (snapshot, perturbed_snapshot)
    )
    assert_same_rows(
        *(
            collect_sorted_rows(risk_df, "order_id", "late_probability")
            for risk_df in risk_dfs
        )
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_freight_tariff_matches_least_squares_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    items_sql = """-- uses: shipments
        SELECT 1, grams / 1000, distance_km, freight_value::DOUBLE
        FROM shipments
        JOIN (SELECT product_id, min(product_weight_g) AS grams FROM raw_products GROUP BY ALL)
        USING (product_id)
        WHERE grams + distance_km + freight_value IS NOT NULL"""
    samples = np.array(run_duckdb_query(data_dir, items_sql))
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        samples[:, :3], samples[:, 3]
    )
    mse = residual_sum_squares / len(samples)
    expected = (len(samples), *coefficients, mse**0.5, 1 - mse / samples[:, 3].var())
    assert tuple(models.freight_cost_model(spark, data_dir).first()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("distances", "fit"),
    [
        ([], (None,) * 5),
        ([7.0, 7.0, 7.0], (None,) * 5),
        ([0.1, 0.4, 0.7], (None,) * 5),
        ([1.0, 5.0, 2.0], (9.0, 0.0, 0.0, 0.0, None)),
    ],
)
def test_freight_tariff_handles_degenerate_inputs(spark, distances, fit):
    products = [{"product_id": str(n), "product_weight_g": 300 * n} for n in range(3)]
    shipments_df = create_literal_df(
        spark,
        [(str(n), km, 9.0) for n, km in enumerate(distances)],
        "product_id string, distance_km double, freight_value double",
    )
    tariff_df = fit_freight_tariff(
        shipments_df, create_input_df(spark, "raw_products", products)
    )
    assert collect_sorted_rows(tariff_df) == [(len(distances), *fit)]


def get_recommendations_and_purchases(spark, data_dir):
    recs_by_buyer = defaultdict(dict)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for buyer, rank, product in models.product_recommendations(
        spark, data_dir
    ).collect():
        recs_by_buyer[buyer][rank] = product
    for buyer, product, is_train in run_duckdb_query(data_dir, PURCHASES_SQL):
        (train_purchases if is_train else holdout_purchases)[buyer].add(product)
    return recs_by_buyer, train_purchases, holdout_purchases


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommends_up_to_ten_unpurchased_products_per_buyer(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_PAGE", 4)
    recs_by_buyer, train_purchases, _ = get_recommendations_and_purchases(
        spark, odd_dir
    )
    candidates = set().union(*train_purchases.values())
    assert set(recs_by_buyer) <= set(train_purchases)
    for buyer, purchased in train_purchases.items():
        recommended = set(recs_by_buyer[buyer].values())
        assert recommended <= candidates - purchased and len(recommended) == min(
            10, len(candidates - purchased)
        )
        assert sorted(recs_by_buyer[buyer]) == list(range(1, len(recommended) + 1))


def test_recommendations_outperform_popularity_baseline(spark, large_sample_dir):
    recs_by_buyer, train_purchases, holdout_purchases = (
        get_recommendations_and_purchases(spark, large_sample_dir)
    )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    returning_buyers = train_purchases.keys() & holdout_purchases.keys()
    baseline_recs = {
        b: [p for p in popular_products if p not in train_purchases[b]][:10]
        for b in returning_buyers
    }
    hits = sum(
        not holdout_purchases[b].isdisjoint(recs_by_buyer[b].values())
        for b in returning_buyers
    )
    assert hits > 1.5 * sum(
        not holdout_purchases[b].isdisjoint(baseline_recs[b]) for b in returning_buyers
    )


def test_demand_forecast_outperforms_last_week_baseline(spark, large_sample_dir):
    weekly_units_sql = """-- uses: fact_order_items
        SELECT product_category_name, date_trunc('week', order_purchase_timestamp)::DATE, count(*)
        FROM fact_order_items GROUP BY ALL"""
    units = Counter(
        {
            (category, week): n
            for category, week, n in run_duckdb_query(
                large_sample_dir, weekly_units_sql
            )
        }
    )
    rows = models.category_demand_forecast(spark, large_sample_dir).collect()

    assert len(rows) == 40 * 8
    assert all(actual == units[category, week] for category, week, _, actual in rows)
    baseline_error = sum(
        abs(units[category, date(2024, 8, 26)] - actual)
        for category, _, _, actual in rows
    )
    assert (
        sum(abs(forecast - actual) for *_, forecast, actual in rows)
        < 0.9 * baseline_error
    )


def test_demand_forecast_follows_trend_ignoring_spike_and_future_data(spark):
    history = [
        ("a", week, 900 if week == -3 else 5 - 10 * week) for week in range(-30, 0)
    ]
    weekly_units_df = create_literal_df(
        spark, [*history, ("a", 0, 5000), ("new", 0, 7)], WEEKLY_UNITS_SCHEMA
    )
    assert collect_sorted_rows(
        demand.forecast_demand(weekly_units_df, date(2024, 9, 2), weeks=2)
    ) == [
        ("a", date(2024, 9, 2), pytest.approx(5, abs=1), 5000),
        ("a", date(2024, 9, 9), 0.0, 0),
    ]


def test_demand_forecast_tracks_growing_category_share(spark):
    rising = [("rising", week, 900 + 10 * week) for week in range(-80, 0)]
    falling = [("falling", week, 1000 - units) for _, week, units in rising]
    weekly_units_df = create_literal_df(spark, rising + falling, WEEKLY_UNITS_SCHEMA)
    forecast_df = demand.forecast_demand(weekly_units_df, date(2024, 9, 2), weeks=1)
    assert (
        dict(
            collect_sorted_rows(forecast_df, "product_category_name", "forecast_units")
        )["rising"]
        > 800
    )


def test_segments_explain_most_rfm_variance(spark, sample_dir):
    segmented_df = models.customer_segments(spark, sample_dir)
    expected = [
        row[:4]
        for row in run_duckdb_query(sample_dir, sql.load_statement("customer_rfm"))
    ]
    assert_same_rows(collect_sorted_rows(segmented_df.drop("segment")), expected)

    buyers_pdf = segmented_df.toPandas()
    log_features = np.log1p(buyers_pdf[list(RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(buyers_pdf.segment).transform(
        "mean"
    )
    assert set(buyers_pdf.segment) == {1, 2, 3, 4, 5}
    assert (residuals**2).to_numpy().sum() <= 0.4 * (
        scaled_features**2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("spent", "segments"),
    [([-5.0, 0.0], [1, 1]), ([1.0, 1.0, 90.0, 90.0], [2, 2, 1, 1])],
)
def test_buyers_with_identical_features_share_a_segment(spark, spent, segments):
    buyers_df = create_literal_df(
        spark,
        [(n, 3, 1, amount) for n, amount in enumerate(spent)],
        "id int, recency_days int, frequency bigint, monetary double",
    )
    assert collect_sorted_rows(segment_buyers(buyers_df, 5), "id", "segment") == list(
        enumerate(segments)
    )
