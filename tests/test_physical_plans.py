"""Test the physical plan properties that jobs need in order to scale to much larger inputs."""

import re

import pytest
from pyspark.sql import functions as F

from commerce_mart.mart import dimensions, orders, reviews
from commerce_mart.operators.joins import skew_join
from commerce_mart.plans import curated, quality, sales, scoring, service, sql
from commerce_mart.sources import csv_files
from commerce_mart.sources.tables import read_snapshot
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    count_shuffle_write_records,
    collect_sorted_rows,
    settings,
    write_tables,
)


def get_shuffle_keys(df) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", get_query_plan(df)))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job",
    [
        curated.orders_clean,
        curated.customers_resolved,
        quality.payment_reconciliation,
        sales.monthly_revenue,
        sales.revenue_by_place,
        sales.daily_revenue_trend,
        sales.cohort_retention,
        sales.product_families,
        scoring.model_requests,
        scoring.model_reply_parsing,
        service.open_order_backlog,
        service.seller_rating_at_purchase,
        service.shipping_lanes,
        service.topic_sentiment_by_category,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, sample_dir, job):
    plan = get_query_plan(job(spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_order_fact_shuffles_orders_twice_and_other_inputs_once(spark, sample_dir):
    snapshot = read_snapshot(spark, sample_dir)
    cleaned_df = orders.clean_orders(snapshot.orders)
    fact_df = orders.build_order_fact(
        cleaned_df, snapshot.customers, snapshot.items, snapshot.payments
    )
    assert get_shuffle_keys(fact_df) == ["customer_id"] * 2 + ["order_id"] * 3
    plan = get_query_plan(fact_df, "formatted")
    assert "Broadcast" not in plan
    assert (
        "struct<order_id:string,price:decimal(18,2),freight_value:decimal(18,2)>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(order_status)]" in plan


@pytest.mark.usefixtures("as_on_a_cluster")
def test_product_pairing_limits_shuffle_volume_for_small_orders(spark, tmp_path):
    base_rows = [
        (f"o{n}", f"p{(n + offset) % 50}") for n in range(2_000) for offset in (0, 1)
    ]
    edge_case_rows = [
        (None, "p1"),
        (None, "p2"),
        ("o1", None),
        ("no product", None),
        ("alone", "p1"),
    ]
    empty_id_rows = [("", ""), ("", "p1"), ("o1", "")]
    rows = base_rows + 2 * (edge_case_rows + empty_id_rows) + base_rows[:9]
    items = [
        {"order_id": order_id, "product_id": product_id}
        for order_id, product_id in rows
    ]
    data_dir = write_tables(tmp_path, raw_order_items=items)

    def compute_and_check_pairs():
        pairs_df = sales.products_bought_together(spark, data_dir)
        assert_matches_sql(
            pairs_df, sql.load_statement("products_bought_together"), data_dir
        )

    assert count_shuffle_write_records(spark, compute_and_check_pairs) < 6 * len(
        base_rows
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_single_product_orders_are_shuffled_only_three_times(
    spark, tmp_path, threshold
):
    single_product_rows = [(f"o{n}", f"p{n % 10}") for n in range(4_000)]
    multi_product_rows = [
        (f"of {size}", f"p{n}") for size in (2, 3, 8, 9) for n in range(size)
    ]
    rows = single_product_rows + 2 * [
        *multi_product_rows,
        (None, "p1"),
        ("of 8", None),
        ("", ""),
    ]
    items = [
        {"order_id": order_id, "product_id": product_id}
        for order_id, product_id in rows
    ]
    data_dir = write_tables(tmp_path, raw_order_items=items)

    def compute_and_check_pairs():
        pairs_df = sales.products_bought_together(spark, data_dir)
        assert_matches_sql(
            pairs_df, sql.load_statement("products_bought_together"), data_dir
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert count_shuffle_write_records(spark, compute_and_check_pairs) < 3.5 * len(
            single_product_rows
        )


def test_scoring_avoids_shuffle_and_tokenizes_each_message_once(spark, sample_dir):
    plan = get_query_plan(
        reviews.score_with_lexicon(read_snapshot(spark, sample_dir).reviews)
    )
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_csv_records_are_shuffled_only_if_headers_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "sellers_dataset.csv").write_text("seller_state,seller_id\nVX,s1\n")
    folder = csv_files.CsvFolder.listed(spark, str(tmp_path))
    assert get_shuffle_keys(folder.typed("raw_sellers")) == []

    monkeypatch.setattr(csv_files, "BROADCAST_HEADER_BYTES", 10)
    sellers_df = folder.typed("raw_sellers")
    assert "Broadcast" not in get_query_plan(sellers_df)
    assert collect_sorted_rows(sellers_df, "seller_id", "seller_state") == [
        ("s1", "VX")
    ]


def test_month_filter_prunes_partitions(spark, odd_dir):
    june_df = curated.fact_orders(spark, odd_dir).filter("year = 2024 and month = 6")
    plan = get_query_plan(june_df, "formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2024.*month#\d+ = 6", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_query_plan(sales.top_products_per_category(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(("threshold", "broadcast"), [("30k", True), ("1k", False)])
def test_centroids_are_broadcast_only_within_threshold(
    spark, sample_dir, threshold, broadcast
):
    snapshot = read_snapshot(spark, sample_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        geocoded_df = dimensions.build_customer_dimension(
            snapshot.customers, dimensions.Geocoder(snapshot.geolocation)
        )
        assert ("BroadcastHashJoin" in get_query_plan(geocoded_df)) == broadcast


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_aqe_splits_hot_key_in_skew_join_but_not_plain_join(spark, how):
    id_col = F.col("id")
    skewed_key = F.greatest(id_col, F.lit(38_000))
    fact_df = spark.range(40_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = (
        spark.range(40_000).groupBy(id_col.alias("key")).agg(F.max("id").alias("value"))
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def has_skew_split(joined_df) -> bool:
        aggregated_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
        aggregated_df.collect()
        return "skew=true" in get_query_plan(aggregated_df)

    with settings(spark, small_partition_conf):
        assert has_skew_split(skew_join(fact_df, lookup_df, "key", how))
        assert not has_skew_split(fact_df.join(lookup_df, "key", how))
