"""Compare sketch-based estimates and iterative algorithms with exact reference results."""

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_mart.analytics import estimates
from commerce_mart.plans import places, quality, sales
from commerce_mart.schemas import RAW_TABLES
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated, exact):
    """Assert that counts in the last column are within 5% or 2, and all other columns are equal."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_buyers_within_tolerance(spark, data_dir):
    exact_sql = """-- uses: customer_orders
        SELECT customer_state, date_trunc('month', purchase_date)::DATE AS purchase_month,
               count(*), count(DISTINCT customer_unique_id)
        FROM customer_orders
        WHERE purchase_date IS NOT NULL AND customer_unique_id || customer_state IS NOT NULL
        GROUP BY CUBE (customer_state, purchase_month)"""
    estimated = collect_sorted_rows(sales.approx_distinct_buyers(spark, data_dir))
    assert_counts_are_close(estimated, run_duckdb_query(data_dir, exact_sql))


def test_approx_column_profile_within_tolerance(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}) "
        f"FROM {table}"
        for table, columns in RAW_TABLES.items()
        for name in columns
    )
    estimated = collect_sorted_rows(quality.approx_column_profile(spark, data_dir))
    assert_counts_are_close(estimated, run_duckdb_query(data_dir, exact_sql))


def test_approx_price_quantiles_within_rank_tolerance(spark, data_dir):
    prices_sql = """-- uses: product_categories
        SELECT product_category_name, list(price::DOUBLE ORDER BY price)
        FROM raw_order_items LEFT JOIN product_categories USING (product_id)
        WHERE price IS NOT NULL GROUP BY ALL"""
    prices_by_category = dict(run_duckdb_query(data_dir, prices_sql))
    for category, count, *quantiles in collect_sorted_rows(
        sales.approx_price_quantiles(spark, data_dir)
    ):
        prices = prices_by_category.pop(category)
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            assert price in prices
            assert (
                bisect.bisect_left(prices, price) <= (probability + 0.005) * count + 1
            )
            assert (
                bisect.bisect_right(prices, price) >= (probability - 0.005) * count - 1
            )
    assert not prices_by_category


def assert_best_sellers(estimated, exact):
    estimated = {
        (entity_type, entity_id): (units, total)
        for entity_type, entity_id, units, total in estimated
    }
    for entity_type, entity_id, units, total in exact:
        if (entity_type, entity_id) in estimated:
            assert units >= 0.0008 * total
            assert estimated.pop((entity_type, entity_id)) == (
                pytest.approx(units, abs=0.0002 * total),
                total,
            )
        else:
            assert units < 0.001 * total
    assert not estimated


def test_approx_best_sellers_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT kind, id, count(*), sum(count(*)) OVER (PARTITION BY kind)
        FROM (UNPIVOT (SELECT product_id AS product, seller_id AS seller FROM raw_order_items)
              ON product, seller INTO NAME kind VALUE id)
        GROUP BY kind, id"""
    assert_best_sellers(
        collect_sorted_rows(sales.approx_best_sellers(spark, data_dir)),
        run_duckdb_query(data_dir, exact_sql),
    )


def test_best_sellers_when_cardinality_far_exceeds_sketch_capacity(spark):
    # Every fifth row belongs to a product with 1, 3, 5, ... units; all other rows have a unique product ID.
    row_id, total = F.col("id"), 2_000_000
    product_id = F.when(row_id % 5 == 0, -1 - F.floor(F.sqrt(row_id / 5))).otherwise(
        row_id
    )
    items_df = spark.range(total, numPartitions=70).select(
        product_id.cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("seller_id"),
    )
    exact_counts = (
        items_df.filter(row_id % 5 == 0).groupBy("product_id").count().collect()
    )
    best_sellers = collect_sorted_rows(
        estimates.estimate_best_sellers(items_df, 0.0005)
    )
    estimated_counts = {key: units for _, key, units, _ in best_sellers}
    assert {key for key, units in exact_counts if units >= 0.0005 * total} <= set(
        estimated_counts
    )
    assert set(estimated_counts) <= {
        key for key, units in exact_counts if units >= 0.0004 * total
    }
    assert estimated_counts == pytest.approx(
        {k: v for k, v in exact_counts if k in estimated_counts}, abs=0.0001 * total
    )


def test_hub_placement_matches_reference_k_means(spark, data_dir):
    areas = run_duckdb_query(
        data_dir,
        """-- uses: customers_resolved, located_prefixes
        SELECT zip_code_prefix, latitude, longitude, count(*)
        FROM customers_resolved JOIN located_prefixes ON zip_code_prefix = customer_zip_code_prefix
        GROUP BY ALL""",
    )
    seed_areas = sorted(areas, key=lambda area: (-area[3], area[0]))[:12]
    points = np.array(
        [complex(lat, lng) for _, lat, lng, count in areas for _ in range(count)]
    )
    centroids, clusters = [complex(lat, lng) for _, lat, lng, _ in seed_areas], []
    for _ in range(20 if centroids else 0):
        assignments = np.abs(points[:, None] - np.array(centroids)).argmin(axis=1)
        clusters = [points[assignments == index] for index in range(len(centroids))]
        centroids = [
            cluster.mean() if len(cluster) else centroid
            for centroid, cluster in zip(centroids, clusters)
        ]
    expected = [
        (hub_id, seed_area[0], float(centroid.real), float(centroid.imag), len(cluster))
        for hub_id, (seed_area, centroid, cluster) in enumerate(
            zip(seed_areas, centroids, clusters), start=1
        )
    ]
    assert_same_rows(
        collect_sorted_rows(places.delivery_hub_placement(spark, data_dir)), expected
    )


def test_geometric_medians_are_no_worse_than_coordinate_wise_medians(spark, data_dir):
    points_sql = """-- uses: postal_points
        SELECT zip_code_prefix, list([latitude, longitude]) FROM postal_points
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL"""
    points_by_prefix = dict(run_duckdb_query(data_dir, points_sql))
    for prefix, count, *median, mean_distance in collect_sorted_rows(
        places.postal_geometric_medians(spark, data_dir)
    ):
        points = np.array(points_by_prefix.pop(prefix))
        expected_distance, baseline_distance = (
            np.hypot(*(points - centre).T).mean()
            for centre in (median, np.median(points, 0))
        )
        assert (count, mean_distance) == pytest.approx((len(points), expected_distance))
        assert mean_distance <= 1.01 * baseline_distance + 1e-6
    assert not points_by_prefix
