"""Test the generic operators against brute-force implementations on skewed inputs."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commerce_mart.functions.geo import place
from commerce_mart.operators import geometric_median
from commerce_mart.operators.components import connected_components
from commerce_mart.operators.cooccurrence import (
    MAX_SMALL_BASKET_SIZE,
    find_spanning_pairs,
    find_frequent_pairs,
)
from commerce_mart.operators.frames import deduplicate_within_batches, create_literal_df
from commerce_mart.operators.joins import salted_left_join
from commerce_mart.operators.kmeans import Centroid, fit_kmeans
from commerce_mart.operators.medians import compute_exact_medians
from commerce_mart.operators.proximity import find_nearest_and_count_nearby
from commerce_mart.operators.sequences import OrderedGroups, join_totals_as_of
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def dice():
    return random.Random(7)


def test_salted_join_matches_plain_join(spark):
    keys = ["hot", "hot", "copies", "rare", "unmatched", None]
    left_df = create_literal_df(spark, zip(keys, range(6)), "key string, l int")
    matches = (
        [("hot", n) for n in range(300)]
        + [("copies", 0)] * 300
        + [("rare", None), (None, 1)]
    )
    right_df = create_literal_df(spark, matches, "key string, r int")

    salted_df = salted_left_join(left_df, right_df, "key", rows_per_salt=10)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )
    key_partitions = (
        salted_df.select("key", F.spark_partition_id()).distinct().collect()
    )
    assert Counter(key for key, _ in key_partitions)["hot"] > 1


def test_running_sum_and_lag_span_partitions(spark, dice):
    groups = ["hot"] * 4 + [None] * 4 + ["a", "b", "z"]
    data = [(dice.choice(groups), n, dice.choice([None, -2, 1, 5])) for n in range(400)]
    df = create_literal_df(spark, data, "g string, n int, v int")

    ordered = OrderedGroups.of(df, order=["n"], group="g")
    result = ordered.previous("before", F.col("v")).running_sum(
        sum=F.col("before"), nth=F.lit(1)
    )
    window = Window.partitionBy("g").orderBy("n")
    expected_df = df.withColumn("before", F.lag("v").over(window)).select(
        "*",
        F.coalesce(F.sum("before").over(window), F.lit(0)),
        F.row_number().over(window),
    )
    assert len(ordered.straddler_hashes) >= 2
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(expected_df)


def test_as_of_totals_include_only_strictly_earlier_events(spark, dice):
    queries = [(dice.choice("aaabc"), dice.randrange(8), n) for n in range(200)]
    events = [
        (dice.choice("aaabd"), dice.randrange(8), dice.randrange(5)) for _ in range(200)
    ]
    result_df = join_totals_as_of(
        create_literal_df(spark, queries, "key string, time int, id int"),
        create_literal_df(spark, events, "key string, time int, value int"),
        "key",
        "time",
        total=F.sum("value"),
    )
    expected = [
        (key, time, n, sum(value for k, t, value in events if k == key and t < time))
        for key, time, n in queries
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_medians_are_exact(spark, dice):
    groups = {
        "single": [3.5],
        "far apart": [-90.0, 90.0],
        "constant": [1.0] * 50,
        "one crowded bin": [dice.random() / 100 for _ in range(600)],
        "on bin edges": [-0.5, 0.0, 0.5, 1.0],
        **{
            f"size {n}": [dice.randrange(9) / 4 for _ in range(n)] for n in range(2, 12)
        },
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = compute_exact_medians(
        create_literal_df(spark, rows, "g string, v double"), ["g"], "v", 0.5
    )
    assert dict(medians_df.collect()) == {
        g: statistics.median(v) for g, v in groups.items()
    }


def find_min_mean_distance(points: np.ndarray) -> float:
    """Minimize the mean distance by grid refinement, which works because the objective is convex."""
    center = points.mean()
    radius = np.abs(points - points.mean()).max()
    steps = np.linspace(-1, 1, 21)
    for _ in range(40):
        grid = (center + radius * (steps[:, None] + 1j * steps)).ravel()
        costs = np.abs(grid[:, None] - points).mean(axis=1)
        center, radius = grid[costs.argmin()], radius / 2
    return costs.min()


@pytest.mark.parametrize(
    "sectors", [geometric_median._SECTORS, (1, *geometric_median._SECTORS)]
)
def test_geometric_medians_are_within_tolerance(spark, dice, monkeypatch, sectors):
    def sample_cluster(center, stddev, count):
        return [
            center + stddev * complex(dice.gauss(), dice.gauss()) for _ in range(count)
        ]

    groups = {
        "single": [1 + 2j],
        "pair": [0j, 3 + 4j],
        "identical": [-46.1 - 23.3j] * 30,
        "triangle": [0j, 1 + 0j, 1j],
        "on a point": [0j] * 5 + [1 + 0j, 1j, 5 + 5j],
        "near tie": [0j] * 251 + [10 + 10j] * 249,
        "strays": sample_cluster(-46 - 23j, 0.01, 400) + [0j] * 20 + [-23 - 46j] * 10,
        "three towns": sample_cluster(0j, 0.01, 90)
        + sample_cluster(4 + 0j, 0.01, 100)
        + sample_cluster(3j, 0.01, 110),
    }
    rows = [(name, p.real, p.imag) for name, points in groups.items() for p in points]
    monkeypatch.setattr(geometric_median, "_SECTORS", sectors)
    points = create_literal_df(spark, rows, "g string, x double, y double")
    medians = geometric_median.compute_geometric_medians(points, "g").collect()

    assert sorted(row.g for row in medians) == sorted(groups)
    for row in medians:
        group_points = np.array(groups[row.g])
        distances = np.abs(group_points - complex(row.centre_x, row.centre_y))
        assert row.point_count == len(group_points)
        assert row.mean_distance == pytest.approx(distances.mean())
        assert (
            row.mean_distance <= 1.01 * find_min_mean_distance(group_points) + 1e-6
        ), row.g


def create_basket_items_df(spark, baskets):
    rows = [
        (f"b{n}", f"i{item:05}") for n, items in enumerate(baskets) for item in items
    ]
    return create_literal_df(spark, rows, "basket string, item string")


def find_connected_components(edges):
    """Map each node to the minimum node of its component, omitting the minimum itself."""
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(nodes) for node, nodes in components.items() if node != min(nodes)
    }


def test_finds_pairs_in_baskets_of_all_sizes(spark, dice):
    baskets = [
        dice.sample(range(300), size) for size in [150, 40, 40, 25] + [1, 2, 3, 4] * 60
    ]
    baskets += [range(400, 420)] * 3 + [[500, 501], [500, 501], [501, 502], [502, 500]]
    counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    expected = [(f"i{a:05}", f"i{b:05}", n) for (a, b), n in counts.items() if n >= 2]

    basket_items_df = create_basket_items_df(spark, baskets)
    assert_same_rows(
        collect_sorted_rows(find_frequent_pairs(basket_items_df, items_per_block=7)),
        expected,
    )
    edges = collect_sorted_rows(find_spanning_pairs(basket_items_df))
    assert find_connected_components(edges) == find_connected_components(
        (a, b) for a, b, _ in expected
    )


def test_pairs_are_counted_across_small_and_large_baskets(spark, dice):
    sizes = [
        2,
        MAX_SMALL_BASKET_SIZE,
        MAX_SMALL_BASKET_SIZE + 1,
        2 * MAX_SMALL_BASKET_SIZE,
    ] * 6
    baskets = [dice.sample(range(10 * MAX_SMALL_BASKET_SIZE), size) for size in sizes]
    counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    expected = [(f"i{a:05}", f"i{b:05}", n) for (a, b), n in counts.items() if n >= 2]
    assert_same_rows(
        collect_sorted_rows(
            find_frequent_pairs(create_basket_items_df(spark, baskets))
        ),
        expected,
    )


def test_large_basket_pairing_partitions_are_not_coalesced(spark):
    plan = get_query_plan(
        find_frequent_pairs(create_basket_items_df(spark, [range(20)] * 2))
    )
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_huge_baskets_avoid_pair_explosion(spark):
    one_huge_basket_df = create_basket_items_df(
        spark, [range(60_000), [1, 2, 3], [3, 70_000]]
    )
    assert find_frequent_pairs(one_huge_basket_df).count() == 3
    two_huge_baskets_df = create_basket_items_df(spark, [range(30_000), range(30_000)])
    assert find_spanning_pairs(two_huge_baskets_df).count() == 29_999


@pytest.mark.parametrize("edges_in_memory", [1, 1_000])
def test_connected_components_handles_chain_and_star_graphs(
    spark, dice, edges_in_memory
):
    chain = [f"c{n:02}" for n in range(24)] + ["é", "Z"]
    dice.shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *(("star", f"s{n}") for n in range(200)),
        ("x", "y"),
    ] * 2
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        edges_df = create_literal_df(spark, edges, "a string, b string")
        assert dict(
            connected_components(edges_df, edges_in_memory).collect()
        ) == find_connected_components(edges)


def haversine_km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = map(np.radians, (a, b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def test_proximity_search_handles_dense_area_pole_and_antimeridian(spark, dice):
    def sample_location():
        return dice.choice(
            [
                (dice.gauss(-23, 0.3), dice.gauss(-46, 0.3)),
                (dice.uniform(89, 90), dice.uniform(-180, 180)),
                (dice.gauss(0, 0.2), dice.choice([-1, 1]) * dice.uniform(179.6, 180)),
            ]
        )

    sites = [sample_location() for _ in range(250)]
    targets = [(f"t{dice.randrange(300)}", dice.choice(sites)) for _ in range(400)]
    origins = (
        [sample_location() for _ in range(120)]
        + sites[:20]
        + [(-90.0, 0.0), (23.0, 134.0)]
    )
    expected = []
    for origin in origins:
        distances = [(haversine_km(origin, site), name) for name, site in targets]
        distance_km, nearest = min(distances)
        expected.append(
            (
                *origin,
                nearest,
                distance_km,
                len({name for d, name in distances if d <= 50}),
            )
        )

    def create_locations_df(rows):
        df = create_literal_df(
            spark, rows, "target string, latitude double, longitude double"
        )
        return df.withColumn("place", place())

    result_df = find_nearest_and_count_nearby(
        create_locations_df((None, *origin) for origin in origins),
        create_locations_df((name, *site) for name, site in targets),
        radius_km=50,
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "place.*", "nearest", "distance_km", "nearby"),
        expected,
    )


def test_kmeans_assigns_ties_to_first_centroid_and_keeps_empty_clusters(spark):
    data = [(0.0, 0.0, 3), (4.0, 0.0, 1), (8.0, 0.0, 1)]
    points_df = create_literal_df(spark, data, "x double, y double, weight bigint")
    centroids = [Centroid(0.0, 0.0), Centroid(8.0, 0.0), Centroid(8.0, 0.0)]
    assert fit_kmeans(points_df, centroids, 20) == [
        (1.0, 0.0, 4),
        (8.0, 0.0, 1),
        (8.0, 0.0, 0),
    ]


def test_batch_deduplication_treats_nulls_as_equal(spark):
    df = create_literal_df(
        spark, [("a", None), (None, None), ("a", 1)] * 50, "s string, n int"
    )
    assert collect_sorted_rows(
        deduplicate_within_batches(df.coalesce(1))
    ) == collect_sorted_rows(df.distinct())
