"""Find all item pairs that share two or more baskets, without a full self-join of large baskets.

The public functions take `basket_items`: distinct, non-null (basket, item) rows. Results are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import coalesce_zero
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import checkpoint, is_broadcastable, with_runtime_stats

ITEMS_PER_BLOCK = 1_000
# Up to this size a basket has about as many pairs as items, so enumerating them all is cheap.
MAX_SMALL_BASKET_SIZE = 4


def compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Return the `size` of each basket that has at least two items."""
    return _count_repeated_keys(basket_items, "basket", "size")


def find_frequent_pairs(
    basket_items: DataFrame,
    items_per_block: int = ITEMS_PER_BLOCK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return pairs (item_a < item_b) that share two or more baskets, with the count as `baskets`.

    Pairs in small baskets are enumerated directly. Only large baskets use the prefix filter, which
    prunes candidate pairs but shuffles every row several times. Pass the output of
    `compute_basket_sizes` as `sizes` if it is already available.
    """
    sizes = checkpoint(compute_basket_sizes(basket_items)) if sizes is None else sizes
    is_large = coalesce_zero("size") > MAX_SMALL_BASKET_SIZE
    large_baskets = with_runtime_stats(sizes.filter(is_large))
    # If the size lookup needs a shuffle anyway, use an inner join to also drop single-item baskets.
    size_lookup, join_type = (
        (large_baskets, "left") if is_broadcastable(large_baskets) else (sizes, "inner")
    )
    with_sizes = checkpoint(skew_join(basket_items, size_lookup, "basket", join_type))
    small_basket_counts = checkpoint(_count_all_pairs(with_sizes.filter(~is_large)))
    total_counts = _add_large_basket_counts(
        small_basket_counts, with_sizes.filter(is_large), items_per_block
    )
    return (
        small_basket_counts.unionByName(total_counts)
        .filter(F.col("baskets") >= 2)
        .groupBy("item_a", "item_b")
        .agg(F.max("baskets").alias("baskets"))
    )


def find_spanning_pairs(basket_items: DataFrame) -> DataFrame:
    """Return a subset of `find_frequent_pairs`, as (a, b), with the same connected components.

    Two items sharing two baskets form a four-cycle in the bipartite basket-item graph. Each cycle
    is found from its highest-degree vertex (Chiba and Nishizeki, 1985), which avoids expanding
    paths through very large baskets or popular items. Items common to two baskets are connected
    as a star rather than pairwise.
    """
    edges = skew_join(
        basket_items, _count_repeated_keys(basket_items, "basket", "size"), "basket"
    )
    edges = checkpoint(
        skew_join(edges, _count_repeated_keys(basket_items, "item", "sales"), "item")
    )

    # When a basket and an item have the same degree, the item ranks higher.
    item_ranks_higher = F.col("sales") >= F.col("size")
    item_wedges = _find_wedges(
        edges, item_ranks_higher, corner="item", degree="sales", via="basket"
    )
    basket_wedges = _find_wedges(
        edges, ~item_ranks_higher, corner="basket", degree="size", via="item"
    )
    direct_pairs = (
        item_wedges.groupBy("start", "end").count().filter(F.col("count") >= 2)
    )
    hubs = basket_wedges.groupBy("start", "end").agg(F.min("via").alias("hub"))
    star_edges = skew_join(basket_wedges, hubs, ["start", "end"]).filter(
        F.col("via") != F.col("hub")
    )
    return (
        direct_pairs.select("start", "end")
        .union(star_edges.select("via", "hub"))
        .toDF("a", "b")
    )


def _count_all_pairs(basket_items: DataFrame) -> DataFrame:
    """Count shared baskets for every pair (item_a < item_b). Intended for small baskets only."""
    preceding_window = (
        Window.partitionBy("basket")
        .orderBy("item")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _repartition_for_pairing(basket_items, "basket")
        .withColumn("lesser_items", F.collect_list("item").over(preceding_window))
        .select(
            F.explode("lesser_items").alias("item_a"), F.col("item").alias("item_b")
        )
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, basket_items: DataFrame, items_per_block: int
) -> DataFrame:
    """Return the total count for each frequent pair whose items each appear in a large basket.

    `pair_counts` holds the counts from small baskets, and `basket_items` the rows of large baskets
    with their `size`.

    Uses the prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Each
    item is removed from its own largest basket. Two items that share two baskets still co-occur in
    the smaller one, and one lookup per pair accounts for the excluded basket. The largest basket
    therefore yields no candidates, the second largest only true pairs, and in general a basket
    pairs only items that also appear in a larger one.
    """
    basket_items = checkpoint(
        basket_items.withColumn("rank", F.struct("size", "basket")).select(
            "item", "rank"
        )
    )
    largest_baskets = with_runtime_stats(
        basket_items.groupBy("item").agg(F.max("rank").alias("largest"))
    )
    item_entry = F.struct("largest", "item")
    prefix_entries = (
        skew_join(basket_items, largest_baskets, "item")
        .filter(F.col("rank") != F.col("largest"))
        .select("rank.*", item_entry.alias("entry"))
    )

    # Split large baskets into blocks to spread candidate generation across tasks.
    num_blocks = F.ceil(F.col("size") / items_per_block).cast("int")
    assigned_block = F.pmod(F.hash("entry.item"), num_blocks).alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    left = prefix_entries.select("basket", assigned_block, F.col("entry").alias("a"))
    right = prefix_entries.select("basket", all_blocks, F.col("entry").alias("b"))
    left, right = (
        _repartition_for_pairing(df, "basket", "block") for df in (left, right)
    )
    for side in "ab":
        item_col = f"item_{side}"
        pair_counts = skew_join(
            pair_counts,
            largest_baskets.select("item", item_entry).toDF(item_col, side),
            item_col,
        )
    # The only shared basket that can be uncounted is the smaller of the two items' largest baskets.
    candidates = (
        left.join(right, ["basket", "block"])
        .filter(F.col("a.item") < F.col("b.item"))
        .select("a", "b", F.lit(1).alias("baskets"))
        .unionByName(pair_counts.select("a", "b", "baskets"))
        .groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.least("a", "b")["largest"]["basket"].alias("basket"),
            F.greatest("a", "b")["item"].alias("item"),
        )
        .agg(F.sum("baskets").alias("count"))
    )
    membership_lookup = basket_items.select(
        "rank.basket", "item", F.lit(1).alias("found")
    )
    total_count = F.col("count") + F.coalesce("found", F.lit(0))
    joined = skew_join(candidates, membership_lookup, ["basket", "item"], "left")
    return joined.select("item_a", "item_b", total_count.alias("baskets"))


def _repartition_for_pairing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions.

    Spark would otherwise coalesce partitions based on their size before rows expand into pairs.
    """
    return df.repartition(df.sparkSession._jconf.numShufflePartitions(), *keys)


def _find_wedges(
    edges: DataFrame, start_ranks_higher: Column, corner: str, degree: str, via: str
) -> DataFrame:
    """Return two-hop paths (start, via, end) between `corner` nodes where start ranks highest."""
    rank = F.struct(degree, F.col(corner).alias("id"))
    first_hops = edges.filter(start_ranks_higher).select(via, rank.alias("start"))
    return (
        skew_join(first_hops, edges.select(via, rank.alias("end")), via)
        .filter(F.col("end") < F.col("start"))
        .select("start.id", via, "end.id")
        .toDF("start", "via", "end")
    )


def _count_repeated_keys(
    basket_items: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Count rows per key, keeping only keys that occur at least twice."""
    return (
        basket_items.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) >= 2)
    )
