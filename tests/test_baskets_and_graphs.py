from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from tallyhouse.operators import baskets, graphs
from tallyhouse.operators.pairs import (
    find_frequent_pairs,
    build_baskets,
    find_strong_pairs,
)
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    configured,
    frame,
    rows_of,
)

ITEMS_SCHEMA = "order_id bigint, product_id bigint"


def random_items(seed: int) -> list[tuple]:
    rng = Random(seed)
    basket_sizes = [rng.choice([1, 2, 3, 4, 5, 9, 25]) for _ in range(40)]
    rows = [
        (order, rng.randint(-3, 30))
        for order, size in enumerate(basket_sizes)
        for _ in range(size)
    ]
    return rows + [(None, 1), (None, 2), (1, None)] * 5


def brute_force_frequent_itemsets(
    items: list[tuple], size: int, min_orders: int
) -> dict[tuple, int]:
    products_by_order = defaultdict(set)
    for order, product in items:
        if None not in (order, product):
            products_by_order[order].add(product)
    counts = Counter(
        itemset
        for basket in products_by_order.values()
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_orders}


@pytest.mark.parametrize("min_orders", [1, 2, 4])
def test_pair_counts_are_exact_for_large_baskets(spark, min_orders):
    items = random_items(min_orders)
    order_baskets = build_baskets(frame(spark, ITEMS_SCHEMA, items), tile_size=4)
    expected = [
        (*pair, n)
        for pair, n in brute_force_frequent_itemsets(items, 2, min_orders).items()
    ]
    assert rows_of(
        find_frequent_pairs(order_baskets, min_orders, tile_size=4)
    ) == sorted(expected)
    assert order_baskets.count == 40


def test_frequent_pairs_avoid_pair_explosion_for_oversized_baskets(spark):
    large_orders_df = spark.range(200_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS product_id"
    )
    items = large_orders_df.union(
        frame(spark, ITEMS_SCHEMA, [(2, 5), (2, 70_000), (2, -1)])
    )
    assert rows_of(find_frequent_pairs(build_baskets(items), 3)) == [(5, 70_000, 3)]


@pytest.mark.parametrize("one_in", [2, 3])
def test_candidate_pruning_preserves_all_strong_pairs(spark, one_in):
    items = random_items(one_in) + [(order, 99) for order in range(40)]
    order_counts = {
        product: n
        for (product,), n in brute_force_frequent_itemsets(items, 1, 1).items()
    }
    frequent_pairs = {
        (*pair, n) for pair, n in brute_force_frequent_itemsets(items, 2, 2).items()
    }
    strong_pairs = {
        (a, b, n)
        for a, b, n in frequent_pairs
        if n * one_in >= max(order_counts[a], order_counts[b])
    }
    order_baskets = build_baskets(frame(spark, ITEMS_SCHEMA, items), tile_size=4)
    assert (
        rows_of(find_strong_pairs(order_baskets, 2, one_in, tile_size=4))
        == sorted(strong_pairs)
        != []
    )


def test_bundles_avoid_pair_explosion_for_oversized_baskets_of_frequent_products(spark):
    # Each product appears in three oversized baskets and four single-item baskets.
    items = spark.range(7 * 30_000).selectExpr(
        "if(id % 7 < 3, id % 7, id) AS order_id", "id div 7 AS product_id"
    )
    assert rows_of(baskets.find_bundles(build_baskets(items), one_in=2)) == []


def test_frequent_itemsets_meet_minimum_support(spark):
    items = random_items(7)
    result = baskets.find_frequent_itemsets(
        build_baskets(frame(spark, ITEMS_SCHEMA, items), 4), one_in=13
    )
    assert rows_of(result) == sorted(
        (",".join(map(str, products)), size, count, count / 40)
        for size in range(2, 6)
        for products, count in brute_force_frequent_itemsets(items, size, 4).items()
    )


def test_connected_components_of_chains_stars_and_cycles_across_partitions(spark):
    nodes = [f"{number:x}" for number in Random(8).sample(range(10**6), 5003)]
    chain = nodes[:3000]
    star = nodes[3000:5000]
    cycle = nodes[5000:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle * 2),
    ]
    edges_df = frame(
        spark, "a string, b string", edges + [("alone", "alone"), ("lost", None)]
    )
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        actual = rows_of(graphs.connected_components(edges_df))
    components = [(members, min(members)) for members in (chain, star, cycle)]
    assert actual == sorted(
        (node, component_id, len(members))
        for members, component_id in components
        for node in members
    )


@pytest.mark.parametrize("list_size", [4, 1000])
def test_page_rank_is_independent_of_adjacency_list_chunk_size(spark, list_size):
    edges = [(0, leaf, leaf % 3 + 1) for leaf in range(1, 30)] + [
        (1, 2, 5),
        (40, 41, 2),
    ]
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(6):
        contributions = {
            node: score / sum(adjacency[node].values())
            for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(scores)
            + 0.85
            * sum(contributions[neighbour] * w for neighbour, w in neighbours.items())
            for node, neighbours in adjacency.items()
        }
    edges_df = frame(spark, "a bigint, b bigint, weight bigint", edges)
    assert_same_rows(
        graphs.page_rank(edges_df, steps=6, list_size=list_size).collect(),
        [(node, len(adjacency[node]), score) for node, score in scores.items()],
    )
