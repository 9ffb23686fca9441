"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets
from tallyhouse.operators.pairs import Baskets, build_baskets
from tallyhouse.operators.records import normalize_items
from tallyhouse.queries.sql_parts import CONNECTED_COMPONENTS_CTE
from tallyhouse.sources.tables import read_table

_PRODUCT_PAIRS_CTE = """
    members AS (
        SELECT DISTINCT order_item_order_id AS basket, order_item_product_id AS product
        FROM order_items WHERE basket IS NOT NULL AND product IS NOT NULL
    ), counts AS (
        SELECT product, count(*) AS orders FROM members GROUP BY product
    ), pairs AS (
        SELECT x.product AS a, y.product AS b, count(*) AS both_orders,
               ca.orders AS orders_a, cb.orders AS orders_b
        FROM members x JOIN members y ON x.basket = y.basket AND x.product <> y.product
        JOIN counts ca ON ca.product = x.product JOIN counts cb ON cb.product = y.product
        GROUP BY ALL
    )"""
_BASKET_COUNT_SUBQUERY = "(SELECT count(DISTINCT basket) FROM members)"


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return build_baskets(normalize_items(read_table(spark, data_dir, "order_items")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.compute_pair_lift(_load_baskets(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
    WITH {_PRODUCT_PAIRS_CTE}
    SELECT a AS product_a, b AS product_b, both_orders, orders_a, orders_b,
           both_orders * {_BASKET_COUNT_SUBQUERY} / (orders_a * orders_b) AS lift
    FROM pairs WHERE a < b AND both_orders >= 3
"""


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundles as connected components of frequently co-purchased products."""
    return baskets.find_bundles(_load_baskets(spark, data_dir))


PRODUCT_BUNDLES_SQL = f"""
    WITH RECURSIVE {_PRODUCT_PAIRS_CTE}, links AS (
        SELECT a, b FROM pairs
        WHERE both_orders >= 3 AND both_orders * 10 >= greatest(orders_a, orders_b)
    ), {CONNECTED_COMPONENTS_CTE}
    SELECT node AS product_id, component AS bundle_id,
           count(*) OVER (PARTITION BY component) AS bundle_size,
           (SELECT count(*) FROM links WHERE a = node) AS links
    FROM components
"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph."""
    return baskets.compute_centrality(_load_baskets(spark, data_dir))


PRODUCT_RANK_SQL = f"""
    WITH RECURSIVE {_PRODUCT_PAIRS_CTE}, edges AS (
        SELECT a, b, both_orders / sum(both_orders) OVER (PARTITION BY a) AS share,
               count(DISTINCT a) OVER () AS nodes
        FROM pairs WHERE both_orders >= 2
    ), steps AS (
        SELECT DISTINCT 0 AS step, a AS product_id, 0::BIGINT AS links, 1 / nodes AS score
        FROM edges
        UNION ALL
        SELECT step + 1, b, count(*), 0.15 / nodes + 0.85 * sum(score * share)
        FROM steps JOIN edges ON product_id = a WHERE step < 20 GROUP BY step, b, nodes
    )
    SELECT product_id, links, score FROM steps WHERE step = 20
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two to five products."""
    return baskets.find_frequent_itemsets(_load_baskets(spark, data_dir))


FREQUENT_BASKETS_SQL = f"""
    WITH RECURSIVE {_PRODUCT_PAIRS_CTE}, held AS (
        SELECT DISTINCT basket, []::BIGINT[] AS products FROM members
        UNION ALL
        SELECT basket, list_append(products, product)
        FROM held JOIN members USING (basket)
        WHERE len(products) < 5 AND coalesce(product > products[-1], true)
        QUALIFY count(*) OVER (PARTITION BY products, product) >= greatest(3, {_BASKET_COUNT_SUBQUERY} / 2000)
    )
    SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
           count(*) AS total_orders, count(*) / {_BASKET_COUNT_SUBQUERY} AS support
    FROM held WHERE len(products) >= 2 GROUP BY products
"""
