"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, translate, when

from tallyhouse.models.categories import predict_categories
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.models.recommendations import association_rules, recommend
from tallyhouse.models.segments import RFM_COLUMNS
from tallyhouse.models.suspects import score_orders
from tallyhouse.models.templates import mine_templates
from tallyhouse.models.trace_clusters import cluster_blocks
from tallyhouse.operators.blocks import BlockRule
from tallyhouse.operators.revenue import build_sales
from tallyhouse.plans import parallel
from tallyhouse.queries import predictions
from tallyhouse.queries.search import ERROR_BLOCKS_SQL
from tallyhouse.queries.sql_parts import SALES_CTE
from tallyhouse.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    frame,
    measure_max_task_shuffle_rows,
    make_numbered_lines,
    rows_of,
    run_sql,
)

SALES_TABLES = ("order_records", "order_items")


def test_forecast_beats_mean_baseline(spark, large_dir):
    forecast_rows = predictions.revenue_forecast(spark, large_dir).collect()
    sql = (
        f"WITH {SALES_CTE} SELECT order_day, sum(amount)::DOUBLE FROM sold GROUP BY ALL"
    )
    revenue_by_day = dict(run_sql(large_dir, sql).fetchall())
    history = [
        v
        for day, v in revenue_by_day.items()
        if day and date(2013, 3, 1) <= day < date(2015, 2, 1)
    ]
    forecast_dates = [date(2015, 2, day) for day in range(1, 29)]
    assert [row[:2] for row in forecast_rows] == [
        (day, revenue_by_day[day]) for day in forecast_dates
    ]
    assert forecast_rows[0].baseline == pytest.approx(sum(history) / 702)
    assert sum(abs(row.forecast - row.actual) for row in forecast_rows) < sum(
        abs(row.baseline - row.actual) for row in forecast_rows
    )


def test_forecast_ignores_future_data(spark, awkward_dir):
    sales_df = build_sales(*read_tables(spark, awkward_dir, *SALES_TABLES))
    start_date = date(2014, 6, 1)
    end_date = date(2014, 10, 31)
    with_future, without_future = (
        [row.forecast for row in forecast_revenue(df, start_date, end_date).collect()]
        for df in (sales_df, sales_df.where(col("order_day") <= end_date))
    )
    assert with_future == without_future and all(
        0 <= value < math.inf for value in without_future
    )


def test_category_model_is_accurate_on_held_out_products(spark, medium_dir):
    rows = predictions.product_category_model(spark, medium_dir).collect()
    labeled = [row for row in rows if row.product_cat_id is not None]
    assert len({row.product_id for row in rows}) == len(rows) > len(labeled)
    assert {row.predicted_cat_id for row in rows} <= {
        row.product_cat_id for row in labeled
    }
    assert (
        np.mean([row.predicted_cat_id == row.product_cat_id for row in labeled]) >= 0.85
    )


@pytest.mark.parametrize("categories", [48, 600, 20_000])
def test_unique_tokens_distinguish_categories_at_any_cardinality(spark, categories):
    category = expr("id div 3")
    category_token = translate(
        (category + 10).cast("string"), "0123456789", "abcdefghij"
    )
    products_df = spark.range(3 * categories).select(
        col("id").alias("product_id"),
        category.alias("product_cat_id"),
        category_token.alias("product_name"),
        lit("sturdy").alias("product_desc"),
        lit(1.0).alias("product_price"),
    )
    correct_df = predict_categories(products_df).where(
        "predicted_cat_id = product_cat_id"
    )
    assert correct_df.count() == 3 * categories


def test_token_combinations_distinguish_categories_without_unique_tokens(spark):
    products_df = spark.range(3 * 60 * 60).selectExpr(
        "id AS product_id",
        "id div 3 AS product_cat_id",
        "translate(concat('brand', id div 180), '0123456789', 'abcdefghij') AS product_name",
        "translate(concat('kind', id div 3 % 60), '0123456789', 'abcdefghij') AS product_desc",
        "1.0D AS product_price",
    )
    correct_df = predict_categories(products_df).where(
        "predicted_cat_id = product_cat_id"
    )
    assert correct_df.count() == 3 * 60 * 60


@pytest.mark.parametrize("min_share", [0.02, 0.3, 1.0])
def test_pruning_small_weights_does_not_change_predicted_categories(
    spark, large_dir, min_share
):
    [products_df] = read_tables(spark, large_dir, "product_records")
    unpruned = rows_of(predict_categories(products_df, min_share=0))
    assert rows_of(predict_categories(products_df, min_share=min_share)) == unpruned


def test_term_scoring_bounds_shuffle_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(parallel, "TASK_ROWS", 5000)
    products_df = spark.range(3000).selectExpr(
        "id AS product_id",
        "id % 40 AS product_cat_id",
        "translate(concat('kind', id % 40), '0123456789', 'abcdefghij') AS product_name",
        "'sturdy' AS product_desc",
        "1.0D AS product_price",
    )
    rows = []
    max_task_rows = measure_max_task_shuffle_rows(
        spark, lambda: rows.extend(rows_of(predict_categories(products_df)))
    )
    assert max_task_rows < 10_000
    assert rows == [(n, n % 40, n % 40) for n in range(3000)]


def test_category_prediction_does_not_leak_own_label(spark):
    names = ["anvil", "broom", "comb", "drill", None]
    products = [
        (n, 2**40 - n, name, None, 1.0, None) for n, name in enumerate(names)
    ] * 2
    rows = predict_categories(frame(spark, "product_records", products)).collect()
    assert len(rows) == 5
    assert all(row.predicted_cat_id not in (None, row.product_cat_id) for row in rows)


def test_predicted_category_is_null_only_without_training_data(spark):
    products = [(1, None, "rake", "", 1.0, None), (2, -7, "rake", "", 1.0, None)]
    result_df = predict_categories(frame(spark, "product_records", products))
    assert rows_of(result_df) == [(1, None, -7), (2, -7, None)]


@pytest.mark.parametrize(
    "tables, least_area", [("medium_dir", 0.7), ("large_dir", 0.78)]
)
def test_suspect_order_scores_meet_minimum_auc(spark, request, tables, least_area):
    rows = predictions.suspect_order_scores(
        spark, request.getfixturevalue(tables)
    ).collect()
    positive_scores, negative_scores = (
        np.array([r.score for r in rows if r.is_suspect == label])
        for label in (True, False)
    )
    assert (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2 >= least_area


def test_scores_ignore_status_of_scored_orders(spark, awkward_dir):
    orders_df, items_df = read_tables(spark, awkward_dir, *SALES_TABLES)
    cutoff_ms = 1414800000000
    masked_df = orders_df.withColumn(
        "order_status", when(col("order_date") < cutoff_ms, col("order_status"))
    )
    scores, masked_scores = (
        {
            row.order_id: row.score
            for row in score_orders(df, items_df, date(2014, 11, 1)).collect()
        }
        for df in (orders_df, masked_df)
    )
    assert scores == pytest.approx(masked_scores) and all(
        0 < score < 1 for score in scores.values()
    )


def test_segments_are_compact(spark, medium_dir):
    customers = predictions.customer_segments(spark, medium_dir).toPandas()
    features = np.log1p(customers[list(RFM_COLUMNS)].clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.45 * (features.values**2).sum()
    )


def test_segment_rfm_metrics_match_sql(spark, awkward_dir):
    sql = f"""
        WITH {SALES_CTE}
        SELECT order_customer_id, max(max(order_day)) OVER () - max(order_day) AS recency_days,
               count(DISTINCT order_id) AS total_orders,
               coalesce(sum(amount), 0)::DOUBLE AS total_amount
        FROM each_order LEFT JOIN each_item ON order_id = order_item_order_id
        WHERE order_customer_id IS NOT NULL AND order_day IS NOT NULL GROUP BY order_customer_id"""
    customers_df = predictions.customer_segments(spark, awkward_dir)
    assert_matches_sql(customers_df.drop("segment"), awkward_dir, sql)


def load_purchases_by_period(data_dir: str) -> tuple[dict, dict]:
    """Return each customer's purchased products, split into train and test sets at 2014-12-01."""
    sql = f"""
        WITH {SALES_CTE}
        SELECT order_customer_id, order_item_product_id, order_day < '2014-12-01' FROM sold"""
    train, test = defaultdict(set), defaultdict(set)
    for row in run_sql(data_dir, sql).fetchall():
        if None not in row:
            (train if row[2] else test)[row[0]].add(row[1])
    return train, test


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    train, test = load_purchases_by_period(medium_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            test[customer].intersection(
                [p for p in popular_products if p not in purchased][:10]
            )
        )
        for customer, purchased in train.items()
    )
    rows = predictions.product_recommendations(spark, medium_dir).collect()
    assert (
        sum(row.product_id in test[row.order_customer_id] for row in rows)
        > baseline_hits
    )


def test_recommendations_rank_unpurchased_products_and_ignore_future_orders(
    spark, awkward_dir
):
    orders_df, items_df = read_tables(spark, awkward_dir, *SALES_TABLES)
    rows = rows_of(recommend(orders_df, items_df, date(2014, 12, 1)))
    train, _ = load_purchases_by_period(awkward_dir)
    known_products = set().union(*train.values())
    for customer, purchased in train.items():
        recs = [row for row in rows if row[0] == customer]
        expected_count = min(10, len(known_products - purchased))
        assert [row[1] for row in recs] == list(range(1, expected_count + 1))
        assert (
            len({row[2] for row in recs} & (known_products - purchased))
            == expected_count
        )
        assert [row[3] for row in recs] == sorted(
            (row[3] for row in recs), reverse=True
        )
    cutoff_ms = 1417392000000
    train_orders_df = orders_df.where(col("order_date") < cutoff_ms)
    assert rows_of(recommend(train_orders_df, items_df, date(2014, 12, 1))) == rows


@pytest.mark.parametrize("size", [17, 250])
def test_association_rules_cover_all_pairs_always_ordered_together(spark, size):
    items_df = spark.range(2 * size).selectExpr(
        "id % 2 AS order_id", "id div 2 AS product_id"
    )
    expected = [(*pair, 2 / 12) for pair in permutations(range(size), 2)]
    assert rows_of(association_rules(items_df)) == expected


def test_association_rules_per_product_are_limited_only_by_thresholds(spark):
    # Product 0 is in 123 orders: three with each of products 1-40, two with 41 and one with 42.
    co_products = [*range(1, 41)] * 3 + [41, 41, 42]
    items = [
        (order, product)
        for order, other in enumerate(co_products)
        for product in (0, other)
    ]
    rules_df = association_rules(
        frame(spark, "order_id bigint, product_id bigint", items)
    )
    assert rows_of(rules_df) == [
        *((0, other, 3 / 133) for other in range(1, 41)),
        *((other, 0, 3 / 13) for other in range(1, 41)),
        (41, 0, 2 / 12),
    ]


def test_association_rules_cover_all_products_shared_by_large_orders(spark):
    items_df = spark.range(150_000).selectExpr(
        "id % 3 AS order_id", "if(id < 300, id div 3, id) AS product_id"
    )
    expected = [(*pair, 3 / 13) for pair in permutations(range(100), 2)]
    assert rows_of(association_rules(items_df)) == expected


def test_templates_mask_variable_tokens_and_preserve_rare_messages(spark):
    # Synthetic log lines, two of them deliberately truncated.
    prefix = "2014-07-01 10:00:00.000 INFO [cart]"
    rng = Random(9)
    words = "ash birch cedar elm fir oak pine yew".split()
    lines = [f"{prefix} req={n:x} added {n} units took={n}ms\r" for n in range(60)]
    lines += [f"{prefix} added {n} units" for n in range(40)] + [
        f"{prefix} added 7 un",
        "2014-07-0",
    ]
    lines += [f"{prefix} shelf {word} is full" for word in words] * 3
    lines += [
        f"{prefix} note {word} {' '.join(rng.sample(words, 4))}" for word in words
    ]
    lines += ["2014-07-02 00:00:00.000 ERROR [db] disk on fire", ""]
    lines_df = frame(spark, "log_lines", make_numbered_lines("f", lines))
    templates = mine_templates(lines_df, rare_share=0.01).collect()
    assert {row.template: row.lines for row in templates} == {
        "added <*> units": 100,
        "shelf <*> is full": 24,
        "note <text>": 8,
        "<cut line>": 2,
        "disk on fire": 1,
        "": 1,
    }
    rare = {
        (row.template, row.level, row.first_seen) for row in templates if row.is_rare
    }
    assert rare == {("disk on fire", "ERROR", datetime(2014, 7, 2)), ("", None, None)}


def test_rare_messages_are_not_merged_into_common_templates(spark):
    # Synthetic messages as (level, message, line count, expected template).
    states = "idle busy warm cold fresh".split()
    messages = [
        ("ERROR", "write failed", 1, "write failed"),
        ("ERROR", "write failed but retried", 50, "write failed but retried"),
        ("INFO", "basket saved took=4ms", 600, "basket saved"),
        ("INFO", "basket saved", 100, "basket saved"),
        *(("INFO", f"replica {state}", 40, "replica <*>") for state in states),
        ("ERROR", "replica corrupted", 1, "replica corrupted"),
        ("INFO", "replica promoted", 1, "replica promoted"),
        *(
            ("INFO", f"replica {state} (sampled 3)", 1, "replica <*>")
            for state in states
        ),
        ("INFO", "basket saved twice", 1, "basket saved twice"),
    ]
    lines, expected = [], Counter()
    for level, message, count, template in messages:
        lines += [f"2014-07-01 10:00:00.000 {level} [cart] {message}"] * count
        expected[level, template] += count
    templates = mine_templates(
        frame(spark, "log_lines", make_numbered_lines("f", lines)), 5, 0.002
    ).collect()
    assert {(row.level, row.template): row.lines for row in templates} == expected
    assert all(row.is_rare == (row.lines == 1) for row in templates)
    assert sum(row.lines_with_tail for row in templates) == len(states)


def test_rare_templates_are_few_and_do_not_extend_common_templates(spark, large_dir):
    templates = predictions.log_template_mining(spark, large_dir).collect()
    common = tuple(f"{row.template} " for row in templates if not row.is_rare)
    rare = [row.template for row in templates if row.is_rare]
    assert 0 < len(rare) <= 10 and not any(
        template.startswith(common) for template in rare
    )


def test_small_template_set_covers_all_log_lines(spark, medium_dir):
    templates = predictions.log_template_mining(spark, medium_dir).collect()
    [(line_count,)] = run_sql(medium_dir, "SELECT count(*) FROM log_lines").fetchall()
    assert sum(row.lines for row in templates) == line_count > 100 * len(templates)


def test_stack_traces_cluster_by_root_cause(spark):
    # Synthetic stack traces as (header, frame names).
    traces = {
        "pool whole": ("PoolException: no db link after 5 ms", "abcdef"),
        "pool cut": ("PoolException: no db link after 70 ms", "a"),
        "pool elsewhere": ("PoolException: no db link after 9 ms", "uvw"),
        "pool reworded": ("PoolException: db gave up", "abcd"),
        "pool without the text": ("PoolException: no link after 5 ms", "abc"),
        "lock": ("LockException: db row 3 is locked", "abcdef"),
        "lock bare": ("LockException: db row 4 is locked", ""),
        "other": ("PoolException: db is read-only", "xyz"),
    }
    rows = [
        row
        for path, (header, frames) in traces.items()
        for row in make_numbered_lines(
            path, [f"ERROR {header}", *(f"\tat {name}(1)" for name in frames)]
        )
    ]
    cause_line = "Caused by: error in db driver, PoolException"
    rows += [
        ("pool without the text", 9, cause_line),
        ("pool without its start", 9, cause_line),
    ]
    for search_text, pool_block_count in [(None, 6), ("db", 5)]:
        blocks = cluster_blocks(
            frame(spark, "log_lines", rows), BlockRule(search_text)
        ).collect()
        clusters = {
            (row.path.split()[0], row.cluster_id, row.cluster_blocks) for row in blocks
        }
        assert clusters == {
            ("pool", 1, pool_block_count),
            ("lock", 2, 2),
            ("other", 3, 1),
        }


def test_error_clusters_map_one_to_one_to_exception_types(spark, medium_dir):
    """In this dataset, each exception type corresponds to a single root cause."""
    all_blocks_sql = ERROR_BLOCKS_SQL.replace("contains(h.line, 'db')", "true")
    sql = f"""
        SELECT b.path, start_line, regexp_extract(line, '(?i)[a-z]*exception')
        FROM ({all_blocks_sql}) b JOIN log_lines l ON l.path = b.path AND line_no = start_line"""
    causes = {block[:2]: block[2] for block in run_sql(medium_dir, sql).fetchall()}
    rows = predictions.error_block_clusters(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(causes)
    cause_cluster_pairs = {(causes[row[:2]], row.cluster_id) for row in rows}
    assert (
        len(cause_cluster_pairs)
        == len(set(causes.values()))
        == len({row.cluster_id for row in rows})
    )
    assert not any("Caused by" in row.cluster_label for row in rows)
