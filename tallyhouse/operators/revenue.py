"""Revenue by date and order status.

Reports are built from sales: one row per order, with the item total in `cents`, the item count in
`lines` and 1 in `orders`. Items are aggregated before being joined to orders, so the join is
one-to-one regardless of order size. All three measures are additive, so pre-aggregated sales can
also be used as input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import (
    GRAINS,
    epoch_ms_to_date,
    month_number,
    period_key,
)
from tallyhouse.functions.money import cents_to_double, to_cents
from tallyhouse.operators.records import deduplicate_items, deduplicate_orders
from tallyhouse.plans.ordering import with_position
from tallyhouse.plans.skew import find_hot_keys

DAILY_REPORT_STATEMENT = """
    SELECT date_from_unix_date(CAST(floor(order_date / 86400000) AS INT)) AS order_formatted_date,
           order_status,
           CAST(sum(CAST(order_item_subtotal AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_amount,
           count(DISTINCT order_id) AS total_orders
    FROM {lines}
    GROUP BY ALL
    ORDER BY order_formatted_date DESC, order_status
"""


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join orders to their items, keeping all columns and any duplicate rows."""
    return orders.join(items, col("order_id") == col("order_item_order_id"))


def sum_items_by_order(items: DataFrame) -> DataFrame:
    """Sum `(order_id, cents)` rows per order. `cents` is null if no item has an amount."""
    return items.groupBy("order_id").agg(
        F.sum("cents").alias("cents"), count("*").alias("lines"), lit(1).alias("orders")
    )


def build_sales(
    orders: DataFrame,
    items: DataFrame,
    how: str = "inner",
    large_orders: Sequence[int] | None = None,
) -> DataFrame:
    """Build sales from deduplicated orders and items, treating null amounts as 0.

    Use `how="left"` to keep orders without items. If `large_orders` lists the orders too large for
    one task, items of all other orders are shuffled once instead of twice, with the same result.
    """
    if large_orders is None:
        totals = sum_items_by_order(deduplicate_items(items))
    else:
        order_id = col("order_item_order_id")
        is_large = order_id.isin(*large_orders)
        small_df = deduplicate_items(
            items.filter(order_id.isNotNull() & ~is_large), by_order=True
        )
        large_df = deduplicate_items(items.filter(is_large))
        totals = sum_items_by_order(small_df).unionByName(sum_items_by_order(large_df))
    joined = deduplicate_orders(orders).join(totals, "order_id", how)
    return joined.fillna({"cents": 0, "lines": 0, "orders": 1})


def build_sales_with_duplicates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build sales that include duplicate rows, matching the totals over `order_lines`."""
    amounts = items.select(
        col("order_item_order_id").alias("order_id"),
        to_cents(col("order_item_subtotal")).alias("cents"),
    )
    joined = deduplicate_orders(orders).join(sum_items_by_order(amounts), "order_id")
    return joined.withColumns(
        {name: col(name) * col("copies") for name in ("cents", "lines")}
    )


def aggregate_revenue(sold: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `cents`, `lines` and `orders`, grouped by `keys` and order status."""
    sums = [F.sum(name).alias(name) for name in ("cents", "lines", "orders")]
    return sold.groupBy(*keys, "order_status").agg(*sums)


def report_sort_order(date_col: str) -> list[Column]:
    """Return the sort keys: `date_col` descending, status, amount descending and order count."""
    return [desc(date_col), asc("order_status"), desc("cents"), asc("orders")]


def daily_report(sold: DataFrame) -> DataFrame:
    """Aggregate revenue and order counts by `order_day` and status, numbered in report order."""
    return with_position(
        aggregate_revenue(sold, "order_day"), *report_sort_order("order_day")
    ).select(
        "order_day",
        "order_status",
        _total_amount_column(),
        col("orders").alias("total_orders"),
        "position",
    )


def compute_daily_report_with_sql(lines: DataFrame) -> DataFrame:
    """Compute the daily report from `order_lines` in one Spark SQL query, with decimal amounts."""
    return lines.sparkSession.sql(DAILY_REPORT_STATEMENT, lines=lines)


def instant_report(sold: DataFrame, limit: int | None = None) -> DataFrame:
    """Aggregate revenue, lines and orders by raw `order_date` and status, numbered in report order.

    With a `limit`, each task keeps only its top rows, which avoids a global sort.
    """
    totals = aggregate_revenue(sold, "order_date")
    sort_order = report_sort_order("order_date")
    if limit is None:
        report = with_position(totals, *sort_order)
    else:
        # A limit produces a single partition, so the generated ids are consecutive from 0.
        position = monotonically_increasing_id() + 1
        report = (
            totals.orderBy(*sort_order).limit(limit).withColumn("position", position)
        )
    return report.select(
        "order_date",
        "order_status",
        _total_amount_column(),
        col("lines").alias("total_lines"),
        col("orders").alias("total_orders"),
        "position",
    )


def compute_daily_revenue_by_timezone(
    sold: DataFrame, timezones: Sequence[str]
) -> DataFrame:
    """Aggregate revenue and order counts by status and local date in each of the `timezones`."""
    epoch_ms = col("order_date")
    local_dates = [
        struct(lit(zone).alias("zone"), epoch_ms_to_date(epoch_ms, zone).alias("day"))
        for zone in timezones
    ]
    return aggregate_revenue(
        sold.select("*", inline(array(*local_dates))), "zone", "day"
    ).select(
        "zone",
        col("day").alias("order_day"),
        "order_status",
        _total_amount_column(),
        col("orders").alias("total_orders"),
    )


def roll_up_revenue(
    sold: DataFrame, busy_customers: Sequence[int] | None = None
) -> DataFrame:
    """Roll up revenue, orders and distinct customers by day, month, year and overall.

    Each period has one row per status and a total across statuses. Sales are shuffled once, by
    customer, to flag each customer's first sale in each period. The flags are additive, so only
    daily aggregates are expanded to the eight rollup levels.

    `busy_customers` are hot keys, which are instead salted across tasks and counted by distinct id.
    Any short list gives the same result. If omitted, `sold` is evaluated again to detect them.
    """
    if busy_customers is None:
        busy_customers = find_hot_keys(sold, "order_customer_id")
    customer = col("order_customer_id")
    is_salted = customer.isNull() | customer.isin(*busy_customers)
    salted = sold.withColumn("slice", when(is_salted, col("order_id")))
    customer_totals = aggregate_revenue(
        salted.repartition(customer, "slice"), customer, "slice", "order_day"
    )

    periods = {
        grain: coalesce(period_key(col("order_day"), grain), lit("unknown"))
        for grain in GRAINS
    } | {"all": lit("all")}
    first_sale_flags, rollup_levels = {}, []
    for all_statuses, status_cols in ((False, ["order_status"]), (True, [])):
        window = Window.partitionBy(customer, "slice", *status_cols).orderBy(
            "order_day"
        )
        for grain, period in periods.items():
            name = "_".join(["first_in", grain, *status_cols])
            first_sale_flags[name] = ~is_salted & ~lag(grain).over(window).eqNullSafe(
                col(grain)
            )
            rollup_levels.append(
                struct(
                    lit(grain).alias("grain"),
                    period.alias("period"),
                    lit(all_statuses).alias("all_statuses"),
                    col(name).alias("firsts"),
                )
            )

    daily_totals = (
        customer_totals.withColumns(periods)
        .withColumns(first_sale_flags)
        .groupBy(
            "order_day",
            "order_status",
            when(is_salted, customer).alias("busy_customer"),
        )
        .agg(
            F.sum("cents").alias("cents"),
            F.sum("orders").alias("orders"),
            *(count_if(name).alias(name) for name in first_sale_flags),
        )
    )
    status = when(~col("all_statuses"), col("order_status")).alias("order_status")
    return (
        daily_totals.select("*", inline(array(*rollup_levels)))
        .groupBy("grain", "period", "all_statuses", status)
        .agg(
            cents_to_double(F.sum("cents")).alias("total_amount"),
            F.sum("orders").alias("total_orders"),
            (F.sum("firsts") + size(collect_set("busy_customer"))).alias("customers"),
        )
    )


def compute_running_totals(sold: DataFrame) -> DataFrame:
    """Compute daily revenue per status with rolling 7-day, month-to-date and 7-day lag amounts."""
    epoch_day = unix_date("order_day")
    window = Window.partitionBy("order_status").orderBy(epoch_day)
    frames = {
        "amount_7d": window.rangeBetween(-6, 0),
        "month_to_date": window.partitionBy(
            "order_status", month_number(col("order_day"))
        ),
        "week_before": window.rangeBetween(-7, -7),
    }
    amounts = [
        cents_to_double(zeroifnull(F.sum("cents").over(frame))).alias(name)
        for name, frame in frames.items()
    ]
    daily_totals = aggregate_revenue(sold.dropna(subset="order_day"), "order_day")
    return daily_totals.select(
        "order_day", "order_status", _total_amount_column(), *amounts
    )


def _total_amount_column() -> Column:
    return cents_to_double(col("cents")).alias("total_amount")
