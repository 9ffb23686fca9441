"""DuckDB common table expressions shared by the queries' SQL statements."""


def _parse_integer_sql(field: str) -> str:
    return f"if(regexp_full_match({field}, ' *[+-]?[0-9]+ *'), TRY_CAST({field} AS BIGINT), NULL)"


PARSED_ORDERS_CTE = f"""
    parsed_orders AS (
        SELECT path, line_no, len(f) > 4 AS extra_fields,
               {_parse_integer_sql("f[1]")} AS order_id, f[2] AS order_date,
               {_parse_integer_sql("f[3]")} AS order_customer_id, f[4] AS order_status,
               CASE WHEN len(f) < 4 THEN 'short'
                    WHEN order_id IS NULL OR order_customer_id IS NULL THEN 'bad_number'
               END AS problem
        FROM (SELECT *, string_split(line, ',') AS f FROM order_text)
    ), valid_orders AS (
        SELECT *, order_status AS status,
               regexp_extract(order_date, '^[^ -]*(-[^ -]*)?') AS order_month,
               regexp_extract(order_date, '^[^ -]*') AS order_year
        FROM parsed_orders WHERE problem IS NULL
    )"""

PARSED_PRODUCTS_CTE = rf"""
    parsed_products AS (
        SELECT path, line_no, len(f) > 6 AS extra_fields,
               {_parse_integer_sql("f[1]")} AS product_id, {_parse_integer_sql("f[2]")} AS product_cat_id,
               f[3] AS product_name, f[4] AS product_desc,
               CASE WHEN regexp_full_match(f[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND abs(TRY_CAST(f[5] AS DOUBLE)) < 1e9
                    THEN TRY_CAST(f[5] AS DECIMAL(18, 2)) END AS product_price,
               f[6] AS product_image,
               CASE WHEN len(f) < 6 THEN 'short'
                    WHEN product_id IS NULL OR product_cat_id IS NULL OR product_price IS NULL
                    THEN 'bad_number' END AS problem
        FROM (SELECT *, string_split(line, '|') AS f FROM product_text)
    ), valid_products AS (
        SELECT * FROM parsed_products WHERE problem IS NULL
    ), last_products AS (
        SELECT * FROM valid_products
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY path DESC, line_no DESC) = 1
    )"""

# The mean of `product_price`, rounded to cents (half away from zero).
ROUNDED_MEAN_PRICE_EXPR = """
    sign(sum(product_price))
    * ((abs(sum(product_price) * 200)::BIGINT + count(*)) // (2 * count(*))) / 100"""

CATALOGUE_CTE = """
    catalogue AS (
        SELECT DISTINCT * REPLACE (product_price::DOUBLE::DECIMAL(18, 2) AS product_price)
        FROM product_records
    )"""

# Inner join of orders and items on order ID, without deduplication.
ORDER_LINES_CTE = """
    pairs AS (
        SELECT *, epoch_ms(order_date)::DATE AS order_day,
               order_item_subtotal::DECIMAL(18, 2) AS amount
        FROM order_records JOIN order_items ON order_id = order_item_order_id
    )"""

# Deduplicated orders and items, and their inner join on order ID.
SALES_CTE = """
    each_order AS (
        SELECT DISTINCT *, epoch_ms(order_date)::DATE AS order_day FROM order_records
    ), each_item AS (
        SELECT DISTINCT *, coalesce(order_item_subtotal::DECIMAL(18, 2), 0) AS amount
        FROM order_items
    ), sold AS (
        SELECT * FROM each_order JOIN each_item ON order_id = order_item_order_id
    )"""

UPDATES_CTE = """
    each_update AS (
        SELECT DISTINCT * FROM order_updates
    ), last_updates AS (
        SELECT * FROM each_update
        QUALIFY row_number()
                OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
    )"""

LOG_ENTRIES_CTE = r"""
    headed_lines AS (
        SELECT *, regexp_extract(
            line, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) ([A-Z]+) \[([a-z]+)\] ((?s).*)',
            ['time', 'level', 'component', 'message']
        ) AS head, TRY_CAST(head['time'] AS TIMESTAMP) AS logged_at
        FROM log_lines
    ), entries AS (
        SELECT path, line_no, line, logged_at, head.level, head.component, head.message,
               TRY_CAST(regexp_extract(line, ' took=([0-9]{1,18})ms', 1) AS BIGINT) AS took,
               regexp_extract(line, ' order=([0-9]*)', 1) AS digits,
               if(length(digits) <= 18, TRY_CAST(digits AS BIGINT), NULL) AS order_id
        FROM headed_lines
        WHERE strftime(logged_at, '%Y-%m-%d %H:%M:%S.%g') = head.time AND year(logged_at) > 0
    )"""

# Error blocks whose header contains "db", and all lines, with body lines tagged by their block.
ERROR_BLOCKS_CTE = """
    headers AS (
        SELECT h.path, h.line_no AS start_line,
               coalesce(list(d.line_no ORDER BY d.line_no)[4], h.line_no + 200) AS stop_line
        FROM log_lines h
        LEFT JOIN (SELECT * FROM log_lines WHERE contains(line, repeat('*', 29))) d
          ON d.path = h.path AND d.line_no BETWEEN h.line_no + 1 AND h.line_no + 200
        WHERE contains(h.line, 'db') AND regexp_matches(h.line, '(?is)error.*exception')
        GROUP BY h.path, h.line_no
    ), successions AS (
        SELECT a.path, a.start_line AS earlier, min(b.start_line) AS start_line,
               arg_min(b.stop_line, b.start_line) AS stop_line
        FROM headers a JOIN headers b ON a.path = b.path AND a.stop_line < b.start_line
        GROUP BY a.path, a.start_line
    ), blocks AS (
        SELECT path, min(start_line) AS start_line, arg_min(stop_line, start_line) AS stop_line
        FROM headers GROUP BY path
        UNION ALL
        SELECT s.path, s.start_line, s.stop_line
        FROM blocks b JOIN successions s ON s.path = b.path AND s.earlier = b.start_line
    ), placed_lines AS (
        SELECT l.*, b.start_line
        FROM log_lines l LEFT JOIN blocks b
          ON b.path = l.path AND l.line_no > b.start_line AND l.line_no <= b.stop_line
    )"""

HIGHLIGHTED_LINE_EXPR = (
    r"replace(regexp_replace(line, '[ \t\r\v\f]+$', ''), 'db', '[db]')"
)

# Label each node with the smallest node reachable over the bidirectional edges `links (a, b)`.
CONNECTED_COMPONENTS_CTE = """
    reached AS (
        SELECT a AS node, a AS origin FROM links
        UNION
        SELECT b, origin FROM reached JOIN links ON node = a WHERE origin < b
    ), components AS (
        SELECT node, min(origin) AS component FROM reached GROUP BY node
    )"""
