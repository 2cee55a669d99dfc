"""What the sales queries return, in plain DuckDB SQL over the input tables. The tests compare the two."""

CSV_CELLS = r"""
csv_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '\"', '"') ELSE cell END, '')
    ) AS cells
    FROM landing_lines
),
csv_rows AS (SELECT * FROM csv_lines WHERE line_no > 1 AND trim(line, ' ') <> '')"""

_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?"


def csv_cell(position: int, data_type: str) -> str:
    pattern = {"DOUBLE": _NUMBER_PATTERN, "TIMESTAMP": _TIMESTAMP_PATTERN}.get(
        data_type, _INTEGER_PATTERN
    )
    cell = f"trim(cells[{position}], ' ')"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN try_cast({cell} AS {data_type}) END"


_LANDED = f"""{CSV_CELLS},
landed_orders AS (
    SELECT file_name, landed_at, cells,
           {csv_cell(1, "BIGINT")} AS order_id, {csv_cell(2, "BIGINT")} AS customer_id,
           {csv_cell(3, "BIGINT")} AS product_id, {csv_cell(4, "INTEGER")} AS quantity,
           {csv_cell(5, "TIMESTAMP")} AS order_date
    FROM csv_rows WHERE folder = 'orders'
),
landed_sales AS (
    SELECT o.order_date::DATE AS date, o.quantity * p.price AS total_value,
           greatest(o.landed_at, c.landed_at, p.landed_at) AS complete_at
    FROM landed_orders o
    JOIN (SELECT landed_at, {csv_cell(1, "BIGINT")} AS customer_id FROM csv_rows WHERE folder = 'customers') c
        USING (customer_id)
    JOIN (SELECT landed_at, {csv_cell(1, "BIGINT")} AS product_id, {csv_cell(4, "DOUBLE")} AS price
          FROM csv_rows WHERE folder = 'products') p
        USING (product_id)
)"""

SALES = """
sales AS (
    SELECT o.order_id, o.customer_id, c.name AS customer_name, c.city, o.product_id, p.name AS product_name,
           p.category, p.price, o.quantity, o.order_date
    FROM shop_orders o
    JOIN shop_customers c ON c.customer_id = o.customer_id
    JOIN shop_products p ON p.product_id = o.product_id
)"""

ORDER_DAY = "(order_date AT TIME ZONE 'UTC')::DATE"
IS_VALID_SALE = "coalesce(price > 0 AND quantity > 0 AND order_date IS NOT NULL, false)"

_DEDUP_CONDITION = """row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date DESC, quantity DESC, price DESC, customer_id DESC, customer_name DESC, city DESC,
             product_id DESC, product_name DESC, category DESC) = 1"""

_SILVER = f"""{SALES},
kept AS (SELECT * FROM sales QUALIFY {_DEDUP_CONDITION}),
silver AS (SELECT * FROM kept WHERE {IS_VALID_SALE}),
gold AS (SELECT *, quantity * price AS total_value FROM silver)"""

SALES_LAYERS_FROM_CSV = f"""
WITH {_LANDED}
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, sum(total_value) AS revenue
FROM landed_sales GROUP BY date"""

BRONZE_ORDERS_CSV = f"""
WITH {_LANDED}
SELECT file_name, order_id, customer_id, product_id, quantity, order_date AT TIME ZONE 'UTC' AS order_date,
       len(cells) <> 5 OR len(list_filter(cells, lambda cell: trim(cell, ' ') <> ''))
           > list_count([order_id, customer_id, product_id, quantity, epoch_us(order_date)]) AS malformed
FROM landed_orders"""

DAILY_SALES_INCREMENTAL_REFRESH = f"""
WITH {_LANDED},
refreshes AS (
    SELECT max(landed_at) AS refreshed_at
    FROM landing_lines GROUP BY date_trunc('quarter', landed_at AT TIME ZONE 'UTC')
)
SELECT refreshed_at, date, sum(total_value) AS revenue
FROM refreshes JOIN landed_sales ON complete_at <= refreshed_at GROUP BY ALL"""

_NARROWEST_TYPE = rf"""
CASE WHEN bool_and(regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
     WHEN bool_and(regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
     WHEN bool_and(regexp_full_match(cell, '-?(\d+\.?\d*|\.\d+)')) THEN 'double'
     WHEN bool_and(regexp_full_match(cell, '{_TIMESTAMP_PATTERN}') AND try_cast(cell AS TIMESTAMP) IS NOT NULL)
     THEN CASE WHEN max(length(cell)) = 10 THEN 'date' ELSE 'timestamp' END
END"""

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_CELLS},
all_cells AS (
    SELECT folder, file_name, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position FROM csv_lines
),
types AS (
    SELECT folder, file_name, position, count(*) AS filled_cells, {_NARROWEST_TYPE} AS type
    FROM all_cells WHERE line_no > 1 AND cell IS NOT NULL
    GROUP BY GROUPING SETS ((folder, file_name, position), (folder, position))
)
SELECT h.folder, h.file_name, h.position::INTEGER AS position, coalesce(h.cell, '') AS column_name,
       coalesce(own.filled_cells, 0) AS filled_cells,
       coalesce(own.type, 'string') AS file_type, coalesce(shared.type, 'string') AS folder_type
FROM all_cells h
LEFT JOIN types own ON own.file_name = h.file_name AND own.position = h.position
LEFT JOIN types shared ON shared.file_name IS NULL AND shared.folder = h.folder AND shared.position = h.position
WHERE h.line_no = 1"""

SILVER_SALES_FLAT = f"WITH {SALES} SELECT * FROM sales"

GOLD_DAILY_SALES = f"""
WITH {SALES}
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, sum(quantity * price) AS revenue
FROM (SELECT *, {ORDER_DAY} AS date FROM sales) GROUP BY date"""

SALES_QUALITY_LAYERS = f"WITH {_SILVER} SELECT * FROM gold"

FRAUD_ORDERS_QUARANTINE = (
    f"WITH {_SILVER} SELECT * FROM silver WHERE quantity > 100 OR price > 10000"
)


def _rule_counts(layer: str, rule: str, action: str, condition: str) -> str:
    return f"""
SELECT '{layer}' AS layer, '{rule}' AS rule, '{action}' AS action, count(*) AS checked_rows,
       count(*) FILTER (({condition}) IS NOT TRUE) AS failed_rows
FROM {"kept" if layer == "silver" else "gold"}"""


EXPECTATION_METRICS = f"WITH {_SILVER}" + "\nUNION ALL".join(
    [
        _rule_counts("silver", "valid_customer", "drop", "customer_id IS NOT NULL"),
        _rule_counts("silver", "valid_product", "drop", "product_id IS NOT NULL"),
        _rule_counts("silver", "valid_price", "drop", "price > 0"),
        _rule_counts("silver", "valid_quantity", "drop", "quantity > 0"),
        _rule_counts("silver", "valid_date", "drop", "order_date IS NOT NULL"),
        _rule_counts("silver", "unique_order", "monitor", "order_id IS NOT NULL"),
        _rule_counts("gold", "valid_revenue", "fail", "total_value >= 0"),
        _rule_counts("gold", "suspicious_high_value", "monitor", "total_value < 10000"),
        _rule_counts("gold", "suspicious_quantity", "monitor", "quantity < 100"),
    ]
)

SILVER_REJECTED_ROWS = f"""
WITH {SALES}
SELECT order_id, customer_id, product_id, price, quantity, order_date,
       concat_ws(',', CASE WHEN (price > 0) IS NOT TRUE THEN 'valid_price' END,
                      CASE WHEN (quantity > 0) IS NOT TRUE THEN 'valid_quantity' END,
                      CASE WHEN order_date IS NULL THEN 'valid_date' END) AS failed_rules
FROM sales WHERE NOT {IS_VALID_SALE}"""

SILVER_SALES_VALIDATE_FIRST = f"""
WITH {SALES}
SELECT * FROM sales WHERE {IS_VALID_SALE} QUALIFY order_id IS NULL OR {_DEDUP_CONDITION}"""

GOLD_FAIL_GATE = f"""
WITH {SALES},
offers AS (
    SELECT attempt, count(offered) AS offered_rows,
           count(offered) FILTER ((quantity * price >= 0) IS NOT TRUE) AS failed_rows,
           coalesce(sum(quantity * price), 0) AS revenue
    FROM (VALUES (1), (2)) attempts (attempt)
    LEFT JOIN (SELECT *, 1 AS offered FROM sales WHERE {IS_VALID_SALE} UNION ALL SELECT *, 2 FROM sales) ON offered = attempt
    GROUP BY attempt
)
SELECT o.attempt, o.offered_rows, o.failed_rows, o.failed_rows = 0 AS published,
       coalesce(good.offered_rows, 0) AS table_rows, coalesce(good.revenue, 0) AS table_revenue
FROM offers o ASOF LEFT JOIN (SELECT * FROM offers WHERE failed_rows = 0) good ON o.attempt >= good.attempt"""

ORDERS_ONE_PER_ID = """
SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM shop_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY order_date DESC, quantity DESC, customer_id DESC, product_id DESC) = 1"""

ORDER_ID_CONFLICTS = """
SELECT order_id, count(*) AS copies, count(DISTINCT (customer_id, product_id, quantity, order_date)) AS variants,
       concat_ws(',', CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
                      CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
                      CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
                      CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END) AS differing_columns
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

_ORDER_STATUSES = """
statuses AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'missing'
                WHEN customer_id IN (SELECT customer_id FROM shop_customers) THEN 'ok'
                ELSE 'unknown' END AS customer_status,
           CASE WHEN product_id IS NULL THEN 'missing'
                WHEN product_id IN (SELECT product_id FROM shop_products) THEN 'ok' ELSE 'unknown' END AS product_status
    FROM shop_orders
),
unmatched AS (SELECT * FROM statuses WHERE customer_status <> 'ok' OR product_status <> 'ok')"""

ORDERS_WITHOUT_DIMENSION = f"WITH {_ORDER_STATUSES} SELECT * FROM unmatched"

SALES_LAYER_RECONCILIATION = f"""
WITH {_SILVER}, {_ORDER_STATUSES},
counts AS (
    SELECT (SELECT count(*) FROM shop_orders) AS bronze_rows, (SELECT count(*) FROM unmatched) AS unmatched_rows,
           (SELECT count(*) FROM sales) AS joined_rows, (SELECT count(*) FROM kept) AS kept_rows,
           (SELECT count(*) FROM silver) AS silver_rows
)
SELECT bronze_rows, unmatched_rows, joined_rows - bronze_rows + unmatched_rows AS multiplied_rows, joined_rows,
       joined_rows - kept_rows AS duplicate_rows, kept_rows - silver_rows AS dropped_rows, silver_rows
FROM counts"""

SALES_ROLLUP = f"""
WITH {SALES},
dated AS (SELECT *, year({ORDER_DAY})::INTEGER AS year, month({ORDER_DAY})::INTEGER AS month FROM sales)
SELECT (4 - grouping(year) - grouping(month) - grouping(category) - grouping(city))::INTEGER AS depth,
       year, month, category, city, count(*) AS sale_rows, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS units, sum(quantity * price) AS revenue
FROM dated GROUP BY ROLLUP (year, month, category, city) HAVING count(*) > 0"""

TOP_PRODUCTS_PER_MONTH = f"""
WITH {SALES},
sold AS (
    SELECT date_trunc('month', {ORDER_DAY})::DATE AS month, category, product_id,
           sum(quantity)::BIGINT AS units, sum(quantity * price) AS revenue
    FROM sales WHERE order_date IS NOT NULL AND quantity > 0 GROUP BY ALL
)
SELECT month, category,
       row_number() OVER (PARTITION BY month, category ORDER BY units DESC, product_id)::INTEGER AS place,
       product_id, units, revenue
FROM sold QUALIFY place <= 5"""

SUSPICIOUS_CUSTOMERS = f"""
WITH {_SILVER}
SELECT customer_id, count(*) AS order_count, count(*) FILTER (total_value >= 10000) AS high_value_orders,
       count(*) FILTER (quantity >= 100) AS high_quantity_orders,
       count(*) FILTER (quantity > 100 OR price > 10000) AS fraud_orders,
       sum(total_value) FILTER (flagged) AS flagged_value, max(order_date) FILTER (flagged) AS last_flagged_at
FROM (SELECT *, total_value >= 10000 OR quantity >= 100 AS flagged FROM gold)
GROUP BY customer_id HAVING bool_or(flagged)"""

DAILY_REVENUE_FORECAST = f"""
WITH {SALES},
used AS (
    SELECT category, {ORDER_DAY} - DATE '1970-01-01' AS day, sum(quantity * price) AS revenue
    FROM sales WHERE {IS_VALID_SALE} AND quantity <= 100 AND price <= 10000 GROUP BY ALL
),
calendar AS (
    SELECT category, last_day, unnest(range(first_day, last_day + 15)) AS day
    FROM (SELECT DISTINCT category, min(day) OVER () AS first_day, max(day) OVER () AS last_day FROM used)
    WHERE last_day - first_day + 1 >= 14
),
centred AS (
    SELECT c.category, c.day, c.day <= last_day AS known, coalesce(revenue, 0) AS y,
           c.day - avg(c.day) FILTER (known) OVER weekday AS x, avg(y) FILTER (known) OVER weekday AS level
    FROM calendar c LEFT JOIN used u ON u.category IS NOT DISTINCT FROM c.category AND u.day = c.day
    WINDOW weekday AS (PARTITION BY c.category, (c.day % 7 + 7) % 7)
)
SELECT category, DATE '1970-01-01' + day::INTEGER AS date,
       level + x * regr_slope(y - level, x) FILTER (known) OVER (PARTITION BY category) AS forecast
FROM centred QUALIFY NOT known"""

SALES_CATALOG_REFRESH = f"""
WITH {SALES}
SELECT refresh_no, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, sum(quantity * price) AS revenue,
       count(*) AS sale_rows
FROM (SELECT *, {ORDER_DAY} AS date, unnest([1, 2]) AS refresh_no FROM sales)
WHERE refresh_no = 2 OR year(date) < 2026 GROUP BY refresh_no, date"""

BRONZE_SCHEMA_EVOLUTION = f"""
WITH {CSV_CELLS.replace("landing_lines", "drifting_lines")},
headers AS (
    SELECT file_name, ['order_id', 'customer_id', 'product_id', 'quantity', 'order_date'] AS declared,
           [CASE name WHEN 'client_id' THEN 'customer_id' WHEN 'qty' THEN 'quantity' WHEN 'ordered_at' THEN 'order_date'
                      ELSE name END
            FOR name IN [nullif(lower(trim(replace(cell, chr(65279), ''), ' ')), '') FOR cell IN cells]] AS names
    FROM csv_lines WHERE line_no = 1
),
by_name AS (
    SELECT file_name, [r.cells[list_position(names, name)] FOR name IN declared] AS cells,
           [name || '=' || r.cells[list_position(names, name)]
            FOR name IN list_distinct(names) IF NOT list_contains(declared, name)] AS others
    FROM csv_rows r LEFT JOIN headers USING (file_name)
)
SELECT file_name, {csv_cell(1, "BIGINT")} AS order_id, {csv_cell(2, "BIGINT")} AS customer_id,
       {csv_cell(3, "BIGINT")} AS product_id, {csv_cell(4, "INTEGER")} AS quantity,
       {csv_cell(5, "TIMESTAMP")} AT TIME ZONE 'UTC' AS order_date,
       list_sort([other FOR other IN coalesce(others, []) IF other IS NOT NULL]) AS added
FROM by_name"""

BRONZE_CSV_INFERRED_LOAD = f"""
WITH {CSV_CELLS},
files AS (
    SELECT folder, file_name, cells AS names,
           unnest(if(landed_at < TIMESTAMPTZ '2025-10-01 00:00:00+00', [1, 2], [2])) AS refresh_no
    FROM csv_lines WHERE line_no = 1
),
all_cells AS (
    SELECT refresh_no, f.folder, column_name, cells[list_position(names, column_name)] AS cell
    FROM (SELECT DISTINCT refresh_no, folder, unnest(names) AS column_name FROM files)
    JOIN files f USING (refresh_no, folder) JOIN csv_rows USING (file_name) WHERE column_name IS NOT NULL
),
types AS (
    SELECT refresh_no, folder, column_name, {_NARROWEST_TYPE} AS type FROM all_cells WHERE cell IS NOT NULL GROUP BY ALL
)
SELECT refresh_no, folder, column_name, coalesce(type, 'string') AS data_type,
       try_cast(if(type IN ('int', 'bigint'), cell, NULL) AS BIGINT) AS long_value,
       try_cast(if(type = 'double', cell, NULL) AS DOUBLE) AS double_value,
       try_cast(if(type IN ('date', 'timestamp'), cell, NULL) AS TIMESTAMP) AT TIME ZONE 'UTC' AS time_value,
       if(type IS NULL, cell, NULL) AS text_value
FROM all_cells LEFT JOIN types USING (refresh_no, folder, column_name)"""

SALES_REFRESH_FROM_CHANGE_FEED = """
WITH customers AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (PARTITION BY table_version, id ORDER BY name DESC, city DESC) = 1
)
SELECT table_version, city, count(*) AS sale_rows, count(DISTINCT id) AS customers, sum(quantity * price) AS revenue
FROM shop_orders JOIN customers ON id = customer_id JOIN shop_products USING (product_id) GROUP BY ALL"""

UNIQUE_ORDER_RULE = f"""
WITH {SALES},
judged AS (SELECT order_id, quantity * price AS value, order_id IS NOT NULL AND {_DEDUP_CONDITION} AS passes FROM sales),
counts AS (
    SELECT count(*) AS offered, count(DISTINCT order_id) AS ids, coalesce(sum(value), 0) AS revenue,
           coalesce(sum(value) FILTER (passes), 0) AS passing_revenue
    FROM judged
)
SELECT unnest([1, 2, 3, 4]) AS attempt, unnest(['monitor', 'drop', 'fail', 'fail']) AS action,
       unnest([offered, offered, offered, ids]) AS checked_rows,
       unnest([offered - ids, offered - ids, offered - ids, 0]) AS failed_rows,
       unnest([true, true, offered = ids, true]) AS published, unnest([offered, ids, ids, ids]) AS table_rows,
       ids AS table_ids, unnest([revenue, passing_revenue, passing_revenue, passing_revenue]) AS table_revenue
FROM counts"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {_SILVER},
dated AS (
    SELECT *, date_trunc('month', {ORDER_DAY})::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM gold
),
calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM dated)) + 1)) AS age
    FROM dated GROUP BY cohort_month
),
months AS (
    SELECT c.cohort_month, age::INTEGER AS months_since, cohort_customers,
           count(DISTINCT customer_id) AS active_customers, active_customers / cohort_customers AS retention,
           coalesce(sum(total_value), 0) AS revenue
    FROM calendar c
    LEFT JOIN dated d ON d.cohort_month = c.cohort_month AND date_diff('month', d.cohort_month, d.month) = age
    GROUP BY c.cohort_month, age, cohort_customers
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_customers AS lifetime_value
FROM months"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM shop_orders WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY customer_id, product_id
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers,
           count(*) / (a.buyers + b.buyers - count(*)) AS similarity
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)::INTEGER AS place,
       other_product_id, shared_buyers, similarity
FROM pairs QUALIFY place <= 5"""
