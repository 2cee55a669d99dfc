"""DuckDB reference queries that the tests use to compute each streaming job's expected output from its full input."""

from smeltery.plans.admissions.sql import IS_UPSERT, STAY_SECONDS
from smeltery.plans.clickstream.sql import CLICKS
from smeltery.plans.customers.sql import (
    PROFILE_HASH,
    PROFILE_PRECEDENCE,
    VERSION_COLUMNS,
)
from smeltery.plans.sales.sql import (
    CSV_CELLS,
    ORDER_DAY,
    SALES,
    IS_VALID_SALE,
    csv_cell,
)
from smeltery.plans.topic.sql import TOPIC_EVENTS, json_body, json_fields
from smeltery.sources.datasets import SCHEMAS
from smeltery.sources.events import SHOP_FIELDS

TOPIC_INGEST_STREAM = f"""
WITH {TOPIC_EVENTS}
SELECT partition_no, msg_offset, enqueued_at, {", ".join(SHOP_FIELDS)} FROM delivered"""

STREAM_EVENT_DEDUP = f"WITH {TOPIC_EVENTS} SELECT {', '.join(SHOP_FIELDS)}, enqueued_at FROM first_delivered"

CLICKSTREAM_LOG_INGEST = f"""
WITH decoded AS (
    SELECT file_name, {json_fields(SCHEMAS["clickstream_events"])}
    FROM (SELECT file_name, {json_body("line")} AS body FROM clickstream_log)
)
SELECT * FROM decoded WHERE event_id IS NOT NULL AND event_time IS NOT NULL"""

BRONZE_CUSTOMERS_CSV_STREAM = f"""
WITH {CSV_CELLS}
SELECT file_name, {csv_cell(1, "BIGINT")} AS customer_id, cells[2] AS name, cells[3] AS city
FROM csv_rows WHERE folder = 'customers'"""

STREAM_PAYMENT_WINDOWS = f"""
WITH {TOPIC_EVENTS}
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, payment_method,
       count(*) AS payments, sum(price * quantity) AS revenue
FROM first_delivered WHERE event_type = 'payment' AND status = 'confirmed' GROUP BY ALL"""

STREAM_CATEGORY_TREND = f"""
WITH {CLICKS}
SELECT to_timestamp((floor(epoch(event_time) / 900) - back) * 900) AS window_start, product_category,
       count(*) FILTER (event_type = 'product_click') AS product_clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS carts, count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back
      FROM clicks WHERE event_type IN ('product_click', 'add_to_cart', 'purchase'))
GROUP BY ALL"""

STREAM_DEPARTMENT_TOTALS = f"""
SELECT hospital_id, department, sum(weight)::BIGINT AS admissions,
       sum(if(discharge_time IS NULL, weight, 0))::BIGINT AS open_stays,
       sum(weight * coalesce({STAY_SECONDS}, 0)::BIGINT)::BIGINT AS stay_seconds
FROM (SELECT *, if({IS_UPSERT}, 1, -1) AS weight FROM patient_feed) GROUP BY ALL HAVING admissions <> 0"""

STREAM_CART_TIMEOUTS = """
WITH carts AS (
    SELECT session_id, min(event_time) AS opened_at, min(event_time) + INTERVAL 30 MINUTES AS deadline
    FROM clickstream_events WHERE event_type = 'add_to_cart' GROUP BY session_id
),
judged AS (
    SELECT carts.*, event_type, event_time, (SELECT max(event_time) FROM clickstream_events) > deadline AS overdue
    FROM carts
    LEFT JOIN (SELECT * FROM clickstream_events WHERE event_type IN ('purchase', 'cart_abandon')) closer
        ON closer.session_id = carts.session_id AND event_time >= opened_at AND event_time <= deadline
    QUALIFY row_number() OVER (PARTITION BY carts.session_id ORDER BY event_time, event_type = 'purchase' DESC) = 1
)
SELECT session_id, opened_at,
       CASE WHEN event_type = 'purchase' THEN 'purchased' WHEN event_type = 'cart_abandon' THEN 'abandoned'
            WHEN overdue THEN 'timed_out' ELSE 'open' END AS state,
       coalesce(event_time, CASE WHEN overdue THEN deadline END) AS closed_at
FROM judged"""

STREAM_CHECKOUT_PAYMENT_MATCH = f"""
WITH {TOPIC_EVENTS}
SELECT c.event_id AS checkout_id, c.session_id, c.event_time AS checkout_at, p.event_id AS payment_id,
       p.event_time AS paid_at
FROM (SELECT * FROM first_delivered WHERE event_type = 'checkout') c
LEFT JOIN (SELECT * FROM first_delivered WHERE event_type = 'payment') p
    ON p.session_id = c.session_id AND p.event_time >= c.event_time
    AND p.event_time <= c.event_time + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p.event_time, p.event_id) = 1"""

STREAM_SESSION_VISITS = f"""
WITH {TOPIC_EVENTS},
paced AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time) + INTERVAL 30 MINUTES
               AS resumes
    FROM first_delivered WHERE session_id IS NOT NULL
)
SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'payment') AS payments
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY session_id ORDER BY event_time) AS visit FROM paced)
GROUP BY session_id, visit"""

STREAM_SALES_EXPECTATIONS = f"""
WITH {SALES}
SELECT {ORDER_DAY} AS date,
       CASE WHEN NOT {IS_VALID_SALE} THEN 'dropped' WHEN quantity > 100 OR price > 10000 THEN 'fraud' ELSE 'clean' END AS route,
       count(*) AS sale_rows, sum(quantity * price) AS revenue
FROM sales GROUP BY ALL"""

STREAM_CUSTOMER_HISTORY = f"""
WITH dated AS (
    SELECT *, {PROFILE_HASH} AS row_hash, regis_date::TIMESTAMP AT TIME ZONE 'UTC' AS effective_from
    FROM customer_profiles WHERE customer_id IS NOT NULL AND regis_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, regis_date ORDER BY {PROFILE_PRECEDENCE}) = 1
),
opened AS (
    SELECT * FROM dated
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY regis_date)
)
SELECT {VERSION_COLUMNS}, lead(effective_from) OVER history IS NULL AS is_current, effective_from,
       lead(effective_from) OVER history AS end_date
FROM opened WINDOW history AS (PARTITION BY customer_id ORDER BY regis_date)"""
