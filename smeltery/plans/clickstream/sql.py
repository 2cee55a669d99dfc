"""Reference DuckDB SQL over the input tables, used by the tests to verify the clickstream queries."""

from smeltery.plans.topic.sql import TOPIC_EVENTS

CLICKS = "clicks AS (SELECT DISTINCT * FROM clickstream_events)"
_SESSION_WINDOW = "PARTITION BY session_id ORDER BY event_time, event_id"
_EVENT_TYPES = "('page_view', 'product_click', 'add_to_cart', 'checkout_start', 'purchase', 'cart_abandon')"

CLICKSTREAM_RULE_VIOLATIONS = f"""
WITH {CLICKS},
verdicts AS (
    SELECT event_id, session_id,
           unnest(['event_type', 'page', 'product_category', 'device', 'browser', 'traffic_source',
                   'product_id', 'price', 'quantity', 'total_value']) AS rule,
           unnest([event_type IN {_EVENT_TYPES},
                   page IN ('home', 'category_page', 'product_page', 'cart', 'checkout'),
                   product_category IN ('electronics', 'books', 'fashion', 'home', 'sports'),
                   device IN ('mobile', 'desktop', 'tablet'),
                   browser IN ('Chrome', 'Safari', 'Edge', 'Firefox'),
                   traffic_source IN ('organic', 'google_ads', 'email', 'direct'),
                   length(product_id) > 0, price >= 20 AND price <= 800, quantity IN (1, 2),
                   abs(price * quantity - total_value) <= 0.005]) AS holds
    FROM clicks
)
SELECT event_id, rule, session_id FROM verdicts WHERE holds IS NOT TRUE"""

CLICKSTREAM_SILVER_CLEAN = f"""
WITH {CLICKS},
offered AS (
    SELECT *, CASE WHEN coalesce(product_id, '') = ''
                    AND event_type IN ('add_to_cart', 'checkout_start', 'purchase', 'cart_abandon')
                   THEN last_value(CASE WHEN event_type = 'product_click' THEN nullif(product_id, '') END IGNORE NULLS)
                        OVER ({_SESSION_WINDOW}) END AS filler
    FROM clicks
)
SELECT * EXCLUDE (filler)
         REPLACE (coalesce(nullif(product_id, ''), filler) AS product_id, round(price * quantity, 2) AS total_value),
       filler IS NOT NULL AS product_filled
FROM offered"""

SESSION_FUNNEL = """
WITH seen AS (SELECT list(DISTINCT event_type) AS types FROM clickstream_events GROUP BY session_id),
steps AS (
    SELECT *, list(step) OVER (ORDER BY step_no) AS needed
    FROM (VALUES (1, 'page_view'), (2, 'product_click'), (3, 'add_to_cart'), (4, 'checkout_start'), (5, 'purchase'))
        s (step_no, step)
),
counts AS (SELECT step_no, step, (SELECT count(*) FROM seen WHERE list_has_all(types, needed)) AS sessions FROM steps)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) AS share_of_previous,
       sessions / nullif(first_value(sessions) OVER (ORDER BY step_no), 0) AS share_of_first
FROM counts"""

_SESSIONS = f"""{CLICKS},
sessions AS (
    SELECT *
    FROM (SELECT session_id, user_id, traffic_source, device, country FROM clicks
          QUALIFY row_number() OVER ({_SESSION_WINDOW}) = 1)
    JOIN (SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
                 list(DISTINCT event_type) AS types,
                 coalesce(sum(total_value) FILTER (event_type = 'purchase'), 0) AS revenue
          FROM clicks GROUP BY session_id)
        USING (session_id)
)"""

SESSION_OUTCOMES = f"""
WITH {_SESSIONS}
SELECT session_id, user_id, traffic_source, started_at, ended_at, event_count,
       CASE WHEN list_contains(types, 'purchase') THEN 'purchased'
            WHEN list_has_any(types, ['add_to_cart', 'checkout_start', 'cart_abandon']) THEN 'abandoned'
            ELSE 'browsed' END AS outcome,
       revenue
FROM sessions"""

CONVERSION_BY_ENTRY = f"""
WITH {_SESSIONS}
SELECT grouping(traffic_source, device, country)::INTEGER AS rolled_up, traffic_source, device, country,
       count(*) AS sessions,
       count(*) FILTER (list_contains(types, 'add_to_cart')) AS carts,
       count(*) FILTER (list_contains(types, 'purchase')) AS buyers, buyers / count(*) AS conversion,
       sum(revenue) AS revenue
FROM sessions GROUP BY CUBE (traffic_source, device, country) HAVING count(*) > 0"""

SESSION_STEP_VIOLATIONS = """
WITH firsts AS (SELECT session_id, event_type, min(event_time) AS first_at FROM clickstream_events GROUP BY ALL)
SELECT own.session_id, step, required_step, own.first_at AS step_at, needed.first_at AS required_at,
       if(needed.first_at IS NULL, 'missing', 'out_of_order') AS problem
FROM firsts own
JOIN (VALUES ('product_click', 'page_view'), ('add_to_cart', 'product_click'), ('checkout_start', 'add_to_cart'),
             ('cart_abandon', 'add_to_cart'), ('purchase', 'checkout_start')) rules (step, required_step)
    ON step = own.event_type
LEFT JOIN firsts needed ON needed.session_id = own.session_id AND needed.event_type = required_step
WHERE needed.first_at IS NULL OR needed.first_at > own.first_at"""

ABANDONED_CART_RECOVERY = f"""
WITH {CLICKS}
SELECT cart.event_id, cart.user_id, cart.product_id, cart.total_value, cart.event_time AS abandoned_at,
       bought.event_time AS recovered_at, bought.event_id AS purchase_event_id
FROM (SELECT * FROM clicks WHERE event_type = 'cart_abandon') cart
LEFT JOIN (SELECT * FROM clicks WHERE event_type = 'purchase' AND user_id <> '' AND product_id <> '') bought
    ON bought.user_id = cart.user_id AND bought.product_id = cart.product_id
   AND bought.event_time > cart.event_time AND bought.event_time <= cart.event_time + INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY cart.event_id ORDER BY bought.event_time, bought.event_id) = 1"""

EVENT_TRANSITIONS = f"""
WITH {CLICKS},
steps AS (
    SELECT event_type AS from_type, lead(event_type) OVER session AS to_type,
           (epoch_us(lead(event_time) OVER session) - epoch_us(event_time)) / 1e6 AS seconds
    FROM clicks WINDOW session AS ({_SESSION_WINDOW})
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       avg(seconds) AS mean_seconds
FROM steps GROUP BY from_type, to_type"""

TOP_SESSION_PATHS = f"""
WITH {CLICKS},
paths AS (SELECT string_agg(event_type, '>' ORDER BY event_time, event_id) AS path FROM clicks GROUP BY session_id)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INTEGER AS place, path, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM paths GROUP BY path QUALIFY place <= 20"""

UNIFIED_DAILY_STEPS = f"""
WITH {TOPIC_EVENTS}, {CLICKS},
renamed AS (
    SELECT 'topic' AS source, event_time, session_id, price, quantity,
           CASE event_type WHEN 'product_view' THEN 'product_click' WHEN 'checkout' THEN 'checkout_start'
                           WHEN 'payment' THEN 'purchase' ELSE event_type END AS name
    FROM first_delivered
    UNION ALL SELECT 'clickstream', event_time, session_id, price, quantity, event_type FROM clicks
)
SELECT source, (event_time AT TIME ZONE 'UTC')::DATE AS date, if(name IN {_EVENT_TYPES}, name, 'other') AS step,
       count(*) AS event_count, count(DISTINCT session_id) AS sessions, sum(price * quantity) AS amount
FROM renamed GROUP BY ALL"""

PURCHASE_ATTRIBUTION = f"""
WITH {CLICKS},
entries AS (SELECT * FROM clicks QUALIFY row_number() OVER ({_SESSION_WINDOW}) = 1),
touches AS (
    SELECT (p.event_time AT TIME ZONE 'UTC')::DATE AS date, s.traffic_source, coalesce(p.total_value, 0) AS value,
           row_number() OVER (PARTITION BY p.event_id ORDER BY s.event_time, s.session_id) AS place,
           count(*) OVER (PARTITION BY p.event_id) AS places
    FROM clicks p JOIN entries own ON own.session_id = p.session_id
    JOIN entries s ON s.user_id IS NOT DISTINCT FROM own.user_id
    WHERE p.event_type = 'purchase' AND (s.session_id = own.session_id OR own.user_id <> ''
        AND s.event_time BETWEEN p.event_time - INTERVAL 168 HOURS AND p.event_time)
)
SELECT date, traffic_source, count(*) AS touches, sum(if(place = 1, value, 0)) AS first_revenue,
       sum(if(place = places, value, 0)) AS last_revenue, sum(value / places) AS linear_revenue
FROM touches GROUP BY ALL"""
