"""What the topic queries return, in plain DuckDB SQL over the input tables. The tests compare the two."""

from smeltery.sources.events import SHOP_EVENT_SCHEMA, SHOP_FIELDS

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def json_fields(schema: str) -> str:
    """A select list that takes each field of ``schema`` from the JSON object in ``body``, if rightly typed."""

    def field(name: str, data_type: str) -> str:
        kind = f"json_type(body, '$.{name}')"
        text = f"json_extract_string(body, '$.{name}')"
        condition, value = {
            "string": (f"{kind} = 'VARCHAR'", text),
            "timestamp": (
                f"regexp_full_match({text}, '{_ISO_TIMESTAMP_PATTERN}')",
                f"try_cast({text} AS TIMESTAMP) AT TIME ZONE 'UTC'",
            ),
            "double": (
                f"{kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT')",
                f"try_cast({text} AS DOUBLE)",
            ),
            "int": (f"{kind} IN ('BIGINT', 'UBIGINT')", f"try_cast({text} AS INTEGER)"),
        }[data_type]
        return f"CASE WHEN {condition} THEN {value} END AS {name}"

    return ",\n".join(field(*column.split()) for column in schema.split(","))


def json_body(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


TOPIC_EVENTS = f"""
texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_messages),
decoded AS (SELECT *, {json_fields(SHOP_EVENT_SCHEMA)} FROM (SELECT *, {json_body("text")} AS body FROM texts)),
delivered AS (SELECT * FROM decoded WHERE event_id IS NOT NULL AND event_time IS NOT NULL),
first_delivered AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at, partition_no, msg_offset) = 1
)"""

TOPIC_DEAD_LETTERS = f"""
WITH {TOPIC_EVENTS}
SELECT partition_no, msg_offset, enqueued_at,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN text IS NULL THEN 'not_utf8'
            WHEN body IS NULL THEN 'not_object' WHEN event_id IS NULL THEN 'no_event_id'
            ELSE 'bad_event_time' END AS reason,
       coalesce(octet_length(msg_value), 0)::INTEGER AS value_bytes
FROM decoded WHERE event_id IS NULL OR event_time IS NULL"""

TOPIC_RULE_METRICS = f"""
WITH {TOPIC_EVENTS},
verdicts AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date,
           unnest(['known_type', 'payment_fields', 'price_range', 'quantity_range', 'key_is_session']) AS rule,
           unnest([event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout', 'payment'),
                   if(event_type = 'payment',
                      status = 'confirmed' AND payment_method IN ('credit_card', 'paypal', 'pix', 'debit_card'),
                      coalesce(status, payment_method) IS NULL),
                   price >= 20 AND price <= 800, quantity IN (1, 2, 3), msg_key = encode(session_id)]) AS holds
    FROM first_delivered
)
SELECT date, rule, count(*) AS checked_events, count(*) FILTER (holds IS NOT TRUE) AS failed_events
FROM verdicts GROUP BY ALL"""

TOPIC_PARTITION_LOAD = """
WITH top_keys AS (
    SELECT partition_no, lower(hex(msg_key)) AS top_key_hex, count(*) AS sent
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY sent DESC, top_key_hex) = 1
)
SELECT partition_no, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(DISTINCT msg_key) AS distinct_keys,
       count(*) - count(msg_key) AS unkeyed, top_key_hex, coalesce(sent, 0) AS top_key_messages
FROM topic_messages LEFT JOIN top_keys USING (partition_no) GROUP BY partition_no, top_key_hex, sent"""

TOPIC_LATE_EVENTS = f"""
WITH {TOPIC_EVENTS}
SELECT partition_no, msg_offset, event_id, event_time,
       max(event_time) OVER (PARTITION BY partition_no ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen,
       (epoch_us(newest_seen) - epoch_us(event_time)) / 1e6 AS behind_seconds,
       (epoch_us(enqueued_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM delivered QUALIFY behind_seconds > 600"""

TOPIC_REDELIVERY_GAPS = f"""
WITH {TOPIC_EVENTS}
SELECT event_id, count(*) AS deliveries, min(enqueued_at) AS first_enqueued_at,
       (epoch_us(max(enqueued_at)) - epoch_us(min(enqueued_at))) / 1e6 AS gap_seconds,
       count(DISTINCT ({", ".join(SHOP_FIELDS)})) > 1 AS copies_differ
FROM delivered GROUP BY event_id HAVING count(*) > 1"""

TOPIC_FUNNEL_CHECKS = f"""
WITH RECURSIVE {TOPIC_EVENTS},
steps AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS step_no,
           unnest(['page_view', 'product_view', 'add_to_cart', 'checkout', 'payment']) AS step
),
taken AS (
    SELECT session_id, step_no, event_time FROM first_delivered JOIN steps ON step = event_type
    WHERE session_id IS NOT NULL
),
in_order AS (
    SELECT * FROM taken WHERE step_no = 1
    UNION
    SELECT t.* FROM taken t JOIN in_order o
        ON t.session_id = o.session_id AND t.step_no = o.step_no + 1 AND t.event_time >= o.event_time
),
firsts AS (
    SELECT step_no, row_number() OVER own = step_no AS complete,
           coalesce(lag(step_no) OVER own, 0) < step_no - 1 AS skips,
           min(event_time) < lag(min(event_time)) OVER own AS earlier
    FROM taken GROUP BY session_id, step_no WINDOW own AS (PARTITION BY session_id ORDER BY step_no)
),
counts AS (
    SELECT s.step_no, step, count(*) FILTER (complete) AS sessions,
           (SELECT count(DISTINCT session_id) FROM in_order o WHERE o.step_no = s.step_no) AS ordered_sessions,
           count(*) FILTER (skips) AS missing_sessions, count(*) FILTER (earlier AND NOT skips) AS out_of_order_sessions
    FROM steps s LEFT JOIN firsts f ON f.step_no = s.step_no GROUP BY s.step_no, step
)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) AS share_of_previous FROM counts"""
