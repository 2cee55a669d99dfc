"""What the customer queries return, in plain DuckDB SQL over the input tables. The tests compare the two."""

from smeltery.plans.sales.sql import CSV_CELLS, csv_cell

PROFILE_HASH = """sha256(coalesce(lower(customer_name), 'NA') || '||' || coalesce(lower(email), 'NA')
                         || '||' || coalesce(lower(phone), 'NA'))"""
_CONTACT_VALUES = (
    "lower(trim(customer_name, ' ')), lower(trim(customer_email, ' ')), customer_phone"
)
_CONTACT_HASH = f"sha256(concat_ws('||', {_CONTACT_VALUES}))"

PROFILE_PRECEDENCE = "regis_date DESC, loaded_at DESC, customer_name DESC, email DESC, phone DESC, birthdate DESC"
_CONTACT_PRECEDENCE = "record_date DESC, loaded_at DESC, customer_name DESC, customer_email DESC, customer_phone DESC"
_STORED_PRECEDENCE = (
    "customer_name DESC, email DESC, phone DESC, birthdate DESC, row_hash DESC"
)

VERSION_COLUMNS = "customer_id, customer_name, email, phone, birthdate, row_hash"
_RUN_TIME = "TIMESTAMPTZ '2026-07-02 00:00:00+00'"

_STAGED = f"""
staged AS (
    SELECT *, {PROFILE_HASH} AS row_hash FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {PROFILE_PRECEDENCE}) = 1
)"""

_AFTER_CLOSING_CTES = f"""{_STAGED},
after_closing AS (
    SELECT d.* REPLACE (
        d.is_current AND s.row_hash IS NULL AS is_current,
        CASE WHEN s.row_hash IS NULL THEN d.end_date ELSE {_RUN_TIME} END AS end_date)
    FROM stored_dim_customer d
    LEFT JOIN staged s ON s.customer_id = d.customer_id AND d.is_current AND s.row_hash <> d.row_hash
)"""

CUSTOMER_STAGING_LATEST = f"WITH {_STAGED} SELECT * EXCLUDE (loaded_at) FROM staged"

DIM_CUSTOMER_SINGLE_MERGE = f"""
WITH {_AFTER_CLOSING_CTES}
SELECT * FROM after_closing
UNION ALL
SELECT {VERSION_COLUMNS}, true, {_RUN_TIME}, NULL
FROM staged ANTI JOIN (SELECT * FROM stored_dim_customer WHERE is_current) USING (customer_id)"""

DIM_CUSTOMER_CLOSE_INSERT = f"""
WITH {_AFTER_CLOSING_CTES}
SELECT * FROM after_closing
UNION ALL
SELECT {VERSION_COLUMNS}, true, {_RUN_TIME}, NULL
FROM staged ANTI JOIN (SELECT * FROM after_closing WHERE is_current) USING (customer_id)
WHERE customer_id IS NOT NULL"""

DIM_CUSTOMER_SNAPSHOT_MERGE = f"""
SELECT {VERSION_COLUMNS}, is_current AND NOT gone AS is_current, effective_from,
       if(gone, {_RUN_TIME}, end_date) AS end_date
FROM (
    SELECT *, is_current AND (customer_id IN (SELECT customer_id FROM customer_profiles)) IS NOT TRUE AS gone
    FROM ({DIM_CUSTOMER_CLOSE_INSERT})
)"""


def _staged_per_run_cte(table: str, row_hash: str, precedence: str) -> str:
    """Null ids are inserted by every merge, and once more by the first write."""
    return f"""
runs AS (SELECT loaded_at AS run_time, row_number() OVER (ORDER BY loaded_at) AS run FROM {table} GROUP BY loaded_at),
staged AS (
    SELECT *, {row_hash} AS row_hash FROM runs JOIN {table} ON loaded_at <= run_time
    QUALIFY row_number() OVER (PARTITION BY run, customer_id ORDER BY {precedence}) = 1
),
unidentified AS (
    SELECT * FROM staged WHERE customer_id IS NULL UNION ALL SELECT * FROM staged WHERE customer_id IS NULL AND run = 1
)"""


DIM_CUSTOMER_FIRST_WRITE_RUNS = f"""
WITH RECURSIVE {_staged_per_run_cte("customer_profiles", PROFILE_HASH, PROFILE_PRECEDENCE)},
states (customer_id, run, current_hash, opened) AS (
    SELECT customer_id, min(run), arg_min(row_hash, run), true
    FROM staged WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT s.customer_id, s.run, CASE WHEN coalesce(current_hash, s.row_hash) = s.row_hash THEN s.row_hash END,
           current_hash IS NULL
    FROM states JOIN staged s ON s.customer_id = states.customer_id AND s.run = states.run + 1
),
versions AS (
    SELECT *, min(run_time) FILTER (current_hash IS NULL) OVER (PARTITION BY customer_id ORDER BY run DESC) AS end_date
    FROM states JOIN staged USING (customer_id, run) QUALIFY opened
)
SELECT {VERSION_COLUMNS}, end_date IS NULL AS is_current, run_time AS effective_from, end_date FROM versions
UNION ALL
SELECT {VERSION_COLUMNS}, true, run_time, NULL FROM unidentified"""

DIM_CUSTOMER_SURROGATE_RUNS = f"""
WITH {_staged_per_run_cte("customer_contacts", _CONTACT_HASH, _CONTACT_PRECEDENCE)},
opened AS (
    SELECT * FROM staged WHERE customer_id IS NOT NULL
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY run)
),
versions AS (
    SELECT *, lead(run_time) OVER (PARTITION BY customer_id ORDER BY run) AS end_date FROM opened
    UNION ALL SELECT *, NULL FROM unidentified
)
SELECT row_number() OVER (ORDER BY run, second_copy, customer_id NULLS FIRST) AS customer_sk,
       customer_id, customer_name, customer_email, customer_phone, row_hash,
       run_time AS effective_date, end_date, end_date IS NULL AS is_current, run_time AS ingestion_date
FROM (SELECT *, row_number() OVER (PARTITION BY run, customer_id) > 1 AS second_copy FROM versions)"""

DIM_CUSTOMER_LATE_GUARD = f"""
WITH staged AS (
    SELECT *, {PROFILE_HASH} AS row_hash FROM customer_profiles WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loaded_at, customer_id ORDER BY {PROFILE_PRECEDENCE}) = 1
),
opened AS (
    SELECT * FROM staged s
    WHERE NOT EXISTS (
        SELECT 1 FROM customer_profiles e
        WHERE e.customer_id = s.customer_id AND e.loaded_at < s.loaded_at
          AND e.regis_date > coalesce(s.regis_date, DATE '-infinity'))
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT {VERSION_COLUMNS}, lead(loaded_at) OVER history IS NULL AS is_current, loaded_at AS effective_from,
       lead(loaded_at) OVER history AS end_date
FROM opened WINDOW history AS (PARTITION BY customer_id ORDER BY loaded_at)"""

DIM_CUSTOMER_BIRTHDATE_OVERWRITE = """
WITH known AS (
    SELECT customer_id, birthdate FROM customer_profiles WHERE birthdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY regis_date DESC, loaded_at DESC, birthdate DESC) = 1
)
SELECT d.* REPLACE (coalesce(k.birthdate, d.birthdate) AS birthdate),
       k.birthdate IS NOT NULL AND k.birthdate IS DISTINCT FROM d.birthdate AS corrected
FROM stored_dim_customer d LEFT JOIN known k ON k.customer_id = d.customer_id"""

CUSTOMER_CHANGE_DETECTION = f"""
WITH {_STAGED},
stored AS (
    SELECT customer_id, row_hash AS stored_hash FROM stored_dim_customer WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_from DESC, row_hash DESC) = 1
),
both_sides AS (SELECT customer_id, row_hash, stored_hash FROM staged FULL JOIN stored USING (customer_id))
SELECT *, CASE WHEN row_hash IS NULL THEN 'missing'
               WHEN NOT EXISTS (SELECT 1 FROM stored_dim_customer d WHERE d.customer_id = b.customer_id) THEN 'new'
               WHEN stored_hash IS NULL THEN 'reopened'
               WHEN stored_hash = row_hash THEN 'unchanged' ELSE 'changed' END AS status
FROM both_sides b WHERE customer_id IS NOT NULL"""

ROW_HASH_COLLISIONS = f"""
SELECT recipe, row_hash, count(DISTINCT variant) AS variants, count(*) AS source_rows
FROM (
    SELECT 'contact' AS recipe, {_CONTACT_HASH} AS row_hash, [{_CONTACT_VALUES}] AS variant FROM customer_contacts
    UNION ALL
    SELECT 'patient', sha256(coalesce(gender, 'NA') || '||' || coalesce(age::VARCHAR, 'NA')), [gender, age::VARCHAR]
    FROM patient_feed
)
GROUP BY recipe, row_hash HAVING variants > 1"""

ROW_HASH_UNAMBIGUOUS = """
SELECT customer_id, record_date, customer_name, customer_email, customer_phone,
       sha256(array_to_string(list_transform([customer_name, customer_email, customer_phone],
                                             lambda text: coalesce(strlen(text) || ':' || text, '-')), '')) AS row_hash
FROM customer_contacts"""

SURROGATE_KEY_ASSIGNMENT = """
WITH offered AS (
    SELECT customer_id, 0 AS number FROM stored_dim_customer
    UNION ALL SELECT customer_id, dense_rank() OVER (ORDER BY loaded_at) FROM customer_profiles
)
SELECT customer_id, row_number() OVER (ORDER BY min(number), customer_id) AS customer_sk,
       min(number)::INTEGER AS round_no
FROM offered WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_DATED_CONTACTS = f"""
dated AS (
    SELECT *, {_CONTACT_HASH} AS row_hash
    FROM customer_contacts WHERE customer_id IS NOT NULL AND record_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, record_date ORDER BY {_CONTACT_PRECEDENCE}) = 1
)"""

CUSTOMER_HISTORY_BACKFILL = f"""
WITH {_DATED_CONTACTS},
opened AS (
    SELECT * FROM dated
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY record_date)
)
SELECT customer_id, (row_number() OVER history)::INTEGER AS version_no, customer_name, customer_email, customer_phone,
       row_hash, record_date AS effective_date, lead(record_date) OVER history AS end_date,
       end_date IS NULL AS is_current
FROM opened WINDOW history AS (PARTITION BY customer_id ORDER BY record_date)"""

ORDERS_CUSTOMER_AS_OF = f"""
WITH {_DATED_CONTACTS},
spans AS (
    SELECT *, lead(record_date, 1, 'infinity') OVER (PARTITION BY customer_id ORDER BY record_date) AS until FROM dated
)
SELECT o.order_id, o.customer_id, o.order_date, record_date, customer_name, customer_email, customer_phone
FROM shop_orders o
LEFT JOIN spans s ON s.customer_id = o.customer_id AND s.record_date <= o.order_date AND o.order_date < s.until"""

DIM_CUSTOMER_AS_OF = f"""
SELECT view_name, customer_id, customer_name, email, phone, birthdate, effective_from
FROM (
    SELECT 'as_of' AS view_name, * FROM stored_dim_customer
    WHERE effective_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND (end_date IS NULL OR end_date > TIMESTAMPTZ '2025-01-01 00:00:00+00')
    UNION ALL SELECT 'current', * FROM stored_dim_customer WHERE is_current
)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY view_name, customer_id ORDER BY effective_from DESC, {_STORED_PRECEDENCE}) = 1"""

DIM_CUSTOMER_INTEGRITY_AUDIT = """
WITH paired AS (
    SELECT *, lead(effective_from) OVER history AS next_from, lead(row_hash) OVER history AS next_hash
    FROM stored_dim_customer WHERE customer_id IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from, end_date NULLS LAST, row_hash)
),
counts AS (
    SELECT customer_id,
           (NOT bool_or(is_current))::BIGINT AS no_current,
           CASE WHEN count(*) FILTER (is_current) > 1 THEN count(*) FILTER (is_current) END AS many_current,
           count(*) FILTER (is_current <> (end_date IS NULL)) AS flag_mismatch,
           count(*) FILTER (end_date <= effective_from) AS empty_interval,
           count(*) FILTER (end_date < next_from) AS gap,
           count(next_from) FILTER (end_date IS NULL OR end_date > next_from) AS overlap,
           count(*) FILTER (row_hash = next_hash) AS same_hash
    FROM paired GROUP BY customer_id
)
SELECT * FROM (
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME problem VALUE occurrences)
    UNION ALL SELECT NULL, 'null_key', count(*) FROM stored_dim_customer WHERE customer_id IS NULL
)
WHERE occurrences > 0"""

DIM_CUSTOMER_HISTORY_REPAIR = f"""
WITH starts AS (
    SELECT * FROM stored_dim_customer WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_from ORDER BY {_STORED_PRECEDENCE}) = 1
),
opened AS (
    SELECT * FROM starts
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY effective_from)
)
SELECT {VERSION_COLUMNS}, lead(effective_from) OVER history IS NULL AS is_current, effective_from,
       lead(effective_from) OVER history AS end_date
FROM opened WINDOW history AS (PARTITION BY customer_id ORDER BY effective_from)"""

_SNAPSHOTS = """
versions AS (
    SELECT table_version, lag(table_version) OVER ladder AS earlier, lead(table_version) OVER ladder AS later
    FROM customer_snapshots GROUP BY table_version WINDOW ladder AS (ORDER BY table_version)
),
counted AS (
    SELECT * FROM customer_snapshots JOIN versions USING (table_version) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_version, id ORDER BY name DESC, city DESC) = 1
),
compared AS (
    SELECT *,
           coalesce(lag(table_version) OVER own = earlier, false) AS was_there,
           coalesce(lead(table_version) OVER own = later, false) AS stays,
           lag([name, city]) OVER own IS DISTINCT FROM [name, city] AS differs_from_last,
           lead([name, city]) OVER own IS DISTINCT FROM [name, city] AS differs_from_next
    FROM counted WINDOW own AS (PARTITION BY id ORDER BY table_version)
)"""

CUSTOMER_CHANGE_FEED = f"""
WITH {_SNAPSHOTS}
SELECT id, name, city, if(was_there, 'update_postimage', 'insert') AS _change_type, table_version AS _commit_version
FROM compared WHERE NOT was_there OR differs_from_last
UNION ALL
SELECT id, name, city, if(stays, 'update_preimage', 'delete'), later
FROM compared WHERE later IS NOT NULL AND (NOT stays OR differs_from_next)"""

CUSTOMER_HISTORY_FROM_SNAPSHOTS = f"""
WITH {_SNAPSHOTS},
numbered AS (
    SELECT *,
           count(*) FILTER (NOT was_there OR differs_from_last) OVER (PARTITION BY id ORDER BY table_version) AS stretch
    FROM compared
)
SELECT id, name, city, min(table_version) OVER (PARTITION BY id, stretch) AS from_version, later AS to_version,
       later IS NULL AS is_current, CASE WHEN later IS NOT NULL THEN if(stays, 'update', 'delete') END AS closed_by
FROM numbered QUALIFY NOT stays OR differs_from_next"""

CUSTOMER_TYPE1_UPSERT = f"""
WITH {_SNAPSHOTS}
SELECT id, name, city, min(table_version) OVER (PARTITION BY id) AS first_version, table_version AS changed_version
FROM compared WHERE differs_from_last QUALIFY table_version = max(table_version) OVER (PARTITION BY id)"""

CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT customer_id, 'email' AS kind, lower(trim(customer_email, ' ')) AS value FROM customer_contacts
    UNION SELECT customer_id, 'phone', customer_phone FROM customer_contacts
),
spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, value) AS hub
    FROM links WHERE customer_id IS NOT NULL AND value <> ''
),
edges AS (SELECT customer_id AS a, hub AS b FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customer_contacts
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id"""

CUSTOMER_FEED_REPLICA = """
SELECT id, name, city FROM customer_snapshots
WHERE id IS NOT NULL AND table_version = (SELECT max(table_version) FROM customer_snapshots)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY name DESC, city DESC) = 1"""

FACT_ORDER_CUSTOMER_KEYS = f"""
SELECT o.*, coalesce(v.customer_sk, 0) AS customer_sk
FROM shop_orders o
LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY customer_id, version_no) AS customer_sk FROM ({CUSTOMER_HISTORY_BACKFILL})
) v ON v.customer_id = o.customer_id AND v.effective_date <= o.order_date
   AND o.order_date < coalesce(v.end_date, 'infinity')"""

DIM_CUSTOMER_INFERRED_MEMBERS = f"""
WITH {CSV_CELLS},
mentions AS (
    SELECT *, min(landed_at) FILTER (folder = 'customers') OVER (PARTITION BY customer_id) AS filled_at
    FROM (SELECT *, if(folder = 'orders', {csv_cell(2, "BIGINT")}, {csv_cell(1, "BIGINT")}) AS customer_id
          FROM csv_rows)
    WHERE folder IN ('customers', 'orders') AND customer_id IS NOT NULL
),
members AS (
    SELECT customer_id, filled_at, min(landed_at) AS created_at,
           first(cells ORDER BY landed_at DESC, cells[2] DESC, cells[3] DESC) FILTER (folder = 'customers') AS line,
           count(*) FILTER (folder = 'orders') AS order_rows,
           count(*) FILTER (landed_at < coalesce(filled_at, 'infinity')) AS early_orders
    FROM mentions GROUP BY customer_id, filled_at
)
SELECT row_number() OVER (ORDER BY created_at, customer_id) AS customer_sk, customer_id, line[2] AS name,
       line[3] AS city, filled_at IS NULL AS is_inferred, created_at, filled_at, order_rows, early_orders
FROM members"""

CUSTOMER_ERASURE = """
WITH deleted AS (
    SELECT id FROM customer_snapshots WHERE id IS NOT NULL
    GROUP BY id HAVING max(table_version) < (SELECT max(table_version) FROM customer_snapshots)
),
stores AS (
    SELECT 'snapshots' AS store, id AS customer_id, table_version, name, city FROM customer_snapshots
    UNION ALL BY NAME
    SELECT store, customer_id, customer_name AS name, customer_email AS email, customer_phone AS phone,
           record_date AS dated_at, loaded_at, nullif(lower(trim(customer_email, ' ')), '') AS address
    FROM (SELECT 'versions' AS store, * FROM customer_contacts UNION ALL SELECT 'rejects', * FROM rejected_contacts)
    UNION ALL BY NAME
    SELECT 'facts' AS store, customer_id, order_id, product_id, quantity, order_date AS dated_at, name, city
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
),
judged AS (
    SELECT *, if(customer_id IS NULL, address IN (SELECT address FROM stores JOIN deleted ON id = customer_id),
                 customer_id IN (SELECT id FROM deleted)) IS TRUE AS erased
    FROM stores
)
SELECT store, customer_id, table_version, order_id, product_id, quantity, dated_at, loaded_at,
       if(erased, NULL, name) AS name, if(erased, NULL, email) AS email, if(erased, NULL, phone) AS phone,
       if(erased, NULL, city) AS city, erased
FROM judged"""
