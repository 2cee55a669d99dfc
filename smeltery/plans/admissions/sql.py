"""Reference DuckDB SQL over the input tables. Tests compare its results with those of the admission queries."""

_DATA_COLUMNS = (
    "patient_id, gender, age, department, hospital_id, admission_time, discharge_time"
)
IS_UPSERT = "_change_type IN ('insert', 'update_postimage')"
STAY_SECONDS = "(floor(epoch(discharge_time)) - floor(epoch(admission_time)))"
_PATIENT_HASH = "sha256(coalesce(gender, 'NA') || '||' || coalesce(age::VARCHAR, 'NA'))"
_LATEST_CHANGE_ORDER = f"""_commit_version DESC, {IS_UPSERT} DESC, gender DESC, age DESC, department DESC, hospital_id DESC,
    discharge_time DESC, _change_type DESC, _commit_timestamp DESC"""

_ADMISSIONS = f"admissions AS (SELECT {_DATA_COLUMNS} FROM patient_feed GROUP BY ALL HAVING sum(if({IS_UPSERT}, 1, -1)) > 0)"

ADMISSION_STAR_LOAD = f"""
WITH latest AS (
    SELECT * FROM patient_feed WHERE _commit_version >= 10
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY admission_time DESC, {_LATEST_CHANGE_ORDER}) = 1
)
SELECT *,
       CASE WHEN patient_id IS NOT NULL THEN row_number() OVER (ORDER BY patient_id NULLS FIRST) END AS patient_sk,
       CASE WHEN department IS NOT NULL AND hospital_id IS NOT NULL
            THEN dense_rank() OVER (ORDER BY department NULLS FIRST, hospital_id NULLS FIRST) END AS department_sk,
       {STAY_SECONDS} / 3600 AS length_of_stay_hours, TIMESTAMPTZ '2026-07-02 00:00:00+00' AS event_time
FROM latest"""

_RUNS = f"""
entries AS (
    SELECT *, 10 + (_commit_version - 10) // 20 * 20 AS start_version,
           max(_commit_timestamp) OVER (PARTITION BY (_commit_version - 10) // 20) AS run_time
    FROM patient_feed WHERE _commit_version >= 10
),
staged AS (
    SELECT *, {_PATIENT_HASH} AS row_hash FROM entries WHERE {IS_UPSERT} AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY start_version, patient_id ORDER BY admission_time DESC, {_LATEST_CHANGE_ORDER}) = 1
),
opened AS (
    SELECT * FROM staged
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY patient_id ORDER BY start_version)
),
versions AS (
    SELECT *, row_number() OVER (ORDER BY start_version, patient_id) AS surrogate_key,
           lead(run_time) OVER (PARTITION BY patient_id ORDER BY start_version) AS effective_to
    FROM opened
)"""

DIM_PATIENT_SCD2_RUNS = f"""
WITH {_RUNS}
SELECT surrogate_key, patient_id, gender, age, row_hash, run_time AS effective_from, effective_to,
       effective_to IS NULL AS is_current
FROM versions"""

ADMISSION_STAR_RESUME = f"""
WITH {_RUNS}
SELECT start_version, {_DATA_COLUMNS}, patient_sk, patient_from, {STAY_SECONDS} / 3600 AS length_of_stay_hours,
       run_time AS event_time
FROM staged
ASOF JOIN (SELECT patient_id, start_version, surrogate_key AS patient_sk, run_time AS patient_from FROM versions)
    USING (patient_id, start_version)"""

DIM_DEPARTMENT_UPSERT = f"""
WITH {_RUNS}
SELECT row_number() OVER (ORDER BY min(start_version), department NULLS FIRST, hospital_id NULLS FIRST)
           AS department_sk,
       department, hospital_id, min(_commit_version) AS first_version
FROM entries WHERE {IS_UPSERT} GROUP BY department, hospital_id"""


def _latest_changes_cte(starting_version: int) -> str:
    return f"""
last_entries AS (
    SELECT *, count(*) OVER (PARTITION BY patient_id, admission_time) AS entries FROM patient_feed
    WHERE _commit_version >= {starting_version} AND patient_id IS NOT NULL AND admission_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, admission_time ORDER BY {_LATEST_CHANGE_ORDER}) = 1
)"""


PATIENT_FEED_LATEST_CHANGES = f"""
WITH {_latest_changes_cte(10)}
SELECT {_DATA_COLUMNS}, _commit_version, if({IS_UPSERT}, 'upsert', 'delete') AS action, entries FROM last_entries"""

FACT_ADMISSION_MERGE = f"""
WITH {_latest_changes_cte(0)}
SELECT {_DATA_COLUMNS}, _commit_version, {STAY_SECONDS} / 3600 AS length_of_stay_hours FROM last_entries WHERE {IS_UPSERT}"""

PATIENT_TABLE_AT_VERSION = f"""
SELECT {_DATA_COLUMNS}, sum(if({IS_UPSERT}, 1, -1))::BIGINT AS copies
FROM patient_feed WHERE _commit_version <= 29 GROUP BY ALL HAVING copies > 0"""

PATIENT_FEED_COMMIT_SUMMARY = f"""
SELECT _commit_version, max(_commit_timestamp) AS committed_at,
       count(*) FILTER (_change_type = 'insert') AS inserts,
       count(*) FILTER (_change_type = 'update_preimage') AS preimages,
       count(*) FILTER (_change_type = 'update_postimage') AS postimages,
       count(*) FILTER (_change_type = 'delete') AS deletes,
       count(DISTINCT patient_id) AS patients, preimages = postimages AS balanced,
       (sum(sum(if({IS_UPSERT}, 1, -1))) OVER (ORDER BY _commit_version))::BIGINT AS table_rows
FROM patient_feed GROUP BY _commit_version"""

PATIENT_FEED_COLUMN_CHANGES = """
WITH only_images AS (
    SELECT * FROM (SELECT DISTINCT * FROM patient_feed)
    QUALIFY count(*) OVER (PARTITION BY _commit_version, patient_id, admission_time, _change_type) = 1
),
cells AS (
    SELECT _commit_version, patient_id, admission_time, _change_type,
           unnest(['gender', 'age', 'department', 'hospital_id', 'discharge_time']) AS column_name,
           unnest([gender, age::VARCHAR, department, hospital_id::VARCHAR, discharge_time::VARCHAR]) AS value
    FROM only_images
)
SELECT _commit_version, patient_id, admission_time, column_name,
       CASE WHEN earlier.value IS NULL THEN 'filled' WHEN later.value IS NULL THEN 'cleared'
            ELSE 'replaced' END AS change
FROM cells earlier JOIN cells later USING (_commit_version, patient_id, admission_time, column_name)
WHERE earlier._change_type = 'update_preimage' AND later._change_type = 'update_postimage'
  AND earlier.value IS DISTINCT FROM later.value"""

DEPARTMENT_STAY_REPORT = f"""
WITH {_ADMISSIONS}
SELECT hospital_id, department, date_trunc('month', admission_time AT TIME ZONE 'UTC')::DATE AS month,
       count(*) AS admissions, count(DISTINCT patient_id) AS patients, count(*) - count(discharge_time) AS open_stays,
       avg(hours) FILTER (hours >= 0) AS mean_hours, median(hours) FILTER (hours >= 0) AS median_hours
FROM (SELECT *, {STAY_SECONDS} / 3600 AS hours FROM admissions) GROUP BY ALL"""

DEPARTMENT_MIDNIGHT_CENSUS = f"""
WITH {_ADMISSIONS},
days AS (
    SELECT unnest(generate_series(ceil(epoch(min(_commit_timestamp)) / 86400)::BIGINT,
                                  floor(epoch(max(_commit_timestamp)) / 86400)::BIGINT)) AS day
    FROM patient_feed
)
SELECT hospital_id, department, DATE '1970-01-01' + day::INTEGER AS date, count(*) AS present,
       count(*) - count(discharge_time) AS never_discharged
FROM admissions
JOIN days ON admission_time <= to_timestamp(day * 86400)
    AND coalesce(discharge_time, 'infinity') > to_timestamp(day * 86400)
GROUP BY ALL"""

PATIENT_READMISSIONS = f"""
WITH {_ADMISSIONS}
SELECT stay.patient_id, stay.admission_time, stay.discharge_time, later.admission_time AS next_admission_time,
       coalesce(epoch_us(later.admission_time) - epoch_us(stay.discharge_time) <= 720 * 3600e6, false) AS readmitted
FROM (SELECT DISTINCT patient_id, admission_time, discharge_time FROM admissions
      WHERE patient_id IS NOT NULL AND discharge_time >= admission_time) stay
ASOF LEFT JOIN (SELECT * FROM admissions WHERE admission_time IS NOT NULL) later
    ON later.patient_id = stay.patient_id AND stay.discharge_time < later.admission_time"""

PATIENT_OVERLAPPING_STAYS = f"""
WITH {_ADMISSIONS},
stays AS (
    SELECT DISTINCT patient_id, admission_time, discharge_time FROM admissions WHERE discharge_time > admission_time
)
SELECT stay.patient_id, stay.admission_time, stay.discharge_time, max(other.discharge_time) AS occupied_until,
       (epoch_us(least(occupied_until, stay.discharge_time)) - epoch_us(stay.admission_time)) / 3600e6 AS overlap_hours
FROM stays stay JOIN stays other USING (patient_id)
WHERE (other.admission_time, other.discharge_time) < (stay.admission_time, stay.discharge_time)
  AND other.discharge_time > stay.admission_time
GROUP BY stay.patient_id, stay.admission_time, stay.discharge_time"""
