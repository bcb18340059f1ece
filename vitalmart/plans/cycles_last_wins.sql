-- Raw cycles: per id the valid arrival with the greatest (batch_id, seq), with first and last fetch times.
WITH arrivals AS (
    SELECT * FROM wearable_records WHERE resource = 'cycles' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), objects AS (
    SELECT *, payload::JSON AS j FROM arrivals WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), typed AS (
    SELECT seq, batch_id, fetched_at,
        TRY_CAST(j->>'$.id' AS BIGINT) AS id,
        TRY_CAST(j->>'$.user_id' AS BIGINT) AS user_id,
        j->>'$.start' AS start_text, json_type(j, '$.start') AS start_kind,
        j->>'$.end' AS end_text, json_type(j, '$.end') AS end_kind,
        json_type(j, '$.id') AS id_kind, json_type(j, '$.user_id') AS user_kind,
        json_type(j, '$.score_state') AS state_kind, j->>'$.score_state' AS score_state,
        json_type(j, '$.score.strain') AS strain_kind, TRY_CAST(j->>'$.score.strain' AS DOUBLE) AS strain,
        json_type(j, '$.score.kilojoule') AS kj_kind, TRY_CAST(j->>'$.score.kilojoule' AS DOUBLE) AS kj,
        json_type(j, '$.score.average_heart_rate') AS avg_kind, TRY_CAST(j->>'$.score.average_heart_rate' AS INTEGER) AS avg_hr,
        json_type(j, '$.score.max_heart_rate') AS max_kind, TRY_CAST(j->>'$.score.max_heart_rate' AS INTEGER) AS max_hr
    FROM objects
), valid AS (
    SELECT *,
        CASE WHEN regexp_matches(start_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
             THEN timezone('UTC', TRY_CAST(start_text AS TIMESTAMPTZ)) END AS start_ts,
        CASE WHEN regexp_matches(end_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
             THEN timezone('UTC', TRY_CAST(end_text AS TIMESTAMPTZ)) END AS end_ts
    FROM typed
    WHERE id_kind IN ('UBIGINT', 'BIGINT') AND user_kind IN ('UBIGINT', 'BIGINT')
      AND (state_kind IS NULL OR state_kind IN ('NULL', 'VARCHAR'))
      AND (strain_kind IS NULL OR strain_kind IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT'))
      AND (kj_kind IS NULL OR kj_kind IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT'))
      AND (avg_kind IS NULL OR avg_kind IN ('NULL', 'UBIGINT', 'BIGINT'))
      AND (max_kind IS NULL OR max_kind IN ('NULL', 'UBIGINT', 'BIGINT'))
), valid_times AS (
    SELECT * FROM valid
    WHERE (start_kind IS NULL OR start_kind = 'NULL' OR start_ts IS NOT NULL)
      AND (end_kind IS NULL OR end_kind = 'NULL' OR end_ts IS NOT NULL)
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) AS last_rank,
        first_value(fetched_at) OVER (PARTITION BY id ORDER BY batch_id, seq) AS first_fetch
    FROM valid_times
)
SELECT id, user_id, start_ts AS "start", end_ts AS "end",
    CASE WHEN state_kind = 'VARCHAR' THEN score_state END AS score_state,
    CASE WHEN strain_kind IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN strain END AS cycle_strain,
    CASE WHEN kj_kind IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN kj END AS cycle_kilojoule,
    CASE WHEN avg_kind IN ('UBIGINT', 'BIGINT') THEN avg_hr END AS cycle_average_heart_rate,
    CASE WHEN max_kind IN ('UBIGINT', 'BIGINT') THEN max_hr END AS cycle_max_heart_rate,
    batch_id, seq, timezone('UTC', first_fetch) AS created_at, timezone('UTC', fetched_at) AS updated_at
FROM ranked WHERE last_rank = 1
