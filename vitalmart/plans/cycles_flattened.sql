-- Cycle records flattened with typed fields, one row per landed seq, JSON objects only.
WITH arrivals AS (
    SELECT * FROM wearable_records WHERE resource = 'cycles' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), objects AS (
    SELECT * FROM arrivals WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
)
SELECT
    seq, batch_id,
    CASE WHEN json_type(payload::JSON, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(payload::JSON, '$.user_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.user_id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(payload::JSON, '$.start') = 'VARCHAR'
          AND regexp_matches(payload->>'$.start', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
         THEN timezone('UTC', TRY_CAST(payload->>'$.start' AS TIMESTAMPTZ)) END AS "start",
    CASE WHEN json_type(payload::JSON, '$.end') = 'VARCHAR'
          AND regexp_matches(payload->>'$.end', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
         THEN timezone('UTC', TRY_CAST(payload->>'$.end' AS TIMESTAMPTZ)) END AS "end",
    CASE WHEN json_type(payload::JSON, '$.score_state') = 'VARCHAR' THEN payload->>'$.score_state' END AS score_state,
    CASE WHEN json_type(payload::JSON, '$.score.strain') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.score.strain' AS DOUBLE) END AS cycle_strain,
    CASE WHEN json_type(payload::JSON, '$.score.kilojoule') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.score.kilojoule' AS DOUBLE) END AS cycle_kilojoule,
    CASE WHEN json_type(payload::JSON, '$.score.average_heart_rate') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.score.average_heart_rate' AS INTEGER) END AS cycle_average_heart_rate,
    CASE WHEN json_type(payload::JSON, '$.score.max_heart_rate') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.score.max_heart_rate' AS INTEGER) END AS cycle_max_heart_rate
FROM objects
